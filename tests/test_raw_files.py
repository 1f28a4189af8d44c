"""Tests for parsing and loading the raw CSV records table. All malformed records are synthetic."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import samples
from tests.support import assert_same_rows, create_df, collect_rows, write_tables
from trendmart.functions.parsing import csv_fields, parse_date, parse_id, parse_time
from trendmart.plans.etl.load import QUARANTINE_TABLE
from trendmart.plans.etl.raw_files import (
    load_csv_snapshots,
    read_request_chunks,
    read_user_files,
)
from trendmart.sources.warehouse import Warehouse


def apply_parser(spark, parser, texts):
    return [
        value
        for (value,) in collect_rows(
            create_df(spark, [(text,) for text in texts], "text string").select(
                parser(F.col("text"))
            )
        )
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.lists(st.text('a," \n\r\\é🍵'), min_size=1), min_size=10))
def test_csv_fields_round_trip(spark, records):
    assert apply_parser(spark, csv_fields, map(samples.csv_line, records)) == records


def test_malformed_quoting_returns_null(spark):
    assert (
        apply_parser(
            spark,
            csv_fields,
            ['"open', 'a"b', '"a"b', '"a" ,b', 'a,"""', "bare\nbreak"],
        )
        == [None] * 6
    )


def test_parses_large_field_with_escaped_quotes(spark):
    fields = ['x"' * 200_000, "y"]
    assert apply_parser(spark, csv_fields, [samples.csv_line(fields)]) == [fields]


@pytest.mark.parametrize(
    "parser, good, bad",
    [
        (
            parse_id,
            {"007": 7, str(2**63 - 1): 2**63 - 1},
            ["1.0", "-1", "+1", " 1", "1\n", "٣", str(2**63), ""],
        ),
        (
            parse_date,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024", "0000-01-01", "2024-02-29 "],
        ),
        (
            parse_time,
            {
                "2024-02-29": datetime(2024, 2, 29),
                "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
            },
            [
                "2024-02-29 24:00:00",
                "2024-02-29 10:00:60",
                "2024-02-29 10:00",
                "2024-02-29T10:00:00Z",
            ],
        ),
    ],
)
def test_values_are_parsed_strictly(spark, parser, good, bad):
    assert apply_parser(spark, parser, [*good, *bad]) == [
        *good.values(),
        *[None] * len(bad),
    ]


def test_rejected_records_are_quarantined_with_their_raw_text(spark, awkward_dir, root):
    rejected_df = read_user_files(spark, awkward_dir, str(root)).filter(
        "reject_reason IS NOT NULL"
    )
    raw_text_by_key = {
        record[:3]: record[3] for record in samples.awkward()["csv_records"]
    }
    expected = [
        (*row[:3], raw_text_by_key[row[:3]], row[-1])
        for row in collect_rows(rejected_df)
    ]
    assert {row[-1] for row in expected} == {
        "malformed",
        "bad_id",
        "bad_date",
        "bad_gender",
    }
    assert_same_rows(
        Warehouse(root)
        .read_all("quarantine.Unreadable_Records")
        .drop("dataset", "load"),
        expected,
    )


def test_error_identifies_missing_bucket_or_file(spark, awkward_dir):
    with pytest.raises(FileNotFoundError, match="2020-01-01"):
        read_user_files(spark, awkward_dir, bucket="2020-01-01")
    with pytest.raises(FileNotFoundError, match="User-2.csv"):
        read_user_files(spark, awkward_dir, bucket="2024-10-05", file="User-2.csv")


def test_chunk_prefix_is_configurable(spark, awkward_dir):
    stale_df, empty_df = (
        read_request_chunks(spark, awkward_dir, prefix=prefix)
        for prefix in ("old_", "REQUESTED%")
    )
    assert (stale_df.count(), empty_df.count()) == (25, 0)
    assert empty_df.dtypes == stale_df.dtypes


def test_incomplete_buckets_are_logged_and_reload_overwrites_one_bucket(
    spark, awkward_dir, root, tmp_path, caplog
):
    counts = {
        row[:2]: row[2]
        for row in collect_rows(load_csv_snapshots(spark, awkward_dir, str(root)))
    }
    assert (
        "Skipping bucket 2024-10-06, which lacks Trend, User, LIVES_IN, CONTAINS, REQUESTED"
        in caplog.messages
    )
    assert counts["2024-10-05", "User"] > 0

    headers_only = [
        record for record in samples.awkward()["csv_records"] if record[2] == 0
    ]
    data_dir = write_tables(tmp_path / "in", {"csv_records": headers_only})
    assert {
        row[2]
        for row in collect_rows(
            load_csv_snapshots(spark, data_dir, str(root), bucket="2024-10-05")
        )
    } == {0}
    for name, table in [
        ("User", "anchor_model.User"),
        ("Quarantine", QUARANTINE_TABLE),
    ]:
        assert collect_rows(
            Warehouse(root).read_all(table).groupBy("load").count()
        ) == [("2024-10-07", counts["2024-10-07", name])]
