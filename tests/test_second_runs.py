"""Tests for rerunning stateful jobs on the same root with changed input, then replaying it."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from tests import samples
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    create_df,
    write_tables,
)
from trendmart.catalog import all_jobs
from trendmart.definitions import definition
from trendmart.operators.fingerprints import fingerprint
from trendmart.plans.marts.refresh import mart_incremental_refresh
from trendmart.plans.upkeep.dictionary import (
    ENCODED_SEARCHES_TABLE,
    TextDictionary,
    text_dictionary,
)
from trendmart.plans.upkeep.merges import refresh_tie
from trendmart.sources.exports import merge_export
from trendmart.sources.versioned import VersionedTable
from trendmart.sources.warehouse import Warehouse
from trendmart.storage import StoragePath

JOBS = all_jobs()
RERUN_JOBS = [
    "mart_incremental_refresh",
    "upsert_users",
    "merge_graph_requests",
    "contains_tie_refresh",
    "extend_anchor_model",
]
TIE_SCHEMA = "trend_id bigint, request_id bigint"


@pytest.fixture(scope="module")
def reruns(spark, awkward_dir, tmp_path_factory):
    """Yield a future per job with its root and the results and manifests of runs two and three."""
    initial_dir = write_tables(
        tmp_path_factory.mktemp("other"), samples.awkward(seed=1)
    )

    def run_with_reruns(job, root):
        job(spark, initial_dir, str(root))
        rerun_outputs = [
            (
                job(spark, awkward_dir, str(root)).toArrow(),
                set(root.glob("**/manifests/*")),
            )
            for _ in range(2)
        ]
        return root, *zip(*rerun_outputs)

    with ThreadPoolExecutor(len(RERUN_JOBS)) as pool:
        yield {
            name: pool.submit(
                run_with_reruns, JOBS[name], tmp_path_factory.mktemp(name)
            )
            for name in RERUN_JOBS
        }


@pytest.mark.parametrize("name", RERUN_JOBS)
def test_changed_input_is_applied_and_replay_is_idempotent(reruns, awkward_dir, name):
    _, results, (manifests_after_change, manifests_after_replay) = reruns[name].result()
    for result in results:
        assert_matches_sql(result, awkward_dir, definition(name))
    assert manifests_after_change and manifests_after_change == manifests_after_replay


def test_tie_table_reflects_changed_searches_and_listings(spark, reruns, awkward_dir):
    root = StoragePath(spark, reruns["contains_tie_refresh"].result()[0])
    expected_sql = """
        SELECT DISTINCT trend_id, request_id FROM staged_contains JOIN staged_requested USING (text)
        WHERE trend_id IS NOT NULL AND request_id IS NOT NULL
    """
    stored_df = VersionedTable(root / "trend_requests", TIE_SCHEMA).read()
    assert_matches_sql(stored_df, awkward_dir, expected_sql)


def test_changed_listing_rewrites_only_affected_partitions(spark, root):
    rows = [(1, n, "rare" if n == 500 else "common", None) for n in range(1_000)]
    searches_df = create_df(spark, rows, "staged_requested")
    for listings in ([(1, "common")], [(1, "common"), (2, "rare")]):
        refresh_tie(root, searches_df, create_df(spark, listings, "staged_contains"))
    table = VersionedTable(root, TIE_SCHEMA)
    assert_same_rows(table.read(), [(1 + (n == 500), n) for n in range(1_000)])
    assert len(table.superseded_folders()) == 1 < len(table.partitions())


def test_later_cutoff_does_not_double_count_searches(spark, tiny_dir, root):
    table = VersionedTable(root / "trend_region_summaries", "trend_id bigint")
    for cutoff, added_count, num_commits in [
        (date(2024, 12, 1), 13, 2),
        (date(2024, 12, 2), 0, 3),
    ]:
        stats_df = mart_incremental_refresh(spark, tiny_dir, str(root), cutoff)
        assert_same_rows(
            stats_df.groupBy().sum("request_count", "added_count"), [(13, added_count)]
        )
        assert table.version() == num_commits


def test_dictionary_adds_new_texts_from_next_load(spark, tiny_dir, root, tmp_path):
    staged = samples.tiny()
    staged["staged_requested"].append((1, 999, "brand new", None))
    initial_count = text_dictionary(spark, tiny_dir, str(root)).count()
    for _ in range(2):
        entries_df = text_dictionary(
            spark, write_tables(tmp_path / "in", staged), str(root)
        )
        assert_same_rows(
            entries_df.filter("first_load > 2"),
            [("brand new", initial_count + 1, 3, 1)],
        )
    decoded_df = TextDictionary(root).decode(
        Warehouse(root).read_all(ENCODED_SEARCHES_TABLE)
    )
    searches_df = decoded_df.select("user_id", "request_id", "text", "request_date")
    assert_same_rows(searches_df, staged["staged_requested"])
    with pytest.raises(SparkRuntimeException, match="never loaded"):
        TextDictionary(root).encode(
            create_df(spark, [("never loaded",)], "text string")
        ).collect()


def test_only_latest_export_can_be_corrected(spark, root):
    table = VersionedTable(root, "id bigint")

    def merge(day, value):
        export_df = spark.range(value, value + 1)
        merge_export(
            table,
            spark.range(1),
            date(2025, 1, day),
            export_df,
            lambda a, b: a.union(b),
        )

    for day, value in [(1, 10), (2, 20), (2, 21), (2, 20)]:
        merge(day, value)
    written_files = list_data_files(root)
    merge(1, 10)
    with pytest.raises(ValueError, match="2025-01-01"):
        merge(1, 11)
    assert_same_rows(table.read(), [(0,), (10,), (20,)])
    assert list_data_files(root) == written_files


def test_fingerprint_depends_on_duplicates_and_null_positions_but_not_row_order(spark):
    a, b = (1, None), (None, 1)
    fingerprints = [
        fingerprint(create_df(spark, rows, "x bigint, y bigint"))
        for rows in ([a, b], [b, a], [a, a], [a], [b], [])
    ]
    assert (
        fingerprints[0] == fingerprints[1] == fingerprints[3] + fingerprints[4]
        and len(set(fingerprints)) == 5
    )
