"""Tests for the trends mart on a snapshot small enough to verify by hand."""

import json
import random
from collections import Counter
from datetime import date
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    write_tables,
)
from trendmart.functions.people import gender_name
from trendmart.model import MODEL
from trendmart.operators import mart
from trendmart.operators.age_summaries import get_resident_ages
from trendmart.operators.anchor import decompose
from trendmart.operators.contenders import find_top_k_candidates
from trendmart.plans.marts.refresh import RunningStatistics, mart_backfill
from trendmart.sources.tables import read_tables

AS_OF = date(2025, 1, 1)


def build_gender_json(**genders):
    gender_stats = {
        gender: {"request_count": request_count, "popular_keys": popular_keys}
        for gender, (request_count, popular_keys) in genders.items()
    }
    return json.dumps(gender_stats, ensure_ascii=False, separators=(",", ":"))


# User 1 is 25 by calendar years; means are per request and 24.5 rounds to 25; "e" loses the
# tie-break for fifth place.
TINY_MART = [
    (
        "sport",
        "Москва",
        8,
        25,
        29.0,
        30,
        build_gender_json(
            male=(7, dict(f=2, a=1, b=1, c=1, d=1)), female=(1, {"a": 1})
        ),
    ),
    (
        "food",
        "Москва",
        3,
        25,
        28.0,
        30,
        build_gender_json(male=(2, {"f": 2}), female=(1, {"чай": 1})),
    ),
    (
        "food",
        "Казань",
        2,
        24,
        25.0,
        25,
        build_gender_json(male=(1, {"чай": 1}), female=(1, {"чай": 1})),
    ),
]


@pytest.fixture
def tables(spark):
    staged = samples.tiny()
    datasets = {
        name: create_df(spark, staged[spec.staged_table], spec.schema)
        for name, spec in MODEL.datasets.items()
    }
    return decompose(datasets, mart.MART_TABLES)


def get_mart_row(tables, trend_id, region_id):
    (row,) = (
        mart.TrendsMart(tables)
        .rows_with_ids(AS_OF)
        .filter(f"trend_id = {trend_id} AND region_id = {region_id}")
        .collect()
    )
    return row


def repeat(df, times):
    return df.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(times)))).drop(
        "copy"
    )


def test_mart_matches_expected_rows_in_id_order(tables):
    assert collect_rows(mart.TrendsMart(tables).rows(AS_OF)) == TINY_MART


def test_trend_with_multiple_names_yields_one_row_with_min_name(spark, tables):
    extra_names_df = create_df(
        spark, [(10, "athletics"), (10, None)], "trend_id bigint, name string"
    )
    row = get_mart_row(
        tables | {"Trend_Name": tables["Trend_Name"].union(extra_names_df)}, 10, 1
    )
    assert (row.trend, row.request_count) == ("athletics", 8)


def test_gender_totals_include_users_without_birthdate_row(tables):
    row = get_mart_row(
        tables | {"User_Birthdate": tables["User_Birthdate"].filter("user_id <> 1")},
        10,
        1,
    )
    assert row.request_count == 7
    assert (
        sum(stats["request_count"] for stats in json.loads(row.gender_stats).values())
        == 8
    )


def test_group_without_request_texts_has_empty_gender_stats(tables):
    row = get_mart_row(
        tables | {"Request_Text": tables["Request_Text"].filter("request_id < 111")},
        20,
        2,
    )
    assert (row.request_count, row.gender_stats) == (2, "{}")


def test_null_texts_are_counted_but_excluded_from_popular_keys(tables):
    nullified_df = tables["Request_Text"].withColumn(
        "text", F.nullif("text", F.lit("чай"))
    )
    assert get_mart_row(
        tables | {"Request_Text": nullified_df}, 20, 2
    ).gender_stats == build_gender_json(male=(1, {}), female=(1, {}))


def test_non_male_gender_codes_map_to_female(spark):
    codes_df = create_df(spark, [(1,), (2,), (3,), (None,)], "gender_id int")
    assert collect_rows(codes_df.select(gender_name("gender_id"))) == [
        ("male",),
        ("female",),
        ("female",),
        ("female",),
    ]


def test_duplicates_multiply_counts_without_row_explosion(tables):
    duplicated_tables = {name: repeat(df, 100) for name, df in tables.items()}
    row = get_mart_row(duplicated_tables, 20, 2)
    assert (row.request_count, row.avg_age) == (2 * 100**7, 25.0)
    assert json.loads(row.gender_stats)["male"]["popular_keys"] == {"чай": 100**5}


def test_redelivered_batch_is_merged_once(spark, tiny_dir, root):
    users_df, residences_df, listings_df, searches_df = read_tables(
        spark,
        tiny_dir,
        "staged_users",
        "staged_lives_in",
        "staged_contains",
        "staged_requested",
    )
    statistics = RunningStatistics(
        root, listings_df, get_resident_ages(users_df, residences_df, AS_OF)
    )
    statistics.add(searches_df.filter("request_id < 105"), "first")
    for _ in range(2):
        statistics.add(searches_df.filter("request_id >= 105"), "second")
    expected = [
        (10, 1, 8, 6, 25, 29.0, 30),
        (20, 1, 3, 1, 25, 28.0, 30),
        (20, 2, 2, 2, 24, 25.0, 25),
    ]
    assert_same_rows(statistics.read().drop("last_request"), expected)


def test_single_day_backfill_preserves_other_days(spark, awkward_dir, root, tmp_path):
    day = date(2024, 11, 20)
    original_rows = collect_rows(mart_backfill(spark, awkward_dir, str(root)))
    assert any(row[0] == day for row in original_rows)
    no_searches_dir = write_tables(
        tmp_path / "in", samples.awkward() | {"staged_requested": []}
    )
    backfilled_df = mart_backfill(
        spark, no_searches_dir, str(root), first_day=day, last_day=day
    )
    assert_same_rows(backfilled_df, [row for row in original_rows if row[0] != day])


@pytest.mark.parametrize("hot_ids", [2, 10])
def test_top_k_candidates_avoid_text_group_cross_product_for_hot_ids(spark, hot_ids):
    rng = random.Random(hot_ids)
    text_counts = Counter(
        (n % hot_ids, str(int(5_000 ** rng.random()))) for n in range(4_000)
    )
    # "everywhere" is outside the top five for each ID but ranks first when summed across all IDs.
    for request_id in range(hot_ids):
        text_counts.update({(request_id, "everywhere"): 400, (request_id, None): 900})
        text_counts.update(
            {(request_id, f"only {request_id} {n}"): 401 for n in range(5)}
        )
    group_weights = {
        (request_id, group): rng.choice([1, 1, 2, 9])
        for group in range(100)
        for request_id in rng.sample(range(hot_ids), rng.randint(1, hot_ids))
    }
    non_hot_counts = Counter(
        (rng.randrange(110), str(rng.randrange(50))) for _ in range(300)
    )
    exact_counts = non_hot_counts.copy()
    for (request_id, group), weight in group_weights.items():
        exact_counts.update(
            {
                (group, t): weight * n
                for (r, t), n in text_counts.items()
                if r == request_id
            }
        )

    def create_weighted_df(counts, key_schema):
        return create_df(
            spark,
            [(*key, n) for key, n in counts.items()],
            f"{key_schema}, weight bigint",
        )

    def get_top_five(counts):
        ranked = sorted(
            (g, -n, text) for (g, text), n in counts.items() if text is not None
        )
        return [
            list(entries)[:5] for _, entries in groupby(ranked, lambda entry: entry[0])
        ]

    candidates = collect_rows(
        find_top_k_candidates(
            create_weighted_df(non_hot_counts, "g bigint, text string"),
            create_weighted_df(text_counts, "request_id bigint, text string"),
            create_weighted_df(group_weights, "request_id bigint, g bigint"),
            ["g"],
            5,
        )
    )
    assert get_top_five(
        {(group, text): n for group, text, n in candidates}
    ) == get_top_five(exact_counts)
    assert (
        len(candidates)
        < len(non_hot_counts) + 12 * len(group_weights)
        < len(exact_counts) / 10
    )
