"""Test that skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows
from trendmart.operators.frames import top_k_per_group
from trendmart.operators.ordering import number_rows, with_running_max
from trendmart.operators.skew import HotKeys, many_to_many_join, skew_join
from trendmart.plan_facts import has_repeatable_order
from trendmart.scratch import materialize

pytestmark = pytest.mark.usefixtures("at_scale")
ROWS = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the keys are 7 and another third are null."""
    return materialize(
        spark.range(ROWS).selectExpr(
            "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
        )
    )


def largest_task_share(df):
    partition_sizes = df.rdd.mapPartitions(
        lambda partition: [sum(1 for _ in partition)]
    ).collect()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(200).selectExpr("int(id % 100) AS key", "id AS value")
    assert HotKeys(skewed, "key")
    assert_same_rows(
        skew_join(skewed, lookup_df, "key", how), skewed.join(lookup_df, "key", how)
    )


def test_struct_join_key_allows_mismatched_field_nullability(spark):
    df = spark.range(ROWS).selectExpr("struct(7L AS id) AS key")
    lookup_df = materialize(spark.range(10).selectExpr("struct(id) AS key"))
    assert skew_join(df, lookup_df, "key").count() == ROWS


def test_skew_join_distributes_duplicate_rows(spark, skewed):
    lookup_df = spark.range(ROWS).selectExpr("id AS key", "-id AS value")
    assert (
        largest_task_share(skewed.select("key").join(lookup_df, "key", "left")) > 0.33
    )
    assert (
        largest_task_share(skew_join(skewed.select("key"), lookup_df, "key", "left"))
        < 0.3
    )
    assert largest_task_share(skew_join(skewed, lookup_df, "key", "left")) < 0.2


def test_skew_join_distributes_duplicates_from_single_file(spark):
    duplicates_df = materialize(
        spark.range(ROWS, numPartitions=1).selectExpr("7L AS key")
    )
    lookup_df = spark.range(ROWS).selectExpr("id AS key")
    assert largest_task_share(skew_join(duplicates_df, lookup_df, "key")) < 0.3


def test_row_order_is_deterministic_only_before_shuffle(skewed):
    assert has_repeatable_order(skewed.filter("id > 5").select("key"))
    assert not has_repeatable_order(skewed.repartition("id").select("key"))
    assert not has_repeatable_order(skewed.groupBy("key").count())


def test_many_to_many_join_handles_skew_on_either_side(spark, skewed):
    uniform_df = materialize(
        spark.range(2 * ROWS).selectExpr("id DIV 2 AS key", "id AS value")
    )
    for left_df, right_df in [(uniform_df, skewed), (skewed, uniform_df)]:
        joined_df = many_to_many_join(left_df, right_df, ["key"])
        assert_same_rows(joined_df, left_df.join(right_df, "key"))
        assert largest_task_share(joined_df) < 0.25


def test_uniform_distribution_has_no_hot_keys(skewed):
    assert not HotKeys(skewed, "id")


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    plan = (
        top_k_per_group(skewed, ["key"], ["id"], 5, "rank")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "row_number(), 5, Partial" in plan.split("Exchange")[1]


def test_row_numbers_are_consecutive_across_partitions(skewed):
    numbered_df, row_count = number_rows(
        skewed.selectExpr("string(id) AS text"), "n", order=["text"], start=5
    )
    assert row_count == ROWS
    assert_same_rows(
        numbered_df.select("n", "text"),
        enumerate(sorted(map(str, range(ROWS))), start=5),
    )


def test_running_max_propagates_across_partitions(skewed):
    values_df = skewed.withColumn(
        "value", F.when(F.col("id") == 10, 20_000).otherwise(F.col("id") - 5)
    )
    running_max = dict(
        collect_rows(
            with_running_max(values_df, "peak", "value", ["id"]).select("id", "peak")
        )
    )
    assert running_max == {
        n: n - 5 if n < 10 else max(n - 5, 20_000) for n in range(ROWS)
    }
