"""Tests for key counts collected at write time and reused by readers to detect hot keys."""

from datetime import date

import pytest

from tests.support import collect_rows
from trendmart.operators.key_counts import KeyCounts
from trendmart.operators.skew import HotKeys
from trendmart.sources.warehouse import Warehouse

DAY = date(2025, 1, 1)
TABLE = "staging.Keys"


def create_skewed_df(spark, num_rows, hot_key=7):
    """Create a DataFrame where a third of the keys are ``hot_key`` and another third are null."""
    key_expr = f"CASE id % 3 WHEN 0 THEN {hot_key} WHEN 1 THEN -id END AS key"
    return spark.range(num_rows).selectExpr("id", key_expr)


def collect_hot_keys(warehouse, column):
    df = warehouse.read(TABLE, DAY)
    counts = warehouse.key_counts(TABLE, DAY)[column]
    hot_df = df.filter(HotKeys(df, column, multiplies=True, counts=counts).is_hot)
    return {key for (key,) in collect_rows(hot_df.select(column).distinct())}


@pytest.mark.parametrize("rows", [0, 3_000, 1_500_000])
def test_write_time_hot_keys_match_sampled_hot_keys(spark, root, rows):
    warehouse = Warehouse(root)
    warehouse.replace(
        TABLE, create_skewed_df(spark, rows), DAY, counted=["id", "key", "absent"]
    )
    assert collect_hot_keys(warehouse, "key") == ({7, None} if rows else set())
    assert collect_hot_keys(warehouse, "id") == set()
    stored_counts = warehouse.key_counts(TABLE, DAY)["key"]
    sampled_counts = KeyCounts.sample(warehouse.read(TABLE, DAY), ["key"])
    assert stored_counts.total == rows
    for key, count in sampled_counts.frequent.items():
        assert stored_counts.frequent.get(key, 0) == pytest.approx(
            count, abs=rows / 100
        )


def test_key_counts_are_summed_across_parts(spark, root):
    warehouse = Warehouse(root)
    for part, key in [("a", 7), ("b", 8)]:
        warehouse.replace(
            TABLE, create_skewed_df(spark, 3_000, key), DAY, part, ["key"]
        )
    warehouse.seal(TABLE, DAY, ["a", "b", "absent"])
    assert warehouse.key_counts(TABLE, DAY)["key"].total == 6_000
    assert collect_hot_keys(warehouse, "key") == {7, 8, None}

    warehouse.replace(TABLE, create_skewed_df(spark, 30, 9), DAY, "uncounted")
    warehouse.seal(TABLE, DAY, ["a", "b", "uncounted"])
    assert warehouse.key_counts(TABLE, DAY) == {}


@pytest.mark.parametrize("change", [Warehouse.append, Warehouse.replace])
def test_key_counts_are_invalidated_when_data_changes(spark, root, change):
    warehouse = Warehouse(root)
    warehouse.replace(TABLE, create_skewed_df(spark, 30), DAY, counted=["key"])
    change(warehouse, TABLE, create_skewed_df(spark, 300, 8), DAY)
    assert warehouse.key_counts(TABLE, DAY) == {}
