"""Tests for warehouse tables, versioned tables, SQL access and scratch storage."""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.samples import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, create_df, collect_rows
from trendmart.scratch import materialize, release
from trendmart.sources.sql_access import run_sql
from trendmart.sources.versioned import VersionedTable
from trendmart.sources.warehouse import Warehouse
from trendmart.storage import StoragePath

TABLE = "data_mart.Notes"
SCHEMA = "id bigint, text string"


@pytest.fixture
def notes(spark):
    return lambda *rows: create_df(spark, rows, SCHEMA)


def test_append_resolves_columns_by_name_and_keeps_duplicates(root, notes):
    warehouse = Warehouse(root)
    warehouse.append(TABLE, notes((1, "a")), "monday")
    warehouse.append(TABLE, notes((1, "a")).select("text", "id"), "monday")
    warehouse.append(TABLE, notes(), "tuesday")
    assert collect_rows(warehouse.read_all(TABLE)) == [(1, "a", "monday")] * 2
    assert warehouse.loads(TABLE) == ["monday"]

    with pytest.raises(ValueError, match=r"missing columns \['text'\]"):
        warehouse.append(TABLE, notes((1, "a")).drop("text"), "monday")
    with pytest.raises(ValueError, match=r"unknown columns \['extra'\]"):
        warehouse.append(TABLE, notes((1, "a")).withColumn("extra", F.lit(1)), "monday")


def test_prevents_path_traversal_in_load_and_table_names(root, notes):
    warehouse = Warehouse(root)
    load_name = "../..: 50%"
    warehouse.replace(TABLE, notes((1, "old")), load_name)
    warehouse.replace_loads(
        TABLE, notes((2, "new")).withColumn("load", F.lit(load_name)), [load_name]
    )
    assert warehouse.loads(TABLE) == [load_name]
    assert collect_rows(warehouse.read(TABLE, load_name)) == [(2, "new")]
    with pytest.raises(ValueError):
        warehouse.location("../other.Table")


def test_sql_binds_parameters_and_reads_only_requested_load(root, notes, tmp_path):
    warehouse = Warehouse(root)
    warehouse.replace(TABLE, notes(*enumerate(EDGE_CASE_TEXTS)), "monday")
    warehouse.replace(TABLE, notes((99, "o'k")), "tuesday")
    sql_file = tmp_path / "query.sql"
    sql_file.write_text(f"SELECT id FROM {TABLE} WHERE text = :text")
    assert collect_rows(
        run_sql(warehouse, "monday", str(sql_file), {"text": "o'k"})
    ) == [(0,)]
    assert collect_rows(
        run_sql(warehouse, "tuesday", sql_file.read_text(), {"text": "o'k"})
    ) == [(99,)]
    assert (
        collect_rows(run_sql(warehouse, "monday", str(sql_file), {"text": "' OR ''='"}))
        == []
    )
    with pytest.raises(FileNotFoundError, match="friday"):
        run_sql(warehouse, "friday", str(sql_file))


def test_sql_resolves_relative_warehouse_path(spark, notes, tmp_path):
    warehouse = Warehouse(StoragePath(spark, os.path.relpath(tmp_path / "two words")))
    warehouse.replace(TABLE, notes((1, "a")), "monday")
    assert collect_rows(run_sql(warehouse, "monday", f"SELECT * FROM {TABLE}")) == [
        (1, "a")
    ]


def test_sql_isolates_tables_between_warehouses(root, notes):
    first = Warehouse(root / "first")
    second = Warehouse(root / "second")
    first.replace(TABLE, notes((1, "a")), "monday")
    second.replace("data_mart.Other", notes(), "monday")
    run_sql(first, "monday", f"SELECT * FROM {TABLE}")
    with pytest.raises(AnalysisException):
        run_sql(second, "monday", f"SELECT * FROM {TABLE}")
    assert first.read(TABLE, "monday").count() == 1


def test_failed_commit_preserves_previous_version(root, notes):
    table = VersionedTable(root, SCHEMA)
    table.commit("first", notes((1, "a"), (2, "b")))
    failing_df = table.read().withColumn(
        "text", F.when(F.col("id") == 2, F.raise_error("disk full")).otherwise("new")
    )
    with pytest.raises(Exception, match="disk full"):
        table.commit("second", failing_df, replacing=table.partitions())
    assert table.batches() == ["first"]
    assert_same_rows(VersionedTable(root, SCHEMA).read(), [(1, "a"), (2, "b")])


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, root):
    schema = "day date, n bigint"
    monday = date(2024, 1, 1)
    tuesday = date(2024, 1, 2)
    table = VersionedTable(root, schema, F.col("day"))
    table.commit(
        "first", create_df(spark, [(monday, 1), (tuesday, 1), (None, 1)], schema)
    )
    for _ in range(2):
        changes_df = create_df(spark, [(tuesday, 5), (None, 2)], schema)
        table.merge(
            "second",
            changes_df,
            lambda old_df, new_df: old_df.union(new_df)
            .groupBy("day")
            .agg(F.sum("n").alias("n")),
        )
    assert_same_rows(table.read(), [(monday, 1), (tuesday, 6), (None, 3)])
    assert [folder.name for folder in table.superseded_folders()] == [
        "part=2024-01-02",
        "part=none",
    ]


def test_many_small_appends_are_compacted(root, notes):
    table = VersionedTable(root, SCHEMA)
    for batch_id in [0, 1, 2, 2]:
        table.append(batch_id, notes((batch_id, "a")), max_folders=2)
    assert_same_rows(table.read(), [(0, "a"), (1, "a"), (2, "a")])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(file.removeprefix("file:")).is_relative_to(
        checkpoint_dir.removeprefix("file:")
    )


def test_release_deletes_files_only_for_materialized_dataframe(spark):
    materialized_df = materialize(spark.range(1, numPartitions=1))
    file = Path(materialized_df.inputFiles()[0].removeprefix("file:"))
    release(spark.read.parquet(str(file.parent)))
    assert file.exists()
    release(materialized_df)
    assert not file.exists()
