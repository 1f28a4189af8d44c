"""Readers for input tables: Parquet files or folders named ``<table>.parquet`` in a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trendmart.model import MODEL, Dataset
from trendmart.storage import StoragePath

# The inputs do not include an export date, so jobs take the date as a parameter with these
# defaults.
STAGED_DAY = date(2025, 1, 1)
GRAPH_DAY = date(2025, 1, 8)

STAGED_SCHEMAS = {
    dataset.staged_table: dataset.schema for dataset in MODEL.datasets.values()
}
SCHEMAS = STAGED_SCHEMAS | {
    "past_users": f"{STAGED_SCHEMAS['staged_users']}, snapshot_date date",
    "past_lives_in": f"{STAGED_SCHEMAS['staged_lives_in']}, snapshot_date date",
    "past_contains": f"{STAGED_SCHEMAS['staged_contains']}, snapshot_date date",
    "csv_records": "bucket_name string, object_name string, record_no bigint, csv_text string",
    "graph_nodes": "node_id bigint, node_labels array<string>, props map<string,string>",
    "graph_edges": (
        "edge_id bigint, src bigint, dst bigint, edge_type string, props map<string,string>"
    ),
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a table, using its declared schema if it has one.

    Raises an error with the table name if the table is missing.
    """
    path = (StoragePath(spark, data_dir) / f"{name}.parquet").require(f"Table {name}")
    return spark.read.load(
        str(path), format="parquet", schema=schema or SCHEMAS.get(name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_staged(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read the typed, staged table of a dataset."""
    return read_table(spark, data_dir, dataset.staged_table, dataset.schema)
