"""Individual extract and load steps that can be run and inspected in isolation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.functions.columns import as_text, encode
from trendmart.functions.times import midnight
from trendmart.model import MODEL, Dataset
from trendmart.operators.anchor import decompose, to_long_format, add_load_date
from trendmart.operators.frames import union_all
from trendmart.operators.graph import scan_dataset
from trendmart.operators.screening import (
    RAW_RECORD,
    REJECT_REASON,
    validate_raw_records,
)
from trendmart.plans.etl.extract import stack_datasets
from trendmart.plans.etl.load import read_valid_staged
from trendmart.scratch import resolve_output_folder
from trendmart.session import run_concurrently
from trendmart.sources.csv_snapshots import CsvSnapshot
from trendmart.sources.tables import STAGED_DAY, read_staged, read_tables


def graph_node_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Region, Trend and User nodes with their declared properties."""
    return _scan(spark, data_dir, "Region", "Trend", "User")


def graph_edge_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed LIVES_IN and CONTAINS edges with their endpoint properties."""
    return _scan(spark, data_dir, "LIVES_IN", "CONTAINS")


def graph_event_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed REQUESTED edges, one per search, with the edge id and timestamp."""
    return _scan(spark, data_dir, "REQUESTED").drop("dataset")


def typed_attributes(
    spark: SparkSession, data_dir: str, dataset: str = "User"
) -> DataFrame:
    """Parse a graph dataset to its declared types and add each row's validation result."""
    spec = MODEL.datasets[dataset]
    records = scan_dataset(
        *read_tables(spark, data_dir, "graph_nodes", "graph_edges"), spec
    )
    return validate_raw_records(records, spec).drop(RAW_RECORD)


def snapshot_write(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    snapshot_date: date = STAGED_DAY,
) -> DataFrame:
    """Archive the staged tables as a CSV snapshot and return total and valid record counts."""
    snapshot = CsvSnapshot(resolve_output_folder(spark, output_root), snapshot_date)

    def archive_dataset(dataset: Dataset) -> DataFrame:
        staged = read_staged(spark, data_dir, dataset)
        records = staged.select(
            *(as_text(field.name, field.dataType) for field in staged.schema)
        )
        snapshot.write(dataset, records.toDF(*dataset.header))
        return validate_raw_records(snapshot.read(dataset), dataset).select(
            F.lit(dataset.name).alias("dataset"),
            F.count(F.lit(1)).alias("record_count"),
            F.count_if(F.col(REJECT_REASON).isNull()).alias("loadable_count"),
        )

    return union_all(run_concurrently(spark, archive_dataset, MODEL.datasets.values()))


def project_rename(
    spark: SparkSession, data_dir: str, table: str = "Request_Date"
) -> DataFrame:
    """Select and rename a warehouse table's columns per the model, without adding the load date."""
    return _tables(spark, data_dir, [table])[table]


def encode_knots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gender and status label in the snapshot with its code (if any) and row count."""
    return union_all(
        read_staged(spark, data_dir, dataset)
        .groupBy(F.col(field.column).alias("label"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            F.lit(field.column).alias("knot"),
            "label",
            encode("label", field.codes).alias("code"),
            "row_count",
        )
        for dataset in MODEL.datasets.values()
        for field in dataset.fields_of_kind("code")
    )


def anchor_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows the load would write to the User anchor and its four attribute tables."""
    return _dry_run(spark, data_dir, "User")


def anchor_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows the load would write to Request, its two attributes and Requested."""
    return _dry_run(spark, data_dir, "REQUESTED")


def tie_lives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows the load would write to the Lives tie."""
    return add_load_date(project_rename(spark, data_dir, "Lives"), midnight(STAGED_DAY))


def _scan(spark: SparkSession, data_dir: str, *datasets: str) -> DataFrame:
    nodes, edges = read_tables(spark, data_dir, "graph_nodes", "graph_edges")
    return stack_datasets(
        {name: scan_dataset(nodes, edges, MODEL.datasets[name]) for name in datasets}
    )


def _tables(
    spark: SparkSession, data_dir: str, table_names: list[str]
) -> dict[str, DataFrame]:
    return decompose(read_valid_staged(spark, data_dir, table_names), table_names)


def _dry_run(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    tables = _tables(
        spark,
        data_dir,
        [name for name, table in MODEL.tables.items() if table.dataset.name == dataset],
    )
    return to_long_format(
        {name: add_load_date(df, midnight(STAGED_DAY)) for name, df in tables.items()}
    )
