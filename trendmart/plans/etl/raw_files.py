"""Load data from the raw CSV records table, which holds one bucket of files per day."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.functions.people import gender_code
from trendmart.model import MODEL, Dataset, Model
from trendmart.operators.frames import union_all, values_frame
from trendmart.operators.screening import REJECT_REASON, rejected, validate_raw_records
from trendmart.plans.etl.load import (
    QUARANTINE_TABLE,
    anchor_table,
    build_load_outputs,
    validate_and_materialize,
)
from trendmart.scratch import materialize, resolve_output_folder
from trendmart.session import run_concurrently
from trendmart.sources.csv_records import (
    LINEAGE_COLUMNS,
    dataset_from_object_name,
    read_dataset,
    read_headers,
    select_files,
)
from trendmart.sources.tables import read_table
from trendmart.sources.warehouse import LOAD_COLUMN, Warehouse

log = logging.getLogger(__name__)


def find_missing_datasets(
    records: DataFrame, model: Model = MODEL
) -> dict[str, list[str]]:
    """Map each daily bucket to the datasets that have no file in it."""
    present = records.select(
        "bucket_name", dataset_from_object_name(model).alias("dataset")
    ).distinct()
    inventory = present.groupBy("bucket_name").agg(F.collect_set("dataset")).collect()
    return {
        bucket: [name for name in model.datasets if name not in found]
        for bucket, found in sorted(inventory)
    }


def find_complete_buckets(records: DataFrame, buckets: Sequence[str] = ()) -> list[str]:
    """Return the buckets that contain every dataset, and log a warning for the others.

    If ``buckets`` is given, only those are checked.
    """
    if buckets:
        records = records.filter(F.col("bucket_name").isin(*buckets))
    missing_by_bucket = find_missing_datasets(records)
    if unknown := sorted(set(buckets) - set(missing_by_bucket)):
        raise FileNotFoundError(f"Bucket {', '.join(unknown)} is missing")
    return _filter_complete_buckets(missing_by_bucket)


def load_buckets(
    warehouse: Warehouse, records: DataFrame, load_time: datetime, model: Model = MODEL
) -> dict[str, list[str]]:
    """Load each complete bucket as its own snapshot, all in one pass.

    Returns the missing datasets for each bucket.
    """
    missing_by_bucket = find_missing_datasets(records, model)
    complete_buckets = _filter_complete_buckets(missing_by_bucket)
    loadable = records.filter(F.col("bucket_name").isin(complete_buckets))
    headers = materialize(read_headers(loadable))
    raw_dfs = {
        name: read_dataset(loadable, dataset, headers=headers)
        for name, dataset in model.datasets.items()
    }
    outputs = build_load_outputs(
        validate_and_materialize(warehouse.spark, raw_dfs, model),
        model.tables,
        load_time,
        model,
        ["bucket_name"],
    )

    def write_table(table: str) -> None:
        df = outputs[table].withColumn(LOAD_COLUMN, F.col("bucket_name"))
        warehouse.replace_loads(
            table,
            df if table == QUARANTINE_TABLE else df.drop("bucket_name"),
            complete_buckets,
        )

    run_concurrently(warehouse.spark, write_table, outputs)
    return missing_by_bucket


def load_csv_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    bucket: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Load each bucket with all six datasets, or only ``bucket``, and return table row counts.

    Invalid records go to the quarantine table, which is also counted. Incomplete buckets are
    skipped with a warning.
    """
    warehouse = Warehouse(resolve_output_folder(spark, output_root))
    records = select_files(read_table(spark, data_dir, "csv_records"), bucket)
    missing_by_bucket = load_buckets(warehouse, records, load_time or datetime.now(UTC))
    loaded_buckets = [
        name for name, missing in missing_by_bucket.items() if not missing
    ]

    tables = {name: anchor_table(name) for name in MODEL.tables} | {
        "Quarantine": QUARANTINE_TABLE
    }
    row_markers = [
        warehouse.read_all(table).select(
            LOAD_COLUMN, F.lit(name).alias("table_name"), F.lit(1).alias("rows")
        )
        for name, table in tables.items()
    ]
    zero_counts = values_frame(
        spark,
        product(loaded_buckets, tables, [0]),
        f"{LOAD_COLUMN} string, table_name string, rows int",
    )
    counts = union_all([*row_markers, zero_counts]).filter(
        F.col(LOAD_COLUMN).isin(loaded_buckets)
    )
    return counts.groupBy(F.col(LOAD_COLUMN).alias("bucket_name"), "table_name").agg(
        F.sum("rows").alias("row_count")
    )


def read_user_files(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    bucket: str | None = None,
    file: str | None = None,
) -> DataFrame:
    """Read raw user files by column name into typed rows, with gender encoded.

    Invalid records are returned with their lineage and a ``reject_reason``, and their raw text is
    quarantined.
    """
    records = select_files(read_table(spark, data_dir, "csv_records"), bucket, file)
    columns = {
        name: F.col(name) for name in ("user_id", "username", "birthdate", "reg_date")
    }
    columns["gender_id"] = gender_code("gender")
    dataset = MODEL.datasets["User"]
    load_id = " ".join(filter(None, [bucket, file or dataset.file_prefix]))
    return _parse_and_quarantine(
        read_dataset(records, dataset), dataset, columns, output_root, load_id
    )


def read_request_chunks(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    prefix: str = "REQUESTED_",
) -> DataFrame:
    """Read all files whose names start with ``prefix`` into one typed DataFrame of searches.

    Invalid records are returned with their lineage and a ``reject_reason``, and their raw text is
    quarantined.
    """
    dataset = MODEL.datasets["REQUESTED"]
    records = read_dataset(read_table(spark, data_dir, "csv_records"), dataset, prefix)
    return _parse_and_quarantine(
        records,
        dataset,
        {name: F.col(name) for name in dataset.columns},
        output_root,
        prefix,
    )


def _filter_complete_buckets(missing_by_bucket: dict[str, list[str]]) -> list[str]:
    for bucket, missing in missing_by_bucket.items():
        if missing:
            log.warning(
                "Skipping bucket %s, which lacks %s", bucket, ", ".join(missing)
            )
    return [bucket for bucket, missing in missing_by_bucket.items() if not missing]


def _parse_and_quarantine(
    records: DataFrame,
    dataset: Dataset,
    columns: dict[str, Column],
    output_root: str | None,
    load_id: str,
) -> DataFrame:
    """Parse records and quarantine the invalid ones under ``load_id``.

    Returns all records, with ``columns`` set to null for the invalid ones.
    """
    validated = materialize(validate_raw_records(records, dataset))
    warehouse = Warehouse(resolve_output_folder(records.sparkSession, output_root))
    warehouse.replace(
        "quarantine.Unreadable_Records",
        rejected(validated, dataset),
        load_id or dataset.name,
    )
    value_cols = [
        F.when(F.col(REJECT_REASON).isNull(), value).alias(name)
        for name, value in columns.items()
    ]
    return validated.select(*LINEAGE_COLUMNS, *value_cols, REJECT_REASON)
