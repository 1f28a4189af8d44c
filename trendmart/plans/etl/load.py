"""Load one snapshot into the anchor model's tables and quarantine the rejected rows."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.functions.times import midnight
from trendmart.model import MODEL, Model
from trendmart.operators.anchor import (
    decompose,
    to_long_format,
    source_datasets,
    add_load_date,
)
from trendmart.operators.frames import union_all
from trendmart.operators.screening import (
    filter_valid_rows,
    rejected,
    validate_raw_records,
    validate_typed_rows,
)
from trendmart.scratch import materialize, resolve_output_folder
from trendmart.session import run_concurrently
from trendmart.sources.tables import STAGED_DAY, read_staged
from trendmart.sources.warehouse import Warehouse

QUARANTINE_TABLE = "quarantine.Rejected_Records"
# The join columns that the mart checks for hot keys.
JOIN_KEYS = {
    "anchor_model.Requested": ("user_id", "request_id"),
    "anchor_model.Contains": ("request_id",),
}


def anchor_table(name: str) -> str:
    """Return the fully qualified warehouse name of an anchor model table."""
    return f"anchor_model.{name}"


def validate_staged(
    spark: SparkSession, data_dir: str, tables: Iterable[str], model: Model = MODEL
) -> dict[str, DataFrame]:
    """Read and validate the staged source datasets of the given tables."""
    datasets = [model.datasets[name] for name in source_datasets(tables, model)]
    return {
        dataset.name: validate_typed_rows(
            read_staged(spark, data_dir, dataset), dataset
        )
        for dataset in datasets
    }


def read_valid_staged(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> dict[str, DataFrame]:
    """Read the valid rows from the staged source datasets of the given tables."""
    return {
        name: filter_valid_rows(df)
        for name, df in validate_staged(spark, data_dir, tables).items()
    }


def validate_and_materialize(
    spark: SparkSession, records: Mapping[str, DataFrame], model: Model = MODEL
) -> dict[str, DataFrame]:
    """Validate and materialize raw datasets to avoid reparsing the CSV for each table."""

    def parse(name: str) -> DataFrame:
        return materialize(validate_raw_records(records[name], model.datasets[name]))

    return dict(zip(records, run_concurrently(spark, parse, records)))


def build_load_outputs(
    validated: Mapping[str, DataFrame],
    tables: Iterable[str],
    load_time: datetime,
    model: Model = MODEL,
    passthrough_cols: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Build the given tables and the quarantine table with a load date, keyed by warehouse name."""
    anchor_dfs = decompose(
        {name: filter_valid_rows(df) for name, df in validated.items()},
        tables,
        model,
        passthrough_cols,
    )
    outputs = {anchor_table(name): df for name, df in anchor_dfs.items()}
    outputs[QUARANTINE_TABLE] = union_all(
        rejected(df, model.datasets[name]) for name, df in validated.items()
    )
    return {table: add_load_date(df, load_time) for table, df in outputs.items()}


def load_staged(
    warehouse: Warehouse,
    data_dir: str,
    snapshot_date: date,
    load_time: datetime | None = None,
    tables: Sequence[str] | None = None,
    model: Model = MODEL,
) -> None:
    """Load typed staged datasets as one snapshot into the given tables (all by default).

    ``load_time`` defaults to midnight on the snapshot date, so that reloads are idempotent.
    """
    tables = tables or list(model.tables)
    validated = validate_staged(warehouse.spark, data_dir, tables, model)
    outputs = build_load_outputs(
        validated, tables, load_time or midnight(snapshot_date), model
    )
    if len(validated) < len(model.datasets) and warehouse.has_load(
        QUARANTINE_TABLE, snapshot_date
    ):
        # Preserve the quarantined rows of datasets that this load does not read.
        retained_df = warehouse.read(QUARANTINE_TABLE, snapshot_date).filter(
            ~F.col("dataset").isin(*validated)
        )
        outputs[QUARANTINE_TABLE] = outputs[QUARANTINE_TABLE].unionByName(
            materialize(retained_df)
        )
    warehouse.replace_tables(outputs, snapshot_date, counted=JOIN_KEYS)


def read_anchor_tables(
    warehouse: Warehouse, snapshot_date: date, tables: Iterable[str]
) -> dict[str, DataFrame]:
    """Read one snapshot of the given anchor tables."""
    return {name: warehouse.read(anchor_table(name), snapshot_date) for name in tables}


def load_anchor_model(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    snapshot_date: date = STAGED_DAY,
    load_time: datetime | None = None,
    model: Model = MODEL,
) -> DataFrame:
    """Load the staged snapshot into the 16 anchor tables, and return every stored row.

    Rows with a null id or an unknown gender or status are quarantined. All others are stored,
    including duplicates. A reload overwrites only this snapshot.
    """
    warehouse = Warehouse(resolve_output_folder(spark, output_root))
    load_staged(warehouse, data_dir, snapshot_date, load_time, model=model)
    return to_long_format(read_anchor_tables(warehouse, snapshot_date, model.tables))


def resolve_contains_tie(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    snapshot_date: date = STAGED_DAY,
) -> DataFrame:
    """Join each trend to the searches for its listed texts, and write the Contains table.

    Texts must match exactly, and duplicates on either side fan out in the join.
    """
    datasets = read_valid_staged(spark, data_dir, ["Contains"])
    contains_df = add_load_date(
        decompose(datasets, ["Contains"])["Contains"], midnight(snapshot_date)
    )
    return Warehouse(resolve_output_folder(spark, output_root)).publish(
        anchor_table("Contains"), contains_df, snapshot_date
    )
