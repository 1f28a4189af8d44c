"""Erase users who are no longer in the source from all stored tables, with an audit receipt."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.functions.columns import not_null, null_to_zero
from trendmart.operators.frames import union_all
from trendmart.operators.history import SNAPSHOT, SnapshotCalendar
from trendmart.operators.searches import distinct_non_null
from trendmart.operators.skew import skew_join
from trendmart.scratch import materialize, materialize_and_count, resolve_output_folder
from trendmart.session import run_concurrently
from trendmart.sources.tables import STAGED_DAY, read_table
from trendmart.sources.warehouse import LOAD_COLUMN, Warehouse

USER_TABLE = "staging.past_users"
RESIDENCE_TABLES = ("staging.past_lives_in", "staging.staged_lives_in")
REQUEST_TABLE = "staging.staged_requested"
ERASURE_TABLES = (*RESIDENCE_TABLES, REQUEST_TABLE, USER_TABLE)
RECEIPT_TABLE = "audit.Erasure_Receipts"


def find_departed_users(past_users: DataFrame, current_users: DataFrame) -> DataFrame:
    """Return ``user_id, last_seen`` for users in earlier exports but not in the current one."""
    last_seen_by_user = (
        past_users.filter(not_null("user_id"))
        .groupBy("user_id")
        .agg(F.max(SNAPSHOT).alias("last_seen"))
    )
    return last_seen_by_user.join(
        distinct_non_null(current_users, "user_id"), "user_id", "left_anti"
    )


def locate_user_rows(
    warehouse: Warehouse, tables: Sequence[str], users: DataFrame
) -> DataFrame:
    """Count the given users' rows per table and load, as ``user_id, table, load, rows``."""
    all_rows = union_all(
        warehouse.read_all(name).select(
            "user_id", F.lit(name).alias("table"), LOAD_COLUMN
        )
        for name in tables
    )
    row_counts = all_rows.groupBy("user_id", "table", LOAD_COLUMN).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return row_counts.join(users, "user_id", "left_semi")


def erase_from_table(
    warehouse: Warehouse, table: str, users: DataFrame, row_counts: DataFrame
) -> None:
    """Rewrite the affected loads without the users' rows, only if the row counts reconcile."""
    deletes_by_load = dict(
        row_counts.filter(F.col("table") == table)
        .groupBy(LOAD_COLUMN)
        .agg(F.sum("rows"))
        .collect()
    )
    if not deletes_by_load:
        return
    affected_df = warehouse.read_all(table).filter(
        F.col(LOAD_COLUMN).isin(list(deletes_by_load))
    )
    retained_df, retained_count = materialize_and_count(
        skew_join(affected_df, users.select("user_id"), "user_id", "left_anti")
    )
    if retained_count + sum(deletes_by_load.values()) != affected_df.count():
        raise RuntimeError(
            f"Kept and deleted rows of {table} do not add up; the table was left as it is"
        )
    warehouse.replace_loads(table, retained_df, deletes_by_load)


def erase_departed(warehouse: Warehouse, current_users: DataFrame) -> DataFrame:
    """Erase departed users from the warehouse copies and return the audit receipt."""
    departed_users = materialize(
        find_departed_users(warehouse.read_all(USER_TABLE), current_users)
    )
    row_counts = materialize(
        locate_user_rows(warehouse, ERASURE_TABLES, departed_users)
    )
    # Process the user table last, so a retry after a failure can still identify departed users.
    run_concurrently(
        warehouse.spark,
        lambda table: erase_from_table(warehouse, table, departed_users, row_counts),
        ERASURE_TABLES[:-1],
    )
    erase_from_table(warehouse, USER_TABLE, departed_users, row_counts)

    def sum_row_counts(*tables: str) -> Column:
        return null_to_zero(F.sum(F.when(F.col("table").isin(*tables), F.col("rows"))))

    remaining = locate_user_rows(warehouse, ERASURE_TABLES, departed_users).withColumn(
        "table", F.lit("remaining")
    )
    audit_counts = (
        row_counts.unionByName(remaining)
        .groupBy("user_id")
        .agg(
            sum_row_counts(USER_TABLE).alias("user_rows"),
            sum_row_counts(*RESIDENCE_TABLES).alias("residence_rows"),
            sum_row_counts(REQUEST_TABLE).alias("request_rows"),
            sum_row_counts("remaining").alias("rows_left"),
        )
    )
    return departed_users.join(audit_counts, "user_id")


def erase_departed_users(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    snapshot_date: date = STAGED_DAY,
) -> DataFrame:
    """Delete users who are in past exports but not the staged one, and write an audit receipt.

    The four tables that reference users are copied into the warehouse and the deletes are applied
    there; the inputs are not modified.
    """
    warehouse = Warehouse(resolve_output_folder(spark, output_root))

    def copy_to_warehouse(table: str) -> None:
        df = read_table(spark, data_dir, table.removeprefix("staging."))
        if SNAPSHOT in df.columns:
            warehouse.replace_loads(
                table,
                df.withColumn(LOAD_COLUMN, F.col(SNAPSHOT)),
                SnapshotCalendar.of(df).days,
            )
        else:
            warehouse.replace(table, df, snapshot_date)

    run_concurrently(spark, copy_to_warehouse, ERASURE_TABLES)
    receipt = erase_departed(warehouse, read_table(spark, data_dir, "staged_users"))
    return warehouse.publish(RECEIPT_TABLE, receipt, snapshot_date)
