"""Build SCD Type 2 history and change feeds from periodic full exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.functions.columns import as_text, not_null
from trendmart.functions.times import utc_midnight
from trendmart.operators.anchor import LOAD_DATE, decompose
from trendmart.operators.frames import first_per_group, min_row_per_key, union_all
from trendmart.operators.history import (
    SNAPSHOT,
    SnapshotCalendar,
    build_change_feed,
    extend_validity_periods,
    build_validity_periods,
)
from trendmart.operators.searches import USER_ATTRIBUTES, distinct_non_null
from trendmart.scratch import materialize, resolve_output_folder
from trendmart.session import run_concurrently
from trendmart.sources.tables import read_table
from trendmart.sources.versioned import VersionedTable
from trendmart.sources.warehouse import LOAD_COLUMN, Warehouse

ATTRIBUTE_TABLES = {
    "User_Username": "username",
    "User_Birthdate": "birthdate",
    "User_Regdate": "reg_date",
    "User_Gender": "gender_id",
}


def deduplicate_user_snapshots(users: DataFrame) -> DataFrame:
    """Return one row per user and snapshot, keeping the smallest whole row on conflict."""
    return min_row_per_key(
        users.filter(not_null("user_id")), ["user_id", SNAPSHOT], USER_ATTRIBUTES
    )


def update_history(
    table: VersionedTable,
    snapshots: DataFrame,
    columns: list[str],
    calendar: SnapshotCalendar,
) -> None:
    """Incrementally apply snapshots newer than the history table's latest batch.

    The initial load processes all snapshots in one batch.
    """
    if calendar.days and not table.batches():
        table.commit(
            calendar.latest, build_validity_periods(snapshots, columns, calendar)
        )
    for day in calendar.days:
        if str(day) > table.batches()[-1]:
            updated_history = extend_validity_periods(
                table.read(), snapshots.filter(F.col(SNAPSHOT) == day), columns, day
            )
            table.commit(day, updated_history, replacing=table.partitions())


def user_attribute_history(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Maintain a history table per user attribute; return validity periods with string values.

    A later run on the same ``output_root`` only adds new snapshots.
    """
    past_users = read_table(spark, data_dir, "past_users")
    calendar = SnapshotCalendar.of(past_users)
    snapshots = materialize(deduplicate_user_snapshots(past_users))
    folder = resolve_output_folder(spark, output_root) / "user_history"

    def update_attribute_history(attribute: str) -> DataFrame:
        data_type = past_users.schema[attribute].dataType
        columns_ddl = f"user_id bigint, {attribute} {data_type.simpleString()}"
        table = VersionedTable(
            folder / attribute, f"{columns_ddl}, valid_from date, valid_to date"
        )
        update_history(table, snapshots, ["user_id", attribute], calendar)
        value = as_text(attribute, data_type).alias("value")
        return table.read().select(
            "user_id",
            F.lit(attribute).alias("attribute"),
            value,
            "valid_from",
            "valid_to",
        )

    return union_all(run_concurrently(spark, update_attribute_history, USER_ATTRIBUTES))


def build_residence_periods(snapshots: DataFrame) -> DataFrame:
    """Return validity periods per user and region, marking closed ones as moved or vanished."""
    residences = distinct_non_null(snapshots, "user_id", "region_id", SNAPSHOT)
    periods = build_validity_periods(
        residences, ["user_id", "region_id"], SnapshotCalendar.of(snapshots)
    )
    users_with_residence = residences.select(
        "user_id", F.col(SNAPSHOT).alias("valid_to"), F.lit("moved").alias("end_reason")
    ).distinct()
    end_reason = F.when(
        not_null("valid_to"), F.coalesce("end_reason", F.lit("vanished"))
    )
    return periods.join(users_with_residence, ["user_id", "valid_to"], "left").select(
        *periods.columns, end_reason.alias("end_reason")
    )


def residence_history(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Collapse the residence exports into validity periods and publish them as a tie table."""
    history = build_residence_periods(read_table(spark, data_dir, "past_lives_in"))
    return Warehouse(resolve_output_folder(spark, output_root)).publish(
        "history.Lives", history
    )


def count_region_moves(residence_periods: DataFrame) -> DataFrame:
    """Count the users who moved, per snapshot, origin region and destination region."""
    departures = residence_periods.select(
        "user_id",
        F.col("valid_to").alias(SNAPSHOT),
        F.col("region_id").alias("from_region_id"),
    )
    arrivals = residence_periods.select(
        "user_id",
        F.col("valid_from").alias(SNAPSHOT),
        F.col("region_id").alias("to_region_id"),
    )
    moves = departures.join(arrivals, ["user_id", SNAPSHOT])
    return moves.groupBy(SNAPSHOT, "from_region_id", "to_region_id").agg(
        F.count(F.lit(1)).alias("user_count")
    )


def region_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who moved between regions, to explain shifts in regional metrics."""
    return count_region_moves(
        build_residence_periods(read_table(spark, data_dir, "past_lives_in"))
    )


def listing_history(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Collapse the listing exports into validity periods per trend and text, and publish them."""
    past_listings = read_table(spark, data_dir, "past_contains")
    distinct_listings = distinct_non_null(past_listings, "trend_id", "text", SNAPSHOT)
    history = build_validity_periods(
        distinct_listings, ["trend_id", "text"], SnapshotCalendar.of(past_listings)
    )
    return Warehouse(resolve_output_folder(spark, output_root)).publish(
        "history.Listings", history
    )


def user_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive inserts, updates and deletes from consecutive full user exports.

    Replaying the feed rebuilds every snapshot, so consumers need not compare exports themselves.
    """
    past_users = read_table(spark, data_dir, "past_users")
    return build_change_feed(
        deduplicate_user_snapshots(past_users),
        "user_id",
        USER_ATTRIBUTES,
        SnapshotCalendar.of(past_users),
    )


def store_user_snapshots(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Store user exports as an anchor and four attribute tables, one load per snapshot."""
    snapshot_dates = SnapshotCalendar.of(snapshots).days
    loads = snapshots.filter(not_null("user_id")).withColumns(
        {LOAD_DATE: utc_midnight(SNAPSHOT), LOAD_COLUMN: F.col(SNAPSHOT)}
    )
    tables = decompose(
        {"User": loads}, ["User", *ATTRIBUTE_TABLES], carry=[LOAD_DATE, LOAD_COLUMN]
    )
    run_concurrently(
        warehouse.spark,
        lambda name: warehouse.replace_loads(
            f"history.{name}", tables[name], snapshot_dates
        ),
        tables,
    )


def recompose_users(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return one wide row per user with each attribute's latest non-null value.

    Loads after ``as_of`` are not read.
    """

    def read_as_of(table: str) -> DataFrame:
        loads = warehouse.read_all(f"history.{table}").withColumn(
            SNAPSHOT, F.col(LOAD_COLUMN).cast("date")
        )
        return loads.filter(F.col(SNAPSHOT) <= as_of)

    users = (
        read_as_of("User")
        .groupBy("user_id")
        .agg(F.min(SNAPSHOT).alias("first_seen"), F.max(SNAPSHOT).alias("last_seen"))
    )
    for table, column in ATTRIBUTE_TABLES.items():
        latest_values = first_per_group(
            read_as_of(table).filter(not_null(column)),
            ["user_id"],
            [F.desc(SNAPSHOT), column],
        )
        users = users.join(latest_values.select("user_id", column), "user_id", "left")
    return users.select(
        "user_id", *ATTRIBUTE_TABLES.values(), "first_seen", "last_seen"
    )


def users_as_of(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    as_of: date = date(2024, 11, 20),
) -> DataFrame:
    """Store all user exports as attribute tables and return a point-in-time view for ``as_of``.

    Each attribute is resolved independently, so a later null does not override an earlier value.
    """
    warehouse = Warehouse(resolve_output_folder(spark, output_root))
    store_user_snapshots(warehouse, read_table(spark, data_dir, "past_users"))
    return recompose_users(warehouse, as_of)
