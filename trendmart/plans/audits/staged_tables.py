"""Audits of typed staged tables: foreign keys, duplicate keys, column profiles and late data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from trendmart.functions.columns import (
    concat_matching_labels,
    any_of,
    as_text,
    not_null,
    null_to_zero,
)
from trendmart.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_seconds,
    floor_div,
)
from trendmart.operators.frames import union_all, values_frame
from trendmart.operators.ordering import with_running_max
from trendmart.operators.searches import count_searches, distinct_non_null
from trendmart.operators.skew import skew_join
from trendmart.sources.tables import STAGED_SCHEMAS, read_table, read_tables

# Maps each relation to its child table, parent table and join key.
FOREIGN_KEYS = {
    "requested_user": ("staged_requested", "staged_users", "user_id"),
    "lives_user": ("staged_lives_in", "staged_users", "user_id"),
    "lives_region": ("staged_lives_in", "staged_regions", "region_id"),
    "contains_trend": ("staged_contains", "staged_trends", "trend_id"),
}
ENTITIES = {
    "Region": ("staged_regions", "region_id"),
    "Trend": ("staged_trends", "trend_id"),
    "User": ("staged_users", "user_id"),
    "Request": ("staged_requested", "request_id"),
}


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return ``missing_id, row_count`` for non-null foreign keys missing from ``parent_df``."""
    orphans = _count_rows_per_id(child_df, key).join(
        distinct_non_null(parent_df, key), key, "left_anti"
    )
    return orphans.withColumnRenamed(key, "missing_id")


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the user, region and trend ids that are referenced by ties but do not exist.

    The load does not enforce referential integrity, and the mart silently drops orphan rows.
    """
    return union_all(
        find_orphan_keys(
            *read_tables(spark, data_dir, child_table, parent_table), key
        ).select(F.lit(name).alias("relation"), "*")
        for name, (child_table, parent_table, key) in FOREIGN_KEYS.items()
    )


def find_key_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Return ``id, row_count, version_count, conflicting_columns`` for each duplicate key.

    Duplicate keys are found from the key column alone, so that only their rows are compared across
    all columns.
    """

    def has_multiple_values(name: str) -> Column:
        return (F.min(name) != F.max(name)) | (
            F.bool_or(F.isnull(name)) & F.bool_or(F.isnotnull(name))
        )

    duplicate_keys = (
        _count_rows_per_id(df, key).filter(F.col("row_count") > 1).select(key)
    )
    versions = (
        skew_join(df, duplicate_keys, key, "left_semi").groupBy(*df.columns).count()
    )
    conflicts = {
        name: has_multiple_values(name) for name in sorted(df.columns) if name != key
    }
    return versions.groupBy(F.col(key).alias("id")).agg(
        F.sum("count").alias("row_count"),
        F.count(F.lit(1)).alias("version_count"),
        concat_matching_labels(conflicts).alias("conflicting_columns"),
    )


def key_conflict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate anchor ids, distinguishing exact duplicates from conflicting rows."""
    return union_all(
        find_key_conflicts(read_table(spark, data_dir, table), key).select(
            F.lit(entity).alias("entity"), "*"
        )
        for entity, (table, key) in ENTITIES.items()
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the exact null count, cardinality, range and mode of every column in ``tables``.

    All cells are counted in one shuffle. Each unpivoted cell has one slot per data type and
    populates only the slot for its own type, which preserves each column's native sort order.
    """
    types = dict.fromkeys(
        field.dataType for df in tables.values() for field in df.schema
    )
    slots = {f"slot_{index}": data_type for index, data_type in enumerate(types)}
    group_keys = ["table_name", "column_name"]

    def build_cell(table: str, field: StructField) -> Column:
        values = [
            (
                F.col(field.name).alias(slot)
                if field.dataType == data_type
                else F.lit(None).cast(data_type).alias(slot)
            )
            for slot, data_type in slots.items()
        ]
        return F.struct(
            F.lit(table).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            *values,
        )

    def format_value(value: Column) -> Column:
        return F.coalesce(
            *(as_text(value[slot], data_type) for slot, data_type in slots.items())
        )

    cells = union_all(
        df.select(F.inline(F.array(*(build_cell(name, field) for field in df.schema))))
        for name, df in tables.items()
    )
    count = F.col("count")
    has_value = any_of(F.isnotnull(slot) for slot in slots)
    profiles = (
        cells.groupBy(*cells.columns)
        .count()
        .groupBy(*group_keys)
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(~has_value, count)).alias("null_count"),
            F.count_if(has_value).alias("distinct_count"),
            format_value(F.min(F.when(has_value, F.struct(*slots)))).alias("min_value"),
            format_value(F.max(F.when(has_value, F.struct(*slots)))).alias("max_value"),
            format_value(F.min(F.when(has_value, F.struct(-count, *slots)))).alias(
                "top_value"
            ),
            F.max(F.when(has_value, count)).alias("top_count"),
        )
    )
    names = [
        (name, column_name) for name, df in tables.items() for column_name in df.columns
    ]
    all_columns = values_frame(
        cells.sparkSession, names, "table_name string, column_name string"
    )
    return all_columns.join(profiles, group_keys, "left").fillna(0)


def staged_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every staged column to detect nulls, outliers and hot keys before joining."""
    return profile_columns(
        {name: read_table(spark, data_dir, name) for name in STAGED_SCHEMAS}
    )


def lateness_by_day(searches: DataFrame) -> DataFrame:
    """Summarize per day how far searches lag behind the maximum event time seen so far.

    Request ids define the arrival order. Rows that share an id are ordered by ascending event time,
    so they are never late relative to each other.
    """
    valid_df = searches.filter(not_null("request_id", "request_date"))
    arrivals = count_searches(
        valid_df, "request_id", epoch_seconds("request_date").alias("second")
    )
    running_max_df = with_running_max(
        arrivals, "newest", "second", order=["request_id", "second"]
    )
    lateness = F.col("newest") - F.col("second")
    count = F.col("search_count")
    day = F.date_from_unix_date(floor_div(F.col("second"), SECONDS_PER_DAY).cast("int"))
    return running_max_df.groupBy(day.alias("request_day")).agg(
        F.sum(count).alias("search_count"),
        null_to_zero(F.sum(F.when(lateness > SECONDS_PER_HOUR, count))).alias(
            "late_hour_count"
        ),
        null_to_zero(F.sum(F.when(lateness > SECONDS_PER_DAY, count))).alias(
            "late_day_count"
        ),
        F.max(lateness).alias("max_late_seconds"),
    )


def late_request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late searches arrive, to size the lookback window of a refresh."""
    return lateness_by_day(read_table(spark, data_dir, "staged_requested"))


def _count_rows_per_id(df: DataFrame, key: str) -> DataFrame:
    return (
        df.filter(not_null(key)).groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    )
