"""User search behaviour: sessions, next-search suggestions, retention and profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.functions.columns import not_null
from trendmart.functions.times import truncate_to_day, truncate_to_month
from trendmart.operators.frames import top_k_per_group, with_run_ids
from trendmart.operators.searches import (
    distinct_non_null,
    earliest_date_per_user,
    user_trend_counts,
)
from trendmart.operators.sequences import SESSION_GAP_MINUTES, sessions, transitions
from trendmart.scratch import materialize, resolve_output_folder
from trendmart.sources.tables import read_table, read_tables
from trendmart.sources.warehouse import Warehouse


def search_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Sessionize each user's searches, splitting on inactivity longer than ``gap_minutes``.

    Each session includes its first and last text, and its peak searches per minute for bot
    detection.
    """
    return sessions(read_table(spark, data_dir, "staged_requested"), gap_minutes)


def top_next_texts(searches: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most common follow-up searches for each text.

    Ranks by distinct users, then by transition count, so a single bot cannot dominate.
    """
    pairs = transitions(searches).groupBy("text", "next_text")
    pairs = materialize(
        pairs.agg(
            F.count(F.lit(1)).alias("transition_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )
    totals = pairs.groupBy("text").agg(F.sum("transition_count").alias("total"))
    sort_keys = [F.desc("user_count"), F.desc("transition_count"), "next_text"]
    ranked = top_k_per_group(pairs, ["text"], sort_keys, k, "next_rank").join(
        totals, "text"
    )
    share = (F.col("transition_count") / F.col("total")).alias("share")
    return ranked.select(
        "text", "next_rank", "next_text", "transition_count", "user_count", share
    )


def next_search_suggestions(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """For each search text, find the texts that users most often search next."""
    return top_next_texts(read_table(spark, data_dir, "staged_requested"), k)


def retention(searches: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the share of users who searched, by monthly registration cohort and month offset.

    Searches dated before a user's earliest registration are excluded.
    """
    user_cohorts = earliest_date_per_user(
        users.filter(not_null("reg_date")), "reg_date"
    ).withColumn("cohort_month", truncate_to_month("reg_date"))
    cohort_sizes = user_cohorts.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    user_months = searches.groupBy(
        "user_id", truncate_to_month("request_date").alias("month")
    ).agg(F.max(truncate_to_day("request_date")).alias("last_day"))
    active_months = user_months.join(user_cohorts, "user_id").filter(
        F.col("last_day") >= F.col("reg_date")
    )
    month_offset = (
        (F.year("month") - F.year("cohort_month")) * 12
        + F.month("month")
        - F.month("cohort_month")
    )
    active_counts = active_months.groupBy(
        "cohort_month", month_offset.alias("month_offset")
    ).agg(F.count(F.lit(1)).alias("active_users"))
    retention_rate = (F.col("active_users") / F.col("cohort_size")).alias("retention")
    return active_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month", "month_offset", "cohort_size", "active_users", retention_rate
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly search retention for each registration cohort."""
    return retention(*read_tables(spark, data_dir, "staged_requested", "staged_users"))


def build_search_profiles(
    searches: DataFrame, listings: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute activity, longest daily streak and top trend per user, including inactive users."""
    search_volume = searches.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("search_count"),
        F.count_distinct("text").alias("text_count"),
    )
    dated_searches = searches.filter(not_null("request_date"))
    active_days = dated_searches.groupBy(
        "user_id", F.unix_date(truncate_to_day("request_date")).alias("day")
    ).agg(F.max("request_date").alias("last"))
    streaks = (
        with_run_ids(active_days, ["user_id"], "day")
        .groupBy("user_id", "run")
        .agg(F.count(F.lit(1)).alias("days"), F.max("last").alias("last"))
    )
    activity_stats = streaks.groupBy("user_id").agg(
        F.sum("days").cast("int").alias("active_days"),
        F.max("days").cast("int").alias("longest_streak"),
        F.max("last").alias("last_search"),
    )
    trend_stats = (
        user_trend_counts(searches, listings)
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("trend_count"),
            F.min_by("trend_id", F.struct(-F.col("search_count"), "trend_id")).alias(
                "top_trend_id"
            ),
        )
    )
    profiles = distinct_non_null(users, "user_id")
    for metrics in (search_volume, activity_stats, trend_stats):
        profiles = profiles.join(metrics, "user_id", "left")
    return profiles.fillna(
        0,
        ["search_count", "text_count", "active_days", "longest_streak", "trend_count"],
    )


def user_search_profiles(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Build and publish a per-user mart of search activity and most searched trend."""
    profiles = build_search_profiles(
        *read_tables(
            spark, data_dir, "staged_requested", "staged_contains", "staged_users"
        )
    )
    return Warehouse(resolve_output_folder(spark, output_root)).publish(
        "data_mart.User_Profiles", profiles
    )
