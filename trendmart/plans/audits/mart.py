"""Audits of the mart's counts: dropped searches, double counting and bot traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.functions.columns import (
    encode,
    first_matching_label,
    not_null,
    null_to_zero,
)
from trendmart.functions.people import gender_code
from trendmart.model import MODEL
from trendmart.operators import mart
from trendmart.operators.bags import WEIGHT
from trendmart.operators.searches import distinct_non_null, user_trend_counts
from trendmart.operators.sequences import sessions
from trendmart.operators.skew import skew_join
from trendmart.plans.marts.trends import staged_mart
from trendmart.sources.tables import STAGED_DAY, read_table, read_tables


def text_eligibility_flags(listings: DataFrame, trends: DataFrame) -> DataFrame:
    """Flag each listed text with ``has_trend``: whether a trend with a valid status lists it."""
    valid_trends = trends.filter(encode("status", MODEL.codes["status"]).isNotNull())
    return _flag_linked_sources(listings, "text", valid_trends, "trend_id", "has_trend")


def user_eligibility_flags(
    users: DataFrame, residences: DataFrame, regions: DataFrame
) -> DataFrame:
    """Flag each user with ``has_gender`` and ``has_region`` (null if the user has no residence)."""
    gender_flags = users.groupBy("user_id").agg(
        F.bool_or(gender_code("gender").isNotNull()).alias("has_gender")
    )
    return gender_flags.join(
        _flag_linked_sources(residences, "user_id", regions, "region_id", "has_region"),
        "user_id",
        "left",
    )


def build_loss_funnel(
    searches: DataFrame, text_flags: DataFrame, user_flags: DataFrame
) -> DataFrame:
    """Return ``outcome, search_count, share`` based on the text and user eligibility flags.

    Every outcome has a row, even if its count is zero.
    """
    text_rules = {
        "null_id": ~not_null("user_id", "request_id"),
        "null_text": F.isnull("text"),
        "unlisted_text": F.isnull("has_trend"),
        "no_valid_trend": ~F.col("has_trend"),
    }
    user_rules = {
        "unknown_user": F.isnull("has_gender"),
        "invalid_gender": ~F.col("has_gender"),
        "no_residence": F.isnull("has_region"),
        "unknown_region": ~F.col("has_region"),
        "counted": F.lit(True),
    }
    labeled = skew_join(
        searches.select("user_id", "request_id", "text"), text_flags, "text", "left"
    )
    labeled = labeled.select(
        "user_id", first_matching_label(text_rules).alias("outcome")
    )
    labeled = skew_join(labeled, user_flags, "user_id", "left", like=searches)
    labeled = labeled.select(
        F.coalesce("outcome", first_matching_label(user_rules)).alias("outcome")
    )

    outcomes = [*text_rules, *user_rules]
    counts = labeled.agg(
        F.count(F.lit(1)).alias("total"),
        *(F.count_if(F.col("outcome") == name).alias(name) for name in outcomes),
    )
    funnel = counts.unpivot("total", outcomes, "outcome", "search_count")
    return funnel.select(
        "outcome",
        "search_count",
        null_to_zero(F.try_divide("search_count", "total")).alias("share"),
    )


def mart_loss_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all searches by outcome: eligible for the mart, or the first reason for exclusion."""
    text_flags = text_eligibility_flags(
        *read_tables(spark, data_dir, "staged_contains", "staged_trends")
    )
    user_flags = user_eligibility_flags(
        *read_tables(
            spark, data_dir, "staged_users", "staged_lives_in", "staged_regions"
        )
    )
    return build_loss_funnel(
        read_table(spark, data_dir, "staged_requested"), text_flags, user_flags
    )


def inflation(trends_mart: mart.TrendsMart) -> DataFrame:
    """Compare the joined fact count with the distinct request count per trend and region."""
    counts = (
        trends_mart.age_facts(STAGED_DAY)
        .groupBy(*mart.GROUP_KEYS)
        .agg(
            F.sum(WEIGHT).alias(WEIGHT),
            F.count_distinct("request_id").alias("requests"),
        )
    )
    return (
        trends_mart.with_names(counts)
        .groupBy(*mart.GROUP_KEYS)
        .agg(
            F.sum(WEIGHT).alias("fact_count"),
            F.max("requests").alias("request_count"),
            (F.sum(WEIGHT) / F.max("requests")).alias("inflation"),
        )
    )


def mart_inflation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate rows and reused ids inflate the count per trend and region."""
    return inflation(staged_mart(spark, data_dir, mart.AGE_TABLES))


def compute_bot_shares(
    searches: DataFrame, listings: DataFrame, min_rate: int
) -> DataFrame:
    """Count each trend's searches that have a user, and compute the share made by bots.

    A bot is a user who reached ``min_rate`` searches per minute.
    """
    bot_sessions = sessions(searches).filter(F.col("peak_per_minute") >= min_rate)
    bots = distinct_non_null(bot_sessions, "user_id").withColumn(
        "is_robot", F.lit(True)
    )
    counts = user_trend_counts(searches, listings).join(bots, "user_id", "left")
    bot_searches = null_to_zero(F.sum(F.when(F.col("is_robot"), F.col("search_count"))))
    return counts.groupBy("trend_id").agg(
        F.sum("search_count").alias("search_count"),
        F.count("is_robot").alias("robot_count"),
        bot_searches.alias("robot_searches"),
        (bot_searches / F.sum("search_count")).alias("robot_share"),
    )


def robot_traffic_audit(
    spark: SparkSession, data_dir: str, min_searches_per_minute: int = 10
) -> DataFrame:
    """Measure each trend's bot traffic, identifying bots by their peak search rate."""
    searches, listings = read_tables(
        spark, data_dir, "staged_requested", "staged_contains"
    )
    return compute_bot_shares(searches, listings, min_searches_per_minute)


def _flag_linked_sources(
    ties: DataFrame, source_key: str, targets: DataFrame, join_key: str, flag_col: str
) -> DataFrame:
    """Flag whether each ``source_key`` value in ``ties`` links to any row in ``targets``."""
    target_keys = distinct_non_null(targets, join_key).withColumn(flag_col, F.lit(True))
    joined = skew_join(
        ties.filter(not_null(source_key, join_key)), target_keys, join_key, "left"
    )
    return joined.groupBy(source_key).agg(
        F.bool_or(F.isnotnull(flag_col)).alias(flag_col)
    )
