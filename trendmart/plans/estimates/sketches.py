"""Estimate distinct users, heavy hitters and quantiles with Spark's mergeable sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.functions.columns import not_null
from trendmart.functions.times import truncate_to_day, epoch_seconds
from trendmart.operators.searches import join_trends
from trendmart.operators.sequences import with_previous
from trendmart.scratch import resolve_output_folder
from trendmart.sources.tables import read_table, read_tables
from trendmart.sources.warehouse import Warehouse

# 2^14 HyperLogLog registers take at most 16 KB and give a standard error of 0.8%.
REACH_PRECISION = 14
# A frequent-items sketch that tracks this many texts overestimates by less than 0.2% of the total.
TRACKED_TEXTS = 1_500
# Halfway between the 1% that must be reported and the 0.5% that must not.
HEAVY_SHARE = 0.0075
GAP_QUANTILES = {"gap_p50": 0.5, "gap_p90": 0.9, "gap_p99": 0.99}
# A quantile's relative rank error is at most 1 / GAP_ACCURACY.
GAP_ACCURACY = 10_000


def daily_audience_sketches(searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Return ``trend_id, request_day, users``, where ``users`` is a HyperLogLog sketch."""
    valid_df = searches.filter(not_null("user_id", "request_date"))
    trend_searches = join_trends(
        valid_df.select(
            "user_id", "text", truncate_to_day("request_date").alias("request_day")
        ),
        listings,
    )
    return trend_searches.groupBy("trend_id", "request_day").agg(
        F.hll_sketch_agg("user_id", REACH_PRECISION).alias("users")
    )


def reach(sketches: DataFrame, *periods: Column) -> DataFrame:
    """Estimate distinct users per trend and period.

    Each expression in ``periods`` maps ``request_day`` to a period label.
    """
    by_period = sketches.withColumn("period", F.explode(F.array(*periods))).groupBy(
        "trend_id", "period"
    )
    return by_period.agg(
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users")
    )


def approx_trend_reach(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Estimate each trend's monthly and total users from stored daily sketches.

    The sketches can be merged over any other period without rescanning the searches; see ``reach``.
    """
    sketches = daily_audience_sketches(
        *read_tables(spark, data_dir, "staged_requested", "staged_contains")
    )
    stored_sketches = Warehouse(resolve_output_folder(spark, output_root)).publish(
        "data_mart.Daily_Audiences", sketches
    )
    return reach(
        stored_sketches,
        F.substring_index(F.col("request_day").cast("string"), "-", 2),
        F.lit("all"),
    )


def find_heavy_hitters(searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Return every text with at least 1% of its trend's searches, and none with under 0.5%.

    The count error is less than 0.5% of the trend's exact total, regardless of row order.
    """
    max_hitters = int(1 / HEAVY_SHARE)
    top_k = F.call_function(
        "approx_top_k", F.col("text"), F.lit(2 * max_hitters), F.lit(TRACKED_TEXTS)
    )
    top_k_by_trend = (
        join_trends(searches.select("text"), listings)
        .groupBy("trend_id")
        .agg(top_k.alias("leaders"), F.count(F.lit(1)).alias("trend_total"))
    )
    text_counts = top_k_by_trend.select(
        "trend_id", F.inline("leaders").alias("text", "approx_count"), "trend_total"
    )
    return text_counts.filter(
        F.col("approx_count") >= HEAVY_SHARE * F.col("trend_total")
    )


def approx_heavy_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each trend's most frequent search texts without keeping a count for every text."""
    return find_heavy_hitters(
        *read_tables(spark, data_dir, "staged_requested", "staged_contains")
    )


def gap_quantiles(searches: DataFrame) -> DataFrame:
    """Compute the daily count and quantiles of gaps between a user's searches, in seconds."""
    gap = epoch_seconds("request_date") - epoch_seconds("previous_date")
    quantiles = F.percentile_approx(gap, list(GAP_QUANTILES.values()), GAP_ACCURACY)
    return (
        with_previous(searches)
        .groupBy(truncate_to_day("request_date").alias("request_day"))
        .agg(
            F.count(F.lit(1)).alias("gap_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(GAP_QUANTILES)),
        )
    )


def approx_search_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the time between a user's searches."""
    return gap_quantiles(read_table(spark, data_dir, "staged_requested"))
