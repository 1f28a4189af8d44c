"""Time series reports for trends and search texts.

Window functions run over daily or weekly counts, so the date range bounds their partition size.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendmart.functions.columns import not_null, null_to_zero
from trendmart.functions.times import (
    truncate_to_day,
    truncate_to_month,
    truncate_to_week,
)
from trendmart.operators.frames import top_k_per_group, with_run_ids
from trendmart.operators.history import SNAPSHOT, SnapshotCalendar
from trendmart.operators.searches import (
    count_searches,
    distinct_non_null,
    trend_day_counts,
    join_regions,
    join_trends,
)
from trendmart.operators.skew import skew_join
from trendmart.sources.tables import read_tables

DAYS_PER_WEEK = 7


def build_daily_series(searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute each trend's daily searches, 7-day mean, running total and 7-day active users.

    Each day a user searches emits a +1 event, followed by a -1 event a week later or on their next
    search day, whichever comes first. The active user count is the running sum of those events,
    which avoids a distinct count per window.
    """
    dated_searches = searches.filter(not_null("request_date")).select(
        "user_id", "text", truncate_to_day("request_date").alias("request_day")
    )
    activity = count_searches(
        join_trends(dated_searches, listings), "trend_id", "user_id", "request_day"
    )
    day = F.col("request_day")
    next_active_day = F.lead(day).over(
        Window.partitionBy("trend_id", "user_id").orderBy(day)
    )
    activity = activity.withColumn(
        "leaves_on", F.least(next_active_day, F.date_add(day, DAYS_PER_WEEK))
    )

    def build_event(
        event_day: Column, search_count: Column, user_delta: Column
    ) -> Column:
        return F.struct(
            event_day.alias("request_day"),
            search_count.alias("searches"),
            user_delta.alias("gained"),
        )

    user_increment = F.isnotnull("user_id").cast("int")
    events = F.array(
        build_event(day, F.col("search_count"), user_increment),
        build_event(F.col("leaves_on"), F.lit(0), -user_increment),
    )
    daily_deltas = (
        activity.select("trend_id", F.inline(events))
        .groupBy("trend_id", "request_day")
        .agg(F.sum("searches").alias("searches"), F.sum("gained").alias("gained"))
    )
    trend_window = Window.partitionBy("trend_id").orderBy(day)
    rolling_window = trend_window.rowsBetween(1 - DAYS_PER_WEEK, 0)
    return _fill_missing_days(daily_deltas, ["searches", "gained"]).select(
        "trend_id",
        day,
        F.col("searches").alias("search_count"),
        (F.sum("searches").over(rolling_window) / DAYS_PER_WEEK).alias("mean_7d"),
        F.sum("searches").over(trend_window).alias("running_count"),
        F.sum("gained").over(trend_window).alias("users_7d"),
    )


def _fill_missing_days(daily_deltas: DataFrame, measures: list[str]) -> DataFrame:
    """Zero-fill each trend's missing days, ending the series on its last day with ``searches``."""
    trend_window = Window.partitionBy("trend_id")
    day = F.col("request_day")
    last_day = F.max(F.when(F.col("searches") > 0, day)).over(trend_window)
    date_ranges = daily_deltas.withColumn(
        "until",
        F.least(F.date_sub(F.lead(day).over(trend_window.orderBy(day)), 1), last_day),
    )
    filled = date_ranges.filter(day <= F.col("until")).withColumn(
        "filled_day", F.explode(F.sequence(day, "until"))
    )
    measure_columns = [
        F.when(F.col("filled_day") == day, F.col(name)).otherwise(0).alias(name)
        for name in measures
    ]
    return filled.select(
        "trend_id", F.col("filled_day").alias("request_day"), *measure_columns
    )


def daily_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each trend's gap-free daily series with moving mean, total and rolling active users."""
    return build_daily_series(
        *read_tables(spark, data_dir, "staged_requested", "staged_contains")
    )


def top_texts_by_weekly_growth(
    searches: DataFrame, residences: DataFrame, k: int = 5, smoothing: int = 5
) -> DataFrame:
    """Return the top ``k`` texts per region and week by week-over-week growth.

    ``smoothing`` prevents low-volume texts from dominating the ranking.
    """
    valid_searches = searches.filter(not_null("text", "request_date"))
    weekly_searches = valid_searches.select(
        "user_id", "text", truncate_to_week("request_date").alias("week_start")
    )
    counts = count_searches(
        join_regions(weekly_searches, residences), "region_id", "text", "week_start"
    )
    text_window = Window.partitionBy("region_id", "text").orderBy("week_start")
    current_count = F.col("search_count")
    previous_count = F.col("previous_count")
    is_consecutive = (
        F.datediff("week_start", F.lag("week_start").over(text_window)) == DAYS_PER_WEEK
    )
    with_previous = counts.withColumn(
        "previous_count",
        F.when(is_consecutive, F.lag(current_count).over(text_window)).otherwise(0),
    )
    rising = with_previous.filter(current_count > previous_count).withColumn(
        "growth", (current_count + smoothing) / (previous_count + smoothing)
    )
    ranked = top_k_per_group(
        rising, ["region_id", "week_start"], [F.desc("growth"), "text"], k, "text_rank"
    )
    return ranked.select(
        "region_id",
        "week_start",
        "text_rank",
        "text",
        current_count,
        previous_count,
        "growth",
    )


def rising_texts(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the fastest-growing search texts per region and week, including unlisted texts."""
    return top_texts_by_weekly_growth(
        *read_tables(spark, data_dir, "staged_requested", "staged_lives_in"), k
    )


def detect_bursts(
    daily_counts: DataFrame,
    baseline_days: int = 14,
    factor: int = 3,
    min_searches: int = 10,
) -> DataFrame:
    """Find runs of days exceeding ``factor`` times the mean of the preceding ``baseline_days``."""
    count = F.col("search_count")
    day = F.col("day_number")
    trend_window = Window.partitionBy("trend_id").orderBy(day)
    baseline_total = null_to_zero(
        F.sum(count).over(trend_window.rangeBetween(-baseline_days, -1))
    )
    has_history = day - F.min(day).over(trend_window) >= baseline_days
    is_burst_day = (
        has_history
        & (count >= min_searches)
        & (count * baseline_days > baseline_total * factor)
    )
    flagged_days = daily_counts.withColumn(
        "day_number", F.unix_date("request_day")
    ).withColumn("is_hot", is_burst_day)
    return (
        with_run_ids(flagged_days.filter("is_hot"), ["trend_id"], day)
        .groupBy("trend_id", "run")
        .agg(
            F.min("request_day").alias("start_day"),
            F.max("request_day").alias("end_day"),
            F.sum(count).alias("search_count"),
            F.min_by("request_day", F.struct(-count, day)).alias("peak_day"),
            F.max(count).alias("peak_count"),
        )
        .drop("run")
    )


def trend_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts in each trend's search volume relative to the preceding two weeks."""
    return detect_bursts(
        trend_day_counts(
            *read_tables(spark, data_dir, "staged_requested", "staged_contains")
        )
    )


def point_in_time_counts(
    searches: DataFrame, listing_snapshots: DataFrame, residence_snapshots: DataFrame
) -> DataFrame:
    """Count monthly searches and users by trend and region as of each search date.

    Each search is first tagged with its effective snapshot dates. This makes the listings lookup an
    equi-join and allows pre-aggregating searches by user before the join with residences.
    """
    day = F.col("request_day")
    dated_searches = searches.filter(not_null("request_date")).select(
        "user_id", "text", truncate_to_day("request_date").alias("request_day")
    )
    dated_searches = SnapshotCalendar.of(listing_snapshots).with_snapshot_in_force(
        dated_searches, day, SNAPSHOT
    )
    matched_searches = skew_join(
        dated_searches,
        distinct_non_null(listing_snapshots, "trend_id", "text", SNAPSHOT),
        ["text", SNAPSHOT],
    )
    matched_searches = SnapshotCalendar.of(residence_snapshots).with_snapshot_in_force(
        matched_searches, day, "as_of"
    )
    user_counts = count_searches(
        matched_searches,
        "user_id",
        "trend_id",
        "as_of",
        truncate_to_month(day).alias("request_month"),
    )

    # A residence is valid until the next snapshot that contains a residence for that user.
    later_snapshots_window = (
        Window.partitionBy("user_id")
        .orderBy(F.unix_date(SNAPSHOT).desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    residence_intervals = distinct_non_null(
        residence_snapshots, "user_id", "region_id", SNAPSHOT
    ).select(
        F.col("user_id").alias("resident"),
        "region_id",
        SNAPSHOT,
        F.min(SNAPSHOT).over(later_snapshots_window).alias("until"),
    )
    is_effective = (F.col(SNAPSHOT) <= F.col("as_of")) & (
        F.isnull("until") | (F.col("as_of") < F.col("until"))
    )
    regional_counts = user_counts.join(
        residence_intervals,
        (F.col("user_id") == F.col("resident")) & is_effective,
        "left",
    )
    return regional_counts.groupBy("request_month", "trend_id", "region_id").agg(
        F.sum("search_count").alias("search_count"),
        F.count_distinct("user_id").alias("user_count"),
    )


def point_in_time_trend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches by the region and trend in effect at search time.

    Listings come from the latest snapshot on or before the search date. Regions come from the latest
    such snapshot with a residence for the user, and are null if there is none.
    """
    return point_in_time_counts(
        *read_tables(
            spark, data_dir, "staged_requested", "past_contains", "past_lives_in"
        )
    )
