"""Forecast daily search volume per trend."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendmart.operators.searches import trend_day_counts
from trendmart.plans.learning.evaluation import report_metrics
from trendmart.scratch import materialize, resolve_output_folder
from trendmart.sources.tables import read_tables

HALF_LIFE_DAYS = 21
# Searches per weekday above which a trend's own weekly seasonality outweighs the global one.
SEASONALITY_PRIOR = 30
# Spark's percentile requires integer weights.
_WEIGHT_SCALE = 10**9


def fit_weekly_model(
    daily_counts: DataFrame, cutoff: date, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Fit a seasonal model on data before ``cutoff`` and return ``trend_id, weekday, forecast``.

    The forecast is a level times a weekday factor. Every day since a trend's first search is used,
    with a weight that halves every ``half_life_days``. The factor shrinks the trend's seasonality
    towards the global seasonality. The level is a weighted median of the deseasonalized counts, so
    a past spike does not inflate the forecast.
    """
    history = daily_counts.filter(F.col("request_day") < cutoff)
    last_day = cutoff - timedelta(days=1)
    first_days = history.groupBy("trend_id").agg(
        F.min("request_day").alias("first_day")
    )
    # Cover at least one full week, so that every weekday gets a forecast.
    start_day = F.least("first_day", F.lit(cutoff - timedelta(weeks=1)))
    recency = F.pow(0.5, F.datediff(F.lit(last_day), "request_day") / half_life_days)
    series = _densify_daily_counts(first_days, history, start_day, last_day).withColumn(
        "recency", recency
    )
    weighted_count = F.col("search_count") * F.col("recency")
    # Weekdays differ in recency, so normalize each to the same total weight.
    weekday_window = Window.partitionBy("trend_id", "weekday")
    exposure = F.sum("recency").over(Window.partitionBy("trend_id")) / 7
    series = series.withColumn(
        "evidence", weighted_count * exposure / F.sum("recency").over(weekday_window)
    )
    weekday_totals = series.groupBy("weekday").agg(
        (F.sum("evidence") + 1).alias("total")
    )
    global_factors = weekday_totals.select(
        "weekday",
        (F.col("total") / weekday_totals.agg(F.avg("total")).scalar()).alias("common"),
    )

    weekday_evidence = F.sum("evidence").over(weekday_window)
    mean_evidence = F.sum("evidence").over(Window.partitionBy("trend_id")) / 7
    factor = (weekday_evidence + SEASONALITY_PRIOR * F.col("common")) / (
        mean_evidence + SEASONALITY_PRIOR
    )
    with_factors = series.join(F.broadcast(global_factors), "weekday").withColumn(
        "factor", factor
    )
    has_started = F.col("request_day") >= F.col("first_day")
    deseasonalized = F.when(has_started, F.col("search_count") / F.col("factor"))
    # High-volume weekdays estimate the level more reliably, so they get more weight.
    weight = F.ceil(F.col("factor") * F.col("recency") * _WEIGHT_SCALE)
    level = F.percentile(deseasonalized, 0.5, weight).over(
        Window.partitionBy("trend_id")
    )
    forecast = (level * F.col("factor")).alias("forecast")
    return with_factors.select("trend_id", "weekday", forecast).distinct()


def backtest(
    daily_counts: DataFrame,
    cutoff: date,
    days: int,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return forecasts from ``cutoff`` with actuals and a baseline that repeats the prior week."""
    history = daily_counts.filter(F.col("request_day") < cutoff)
    trends = history.select("trend_id").distinct()
    actuals = _densify_daily_counts(
        trends, daily_counts, cutoff, cutoff + timedelta(days=days - 1)
    )
    last_week = _densify_daily_counts(
        trends, history, cutoff - timedelta(weeks=1), cutoff - timedelta(days=1)
    )
    baseline = last_week.select(
        "trend_id", "weekday", F.col("search_count").alias("baseline_count")
    )
    join_keys = ["trend_id", "weekday"]
    return (
        actuals.join(baseline, join_keys)
        .join(fit_weekly_model(daily_counts, cutoff, half_life_days), join_keys)
        .select(
            "trend_id",
            "request_day",
            F.col("search_count").alias("actual_count"),
            "baseline_count",
            "forecast",
        )
    )


def forecast_trend_volume(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    cutoff: date = date(2024, 12, 18),
    days: int = 14,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast each trend's daily searches starting at ``cutoff``, and compare with actuals."""
    daily_counts = materialize(
        trend_day_counts(
            *read_tables(spark, data_dir, "staged_requested", "staged_contains")
        )
    )
    results = materialize(backtest(daily_counts, cutoff, days, half_life_days))
    report_metrics(
        resolve_output_folder(spark, output_root),
        "forecast",
        results,
        forecast_error=F.sum(F.abs(F.col("forecast") - F.col("actual_count"))),
        baseline_error=F.sum(F.abs(F.col("baseline_count") - F.col("actual_count"))),
    )
    return results


def _densify_daily_counts(
    trends: DataFrame, daily_counts: DataFrame, start_day: date | Column, end_day: date
) -> DataFrame:
    """Return each trend's count and weekday for every day in the range, filling gaps with 0."""
    date_spine = trends.withColumn(
        "request_day", F.explode(F.sequence(F.lit(start_day), F.lit(end_day)))
    )
    joined = date_spine.join(daily_counts, ["trend_id", "request_day"], "left")
    return joined.fillna(0, ["search_count"]).withColumn(
        "weekday", F.weekday("request_day")
    )
