"""Recommend trends that a user has not searched for yet but is likely to."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.operators.recommending import recommend_most_popular, recommend
from trendmart.operators.searches import user_trend_counts
from trendmart.operators.skew import skew_join
from trendmart.plans.learning.evaluation import report_metrics
from trendmart.scratch import materialize, resolve_output_folder
from trendmart.sources.tables import read_tables
from trendmart.sources.warehouse import Warehouse

USER_TREND_KEYS = ["user_id", "trend_id"]


def compute_hits(
    history: DataFrame, holdout: DataFrame, **recommendations: DataFrame
) -> DataFrame:
    """Return a 0/1 hit flag per user for each named set of recommendations.

    Only users with a new interaction in ``holdout`` are evaluated: a user and a trend that both
    appear in ``history``, but not together. A hit means at least one such trend was recommended.
    """
    eligible = skew_join(
        holdout, history.select("trend_id").distinct(), "trend_id", "left_semi"
    )
    new_pairs = eligible.join(history, USER_TREND_KEYS, "left_anti").join(
        history, "user_id", "left_semi"
    )
    for name, df in recommendations.items():
        new_pairs = new_pairs.join(
            df.select(*USER_TREND_KEYS, F.lit(1).alias(name)), USER_TREND_KEYS, "left"
        )
    return (
        new_pairs.groupBy("user_id")
        .agg(*(F.max(name).alias(name) for name in recommendations))
        .fillna(0)
    )


def recommend_trends(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    cutoff: date = date(2024, 12, 1),
    k: int = 5,
) -> DataFrame:
    """Recommend ``k`` new trends per user from the searches before ``cutoff``.

    The hit rate on later searches is reported alongside a popularity baseline.
    """
    searches, listings = read_tables(
        spark, data_dir, "staged_requested", "staged_contains"
    )
    is_history = F.col("request_date") < F.lit(cutoff).cast("timestamp_ntz")
    history = materialize(
        user_trend_counts(searches.filter(is_history), listings).select(
            *USER_TREND_KEYS
        )
    )
    root = resolve_output_folder(spark, output_root)
    recommendations = Warehouse(root).publish(
        "data_mart.Trend_Recommendations", recommend(history, k), cutoff
    )

    holdout = user_trend_counts(searches.filter(~is_history), listings)
    report_metrics(
        root,
        "recommendations",
        compute_hits(
            history,
            holdout,
            personal=recommendations,
            popular=recommend_most_popular(history, k),
        ),
        testable_users=F.count(F.lit(1)),
        hit_rate=F.avg("personal"),
        popular_hit_rate=F.avg("popular"),
    )
    return recommendations
