"""Change attribution for trend and region counts between two snapshots."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.functions.columns import first_matching_label, not_null
from trendmart.functions.people import gender_code
from trendmart.operators.history import SNAPSHOT
from trendmart.operators.skew import skew_join
from trendmart.sources.tables import read_tables

OldAndNew = tuple[DataFrame, DataFrame]


def attribute_changes(
    users: OldAndNew,
    residences: OldAndNew,
    listings: OldAndNew,
    searches: DataFrame,
    old_day: date,
) -> DataFrame:
    """Return old and new counts per trend and region, and each input's contribution to the delta.

    The inputs are switched from old to new one at a time, in argument order. The old searches are
    those dated before ``old_day``. All five counts come from one pass over the searches, which are
    pre-aggregated by user and trend before the join with residences.
    """
    users = tuple(df.filter(gender_code("gender").isNotNull()) for df in users)
    user_regions = _with_presence_flags(
        residences, "home", "user_id", "region_id"
    ).join(_with_presence_flags(users, "user", "user_id"), "user_id")
    is_old = F.col("request_date") < F.lit(old_day).cast("timestamp_ntz")
    user_searches = searches.filter(not_null("user_id")).select(
        "user_id", "text", is_old.alias("is_old")
    )
    user_counts = (
        skew_join(
            user_searches,
            _with_presence_flags(listings, "listing", "trend_id", "text"),
            "text",
        )
        .groupBy("user_id", "trend_id")
        .agg(
            F.count_if(F.col("is_old") & F.col("old_listing")).alias("as_it_was"),
            F.count_if(F.col("is_old") & F.col("new_listing")).alias("relisted"),
            F.count_if("new_listing").alias("as_it_is"),
        )
    )

    def conditional_sum(
        user_flag: str, residence_flag: str, count_column: str
    ) -> Column:
        return F.sum(
            F.when(
                F.col(user_flag) & F.col(residence_flag), F.col(count_column)
            ).otherwise(0)
        )

    counts = [
        conditional_sum("old_user", "old_home", "as_it_was"),
        conditional_sum("new_user", "old_home", "as_it_was"),
        conditional_sum("new_user", "new_home", "as_it_was"),
        conditional_sum("new_user", "new_home", "relisted"),
        conditional_sum("new_user", "new_home", "as_it_is"),
    ]
    causes = ("user", "residence", "listing", "search")
    report = (
        user_counts.join(user_regions, "user_id")
        .groupBy("trend_id", "region_id")
        .agg(
            counts[0].alias("old_count"),
            counts[-1].alias("new_count"),
            *(
                (after - before).alias(f"{cause}_effect")
                for cause, before, after in zip(causes, counts, counts[1:])
            ),
        )
    )
    old, new = F.col("old_count"), F.col("new_count")
    change_conditions = {
        "appeared": old == 0,
        "vanished": new == 0,
        "unchanged": old == new,
    }
    change_type = F.coalesce(first_matching_label(change_conditions), F.lit("changed"))
    return report.filter((old > 0) | (new > 0)).withColumn("change_type", change_type)


def mart_change_report(
    spark: SparkSession, data_dir: str, old_day: date = date(2024, 12, 15)
) -> DataFrame:
    """Attribute each change in request counts to users, residences, listings or searches.

    The snapshot of ``old_day`` is compared with the staged one. A search by a user with a valid
    gender counts once per distinct trend and region, and the four effects add up to the change.
    """
    snapshots = read_tables(
        spark, data_dir, "past_users", "past_lives_in", "past_contains"
    )
    *staged, searches = read_tables(
        spark,
        data_dir,
        "staged_users",
        "staged_lives_in",
        "staged_contains",
        "staged_requested",
    )
    baseline = (df.filter(F.col(SNAPSHOT) == old_day) for df in snapshots)
    return attribute_changes(*zip(baseline, staged), searches, old_day)


def _with_presence_flags(versions: OldAndNew, suffix: str, *keys: str) -> DataFrame:
    """Return distinct non-null keys with ``old_<suffix>`` and ``new_<suffix>`` presence flags."""
    old, new = (df.filter(not_null(*keys)).select(*keys) for df in versions)
    combined = old.withColumn("is_new", F.lit(False)).union(
        new.withColumn("is_new", F.lit(True))
    )
    return combined.groupBy(*keys).agg(
        F.bool_or(~F.col("is_new")).alias(f"old_{suffix}"),
        F.bool_or("is_new").alias(f"new_{suffix}"),
    )
