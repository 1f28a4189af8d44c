"""Request count and age aggregates per trend and region that can be merged incrementally."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmart.functions.people import calendar_age, gender_code, rounded_mean
from trendmart.operators.searches import (
    distinct_non_null,
    earliest_date_per_user,
    join_trends,
)

SUMMARY_SCHEMA = (
    "trend_id bigint, region_id bigint, request_count bigint, age_count bigint, age_sum bigint, "
    "min_age int, max_age int, last_request timestamp_ntz"
)
GROUP_KEYS = ["trend_id", "region_id"]


def get_resident_ages(
    users: DataFrame,
    residences: DataFrame,
    as_of: date | Column,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return ``user_id, region_id, age`` for users with a valid gender.

    Age is computed from the earliest birthdate among the user's rows that have a valid gender.
    """
    birthdates = earliest_date_per_user(
        users.filter(gender_code("gender").isNotNull()), "birthdate", *per
    )
    ages = birthdates.select(
        "user_id", *per, calendar_age("birthdate", as_of).alias("age")
    )
    return ages.join(
        distinct_non_null(residences, "user_id", "region_id", *per), ["user_id", *per]
    )


def summarize(
    trend_searches: DataFrame, residents: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Aggregate searches that already have a ``trend_id`` by trend and region.

    Searches are pre-aggregated per user and trend, so even a high-volume bot contributes only a
    few rows to the join with residents.
    """
    user_counts = trend_searches.groupBy("user_id", "trend_id", *per).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.max("request_date").alias("last_request"),
    )
    request_count = F.col("request_count")
    age = F.col("age")
    partial_summaries = user_counts.join(residents, ["user_id", *per]).withColumns(
        {
            "age_count": F.when(age.isNotNull(), request_count),
            "age_sum": request_count * age,
            "min_age": age,
            "max_age": age,
        }
    )
    return merge_summaries(partial_summaries, per)


def summarize_searches(
    searches: DataFrame, listings: DataFrame, residents: DataFrame
) -> DataFrame:
    """Join one batch of searches to their trends and aggregate by trend and region."""
    return summarize(
        join_trends(searches.select("user_id", "text", "request_date"), listings),
        residents,
    )


def merge_summaries(
    summaries: DataFrame, per: Sequence[str] = (), also_sum: Sequence[str] = ()
) -> DataFrame:
    """Merge partial summaries for the same trend and region."""
    return summaries.groupBy(*per, *GROUP_KEYS).agg(
        *(
            F.sum(name).alias(name)
            for name in ("request_count", "age_count", "age_sum", *also_sum)
        ),
        F.min("min_age").alias("min_age"),
        F.max("max_age").alias("max_age"),
        F.max("last_request").alias("last_request"),
    )


def age_columns() -> list[Column]:
    """Return the ``min_age, avg_age, max_age`` expressions for a summary."""
    return [
        F.col("min_age"),
        rounded_mean("age_sum", "age_count").alias("avg_age"),
        F.col("max_age"),
    ]
