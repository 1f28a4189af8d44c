"""Join searches to trends, regions and users with set semantics.

Unlike the anchor model, these functions count each search row once per *distinct* trend that lists
its text and once per *distinct* region of its user. Null ids and texts never match. Where possible,
searches are aggregated before joining, which reduces a hot text or user to a few rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.functions.columns import ColumnLike, not_null
from trendmart.functions.people import gender_code, gender_name
from trendmart.functions.times import truncate_to_day
from trendmart.operators.skew import skew_join

# Sort order for deduplicating users: the smallest row by these columns is kept.
USER_ATTRIBUTES = ["username", "birthdate", "reg_date", "gender"]


def distinct_non_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of ``columns`` that contain no nulls."""
    return df.filter(not_null(*columns)).select(*columns).distinct()


def count_searches(searches: DataFrame, *keys: ColumnLike) -> DataFrame:
    """Compute ``search_count`` per key, summing the existing column if there is one."""
    count_expr = (
        F.sum("search_count")
        if "search_count" in searches.columns
        else F.count(F.lit(1))
    )
    return searches.groupBy(*keys).agg(count_expr.alias("search_count"))


def join_trends(
    df: DataFrame, listings: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Join each row to every ``trend_id`` that lists its text, dropping unmatched rows."""
    return skew_join(
        df, distinct_non_null(listings, "trend_id", "text"), "text", like=like
    )


def join_regions(
    df: DataFrame, user_regions: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Join each row to every ``region_id`` of its user, dropping unmatched rows."""
    return skew_join(
        df,
        distinct_non_null(user_regions, "user_id", "region_id"),
        "user_id",
        like=like,
    )


def listed_texts(listings: DataFrame) -> DataFrame:
    """Return the distinct texts listed by at least one trend."""
    return distinct_non_null(listings.filter(not_null("trend_id")), "text")


def text_search_counts(searches: DataFrame) -> DataFrame:
    """Return ``text, search_count`` for each non-null search text."""
    return count_searches(searches.filter(not_null("text")), "text")


def unlisted_text_counts(searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Return ``text, search_count`` for the search texts not listed by any trend."""
    return text_search_counts(searches).join(
        listed_texts(listings), "text", "left_anti"
    )


def trend_text_counts(searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Count searches per trend and text, returning ``text, search_count, trend_id``."""
    return text_search_counts(searches).join(
        distinct_non_null(listings, "trend_id", "text"), "text"
    )


def trend_day_counts(searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Return ``trend_id, request_day, search_count``, omitting days without searches."""
    dated_searches = searches.filter(not_null("request_date"))
    text_counts = count_searches(
        dated_searches, "text", truncate_to_day("request_date").alias("request_day")
    )
    counts_with_trends = text_counts.join(
        distinct_non_null(listings, "trend_id", "text"), "text"
    )
    return count_searches(counts_with_trends, "trend_id", "request_day")


def user_trend_counts(searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Count searches per user and trend, returning ``user_id, trend_id, search_count``."""
    user_searches = searches.filter(not_null("user_id")).select("user_id", "text")
    return count_searches(join_trends(user_searches, listings), "user_id", "trend_id")


def user_genders(users: DataFrame) -> DataFrame:
    """Return the distinct ``user_id, gender`` pairs with a valid gender: ``male`` or ``female``."""
    gender_codes = distinct_non_null(
        users.withColumn("gender_id", gender_code("gender")), "user_id", "gender_id"
    )
    return gender_codes.select("user_id", gender_name("gender_id").alias("gender"))


def unambiguous_genders(users: DataFrame) -> DataFrame:
    """Return ``user_id, gender_id``, with a null code unless there is exactly one valid gender."""
    code = gender_code("gender")
    unique_code = F.when(F.min(code) == F.max(code), F.min(code))
    return (
        users.filter(not_null("user_id"))
        .groupBy("user_id")
        .agg(unique_code.alias("gender_id"))
    )


def earliest_date_per_user(
    users: DataFrame, date_col: str, *extra_keys: str
) -> DataFrame:
    """Return the earliest non-null value of ``date_col`` per user and ``extra_keys``."""
    return (
        users.filter(not_null("user_id"))
        .groupBy("user_id", *extra_keys)
        .agg(F.min(date_col).alias(date_col))
    )
