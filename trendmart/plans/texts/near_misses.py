"""Searches that match no trend exactly, and their approximate matches to listings.

All matching runs on distinct texts, so a frequent text costs no more than a rare one.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.functions.columns import not_null, null_to_zero
from trendmart.functions.text import normal_form, words
from trendmart.functions.times import truncate_to_day
from trendmart.operators.edits import one_edit_pairs
from trendmart.operators.frames import first_per_group
from trendmart.operators.ordering import with_unique_ids
from trendmart.operators.phrases import find_phrases
from trendmart.operators.searches import (
    distinct_non_null,
    listed_texts,
    text_search_counts,
    unlisted_text_counts,
)
from trendmart.operators.skew import skew_join
from trendmart.scratch import materialize
from trendmart.sources.tables import STAGED_DAY, read_tables

TABLES = ("staged_requested", "staged_contains")
# In shorter texts, a single edit usually produces a different word rather than a typo.
MIN_TYPO_LENGTH = 5


def summarize_unlisted_searches(searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the search count, user count and first and last search time per unlisted text."""
    unlisted_searches = skew_join(
        searches.filter(not_null("text")).drop("request_id"),
        listed_texts(listings),
        "text",
        "left_anti",
    )
    return unlisted_searches.groupBy("text").agg(
        F.count(F.lit(1)).alias("search_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.min("request_date").alias("first_seen"),
        F.max("request_date").alias("last_seen"),
    )


def unlisted_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search texts that no trend lists, as candidates for new listings."""
    return summarize_unlisted_searches(*read_tables(spark, data_dir, *TABLES))


def find_unused_listings(
    searches: DataFrame, listings: DataFrame, since: date
) -> DataFrame:
    """Return listings with no searches on or after ``since``, with their earlier search counts."""
    search_stats = searches.groupBy("text").agg(
        F.count(F.lit(1)).alias("search_count"),
        F.max("request_date").alias("last_seen"),
    )
    listing_stats = distinct_non_null(listings, "trend_id", "text").join(
        search_stats, "text", "left"
    )
    unused_listings = listing_stats.filter(
        F.isnull("last_seen") | (truncate_to_day("last_seen") < since)
    )
    return unused_listings.select(
        "trend_id",
        "text",
        null_to_zero("search_count").alias("search_count"),
        "last_seen",
    )


def idle_listings(
    spark: SparkSession, data_dir: str, as_of: date = STAGED_DAY, idle_days: int = 30
) -> DataFrame:
    """Return listings with no recent searches, as candidates for removal."""
    return find_unused_listings(
        *read_tables(spark, data_dir, *TABLES), as_of - timedelta(days=idle_days)
    )


def find_normalized_matches(searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Match search texts to trends on normalized text, excluding exact matches."""
    distinct_listings = distinct_non_null(listings, "trend_id", "text")
    normalized_text = normal_form("text").alias("normal_text")
    is_not_blank = F.col("text").rlike(r"\P{IsWhite_Space}")
    normalized_listings = (
        distinct_listings.filter(is_not_blank)
        .select("trend_id", normalized_text)
        .distinct()
    )
    search_counts = materialize(
        text_search_counts(searches).select("*", normalized_text)
    )
    matches = skew_join(search_counts, normalized_listings, "normal_text")
    return matches.join(distinct_listings, ["text", "trend_id"], "left_anti").select(
        "text", "trend_id", "normal_text", "search_count"
    )


def normalized_text_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find searches that differ from a listing only in case, whitespace or Unicode composition."""
    return find_normalized_matches(*read_tables(spark, data_dir, *TABLES))


def find_typo_matches(
    searches: DataFrame, listings: DataFrame, min_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Match unlisted texts to all listed texts at edit distance 1, and label the edit type."""
    # After the union, listed texts are identified by a null search count.
    texts = unlisted_text_counts(searches, listings).unionByName(
        listed_texts(listings), allowMissingColumns=True
    )
    texts = with_unique_ids(texts.filter(F.length("text") >= min_length), "text_id")
    unlisted = texts.filter(not_null("search_count"))
    listed = texts.filter(F.isnull("search_count"))
    pairs = one_edit_pairs(unlisted, listed).join(
        unlisted.withColumnRenamed("text_id", "left_id"), "left_id"
    )
    pairs = pairs.join(
        listed.select(
            F.col("text_id").alias("right_id"), F.col("text").alias("listed_text")
        ),
        "right_id",
    )
    length_diff = F.length("text") - F.length("listed_text")
    edit_type = (
        F.when(length_diff > 0, "insert")
        .when(length_diff < 0, "delete")
        .otherwise("replace")
    )
    return pairs.select("text", "listed_text", edit_type.alias("edit"), "search_count")


def typo_text_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unlisted search texts to listed texts that differ by a single typo."""
    return find_typo_matches(*read_tables(spark, data_dir, *TABLES))


def find_phrase_matches(searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the longest listed phrase contained in each unlisted text, per trend."""
    phrases = distinct_non_null(listings, "trend_id", "text").select(
        "trend_id", F.col("text").alias("listed_text"), words("text").alias("words")
    )
    # Deduplicate a trend's texts that differ only in spacing; only the smallest can be returned.
    phrases = first_per_group(phrases, ["trend_id", "words"], ["listed_text"])
    matches = find_phrases(
        with_unique_ids(unlisted_text_counts(searches, listings), "text_id"), phrases
    )
    longest_matches = first_per_group(
        matches, ["text_id", "trend_id"], [F.size("words").desc(), "listed_text"]
    )
    return longest_matches.select("text", "trend_id", "listed_text", "search_count")


def phrase_text_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unlisted searches to the trends whose listed text they contain as a phrase."""
    return find_phrase_matches(*read_tables(spark, data_dir, *TABLES))
