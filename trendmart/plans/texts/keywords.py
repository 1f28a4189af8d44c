"""Keyword extraction from each trend's search texts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.functions.text import words
from trendmart.operators.keywords import top_keywords
from trendmart.operators.searches import trend_text_counts
from trendmart.sources.tables import read_tables


def keywords_by_trend(
    searches: DataFrame, listings: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` lowercased words per trend by TF-IDF.

    Each distinct text is tokenized only once.
    """
    tokenized = trend_text_counts(searches, listings).withColumn(
        "words", words(F.lower("text"))
    )
    return top_keywords(tokenized, "trend_id", k).withColumnRenamed(
        "group_count", "trend_count"
    )


def trend_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the words that best characterise each trend's searches."""
    return keywords_by_trend(
        *read_tables(spark, data_dir, "staged_requested", "staged_contains"), k
    )
