"""User similarity based on search texts."""

from pyspark.sql import DataFrame, SparkSession

from trendmart.functions.columns import not_null
from trendmart.operators.similarity import find_similar_sets
from trendmart.sources.tables import read_table


def approx_similar_users(
    spark: SparkSession, data_dir: str, threshold: float = 0.5, min_texts: int = 8
) -> DataFrame:
    """Find user pairs with similar search texts, such as coordinated accounts promoting a trend.

    Candidate pairs are generated by joining only on each user's rarest texts (prefix filtering).
    There are no false negatives, and all metrics are exact.
    """
    searches = read_table(spark, data_dir, "staged_requested").filter(
        not_null("user_id", "text")
    )
    pairs = find_similar_sets(searches.select("user_id", "text"), threshold, min_texts)
    return pairs.toDF("user_a", "user_b", "shared_texts", "jaccard")
