"""Audience overlap and association rules between trends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.functions.columns import null_to_zero
from trendmart.operators.itemsets import count_itemsets
from trendmart.operators.searches import distinct_non_null, user_trend_counts
from trendmart.sources.tables import read_tables


def count_audiences(
    searches: DataFrame,
    listings: DataFrame,
    max_trends: int,
    min_users: int = 1,
    min_percent: float = 0,
) -> DataFrame:
    """Return frequent itemsets of up to ``max_trends`` trends as ``items, baskets``.

    ``baskets`` is the number of users who searched every trend in the itemset.
    """
    user_trends = user_trend_counts(searches, listings)
    return count_itemsets(
        user_trends, "user_id", "trend_id", max_trends, min_users, min_percent
    )


def compute_audience_overlap(searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute audience sizes, overlap and shared text counts for trend pairs with a common user."""
    audiences = count_audiences(searches, listings, 2)
    text_counts = count_itemsets(
        distinct_non_null(listings, "trend_id", "text"), "text", "trend_id", 2
    )
    pairs = audiences.filter(F.size("items") == 2).withColumnRenamed(
        "baskets", "shared_users"
    )
    pairs = pairs.join(
        text_counts.withColumnRenamed("baskets", "shared_texts"), "items", "left"
    )
    for index, side in enumerate("ab"):
        audience_sizes = _single_trend_audiences(audiences).toDF(
            f"trend_{side}", f"users_{side}"
        )
        pairs = pairs.withColumn(f"trend_{side}", F.get("items", index)).join(
            audience_sizes, f"trend_{side}"
        )
    shared_users = F.col("shared_users")
    jaccard = (
        shared_users / (F.col("users_a") + F.col("users_b") - shared_users)
    ).alias("jaccard")
    shared_texts = null_to_zero("shared_texts").alias("shared_texts")
    return pairs.select(
        "trend_a", "trend_b", "users_a", "users_b", shared_users, jaccard, shared_texts
    )


def trend_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users and texts shared by each pair of trends to identify merge candidates."""
    return compute_audience_overlap(
        *read_tables(spark, data_dir, "staged_requested", "staged_contains")
    )


def mine_association_rules(
    searches: DataFrame,
    listings: DataFrame,
    min_users: int = 5,
    min_percent: float = 1,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine frequent association rules with one or two antecedent trends, with confidence and lift.

    FP-growth is unsuitable here: it cannot limit itemset size, and a few very active users produce
    exponentially many frequent itemsets.
    """
    itemsets = count_audiences(searches, listings, 3, min_users, min_percent)
    total_users = itemsets.agg(F.max("baskets")).scalar()
    rules = (
        itemsets.filter(F.size("items") > 1)
        .withColumn("consequent", F.explode("items"))
        .select(
            F.array_remove("items", F.col("consequent")).alias("items"),
            "consequent",
            F.col("baskets").alias("user_count"),
        )
    )
    rules = rules.join(itemsets, "items").withColumn(
        "confidence", F.col("user_count") / F.col("baskets")
    )
    rules = rules.filter(F.col("confidence") >= min_confidence)
    return rules.join(
        _single_trend_audiences(itemsets).toDF("consequent", "audience"), "consequent"
    ).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("antecedent"),
        "consequent",
        "user_count",
        "confidence",
        (F.col("confidence") / (F.col("audience") / total_users)).alias("lift"),
    )


def trend_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find association rules where users who search one or two trends also search another."""
    return mine_association_rules(
        *read_tables(spark, data_dir, "staged_requested", "staged_contains")
    )


def _single_trend_audiences(audiences: DataFrame) -> DataFrame:
    return audiences.filter(F.size("items") == 1).select(F.get("items", 0), "baskets")
