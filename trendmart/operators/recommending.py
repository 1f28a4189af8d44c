"""Item-to-item recommendation from a history of distinct ``user_id, trend_id`` rows.

A candidate's score is the mean, over the user's trends, of the fraction of that trend's users who
also searched the candidate. This is the product of a user-by-trend matrix and a trend-by-candidate
matrix. It is computed in tiles, each covering a subset of users and candidates, and each tile emits
only its top k candidates per user.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmart.operators.frames import top_k_per_group
from trendmart.operators.itemsets import count_itemsets
from trendmart.operators.ordering import number_rows
from trendmart.operators.skew import skew_join
from trendmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Added to each trend's user count to down-weight trends with very few users.
SHRINKAGE = 10
TILE_USERS, TILE_CANDIDATES = 2_048, 512
_DECIMALS = 12


def recommend(
    history: DataFrame,
    k: int,
    tile_users: int = TILE_USERS,
    tile_candidates: int = TILE_CANDIDATES,
) -> DataFrame:
    """Return each user's top ``k`` unseen trends as ``user_id, trend_rank, trend_id, score``.

    The tile size does not affect the result.
    """
    itemset_counts = count_itemsets(history, "user_id", "trend_id", 2)
    user_counts = itemset_counts.filter(F.size("items") == 1).select(
        F.get("items", 0).alias("trend_id"), F.col("baskets").alias("users")
    )
    pairs = itemset_counts.filter(F.size("items") == 2).select(
        "*", F.posexplode("items").alias("side", "trend_id")
    )
    weights = pairs.join(user_counts, "trend_id").select(
        "trend_id",
        F.get("items", 1 - F.col("side")).alias("candidate"),
        (F.col("baskets") / (F.col("users") + SHRINKAGE)).alias("weight"),
    )
    max_users, n_trends = itemset_counts.agg(
        F.max("baskets"), F.count_if(F.size("items") == 1)
    ).first()
    n_user_buckets = (max_users or 0) // tile_users + 1
    n_candidate_buckets = n_trends // tile_candidates + 1
    # A self-weight of -inf excludes trends that the user has already searched.
    self_weights = user_counts.select("trend_id", "trend_id", F.lit(-math.inf))
    weight_blocks = (
        weights.union(self_weights)
        .groupBy(
            _hash_bucket("candidate", n_candidate_buckets).alias("slice"), "trend_id"
        )
        .agg(F.collect_list(F.struct("candidate", "weight")).alias("weights"))
    )
    user_blocks = history.groupBy(
        _hash_bucket("user_id", n_user_buckets).alias("block"), "trend_id"
    ).agg(F.collect_list("user_id").alias("users"))

    def score_tile(tile: pa.Table) -> pa.Table:
        return _top_k_in_tile(tile, k)

    candidates = (
        user_blocks.join(weight_blocks, "trend_id")
        .groupBy("block", "slice")
        .applyInArrow(score_tile, "user_id bigint, trend_id bigint, weight double")
    )
    fallbacks = _top_k_unseen(history, user_counts, ["trend_id"], k).withColumn(
        "weight", F.lit(0.0)
    )
    scored = (
        candidates.unionByName(fallbacks)
        .join(history.groupBy("user_id").count(), "user_id")
        .groupBy("user_id", "trend_id")
        .agg(F.max(F.round(F.col("weight") / F.col("count"), _DECIMALS)).alias("score"))
    )
    ranked = top_k_per_group(
        scored, ["user_id"], [F.desc("score"), "trend_id"], k, "trend_rank"
    )
    return ranked.select("user_id", "trend_rank", "trend_id", "score")


def recommend_most_popular(history: DataFrame, k: int) -> DataFrame:
    """Return the popularity baseline: each user's top ``k`` unseen trends by user count."""
    negated_counts = history.groupBy("trend_id").agg(
        (-F.count(F.lit(1))).alias("unpopularity")
    )
    return _top_k_unseen(history, negated_counts, ["unpopularity", "trend_id"], k)


def _top_k_unseen(
    history: DataFrame, trends: DataFrame, order: list[str], k: int
) -> DataFrame:
    """Return each user's first ``k`` unseen trends in ``order``.

    For a user who has seen n trends, only the first n + k need to be checked.
    """
    ranked, _ = number_rows(trends, "place", order)
    candidate_ranks = (
        history.groupBy("user_id")
        .count()
        .select(
            "user_id",
            F.explode(F.sequence(F.lit(1), F.col("count") + k)).alias("place"),
        )
    )
    unseen = skew_join(candidate_ranks, ranked, "place").join(
        history, ["user_id", "trend_id"], "left_anti"
    )
    return top_k_per_group(unseen, ["user_id"], ["place"], k, "rank").select(
        "user_id", "trend_id"
    )


def _hash_bucket(column: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(n_buckets))


def _top_k_in_tile(tile: pa.Table, k: int) -> pa.Table:
    """Return each user's top ``k`` candidates with a positive total weight within a tile.

    A tile has one row per trend, holding its users and its weights for the tile's candidates.
    """
    users = np.unique(pc.list_flatten(tile["users"]))
    candidates = np.unique(
        pc.struct_field(pc.list_flatten(tile["weights"]), "candidate")
    )
    totals = np.zeros((len(users), len(candidates)))
    tile = tile.sort_by("trend_id")
    for trend_users, trend_weights in zip(tile["users"], tile["weights"]):
        candidate_ids, weights = (
            field.to_numpy() for field in trend_weights.values.flatten()
        )
        indices = np.ix_(
            np.searchsorted(users, trend_users.values),
            np.searchsorted(candidates, candidate_ids),
        )
        totals[indices] += weights
    top_indices = np.argsort(-totals.round(_DECIMALS), axis=1, kind="stable")[:, :k]
    weights = np.take_along_axis(totals, top_indices, axis=1)
    row, rank = np.nonzero(weights > 0)
    return pa.table(
        {
            "user_id": users[row],
            "trend_id": candidates[top_indices[row, rank]],
            "weight": weights[row, rank],
        }
    )
