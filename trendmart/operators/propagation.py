"""Iterative graph algorithms over weighted edges ``src, dst, weight``.

Each iteration is materialized to the shared scratch directory, so losing an executor costs only one
iteration. Hot keys (high-degree nodes) are detected once and salted in every iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.functions.columns import null_to_zero
from trendmart.operators.frames import first_per_group, union_all
from trendmart.operators.skew import HotKeys, skew_join
from trendmart.plan_facts import input_bytes
from trendmart.scratch import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
    release,
)
from trendmart.session import get_shuffle_partitions

_MIN_PARTITION_BYTES = 1 << 20


def pagerank(
    nodes: DataFrame,
    key: str,
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Add each node's PageRank ``score`` after a fixed number of iterations from uniform scores.

    A score is the sum of a node's incoming contributions plus a base score common to all nodes,
    which covers teleportation and the mass redistributed from dangling nodes. Scores sum to 1, so
    the base is derived from the total contribution, measured while each iteration is written.

    Contributions are stored as multiples of the base. The pass over the edges then generates the
    same code in every iteration, so it is compiled only once.
    """
    node_count = max(nodes.count(), 1)
    edges = materialize(edges)
    hot_keys = HotKeys(edges, "src")
    edges_with_totals = hot_keys.join(
        edges, edges.groupBy("src").agg(F.sum("weight").alias("total"))
    )
    share = damping * F.col("weight") / F.col("total")
    transitions = hot_keys.scatter(
        edges_with_totals.select("src", "dst", share.alias("share"))
    )
    # Partition and cache the edges once, so each iteration's join only shuffles the scores.
    transitions = transitions.repartition(
        _cache_partition_count(edges), *hot_keys.salted_key
    )
    transitions = transitions.sortWithinPartitions(*hot_keys.salted_key).persist()

    relative_score = 1 + null_to_zero("received")
    contrib_sum = F.sum(F.col("share") * relative_score).alias("received")
    base = 1 / node_count
    contribs = edges.select("src", F.lit(0.0).alias("received")).limit(0)
    previous = contribs
    try:
        for _ in range(iterations):
            scored_edges = transitions.join(
                hot_keys.replicate(contribs), hot_keys.salted_key, "left"
            )
            next_contribs = scored_edges.groupBy(F.col("dst").alias("src")).agg(
                contrib_sum
            )
            materialized, total = materialize_and_measure(
                next_contribs, null_to_zero(F.sum("received"))
            )
            release(previous)
            previous = materialized
            old_base, base = base, (1 - base * total) / node_count
            contribs = materialized.withColumn(
                "received", F.col("received") * (old_base / base)
            )
    finally:
        transitions.unpersist()
    scores = nodes.join(contribs.withColumnRenamed("src", key), key, "left")
    return scores.withColumn("score", base * relative_score).drop("received")


def propagate_labels(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate ``node, label`` seeds along symmetric edges until no new nodes are reached.

    Each node is labelled once, with the label that has the highest total weight among its labelled
    neighbours. Ties go to the smallest label. Returns ``node, label, step, weight``, where seeds
    have step 0 and a null weight.

    This is a breadth-first search: a frontier's neighbours can only be in the previous, current or
    next frontier, so each step checks the last two frontiers instead of all visited nodes. Edges
    into seeds cannot affect the result and are dropped before the first step.
    """
    frontiers = [materialize(seeds.withColumn("step", F.lit(0)))]
    all_edges = materialize(edges)
    seed_nodes = frontiers[0].select(F.col("node").alias("dst"))
    edges = materialize(skew_join(all_edges, seed_nodes, "dst", "left_anti"))
    release(all_edges)
    hot_keys = HotKeys(edges, "src")
    for step in count(1):
        frontier_edges = hot_keys.join(
            edges, frontiers[-1].select(F.col("node").alias("src"), "label")
        )
        votes = frontier_edges.groupBy(F.col("dst").alias("node"), "label").agg(
            F.sum("weight").alias("weight")
        )
        unvisited_votes = votes.join(
            union_all(frontier.select("node") for frontier in frontiers[-2:]),
            "node",
            "left_anti",
        )
        best_labels = first_per_group(
            unvisited_votes, ["node"], [F.desc("weight"), "label"]
        )
        frontier, frontier_size = materialize_and_count(
            best_labels.withColumn("step", F.lit(step))
        )
        frontiers.append(frontier)
        if not frontier_size:
            return union_all(frontiers, fill_missing=True)


def _cache_partition_count(edges: DataFrame) -> int:
    """Choose the partition count for the cached edges.

    Spark does not coalesce a cached DataFrame, so a small graph gets only one partition per core.
    """
    spark = edges.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        input_bytes(edges) // _MIN_PARTITION_BYTES,
    )
    return min(target_partitions, get_shuffle_partitions(spark))
