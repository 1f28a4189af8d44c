"""Connected components by randomised contraction.

In each iteration, every task computes the local components of a block of edges and proposes each
component's lowest-hash node as a candidate leader. The hash is reseeded per iteration. Each node
selects its lowest-hash candidate, and edges are rewritten to connect leaders. The graph shrinks by
at least a constant factor each time, so even a long chain converges in a logarithmic number of
iterations, and high-degree nodes only go through aggregations or salted joins. See Bögeholz, Brand
and Todor, "In-database connected component analysis", ICDE 2020.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmart.operators.skew import skew_join
from trendmart.scratch import materialize, materialize_and_count, release
from trendmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

LINKS_PER_BLOCK = 1_000_000


def with_component_summary(
    nodes: DataFrame, key: str, edges: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Compute ``agg_exprs`` per connected component and join the results to each node.

    ``key`` is the unique ``bigint`` node id column. ``edges`` has two columns of node ids and is
    treated as undirected.
    """
    components = connected_components(edges).withColumnRenamed("node", key)
    labeled_nodes = materialize(
        nodes.join(components, key, "left").withColumn(
            "component", F.coalesce("component", key)
        )
    )
    return skew_join(
        labeled_nodes, labeled_nodes.groupBy("component").agg(*agg_exprs), "component"
    ).drop("component")


def connected_components(
    edges: DataFrame, links_per_block: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Return ``node, component`` for non-isolated nodes; ``component`` is an arbitrary member id."""
    edges, edge_count = materialize_and_count(_deduplicate_links(edges.toDF("a", "b")))
    leader_mappings = []
    while edge_count or not leader_mappings:
        leaders = materialize(
            _choose_leaders(edges, len(leader_mappings), links_per_block)
        )
        leader_mappings.append(leaders)
        contracted, edge_count = materialize_and_count(_contract_graph(edges, leaders))
        release(edges)
        edges = contracted

    resolved = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        joined = skew_join(leaders, resolved.toDF("leader", "top"), "leader", "left")
        resolved = joined.select("node", F.coalesce("top", "leader").alias("leader"))
    return resolved.toDF("node", "component")


def merge_trees(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Run task-local union-find: attach each tree to its smallest neighbour, compress paths, repeat.

    ``roots`` maps each node to the smallest node in its tree. It is mutated and must not be reused.
    ``edges`` has shape ``(2, num_edges)``. Returns the roots after adding those edges.
    """
    while True:
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
        if not edges.size:
            return roots
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents


def _deduplicate_links(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _choose_leaders(edges: DataFrame, seed: int, links_per_block: int) -> DataFrame:
    def hash_priority(node_col: str) -> Column:
        return F.xxhash64(node_col, F.lit(seed))

    prioritized_edges = edges.select(
        "a",
        "b",
        hash_priority("a").alias("priority_a"),
        hash_priority("b").alias("priority_b"),
    )
    candidates = prioritized_edges.mapInArrow(
        partial(_propose_leaders, links_per_block=links_per_block),
        "node bigint, leader bigint",
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", hash_priority("leader")).alias("leader")
    )


def _contract_graph(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    joined = edges
    for endpoint in ("a", "b"):
        joined = skew_join(
            joined, leaders.toDF(endpoint, f"leader_{endpoint}"), endpoint, like=edges
        )
    return _deduplicate_links(
        joined.select(F.col("leader_a").alias("a"), F.col("leader_b").alias("b"))
    )


def _propose_leaders(
    batches: Iterator[pa.RecordBatch], links_per_block: int
) -> Iterator[pa.RecordBatch]:
    block, edge_count = [], 0
    for batch in batches:
        block.append(batch)
        edge_count += len(batch)
        if edge_count >= links_per_block:
            yield _find_block_leaders(block)
            block, edge_count = [], 0
    if block:
        yield _find_block_leaders(block)


def _find_block_leaders(block: list[pa.RecordBatch]) -> pa.RecordBatch:
    a, b, priority_a, priority_b = (
        column.to_numpy() for column in pa.Table.from_batches(block).columns
    )
    nodes, first_indices, endpoints = np.unique(
        np.concatenate([a, b]), return_index=True, return_inverse=True
    )
    priority_order = np.argsort(np.concatenate([priority_a, priority_b])[first_indices])
    nodes = nodes[priority_order]
    endpoints = np.argsort(priority_order)[endpoints].reshape(2, -1)
    roots = merge_trees(np.arange(len(nodes)), endpoints)
    return pa.record_batch([nodes, nodes[roots]], names=["node", "leader"])
