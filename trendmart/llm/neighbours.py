"""Nearest-neighbour search by cosine similarity, using one HNSW graph per shard.

Vectors are hash-partitioned into shards of a fixed target size, and one task builds each graph.
Hashing the whole row spreads duplicate vectors and duplicate ids evenly. Each block of queries is
searched against every shard, and the per-shard results are merged into a global top k. A task holds
one shard and one block in memory, regardless of table size.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from trendmart.functions.columns import null_to_zero
from trendmart.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    run_lengths,
    run_start_mask,
)
from trendmart.llm.hnsw import EMPTY_SLOT, BATCH_SIZE, Graph
from trendmart.operators.frames import top_k_per_group
from trendmart.scratch import materialize
from trendmart.session import register_pickle_by_value, get_shuffle_partitions

register_pickle_by_value(__name__)

_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class VectorIndex:
    """A sharded HNSW index backed by a DataFrame, which can be saved as Parquet and reloaded.

    ``nodes`` has ``shard, node, vec_ids, embedding, neighbours``. Duplicate vectors within a shard
    share one node. ``neighbours`` is a flattened adjacency list: the base-layer slots, followed by
    the slots of each higher layer that contains the node.
    """

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        shard_rows: int = 16_384,
        links: int = 16,
        beam: int = 64,
    ) -> "VectorIndex":
        """Index every valid ``vec_id, embedding`` row; see ``filter_valid_vectors``.

        Vectors must have the same dimension. ``links`` and ``beam`` are HNSW's M and efConstruction.
        """
        if shard_rows < 1 or links < 2 or beam < 1:
            raise ValueError(
                "shard_rows and beam must be positive, and links at least 2"
            )
        vectors, n_shards = _assign_partitions(
            filter_valid_vectors(vectors), "shard", shard_rows
        )
        schema = (
            "shard int, node int, vec_ids array<bigint>, "
            f"embedding {dict(vectors.dtypes)['embedding']}, neighbours array<int>"
        )
        hashed = vectors.withColumn("draw", F.hash("vec_id", "embedding"))

        def build_graph(shard: pa.Table) -> pa.Table:
            return _build_shard(shard, links, beam)

        return cls(
            materialize(
                _repartition_and_group(hashed, n_shards, "shard").applyInArrow(
                    build_graph, schema
                )
            )
        )

    def search(
        self, queries: DataFrame, k: int = 5, beam: int = 256, block_rows: int = 16_384
    ) -> DataFrame:
        """Return each valid query's approximate top ``k`` as ``query_id, rank, vec_id, score``.

        ``queries`` has ``vec_id, embedding``, and a query never matches its own id. The score is the
        double-precision cosine similarity of the original vectors; ties go to the smaller id. Fewer
        than ``k`` rows are returned if there are not enough candidates. Duplicate ids on either
        side are merged, keeping the highest score. A larger ``beam`` improves recall.
        """
        return self._match(
            queries, k, block_rows, partial(_make_hnsw_proposer, beam=max(beam, k + 1))
        )

    def search_exactly(
        self, queries: DataFrame, k: int = 5, block_rows: int = 16_384
    ) -> DataFrame:
        """Run a brute-force version of ``search``, providing the ground truth for ``recall``."""
        return self._match(queries, k, block_rows, partial(_scan, count=k + 1))

    def _match(
        self, queries: DataFrame, k: int, block_rows: int, make_proposer: Callable
    ) -> DataFrame:
        queries, n_blocks = _assign_partitions(
            filter_valid_vectors(queries), "block", block_rows
        )
        n_shards = (self.nodes.agg(F.max("shard")).first()[0] or 0) + 1
        left = self.nodes.withColumn("block", _explode_partition_ids(n_blocks))
        right = queries.withColumn("shard", _explode_partition_ids(n_shards))
        left, right = (
            _repartition_and_group(side, n_shards * n_blocks, "shard", "block")
            for side in (left, right)
        )

        def match_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _search_tile(shard, block, k, make_proposer)

        matches = left.cogroup(right).applyInArrow(match_tile, _MATCHES_SCHEMA)
        merged = matches.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        ranked = top_k_per_group(
            merged, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )
        return ranked.select("query_id", "rank", "vec_id", "score")


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop null ids and vectors that are null, all zeros, or have null or non-finite elements."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    return vectors.select(F.col("vec_id").cast("bigint"), "embedding").filter(
        F.col("vec_id").isNotNull() & is_finite & is_nonzero
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    hit = F.col("rank").isNotNull().cast("double")
    hit_rate = (
        exact.select(*join_keys)
        .join(retrieved, join_keys, "left")
        .agg(F.avg(hit))
        .first()[0]
    )
    return 1.0 if hit_rate is None else hit_rate


def _assign_partitions(
    vectors: DataFrame, partition_col: str, target_rows: int
) -> tuple[DataFrame, int]:
    """Assign hash partitions of about ``target_rows``; return the rows and the partition count.

    Identical rows would skew one partition, so they are deduplicated. Checking for duplicate ids
    first usually avoids shuffling the vectors for that step.
    """
    id_counts = vectors.groupBy("vec_id").count()
    n_rows, n_ids = id_counts.agg(null_to_zero(F.sum("count")), F.count("*")).first()
    n_partitions = max(math.ceil(n_rows / target_rows), 1)
    deduplicated = vectors if n_rows == n_ids else vectors.distinct()
    partition_id = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n_partitions)).cast(
        "int"
    )
    return deduplicated.withColumn(partition_col, partition_id), n_partitions


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _repartition_and_group(df: DataFrame, n_groups: int, *keys: str) -> GroupedData:
    """Group with an explicit partition count so AQE does not coalesce small, CPU-heavy tasks."""
    n_tasks = min(4 * n_groups, 16 * get_shuffle_partitions(df.sparkSession))
    return df.repartition(n_tasks, *keys).groupBy(*keys)


def _to_scaled_matrix(embeddings: pa.ChunkedArray) -> np.ndarray:
    """Convert embeddings to a float64 matrix, scaling each row by a power of two.

    The scaling is exact and prevents overflow when values are squared.
    """
    if len(pc.unique(pc.list_value_length(embeddings))) > 1:
        raise ValueError("The embeddings differ in length")
    matrix = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _build_shard(rows: pa.Table, links: int, beam: int) -> pa.Table:
    rows = rows.sort_by([("draw", "ascending"), ("vec_id", "ascending")])
    vectors = _to_scaled_matrix(rows["embedding"])
    _, first_idx, inverse_idx = np.unique(
        vectors, axis=0, return_index=True, return_inverse=True
    )
    unique_idx, node_ids = np.unique(first_idx[inverse_idx], return_inverse=True)
    members = np.unique(np.column_stack([node_ids, rows["vec_id"]]), axis=0)
    graph = Graph.build(
        _l2_normalize(vectors[unique_idx]).astype(np.float32), links, beam
    )

    source_nodes = np.concatenate(
        [np.indices(layer.shape)[0].ravel() for layer in graph.layers]
    )
    slots = np.concatenate([layer.ravel() for layer in graph.layers])
    return pa.table(
        {
            "shard": rows["shard"].take(unique_idx),
            "node": np.arange(len(unique_idx), dtype=np.int32),
            "vec_ids": _group_by_node(*members.T),
            "embedding": rows["embedding"].take(unique_idx),
            "neighbours": _group_by_node(source_nodes, slots),
        }
    )


def _group_by_node(node_ids: np.ndarray, values: np.ndarray) -> pa.ListArray:
    grouped = values[np.argsort(node_ids, kind="stable")]
    return pa.ListArray.from_arrays(lengths_to_offsets(np.bincount(node_ids)), grouped)


def _unpack_layers(neighbours: pa.ChunkedArray) -> list[np.ndarray]:
    """Split the flattened adjacency lists into one array per layer.

    The last node is only in the base layer, so its slot count determines the layer widths.
    """
    slots = pc.list_flatten(neighbours).to_numpy()
    sizes = pc.list_value_length(neighbours).to_numpy()
    starts = lengths_to_offsets(sizes)[:-1]
    base_width = sizes[-1]
    bounds = [0, *range(base_width, sizes[0] + 1, base_width // 2)]
    return [
        slots[starts[sizes >= hi, None] + np.arange(lo, hi)]
        for lo, hi in zip(bounds, bounds[1:])
    ]


def _make_hnsw_proposer(shard: pa.Table, vectors: np.ndarray, beam: int) -> Callable:
    graph = Graph(
        _l2_normalize(vectors).astype(np.float32), _unpack_layers(shard["neighbours"])
    )

    def find_candidates(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        nodes = graph.search(_l2_normalize(queries).astype(np.float32), beam)
        return np.nonzero(nodes != EMPTY_SLOT)[0], nodes[nodes != EMPTY_SLOT]

    return find_candidates


def _scan(shard: pa.Table, vectors: np.ndarray, count: int) -> Callable:
    unit_vectors = _l2_normalize(vectors)
    n_candidates = min(count, len(shard))

    def find_candidates(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        similarities = _l2_normalize(queries) @ unit_vectors.T
        cutoff = np.partition(similarities, -n_candidates, axis=1)[
            :, -n_candidates, None
        ]
        return np.nonzero(similarities >= cutoff - np.finfo(np.float32).eps)

    return find_candidates


def _search_tile(
    nodes: pa.Table, block: pa.Table, k: int, make_proposer: Callable
) -> pa.Table:
    """Return the top ``k`` ids for each query from its candidate nodes.

    Falls back to a full shard scan when duplicate ids leave a query with fewer than ``k`` results.
    """
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(nodes) and len(block):
        nodes = nodes.sort_by("node")
        shard = _Shard(nodes)
        all_nodes = np.arange(len(nodes))
        find_candidates = make_proposer(nodes, shard.vectors)
        for start in range(0, len(block), BATCH_SIZE):
            batch = block.slice(start, BATCH_SIZE)
            query_ids, queries = batch["vec_id"].to_numpy(), _to_scaled_matrix(
                batch["embedding"]
            )
            matches = [shard.best(query_ids, queries, *find_candidates(queries), k)]
            for fallback_idx in np.flatnonzero(
                np.bincount(matches[0][0], minlength=len(batch)) < k
            ):
                matches.append(
                    shard.best(
                        query_ids,
                        queries,
                        np.full_like(all_nodes, fallback_idx),
                        all_nodes,
                        k,
                    )
                )
            results += [
                (query_ids[query_idx], vec_id, score)
                for query_idx, vec_id, score in matches
            ]
    return pa.table(
        list(map(np.concatenate, zip(*results))), names=["query_id", "vec_id", "score"]
    )


class _Shard:
    """In-memory view of a shard: each node's vector and the vector ids that map to it."""

    def __init__(self, nodes: pa.Table):
        self.vectors = _to_scaled_matrix(nodes["embedding"])
        self._norms = np.linalg.norm(self.vectors, axis=1)
        self._members = pc.list_flatten(nodes["vec_ids"]).to_numpy()
        self._copies = pc.list_value_length(nodes["vec_ids"]).to_numpy()
        self._first_member = lengths_to_offsets(self._copies)

    def best(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        query_idx: np.ndarray,
        node_idx: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rerank query-node pairs exactly and keep each query's top ``k``, excluding its own id."""
        dot_products = (queries[query_idx] * self.vectors[node_idx]).sum(axis=1)
        score = dot_products / (
            np.linalg.norm(queries, axis=1)[query_idx] * self._norms[node_idx]
        )
        # Among duplicate vectors, only the k smallest ids other than the query's can make the top k.
        n_candidates = np.minimum(self._copies[node_idx], k + 1)
        vec_id = self._members[
            concat_ranges(self._first_member[node_idx], n_candidates)
        ]
        query_idx = query_idx.repeat(n_candidates)
        score = score.repeat(n_candidates)

        order = np.lexsort((-score, vec_id, query_idx))
        order = order[run_start_mask(query_idx[order]) | run_start_mask(vec_id[order])]
        order = order[query_ids[query_idx[order]] != vec_id[order]]
        order = order[np.lexsort((-score[order], query_idx[order]))]
        top_k = order[
            concat_ranges(0, run_lengths(run_start_mask(query_idx[order]))) < k
        ]
        return query_idx[top_k], vec_id[top_k], score[top_k]
