"""Test HNSW nearest-neighbour search against brute-force cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows, sample_dir
from trendmart.llm.hnsw import EMPTY_SLOT, Graph
from trendmart.llm.jobs import nearest_neighbours
from trendmart.llm.neighbours import VectorIndex, recall
from trendmart.sources.tables import read_table


def create_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.table(
        [[row[0] for row in rows], [row[1] for row in rows]], schema=schema
    )
    conflicting_cols = dict.fromkeys(
        ["shard", "block", "node", "score", "rank"], F.lit("extra")
    )
    return spark.createDataFrame(table).withColumns(conflicting_cols)


def brute_force_neighbours(rows, query_modulus):
    ids = np.array([row[0] for row in rows])
    matrix = np.array([row[1] for row in rows], float)
    norms = np.linalg.norm(matrix, axis=1)
    for query_idx in np.flatnonzero(ids % query_modulus == 0):
        scores = (matrix * matrix[query_idx]).sum(axis=1) / (norms * norms[query_idx])
        top_k = [idx for idx in np.lexsort((ids, -scores))[:6] if idx != query_idx][:5]
        for rank, idx in enumerate(top_k, 1):
            yield int(ids[query_idx]), rank, int(ids[idx]), float(scores[idx])


def test_layers_shrink_and_have_unique_intra_layer_edges():
    vectors = np.random.default_rng(0).normal(size=(600, 8)).astype(np.float32)
    graph = Graph.build(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 8, 32)
    assert [layer.shape for layer in graph.layers] == [
        (600, 16),
        (75, 8),
        (9, 8),
        (1, 8),
    ]
    for layer in graph.layers[:-1]:
        for node, slots in enumerate(layer):
            neighbours = slots[slots != EMPTY_SLOT].tolist()
            assert 0 < len(neighbours) == len(set(neighbours) - {node}) and max(
                neighbours
            ) < len(layer)


@pytest.mark.parametrize("spread", [1.0, 1e-4])
def test_full_width_beam_returns_each_node_once_sorted_by_distance(spread):
    vectors = 1 + spread * np.random.default_rng(0).normal(size=(300, 600))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    neighbours = Graph.build(vectors, 32, 64).search(vectors[:20], 310)
    assert (neighbours[:, 300:] == EMPTY_SLOT).all()
    assert (np.sort(neighbours[:, :300]) == np.arange(300)).all()
    distances = np.linalg.norm(
        vectors[neighbours[:, :300]] - vectors[:20, None], axis=2
    )
    assert (np.diff(distances) >= -1e-5 * spread).all()


def test_recall_is_high_across_shards_and_blocks_with_skewed_vectors(spark):
    matrix = np.random.default_rng(0).normal(size=(6000, 32))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    vectors = create_vectors_df(spark, rows)
    index = VectorIndex.build(vectors, 2000)
    queries = vectors.filter("vec_id % 20 = 0")
    assert index.nodes.agg(F.sum(F.size("vec_ids"))).first()[0] == len(rows)
    exact = index.search_exactly(queries, block_rows=100)
    assert_same_rows(exact, brute_force_neighbours(rows, 20))
    assert recall(index.search(queries, beam=32, block_rows=100), exact) >= 0.95


def test_duplicate_ids_and_rows_do_not_saturate_shards_or_beam(spark):
    matrix = np.random.default_rng(0).normal(size=(600, 8))
    duplicate_id_rows = [(0, (matrix[0] + noise / 1000).tolist()) for noise in matrix]
    rows = [
        *enumerate(matrix.tolist()),
        *duplicate_id_rows,
        *[(1, matrix[1].tolist())] * 600,
    ]
    index = VectorIndex.build(create_vectors_df(spark, rows), shard_rows=300)
    assert (
        max(size for _, size in collect_rows(index.nodes.groupBy("shard").count()))
        <= 300
    )
    query = create_vectors_df(spark, rows[:1])
    expected = list(brute_force_neighbours(rows[:600], 600))
    assert_same_rows(index.search(query, beam=16), expected)
    assert_same_rows(index.search_exactly(query), expected)


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (5, [1.0, 0.0]),
        (4, [1e300, 0.0]),
        (3, [0.0, 1e-300]),
        (3, [0.0, 1e-300]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    vectors = create_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    )
    expected = [
        *[(3, 1, 4, 0.0), (3, 2, 5, 0.0)],
        *[(4, 1, 5, 1.0), (4, 2, 3, 0.0)],
        *[(5, 1, 4, 1.0), (5, 2, 3, 0.0)],
    ]
    assert_same_rows(VectorIndex.build(vectors, shard_rows=1).search(vectors), expected)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=len)
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors = create_vectors_df(spark, rows)
    assert collect_rows(VectorIndex.build(vectors).search(vectors)) == []


def test_recall_and_scores_on_sample_data(spark):
    data_dir = sample_dir("sf0.1")
    rows = collect_rows(
        read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    )
    exact = {
        (query, neighbour): score
        for query, _, neighbour, score in brute_force_neighbours(rows, 50)
    }
    actual = {
        (query, neighbour): score
        for query, _, neighbour, score in collect_rows(
            nearest_neighbours(spark, data_dir)
        )
    }
    common_pairs = exact.keys() & actual.keys()
    assert len(actual) == len(exact) and len(common_pairs) >= 0.95 * len(exact)
    assert all(
        actual[pair] == pytest.approx(exact[pair], abs=1e-14) for pair in common_pairs
    )
