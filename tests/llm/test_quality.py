"""Test boosted trees and quality scores using held-out accuracy and a reference tree traversal."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import EDGE_CASE_ROWS, documents, get_fold, generate_text
from tests.support import create_df, collect_rows, sample_dir
from trendmart.llm.boosting import BoostingConfig, fit_forest
from trendmart.llm.jobs import quality_scores
from trendmart.llm.quality import drop_low_quality, fit_quality_model, score_quality
from trendmart.llm.text_statistics import compute_document_statistics
from trendmart.sources.tables import read_table

# Synthetic documents: even ids are spam and odd ids are prose.
ROWS = [
    (n, generate_text(n, 50 + n) if n % 2 else f"{generate_text(n, 1)}!! " * (50 + n))
    for n in range(200)
]
LABELS = [(n, n % 2) for n in range(120)]


def labels(spark, rows):
    return create_df(spark, rows, "doc_id bigint, quality int")


def test_forest_learns_feature_interaction_and_matches_tree_traversal():
    features = np.random.default_rng(0).random((6000, 4), np.float32)
    targets = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(int)
    forest = fit_forest(
        features[:4000], targets[:4000], BoostingConfig(trees=30, depth=3)
    )
    probs = forest.probabilities(features[4000:])
    assert ((probs > 0.5) == targets[4000:]).mean() > 0.97

    for row, prob in zip(features[4000:4050], probs):
        margin = forest.prior
        for tree in range(0, 30 * 16, 16):
            node = 1
            while node < 8:
                node = 2 * node + (
                    row[forest.feature[tree + node]] > forest.threshold[tree + node]
                )
            margin += forest.value[tree + node]
        assert prob == pytest.approx(1 / (1 + math.exp(-margin)))


def test_statistics_use_full_text_and_are_independent_of_batching():
    long_text = generate_text(0, 200_000)
    texts = [
        *(text or "" for _, text in EDGE_CASE_ROWS),
        long_text,
        long_text[:-1] + "!",
    ]
    batch_stats = compute_document_statistics(pa.array(texts))
    per_doc_stats = np.vstack(
        [compute_document_statistics(pa.array([text])) for text in texts]
    )
    assert np.isfinite(batch_stats).all() and np.allclose(batch_stats, per_doc_stats)
    assert (batch_stats[-1] != batch_stats[-2]).any()


def test_handles_edge_case_rows_and_labels(spark):
    docs = documents(spark, [*ROWS, *EDGE_CASE_ROWS, (1000, generate_text(0, 200_000))])
    edge_case_labels = [(None, 1), (3, None), (5, 1), (7, 0), (9999, 1)]
    model = fit_quality_model(
        docs, labels(spark, LABELS + edge_case_labels), max_examples=100
    )
    scored = collect_rows(score_quality(docs, model))
    scores = dict(scored)
    assert len(scored) == docs.count() and all(0 <= score <= 1 for _, score in scored)
    assert (
        all((scores[n] >= 0.3) == n % 2 for n in range(120, 200))
        and scores[-5] == scores[-4]
    )

    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert filtered_df.count() == sum(score >= 0.3 for _, score in scored)

    refit_model = fit_quality_model(
        docs.repartition(5), labels(spark, edge_case_labels + LABELS), 100
    )
    assert np.array_equal(model.value, refit_model.value)


@pytest.mark.parametrize(
    "rows, given", [([], LABELS), (ROWS, [])], ids=["docs", "labels"]
)
def test_scores_default_to_half_without_training_examples(spark, rows, given):
    docs = documents(spark, rows)
    scored = score_quality(docs, fit_quality_model(docs, labels(spark, given)))
    assert [score for _, score in collect_rows(scored)] == [0.5] * len(rows)


def test_held_out_accuracy_on_sample_data(spark):
    data_dir = sample_dir("sf0.1")
    true_labels = dict(
        collect_rows(read_table(spark, data_dir, "labels").select("doc_id", "quality"))
    )
    scored = collect_rows(quality_scores(spark, data_dir))
    assert all(
        row[1] == (get_fold(row[0]) == 0) and row[3] == (row[2] >= 0.3)
        for row in scored
    )
    for label, min_recall in ((0, 0.9), (1, 0.99)):
        predictions = [
            row[3] for row in scored if row[1] and true_labels.get(row[0]) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions)
