"""Test the GRU model against a token-by-token reference, finite differences and held-out text."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    get_fold,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, collect_rows, sample_dir
from trendmart.llm.gru import END_UNIT, Adam, Network, NetworkShape
from trendmart.llm.jobs import language_model_scores
from trendmart.llm.language_model import LanguageModel, TrainingConfig
from trendmart.sources.tables import read_table

SMALL_SHAPE = NetworkShape(hidden=3, classes=3, members=4)


def random_network():
    size = len(Network(SMALL_SHAPE).weights)
    return Network(SMALL_SHAPE, np.random.default_rng(0).normal(0, 0.7, size))


def reference_log_likelihood(network, units):
    total = 0
    previous = END_UNIT
    class_size = network.shape.members
    for unit in units:
        if previous == END_UNIT:
            state = np.zeros(network.shape.hidden)
        x = np.split(
            network.from_input @ network.embedding[:, previous]
            + network.gate_bias.T[0],
            3,
        )
        h = np.split(network.from_state @ state, 3)
        update_gate, reset_gate = (
            1 / (1 + np.exp(-x[gate] - h[gate])) for gate in (0, 1)
        )
        state = update_gate * state + (1 - update_gate) * np.tanh(
            x[2] + reset_gate * h[2]
        )
        class_exp = np.exp(network.to_class @ state + network.class_bias.T[0])
        unit_exp = np.exp(network.to_unit @ state + network.unit_bias.T[0]).reshape(
            -1, class_size
        )
        probs = (
            (class_exp / class_exp.sum())[:, None]
            * unit_exp
            / unit_exp.sum(axis=1, keepdims=True)
        )
        total = total + math.log(probs.ravel()[unit])
        previous = unit
    return total


def expected_unigram_scores(rows, training_rows):
    counts = Counter(
        token for _, text in training_rows for token in [*split_words(text), None]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        unigram_score = math.fsum(
            math.log10((count + 0.5) / total) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), unigram_score


def test_hidden_state_resets_only_at_document_boundaries():
    network = random_network()
    rng = np.random.default_rng(1)
    docs = [
        np.append(rng.integers(1, SMALL_SHAPE.units, n), END_UNIT)
        for n in (5, 0, 9000, 5, 700, 1)
    ]
    actual = network.log_likelihoods(
        np.concatenate(docs), np.array(list(map(len, docs)))
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(network, doc) for doc in docs]
    )


def test_backpropagation_agrees_with_finite_differences():
    network = random_network()
    targets = np.array([[3, 7, END_UNIT, 11, 2, 2], [9, 9, 1, 4, END_UNIT, 5]]).T
    inputs = np.vstack([[END_UNIT, END_UNIT], targets[:-1]])

    def loss(weights):
        perturbed = Network(SMALL_SHAPE, weights)
        return (
            -sum(reference_log_likelihood(perturbed, seq) for seq in targets.T)
            / targets.size
        )

    deltas = 1e-6 * np.eye(len(network.weights))
    expected = [
        (loss(network.weights + d) - loss(network.weights - d)) / 2e-6 for d in deltas
    ]
    gradient, _ = network.gradient(inputs, targets, np.zeros((SMALL_SHAPE.hidden, 2)))
    assert gradient == pytest.approx(expected, abs=1e-7)


def test_network_learns_long_range_dependency():
    def make_doc(first, last):
        return [first, 3, 3, 3, last, END_UNIT]

    network = Network.untrained(NetworkShape(8, 2, 2), np.ones(4))
    stream = np.concatenate(
        [make_doc(x, x) for x in np.random.default_rng(0).integers(1, 3, 3000)]
    )
    optimizer = Adam(0.02)
    for _ in range(5):
        network.train(stream, 16, optimizer)
    match_score, mismatch_score = network.log_likelihoods(
        np.r_[make_doc(1, 1), make_doc(1, 2)], np.array([6, 6])
    )
    assert match_score > mismatch_score + 3


def test_broadcast_and_join_scores_match_on_edge_cases(spark, at_scale):
    training_rows = [
        *EDGE_CASE_ROWS[::2],
        *((n, generate_text(n, 80) + " " + "x" * 99) for n in range(40)),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 80) + " " + "x" * 99),
        (50, generate_text(50, 20_000)),
    ]
    model = LanguageModel.fit(
        documents(spark, training_rows), TrainingConfig(SMALL_SHAPE, phases=1)
    )
    scored = collect_rows(model.score(documents(spark, rows)))
    assert_same_rows(
        [row[:4] for row in scored], expected_unigram_scores(rows, training_rows)
    )
    assert all(-math.inf < row[4] < 0 for row in scored)
    assert_same_rows(model.score(documents(spark, rows), shared_tokens=3), scored)

    # A unit's mass is the sum of its in-vocabulary tokens' smoothed counts, plus at most one
    # pseudocount for out-of-vocabulary words.
    tokens, counts = zip(*collect_rows(model.counts))
    in_vocab_mass = np.bincount(
        model.units.of(pa.array(tokens)), np.add(counts, 0.5), SMALL_SHAPE.units
    )
    assert (model.units.mass - in_vocab_mass).tolist() == [0, 0.5, *[0] * 5, *[0.5] * 5]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=len)
def test_handles_empty_training_set(spark, rows):
    model = LanguageModel.fit(documents(spark, []), TrainingConfig(phases=1))
    scored = collect_rows(model.score(documents(spark, rows)))
    assert_same_rows([row[:4] for row in scored], expected_unigram_scores(rows, []))
    assert [row[4] for row in scored] == pytest.approx(
        [row[1] * math.log10(0.5) for row in scored]
    )


def test_model_beats_unigram_baseline_on_held_out_documents(spark):
    data_dir = sample_dir("sf0.01")
    rows = collect_rows(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    training_rows = [row for row in rows if get_fold(row[0]) != 1]
    n_training_tokens = sum(len(split_words(text)) + 1 for _, text in training_rows)
    scored = collect_rows(language_model_scores(spark, data_dir))
    expected = [
        (
            doc_id,
            get_fold(doc_id) == 1,
            n_tokens,
            n_known,
            n_training_tokens,
            unigram_score,
        )
        for doc_id, n_tokens, n_known, unigram_score in expected_unigram_scores(
            rows, training_rows
        )
    ]
    assert_same_rows([row[:6] for row in scored], expected)
    gains = [(row[6] - row[5]) / row[2] for row in scored if row[1]]
    assert np.median(gains) > 0.2 and np.mean(np.greater(gains, 0)) > 0.9
