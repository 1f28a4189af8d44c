"""Document scoring with a recurrent language model trained on the corpus.

Tokens are lowercased words plus one end-of-document token. The vocabulary is unbounded and stays in
a Spark table. A fixed-size network (see ``gru``) predicts *units*, i.e. word classes: each frequent
word has its own unit, and other words are grouped by suffix. A word's probability within its unit
comes from corpus counts with add-0.5 smoothing, with one pseudocount reserved for unseen words.

Training is data-parallel and covers every training token over a few phases. In each phase, all
tasks start from the same weights and train on their own partition, and Spark averages the results,
weighted by token count. Failed tasks can safely be retried.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.functions.columns import null_to_zero
from trendmart.llm.batches import (
    split_lowercase_words,
    lengths_to_offsets,
    run_sums,
    iter_text_blocks,
)
from trendmart.llm.corpus import select_texts
from trendmart.llm.gru import END_UNIT, Adam, Network, NetworkShape
from trendmart.scratch import materialize, materialize_and_measure
from trendmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

SMOOTHING = 0.5
# Words are never empty, so the empty string is a safe end-of-document token.
_END_TOKEN = ""
_OTHER_UNIT = 1
_SUFFIX_CHARS = 3
_MAX_BROADCAST_TOKEN_LENGTH = 48
_BANDS_PER_DOUBLING = 8
_BLOCK_BYTES = 12 << 20
_WEIGHTS_PER_ROW = 16
_PARTIAL_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, log_units double, "
    "rare array<string>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each epoch is split into ``phases`` that end in weight averaging.

    Backpropagation is truncated to ``window`` tokens. ``learning_rate`` decays linearly.
    """

    shape: NetworkShape = NetworkShape()
    epochs: int = 1
    phases: int = 3
    window: int = 16
    learning_rate: float = 0.015


@dataclass(frozen=True)
class UnitVocabulary:
    """Token-to-unit mapping. Units are ordered: end token, catch-all, ``words``, ``endings``.

    ``mass`` is each unit's total smoothed count.
    """

    words: pa.Array
    endings: pa.Array
    mass: np.ndarray

    def of(self, tokens: pa.Array) -> np.ndarray:
        word_offset = _OTHER_UNIT + 1
        word_unit = pc.add(pc.index_in(tokens, self.words), word_offset)
        suffix_idx = pc.index_in(
            pc.utf8_slice_codeunits(tokens, -_SUFFIX_CHARS), self.endings
        )
        unit = pc.coalesce(
            word_unit, pc.add(suffix_idx, word_offset + len(self.words)), _OTHER_UNIT
        )
        return (
            pc.if_else(pc.equal(tokens, _END_TOKEN), END_UNIT, unit)
            .to_numpy()
            .astype(np.int32)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model and its corpus statistics.

    ``counts`` has ``token, count`` for the ``n_distinct`` training tokens and sums to ``n_tokens``.
    """

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    units: UnitVocabulary
    shape: NetworkShape
    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, training: TrainingConfig = TrainingConfig()
    ) -> "LanguageModel":
        """Train on all of ``docs``, including duplicate rows. Empty input gives a uniform model."""
        texts, shape = select_texts(docs), training.shape
        counts, (n_tokens, n_distinct) = materialize_and_measure(
            texts.select("text")
            .mapInArrow(_count, "token string, count bigint")
            .groupBy("token")
            .agg(F.sum("count").alias("count")),
            F.struct(null_to_zero(F.sum("count")), F.count("*")),
        )
        units = _build_unit_vocabulary(counts, shape.units)
        weights = Network.untrained(shape, units.mass).weights
        n_steps = training.epochs * training.phases
        for step in range(n_steps):
            in_phase = (
                F.pmod(F.xxhash64("doc_id"), training.phases) == step % training.phases
            )
            rate = training.learning_rate * (1 - step / n_steps)
            train_fn = partial(
                _train_partition,
                units=units,
                weights=weights,
                training=training,
                rate=rate,
            )
            replicas = texts.filter(in_phase).mapInArrow(
                train_fn, "row int, tokens bigint, weights array<float>"
            )
            weights = _average_weights(replicas, weights)
        return cls(counts, n_tokens, n_distinct, units, shape, weights)

    def score(self, docs: DataFrame, shared_tokens: int = 500_000) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, base_score, score`` for every input row.

        ``score`` is the log10 probability of the full text, with the hidden state carried across
        all of its tokens. ``base_score`` is a unigram baseline. ``n_known`` counts the tokens seen
        in training. Null or blank text consists of just the end token. Duplicate rows and rows with
        null ids each produce their own output row.

        Counts for up to ``shared_tokens`` of the most frequent tokens are broadcast to keep hot
        keys out of the lookup join for the remaining tokens. This limit does not affect results.
        """
        frequent = _collect_frequent_tokens(self.counts, shared_tokens)
        score_fn = partial(
            _score_partition,
            units=self.units,
            shape=self.shape,
            weights=self.weights,
            frequent=docs.sparkSession.sparkContext.broadcast(frequent),
        )
        partial_scores = materialize(
            select_texts(docs)
            .mapInArrow(score_fn, _PARTIAL_SCORES_SCHEMA)
            .withColumn("row", F.monotonically_increasing_id())
        )
        rare_token_stats = (
            partial_scores.select("row", F.explode("rare").alias("token"))
            .join(self.counts, "token")
            .groupBy("row")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("rare_gain"),
            )
        )
        log_counts = F.col("log_counts") + null_to_zero("rare_gain")
        log_total = math.log10(self.n_tokens + SMOOTHING * (self.n_distinct + 1))
        return partial_scores.join(rare_token_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + null_to_zero("rare_known")).alias("n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("log_units")).alias("score"),
        )


def _collect_most_frequent(counts: DataFrame, key_col: str, limit: int) -> pa.Table:
    """Collect the top ``limit`` rows by count, skipping long keys to bound the result size."""
    eligible = counts.filter(F.octet_length(key_col) <= _MAX_BROADCAST_TOKEN_LENGTH)
    return (
        eligible.orderBy(F.desc("count"), key_col)
        .limit(limit)
        .toArrow()
        .combine_chunks()
    )


def _collect_frequent_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent short tokens without a global sort.

    Counts are bucketed into a few hundred log-scale bands, keeping as many whole bands as fit.
    """
    eligible = counts.filter(F.octet_length("token") <= _MAX_BROADCAST_TOKEN_LENGTH)
    band = F.floor(F.log2("count") * _BANDS_PER_DOUBLING)
    band_sizes = sorted(
        eligible.groupBy(band).agg(F.count("*")).collect(), reverse=True
    )
    running_totals = accumulate(size for _, size in band_sizes)
    top_bands = [
        band_id
        for (band_id, _), total in zip(band_sizes, running_totals)
        if total <= limit
    ]
    return eligible.filter(band.isin(top_bands)).toArrow().combine_chunks()


def _build_unit_vocabulary(counts: DataFrame, n_units: int) -> UnitVocabulary:
    """Allocate half of the units to the most frequent words and half to suffixes of the rest."""
    is_end = F.col("token") == _END_TOKEN
    units_per_kind = (n_units - _OTHER_UNIT - 1) // 2
    words = _collect_most_frequent(counts.filter(~is_end), "token", units_per_kind)
    smoothed_count = F.sum(F.col("count") + SMOOTHING)
    suffix_counts, total_suffix_mass = materialize_and_measure(
        counts.filter(~is_end & ~F.col("token").isin(words["token"].to_pylist()))
        .groupBy(F.right("token", F.lit(_SUFFIX_CHARS)).alias("ending"))
        .agg(smoothed_count.alias("count")),
        null_to_zero(F.sum("count")),
    )
    suffixes = _collect_most_frequent(suffix_counts, "ending", units_per_kind)
    n_end_tokens = counts.filter(is_end).agg(null_to_zero(F.sum("count"))).first()[0]
    other_mass = total_suffix_mass - suffixes["count"].to_numpy().sum()
    mass = (
        np.concatenate([[n_end_tokens, other_mass], words["count"], suffixes["count"]])
        + SMOOTHING
    )
    return UnitVocabulary(
        words["token"].combine_chunks(),
        suffixes["ending"].combine_chunks(),
        np.pad(mass, (0, n_units - len(mass))),
    )


def _average_weights(replicas: DataFrame, previous_weights: np.ndarray) -> np.ndarray:
    """Average the replicas, weighted by token count. Only the averaged model reaches the driver."""
    means = [
        F.sum(F.col("weights")[i].cast("double") * F.col("tokens")) / F.sum("tokens")
        for i in range(_WEIGHTS_PER_ROW)
    ]
    rows = (
        replicas.groupBy("row")
        .agg(F.array(*means).alias("weights"))
        .toArrow()
        .sort_by("row")
    )
    averaged = pc.list_flatten(rows["weights"]).to_numpy().astype(np.float32)
    return averaged[: len(previous_weights)] if len(rows) else previous_weights


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, each token's index into it, and the token count per text."""
    words, n_words = split_lowercase_words(texts)
    encoded = words.dictionary_encode()
    vocab = pa.concat_arrays([encoded.dictionary, pa.array([_END_TOKEN], words.type)])
    codes = np.insert(encoded.indices.to_numpy(), np.cumsum(n_words), len(vocab) - 1)
    return vocab, codes, n_words + 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        vocab, codes, _ = _tokenize(block["text"])
        yield pa.record_batch({"token": vocab, "count": np.bincount(codes)})


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    units: UnitVocabulary,
    weights: np.ndarray,
    training: TrainingConfig,
    rate: float,
) -> Iterator[pa.RecordBatch]:
    network = Network(training.shape, weights.copy())
    optimizer = Adam(rate)
    n_tokens = 0
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        vocab, codes, _ = _tokenize(block["text"])
        network.train(units.of(vocab)[codes], training.window, optimizer)
        n_tokens += len(codes)
    if n_tokens:
        padded = np.pad(network.weights, (0, -len(weights) % _WEIGHTS_PER_ROW))
        rows = pa.ListArray.from_arrays(
            np.arange(0, len(padded) + 1, _WEIGHTS_PER_ROW), padded
        )
        row_ids = np.arange(len(rows), dtype=np.int32)
        yield pa.record_batch(
            {"row": row_ids, "tokens": np.full(len(rows), n_tokens), "weights": rows}
        )


def _score_partition(
    batches: Iterator[pa.RecordBatch],
    units: UnitVocabulary,
    shape: NetworkShape,
    weights: np.ndarray,
    frequent: Broadcast,
) -> Iterator[pa.RecordBatch]:
    """Compute partial scores, treating tokens missing from ``frequent`` as unseen.

    Those tokens are returned in ``rare`` so that a later join can look up their counts.
    """
    network = Network(shape, weights)
    lookup = frequent.value
    log_mass = np.log10(np.maximum(units.mass, SMOOTHING))
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        vocab, codes, lengths = _tokenize(block["text"])
        lookup_idx = pc.index_in(vocab, lookup["token"])
        counts = lookup["count"].take(lookup_idx).fill_null(0).to_numpy()
        unit_ids = units.of(vocab)
        starts = lengths_to_offsets(lengths)[:-1]
        is_rare = (counts == 0)[codes]
        n_rare = run_sums(is_rare, lengths)
        log_units = network.log_likelihoods(unit_ids[codes], lengths) / math.log(10)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_tokens": lengths,
                "n_known": lengths - n_rare,
                "log_counts": np.add.reduceat(
                    np.log10(counts + SMOOTHING)[codes], starts
                ),
                "log_units": log_units
                - np.add.reduceat(log_mass[unit_ids][codes], starts),
                "rare": pa.ListArray.from_arrays(
                    lengths_to_offsets(n_rare), vocab.take(codes[is_rare])
                ),
            }
        )
