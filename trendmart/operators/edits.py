"""Find texts at edit distance 1 without pairwise comparison.

A text's *patterns* are formed by replacing one code point with a wildcard or inserting a wildcard
at one position. Two distinct texts share a pattern if and only if they differ by one insertion,
deletion or substitution, so an equi-join finds exactly those pairs. A pattern matches at most one
text per code point, so there are no hot keys.

Patterns are never built as strings. Their 128-bit fingerprints are sums of per-position hashes, so
all fingerprints for a text are computed in time linear in its length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmart.session import register_pickle_by_value, get_shuffle_partitions

register_pickle_by_value(__name__)

PATTERN = ["pattern_high", "pattern_low"]
_SEEDS = (0x9E3779B97F4A7C15, 0xD1B54A32D192ED03)
_WILDCARD = 0x110000
_CODE_POINTS_PER_STEP = 200_000


def edit_patterns(texts: DataFrame) -> DataFrame:
    """Expand ``text_id, text`` into one row per pattern, with ``text_id`` and the fingerprint."""
    schema = "text_id bigint, pattern_high bigint, pattern_low bigint"
    # Each text expands to dozens of rows, so use smaller partitions than the scan would produce.
    repartitioned = texts.select("text_id", "text").repartition(
        get_shuffle_partitions(texts.sparkSession), "text_id"
    )
    return repartitioned.mapInArrow(_generate_pattern_batches, schema)


def one_edit_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return ``left_id, right_id`` for texts at edit distance 1. The inputs must share no text."""
    left_patterns = edit_patterns(left).withColumnRenamed("text_id", "left_id")
    right_patterns = edit_patterns(right).withColumnRenamed("text_id", "right_id")
    # Force a sort-merge join: Spark's size estimate ignores that each text expands to dozens of
    # rows, so it could wrongly choose a broadcast join.
    return (
        left_patterns.join(right_patterns.hint("merge"), PATTERN)
        .select("left_id", "right_id")
        .distinct()
    )


def one_edit_links(texts: DataFrame) -> DataFrame:
    """Return a star graph's edges per pattern, with the same connectivity as all one-edit pairs."""
    hub = F.min("text_id").over(Window.partitionBy(*PATTERN))
    return (
        edit_patterns(texts)
        .select("text_id", hub.alias("hub"))
        .filter(F.col("text_id") != F.col("hub"))
    )


def _generate_pattern_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        texts = batch.column(1).to_numpy(zero_copy_only=False)
        lengths = np.fromiter(map(len, texts), np.int64)
        split_indices = (
            np.flatnonzero(np.diff(np.cumsum(lengths) // _CODE_POINTS_PER_STEP)) + 1
        )
        for chunk in np.split(np.arange(len(texts)), split_indices):
            yield _build_patterns(ids[chunk], texts[chunk], lengths[chunk])


def _build_patterns(
    ids: np.ndarray, texts: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    """Compute fingerprints over the concatenated texts, each padded for a trailing insertion."""
    padded_lengths = lengths + 1
    code_points = np.frombuffer(
        "".join(text + "\0" for text in texts).encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    last_index = np.repeat(np.cumsum(padded_lengths) - 1, padded_lengths)
    first_index = last_index - np.repeat(lengths, padded_lengths)
    index = np.arange(len(code_points))
    position = (index - first_index).astype(np.uint64)
    is_text_char = index != last_index

    fingerprint_halves = []
    for seed in _SEEDS:
        hashes = _hash(code_points, position, seed)
        shifted_hashes = _hash(code_points, position + 1, seed)
        prefix_sums = np.cumsum(hashes) - hashes
        shifted_prefix_sums = np.cumsum(shifted_hashes) - shifted_hashes
        wildcard_hashes = _hash(np.uint64(_WILDCARD), position, seed)
        substitution_hashes = (
            prefix_sums[last_index]
            - prefix_sums[first_index]
            - hashes
            + wildcard_hashes
        )
        insertion_hashes = (
            prefix_sums
            - prefix_sums[first_index]
            + wildcard_hashes
            + shifted_prefix_sums[last_index]
            - shifted_prefix_sums
        )
        fingerprint_halves.append(
            np.concatenate([substitution_hashes[is_text_char], insertion_hashes]).view(
                np.int64
            )
        )
    text_ids = np.repeat(ids, padded_lengths)
    return pa.record_batch(
        [np.concatenate([text_ids[is_text_char], text_ids]), *fingerprint_halves],
        names=["text_id", *PATTERN],
    )


def _hash(code_points: np.ndarray, positions: np.ndarray, seed: int) -> np.ndarray:
    """Hash each (code point, position) pair with the SplitMix64 finaliser."""
    bits = ((positions << np.uint64(21)) | code_points) + np.uint64(seed)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> np.uint64(31))
