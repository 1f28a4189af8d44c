"""Remove all long repeated byte strings from a corpus using a sparse suffix array.

1. Group the windows of each text into runs that share an anchor (see ``anchors``). Identical
   windows have the same anchor seed, so bytes are only fetched for runs with a repeated seed.
2. Shuffle those runs by seed. Each task deep-shallow sorts the suffixes that start at its anchors
   and the reversed prefixes that end there.
3. Find duplicates from the two LCP arrays. The window starting d bytes before an anchor is a
   duplicate if and only if another anchor matches the d bytes before it and the rest of the window
   after it.

A skewed seed is salted into several slices. Each slice finds its local duplicates, then emits one
128-bit fingerprint per distinct window so that duplicates across slices can be detected.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmart.llm.anchors import iter_anchored_runs, get_seed_length
from trendmart.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    lengths_to_run_ids,
    run_lengths,
    run_start_mask,
    iter_text_blocks,
    rebatch_by_group,
)
from trendmart.llm.corpus import KEY_TYPE, DocumentJoin, select_keyed_texts
from trendmart.llm.deep_shallow import sort_suffixes
from trendmart.scratch import materialize
from trendmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MIN_WINDOW_BYTES = 4
_SHALLOW_DEPTH_MARGIN = 16
_BLOCK_BYTES = 2 << 20
_SPAN_SCHEMA = f"key {KEY_TYPE}, start int, end int"
_RUNS_SCHEMA = f"{_SPAN_SCHEMA}, anchor int, seed bigint"
_RUN_BYTES_SCHEMA = (
    f"{_SPAN_SCHEMA}, anchor int, bucket bigint, is_slice boolean, bytes binary"
)
_FINDINGS_SCHEMA = f"{_SPAN_SCHEMA}, fingerprint binary"
_RESULT_SCHEMA = (
    "doc_id bigint, n_bytes bigint, spans array<struct<start:int,end:int>>, kept binary"
)


def remove_repeats(
    docs: DataFrame, window: int = 400, bucket_rows: int = 16_384
) -> DataFrame:
    """Remove duplicate substrings and return ``doc_id, n_bytes, spans, kept`` for every row.

    A UTF-8 byte is removed if it lies in a substring of ``window`` bytes that also occurs elsewhere
    in the input, including overlapping occurrences in the same text. All occurrences are removed,
    and matches never cross document boundaries. ``spans`` holds the maximal removed byte ranges.
    ``kept`` holds the remaining text as bytes, because a span boundary may split a character.

    Null texts are treated as empty, and texts shorter than the window are unchanged. Duplicate rows
    match each other. Duplicate rows and rows with null ids each produce their own output row.
    ``bucket_rows`` is the approximate maximum number of suffixes with the same seed that are sorted
    together. It does not affect the result.
    """
    if window < _MIN_WINDOW_BYTES:
        raise ValueError(f"window must be at least {_MIN_WINDOW_BYTES} bytes")
    texts = select_keyed_texts(docs).withColumn("text", F.col("text").cast("binary"))
    runs = materialize(
        texts.mapInArrow(partial(_extract_runs, window=window), _RUNS_SCHEMA)
    )
    # Both joins reuse the same shuffle of the texts unless there is a hot key.
    document_join = DocumentJoin(docs)
    candidate_spans = (
        document_join(texts, _select_candidate_runs(runs, bucket_rows))
        .mapInArrow(_fetch_run_bytes, _RUN_BYTES_SCHEMA)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_find_duplicate_spans, window=window), _FINDINGS_SCHEMA)
    )
    removals = (
        _confirm_duplicate_spans(candidate_spans)
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("removals"))
    )
    return document_join(texts, removals, "left").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _select_candidate_runs(runs: DataFrame, bucket_rows: int) -> DataFrame:
    """Assign runs with a repeated seed to sort buckets and group them by document."""
    repeated_seeds = materialize(
        runs.groupBy("seed")
        .count()
        .filter(F.col("count") > 1)
        .select("seed", F.ceil(F.col("count") / bucket_rows).alias("slices"))
    )
    bucket = F.xxhash64("seed", F.pmod(F.xxhash64("key", "anchor"), F.col("slices")))
    run = F.struct(
        "start",
        "end",
        "anchor",
        bucket.alias("bucket"),
        (F.col("slices") > 1).alias("is_slice"),
    )
    # Both join inputs are plain scans, so AQE can split the partition of a skewed seed.
    return (
        runs.join(repeated_seeds, "seed")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(run)).alias("runs"))
    )


def _confirm_duplicate_spans(candidate_spans: DataFrame) -> DataFrame:
    """Keep spans confirmed within a bucket and windows emitted by more than one slice."""
    is_confirmed = F.col("fingerprint").isNull()
    # Confirmed spans only pass through, so salt them by position to spread them across tasks.
    by_fingerprint = Window.partitionBy(
        "fingerprint", F.when(is_confirmed, F.xxhash64("key", "start"))
    )
    return candidate_spans.withColumn(
        "reports", F.count("*").over(by_fingerprint)
    ).filter(is_confirmed | (F.col("reports") > 1))


def _extract_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        run_batches = [
            pa.record_batch({"key": block["key"].take(runs.pop("row")), **runs})
            for runs in iter_anchored_runs(
                *get_bytes_and_offsets(block["text"]), window
            )
        ]
        if run_batches:
            yield pa.concat_batches(run_batches)


def _fetch_run_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract each run's bytes from its document.

    Periodic text produces chains of identical, overlapping runs. Only the first two are kept. They
    share a bucket, and the second is extended to the end of the chain to cover the dropped runs.
    """
    for block in iter_text_blocks(map(_keep_two_rows_per_key, batches), _BLOCK_BYTES):
        runs = pa.RecordBatch.from_struct_array(block["runs"].flatten())
        row_idx = lengths_to_run_ids(block["runs"].value_lengths().to_numpy())
        start, end = runs["start"].to_numpy(), runs["end"].to_numpy()
        texts = block["text"].to_pylist()
        run_bytes = np.empty(len(runs), object)
        run_bytes[:] = [
            texts[i][lo:hi]
            for i, lo, hi in zip(row_idx.tolist(), start.tolist(), end.tolist())
        ]

        repeats_previous = (
            ~run_start_mask(row_idx)
            & ~run_start_mask(run_bytes)
            & (start < np.roll(end, 1))
        )
        keep_mask = ~(repeats_previous & np.roll(repeats_previous, 1))
        keep_idx = np.flatnonzero(keep_mask)
        yield pa.record_batch(
            {
                "key": block["key"].take(row_idx[keep_idx]),
                "start": start[keep_idx],
                "end": end[keep_idx + run_lengths(keep_mask) - 1],
                "anchor": runs["anchor"].take(keep_idx),
                "bucket": runs["bucket"].take(keep_idx - repeats_previous[keep_idx]),
                "is_slice": runs["is_slice"].take(keep_idx),
                "bytes": pa.array(run_bytes[keep_idx], pa.binary()),
            }
        )


def _keep_two_rows_per_key(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep at most two rows per key. They share buckets, so two suffice to detect duplicates."""
    doc_ids, text_hashes = (
        field.fill_null(0).to_numpy() for field in batch["key"].flatten()
    )
    has_id = batch["key"].field("doc_id").is_valid().to_numpy(zero_copy_only=False)
    order = np.lexsort((doc_ids, text_hashes, has_id))
    is_key_start = (
        run_start_mask(doc_ids[order])
        | run_start_mask(text_hashes[order])
        | run_start_mask(has_id[order])
    )
    return (
        batch
        if is_key_start.all()
        else batch.take(order[is_key_start | np.roll(is_key_start, 1)])
    )


def _find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for runs in rebatch_by_group(batches, "bucket"):
        yield from _SortedRuns(runs, window).findings()


class _SortedRuns:
    """Complete buckets of runs, with suffix and LCP arrays for both sides of their anchors."""

    def __init__(self, runs: pa.RecordBatch, window: int):
        self._keys, self._window = runs["key"], window
        self._pieces = runs["bytes"].to_numpy(zero_copy_only=False).tolist()
        self._start = runs["start"].to_numpy()
        self._end = runs["end"].to_numpy()
        self._is_slice = runs["is_slice"].to_numpy(zero_copy_only=False)
        # A window's lead is the number of bytes from its start to its anchor.
        self._most_lead = runs["anchor"].to_numpy() - self._start
        self._least_lead = (
            self._most_lead + window - np.diff(get_bytes_and_offsets(runs["bytes"])[1])
        )

        self._opens_bucket = run_start_mask(runs["bucket"].to_numpy())
        bucket_sizes = run_lengths(self._opens_bucket)
        anchored_runs = list(zip(self._pieces, self._most_lead.tolist()))
        self._before = sort_suffixes(
            [run[:anchor][::-1] for run, anchor in anchored_runs],
            bucket_sizes,
            _SHALLOW_DEPTH_MARGIN,
        )
        self._after = sort_suffixes(
            [run[anchor:] for run, anchor in anchored_runs],
            bucket_sizes,
            get_seed_length(window) + _SHALLOW_DEPTH_MARGIN,
        )

    def findings(self) -> Iterator[pa.RecordBatch]:
        """Yield each run's duplicate span and each slice's distinct windows with fingerprints.

        Every window in a run contains the anchor, so the run's duplicate windows always form one
        contiguous span.
        """
        max_lead = np.full(len(self._pieces), -1)
        min_lead = np.full(len(self._pieces), self._window)
        for lead in range(self._least_lead.min(), self._most_lead.max() + 1):
            run_idx, is_group_start = self._equal_windows(lead)
            group_sizes = run_lengths(is_group_start)
            duplicate_idx = run_idx[np.repeat(group_sizes > 1, group_sizes)]
            max_lead[duplicate_idx], min_lead[duplicate_idx] = lead, np.minimum(
                min_lead[duplicate_idx], lead
            )
            if len(distinct_idx := run_idx[is_group_start & self._is_slice[run_idx]]):
                yield self._report(distinct_idx, self._most_lead[distinct_idx] - lead)
        run_idx = np.flatnonzero(max_lead >= 0)
        start = self._start + self._most_lead - max_lead
        end = self._end + self._least_lead - min_lead
        yield self._rows(run_idx, start[run_idx], end[run_idx], [None] * len(run_idx))

    def _equal_windows(self, lead: int) -> tuple[np.ndarray, np.ndarray]:
        """Group identical windows at ``lead`` and return run indices and a group start mask."""
        run_idx = np.flatnonzero((self._least_lead <= lead) & (lead <= self._most_lead))
        prefix_ids = self._intervals(*self._before, lead)[run_idx]
        suffix_ids = self._intervals(*self._after, self._window - lead)[run_idx]
        group_keys = prefix_ids << 32 | suffix_ids
        order = np.argsort(group_keys)
        return run_idx[order], run_start_mask(group_keys[order])

    def _intervals(
        self, suffix_array: np.ndarray, lcp: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return per-run LCP interval ids, equal for a bucket's suffixes sharing ``depth`` bytes."""
        interval_ids = np.empty(len(suffix_array), np.int64)
        interval_ids[suffix_array] = np.cumsum((lcp < depth) | self._opens_bucket)
        return interval_ids

    def _report(
        self, run_idx: np.ndarray, window_offsets: np.ndarray
    ) -> pa.RecordBatch:
        fingerprints = [
            xxhash.xxh3_128_digest(self._pieces[run][offset : offset + self._window])
            for run, offset in zip(run_idx.tolist(), window_offsets.tolist())
        ]
        start = self._start[run_idx] + window_offsets
        return self._rows(run_idx, start, start + self._window, fingerprints)

    def _rows(
        self,
        run_idx: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
        fingerprints: list,
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "key": self._keys.take(run_idx),
                "start": start.astype(np.int32),
                "end": end.astype(np.int32),
                "fingerprint": pa.array(fingerprints, pa.binary()),
            }
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's sorted removal ranges into maximal spans and delete those bytes."""
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        data, offsets = get_bytes_and_offsets(block["text"])
        row_idx = lengths_to_run_ids(
            block["removals"].value_lengths().fill_null(0).to_numpy()
        )
        start, end = (
            offsets[row_idx] + bound.to_numpy()
            for bound in block["removals"].flatten().flatten()
        )
        running_max_end = np.maximum.accumulate(end)
        is_span_start = run_start_mask(row_idx) | (start > np.roll(running_max_end, 1))
        row_idx, start, end = (
            row_idx[is_span_start],
            start[is_span_start],
            running_max_end[np.roll(is_span_start, -1)],
        )

        segment_lengths = np.diff(
            np.column_stack([start, end]).ravel(), prepend=0, append=len(data)
        )
        remaining_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        span_offsets = np.searchsorted(row_idx, np.arange(len(block) + 1))
        bounds = [(bound - offsets[row_idx]).astype(np.int32) for bound in (start, end)]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": block["key"].field("doc_id"),
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": to_binary_array(
                    remaining_bytes,
                    offsets - lengths_to_offsets(end - start)[span_offsets],
                ),
            }
        )
