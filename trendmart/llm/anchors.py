"""Anchor selection by winnowing, to reduce the number of suffixes that must be sorted.

Each sliding window selects its minimizer: the lowest-ranked seed (a short substring) it contains.
This depends only on the window's bytes, so identical windows select the same seed at the same
offset. Consecutive windows usually select the same position, called their anchor. See Schleimer,
Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting", SIGMOD 2003.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from trendmart.llm.batches import run_lengths, run_start_mask
from trendmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_SEED_BYTES = 64
_WINDOWS_PER_BATCH = 1 << 16
# Odd multipliers: 2^32 and 2^64 divided by the golden ratio.
_MIX_32 = np.uint32(0x9E3779B1)
_MIX_64 = np.uint64(0x9E3779B97F4A7C15)


def get_seed_length(window: int) -> int:
    """Return the seed length: a power of two that is at most half the window size."""
    return min(1 << (window.bit_length() - 2), _MAX_SEED_BYTES)


def iter_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[dict]:
    """Group the windows of the texts delimited by ``offsets`` into runs that share an anchor.

    Yields dicts of arrays: the text's ``row`` index, the run's ``start`` and ``end`` byte offsets,
    its ``anchor`` position in the text, and the hash of the ``seed`` at that position.
    """
    seed_length = get_seed_length(window)
    for batch_start in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        batch = data[batch_start : batch_start + _WINDOWS_PER_BATCH + window - 1]
        min_positions = _sliding_argmin(
            _compute_seed_ranks(batch, seed_length), window - seed_length + 1
        )
        is_run_start = run_start_mask(min_positions)
        boundaries = np.concatenate([offsets, offsets - window + 1]) - batch_start
        is_run_start[
            boundaries[(boundaries >= 0) & (boundaries < len(min_positions))]
        ] = True

        start = batch_start + np.flatnonzero(is_run_start)
        anchor = batch_start + min_positions[is_run_start].astype(np.int64)
        end = start + run_lengths(is_run_start) + window - 1
        row = np.searchsorted(offsets, start, "right") - 1
        in_bounds = end <= offsets[row + 1]
        positions = {"start": start, "end": end, "anchor": anchor}
        yield {
            "row": row[in_bounds],
            **{
                name: (pos - offsets[row])[in_bounds].astype(np.int32)
                for name, pos in positions.items()
            },
            "seed": _hash_rows(
                sliding_window_view(data, seed_length)[anchor[in_bounds]]
            ),
        }


def _compute_seed_ranks(data: np.ndarray, seed_length: int) -> np.ndarray:
    """Rank the seed at each position by its hash, doubling the hashed span at each step.

    Seeds with a short period rank last. Otherwise they would tie with shifted copies of themselves
    and each copy would become an anchor.
    """
    hashes, span = data.astype(np.uint32), 1
    while span < seed_length:
        half_hashes = hashes
        hashes = hashes[:-span] * _MIX_32
        hashes ^= hashes >> 15
        hashes += half_hashes[span:]
        hashes *= _MIX_32
        span *= 2
    is_periodic = np.zeros(len(hashes), bool)
    for period in range(1, seed_length // 2 + 1):
        is_periodic |= (
            half_hashes[: len(hashes)] == half_hashes[period : period + len(hashes)]
        )
    return hashes >> 1 | is_periodic.astype(np.uint32) << 31


def _sliding_argmin(ranks: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of size ``width``."""
    packed_minima = ranks.astype(np.uint64) << 32 | np.arange(
        len(ranks), dtype=np.uint64
    )
    span = 1
    while span < width:
        step = min(span, width - span)
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        span += step
    return packed_minima.astype(np.uint32)


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    return (
        (rows * np.cumprod(np.full(rows.shape[1], _MIX_64))).sum(axis=1).view(np.int64)
    )
