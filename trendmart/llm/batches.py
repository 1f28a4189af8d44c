"""Array helpers for processing Arrow batches on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trendmart.session import register_pickle_by_value

register_pickle_by_value(__name__)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into even blocks of about ``target_bytes`` of ``text``."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        target_offsets = np.linspace(
            0, offsets[-1], offsets[-1] // target_bytes + 1, endpoint=False
        )
        split_indices = np.union1d(
            np.searchsorted(offsets, target_offsets), [len(batch)]
        )
        for start, end in pairwise(split_indices):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer ``column`` so that no group spans multiple batches."""
    pending = []
    for batch in batches:
        keys = batch[column].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][column][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and its value offsets."""
    large_binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from ``data`` and its byte ``offsets`` without copying the data."""
    offsets_buffer = pa.array(offsets).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts, returning all words in order and the word count of each text.

    Splits on ASCII whitespace and lowercases only A to Z.
    """
    return flatten_non_empty(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def flatten_non_empty(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten lists, returning the non-empty strings in order and their count per list."""
    strings = lists.flatten()
    is_non_empty = pc.binary_length(strings).to_numpy() > 0
    return strings.filter(is_non_empty), run_sums(
        is_non_empty, pc.list_value_length(lists).to_numpy()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the integer values in each consecutive run. Runs may be empty."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_lengths(is_run_start: np.ndarray) -> np.ndarray:
    """Compute run lengths from a mask of run starts."""
    return np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))
