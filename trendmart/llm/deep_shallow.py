"""Deep-shallow suffix sorting within a single task.

Multikey quicksort orders suffixes by their leading bytes. Suffixes still tied at that shallow depth
share long prefixes that quicksort would scan repeatedly, so each tied group is sorted with a blind
trie, which scans each full suffix only once. See Manzini and Ferragina, "Engineering a lightweight
suffix array construction algorithm", Algorithmica 40, 2004.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from trendmart.llm.batches import (
    lengths_to_run_ids,
    concat_ranges,
    run_lengths,
    run_start_mask,
)
from trendmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

_WORD_BYTES = 8
_ROWS_PER_BATCH = 4096


def sort_suffixes(
    suffixes: Sequence[bytes], bucket_sizes: np.ndarray, shallow_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes within consecutive buckets and return the suffix array and LCP array.

    The LCP array holds the longest common prefix, in bytes, of each suffix and its predecessor.
    """
    lengths = np.fromiter(map(len, suffixes), np.int64, len(suffixes))
    width = -(-max(lengths.max(), shallow_depth) // _WORD_BYTES) * _WORD_BYTES
    padded = np.array(suffixes, f"S{width}").view(np.uint8).reshape(-1, width)
    words = padded.view(">u8")[:, : -(-shallow_depth // _WORD_BYTES)].astype(np.uint64)

    order, ties = _multikey_quicksort(words, bucket_sizes)
    for start, size in ties:
        suffix_ids = order[start : start + size]
        suffix_ids[:] = list(_blind_sort(suffixes, suffix_ids.tolist()))
    return order, _compute_lcp_array(padded, lengths, order)


def _multikey_quicksort(
    words: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, list]:
    """Three-way partition all unsorted ranges at once, advancing equal partitions to the next word.

    Returns the sort order and the ``(start, size)`` of each range that is tied on all words.
    """
    order, ties = np.arange(len(words)), []
    starts = np.cumsum(sizes) - sizes
    depths = np.zeros(len(sizes), np.int64)
    rng = np.random.default_rng(0)
    while len(sizes):
        is_tied = (sizes > 1) & (depths == words.shape[1])
        ties += zip(starts[is_tied].tolist(), sizes[is_tied].tolist())
        is_unsorted = (sizes > 1) & ~is_tied
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]

        positions = concat_ranges(starts, sizes)
        range_ids = lengths_to_run_ids(sizes)
        keys = words[order[positions], depths[range_ids]]
        pivots = words[order[starts + rng.integers(sizes)], depths][range_ids]
        partition_ids = 3 * range_ids + (keys >= pivots) + (keys > pivots)
        permutation = np.argsort(partition_ids, kind="stable")
        order[positions], partition_ids = (
            order[positions[permutation]],
            partition_ids[permutation],
        )

        is_first = run_start_mask(partition_ids)
        parent, pivot_side = np.divmod(partition_ids[is_first], 3)
        starts = positions[is_first]
        sizes = run_lengths(is_first)
        depths = depths[parent] + (pivot_side == 1)
    return order, ties


class _TrieNode(NamedTuple):
    """Trie node storing its branching depth and children by byte, but not the common prefix."""

    depth: int
    children: dict


def _blind_sort(suffixes: Sequence[bytes], suffix_ids: list[int]) -> Iterator[int]:
    """Yield ``suffix_ids`` in suffix order using a blind trie.

    Equal suffixes share a leaf. A suffix that ends at a node uses the empty byte string as its key.
    """
    root = {b"": suffix_ids[:1]}
    for suffix_id in suffix_ids[1:]:
        suffix, node = suffixes[suffix_id], root[b""]
        while isinstance(node, _TrieNode):
            depth, children = node
            node = children.get(suffix[depth : depth + 1]) or next(
                iter(children.values())
            )
        leaf_suffix = suffixes[node[0]]
        if leaf_suffix == suffix:
            node.append(suffix_id)
        else:
            _insert_leaf(root, suffix_id, suffix, leaf_suffix)

    stack = [root[b""]]
    while stack:
        node = stack.pop()
        if isinstance(node, _TrieNode):
            stack += [
                node.children[byte] for byte in sorted(node.children, reverse=True)
            ]
        else:
            yield from node


def _insert_leaf(root: dict, suffix_id: int, suffix: bytes, leaf_suffix: bytes) -> None:
    """Insert ``suffix`` at its first mismatch with ``leaf_suffix``, the blind search result."""
    min_length = min(len(suffix), len(leaf_suffix))
    diff_bits = int.from_bytes(suffix[:min_length]) ^ int.from_bytes(
        leaf_suffix[:min_length]
    )
    lcp = min_length - (diff_bits.bit_length() + 7) // 8

    siblings, byte = root, b""
    while isinstance(node := siblings[byte], _TrieNode) and node.depth < lcp:
        siblings = node.children
        byte = suffix[node.depth : node.depth + 1]
    if not isinstance(node, _TrieNode) or node.depth > lcp:
        node = siblings[byte] = _TrieNode(lcp, {leaf_suffix[lcp : lcp + 1]: node})
    node.children[suffix[lcp : lcp + 1]] = [suffix_id]


def _compute_lcp_array(
    padded: np.ndarray, lengths: np.ndarray, order: np.ndarray
) -> np.ndarray:
    lcp = np.zeros(len(order), np.int64)
    for start in range(1, len(order), _ROWS_PER_BATCH):
        rows = order[start - 1 : start + _ROWS_PER_BATCH]
        sorted_batch = padded[rows]
        mismatches = sorted_batch[1:] != sorted_batch[:-1]
        first_mismatch = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), padded.shape[1]
        )
        min_lengths = np.minimum(lengths[rows[1:]], lengths[rows[:-1]])
        lcp[start : start + _ROWS_PER_BATCH] = np.minimum(first_mismatch, min_lengths)
    return lcp
