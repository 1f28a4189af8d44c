"""Detect near-duplicate documents with SimHash, using Golay-code fuzzy keys as join keys.

Each fingerprint is split into three segments. If two fingerprints differ in at most four bits, then
by the pigeonhole principle either

- one segment is equal, and one of the other two differs in at most two bits; or
- every segment differs, and so each differs in at most two bits.

Segments within Hamming distance two share a fuzzy key. Distinct fingerprints are therefore shuffled
into one bucket per exact segment and one per pair of fuzzy keys of the first two segments. Within a
bucket they are joined on the fuzzy keys of another segment, and the Hamming distance is verified.
There are no false negatives. Tasks emit a spanning forest of their matches rather than all pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmart.llm.batches import (
    get_bytes_and_offsets,
    split_lowercase_words,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_lengths,
    run_start_mask,
    iter_text_blocks,
    rebatch_by_group,
)
from trendmart.llm.corpus import KEY_TYPE, select_keyed_rows, select_keyed_texts
from trendmart.llm.golay import INDEX_BITS, NO_KEY, fuzzy_keys
from trendmart.operators.components import merge_trees, with_component_summary
from trendmart.operators.frames import first_per_group
from trendmart.operators.skew import skew_join
from trendmart.scratch import materialize
from trendmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

HASH_SEED = 42
MAX_SUPPORTED_DISTANCE = 4
# Bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
# A bucket id encodes a hash table number and a value. Tables 0 to 2 hold the exact segments.
_FUZZY_TABLE = 3
_VALUE_BITS = 2 * INDEX_BITS
_BUCKET_BITS = _VALUE_BITS + 2
_SAMPLES_PER_PART = 64
_INITIAL_LOOKAHEAD = 4
_BLOCK_BYTES = 1 << 20
_SHINGLES_PER_BATCH = (1 << 16) - 1


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_rows: int = 32_768,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, fingerprint, component_id`` for every row.

    Documents match if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Null and blank texts have
    fingerprint zero and are matched like any other. Duplicate rows each produce an output row.
    Rows with null ids are matched too, but ``component_id`` is only null if every id in the
    component is null.

    Buckets with more than ``bucket_rows`` fingerprints are split across tasks. This does not affect
    the result.
    """
    doc_fingerprints = materialize(fingerprints(docs, shingle_words))
    leaders = _find_component_leaders(doc_fingerprints, max_distance, bucket_rows)
    return skew_join(doc_fingerprints, leaders, "fingerprint").select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_rows: int = 32_768,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of ``find_near_duplicates``.

    The row with the smallest id is kept, with nulls last. Ties are broken by a hash of the text,
    then by the other columns.
    """
    leaders = _find_component_leaders(
        fingerprints(docs, shingle_words), max_distance, bucket_rows
    )
    other_columns = F.col("row").dropFields("text").cast("string")
    return (
        first_per_group(
            select_keyed_rows(docs),
            ["key"],
            [other_columns, F.col("row.text").isNull()],
        )
        .join(leaders.select(F.col("leader").alias("key")), "key", "left_semi")
        .select("row.*")
    )


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Compute each document's SimHash and return ``key, fingerprint``.

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles
    are consecutive lowercased words joined by spaces, and are not deduplicated. A text with fewer
    than ``shingle_words`` words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return select_keyed_texts(docs).mapInArrow(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        f"key {KEY_TYPE}, fingerprint bigint",
    )


def find_spanning_edges(
    distinct_fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return fingerprint edges ``a, b`` with the same connected components as all matching pairs.

    Large buckets are split into parts, and each pair of parts is compared in its own tile. Bucket
    sizes are estimated from a sample, which only affects where fingerprints are compared.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_SUPPORTED_DISTANCE}")

    def explode_buckets(df: DataFrame) -> DataFrame:
        return df.select("fingerprint").mapInArrow(
            _assign_buckets, "bucket bigint, fingerprint bigint"
        )

    sample_interval = max(bucket_rows // _SAMPLES_PER_PART, 1)
    large_buckets = materialize(
        explode_buckets(
            distinct_fingerprints.filter(F.hash("fingerprint") % sample_interval == 0)
        )
        .groupBy("bucket")
        .agg(F.ceil(F.count("*") * sample_interval / bucket_rows).alias("parts"))
        .filter(F.col("parts") > 1)
    )
    n_parts = F.coalesce("parts", F.lit(1))
    tile = _tile_id(F.pmod(F.xxhash64("fingerprint"), n_parts), F.col("other_part"))
    return (
        explode_buckets(distinct_fingerprints)
        .join(large_buckets, "bucket", "left")
        .withColumn("other_part", F.explode(F.sequence(F.lit(0), n_parts - 1)))
        .select(tile.alias("tile"), "fingerprint")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_find_tile_edges, max_distance=max_distance), "a bigint, b bigint"
        )
    )


def _tile_id(part: Column, other_part: Column) -> Column:
    """Encode a bucket and an unordered pair of its parts as a single id."""
    high = F.greatest(part, other_part)
    low = F.least(part, other_part)
    return F.shiftleft(F.shiftright(high * (high + 1), 1) + low, _BUCKET_BITS) + F.col(
        "bucket"
    )


def _find_component_leaders(
    doc_fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return ``fingerprint, leader``, where the leader is the component's first document key."""
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = find_spanning_edges(distinct_fingerprints, max_distance, bucket_rows)
    leader = F.min("first")["key"].alias("leader")
    return with_component_summary(
        distinct_fingerprints, "fingerprint", edges, leader
    ).drop("first")


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        words, n_words = split_lowercase_words(block["text"])
        word_bytes, offsets = get_bytes_and_offsets(words)
        joined_words = np.insert(word_bytes, offsets[1:], ord(" ")).tobytes()
        word_starts = offsets + np.arange(len(offsets))

        shingle_size = np.minimum(n_words, shingle_words)
        n_shingles = np.where(n_words > 0, n_words - shingle_size + 1, 0)
        doc_idx = lengths_to_run_ids(n_shingles)
        first_word = concat_ranges(lengths_to_offsets(n_words)[:-1], n_shingles)
        starts, ends = (
            word_starts[first_word],
            word_starts[first_word + shingle_size[doc_idx]] - 1,
        )

        bit_counts = np.zeros((len(block), 64), np.int64)
        for batch_start in range(0, len(doc_idx), _SHINGLES_PER_BATCH):
            batch_slice = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
            shingles = [
                joined_words[lo:hi]
                for lo, hi in zip(
                    starts[batch_slice].tolist(), ends[batch_slice].tolist()
                )
            ]
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
            )
            _accumulate_bit_counts(bit_counts, doc_idx[batch_slice], hashes)
        majority_bits = np.packbits(
            2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little"
        )
        yield pa.record_batch(
            {"key": block["key"], "fingerprint": majority_bits.view("<i8").ravel()}
        )


def _accumulate_bit_counts(
    bit_counts: np.ndarray, doc_idx: np.ndarray, hashes: np.ndarray
) -> None:
    """Add each document's set hash bits to ``bit_counts``, four bits at a time in 16-bit lanes."""
    doc_starts = np.flatnonzero(run_start_mask(doc_idx))
    for bit in range(16):
        lanes = np.add.reduceat((hashes >> bit) & 0x0001_0001_0001_0001, doc_starts)
        bit_counts[doc_idx[doc_starts], bit::16] += lanes.view("<u2").reshape(-1, 4)


def _extract_segment(simhashes: np.ndarray, segment: int) -> np.ndarray:
    bit_offset, width = _SEGMENTS[segment]
    return (simhashes >> bit_offset) & ((1 << width) - 1)


def _assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        simhashes = batch["fingerprint"].to_numpy()
        for table in range(len(_SEGMENTS)):
            bucket = table << _VALUE_BITS | _extract_segment(simhashes, table)
            yield pa.record_batch({"bucket": bucket, "fingerprint": simhashes})
        first_keys = fuzzy_keys(_extract_segment(simhashes, 0))
        second_keys = fuzzy_keys(_extract_segment(simhashes, 1))
        row, i, j = np.nonzero(
            (first_keys != NO_KEY)[:, :, None] & (second_keys != NO_KEY)[:, None, :]
        )
        bucket = (
            _FUZZY_TABLE << _VALUE_BITS
            | first_keys[row, i] << INDEX_BITS
            | second_keys[row, j]
        )
        yield pa.record_batch({"bucket": bucket, "fingerprint": simhashes[row]})


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_group(batches, "tile"):
        tiles = block["tile"].to_numpy()
        simhashes = block["fingerprint"].to_numpy()
        tile_sizes = run_lengths(run_start_mask(tiles))
        has_candidates = np.repeat(tile_sizes > 1, tile_sizes)
        tiles = tiles[has_candidates]
        simhashes = simhashes[has_candidates]
        nodes, row_to_node = np.unique(simhashes, return_inverse=True)
        rows, join_keys = _build_join_keys(tiles, simhashes)
        roots = _label_components(nodes, row_to_node[rows], join_keys, max_distance)
        is_non_root = roots != np.arange(len(nodes))
        if is_non_root.any():
            yield pa.record_batch(
                {"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]}
            )


def _build_join_keys(
    tiles: np.ndarray, simhashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and join keys encoding the tile, a remaining segment and its fuzzy key."""
    tile_number = np.cumsum(run_start_mask(tiles))
    table = (tiles & ((1 << _BUCKET_BITS) - 1)) >> _VALUE_BITS
    all_rows, all_keys = [], []
    for segment in range(len(_SEGMENTS)):
        is_last = segment == len(_SEGMENTS) - 1
        rows = np.flatnonzero(
            np.where(table == _FUZZY_TABLE, is_last, table != segment)
        )
        segment_keys = fuzzy_keys(_extract_segment(simhashes[rows], segment))
        row_idx, key_idx = np.nonzero(segment_keys != NO_KEY)
        key_prefix = tile_number[rows[row_idx]] * len(_SEGMENTS) + segment
        all_rows.append(rows[row_idx])
        all_keys.append(key_prefix << INDEX_BITS | segment_keys[row_idx, key_idx])
    return np.concatenate(all_rows), np.concatenate(all_keys)


def _label_components(
    nodes: np.ndarray, node_idx: np.ndarray, join_keys: np.ndarray, max_distance: int
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component.

    Nodes that share a join key are checked by Hamming distance unless they are already connected.
    Each pass groups a key's nodes by component and increases the lookahead, so a dense cluster of
    near-duplicates converges in a few short passes.
    """
    roots = np.arange(len(nodes))
    lookahead = _INITIAL_LOOKAHEAD
    while len(join_keys):
        order = np.lexsort((roots[node_idx], join_keys))
        node_idx = node_idx[order]
        join_keys = join_keys[order]
        simhashes = nodes[node_idx].view(np.uint64)
        is_key_start = run_start_mask(join_keys)
        next_component_start = _run_ends(is_key_start | run_start_mask(roots[node_idx]))
        n_candidates = _run_ends(is_key_start) - next_component_start
        left = np.arange(len(join_keys))
        for step in range(min(lookahead, n_candidates.max())):
            left = left[n_candidates[left] > step]
            pairs = np.stack([left, next_component_start[left] + step])
            is_match = (
                np.bitwise_count(simhashes[pairs[0]] ^ simhashes[pairs[1]])
                <= max_distance
            )
            roots = merge_trees(roots, node_idx[pairs[:, is_match]])
        is_pending = np.repeat(
            n_candidates[is_key_start] > lookahead, run_lengths(is_key_start)
        )
        node_idx = node_idx[is_pending]
        join_keys = join_keys[is_pending]
        lookahead = lookahead * _INITIAL_LOOKAHEAD
    return roots


def _run_ends(start_mask: np.ndarray) -> np.ndarray:
    lengths = run_lengths(start_mask)
    return np.repeat(np.cumsum(lengths), lengths)
