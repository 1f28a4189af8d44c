"""Pack tokenized documents into training sequences using bounded-space best-fit bin packing.

Each task packs its own partition, so tokens are never shuffled. It keeps a bounded number of
sequences open and assigns each piece to the tightest fit. If none has room and the limit has been
reached, the fullest sequence is closed. See Csirik and Johnson, "Bounded space on-line bin
packing: best is better than first", Algorithmica 31, 2001.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from trendmart.llm.corpus import select_texts
from trendmart.llm.tokenizing import Encoder, broadcast_tokenizer
from trendmart.plan_facts import has_repeatable_order, input_bytes
from trendmart.scratch import materialize
from trendmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

ID_TYPE = np.dtype("<u4")
_PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids binary, "
    "sequence_id bigint, offset bigint"
)
# Each task leaves a few partially filled sequences, so very small partitions are coalesced.
_MIN_TASK_BYTES = 4 << 20
_MAX_TASKS = 1 << 30
_SEQUENCES_PER_TASK = 1 << 32


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    open_bins: int = 8192,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    ``end_id`` is appended to each document's token ids, so null or empty text yields one token. Only
    documents longer than ``capacity`` are split, into full pieces and a remainder. Duplicate rows
    are packed separately, and null ids are preserved. Best-fit ties go to the most recently used
    sequence.

    Returns ``doc_id, piece, start, length, ids, sequence_id, offset``. ``start`` is the piece's
    position in its document and ``offset`` is its position in the sequence. ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be positive")
    texts = select_texts(docs)
    if not has_repeatable_order(texts):
        # Packing depends on row order, which must be deterministic across task retries.
        texts = materialize(texts)
    pack_fn = partial(
        _pack_partition,
        tokenizer=broadcast_tokenizer(docs.sparkSession, tokenizer_file),
        capacity=capacity,
        end_id=end_id,
        open_bins=open_bins,
    )
    n_tasks = min(input_bytes(texts) // _MIN_TASK_BYTES + 1, _MAX_TASKS)
    return texts.coalesce(n_tasks).mapInArrow(pack_fn, _PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one ``sequence_id, ids, doc_ids, offsets`` row per sequence.

    Offsets mark where attention and position ids should reset. Sequence capacity bounds group size.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


class OpenBins:
    """Track up to ``limit`` partially filled bins. Bitset bit f is set if a bin has f free slots."""

    def __init__(self, capacity: int, limit: int, first_id: int = 0):
        self._capacity = capacity
        self._limit = limit
        self._next_id = first_id
        self._by_free = defaultdict(list)
        self._bitset = 0
        self._open = 0

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the best-fit bin and return the bin id and the item's offset."""
        if fit_mask := self._bitset >> size:
            free_slots = size + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_slots)
        else:
            free_slots, bin_id = self._capacity, self._next_id
            self._next_id += 1
        if free_slots > size:
            if self._open == self._limit:
                self._take(_lowest_set_bit(self._bitset))
            self._keep(bin_id, free_slots - size)
        return bin_id, self._capacity - free_slots

    def _keep(self, bin_id: int, free_slots: int) -> None:
        self._by_free[free_slots].append(bin_id)
        self._bitset |= 1 << free_slots
        self._open += 1

    def _take(self, free_slots: int) -> int:
        bins = self._by_free[free_slots]
        if len(bins) == 1:
            self._bitset ^= 1 << free_slots
        self._open -= 1
        return bins.pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    capacity: int,
    end_id: int,
    open_bins: int,
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(tokenizer.value)
    bins = OpenBins(
        capacity, open_bins, TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
    )
    for batch in batches:
        piece_batches = [
            _split_into_pieces(
                block["doc_id"],
                np.insert(token_ids, np.cumsum(counts), end_id),
                counts + 1,
                capacity,
            )
            for block, token_ids, counts in encoder.encode(batch)
        ]
        pieces = pa.Table.from_batches(piece_batches)
        lengths = pieces["length"].to_numpy()
        # Place each batch's pieces longest first (best-fit decreasing) so short ones fill the gaps.
        order = np.argsort(-lengths, kind="stable")
        placements = np.empty((len(order), 2), np.int64)
        placements[order] = [bins.place(length) for length in lengths[order].tolist()]
        for name, values in zip(("sequence_id", "offset"), placements.T):
            pieces = pieces.append_column(name, pa.array(values))
        yield from pieces.to_batches()


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-counts // capacity)
    doc_idx = lengths_to_run_ids(n_pieces)
    piece_idx = concat_ranges(0, n_pieces)
    lengths = np.minimum(counts[doc_idx] - piece_idx * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": lengths,
            "ids": to_binary_array(
                token_ids.astype(ID_TYPE),
                lengths_to_offsets(lengths) * ID_TYPE.itemsize,
            ),
        }
    )
