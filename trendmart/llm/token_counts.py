"""Count tokens exactly, encoding large documents in parallel as overlapping chunks.

Chunks start and end at arbitrary characters, so their first and last tokens may be wrong. Adjacent
chunks are merged at a pre-token boundary that both find in their overlap, far enough from either
chunk edge to be unaffected by it. Such a boundary is stable: the left chunk is correct up to it, by
induction from the start of the text; the split pattern has no lookbehind, so the right chunk
continues from it as the full text would; and BPE merges do not cross pre-tokens. If an overlap has
no stable boundary, such as inside a very long word, the document is retried with larger overlaps.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmart.llm.batches import iter_text_blocks
from trendmart.llm.corpus import select_texts
from trendmart.llm.tokenizing import Encoder, broadcast_tokenizer
from trendmart.operators.frames import union_all
from trendmart.scratch import materialize_and_count, materialize_and_measure
from trendmart.session import register_pickle_by_value, get_shuffle_partitions

register_pickle_by_value(__name__)

_OVERLAP_GROWTH_FACTOR = 16
_BLOCK_BYTES = 4 << 20
_COUNTS_SCHEMA = "doc_id bigint, n_bytes bigint, n_tokens bigint"
_CHUNK_SCHEMA = "row bigint, doc_id bigint, n_bytes bigint, start bigint"
_BOUNDARIES_SCHEMA = (
    "n_tokens bigint, entries map<bigint,bigint>, exits map<bigint,bigint>"
)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for every row, as if texts were encoded unchunked.

    Special tokens are not added, and one that appears literally in a text counts as one token. Null
    and empty texts have zero bytes and tokens. Duplicate rows and rows with null ids each produce
    their own output row. ``chunk_chars`` and ``overlap_chars`` limit the work per task and do not
    affect the counts.
    """
    if chunk_chars < 1 or overlap_chars < 1:
        raise ValueError("chunk_chars and overlap_chars must be positive")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    texts = select_texts(docs)
    fits_in_chunk = F.octet_length("text") <= chunk_chars + overlap_chars
    counts = [
        texts.filter(fits_in_chunk).mapInArrow(
            partial(_count, tokenizer=tokenizer), _COUNTS_SCHEMA
        )
    ]

    pending_docs, n_pending = materialize_and_count(
        texts.filter(~fits_in_chunk).withColumn("row", F.monotonically_increasing_id())
    )
    while n_pending:
        chunks = _tokenize_chunks(
            pending_docs, tokenizer, max(chunk_chars, overlap_chars), overlap_chars
        )
        merged_counts, n_pending = materialize_and_measure(
            _merge_chunk_counts(chunks), F.count_if(~F.col("aligned"))
        )
        counts.append(
            merged_counts.filter("aligned").select("doc_id", "n_bytes", "n_tokens")
        )
        pending_docs = pending_docs.join(
            merged_counts.filter(~F.col("aligned")), "row", "left_semi"
        )
        overlap_chars *= _OVERLAP_GROWTH_FACTOR
    return union_all(counts)


def _tokenize_chunks(
    texts: DataFrame, tokenizer: Broadcast, stride: int, overlap: int
) -> DataFrame:
    """Return each chunk's token count and the stable boundaries in its two overlaps.

    ``entries`` and ``exits`` cover the leading and trailing overlap. They map each boundary's
    position to the number of tokens before it in the chunk.
    """
    split = partial(_split_into_chunks, stride=stride, overlap=overlap)
    encode = partial(
        _encode_batches, tokenizer=tokenizer, stride=stride, overlap=overlap
    )
    # Chunks are slow to encode for their size, so fix the partition count to prevent coalescing.
    return (
        texts.mapInArrow(split, f"{_CHUNK_SCHEMA}, text string")
        .repartition(get_shuffle_partitions(texts.sparkSession), "row", "start")
        .mapInArrow(encode, f"{_CHUNK_SCHEMA}, {_BOUNDARIES_SCHEMA}")
    )


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum chunk token counts per document without double-counting the overlaps.

    ``aligned`` is true if every pair of adjacent chunks shares a stable boundary.
    """
    next_boundaries = F.col("following")
    shared_boundary = F.array_min(
        F.array_intersect(F.map_keys("exits"), F.map_keys(next_boundaries))
    )
    net_tokens = F.when(next_boundaries.isNull(), F.col("n_tokens")).otherwise(
        F.try_element_at("exits", shared_boundary)
        - F.try_element_at(next_boundaries, shared_boundary)
    )
    chunk_window = Window.partitionBy("row").orderBy("start")
    return (
        chunks.withColumn("following", F.lead("entries").over(chunk_window))
        .groupBy("row", "doc_id", "n_bytes")
        .agg(
            F.sum(net_tokens).alias("n_tokens"),
            F.every(net_tokens.isNotNull()).alias("aligned"),
        )
    )


def _count(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(tokenizer.value)
    for batch in batches:
        n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": n_bytes,
                "n_tokens": encoder.count(batch),
            }
        )


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], stride: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into overlapping chunks.

    This runs in Python because Spark's ``substring`` would rescan the text from the start for
    every chunk.
    """
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        chunks = [
            (index, start, text[start : start + stride + overlap])
            for index, text in enumerate(block["text"].to_pylist())
            for start in range(0, max(len(text) - overlap, 1), stride)
        ]
        rows, starts, texts = map(pa.array, zip(*chunks))
        yield pa.record_batch(
            {
                "row": block["row"].take(rows),
                "doc_id": block["doc_id"].take(rows),
                "n_bytes": pc.binary_length(block["text"]).cast(pa.int64()).take(rows),
                "start": starts,
                "text": texts,
            }
        )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, stride: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(tokenizer.value)
    margin = encoder.reach
    boundary_map_type = pa.map_(pa.int64(), pa.int64())

    def encode_chunk(start: int, text: str) -> tuple[int, list, list]:
        char_offsets, token_offsets, n_tokens = encoder.boundaries(text)

        def get_stable_boundaries(overlap_start: int) -> list[tuple[int, int]]:
            is_stable = (char_offsets >= overlap_start + margin) & (
                char_offsets <= overlap_start + overlap - margin
            )
            return list(
                zip(
                    (start + char_offsets[is_stable]).tolist(),
                    token_offsets[is_stable].tolist(),
                )
            )

        return n_tokens, get_stable_boundaries(0), get_stable_boundaries(stride)

    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        encoded_chunks = map(
            encode_chunk, block["start"].to_pylist(), block["text"].to_pylist()
        )
        token_counts, leading_boundaries, trailing_boundaries = zip(*encoded_chunks)
        yield (
            block.drop_columns("text")
            .append_column("n_tokens", pa.array(token_counts, pa.int64()))
            .append_column("entries", pa.array(leading_boundaries, boundary_map_type))
            .append_column("exits", pa.array(trailing_boundaries, boundary_map_type))
        )
