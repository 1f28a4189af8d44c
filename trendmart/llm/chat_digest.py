"""Checksums computed by parsing formatted conversations, for validation against the source."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.llm.chat import ChatTemplate
from trendmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

_ROWS_PER_BATCH = 1024


def compute_chat_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline; ``loss_sha256``
    covers the text in the loss spans. SHA-256 is sequential, so the parts of a long conversation
    are streamed through a single task, which holds only one batch in memory at a time.
    """
    turns, newline = F.col("turns"), F.lit("\n")
    lines = F.transform(
        turns, lambda t: F.concat(t["role"], newline, t["text"], newline)
    )
    parts = formatted.withColumn("turns", template.parse(F.col("formatted"))).select(
        "conv_id",
        "part",
        "n_parts",
        F.size(turns).cast("bigint").alias("n_turns"),
        F.array_join(lines, "").alias("transcript"),
        template.trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
    single_part_digests = parts.filter(F.col("n_parts") == 1).select(
        "conv_id",
        "n_turns",
        F.sha2("transcript", 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    return single_part_digests.unionByName(
        parts.filter(F.col("n_parts") > 1)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(_stream_digests, single_part_digests.schema)
    )


def _stream_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (
        pair for batch in batches for pair in zip(batch["conv_id"], batch.to_pylist())
    )
    digests = (
        _compute_digest(*conversation) for conversation in groupby(parts, itemgetter(0))
    )
    while rows := list(islice(digests, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows)


def _compute_digest(
    conv_id: pa.Scalar, parts: Iterator[tuple[pa.Scalar, dict]]
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, part in parts:
        turns_hash.update(part["transcript"].encode())
        loss_hash.update(part["trained"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["trained"])
        formatted_chars += part["formatted_chars"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
