"""Utilities for running a sink on a file stream and replaying a table as a file stream."""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trendmart.session import run_concurrently
from trendmart.storage import StoragePath

REPLAY_BATCHES = 3
_MIN_ROWS_PER_FILE = 100_000


class BatchSink(ABC):
    """Base class for ``foreachBatch`` sinks that write micro-batches to tables under ``folder``.

    The streaming checkpoint is stored in the same folder.
    """

    def __init__(self, folder: StoragePath):
        self.folder = folder

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch.

        Implementations must be idempotent, because the same batch is replayed after a failure.
        """

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the query from its checkpoint, with an optional trigger like ``processingTime``."""
        writer = stream.writeStream.foreachBatch(self.apply).option(
            "checkpointLocation", str(self.folder / "checkpoint")
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last checkpoint, then stop."""
        self.start(stream, availableNow=True).awaitTermination()


def read_inbox(
    inbox: StoragePath, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files arriving in ``inbox`` as a streaming DataFrame."""
    return (
        inbox.spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(str(inbox))
    )


class TableReplay:
    """Splits a table into chunk files, in row order, and moves them to an inbox on demand."""

    def __init__(
        self, rows: DataFrame, folder: StoragePath, batches: int = REPLAY_BATCHES
    ):
        self._waiting = folder / "waiting"
        self._inbox = folder / "inbox"
        if not self._inbox.exists():
            rows_per_batch = max(1, math.ceil(rows.count() / batches))
            files_per_batch = min(
                folder.spark.sparkContext.defaultParallelism,
                math.ceil(rows_per_batch / _MIN_ROWS_PER_FILE),
            )
            rows.write.option(
                "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
            ).parquet(str(self._waiting), "overwrite")
            self._inbox.make_folder()
        self.stream = read_inbox(
            self._inbox,
            rows.schema,
            max(1, len(list(self._waiting.files())) // batches),
        )

    def deliver(self, fraction: float) -> None:
        """Move the given fraction of the pending files into the inbox."""
        pending_files = sorted(self._waiting.files(), key=str)
        files_to_move = pending_files[: math.ceil(fraction * len(pending_files))]
        run_concurrently(
            self._inbox.spark,
            lambda file: file.rename(self._inbox / file.name),
            files_to_move,
        )


def run_stream_with_restart(
    sink: BatchSink, stream: DataFrame, *replays: TableReplay
) -> DataFrame:
    """Process half of the chunks, then restart from the checkpoint to process the rest."""
    for fraction in (0.5, 1.0):
        for replay in replays:
            replay.deliver(fraction)
        sink.drain(stream)
    return sink.read()


def replay_table(rows: DataFrame, sink: BatchSink) -> DataFrame:
    """Stream a table through a sink in several batches, with one restart, and return the result."""
    replay = TableReplay(rows, sink.folder / "replay")
    return run_stream_with_restart(sink, replay.stream, replay)
