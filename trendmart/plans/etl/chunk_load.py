"""Load requests in chunks, so that at most one chunk is reprocessed after an interruption."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.functions.times import midnight
from trendmart.model import MODEL
from trendmart.operators.anchor import LOAD_DATE, resolve_natural_key, add_load_date
from trendmart.operators.frames import union_all
from trendmart.operators.screening import filter_valid_rows, validate_typed_rows
from trendmart.plans.etl.load import anchor_table, build_load_outputs
from trendmart.scratch import resolve_output_folder
from trendmart.sources.progress import ProgressTracker
from trendmart.sources.tables import STAGED_DAY, read_tables
from trendmart.sources.warehouse import LOAD_COLUMN, Warehouse
from trendmart.storage import StoragePath

SEARCHES_DATASET = MODEL.datasets["REQUESTED"]
REQUEST_TABLES = ("Request", "Request_Text", "Request_Date", "Requested")
_COUNT_COLUMNS = {
    "Request": "request_rows",
    "Request_Text": "text_rows",
    "Request_Date": "date_rows",
    "Requested": "requested_rows",
    "Contains": "contains_rows",
}


class ChunkLoader:
    """Loads one batch of searches into the warehouse at ``root``.

    All state is persisted to files, so another process can resume the load. Each chunk has its own
    load partition in every table, so a partially written chunk is recovered by overwriting it.
    """

    def __init__(self, root: StoragePath, load_time: datetime):
        self.warehouse = Warehouse(root)
        self._chunks = root / "request_chunks"
        self._progress = ProgressTracker(root / "progress" / "request_chunks")
        self._load_time = load_time

    def stage(self, searches: DataFrame, chunks: int) -> None:
        """Partition the searches into chunk files, unless they are already staged."""
        if self._progress.is_finished("staging"):
            return
        chunk_id = F.pmod(F.monotonically_increasing_id(), F.lit(chunks))
        writer = searches.withColumn("chunk", chunk_id).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("chunk").parquet(str(self._chunks), "overwrite")
        for index in range(chunks):
            (self._chunks / f"chunk={index}").make_folder()
        self._progress.finish("staging")

    def pending_chunks(self) -> list[str]:
        """Return the chunks that have not yet been written to all tables."""
        if not self._progress.is_finished("staging"):
            raise FileNotFoundError(
                f"The request chunks are missing from {self._chunks}"
            )
        names = [
            name for name in self._chunks.child_names() if name.startswith("chunk=")
        ]
        return [name for name in names if not self._progress.is_finished(name)]

    def run(self, listings: DataFrame, max_writes: int | None = None) -> bool:
        """Write the pending chunks, then build Contains. Return whether the load is complete.

        If ``max_writes`` is set, stop after that many per-chunk table writes, even in the middle of
        a chunk.
        """
        for chunk in self.pending_chunks():
            searches = self.warehouse.spark.read.schema(
                SEARCHES_DATASET.schema
            ).parquet(str(self._chunks / chunk))
            outputs = build_load_outputs(
                {
                    SEARCHES_DATASET.name: validate_typed_rows(
                        searches, SEARCHES_DATASET
                    )
                },
                REQUEST_TABLES,
                self._load_time,
            )
            outputs_to_write = dict(list(outputs.items())[:max_writes])
            self.warehouse.replace_tables(outputs_to_write, chunk.replace("=", "-"))
            if len(outputs_to_write) < len(outputs):
                return False
            self._progress.finish(chunk)
            max_writes = None if max_writes is None else max_writes - len(outputs)
        if not self._progress.is_finished("Contains"):
            self._build_contains(listings)
            self._progress.finish("Contains")
        return True

    def rows_per_request(self) -> DataFrame:
        """Count the rows per request id in each of the five stored tables."""
        stored_df = union_all(
            self.warehouse.read_all(anchor_table(table)).select(
                "request_id", F.lit(table).alias("table")
            )
            for table in _COUNT_COLUMNS
        )
        counts = [
            F.count_if(F.col("table") == table).alias(name)
            for table, name in _COUNT_COLUMNS.items()
        ]
        return stored_df.groupBy("request_id").agg(*counts)

    def _build_contains(self, listings: DataFrame) -> None:
        valid_listings = filter_valid_rows(
            validate_typed_rows(listings, MODEL.datasets["CONTAINS"])
        )
        texts = self.warehouse.read_all(anchor_table("Request_Text")).drop(
            LOAD_COLUMN, LOAD_DATE
        )
        self.warehouse.replace(
            anchor_table("Contains"),
            add_load_date(resolve_natural_key(valid_listings, texts), self._load_time),
            "all-chunks",
        )


def load_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    snapshot_date: date = STAGED_DAY,
    chunks: int = 4,
    stop_after_writes: int = 12,
) -> DataFrame:
    """Simulate failure recovery: interrupt a chunked load, resume it, and count the stored rows.

    Each chunk takes five writes, so by default the load stops with two chunks complete and the
    third written to two tables.
    """
    root = resolve_output_folder(spark, output_root) / "chunk_loads" / snapshot_date
    searches, listings = read_tables(
        spark, data_dir, "staged_requested", "staged_contains"
    )
    interrupted_loader = ChunkLoader(root, midnight(snapshot_date))
    interrupted_loader.stage(searches, chunks)
    interrupted_loader.run(listings, max_writes=stop_after_writes)

    resumed_loader = ChunkLoader(root, midnight(snapshot_date))
    resumed_loader.run(listings)
    return resumed_loader.rows_per_request()
