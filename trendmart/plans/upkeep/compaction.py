"""Compact a table's small files into fewer sorted files without changing its data."""

import logging
import math
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.functions.times import floor_div, midnight
from trendmart.operators.anchor import decompose, add_load_date
from trendmart.operators.fingerprints import fingerprint, file_fingerprint_agg
from trendmart.operators.frames import union_all
from trendmart.operators.ordering import number_rows
from trendmart.plans.etl.chunk_load import REQUEST_TABLES
from trendmart.plans.etl.load import read_valid_staged
from trendmart.scratch import materialize, resolve_output_folder
from trendmart.session import run_concurrently
from trendmart.sources.tables import STAGED_DAY
from trendmart.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000
_CHUNK_ROWS, _LEAST_CHUNKS = 50_000, 4


@dataclass(frozen=True)
class FileLayout:
    """File layout statistics. ``is_ordered`` means the files' sort key ranges do not overlap.

    ``numbered`` (per-file statistics) and ``fingerprint`` are retained to avoid a second scan.
    """

    files: int
    rows: int
    largest: int
    is_ordered: bool
    numbered: DataFrame | None = field(default=None, compare=False, repr=False)
    fingerprint: int | None = field(default=None, compare=False, repr=False)

    @classmethod
    def of(
        cls, df: DataFrame, order_by: str, with_fingerprint: bool = False
    ) -> "FileLayout":
        """Compute the layout of a file-backed DataFrame. Nulls in ``order_by`` are ignored.

        Only that column is read, unless ``with_fingerprint`` is set.
        """
        fingerprint_agg = file_fingerprint_agg(df) if with_fingerprint else F.lit(0)
        file_stats = compute_file_statistics(
            df, order_by, fingerprint_agg.alias("hashes")
        )
        next_file_mins = file_stats.select(
            (F.col("file_no") - 1).alias("file_no"), F.col("low").alias("next")
        )
        summary = file_stats.join(next_file_mins, "file_no", "left").agg(
            F.count("*"),
            F.sum("rows"),
            F.max("rows"),
            F.count_if(F.col("high") > F.col("next")),
            F.sum("hashes"),
        )
        file_count, row_count, max_rows, overlap_count, hash_sum = summary.first()
        checksum = int(hash_sum or 0) if with_fingerprint else None
        return cls(
            file_count,
            row_count or 0,
            max_rows or 0,
            not overlap_count,
            file_stats,
            checksum,
        )

    def is_compact(self, rows_per_file: int) -> bool:
        """Check that files are ordered, within the row limit and at least half full on average."""
        within_file_limit = self.files <= math.ceil(2 * self.rows / rows_per_file)
        return self.is_ordered and within_file_limit and self.largest <= rows_per_file


def compact(
    table: VersionedTable,
    order_by: str,
    rows_per_file: int = ROWS_PER_FILE,
    expect_rewrite: bool = False,
) -> dict[str, tuple[FileLayout, FileLayout]]:
    """Compact partitions as needed and return every partition's layout before and after.

    New files are published atomically, and only if their row count and fingerprint match the old
    ones. Until then, readers see the old files, whose cleanup is left to the retention policy.

    Set ``expect_rewrite`` after a load to compute the old files' layout and fingerprint in one
    scan. Without it, an already compact partition only requires a scan of ``order_by``.
    """
    layouts = {}
    for partition in sorted(table.partitions()):
        partition_df = table.read([partition])
        before = after = FileLayout.of(
            partition_df, order_by, with_fingerprint=expect_rewrite
        )
        if not before.is_compact(rows_per_file):
            staged = table.stage(
                _in_full_files(partition_df, order_by, rows_per_file), order=[order_by]
            )
            compacted_df = table.read_folders(staged.values())
            after = FileLayout.of(compacted_df, order_by, with_fingerprint=True)
            expected_fingerprint = (
                before.fingerprint if expect_rewrite else fingerprint(partition_df)
            )
            if after.rows != before.rows or after.fingerprint != expected_fingerprint:
                raise RuntimeError(
                    f"Compaction would change the rows of partition {partition}"
                )
            table.publish(None, staged, replacing=[partition])
        layouts[partition] = before, after
    return layouts


def compute_file_statistics(
    df: DataFrame, order_by: str, *extra_aggs: Column
) -> DataFrame:
    """Return ``file, rows, low, high, file_no`` per input file, numbered by ``order_by`` range.

    ``extra_aggs`` are additional aggregates to compute for each file.
    """
    file_stats = df.groupBy(_file_id(df)).agg(
        F.count("*").alias("rows"),
        F.min(order_by).alias("low"),
        F.max(order_by).alias("high"),
        *extra_aggs,
    )
    return number_rows(materialize(file_stats), "file_no", ["low", "high", "file"])[0]


def compact_request_tables(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    snapshot_date: date = STAGED_DAY,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write the four request tables in chunk-sized files, then compact each by request id.

    Returns every compacted row with its file number, and logs each table's file and row counts
    before and after. A rerun on the same searches rewrites nothing.
    """
    root = resolve_output_folder(spark, output_root) / "request_tables"
    datasets = read_valid_staged(spark, data_dir, REQUEST_TABLES)
    (searches,) = datasets.values()
    source_metadata = {"day": str(snapshot_date), "searches": fingerprint(searches)}
    chunk_rows = min(max(searches.count() // _LEAST_CHUNKS, 1), _CHUNK_ROWS)

    def load_and_compact(table_name: str) -> DataFrame:
        source_df = add_load_date(
            decompose(datasets, [table_name])[table_name], midnight(snapshot_date)
        )
        table = VersionedTable(
            root / table_name, ", ".join(map(" ".join, source_df.dtypes))
        )
        source_changed = table.notes() != source_metadata
        if source_changed:
            table.publish(
                None,
                table.stage(source_df, rows_per_file=chunk_rows),
                table.partitions(),
                source_metadata,
            )
        layouts = list(
            compact(
                table, "request_id", rows_per_file, expect_rewrite=source_changed
            ).values()
        )
        for before, after in layouts:
            log.info("Table %s went from %s to %s", table_name, before, after)
        compacted_df = table.read()
        # Reuse the file statistics of the table's single partition. An empty table has none.
        file_stats = (
            after.numbered
            if layouts
            else compute_file_statistics(compacted_df, "request_id")
        )
        file_numbers = file_stats.select("file", F.col("file_no").cast("int"))
        labelled_df = compacted_df.select(
            "*", _file_id(compacted_df), F.lit(table_name).alias("table_name")
        )
        return labelled_df.join(file_numbers, "file").withColumnRenamed(
            "date", "request_date"
        )

    return union_all(
        run_concurrently(spark, load_and_compact, REQUEST_TABLES), fill_missing=True
    ).select("table_name", "request_id", "user_id", "text", "request_date", "file_no")


def _file_id(df: DataFrame) -> Column:
    """Hash each row's file path into an id. A table without files has no ``_metadata`` column."""
    path = F.col("_metadata.file_path") if df.inputFiles() else F.lit("")
    return F.xxhash64(path).alias("file")


def _in_full_files(df: DataFrame, order_by: str, rows_per_file: int) -> DataFrame:
    """Repartition to one task per output file. Source position breaks ties to spread hot keys."""
    tiebreaker = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    with_tiebreaker = df.withColumn("_origin", tiebreaker)
    numbered_df, row_count = number_rows(
        with_tiebreaker, "_position", [order_by, "_origin"], start=0
    )
    partition_id = floor_div(F.col("_position"), rows_per_file).cast("int")
    return numbered_df.repartitionById(
        math.ceil(row_count / rows_per_file), partition_id
    )
