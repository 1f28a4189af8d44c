"""Backfill and incremental refresh of trend and region statistics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.functions.times import truncate_to_day
from trendmart.operators import age_summaries
from trendmart.operators.age_summaries import (
    GROUP_KEYS,
    SUMMARY_SCHEMA,
    age_columns,
    get_resident_ages,
)
from trendmart.operators.fingerprints import fingerprint
from trendmart.operators.history import SNAPSHOT, SnapshotCalendar
from trendmart.operators.searches import distinct_non_null
from trendmart.operators.skew import skew_join
from trendmart.scratch import resolve_output_folder
from trendmart.sources.tables import STAGED_DAY, read_tables
from trendmart.sources.versioned import VersionedTable
from trendmart.sources.warehouse import LOAD_COLUMN, Warehouse
from trendmart.storage import StoragePath

HISTORY_TABLE = "data_mart.Trend_Region_History"


def statistics_by_snapshot(
    users: DataFrame, residences: DataFrame, listings: DataFrame, searches: DataFrame
) -> DataFrame:
    """Compute statistics for each snapshot date from its rows and the searches before it.

    All dates are computed in one pass over the searches.
    """
    snapshot_listings = distinct_non_null(listings, "trend_id", "text", SNAPSHOT)
    matched_searches = skew_join(
        searches.select("user_id", "text", "request_date"), snapshot_listings, "text"
    )
    prior_searches = matched_searches.filter(
        truncate_to_day("request_date") < F.col(SNAPSHOT)
    )
    residents = get_resident_ages(users, residences, F.col(SNAPSHOT), per=[SNAPSHOT])
    summaries = age_summaries.summarize(prior_searches, residents, per=[SNAPSHOT])
    return summaries.select(SNAPSHOT, *GROUP_KEYS, "request_count", *age_columns())


def mart_backfill(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Backfill trend and region statistics for a range of snapshot dates.

    Each date uses its own users, residences and listings, and the searches before it. Other stored
    dates are unchanged, and the full history is returned.
    """
    *snapshots, searches = read_tables(
        spark,
        data_dir,
        "past_users",
        "past_lives_in",
        "past_contains",
        "staged_requested",
    )
    days = [
        day
        for day in SnapshotCalendar.of(snapshots[0]).days
        if first_day <= day <= last_day
    ]
    statistics = statistics_by_snapshot(
        *(df.filter(F.col(SNAPSHOT).isin(days)) for df in snapshots), searches
    )
    warehouse = Warehouse(resolve_output_folder(spark, output_root))
    warehouse.replace_loads(
        HISTORY_TABLE, statistics.withColumnRenamed(SNAPSHOT, LOAD_COLUMN), days
    )
    return (
        warehouse.read_all(HISTORY_TABLE)
        .withColumn(SNAPSHOT, F.col(LOAD_COLUMN).cast("date"))
        .select(statistics.columns)
    )


class RunningStatistics:
    """Stored aggregates per trend and region, updated incrementally from batches of searches."""

    def __init__(self, root: StoragePath, listings: DataFrame, residents: DataFrame):
        self._table = VersionedTable(
            root / "trend_region_summaries", f"{SUMMARY_SCHEMA}, added_count bigint"
        )
        self._listings = listings
        self._residents = residents

    def add(self, searches: DataFrame, batch_id: object) -> None:
        """Merge a batch into the aggregates without rereading earlier searches.

        Idempotent: an already committed ``batch_id`` is skipped.
        """
        if not self._table.has_batch(batch_id):
            self._store(batch_id, self._table.read(), searches, holds=None)

    def refresh(self, base_batch: DataFrame, new_batch: DataFrame) -> None:
        """Refresh the statistics to cover exactly these two batches, skipping completed work.

        The table metadata records fingerprints of its inputs. If they match ``base_batch``, whether
        it was loaded at once or in increments, only ``new_batch`` is merged. If the inputs have
        changed, e.g. after late-arriving rows or new listings, the table is rebuilt to avoid double
        counting.
        """
        lookup_fps = [fingerprint(self._listings), fingerprint(self._residents)]
        base_fp = fingerprint(base_batch)
        new_fp = fingerprint(new_batch)
        stored_fps = self._table.notes().get("holds") or []
        target_fps = [lookup_fps, base_fp + new_fp, new_fp]
        if stored_fps == target_fps:
            return
        if stored_fps[:2] != [lookup_fps, base_fp]:
            self._store(
                None,
                self._table.read([]),
                base_batch,
                holds=[lookup_fps, base_fp, base_fp],
            )
        self._store(None, self._table.read(), new_batch, holds=target_fps)

    def read(self) -> DataFrame:
        """Return the current statistics.

        ``added_count`` is the latest batch's contribution to ``request_count``.
        """
        return self._table.read().select(
            *GROUP_KEYS, "request_count", "added_count", *age_columns(), "last_request"
        )

    def _store(
        self,
        batch_id: object,
        stored_summaries: DataFrame,
        searches: DataFrame,
        holds: list | None,
    ) -> None:
        batch_summaries = age_summaries.summarize_searches(
            searches, self._listings, self._residents
        )
        combined = stored_summaries.withColumn("added_count", F.lit(0)).unionByName(
            batch_summaries.withColumn("added_count", F.col("request_count"))
        )
        merged = age_summaries.merge_summaries(combined, also_sum=["added_count"])
        self._table.commit(batch_id, merged, self._table.partitions(), {"holds": holds})


def mart_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    cutoff: date = date(2024, 12, 1),
    as_of: date = STAGED_DAY,
) -> DataFrame:
    """Store statistics for the searches before ``cutoff``, then incrementally merge the rest.

    A search by a user with a valid gender counts once per distinct trend and region. The result
    matches a full rebuild regardless of any existing state under ``output_root``, with the second
    batch's contribution in ``added_count``.
    """
    users, residences, listings, searches = read_tables(
        spark,
        data_dir,
        "staged_users",
        "staged_lives_in",
        "staged_contains",
        "staged_requested",
    )
    root = resolve_output_folder(spark, output_root)
    statistics = RunningStatistics(
        root, listings, get_resident_ages(users, residences, as_of)
    )
    request_ts = F.col("request_date")
    cutoff_ts = F.lit(cutoff).cast("timestamp_ntz")
    statistics.refresh(
        searches.filter(request_ts < cutoff_ts),
        searches.filter((request_ts >= cutoff_ts) | request_ts.isNull()),
    )
    return statistics.read().drop("last_request")
