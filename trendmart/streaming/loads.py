"""Streaming loads of requests, deduplicated searches, current users and ties."""

import json
import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trendmart.functions.columns import not_null
from trendmart.functions.times import truncate_to_day, truncate_to_week
from trendmart.model import MODEL
from trendmart.operators.frames import repartition_by_key, union_all, values_frame
from trendmart.operators.history import SNAPSHOT
from trendmart.operators.key_counts import KeyCounter
from trendmart.operators.screening import REJECT_REASON, validate_typed_rows
from trendmart.operators.searches import USER_ATTRIBUTES, distinct_non_null
from trendmart.operators.skew import ROWS_PER_TASK, HotKeys, skew_join
from trendmart.plan_facts import broadcast_threshold, input_bytes
from trendmart.plans.etl.chunk_load import REQUEST_TABLES
from trendmart.plans.etl.load import anchor_table, build_load_outputs
from trendmart.scratch import resolve_output_folder
from trendmart.session import run_concurrently
from trendmart.sources.tables import SCHEMAS, read_table, read_tables
from trendmart.sources.versioned import MAX_FOLDERS, VersionedTable
from trendmart.sources.warehouse import Warehouse
from trendmart.storage import StoragePath
from trendmart.streaming.runner import (
    BatchSink,
    TableReplay,
    run_stream_with_restart,
    replay_table,
)

SEARCHES = MODEL.datasets["REQUESTED"]
LISTINGS = MODEL.datasets["CONTAINS"]
LISTING_LIFE_DAYS = 14
_HASH_BYTES = 16


class RequestLoader(BatchSink):
    """Loads searches into the four request tables and Contains.

    Each batch is written as a separate load, which is overwritten if the batch is replayed.
    """

    TABLES = (*REQUEST_TABLES, "Contains")

    def __init__(self, root: StoragePath, listings: DataFrame):
        super().__init__(root / "request_load")
        self.warehouse = Warehouse(self.folder)
        self._listings = validate_typed_rows(listings, LISTINGS).filter(
            F.isnull(REJECT_REASON)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        validated = {
            SEARCHES.name: validate_typed_rows(batch, SEARCHES),
            LISTINGS.name: self._listings,
        }
        self.warehouse.replace_tables(
            build_load_outputs(validated, self.TABLES, datetime.now(UTC)),
            f"batch-{batch_id}",
        )

    def read(self) -> DataFrame:
        renames = {
            "user_id": "other_id",
            "trend_id": "other_id",
            "date": "request_date",
        }
        tables = (
            self.warehouse.read_all(anchor_table(name))
            .withColumnsRenamed(renames)
            .withColumn("table_name", F.lit(name))
            for name in self.TABLES
        )
        return union_all(tables, fill_missing=True).select(
            "table_name", "request_id", "other_id", "text", "request_date"
        )


def stream_request_load(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load request chunks into the anchor tables and the trend tie as they arrive, exactly once."""
    searches, listings = read_tables(
        spark, data_dir, "staged_requested", "staged_contains"
    )
    return replay_table(
        searches, RequestLoader(resolve_output_folder(spark, output_root), listings)
    )


class DistinctSearches(BatchSink):
    """Deduplicates searches across batches, no matter how late the duplicates arrive.

    Duplicates have the same timestamp, so a batch is compared only with the matching day
    partitions. A single shuffle by day and hash bucket (``slice``) both co-locates duplicates and
    determines the output file layout.

    The number of buckets depends on each day's row count. A stored partition is counted once, then
    its cached count is incremented as rows are written.
    """

    def __init__(self, root: StoragePath):
        super().__init__(root / "distinct_searches")
        self._table = VersionedTable(
            self.folder / "table", SEARCHES.schema, truncate_to_day("request_date")
        )
        self._stored_sizes: dict[str, int] = {}

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not self._table.has_batch(batch_id):
            incoming = batch.filter(not_null("request_id")).select(*SEARCHES.columns)
            daily_counts, hot_keys = self._measure(incoming)
            # The sketch has capacity for every day in the batch, so its counts are exact.
            observation = Observation()
            capacity = F.lit(len(daily_counts) + 1)
            count_metric = F.call_function(
                "approx_top_k", F.col("day"), capacity, capacity
            ).alias("per_day")
            new_rows = self._unseen(incoming, daily_counts, hot_keys).observe(
                observation, count_metric
            )
            # Sorting by text improves compression in the output files and in downstream shuffles.
            self._table.commit(batch_id, new_rows, rebalance=False, order=["text"])
            for day, row_count in observation.get["per_day"] if daily_counts else []:
                if day in self._stored_sizes:
                    self._stored_sizes[day] += row_count
        self._table.compact()

    def read(self) -> DataFrame:
        return self._table.read()

    def _measure(self, incoming: DataFrame) -> tuple[Counter[str], HotKeys]:
        """Compute daily row counts and hot keys (heavily duplicated searches) in one scan."""
        if input_bytes(incoming) <= broadcast_threshold(incoming.sparkSession):
            return self._rows_per_day(incoming), HotKeys(incoming, SEARCHES.columns)
        # A struct has the same hash as its fields, and HotKeys identifies a search by that hash.
        key_counter = KeyCounter(
            incoming.withColumn("search", F.struct(*SEARCHES.columns)), ["search"]
        )
        daily_counts = self._rows_per_day(key_counter.rows)
        key_counts = key_counter.counts()["search"] if daily_counts else None
        return daily_counts, HotKeys(incoming, SEARCHES.columns, counts=key_counts)

    def _unseen(
        self, incoming: DataFrame, daily_counts: Counter[str], hot_keys: HotKeys
    ) -> DataFrame:
        """Return the distinct incoming rows that are not already in the table."""
        day = self._table.partition
        row_hash = F.xxhash64(*SEARCHES.columns)
        stored = self._table.read(daily_counts)
        if _HASH_BYTES * daily_counts.total() <= broadcast_threshold(
            incoming.sparkSession
        ):
            hashes = F.broadcast(incoming.select(row_hash.alias("wanted")))
            stored = stored.join(hashes, row_hash == F.col("wanted"), "left_semi")
        else:
            daily_counts = daily_counts + self._stored_rows_per_day(set(daily_counts))
            if hot_keys:
                is_hot = hot_keys.is_hot
                incoming = incoming.filter(~is_hot).union(
                    incoming.filter(is_hot).distinct()
                )

        buckets_per_day = {
            partition: math.ceil(count / ROWS_PER_TASK)
            for partition, count in daily_counts.items()
        }
        bucket_count_map = F.from_json(
            F.lit(json.dumps(buckets_per_day)), "map<string,int>"
        )
        combined = union_all(
            df.withColumn("is_stored", F.lit(df is stored)) for df in (incoming, stored)
        ).withColumns({"day": day, "slice": F.pmod(row_hash, bucket_count_map[day])})
        return (
            repartition_by_key(
                combined,
                ["day", "slice"],
                math.ceil(daily_counts.total() / ROWS_PER_TASK),
            )
            .groupBy("day", "slice", *SEARCHES.columns)
            .agg(F.max("is_stored").alias("is_stored"))
            .filter(~F.col("is_stored"))
        )

    def _stored_rows_per_day(self, days: set[str]) -> Counter[str]:
        if uncached_days := days - self._stored_sizes.keys():
            daily_counts = self._rows_per_day(self._table.read(uncached_days))
            self._stored_sizes |= {day: daily_counts[day] for day in uncached_days}
        return Counter({day: self._stored_sizes[day] for day in days})

    def _rows_per_day(self, df: DataFrame) -> Counter[str]:
        return Counter(dict(df.groupBy(self._table.partition).count().collect()))


def stream_distinct_searches(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Deduplicate redelivered searches in a stream of chunks so that each is stored once."""
    searches = read_table(spark, data_dir, "staged_requested")
    return replay_table(
        searches, DistinctSearches(resolve_output_folder(spark, output_root))
    )


class CurrentUsers(BatchSink):
    """Maintains each user's record from their latest snapshot, regardless of arrival order.

    The table is merge-on-read: each batch appends only its own latest records, and reads resolve
    them to one per user. Users are hashed by ID into ``num_buckets`` buckets, and a bucket is
    compacted once ``max_deltas`` batches have appended to it.
    """

    def __init__(
        self, root: StoragePath, num_buckets: int = 16, max_deltas: int = MAX_FOLDERS
    ):
        super().__init__(root / "current_users")
        schema = f"{SCHEMAS['past_users']}, first_seen date"
        bucket = F.pmod(F.xxhash64("user_id"), F.lit(num_buckets))
        self._table = VersionedTable(self.folder / "table", schema, bucket)
        self._max_deltas = max_deltas

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        incoming = batch.filter(not_null("user_id")).withColumn(
            "first_seen", F.col(SNAPSHOT)
        )
        self._table.commit(batch_id, self._newest(incoming))
        self._table.compact(self._max_deltas, self._newest)

    def read(self) -> DataFrame:
        return self._newest(self._table.read())

    @staticmethod
    def _newest(users: DataFrame) -> DataFrame:
        nulls_last = [
            sort_key
            for name in USER_ATTRIBUTES
            for sort_key in (F.isnull(name), F.col(name))
        ]
        latest_record = F.min(F.struct(-F.unix_date(SNAPSHOT), *nulls_last))
        return users.groupBy("user_id").agg(
            *(latest_record[name].alias(name) for name in USER_ATTRIBUTES),
            F.max(SNAPSHOT).alias(SNAPSHOT),
            F.min("first_seen").alias("first_seen"),
        )


def stream_user_upsert(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Upsert user snapshots, which may arrive out of order, into a table of current users."""
    return replay_table(
        read_table(spark, data_dir, "past_users"),
        CurrentUsers(resolve_output_folder(spark, output_root)),
    )


@dataclass(frozen=True)
class _StagedRows:
    """The folders and distinct epoch days of rows that are staged but not yet published."""

    folders: dict[str, str]
    days: list[int]

    @classmethod
    def write(cls, table: VersionedTable, df: DataFrame, day: str) -> "_StagedRows":
        """Stage ``df`` in ``table``, collecting the values of column ``day`` during the write."""
        observation = Observation()
        rebalanced = df.withColumn("partition", table.partition).hint(
            "rebalance", "partition"
        )
        folders = table.stage(
            rebalanced.observe(
                observation, F.collect_set(F.unix_date(day)).alias("days")
            )
        )
        return cls(folders, observation.get["days"] if folders else [])


class StreamedTies(BatchSink):
    """Joins searches to the listings active at search time, regardless of which arrives first.

    Both sides of the join are stored. New searches are joined to all listings, and new listings to
    the stored searches in the weeks they cover. The input is the union of the two streams, built by
    ``both_sides``. Every use of such a batch rescans all of its files from both streams, so each
    side is staged first and joined from files that contain only its own columns.
    """

    def __init__(self, root: StoragePath, validity_days: int = LISTING_LIFE_DAYS):
        super().__init__(root / "streamed_ties")
        self._life_days = validity_days
        self._searches = VersionedTable(
            self.folder / "searches",
            "request_id bigint, text string, day date",
            truncate_to_week("day"),
        )
        self._listings = VersionedTable(
            self.folder / "listings", SCHEMAS["past_contains"], F.col(SNAPSHOT)
        )
        self._ties = VersionedTable(
            self.folder / "table",
            f"trend_id bigint, request_id bigint, {SNAPSHOT} date",
            F.col(SNAPSHOT),
        )

    @staticmethod
    def both_sides(listings: DataFrame, searches: DataFrame) -> DataFrame:
        return listings.unionByName(searches, allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        searches = batch.filter(not_null("request_id", "text", "request_date")).select(
            "request_id", "text", truncate_to_day("request_date").alias("day")
        )
        listings = distinct_non_null(batch, "trend_id", "text", SNAPSHOT)
        inputs = {
            self._searches: (searches, "day"),
            self._listings: (listings, SNAPSHOT),
        }
        pending_tables = [table for table in inputs if not table.has_batch(batch_id)]
        spark = batch.sparkSession
        staged = run_concurrently(
            spark,
            lambda table: _StagedRows.write(table, *inputs[table]),
            pending_tables,
        )
        # Commit the ties first: the input tables must not include this batch until then.
        if not self._ties.has_batch(batch_id):
            self._ties.append(batch_id, self._new_ties(*staged))
        for table, staged_rows in zip(pending_tables, staged):
            table.publish(batch_id, staged_rows.folders)
        run_concurrently(spark, VersionedTable.compact, inputs)

    def read(self) -> DataFrame:
        return self._ties.read()

    def _new_ties(
        self, new_searches: _StagedRows, new_listings: _StagedRows
    ) -> DataFrame:
        day_offsets = range(self._life_days)
        search_days = {
            day + offset for day in new_listings.days for offset in day_offsets
        }
        snapshot_days = {
            day - offset for day in new_searches.days for offset in day_offsets
        }
        search_weeks = self._searches.partitions_of(self._dates(search_days, "day"))
        active_snapshots = self._listings.partitions_of(
            self._dates(snapshot_days, SNAPSHOT)
        )

        searches = self._searches.read_folders(new_searches.folders.values())
        listings = self._listings.read_folders(new_listings.folders.values())
        new_active_listings = self._listings.read_folders(
            folder
            for snapshot, folder in new_listings.folders.items()
            if snapshot in active_snapshots
        )
        active_listings = (
            self._listings.read(active_snapshots)
            .unionByName(new_active_listings)
            .distinct()
        )

        joined = skew_join(searches, active_listings, "text").unionByName(
            skew_join(self._searches.read(search_weeks), listings, "text")
        )
        ties = (
            joined.filter(F.datediff("day", SNAPSHOT).between(0, self._life_days - 1))
            .select("trend_id", "request_id", SNAPSHOT)
            .distinct()
        )
        stored_ties = self._ties.read(active_snapshots.union(new_listings.folders))
        return ties.join(stored_ties, ties.columns, "left_anti")

    def _dates(self, epoch_days: Iterable[int], column_name: str) -> DataFrame:
        df = values_frame(
            self.folder.spark, [(day,) for day in epoch_days], "number int"
        )
        return df.select(F.date_from_unix_date("number").alias(column_name))


def stream_contains_tie(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Build the search-to-trend tie with a stream-stream join of listings and searches.

    A listing is valid for 14 days.
    """
    sink = StreamedTies(resolve_output_folder(spark, output_root))
    listings, searches = (
        TableReplay(read_table(spark, data_dir, name), sink.folder / "replay" / name)
        for name in ("past_contains", "staged_requested")
    )
    return run_stream_with_restart(
        sink, sink.both_sides(listings.stream, searches.stream), listings, searches
    )
