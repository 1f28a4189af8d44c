"""Streaming aggregations of searches. Each micro-batch rewrites only the affected partitions."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendmart.functions.columns import not_null
from trendmart.functions.times import (
    truncate_to_day,
    minutes_interval,
    truncate_to_week,
)
from trendmart.operators.age_summaries import get_resident_ages
from trendmart.operators.frames import top_k_per_group
from trendmart.operators.searches import count_searches, join_regions, join_trends
from trendmart.operators.sequences import (
    SESSION_GAP_MINUTES,
    slot_spans,
    with_session_numbers,
)
from trendmart.plans.marts.refresh import RunningStatistics
from trendmart.scratch import (
    materialize,
    materialize_and_measure,
    resolve_output_folder,
    release,
)
from trendmart.sources.tables import STAGED_DAY, read_tables
from trendmart.sources.versioned import VersionedTable
from trendmart.storage import StoragePath
from trendmart.streaming.runner import BatchSink, replay_table


class TrendRegionStatistics(BatchSink):
    """Maintains request counts, requester ages and the latest request per trend and region."""

    def __init__(self, root: StoragePath, listings: DataFrame, residents: DataFrame):
        super().__init__(root / "trend_region_stats")
        self._statistics = RunningStatistics(
            self.folder, listings, materialize(residents)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._statistics.add(batch, batch_id)

    def read(self) -> DataFrame:
        return self._statistics.read().drop("added_count")


def stream_trend_region_stats(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    as_of: date = STAGED_DAY,
) -> DataFrame:
    """Update request counts and requester ages per trend and region as searches arrive."""
    searches, listings, users, residences = read_tables(
        spark,
        data_dir,
        "staged_requested",
        "staged_contains",
        "staged_users",
        "staged_lives_in",
    )
    residents = get_resident_ages(users, residences, as_of)
    return replay_table(
        searches,
        TrendRegionStatistics(
            resolve_output_folder(spark, output_root), listings, residents
        ),
    )


class TrendWindows(BatchSink):
    """Counts searches per trend in sliding event-time windows.

    ``length`` must be a multiple of ``slide``.
    """

    SCHEMA = "trend_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, search_count bigint"

    def __init__(
        self,
        root: StoragePath,
        listings: DataFrame,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ):
        super().__init__(root / "trend_windows")
        self._table = VersionedTable(
            self.folder / "table", self.SCHEMA, truncate_to_week("window_start")
        )
        self._listings = listings
        self._length = length
        self._slide = slide

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Pre-aggregate per slide interval so that only the counts are replicated across overlapping
        # windows.
        bucketed = batch.select(
            "text", F.window("request_date", self._slide)["start"].alias("step")
        )
        counts = count_searches(
            join_trends(bucketed, self._listings), "trend_id", "step"
        )
        affected_partitions = self._table.partitions_of(
            self._in_windows(bucketed.select("step").distinct())
        )
        self._table.merge(
            batch_id,
            self._in_windows(counts),
            _make_count_combiner("trend_id", "window_start", "window_end"),
            affected_partitions,
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _in_windows(self, df: DataFrame) -> DataFrame:
        windowed = df.withColumn("span", F.window("step", self._length, self._slide))
        bounds = {"window_start": F.col("span.start"), "window_end": F.col("span.end")}
        return windowed.withColumns(bounds).drop("step", "span")


def stream_trend_windows(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Count searches per trend in one-hour windows that slide every 15 minutes."""
    searches, listings = read_tables(
        spark, data_dir, "staged_requested", "staged_contains"
    )
    return replay_table(
        searches, TrendWindows(resolve_output_folder(spark, output_root), listings)
    )


class TopTextLeaderboard(BatchSink):
    """Maintains the top ``k`` search texts per region and day.

    A separate table stores counts for all texts, so a text that re-enters the leaderboard has its
    full count. Each batch appends only its own counts. Counts never decrease, so a day's new top
    ``k`` can be computed from the previous leaderboard and the totals of the texts in the batch.
    """

    COUNTS_SCHEMA = (
        "region_id bigint, request_day date, text string, search_count bigint"
    )
    BOARD_SCHEMA = "region_id bigint, request_day date, text_rank int, text string, search_count bigint"

    def __init__(self, root: StoragePath, residences: DataFrame, k: int = 5):
        super().__init__(root / "top_texts")
        day = F.col("request_day")
        self._counts = VersionedTable(self.folder / "counts", self.COUNTS_SCHEMA, day)
        self._board = VersionedTable(
            self.folder / "table", self.BOARD_SCHEMA, truncate_to_week(day)
        )
        self._residences, self._k = residences, k

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        group_cols = ["region_id", "request_day"]
        key_cols = ["region_id", "request_day", "text"]
        valid_rows = batch.filter(not_null("user_id", "text", "request_date"))
        searches = valid_rows.select(
            "user_id", "text", truncate_to_day("request_date").alias("request_day")
        )
        batch_counts = materialize(
            count_searches(join_regions(searches, self._residences), *key_cols)
        )
        self._counts.commit(batch_id, batch_counts)

        stored_counts = self._counts.read(self._counts.partitions_of(batch_counts))
        totals = count_searches(
            stored_counts.join(batch_counts, key_cols, "left_semi"), *key_cols
        )

        def update_leaderboard(
            leaderboard: DataFrame, updated_totals: DataFrame
        ) -> DataFrame:
            candidates = leaderboard.drop("text_rank").unionByName(updated_totals)
            latest_counts = candidates.groupBy(*key_cols).agg(
                F.max("search_count").alias("search_count")
            )
            order_by = [F.desc("search_count"), "text"]
            return top_k_per_group(
                latest_counts, group_cols, order_by, self._k, "text_rank"
            )

        self._board.merge(
            batch_id,
            totals,
            update_leaderboard,
            self._board.partitions_of(batch_counts),
        )
        self._counts.compact(condense=lambda counts: count_searches(counts, *key_cols))
        release(batch_counts)

    def read(self) -> DataFrame:
        return self._board.read()


def stream_top_texts(
    spark: SparkSession, data_dir: str, output_root: str | None = None, k: int = 5
) -> DataFrame:
    """Maintain a leaderboard of the top ``k`` search texts per region and day."""
    searches, residences = read_tables(
        spark, data_dir, "staged_requested", "staged_lives_in"
    )
    return replay_table(
        searches,
        TopTextLeaderboard(resolve_output_folder(spark, output_root), residences, k),
    )


class TrendSessions(BatchSink):
    """Sessionizes searches by user and trend.

    Sessions are partitioned by end week. A search can only affect sessions that end after it or
    within the session gap before it, regardless of their start time, so earlier weeks are pruned.
    Only partitions with a session that the batch extends are rewritten; new sessions are appended.
    """

    SCHEMA = (
        "user_id bigint, trend_id bigint, started_at timestamp_ntz, "
        "ended_at timestamp_ntz, search_count bigint"
    )
    KEY = ("user_id", "trend_id")

    def __init__(
        self,
        root: StoragePath,
        listings: DataFrame,
        gap_minutes: int = SESSION_GAP_MINUTES,
    ):
        super().__init__(root / "trend_sessions")
        self._table = VersionedTable(
            self.folder / "table", self.SCHEMA, truncate_to_week("ended_at")
        )
        self._listings = listings
        self._gap_minutes = gap_minutes

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        searches = batch.filter(not_null("user_id", "request_date")).select(
            "user_id", "text", "request_date"
        )
        gap = minutes_interval(self._gap_minutes)
        spans, (first_week, last_day) = materialize_and_measure(
            slot_spans(
                join_trends(searches, self._listings), self.KEY, self._gap_minutes
            ),
            F.struct(
                truncate_to_week(F.min("started_at") - gap),
                truncate_to_day(F.max("ended_at") + gap),
            ),
        )
        if first_week is not None:
            self._absorb(spans.drop("slot"), batch_id, first_week, last_day)
        release(spans)

    def read(self) -> DataFrame:
        return self._table.read()

    def _absorb(
        self, spans: DataFrame, batch_id: int, first_week: date, last_day: date
    ) -> None:
        candidate_sessions = (
            self._table.read(
                week for week in self._table.partitions() if week >= str(first_week)
            )
            .filter(truncate_to_day("started_at") <= last_day)
            .join(spans.select(*self.KEY).distinct(), list(self.KEY), "left_semi")
        )
        spans_to_merge = materialize(self._touching(candidate_sessions, spans))
        superseded = spans_to_merge.filter(~F.col("is_new"))
        affected_weeks = self._table.partitions_of(superseded)
        unchanged = self._table.read(affected_weeks).join(
            superseded, [*self.KEY, "started_at"], "left_anti"
        )
        merged = spans_to_merge.groupBy(*self.KEY, "session_no").agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("search_count").alias("search_count"),
        )
        self._table.commit(
            batch_id, unchanged.unionByName(merged.drop("session_no")), affected_weeks
        )
        self._table.compact()
        release(spans_to_merge)

    def _touching(self, stored_sessions: DataFrame, spans: DataFrame) -> DataFrame:
        """Return new spans and the stored sessions they merge with, plus ``session_no, is_new``."""
        combined = stored_sessions.withColumn("is_new", F.lit(False)).unionByName(
            spans.withColumn("is_new", F.lit(True))
        )
        has_new_span = F.max("is_new").over(Window.partitionBy(*self.KEY, "session_no"))
        sessionized = with_session_numbers(combined, self.KEY, self._gap_minutes)
        return sessionized.withColumn("has_news", has_new_span).filter("has_news")


def stream_trend_sessions(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Sessionize a stream of out-of-order searches by user and trend."""
    searches, listings = read_tables(
        spark, data_dir, "staged_requested", "staged_contains"
    )
    return replay_table(
        searches, TrendSessions(resolve_output_folder(spark, output_root), listings)
    )


def _make_count_combiner(*keys: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    return lambda stored, incoming: count_searches(stored.unionByName(incoming), *keys)
