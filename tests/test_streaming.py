"""Tests that streaming results are unaffected by crashes and out-of-order data."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    ScannedRowCounter,
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    create_df,
    measure_shuffle_bytes,
)
from trendmart.catalog import all_jobs
from trendmart.definitions import definition
from trendmart.scratch import materialize
from trendmart.sources.versioned import VersionedTable
from trendmart.sources.warehouse import Warehouse
from trendmart.streaming.aggregates import TopTextLeaderboard, TrendSessions
from trendmart.streaming.loads import CurrentUsers, DistinctSearches, StreamedTies

STREAMING_JOBS = {
    name: job for name, job in all_jobs().items() if name.startswith("stream_")
}


@pytest.fixture
def crash_in_second_batch(monkeypatch):
    """Fail once, after the second batch writes a table but before the stream commits the batch."""
    pending_errors = [ConnectionError("made-up crash")]

    def crash_after(target_class, method_name, is_second_batch):
        original = getattr(target_class, method_name)

        def write(self, *args, **kwargs):
            original(self, *args, **kwargs)
            if pending_errors and is_second_batch(*args):
                raise pending_errors.pop()

        monkeypatch.setattr(target_class, method_name, write)

    crash_after(VersionedTable, "commit", lambda batch_id, *_: batch_id == 1)
    crash_after(Warehouse, "replace", lambda table, df, load, *_: load == "batch-1")


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_batch_replay_after_crash_is_idempotent(
    spark, awkward_dir, root, crash_in_second_batch, name
):
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        STREAMING_JOBS[name](spark, awkward_dir, str(root))
    assert_matches_sql(
        STREAMING_JOBS[name](spark, awkward_dir, str(root)),
        awkward_dir,
        definition(name),
    )


def searches(spark, *events):
    return create_df(
        spark,
        [
            (1, None, text, datetime.fromisoformat(timestamp))
            for text, timestamp in events
        ],
        "staged_requested",
    )


def test_late_search_merges_sessions_across_week_boundary(spark, root):
    sink = TrendSessions(root, create_df(spark, [(7, "tea")], "staged_contains"))
    sink.apply(
        searches(spark, ("tea", "2024-11-03 23:40"), ("tea", "2024-11-04 00:40")), 0
    )
    assert sink.read().count() == 2
    sink.apply(searches(spark, ("tea", "2024-11-04 00:10")), 1)
    assert_same_rows(
        sink.read(),
        [(1, 7, datetime(2024, 11, 3, 23, 40), datetime(2024, 11, 4, 0, 40), 3)],
    )


def test_evicted_text_reenters_leaderboard_with_full_count(spark, root):
    sink = TopTextLeaderboard(root, create_df(spark, [(1, 5)], "staged_lives_in"), k=1)
    for batch_id, (text, expected_leader) in enumerate(
        [("tea", ("tea", 2)), ("ale", ("ale", 2)), ("tea", ("tea", 4))]
    ):
        sink.apply(searches(spark, *[(text, "2024-11-04")] * 2), batch_id)
        assert_same_rows(sink.read().select("text", "search_count"), [expected_leader])


def get_overwritten_partitions(sink, table_name="table"):
    """Return the names of the sink table's partitions that a batch has overwritten."""
    table = VersionedTable(sink.folder / table_name, "unread int")
    return [folder.name for folder in table.superseded_folders()]


MONDAY_SEARCHES = [
    ("tea", f"2024-{day} 12:00") for day in ("10-07", "10-14", "10-21", "11-04")
]


def test_late_search_rewrites_only_its_session_partition(spark, root):
    sink = TrendSessions(root, create_df(spark, [(7, "tea")], "staged_contains"))
    sink.apply(searches(spark, *MONDAY_SEARCHES), 0)
    sink.apply(
        searches(spark, ("unlisted", "2024-10-07 12:00"), ("tea", "2024-10-08")), 1
    )
    assert get_overwritten_partitions(sink) == []
    sink.apply(searches(spark, ("tea", "2024-10-14 12:30")), 2)
    assert get_overwritten_partitions(sink) == ["part=2024-10-14"]
    assert_same_rows(sink.read().select("search_count"), [(1,)] * 4 + [(2,)])


def test_late_search_rewrites_one_leaderboard_partition_and_no_counts(spark, root):
    sink = TopTextLeaderboard(root, create_df(spark, [(1, 5)], "staged_lives_in"))
    sink.apply(searches(spark, *MONDAY_SEARCHES), 0)
    sink.apply(searches(spark, MONDAY_SEARCHES[1]), 1)
    assert (
        get_overwritten_partitions(sink),
        get_overwritten_partitions(sink, "counts"),
    ) == (["part=2024-10-14"], [])
    assert_same_rows(sink.read().select("search_count"), [(1,)] * 3 + [(2,)])


def test_redelivered_searches_are_deduplicated(spark, root):
    rows = [
        (1, 1, "a", datetime(2024, 10, 1)),
        (None, 1, "a", None),
        (1, 1, None, None),
    ]
    sink = DistinctSearches(root)
    for batch_id, batch in enumerate(
        [rows[:2] * 2, [*rows, (1, None, "a", None)], rows]
    ):
        sink.apply(create_df(spark, batch, "staged_requested"), batch_id)
    assert_same_rows(sink.read(), rows)
    assert get_overwritten_partitions(sink) == []


def test_user_batches_are_appended_until_bucket_is_compacted(spark, root):
    def create_snapshot(month, user_ids):
        rows = [
            (user_id, f"name{month}", None, None, None, date(2024, month, 1))
            for user_id in user_ids
        ]
        return create_df(spark, rows, "past_users")

    sink = CurrentUsers(root, max_deltas=2)
    sink.apply(create_snapshot(2, range(100)), 0)
    sink.apply(create_snapshot(3, [7]), 1)
    assert get_overwritten_partitions(sink) == []
    sink.apply(create_snapshot(1, [7]), 2)
    assert len({*get_overwritten_partitions(sink)}) == 1 and sink.read().count() == 100
    changed_df = (
        sink.read()
        .filter("username != 'name2'")
        .select("user_id", "username", "first_seen")
    )
    assert_same_rows(changed_df, [(7, "name3", date(2024, 1, 1))])


def generate_searches(spark, key_expr):
    """Generate 30,000 synthetic searches; rows with the same ``key_expr`` value are duplicates."""
    df = (
        spark.range(30_000)
        .selectExpr(f"{key_expr} AS n")
        .selectExpr(
            "n % 100 AS user_id",
            "n AS request_id",
            "sha2(string(n), 512) AS text",
            "if(n % 2 = 0, NULL, TIMESTAMP_NTZ '2024-10-01') AS request_date",
        )
    )
    return materialize(df)


def test_new_searches_are_shuffled_only_once(spark, root):
    batch_df = generate_searches(spark, "id")
    baseline_bytes = measure_shuffle_bytes(
        spark, lambda: materialize(batch_df.repartition("request_id"))
    )
    assert (
        measure_shuffle_bytes(spark, lambda: DistinctSearches(root).apply(batch_df, 0))
        < 1.5 * baseline_bytes
    )


def test_deduplicates_with_split_day_partitions_and_hot_key(
    spark, root, at_scale, monkeypatch
):
    monkeypatch.setattr("trendmart.streaming.loads.ROWS_PER_TASK", 3_000)
    df = generate_searches(spark, "if(id % 3 = 0, 7, id)")
    sink = DistinctSearches(root)
    for batch_id, batch_df in enumerate([df.filter("user_id < 30"), df.limit(0), df]):
        sink.apply(batch_df, batch_id)
    assert_same_rows(sink.read(), df.distinct())


def test_scans_batch_twice_and_existing_partitions_once(
    spark, root, at_scale, monkeypatch
):
    rows = [
        (None, n, None, datetime(2024, 10, 1) if n % 2 else None) for n in range(200)
    ]
    batch_counter = ScannedRowCounter(spark)
    table_counter = ScannedRowCounter(spark)
    read = VersionedTable.read
    monkeypatch.setattr(
        VersionedTable, "read", lambda *args: table_counter.watch(read(*args))
    )
    sink = DistinctSearches(root)
    for batch_id, batch in enumerate([rows[:100], rows * 2]):
        sink.apply(
            batch_counter.watch(
                materialize(create_df(spark, batch, "staged_requested"))
            ),
            batch_id,
        )
    assert (batch_counter.rows, table_counter.rows) == (2 * 500, 100)
    assert_same_rows(sink.read(), rows)


@pytest.mark.parametrize("restarts", [False, True])
def test_day_partition_splitting_accounts_for_existing_rows(
    spark, root, at_scale, monkeypatch, restarts
):
    monkeypatch.setattr("trendmart.streaming.loads.ROWS_PER_TASK", 100)
    rows = [(1, n, "tea", None) for n in range(1_000)]
    sink = DistinctSearches(root)
    sink.apply(create_df(spark, rows[:900], "staged_requested"), 0)
    existing_files = list_data_files(root)
    sink = DistinctSearches(root) if restarts else sink
    sink.apply(create_df(spark, rows[900:], "staged_requested"), 1)
    assert len(list_data_files(root) - existing_files) > 1
    assert_same_rows(sink.read(), rows)


def test_hot_key_is_deduplicated_before_shuffle(spark, root, at_scale):
    batch_df = generate_searches(spark, "if(id % 100 = 0, id, 8)")
    baseline_bytes = measure_shuffle_bytes(
        spark, lambda: materialize(batch_df.repartition("request_id"))
    )
    assert (
        measure_shuffle_bytes(spark, lambda: DistinctSearches(root).apply(batch_df, 0))
        < 0.75 * baseline_bytes
    )


def create_tie_batch(spark, listings, requests):
    return StreamedTies.both_sides(
        create_df(spark, listings, "past_contains"),
        create_df(spark, requests, "staged_requested"),
    )


LISTING_ROW = (7, "tea", date(2024, 10, 1))
LAST_SEARCH = (None, 1, "tea", datetime(2024, 10, 14, 23, 59))


def test_stream_join_scans_batch_once_per_side(spark, root, at_scale):
    counter = ScannedRowCounter(spark)
    sink = StreamedTies(root)
    sink.apply(counter.watch(create_tie_batch(spark, [LISTING_ROW], [LAST_SEARCH])), 0)
    assert_same_rows(sink.read(), [(7, 1, LISTING_ROW[2])])
    assert counter.rows == 2 * 2


def test_stream_join_handles_nulls_duplicates_max_dates_and_empty_batches(spark, root):
    edge_case_listings = [
        (None, "tea", LISTING_ROW[2]),
        (8, None, LISTING_ROW[2]),
        (9, "tea", date.max),
    ]
    edge_case_searches = [
        (1, None, "tea", LAST_SEARCH[3]),
        (1, 2, None, LAST_SEARCH[3]),
        (1, 3, "tea", None),
        (1, 4, "tea", datetime(2024, 10, 15)),
        (1, 5, "tea", datetime.max),
    ]
    batches = [
        ([], [LAST_SEARCH] * 2),
        ([], []),
        ([LISTING_ROW, LISTING_ROW, *edge_case_listings], []),
        ([LISTING_ROW], [*edge_case_searches, (1, 1, "tea", datetime(2024, 10, 1))]),
    ]
    sink = StreamedTies(root)
    for batch_id, join_inputs in enumerate(batches):
        sink.apply(create_tie_batch(spark, *join_inputs), batch_id)
    assert_same_rows(sink.read(), [(7, 1, LISTING_ROW[2]), (9, 5, date.max)])


def test_replay_after_partial_commit_writes_each_join_side_once(
    spark, root, monkeypatch
):
    publish = VersionedTable.publish
    batch_df = create_tie_batch(spark, [LISTING_ROW], [LAST_SEARCH])

    def fail_on_listings(table, *args):
        if {"trend_id", "text"} <= set(table.schema.names):
            raise ConnectionError("made-up crash")
        publish(table, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(VersionedTable, "publish", fail_on_listings)
        StreamedTies(root).apply(batch_df, 0)
    sink = StreamedTies(root)
    sink.apply(batch_df, 0)
    assert_same_rows(sink.read(), [(7, 1, LISTING_ROW[2])])
    for side in ("searches", "listings"):
        assert_same_rows(
            VersionedTable(sink.folder / side, "text string").read(), [("tea",)]
        )
