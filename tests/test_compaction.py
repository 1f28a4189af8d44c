"""Test that compaction sorts a table's files without changing its rows."""

from itertools import pairwise

import pytest

from tests import samples
from tests.support import (
    ScannedRowCounter,
    assert_same_rows,
    list_data_files,
    collect_rows,
    write_tables,
)
from trendmart.operators.fingerprints import fingerprint
from trendmart.plans.upkeep import compaction
from trendmart.sources.versioned import VersionedTable


@pytest.fixture
def scattered(spark, root):
    """Create 300 rows in 30 files with overlapping key ranges; a third of the rows share one ID."""
    table = VersionedTable(root, "id bigint")
    df = spark.range(300, numPartitions=3).selectExpr(
        "if(id % 3 = 0, 50, id % 100) AS id"
    )
    table.publish(None, table.stage(df, rows_per_file=10))
    return table


def test_compaction_merges_and_sorts_files_and_is_idempotent(scattered, root):
    rows = collect_rows(scattered.read())
    ((before, after),) = compaction.compact(scattered, "id", rows_per_file=40).values()
    assert before == compaction.FileLayout(
        files=30, rows=300, largest=10, is_ordered=False
    )
    assert after == compaction.FileLayout(
        files=8, rows=300, largest=40, is_ordered=True
    )
    assert_same_rows(scattered.read(), rows)

    files = list_data_files(root)
    assert list(compaction.compact(scattered, "id", rows_per_file=40).values()) == [
        (after, after)
    ]
    assert list_data_files(root) == files


def test_rewrite_that_changes_rows_is_not_published(scattered, monkeypatch):
    rows = collect_rows(scattered.read())
    files = set(scattered.read().inputFiles())
    monkeypatch.setattr(compaction, "_in_full_files", lambda df, *_: df.replace(1, 2))
    with pytest.raises(RuntimeError, match="would change"):
        compaction.compact(scattered, "id")
    assert set(scattered.read().inputFiles()) == files
    assert_same_rows(scattered.read(), rows)


def test_compacting_request_tables_preserves_all_rows(spark, awkward_dir):
    compacted = compaction.compact_request_tables(
        spark, awkward_dir, rows_per_file=300
    ).toArrow()
    expected = [
        row
        for user_id, request_id, text, timestamp in samples.awkward()[
            "staged_requested"
        ]
        if None not in (user_id, request_id)
        for row in [
            ("Request", request_id, None, None, None),
            ("Request_Text", request_id, None, text, None),
            ("Request_Date", request_id, None, None, timestamp),
            ("Requested", request_id, user_id, None, None),
        ]
    ]
    assert_same_rows(compacted.drop_columns("file_no"), expected)
    for _, table in compacted.to_pandas().groupby("table_name"):
        file_numbers, ids_per_file = zip(*table.groupby("file_no").request_id)
        assert file_numbers == tuple(range(1, -(-len(table) // 300) + 1))
        assert all(
            first.max() <= second.min() for first, second in pairwise(ids_per_file)
        )


def test_file_fingerprints_sum_to_table_fingerprint(spark, root):
    table = VersionedTable(root, "id bigint, text string")
    df = spark.range(50, numPartitions=3).selectExpr(
        "nullif(id % 7, 0) AS id", "if(id < 9, NULL, 'tea') AS text"
    )
    table.commit(None, df)
    layout = compaction.FileLayout.of(table.read(), "id", with_fingerprint=True)
    assert layout.files > 1 and layout.fingerprint == fingerprint(df)


def test_expect_rewrite_still_validates_against_original_rows(scattered, monkeypatch):
    files = set(scattered.read().inputFiles())
    monkeypatch.setattr(compaction, "_in_full_files", lambda df, *_: df.replace(1, 2))
    with pytest.raises(RuntimeError, match="would change"):
        compaction.compact(scattered, "id", expect_rewrite=True)
    assert set(scattered.read().inputFiles()) == files


def test_stats_for_old_and_new_files_take_one_scan_each(
    spark, tmp_path, root, monkeypatch
):
    searches = [(1, request_id, None, None) for request_id in (1, 7, 2, 6, 3, 5, 1, 4)]
    data_dir = write_tables(
        tmp_path / "in", {"staged_requested": [*searches, (None, 9, "", None)]}
    )
    counter = ScannedRowCounter(spark)
    read_folders = VersionedTable.read_folders
    monkeypatch.setattr(
        VersionedTable, "read_folders", lambda *args: counter.watch(read_folders(*args))
    )
    total_rows = 4 * len(searches)

    first_run_df = compaction.compact_request_tables(
        spark, data_dir, str(root), rows_per_file=5
    )
    # Three scans of the old files (stats, sampling, sort) and one of the new files (stats).
    assert counter.rows == 4 * total_rows
    second_run_df = compaction.compact_request_tables(
        spark, data_dir, str(root), rows_per_file=5
    )
    assert counter.rows == 5 * total_rows

    expected = [
        (request_id, 1 if request_id < 5 else 2) for _, request_id, _, _ in searches
    ] * 4
    for result_df in (first_run_df, second_run_df):
        assert_same_rows(result_df.select("request_id", "file_no"), expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        compaction.compact_request_tables(spark, write_tables(tmp_path, {})).count()
        == 0
    )
