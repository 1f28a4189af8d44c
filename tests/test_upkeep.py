"""Tests for the data persisted by merge, history, erasure and derived-table jobs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_rows,
    write_tables,
)
from trendmart.definitions import definition
from trendmart.model import MODEL
from trendmart.plans.upkeep import erasure, merges
from trendmart.plans.upkeep.dictionary import (
    ENCODED_SEARCHES_TABLE,
    TextDictionary,
    text_dictionary,
)
from trendmart.plans.upkeep.histories import user_attribute_history
from trendmart.sources.tables import SCHEMAS, STAGED_DAY
from trendmart.sources.versioned import VersionedTable
from trendmart.sources.warehouse import Warehouse


@pytest.mark.parametrize("job", [merges.upsert_users, merges.merge_graph_requests])
def test_merge_is_idempotent(spark, awkward_dir, root, job):
    job(spark, awkward_dir, str(root))
    assert_matches_sql(
        job(spark, awkward_dir, str(root)), awkward_dir, definition(job.__name__)
    )


def test_upserting_recent_searches_leaves_older_ranges_untouched(spark, root):
    def create_searches(request_ids, text):
        return create_df(
            spark, [(1, n, text, None) for n in request_ids], "staged_requested"
        )

    requests = merges.RequestTable(root, create_searches(range(1_000), "old"))
    requests.upsert(
        create_searches([500, 2**63 - 1, -(2**63)], "new"), date(2025, 1, 1)
    )
    merged_df = requests.upsert(create_searches([999, 1_000], "new"), date(2025, 1, 2))
    action_counts = dict(collect_rows(merged_df.groupBy("action").count()))
    assert action_counts == {"kept": 1_001, "updated": 1, "inserted": 1}
    assert (
        len(requests.table.superseded_folders()) == 3 < len(requests.table.partitions())
    )


def test_retired_users_keep_change_date_until_reinserted(spark):
    retired_on = date(2024, 1, 1)
    today = date(2024, 2, 1)
    retired_rows = [
        (user_id, "name", None, None, None, "retired", retired_on) for user_id in (1, 2)
    ]
    stored_df = create_df(
        spark,
        retired_rows,
        f"{SCHEMAS['staged_users']}, action string, changed_on date",
    )
    merged_df = merges.merge_users(
        stored_df,
        create_df(spark, [(2, "name", None, None, None)], "staged_users"),
        today,
    )
    assert_same_rows(
        merged_df.select("user_id", "action", "changed_on"),
        [(1, "retired", retired_on), (2, "inserted", today)],
    )


def test_applying_tie_changes_matches_full_rebuild(spark, awkward_dir, root):
    changes_df = merges.contains_tie_refresh(spark, awkward_dir, str(root))
    stored_df = VersionedTable(
        root / "trend_requests", "trend_id bigint, request_id bigint"
    ).read()
    expected_sql = """
        SELECT DISTINCT trend_id, request_id FROM staged_contains JOIN staged_requested USING (text)
        WHERE trend_id IS NOT NULL AND request_id IS NOT NULL
    """
    assert_matches_sql(stored_df, awkward_dir, expected_sql)
    assert_matches_sql(
        merges.apply_tie_changes(stored_df, changes_df), awkward_dir, expected_sql
    )


def test_incremental_history_update_matches_full_rebuild(
    spark, awkward_dir, root, tmp_path
):
    initial_rows = [
        row for row in samples.awkward()["past_users"] if row[-1] < date(2024, 11, 20)
    ]
    user_attribute_history(
        spark, write_tables(tmp_path / "in", {"past_users": initial_rows}), str(root)
    )
    history_df = user_attribute_history(spark, awkward_dir, str(root))
    assert_matches_sql(history_df, awkward_dir, definition("user_attribute_history"))


def test_erasure_removes_only_departed_users_from_all_files(spark, awkward_dir, root):
    erased_user_ids = {
        row.user_id
        for row in erasure.erase_departed_users(spark, awkward_dir, str(root)).collect()
    }
    assert erased_user_ids
    for table in erasure.ERASURE_TABLES:
        original_rows = samples.awkward()[table.removeprefix("staging.")]
        on_disk_df = spark.read.option("recursiveFileLookup", True).parquet(
            str(Warehouse(root).location(table))
        )
        assert_same_rows(
            on_disk_df, [row for row in original_rows if row[0] not in erased_user_ids]
        )


def test_erasure_leaves_table_unchanged_on_row_count_mismatch(spark, root):
    warehouse = Warehouse(root)
    table = "staging.staged_lives_in"
    warehouse.replace(
        table, create_df(spark, [(1, 1), (2, 1)], "staged_lives_in"), STAGED_DAY
    )
    users_df = create_df(spark, [(1,)], "user_id bigint")
    wrong_counts_df = erasure.locate_user_rows(warehouse, [table], users_df).withColumn(
        "rows", F.lit(2)
    )
    with pytest.raises(RuntimeError, match="do not add up"):
        erasure.erase_from_table(warehouse, table, users_df, wrong_counts_df)
    assert warehouse.read_all(table).count() == 2


def test_dictionary_encoding_round_trips_with_stable_ids(spark, awkward_dir, root):
    initial_entries = collect_rows(
        text_dictionary(spark, awkward_dir, str(root)).drop("search_count")
    )
    dictionary = TextDictionary(root)
    dictionary.extend(create_df(spark, [("!first",), ("tea",)], "text string"), load=3)
    assert_same_rows(
        dictionary.read(), [*initial_entries, ("!first", len(initial_entries) + 1, 3)]
    )
    decoded_df = dictionary.decode(Warehouse(root).read_all(ENCODED_SEARCHES_TABLE))
    assert_same_rows(
        decoded_df.select(MODEL.datasets["REQUESTED"].columns),
        samples.awkward()["staged_requested"],
    )
