"""Merge new exports into stored tables.

Every merge is atomic and idempotent, and a corrected export replaces the faulty one.
"""

import json
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.functions.columns import not_null
from trendmart.model import MODEL
from trendmart.operators.fingerprints import fingerprint, fingerprints_by
from trendmart.operators.frames import min_row_per_key
from trendmart.operators.graph import scan_dataset
from trendmart.operators.history import SNAPSHOT, latest_snapshot, match_rows
from trendmart.operators.screening import (
    filter_valid_rows,
    rejected,
    validate_raw_records,
    validate_typed_rows,
)
from trendmart.operators.searches import USER_ATTRIBUTES, distinct_non_null, join_trends
from trendmart.operators.skew import HotKeys, skew_join
from trendmart.scratch import materialize, resolve_output_folder
from trendmart.sources.exports import merge_export
from trendmart.sources.tables import GRAPH_DAY, STAGED_DAY, read_tables
from trendmart.sources.versioned import VersionedTable
from trendmart.sources.warehouse import Warehouse
from trendmart.storage import StoragePath

SEARCHES_DATASET = MODEL.datasets["REQUESTED"]
REQUEST_ATTRIBUTES = ["request_date", "user_id", "text"]
TIE_COLUMNS = ["trend_id", "request_id"]
_TIE_SCHEMA = "trend_id bigint, request_id bigint"
_TIED_LISTINGS_TABLE = "inputs.Listings"
_INITIAL_RANGES, _MOST_RANGES = 16, 1_024


def merge_users(stored: DataFrame, export: DataFrame, day: date) -> DataFrame:
    """Merge the full export for ``day`` into the users, setting ``action`` and ``changed_on``.

    Users missing from the export are soft-deleted as "retired" and reinserted if they reappear.
    """
    matched = match_rows(stored, _deduplicate_users(export), "user_id", USER_ATTRIBUTES)
    was_active = F.col("in_target") & (F.col("action") != "retired")
    is_active = F.col("in_source")
    action = (
        F.when(~is_active, "retired")
        .when(~was_active, "inserted")
        .when(F.col("differs"), "updated")
    )
    has_changed = (was_active != is_active) | (is_active & F.col("differs"))
    return matched.select(
        "user_id",
        *USER_ATTRIBUTES,
        action.otherwise("unchanged").alias("action"),
        F.when(has_changed, F.lit(day))
        .otherwise(F.col("changed_on"))
        .alias("changed_on"),
    )


def upsert_users(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    snapshot_date: date = STAGED_DAY,
) -> DataFrame:
    """Upsert the staged users into a user table initialized from the latest past snapshot."""
    past_users, export = read_tables(spark, data_dir, "past_users", "staged_users")
    schema = f"{MODEL.datasets['User'].schema}, action string, changed_on date"
    table = VersionedTable(resolve_output_folder(spark, output_root) / "users", schema)
    existing_users = _deduplicate_users(latest_snapshot(past_users))
    initial = existing_users.withColumns(
        {"action": F.lit("inserted"), "changed_on": F.col(SNAPSHOT)}
    )
    merge_export(
        table, initial, snapshot_date, export, partial(merge_users, day=snapshot_date)
    )
    return table.read()


def request_id_partition(folder: StoragePath, searches: DataFrame) -> Column:
    """Return the expression that range-partitions the table in ``folder`` by ``request_id``.

    IDs increase in arrival order, so recent searches touch only the last few ranges. The boundaries
    are computed once, from the table's initial ``searches``, and affect only performance.
    """
    ranges_file = folder / "id_ranges.json"
    if not ranges_file.exists():
        low, high = searches.approxQuantile("request_id", [0.01, 0.99], 0.005) or (
            0.0,
            0.0,
        )
        ranges_file.publish_text(json.dumps([low, (high - low) / _INITIAL_RANGES + 1]))
    start, width = json.loads(ranges_file.read_text())
    position = (F.col("request_id") - start) / width
    return F.width_bucket(position, F.lit(0), F.lit(_MOST_RANGES), _MOST_RANGES)


class RequestTable:
    """A table with one row per request ID, seeded with the ``initial`` searches."""

    SCHEMA = f"{SEARCHES_DATASET.schema}, action string, merged_on date"

    def __init__(self, folder: StoragePath, initial: DataFrame):
        self.table = VersionedTable(
            folder, self.SCHEMA, request_id_partition(folder, initial)
        )
        null_merge_columns = {"action": F.lit(None), "merged_on": F.lit(None)}
        self._initial = _deduplicate_requests(initial).withColumns(null_merge_columns)

    def upsert(self, searches: DataFrame, day: date) -> DataFrame:
        """Upsert a day's searches, even late ones; return all rows with that day's ``action``."""

        def merge_requests(target: DataFrame, source: DataFrame) -> DataFrame:
            action = (
                F.when(~F.col("in_target"), "inserted")
                .when(~F.col("in_source"), "kept")
                .when(F.col("differs"), "updated")
                .otherwise("unchanged")
            )
            matched = match_rows(
                target, _deduplicate_requests(source), "request_id", REQUEST_ATTRIBUTES
            )
            return matched.withColumns({"action": action, "merged_on": F.lit(day)})

        merge_export(self.table, self._initial, day, searches, merge_requests)
        current_action = F.when(F.col("merged_on") == day, F.col("action")).otherwise(
            "kept"
        )
        return self.table.read().select(
            "request_id",
            "user_id",
            "text",
            "request_date",
            current_action.alias("action"),
        )


def merge_graph_requests(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    snapshot_date: date = GRAPH_DAY,
) -> DataFrame:
    """Upsert the graph's recent searches into the stored request table by request ID.

    Invalid searches are quarantined. Rows are deduplicated by ID, keeping the earliest.
    """
    nodes, edges, staged_searches = read_tables(
        spark, data_dir, "graph_nodes", "graph_edges", "staged_requested"
    )
    root = resolve_output_folder(spark, output_root)
    table = RequestTable(
        root / "requests",
        filter_valid_rows(validate_typed_rows(staged_searches, SEARCHES_DATASET)),
    )
    recent_searches = materialize(
        validate_raw_records(
            scan_dataset(nodes, edges, SEARCHES_DATASET), SEARCHES_DATASET
        )
    )
    Warehouse(root).replace(
        "quarantine.Unmerged_Requests",
        rejected(recent_searches, SEARCHES_DATASET),
        snapshot_date,
    )
    return table.upsert(filter_valid_rows(recent_searches), snapshot_date)


def compute_tie_changes(
    searches: DataFrame, old_listings: DataFrame, new_listings: DataFrame
) -> DataFrame:
    """Return ``trend_id, request_id, action`` for tie rows that the new listings add or remove.

    Only request IDs affected by a changed listing are evaluated. All texts for an ID are aggregated,
    so a reused ID that still matches the trend through another text produces no change.
    """
    old_df = old_listings.select("trend_id", "text", F.lit(False).alias("is_new"))
    new_df = new_listings.select("trend_id", "text", F.lit(True).alias("is_new"))
    listings = materialize(
        old_df.unionByName(new_df)
        .filter(not_null("trend_id", "text"))
        .groupBy("trend_id", "text")
        .agg(
            F.bool_or(~F.col("is_new")).alias("in_old"),
            F.bool_or("is_new").alias("in_new"),
        )
    )
    has_changed = F.col("in_old") != F.col("in_new")
    searches = _select_searches_with_id(searches)
    text_hot_keys = HotKeys(searches, "text")
    changed_texts = materialize(listings.filter(has_changed).select("text").distinct())
    affected_ids = materialize(
        text_hot_keys.join(searches, changed_texts).select("request_id").distinct()
    )
    ties = (
        text_hot_keys.join(
            skew_join(searches, affected_ids, "request_id", "left_semi"), listings
        )
        .groupBy(*TIE_COLUMNS)
        .agg(F.bool_or("in_old").alias("in_old"), F.bool_or("in_new").alias("in_new"))
    )
    action = F.when(F.col("in_new"), "insert").otherwise("delete")
    return ties.filter(has_changed).select(*TIE_COLUMNS, action.alias("action"))


def apply_tie_changes(tie: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the inserts and deletes in ``changes`` to the tie. This operation is idempotent."""
    return tie.join(changes, TIE_COLUMNS, "left_anti").unionByName(
        changes.filter(F.col("action") == "insert").select(*TIE_COLUMNS)
    )


def refresh_tie(folder: StoragePath, searches: DataFrame, listings: DataFrame) -> None:
    """Sync the tie table in ``folder`` with these searches and listings, from any prior state.

    The table tracks the listings it was built from and a fingerprint of the searches in each ID
    range. Ranges whose searches changed are recomputed. Other ranges are rewritten only if a
    changed listing affects them.
    """
    searches = _select_searches_with_id(searches)
    listings = distinct_non_null(listings, "trend_id", "text")
    partition_expr = request_id_partition(folder, searches)
    table = VersionedTable(folder, _TIE_SCHEMA, partition_expr)
    archive = Warehouse(folder)
    previous_state = {"searches": {}, "listings": None} | table.notes()
    current_state = {
        "searches": fingerprints_by(searches, table.partition),
        "listings": fingerprint(listings),
    }
    if previous_state == current_state:
        return
    if not archive.has_load(_TIED_LISTINGS_TABLE, current_state["listings"]):
        archive.replace(_TIED_LISTINGS_TABLE, listings, current_state["listings"])

    partitions_to_rewrite = {
        name
        for name, _ in previous_state["searches"].items()
        ^ current_state["searches"].items()
    }
    is_stale = table.partition.isin(list(partitions_to_rewrite))
    tie_rows = (
        join_trends(searches.filter(is_stale), listings).select(*TIE_COLUMNS).distinct()
    )
    if previous_state["listings"] not in (None, current_state["listings"]):
        old_listings = archive.read(_TIED_LISTINGS_TABLE, previous_state["listings"])
        changes = materialize(
            compute_tie_changes(searches.filter(~is_stale), old_listings, listings)
        )
        affected_partitions = table.partitions_of(changes)
        tie_rows = tie_rows.unionByName(
            apply_tie_changes(table.read(affected_partitions), changes)
        )
        partitions_to_rewrite |= affected_partitions
    table.commit(None, tie_rows, partitions_to_rewrite, current_state)


def contains_tie_refresh(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    snapshot_date: date = STAGED_DAY,
) -> DataFrame:
    """Refresh the stored trend-request tie from the staged listings and return the changes.

    Changes are relative to the latest past listings snapshot, which also initializes a new table.
    """
    past_listings, new_listings, searches = read_tables(
        spark, data_dir, "past_contains", "staged_contains", "staged_requested"
    )
    old_listings = latest_snapshot(past_listings)
    folder = resolve_output_folder(spark, output_root) / "trend_requests"
    if not folder.exists():
        refresh_tie(folder, searches, old_listings)
    refresh_tie(folder, searches, new_listings)
    return compute_tie_changes(searches, old_listings, new_listings)


def _deduplicate_users(users: DataFrame) -> DataFrame:
    return min_row_per_key(
        users.filter(not_null("user_id")), ["user_id"], USER_ATTRIBUTES
    )


def _deduplicate_requests(searches: DataFrame) -> DataFrame:
    return min_row_per_key(searches, ["request_id"], REQUEST_ATTRIBUTES)


def _select_searches_with_id(searches: DataFrame) -> DataFrame:
    return searches.filter(not_null("request_id")).select("request_id", "text")
