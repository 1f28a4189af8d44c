"""Derive validity periods, change feeds and merges from periodic full snapshots.

Callers first deduplicate to one row per key and snapshot, so every window partition here is bounded
by the number of snapshots.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmart.functions.columns import (
    ColumnLike,
    concat_matching_labels,
    any_of,
    as_column,
    constant_array,
)
from trendmart.operators.frames import values_frame, with_run_ids

SNAPSHOT = "snapshot_date"


@dataclass(frozen=True)
class SnapshotCalendar:
    """A table's snapshot dates, in ascending order.

    There is at most one snapshot per calendar day.
    """

    days: list[date]

    @classmethod
    def of(cls, snapshots: DataFrame) -> SnapshotCalendar:
        return cls(
            sorted(row[0] for row in snapshots.select(SNAPSHOT).distinct().collect())
        )

    @property
    def latest(self) -> date | None:
        return max(self.days, default=None)

    def position(self, snapshot_date: ColumnLike) -> Column:
        """Return the 1-based index of a snapshot."""
        return F.array_position(
            constant_array(self.days, "date"), as_column(snapshot_date)
        ).cast("int")

    def following(self, snapshot_date: ColumnLike) -> Column:
        """Return the next snapshot date, or null for the last snapshot."""
        return F.get(constant_array(self.days, "date"), self.position(snapshot_date))

    def with_snapshot_in_force(
        self, df: DataFrame, day: Column, output_col: str
    ) -> DataFrame:
        """Add the latest snapshot date on or before each row's ``day`` (an as-of join).

        ``day`` must be non-null. The result is null for days before the first snapshot. The
        broadcast lookup has one row per calendar day between the first and the last snapshot.
        """
        snapshots = values_frame(
            df.sparkSession,
            [[snapshot_date] for snapshot_date in self.days],
            f"{output_col} date",
        )
        last_day = F.coalesce(
            F.date_sub(self.following(output_col), 1), F.col(output_col)
        )
        lookup = snapshots.withColumn(
            "_day", F.explode(F.sequence(output_col, last_day))
        )
        capped = df.withColumn("_day", F.least(day, F.lit(self.latest)))
        return capped.join(F.broadcast(lookup), "_day", "left").drop("_day")


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the rows of the latest snapshot, using a filter that is pushed down to the scan."""
    return snapshots.filter(F.col(SNAPSHOT) == SnapshotCalendar.of(snapshots).latest)


def build_validity_periods(
    snapshots: DataFrame, columns: Sequence[str], calendar: SnapshotCalendar
) -> DataFrame:
    """Return one row per maximal run of consecutive snapshots with the same ``columns`` values.

    ``valid_from`` is the run's first snapshot date. ``valid_to`` is the first snapshot date after
    the run, or null if the period is still open.
    """
    runs = with_run_ids(
        snapshots.select(*columns, SNAPSHOT), columns, calendar.position(SNAPSHOT)
    )
    return (
        runs.groupBy(*columns, "run")
        .agg(
            F.min(SNAPSHOT).alias("valid_from"),
            calendar.following(F.max(SNAPSHOT)).alias("valid_to"),
            F.count(F.lit(1)).cast("int").alias("snapshot_count"),
        )
        .drop("run")
    )


def extend_validity_periods(
    history: DataFrame, snapshot: DataFrame, columns: Sequence[str], day: date
) -> DataFrame:
    """Apply the next snapshot to ``history``: close periods for missing rows, open them for new."""
    is_open = F.col("valid_to").isNull()
    open_periods = history.filter(is_open).select(
        *columns, "valid_from", F.lit(False).alias("present")
    )
    incoming = snapshot.select(
        *columns, F.lit(day).alias("valid_from"), F.lit(True).alias("present")
    )
    updated = (
        open_periods.unionByName(incoming)
        .groupBy(*columns)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.when(~F.bool_or("present"), F.lit(day)).alias("valid_to"),
        )
    )
    return history.filter(~is_open).select(updated.columns).unionByName(updated)


def build_change_feed(
    snapshots: DataFrame,
    key: str,
    attributes: Sequence[str],
    calendar: SnapshotCalendar,
) -> DataFrame:
    """Return inserts, updates and deletes between consecutive snapshots, with the new values."""
    window = Window.partitionBy(key).orderBy(SNAPSHOT)
    next_snapshot = calendar.following(SNAPSHOT)
    change_flags = {
        name: ~F.col(name).eqNullSafe(F.lag(name).over(window)) for name in attributes
    }
    in_previous_snapshot = F.lag(next_snapshot).over(window) == F.col(SNAPSHOT)
    diffs = snapshots.withColumns(
        {
            "changed_columns": F.when(
                in_previous_snapshot, concat_matching_labels(change_flags)
            ),
            "deleted_on": F.when(
                ~next_snapshot.eqNullSafe(F.lead(SNAPSHOT).over(window)), next_snapshot
            ),
        }
    )
    changed_columns = F.col("changed_columns")
    upsert_type = F.when(changed_columns.isNull(), "insert").when(
        changed_columns != "", "update"
    )
    change_types = F.array_compact(
        F.array(upsert_type, F.when(F.col("deleted_on").isNotNull(), "delete"))
    )
    is_upsert = F.col("change_type") != "delete"
    return diffs.withColumn("change_type", F.explode(change_types)).select(
        F.when(is_upsert, F.col(SNAPSHOT))
        .otherwise(F.col("deleted_on"))
        .alias(SNAPSHOT),
        key,
        "change_type",
        *(
            F.when(is_upsert, F.col(name)).alias(name)
            for name in ("changed_columns", *attributes)
        ),
    )


def match_rows(
    target: DataFrame, source: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Full outer join ``target`` and ``source`` for a merge. ``key`` must be unique in both.

    Returns one row per key with the source's attributes (or the target's if the key is not in the
    source), the target's other columns, and the flags ``in_target``, ``in_source`` and ``differs``.
    Attributes are compared with null-safe equality.
    """
    incoming = source.select(key, F.struct(*attributes).alias("_source"))
    joined = target.withColumn("in_target", F.lit(True)).join(incoming, key, "full")
    source_values = F.col("_source")
    in_source = F.col("_source").isNotNull()
    return joined.withColumns(
        {
            "in_target": F.col("in_target").isNotNull(),
            "in_source": in_source,
            "differs": any_of(
                ~source_values[name].eqNullSafe(F.col(name)) for name in attributes
            ),
            **{
                name: F.when(in_source, source_values[name]).otherwise(F.col(name))
                for name in attributes
            },
        }
    ).drop("_source")
