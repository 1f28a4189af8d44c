"""Merge daily exports into a table, with support for replays and corrections."""

from datetime import date

from pyspark.sql import DataFrame

from trendmart.operators.fingerprints import fingerprint
from trendmart.sources.versioned import CombineFunction, VersionedTable


def merge_export(
    table: VersionedTable,
    initial: DataFrame,
    day: date,
    export: DataFrame,
    combine: CombineFunction,
) -> None:
    """Overwrite the partitions affected by ``export`` with ``combine(existing_rows, export)``.

    An export is identified by its date and content fingerprint, so replaying it is a no-op. A
    corrected export for the latest day replaces the original and is merged into the version that
    preceded it, so retain that version's folders for as long as corrections may arrive. Any other
    export older than the latest day raises ``ValueError``.

    The table is seeded with ``initial``, which can also be corrected until a second day is merged.
    """
    export_date = day.isoformat()
    metadata = table.notes()
    if metadata.get("exports", {}).keys() <= {export_date}:
        initial_fingerprint = fingerprint(initial)
        if metadata.get("initial") != initial_fingerprint:
            metadata = {"initial": initial_fingerprint, "exports": {}}
            table.commit(None, initial, table.partitions(), metadata)

    merged_exports = metadata["exports"]
    export_fingerprint = fingerprint(export)
    if merged_exports.get(export_date) == export_fingerprint:
        return
    if export_date < max(merged_exports, default=export_date):
        raise ValueError(
            f"The export of {export_date} cannot be merged after that of {max(merged_exports)}"
        )
    base_version = (
        metadata["base"] if export_date in merged_exports else table.version()
    )
    affected_partitions = table.partitions_of(export)
    metadata = {
        "exports": merged_exports | {export_date: export_fingerprint},
        "base": base_version,
    }
    table.commit(
        None,
        combine(table.read(affected_partitions, base_version), export),
        affected_partitions,
        metadata,
        base_version,
    )
