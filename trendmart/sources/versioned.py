"""Versioned tables on plain Parquet, with atomic, exactly-once batch merges.

A commit writes only the changed partitions to a new folder, then publishes a small manifest listing
the folders that make up the table. Readers use the latest manifest, so a writer that fails
mid-commit leaves the previous version intact. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendmart.operators.frames import values_frame
from trendmart.storage import StoragePath

MAX_FOLDERS = 20
_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION_VALUE = "none"

CombineFunction = Callable[[DataFrame, DataFrame], DataFrame]


class VersionedTable:
    """A table with a fixed ``schema``, optionally partitioned by a ``partition`` expression.

    The expression should have low cardinality (e.g. days) and evaluate to numbers or dates.

    Each commit has a *batch ID*, and each batch is applied only once. The ID is an increasing
    integer, as in streaming, of which only the high-water mark is stored; a name, such as a date;
    or None for maintenance commits that may be repeated.
    """

    def __init__(
        self, folder: StoragePath, schema: str, partition: Column | None = None
    ):
        self._folder = folder
        self._version = 0
        self._empty = values_frame(folder.spark, [], schema).limit(0)
        self._is_partitioned = partition is not None
        self.partition = F.coalesce(
            F.lit(partition).cast("string"), F.lit(_DEFAULT_PARTITION_VALUE)
        )

    @property
    def schema(self) -> StructType:
        return self._empty.schema

    def version(self) -> int:
        """Return the latest version (the commit count). Versions are contiguous, allowing galloping search."""
        step = 1
        while step:
            if self._manifest_file(self._version + step).exists():
                self._version += step
                step *= 2
            else:
                step //= 2
        return self._version

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return self._manifest()["batches"]

    def has_batch(self, batch_id: object) -> bool:
        """Return whether the batch has been committed."""
        manifest = self._manifest()
        within_high_water_mark = (
            isinstance(batch_id, int) and batch_id <= manifest["highest_batch"]
        )
        return within_high_water_mark or (
            batch_id is not None and str(batch_id) in manifest["batches"]
        )

    def notes(self) -> dict:
        """Return the table's custom metadata, which is committed atomically with its rows."""
        return self._manifest()["notes"]

    def partitions(self) -> set[str]:
        """Return the names of the stored partitions."""
        return set(self._manifest()["partitions"])

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that the rows of ``df`` map to, whether or not they exist yet."""
        if not self._is_partitioned:
            return {_DEFAULT_PARTITION_VALUE}
        return {row[0] for row in df.select(self.partition).distinct().collect()}

    def read(
        self, partitions: Iterable[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the given ``partitions`` (default: all) as of ``version`` (default: latest)."""
        partition_folders = self._manifest(version)["partitions"]
        selected_partitions = partition_folders if partitions is None else partitions
        return self.read_folders(
            folder
            for name in selected_partitions
            for folder in partition_folders.get(name, [])
        )

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        """Read the given data folders written by ``stage``."""
        paths = [str(self._folder / folder) for folder in folders]
        reader = self._folder.spark.read.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*paths) if paths else self._empty

    def commit(
        self,
        batch_id: object,
        df: DataFrame,
        replacing: Iterable[str] = (),
        metadata: dict | None = None,
        base_version: int | None = None,
        rebalance: bool = True,
        order: Sequence[str] = (),
    ) -> None:
        """Atomically drop the partitions in ``replacing``, append ``df`` and update the metadata.

        If ``base_version`` is given, the changes apply to that version's rows, rolling back later
        data changes. An already committed batch is skipped. ``rebalance`` can be disabled if rows
        are already grouped by partition. Each file is sorted by ``order``.
        """
        if not self.has_batch(batch_id):
            if self._is_partitioned and rebalance:
                df = df.withColumn(_PARTITION_COLUMN, self.partition).hint(
                    "rebalance", _PARTITION_COLUMN
                )
            self.publish(
                batch_id, self.stage(df, order), replacing, metadata, base_version
            )

    def stage(
        self, df: DataFrame, order: Sequence[str] = (), rows_per_file: int | None = None
    ) -> dict[str, str]:
        """Write ``df``, invisible to readers until published; return each partition's folder."""
        commit_dir = f"data/{self.version() + 1}-{uuid.uuid4().hex}"
        df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        df = df.withColumn(_PARTITION_COLUMN, self.partition)
        if order:
            df = df.sortWithinPartitions(_PARTITION_COLUMN, *order)
        writer = df.write.option("maxRecordsPerFile", rows_per_file or 0)
        writer.partitionBy(_PARTITION_COLUMN).parquet(str(self._folder / commit_dir))
        return self._partition_folders(commit_dir)

    def publish(
        self,
        batch_id: object,
        staged_folders: dict[str, str],
        replacing: Iterable[str] = (),
        metadata: dict | None = None,
        base_version: int | None = None,
    ) -> None:
        """Complete a commit by writing a new manifest that includes the staged folders."""
        manifest = self._manifest()
        dropped_partitions = set(replacing)
        base_partitions = (
            manifest if base_version is None else self._manifest(base_version)
        )["partitions"]
        manifest["partitions"] = {
            name: base_partitions[name]
            for name in base_partitions
            if name not in dropped_partitions
        }
        for name, folder in staged_folders.items():
            manifest["partitions"].setdefault(name, []).append(folder)
        if isinstance(batch_id, int):
            manifest["highest_batch"] = batch_id
        elif batch_id is not None:
            manifest["batches"].append(str(batch_id))
        manifest["notes"] |= metadata or {}
        self._manifest_file(self._version + 1).publish_text(json.dumps(manifest))

    def append(
        self, batch_id: object, df: DataFrame, max_folders: int = MAX_FOLDERS
    ) -> None:
        """Append ``df``, then compact any partition with more than ``max_folders`` folders."""
        self.commit(batch_id, df)
        self.compact(max_folders)

    def compact(
        self,
        max_folders: int = MAX_FOLDERS,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Rewrite partitions with over ``max_folders`` folders, applying ``condense`` to the rows."""
        partition_folders = self._manifest()["partitions"]
        if fragmented_partitions := [
            name
            for name, folders in partition_folders.items()
            if len(folders) > max_folders
        ]:
            self.commit(
                None,
                condense(self.read(fragmented_partitions)),
                replacing=fragmented_partitions,
            )

    def merge(
        self,
        batch_id: object,
        changes: DataFrame,
        combine: CombineFunction,
        affected_partitions: Collection[str] | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``combine(existing_rows, changes)``.

        Pass ``affected_partitions`` if known, to avoid evaluating ``changes`` just to find them.
        """
        if not self.has_batch(batch_id):
            affected_partitions = (
                self.partitions_of(changes)
                if affected_partitions is None
                else affected_partitions
            )
            self.commit(
                batch_id,
                combine(self.read(affected_partitions), changes),
                replacing=affected_partitions,
            )

    def superseded_folders(self) -> list[StoragePath]:
        """List folders not referenced by the current version, for a retention policy to delete."""
        referenced_folders = {
            folder
            for folders in self._manifest()["partitions"].values()
            for folder in folders
        }
        return [
            self._folder / folder
            for commit in (self._folder / "data").child_names()
            for folder in self._partition_folders(f"data/{commit}").values()
            if folder not in referenced_folders
        ]

    def _partition_folders(self, commit_dir: str) -> dict[str, str]:
        prefix = f"{_PARTITION_COLUMN}="
        children = [
            name
            for name in (self._folder / commit_dir).child_names()
            if name.startswith(prefix)
        ]
        return {
            child.removeprefix(prefix): f"{commit_dir}/{child}" for child in children
        }

    def _manifest(self, version: int | None = None) -> dict:
        version = self.version() if version is None else version
        defaults = {"batches": [], "highest_batch": -1, "notes": {}, "partitions": {}}
        return (
            defaults | json.loads(self._manifest_file(version).read_text())
            if version
            else defaults
        )

    def _manifest_file(self, version: int) -> StoragePath:
        return self._folder / "manifests" / f"{version}.json"
