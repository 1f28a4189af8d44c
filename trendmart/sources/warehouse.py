"""A warehouse of Parquet tables named ``namespace.Table`` under one root folder.

A table is laid out as ``<root>/<namespace>/<Table>/load=<name>/``. A *load* is a partition that is
overwritten as a unit: usually a snapshot date, sometimes a chunk or a micro-batch. Rewriting a load
replaces only its own rows, which makes every job safe to rerun after a failure. A load written in
several steps has a subfolder for each *part* and is sealed (marked complete) after the last one.
Counts of a load's most frequent join keys can be stored with it, so readers can skip hot key
detection.
"""

import json
import operator
import re
import threading
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from trendmart.operators.key_counts import (
    KeyCounter,
    KeyCounts,
    counts_from_json,
    counts_to_json,
)
from trendmart.session import run_concurrently
from trendmart.storage import SUCCESS_MARKER_OPTIONS, SUCCESS_MARKER, StoragePath

LOAD_COLUMN = "load"
_KEY_COUNTS_FILE = "_key_counts.json"
_TABLE_NAME_PATTERN = re.compile(r"(\w+)\.(\w+)", re.ASCII)
# Characters that Spark percent-encodes in partition folder names.
_ESCAPED_CHARS_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


class Warehouse:
    """Reads and writes the tables under ``root``. The first write to a table defines its schema."""

    def __init__(self, root: StoragePath):
        self.root = root
        self.spark = root.spark
        self._creating = threading.Lock()

    def location(self, table: str, load: object = None) -> StoragePath:
        """Return the folder of a table, or of one of its loads."""
        match = _TABLE_NAME_PATTERN.fullmatch(table)
        if not match:
            raise ValueError(f"{table!r} is not of the form namespace.Table")
        folder = self.root / match.group(1) / match.group(2)
        if load is None:
            return folder
        escaped = _ESCAPED_CHARS_PATTERN.sub(
            lambda char_match: quote(char_match.group(), safe=""), str(load)
        )
        return folder / f"{LOAD_COLUMN}={escaped}"

    def tables(self, namespace: str) -> list[str]:
        """Return the qualified names of the tables in a namespace."""
        names = (
            f"{namespace}.{name}" for name in (self.root / namespace).child_names()
        )
        return [name for name in names if _TABLE_NAME_PATTERN.fullmatch(name)]

    def loads(self, table: str) -> list[str]:
        """Return the names of a table's loads."""
        folders = [
            name
            for name in self.location(table).child_names()
            if name.startswith(f"{LOAD_COLUMN}=")
        ]
        return [unquote(name.removeprefix(f"{LOAD_COLUMN}=")) for name in folders]

    def has_load(self, table: str, load: object) -> bool:
        """Return whether a load is complete, based on its success marker."""
        return (self.location(table, load) / SUCCESS_MARKER).exists()

    def schema(self, table: str) -> StructType:
        """Return the stored schema of a table."""
        return StructType.fromJson(
            json.loads(self._schema_file(table).require(f"Table {table}").read_text())
        )

    def read(self, table: str, load: object) -> DataFrame:
        """Read one load, raising an error with its name if it is missing or incomplete."""
        (self.location(table, load) / SUCCESS_MARKER).require(
            f"Load {load} of table {table}"
        )
        return self.read_unsealed(table, load)

    def read_unsealed(self, table: str, load: object) -> DataFrame:
        """Read a possibly incomplete load. Intended for the job that is writing its parts."""
        reader = self.spark.read.schema(self.schema(table)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(str(self.location(table, load)))

    def read_all(self, table: str) -> DataFrame:
        """Read all loads, with the load name in the ``load`` column."""
        schema = self.schema(table).add(LOAD_COLUMN, StringType())
        return self.spark.read.schema(schema).parquet(str(self.location(table)))

    def key_counts(
        self, table: str, load: object, part: str = ""
    ) -> dict[str, KeyCounts]:
        """Return the per-column key counts recorded when a load or one of its parts was written."""
        counts_file = self.location(table, load) / part / _KEY_COUNTS_FILE
        text = counts_file.read_text() if counts_file.exists() else ""
        return counts_from_json(text) if text else {}

    def append(self, table: str, df: DataFrame, load: object) -> None:
        """Append ``df`` to a load and invalidate its key counts, unless ``df`` is empty."""
        df = self._conform(table, df)
        if not df.isEmpty():
            if self.key_counts(table, load):
                (self.location(table, load) / _KEY_COUNTS_FILE).write_text("")
            self._write(df, self.location(table, load), "append")

    def replace(
        self,
        table: str,
        df: DataFrame,
        load: object,
        part: str = "",
        counted: Sequence[str] = (),
    ) -> None:
        """Overwrite a load, or one of its parts, with ``df``, even if it is empty.

        Frequent keys in the ``counted`` columns are counted during the write; see ``key_counts``.
        Columns missing from the table, e.g. because a model renames them, are skipped.
        """
        df, folder = self._conform(table, df), self.location(table, load) / part
        counted = [name for name in counted if name in df.columns]
        if not counted:
            self._write(df, folder, "overwrite")
            return
        counter = KeyCounter(df, counted)
        self._write(counter.rows, folder, "overwrite")
        (folder / _KEY_COUNTS_FILE).publish_text(counts_to_json(counter.counts()))

    def replace_tables(
        self,
        tables: dict[str, DataFrame],
        load: object,
        part: str = "",
        counted: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        """Overwrite the same load or part in several tables concurrently."""

        def replace_table(name: str) -> None:
            self.replace(name, tables[name], load, part, (counted or {}).get(name, ()))

        run_concurrently(self.spark, replace_table, tables)

    def reopen(self, tables: Iterable[str], load: object) -> None:
        """Truncate a load in the given tables. It is incomplete until it is sealed again."""
        folders = [self.location(table, load) for table in tables]
        run_concurrently(
            self.spark, StoragePath.begin_output, filter(StoragePath.exists, folders)
        )

    def seal(self, table: str, load: object, counted_parts: Iterable[str] = ()) -> None:
        """Mark a load as complete and sum the key counts of ``counted_parts``.

        Missing parts are skipped. A column is summed only if it has counts in every remaining part.
        """
        folder = self.location(table, load)
        part_counts = [
            self.key_counts(table, load, part)
            for part in counted_parts
            if (folder / part).exists()
        ]
        if part_counts:
            columns = set.intersection(*map(set, part_counts))
            totals = {
                name: reduce(operator.add, (counts[name] for counts in part_counts))
                for name in columns
            }
            (folder / _KEY_COUNTS_FILE).write_text(counts_to_json(totals))
        folder.finish_output()

    def publish(self, table: str, df: DataFrame, load: object = "current") -> DataFrame:
        """Overwrite one load and read it back."""
        self.replace(table, df, load)
        return self.read(table, load)

    def replace_loads(self, table: str, df: DataFrame, loads: Iterable) -> None:
        """Overwrite several loads in one pass.

        Rows are partitioned into loads by the ``load`` column.
        """
        load_names = [str(load) for load in loads]
        existing_loads = set(self.loads(table))
        load_expr = F.col(LOAD_COLUMN).cast("string")
        df = self._conform(
            table,
            df.withColumn(LOAD_COLUMN, load_expr).filter(
                F.col(LOAD_COLUMN).isin(load_names)
            ),
            extra=[LOAD_COLUMN],
        )
        observation = Observation()
        writer = df.observe(
            observation, F.collect_set(LOAD_COLUMN).alias("loads")
        ).write.partitionBy(LOAD_COLUMN)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            str(self.location(table)), "overwrite"
        )
        # Dynamic partition overwrite skips loads with no new rows, so truncate those explicitly.
        untouched_loads = existing_loads - set(observation.get["loads"])
        for name in load_names:
            if name in untouched_loads:
                self.replace(table, df.drop(LOAD_COLUMN).limit(0), name)
            else:
                self.seal(table, name)

    def _schema_file(self, table: str) -> StoragePath:
        return self.location(table) / "_schema.json"

    def _conform(
        self, table: str, df: DataFrame, extra: Sequence[str] = ()
    ) -> DataFrame:
        """Cast ``df`` to the table schema by column name, rejecting missing or unknown columns."""
        input_schema = df.drop(*extra).schema
        with self._creating:
            if not self._schema_file(table).exists():
                self._schema_file(table).publish_text(input_schema.json())
                return df
        schema = self.schema(table)
        missing = sorted(set(schema.names) - set(input_schema.names))
        unknown = sorted(set(input_schema.names) - set(schema.names))
        if missing or unknown:
            raise ValueError(
                f"Rows do not fit {table}: missing columns {missing}, unknown columns {unknown}"
            )
        return df.select(
            *(F.col(field.name).cast(field.dataType) for field in schema), *extra
        )

    @staticmethod
    def _write(df: DataFrame, folder: StoragePath, mode: str) -> None:
        df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(str(folder), mode)
