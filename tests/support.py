"""Shared test helpers for writing input tables, querying them and comparing results."""

import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.sources.tables import SCHEMAS

# Force small inputs through the same code paths as large ones: nothing is broadcast and hot keys
# are salted.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
}


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def list_data_files(directory: object) -> set[Path]:
    """Recursively list the Spark part files under a directory."""
    return set(Path(str(directory)).rglob("part-*"))


def create_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    columns = [column.split() for column in schema.split(", ")]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
            for i, (name, dtype) in enumerate(columns)
        }
    )


def create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame; ``schema`` is a DDL string or an input table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples, converting timezone-aware timestamp columns to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if not isinstance(result, pa.Table):
        return [tuple(row) for row in result]
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in result.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_same_rows(actual: object, expected: object) -> None:
    """Assert that rows match as multisets, with a float tolerance to allow for summation order."""
    actual, expected = Counter(collect_rows(actual)), Counter(collect_rows(expected))
    extra, missing = (
        sorted(diff.elements(), key=_sort_key)
        for diff in (actual - expected, expected - actual)
    )
    mismatches = [
        (left, right)
        for left, right in zip(extra, missing)
        if not all(map(_is_close, left, right))
    ]
    assert len(extra) == len(
        missing
    ), f"{len(extra)} extra rows {extra[:3]}, {len(missing)} missing rows {missing[:3]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ (actual, expected): {mismatches[:3]}"


def assert_matches_sql(actual: DataFrame | pa.Table, data_dir: str, query: str) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected_table = run_duckdb_query(data_dir, query)
    assert _columns(actual_table) == _columns(expected_table)
    assert_same_rows(actual_table, expected_table)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total size of the shuffle files that an action writes in a local session."""
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file for path in local_dirs for file in Path(path).glob("*/shuffle_*.data")
        }

    existing_files, sizes = list_shuffle_files(), {}
    with ThreadPoolExecutor(1) as pool:
        future, is_done = pool.submit(action), False
        # Poll because Spark may remove shuffle files before the action finishes.
        while not is_done:
            is_done = bool(wait([future], timeout=0.02).done)
            for file in list_shuffle_files() - existing_files:
                with suppress(FileNotFoundError):
                    sizes[file] = file.stat().st_size
        future.result()
    return sum(sizes.values())


class ScannedRowCounter:
    """Counts rows read from the DataFrames returned by ``watch``, including repeated scans."""

    def __init__(self, spark: SparkSession):
        self._seen = accumulator = spark.sparkContext.accumulator(0)
        self._count = F.udf(
            lambda: accumulator.add(1) or True, "boolean"
        ).asNondeterministic()

    def watch(self, df: DataFrame) -> DataFrame:
        return df.filter(self._count())

    @property
    def rows(self) -> int:
        return self._seen.value


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    return (
        repr([value for value in row if not isinstance(value, float)]),
        [v for v in row if isinstance(v, float)],
    )


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
