"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendmart.functions.columns import ColumnLike, as_column, constant_array
from trendmart.session import get_shuffle_partitions


def values_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows of simple types.

    Unlike ``createDataFrame``, this does not start a Python worker.
    """
    column_names = [column.split()[0] for column in schema.split(",")]
    records = constant_array(
        [dict(zip(column_names, row)) for row in rows], f"struct<{schema}>"
    )
    return spark.range(0, 1, 1, 1).select(F.inline(records))


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates.

    If ``fill_missing`` is set, missing columns are filled with nulls.
    """
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=fill_missing),
        dfs,
    )


def repartition_by_key(
    df: DataFrame, keys: Sequence[str], min_partitions: int
) -> DataFrame:
    """Repartition by ``keys`` for work that needs ``min_partitions`` partitions to fit in memory.

    Spark sizes tasks by compressed bytes and never adds partitions, so it only chooses the
    partition count when one task per core is enough.
    """
    spark = df.sparkSession
    if min_partitions <= min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    ):
        return df.repartition(*keys)
    return df.repartition(min_partitions, *keys)


def top_k_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``rank_col``.

    Filtering directly on ``row_number`` lets Spark limit each group to ``k`` rows per task before
    the shuffle, so a skewed group is never sent whole to one partition. A second window function
    here would disable that optimisation, so group totals must be joined on afterwards.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def first_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Return the first row of each group according to ``order_by``."""
    return top_k_per_group(df, group_keys, order_by, 1, "_rank").drop("_rank")


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by`` ascending with nulls last."""
    return first_per_group(df, keys, [F.asc_nulls_last(column) for column in order_by])


def with_run_ids(
    df: DataFrame,
    group_keys: Sequence[str],
    position: ColumnLike,
    run_id_col: str = "run",
) -> DataFrame:
    """Add a run id shared by a group's rows with consecutive positions (gaps and islands).

    ``position`` must be unique within a group. Positions are days or snapshots in this project,
    which bounds the group size.
    """
    position = as_column(position)
    return df.withColumn(
        run_id_col,
        position
        - F.row_number().over(Window.partitionBy(*group_keys).orderBy(position)),
    )
