"""Global row numbers and running aggregates without a single-partition sort.

The table is range-partitioned and materialized, which fixes each row's partition id. Per-partition
aggregates then give each partition its starting value. The number of ranges is the number of
shuffle partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmart.functions.columns import constant_array
from trendmart.scratch import materialize

_PARTITION_ID = "_slice"
# monotonically_increasing_id stores the row's position within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1
_MIN_BIGINT = -(1 << 63)


def with_unique_ids(df: DataFrame, output_col: str) -> DataFrame:
    """Add a unique, not necessarily consecutive, id to each row.

    The result is materialized to keep the ids stable.
    """
    return materialize(df.withColumn(output_col, F.monotonically_increasing_id()))


def number_rows(
    df: DataFrame, output_col: str, order: Sequence[str] = (), start: int = 1
) -> tuple[DataFrame, int]:
    """Add consecutive row numbers, ordered by ``order`` if given.

    Returns the numbered DataFrame and its row count.
    """
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    partitioned = materialize(
        df.withColumns({_PARTITION_ID: F.spark_partition_id(), output_col: position})
    )
    row_counts = _aggregate_per_partition(partitioned, F.count(F.lit(1)), empty=0)
    offset = constant_array(list(accumulate(row_counts, initial=start)), "bigint")[
        F.col(_PARTITION_ID)
    ]
    return partitioned.withColumn(output_col, offset + F.col(output_col)).drop(
        _PARTITION_ID
    ), sum(row_counts)


def with_running_max(
    df: DataFrame, output_col: str, value_col: str, order: Sequence[str]
) -> DataFrame:
    """Add the inclusive running maximum of ``value_col``, which must hold non-null integers."""
    partitioned = materialize(
        df.repartitionByRange(*order).withColumn(_PARTITION_ID, F.spark_partition_id())
    )
    maxima = _aggregate_per_partition(partitioned, F.max(value_col), empty=_MIN_BIGINT)
    preceding_max = constant_array(
        list(accumulate(maxima, max, initial=_MIN_BIGINT)), "bigint"
    )[F.col(_PARTITION_ID)]
    window = (
        Window.partitionBy(_PARTITION_ID)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    repartitioned = partitioned.repartitionById(max(len(maxima), 1), _PARTITION_ID)
    return repartitioned.withColumn(
        output_col, F.greatest(preceding_max, F.max(value_col).over(window))
    ).drop(_PARTITION_ID)


def _aggregate_per_partition(
    partitioned: DataFrame, aggregate: Column, empty: int
) -> list[int]:
    by_partition = dict(partitioned.groupBy(_PARTITION_ID).agg(aggregate).collect())
    return [
        by_partition.get(index, empty)
        for index in range(max(by_partition, default=-1) + 1)
    ]
