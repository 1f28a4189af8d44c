"""Inspect a DataFrame's query plan and statistics without executing it.

PySpark has no public API for this information, so this module reads it from the JVM.
"""

from pyspark.sql import DataFrame, SparkSession

_ORDER_PRESERVING_NODES = {"LogicalRelation", "Project", "Filter", "Generate", "Union"}


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the files and other sources that a DataFrame reads."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    estimate = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return estimate <= broadcast_threshold(df.sparkSession)


def broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasting is off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def has_repeatable_order(df: DataFrame) -> bool:
    """Return whether every task attempt yields the same rows in the same order, as a scan does."""
    return _preserves_order(df._jdf.queryExecution().analyzed())


def _preserves_order(plan) -> bool:
    if plan.nodeName() == "LogicalRDD":
        return plan.rdd().outputDeterministicLevel().toString() == "DETERMINATE"
    children = plan.children()
    return plan.nodeName() in _ORDER_PRESERVING_NODES and all(
        _preserves_order(children.apply(index)) for index in range(children.size())
    )
