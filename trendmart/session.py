"""Spark session configuration and helpers for running independent actions concurrently."""

import re
import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

# None of these settings affect job results, so callers can supply their own session.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# These apply unless the cluster or the caller has set them.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.ui.explainMode": "simple",
}
# In local mode, tasks are small and share one JVM, where throughput matters more than GC pause
# times.
LOCAL_SETTINGS = {
    "spark.driver.defaultJavaOptions": (
        "-XX:+UseParallelGC -XX:MetaspaceSize=512m "
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
    ),
    "spark.buffer.pageSize": "4m",
    "spark.sql.artifact.isolation.enabled": "false",
}
MAX_CONCURRENT_ACTIONS = 8
_LOCAL_MASTER = re.compile(r"local(\[.*\])?")


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings.

    If ``master`` is omitted, it is taken from ``spark-submit``.
    """
    builder = SparkSession.builder.appName("trendmart").config(map=STARTUP_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if _LOCAL_MASTER.fullmatch(master) else {}
        )
    spark = builder.config(map=settings or {}).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return _LOCAL_MASTER.fullmatch(spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before adaptive coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Call ``action`` on each item in a thread pool, so small writes share the cluster.

    The threads inherit the caller's job group and scheduler pool. The first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need to import this package."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
