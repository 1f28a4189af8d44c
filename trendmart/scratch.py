"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. That cuts their lineage, lets them outlive any
executor, and gives the planner their true size.
"""

import tempfile
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendmart.session import is_local
from trendmart.storage import StoragePath, TemporaryFolder

_SCRATCH_FOLDERS: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a shared temporary folder that lasts for the lifetime of the application."""
    return TemporaryFolder(StoragePath(spark, _get_scratch_root(spark)), "trendmart")


def resolve_output_folder(spark: SparkSession, output_root: str | None) -> StoragePath:
    """Return a job's output folder: ``output_root``, or a scratch folder for a trial run."""
    return (
        create_scratch_folder(spark)
        if output_root is None
        else StoragePath(spark, output_root)
    )


def materialize(df: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, using ``schema`` if given."""
    folder = create_scratch_folder(df.sparkSession)
    df.write.parquet(str(folder / "rows"))
    materialized_df = df.sparkSession.read.schema(schema or df.schema).parquet(
        str(folder / "rows")
    )
    _SCRATCH_FOLDERS[materialized_df] = folder
    return materialized_df


def release(df: DataFrame) -> None:
    """Delete the scratch files backing ``df``, if any. They must not be read afterwards."""
    if folder := _SCRATCH_FOLDERS.pop(df, None):
        folder.remove()


def materialize_and_measure(
    df: DataFrame, aggregate: Column
) -> tuple[DataFrame, object]:
    """Materialize ``df`` and return it with an aggregate observed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, aggregate.alias("value")))
    return materialized_df, observation.get["value"]


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count."""
    return materialize_and_measure(df, F.count(F.lit(1)))


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trendmart-"))
    return sc.getCheckpointDir()
