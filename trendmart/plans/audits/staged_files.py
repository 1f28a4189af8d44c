"""Pre-load data quality checks for staged CSV files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendmart.functions.columns import null_to_zero
from trendmart.model import MODEL
from trendmart.sources.csv_records import FILE_COLUMNS, dataset_from_object_name
from trendmart.sources.tables import read_table

_CHUNK_NAME_PATTERN = r"\AREQUESTED_([0-9]{1,9})\.csv\z"


def check_completeness(records: DataFrame) -> DataFrame:
    """Count files, records, empty files, header variants and missing chunks per bucket and dataset.

    Missing datasets get a row of zeros. A bucket is complete if it has all datasets and no missing
    chunks.
    """
    header = F.when(F.col("record_no") == 0, F.col("csv_text")).alias("header")
    # Group by the header instead of aggregating it, so that the pass over all records uses a hash
    # aggregate.
    partial_counts = records.groupBy(*FILE_COLUMNS, header).agg(
        F.count_if(F.col("record_no") > 0).alias("records")
    )
    file_stats = partial_counts.groupBy(*FILE_COLUMNS).agg(
        F.sum("records").alias("records"), F.max("header").alias("header")
    )

    chunk_id = F.nullif(
        F.regexp_extract("object_name", _CHUNK_NAME_PATTERN, 1).try_cast("bigint"),
        F.lit(0),
    )
    metrics = {
        "file_count": F.count(F.lit(1)),
        "record_count": F.sum("records"),
        "empty_files": F.count_if(F.col("records") == 0),
        "header_variants": F.count_distinct("header"),
        "missing_chunks": F.max(chunk_id) - F.count_distinct(chunk_id),
    }
    actual = file_stats.groupBy(
        "bucket_name", dataset_from_object_name().alias("dataset")
    ).agg(*(metric.alias(name) for name, metric in metrics.items()))
    expected = (
        records.select("bucket_name")
        .distinct()
        .withColumn("dataset", F.explode(F.lit(list(MODEL.datasets))))
    )
    report = expected.join(actual, expected.columns, "left").withColumns(
        {name: null_to_zero(name) for name in metrics}
    )
    is_complete = (F.col("file_count") > 0) & (F.col("missing_chunks") == 0)
    return report.withColumn(
        "bucket_complete",
        F.bool_and(is_complete).over(Window.partitionBy("bucket_name")),
    )


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each snapshot for missing datasets and chunks, empty files and inconsistent headers."""
    return check_completeness(read_table(spark, data_dir, "csv_records"))
