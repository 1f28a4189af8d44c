"""Parse staged CSV files stored as raw records: ``bucket_name, object_name, record_no, csv_text``.

Each record is parsed independently and joined to its file's header, so one large file parallelizes
as well as many small ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmart.functions.columns import first_matching_label
from trendmart.functions.parsing import csv_fields, empty_to_null
from trendmart.model import MODEL, Dataset, Model
from trendmart.operators.screening import MALFORMED, RAW_RECORD
from trendmart.operators.skew import skew_join

FILE_COLUMNS = ["bucket_name", "object_name"]
LINEAGE_COLUMNS = [*FILE_COLUMNS, "record_no"]


def dataset_from_object_name(model: Model = MODEL) -> Column:
    """Return the name of the dataset whose file prefix matches ``object_name``, or null."""
    object_name = F.col("object_name")
    return first_matching_label(
        {
            dataset.name: object_name.startswith(dataset.file_prefix)
            for dataset in model.datasets.values()
        }
    )


def select_files(
    records: DataFrame, bucket: str | None = None, file_name: str | None = None
) -> DataFrame:
    """Filter the records by bucket, file name or both.

    Raises ``FileNotFoundError`` if the requested bucket or file is missing.
    """
    if bucket is not None:
        records = records.filter(F.col("bucket_name") == bucket)
        if records.isEmpty():
            raise FileNotFoundError(f"Bucket {bucket} is missing")
    if file_name is not None:
        records = records.filter(F.col("object_name") == file_name)
        if records.isEmpty():
            raise FileNotFoundError(
                f"File {file_name} is missing from {bucket or 'every bucket'}"
            )
    return records


def read_headers(records: DataFrame) -> DataFrame:
    """Return ``bucket_name, object_name, header`` for every file that has a header row."""
    header = csv_fields(F.col("csv_text")).alias("header")
    return records.filter(F.col("record_no") == 0).select(*FILE_COLUMNS, header)


def read_dataset(
    records: DataFrame,
    dataset: Dataset,
    prefix: str | None = None,
    headers: DataFrame | None = None,
) -> DataFrame:
    """Parse all files with the dataset's prefix into string columns plus lineage columns.

    A record is malformed if its file has no header, its quoting is invalid, or its field count
    differs from the header's. Empty fields and columns missing from the header are null. Pass a
    materialized ``read_headers`` result as ``headers`` to reuse it across datasets.
    """
    matches_prefix = F.col("object_name").startswith(
        dataset.file_prefix if prefix is None else prefix
    )
    parsed_df = records.filter(matches_prefix).withColumn(
        "fields", csv_fields(F.col("csv_text"))
    )
    field_indexes = [
        F.array_position("header", name).cast("int") - 1 for name in dataset.header
    ]
    layouts = (
        (read_headers(records) if headers is None else headers)
        .filter(matches_prefix)
        .select(
            *FILE_COLUMNS,
            F.array_size("header").alias("width"),
            F.array(*field_indexes).alias("places"),
        )
    )
    joined_df = skew_join(
        parsed_df.filter(F.col("record_no") > 0), layouts, FILE_COLUMNS, "left"
    )
    return joined_df.select(
        *LINEAGE_COLUMNS,
        *(
            empty_to_null(F.get("fields", F.col("places")[index])).alias(column)
            for index, column in enumerate(dataset.columns)
        ),
        F.col("csv_text").alias(RAW_RECORD),
        F.coalesce(F.array_size("fields") != F.col("width"), F.lit(True)).alias(
            MALFORMED
        ),
    )


class Bucket:
    """One day's files in a table of raw records."""

    def __init__(self, records: DataFrame, name: str):
        self._records = records.filter(F.col("bucket_name") == name)

    def objects(self, datasets: Sequence[Dataset]) -> DataFrame:
        """Return ``dataset, object_name, bytes, revision`` for each file in the given datasets."""
        object_name = F.col("object_name")
        dataset_name = first_matching_label(
            {
                dataset.name: object_name.startswith(dataset.file_prefix)
                for dataset in datasets
            }
        )
        records_by_file = self._records.filter(dataset_name.isNotNull()).groupBy(
            dataset_name.alias("dataset"), object_name
        )
        return records_by_file.agg(
            F.sum(F.octet_length("csv_text")).alias("bytes"),
            F.bit_xor(F.xxhash64("record_no", "csv_text")).alias("revision"),
        )

    def read(self, dataset: Dataset, file_filter: Column | None = None) -> DataFrame:
        """Run ``read_dataset`` on the bucket, with an optional predicate on ``object_name``."""
        return read_dataset(
            self._records if file_filter is None else self._records.filter(file_filter),
            dataset,
        )
