"""Validate a dataset's rows before they are loaded into the warehouse.

A *validated* DataFrame has the dataset's typed columns, ``reject_reason`` (null for valid rows)
and, for rejected rows, the original ``raw_record``. Other columns, such as file lineage, pass
through.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmart.functions.columns import any_of, encode, first_matching_label
from trendmart.functions.parsing import parse_date, parse_id, parse_time
from trendmart.model import Dataset

MALFORMED = "malformed"
RAW_RECORD = "raw_record"
REJECT_REASON = "reject_reason"

_PARSERS = {"id": parse_id, "date": parse_date, "time": parse_time}
_LINEAGE_TYPES = {
    "bucket_name": "string",
    "object_name": "string",
    "record_no": "bigint",
}


def validate_typed_rows(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Validate typed rows, checking for ``bad_id`` (a null id) and then ``bad_<code list>``."""
    has_null_id = any_of(
        F.col(field.column).isNull() for field in dataset.fields_of_kind("id")
    )
    return _with_reject_reason(
        df, dataset, {"bad_id": has_null_id, **_code_checks(dataset)}
    )


def validate_raw_records(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse and validate raw string columns.

    The reject reason is the first of ``malformed``, ``bad_id``, ``bad_date`` and
    ``bad_<code list>`` that applies. Null dates are accepted; null ids are rejected.
    """
    parsed = F.struct(
        *(
            _PARSERS[field.kind](F.col(field.column)).alias(field.column)
            for field in dataset.fields_of_kind(*_PARSERS)
        )
    )
    typed_cols = {
        field.column: F.col("_parsed")[field.column]
        for field in dataset.fields_of_kind(*_PARSERS)
    }
    checks = {
        "malformed": F.col(MALFORMED) if MALFORMED in records.columns else F.lit(False),
        "bad_id": any_of(
            typed_cols[field.column].isNull() for field in dataset.fields_of_kind("id")
        ),
        "bad_date": any_of(
            F.col(field.column).isNotNull() & typed_cols[field.column].isNull()
            for field in dataset.fields_of_kind("date", "time")
        ),
        **_code_checks(dataset),
    }
    validated = _with_reject_reason(
        records.withColumn("_parsed", parsed), dataset, checks
    )
    return validated.withColumns(typed_cols).drop("_parsed", MALFORMED)


def filter_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the validation columns."""
    return validated.filter(F.col(REJECT_REASON).isNull()).drop(
        REJECT_REASON, RAW_RECORD
    )


def rejected(validated: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the rows that failed validation, in the quarantine schema shared by all sources."""
    lineage_cols = [
        (F.col(name) if name in validated.columns else F.lit(None))
        .cast(sql_type)
        .alias(name)
        for name, sql_type in _LINEAGE_TYPES.items()
    ]
    invalid = validated.filter(F.col(REJECT_REASON).isNotNull())
    return invalid.select(
        F.lit(dataset.name).alias("dataset"), *lineage_cols, RAW_RECORD, REJECT_REASON
    )


def record_as_json(columns: list[str]) -> Column:
    """Serialize ``columns`` to JSON for the quarantine, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def _code_checks(dataset: Dataset) -> dict[str, Column]:
    code_fields = dataset.fields_of_kind("code")
    return {
        f"bad_{field.column}": encode(field.column, field.codes).isNull()
        for field in code_fields
    }


def _with_reject_reason(
    df: DataFrame, dataset: Dataset, checks: dict[str, Column]
) -> DataFrame:
    raw_record = record_as_json(dataset.columns)
    if RAW_RECORD in df.columns:
        raw_record = F.coalesce(RAW_RECORD, raw_record)
    validated = df.withColumn(REJECT_REASON, first_matching_label(checks))
    return validated.withColumn(
        RAW_RECORD, F.when(F.col(REJECT_REASON).isNotNull(), raw_record)
    )
