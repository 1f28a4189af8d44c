"""Strict parsing of CSV records and their fields. Malformed input returns null and never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts accept signs, padding and partial dates, so validate the format before casting.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# An RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows on very
# long fields.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches a regex pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def parse_id(text: Column) -> Column:
    """Parse a string of ASCII digits as a ``bigint``, returning null on overflow."""
    return F.when(is_full_match(text, "[0-9]+"), text.try_cast("bigint"))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return F.when(is_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse a timestamp: a valid date, optionally followed by a space or ``T`` and ``HH:mm:ss``.

    The time defaults to midnight if omitted.
    """
    return F.when(
        is_full_match(text, f"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN})?"),
        text.try_cast("timestamp_ntz"),
    )


def is_csv_record(record: Column) -> Column:
    """Return whether a string is a single RFC 4180 record with valid quoting."""
    return is_full_match(record, f"{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+")


def csv_fields(record: Column) -> Column:
    """Split an RFC 4180 record into unquoted, untrimmed fields; null if its quoting is invalid."""
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
    )
    return F.when(~record.rlike(r'["\r\n]'), F.split(record, ",")).when(
        is_csv_record(record), F.transform(quoted_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
