"""General column helpers."""

import json
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; the result is true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR; the result is false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def not_null(*columns: ColumnLike) -> Column:
    """Return a predicate that is true when all ``columns`` are non-null.

    Unlike ``dropna``, this is pushed down to Parquet scans.
    """
    return all_of(as_column(column).isNotNull() for column in columns)


def null_to_zero(column: ColumnLike) -> Column:
    """Replace nulls with 0."""
    return F.coalesce(as_column(column), F.lit(0))


def first_matching_label(conditions: dict[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if none match."""
    return F.coalesce(
        *(F.when(condition, F.lit(label)) for label, condition in conditions.items())
    )


def concat_matching_labels(conditions: dict[str, Column]) -> Column:
    """Return the labels whose conditions are true, comma-separated in the given order."""
    return F.concat_ws(
        ",",
        *(F.when(condition, F.lit(label)) for label, condition in conditions.items()),
    )


def encode(label: ColumnLike, codes: dict[str, int]) -> Column:
    """Map a label to its code by exact match; unknown labels map to null."""
    return F.coalesce(
        *(F.when(as_column(label) == name, code) for name, code in codes.items())
    )


def as_text(column: ColumnLike, data_type: DataType) -> Column:
    """Cast to string, with dates as ``yyyy-MM-dd`` and timestamps as ``yyyy-MM-dd HH:mm:ss``."""
    text = as_column(column).cast("string")
    return (
        F.substring_index(text, ".", 1)
        if isinstance(data_type, TimestampNTZType)
        else text
    )


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build a single array constant; ``lit`` would create one expression per element."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def fraction_sort_keys(numerator: Column, denominator: Column) -> list[Column]:
    """Return sort keys that order positive fractions exactly.

    The keys are the integer quotient followed by 36 decimal places in two parts. Doubles lack the
    precision to distinguish fractions once their denominators reach about a hundred million.
    """
    sort_keys = []
    for _ in range(3):
        sort_keys.append(F.call_function("div", numerator, denominator))
        numerator = (numerator % denominator).cast("decimal(18,0)") * F.lit(
            10**18
        ).cast("decimal(19,0)")
    return sort_keys
