"""Age and gender expressions used by the data marts."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendmart.functions.columns import ColumnLike, as_column, encode
from trendmart.model import MODEL

GENDER_CODES = MODEL.codes["gender"]
MALE = GENDER_CODES["Male"]
FEMALE = GENDER_CODES["Female"]


def calendar_age(birthdate: ColumnLike, as_of: date | Column) -> Column:
    """Return age as the difference in calendar years, so it increments on 1 January."""
    return F.year(F.lit(as_of)) - F.year(birthdate)


def rounded_mean(total: ColumnLike, count: ColumnLike) -> Column:
    """Round ``total / count`` to a whole number, half away from zero; null if ``count`` is 0."""
    return F.round(F.try_divide(total, count), 0)


def gender_code(gender: ColumnLike) -> Column:
    """Map an exact match of ``Male`` or ``Female`` to its code, and anything else to null."""
    return encode(gender, GENDER_CODES)


def gender_name(gender_id: ColumnLike) -> Column:
    """Return the report label: ``male`` for the male code and ``female`` otherwise."""
    return F.when(as_column(gender_id) == MALE, "male").otherwise("female")
