"""Date and time expressions that are independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendmart.functions.columns import ColumnLike, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def epoch_micros(timestamp: ColumnLike) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    elapsed = as_column(timestamp) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.call_function("div", elapsed, F.expr("INTERVAL '0.000001' SECOND"))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide and round towards negative infinity, using only integer arithmetic."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def epoch_seconds(timestamp: ColumnLike) -> Column:
    """Convert a ``timestamp_ntz`` to seconds since the Unix epoch, rounded down."""
    return floor_div(epoch_micros(timestamp), MICROS_PER_SECOND)


def time_slot(timestamp: ColumnLike, minutes: int) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    return floor_div(epoch_micros(timestamp), minutes * MICROS_PER_MINUTE)


def minutes_interval(minutes: int) -> Column:
    """Return a day-time interval of the given number of minutes."""
    return F.make_dt_interval(mins=F.lit(minutes))


def truncate_to_day(timestamp: ColumnLike) -> Column:
    """Truncate a timestamp to its date."""
    return as_column(timestamp).cast("date")


def truncate_to_week(timestamp: ColumnLike) -> Column:
    """Truncate a timestamp to the Monday that starts its week."""
    return F.trunc(truncate_to_day(timestamp), "week")


def truncate_to_month(timestamp: ColumnLike) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def midnight(day: date) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def utc_midnight(day: ColumnLike) -> Column:
    """Convert a date column to timestamps at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def to_load_timestamp(load_time: datetime) -> Column:
    """Return the ``load_date`` literal: the load time truncated to seconds.

    A naive datetime is treated as UTC.
    """
    return F.lit(load_time.replace(microsecond=0, tzinfo=load_time.tzinfo or UTC))
