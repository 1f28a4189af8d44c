"""Content fingerprints (checksums) for distinguishing replayed data from changed data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fingerprint(df: DataFrame) -> int:
    """Return the sum of the row hashes.

    The result is order-independent but sensitive to duplicates. It is also additive: the
    fingerprint of a union is the sum of its inputs' fingerprints.
    """
    return int(df.agg(fingerprint_agg(df)).first()[0] or 0)


def fingerprints_by(df: DataFrame, group_key: Column) -> dict[str, int]:
    """Collect a fingerprint per group, for a small number of groups such as table partitions."""
    totals = df.groupBy(group_key).agg(fingerprint_agg(df))
    return {name: int(total) for name, total in totals.collect()}


def fingerprint_agg(df: DataFrame) -> Column:
    """Return the fingerprint as an aggregate to compute within another job; null on empty input."""
    # xxhash64 skips nulls, so without the flags a value could shift to the next column undetected.
    null_flags = [F.isnull(name) for name in df.columns]
    return F.sum(F.xxhash64(*df.columns, *null_flags).cast("decimal(28,0)"))


def file_fingerprint_agg(df: DataFrame) -> Column:
    """Return the equivalent of ``fingerprint_agg`` for groups under two billion rows, e.g. files.

    A grouped sum of wide decimals is slow, so the high and low 32 bits are summed as bigints.
    """
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    high_sum = F.sum(F.shiftright(row_hash, 32))
    low_sum = F.sum(F.pmod(row_hash, F.lit(2**32)))
    return high_sum.cast("decimal(20,0)") * 2**32 + low_sum
