"""Salted joins for data with skewed join keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which
rules out the common case of an aggregated lookup side. Hot keys are therefore detected by sampling
and salted explicitly. The sample only affects how rows are partitioned, never the result.
"""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType, TimestampNTZType

from trendmart.operators.frames import repartition_by_key
from trendmart.operators.key_counts import KeyCounts, frequent_key_limit
from trendmart.plan_facts import (
    broadcast_threshold,
    has_repeatable_order,
    input_bytes,
    is_broadcastable,
)
from trendmart.session import get_shuffle_partitions

ROWS_PER_TASK = 250_000
_NEGLIGIBLE_SKEW_ROWS = 32
_SALT = "_salt"
# Floating-point types are excluded: the last digits of a sum may differ when a task is retried.
_REPRODUCIBLE_TYPES = (IntegralType, StringType, DateType, TimestampNTZType)


class HotKeys:
    """Detects and salts values of the ``on`` columns that would fill much of a shuffle partition.

    Detection is lazy and cached, so one instance can be reused across joins or iterations. Input
    small enough to broadcast fits in one task regardless of skew and is treated as having no hot
    keys. Set ``multiplies`` if the key fans out in joins: hot keys are then detected at any input
    size, and with a much lower threshold. Pass precomputed ``counts`` to skip sampling.
    """

    def __init__(
        self,
        rows: DataFrame,
        on: str | Sequence[str],
        multiplies: bool = False,
        counts: KeyCounts | None = None,
    ):
        self._rows, self._counts = rows, counts
        self._multiplies = multiplies
        self._small_bytes = (
            0 if multiplies else max(broadcast_threshold(rows.sparkSession), 0)
        )
        self._on = [on] if isinstance(on, str) else list(on)
        self._partitions = get_shuffle_partitions(rows.sparkSession)

    def __bool__(self) -> bool:
        return bool(self._shares)

    @property
    def is_hot(self) -> Column:
        """Whether a row has a hot key."""
        return self._key_hash.isin(list(self._shares))

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows``, which may be skewed, to a ``lookup`` that has few rows per key."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"A salted join cannot be of type {how}")
        if self._is_small or is_broadcastable(lookup) or not self:
            return rows.join(lookup, self._on, how)
        return (
            self.scatter(rows)
            .join(self.replicate(lookup), self.salted_key, how)
            .drop(_SALT)
        )

    def shuffle(self, rows: DataFrame) -> DataFrame:
        """Repartition by key, with one task per ``ROWS_PER_TASK`` rows of the profiled input."""
        total_rows = 0 if self._is_small else self._key_counts.total
        return repartition_by_key(rows, self._on, math.ceil(total_rows / ROWS_PER_TASK))

    @property
    def salted_key(self) -> list[str]:
        """The join key columns for the outputs of ``scatter`` and ``replicate``."""
        return [*self._on, _SALT]

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Add a salt column that distributes each hot key's rows across several salt values.

        The salt is deterministic, so a retried task sends its rows to the same partitions. Rows
        read from files are salted by position, which also spreads exact duplicates. Row order can
        change after a shuffle, so the row's values and partition id are hashed instead.
        """
        if has_repeatable_order(rows):
            row_hash = F.hash(F.monotonically_increasing_id())
        else:
            stable_cols = [
                f.name
                for f in rows.schema
                if isinstance(f.dataType, _REPRODUCIBLE_TYPES)
            ]
            row_hash = F.hash(F.spark_partition_id(), *stable_cols)
        salt = F.when(self.is_hot, F.pmod(row_hash, F.lit(self._salts))).otherwise(0)
        return rows.withColumn(_SALT, salt)

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row with a hot key once per salt value."""
        max_salt = F.when(self.is_hot, self._salts - 1).otherwise(0)
        return lookup.withColumn(_SALT, F.explode(F.sequence(F.lit(0), max_salt)))

    @property
    def _key_hash(self) -> Column:
        """The hash of the key columns, which are cast first because the hash is type-dependent."""
        schema = self._rows.schema.toNullable()
        return F.xxhash64(
            *(F.col(name).try_cast(schema[name].dataType) for name in self._on)
        )

    @property
    def _salts(self) -> int:
        """The salt count that splits the hottest key into chunks of 1/8 of an average partition."""
        return max(
            1, math.ceil(8 * self._partitions * max(self._shares.values(), default=0))
        )

    @cached_property
    def _size(self) -> int:
        return input_bytes(self._rows)

    @property
    def _is_small(self) -> bool:
        return self._size <= self._small_bytes

    @cached_property
    def _key_counts(self) -> KeyCounts:
        return self._counts or KeyCounts.sample(self._rows, self._on)

    @cached_property
    def _shares(self) -> dict[int, float]:
        """A mapping from each hot key's hash to its fraction of the rows.

        There are at most two hot keys per partition, or a few hundred if ``multiplies`` is set.
        """
        if self._is_small:
            return {}
        counts = self._key_counts
        total_rows = counts.total
        default_max_keys = 2 * self._partitions
        max_keys = (
            frequent_key_limit(self._rows.sparkSession)
            if self._multiplies
            else default_max_keys
        )
        threshold = min(
            total_rows / default_max_keys,
            max(total_rows / max_keys, _NEGLIGIBLE_SKEW_ROWS, 2 * counts.step),
        )
        return {
            key: count / total_rows
            for key, count in counts.frequent.items()
            if count > threshold
        }


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed on the key, to a ``lookup`` that has few rows per key.

    A lookup within the broadcast threshold is left for Spark to broadcast. Otherwise, hot keys are
    salted. If ``rows`` is expensive to compute, pass a plain scan with the same hot keys as
    ``like``, and it will be sampled instead.
    """
    return HotKeys(rows if like is None else like, on).join(rows, lookup, how)


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames that may both have hot keys.

    Each hot key is salted on a side where it is hot.
    """
    right_hot_keys = HotKeys(right, on)
    if not right_hot_keys:
        return skew_join(left, right, on)
    is_hot = right_hot_keys.is_hot
    non_hot_joined = skew_join(left.filter(~is_hot), right.filter(~is_hot), on)
    return non_hot_joined.unionByName(
        right_hot_keys.join(right.filter(is_hot), left.filter(is_hot))
    )
