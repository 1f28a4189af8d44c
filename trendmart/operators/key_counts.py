"""Estimate row counts for a table's most frequent keys from a bounded sample.

The estimate costs one scan of the key column, or no extra scan if it is collected during the write.
"""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trendmart.plan_facts import input_bytes
from trendmart.session import get_shuffle_partitions

_MIN_SAMPLE_BYTES = 4 << 20
_SAMPLE_BYTES_PER_PARTITION = 8 << 10
_UNKNOWN_SIZE = 1 << 62
_FRACTION_FOR_UNKNOWN_SIZE = 0.01
_MIN_FREQUENT_KEYS = 512
# At this sketch size, the error is less than a quarter of the smallest relevant count.
_TRACKED_PER_KEY = 16
_MAX_TRACKED_KEYS = 1_000_000
_IS_SAMPLED, _TOTAL = "_is_sampled", "_total"


@dataclass(frozen=True)
class KeyCounts:
    """The ``total`` row count and the counts of the ``frequent`` keys, indexed by ``xxhash64``.

    ``step`` is the inverse sampling fraction: the number of rows each sampled row represents.
    """

    total: float
    step: float
    frequent: Mapping[int, float]

    @classmethod
    def sample(cls, df: DataFrame, keys: Sequence[str]) -> "KeyCounts":
        """Eagerly estimate the counts by scanning and sampling the ``keys`` columns."""
        fraction = _sample_fraction(df)
        key_hashes = (
            df.select(*keys)
            .sample(fraction, seed=0)
            .select(F.xxhash64(*keys).alias("key"))
        )
        ranked = key_hashes.rollup("key").count().orderBy(F.desc("count"))
        counts = {
            key: n / fraction
            for key, n in ranked.head(frequent_key_limit(df.sparkSession) + 1)
        }
        return cls(counts.pop(None, 0), 1 / fraction, counts)

    def __add__(self, other: "KeyCounts") -> "KeyCounts":
        """Merge the counts from two parts of a table."""
        frequent = Counter(self.frequent) + Counter(other.frequent)
        return KeyCounts(
            self.total + other.total, max(self.step, other.step), dict(frequent)
        )


class KeyCounter:
    """Collects per-column key counts through an ``Observation`` while ``self.rows`` is written."""

    def __init__(self, rows: DataFrame, columns: Sequence[str]):
        self._columns = columns
        self._observation = Observation()
        self._fraction = _sample_fraction(rows)
        key_limit = frequent_key_limit(rows.sparkSession)
        sketch_size = min(_TRACKED_PER_KEY * key_limit, _MAX_TRACKED_KEYS)

        def top_keys_agg(column: str) -> Column:
            # Unsampled rows are counted under the null key, which takes one extra slot.
            key = F.when(F.col(_IS_SAMPLED), F.xxhash64(column))
            size_args = F.lit(min(key_limit + 1, sketch_size)), F.lit(sketch_size)
            return F.call_function("approx_top_k", key, *size_args).alias(column)

        metrics = F.count(F.lit(1)).alias(_TOTAL), *map(top_keys_agg, columns)
        flagged = rows.withColumn(_IS_SAMPLED, F.rand(0) < self._fraction)
        self.rows = flagged.observe(self._observation, *metrics).drop(_IS_SAMPLED)

    def counts(self) -> dict[str, KeyCounts]:
        """Return the key counts by column. Blocks until the write completes."""
        metrics = self._observation.get
        step = 1 / self._fraction
        return {
            column: KeyCounts(
                metrics[_TOTAL],
                step,
                {key: n * step for key, n in metrics[column] if key is not None},
            )
            for column in self._columns
        }


def frequent_key_limit(spark: SparkSession) -> int:
    """Return the frequent key limit: two per shuffle partition, at least ``_MIN_FREQUENT_KEYS``."""
    return max(2 * get_shuffle_partitions(spark), _MIN_FREQUENT_KEYS)


def counts_to_json(counts_by_column: Mapping[str, KeyCounts]) -> str:
    """Serialise per-column key counts to JSON."""
    return json.dumps(
        {
            name: [counts.total, counts.step, list(counts.frequent.items())]
            for name, counts in counts_by_column.items()
        }
    )


def counts_from_json(json_str: str) -> dict[str, KeyCounts]:
    """Deserialise the output of ``counts_to_json``."""
    return {
        name: KeyCounts(total, step, dict(frequent))
        for name, (total, step, frequent) in json.loads(json_str).items()
    }


def _sample_fraction(df: DataFrame) -> float:
    size_bytes = input_bytes(df)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    if size_bytes >= _UNKNOWN_SIZE:
        return _FRACTION_FOR_UNKNOWN_SIZE
    sample_bytes = max(_MIN_SAMPLE_BYTES, _SAMPLE_BYTES_PER_PARTITION * num_partitions)
    return sample_bytes / max(size_bytes, sample_bytes)
