"""Shared projections, join keys and fold assignment for document tables."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmart.operators.key_counts import KeyCounts
from trendmart.operators.skew import HotKeys
from trendmart.plan_facts import is_broadcastable
from trendmart.session import get_shuffle_partitions

KEY_TYPE = "struct<doc_id:bigint,content:bigint>"
NUM_FOLDS = 5
_MIN_SAMPLED_OCCURRENCES = 8


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def text_or_empty() -> Column:
    """Return the document's text, or an empty string if it is null."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Build a key for joining results back to documents, even with null or duplicate ids.

    Rows with the same id and text share a key and therefore join to the same results.
    """
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("content"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``key, text`` for each document."""
    return docs.select(document_key().alias("key"), text_or_empty().alias("text"))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``key, row``, nesting all columns in ``row`` to avoid name collisions in joins."""
    # Casting the key to the exact stored type lets a window and a join on it share one shuffle.
    return docs.select(
        document_key().cast(KEY_TYPE).alias("key"), F.struct("*").alias("row")
    )


class DocumentJoin:
    """Joins results back to their source documents, handling skew from heavily duplicated rows.

    Hot keys are salted. Detecting them would scan every text, so the ids are sampled first: a key
    can only be hot if its id is.
    """

    def __init__(self, docs: DataFrame):
        self._docs = docs
        self._hot_keys = HotKeys(select_keyed_texts(docs), "key")

    def __call__(
        self, rows: DataFrame, results: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` (one per document) to ``results`` (one row per ``key``)."""
        if self._has_hot_id:
            return self._hot_keys.join(rows, results, how)
        return rows.join(results, "key", how)

    @cached_property
    def _has_hot_id(self) -> bool:
        if is_broadcastable(self._docs):
            return False
        id_counts = KeyCounts.sample(self._docs, ["doc_id"])
        half_partition_rows = (
            id_counts.total / get_shuffle_partitions(self._docs.sparkSession) / 2
        )
        return max(id_counts.frequent.values(), default=0) > max(
            half_partition_rows, _MIN_SAMPLED_OCCURRENCES * id_counts.step
        )


def in_fold(fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` (cast to string) modulo 5 equals ``fold``.

    Null ids belong to no fold.
    """
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    ).eqNullSafe(fold)
