"""User interest profiles (search share per trend), used as features by the user models."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from trendmart.operators.ordering import number_rows
from trendmart.operators.searches import user_trend_counts
from trendmart.operators.skew import skew_join
from trendmart.scratch import materialize
from trendmart.storage import StoragePath


def build_interest_profiles(searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Return ``user_id, profile``, where the profile maps ascending trend ids to search shares."""
    entries = F.sort_array(F.collect_list(F.struct("trend_id", "search_count")))
    counts = (
        user_trend_counts(searches, listings)
        .groupBy("user_id")
        .agg(
            F.map_from_entries(entries).alias("counts"),
            F.sum("search_count").alias("total"),
        )
    )
    return counts.select(
        "user_id",
        F.transform_values("counts", lambda _, n: n / F.col("total")).alias("profile"),
    )


@dataclass(frozen=True)
class ProfileVectorizer:
    """Converts profiles to sparse vectors.

    ``axes`` maps each ``trend_id`` to its feature index, ``axis``.
    """

    axes: DataFrame

    @classmethod
    def fit(cls, profiles: DataFrame) -> ProfileVectorizer:
        trends = profiles.select(
            F.explode(F.map_keys("profile")).alias("trend_id")
        ).distinct()
        return cls(number_rows(trends, "axis", ["trend_id"], start=0)[0])

    @classmethod
    def load(cls, path: StoragePath) -> ProfileVectorizer:
        return cls(path.spark.read.parquet(str(path)))

    def save(self, path: StoragePath) -> None:
        self.axes.write.parquet(str(path), "overwrite")

    def with_features(
        self,
        profiles: DataFrame,
        scale: Callable[[Column], Column] = lambda share: share,
    ) -> DataFrame:
        """Add the MLlib vector column ``features`` to rows with a ``user_id`` and a ``profile``.

        ``scale`` is applied to every share. Trends not seen during fitting are ignored.
        """
        shares = profiles.select(
            "user_id", F.explode("profile").alias("trend_id", "share")
        )
        entry = F.struct(
            F.col("axis").cast("int").alias("axis"),
            scale(F.col("share")).alias("value"),
        )
        entries = (
            skew_join(shares, self.axes, "trend_id")
            .groupBy("user_id")
            .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        )
        # No built-in function creates a sparse vector, so write a struct in MLlib's storage format
        # and read it back as a VectorUDT.
        vector = F.struct(
            F.lit(0).cast("tinyint").alias("type"),
            F.lit(max(self.axes.count(), 1)).alias("size"),
            F.coalesce("entries.axis", F.array()).alias("indices"),
            F.coalesce("entries.value", F.array()).alias("values"),
        )
        vectorized = profiles.join(entries, "user_id", "left").select(
            *profiles.columns, vector.alias("features")
        )
        return materialize(
            vectorized,
            StructType([*profiles.schema, StructField("features", VectorUDT())]),
        )
