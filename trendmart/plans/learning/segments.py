"""Segment users by clustering their interest profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.functions.columns import constant_array
from trendmart.operators.skew import skew_join
from trendmart.plans.learning.interests import (
    ProfileVectorizer,
    build_interest_profiles,
)
from trendmart.scratch import materialize, materialize_and_count, resolve_output_folder
from trendmart.sources.tables import read_tables
from trendmart.sources.warehouse import Warehouse

SEGMENTS = 8


def assign_segments(profiles: DataFrame, k: int = SEGMENTS) -> DataFrame:
    """Add a k-means ``segment`` column, numbered from 1 in order of minimum user id."""
    profiles, num_profiles = materialize_and_count(profiles)
    if not num_profiles:
        return materialize(profiles.withColumn("segment", F.lit(1)))
    features = ProfileVectorizer.fit(profiles).with_features(profiles)
    model = KMeans(k=k, seed=0, maxIter=15, tol=1e-3, predictionCol="cluster").fit(
        features
    )
    clustered, cluster_order = _fill_empty_clusters(
        materialize(model.transform(features).drop("features")), k
    )
    segment = F.array_position(
        constant_array(cluster_order, "int"), F.col("cluster")
    ).cast("int")
    return clustered.withColumn("segment", segment).drop("cluster")


def _fill_empty_clusters(clustered: DataFrame, k: int) -> tuple[DataFrame, list[int]]:
    """Fill each cluster k-means left empty with one profile from a cluster of differing profiles.

    Returns the updated assignments and the cluster ids ordered by minimum user id.
    """
    profile_hash = F.xxhash64(F.map_entries("profile"))
    while True:
        summary = clustered.groupBy("cluster").agg(
            F.min("user_id").alias("first_user"),
            F.min(profile_hash).alias("low"),
            F.max(profile_hash).alias("high"),
        )
        clusters = sorted(summary.collect(), key=lambda row: row.first_user)
        splittable = [row for row in clusters if row.low != row.high]
        if len(clusters) >= k or not splittable:
            return clustered, [row.cluster for row in clusters]
        new_cluster_id = max(row.cluster for row in clusters) + 1
        clustered = clustered.withColumn(
            "cluster",
            F.when(profile_hash == splittable[0].high, new_cluster_id).otherwise(
                F.col("cluster")
            ),
        )


def compute_centroids(segmented: DataFrame) -> DataFrame:
    """Return the segment centroids as ``segment, segment_size, trend_id, mean_share``."""
    sizes = segmented.groupBy("segment").agg(F.count(F.lit(1)).alias("segment_size"))
    totals = (
        _shares(segmented)
        .groupBy("segment", "trend_id")
        .agg(F.sum("share").alias("total"))
    )
    mean_share = (F.col("total") / F.col("segment_size")).alias("mean_share")
    return totals.join(sizes, "segment").select(
        "segment", "segment_size", "trend_id", mean_share
    )


def compute_centroid_distances(segmented: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute the Euclidean distance from each user's sparse profile to their segment centroid."""
    share, mean = F.col("share"), F.col("mean_share")
    user_terms = (
        skew_join(_shares(segmented), centroids, ["segment", "trend_id"])
        .groupBy("user_id", "segment")
        .agg(F.sum(share * (share - 2 * mean)).alias("own_part"))
    )
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(mean * mean).alias("mean_part")
    )
    distance = F.sqrt(F.greatest(F.col("own_part") + F.col("mean_part"), F.lit(0.0)))
    return user_terms.join(F.broadcast(squared_norms), "segment").select(
        "user_id", "segment", distance.alias("distance")
    )


def user_interest_segments(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    k: int = SEGMENTS,
) -> DataFrame:
    """Cluster users by interest profile, and publish each segment's size and centroid."""
    profiles = build_interest_profiles(
        *read_tables(spark, data_dir, "staged_requested", "staged_contains")
    )
    segmented = assign_segments(profiles, k)
    centroids = Warehouse(resolve_output_folder(spark, output_root)).publish(
        "data_mart.Interest_Segments", compute_centroids(segmented)
    )
    return compute_centroid_distances(segmented, centroids)


def _shares(segmented: DataFrame) -> DataFrame:
    return segmented.select(
        "user_id", "segment", F.explode("profile").alias("trend_id", "share")
    )
