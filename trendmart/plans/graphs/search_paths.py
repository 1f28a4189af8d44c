"""Analyses of the search text graph, whose edges are transitions between consecutive searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.functions.columns import not_null
from trendmart.operators.ordering import number_rows, with_unique_ids
from trendmart.operators.propagation import pagerank, propagate_labels
from trendmart.operators.searches import distinct_non_null
from trendmart.operators.sequences import TRANSITION, numbered_links, transitions
from trendmart.operators.skew import skew_join
from trendmart.scratch import materialize
from trendmart.sources.tables import read_table, read_tables


def compute_text_scores(searches: DataFrame, iterations: int = 20) -> DataFrame:
    """Return the PageRank of each search text as ``text, score``.

    Texts are mapped to ids first, so that the iterations shuffle integers instead of strings.
    """
    nodes = with_unique_ids(_path_texts(searches), "text_id")
    transition_counts = materialize(
        transitions(searches)
        .groupBy(*TRANSITION)
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    edges = transition_counts
    for text_col, endpoint in zip(TRANSITION, ("src", "dst")):
        edges = skew_join(
            edges, nodes.toDF(text_col, endpoint), text_col, like=transition_counts
        ).drop(text_col)
    return pagerank(nodes, "text_id", edges, iterations).select("text", "score")


def text_pagerank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Score search texts by PageRank over users' search transitions."""
    return compute_text_scores(
        read_table(spark, data_dir, "staged_requested"), iterations
    )


def propose_trends(searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the propagated trend, propagation round and weight for each unlisted text.

    Each listed text is seeded with its minimum trend id. Texts that are never reached get nulls.
    """
    valid_listings = listings.filter(not_null("trend_id", "text"))
    nodes, _ = number_rows(_path_texts(searches), "node", ["text"])
    text_labels = valid_listings.groupBy("text").agg(F.min("trend_id").alias("label"))
    seeds = text_labels.join(nodes, "text").select("node", "label")
    labels = propagate_labels(seeds, numbered_links(searches, nodes))
    labelled = nodes.join(labels, "node", "left").select(
        "text",
        F.col("label").alias("trend_id"),
        F.col("step").alias("round_no"),
        "weight",
    )
    return labelled.filter(~F.col("round_no").eqNullSafe(0))


def trend_label_spreading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose trends for unlisted texts by label propagation over consecutive searches."""
    return propose_trends(
        *read_tables(spark, data_dir, "staged_requested", "staged_contains")
    )


def _path_texts(searches: DataFrame) -> DataFrame:
    return distinct_non_null(
        searches.filter(not_null("user_id", "request_date")), "text"
    )
