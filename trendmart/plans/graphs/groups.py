"""Connected-component analyses of graph nodes, user accounts and spelling variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.model import MODEL
from trendmart.operators.components import with_component_summary
from trendmart.operators.edits import one_edit_links
from trendmart.operators.ordering import with_unique_ids
from trendmart.operators.searches import distinct_non_null, text_search_counts
from trendmart.operators.skew import skew_join
from trendmart.plans.texts.near_misses import MIN_TYPO_LENGTH
from trendmart.sources.tables import read_table, read_tables

# A username shared by more accounts than this is a placeholder, not evidence of a common owner.
MAX_USERNAME_HOLDERS = 20


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with its connected component's minimum node id and size.

    Only edge types declared in the model are used.
    """
    node_ids = nodes.select("node_id")
    edge_types = [name for name, dataset in MODEL.datasets.items() if dataset.ends]
    model_edges = edges.filter(F.col("edge_type").isin(edge_types)).select("src", "dst")
    valid_edges = model_edges
    for endpoint in ("src", "dst"):
        valid_edges = skew_join(
            valid_edges,
            node_ids.toDF(endpoint),
            endpoint,
            "left_semi",
            like=model_edges,
        )
    aggs = F.min("node_id").alias("component_id"), F.count(F.lit(1)).alias(
        "component_size"
    )
    return with_component_summary(node_ids, "node_id", valid_edges, *aggs)


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the property graph to detect disconnected data."""
    return label_components(*read_tables(spark, data_dir, "graph_nodes", "graph_edges"))


def group_linked_accounts(
    users: DataFrame, max_holders: int = MAX_USERNAME_HOLDERS
) -> DataFrame:
    """Label each user with the minimum user id and size of their linked-account group.

    Accounts that share a username are linked to the one with the lowest user id.
    """
    user_names = distinct_non_null(users, "user_id", "username")
    name_stats = user_names.groupBy("username").agg(
        F.count(F.lit(1)).alias("holders"), F.min("user_id").alias("first_holder")
    )
    edges = skew_join(
        user_names,
        name_stats.filter(F.col("holders").between(2, max_holders)),
        "username",
    )
    aggs = F.min("user_id").alias("group_id"), F.count(F.lit(1)).alias("group_size")
    return with_component_summary(
        distinct_non_null(users, "user_id"),
        "user_id",
        edges.select("user_id", "first_holder"),
        *aggs,
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user ids that are linked by a shared username, directly or transitively.

    Both past and current usernames count. Those shared by more than 20 accounts are treated as
    placeholders and ignored.
    """
    past, current = read_tables(spark, data_dir, "past_users", "staged_users")
    return group_linked_accounts(past.drop("snapshot_date").unionByName(current))


def cluster_spelling_variants(
    searches: DataFrame, min_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Cluster texts linked by single edits, adding each cluster's most searched text and totals."""
    texts = with_unique_ids(
        text_search_counts(searches).filter(F.length("text") >= min_length), "text_id"
    )
    clustered = with_component_summary(
        texts,
        "text_id",
        one_edit_links(texts),
        F.min(F.struct(-F.col("search_count"), "text"))["text"].alias("canonical_text"),
        F.count(F.lit(1)).alias("cluster_size"),
        F.sum("search_count").alias("cluster_searches"),
    )
    return clustered.filter(F.col("cluster_size") > 1).drop("text_id")


def spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster search texts that are spelling variants, and pick a canonical spelling.

    Texts of at least five code points are linked if their edit distance is 1.
    """
    return cluster_spelling_variants(read_table(spark, data_dir, "staged_requested"))
