"""Pre-export data quality checks for the property graph."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendmart.functions.columns import (
    any_of,
    first_matching_label,
    not_null,
    null_to_zero,
)
from trendmart.functions.parsing import is_full_match
from trendmart.model import MODEL, Dataset
from trendmart.operators.frames import union_all
from trendmart.operators.graph import has_label, scan_dataset
from trendmart.operators.screening import (
    filter_valid_rows,
    validate_raw_records,
    validate_typed_rows,
)
from trendmart.operators.skew import skew_join
from trendmart.sources.tables import read_staged, read_tables


def profile_properties(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Count the non-empty, integer-like and date-like values per label and property."""
    labels = F.explode(F.array_distinct("node_labels")).alias("label")
    elements = nodes.select(F.lit("node").alias("kind"), labels, "props").filter(
        not_null("label")
    )
    elements = elements.union(edges.select(F.lit("edge"), "edge_type", "props"))
    # Add one row with a null property per element, so that the same aggregation also counts
    # elements.
    values = elements.select(
        "kind", "label", F.explode("props").alias("property", "value")
    )
    values = values.unionByName(elements.drop("props"), allowMissingColumns=True)

    value = F.col("value")
    metrics = {
        "filled_count": F.count_if(value != ""),
        "integer_count": F.count_if(is_full_match(value, "[0-9]{1,18}")),
        "date_count": F.count_if(value.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}")),
        "max_length": null_to_zero(F.max(F.length(value))),
    }
    profiles = values.groupBy("kind", "label", "property").agg(
        F.count_if(F.isnull("property")).alias("elements"),
        *(column.alias(name) for name, column in metrics.items()),
    )
    element_count = (
        F.max("elements")
        .over(Window.partitionBy("kind", "label"))
        .alias("element_count")
    )
    return profiles.select("kind", "label", "property", element_count, *metrics).filter(
        not_null("property")
    )


def discover_graph_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the properties of each node label and edge type, with metrics for type inference."""
    return profile_properties(
        *read_tables(spark, data_dir, "graph_nodes", "graph_edges")
    )


def find_invalid_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``edge_id, edge_type, reason`` for edges that match none of the model's patterns."""
    patterns = {
        name: dataset.ends for name, dataset in MODEL.datasets.items() if dataset.ends
    }

    def matches_pattern(src_col: str, dst_col: str) -> Column:
        return any_of(
            (F.col("edge_type") == name)
            & has_label(src_col, source)
            & has_label(dst_col, target)
            for name, (source, target) in patterns.items()
        )

    labeled_edges = edges.drop("props")
    for endpoint in ("src", "dst"):
        labels = nodes.select(
            F.col("node_id").alias(endpoint),
            F.col("node_labels").alias(f"{endpoint}_labels"),
        )
        labeled_edges = skew_join(labeled_edges, labels, endpoint, "left", like=edges)
    reason = first_matching_label(
        {
            "unknown_type": ~F.col("edge_type").isin(list(patterns)),
            "missing_src": F.isnull("src_labels"),
            "missing_dst": F.isnull("dst_labels"),
            "reversed": matches_pattern("dst_labels", "src_labels"),
            "wrong_label": F.lit(True),
        }
    )
    return labeled_edges.filter(~matches_pattern("src_labels", "dst_labels")).select(
        "edge_id", "edge_type", reason.alias("reason")
    )


def graph_edge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the edges that the export silently skips, with the reason."""
    return find_invalid_edges(
        *read_tables(spark, data_dir, "graph_nodes", "graph_edges")
    )


def compare_multisets(snapshot_df: DataFrame, graph_df: DataFrame) -> DataFrame:
    """Return one row counting the rows in both DataFrames or only in one, including duplicates."""
    tagged = snapshot_df.withColumn("in_graph", F.lit(False)).unionByName(
        graph_df.withColumn("in_graph", F.lit(True))
    )
    row_counts = tagged.groupBy(*snapshot_df.columns).agg(
        F.count_if(~F.col("in_graph")).alias("old"), F.count_if("in_graph").alias("new")
    )
    shared_count = F.least("old", "new")
    return row_counts.agg(
        null_to_zero(F.sum(shared_count)).alias("shared_rows"),
        null_to_zero(F.sum(F.col("old") - shared_count)).alias("snapshot_only_rows"),
        null_to_zero(F.sum(F.col("new") - shared_count)).alias("graph_only_rows"),
    )


def graph_snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the graph with the staged snapshot to show what the next load would change.

    Returns one row per dataset. Only rows that pass load validation are compared.
    """
    nodes, edges = read_tables(spark, data_dir, "graph_nodes", "graph_edges")

    def compute_drift(dataset: Dataset) -> DataFrame:
        staged = filter_valid_rows(
            validate_typed_rows(read_staged(spark, data_dir, dataset), dataset)
        )
        current = filter_valid_rows(
            validate_raw_records(scan_dataset(nodes, edges, dataset), dataset)
        )
        return compare_multisets(staged, current).select(
            F.lit(dataset.name).alias("dataset"), "*"
        )

    return union_all(map(compute_drift, MODEL.datasets.values()))
