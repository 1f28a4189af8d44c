"""Rebuild a property graph from a staged snapshot."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.functions.columns import as_text, first_matching_label, not_null
from trendmart.model import MODEL, Dataset, Field
from trendmart.operators.frames import min_row_per_key, union_all
from trendmart.operators.screening import (
    RAW_RECORD,
    REJECT_REASON,
    filter_valid_rows,
    record_as_json,
)
from trendmart.operators.searches import distinct_non_null
from trendmart.operators.skew import skew_join
from trendmart.scratch import resolve_output_folder
from trendmart.sources.tables import STAGED_DAY, read_staged
from trendmart.sources.warehouse import Warehouse

NODES = "graph.Nodes"
EDGES = "graph.Edges"
LOOSE_ROWS = "quarantine.Loose_Edges"


def rebuild_nodes(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``node_id, node_labels, props`` for each distinct region, trend, user and text."""

    def build_nodes(df: DataFrame, label: str, fields: Sequence[Field]) -> DataFrame:
        node_id = _node_id(label, fields[0].column).alias("node_id")
        return df.select(
            node_id, F.lit([label]).alias("node_labels"), _properties(df, fields)
        )

    texts = distinct_non_null(
        union_all(staged[name].select("text") for name in ("CONTAINS", "REQUESTED")),
        "text",
    )
    nodes = [
        build_nodes(texts, "Request", MODEL.datasets["CONTAINS"].fields_of_kind("text"))
    ]
    for name, dataset in MODEL.datasets.items():
        if not dataset.ends:
            key, *attributes = dataset.columns
            nodes.append(
                build_nodes(
                    min_row_per_key(
                        staged[name].filter(not_null(key)), [key], attributes
                    ),
                    name,
                    dataset.fields,
                )
            )
    return union_all(nodes)


def rebuild_edges(staged: Mapping[str, DataFrame], dataset: Dataset) -> DataFrame:
    """Return ``src, dst, edge_type, props`` per dataset row, marking dangling edges as rejected."""
    df = staged[dataset.name]
    endpoints, reject_conditions = [], {}
    for endpoint, label in zip(("src", "dst"), dataset.ends):
        (key,) = (field.column for field in dataset.fields if field.holder == endpoint)
        endpoints.append(_node_id(label, key).alias(endpoint))
        if label in staged:
            node_keys = distinct_non_null(staged[label], key).withColumn(
                f"has_{endpoint}", F.lit(True)
            )
            df = skew_join(df, node_keys, key, "left", like=staged[dataset.name])
        # Request nodes are derived from these same rows, so every non-null text has a node.
        reject_conditions[f"missing_{endpoint}"] = F.isnull(
            f"has_{endpoint}" if label in staged else key
        )
    reject_reason = first_matching_label(reject_conditions)
    return df.select(
        *endpoints,
        F.lit(dataset.name).alias("edge_type"),
        _properties(df, [field for field in dataset.fields if field.holder == "edge"]),
        reject_reason.alias(REJECT_REASON),
        F.when(reject_reason.isNotNull(), record_as_json(dataset.columns)).alias(
            RAW_RECORD
        ),
    )


def compute_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``node_id, label, out_degree, in_degree`` per node, counting parallel edges."""
    endpoints = edges.select(
        F.posexplode(F.array("src", "dst")).alias("end", "node_id")
    )
    grouped = endpoints.unionByName(
        nodes.select("node_id"), allowMissingColumns=True
    ).groupBy("node_id")
    return grouped.agg(
        F.substring_index("node_id", ":", 1).alias("label"),
        F.count_if(F.col("end") == 0).alias("out_degree"),
        F.count_if(F.col("end") == 1).alias("in_degree"),
    )


def graph_from_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    snapshot_date: date = STAGED_DAY,
) -> DataFrame:
    """Write the staged snapshot as node and edge tables, and return every node's degrees."""
    staged = {
        name: read_staged(spark, data_dir, dataset)
        for name, dataset in MODEL.datasets.items()
    }
    edges = union_all(
        rebuild_edges(staged, dataset)
        for dataset in MODEL.datasets.values()
        if dataset.ends
    )
    dangling_edges = edges.filter(not_null(REJECT_REASON)).select(
        "edge_type", RAW_RECORD, REJECT_REASON
    )
    warehouse = Warehouse(resolve_output_folder(spark, output_root))
    warehouse.replace_tables(
        {
            NODES: rebuild_nodes(staged),
            EDGES: filter_valid_rows(edges),
            LOOSE_ROWS: dangling_edges,
        },
        snapshot_date,
    )
    return compute_degrees(
        warehouse.read(NODES, snapshot_date), warehouse.read(EDGES, snapshot_date)
    )


def _node_id(label: str, key: str) -> Column:
    return F.concat(F.lit(f"{label}:"), F.col(key).cast("string"))


def _properties(df: DataFrame, fields: Sequence[Field]) -> Column:
    names = F.lit([field.name for field in fields]).cast("array<string>")
    values = [
        as_text(field.column, df.schema[field.column].dataType) for field in fields
    ]
    return F.map_from_arrays(names, F.array(*values).cast("array<string>")).alias(
        "props"
    )
