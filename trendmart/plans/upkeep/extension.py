"""Schema evolution for the anchor model: add attribute tables for undeclared properties."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.functions.parsing import parse_id
from trendmart.functions.times import midnight
from trendmart.model import MODEL, Model
from trendmart.operators.anchor import LOAD_DATE, add_load_date
from trendmart.operators.graph import has_label
from trendmart.operators.screening import REJECT_REASON
from trendmart.operators.skew import skew_join
from trendmart.plans.etl.load import anchor_table
from trendmart.scratch import materialize, resolve_output_folder, create_scratch_folder
from trendmart.session import run_concurrently
from trendmart.sources.tables import GRAPH_DAY, read_table
from trendmart.sources.versioned import VersionedTable
from trendmart.sources.warehouse import Warehouse

REJECTED_NODES_TABLE = "quarantine.Unidentified_Nodes"
_ATTRIBUTE_SCHEMA = f"id bigint, value string, {LOAD_DATE} timestamp"
_READABLE_CHARS, _HASH_CHARS = 40, 16


class ModelExtension:
    """Manages a warehouse's added attribute tables and the metadata table that lists them.

    Table names combine the anchor, the sanitized property name and a hash of the original name,
    so properties that differ only in case or special characters do not collide.
    """

    def __init__(self, warehouse: Warehouse, model: Model = MODEL):
        self._warehouse, self._model = warehouse, model
        self._description = VersionedTable(
            warehouse.root / "model_extension",
            "anchor string, property string, table_name string",
        )

    def attributes(self) -> DataFrame:
        """Return ``anchor, property, table_name`` for every attribute added by any load."""
        return self._description.read()

    def load(self, nodes: DataFrame, day: date) -> None:
        """Register any new attributes, then overwrite the ``day`` snapshot of all added tables."""
        spark = self._warehouse.spark
        anchor_nodes = self._anchored(nodes)
        rejects = anchor_nodes.filter(F.isnull("id")).select(
            "anchor", "node_id", "props"
        )
        rejects = add_load_date(
            rejects.withColumn(REJECT_REASON, F.lit("bad_id")), midnight(day)
        )
        self._warehouse.replace(REJECTED_NODES_TABLE, rejects, day)

        sanitized_name = F.left(
            F.regexp_replace("property", "[^A-Za-z0-9]", ""), F.lit(_READABLE_CHARS)
        )
        table_name = F.concat_ws(
            "_",
            "anchor",
            sanitized_name,
            F.sha2("property", 256).substr(1, _HASH_CHARS),
        )
        values = materialize(
            anchor_nodes.filter(F.isnotnull("id"))
            .select("anchor", "id", F.explode("extras").alias("property", "value"))
            .withColumn("table_name", table_name)
        )
        incoming_attributes = values.select(
            "anchor", "property", "table_name"
        ).distinct()
        if not (
            new_attributes := materialize(
                incoming_attributes.subtract(self.attributes())
            )
        ).isEmpty():
            self._description.append(None, new_attributes)

        # Partition the values by table in one pass, so each write reads only its own partition.
        staging_path = create_scratch_folder(spark) / "values"
        rebalanced_df = add_load_date(values, midnight(day)).hint(
            "rebalance", "table_name"
        )
        rebalanced_df.write.partitionBy("table_name").parquet(str(staging_path))

        def write_table(table: str) -> None:
            partition_path = staging_path / f"table_name={table}"
            df = self._scan([partition_path] if partition_path.exists() else [])
            self._warehouse.replace(anchor_table(table), df, day)

        run_concurrently(spark, write_table, self._table_names())

    def read(self, day: date) -> DataFrame:
        """Return ``anchor, property, id, value, load_date`` from all added tables for ``day``."""
        tables = [anchor_table(name) for name in self._table_names()]
        load_paths = [
            self._warehouse.location(t, day)
            for t in tables
            if self._warehouse.has_load(t, day)
        ]
        table_name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -3)
        df = self._scan(load_paths).withColumn("table_name", table_name)
        joined_df = skew_join(df, self.attributes(), "table_name")
        return joined_df.select("anchor", "property", "id", "value", LOAD_DATE)

    def _table_names(self) -> list[str]:
        return [
            row.table_name for row in self.attributes().select("table_name").collect()
        ]

    def _scan(self, folders: list) -> DataFrame:
        return self._warehouse.spark.read.schema(_ATTRIBUTE_SCHEMA).parquet(
            *map(str, folders)
        )

    def _anchored(self, nodes: DataFrame) -> DataFrame:
        """Return one row per node and anchor label, with that anchor's ``id`` and ``extras``."""
        anchor_structs = [
            F.when(
                has_label("node_labels", dataset.name),
                F.struct(
                    F.lit(dataset.name).alias("anchor"),
                    parse_id(F.try_element_at("props", F.lit(dataset.header[0]))).alias(
                        "id"
                    ),
                    _undeclared_properties(dataset.header).alias("extras"),
                ),
            )
            for dataset in self._model.datasets.values()
            if not dataset.ends
        ]
        return nodes.select(
            "node_id", "props", F.inline(F.array_compact(F.array(*anchor_structs)))
        )


def extend_anchor_model(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    snapshot_date: date = GRAPH_DAY,
) -> DataFrame:
    """Add an attribute table for each undeclared node property and return the tables' rows.

    Values are stored as raw strings, and empty ones are skipped. Nodes without a valid id are
    quarantined. A reload overwrites only this snapshot, including for properties no longer present.
    """
    extension = ModelExtension(Warehouse(resolve_output_folder(spark, output_root)))
    extension.load(read_table(spark, data_dir, "graph_nodes"), snapshot_date)
    return extension.read(snapshot_date)


def _undeclared_properties(declared: list[str]) -> Column:
    return F.map_filter(
        "props", lambda name, value: ~name.isin(declared) & (value != "")
    )
