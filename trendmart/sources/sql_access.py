"""SQL access to the warehouse, using qualified table names such as ``anchor_model.Lives``."""

from pyspark.sql import DataFrame

from trendmart.storage import StoragePath
from trendmart.sources.warehouse import Warehouse

NAMESPACES = ("anchor_model", "data_mart")
_OWNER_COMMENT = "Registered by trendmart"


def list_published_tables(warehouse: Warehouse, load: object) -> list[str]:
    """List the anchor and mart tables containing ``load``; raise ``FileNotFoundError`` if none."""
    all_tables = [
        table for namespace in NAMESPACES for table in warehouse.tables(namespace)
    ]
    tables = [table for table in all_tables if warehouse.has_load(table, load)]
    if not tables:
        raise FileNotFoundError(
            f"Load {load} is missing from the warehouse at {warehouse.root}"
        )
    return tables


def register_tables(warehouse: Warehouse, load: object) -> None:
    """Register a load's tables in the session catalog, replacing any previously registered load.

    The entries are external tables, so dropping them deletes no files. Tables not registered by
    trendmart are left untouched, and a name conflict with one of them raises an error.
    """
    spark = warehouse.spark
    tables = list_published_tables(warehouse, load)
    for namespace in NAMESPACES:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
        for entry in (
            spark.sql(f"SHOW TABLES IN {namespace}").filter("NOT isTemporary").collect()
        ):
            name = f"{namespace}.{entry.tableName}"
            if spark.catalog.getTable(name).description == _OWNER_COMMENT:
                spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})
    for table in tables:
        # Use an absolute path: the catalog resolves relative paths against its own directory.
        folder = str(warehouse.location(table, load).absolute())
        schema = warehouse.schema(table)
        spark.catalog.createTable(
            table, folder, "parquet", schema, _OWNER_COMMENT, recursiveFileLookup="true"
        )


def run_sql(
    warehouse: Warehouse, load: object, query: str, parameters: dict | None = None
) -> DataFrame:
    """Run a Spark SQL query, given as text or a ``.sql`` file path, against one warehouse load.

    ``parameters`` are bound to named parameter markers such as ``:as_of``; their values are never
    interpolated into the query text.
    """
    if query.endswith(".sql") and "\n" not in query:
        query = StoragePath(warehouse.spark, query).require("The SQL file").read_text()
    register_tables(warehouse, load)
    return warehouse.spark.sql(query, args=parameters)
