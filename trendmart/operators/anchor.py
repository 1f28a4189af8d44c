"""Anchor modelling: one narrow table per identity, attribute and relationship.

Terminology follows Rönnbäck et al., "Anchor modeling", Data & Knowledge Engineering 69(12),
2010. Tables are multisets: this module neither deduplicates rows nor checks the referential
integrity of ties.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.functions.columns import as_text, encode
from trendmart.functions.times import to_load_timestamp
from trendmart.model import MODEL, Model, Table
from trendmart.operators.frames import union_all
from trendmart.operators.skew import many_to_many_join

LOAD_DATE = "load_date"


def project_table(df: DataFrame, table: Table, carry: Sequence[str] = ()) -> DataFrame:
    """Select a table's columns from its dataset, encoding labels and applying column renames."""
    codes = {
        field.column: field.codes for field in table.dataset.fields_of_kind("code")
    }
    columns = [
        (encode(name, codes[name]) if name in codes else F.col(name)).alias(
            table.rename.get(name, name)
        )
        for name in table.columns
    ]
    return df.select(*columns, *carry)


def resolve_natural_key(
    pairs: DataFrame, attribute_df: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Replace the natural key in ``pairs`` with the id of every exact match in ``attribute_df``.

    The join key is the set of columns common to both DataFrames. ``carry`` columns must also match
    and are retained. This converts ``(trend_id, text)`` listings to ``(trend_id, request_id)``
    ties, where popular texts are hot keys.
    """
    join_keys = [name for name in pairs.columns if name in attribute_df.columns]
    non_key_columns = [
        name for name in pairs.columns + attribute_df.columns if name not in join_keys
    ]
    return many_to_many_join(attribute_df, pairs, join_keys).select(
        *non_key_columns, *carry
    )


def source_datasets(table_names: Iterable[str], model: Model = MODEL) -> list[str]:
    """Return the names of the source datasets for the given tables."""
    specs = [model.tables[name] for name in table_names]
    specs += [model.tables[spec.through] for spec in specs if spec.through]
    return list(dict.fromkeys(spec.dataset.name for spec in specs))


def decompose(
    datasets: Mapping[str, DataFrame],
    table_names: Iterable[str],
    model: Model = MODEL,
    carry: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Build the named tables from accepted dataset rows.

    ``carry`` lists the columns that identify a snapshot when several are decomposed at once.
    """

    def build_table(name: str) -> DataFrame:
        table = model.tables[name]
        df = project_table(datasets[table.dataset.name], table, carry)
        return (
            resolve_natural_key(df, build_table(table.through), carry)
            if table.through
            else df
        )

    return {name: build_table(name) for name in table_names}


def add_load_date(df: DataFrame, load_time: datetime) -> DataFrame:
    """Add a ``load_date`` column derived from ``load_time``."""
    return df.withColumn(LOAD_DATE, to_load_timestamp(load_time))


def to_long_format(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables with different schemas as ``table_name, id, other_id, value, load_date`` rows.

    Each table must already have a ``load_date`` column.
    """

    def reshape(name: str, df: DataFrame) -> DataFrame:
        id_field, *other_fields = df.drop(LOAD_DATE).schema
        other_id = F.lit(None).cast("bigint")
        value = F.lit(None).cast("string")
        for field in other_fields:
            if field.dataType == id_field.dataType:
                other_id = F.col(field.name)
            else:
                value = as_text(field.name, field.dataType)
        return df.select(
            F.lit(name).alias("table_name"),
            F.col(id_field.name).alias("id"),
            other_id.alias("other_id"),
            value.alias("value"),
            LOAD_DATE,
        )

    return union_all(reshape(name, df) for name, df in tables.items())
