"""Test SQL-expressible reports against their reference queries in DuckDB."""

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.texts import EDGE_CASE_ROWS, generate_text
from tests.support import create_arrow_table, assert_same_rows, sample_dir
from trendmart.definitions import definition
from trendmart.llm.jobs import benchmark_contamination, repeated_passages

SCHEMAS = {
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
}
PASSAGE = generate_text(1, 100)
# Synthetic documents that quote benchmark items and each other.
EDGE_CASE_TABLES = {
    "documents": [
        *EDGE_CASE_ROWS,
        *[(1, PASSAGE)] * 2,
        (2, f"{generate_text(2, 50)} é{PASSAGE}é {generate_text(3, 50)} ©{PASSAGE}è"),
        (3, PASSAGE.upper()),
        (None, "😀" * 101),
    ],
    "benchmark": [
        (9, PASSAGE),
        (10, PASSAGE[:150]),
        (2, "ONE"),
        (None, "no id"),
        (3, None),
    ],
}


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, tmp_path):
    if request.param == "sample":
        return sample_dir("sf0.01")
    for name, schema in SCHEMAS.items():
        rows = EDGE_CASE_TABLES[name] if request.param == "odd" else []
        pq.write_table(create_arrow_table(rows, schema), tmp_path / f"{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("job", [benchmark_contamination, repeated_passages])
def test_report_matches_sql_definition(spark, data_dir, job):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(definition(job.__name__)).to_arrow_table()
    actual = job(spark, data_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
