"""Test the pipeline end to end on a synthetic corpus that exercises all five stages."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_text, encode_text
from tests.support import create_df, collect_rows
from trendmart.llm.jobs import PACKING_TOKENIZER
from trendmart.llm.packing import ID_TYPE

QUESTION = generate_text(1000, 15)
CLEAN_DOCS = {n: generate_text(n, 200 + 10 * n) for n in range(60)}
SPAM_DOCS = {n: f"{generate_text(n, 1).upper()}!! " * n for n in range(100, 160)}
INJECTED_DOCS = {
    200: CLEAN_DOCS[1],
    201: CLEAN_DOCS[59] + " more",
    202: f"{generate_text(202, 200)} {QUESTION}",
    203: f"{generate_text(203, 200)} someone@example.org",
}


def write_inputs(spark, input_dir, rows):
    labels = [*((n, 1) for n in range(50)), *((n, 0) for n in range(100, 150))]
    tables = {
        "documents": documents(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "labels": create_df(spark, labels, "doc_id bigint, quality int"),
        "benchmark": create_df(spark, [(1, QUESTION)], "item_id bigint, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(str(input_dir / f"{name}.parquet"))
    return tables["documents"]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    docs = write_inputs(
        spark, tmp_path, (CLEAN_DOCS | SPAM_DOCS | INJECTED_DOCS).items()
    )
    pieces = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    injected_ids = [
        {n for (n,) in collect_rows(df.select("doc_id"))} ^ CLEAN_DOCS.keys()
        for df in stage_dfs
    ]
    assert injected_ids == [{200, 201, 202, 203}, {202, 203}, {203}, {203}]
    assert stage_dfs[-1].filter(F.col("n_chars") != F.length("text")).isEmpty()

    tokens_by_doc = {}
    for doc_id, _, token_ids in sorted(
        collect_rows(pieces.select("doc_id", "piece", "ids"))
    ):
        tokens_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(token_ids, ID_TYPE).tolist()
        )
    texts = CLEAN_DOCS | {203: f"{generate_text(203, 200)} [EMAIL]"}
    assert tokens_by_doc == {
        n: [*encode_text(PACKING_TOKENIZER, text), 0] for n, text in texts.items()
    }


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_each_stage_handles_edge_cases_and_empty_input(spark, tmp_path, rows):
    docs = write_inputs(spark, tmp_path, rows)
    counts = [
        len(collect_rows(stage(spark, docs, str(tmp_path))))
        for _, stage in corpus_pipeline.STAGES
    ]
    # Deduplication keeps one of the three blank texts and one of the two duplicate rows.
    assert counts == ([11, 8, 11, 11, 11] if rows else [0] * 5)
