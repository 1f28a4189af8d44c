"""Test skew handling when duplicates of one row make up a third of the corpus.

The duplicates must be distributed across partitions and still produce the correct result.
"""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import generate_text
from tests.support import create_df, collect_rows
from trendmart.llm.decontamination import detect_contamination
from trendmart.llm.pii import personal_data, redact
from trendmart.llm.repeats import remove_repeats
from trendmart.scratch import materialize

QUESTION = generate_text(0, 70)
# Synthetic row with a null id, containing a benchmark item and an email address.
HOT_ROW = (None, f"{QUESTION} someone@example.org")
OTHER_ROWS = [(n, f"{generate_text(n, 20)} {n}") for n in range(1, 601)]
HOT_ROW_COPIES = 300
START, END = len(QUESTION) + 1, len(HOT_ROW[1])


def quoted(docs):
    items = create_df(docs.sparkSession, [(1, QUESTION)], "item_id bigint, text string")
    return detect_contamination(docs, items)


EXPECTED = {
    quoted: (None, 73, 70, [{"start": 0, "end": 70}], ["1"]),
    personal_data: (None, [{"kind": "email", "start": START, "end": END}]),
    redact: (None, f"{QUESTION} [EMAIL]"),
    remove_repeats: (None, END, [{"start": 0, "end": END}], b""),
}


@pytest.mark.parametrize("operator", EXPECTED)
def test_hot_row_is_distributed_across_partitions(spark, at_scale, operator):
    docs = create_df(
        spark, [*OTHER_ROWS, *[HOT_ROW] * HOT_ROW_COPIES], "doc_id bigint, text string"
    )
    rows = collect_rows(
        operator(materialize(docs)).withColumn("task", F.spark_partition_id())
    )
    hot_rows = [row for row in rows if row[0] is None]
    assert len(rows) == len(OTHER_ROWS) + HOT_ROW_COPIES
    assert [row[:-1] for row in hot_rows] == [EXPECTED[operator]] * HOT_ROW_COPIES
    assert max(Counter(row[-1] for row in hot_rows).values()) < HOT_ROW_COPIES / 2
