"""Test the prefix-filtered join against a brute-force n-gram search."""

import hashlib
import random
from collections import defaultdict
from itertools import groupby

import pytest

from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import assert_same_rows, create_df, collect_rows, sample_dir
from trendmart.llm.decontamination import (
    BROADCAST_BYTES,
    detect_contamination,
    drop_contaminated,
)
from trendmart.llm.jobs import benchmark_contamination
from trendmart.scratch import materialize
from trendmart.sources.tables import read_tables

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
QUESTION = generate_text(1, 30)


def random_two_word_vocab_text(seed, n_words):
    return " ".join(random.Random(seed).choices("ab", k=n_words))


def part(start, end):
    return " ".join(QUESTION.split()[start:end])


# Synthetic benchmark items and documents that quote them.
BENCHMARK_ITEMS = [
    *[(1, QUESTION)] * 2,
    (10, part(5, 20)),
    (2, part(6, 17)),
    (3, "Short, item!"),
    (4, "solitary"),
    (5, "École"),
    (6, None),
    (7, "?!"),
    (8, random_two_word_vocab_text(0, 25)),
    (None, "nameless item"),
]
DOCS = [
    *EDGE_CASE_ROWS,
    *[(1, f"{generate_text(2, 9)} {QUESTION.upper()}")] * 2,
    (2, part(0, 9)),
    (3, part(20, 30).replace(" ", "_-\n")),
    (4, f"{part(0, 10)} {part(19, 29)} gap {part(3, 14)}"),
    (5, "short item short short item solitary"),
    (6, "école, ÉCOLE and a nameless item"),
    (None, "solitary"),
    (7, f"{QUESTION} {generate_text(3, 100)} " * 1500),
    *((n, random_two_word_vocab_text(n, n)) for n in range(8, 90)),
]


def benchmark(spark, items):
    return create_df(spark, items, "item_id bigint, text string")


def brute_force_contamination(docs, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text, WORD_PATTERN)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    for doc_id, text in docs:
        words, matched_ids = split_words(text, WORD_PATTERN), set()
        is_hit = [False] * len(words)
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    is_hit[start : start + length] = [True] * length
                    matched_ids |= item_ids
        runs = [
            list(run)
            for hit, run in groupby(range(len(words)), is_hit.__getitem__)
            if hit
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield doc_id, len(words), sum(is_hit), spans, sorted(
            map(str, matched_ids - {None})
        )


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 0])
def test_broadcast_and_shuffle_joins_match_brute_force(
    spark, at_scale, sql_only, broadcast_bytes
):
    docs = documents(spark, DOCS)
    items = benchmark(spark, BENCHMARK_ITEMS)
    actual = materialize(detect_contamination(docs, items, 10, broadcast_bytes))
    assert sorted(collect_rows(actual), key=repr) == sorted(
        brute_force_contamination(DOCS, BENCHMARK_ITEMS), key=repr
    )


@pytest.mark.parametrize(
    "docs, items",
    [([], BENCHMARK_ITEMS), (EDGE_CASE_ROWS, [])],
    ids=["docs", "benchmark"],
)
def test_handles_empty_documents_or_benchmark(spark, docs, items):
    actual = detect_contamination(documents(spark, docs), benchmark(spark, items))
    assert sorted(collect_rows(actual), key=repr) == sorted(
        brute_force_contamination(docs, items), key=repr
    )


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    docs = [
        (code, f"short{chr(code)}item") for code in [*range(0x180), 0x2028, 0x1F600]
    ]
    actual = detect_contamination(
        documents(spark, docs), benchmark(spark, BENCHMARK_ITEMS)
    )
    assert sorted(collect_rows(actual), key=repr) == sorted(
        brute_force_contamination(docs, BENCHMARK_ITEMS), key=repr
    )


def test_only_contaminated_rows_are_dropped(spark):
    docs = documents(spark, DOCS)
    clean_df = drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS))
    expected = [
        row
        for row, result in zip(DOCS, brute_force_contamination(DOCS, BENCHMARK_ITEMS))
        if not result[2]
    ]
    assert clean_df.dtypes == docs.dtypes
    assert_same_rows(clean_df.select("doc_id", "text"), expected)


def test_report_matches_reference_on_sample_data(spark):
    data_dir = sample_dir("sf0.001")
    docs, items = read_tables(spark, data_dir, "documents", "benchmark")
    expected = [
        (
            doc_id,
            n_words,
            n_hits,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hits > 0,
        )
        for doc_id, n_words, n_hits, _, ids in brute_force_contamination(
            collect_rows(docs["doc_id", "text"]), collect_rows(items)
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_contamination(spark, data_dir), expected)
