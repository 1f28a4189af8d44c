"""Test repeat removal against brute-force window counts, and suffix sorting against sorted()."""

import hashlib
import random
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, collect_rows, sample_dir
from trendmart.llm.anchors import iter_anchored_runs
from trendmart.llm.deep_shallow import sort_suffixes
from trendmart.llm.jobs import repeated_passages
from trendmart.llm.repeats import remove_repeats
from trendmart.sources.tables import read_table

PASSAGE = generate_text(1, 200)


def brute_force_remove_repeats(rows, window):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        t[i : i + window] for _, t in texts for i in range(len(t) - window + 1)
    )
    for doc_id, text in texts:
        repeat_mask = np.zeros(len(text), bool)
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                repeat_mask[i : i + window] = True
        bounds = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).tolist()
        deduped = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        yield doc_id, len(text), tuple(zip(bounds[::2], bounds[1::2])), deduped


def assert_matches_brute_force(spark, rows, window, **options):
    result = collect_rows(remove_repeats(documents(spark, rows), window, **options))
    actual = [
        (*row[:2], tuple(tuple(span.values()) for span in row[2]), row[3])
        for row in result
    ]
    assert_same_rows(actual, brute_force_remove_repeats(rows, window))


SUFFIXES = st.lists(st.sampled_from([b"a" * 9, b"a", b"b", b"\0", b"\xff"])).map(
    b"".join
)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(SUFFIXES, min_size=1, max_size=30), min_size=1, max_size=3))
def test_deep_shallow_sort_returns_suffix_and_lcp_arrays(buckets):
    suffixes = sum(buckets, [])
    order, lcp = sort_suffixes(suffixes, np.array(list(map(len, buckets))), 8)
    expected = sum(map(sorted, buckets), [])
    assert sorted(order) == list(range(len(suffixes)))
    assert [suffixes[i] for i in order] == expected
    assert lcp[1:].tolist() == [len(commonprefix(pair)) for pair in pairwise(expected)]


@pytest.mark.parametrize("window, bucket_rows", [(12, 16_384), (17, 3), (4, 50)])
def test_small_alphabet_texts_match_brute_force(spark, window, bucket_rows):
    rng = random.Random(window)
    alphabet = (
        ["a", "b", "é", "\0", "abababab", "aaaaaaaaa"] if window > 4 else "abcdefghi"
    )
    rows = [(n, "".join(rng.choices(alphabet, k=n))) for n in range(120)]
    assert_matches_brute_force(
        spark, [*EDGE_CASE_ROWS, *rows], window, bucket_rows=bucket_rows
    )


@pytest.mark.parametrize("bucket_rows", [16_384, 4])
def test_removes_duplicates_shared_passages_and_periodic_text(
    spark, at_scale, bucket_rows
):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (
                n,
                f"{generate_text(n, n)}{PASSAGE[n : 700 - n]}{generate_text(n + 500, 90)}",
            )
            for n in range(2, 40)
        ),
        *[(40, generate_text(40, 150)), (None, generate_text(41, 150))] * 2,
        *[(0, generate_text(56, 150)), (None, generate_text(56, 150))] * 30,
        *(
            (n, f"{n}{generate_text(42, 200)[: 399 + n // 44]}{n % 2}")
            for n in range(42, 46)
        ),
        (46, PASSAGE[:200]),
        (47, PASSAGE[200:500]),
        *((n, chr(n) * (350 + n)) for n in range(49, 53)),
        (53, f"start {'spam ' * 20_000} middle {generate_text(53, 20) * 50} end"),
        (
            54,
            f"{generate_text(54, 100)} {generate_text(55, 30_000)} {generate_text(54, 100)}",
        ),
    ]
    assert_matches_brute_force(spark, rows, 400, bucket_rows=bucket_rows)


def test_short_period_repeats_do_not_inflate_anchor_count():
    # Synthetic spam that repeats each word 30 times.
    text = "".join(
        f"{word} " * 30 for word in generate_text(1, 500).split() if len(word) > 2
    ).encode()
    runs = iter_anchored_runs(
        np.frombuffer(text, np.uint8), np.array([0, len(text)]), 400
    )
    assert sum(len(batch["anchor"]) for batch in runs) < len(text) / 100


def test_repeated_passages_matches_brute_force_on_sample_data(spark):
    data_dir = sample_dir("sf0.001")
    rows = collect_rows(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force_remove_repeats(rows, 400)
    ]
    assert_same_rows(repeated_passages(spark, data_dir), expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=len)
def test_handles_empty_input_and_null_text(spark, rows):
    assert_matches_brute_force(spark, rows, 400)
