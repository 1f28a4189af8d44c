"""Test chunked and per-word token counts against whole-text encoding."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_text, encode_text
from tests.support import assert_same_rows, collect_rows, sample_dir
from trendmart.llm.jobs import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    document_token_counts,
)
from trendmart.llm.token_counts import count_tokens
from trendmart.llm.tokenizing import Encoder, broadcast_tokenizer
from trendmart.sources.tables import read_table

# Synthetic fragments whose token boundaries depend on the adjacent text.
FRAGMENTS = [
    *" \n\t  'al1.<|é́İΣ😀中,ßЁSŉ",
    *("  ", "'ll", "'re", " the", "word", "<|endoftext|>", "<|endo", "12345"),
]
parametrize_tokenizers = pytest.mark.parametrize(
    "file", [COUNTING_TOKENIZER, PACKING_TOKENIZER]
)


def expected_counts(rows, file):
    return [
        (id_, len((text or "").encode()), len(encode_text(file, text)))
        for id_, text in rows
    ]


@parametrize_tokenizers
def test_per_word_encoding_matches_whole_text_encoding(spark, file):
    encoder = Encoder(broadcast_tokenizer(spark, file).value)

    @settings(deadline=None, max_examples=200)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
        )
    )
    def check_encoding(texts):
        ((_, ids, counts),) = encoder.encode(pa.record_batch({"text": texts}))
        expected = [encode_text(file, text) for text in texts]
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    check_encoding()


@parametrize_tokenizers
def test_chunked_token_counts_are_exact(spark, file):
    rng = random.Random(1)
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "".join(rng.choices(FRAGMENTS, k=n))) for n in range(300)),
    ]
    counts_df = count_tokens(
        documents(spark, rows), file, chunk_chars=61, overlap_chars=50
    )
    assert_same_rows(counts_df, expected_counts(rows, file))


def test_chunk_overlap_expands_until_it_contains_a_boundary(spark):
    rows = [
        (1, f"{generate_text(1, 2000)} {'ab' * 300} {generate_text(2, 2000)}"),
        (2, f"{generate_text(3, 50)}{' ' * 3000}{generate_text(4, 50)}"),
        (3, "x" * 9000),
    ]
    counts_df = count_tokens(documents(spark, rows), COUNTING_TOKENIZER, 100, 64)
    assert_same_rows(counts_df, expected_counts(rows, COUNTING_TOKENIZER))


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, generate_text(1, 60_000))]], ids=len
)
def test_default_chunking_handles_empty_null_and_long_input(spark, rows):
    counts_df = count_tokens(documents(spark, rows), COUNTING_TOKENIZER)
    assert_same_rows(counts_df, expected_counts(rows, COUNTING_TOKENIZER))


def test_document_token_counts_flags_long_documents(spark):
    data_dir = sample_dir("sf0.001")
    rows = collect_rows(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (*row, row[2] > 1024) for row in expected_counts(rows, COUNTING_TOKENIZER)
    ]
    assert_same_rows(document_token_counts(spark, data_dir), expected)


def test_rejects_tokenizer_that_merges_across_spaces(spark, tmp_path):
    file = str(tmp_path / "unsplit.json")
    Tokenizer(models.BPE({"s": 0, " ": 1, "s ": 2}, [("s", " ")])).save(file)
    with pytest.raises(ValueError, match="independently"):
        broadcast_tokenizer(spark, file)
