"""Test sequence packing against whole-document tokenization and naive best-fit bin packing."""

import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_text, encode_text
from tests.support import assert_same_rows, collect_rows, sample_dir
from trendmart.llm.jobs import PACKING_TOKENIZER, best_fit_packing
from trendmart.llm.packing import ID_TYPE, OpenBins, assemble_sequences, pack_documents
from trendmart.sources.tables import read_table


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        token_ids = np.array([*encode_text(PACKING_TOKENIZER, text), 0], ID_TYPE)
        for piece_idx, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, piece_idx, start, len(chunk), chunk.tobytes()


def validate_sequence_lengths(pieces):
    seq_lengths = defaultdict(int)
    for _, _, _, length, _, sequence_id, offset in sorted(
        pieces, key=lambda piece: piece[5:]
    ):
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length
    return list(seq_lengths.values())


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_bitset_placement_matches_naive_best_fit(sizes, max_open_bins):
    bins, bin_loads = OpenBins(20, max_open_bins), {}
    for size in sizes:
        bin_id, offset = bins.place(size)
        assert offset == max(
            (load for load in bin_loads.values() if load + size <= 20), default=0
        )
        assert bin_loads.pop(bin_id, 0) == offset
        if offset + size < 20:
            if len(bin_loads) == max_open_bins:
                del bin_loads[max(reversed(bin_loads), key=bin_loads.get)]
            bin_loads[bin_id] = offset + size


@pytest.mark.parametrize("shuffled", [False, True])
def test_packs_edge_case_and_long_documents_without_truncation(spark, shuffled):
    rows = [
        *EDGE_CASE_ROWS,
        (0, generate_text(0, 30_000)),
        (1, "a " * 63),
        (2, "a " * 64),
    ]
    rows += [(n, generate_text(n, n % 40)) for n in range(3, 200)]
    docs = documents(spark, rows)
    packed = pack_documents(
        docs.repartition(3) if shuffled else docs, PACKING_TOKENIZER, 64, 0, 4
    )
    pieces = collect_rows(packed)
    assert_same_rows([piece[:5] for piece in pieces], expected_pieces(rows, 64))
    assert max(validate_sequence_lengths(pieces)) == 64

    sequences = {row[0]: row[1:] for row in collect_rows(assemble_sequences(packed))}
    for doc_id, _, _, length, token_ids, sequence_id, offset in pieces:
        sequence_token_ids, doc_ids, offsets = sequences[sequence_id]
        assert sequence_token_ids[4 * offset : 4 * (offset + length)] == token_ids
        assert doc_ids[offsets.index(offset)] == doc_id


def test_sequence_count_is_near_optimal_on_sample_data(spark):
    data_dir = sample_dir("sf0.01")
    rows = collect_rows(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    pieces = collect_rows(best_fit_packing(spark, data_dir))
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(rows, 2048)
    ]
    assert_same_rows([piece[:5] for piece in pieces], expected)
    lengths = validate_sequence_lengths(pieces)
    assert max(lengths) <= 2048 and len(lengths) <= 1.005 * math.ceil(
        sum(lengths) / 2048
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_null_or_empty_text(spark, rows):
    pieces = collect_rows(pack_documents(documents(spark, rows), PACKING_TOKENIZER))
    assert_same_rows([piece[:5] for piece in pieces], expected_pieces(rows, 2048))
