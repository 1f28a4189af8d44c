"""Test SimHash clustering against reference fingerprints and an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import assert_same_rows, create_df, collect_rows, sample_dir
from trendmart.llm.golay import NO_KEY, fuzzy_keys
from trendmart.llm.jobs import simhash_near_duplicates
from trendmart.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_spanning_edges,
)
from trendmart.sources.tables import read_table

MASK_64 = (1 << 64) - 1
ROWS = [
    *EDGE_CASE_ROWS,
    (0, generate_text(0, 70_000)),
    *((n, generate_text(n, 30)) for n in range(1, 40)),
    *(
        (n, f"{generate_text(n % 3, 400)} {generate_text(n, n % 5)}")
        for n in range(40, 100)
    ),
    *((n, generate_text(1, 30).upper().replace(" ", "\n ")) for n in range(100, 160)),
]


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = split_words(text)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def find_close_pairs(hashes, distance=4):
    return [
        (a, b)
        for a, b in combinations(hashes, 2)
        if ((a ^ b) & MASK_64).bit_count() <= distance
    ]


def expected_components(rows):
    doc_hashes = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    hashes = {bits for _, bits in doc_hashes}
    components = reference_connected_components(hashes, find_close_pairs(hashes))
    with_ids = [(doc_id, bits) for doc_id, bits in doc_hashes if doc_id is not None]
    return [
        (
            doc_id,
            bits,
            min(
                (n for n, other in with_ids if other in components[bits]), default=None
            ),
        )
        for doc_id, bits in doc_hashes
    ]


def test_words_within_hamming_distance_two_share_a_fuzzy_key():
    # The Golay code is linear, so testing one word for each of the 2,048 syndromes is exhaustive.
    words = np.arange(2048)
    keys = fuzzy_keys(words)
    assert set((keys != NO_KEY).sum(axis=1)) == {1, 6}
    for mask_a, mask_b in combinations([0, *(1 << np.arange(23))], 2):
        matches = keys[:, :, None] == fuzzy_keys(words ^ mask_a ^ mask_b)[:, None, :]
        assert (matches & (keys != NO_KEY)[:, :, None]).any(axis=(1, 2)).all()


@pytest.mark.parametrize("distance, bucket_rows", [(4, 32_768), (4, 16), (2, 32_768)])
def test_spanning_edges_give_same_components_as_all_pairs(spark, distance, bucket_rows):
    rng = random.Random(distance)

    def flip_bits(bits, n_flips):
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))

    centres = [rng.getrandbits(64) for _ in range(500)]
    hashes = {*centres, *(flip_bits(bits, rng.randint(2, 5)) for bits in centres)}
    hashes = set(map(signed, hashes | {flip_bits(centres[0], 3) for _ in range(300)}))
    fingerprints_df = create_df(
        spark, [(bits,) for bits in hashes], "fingerprint bigint"
    )
    edges = collect_rows(find_spanning_edges(fingerprints_df, distance, bucket_rows))
    assert reference_connected_components(
        hashes, edges
    ) == reference_connected_components(hashes, find_close_pairs(hashes, distance))


def test_dense_component_yields_far_fewer_edges_than_pairs(spark):
    hashes = range(2048)
    fingerprints_df = create_df(
        spark, [(bits,) for bits in hashes], "fingerprint bigint"
    )
    edges = collect_rows(find_spanning_edges(fingerprints_df, 4, 32_768))
    assert len(
        reference_connected_components(hashes, [edge[::-1] for edge in edges])[0]
    ) == len(hashes)
    assert len(edges) < 40 * len(hashes)


def test_clusters_edge_case_long_and_duplicate_documents(spark, at_scale):
    expected = [
        (doc_id, signed(bits), component_id)
        for doc_id, bits, component_id in expected_components(ROWS)
    ]
    assert_same_rows(find_near_duplicates(documents(spark, ROWS)), expected)


def test_deduplication_keeps_one_row_per_component_and_preserves_schema(spark):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_near_duplicates(docs_df)
    expected = {
        row
        for row, result in zip(ROWS, expected_components(ROWS))
        if result[0] == result[2]
    }
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)


def test_simhash_near_duplicates_matches_reference_on_sample_data(spark):
    data_dir = sample_dir("sf0.001")
    rows = collect_rows(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in expected_components(rows)
    ]
    assert_same_rows(simhash_near_duplicates(spark, data_dir), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_near_duplicates(documents(spark, []))) == []
