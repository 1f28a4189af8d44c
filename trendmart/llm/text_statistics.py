"""Language-agnostic document statistics, vectorized over blocks of documents."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trendmart.llm.batches import (
    get_bytes_and_offsets,
    split_lowercase_words,
    flatten_non_empty,
    lengths_to_run_ids,
    run_lengths,
    run_start_mask,
    run_sums,
    iter_text_blocks,
)
from trendmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Bytes not listed here are classified as symbols.
_BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t\r",
    "newline": b"\n",
    "stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "non_ascii": bytes(range(128, 256)),
}
_SENTENCE_END_BYTES = list(b'.!?"')
_SHORT_WORD, _LONG_WORD, _SHORT_LINE = 3, 15, 30
_BLOCK_BYTES = 1 << 20


def compute_document_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of counts, means and ratios per text. A zero denominator gives zero."""
    block_stats = []
    for block in iter_text_blocks([pa.record_batch({"text": texts})], _BLOCK_BYTES):
        block_texts = block["text"]
        columns = (
            _byte_statistics(block_texts)
            | _word_statistics(block_texts)
            | _line_statistics(block_texts)
        )
        block_stats.append(np.column_stack(list(columns.values())).astype(np.float32))
    return np.concatenate(block_stats)


def _byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = get_bytes_and_offsets(texts)
    n_bytes = np.diff(offsets)
    class_names = ["symbol", *_BYTE_CLASSES]
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values(), 1):
        byte_to_class[list(class_bytes)] = class_id
    bin_idx = np.repeat(np.arange(len(n_bytes)) * len(class_names), n_bytes)
    bin_idx += np.frombuffer(data.tobytes().translate(byte_to_class), np.uint8)
    counts = np.bincount(bin_idx, minlength=len(n_bytes) * len(class_names)).reshape(
        -1, len(class_names)
    )
    return {"bytes": n_bytes} | dict(zip(class_names, _ratio(counts.T, n_bytes)))


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words, n_words = split_lowercase_words(texts)
    lengths = pc.binary_length(words).to_numpy()
    term_keys = _document_term_keys(words, n_words)
    doc_idx, term_freqs = _term_frequencies(term_keys)
    max_term_freq = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_freq, doc_idx, term_freqs)
    total_surprisal = np.bincount(
        doc_idx, term_freqs * np.log(n_words[doc_idx] / term_freqs), len(texts)
    )
    word_totals = {
        "word_length": run_sums(lengths, n_words),
        "short_words": run_sums(lengths <= _SHORT_WORD, n_words),
        "long_words": run_sums(lengths > _LONG_WORD, n_words),
        "echoed_words": run_sums(~run_start_mask(term_keys), n_words),
        "distinct_words": np.bincount(doc_idx, minlength=len(texts)),
        "single_words": np.bincount(doc_idx[term_freqs == 1], minlength=len(texts)),
        "top_word": max_term_freq,
        "relative_entropy": total_surprisal / np.log(np.maximum(n_words, 2)),
    }
    return {"words": n_words} | {
        name: _ratio(totals, n_words) for name, totals in word_totals.items()
    }


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines, n_lines = flatten_non_empty(pc.split_pattern(texts, "\n"))
    data, offsets = get_bytes_and_offsets(lines)
    lengths = np.diff(offsets)
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[
        np.unique(_document_term_keys(lines, n_lines), return_index=True)[1]
    ] = False
    line_metrics = {
        "line_length": lengths,
        "short_lines": lengths < _SHORT_LINE,
        "finished_lines": np.isin(data[offsets[1:] - 1], _SENTENCE_END_BYTES),
        "repeated_lines": is_duplicate,
    }
    duplicate_byte_ratio = _ratio(
        run_sums(lengths * is_duplicate, n_lines), run_sums(lengths, n_lines)
    )
    return {"lines": n_lines, "repeated_bytes": duplicate_byte_ratio} | {
        name: _ratio(run_sums(values, n_lines), n_lines)
        for name, values in line_metrics.items()
    }


def _document_term_keys(terms: pa.Array, terms_per_doc: np.ndarray) -> np.ndarray:
    """Encode each (document, term) pair as an integer key."""
    return (
        lengths_to_run_ids(terms_per_doc) << 32
        | terms.dictionary_encode().indices.to_numpy()
    )


def _term_frequencies(term_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and frequency of each distinct (document, term) key."""
    sorted_keys = np.sort(term_keys)
    is_key_start = run_start_mask(sorted_keys)
    return sorted_keys[is_key_start] >> 32, run_lengths(is_key_start)


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
