"""Run a pretrained tokenizer in Spark tasks."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from trendmart.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
    iter_text_blocks,
)
from trendmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

_BLOCK_BYTES = 1 << 20
_WORDS_PER_CALL = 4096
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# Maximum number of characters the split patterns look ahead to find a boundary, as in 'll.
_LOOKAHEAD = 3
# Precomposed Latin and Cyrillic letters, which normalize independently of adjacent characters.
_LETTERS = [
    chr(code) for code in (*range(0x180), *range(0x400, 0x460)) if chr(code).isalpha()
]
_PROBE_TEXT = "It's a  Naïve 12.5% \n\ttest, they'll say.\nЁж said: no!\n\n"
_UNSUPPORTED_MESSAGE = "The tokenizer does not encode words independently"


def broadcast_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Validate and broadcast a ``tokenizers`` JSON file, whose size is bounded by its vocabulary.

    Relative paths are resolved against ``TOKENIZER_DIR``. The tokenizer must end a token wherever
    a space or punctuation follows a word, as byte-level and word-level BPE do.
    """
    tokenizer_json = Path(
        os.environ.get("TOKENIZER_DIR", ""), tokenizer_file
    ).read_text(encoding="utf-8")
    Encoder(tokenizer_json).verify()
    return spark.sparkContext.broadcast(tokenizer_json)


class Encoder:
    """A tokenizer wrapper that does not truncate, pad or add special tokens.

    Each batch is split into words, and each distinct word is encoded once. This produces the same
    token ids as encoding the full texts directly and is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if self._tokenizer.pre_tokenizer is None:
            raise ValueError(_UNSUPPORTED_MESSAGE)
        # Map each letter, and a leading space, to its representation inside a pre-token.
        pre_tokens_by_letter = {
            letter: self._pre_tokens(f"a{letter}a") for letter in _LETTERS
        }
        char_map = {
            letter: tokens[0][1:-1]
            for letter, tokens in pre_tokens_by_letter.items()
            if len(tokens) == 1
        }
        self._plain_letters = "".join(char_map)
        self._spelling = str.maketrans(
            char_map | {" ": self._pre_tokens("a a")[-1][:-1]}
        )

    @property
    def reach(self) -> int:
        """Maximum distance in characters at which splitting a text affects pre-token boundaries."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            max((len(token.content) for token in added_tokens), default=0) + _LOOKAHEAD
        )

    def verify(self) -> None:
        """Raise ``ValueError`` if per-word and full-text encoding differ on an edge-case text."""
        ((_, token_ids, _),) = self.encode(pa.record_batch({"text": [_PROBE_TEXT]}))
        if [token_ids.tolist()] != self._encode_any([_PROBE_TEXT]):
            raise ValueError(_UNSUPPORTED_MESSAGE)

    def count(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the token count of each ``text``."""
        vocabulary, blocks = _dictionary_encode_words(batch)
        _, tokens_per_word = self._encode_words(vocabulary)
        return np.concatenate(
            [
                run_sums(tokens_per_word[word_ids], n_words)
                for _, word_ids, n_words in blocks
            ]
        )

    def encode(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield consecutive blocks of rows with their flat token ids and per-row token counts."""
        vocabulary, blocks = _dictionary_encode_words(batch)
        token_ids, tokens_per_word = self._encode_words(vocabulary)
        token_offsets = lengths_to_offsets(tokens_per_word)
        for block, word_ids, n_words in blocks:
            lengths = tokens_per_word[word_ids]
            yield block, token_ids[
                concat_ranges(token_offsets[word_ids], lengths)
            ], run_sums(lengths, n_words)

    def boundaries(self, text: str) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the character and token offsets of pre-token boundaries, and the token count.

        BPE merges never cross these boundaries.
        """
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        starts, ends = np.array(encoding.offsets, np.int64).reshape(-1, 2).T
        is_boundary = (np.diff(encoding.word_ids) != 0) & (starts[1:] >= ends[:-1])
        token_offsets = np.flatnonzero(is_boundary) + 1
        return starts[token_offsets], token_offsets, len(encoding)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids in word order and the token count of each word."""
        pattern = f"^ ?[{self._plain_letters}]+$"
        is_plain = pc.match_substring_regex(words, pattern).to_numpy(
            zero_copy_only=False
        )
        chunks = []
        for mask, encode in (
            (~is_plain, self._encode_any),
            (is_plain, self._encode_plain),
        ):
            selected_words = words.filter(mask)
            for start in range(0, len(selected_words), _WORDS_PER_CALL):
                word_batch = (
                    selected_words.slice(start, _WORDS_PER_CALL)
                    .to_numpy(zero_copy_only=False)
                    .tolist()
                )
                chunks.append(pa.array(encode(word_batch), _TOKEN_IDS_TYPE))
        original_order = np.argsort(np.argsort(is_plain, kind="stable"), kind="stable")
        token_ids = (
            pa.chunked_array(chunks, _TOKEN_IDS_TYPE)
            .combine_chunks()
            .take(original_order)
        )
        return token_ids.flatten().to_numpy(), token_ids.value_lengths().to_numpy()

    def _encode_any(self, words: list[str]) -> list[list[int]]:
        return [
            self._tokenizer.encode(word, add_special_tokens=False).ids for word in words
        ]

    def _encode_plain(self, words: list[str]) -> list[list[int]]:
        """Encode plain-letter words directly with the model, since each is a single pre-token."""
        tokenize = self._tokenizer.model.tokenize
        pre_tokens = "\n".join(words).translate(self._spelling).split("\n")
        return [[token.id for token in tokenize(pre_token)] for pre_token in pre_tokens]

    def _pre_tokens(self, text: str) -> list[str]:
        if self._tokenizer.normalizer is not None:
            text = self._tokenizer.normalizer.normalize_str(text)
        return [
            pre_token
            for pre_token, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]


def _dictionary_encode_words(batch: pa.RecordBatch) -> tuple[pa.Array, list[tuple]]:
    """Return the batch's vocabulary and a (rows, word ids, words per row) tuple for each block."""
    blocks = list(iter_text_blocks([batch], _BLOCK_BYTES))
    words_by_block, word_counts = zip(
        *(_split_into_words(block["text"]) for block in blocks)
    )
    dict_array = pa.chunked_array(words_by_block).dictionary_encode().combine_chunks()
    word_ids = np.split(
        dict_array.indices.to_numpy(),
        np.cumsum([len(words) for words in words_by_block])[:-1],
    )
    return dict_array.dictionary.cast(pa.string()), list(
        zip(blocks, word_ids, word_counts)
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts only at guaranteed pre-token boundaries, keeping whitespace runs intact.

    Splits occur between a visible character and a space or newline, between an ASCII letter and a
    period or comma, and between a single newline and an ASCII letter.
    """
    data, offsets = get_bytes_and_offsets(texts)
    is_visible = data - ord("!") <= ord("~") - ord("!")
    is_letter = (data | 0x20) - ord("a") < 26
    # Two-byte UTF-8 characters from U+00C0 onward are never whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_newline = data == ord("\n")
    is_period_or_comma = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_newline | (data == ord(" ")))[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_period_or_comma[1:]
    is_boundary[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_letter[2:]
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, word_offsets), np.diff(
        np.searchsorted(word_offsets, offsets)
    )
