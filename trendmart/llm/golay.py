"""Fuzzy matching keys based on the binary Golay code.

The Golay code is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of
its 4,096 codewords. A word's fuzzy keys are the indices of the codewords that it and its one-bit
neighbours decode to, giving either one or six keys. Two words within Hamming distance 2 share a
neighbour and therefore a key. See Berkovich and El-Qawasmeh, "Reversing the error-correction scheme
for a fault-tolerant indexing", The Computer Journal 43, 2000.
"""

from itertools import combinations

import numpy as np

from trendmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

WORD_BITS = 23
INDEX_BITS = 12
NO_KEY = -1
_CHECK_BITS = WORD_BITS - INDEX_BITS
_MAX_KEYS = 6
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101


def fuzzy_keys(words: np.ndarray) -> np.ndarray:
    """Return one row of six codeword indices per word, padded with ``NO_KEY``."""
    corrections = _CORRECTION_TABLE[_compute_syndromes(words)]
    return np.where(
        corrections < 0, NO_KEY, (words[:, None] ^ corrections) >> _CHECK_BITS
    )


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word modulo the generator polynomial."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (_CHECK_BITS + shift)) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Build a lookup table from syndrome to the XOR masks that map a word to nearby codewords."""
    bit_masks = 1 << np.arange(WORD_BITS)
    errors = np.array(
        [sum(bits) for weight in range(4) for bits in combinations(bit_masks, weight)]
    )
    error_by_syndrome = errors[np.argsort(_compute_syndromes(errors))]
    bit_syndromes = _compute_syndromes(bit_masks)
    table = np.full((len(errors), _MAX_KEYS), NO_KEY, np.int32)
    for syndrome, row in enumerate(table):
        corrections = np.unique(bit_masks ^ error_by_syndrome[syndrome ^ bit_syndromes])
        row[: len(corrections)] = corrections
    return table


_CORRECTION_TABLE = _build_correction_table()
