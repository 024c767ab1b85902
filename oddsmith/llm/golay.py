"""Fuzzy hashing with the perfect (23, 12, 7) Golay code.

See Berkovich and El-Qawasmeh, "Reversing the Error-Correction Scheme for a Fault-Tolerant Indexing"
(2000). Every 23-bit word is within Hamming distance 3 of exactly one codeword, whose 12 message
bits are the word's index. A word and its one-bit neighbours decode to either one or six indices.
Two words within Hamming distance 2 have a common neighbour and therefore share an index.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
MAX_INDICES = 6

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, the generator polynomial of the code.
GENERATOR_POLYNOMIAL = 0b110001110101

_CHECK_BITS = WORD_BITS - INDEX_BITS


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (
            ((words >> (shift + _CHECK_BITS)) & 1) * (GENERATOR_POLYNOMIAL << shift)
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the index-bit XOR masks that reach nearby codewords, padded with -1."""
    patterns_by_weight = [combinations(range(WORD_BITS), weight) for weight in range(4)]
    errors = np.array(
        [
            sum(1 << bit for bit in bits)
            for patterns in patterns_by_weight
            for bits in patterns
        ]
    )
    error_by_syndrome = np.empty(2**_CHECK_BITS, np.int64)
    error_by_syndrome[_syndromes(errors)] = errors
    neighbour_masks = np.array([0, *(1 << bit for bit in range(WORD_BITS))])
    corrections = (
        neighbour_masks
        ^ error_by_syndrome[
            np.arange(2**_CHECK_BITS)[:, None] ^ _syndromes(neighbour_masks)
        ]
    )
    table = np.full((2**_CHECK_BITS, MAX_INDICES), -1, np.int16)
    for syndrome, index_masks in enumerate((corrections >> _CHECK_BITS).tolist()):
        distinct_masks = sorted(set(index_masks))
        table[syndrome, : len(distinct_masks)] = distinct_masks
    return table


_CORRECTION_TABLE = _build_correction_table()


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return one row per word with the indices it and its neighbours decode to, padded with -1."""
    corrections = _CORRECTION_TABLE[_syndromes(words)]
    return np.where(corrections < 0, -1, corrections ^ (words >> _CHECK_BITS)[:, None])
