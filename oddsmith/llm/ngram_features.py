"""Hashed n-gram indicator features for documents.

There are two feature families. N-grams of lowercased *words* capture content. N-grams of word
*shapes* capture style: a shape encodes a word's casing, whether it contains a digit, its trailing
punctuation, and whether it repeats the previous word. Shapes generalise to out-of-vocabulary words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from oddsmith.llm.batches import expand_run_lengths, splitmix64, split_words

WORD_ORDER = 2
SHAPE_ORDER = 5

FAMILY_BITS = 18
FEATURE_BITS = FAMILY_BITS + 1
N_FEATURES = 2**FEATURE_BITS

# Odd multiplier with well-mixed bits, used for the rolling n-gram hash.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def ngram_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of text indices and feature ids for the features in each text.

    The (text index, feature id) pairs are deduplicated and sorted.
    """
    words, offsets = split_words(texts.fill_null(""))
    text_indices, word_positions = expand_run_lengths(np.diff(offsets))
    encoded = pc.dictionary_encode(words)
    codes = encoded.indices.to_numpy()
    is_repeat = (codes == np.roll(codes, 1)) & (word_positions > 0)
    families = (
        (_hash_values(pc.utf8_lower(encoded.dictionary))[codes], WORD_ORDER),
        (splitmix64(_word_shapes(encoded.dictionary)[codes] + is_repeat), SHAPE_ORDER),
    )
    text_bits = text_indices << FEATURE_BITS
    text_starts = np.flatnonzero(word_positions == 0)
    pairs = [
        _sorted_unique(text_bits | (family << FAMILY_BITS) | features)
        for family, (symbols, order) in enumerate(families)
        for features in _hash_ngrams(symbols, text_starts, order)
    ]
    pairs = _sorted_unique(np.concatenate(pairs))
    return pairs >> FEATURE_BITS, pairs & (N_FEATURES - 1)


def l2_normalisation_factors(
    text_indices: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Return per-indicator factors that scale each text's feature families to unit L2 norm."""
    group_ids = 2 * text_indices + (features >> FAMILY_BITS)
    return 1 / np.sqrt(np.bincount(group_ids))[group_ids]


def _hash_ngrams(
    symbols: np.ndarray, text_starts: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """For each n up to ``order``, yield the feature id of the n-gram ending at each symbol.

    N-grams never cross text boundaries.
    """
    hashes = np.zeros_like(symbols)
    for length in range(1, order + 1):
        hashes = np.roll(hashes, 1)
        hashes[text_starts] = length - 1
        hashes = (hashes + symbols) * _HASH_MULTIPLIER
        yield (hashes >> (64 - FAMILY_BITS)).view(np.int64)


def _hash_values(values: pa.Array) -> np.ndarray:
    digests = map(xxhash.xxh3_64_intdigest, values.cast(pa.binary()).to_pylist())
    return np.fromiter(digests, np.uint64, len(values))


def _word_shapes(words: pa.Array) -> np.ndarray:
    last_chars = pc.utf8_slice_codeunits(words, -1)
    punctuation = pc.dictionary_encode(
        pc.if_else(pc.utf8_is_alnum(last_chars), "", last_chars)
    )
    shapes = _hash_values(punctuation.dictionary)[punctuation.indices.to_numpy()]
    flags = (
        pc.utf8_is_lower(words),
        pc.utf8_is_upper(words),
        pc.utf8_is_title(words),
        pc.match_substring_regex(words, "[0-9]"),
    )
    for flag in flags:
        shapes = 2 * shapes + flag.to_numpy(zero_copy_only=False)
    return 2 * shapes


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[np.diff(values, prepend=-1) != 0]
