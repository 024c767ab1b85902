"""Byte-level BPE encoding and decoding of Arrow arrays, using a ``tokenizers`` library file.

Words are split with the file's own normaliser and pre-tokeniser, so Unicode handling matches the
library exactly. The library's model and decoder are not used.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from oddsmith.llm.batches import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    expand_run_lengths,
    split_words,
)
from oddsmith.llm.merge_table import MergeTable, Words, interleave_words

# A byte-level vocabulary maps these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE_BYTES), 0x100)
)

# This byte never occurs in valid UTF-8, so it distinguishes added tokens from ordinary words.
_ADDED_TOKEN_MARKER = b"\xff"

# A plain segment is Latin-1 letters, then punctuation that cannot start a contraction or added token.
_PUNCTUATION = "".join(char for char in string.punctuation if char not in "'<[")
_PLAIN_STEM_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]*$"
_PROBE_TEXT = (
    f" It's  a\tSMALL,\n\nPlain{_PUNCTUATION} (test) of 12 34 Ölfüße: así, à. -- \r\n"
)

_WORD_LIST_TYPE = pa.list_(pa.binary())


class BpeEncoder:
    """Vectorised equivalent of ``tokenizer.encode(text, add_special_tokens=False).ids``."""

    def __init__(self, definition: dict) -> None:
        model = definition["model"]
        unsupported = ("dropout", "continuing_subword_prefix", "ignore_merges")
        is_byte_level = '"ByteLevel"' in json.dumps(definition["pre_tokenizer"])
        if (
            model.get("type") != "BPE"
            or not is_byte_level
            or any(map(model.get, unsupported))
        ):
            raise ValueError(
                f"Need a byte-level BPE model without {', '.join(unsupported)}."
            )
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        alphabet = [
            chr(code_point)
            for code_point in sorted(_UNICODE_TO_BYTE, key=_UNICODE_TO_BYTE.get)
        ]
        inner_ids, final_ids = (
            [vocab[char + ending] for char in alphabet] for ending in ("", suffix)
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
        )
        self.merges = MergeTable(
            merges.reshape(-1, 3), inner_ids + final_ids, max(vocab.values()) + 1
        )
        self._inner_symbol = np.array(inner_ids)
        self._last_symbol = np.array(final_ids)
        self._added = {
            _ADDED_TOKEN_MARKER + t["content"].encode(): t["id"]
            for t in definition["added_tokens"]
        }
        self._splitter = _PreTokenizer(definition)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each non-null text. Each distinct word is encoded once per call.

        ``texts`` must not contain nulls.
        """
        words, word_offsets, segment_indices, segment_offsets = self._splitter.split(
            texts
        )
        words = pc.dictionary_encode(words)
        ids_by_segment = _concat_lists(
            self._encode_words(words.dictionary).take(words.indices), word_offsets
        )
        return _concat_lists(ids_by_segment.take(segment_indices), segment_offsets)

    def spell(self, words: pa.Array) -> Words:
        """Convert the bytes of each word to its initial symbols, before any merges."""
        data, offsets = from_binary_array(words, np.uint8)
        symbols = self._inner_symbol[data]
        lengths = np.diff(offsets)
        ends = offsets[1:][lengths > 0] - 1
        symbols[ends] = self._last_symbol[data[ends]]
        return Words(symbols, expand_run_lengths(lengths)[0])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        added_indices = (
            pc.index_in(words, pa.array(self._added, pa.binary()))
            .fill_null(-1)
            .to_numpy()
        )
        added_ids = np.array(list(self._added.values()), np.int64)[
            added_indices[added_indices >= 0]
        ]
        unmerged = self.spell(words)
        merged = self.merges.encode(unmerged.where(added_indices[unmerged.word] < 0))
        tokens, word_indices = interleave_words(
            [merged, Words(added_ids, np.flatnonzero(added_indices >= 0))]
        )
        offsets = lengths_to_offsets(np.bincount(word_indices, minlength=len(words)))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens.astype(np.int32)
        )


class BpeDecoder:
    """Vectorised equivalent of ``tokenizer.decode(ids, skip_special_tokens)``.

    A byte-level decoder concatenates the bytes of the tokens. If the file defines no decoder, the
    raw token strings are joined with spaces.
    """

    def __init__(self, definition: dict, skip_special_tokens: bool = False) -> None:
        decoder_type = (definition["decoder"] or {}).get("type")
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"A decoder of type {decoder_type} is not supported.")
        id_to_token = {
            token_id: token for token, token_id in definition["model"]["vocab"].items()
        }
        for added_token in definition["added_tokens"]:
            is_skipped = skip_special_tokens and added_token["special"]
            id_to_token[added_token["id"]] = (
                None if is_skipped else added_token["content"]
            )
        self._separator = b"" if decoder_type else b" "
        to_bytes = _token_to_bytes if decoder_type else str.encode
        tokens = map(id_to_token.get, range(max(id_to_token) + 1))
        token_bytes = [
            b"" if token is None else self._separator + to_bytes(token)
            for token in tokens
        ]
        self._spellings = pa.array(token_bytes, pa.binary())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids. Null lists decode to null; null and unknown ids are skipped."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        data, token_offsets = from_binary_array(
            self._spellings.take(valid_ids), np.uint8
        )
        text_offsets = token_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        texts = [
            text.removeprefix(self._separator).decode(errors="replace")
            for text in to_binary_array(data, text_offsets).to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


class _PreTokenizer:
    """Splits texts into *segments*, and each distinct segment into the words that BPE merges.

    By default a segment is a whole text. If a probe shows that the tokenizer ignores case and
    whitespace and separates letters from punctuation, segments are whitespace-delimited instead,
    and plain segments are split in Arrow.
    """

    def __init__(self, definition: dict) -> None:
        added_tokens = definition["added_tokens"]
        unsupported = ("normalized", "single_word", "lstrip", "rstrip")
        if any(token[option] for token in added_tokens for option in unsupported):
            raise ValueError(f"Added tokens must set none of {', '.join(unsupported)}.")
        contents = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._added = re.compile(f"({'|'.join(map(re.escape, contents)) or '(?!)'})")
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._rules = Tokenizer.from_str(json.dumps(definition | empty_model))
        words, offsets, segment_indices, _ = self._split_at_white_space(
            pa.array([_PROBE_TEXT])
        )
        probe_words = (
            pa.ListArray.from_arrays(offsets, words)
            .take(segment_indices)
            .flatten()
            .to_pylist()
        )
        all_bracketed = all(re.fullmatch(r"[<\[]\S+", content) for content in contents)
        self._ignores_spacing = all_bracketed and [*filter(None, probe_words)] == [
            *self._words(_PROBE_TEXT)
        ]

    def split(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct segments' words and the texts' segment indices, each with offsets."""
        if self._ignores_spacing:
            return self._split_at_white_space(texts)
        word_lists = self._word_lists(texts)
        offsets = np.arange(len(texts) + 1)
        return (
            word_lists.flatten(),
            word_lists.offsets.to_numpy(),
            offsets[:-1],
            offsets,
        )

    def _split_at_white_space(self, texts: pa.Array) -> tuple:
        segments, segment_offsets = split_words(texts)
        dict_encoded = pc.dictionary_encode(segments)
        is_plain = pc.match_substring_regex(
            pc.ascii_rtrim(dict_encoded.dictionary, _PUNCTUATION), _PLAIN_STEM_PATTERN
        )
        plain_segments = pc.utf8_lower(dict_encoded.dictionary.filter(is_plain))
        data, offsets = from_binary_array(plain_segments, np.uint8)
        split_offsets = np.repeat(offsets, 2)[:-1]
        split_offsets[1::2] += pc.binary_length(
            pc.ascii_rtrim(plain_segments, _PUNCTUATION)
        ).to_numpy()
        fallback_words = self._word_lists(
            dict_encoded.dictionary.filter(pc.invert(is_plain))
        )
        words = pa.concat_arrays(
            [to_binary_array(data, split_offsets), fallback_words.flatten()]
        )
        n_words = np.concatenate(
            [np.full(len(plain_segments), 2), fallback_words.value_lengths().to_numpy()]
        )
        plain_first_order = np.argsort(
            ~is_plain.to_numpy(zero_copy_only=False), kind="stable"
        )
        segment_indices = np.argsort(plain_first_order)[dict_encoded.indices.to_numpy()]
        return words, lengths_to_offsets(n_words), segment_indices, segment_offsets

    def _word_lists(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [[*self._words(text)] for text in texts.to_pylist()], _WORD_LIST_TYPE
        )

    def _words(self, text: str) -> Iterator[bytes]:
        normalizer = self._rules.normalizer
        pre_tokenizer = self._rules.pre_tokenizer
        for index, part in enumerate(self._added.split(text)):
            if index % 2:
                yield _ADDED_TOKEN_MARKER + part.encode()
            elif part:
                normalized = normalizer.normalize_str(part) if normalizer else part
                yield from (
                    _token_to_bytes(word)
                    for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
                )


def _token_to_bytes(token: str) -> bytes:
    """Convert a byte-level token to bytes, falling back to UTF-8 if any character is unmapped."""
    try:
        return bytes(map(_UNICODE_TO_BYTE.__getitem__, map(ord, token)))
    except KeyError:
        return token.encode()


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
