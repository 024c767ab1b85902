"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from oddsmith.llm.batches import to_binary_array, from_binary_array, split_words

# A task clears its cache of encoded word parts once the cache exceeds this many entries.
MAX_KNOWN_PARTS = 750_000

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_TRAILING_PUNCTUATION = '.,;:!?)"*#%&$'
_PROBE_TEXT = f" It's  a\tSMALL,\n\nPlain{_TRAILING_PUNCTUATION} (test) of 12 34 Ölfüße: así, à. \r\n"

# The character that represents a space in a byte-level vocabulary.
_BYTE_LEVEL_SPACE = "Ġ"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """A tokenizer definition that is read on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        self.size = Tokenizer.from_str(definition).get_vocab_size()
        self._definition = spark.sparkContext.broadcast(definition)

    def encoder(self) -> Encoder:
        """Create an encoder for a single task."""
        return Encoder(Tokenizer.from_str(self._definition.value))


class Encoder:
    """Batch encoder that returns the ids of ``tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer that ignores case and whitespace, and splits letters from punctuation,
    encodes a word and its trailing punctuation independently of context. Each distinct part is
    therefore encoded once and cached, and alphabetic parts go directly to the tokenizer's model,
    which is several times faster. A probe text checks these assumptions; if they do not hold, the
    encoder falls back to tokenizing whole texts.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._forget()
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        all_bracketed = all(
            re.fullmatch(r"[<\[]\S+[>\]]", token) for token in added_tokens
        )
        probe_ids, _ = self._encode_by_parts(pa.array([_PROBE_TEXT]))
        self._is_partwise = all_bracketed and probe_ids.tolist() == self._encode_whole(
            _PROBE_TEXT
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        if self._is_partwise:
            return self._encode_by_parts(texts)
        ids = pa.array(map(self._encode_whole, texts.to_pylist()), _TOKEN_IDS_TYPE)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy().astype(np.int64)

    def _encode_by_parts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = split_words(texts)
        words = pc.dictionary_encode(words)
        parts = pc.dictionary_encode(_split_trailing_punctuation(words.dictionary))
        cache_indices = self._places(parts.dictionary)[parts.indices.to_numpy()]
        ids_by_part = self._known_ids.take(cache_indices)
        ids_by_word = pa.ListArray.from_arrays(
            ids_by_part.offsets.to_numpy()[::2], ids_by_part.values
        )
        ids = ids_by_word.take(words.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy().astype(np.int64)[offsets],
        )

    def _places(self, parts: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct part, encoding and caching any misses."""
        if len(self._known_parts) > MAX_KNOWN_PARTS:
            self._forget()
        cache_indices = np.full(len(parts), -1)
        # Building a hash table from the slice's few parts is cheaper than from the whole cache.
        matches = (
            pc.index_in(self._known_parts, value_set=parts).fill_null(-1).to_numpy()
        )
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        is_new = cache_indices < 0
        cache_indices[is_new] = len(self._known_parts) + np.arange(is_new.sum())
        new_parts = parts.filter(is_new)
        self._known_parts = pa.concat_arrays([self._known_parts, new_parts])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_parts(new_parts)]
        )
        return cache_indices

    def _encode_parts(self, parts: pa.Array) -> pa.Array:
        texts = parts.to_pylist()
        tokenize = self._tokenizer.model.tokenize
        pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        byte_level_texts = pre_tokenizer.pre_tokenize_str(" ".join(texts) + " ")[0][
            0
        ].split(_BYTE_LEVEL_SPACE)
        alphabetic_mask = pc.match_substring_regex(
            parts, _PLAIN_WORD_PATTERN
        ).to_pylist()
        ids = (
            (
                [token.id for token in tokenize(byte_level_text)]
                if is_alphabetic
                else self._encode_whole(text)
            )
            for text, byte_level_text, is_alphabetic in zip(
                texts, byte_level_texts, alphabetic_mask
            )
        )
        return pa.array(ids, _TOKEN_IDS_TYPE, size=len(texts))

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _forget(self) -> None:
        self._known_parts, self._known_ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two parts: its lowercased stem and its trailing punctuation.

    A word whose stem is not alphabetic is returned unchanged, with an empty second part.
    """
    stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    is_alphabetic = pc.match_substring_regex(stems, _PLAIN_WORD_PATTERN)
    data, offsets = from_binary_array(
        pc.if_else(is_alphabetic, pc.utf8_lower(words), words), np.uint8
    )
    part_offsets = np.repeat(offsets, 2)[:-1]
    part_offsets[1::2] += pc.binary_length(
        pc.if_else(is_alphabetic, stems, words)
    ).to_numpy()
    return to_binary_array(data, part_offsets).view(pa.string())
