"""Test tokenisation and sequence packing."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from oddsmith.llm import queries
from oddsmith.llm.packing import best_fit_decreasing, pack, explode_pieces
from oddsmith.llm.tokens import Encoder, resolve_tokenizer_path
from oddsmith.sources.tables import read_table
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_corpus,
    make_edge_case_documents,
    generate_text,
    word_tokenizer_file,
)
from tests.support import get_physical_plan


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_valid_packing(pieces: list, documents: list, window_size: int) -> int:
    """Assert each token is in exactly one piece and sequences have no gaps; return the sequence count."""
    tokenizer = Tokenizer.from_file(word_tokenizer_file())
    expected = Counter()
    for doc_id, text in documents:
        ids = np.array([*reference_token_ids(tokenizer, text), 1], "<u4")
        for start in range(0, len(ids), window_size):
            piece_tokens = ids[start : start + window_size]
            expected[
                doc_id,
                start,
                len(piece_tokens),
                zlib.crc32(piece_tokens.tobytes()),
                len(ids),
            ] += 1
    assert Counter(tuple(piece[:5]) for piece in pieces) == expected

    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= window_size
    return len(sequence_lengths)


@settings(deadline=None)
@given(
    st.integers(1, 40).flatmap(
        lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c)))
    )
)
def test_segment_tree_best_fit_matches_linear_search(case):
    capacity, sizes = case
    loads = []
    for size in sorted(sizes, reverse=True):
        candidate_loads = [load for load in loads if load + size <= capacity]
        if candidate_loads:
            loads[loads.index(max(candidate_loads))] += size
        else:
            loads.append(size)
    windows = best_fit_decreasing(sizes, capacity)
    assert sorted(item for window in windows for item in window) == list(
        range(len(sizes))
    )
    assert sorted(sum(sizes[item] for item in window) for window in windows) == sorted(
        loads
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr("oddsmith.llm.tokens.MAX_KNOWN_PARTS", 300)
    tokenizer, encoder = (
        Tokenizer.from_file(resolve_tokenizer_path(name)) for _ in range(2)
    )
    encoder, rng = Encoder(encoder), random.Random(0)
    assert encoder._is_partwise == name.startswith("word")
    symbols = [
        *"aB'sl1 \t\n.é́  \x1c\x85İΣÉß漢\x01!)J\u030c",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    for _ in range(6):
        texts = ["".join(rng.choices(symbols, k=rng.randrange(30))) for _ in range(150)]
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
        assert actual == [reference_token_ids(tokenizer, text) for text in texts]


def test_edge_case_documents_are_packed_without_token_loss(spark):
    pieces = explode_pieces(
        pack(make_edge_case_corpus(spark), word_tokenizer_file(), window=100)
    ).collect()
    assert_valid_packing(pieces, make_edge_case_documents(), 100)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    docs = make_corpus(spark, [(1, "a " * 7), (2, "a " * 6)], n_tasks=1)
    sequences = (
        pack(docs, word_tokenizer_file(), window=12, pad_id=9)
        .orderBy("n_tokens")
        .collect()
    )
    tails = [
        np.frombuffer(sequence.tokens, "<u4")[6:].tolist() for sequence in sequences
    ]
    (token_id,) = reference_token_ids(Tokenizer.from_file(word_tokenizer_file()), "a")
    assert tails == [[1, 9, 9, 9, 9, 9], [token_id, 1]]


def test_small_pool_limit_preserves_all_tokens(spark, monkeypatch):
    monkeypatch.setattr("oddsmith.llm.packing.POOL_TOKENS", 500)
    documents = [(doc_id, generate_text(doc_id, doc_id % 23)) for doc_id in range(200)]
    pieces = explode_pieces(
        pack(make_corpus(spark, documents), word_tokenizer_file(), window=64)
    ).collect()
    assert_valid_packing(pieces, documents, 64)


def test_empty_corpus_returns_no_sequences(spark):
    assert (
        pack(make_edge_case_corpus(spark).limit(0), word_tokenizer_file()).count() == 0
    )


def test_packing_query_has_low_padding_overhead_and_no_shuffle(spark, medium_dir):
    documents = (
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    packed = queries.packed_pieces(spark, medium_dir)
    pieces = packed.collect()
    min_sequences = math.ceil(sum(piece.length for piece in pieces) / 2048)
    assert assert_valid_packing(pieces, documents, 2048) <= 1.01 * min_sequences
    assert "Exchange" not in get_physical_plan(packed)
