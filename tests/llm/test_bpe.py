"""Tests for speculative BPE against the tokenizers library and a reference implementation."""

from __future__ import annotations

import hashlib
import json
import random
from collections import Counter
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from oddsmith.llm import bpe, queries
from oddsmith.llm.bpe_vocabulary import BpeDecoder, BpeEncoder
from oddsmith.llm.merge_table import MergeTable, Words
from oddsmith.llm.tokens import resolve_tokenizer_path
from oddsmith.sources.tables import read_table
from tests.llm.corpora import (
    row_counts,
    make_edge_case_corpus,
    make_edge_case_documents,
    word_tokenizer_file,
)
from tests.support import get_physical_plan

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]

# Synthetic fragments that normalisers and split patterns tend to handle inconsistently.
TEXT_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0 　\x00̸́가Å",
    *"'\"<|>.,!7²aAzéÉßÿµİıΣςǅ漢🙂",
    *"'s 'LL the ing <|endoftext|> <|ENDOFTEXT|> </w> \U0001e4d0 \U00010d50".split(),
]


@cache
def loaded(name: str) -> tuple[BpeEncoder, BpeDecoder, Tokenizer]:
    text = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    return (
        BpeEncoder(json.loads(text)),
        BpeDecoder(json.loads(text)),
        Tokenizer.from_str(text),
    )


def reference_bpe_merge(word: list[int], merges: list[tuple]) -> list[int]:
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
    while candidates := [
        (ranks[pair], pos) for pos, pair in enumerate(pairwise(word)) if pair in ranks
    ]:
        rank, pos = min(candidates)
        word = [*word[:pos], merges[rank][2], *word[pos + 2 :]]
    return word


@pytest.mark.parametrize("seed", range(12))
def test_random_vocabularies_match_reference(seed):
    rng = random.Random(seed)
    expansions = [[0], [1], [2]]
    merges = []
    while len(merges) < 30:
        left, right = rng.choices(
            range(len(expansions)), [9 ** -len(s) for s in expansions], k=2
        )
        if expansions[left] + expansions[right] not in expansions:
            merges.append((left, right, len(expansions)))
            expansions.append(expansions[left] + expansions[right])
    merge_table = MergeTable(np.array(merges), range(3), len(expansions))

    tokens = [
        t
        for t, symbols in enumerate(expansions)
        if reference_bpe_merge(symbols, merges) == [t]
    ]
    pairs = [[left, right] for left in tokens for right in tokens]
    expected = [
        reference_bpe_merge(expansions[a] + expansions[b], merges) == [a, b]
        for a, b in pairs
    ]
    assert merge_table.are_compatible(*np.array(pairs).T).tolist() == expected

    words = [
        rng.choices(range(rng.randint(1, 3)), k=length) for length in [*range(80)] * 3
    ]
    word_ids = np.repeat(np.arange(len(words)), [*map(len, words)])
    encoded = merge_table.encode(Words(np.array(sum(words, [])), word_ids))
    for word_id, word in enumerate(words):
        assert encoded.tokens[encoded.word == word_id].tolist() == reference_bpe_merge(
            word, merges
        )


def test_falls_back_to_merging_only_for_mispredicted_words(monkeypatch):
    encoder, _, reference = loaded(TOKENIZER_FILES[0])
    words = (
        "the unbelievably retitioning nterti thorreou tokenization ouen cats".split()
    )
    symbols = encoder.spell(pa.array(words))
    proposed = encoder.merges.propose(symbols)
    mispredicted_ids = {
        word_id
        for word_id, word in enumerate(words)
        if proposed.tokens[proposed.word == word_id].tolist()
        != reference.encode(word).ids
    }
    merged_ids = set()
    original_merge = encoder.merges.merge
    monkeypatch.setattr(
        encoder.merges,
        "merge",
        lambda batch: merged_ids.update(batch.word) or original_merge(batch),
    )
    encoder.merges.encode(symbols)
    assert merged_ids == mispredicted_ids and 0 < len(mispredicted_ids) < len(words)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_encode_and_decode_match_tokenizers_library(name, texts):
    encoder, decoder, reference = loaded(name)
    ids = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == [
        reference.encode(t, add_special_tokens=False).ids for t in texts
    ]
    assert decoder.decode(ids).to_pylist() == reference.decode_batch(
        ids.to_pylist(), False
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encodes_edge_cases_in_one_pass_without_shuffle(spark, name):
    docs = make_edge_case_corpus(spark)
    reference = loaded(name)[2]
    encoded_df = bpe.encode(docs, resolve_tokenizer_path(name), with_decoded=True)
    assert encoded_df.columns == [*docs.columns, "decoded"]
    plan = get_physical_plan(encoded_df)
    assert plan.count("encode_texts(") == 1 and "Exchange" not in plan
    decoded_df = bpe.decode(
        encoded_df.withColumnRenamed("decoded", "first"), resolve_tokenizer_path(name)
    )
    rows = decoded_df.collect()
    assert Counter(row[:2] for row in rows) == Counter(make_edge_case_documents())
    for row in rows:
        assert row.ids == reference.encode(row.text or "", add_special_tokens=False).ids
        assert (
            row.first
            == row.decoded
            == reference.decode(row.ids, skip_special_tokens=False)
        )
        assert row.key == "theirs" and (
            name == TOKENIZER_FILES[0] or row.decoded == (row.text or "")
        )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_decode_handles_invalid_ids_and_can_skip_special_tokens(spark, name):
    reference = loaded(name)[2]
    id_lists = [
        reference.encode("a <|endoftext|> 🙂").ids[:-1],
        [],
        [10**6, 5],
        [None, -1, 2**40],
        None,
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<bigint>"
    ).coalesce(1)
    actual = [
        row.decoded
        for row in bpe.decode(df, resolve_tokenizer_path(name), True).collect()
    ]
    assert actual == [
        *reference.decode_batch(id_lists[:3], skip_special_tokens=True),
        "",
        None,
    ]


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="one merge"):
        MergeTable(np.array([(2, 0, 3), (0, 1, 2)]), range(2), 4)


def test_empty_corpus_returns_no_rows(spark):
    assert (
        bpe.encode(
            make_edge_case_corpus(spark).limit(0), word_tokenizer_file()
        ).collect()
        == []
    )


def test_token_digests_match_tokenizers_library(spark, medium_dir):
    reference = loaded(TOKENIZER_FILES[0])[2]
    expected = Counter()
    for row in read_table(spark, medium_dir, "documents").collect():
        ids = reference.encode(row.text, add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected[row.doc_id, len(ids), *digests] += 1
    assert row_counts(queries.token_digests(spark, medium_dir), "*") == expected
