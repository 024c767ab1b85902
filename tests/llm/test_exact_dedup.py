"""Tests for exact deduplication, including very large texts and fingerprint collisions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from oddsmith.llm import exact_dedup, queries, queries_sql
from oddsmith.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    compute_fingerprints,
)
from tests.llm.corpora import (
    row_counts,
    make_corpus,
    make_edge_case_corpus,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_matches_sql

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def normalise_text(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def reference_exact_dedup(documents: list) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in {(doc_id, text or "") for doc_id, text in documents}:
        groups[normalise_text(text)].append(doc_id)
    result = Counter()
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        result.update(
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )
    return result


def test_combined_chunk_hashes_match_full_text_polynomial_hash(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "CHUNK_BYTES", 7)
    texts = [
        "",
        "short",
        "exactly",
        "fourteen bytes",
        generate_text(0, 300),
        "a \t\n b 漢字\x00",
    ]
    rows = compute_fingerprints(make_corpus(spark, enumerate(texts))).collect()
    fingerprints = {row.key.id: tuple(row.fingerprint) for row in rows}
    for doc_id, text in enumerate(texts):
        data = normalise_text(text).encode()
        expected_hash = 0
        for byte in reversed(data):
            expected_hash = (
                expected_hash * exact_dedup.HASH_BASE + byte
            ) % exact_dedup.MODULUS
        assert fingerprints[doc_id] == (len(data), expected_hash)


@pytest.mark.usefixtures("either_join")
def test_fingerprint_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "CHUNK_BYTES", 2)
    monkeypatch.setattr(exact_dedup, "MODULUS", 3)
    rng = random.Random(0)
    documents = [
        (n, "".join(rng.choices("ab \n", k=rng.randrange(7)))) for n in range(300)
    ]
    assert row_counts(
        find_exact_duplicates(make_corpus(spark, documents)), *RESULT_COLUMNS
    ) == reference_exact_dedup(documents)


def test_large_texts_differing_in_last_byte_are_not_duplicates(spark):
    text = generate_text(0, 50_000)
    texts = [f"{text}a", text.replace(" ", " \n") + "a", f"{text}b", f" {text}a"]
    documents = list(enumerate(texts))
    assert row_counts(
        find_exact_duplicates(make_corpus(spark, documents)), *RESULT_COLUMNS
    ) == reference_exact_dedup(documents)


def test_handles_edge_cases_and_conflicting_columns(spark):
    docs = make_edge_case_corpus(spark)
    expected = reference_exact_dedup(make_edge_case_documents())
    assert row_counts(find_exact_duplicates(docs), *RESULT_COLUMNS) == expected
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_rows = Counter(
        (doc_id, "theirs") for doc_id, *_, is_kept in expected.elements() if is_kept
    )
    assert row_counts(deduplicated_df, "doc_id", "kept") == expected_rows


def test_empty_corpus_returns_no_rows(spark):
    assert find_exact_duplicates(make_edge_case_corpus(spark).limit(0)).count() == 0


def test_query_matches_reference_sql(spark, medium_dir):
    actual = queries.exact_duplicate_groups(spark, medium_dir)
    assert_matches_sql(actual, medium_dir, queries_sql.EXACT_DUPLICATE_GROUPS)


def test_query_hashes_full_normalised_text(spark, tmp_path):
    make_edge_case_corpus(spark).write.parquet(str(tmp_path / "documents.parquet"))
    actual = row_counts(
        queries.exact_duplicate_groups(spark, str(tmp_path)), "doc_id", "text_sha256"
    )
    assert set(actual) == {
        (doc_id, hashlib.sha256(normalise_text(text).encode()).hexdigest())
        for doc_id, text in make_edge_case_documents()
    }
