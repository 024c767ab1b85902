"""Test SimHash fingerprints, Golay keys and connected components against reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from oddsmith.llm import golay, queries
from oddsmith.llm.components import connected_components
from oddsmith.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    build_fingerprint_edges,
)
from oddsmith.sources.tables import read_table
from oddsmith.storage import materialize
from tests.llm.corpora import (
    row_counts,
    make_edge_case_corpus,
    make_edge_case_documents,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_connected_components(
    fingerprints: list[int], max_distance: int
) -> list[int]:
    """Return the lowest index in each fingerprint's component, linking by Hamming distance."""
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while (
        (min_labels := np.where(adjacency, labels, len(values)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels.tolist()


def reference_simhash_dedup(documents: list) -> Counter:
    distinct_docs = {(doc_id, text or "") for doc_id, text in documents}
    sorted_docs = sorted(
        distinct_docs, key=lambda document: (document[0] is None, document[0])
    )
    fingerprints = [reference_fingerprint(text) for _, text in sorted_docs]
    return Counter(
        (
            sorted_docs[index][0],
            fingerprints[index],
            sorted_docs[root_index][0],
            index == root_index,
        )
        for index, root_index in enumerate(
            reference_connected_components(fingerprints, 2)
        )
    )


def test_words_within_hamming_distance_two_share_golay_index():
    words = np.random.default_rng(0).integers(0, 2**23, 300)
    indices = golay.nearby_indices(words)
    assert set((indices >= 0).sum(axis=1)) == {1, 6} and indices.max() < 2**12
    for first_bit in range(23):
        for flip_mask in (
            1 << first_bit | 1 << second_bit for second_bit in range(first_bit + 1)
        ):
            neighbour_indices = golay.nearby_indices(words ^ flip_mask)
            is_shared = (indices[:, :, None] == neighbour_indices[:, None, :]) & (
                indices[:, :, None] >= 0
            )
            assert is_shared.any(axis=(1, 2)).all()


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(2, 256), (2, 3), (3, 5), (1, 3), (0, 3)]
)
def test_fingerprint_edges_give_same_components_as_all_pairs_comparison(
    spark, monkeypatch, max_distance, max_bucket
):
    monkeypatch.setattr("oddsmith.llm.simhash.MAX_BUCKET", max_bucket)
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    while len(fingerprints) < 600:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(
            rng.choice([fingerprints[0], rng.choice(fingerprints)]) ^ flip_mask
        )
    fingerprints = sorted({value - 2**63 for value in fingerprints})
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = build_fingerprint_edges(df, max_distance, materialize)
    roots = dict(connected_components(edges, materialize).collect())
    expected = [
        fingerprints[root_index]
        for root_index in reference_connected_components(fingerprints, max_distance)
    ]
    assert [roots.get(value, value) for value in fingerprints] == expected


def test_finds_components_when_edges_exceed_single_task_limit(spark, monkeypatch):
    monkeypatch.setattr("oddsmith.llm.components.MAX_TASK_LINKS", 60)
    chain = random.Random(0).sample(range(120), 120)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(500, 600)],
        (7, 7),
        (-5, -6),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), materialize
    )
    expected = [(node, 0) for node in range(1, 120)] + [
        (n, 500) for n in (*range(501, 600), 999)
    ]
    assert row_counts(actual, "node", "root") == Counter([*expected, (-5, -6)])


@pytest.mark.usefixtures("either_join")
def test_deduplication_handles_edge_cases_and_conflicting_columns(spark):
    docs = make_edge_case_corpus(spark)
    expected = reference_simhash_dedup(make_edge_case_documents())
    rows = find_near_duplicates(docs).collect()
    assert (
        Counter(
            (doc_id, fingerprint % 2**64, group_id, is_kept)
            for doc_id, fingerprint, group_id, is_kept in rows
        )
        == expected
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected_deduplicated = Counter(
        (doc_id, "theirs") for doc_id, *_, is_kept in expected.elements() if is_kept
    )
    assert row_counts(deduplicated, "doc_id", "fingerprint") == expected_deduplicated


def test_empty_corpus_returns_no_rows(spark):
    assert find_near_duplicates(make_edge_case_corpus(spark).limit(0)).count() == 0


def test_near_duplicate_query_matches_reference(spark, medium_dir):
    documents = (
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    expected = Counter(
        (doc_id, f"{fingerprint:016x}", group_id, is_kept)
        for doc_id, fingerprint, group_id, is_kept in reference_simhash_dedup(documents)
    )
    assert row_counts(queries.near_copy_groups(spark, medium_dir), "*") == expected
