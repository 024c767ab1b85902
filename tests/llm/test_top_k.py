"""Test top-k search against a brute-force inner product search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from oddsmith.llm import queries, queries_sql
from oddsmith.llm.ball_tree import BallTreeNode, TopKSearch
from oddsmith.llm.top_k import top_k
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows

SCHEMA = "vec_id bigint, embedding array<double>"
NO_THRESHOLD = np.iinfo(np.int64).max


def reference_top_k(query_vectors: dict, vectors: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, query in query_vectors.items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        top_scores = sorted(scores)[:k]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_scores, 1)
        ]
    return rows


def test_finds_exact_neighbours_across_shards_blocks_and_rounds(spark, monkeypatch):
    n_indexed = spark.sparkContext.accumulator(0)
    to_bytes = BallTreeNode.to_bytes

    def serialize_and_count(tree: BallTreeNode) -> list[bytes]:
        buffers = to_bytes(tree)
        n_indexed.add(len(buffers[0]) // 8)
        return buffers

    monkeypatch.setattr(BallTreeNode, "to_bytes", serialize_and_count)
    monkeypatch.setattr("oddsmith.llm.top_k.GROUP_BYTES", 8 * 4 * 25)
    monkeypatch.setattr("oddsmith.llm.top_k.WAVE_GROWTH", 5)
    monkeypatch.setattr("oddsmith.llm.ball_tree.LEAF_SIZE", 3)
    # Low-cardinality components produce many ties, and a third of the rows share the same vector.
    matrix = np.random.default_rng(0).integers(-3, 4, (600, 4)).astype(float)
    matrix[::3] = [3, -3, 2, 0]
    vectors = dict(enumerate(matrix.tolist(), -300))
    df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 10 == 0
    }
    actual = top_k(df.where("vec_id % 10 = 0"), df, 7)
    assert_same_rows(actual, reference_top_k(query_vectors, vectors, 7))
    assert n_indexed.value == len(vectors), "each candidate goes into one tree, once"


@pytest.mark.parametrize("size", [10, 2**28, 2**31 - 9])
def test_integer_scores_are_exact_across_magnitudes(spark, monkeypatch, size):
    monkeypatch.setattr("oddsmith.llm.top_k.GROUP_BYTES", 8 * 4 * 40)
    monkeypatch.setattr("oddsmith.llm.ball_tree.LEAF_SIZE", 4)
    rng = np.random.default_rng(size)
    matrix = rng.integers(-4, 5, (150, 3)) + size * rng.integers(-1, 2, (150, 3)) * [
        1,
        1,
        0,
    ]
    vectors = dict(enumerate(matrix.tolist()))
    df = spark.createDataFrame(
        list(vectors.items()), "vec_id bigint, embedding array<bigint>"
    )
    query_vectors = {vec_id: vectors[vec_id] for vec_id in range(20)}
    assert_same_rows(
        top_k(df.where("vec_id < 20"), df, 5),
        reference_top_k(query_vectors, vectors, 5),
    )


def test_raises_only_when_top_k_score_overflows_int64(spark):
    rows = [(0, [2**40]), (1, [3]), (2, [-(2**40)])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<bigint>")
    assert top_k(df.where("vec_id = 0"), df, 1).collect() == [(0, 1, 1, 3 * 2**40)]
    with pytest.raises(OverflowError):
        top_k(df.where("vec_id = 0"), df, 2)


def test_quantised_query_scores_are_exact_beyond_double_precision(spark, tmp_path):
    valid_vectors = {
        0: [1e6, 1 / 256],
        1: [1e6, 0.0],
        2: [1e6, 1 / 256],
        3: [-0.001, 0.999],
        50: [-2.5],
    }
    rows = [
        *valid_vectors.items(),
        (4, [1e30, math.nan]),
        (5, [None, 1.0]),
        (100, None),
    ]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    quantised = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    expected = reference_top_k({0: quantised[0], 50: quantised[50]}, quantised, 5)
    assert expected[0] == (0, 1, 2, 65_536_000_000_000_001)
    assert_same_rows(queries.nearest_embeddings(spark, str(tmp_path)), expected)


def test_ball_tree_prunes_and_shared_threshold_improves_pruning():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(20_000, 3))
    query_vectors = rng.normal(size=(40, 3))
    tree = BallTreeNode.around(np.arange(20_000), vectors)
    exact_scores = query_vectors @ vectors.T

    def count_inner_products(thresholds: np.ndarray) -> int:
        search = TopKSearch(
            query_vectors, None, thresholds, np.full(40, NO_THRESHOLD), 5
        )
        query_indices, ids, _ = search.run(tree)
        top_ids = np.argsort(-exact_scores)[:, :5]
        is_hit = np.take_along_axis(exact_scores, top_ids, axis=1) > thresholds[:, None]
        assert np.array_equal(query_indices, is_hit.nonzero()[0]) and np.array_equal(
            ids, top_ids[is_hit]
        )
        return search.n_products

    baseline_count = count_inner_products(np.full(40, -np.inf))
    assert (
        count_inner_products(exact_scores.max(axis=1) * 1.3)
        < baseline_count
        < exact_scores.size / 4
    )


def test_ignores_invalid_vectors_and_pads_short_vectors(spark):
    valid_vectors = {1: [1.0, 2.0], 2: [], 3: [5.0], 4: [0.0, -1.0, 7.0]}
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
    ]
    duplicate_id_rows = [(1, [1.0, 2.0]), (3, [6.0])]
    df = with_conflicting_columns(
        spark.createDataFrame(
            [*valid_vectors.items(), *invalid_rows, *duplicate_id_rows], SCHEMA
        )
    )
    assert_same_rows(top_k(df, df, 5), reference_top_k(valid_vectors, valid_vectors, 5))
    assert top_k(df.where("vec_id = 4"), df, 1, skip_own_id=False).first() == (
        4,
        1,
        4,
        50.0,
    )


@pytest.mark.parametrize(("n_queries", "n_candidates"), [(0, 1), (1, 0)])
def test_empty_queries_or_candidates_return_no_rows(spark, n_queries, n_candidates):
    df = spark.createDataFrame([(1, [1.0])], SCHEMA)
    assert top_k(df.limit(n_queries), df.limit(n_candidates), 3, False).count() == 0


def test_query_matches_reference_sql(spark, medium_dir):
    actual = queries.nearest_embeddings(spark, medium_dir)
    assert_matches_sql(actual, medium_dir, queries_sql.NEAREST_EMBEDDINGS)
