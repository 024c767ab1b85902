"""Test the quality classifier's solver, training sample and accuracy on held-out labels."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from oddsmith.llm import nbsvm, queries
from oddsmith.llm.nbsvm import Example
from oddsmith.llm.ngram_features import ngram_indicators, l2_normalisation_factors
from oddsmith.llm.quality import drop_low_quality, fit_quality_model, score_quality
from oddsmith.sources.tables import read_table
from tests.brute_force import roc_area
from tests.llm.corpora import (
    row_counts,
    make_corpus,
    make_edge_case_corpus,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_corrupted_text(seed: int) -> str:
    """Generate synthetic, deliberately corrupted text."""
    words = generate_text(seed, 60).split()
    return (
        " | ".join(words)
        if seed % 2
        else " ".join(f"{word.upper()}!!" for word in words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    documents = [
        (n, generate_corrupted_text(n) if n % 3 == 0 else generate_text(n, 5 + n))
        for n in range(100, 190)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id, _ in documents]
    return make_corpus(spark, documents), spark.createDataFrame(labels, LABELS_SCHEMA)


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["one two two", None, "two two one!", "", generate_text(0, 50)]
    text_indices, features = ngram_indicators(pa.array(texts))
    for index, text in enumerate(texts):
        unbatched_features = ngram_indicators(pa.array([text], pa.string()))[1]
        assert features[text_indices == index].tolist() == unbatched_features.tolist()


def test_features_match_reference_word_and_shape_ngrams():
    def extract_ngrams(text: str) -> set[tuple]:
        words = text.split()
        shapes = [
            (
                w.islower(),
                w.isupper(),
                w.istitle(),
                any(map(str.isdigit, w)),
                w == previous,
            )
            + ("" if w[-1].isalnum() else w[-1],)
            for previous, w in zip([None, *words], words)
        ]
        return {
            (length, *symbols[max(0, stop - length) : stop])
            for symbols, order in ((text.lower().split(), 2), (shapes, 5))
            for length in range(1, order + 1)
            for stop in range(1, len(words) + 1)
        }

    texts = [
        "One two two, 3 ONE one.",
        "two two, one",
        "One two",
        generate_corrupted_text(1)[:40],
        generate_corrupted_text(2)[:40],
    ]
    text_indices, features = ngram_indicators(pa.array(texts))
    hashed_ngrams = [
        set(features[text_indices == index].tolist()) for index in range(len(texts))
    ]
    reference_ngrams = [extract_ngrams(text) for text in texts]
    actual_overlaps, expected_overlaps = (
        [len(a & b) for a in sets for b in sets]
        for sets in (hashed_ngrams, reference_ngrams)
    )
    assert actual_overlaps == expected_overlaps


def test_dual_coordinate_descent_minimises_regularised_hinge_loss(monkeypatch):
    monkeypatch.setattr(nbsvm, "TOLERANCE", 1e-7)
    monkeypatch.setattr(nbsvm, "MAX_EPOCHS", 5_000)
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 60)
    has_feature = rng.random((60, 6)) < np.where(
        labels[:, None], [0.8, 0.6, 0.2] * 2, [0.3, 0.4, 0.7] * 2
    )
    examples = [
        Example(np.flatnonzero(row), int(label))
        for row, label in zip(has_feature, labels)
    ]

    counts = [1 + has_feature[labels == label].sum(axis=0) for label in (0, 1)]
    ratios = np.log(counts[1] / counts[1].sum() / (counts[0] / counts[0].sum()))
    assert nbsvm.log_count_ratios(examples, 1.0)[:6] == pytest.approx(ratios)

    scaled = np.zeros(has_feature.shape)
    scaled[has_feature] = l2_normalisation_factors(*has_feature.nonzero())
    inputs = np.column_stack([scaled * ratios, np.ones(60)])
    model = nbsvm.fit_svm(examples, cost=2.0, smoothing=1.0, seed=0)
    solution = np.append(model.weights[:6] / ratios, model.bias)

    def objective(weights: np.ndarray) -> float:
        losses = np.maximum(0, 1 - (2 * labels - 1) * (inputs @ weights))
        return weights @ weights / 2 + 2 * losses.sum()

    perturbed_solutions = solution + rng.normal(scale=0.01, size=(2_000, 7))
    assert objective(solution) <= min(map(objective, perturbed_solutions)) + 1e-4


def test_drops_unseen_corrupted_text_and_keeps_clean_text(spark, labelled):
    model = fit_quality_model(*labelled)
    unseen_docs = make_corpus(
        spark,
        [
            (n, generate_corrupted_text(n) if n < 10 else generate_text(n, 10 * n))
            for n in range(20)
        ],
    )
    assert set(row_counts(drop_low_quality(unseen_docs, model), "doc_id")) == {
        (n,) for n in range(10, 20)
    }


def test_fit_ignores_invalid_labels_duplicates_and_row_order(spark, labelled):
    docs, labels = labelled
    invalid_rows = [(None, 0), (1, None), (2, 7), (6, 0), (6, 1), (50, 0)]
    invalid_labels = spark.createDataFrame(invalid_rows, LABELS_SCHEMA)
    dirty_docs = (
        docs.union(docs)
        .union(make_corpus(spark, make_edge_case_documents()))
        .repartition(5)
    )
    dirty_labels = with_conflicting_columns(labels.union(labels).union(invalid_labels))
    expected = fit_quality_model(docs, labels)
    actual = fit_quality_model(with_conflicting_columns(dirty_docs), dirty_labels)
    assert expected.bias == actual.bias and np.array_equal(
        expected.weights, actual.weights
    )


@pytest.mark.parametrize(
    ("bound", "most"), [({"max_examples": 20}, 20), ({"max_example_bytes": 1}, 1)]
)
def test_training_sample_respects_size_limits(labelled, monkeypatch, bound, most):
    monkeypatch.setattr(nbsvm, "fit", lambda examples, *_: examples)
    assert len(fit_quality_model(*labelled, **bound)) == most


def test_scores_all_edge_case_documents(spark, labelled):
    docs = make_edge_case_corpus(spark)
    scored = score_quality(docs, fit_quality_model(*labelled))
    assert scored.columns == docs.columns
    rows = scored.select("doc_id", "text", "score", "predicted").collect()
    assert Counter(row[:2] for row in rows) == Counter(make_edge_case_documents())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert {row.score for row in rows if not (row.text or "").strip()} == {0.0}


@pytest.mark.parametrize(
    ("taught", "score"), [("false", 1.0), ("quality = 1", 1.0), ("quality = 0", 0.0)]
)
def test_single_class_or_empty_training_set_gives_constant_score(
    labelled, taught, score
):
    docs, labels = labelled
    model = fit_quality_model(docs, labels.where(taught))
    assert set(row_counts(score_quality(docs, model), "score")) == {(score,)}


def test_scores_invalid_utf8_text(spark, labelled):
    # Synthetic text with deliberately invalid UTF-8 bytes.
    malformed_df = spark.sql("SELECT 1 AS doc_id, string(X'4120FF20C3') AS text")
    assert (
        0
        <= score_quality(malformed_df, fit_quality_model(*labelled))
        .select("score")
        .first()[0]
        <= 1
    )


def test_empty_corpus_returns_no_rows(labelled):
    docs, labels = labelled
    assert (
        score_quality(docs.limit(0), fit_quality_model(docs.limit(0), labels)).count()
        == 0
    )


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    scores = queries.quality_scores(spark, medium_dir)
    labels = read_table(spark, medium_dir, "labels")
    rows = scores.join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.predicted == row.quality for row in held_out]) >= 0.97
    assert (
        roc_area([row.score for row in held_out], [row.quality for row in held_out])
        >= 0.99
    )

    flipped_quality = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels.withColumn("quality", flipped_quality).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read_table(spark, medium_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert row_counts(queries.quality_scores(spark, str(tmp_path)), "*") == row_counts(
        scores, "*"
    )
