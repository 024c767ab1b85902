"""Test cross-entropy difference scoring against pure-Python reference n-gram models."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from statistics import fmean

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from oddsmith.llm import queries
from oddsmith.llm.lm_scoring import cross_entropy_difference
from oddsmith.sources.tables import read_table
from tests.brute_force import roc_area
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_corpus,
    make_edge_case_documents,
    generate_text,
    word_tokenizer_file,
)
from tests.support import assert_same_rows, get_physical_plan


class ReferenceLanguageModel:
    """Dictionary-based n-gram model with interpolated absolute discounting."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.tokenizer = Tokenizer.from_file(word_tokenizer_file())
        self.order = order
        self.following = defaultdict(Counter)
        for *context, token in (ngram for text in texts for ngram in self.grams(text)):
            for start in range(order):
                self.following[tuple(context[start:])][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.following.items()
        }

    def grams(self, text: str | None) -> list[list]:
        ids = self.tokenizer.encode(text or "", add_special_tokens=False).ids
        padded = ["mark"] * (self.order - 1) + ids + ["mark"]
        return [padded[start : start + self.order] for start in range(len(ids) + 1)]

    def loss(self, text: str | None) -> float:
        return fmean(-math.log2(self.probability(ngram)) for ngram in self.grams(text))

    def probability(self, ngram: list) -> float:
        if not ngram:
            return 1 / (self.tokenizer.get_vocab_size() + 1)
        backoff_prob = self.probability(ngram[1:])
        counts = self.following.get(tuple(ngram[:-1]))
        if not counts:
            return backoff_prob
        total = self.totals[tuple(ngram[:-1])]
        return (
            max(counts[ngram[-1]] - 0.7, 0) + 0.7 * len(counts) * backoff_prob
        ) / total


def reference_scores(
    documents: list, target_texts: list, order: int, n_folds: int
) -> list:
    def assign_fold(text: str | None) -> int:
        return (
            int.from_bytes(xxhash.xxh64(text or "", 42).digest(), signed=True) % n_folds
        )

    background_model = ReferenceLanguageModel([text for _, text in documents], order)
    target_models = [
        ReferenceLanguageModel(
            [
                text
                for text in target_texts
                if n_folds == 1 or assign_fold(text) != held_out_fold
            ],
            order,
        )
        for held_out_fold in range(n_folds)
    ]
    scores = []
    for doc_id, text in documents:
        target_loss = target_models[assign_fold(text)].loss(text)
        background_loss = background_model.loss(text)
        scores.append(
            (
                doc_id,
                len(background_model.grams(text)),
                target_loss,
                background_loss,
                target_loss - background_loss,
            )
        )
    return scores


@pytest.mark.parametrize(
    ("order", "n_folds", "target"),
    [
        (1, 1, [generate_text(1, 200)]),
        (2, 1, []),
        (3, 1, [generate_text(6, 40), None, "Words that the corpus lacks."]),
        (
            3,
            3,
            [
                *(generate_text(seed, 40) for seed in range(9)),
                None,
                "Words that the corpus lacks.",
            ],
        ),
    ],
)
def test_scores_match_reference_models(spark, monkeypatch, order, n_folds, target):
    monkeypatch.setattr("oddsmith.llm.lm_scoring.MAX_PARTIAL_GRAMS", 10)
    target_df = make_corpus(spark, enumerate(target)).select("text")
    actual = cross_entropy_difference(
        make_edge_case_corpus(spark),
        target_df,
        word_tokenizer_file(),
        order,
        n_folds=n_folds,
    )
    assert_same_rows(
        actual, reference_scores(make_edge_case_documents(), target, order, n_folds)
    )


def test_query_scores_match_reference_bigram_models(spark, small_dir):
    docs, labels = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    high_quality_texts = [
        row.text for row in docs.join(labels.where("quality = 1"), "doc_id").collect()
    ]
    expected = reference_scores(
        docs.select("doc_id", "text").collect(), high_quality_texts, order=2, n_folds=5
    )
    actual = queries.target_similarity_scores(spark, small_dir)
    assert not re.search(
        r"hashpartitioning\((block|wanted_by)", get_physical_plan(actual)
    )
    assert_same_rows(actual, expected)


def test_random_labels_give_chance_level_auc(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    docs = docs.withColumn("heads", F.pmod(F.xxhash64("doc_id"), F.lit(2)))
    scores = cross_entropy_difference(
        docs, docs.where("heads = 1"), word_tokenizer_file()
    )
    rows = scores.join(docs.select("doc_id", "heads"), "doc_id").collect()
    assert (
        0.44
        < roc_area([-row.score for row in rows], [row.heads for row in rows])
        < 0.56
    )


def test_empty_corpus_returns_no_rows(spark):
    docs = make_corpus(spark, [(1, "Some words.")])
    assert (
        cross_entropy_difference(docs.limit(0), docs, word_tokenizer_file()).count()
        == 0
    )


def test_held_out_high_quality_documents_are_closer_to_target_than_low_quality(
    spark, medium_dir
):
    scores = queries.target_similarity_scores(spark, medium_dir)
    assert scores.count() == read_table(spark, medium_dir, "documents").count()
    rows = scores.join(read_table(spark, medium_dir, "labels"), "doc_id").collect()
    assert roc_area([-row.score for row in rows], [row.quality for row in rows]) > 0.95
