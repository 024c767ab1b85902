"""Train a quality classifier on labelled documents and use it to score a corpus.

The model is a Naive Bayes support vector machine (NBSVM) over hashed n-grams. It is trained on a
bounded sample that Spark draws and featurises. Scoring is map-only, with no shuffle, and the
broadcast weights have a fixed size of 4 MiB.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.execution import create_local_dataframe
from oddsmith.llm import nbsvm
from oddsmith.llm.batches import (
    limit_arrow_batch_size,
    lengths_to_offsets,
    slice_bounds,
    slice_batches,
)
from oddsmith.llm.frames import doc_id, valid_utf8_text
from oddsmith.llm.nbsvm import Example, LinearModel
from oddsmith.llm.ngram_features import ngram_indicators

DEFAULT_QUALITY_THRESHOLD = 0.7


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_example_bytes: int = 64 * 2**20,
    cost: float = 1.0,
    smoothing: float = 1.0,
    seed: int = 0,
) -> LinearModel:
    """Fit the classifier on documents whose ``quality`` in ``labels`` is 0 or 1.

    Labelled documents are sampled in a pseudorandom order determined by ``seed``, until the sample
    reaches ``max_examples`` documents or ``max_example_bytes`` of text.

    Null ids, other label values and ids with conflicting labels are excluded, and duplicate rows
    count once. With no negative examples, as with an empty table, every non-blank text scores 1;
    with only negative examples, every text scores 0.
    """
    limit_arrow_batch_size(docs.sparkSession)
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy(doc_id())
        .agg(
            F.min("quality").cast("int").alias("label"),
            F.max("quality").alias("highest"),
        )
        .where(F.col("label") == F.col("highest"))
    )
    texts = docs.select(doc_id(), valid_utf8_text().alias("text"))
    texts = texts.withColumn("content", F.xxhash64("text"))
    doc_sizes = texts.select(
        "doc_id", "content", F.octet_length("text").alias("n_bytes")
    ).distinct()
    candidates = (
        doc_sizes.join(valid_labels, "doc_id")
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "content")
        .limit(max_examples)
        .collect()
    )
    cumulative_bytes = accumulate((row.n_bytes for row in candidates), initial=0)
    sample_rows = [
        (row.doc_id, row.content, position, row.label)
        for position, (row, bytes_before) in enumerate(
            zip(candidates, cumulative_bytes)
        )
        if bytes_before < max_example_bytes
    ]
    schema = "doc_id bigint, content bigint, position int, label int"
    sample = texts.join(
        F.broadcast(create_local_dataframe(docs.sparkSession, sample_rows, schema)),
        ["doc_id", "content"],
    )
    return nbsvm.fit(
        _collect_examples(sample.dropDuplicates(["position"])), cost, smoothing, seed
    )


def score_quality(
    docs: DataFrame, model: LinearModel, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, the 0/1 predicted label.

    The score depends only on the text, so identical texts score the same. A null or blank text has
    no features and scores 0 under any model. All rows and columns are preserved; an empty corpus
    returns no rows.
    """
    scored = docs.withColumn("score", _quality_score(docs, model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: LinearModel, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    return docs.where(_quality_score(docs, model) >= threshold)


def _quality_score(docs: DataFrame, model: LinearModel) -> Column:
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    bias = model.bias

    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        local_model = LinearModel(broadcast_weights.value, bias)
        scores = []
        for start, n_texts in slice_bounds(pc.binary_length(texts)):
            text_indices, features = ngram_indicators(texts.slice(start, n_texts))
            has_words = np.bincount(text_indices, minlength=n_texts) > 0
            scores.append(
                has_words
                * nbsvm.sigmoid(local_model.margins(text_indices, features, n_texts))
            )
        return pa.array(np.concatenate(scores))

    return predict_quality(valid_utf8_text())


def _collect_examples(sample: DataFrame) -> list[Example]:
    """Extract features on the executors and collect the examples in sampling order."""

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            text_indices, features = ngram_indicators(batch["text"])
            offsets = lengths_to_offsets(
                np.bincount(text_indices, minlength=batch.num_rows)
            ).astype(np.int32)
            feature_lists = pa.ListArray.from_arrays(offsets, features.astype(np.int32))
            yield batch.select(["position", "label"]).append_column(
                "features", feature_lists
            )

    schema = "position int, label int, features array<int>"
    table = (
        sample.select("position", "label", "text")
        .mapInArrow(featurise, schema)
        .toArrow()
    )
    table = table.sort_by("position")
    return [
        Example(features.values.to_numpy(), label)
        for features, label in zip(
            table["features"], table["label"].to_pylist(), strict=True
        )
    ]
