"""Document scoring by cross-entropy difference between two n-gram language models.

Follows Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010). One model
is trained on a target corpus and the other on the full corpus. Both use the same order, the same
interpolated absolute discounting, and the same subword vocabulary, which has no out-of-vocabulary
words. They therefore differ only in their training data.

The target is often a subset of the corpus, and a model is biased towards its own training texts.
To avoid this leakage, texts are split into folds and each is scored by an out-of-fold target model.

N-grams are not pruned, so the models are stored as a table that can be arbitrarily large.
Documents are scored in blocks, and each block fetches the entries it needs with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.execution import BLOCKS_PER_TASK
from oddsmith.llm.batches import (
    to_binary_array,
    from_binary_array,
    limit_arrow_batch_size,
    lengths_to_offsets,
    slice_batches,
)
from oddsmith.llm.frames import doc_id, valid_utf8_text
from oddsmith.llm.tokens import Encoder, Vocabulary
from oddsmith.storage import materialize, scratch_tables

# An n-gram's token ids are packed into one long, with the last token in the lowest bits.
TOKEN_BITS = 21
MAX_ORDER = 3

BLOCK_TOKENS = 6 * 2**20

# A task flushes its partial counts once it has buffered more than this many n-grams.
MAX_PARTIAL_GRAMS = 2**20

_BACKGROUND = "background"
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, target_loss double, background_loss double"
)


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    tokenizer_path: str,
    order: int = 2,
    discount: float = 0.7,
    n_folds: int = 5,
) -> DataFrame:
    """Score each document by its similarity to the ``target`` texts relative to the full corpus.

    Returns ``doc_id``, ``n_tokens``, each model's mean loss in bits per token, and ``score``, the
    target loss minus the background loss. Lower scores are closer to the target. Folds are assigned
    by text hash, so documents inside and outside the target can be ranked together. With
    ``n_folds=1`` one model is trained on the whole target, which is appropriate when the target
    does not overlap with ``docs``.

    An end-of-sequence token is appended to every text and scored, so a null or empty text has one
    token and a finite score. Every row is counted and scored, including rows with a null or
    duplicate id, and identical texts get identical scores. An empty target yields a uniform model,
    an empty corpus returns no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    vocabulary = Vocabulary(spark, tokenizer_path)
    if not 1 <= order <= MAX_ORDER or vocabulary.size >= 2**TOKEN_BITS:
        raise ValueError(f"An n-gram holds 1 to {MAX_ORDER} ids of {TOKEN_BITS} bits.")
    if not 0 < discount <= 1:
        raise ValueError("The discount must be above 0 and at most 1.")
    if n_folds < 1:
        raise ValueError("Need at least one fold.")
    fold = F.pmod(F.xxhash64("text"), F.lit(n_folds))
    texts = docs.select(doc_id(), valid_utf8_text().alias("text")).withColumn(
        "fold", fold
    )
    target = target.select(valid_utf8_text().alias("text")).withColumn("fold", fold)
    fold_cols = [f"target_{i}" for i in range(n_folds)]
    with scratch_tables(spark, "n-grams") as keep:
        corpus_counts = _count_ngrams(
            texts.withColumn("fold", F.lit(0)), vocabulary, order, [_BACKGROUND]
        )
        partial_counts = corpus_counts.unionByName(
            _count_ngrams(target, vocabulary, order, fold_cols), True
        ).fillna(0)
        counts = keep(
            partial_counts.groupBy("gram").agg(*_sums([_BACKGROUND, *fold_cols]))
        )
        n_tokens = counts.agg(F.sum(_BACKGROUND)).first()[0] or 0
        if n_folds > 1:
            target_total = sum(map(F.col, fold_cols))
            counts = counts.withColumns(
                {name: target_total - F.col(name) for name in fold_cols}
            )
        losses = _compute_ngram_losses(
            counts, [_BACKGROUND, *fold_cols], order, discount, vocabulary.size + 1
        )
        losses = losses.select(
            "gram", F.array(*fold_cols).alias("by_fold"), _BACKGROUND
        )
        losses = materialize(losses, "models")
    min_blocks = BLOCKS_PER_TASK * spark.sparkContext.defaultParallelism
    blocks_per_fold = math.ceil(max(min_blocks, n_tokens / BLOCK_TOKENS) / n_folds)
    scores = _score_documents(
        texts, losses, vocabulary, order, n_folds, blocks_per_fold
    )
    return scores.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def _sums(models: Sequence[str]) -> list[Column]:
    return [F.sum(model).alias(model) for model in models]


def _encode_ngrams(
    ids: np.ndarray, offsets: np.ndarray, order: int, eos_id: int
) -> np.ndarray:
    """Return the packed n-gram ending at each token. ``eos_id`` both ends and left-pads a text."""
    tokens = np.insert(ids.astype(np.int64), offsets[1:], eos_id)
    starts = offsets[:-1] + np.arange(len(offsets) - 1)
    grams, lagged = tokens.copy(), tokens
    for lag in range(1, order):
        lagged = np.roll(lagged, 1)
        lagged[starts] = eos_id
        grams |= lagged << (TOKEN_BITS * lag)
    return grams


def _count_ngrams(
    texts: DataFrame, vocabulary: Vocabulary, order: int, fold_cols: Sequence[str]
) -> DataFrame:
    """Return partial n-gram counts per partition, with one count column for each ``fold``."""

    def count_slice(batch: pa.RecordBatch, encoder: Encoder) -> pa.Table:
        ids, offsets = encoder.encode(batch["text"])
        grams = pc.dictionary_encode(
            _encode_ngrams(ids, offsets, order, vocabulary.size)
        )
        n_grams = len(grams.dictionary)
        fold = batch["fold"].to_numpy().astype(np.int64)
        flat_idx = (
            np.repeat(fold * n_grams, np.diff(offsets) + 1) + grams.indices.to_numpy()
        )
        counts = np.bincount(flat_idx, minlength=len(fold_cols) * n_grams).reshape(
            len(fold_cols), n_grams
        )
        return pa.table([grams.dictionary, *counts], names=["gram", *fold_cols])

    def merge_counts(partials: list[pa.Table]) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(partials).group_by("gram", use_threads=False)
        sums = grouped.aggregate([(name, "sum") for name in fold_cols])
        return sums.rename_columns(
            {f"{name}_sum": name for name in fold_cols}
        ).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, partials = vocabulary.encoder(), []
        for batch in slice_batches(batches):
            partials.append(count_slice(batch, encoder))
            if sum(map(len, partials)) > MAX_PARTIAL_GRAMS:
                yield from merge_counts(partials)
                partials = []
        if partials:
            yield from merge_counts(partials)

    schema = ", ".join(f"{name} bigint" for name in ["gram", *fold_cols])
    return texts.select("text", "fold").mapInArrow(count_partition, schema)


def _compute_ngram_losses(
    counts: DataFrame,
    models: Sequence[str],
    order: int,
    discount: float,
    n_symbols: int,
) -> DataFrame:
    """Compute each model's loss in bits for every corpus n-gram, interpolating up from unigrams.

    Skew is bounded: the number of rows per join key is at most the vocabulary size.
    """

    def ngram_suffix(n_tokens: int) -> Column:
        return F.col("gram").bitwiseAND(2 ** (TOKEN_BITS * n_tokens) - 1)

    def probability(model: str) -> Column:
        total = F.col(f"{model}_total")
        lower_prob = F.col(f"{model}_lower")
        discounted = F.greatest(F.col(model) - discount, F.lit(0.0))
        backoff_mass = discount * F.col(f"{model}_types")
        return (
            F.when(total > 0, (discounted + backoff_mass * lower_prob) / total)
            .otherwise(lower_prob)
            .alias(model)
        )

    probs = None
    for length in range(1, order + 1):
        grams = counts.groupBy(ngram_suffix(length).alias("gram")).agg(*_sums(models))
        grams = grams.withColumn("context", F.shiftright("gram", TOKEN_BITS))
        contexts = grams.groupBy("context").agg(
            *[F.sum(model).alias(f"{model}_total") for model in models],
            *[F.count_if(F.col(model) > 0).alias(f"{model}_types") for model in models],
        )
        observed = grams.where(F.col("background") > 0).join(contexts, "context")
        if probs is None:
            observed = observed.withColumns(
                {f"{model}_lower": F.lit(1 / n_symbols) for model in models}
            )
        else:
            lower_order = probs.toDF("ending", *[f"{model}_lower" for model in models])
            observed = observed.withColumn("ending", ngram_suffix(length - 1)).join(
                lower_order, "ending"
            )
        probs = observed.select("gram", *map(probability, models))
    return probs.select("gram", *[(-F.log2(model)).alias(model) for model in models])


def _score_documents(
    texts: DataFrame,
    losses: DataFrame,
    vocabulary: Vocabulary,
    order: int,
    n_folds: int,
    blocks_per_fold: int,
) -> DataFrame:
    """Average the n-gram losses per document. Token ids are shuffled only once, by block."""
    dtype = np.min_scalar_type(vocabulary.size)
    eos_id = vocabulary.size

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.encoder()
        for batch in slice_batches(batches):
            ids, offsets = encoder.encode(batch["text"])
            packed = to_binary_array(ids.astype(dtype), offsets)
            yield batch.select(["block", "doc_id"]).append_column("ids", packed)

    def iter_ngram_batches(
        block: pa.Table,
    ) -> Iterable[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        for batch in slice_batches(block.to_batches(), "ids"):
            ids, offsets = from_binary_array(batch["ids"], dtype)
            yield batch, _encode_ngrams(ids, offsets, order, eos_id), np.diff(
                offsets
            ) + 1

    def list_distinct_ngrams(block: pa.Table) -> pa.Table:
        batch_grams = pa.chunked_array(
            [pc.unique(grams) for _, grams, _ in iter_ngram_batches(block)]
        )
        distinct = pc.unique(batch_grams)
        return pa.table(
            {"wanted_by": pa.repeat(block["block"][0], len(distinct)), "gram": distinct}
        )

    def score_block(block: pa.Table, entries: pa.Table) -> pa.Table:
        model_grams = entries["gram"].combine_chunks()
        results = []
        for batch, grams, n_tokens in iter_ngram_batches(block):
            indices = pc.index_in(grams, model_grams).to_numpy()
            starts = lengths_to_offsets(n_tokens)[:-1]
            columns = {"doc_id": batch["doc_id"], "n_tokens": n_tokens}
            for name in ("target_loss", "background_loss"):
                columns[name] = (
                    np.add.reduceat(entries[name].to_numpy()[indices], starts)
                    / n_tokens
                )
            results.append(pa.table(columns))
        return pa.concat_tables(results)

    # Hash both id and text to avoid skew from null ids and from duplicate texts.
    block_in_fold = F.pmod(F.xxhash64("doc_id", "text", "fold"), F.lit(blocks_per_fold))
    block_id = n_folds * block_in_fold + F.col("fold")
    n_blocks = n_folds * blocks_per_fold
    encoded = texts.select(
        block_id.cast("int").alias("block"), "doc_id", "text"
    ).mapInArrow(encode_partition, "block int, doc_id bigint, ids binary")
    blocks = encoded.repartitionById(n_blocks, "block").groupBy("block")
    lookup_keys = blocks.applyInArrow(
        list_distinct_ngrams, "wanted_by int, gram bigint"
    )
    entries = lookup_keys.join(losses, "gram").select(
        "wanted_by",
        "gram",
        F.get("by_fold", F.col("wanted_by") % n_folds).alias("target_loss"),
        F.col(_BACKGROUND).alias("background_loss"),
    )
    entries = entries.repartitionById(n_blocks, "wanted_by").groupBy("wanted_by")
    return blocks.cogroup(entries).applyInArrow(score_block, _SCORES_SCHEMA)
