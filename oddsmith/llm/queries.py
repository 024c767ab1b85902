"""Queries that run each corpus operator with production settings on a table in a data directory.

The tables are ``documents``, ``labels`` (``doc_id``, ``quality``, ``toxic``), ``embeddings`` and
``pages``. Vocabulary files are read from ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.llm import (
    bpe,
    exact_dedup,
    line_dedup,
    lm_scoring,
    packing,
    pii,
    quality,
    simhash,
    warc,
)
from oddsmith.llm.filter_audit import audit_filters
from oddsmith.llm.frames import LookupTable, doc_id, text_or_empty
from oddsmith.llm.nbsvm import LinearModel
from oddsmith.llm.segmentation import sample_segmentations
from oddsmith.llm.text_filters import FLAG_COLUMNS, flag_documents
from oddsmith.llm.tokens import resolve_tokenizer_path
from oddsmith.llm.top_k import top_k
from oddsmith.sources.tables import read_table
from oddsmith.storage import materialize, scratch_folder, scratch_tables

log = logging.getLogger(__name__)

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

CONTEXT_LENGTH = 2048
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

# Spark config key for the PII surrogate secret, and the fallback used when it is unset.
SECRET_CONFIG_KEY = "spark.oddsmith.pii.secret"
EXAMPLE_SECRET = "public example"


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the location of each piece."""
    return pack_corpus(read_table(spark, data_dir, "documents")).drop("ids")


def target_similarity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, using those labelled good as the target corpus.

    No document is scored by a target model trained on its text, which avoids label leakage.
    """
    docs = read_table(spark, data_dir, "documents")
    good_labels = read_table(spark, data_dir, "labels").where(F.col("quality") == 1)
    good_ids = LookupTable(good_labels.select(F.col("doc_id").alias("key")).distinct())
    target_docs = good_ids.matching(docs, F.col("doc_id"))
    return lm_scoring.cross_entropy_difference(
        docs, target_docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by inner product for every fiftieth vector.

    Components are quantised as ``floor(256 * x)``, so scores are integers.
    """

    def quantise(component: Column) -> Column:
        scaled = 256 * component.cast("double")
        overflow_error = F.raise_error(
            "A component has more steps than a long can hold."
        )
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled)).otherwise(
            overflow_error
        )

    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    quantised = F.when(is_finite, F.transform("embedding", quantise)).alias("embedding")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", quantised)
    return top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines whose template appears in at least five distinct texts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_recurring_lines(docs)


def texts_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pii.pseudonymise_pii(docs, get_surrogate_secret(spark))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, train_quality_classifier(docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication on whitespace-normalised text."""
    digest = F.sha2(exact_dedup.normalised_text(), 256).alias("text_sha256")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", digest)
    groups = exact_dedup.find_exact_duplicates(docs)
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct segmentations per document and check that each decodes to its text."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", "text", F.xxhash64(text_or_empty()).alias("text_hash"))
    samples = sample_segmentations(
        docs,
        resolve_tokenizer_path(PIECE_MODEL_FILE),
        carry=["text_hash"],
        with_decoded=True,
    )
    round_trips = F.xxhash64("decoded") == F.col("text_hash")
    return samples.withColumn("round_trips", round_trips).drop("text_hash", "decoded")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and summarise each page's record."""
    summary_cols = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha1("payload"),
    }
    with scratch_folder(spark, "archives") as archive_dir, scratch_tables(
        spark, "ranges"
    ) as materialize_temp:
        warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
        records = warc.read_archives(
            spark, archive_dir, summaries=summary_cols, keep=materialize_temp
        )
        records = materialize(records.drop("target_uri", "captured_at"), "records")
    return warc.resolve_revisits(records, list(summary_cols)).select(
        "page_id", *summary_cols, "record_type", "refers_to", "problem"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents removed per language at each step of all 120 permutations of five filters.

    Filters A to E remove short, repetitive and uppercase-heavy texts, texts with symbols, and
    duplicates. The report also counts the removed documents labelled good and those labelled toxic.
    """
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    label_conditions = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    doc_labels = labels.groupBy(doc_id().alias("key")).agg(
        *[
            F.bool_or(condition).alias(name)
            for name, condition in label_conditions.items()
        ]
    )
    with scratch_tables(spark, "filter-flags") as materialize_temp:
        labelled = LookupTable(doc_labels, materialize_temp).extend(
            flag_documents(docs, ["lang"], keep=materialize_temp),
            F.col("doc_id"),
            lambda entry: {name: entry[name] for name in label_conditions},
        )
        failure_cols = dict(zip("ABCDE", map(F.col, FLAG_COLUMNS), strict=True))
        label_cols = {name: F.col(name) for name in label_conditions}
        return materialize(
            audit_filters(labelled, failure_cols, F.col("lang"), label_cols),
            "filter-audit",
        )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(
        docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE), with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_corpus(docs: DataFrame) -> DataFrame:
    """Pack a corpus with the production tokenizer and context length; return one row per piece."""
    return packing.explode_pieces(
        packing.pack(docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE), CONTEXT_LENGTH)
    )


def train_quality_classifier(docs: DataFrame, data_dir: str) -> LinearModel:
    """Fit the quality classifier on a corpus, excluding the held-out labels."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return quality.fit_quality_model(docs, labels.where(~is_held_out()))


def is_held_out() -> Column:
    """Return a predicate for the 25% of ids whose labels are held out for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def get_surrogate_secret(spark: SparkSession) -> bytes:
    """Return the configured surrogate secret, or warn and fall back to the public example."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        log.warning(
            "%s is unset, so anyone can check a guess against a surrogate.",
            SECRET_CONFIG_KEY,
        )
    return (secret or EXAMPLE_SECRET).encode()
