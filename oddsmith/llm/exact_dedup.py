"""Exact document deduplication using composable polynomial fingerprints.

A text's fingerprint is the polynomial with its bytes as coefficients, evaluated at a fixed base
modulo a prime (Karp and Rabin, 1987). A chunk starting at byte n contributes its own hash times the
nth power of the base, so the chunks of a large text can be hashed by different tasks and summed in
any order.

Fingerprints only identify candidates. Texts with the same fingerprint are then compared byte for
byte, chunk by chunk, so a hash collision can cost time but never merges different texts. The
comparison is an aggregation, so identical chunks are combined map-side regardless of the size of
the duplicate group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.llm.batches import limit_arrow_batch_size
from oddsmith.llm.frames import (
    LookupTable,
    bind_once,
    doc_id,
    id_from_row_key,
    row_key,
    text_or_empty,
    deduplicate_by_row_key,
)
from oddsmith.storage import MaterializeFn, scratch_tables

MODULUS = 2**61 - 1
HASH_BASE = 0x1F3D5B79A2C4E687
CHUNK_BYTES = 2**16

# Split powers into limbs narrow enough that per-chunk sums are exact in float64.
_LIMB_BITS = 21
_LIMB_SHIFTS = (0, _LIMB_BITS, 2 * _LIMB_BITS)


def normalised_text() -> Column:
    """Return the text with ASCII whitespace runs collapsed to one space, treating null as empty."""
    # The pattern skips single spaces, which avoids a replacement for nearly every word.
    return F.regexp_replace(text_or_empty(), r"[\t-\r]\s*+| \s++", " ")


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents with identical normalised text.

    Returns all input columns plus ``group_size``, ``keep_id`` (the smallest id in the group) and
    ``kept``, which is true for exactly one row per group.

    Null and empty texts form one group. Rows with the same id and text count as one document and
    produce one row. Null ids sort last. An empty corpus produces no rows.
    """
    docs = deduplicate_by_row_key(docs)
    with scratch_tables(docs.sparkSession, "copies") as keep:
        duplicates = LookupTable(_find_duplicate_groups(docs, keep))

    def build_dedup_columns(entry: Column) -> dict[str, Column]:
        return {
            "keep_id": F.when(entry.isNull(), doc_id()).otherwise(
                id_from_row_key(entry["keeper"])
            ),
            "group_size": F.coalesce(entry["group_size"], F.lit(1)),
            "kept": entry.isNull() | (entry["keeper"] == entry["key"]),
        }

    return duplicates.extend(docs, row_key(), build_dedup_columns, few_match=True)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with the input schema."""
    docs = deduplicate_by_row_key(docs)
    with scratch_tables(docs.sparkSession, "copies") as keep:
        keys_to_drop = LookupTable(
            _find_duplicate_groups(docs, keep)
            .where(F.col("key") != F.col("keeper"))
            .select("key")
        )
    return keys_to_drop.missing(docs, row_key())


def compute_fingerprints(docs: DataFrame) -> DataFrame:
    """Return each document's ``row_key`` as ``key`` and its ``fingerprint`` (length and hash)."""
    limit_arrow_batch_size(docs.sparkSession)
    is_large = F.octet_length(text_or_empty()) > CHUNK_BYTES
    keyed_docs = docs.select(row_key().alias("key"), "text")
    large_doc_chunks = _split_into_chunks(keyed_docs.where(is_large)).repartition(
        "key", "offset"
    )
    chunks = _split_into_chunks(keyed_docs.where(~is_large)).unionByName(
        large_doc_chunks
    )
    modulus, chunk_bytes = MODULUS, CHUNK_BYTES

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limbs = _power_limbs(chunk_bytes, modulus)
        for batch in batches:
            lengths, terms = [], []
            for offset, chunk in zip(
                batch["offset"].to_pylist(), batch["chunk"], strict=True
            ):
                byte_values = np.frombuffer(chunk.as_buffer(), np.uint8)
                limb_sums = (
                    limbs[:, : len(byte_values)] @ byte_values.astype(np.float64)
                ).tolist()
                chunk_hash = sum(
                    int(total) << shift for total, shift in zip(limb_sums, _LIMB_SHIFTS)
                )
                lengths.append(len(byte_values))
                terms.append(chunk_hash * pow(HASH_BASE, offset, modulus) % modulus)
            columns = [
                batch["key"],
                pa.array(lengths, pa.int64()),
                pa.array(terms, pa.int64()),
            ]
            yield pa.record_batch(columns, names=["key", "length", "term"])

    key_type = keyed_docs.schema["key"].dataType.simpleString()
    terms = chunks.mapInArrow(
        hash_chunks, f"key {key_type}, length bigint, term bigint"
    )
    doc_hash = F.sum(F.col("term").cast("decimal(20,0)")) % F.lit(modulus)
    fingerprint = F.struct(
        F.sum("length").alias("length"), doc_hash.cast("bigint").alias("hash")
    )
    return terms.groupBy("key").agg(fingerprint.alias("fingerprint"))


def _power_limbs(n_powers: int, modulus: int) -> np.ndarray:
    factors = repeat(HASH_BASE, n_powers - 1)
    powers = np.fromiter(
        accumulate(factors, lambda acc, x: acc * x % modulus, initial=1), np.int64
    )
    return np.array(
        [(powers >> shift) % 2**_LIMB_BITS for shift in _LIMB_SHIFTS], np.float64
    )


def _split_into_chunks(docs: DataFrame) -> DataFrame:
    """Explode ``text`` into chunks of its normalised bytes. Empty text yields one empty chunk."""

    def split_bytes(data: Column) -> Column:
        last_index = F.greatest(F.length(data) - 1, F.lit(0))
        return F.transform(
            F.sequence(F.lit(0), last_index, F.lit(CHUNK_BYTES)),
            lambda offset: F.struct(
                offset.alias("offset"),
                F.substring(data, offset + 1, CHUNK_BYTES).alias("chunk"),
            ),
        )

    return docs.select(
        "*", F.inline(bind_once(normalised_text().cast("binary"), split_bytes))
    ).drop("text")


def _find_duplicate_groups(docs: DataFrame, keep: MaterializeFn) -> DataFrame:
    """Return ``keeper`` and ``group_size`` for each document whose fingerprint is not unique."""
    fingerprints = keep(compute_fingerprints(docs))
    counts = fingerprints.groupBy(F.col("fingerprint").alias("key")).count()
    duplicate_fingerprints = LookupTable(
        counts.where(F.col("count") > 1).select("key"), keep
    )
    candidates = LookupTable(
        duplicate_fingerprints.matching(fingerprints, F.col("fingerprint")), keep
    )
    texts = candidates.matching(
        docs.select("doc_id", "text"), row_key(), "key", "fingerprint"
    )
    members = _verify_candidates(
        candidates.table, _split_into_chunks(texts.drop("doc_id")), keep
    )
    groups = members.groupBy("group").agg(
        F.min("key").alias("keeper"), F.count("*").alias("group_size")
    )
    groups = LookupTable(groups.withColumnRenamed("group", "key"), keep)
    return groups.matching(members, F.col("group"), "keeper", "group_size").drop(
        "group"
    )


def _verify_candidates(
    candidates: DataFrame, chunks: DataFrame, keep: MaterializeFn
) -> DataFrame:
    """Assign each candidate a ``group``, shared if and only if the bytes are identical."""
    chunk_key = F.struct("fingerprint", "offset")
    variant_counts = (
        chunks.select(chunk_key.alias("key"), "chunk").distinct().groupBy("key").count()
    )
    collisions = LookupTable(
        variant_counts.where(F.col("count") > 1).select("key"), keep
    )
    if collisions.is_empty:
        return candidates.select("key", F.col("fingerprint").alias("group"))

    # Where chunks differ, identify each variant by the smallest key of the documents containing it.
    colliding_chunks = keep(collisions.matching(chunks, chunk_key))
    variant_key = F.struct("fingerprint", "offset", "chunk")
    variant_ids = LookupTable(
        colliding_chunks.groupBy(variant_key.alias("key")).agg(
            F.min("key").alias("name")
        ),
        keep,
    )
    labelled_chunks = variant_ids.matching(colliding_chunks, variant_key, "name")
    variants = labelled_chunks.groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("offset", "name"))).alias("variant")
    )
    resolved_candidates = candidates.join(variants, "key", "left")
    return keep(
        resolved_candidates.select(
            "key", F.struct("fingerprint", "variant").alias("group")
        )
    )
