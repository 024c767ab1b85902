"""Detect near-duplicates with SimHash fingerprints (Charikar, 2002) and Golay-code fuzzy hashing.

Each fingerprint is split into three segments. If two fingerprints differ in at most two bits, one
segment matches exactly and the next differs in at most two bits, so they share the first segment
and a Golay index of the second. Those two values form a bucket key. With three differing bits, two
segments differ in at most two bits each, and the key combines a Golay index of each. Candidates in
a bucket are verified by Hamming distance, so there are no false negatives or false positives.

Only distinct fingerprints are joined. Fingerprints under a hot key are rebucketed with keys whose
buckets are small by construction, and each bucket emits a spanning forest instead of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.llm import golay
from oddsmith.llm.batches import (
    limit_arrow_batch_size,
    lengths_to_offsets,
    expand_run_lengths,
    slice_bounds,
    split_words,
)
from oddsmith.llm.components import EDGES_SCHEMA, connected_components, to_star_edges
from oddsmith.llm.frames import (
    LookupTable,
    id_from_row_key,
    row_key,
    text_or_empty,
    deduplicate_by_row_key,
)
from oddsmith.storage import MaterializeFn, materialize, scratch_tables

SEED = 42
MAX_DISTANCE = 3

# Bit offset and width of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))

# A key with more fingerprints than this is treated as a hot key.
MAX_BUCKET = 256

# Hot keys are rebucketed on all but this many bits, which caps a bucket at 4,096 fingerprints.
FREE_BITS = 12

_MEMBERS_PER_SLICE = 2**15


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text, as a long.

    Text is split on ASCII whitespace, and A to Z are lowercased. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles, counting duplicates. A text shorter than one
    shingle is treated as a single shingle, and a text with no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        chunks = (
            texts.slice(*bounds) for bounds in slice_bounds(pc.binary_length(texts))
        )
        return pa.array(
            np.concatenate(
                [_compute_simhashes(chunk, shingle_words) for chunk in chunks]
            )
        )

    return fingerprint(text)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns ``doc_id``, ``fingerprint`` as a long, ``component_id`` (the component's smallest id),
    and ``kept``, which is true for exactly one row per component. Other columns are ignored.

    Null and blank texts have fingerprint zero and are matched like any other text. Rows with the
    same id and text are deduplicated to one row. Null ids sort last. An empty corpus returns no
    rows.
    """
    with scratch_tables(docs.sparkSession, "near-copies") as keep:
        members = materialize(
            _assign_components(
                deduplicate_by_row_key(docs), shingle_words, max_distance, keep
            )
        )
    return members.select(
        id_from_row_key(F.col("key")).alias("doc_id"),
        "fingerprint",
        id_from_row_key(F.col("keeper")).alias("component_id"),
        (F.col("key") == F.col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with their columns unchanged."""
    docs = deduplicate_by_row_key(docs)
    with scratch_tables(docs.sparkSession, "near-copies") as keep:
        members = _assign_components(docs, shingle_words, max_distance, keep)
        duplicate_keys = LookupTable(
            members.where(F.col("key") != F.col("keeper")).select("key")
        )
    return duplicate_keys.missing(docs, row_key())


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, keep: MaterializeFn
) -> DataFrame:
    """Build edges between distinct ``fingerprint`` values, as connected as all close pairs."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be from 0 to {MAX_DISTANCE} bits.")

    def generate_golay_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _golay_bucket_keys(batch["fingerprint"].to_numpy(), max_distance)

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch["members"]
            for bounds in slice_bounds(buckets.value_lengths(), _MEMBERS_PER_SLICE):
                yield _spanning_edges(buckets.slice(*bounds), max_distance)

    keyed_df = fingerprints.mapInArrow(
        generate_golay_keys, "key bigint, fingerprint bigint"
    )
    hot_keys = LookupTable(
        keyed_df.groupBy("key").count().where(F.col("count") > MAX_BUCKET), keep
    )
    if not hot_keys.is_empty:
        skewed_df = (
            hot_keys.matching(keyed_df, F.col("key")).select("fingerprint").distinct()
        )
        unskewed_df = hot_keys.missing(keyed_df, F.col("key"))
        keyed_df = unskewed_df.unionByName(_masked_bucket_keys(skewed_df, max_distance))
    buckets = keyed_df.groupBy("key").agg(
        F.collect_list("fingerprint").alias("members")
    )
    candidate_buckets = buckets.where(F.size("members") > 1).select("members")
    return candidate_buckets.mapInArrow(verify_candidates, EDGES_SCHEMA).distinct()


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, keep: MaterializeFn
) -> DataFrame:
    """Return each document's ``key``, ``fingerprint`` and ``keeper`` (its component's minimum key)."""
    limit_arrow_batch_size(docs.sparkSession)
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    doc_fingerprints = keep(docs.select(row_key().alias("key"), fingerprint))
    distinct_fingerprints = keep(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("first"), F.count("*").alias("n")
        )
    )
    edges = build_fingerprint_edges(
        distinct_fingerprints.select("fingerprint"), max_distance, keep
    )
    roots = connected_components(edges, keep).withColumnRenamed("node", "fingerprint")
    joined_df = distinct_fingerprints.join(roots, "fingerprint", "left")
    labeled_df = keep(joined_df.withColumn("root", F.coalesce("root", "fingerprint")))
    components = labeled_df.groupBy(F.col("root").alias("key")).agg(
        F.min("first").alias("keeper"), F.sum("n").alias("size")
    )
    duplicate_components = LookupTable(components.where(F.col("size") > 1), keep)
    matched_df = duplicate_components.matching(labeled_df, F.col("root"), "keeper")
    canonical_keys = LookupTable(
        matched_df.select(F.col("fingerprint").alias("key"), "keeper"), keep
    )
    return canonical_keys.extend(
        doc_fingerprints,
        F.col("fingerprint"),
        lambda entry: {"keeper": F.coalesce(entry["keeper"], "key")},
    )


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, offsets = split_words(pc.ascii_lower(texts.fill_null("")))
    # Join all words with single spaces so that every shingle is a slice of one string.
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")
    data = joined.cast(pa.binary())[0].as_py()
    word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)

    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_indices, positions = expand_run_lengths(n_shingles)
    start = offsets[text_indices] + positions
    stop = np.minimum(start + shingle_words, offsets[text_indices + 1])
    spans = map(slice, word_starts[start].tolist(), (word_starts[stop] - 1).tolist())
    digests = map(xxhash.xxh64_intdigest, map(data.__getitem__, spans), repeat(SEED))
    hash_bytes = (
        np.fromiter(digests, "<u8", len(text_indices)).view(np.uint8).reshape(-1, 8)
    )

    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
    bin_offsets = text_indices * 256
    n_bins = len(texts) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=n_bins).reshape(-1, 256)
        @ byte_to_bits
        for byte_values in hash_bytes.T
    ]
    is_set = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()


def _golay_bucket_keys(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket key for each pairing of a segment's anchor with a Golay index of the next."""
    segments = [(fingerprints >> offset) & (2**width - 1) for offset, width in SEGMENTS]
    indices = [golay.nearby_indices(segment) for segment in segments]
    for table_id, segment in enumerate(segments):
        anchors = (
            segment[:, None] if max_distance < len(SEGMENTS) else indices[table_id]
        )
        anchors = anchors[:, :, None]
        next_indices = indices[(table_id + 1) % len(SEGMENTS)][:, None, :]
        keys = (
            ((table_id << golay.WORD_BITS) | anchors) << golay.INDEX_BITS
        ) | next_indices
        is_valid = (anchors >= 0) & (next_indices >= 0)
        key_fingerprints = fingerprints[np.nonzero(is_valid)[0]]
        yield pa.record_batch({"key": keys[is_valid], "fingerprint": key_fingerprints})


def _masked_bucket_keys(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Generate a bucket key for every way of masking out ``max_distance`` groups of bits."""
    width = FREE_BITS // max(1, max_distance)
    group_masks = [(2**width - 1 << offset) % 2**64 for offset in range(0, 64, width)]
    masks = np.array(
        [sum(subset) for subset in combinations(group_masks, max_distance)], np.uint64
    )
    exploded_masks = F.explode(F.lit(masks.view(np.int64)))
    key = F.xxhash64("mask", F.col("fingerprint").bitwiseOR(F.col("mask")))
    return fingerprints.withColumn("mask", exploded_masks).select(
        key.alias("key"), "fingerprint"
    )


def _spanning_edges(buckets: pa.Array, max_distance: int) -> pa.RecordBatch:
    """Compare all pairs in each bucket and return a spanning forest of those within the distance."""
    sizes = buckets.value_lengths().to_numpy()
    members = buckets.flatten().to_numpy()
    bucket_indices, positions = expand_run_lengths(sizes)
    n_remaining = sizes[bucket_indices] - positions - 1
    active = np.arange(len(members))
    sources = [members[:0]]
    targets = [members[:0]]
    for offset in range(1, sizes.max()):
        active = active[n_remaining[active] >= offset]
        left = members[active]
        right = members[active + offset]
        is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        sources.append(left[is_match])
        targets.append(right[is_match])
    return to_star_edges(np.concatenate(sources), np.concatenate(targets))
