"""Skew-tolerant lookup join using broadcast or hot key salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.columns import column, unique_column_name

BROADCAST_BYTES = 48 * 2**20

# A key is hot if it exceeds this fraction of the rows, so there are at most 1,000 hot keys.
HOT_KEY_FRACTION = 0.001

# Per-entry overhead in a broadcast hash table, excluding the string data.
ENTRY_BYTES = 64


def estimate_text_entry_bytes(key: str) -> Column:
    """Estimate the size in bytes of a lookup row with a string key. Sum it for the table size."""
    return F.coalesce(F.octet_length(key), F.lit(0)).cast("bigint") + ENTRY_BYTES


def can_broadcast(n_bytes: int) -> bool:
    """Return whether a table of the given size is within the broadcast threshold."""
    return n_bytes <= BROADCAST_BYTES


def find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> dict[str, list[int]]:
    """Return each column's hot key hashes in at most one pass. May include false positives."""
    if not keys:
        return {}
    hashes = df.select(
        *[F.xxhash64(column(key)).alias(f"_{i}") for i, key in enumerate(keys)]
    )
    return dict(
        zip(keys, hashes.stat.freqItems(hashes.columns, HOT_KEY_FRACTION).first())
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    lookup_bytes: int,
    hot_hashes: list[int] | None = None,
) -> DataFrame:
    """Left-join a lookup table of known size that has one row per join key.

    A small table is broadcast. A large one uses a shuffle join in which hot keys, including null,
    are salted across tasks and only their lookup rows are replicated. Detecting hot keys takes an
    extra pass over ``df`` unless the caller supplies ``hot_hashes`` from ``find_hot_key_hashes``.
    """
    if can_broadcast(lookup_bytes):
        return df.join(F.broadcast(lookup_df), key, "left")
    is_hot = F.xxhash64(column(key)).isin(
        find_hot_key_hashes(df, [key])[key] if hot_hashes is None else hot_hashes
    )
    n_salts = F.when(is_hot, df.sparkSession.sparkContext.defaultParallelism).otherwise(
        1
    )
    salt_col = unique_column_name("salt")
    salted = df.withColumn(salt_col, F.spark_partition_id() % n_salts)
    replicated = lookup_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated, [key, salt_col], "left").drop(salt_col)
