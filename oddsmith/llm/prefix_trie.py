"""Build a trie of conversation prefixes and compute the tokens saved by prefix caching.

With prefix caching, a model computes a prefix once, however many conversations share it. Each
distinct sequence of leading turns is a node, and the conversations that start with it are its
members. The root represents the empty prefix.

Turns are hashed as they are read. A prefix is identified by the XOR of its turns' hashes, each of
which includes the turn's position, so two prefixes of equal length collide with probability
2**-128. The XOR can be computed block by block, so a conversation may have any number of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Mapping
from itertools import batched, groupby
from operator import add, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsmith.llm.batches import limit_arrow_batch_size
from oddsmith.llm.euler_tour import subtree_sums
from oddsmith.llm.frames import LookupTable, text_or_empty
from oddsmith.storage import MaterializeFn, materialize, scratch_tables

# Maximum number of conversation ids per chunk when serialising a node's ids.
IDS_PER_LIST = 2**14

# Number of nodes on a conversation's path that are co-located when Euler tour ranking starts.
_PATH_NODES = 1_024

# monotonically_increasing_id stores the partition id above these low-order bits.
_ROW_BITS = 33

_DIGESTS_PER_BATCH = 10_000


class PrefixTrie(NamedTuple):
    """A trie's ``nodes``, and ``endings``, which maps each ``conv_id`` to its terminal ``node``.

    Besides the ``node`` key, each node has:

    - ``conv_id``, its smallest member, and ``depth``, its turn count; together also a unique key.
    - ``parent_conv_id``, the parent's smallest member; null for the root.
    - ``n_convs``, ``n_children`` and ``n_leaves``: counts of members, children and subtree leaves.
    - ``saved_tokens``: the size of each node's last turn times its number of members beyond the
      first, summed over the subtree.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    size: Callable[[Column], Column] = F.length,
) -> PrefixTrie:
    """Build a trie from rows with an integer ``conv_id``, a ``turn``, a ``role`` and a ``text``.

    ``conv_ids`` may list additional conversations, which have no turns and end at the root.
    ``size`` returns a text's token count; by default it counts code points.

    Turns are equal if their role and full text match, treating null as empty. They are ordered by
    ``turn``, nulls first, with ties broken by role and then text. A duplicate row counts as another
    turn. Extra columns and rows with a null ``conv_id`` are ignored. With no conversations, the
    trie is empty and has no root.
    """
    with scratch_tables(turns.sparkSession, "trie") as keep:
        prefixes = keep(
            _compute_prefix_hashes(
                _build_turn_digests(turns, conv_ids, size, keep), keep
            )
        )
        prefix_stats = prefixes.groupBy(
            "depth", "high", "low", "parent_high", "parent_low"
        ).agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            (F.sum("size") - F.min("size")).alias("saved_tokens"),
        )
        depth = F.col("depth")
        nodes = prefix_stats.select(
            _node_key(depth, "high", "low").alias("key"),
            F.when(depth > 0, _node_key(depth - 1, "parent_high", "parent_low")).alias(
                "parent_key"
            ),
            F.concat_ws(":", "conv_id", "depth").alias("name"),
            F.struct("conv_id", F.floor(depth / _PATH_NODES).alias("part")).alias(
                "near"
            ),
            *("conv_id", "depth", "n_convs", "saved_tokens"),
        )
        nodes = keep(nodes)
        subtree_totals = subtree_sums(nodes, ["saved_tokens"], keep)
        node_stats = subtree_totals.join(nodes.drop("saved_tokens"), "name").select(
            F.col("key").alias("node"),
            *("conv_id", "depth"),
            F.substring_index("parent_name", ":", 1)
            .cast("bigint")
            .alias("parent_conv_id"),
            *("n_convs", "n_children", "n_leaves", "saved_tokens"),
        )
        terminal_key = _node_key(
            F.max(depth), F.max_by("high", depth), F.max_by("low", depth)
        )
        endings = prefixes.groupBy("conv_id").agg(terminal_key.alias("node"))
        return PrefixTrie(
            materialize(node_stats, "trie"), materialize(endings, "endings")
        )


def add_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the digest of the sorted, comma-joined ids ending there.

    The ids are sorted and serialised in parallel. SHA-256 cannot be parallelised, so each node's
    chunks are then streamed through a single task, which holds one batch in memory at a time.
    """
    limit_arrow_batch_size(trie.nodes.sparkSession)
    sorted_endings = _add_global_order(trie.endings, "node", "conv_id")
    ids = F.array_sort(F.collect_list("conv_id")).cast("array<string>")
    id_chunks = sorted_endings.groupBy("node", F.expr(f"place DIV {IDS_PER_LIST}")).agg(
        F.min("conv_id").alias("first"),
        F.array_join(ids, ",").cast("binary").alias("ids"),
    )
    by_node = (
        id_chunks.repartition("node")
        .sortWithinPartitions("node", "first")
        .select("node", "ids")
    )
    digests = by_node.mapInArrow(_hash_id_lists, "node binary, ends_sha256 string")
    return trie.nodes.join(digests, "node", "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def _build_turn_digests(
    turns: DataFrame,
    conv_ids: DataFrame | None,
    size: Callable[[Column], Column],
    keep: MaterializeFn,
) -> DataFrame:
    """Return each turn's ``digest`` and ``size``, plus a null-digest root row per conversation.

    Only turns that share a turn number carry their role and text, as the tiebreaker column ``tie``.
    """
    conv_id = F.col("conv_id").cast("bigint").alias("conv_id")
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    text = text_or_empty()
    content = F.concat_ws(":", F.octet_length(role), role, text)
    full_turns = turns.dropna(subset="conv_id").select(
        conv_id,
        "turn",
        F.unhex(F.substring(F.sha2(content, 256), 1, 32)).alias("digest"),
        size(text).cast("bigint").alias("size"),
        F.struct(role.alias("role"), text.alias("text")).alias("tie"),
    )
    digests = keep(full_turns.drop("tie"))
    turn_key = F.struct("conv_id", "turn")
    root_rows = digests.select("conv_id")
    if conv_ids is not None:
        root_rows = root_rows.union(conv_ids.select(conv_id).dropna())
    duplicate_keys = (
        digests.groupBy(turn_key.alias("key")).count().where(F.col("count") > 1)
    )
    tie_lookup = LookupTable(duplicate_keys, keep)
    if tie_lookup.is_empty:
        digests = digests.withColumn(
            "tie", F.lit(None).cast(full_turns.schema["tie"].dataType)
        )
    else:
        digests = tie_lookup.extend(
            full_turns,
            turn_key,
            lambda entry: {"tie": F.when(entry.isNotNull(), full_turns.tie)},
        )
    root_rows = root_rows.distinct().withColumn("size", F.lit(0))
    return digests.unionByName(root_rows, allowMissingColumns=True)


def _compute_prefix_hashes(digests: DataFrame, keep: MaterializeFn) -> DataFrame:
    """Return both halves of the prefix hash and its parent's hash, per conversation and ``depth``."""
    is_turn = F.col("digest").isNotNull()
    ordered = keep(
        _add_global_order(digests, "conv_id", is_turn, "turn", "tie").drop(
            "turn", "tie"
        )
    )
    ordered = ordered.withColumn("block", F.shiftright("place", _ROW_BITS))
    with_depth = _add_running_totals(
        ordered, {"depth": is_turn.cast("bigint")}, F.sum, add
    )
    turn_hashes = {
        half: F.when(
            is_turn, F.xxhash64("depth", F.substring("digest", start, 8))
        ).otherwise(0)
        for half, start in (("high", 1), ("low", 9))
    }
    hashed = _add_running_totals(
        with_depth, turn_hashes, F.bit_xor, lambda acc, x: acc.bitwiseXOR(x)
    )
    parent_hashes = [
        F.col(half).bitwiseXOR(turn_hash).alias(f"parent_{half}")
        for half, turn_hash in turn_hashes.items()
    ]
    return hashed.select("conv_id", "depth", "size", *turn_hashes, *parent_hashes)


def _add_global_order(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort rows across partitions and add a monotonically increasing ``place`` column."""
    ordered = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return ordered.withColumn("place", F.monotonically_increasing_id())


def _add_running_totals(
    df: DataFrame,
    values: Mapping[str, Column],
    agg_fn: Callable[[Column], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add a running aggregate of each value per conversation, including the current row."""
    block_keys = ["conv_id", "block"]
    preceding_blocks = Window.partitionBy("conv_id").orderBy("block")
    preceding_blocks = preceding_blocks.rowsBetween(Window.unboundedPreceding, -1)
    block_offsets = df.groupBy(block_keys).agg(
        *[
            agg_fn(agg_fn(value)).over(preceding_blocks).alias(f"{name}_before")
            for name, value in values.items()
        ]
    )
    # Rows are sorted by conversation, so only a block's first conversation can have earlier rows.
    joined = df.join(F.broadcast(block_offsets.dropna()), block_keys, "left")
    block_window = (
        Window.partitionBy(block_keys)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return joined.withColumns(
        {
            name: combine_fn(
                F.coalesce(f"{name}_before", F.lit(0)), agg_fn(value).over(block_window)
            )
            for name, value in values.items()
        }
    )


def _node_key(depth: Column, high: Column | str, low: Column | str) -> Column:
    return F.unhex(
        F.concat(*[F.lpad(F.hex(part), 16, "0") for part in (depth, high, low)])
    )


def _hash_id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[bytes, str]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for node, id_chunks in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(id_chunks)[1])
            for _, ids in id_chunks:
                digest.update(b"," + ids)
            yield node, digest.hexdigest()

    for rows in batched(iter_digests(), _DIGESTS_PER_BATCH):
        yield pa.record_batch(
            [*map(pa.array, zip(*rows))], names=["node", "ends_sha256"]
        )
