"""Distributed list ranking by repeated contraction of a linked list stored as a table.

Elements are partitioned into blocks, and each block's task contracts consecutive elements into
*sublists*. The sublists form a shorter list, which is ranked the same way; an element's position is
then its sublist's position plus its offset from the sublist's head.

To co-locate neighbours, a sublist is partitioned by whichever of its two endpoints has the smaller
hash. A third of all links are chosen from both sides, so each level shrinks by at least that much
and the total shuffle volume is a small multiple of the list size. Pointer jumping alone would
shuffle the whole list log2(n) times.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.execution import choose_block_count
from oddsmith.storage import MaterializeFn


def rank_list(
    links: DataFrame, keep: MaterializeFn, locality_key: Column | None = None
) -> DataFrame:
    """Return each ``element`` with its zero-based ``position`` in the list.

    ``links`` has one row per ``element`` with its ``successor``, which is null for the tail, and
    must be acyclic. Multiple lists are each numbered from 0. If neighbours tend to share a value
    and each value covers only a few elements, pass it as ``locality_key`` to maximise contraction
    at the first level.
    """
    spark = links.sparkSession
    id_type = links.schema["element"].dataType.simpleString()
    schema = f"element {id_type}, head {id_type}, position bigint, successor {id_type}, length bigint"
    sublists = links.withColumn("length", F.lit(1).cast("bigint"))
    levels = []
    for level in count():
        n_blocks = choose_block_count(
            spark, sublists.where(F.col("successor").isNotNull()).count()
        )
        hashes = [
            F.xxhash64(F.lit(level), endpoint) for endpoint in ("element", "successor")
        ]
        min_hash = F.when(F.col("successor").isNull(), hashes[0]).otherwise(
            F.least(*hashes)
        )
        block = F.pmod(
            F.xxhash64(min_hash if level or locality_key is None else locality_key),
            F.lit(n_blocks),
        )
        bucketed = sublists.select(
            block.alias("block"), "element", "successor", "length"
        )
        blocks = bucketed.repartition(n_blocks, "block").groupBy("block")
        levels.append(keep(blocks.applyInArrow(_contract_block, schema)))
        if n_blocks == 1:
            break
        sublists = levels[-1].where(F.col("length").isNotNull())

    positions = levels.pop().select("element", "position")
    while levels:
        heads = positions.toDF("head", "head_position")
        position = (F.col("head_position") + F.col("position")).alias("position")
        positions = levels.pop().join(heads, "head").select("element", position)
        if levels:
            positions = keep(positions)
    return positions


def _contract_block(block: pa.Table) -> pa.Table:
    """Return each element's sublist head and its offset from that head.

    Head rows also carry the ``successor`` and ``length`` of the whole sublist.
    """
    elements = block["element"].combine_chunks()
    lengths = block["length"].to_numpy()
    next_idx = pc.index_in(block["successor"], elements).fill_null(-1).to_numpy()
    linked_idx = np.flatnonzero(next_idx >= 0)
    tail_idx = np.flatnonzero(next_idx < 0)
    head = np.arange(len(block))
    position = np.zeros(len(block), np.int64)
    head[next_idx[linked_idx]], position[next_idx[linked_idx]] = (
        linked_idx,
        lengths[linked_idx],
    )
    has_predecessor = position > 0
    for _ in range(len(block).bit_length()):
        position = position + position[head]
        head = head[head]
    if has_predecessor[head].any():
        raise ValueError("The links hold a cycle.")
    tail = np.zeros(len(block), np.int64)
    tail[head[tail_idx]] = tail_idx
    return pa.table(
        {
            "element": elements,
            "head": elements.take(head),
            "position": position,
            "successor": block["successor"].take(pa.array(tail, mask=has_predecessor)),
            "length": pa.array((position + lengths)[tail], mask=has_predecessor),
        }
    )
