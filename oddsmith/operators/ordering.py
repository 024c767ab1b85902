"""Running totals and ranks within groups of any size.

A window function sorts each group in a single task. To avoid that bottleneck, rows are first
range-partitioned into blocks of bounded size, and windows run within each block. A sentinel row
that sorts first in each block carries the totals of the preceding blocks, so no join is needed.
Sampling affects only how evenly the blocks are sized; the results are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from oddsmith.execution import choose_block_count, choose_task_count
from oddsmith.storage import MaterializeFn, materialize

MAX_BLOCKS = 2**15
SAMPLES_PER_BLOCK = 32

# monotonically_increasing_id stores the row index in these low bits and the partition ID above.
_ROW_BITS = 33


def is_first_in_partition() -> Column:
    """Return a predicate that is true for the first row of each partition."""
    return F.monotonically_increasing_id() % (1 << _ROW_BITS) == 0


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    bounded: bool = False,
    keep: MaterializeFn = materialize,
) -> DataFrame:
    """Add running totals of ``value_cols`` within each group, by descending ``order_col``.

    ``order_col`` must be a finite double that is unique within each group. Each value column gets
    a ``<column>_running``, which includes the current row, and a group-level ``<column>_total``.
    Set ``bounded`` to skip counting and sampling if groups are small by construction.
    Otherwise the input is materialized with ``keep``.
    """
    if not bounded:
        df = keep(df)
    edges = {} if bounded else _estimate_block_edges(df, order_col)
    if not edges:
        return _with_totals(df, keys, order_col, value_cols)

    block_keys = [*keys, "_block"]
    bucketed = _with_block(df, order_col, edges)
    block_sums = bucketed.groupBy(block_keys).agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    sentinels = _with_totals(block_sums, keys, "_block", value_cols).select(
        *block_keys,
        F.lit(math.inf).alias(order_col),
        *[(F.col(f"{name}_running") - F.col(name)).alias(name) for name in value_cols],
        *[f"{name}_total" for name in value_cols],
    )
    running_window = _descending_window(block_keys, order_col)
    totals = bucketed.unionByName(sentinels, allowMissingColumns=True).select(
        *df.columns,
        *[
            F.sum(name).over(running_window).alias(f"{name}_running")
            for name in value_cols
        ],
        *[
            F.first(f"{name}_total").over(running_window).alias(f"{name}_total")
            for name in value_cols
        ],
    )
    return totals.where(F.col(order_col) < math.inf)


def with_percentile_rank(
    df: DataFrame, keys: Sequence[str], order_col: str, identity: str
) -> DataFrame:
    """Add ``rank_share``: the fraction of the group ranked below each row, counting ties as half.

    A high-frequency value gets its own block. Its rows need no sorting, so they are salted across
    tasks by a hash of the ``identity`` column.
    """
    df = materialize(df, "ranked-rows")
    edges = _estimate_block_edges(df, order_col)
    is_single_value_block = F.col("_block") % 2 == 1
    n_salts = F.get(F.lit([*edges.values(), 1]), F.shiftright("_block", 1))
    salt = F.pmod(F.xxhash64(identity), n_salts)
    partition_keys = [*keys, "_block", "_part"]
    salted = _with_block(df, order_col, edges).withColumn(
        "_part", F.when(is_single_value_block, salt).otherwise(0)
    )

    block_window = Window.partitionBy(*keys).orderBy("_block")
    group_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_size = F.sum("count").over(block_window.rangeBetween(0, 0))
    counts = F.struct(
        (F.sum("count").over(block_window) - block_size).alias("below"),
        block_size.alias("block"),
        F.sum("count").over(group_window).alias("group"),
    )
    partition_sizes = salted.groupBy(partition_keys).count()
    sentinels = partition_sizes.select(
        *partition_keys, F.lit(-math.inf).alias(order_col), counts.alias("_n")
    )

    rank_window = Window.partitionBy(partition_keys).orderBy(order_col)
    # Both the rank and the count include the sentinel row.
    partition_midrank = (
        F.rank().over(rank_window) - 2 + F.count("*").over(rank_window) - 1
    ) / 2
    ranked = salted.unionByName(sentinels, allowMissingColumns=True).withColumns(
        {"_n": F.first("_n").over(rank_window), "_middle": partition_midrank}
    )
    midrank = F.when(is_single_value_block, F.col("_n.block") / 2).otherwise(
        F.col("_middle")
    )
    percentile = (F.col("_n.below") + midrank) / F.col("_n.group")
    return ranked.where(F.col(order_col) > -math.inf).select(
        *df.columns, percentile.alias("rank_share")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each group. ``order_by`` must not produce ties.

    Groups may be of any size, but must be few (e.g. one per column) and have non-null keys.
    """
    df = materialize(df, "unnumbered")
    n_blocks = choose_task_count(df.sparkSession, df.count())
    if n_blocks == 1:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn(output_col, row_number.cast("bigint") - 1)

    sorted_df = df.repartitionByRange(n_blocks, *keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    indexed = materialize(
        sorted_df.withColumn("_place", F.monotonically_increasing_id()), "sorted"
    )
    indexed = indexed.withColumn("_block", F.shiftright("_place", _ROW_BITS))
    block_keys = [*keys, "_block"]
    rows_before = F.sum("n").over(Window.partitionBy(*keys).orderBy("_block")) - F.col(
        "n"
    )
    offsets = (
        indexed.groupBy(block_keys)
        .agg(F.count("*").alias("n"), F.min("_place").alias("first"))
        .select(*block_keys, (rows_before - F.col("first")).alias("_offset"))
    )
    # Safe to broadcast: sorting by group leaves at most one offset per block plus one per group.
    joined = indexed.join(F.broadcast(offsets), block_keys)
    return joined.select(
        *df.columns, (F.col("_place") + F.col("_offset")).alias(output_col)
    )


def _estimate_block_edges(df: DataFrame, order_col: str) -> dict[float, int]:
    """Sample ascending boundaries that split the rows into blocks of similar size.

    Each edge maps to the number of blocks that the rows equal to it would fill. The result is empty
    if a single task is enough.
    """
    n_rows = df.count()
    n_blocks = min(choose_block_count(df.sparkSession, n_rows), MAX_BLOCKS)
    if n_blocks == 1:
        return {}
    fraction = min(1.0, n_blocks * SAMPLES_PER_BLOCK / n_rows)
    sample = sorted(
        df.select(order_col).sample(fraction, seed=0).toArrow()[0].to_pylist()
    )
    edge_counts = Counter(sample[SAMPLES_PER_BLOCK // 2 :: SAMPLES_PER_BLOCK])
    # Adjacent doubles leave no room for a block between them.
    return {
        edge: count
        for edge, count in edge_counts.items()
        if _next_double(edge) not in edge_counts and _next_double(edge) < math.inf
    }


def _with_block(df: DataFrame, order_col: str, edges: Iterable[float]) -> DataFrame:
    """Add a ``_block`` index that increases with ``order_col``: odd at edges, even between them."""
    splits = [split for edge in edges for split in (edge + 0.0, _next_double(edge))]
    if not splits:
        return df.withColumn("_block", F.lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol="_value", outputCol="_bucket"
    )
    # Add zero to normalise -0.0, which Bucketizer would otherwise order below 0.0.
    bucketed = bucketizer.transform(df.withColumn("_value", F.col(order_col) + 0.0))
    return bucketed.select(*df.columns, F.col("_bucket").cast("int").alias("_block"))


def _next_double(value: float) -> float:
    return math.nextafter(value, math.inf)


def _descending_window(keys: Sequence[str], order_col: str) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(F.desc(order_col))
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _with_totals(
    df: DataFrame, keys: Sequence[str], order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    running_window = _descending_window(keys, order_col)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *[
            F.sum(name).over(running_window).alias(f"{name}_running")
            for name in value_cols
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in value_cols],
    )
