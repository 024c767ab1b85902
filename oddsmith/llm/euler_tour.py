"""Subtree aggregation for trees of any depth and fan-out, using the Euler tour technique.

See Tarjan and Vishkin, "An Efficient Parallel Biconnectivity Algorithm" (1985). An Euler tour
enters and exits each node once, and each arc's successor depends only on the node's children and
siblings. After list ranking, a subtree is the contiguous range between its root's enter and exit
arcs, so its sum is the difference of two prefix sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsmith.execution import choose_block_count
from oddsmith.llm.frames import LookupTable
from oddsmith.llm.list_ranking import rank_list
from oddsmith.storage import MaterializeFn

# Larger sets of siblings are split into buckets of about this size, each linked by its own task.
MAX_BROOD = 256

_ENTER, _EXIT = 0, -1


def subtree_sums(
    nodes: DataFrame, value_cols: Sequence[str], keep: MaterializeFn
) -> DataFrame:
    """Compute the parent, child count and subtree totals of each node in a single tree.

    ``nodes`` must be materialized. Each row has a unique ``key``, a ``parent_key`` (null for the
    root) and a unique string ``name``. ``near`` is a locality hint shared by only a few nodes,
    ideally ones on the same path. Returns ``name``, ``parent_name``, ``n_children``, ``n_leaves``
    and each integer column in ``value_cols`` summed over the subtree, including its root.
    """
    arcs = keep(_build_tour_arcs(nodes, value_cols, keep))
    ranked_arcs = keep(
        arcs.join(rank_list(arcs, keep, F.col("near")), "element").drop("element")
    )
    prefix_sums = _exclusive_prefix_sums(ranked_arcs, ["n_leaves", *value_cols], keep)
    side = F.col("side")
    sign = F.when(side == _EXIT, 1).when(side == _ENTER, -1)
    return prefix_sums.groupBy("name").agg(
        F.max("parent_name").alias("parent_name"),
        F.sum("n_children").alias("n_children"),
        *[F.sum(sign * F.col(c)).alias(c) for c in ["n_leaves", *value_cols]],
    )


def _build_tour_arcs(
    nodes: DataFrame, value_cols: Sequence[str], keep: MaterializeFn
) -> DataFrame:
    """Build the Euler tour as a linked list of arcs, with each node's values on its enter arc.

    Each bucket (the ``brood`` column) holds a parent row followed by a subset of its children. The
    parent row produces the arc into the bucket, with the bucket number as its ``side``; for bucket
    0 this is the parent's enter arc. A child row produces that child's exit arc. Each arc links to
    the enter arc of the next row's node. The last one links to the parent's next bucket, or to the
    parent's exit arc if there is none.
    """
    child_counts = nodes.groupBy(F.col("parent_key").alias("key")).count()
    n_buckets = F.ceil(F.col("count") / MAX_BROOD).alias("n_broods")
    skewed_parents = LookupTable(
        child_counts.where(F.col("count") > MAX_BROOD).select("key", n_buckets), keep
    )

    def with_bucket_count(df: DataFrame) -> DataFrame:
        return skewed_parents.extend(
            df,
            F.col("family"),
            lambda entry: {"n_broods": F.coalesce(entry["n_broods"], F.lit(1))},
        )

    parents = with_bucket_count(
        nodes.select(F.col("key").alias("family"), "name", "near", *value_cols)
    )
    parents = parents.withColumn(
        "brood", F.explode(F.sequence(F.lit(0), F.col("n_broods") - 1))
    )
    children = with_bucket_count(
        nodes.select(F.col("parent_key").alias("family"), "name", "near")
    )
    children = children.withColumn("brood", F.pmod(F.xxhash64("name"), "n_broods"))
    bucket_rows = parents.withColumn("side", F.col("brood")).unionByName(
        children.withColumn("side", F.lit(_EXIT)), allowMissingColumns=True
    )

    window = Window.partitionBy("family", "brood").orderBy(F.desc("side"), "name")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    name = F.col("name")
    side = F.col("side")
    is_exit = F.col("side") == _EXIT
    parent = F.first(F.when(~is_exit, name)).over(window)
    next_child = F.lead(name).over(window)
    next_side = F.when(
        F.col("brood") + 1 < F.col("n_broods"), F.col("brood") + 1
    ).otherwise(_EXIT)
    is_leaf = ~is_exit & next_child.isNull() & (F.col("n_broods") == 1)
    return bucket_rows.select(
        _arc_id(name, side).alias("element"),
        F.coalesce(
            _arc_id(next_child, F.lit(_ENTER)), _arc_id(parent, next_side)
        ).alias("successor"),
        "near",
        "name",
        "side",
        F.when(is_exit, parent).alias("parent_name"),
        F.when(~is_exit, F.count("*").over(full_window) - 1).alias("n_children"),
        is_leaf.cast("bigint").alias("n_leaves"),
        *[F.when(side == _ENTER, F.col(c)).otherwise(0).alias(c) for c in value_cols],
    )


def _arc_id(name: Column, side: Column) -> Column:
    return F.concat(name, F.lit(" "), side.cast("string"))


def _exclusive_prefix_sums(
    arcs: DataFrame, value_cols: Sequence[str], keep: MaterializeFn
) -> DataFrame:
    """Replace each value column with its exclusive prefix sum by position, computed in blocks."""
    n_arcs = arcs.count()
    block_size = n_arcs // choose_block_count(arcs.sparkSession, n_arcs) + 1
    block_id = F.expr(f"position DIV {block_size}")

    def sum_preceding(col_name: str, window: Window) -> Column:
        return F.sum(col_name).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(col_name)

    block_totals = arcs.groupBy(block_id.alias("key")).agg(
        *[F.sum(c).alias(c) for c in value_cols]
    )
    global_window = Window.orderBy("key")
    block_window = Window.partitionBy(block_id).orderBy("position")
    block_offsets = LookupTable(
        block_totals.withColumns(
            {c: sum_preceding(c, global_window) for c in value_cols}
        ),
        keep,
    )
    return block_offsets.extend(
        arcs,
        block_id,
        lambda entry: {
            c: entry[c] + sum_preceding(c, block_window) for c in value_cols
        },
    )
