"""Distributed connected components over an edge list of any size.

Each iteration contracts the edges within each partition, then merges components across partitions
with the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The steps are aggregations and joins, so there is no limit on node degree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.llm.frames import LookupTable
from oddsmith.storage import MaterializeFn

EDGES_SCHEMA = "node bigint, root bigint"

MAX_TASK_LINKS = 1_000_000


def connected_components(edges: DataFrame, keep: MaterializeFn) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component; roots have no row.

    ``edges`` has two long columns. Each iteration is materialized with ``keep`` to truncate lineage.
    """
    edges = keep(edges.toDF("node", "root"))
    while True:
        n_partitions = max(1, math.ceil(edges.count() / MAX_TASK_LINKS))
        edges = keep(
            edges.repartition(n_partitions)
            .mapInArrow(_contract_partition, EDGES_SCHEMA)
            .distinct()
        )
        if n_partitions == 1 or _is_star_forest(edges):
            return edges
        edges = keep(_small_star(keep(_large_star(edges, keep)), keep))


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Replace the edges with one edge from each non-root node to its component's smallest node."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = node_indices[: len(src)]
    right = node_indices[len(src) :]
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    is_leaf = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[root[is_leaf]]})


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    all_batches = list(batches)
    if all_batches:
        edges = pa.Table.from_batches(all_batches)
        yield to_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has at most one parent, and that no node with children has a parent."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (vertex, is_lower)")
    degrees = endpoints.groupBy("vertex").agg(
        F.sum("is_lower").alias("up"), F.count("*").alias("all")
    )
    return degrees.where((F.col("up") > 0) & (F.col("all") > 1)).count() == 0


def _min_neighbours(edges: DataFrame, keep: MaterializeFn) -> LookupTable:
    min_neighbour_df = edges.groupBy(F.col("node").alias("key")).agg(
        F.min("root").alias("least")
    )
    return LookupTable(min_neighbour_df, keep)


def _large_star(edges: DataFrame, keep: MaterializeFn) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return _min_neighbours(edges, keep).extend(
        edges,
        F.col("root"),
        lambda entry: {"root": F.coalesce(entry["least"], F.col("root"))},
    )


def _small_star(edges: DataFrame, keep: MaterializeFn) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = _min_neighbours(edges, keep).matching(edges, F.col("node"), "least")
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(
        new_node.alias("node"), F.col("least").alias("root")
    ).distinct()
