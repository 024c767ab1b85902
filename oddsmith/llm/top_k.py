"""Exact top-k search by inner product.

Candidates are shuffled once into size-bounded shards, and each shard's ball tree is built once and
persisted. Queries are hash-partitioned into size-bounded blocks, which are broadcast to the shards.
Each block searches the shards in waves of increasing size. After a wave, each query's current kth
result becomes its threshold, which later shards use to prune and to return only better matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from oddsmith.execution import run_concurrently
from oddsmith.llm.ball_tree import (
    MAX_SCORE,
    NO_ID,
    BallTreeNode,
    TopKSearch,
    sentinel_score,
)
from oddsmith.llm.batches import limit_arrow_batch_size, expand_run_lengths
from oddsmith.storage import scratch_folder, new_scratch_path, store

# Target size of a shard or query block, measured as a matrix of 8-byte values.
GROUP_BYTES = 16 * 2**20

# Smaller shards do not justify the overhead of a separate task.
MIN_SHARD_ROWS = 2_000

WAVE_GROWTH = 16
CONCURRENT_BLOCKS = 4

_QUERIES_PER_SEARCH = 2_048
_TREE_PARTS = ("ids", "vectors", "sizes", "centres", "radii")
_DTYPES = {"bigint": np.dtype("<i8"), "double": np.dtype("<f8")}


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, skip_own_id: bool = True
) -> DataFrame:
    """Return up to ``k`` candidates with the highest inner product for each query.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. Returns
    ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties are broken by the smaller id.
    If both inputs hold integer arrays, scores are exact longs, and a result that overflows a long
    raises ``OverflowError``. Otherwise scores are doubles.

    Rows with a null id or vector, or a null or non-finite component, are dropped. Duplicate ids are
    resolved by keeping the smallest vector. Shorter vectors, including empty ones, are zero-padded.
    If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = queries.sparkSession
    result_path = new_scratch_path(queries.sparkSession, "neighbours")
    limit_arrow_batch_size(spark)
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    sql_type = (
        "bigint"
        if all(isinstance(t, IntegralType) for t in element_types)
        else "double"
    )
    with scratch_folder(spark, "top-k") as scratch_dir:
        index = _ShardedIndex.build(candidates, sql_type, f"{scratch_dir}/shards")
        queries, n_queries, width = _filter_valid_vectors(queries, sql_type)
        n_blocks = _choose_group_count(n_queries, width)
        partitioned = queries.withColumn(
            "block", _hash_bucket(n_blocks, seed=1)
        ).repartition(n_blocks, "block")
        partitioned = partitioned.withColumn(
            "first_shard", _hash_bucket(index.n_shards)
        )
        partitioned.write.partitionBy("block").parquet(f"{scratch_dir}/queries")
        blocks = spark.read.schema(partitioned.schema).parquet(f"{scratch_dir}/queries")

        def search_block(block_id: int) -> DataFrame:
            block = blocks.where(F.col("block") == block_id).toArrow()
            top_hits = None
            for offsets in _shard_waves(index.n_shards):
                broadcast_block = spark.sparkContext.broadcast(
                    _add_score_thresholds(block, top_hits, k, sql_type)
                )
                hits = index.search(broadcast_block, offsets, k, skip_own_id)
                hits = (
                    hits
                    if top_hits is None
                    else hits.unionByName(top_hits.drop("rank"))
                )
                is_last = offsets.stop == index.n_shards
                output_dir = (
                    result_path if is_last else f"{scratch_dir}/wave-{offsets.start}"
                )
                top_hits = store(_rank_top_k(hits, k), f"{output_dir}/{block_id}")
                broadcast_block.destroy()
            return top_hits

        schema = run_concurrently(
            spark, search_block, range(n_blocks), CONCURRENT_BLOCKS
        )[0].schema
    results = (
        spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(result_path)
    )
    if (
        sql_type == "bigint"
        and not results.where(F.abs("score") == MAX_SCORE).isEmpty()
    ):
        raise OverflowError("An inner product among the results does not fit a long.")
    return results.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class _ShardedIndex:
    """A persisted table of ball ``trees``, with one row and one file per non-empty shard."""

    trees: DataFrame
    n_shards: int
    width: int
    kind: str

    @classmethod
    def build(cls, candidates: DataFrame, sql_type: str, path: str) -> _ShardedIndex:
        spark = candidates.sparkSession
        valid_df, n_rows, width = _filter_valid_vectors(candidates, sql_type)
        parallelism = min(
            spark.sparkContext.defaultParallelism, n_rows // MIN_SHARD_ROWS
        )
        n_shards = max(parallelism, _choose_group_count(n_rows, width))

        def build_tree(shard: pa.Table) -> pa.Table:
            tree = BallTreeNode.around(
                shard["vec_id"].to_numpy(),
                _to_padded_matrix(shard["embedding"], width, sql_type),
            )
            parts = {
                name: [part]
                for name, part in zip(_TREE_PARTS, tree.to_bytes(), strict=True)
            }
            return pa.table({"shard": shard["shard"][:1], **parts})

        schema = ", ".join(["shard int", *[f"{name} binary" for name in _TREE_PARTS]])
        sharded = valid_df.withColumn("shard", _hash_bucket(n_shards)).repartitionById(
            n_shards, "shard"
        )
        trees = sharded.groupBy("shard").applyInArrow(build_tree, schema)
        trees.write.option("maxRecordsPerFile", 1).parquet(path)
        return cls(spark.read.schema(schema).parquet(path), n_shards, width, sql_type)

    def search(
        self, block: Broadcast, offsets: range, k: int, skip_own_id: bool
    ) -> DataFrame:
        """Find hits beating each query's threshold in shards at ``offsets`` from its first one."""
        n_shards = self.n_shards
        width = self.width
        sql_type = self.kind

        def search_shard(shard: dict) -> Iterator[pa.RecordBatch]:
            tree = BallTreeNode.from_bytes(
                [shard[name] for name in _TREE_PARTS], _DTYPES[sql_type]
            )
            offset = (shard["shard"] - block.value["first_shard"].to_numpy()) % n_shards
            shard_queries = block.value.filter(
                (offsets.start <= offset) & (offset < offsets.stop)
            )
            for start in range(0, len(shard_queries), _QUERIES_PER_SEARCH):
                chunk = shard_queries.slice(start, _QUERIES_PER_SEARCH)
                query_ids = chunk["vec_id"].to_numpy()
                vectors = _to_padded_matrix(chunk["embedding"], width, sql_type)
                thresholds = chunk["bar_score"].to_numpy(), chunk["bar_id"].to_numpy()
                search = TopKSearch(
                    vectors, query_ids if skip_own_id else None, *thresholds, k
                )
                query_indices, ids, scores = search.run(tree)
                # Adding zero normalizes -0.0 to 0.0.
                columns = [query_ids[query_indices], ids, scores + 0]
                yield pa.record_batch(columns, names=["query_id", "vec_id", "score"])

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in batch.to_pylist():
                    yield from search_shard(shard)

        return self.trees.mapInArrow(
            search_partition, f"query_id bigint, vec_id bigint, score {sql_type}"
        )


def _filter_valid_vectors(df: DataFrame, sql_type: str) -> tuple[DataFrame, int, int]:
    """Return the valid, deduplicated rows, their count, and the max vector length (at least 1)."""
    vectors = df.select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.col("embedding").cast(f"array<{sql_type}>").alias("embedding"),
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    vectors = vectors.where(F.col("vec_id").isNotNull() & is_finite)
    n_rows, n_ids, width = vectors.agg(
        F.count("*"), F.count_distinct("vec_id"), F.max(F.size("embedding"))
    ).first()
    if n_ids < n_rows:
        vectors = vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return vectors, n_ids, width or 1


def _choose_group_count(n_rows: int, width: int) -> int:
    """Return the number of shards or blocks needed, counting each id as one extra component."""
    return max(1, min(n_rows, math.ceil(8 * (width + 1) * n_rows / GROUP_BYTES)))


def _hash_bucket(n_buckets: int, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(n_buckets)).cast("int")


def _shard_waves(n_shards: int) -> Iterator[range]:
    """Yield each wave's range of shard offsets, relative to a query's first shard."""
    start, stop = 0, 1
    while start < n_shards:
        yield range(start, stop)
        start = stop
        stop = min(n_shards, stop * WAVE_GROWTH)


def _add_score_thresholds(
    block: pa.Table, top_hits: DataFrame | None, k: int, sql_type: str
) -> pa.Table:
    """Append each query's current kth result as its threshold, or a sentinel that any hit beats."""
    scores = np.full(len(block), sentinel_score(_DTYPES[sql_type]))
    ids = np.full(len(block), NO_ID)
    if top_hits is not None:
        kth_hits = top_hits.where(F.col("rank") == k).toArrow()
        indices = pc.index_in(
            kth_hits["query_id"], block["vec_id"].combine_chunks()
        ).to_numpy()
        scores[indices], ids[indices] = (
            kth_hits["score"].to_numpy(),
            kth_hits["vec_id"].to_numpy(),
        )
    return block.append_column("bar_score", [scores]).append_column("bar_id", [ids])


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(window)).where(
        F.col("rank") <= k
    )


def _to_padded_matrix(
    vectors: pa.ChunkedArray, width: int, sql_type: str
) -> np.ndarray:
    """Zero-pad or truncate vectors to ``width``. Truncated components would only multiply zeros."""
    vectors = pc.list_slice(vectors.combine_chunks(), 0, width)
    matrix = np.zeros((len(vectors), width), _DTYPES[sql_type])
    matrix[expand_run_lengths(vectors.value_lengths().to_numpy())] = (
        vectors.flatten().to_numpy()
    )
    return matrix
