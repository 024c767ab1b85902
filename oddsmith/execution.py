"""Helpers for sizing tasks, running Spark jobs concurrently and creating small DataFrames."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Below the minimum, scheduling overhead outweighs the gain in parallelism; above the maximum, a
# task needs too much memory.
MIN_TASK_ROWS = 20_000
MAX_TASK_ROWS = 1_000_000

# Hash partitioning only balances the load if each task receives several blocks.
BLOCKS_PER_TASK = 4

MAX_PARTIAL_SKETCHES = 8_192


def choose_task_count(
    spark: SparkSession,
    n_rows: int,
    concurrent_jobs: int = 1,
    max_task_rows: int | None = None,
) -> int:
    """Choose a task count for ``n_rows`` rows, splitting the cores among concurrent jobs."""
    cores_per_job = math.ceil(spark.sparkContext.defaultParallelism / concurrent_jobs)
    min_tasks = math.ceil(n_rows / (max_task_rows or MAX_TASK_ROWS))
    return max(1, min(cores_per_job, n_rows // MIN_TASK_ROWS), min_tasks)


def choose_wave_aligned_task_count(
    spark: SparkSession,
    n_rows: int,
    concurrent_jobs: int = 1,
    max_task_rows: int | None = None,
) -> int:
    """Like ``choose_task_count``, but rounded up to full task waves, for jobs that run sequentially."""
    cores_per_job = math.ceil(spark.sparkContext.defaultParallelism / concurrent_jobs)
    n_tasks = choose_task_count(spark, n_rows, concurrent_jobs, max_task_rows)
    return (
        n_tasks
        if n_tasks <= cores_per_job
        else math.ceil(n_tasks / cores_per_job) * cores_per_job
    )


def choose_block_count(spark: SparkSession, n_rows: int) -> int:
    """Choose a block count for ``n_rows`` rows when blocks are hash-partitioned across tasks."""
    n_tasks = choose_task_count(spark, n_rows)
    return n_tasks * BLOCKS_PER_TASK if n_tasks > 1 else 1


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the number of partitions that build partial sketches, since one task merges them all."""
    return df.coalesce(MAX_PARTIAL_SKETCHES)


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``func``, which submits Spark jobs, to each item using a thread pool.

    Results are returned in input order. The jobs inherit the caller's job group and tags, so
    they are cancelled with it. After a failure, pending items are not started.
    """
    pool = ThreadPoolExecutor(max_workers=max(1, max_workers))
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
