"""Isotonic calibration: a monotonic mapping from score to observed risk for each run.

The pool adjacent violators algorithm (PAVA) gives the least-squares fit regardless of merge order.
Each task therefore pools its own score range first, which usually leaves few enough steps to finish
in a single task. Otherwise, steps are pooled in blocks, shifting the boundaries by half a block on
each pass, until no adjacent steps violate monotonicity. Counts are integers, so the fit is exact.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.execution import choose_task_count
from oddsmith.operators.joins import ENTRY_BYTES, can_broadcast, join_lookup
from oddsmith.operators.ordering import with_row_number
from oddsmith.storage import ScratchScope, materialize, store

# Maximum rows a task holds in memory per group: exact for steps, approximate for scores.
BLOCK_ROWS = 250_000

_STEPS_SCHEMA = (
    "run_id bigint, lowest double, highest double, n_rows bigint, n_positive bigint"
)
_CALIBRATED_SCHEMA = "run_id bigint, id bigint, score double, calibrated double"


def fit_calibration(labeled_scores: DataFrame, path: str) -> DataFrame:
    """Fit and store a calibration map per run from ``run_id``, ``score`` and a 0/1 ``label``.

    The new table has one row per step, with its ``lowest`` and ``highest`` score, ``n_rows``,
    ``n_positive`` and calibrated ``risk``. Rows with a missing run ID or score are ignored.
    """
    spark = labeled_scores.sparkSession
    steps = (
        labeled_scores.dropna(subset=["run_id", "score"])
        .groupBy(F.col("run_id").cast("bigint").alias("run_id"), "score")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("label") == 1).alias("n_positive"),
        )
        .selectExpr(
            "run_id", "score AS lowest", "score AS highest", "n_rows", "n_positive"
        )
    )
    with ScratchScope(spark):
        steps = materialize(steps, "steps")
        if (n_tasks := choose_task_count(spark, steps.count())) > 1:
            steps = _pool_within_partitions(
                steps.repartitionByRange(n_tasks, "run_id", "lowest")
            )
            fitted = _pool_across_ranges(materialize(steps, "steps"))
        else:
            fitted = _pool_within_partitions(steps.coalesce(1))
        return store(
            fitted.withColumn("risk", F.col("n_positive") / F.col("n_rows")), path
        )


def apply_calibration(scores: DataFrame, steps: DataFrame) -> DataFrame:
    """Return ``run_id``, ``id``, ``score`` and ``calibrated``, using a stored table of steps.

    The risk is linearly interpolated between steps and clamped outside their range. It is null if
    the run has no calibration map or the score is null or NaN. Maps whose measured size is small
    enough are broadcast, so ``scores`` is not shuffled and may be a streaming DataFrame. Larger
    maps are split into chunks, and each score is cogrouped only with the chunk that covers it.
    """
    scores = scores.selectExpr(
        "bigint(run_id) run_id", "bigint(id) id", "double(score) score"
    )
    steps = steps.select("run_id", "lowest", "highest", "risk")
    if not can_broadcast(steps.count() * ENTRY_BYTES):
        return _apply_in_chunks(scores, steps)
    broadcast_maps = scores.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(_CalibrationMaps(steps.toArrow()))
    )

    @F.arrow_udf("double")
    def calibrate(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        maps = cloudpickle.loads(broadcast_maps.value)
        return (maps.risks(*batch) for batch in batches)

    return scores.withColumn("calibrated", calibrate("run_id", "score"))


def _pool_across_ranges(steps: DataFrame) -> DataFrame:
    n_steps = steps.count()
    n_unchanged_passes = 0
    offsets = cycle((0, BLOCK_ROWS // 2))
    while n_steps > BLOCK_ROWS:
        # Converged: every pair of adjacent steps shares a block under one of the two offsets.
        if n_unchanged_passes == 2:
            return steps
        block = F.expr(f"(place + {next(offsets)}) DIV {BLOCK_ROWS}").alias("block")
        blocks = _number_steps(steps).select(*steps.columns, block).groupBy("block")
        steps = materialize(blocks.applyInArrow(_pool_block, _STEPS_SCHEMA), "steps")
        n_before, n_steps = n_steps, steps.count()
        n_unchanged_passes = n_unchanged_passes + 1 if n_steps == n_before else 0
    return _pool_within_partitions(steps.coalesce(1))


def _apply_in_chunks(scores: DataFrame, steps: DataFrame) -> DataFrame:
    """Calibrate scores by cogrouping them with chunks of the step table.

    Chunk boundaries are sent to every task. Each chunk's scores are salted into blocks, and the
    chunk is replicated once per block.
    """
    steps = _number_steps(steps).withColumn("piece", F.expr(f"place DIV {BLOCK_ROWS}"))
    steps = materialize(steps, "pieces")
    first_steps = steps.where((F.col("place") % BLOCK_ROWS == 0) & (F.col("piece") > 0))
    boundaries = _sort_steps(first_steps.toArrow())
    index = _ScoreIndex(
        boundaries["run_id"].to_numpy(), boundaries["lowest"].to_numpy()
    )

    @F.arrow_udf("bigint")
    def find_chunk(run_ids: pa.Array, values: pa.Array) -> pa.Array:
        return pa.array(
            index.n_up_to(_to_zero_filled_array(run_ids), _to_zero_filled_array(values))
        )

    scores = materialize(
        scores.withColumn("piece", find_chunk("run_id", "score")), "scores"
    )
    n_blocks = F.ceil(F.count("*") / BLOCK_ROWS).alias("n_blocks")
    block_counts = materialize(scores.groupBy("piece").agg(n_blocks), "piece-sizes")

    def join_block_counts(df: DataFrame) -> DataFrame:
        return join_lookup(
            df, block_counts, "piece", (len(boundaries) + 1) * ENTRY_BYTES
        )

    # Each chunk also needs the next chunk's first step to interpolate scores across the boundary.
    chunks = join_block_counts(
        steps.union(first_steps.withColumn("piece", F.col("piece") - 1))
    )
    replicas = chunks.withColumn("block", F.expr("explode(sequence(0L, n_blocks - 1))"))
    salted = join_block_counts(scores).withColumn(
        "block", F.pmod(F.xxhash64("id", "score"), "n_blocks")
    )
    salted, replicas = (
        df.drop("n_blocks").groupBy("piece", "block") for df in (salted, replicas)
    )
    return salted.cogroup(replicas).applyInArrow(_interpolate, _CALIBRATED_SCHEMA)


def _number_steps(steps: DataFrame) -> DataFrame:
    """Add a global row number, ``place``, ordered by ``run_id`` and ``lowest``."""
    order_by = [F.col("run_id"), F.col("lowest")]
    return with_row_number(
        steps.withColumn("whole", F.lit(0)), ["whole"], order_by, "place"
    ).drop("whole")


def _pool_within_partitions(steps: DataFrame) -> DataFrame:
    return steps.mapInArrow(_pool_partition, _STEPS_SCHEMA)


def _pool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        yield from _pool_adjacent_violators(pa.Table.from_batches(batches)).to_batches()


def _pool_block(steps: pa.Table) -> pa.Table:
    return _pool_adjacent_violators(steps.drop_columns("block"))


def _pool_adjacent_violators(steps: pa.Table) -> pa.Table:
    """Merge adjacent steps until the risk is strictly increasing within each run."""
    steps, pools = _sort_steps(steps), []
    while len(merged := _merge_non_increasing_steps(steps)) < 0.9 * len(steps):
        steps = merged
    for run_id, lowest, highest, n_rows, n_positive in zip(
        *merged.to_pydict().values()
    ):
        while pools and pools[-1][0] == run_id:
            _, prev_lowest, _, prev_rows, prev_positive = pools[-1]
            if prev_positive * n_rows < n_positive * prev_rows:
                break
            lowest = prev_lowest
            n_rows = n_rows + prev_rows
            n_positive = n_positive + prev_positive
            pools.pop()
        pools.append((run_id, lowest, highest, n_rows, n_positive))
    return pa.table(list(zip(*pools)), schema=steps.schema)


def _merge_non_increasing_steps(steps: pa.Table) -> pa.Table:
    """Merge consecutive steps whose risk is provably non-increasing, in one vectorized pass."""
    run_ids, lowest, highest, n_rows, n_positive = (
        values.to_numpy() for values in steps.columns
    )
    risk_diff = np.diff(n_positive / n_rows)
    # Equal floating-point ratios imply equal risks only when the counts are small enough.
    is_tied = (risk_diff == 0) & (n_rows[1:] * n_rows[:-1].astype(float) < 2.0**52)
    is_merged = (run_ids[1:] == run_ids[:-1]) & ((risk_diff < 0) | is_tied)
    starts = np.flatnonzero(np.r_[True, ~is_merged])
    ends = np.flatnonzero(np.r_[~is_merged, True])
    sums = [np.add.reduceat(counts, starts) for counts in (n_rows, n_positive)]
    return pa.table(
        [run_ids[starts], lowest[starts], highest[ends], *sums], schema=steps.schema
    )


def _interpolate(scores: pa.Table, steps: pa.Table) -> pa.Table:
    risks = _CalibrationMaps(steps).risks(scores["run_id"], scores["score"])
    return scores.select(["run_id", "id", "score"]).append_column("calibrated", risks)


def _sort_steps(steps: pa.Table) -> pa.Table:
    return steps.sort_by([("run_id", "ascending"), ("lowest", "ascending")])


def _to_zero_filled_array(values: pa.Array) -> np.ndarray:
    return np.asarray(values.fill_null(0))


class _ScoreIndex:
    """Sorted (run ID, score) pairs that support vectorized binary search across runs."""

    def __init__(self, run_ids: np.ndarray, scores: np.ndarray) -> None:
        self.run_ids, self.scores = run_ids, scores
        self._keys = self._sort_keys(run_ids, scores)

    def stretch(self, run_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start (inclusive) and end (exclusive) offsets of each run's pairs."""
        return self.run_ids.searchsorted(run_ids), self.run_ids.searchsorted(
            run_ids, "right"
        )

    def n_up_to(self, run_ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Count the indexed pairs that are less than or equal to each given pair."""
        return self._keys.searchsorted(self._sort_keys(run_ids, scores), "right")

    def _sort_keys(self, run_ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Encode pairs as complex numbers, which NumPy sorts lexicographically.

        The real part uses the run's offsets because, unlike its ID, they fit exactly in a double.
        """
        keys = np.add(*self.stretch(run_ids)).astype(complex)
        keys.imag = scores
        return keys


class _CalibrationMaps:
    """Piecewise-linear calibration maps for a set of runs, with knots at both ends of each step."""

    def __init__(self, steps: pa.Table) -> None:
        steps = _sort_steps(steps)
        endpoints = np.column_stack(
            [steps["lowest"].to_numpy(), steps["highest"].to_numpy()]
        )
        self._knots = _ScoreIndex(
            steps["run_id"].to_numpy().repeat(2), endpoints.ravel()
        )
        self._risks = steps["risk"].to_numpy().repeat(2)

    def risks(self, run_ids: pa.Array, scores: pa.Array) -> pa.Array:
        """Return the calibrated risk for each score, using its run's map."""
        if not len(self._risks):
            return pa.nulls(len(scores), pa.float64())
        is_missing = np.asarray(
            pc.or_(run_ids.is_null(), scores.is_null(nan_is_null=True))
        )
        run_ids = _to_zero_filled_array(run_ids)
        scores = _to_zero_filled_array(scores)
        knots = self._knots
        (start, end), n_below = knots.stretch(run_ids), knots.n_up_to(run_ids, scores)
        low = np.clip(n_below - 1, start, end - 1)
        high = np.clip(n_below, start, end - 1)
        offset = scores - knots.scores[low]
        width = knots.scores[high] - knots.scores[low]
        fraction = np.divide(offset, width, out=np.zeros(len(scores)), where=width > 0)
        risks = self._risks[low] + fraction * (self._risks[high] - self._risks[low])
        return pa.array(
            np.minimum(risks, self._risks[high]), mask=is_missing | (start == end)
        )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
