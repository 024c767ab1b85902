"""Publish the results of scoring runs as CSV files and as a table of latest scores."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oddsmith.execution import run_concurrently
from oddsmith.functions.scores import is_valid_score
from oddsmith.operators.joins import ENTRY_BYTES, join_lookup
from oddsmith.operators.runs import format_result, with_score
from oddsmith.sinks.csv import run_folder, write_result
from oddsmith.sinks.upsert import UpsertTable
from oddsmith.storage import scratch_folder

# Writes a result to a path. The default fails if the path exists; callers that own it may overwrite.
ResultWriter = Callable[[DataFrame, str], None]


def publish_latest_run(
    scores_df: DataFrame,
    runs_df: DataFrame,
    target: str,
    path: str,
    write: ResultWriter = write_result,
) -> None:
    """Write the result of the latest non-empty run in ``runs_df``."""
    sorted_runs_df = _get_non_empty_runs(scores_df, runs_df).orderBy(
        F.desc("started_at"), F.desc("run_id")
    )
    latest_run_ids = [run.run_id for run in sorted_runs_df.take(1)]
    write(
        format_result(scores_df.where(F.col("run_id").isin(latest_run_ids)), target),
        path,
    )


def publish_runs(
    scores_df: DataFrame,
    runs_df: DataFrame,
    target: str,
    base_path: str,
    write: ResultWriter = write_result,
) -> None:
    """Write each non-empty run in ``runs_df`` to ``<base_path>/<start time>/output``.

    Each run writes only to its own folder. If several started in the same second, the last is kept.
    The scores are scanned once and partitioned by run, so each writer reads only its own partition.
    """
    spark = scores_df.sparkSession
    sorted_runs = sorted(_get_non_empty_runs(scores_df, runs_df).collect())
    run_id_by_folder = {
        run_folder(base_path, run.started_at): run.run_id for run in sorted_runs
    }
    results_df = format_result(scores_df, "score", ["run_id", "id"])

    with scratch_folder(spark, "runs") as staging_path:
        results_df.where(
            F.col("run_id").isin(list(run_id_by_folder.values()))
        ).write.parquet(staging_path, partitionBy="run_id")

        def publish_partition(folder: str) -> None:
            reader = spark.read.schema(results_df.drop("run_id").schema)
            partition_df = reader.parquet(
                f"{staging_path}/run_id={run_id_by_folder[folder]}"
            )
            write(partition_df.withColumnRenamed("score", target), f"{folder}/output")

        run_concurrently(spark, publish_partition, run_id_by_folder)


def latest_scores_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table holding the latest probability for each id and the run that produced it."""
    schema = "id bigint, run_id bigint, started_at timestamp_ntz, probability double"
    return UpsertTable(
        spark,
        path,
        StructType.fromDDL(schema),
        ["id"],
        ["started_at", "run_id", "probability"],
    )


def upsert_run_scores(
    table: UpsertTable, scores_df: DataFrame, runs_df: DataFrame
) -> None:
    """Upsert the valid scores of the runs in ``runs_df`` into the latest scores table.

    New ids are inserted, and existing ids are updated unless the stored run is more recent. The
    upsert is therefore idempotent, and runs can be merged in any order.
    """
    valid_df = with_score(scores_df).where(is_valid_score(F.col("score")))
    joined_df = join_lookup(
        valid_df, runs_df, "run_id", lookup_bytes=runs_df.count() * ENTRY_BYTES
    )
    table.upsert(
        joined_df.where(F.col("started_at").isNotNull()).select(
            "id",
            "run_id",
            F.col("started_at").cast("timestamp_ntz"),
            F.col("score").alias("probability"),
        )
    )


def _get_non_empty_runs(scores_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return the start time and id of each run that has at least one row in ``scores_df``."""
    scored_runs_df = runs_df.join(scores_df.select("run_id").distinct(), "run_id")
    return scored_runs_df.select(F.col("started_at").cast("timestamp_ntz"), "run_id")
