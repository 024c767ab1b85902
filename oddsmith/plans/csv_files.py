"""Queries that read, validate and write CSV files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.execution import run_concurrently
from oddsmith.jobs.predict import score_files
from oddsmith.jobs.run_results import publish_latest_run, publish_runs
from oddsmith.operators.profile import profile_fields
from oddsmith.plans.screening import (
    CASE_TYPES,
    CSV_TARGET,
    FEATURE_TYPES,
    LIVE_MODEL,
    TARGET,
    unpack_csv_folders,
)
from oddsmith.sinks.csv import read_run_history, read_result, build_result_writer
from oddsmith.sources.csv import read_csv, read_raw_csv, compare_inferred_schemas
from oddsmith.sources.tables import read_table, read_tables, table_path
from oddsmith.sources.uploads import find_malformed_lines
from oddsmith.storage import scratch_folder, new_scratch_path


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled uploads into a typed DataFrame with one row per data line."""
    (path,) = unpack_csv_folders(spark, data_dir, "train")
    train_df = read_csv(spark, path, declared={**CASE_TYPES, CSV_TARGET: "string"})
    return train_df.select(*CASE_TYPES, F.col(CSV_TARGET).alias(TARGET))


def csv_schema_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the inferred train and test schemas to catch type conflicts before training."""
    paths = unpack_csv_folders(spark, data_dir, "train", "test")
    return compare_inferred_schemas(
        *run_concurrently(spark, lambda path: read_raw_csv(spark, path), paths)
    )


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uploaded lines with the wrong field count, with locations so senders can fix them."""
    return find_malformed_lines(read_table(spark, data_dir, "csv_files"))


def profile_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each uploaded column's type, nulls and statistics as an initial check on new data."""
    uploads_df = read_table(spark, data_dir, "csv_files")
    folders = sorted(
        row.folder for row in uploads_df.select("folder").distinct().collect()
    )

    def profile_folder(folder: str, raw_df: DataFrame) -> DataFrame:
        return profile_fields(raw_df).select(F.lit(folder).alias("folder"), "*")

    if not folders:
        return profile_folder("", uploads_df.select("csv_text")).limit(0)
    paths = dict(zip(folders, unpack_csv_folders(spark, data_dir, *folders)))
    profile_dfs = run_concurrently(
        spark,
        lambda folder: profile_folder(folder, read_raw_csv(spark, paths[folder])),
        folders,
    )
    return reduce(DataFrame.unionByName, profile_dfs)


def csv_sink_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest run's result to a single CSV file and read it back."""
    path = new_scratch_path(spark, "latest-result")
    run_scores, runs = read_tables(spark, data_dir, "run_scores", "runs")
    publish_latest_run(
        run_scores, runs, CSV_TARGET, path, write=_overwrite_scratch_result
    )
    return read_result(spark, path)


def csv_sink_versioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write run results to one directory per start time and read back the full history."""
    base_path = new_scratch_path(spark, "results")
    run_scores, runs = read_tables(spark, data_dir, "run_scores", "runs")
    publish_runs(
        run_scores, runs, CSV_TARGET, base_path, write=_overwrite_scratch_result
    )
    return read_run_history(spark, base_path)


def score_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the unlabelled uploads with the pretrained live model and read back the result file."""
    model_path = table_path(data_dir, "model_nodes")
    output_path = new_scratch_path(spark, "scored")
    with scratch_folder(spark, "uploads") as root:
        (input_path,) = unpack_csv_folders(spark, data_dir, "test", root=root)
        score_files(
            spark,
            input_path,
            model_path,
            output_path,
            FEATURE_TYPES,
            LIVE_MODEL,
            CSV_TARGET,
        )
    return read_result(spark, output_path)


def _overwrite_scratch_result(result: DataFrame, path: str) -> None:
    """Write a result in overwrite mode. Use only for scratch directories created by the query."""
    build_result_writer(result).mode("overwrite").save(path)
