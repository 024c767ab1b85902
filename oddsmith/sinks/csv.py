"""Read and write result files: CSV with a header, and an id and probability per row."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from oddsmith.execution import create_local_dataframe
from oddsmith.functions.columns import column
from oddsmith.storage import try_claim_folder, list_committed_folders

RESULT_SCHEMA = "id bigint, probability double"

# Hadoop cannot glob paths containing colons, so folder timestamps use hyphens instead.
_RUN_FOLDER_FORMAT = "%Y-%m-%d_%H-%M-%S"
_RUN_FOLDER_PATTERN = r".*/(\d{4}-\d\d-\d\d_\d\d)-(\d\d)-(\d\d)/output/[^/]*$"


def build_result_writer(result: DataFrame, single_file: bool = True) -> DataFrameWriter:
    """Build a writer for CSV with a header; the caller sets the path and save mode.

    Rows are computed and cast to strings in parallel, so the task that writes the single file only
    handles formatted rows. Disable ``single_file`` for results too large for one file.
    """
    string_df = result.select(
        [column(name).cast("string").alias(name) for name in result.columns]
    )
    if single_file:
        string_df = string_df.repartition(1)
    return string_df.write.format("csv").options(
        header=True,
        maxRecordsPerFile=0,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_result(result: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a result as CSV. Fails if the path exists, to prevent accidental overwrites."""
    build_result_writer(result, single_file).save(path)


def read_result(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read result files as ``id`` and ``probability``, regardless of the target column name."""
    return spark.read.schema(RESULT_SCHEMA).csv(path, header=True)


def run_folder(base_path: str, started_at: datetime) -> str:
    """Return the run folder for a UTC start time. Results go in its ``output`` subfolder."""
    return f"{base_path.rstrip('/')}/{started_at.strftime(_RUN_FOLDER_FORMAT)}"


def create_run_folder(spark: SparkSession, base_path: str) -> str:
    """Create a run folder for the current time, advancing one second on each name collision."""
    started_at = datetime.now(timezone.utc)
    while not try_claim_folder(spark, run_folder(base_path, started_at)):
        started_at += timedelta(seconds=1)
    return run_folder(base_path, started_at)


def read_run_history(spark: SparkSession, base_path: str) -> DataFrame:
    """Read the results of all completed runs, with ``run_stamp`` parsed from the folder name."""
    folders = list_committed_folders(spark, f"{base_path.rstrip('/')}/*/output")
    if not folders:
        return create_local_dataframe(spark, [], f"run_stamp string, {RESULT_SCHEMA}")
    run_stamp = F.regexp_replace("_metadata.file_path", _RUN_FOLDER_PATTERN, "$1:$2:$3")
    return read_result(spark, folders).select(
        run_stamp.alias("run_stamp"), "id", "probability"
    )
