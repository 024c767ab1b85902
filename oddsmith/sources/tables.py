"""Read Parquet tables from a data directory. Each table is a single file or a folder of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsmith.execution import run_concurrently

FILE_STREAM_OPTIONS = {
    # Split a large backlog into several micro-batches, so a failure replays only one.
    "maxBytesPerTrigger": str(256 * 2**30),
    # By default, a file is ignored if it is a week older than the newest one seen.
    "maxFileAge": "36500d",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables as batch DataFrames, fetching their schemas concurrently."""
    return run_concurrently(
        spark, lambda name: read_table(spark, data_dir, name), names
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    # A file stream rejects the path of a single file, but accepts a glob matching only that file.
    table_glob = f"{data_dir.rstrip('/')}/{{{name}.parquet}}"
    return reader.options(**FILE_STREAM_OPTIONS).parquet(table_glob)
