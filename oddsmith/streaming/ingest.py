"""Streaming ingestion of CSV files from a landing folder."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from oddsmith.sources.csv import CSV_OPTIONS, conform_to_schema, read_raw_csv
from oddsmith.sources.tables import FILE_STREAM_OPTIONS
from oddsmith.streaming.runner import StreamJob, append_to_table


def ingest_csv(
    spark: SparkSession,
    landing_path: str,
    types: Mapping[str, str],
    folder: str,
    header: Sequence[str] | None = None,
    interval: str | None = None,
) -> StreamJob:
    """Append rows from incoming CSV files to a table with a fixed schema.

    Columns are matched by name. Values that cannot be parsed become null and are counted in
    ``n_misfit``. The checkpoint tracks processed files, so each is ingested exactly once across
    restarts. Without ``header``, the column order is taken from a file already in ``landing_path``.
    """
    column_names = header or read_raw_csv(spark, landing_path).columns
    raw_schema = StructType([StructField(name, StringType()) for name in column_names])
    reader = spark.readStream.schema(raw_schema).options(
        **CSV_OPTIONS, **FILE_STREAM_OPTIONS
    )
    raw_df = reader.csv(landing_path)
    return append_to_table(
        conform_to_schema(raw_df, types, misfit_count="n_misfit"), folder, interval
    )
