"""Incrementally maintain a feed's profile by arrival month.

The table stores mergeable statistics per month, so a load never rescans earlier months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oddsmith.functions.columns import column
from oddsmith.operators.summaries import accumulate_summaries, summarize_numeric_columns
from oddsmith.sinks.upsert import UpsertTable

_TABLE_SCHEMA = (
    "feature string, n_rows bigint, n_missing bigint, mean double, stddev double, "
    "min_value double, max_value double, load_month date, loaded_at timestamp"
)


def upsert_monthly_profile(
    events_df: DataFrame, columns: Sequence[str], path: str
) -> None:
    """Upsert statistics for one or more complete months of events into the profile table.

    A month's new statistics replace its previous ones, so reloading a month is idempotent.
    Redelivered events are exact duplicates, so they fall in the same month and are counted once.
    """
    load_month = F.trunc(F.to_date("arrived_at"), "month").alias("load_month")
    deduplicated_df = events_df.select(
        "event_id", load_month, *map(column, columns)
    ).distinct()
    summary_df = summarize_numeric_columns(
        deduplicated_df, [F.col("load_month")], columns
    )
    _table(events_df.sparkSession, path).upsert(
        summary_df.withColumn("loaded_at", F.now())
    )


def read_profile(spark: SparkSession, path: str) -> DataFrame:
    """Return the cumulative profile for each month, covering all events that had arrived by its end."""
    monthly_df = _table(spark, path).read().drop("loaded_at")
    return accumulate_summaries(monthly_df, "load_month").withColumnRenamed(
        "n_rows", "n_events"
    )


def _table(spark: SparkSession, path: str) -> UpsertTable:
    schema = StructType.fromDDL(_TABLE_SCHEMA)
    return UpsertTable(
        spark, path, schema, key=["load_month", "feature"], order=["loaded_at"]
    )
