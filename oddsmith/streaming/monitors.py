"""Monitoring metrics over streams of exams and scores.

Each is a streaming aggregation without a watermark, so late rows still update it. Only groups
changed by a micro-batch are written. Counts never decrease, so the row with the highest count is
the latest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oddsmith.operators.metrics import (
    sketch_class_quantiles,
    estimate_roc_auc_from_quantiles,
)
from oddsmith.operators.reshape import cells
from oddsmith.operators.summaries import STATISTICS, summarize_numeric_columns
from oddsmith.storage import materialize
from oddsmith.streaming.redeliveries import drop_redeliveries
from oddsmith.streaming.runner import StreamJob, upsert_into_table

# Limits on the number and individual size of the known categories that are broadcast.
N_COMMON_VALUES = 10_000
MAX_COMMON_VALUE_BYTES = 1_000

# Quantiles per class and run. Total ROC AUC error, including sketch error, is below 0.001.
ROC_POINTS = 2_000


def track_daily_profile(
    exams: DataFrame, columns: Sequence[str], folder: str, interval: str | None = None
) -> StreamJob:
    """Maintain summary statistics per numeric feature and exam day."""
    summaries = summarize_numeric_columns(
        exams, [F.to_date("measured_at").alias("exam_day")], columns
    )
    profile_df = summaries.select(
        "exam_day", "feature", "n_rows", "n_missing", *STATISTICS
    )
    return upsert_into_table(
        profile_df, ["exam_day", "feature"], ["n_rows"], folder, interval
    )


def track_unseen_categories(
    exams: DataFrame,
    train_df: DataFrame,
    columns: Sequence[str],
    folder: str,
    interval: str | None = None,
) -> StreamJob:
    """Maintain event counts and first and last arrival dates for categories unseen in training.

    An anti join against a bounded broadcast of the most frequent known categories filters out
    nearly all rows. The rest are aggregated before the anti join against all known categories,
    which may be numerous, so a hot key cannot skew that join.
    """
    key_cols = ["feature", "category"]
    has_category = F.col("category").isNotNull()
    train_categories = cells(train_df, columns, *key_cols).where(has_category)
    known_categories = materialize(
        train_categories.groupBy(key_cols).count(), "known-values"
    )
    common_categories = (
        known_categories.where(F.octet_length("category") <= MAX_COMMON_VALUE_BYTES)
        .orderBy(F.desc("count"), *key_cols)
        .limit(N_COMMON_VALUES)
    )
    passthrough_cols = [F.col("event_id"), F.to_date("arrived_at").alias("day")]
    counts = (
        cells(exams, columns, *key_cols, passthrough_cols)
        .where(has_category)
        .join(F.broadcast(common_categories), key_cols, "left_anti")
        .transform(drop_redeliveries, ["event_id", "feature"])
        .groupBy(key_cols)
        .agg(
            F.count("*").alias("n_events"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    return upsert_into_table(
        counts,
        key=key_cols,
        order=["n_events"],
        folder=folder,
        interval=interval,
        finish_batch=lambda batch_df: batch_df.join(
            known_categories, key_cols, "left_anti"
        ),
    )


def track_roc(
    scored_df: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Maintain class counts and ROC AUC per run without retaining individual rows.

    The state is one quantile sketch per run and class. Unlike fixed bins, a sketch stays accurate
    even when scores are tightly clustered.
    """
    schema = StructType.fromDDL(
        "run_id bigint, n_positive bigint, n_negative bigint, roc_area double"
    )
    return upsert_into_table(
        sketch_class_quantiles(scored_df, ["run_id"], ROC_POINTS),
        ["run_id"],
        ["n_positive", "n_negative"],
        folder,
        interval,
        lambda sketches: estimate_roc_auc_from_quantiles(sketches, ["run_id"]),
        schema,
    )
