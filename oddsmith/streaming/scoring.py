"""Streaming jobs that score incoming exams.

Exams are scored before any shuffle, so only ids and scores are shuffled and kept as state. There
are no watermarks, because late exams and reports must not be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.models.scoring import margin, probability, with_predictions
from oddsmith.models.trees import TreeModel
from oddsmith.operators.cases import EXAM_ORDER
from oddsmith.operators.features import FeatureLayout
from oddsmith.operators.joins import find_hot_key_hashes
from oddsmith.operators.labels import Classes
from oddsmith.storage import list_committed_versions, new_version_path, store
from oddsmith.streaming.redeliveries import drop_redeliveries
from oddsmith.streaming.runner import (
    StreamJob,
    append_to_table,
    start,
    upsert_into_table,
)

MATCH_WINDOW_DAYS = 30
N_SALTS = 16

_MATCH_COLUMNS = ("event_id", "report_id", "id", "probability", "outcome")


def score_exams(
    exams: DataFrame,
    model: TreeModel,
    layout: FeatureLayout,
    output_dir: str,
    interval: str | None = None,
) -> StreamJob:
    """Append each exam's probability and predicted class to a table, deduplicated by ``event_id``."""
    margins = exams.select(
        "event_id", "id", "site_id", margin(model, layout).alias("margin")
    )
    scores = with_predictions(drop_redeliveries(margins, ["event_id"])).drop("margin")
    return append_to_table(scores, output_dir, interval)


def track_latest_risk(
    exams: DataFrame,
    model: TreeModel,
    layout: FeatureLayout,
    output_dir: str,
    interval: str | None = None,
) -> StreamJob:
    """Upsert each case's latest exam and probability into a table, even if the probability is null."""
    scores = exams.select(
        "id",
        "event_id",
        "site_id",
        "measured_at",
        probability(model, layout).alias("probability"),
    )
    return upsert_into_table(scores, ["id"], list(EXAM_ORDER), output_dir, interval)


def match_outcomes(
    exams: DataFrame,
    reports: DataFrame,
    model: TreeModel,
    layout: FeatureLayout,
    classes: Classes,
    output_dir: str,
    interval: str | None = None,
    max_days: int = MATCH_WINDOW_DAYS,
    n_salts: int = N_SALTS,
) -> StreamJob:
    """Join each exam to the conclusive reports in the next ``max_days`` days and append the matches.

    Either side may arrive first. Both streams are deduplicated, and each micro-batch is then stored
    once, under ``<output_dir>/arrivals``. Its rows are joined with each other and with rows from
    earlier batches that fall within the time window. To handle skew, the exams of a hot key are
    salted across ``n_salts`` join keys, and only the reports of hot keys are replicated per salt.

    Each batch writes its matches to a separate directory under ``<output_dir>/table``. The job's
    ``read`` loads one committed directory per batch, so replays after a restart are idempotent.
    """
    risk = probability(model, layout).alias("probability")
    scores = exams.select("event_id", "id", F.col("measured_at").alias("at"), risk)
    diagnoses = reports.where(classes.is_class()).select(
        "report_id",
        "id",
        F.col("reported_at").alias("at"),
        classes.label().cast("int").alias("outcome"),
    )
    arrivals = drop_redeliveries(scores, ["event_id"]).unionByName(
        drop_redeliveries(diagnoses, ["report_id"]), allowMissingColumns=True
    )
    spark = exams.sparkSession
    schema = arrivals.select(*_MATCH_COLUMNS).schema

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Fully consume even a replayed batch, since that commits the upstream state.
        new_df = store(batch_df, new_version_path(f"{output_dir}/arrivals", batch_id))
        session = new_df.sparkSession
        epoch_day = F.unix_date(F.to_date("at"))
        first_day, last_day = new_df.agg(F.min(epoch_day), F.max(epoch_day)).first()
        if first_day is None or batch_id in list_committed_versions(
            session, f"{output_dir}/table"
        ):
            return
        matches = _pairs(new_df, new_df, max_days, n_salts)
        committed = list_committed_versions(session, f"{output_dir}/arrivals")
        if paths := [path for version, path in committed.items() if version < batch_id]:
            # Pad by two days to cover the rest of the last day and any daylight saving transition.
            bounds = (first_day - max_days - 2, last_day + max_days + 2)
            in_range = F.col("at").between(
                *(F.date_from_unix_date(F.lit(day)) for day in bounds)
            )
            history_df = (
                session.read.schema(new_df.schema).parquet(*paths).where(in_range)
            )
            for join_sides in ((new_df, history_df), (history_df, new_df)):
                matches = matches.unionByName(_pairs(*join_sides, max_days, n_salts))
        matches.write.parquet(new_version_path(f"{output_dir}/table", batch_id))

    def read_matches() -> DataFrame:
        paths = list_committed_versions(spark, f"{output_dir}/table").values()
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*paths)

    return StreamJob(
        start(
            spark,
            arrivals.writeStream.foreachBatch(process_batch),
            output_dir,
            interval,
        ),
        read_matches,
    )


def _pairs(
    exam_arrivals: DataFrame, report_arrivals: DataFrame, max_days: int, n_salts: int
) -> DataFrame:
    """Join the exams in the first input to the reports (rows with an outcome) in the second."""
    exams = exam_arrivals.where(F.col("outcome").isNull()).select(
        "event_id", "id", "probability", F.col("at").alias("measured_at")
    )
    reports = report_arrivals.where(F.col("outcome").isNotNull()).select(
        "report_id", "id", "outcome", F.col("at").alias("reported_at")
    )
    is_hot_key = F.xxhash64("id").isin(find_hot_key_hashes(exams, ["id"])["id"])
    salt_count = F.when(is_hot_key, n_salts).otherwise(1)
    salted_exams = exams.withColumn(
        "salt", F.pmod(F.xxhash64("event_id"), salt_count).cast("int")
    )
    replicated_reports = reports.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    # An explicit partition count stops AQE from coalescing a hot key's salted partitions by byte size.
    n_partitions = int(exams.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = salted_exams.repartition(n_partitions, "id", "salt").join(
        replicated_reports, ["id", "salt"]
    )
    window_end = F.col("measured_at") + F.expr(f"INTERVAL {24 * max_days} HOURS")
    in_window = F.col("reported_at").between(F.col("measured_at"), window_end)
    return joined.where(in_window).select(*_MATCH_COLUMNS)
