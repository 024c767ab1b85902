"""Tests that streaming results are unaffected by batch boundaries, restarts and batch replays."""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from oddsmith.models.scoring import margin
from oddsmith.models.trees import TreeNode, TreeModel
from oddsmith.operators.features import FeatureLayout
from oddsmith.operators.runs import filter_evaluable_rows
from oddsmith.plans import run_reports_sql, streams_sql
from oddsmith.plans.screening import (
    DIAGNOSIS_CLASSES,
    infer_case_layout,
    load_live_model,
)
from oddsmith.sources.tables import read_table
from oddsmith.streaming import monitors, scoring
from oddsmith.streaming.ingest import ingest_csv
from oddsmith.streaming.redeliveries import drop_redeliveries
from oddsmith.streaming.runner import STATE_STORE_SETTINGS, StreamJob
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    run_sql,
)

N_BATCHES = 3


def delete_last_commit(job_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash just after a batch wrote its output."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


def run_batches_with_restarts(
    tmp_path: Path, input_dfs: list[DataFrame], start_job: Callable[..., StreamJob]
) -> DataFrame:
    """Stream the inputs in random batches, restarting after each and replaying the second."""
    job_dir = tmp_path / "job"
    for batch in range(N_BATCHES):
        streams = []
        for index, df in enumerate(input_dfs):
            source_dir = str(tmp_path / f"inbox{index}")
            is_in_batch = (F.rand(index) * N_BATCHES).cast("int") == batch
            df.where(is_in_batch).write.parquet(source_dir, mode="append")
            streams.append(
                df.sparkSession.readStream.schema(df.schema).parquet(source_dir)
            )
        result_df = start_job(*streams, str(job_dir)).finish()
        if batch == 1:
            delete_last_commit(job_dir)
    return result_df


@pytest.fixture(scope="module")
def feed(spark, small_dir) -> DataFrame:
    return read_table(spark, small_dir, "case_feed")


@pytest.fixture(scope="module")
def scorer(spark, small_dir, feed) -> tuple[TreeModel, FeatureLayout]:
    return load_live_model(spark, small_dir), infer_case_layout(feed)


def test_every_exam_is_scored_exactly_once(spark, tmp_path, small_dir, feed, scorer):
    result_df = run_batches_with_restarts(
        tmp_path,
        [feed.union(feed)],
        lambda exams, path: scoring.score_exams(exams, *scorer, path),
    )
    assert_matches_sql(result_df, small_dir, streams_sql.STREAM_SCORE)
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_SETTINGS)


def test_scoring_and_deduplication_use_single_python_operator(feed, scorer):
    scored_df = (
        feed.union(feed).coalesce(1).select("event_id", margin(*scorer).alias("margin"))
    )
    deduplicated_df = drop_redeliveries(scored_df, ["event_id"])
    assert (
        len(re.findall("EvalPython|InArrow", get_physical_plan(deduplicated_df))) == 1
    )
    assert deduplicated_df.count() == feed.select("event_id").distinct().count()


def test_late_exams_never_replace_newer_ones(tmp_path, small_dir, feed, scorer):
    result_df = run_batches_with_restarts(
        tmp_path,
        [feed],
        lambda exams, path: scoring.track_latest_risk(exams, *scorer, path),
    )
    assert_matches_sql(
        result_df.drop("measured_at"), small_dir, streams_sql.STREAM_LATEST_RISK
    )


def test_outcome_join_is_independent_of_arrival_order(
    spark, tmp_path, small_dir, feed, scorer
):
    outcomes_df = read_table(spark, small_dir, "outcomes")
    result_df = run_batches_with_restarts(
        tmp_path,
        [feed.union(feed), outcomes_df.union(outcomes_df)],
        lambda exams, reports, path: scoring.match_outcomes(
            exams, reports, *scorer, DIAGNOSIS_CLASSES, path
        ),
    )
    assert_matches_sql(result_df, small_dir, streams_sql.STREAM_OUTCOME_MATCH)


def test_outcome_join_includes_both_bounds_of_30_day_window(spark, tmp_path):
    measured_at = datetime(2025, 3, 15, 12)
    epsilon = timedelta(microseconds=1)
    max_delay = timedelta(days=30)
    delays = [-epsilon, timedelta(0), max_delay, max_delay + epsilon]
    exams_df = spark.createDataFrame(
        [(1, 7, measured_at, 1.0)],
        "event_id bigint, id bigint, measured_at timestamp_ntz, x double",
    )
    reports_df = spark.createDataFrame(
        [
            (report_id, 7, measured_at + delay, "yes")
            for report_id, delay in enumerate(delays)
        ],
        "report_id bigint, id bigint, reported_at timestamp_ntz, heart_disease string",
    )
    streams = []
    for name, df in (("exams", exams_df), ("reports", reports_df)):
        df.write.parquet(str(tmp_path / name))
        streams.append(spark.readStream.schema(df.schema).parquet(str(tmp_path / name)))
    model = TreeModel({1: {1: TreeNode(None, None, None, 0.0)}})
    layout = FeatureLayout(("x",), ())
    job = scoring.match_outcomes(
        *streams, model, layout, DIAGNOSIS_CLASSES, str(tmp_path / "job")
    )
    assert_same_rows(job.finish(), [(1, 1, 7, 0.5, 1), (1, 2, 7, 0.5, 1)])


def test_outcome_join_distributes_skewed_key_across_state_stores(spark, tmp_path):
    event_time = "TIMESTAMP_NTZ '2025-03-01 08:00:00'"
    exams_df = spark.range(3_000).selectExpr(
        "id AS event_id",
        "IF(id % 3 = 0, 0, id) AS id",
        f"{event_time} AS measured_at",
        "1D AS x",
    )
    reports_df = spark.range(1).selectExpr(
        "id AS report_id",
        "id",
        f"{event_time} AS reported_at",
        "'yes' AS heart_disease",
    )
    streams = []
    for name, df in (("exams", exams_df), ("reports", reports_df)):
        df.write.parquet(str(tmp_path / name))
        streams.append(spark.readStream.schema(df.schema).parquet(str(tmp_path / name)))
    model = TreeModel({1: {1: TreeNode(None, None, None, 0.0)}})
    layout = FeatureLayout(("x",), ())
    job = scoring.match_outcomes(
        *streams, model, layout, DIAGNOSIS_CLASSES, str(tmp_path / "job")
    )
    matched_df = job.finish()
    assert_same_rows(
        matched_df, [(event_id, 0, 0, 0.5, 1) for event_id in range(0, 3_000, 3)]
    )
    # Each join task writes its own file.
    rows_per_task = [
        row["count"]
        for row in matched_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert len(rows_per_task) >= 6 and max(rows_per_task) < 400


def test_late_rows_update_daily_profile(tmp_path, small_dir, feed):
    numeric_cols = infer_case_layout(feed).numeric
    result_df = run_batches_with_restarts(
        tmp_path,
        [feed],
        lambda exams, path: monitors.track_daily_profile(exams, numeric_cols, path),
    )
    assert_matches_sql(result_df, small_dir, streams_sql.STREAM_DAILY_PROFILE)


def test_unseen_categories_are_exact_beyond_broadcast_limit(
    spark, tmp_path, small_dir, feed, monkeypatch
):
    monkeypatch.setattr(monitors, "N_COMMON_VALUES", 3)
    train_df = read_table(spark, small_dir, "train_cases")
    text_cols = infer_case_layout(feed).text
    result_df = run_batches_with_restarts(
        tmp_path,
        [feed.union(feed)],
        lambda exams, path: monitors.track_unseen_categories(
            exams, train_df, text_cols, path
        ),
    )
    assert_matches_sql(result_df, small_dir, streams_sql.STREAM_UNSEEN_CATEGORIES)


def test_streaming_roc_has_exact_counts_and_approximate_auc(
    spark, tmp_path, medium_dir
):
    result_df = run_batches_with_restarts(
        tmp_path,
        [read_table(spark, medium_dir, "run_scores")],
        lambda scores, path: monitors.track_roc(filter_evaluable_rows(scores), path),
    )
    expected = {
        row["run_id"]: row
        for row in run_sql(medium_dir, run_reports_sql.AUC_ROC).to_pylist()
    }
    actual = {row.run_id: row.asDict() for row in result_df.collect()}
    assert actual.keys() == expected.keys()
    for run_id, row in actual.items():
        assert row == pytest.approx(expected[run_id], abs=0.002)


def test_landing_files_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job_dir = tmp_path / "job"
    landing_dir.mkdir()
    # Synthetic input files; the last one duplicates a record from the first.
    for index, lines in enumerate(["130.5,1\r\n\r\n120,2", "", "NA\n120,2,surplus\n"]):
        (landing_dir / f"{index}.csv").write_bytes(f"bp,id\n{lines}".encode())
        result_df = ingest_csv(
            spark, str(landing_dir), {"id": "bigint", "bp": "int"}, str(job_dir)
        ).finish()
        if index == 0:
            delete_last_commit(job_dir)
    assert_same_rows(
        result_df, [(1, None, 1), (2, 120, 0), (None, None, 1), (2, 120, 0)]
    )


def test_outcome_join_stores_each_input_row_in_state_once(spark, tmp_path):
    event_time = "TIMESTAMP_NTZ '2025-03-01 08:00:00'"
    ids_df = spark.range(200)
    tables = {
        "exams": ids_df.selectExpr(
            "id AS event_id", "id", f"{event_time} AS measured_at", "1D AS x"
        ),
        "reports": ids_df.selectExpr(
            "id AS report_id",
            "id",
            f"{event_time} AS reported_at",
            "'no' AS heart_disease",
        ),
    }
    streams = []
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / name))
        streams.append(spark.readStream.schema(df.schema).parquet(str(tmp_path / name)))
    model = TreeModel({1: {1: TreeNode(None, None, None, 0.0)}})
    layout = FeatureLayout(("x",), ())
    job = scoring.match_outcomes(
        *streams, model, layout, DIAGNOSIS_CLASSES, str(tmp_path / "job")
    )
    assert_same_rows(job.finish(), [(n, n, n, 0.5, 0) for n in range(200)])
    state_operators = [
        op for progress in job.query.recentProgress for op in progress.stateOperators
    ]
    assert sum(op.numRowsUpdated for op in state_operators) == 400
