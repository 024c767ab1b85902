"""End-to-end tests for the batch jobs, using synthetic data."""

from __future__ import annotations

import csv
import math
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from oddsmith import cli
from oddsmith.execution import run_concurrently
from oddsmith.jobs.predict import save_run_model, load_classes, train_and_predict
from oddsmith.jobs.run_results import (
    latest_scores_table,
    upsert_run_scores,
    publish_latest_run,
    publish_runs,
)
from oddsmith.models.boosting import BoostingParams
from oddsmith.models.publishing import install_models
from oddsmith.models.trees import TreeNode, TreeModel, load_model
from oddsmith.operators.labels import Classes
from oddsmith.sinks.csv import (
    create_run_folder,
    read_run_history,
    read_result,
    build_result_writer,
)
from tests import brute_force, made_up
from tests.support import assert_same_rows, list_scratch_entries

SCORES_SCHEMA = "run_id bigint, id bigint, probability array<double>"
RUNS_SCHEMA = "run_id bigint, started_at timestamp_ntz"


@pytest.fixture
def csv_inputs(tmp_path) -> tuple[str, str]:
    train_path = tmp_path / "train.csv"
    test_path = tmp_path / "test.csv"
    with train_path.open("w", newline="") as file:
        header = ["id", "age.years", "features", "flag", "label", "Heart Disease"]
        invalid_rows = [
            [900, 30],
            [901, 30, "NaN", True, "a", "no"],
            [902, 30, 1, True, "a", "?"],
        ]
        csv.writer(file).writerows(
            [header, *made_up.make_case_rows(300), *invalid_rows]
        )
    test_path.write_text(
        "label,id,flag,features,age.years,unused\n"
        "A,1,true,0.9,39,\nA,1,TRUE,0.9,39.0,\nnever seen,2,false,0,20.5\n"
        "a,3,false,NA,30\na,,false,0.5,30\n"
    )
    return str(train_path), str(test_path)


def test_run_scores_every_row_and_preserves_previous_runs(spark, tmp_path, csv_inputs):
    runs_dir = str(tmp_path / "runs")
    grid = [BoostingParams(1, 1, 0.1), BoostingParams(3, 2, 0.1)]
    run = train_and_predict(spark, *csv_inputs, runs_dir, grid=grid)
    (output_file,) = Path(run.output_path).glob("*.csv")
    assert output_file.read_text().splitlines()[0] == "id,Heart Disease"
    result = read_result(spark, run.output_path).collect()
    scores_by_id = dict(result)
    assert (len(result), len(set(result)), scores_by_id[3]) == (5, 4, None)
    assert scores_by_id[1] > 0.5 > scores_by_id[2] and 0 < scores_by_id[None] < 1

    assert (run.tuning.model.n_usable, run.n_set_aside) == (300, 3)
    assert load_classes(spark, run.folder) == Classes("Heart Disease", "no", "yes")
    assert 0.7 < run.tuning.training_score <= 1
    rejected_df = spark.read.parquet(f"{run.folder}/set_aside").select(
        "id", "rejection.reason"
    )
    assert_same_rows(
        rejected_df, [(900, "null_label"), (901, "nan_number"), (902, "other_label")]
    )

    second_run = train_and_predict(spark, *csv_inputs, runs_dir, grid=grid)
    assert second_run.folder != run.folder
    assert_same_rows(read_run_history(spark, runs_dir).drop("run_stamp"), result * 2)


def test_concurrent_runs_create_distinct_folders(spark, tmp_path):
    folders = run_concurrently(
        spark, lambda _: create_run_folder(spark, str(tmp_path)), range(8)
    )
    assert len(set(folders)) == 8 and all(Path(folder).is_dir() for folder in folders)


def test_publish_latest_run_overwrites_only_when_requested(spark, tmp_path):
    scores = [(1, 10, [0.5, 0.5]), (2, 20, [0.75, 0.25]), (2, 21, None)]
    scores = spark.createDataFrame(
        scores, "run_id bigint, id bigint, probability array<double>"
    )
    runs_df = spark.createDataFrame(
        [(n, datetime(2025, 1, n)) for n in (1, 2, 3)], RUNS_SCHEMA
    )
    path = tmp_path / "latest"
    publish_latest_run(scores.where("run_id = 1"), runs_df, "risk", str(path))
    (path / "stray.csv").write_text("id,risk\n99,1.0\n")
    with pytest.raises(AnalysisException):
        publish_latest_run(scores, runs_df, "risk", str(path))

    def overwrite_result(result_df, path):
        build_result_writer(result_df).mode("overwrite").save(path)

    publish_latest_run(scores, runs_df, "risk", str(path), write=overwrite_result)
    assert len(list(path.glob("*.csv"))) == 1
    assert_same_rows(read_result(spark, str(path)), [(20, 0.25), (21, None)])


def test_run_fails_fast_on_invalid_input(spark, tmp_path, csv_inputs):
    train_path, test_path = csv_inputs
    single_class_path = tmp_path / "one_class.csv"
    single_class_path.write_text("id,flag,Heart Disease\n1,true,no\n2,false,\n")
    for paths, message in (
        ((test_path, test_path), "no column"),
        ((train_path, str(single_class_path)), "lacks"),
        ((str(single_class_path), test_path), "two classes"),
    ):
        with pytest.raises(ValueError, match=message):
            train_and_predict(spark, *paths, str(tmp_path / "runs"))
    assert read_run_history(spark, str(tmp_path / "runs")).count() == 0


def test_cli_trains_scores_and_profiles(spark, tmp_path, csv_inputs, capsys):
    options = [
        "--trees",
        "2",
        "--depths",
        "2",
        "--steps",
        "0.1",
        "--folds",
        "2",
        "--seed",
        "1",
    ]
    options += [
        "--concurrent-fits",
        "1",
        "--partitions",
        "2",
        "--ledger",
        str(tmp_path / "ledger"),
    ]
    cli.main(
        ["train", *csv_inputs, str(tmp_path / "runs"), "--exclude", "flag", *options]
    )
    output_path = Path(capsys.readouterr().out.splitlines()[-1])
    cli.main(["score", str(output_path.parent), csv_inputs[1], str(tmp_path / "again")])
    rescored_df = read_result(spark, str(tmp_path / "again"))
    assert_same_rows(rescored_df, read_result(spark, str(output_path)).collect())
    assert spark.read.parquet(str(tmp_path / "ledger")).count() == 2
    cli.main(["profile", csv_inputs[0]])
    assert "age.years" in capsys.readouterr().out


@pytest.mark.parametrize("classes", [("no", "yes"), (0.0, 1.0)])
def test_cli_extends_and_publishes_run(spark, tmp_path, csv_inputs, capsys, classes):
    train_path, test_path = csv_inputs
    has_string_labels = classes == ("no", "yes")
    base_model = TreeModel({1: {1: TreeNode(None, None, None, -0.5)}})
    feature_types = {"age.years": "int", "features": "double", "label": "string"}
    label_classes = Classes("Heart Disease" if has_string_labels else "flag", *classes)
    save_run_model(spark, f"{tmp_path}/first", base_model, feature_types, label_classes)
    options = ["--trees", "2", *["--patience", "1"] * has_string_labels]
    scratch_before = list_scratch_entries(spark)
    cli.main(["extend", f"{tmp_path}/first", train_path, f"{tmp_path}/runs", *options])
    run_dir = capsys.readouterr().out.splitlines()[-1]
    model = load_model(spark.read.parquet(f"{run_dir}/model"), "live")
    assert model.first(1) == base_model and list(model.trees) == [1, 2, 3]
    assert (
        Path(run_dir, "losses").exists() == has_string_labels
        and list_scratch_entries(spark) == scratch_before
    )

    cli.main(["score", run_dir, test_path, f"{tmp_path}/scored", "--without-python"])
    cli.main(["publish", run_dir, f"{tmp_path}/sql", "--name", "mine"])
    install_models(spark, f"{tmp_path}/sql")
    (margin,) = spark.sql("SELECT mine_margin(39, 0.9, 'A')").first()
    features = {"age.years": 39, "features": 0.9, "label": "A"}
    assert margin == pytest.approx(brute_force.predict_margin(model, features))
    scores_by_id = dict(read_result(spark, f"{tmp_path}/scored").collect())
    assert (
        scores_by_id[1] == pytest.approx(1 / (1 + math.exp(-2 * margin)))
        and scores_by_id[3] is None
    )


def test_republishing_run_overwrites_only_its_folder(spark, tmp_path):
    runs_df = spark.createDataFrame(
        [(n, datetime(2025, 1, n)) for n in (1, 2, 3)], RUNS_SCHEMA
    )
    initial_rows = [
        (1, 10, [0.9, 0.1]),
        (2, 10, [0.8, 0.2]),
        (2, 11, None),
        (7, 10, [0.0, 1.0]),
    ]

    def overwrite_result(result_df, path):
        build_result_writer(result_df).mode("overwrite").save(path)

    for rows in (initial_rows, [(2, 12, [0.7, 0.3])], []):
        scores_df = spark.createDataFrame(rows, SCORES_SCHEMA)
        publish_runs(scores_df, runs_df, "a b", str(tmp_path), write=overwrite_result)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        publish_runs(
            spark.createDataFrame(initial_rows, SCORES_SCHEMA),
            runs_df,
            "a b",
            str(tmp_path),
        )
    assert_same_rows(
        read_run_history(spark, str(tmp_path)),
        [("2025-01-01_00:00:00", 10, 0.1), ("2025-01-02_00:00:00", 12, 0.3)],
    )
    assert len(list(tmp_path.glob("*/output/*.csv"))) == 2


def test_upsert_run_scores_is_idempotent_and_order_independent(spark, tmp_path):
    runs_df = spark.createDataFrame(
        [(n, datetime(2025, 1, 9 - n)) for n in (1, 2, 3)], RUNS_SCHEMA
    )
    rows = [
        (1, 10, 0.1),
        (1, 10, 0.2),
        (1, 11, 7.0),
        (2, 11, 0.3),
        (3, 10, 0.9),
        (3, 12, 0.4),
    ]
    scores_df = spark.createDataFrame(
        [(run, case, [0.0, p]) for run, case, p in rows], SCORES_SCHEMA
    )
    table = latest_scores_table(spark, str(tmp_path))
    for run_id in (3, 1, 2, 3):
        upsert_run_scores(table, scores_df, runs_df.where(f"run_id = {run_id}"))
    assert_same_rows(
        table.read().drop("started_at"), [(10, 1, 0.2), (11, 2, 0.3), (12, 3, 0.4)]
    )
