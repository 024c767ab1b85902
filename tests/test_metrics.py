"""Test exact AUC against MLlib and brute force, and check approximate AUC error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.linalg import Vectors

from oddsmith.operators import metrics
from oddsmith.operators.runs import format_result
from oddsmith.plans import run_reports, run_reports_sql
from tests.brute_force import pr_area, roc_area
from tests.support import assert_same_rows, run_sql


def make_scored_df(spark, groups: dict[str, tuple[np.ndarray, np.ndarray]]):
    group_pdfs = [
        pd.DataFrame({"run": name, "score": scores, "label": labels.astype(int)})
        for name, (scores, labels) in groups.items()
    ]
    return spark.createDataFrame(pd.concat(group_pdfs))


@pytest.fixture(scope="module")
def hard_groups() -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Score distributions for which equal-width or equal-frequency binning is inaccurate."""
    rng = np.random.default_rng(3)
    labels = rng.random(20_000) < 0.35
    imbalanced_labels = rng.random(20_000) < 0.003
    signal = rng.normal(labels * 1.5)
    tied_scores_with_outlier = np.where(signal > 1, 0.9, rng.random(20_000) * 0.8)
    tied_scores_with_outlier[np.flatnonzero(~labels)[0]] = 0.99
    return {
        "crowded": (0.5 + signal * 1e-9, labels),
        "rare": (
            1 / (1 + np.exp(-rng.normal(imbalanced_labels * 3.5))),
            imbalanced_labels,
        ),
        "coarse": (np.round(1 / (1 + np.exp(-signal)), 1), labels),
        "tied under one error": (tied_scores_with_outlier, labels),
    }


@pytest.mark.usefixtures("small_tasks")
def test_exact_auc_matches_mllib(spark):
    rng = np.random.default_rng(4)
    labels = rng.random(2_000) < 0.3
    scored_df = make_scored_df(spark, {"a": (np.round(rng.normal(labels), 2), labels)})
    actual = metrics.compute_auc(scored_df, ["run"]).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    for metric, column in metrics.METRICS.items():
        expected = evaluator.setMetricName(metric).evaluate(scored_df)
        assert actual[column] == pytest.approx(expected, abs=1e-12)


def test_metrics_handle_tied_scores_and_single_class_groups(spark):
    scores = np.array([0.9, 0.8, 0.8, 0.4, 0.3, 0.1])
    labels_by_run = {
        "mixed": np.array([1, 1, 0, 1, 0, 0]),
        "ones": np.ones(6),
        "zeros": np.zeros(6),
    }
    scored_df = make_scored_df(
        spark, {name: (scores, labels) for name, labels in labels_by_run.items()}
    )
    expected = [
        ("mixed", 3, 3, 5 / 6, 61 / 72),
        ("ones", 6, 0, 1, 1),
        ("zeros", 0, 6, 0, 0),
    ]
    expected = [(*row[:3], float(row[3]), float(row[4])) for row in expected]
    assert_same_rows(metrics.compute_auc(scored_df, ["run"]), expected)
    assert_same_rows(metrics.compute_binned_auc(scored_df, "run"), expected)
    assert [
        row.run
        for row in metrics.compute_roc_auc_interval(scored_df, ["run"]).collect()
    ] == ["mixed"]
    thresholds_df = metrics.find_best_f1_threshold(scored_df, ["run"])
    assert thresholds_df.where("run = 'zeros'").first().threshold == 0.9


def test_binned_auc_is_within_tolerance_on_adversarial_distributions(
    spark, hard_groups
):
    actual = metrics.compute_binned_auc(
        make_scored_df(spark, hard_groups), "run"
    ).collect()
    assert len(actual) == len(hard_groups)
    for row in actual:
        assert row.roc_area == pytest.approx(roc_area(*hard_groups[row.run]), abs=0.002)
        assert row.pr_area == pytest.approx(pr_area(*hard_groups[row.run]), abs=0.005)


def test_sketched_roc_auc_is_within_tolerance_on_adversarial_distributions(
    spark, hard_groups
):
    sketches_df = metrics.sketch_class_quantiles(
        make_scored_df(spark, hard_groups), ["run"], 2_000
    )
    for row in metrics.estimate_roc_auc_from_quantiles(sketches_df, ["run"]).collect():
        scores, labels = hard_groups[row.run]
        assert (row.n_positive, row.n_negative) == (labels.sum(), (~labels).sum())
        assert row.roc_area == pytest.approx(roc_area(scores, labels), abs=0.001)


def test_roc_auc_confidence_interval_matches_bootstrap(spark):
    rng = np.random.default_rng(5)
    labels = np.arange(130) < 50
    scores_with_outlier = np.where(labels, 2.0, 1.0) + rng.random(130) / 2
    scores_with_outlier[0] = 0.0
    groups = {
        f"gap {gap}": (rng.normal(labels * gap), labels) for gap in (0, 1, 3, 4, -3, 20)
    }
    groups |= {
        "one miss": (scores_with_outlier, labels),
        "coarse": (np.round(rng.normal(labels)), labels),
    }
    actual = metrics.compute_roc_auc_interval(
        make_scored_df(spark, groups), ["run"]
    ).collect()
    assert len(actual) == len(groups)
    for row in actual:
        scores = groups[row.run][0]
        bootstrap_aucs = [
            roc_area(scores[idx], labels[idx])
            for idx in rng.integers(130, size=(4_000, 130))
        ]
        low, high = np.quantile(bootstrap_aucs, [0.025, 0.975])
        tolerance = max((high - low) / 4, 0.001)
        assert row.roc_area == pytest.approx(roc_area(scores, labels))
        assert (row.roc_low, row.roc_high) == pytest.approx(
            (low, high), abs=tolerance
        ), row.run
        assert 0 <= row.roc_low <= row.roc_high <= 1


@pytest.mark.parametrize(
    "query", [run_reports.auc_binned, run_reports.auc_roc_interval]
)
def test_approximate_queries_match_exact_auc(spark, medium_dir, query):
    exact_rows = run_sql(medium_dir, run_reports_sql.AUC_ROC).to_pylist()
    actual = {row.run_id: row.roc_area for row in query(spark, medium_dir).collect()}
    assert actual == pytest.approx(
        {row["run_id"]: row["roc_area"] for row in exact_rows}, abs=0.002
    )


def test_format_result_accepts_mllib_vectors(spark):
    rows = [(1, Vectors.dense(0.25, 0.75)), (2, None)]
    scored_df = spark.createDataFrame(rows, ["id", "probability"])
    assert_same_rows(format_result(scored_df, "a b"), [(1, 0.75), (2, None)])
