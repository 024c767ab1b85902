"""Queries that validate, combine and evaluate the results of previous runs.

Metrics use rows with a score in [0, 1] and an outcome of 0 or 1, including duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions.scores import is_valid_score
from oddsmith.jobs.run_results import latest_scores_table, upsert_run_scores
from oddsmith.operators import calibration, metrics, runs
from oddsmith.plans.screening import TARGET
from oddsmith.sources.tables import read_table
from oddsmith.storage import ScratchScope, new_scratch_path

N_TOP_CASES = 10

_RUN_KEYS = ["run_id"]
_RUN_SITE_KEYS = ["run_id", "site_id"]


def extract_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the run ID, case ID and positive-class probability of every scored row."""
    return runs.format_result(
        _read_run_scores(spark, data_dir), TARGET, ["run_id", "id"]
    )


def validate_run_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run's output, reporting duplicate IDs, invalid scores and missing cases."""
    return runs.validate_runs(
        _read_run_scores(spark, data_dir), read_table(spark, data_dir, "runs")
    )


def upsert_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert run scores into a table and return each case's probability from its latest run."""
    table = latest_scores_table(spark, new_scratch_path(spark, "latest-scores"))
    upsert_run_scores(
        table, _read_run_scores(spark, data_dir), read_table(spark, data_dir, "runs")
    )
    return table.read().select("id", "run_id", "probability")


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare runs pairwise on shared cases; a negative correlation indicates swapped classes."""
    return runs.compare_runs(_read_run_scores(spark, data_dir))


def blend_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensemble all runs by computing the mean score and mean rank of each case."""
    return runs.blend_runs(_read_run_scores(spark, data_dir))


def top_risk_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-risk cases per run and site, to prioritize follow-up."""
    top_cases_df = runs.get_top_cases(
        _read_run_scores(spark, data_dir), _RUN_SITE_KEYS, N_TOP_CASES
    )
    return top_cases_df.join(
        read_table(spark, data_dir, "sites"), "site_id", "left"
    ).select(
        *_RUN_SITE_KEYS, "place", "id", F.col("score").alias("probability"), "site_name"
    )


def auc_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per run: the probability that a positive outranks a negative."""
    return metrics.compute_auc(_read_evaluable_rows(spark, data_dir), _RUN_KEYS).drop(
        "pr_area"
    )


def auc_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact PR AUC per run, a stricter metric than ROC AUC for a rare class."""
    auc_df = metrics.compute_auc(_read_evaluable_rows(spark, data_dir), _RUN_KEYS)
    return auc_df.select("run_id", _n_rows(), "n_positive", "pr_area")


def auc_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC and PR AUC per run and site, since overall metrics can hide a weak site."""
    auc_df = metrics.compute_auc(_read_evaluable_rows(spark, data_dir), _RUN_SITE_KEYS)
    return auc_df.join(read_table(spark, data_dir, "sites"), "site_id", "left").select(
        *_RUN_SITE_KEYS, "site_kind", "n_positive", "n_negative", "roc_area", "pr_area"
    )


def auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closely approximate ROC and PR AUC per run using about 1,000 bins, without shuffling rows."""
    auc_df = metrics.compute_binned_auc(_read_evaluable_rows(spark, data_dir), "run_id")
    return auc_df.select("run_id", _n_rows(), "roc_area", "pr_area")


def auc_roc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of each run with a 95% confidence interval.

    Runs with overlapping intervals may not differ significantly.
    """
    return metrics.compute_roc_auc_interval(
        _read_evaluable_rows(spark, data_dir), _RUN_KEYS
    )


def metric_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true and false positive counts, their rates and precision per run and threshold."""
    return metrics.compute_curves(_read_evaluable_rows(spark, data_dir), _RUN_KEYS)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix and derived metrics at a threshold of 0.5."""
    return metrics.compute_confusion_metrics(
        _read_evaluable_rows(spark, data_dir), _RUN_KEYS
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess each run's calibration by comparing predicted and observed risk in ten score bins."""
    return metrics.calibration(_read_evaluable_rows(spark, data_dir), _RUN_KEYS)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximizes F1 for each run, with its confusion counts."""
    return metrics.find_best_f1_threshold(
        _read_evaluable_rows(spark, data_dir), _RUN_KEYS
    )


def run_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's AUCs, accuracy and best threshold, cleaning up intermediate data."""
    with ScratchScope(spark) as scope:
        return scope.export(
            metrics.summarize_metrics(_read_evaluable_rows(spark, data_dir), _RUN_KEYS)
        )


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid score with its risk calibrated against the run's known outcomes."""
    run_scores = _read_run_scores(spark, data_dir)
    path = new_scratch_path(spark, "calibration")
    calibration_maps = calibration.fit_calibration(
        runs.filter_evaluable_rows(run_scores), path
    )
    valid_df = runs.with_score(run_scores).where(is_valid_score(F.col("score")))
    return calibration.apply_calibration(
        valid_df.select("run_id", "id", "score").distinct(), calibration_maps
    )


def _read_run_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_scores")


def _read_evaluable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.filter_evaluable_rows(_read_run_scores(spark, data_dir))


def _n_rows() -> Column:
    return (F.col("n_positive") + F.col("n_negative")).alias("n_rows")
