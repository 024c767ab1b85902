"""Queries for scoring with and evaluating the stored models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.execution import run_concurrently
from oddsmith.models import dependence, diagnostics
from oddsmith.models.explanations import explain
from oddsmith.models.mllib_export import score_with_pipelines, to_pipeline
from oddsmith.models.publishing import publish_models, score_published
from oddsmith.models.scoring import (
    score_with_models,
    unpivot_margins,
    probability,
    compute_staged_losses,
    with_predictions,
)
from oddsmith.models.training_set import select_usable_examples
from oddsmith.models.tree_sql import margin_expression
from oddsmith.plans.screening import (
    CASE_LAYOUT,
    DIAGNOSIS_CLASSES,
    TARGET,
    infer_case_layout,
    load_labelled_exams,
    load_live_model,
    load_stored_models,
)
from oddsmith.sources.tables import read_table, read_tables
from oddsmith.storage import scratch_folder, new_scratch_path


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's margin, probability and predicted class for the test set."""
    cases = read_table(spark, data_dir, "test_cases")
    models = load_stored_models(spark, data_dir)
    return with_predictions(
        score_with_models(cases, models, infer_case_layout(cases), ["id"])
    )


def score_without_python(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce ``batch_score`` with the trees as column expressions evaluated in the JVM."""
    cases = read_table(spark, data_dir, "test_cases")
    layout = infer_case_layout(cases)
    models = load_stored_models(spark, data_dir)
    margins = {name: margin_expression(model, layout) for name, model in models.items()}
    return with_predictions(unpivot_margins(cases, margins, ["id"]))


def model_as_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored models as SQL scripts and score each exam once using only the scripts."""
    exams = read_table(spark, data_dir, "case_feed")
    path = new_scratch_path(spark, "published")
    publish_models(spark, load_stored_models(spark, data_dir), CASE_LAYOUT, path)
    return score_published(exams, path, ["event_id"], TARGET, once_per_key=True)


def model_as_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce ``batch_score`` with the models saved and reloaded as native MLlib pipelines."""
    cases = read_table(spark, data_dir, "test_cases")
    models = load_stored_models(spark, data_dir)
    layout = infer_case_layout(cases)

    def save_and_reload(name: str) -> PipelineModel:
        with scratch_folder(spark, "pipeline") as path:
            to_pipeline(spark, models[name], layout).save(path)
            return PipelineModel.load(path)

    pipelines = dict(zip(models, run_concurrently(spark, save_and_reload, models)))
    return with_predictions(score_with_pipelines(cases, pipelines, ["id"]))


def project_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test case's ID and live-model probability, aliased to the target name."""
    cases = read_table(spark, data_dir, "test_cases")
    model = load_live_model(spark, data_dir)
    return cases.select(
        "id", probability(model, infer_case_layout(cases)).alias(TARGET)
    )


def evaluate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's monthly ROC AUC and log loss on labelled exams to track decay."""
    cases = load_labelled_exams(spark, data_dir, "measured_at")
    layout = infer_case_layout(cases)
    month = F.trunc(F.to_date("measured_at"), "month").alias("exam_month")
    examples = select_usable_examples(cases, layout, DIAGNOSIS_CLASSES, carry=[month])
    models = load_stored_models(spark, data_dir)
    return diagnostics.evaluate_by_group(examples, "exam_month", models, layout)


def staged_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's loss and error count after every tree, to guide truncation."""
    cases = read_table(spark, data_dir, "train_cases")
    layout = infer_case_layout(cases)
    examples = select_usable_examples(cases, layout, DIAGNOSIS_CLASSES)
    return compute_staged_losses(examples, load_stored_models(spark, data_dir), layout)


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's contribution to the live model's margin for every test case."""
    cases, background_cases = read_tables(spark, data_dir, "test_cases", "train_cases")
    return explain(
        cases,
        background_cases,
        "id",
        load_live_model(spark, data_dir),
        infer_case_layout(cases),
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's mean predicted risk over the training set at each feature value."""
    cases = read_table(spark, data_dir, "train_cases")
    return dependence.partial_dependence(
        cases, load_live_model(spark, data_dir), infer_case_layout(cases)
    )


def residual_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected and observed positives per feature value to show where more trees may help."""
    cases = read_table(spark, data_dir, "train_cases")
    layout = infer_case_layout(cases)
    examples = select_usable_examples(cases, layout, DIAGNOSIS_CLASSES)
    return dependence.residual_profile(
        examples, load_live_model(spark, data_dir), layout
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's importance as the drop in live-model ROC AUC when it is permuted."""
    cases = read_table(spark, data_dir, "train_cases")
    layout = infer_case_layout(cases)
    examples = select_usable_examples(cases, layout, DIAGNOSIS_CLASSES, carry=["id"])
    return diagnostics.permutation_importance(
        examples, "id", load_live_model(spark, data_dir), layout
    )
