"""Queries that train, validate and tune gradient-boosted trees.

Unless noted otherwise, models use 50 trees of depth 4 with a step size of 0.1, and are trained on
rows with a valid label and no missing numeric features.
"""

from __future__ import annotations

import hashlib
from dataclasses import asdict

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.execution import create_local_dataframe
from oddsmith.functions.scores import margin_to_probability
from oddsmith.jobs import predict
from oddsmith.jobs.training_tables import unfit_columns, with_diagnoses
from oddsmith.models import learners, tuning, validation
from oddsmith.models.boosting import FittedModel, BoostingParams, train
from oddsmith.models.continuation import extend
from oddsmith.models.diagnostics import split_importance
from oddsmith.models.gap_filler import MeanFiller
from oddsmith.models.scoring import margin, with_predictions
from oddsmith.models.stages import BoostedTrees, FeatureEncoder, as_array
from oddsmith.models.stumps import boost_stumps
from oddsmith.models.training_set import staged, select_usable_examples
from oddsmith.models.trees import save_model
from oddsmith.models.tuned_stage import TunedTrees
from oddsmith.operators.features import FeatureLayout
from oddsmith.operators.folds import N_FOLDS, fold_by_key
from oddsmith.operators.labels import Classes, infer_label_classes
from oddsmith.plans.screening import (
    CSV_TARGET,
    DIAGNOSES,
    DIAGNOSIS_CLASSES,
    LIVE_MODEL,
    TARGET,
    infer_case_layout,
    unpack_csv_folders,
    load_labelled_exams,
    load_live_model,
)
from oddsmith.sinks.csv import read_result
from oddsmith.sources.csv import read_csv
from oddsmith.sources.tables import read_table, read_tables
from oddsmith.storage import (
    materialize,
    scratch_folder,
    new_scratch_path,
    scratch_tables,
    get_shared_root,
)

EARLY_STOPPING_SETTINGS = BoostingParams(max_iter=100, max_depth=6, step_size=0.1)
EARLY_STOPPING_PATIENCE = 10


def train_and_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: tune on the labelled uploads and write a probability per unlabelled row."""
    with scratch_folder(spark, "uploads") as root:
        input_paths = unpack_csv_folders(spark, data_dir, "train", "test", root=root)
        run = predict.train_and_predict(
            spark, *input_paths, new_scratch_path(spark, "runs"), CSV_TARGET
        )
    return read_result(spark, run.output_path)


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation ROC AUC for eight candidates; refit the best on all rows and save it."""
    result = tuning.tune(
        read_table(spark, data_dir, "train_cases"), TARGET, "areaUnderROC"
    )
    save_model(
        spark, result.model.trees, LIVE_MODEL, new_scratch_path(spark, "tuned-model")
    )
    return result.report(spark).withColumnsRenamed(
        {"mean_score": "mean_roc", "training_score": "training_roc"}
    )


def grid_search_pr(
    spark: SparkSession, data_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Run a resumable grid search and return the PR AUC per candidate and fold.

    Each result is checkpointed on completion, by default to a table under ``spark.checkpoint.dir``
    whose name is derived from ``data_dir``. Repeating the call resumes an interrupted search.
    """
    search_id = hashlib.sha256(data_dir.encode()).hexdigest()[:16]
    ledger = tuning.Ledger(
        spark, ledger_path or f"{get_shared_root(spark)}/oddsmith-searches/{search_id}"
    )
    with staged(*_load_examples_with_id_folds(spark, data_dir)) as training_set:
        results = tuning.search(training_set, tuning.DEFAULT_GRID, ledger)
    return tuning.results_table(spark, results, "areaUnderPR").drop("roc_area")


def gbt_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and return the margin, probability and predicted class per training case."""
    cases = read_table(spark, data_dir, "train_cases")
    return with_predictions(_predict_training_margins(cases, train(cases, TARGET)))


def training_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ROC AUC and PR AUC on the training set, an upper bound on expected performance."""
    cases = read_table(spark, data_dir, "train_cases")
    model = train(cases, TARGET)
    examples = select_usable_examples(cases, model.layout, model.classes)
    (metrics,) = validation.measure(examples, model.layout, [model.trees])
    row = (
        model.classes.positive,
        model.n_usable,
        metrics.n_positive,
        metrics.roc_area,
        metrics.pr_area,
    )
    counts_ddl = "positive_class string, n_usable bigint, n_positive bigint"
    schema = f"{counts_ddl}, roc_area double, pr_area double"
    return create_local_dataframe(spark, [row], schema)


def predict_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the training table and return a probability for each test case."""
    model = train(read_table(spark, data_dir, "train_cases"), TARGET)
    scored_df = model.score(read_table(spark, data_dir, "test_cases"))
    return scored_df.select("id", F.col("probability").alias(TARGET))


def train_numeric_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fitted probabilities for the registry export, whose target is already 0 or 1.

    Date columns and high-cardinality string columns are excluded, with a warning for each.
    """
    with scratch_folder(spark, "uploads") as root:
        (path,) = unpack_csv_folders(spark, data_dir, "registry", root=root)
        typed_df = read_csv(
            spark, path, declared={"id": "bigint", CSV_TARGET: "double"}
        )
        registry_df = materialize(typed_df, "registry")
    excluded_cols = unfit_columns(registry_df, exclude=("id", CSV_TARGET))
    margins = _predict_training_margins(
        registry_df, train(registry_df, CSV_TARGET, exclude=("id", *excluded_cols))
    )
    return margins.select(
        "id", "label", margin_to_probability(F.col("margin")).alias("probability")
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation and training AUCs for five folds by id; the gap measures overfitting."""
    with staged(*_load_examples_with_id_folds(spark, data_dir)) as training_set:
        return validation.cross_validate(training_set, with_training_roc=True)


def fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold probabilities for training cases and five-model means for test cases."""
    examples, layout = _load_examples_with_id_folds(spark, data_dir)
    with staged(examples, layout) as training_set:
        models = validation.fit_folds(training_set, N_FOLDS)
    test_df = read_table(spark, data_dir, "test_cases").select(
        F.lit("test").alias("origin"), "id", layout.pack().alias("features")
    )
    train_df = examples.select(F.lit("train").alias("origin"), "*")
    return validation.predict_by_folds(
        train_df.unionByName(test_df, allowMissingColumns=True), models, layout
    )


def boosted_stumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an interpretable scorecard of 50 decision stumps, with the loss after each."""
    return boost_stumps(*_load_examples_with_id_folds(spark, data_dir)).stumps.drop(
        "threshold"
    )


def boosting_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loss curves for deeper trees with early stopping, validated on ids divisible by 5."""
    with staged(*_load_examples_with_id_folds(spark, data_dir)) as training_set:
        return validation.early_stopping_curve(
            training_set, 0, EARLY_STOPPING_SETTINGS, EARLY_STOPPING_PATIENCE
        )


def continue_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 50 trees fitted on the training table to the live model, and return the saved nodes."""
    cases = read_table(spark, data_dir, "train_cases")
    extended = extend(
        load_live_model(spark, data_dir), cases, DIAGNOSIS_CLASSES, BoostingParams()
    )
    return save_model(
        spark, extended, LIVE_MODEL, new_scratch_path(spark, "model")
    ).drop("model_name")


def continue_on_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continue training the live model on the feed's diagnoses and return the loss curves.

    Ids divisible by 5 are held out for early stopping. The model is saved at the iteration with
    the lowest validation loss.
    """
    cases = load_labelled_exams(spark, data_dir, "site_id")
    live_model = load_live_model(spark, data_dir)
    layout = infer_case_layout(cases)
    examples = select_usable_examples(
        cases, layout, DIAGNOSIS_CLASSES, fold_by_key("id")
    )
    with staged(examples, layout) as training_set:
        result = validation.stop_early(
            training_set, 0, BoostingParams(), EARLY_STOPPING_PATIENCE, start=live_model
        )
    save_model(spark, result.model, LIVE_MODEL, new_scratch_path(spark, "model"))
    return result.curve(spark)


def export_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and save it as a node table that the scoring jobs can load."""
    model = train(read_table(spark, data_dir, "train_cases"), TARGET)
    nodes = save_model(spark, model.trees, LIVE_MODEL, new_scratch_path(spark, "model"))
    return nodes.drop("model_name")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and return feature importances based on the splits' squared error reduction."""
    params = BoostingParams()
    model = train(read_table(spark, data_dir, "train_cases"), TARGET, settings=params)
    return split_importance(spark, model.trees, model.layout, params.step_size)


def site_holdout_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ROC AUC on held-out sites to estimate performance at a new site."""
    cases = load_labelled_exams(spark, data_dir, "site_id").where(
        F.col("site_id").isNotNull()
    )
    layout = infer_case_layout(cases)
    fold = fold_by_key("site_id")
    examples = select_usable_examples(
        cases, layout, DIAGNOSIS_CLASSES, fold, carry=["site_id"]
    )
    with staged(examples, layout) as training_set:
        report = validation.cross_validate(training_set)
        site_counts = (
            training_set.rows.groupBy("fold").agg(F.count_distinct("site_id")).collect()
        )
    site_counts_df = create_local_dataframe(
        spark, site_counts, "fold int, n_sites bigint"
    )
    return site_counts_df.join(
        report.select("fold", "n_held_out", "n_positive", "roc_area"), "fold"
    )


def train_test_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure train/test shift by adversarial validation; ROC AUC near 0.5 means little shift."""
    train_df, test_df = read_tables(spark, data_dir, "train_cases", "test_cases")
    layout = infer_case_layout(train_df)
    combined_df = train_df.withColumn(TARGET, F.lit("train")).unionByName(
        test_df.withColumn(TARGET, F.lit("test"))
    )
    examples = select_usable_examples(
        combined_df, layout, Classes(TARGET, "train", "test"), fold_by_key("id")
    )
    with staged(examples, layout) as training_set:
        report = validation.cross_validate(training_set)
    return report.select(
        "fold",
        (F.col("n_held_out") - F.col("n_positive")).alias("n_train_rows"),
        F.col("n_positive").alias("n_test_rows"),
        "roc_area",
    )


def retrain_on_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with later diagnoses merged into the training data, and rescore the test cases."""
    tables = read_tables(spark, data_dir, "train_cases", "case_feed", "outcomes")
    with scratch_tables(spark, "merged") as materialize_fn:
        model = train(
            materialize_fn(with_diagnoses(*tables, TARGET, DIAGNOSES).drop("origin")),
            TARGET,
        )
    scored_df = model.score(read_table(spark, data_dir, "test_cases"))
    n_usable = F.lit(model.n_usable).cast("bigint").alias("n_usable")
    return scored_df.select("id", n_usable, "probability")


def model_as_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and score the test cases with a saved and reloaded MLlib pipeline.

    The pipeline has this library's encoder and tree stages, followed by a built-in
    ``SQLTransformer`` that selects the output columns.
    """
    output_cols = "id, features, rawPrediction, probability, predicted_label"
    selector = SQLTransformer(statement=f"SELECT {output_cols} FROM __THIS__")
    pipeline = Pipeline(
        stages=[FeatureEncoder(targetCol=TARGET), BoostedTrees(), selector]
    )
    path = new_scratch_path(spark, "pipeline")
    pipeline.fit(read_table(spark, data_dir, "train_cases")).write().session(
        spark
    ).save(path)
    reloaded = PipelineModel.read().session(spark).load(path)
    return reloaded.transform(read_table(spark, data_dir, "test_cases")).select(
        "id",
        F.lit(reloaded.stages[0].classes.positive).alias("positive_label"),
        as_array(F.col("features")).alias("features"),
        F.get(as_array(F.col("rawPrediction")), 1).alias("margin"),
        F.get(as_array(F.col("probability")), 1).alias("probability"),
        "predicted_label",
    )


def tuned_model_as_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every test case with a saved and reloaded pipeline, and include its tuning results.

    The pipeline imputes missing numeric values with their training means, then tunes the trees.
    """
    train_df, test_df = read_tables(spark, data_dir, "train_cases", "test_cases")
    labelled_df = train_df.where(
        infer_label_classes(train_df, TARGET).require_both().is_class()
    )
    imputer = MeanFiller(inputCols=list(infer_case_layout(train_df).numeric))
    pipeline = Pipeline(
        stages=[imputer, TunedTrees(targetCol=TARGET, metricName="areaUnderROC")]
    )
    path = new_scratch_path(spark, "tuned-pipeline")
    pipeline.fit(labelled_df).write().session(spark).save(path)
    reloaded = PipelineModel.read().session(spark).load(path)
    result = reloaded.stages[-1].tuning
    return reloaded.transform(test_df).select(
        "id",
        F.get(as_array(F.col("probability")), 1).alias("probability"),
        F.lit(result.model.n_usable).cast("bigint").alias("n_fitted"),
        *[F.lit(value).alias(name) for name, value in asdict(result.best).items()],
        F.lit(result.mean_scores[result.best]).alias("mean_roc"),
        F.lit(result.training_areas["areaUnderROC"]).alias("training_roc"),
        F.lit(result.training_areas["areaUnderPR"]).alias("training_pr"),
    )


def compare_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare boosted trees against random forest and logistic regression baselines."""
    cases = read_table(spark, data_dir, "train_cases")
    return learners.compare_learners(
        cases, TARGET, learners.usual_learners(), fold_key="id"
    )


def _load_examples_with_id_folds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, FeatureLayout]:
    """Return the usable training rows, assigned to five folds by id, and their feature layout."""
    cases = read_table(spark, data_dir, "train_cases")
    layout = infer_case_layout(cases)
    classes = infer_label_classes(cases, TARGET).require_both()
    return (
        select_usable_examples(cases, layout, classes, fold_by_key("id"), ["id"]),
        layout,
    )


def _predict_training_margins(df: DataFrame, model: FittedModel) -> DataFrame:
    """Return ``id``, ``label`` and ``margin`` for each usable row."""
    examples = select_usable_examples(df, model.layout, model.classes, carry=["id"])
    margins = margin(model.trees, model.layout, F.col("features"))
    return examples.select("id", "label", margins.alias("margin"))
