"""Score CSV files with a newly tuned or previously saved model and write the predictions."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from oddsmith.execution import create_local_dataframe
from oddsmith.functions.columns import column, unique_column_name
from oddsmith.functions.fields import NUMERIC_TYPES
from oddsmith.functions.scores import margin_to_probability
from oddsmith.models.boosting import SEED, BoostingParams
from oddsmith.models.mllib_export import to_pipeline, with_margin
from oddsmith.models.scoring import margin
from oddsmith.models.training_set import TrainingResources
from oddsmith.models.trees import TreeModel, load_model, save_model
from oddsmith.models.tuning import DEFAULT_GRID, Tuning, tune
from oddsmith.operators.features import FeatureLayout, with_rejection_reason
from oddsmith.operators.folds import N_FOLDS
from oddsmith.operators.labels import Classes
from oddsmith.sinks.csv import create_run_folder, write_result
from oddsmith.sources.csv import (
    conform_to_schema,
    infer_types,
    read_raw_csv,
    cast_columns,
)
from oddsmith.storage import scratch_folder, store

log = logging.getLogger(__name__)

DEFAULT_ID = "id"
DEFAULT_TARGET = "Heart Disease"
DEFAULT_MODEL = "live"

_TYPES_SCHEMA = "slot int, name string, field_type string"


@dataclass(frozen=True)
class Run:
    """A completed training run.

    ``folder`` contains the predictions in ``output``, plus the tables ``model``, ``features``,
    ``classes``, ``tuning`` and ``set_aside`` (rejected training rows).
    """

    folder: str
    tuning: Tuning
    n_set_aside: int

    @property
    def output_path(self) -> str:
        """Path to the run's predictions."""
        return f"{self.folder}/output"


def train_and_predict(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_base: str,
    target: str = DEFAULT_TARGET,
    id_column: str = DEFAULT_ID,
    exclude: Collection[str] = (),
    metric: str = "areaUnderROC",
    grid: Sequence[BoostingParams] = DEFAULT_GRID,
    positive: str | None = None,
    single_file: bool = True,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
    resources: TrainingResources = TrainingResources(),
    ledger_path: str | None = None,
) -> Run:
    """Tune boosted trees on labelled CSV files and write a probability for each unlabelled row.

    The schema is inferred from the labelled files. Predictions are written to
    ``<output_base>/<start time>/output``, alongside the model, its positive class, each candidate's
    score and the rejected training rows. A run reserves its folder before the grid search and writes
    predictions last, so other runs are unaffected and an interrupted run leaves no valid output.
    Restarting with the same ``ledger_path`` skips completed fits.
    """
    raw_train_df = read_raw_csv(spark, train_path)
    column_types = infer_types(raw_train_df)
    if target not in column_types:
        raise ValueError(f"The labelled files have no column {target!r}.")
    excluded = {id_column, *exclude}
    feature_types = {
        name: dtype
        for name, dtype in column_types.items()
        if name not in {target, *excluded}
    }
    # Prepare the scoring input now to fail fast on a missing column, before the long grid search.
    scoring_df = _prepare_scoring_input(
        read_raw_csv(spark, test_path), feature_types, id_column
    )

    run_folder = create_run_folder(spark, output_base)
    with scratch_folder(spark, "labelled") as scratch_path:
        train_df = store(cast_columns(raw_train_df, column_types), scratch_path)
        tuning = tune(
            train_df,
            target,
            metric,
            excluded,
            grid,
            n_folds,
            seed,
            positive,
            resources,
            ledger_path,
        )
        model = tuning.model
        validated_df = with_rejection_reason(
            train_df, model.layout, target, model.classes.is_class()
        )
        rejected_df = store(
            validated_df.where("rejection IS NOT NULL"), f"{run_folder}/set_aside"
        )
    run = Run(run_folder, tuning, rejected_df.count())
    log.info("Fitted %d rows and set %d aside", model.n_usable, run.n_set_aside)

    save_run_model(spark, run_folder, model.trees, feature_types, model.classes)
    tuning.report(spark).coalesce(1).write.parquet(f"{run_folder}/tuning")
    write_result(
        _build_predictions(scoring_df, model.trees, id_column, target),
        run.output_path,
        single_file,
    )
    return run


def score_files(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    feature_types: Mapping[str, str],
    model_name: str = DEFAULT_MODEL,
    target: str = DEFAULT_TARGET,
    id_column: str = DEFAULT_ID,
    single_file: bool = True,
    without_python: bool = False,
) -> None:
    """Score CSV files with a model loaded from a table of tree nodes and write the predictions.

    ``feature_types`` maps each feature name to its CSV type at training time.
    ``without_python`` evaluates the trees in the JVM, for executors without Python installed.
    """
    model = load_model(spark.read.parquet(model_path), model_name)
    scoring_df = _prepare_scoring_input(
        read_raw_csv(spark, input_path), feature_types, id_column
    )
    write_result(
        _build_predictions(scoring_df, model, id_column, target, without_python),
        output_path,
        single_file,
    )


def save_run_model(
    spark: SparkSession,
    run_folder: str,
    model: TreeModel,
    feature_types: Mapping[str, str],
    classes: Classes,
) -> None:
    """Write a run's ``model``, ``features`` and ``classes`` tables for downstream jobs."""
    save_model(spark, model, DEFAULT_MODEL, f"{run_folder}/model")
    rows = [(slot, *entry) for slot, entry in enumerate(feature_types.items())]
    create_local_dataframe(spark, rows, _TYPES_SCHEMA).coalesce(1).write.parquet(
        f"{run_folder}/features"
    )
    classes.save(spark, f"{run_folder}/classes")


def load_feature_types(spark: SparkSession, run_folder: str) -> dict[str, str]:
    """Load the feature names and types that a completed run was trained with."""
    rows = spark.read.schema(_TYPES_SCHEMA).parquet(f"{run_folder}/features").collect()
    return {row.name: row.field_type for row in sorted(rows)}


def load_classes(spark: SparkSession, run_folder: str) -> Classes:
    """Load a completed run's target and classes. Its probabilities refer to the positive class."""
    return Classes.load(spark, f"{run_folder}/classes")


def widen_numeric_types(feature_types: Mapping[str, str]) -> dict[str, str]:
    """Widen numeric types to double, so numeric features in later files accept any number."""
    return {
        name: "double" if dtype in NUMERIC_TYPES else dtype
        for name, dtype in feature_types.items()
    }


def _prepare_scoring_input(
    raw_df: DataFrame, feature_types: Mapping[str, str], id_column: str
) -> DataFrame:
    """Select and cast the features by name, keeping ids as unmodified strings."""
    return conform_to_schema(
        raw_df, {id_column: "string", **widen_numeric_types(feature_types)}
    )


def _build_predictions(
    scoring_df: DataFrame,
    model: TreeModel,
    id_column: str,
    target: str,
    without_python: bool = False,
) -> DataFrame:
    layout = FeatureLayout.of(scoring_df.schema, {id_column})
    margin_col = unique_column_name("margin")
    if without_python:
        scored_df = with_margin(
            scoring_df, to_pipeline(scoring_df.sparkSession, model, layout), margin_col
        )
    else:
        scored_df = scoring_df.withColumn(margin_col, margin(model, layout))
    return scored_df.select(
        column(id_column), margin_to_probability(column(margin_col)).alias(target)
    )
