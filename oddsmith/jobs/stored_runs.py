"""Continue training, publish or export a saved run's model, or import an MLlib model as a run."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import SparkSession

from oddsmith.functions.columns import column
from oddsmith.jobs.predict import (
    DEFAULT_MODEL,
    widen_numeric_types,
    save_run_model,
    load_classes,
    load_feature_types,
)
from oddsmith.models.boosting import SEED, BoostingParams
from oddsmith.models.continuation import extend
from oddsmith.models.mllib_export import to_pipeline
from oddsmith.models.mllib_import import import_mllib_model, load_stage
from oddsmith.models.publishing import publish_models
from oddsmith.models.training_set import (
    TrainingResources,
    staged,
    select_usable_examples,
)
from oddsmith.models.trees import TreeModel, load_model
from oddsmith.models.validation import stop_early
from oddsmith.operators.features import FeatureLayout
from oddsmith.operators.folds import N_FOLDS, random_fold
from oddsmith.sinks.csv import create_run_folder
from oddsmith.sources.csv import conform_to_schema, infer_types, read_raw_csv

log = logging.getLogger(__name__)


def extend_run(
    spark: SparkSession,
    run_folder: str,
    train_path: str,
    output_base: str,
    settings: BoostingParams = BoostingParams(),
    patience: int | None = None,
    seed: int = SEED,
    resources: TrainingResources = TrainingResources(),
    checkpoint_path: str | None = None,
) -> str:
    """Continue boosting a run's model on labelled CSV files and return the new run's folder.

    Features and classes come from the original run, which is not modified. The new run supports
    scoring, publishing and extending like any other. Setting ``patience`` enables early stopping: a
    fifth of the rows is held out, the model is truncated at the lowest validation loss, and both loss
    curves are written to ``losses``. Restarting with the same ``checkpoint_path`` skips completed trees.
    """
    model = _load_run_model(spark, run_folder)
    classes = load_classes(spark, run_folder)
    feature_types = load_feature_types(spark, run_folder)
    raw_df = read_raw_csv(spark, train_path)
    target_type = {classes.target: "string"}
    if isinstance(classes.positive, float) and classes.target in raw_df.columns:
        target_type = infer_types(raw_df.select(column(classes.target)))
    train_df = conform_to_schema(
        raw_df, widen_numeric_types(feature_types) | target_type
    )

    new_run_folder = create_run_folder(spark, output_base)
    if patience is None:
        extended_model = extend(
            model, train_df, classes, settings, (), resources, checkpoint_path
        )
    else:
        layout = _layout(feature_types)
        examples_df = select_usable_examples(
            train_df, layout, classes, random_fold(seed, N_FOLDS)
        )
        with staged(examples_df, layout, resources) as training_set:
            result = stop_early(
                training_set, 0, settings, patience, model, checkpoint_path
            )
        extended_model = result.model
        result.curve(spark).coalesce(1).write.parquet(f"{new_run_folder}/losses")
    log.info(
        "Added %d trees to %d",
        len(extended_model.trees) - len(model.trees),
        len(model.trees),
    )
    save_run_model(spark, new_run_folder, extended_model, feature_types, classes)
    return new_run_folder


def publish_run(
    spark: SparkSession, run_folder: str, path: str, name: str = DEFAULT_MODEL
) -> None:
    """Write a run's model to a new folder as a SQL script that defines ``<name>_margin``."""
    layout = _layout(load_feature_types(spark, run_folder))
    publish_models(spark, {name: _load_run_model(spark, run_folder)}, layout, path)


def export_run(spark: SparkSession, run_folder: str, path: str) -> None:
    """Save a run's model to a new folder as a ``PipelineModel`` of built-in MLlib stages."""
    layout = _layout(load_feature_types(spark, run_folder))
    to_pipeline(spark, _load_run_model(spark, run_folder), layout).save(path)


def import_mllib_run(
    spark: SparkSession,
    stage_paths: Sequence[str],
    output_base: str,
    boolean_features: Collection[str] = (),
) -> str:
    """Import saved MLlib stages, given in pipeline order, as a run and return its folder.

    The run supports scoring, publishing and extending like any other. MLlib does not store column
    types, so indexed features are read from CSV files as strings and all others as doubles, unless
    they are listed in ``boolean_features``.
    """
    model = import_mllib_model(
        spark, *[load_stage(spark, path) for path in stage_paths]
    )
    if unknown_features := set(boolean_features) - set(model.layout.numeric):
        raise ValueError(
            f"The flags {sorted(unknown_features)} are no numeric features of the model."
        )
    feature_types = dict.fromkeys(model.layout.names, "double") | dict.fromkeys(
        boolean_features, "boolean"
    )
    feature_types |= dict.fromkeys(model.layout.text, "string")
    run_folder = create_run_folder(spark, output_base)
    save_run_model(spark, run_folder, model.trees, feature_types, model.classes)
    return run_folder


def _load_run_model(spark: SparkSession, run_folder: str) -> TreeModel:
    return load_model(spark.read.parquet(f"{run_folder}/model"), DEFAULT_MODEL)


def _layout(feature_types: dict[str, str]) -> FeatureLayout:
    return FeatureLayout(
        tuple(feature_types),
        tuple(name for name in feature_types if feature_types[name] == "string"),
    )
