"""The command line: profile, train and predict, and score with, extend or exchange a model."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from itertools import product

from pyspark.sql import SparkSession

from oddsmith.jobs.predict import (
    DEFAULT_ID,
    DEFAULT_MODEL,
    DEFAULT_TARGET,
    score_files,
    load_classes,
    load_feature_types,
    train_and_predict,
)
from oddsmith.jobs.stored_runs import (
    import_mllib_run,
    export_run,
    extend_run,
    publish_run,
)
from oddsmith.models.boosting import SEED, BoostingParams
from oddsmith.models.training_set import TrainingResources
from oddsmith.models.tuning import DEPTHS, STEP_SIZES, TREE_COUNTS
from oddsmith.operators.folds import N_FOLDS
from oddsmith.operators.metrics import METRICS
from oddsmith.operators.profile import profile_fields
from oddsmith.sources.csv import read_raw_csv
from oddsmith.storage import ScratchScope


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run one command, using the existing Spark configuration."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("oddsmith").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("oddsmith").getOrCreate()
    with ScratchScope(spark):
        options.command(spark, options)


def _run_train(spark: SparkSession, options: argparse.Namespace) -> None:
    run = train_and_predict(
        spark,
        options.labelled,
        options.unlabelled,
        options.output_base,
        target=options.target,
        id_column=options.id_column,
        exclude=options.exclude,
        metric=options.metric,
        grid=[
            BoostingParams(*params)
            for params in product(options.trees, options.depths, options.steps)
        ],
        positive=options.positive,
        single_file=not options.many_files,
        n_folds=options.folds,
        seed=options.seed,
        resources=TrainingResources(
            options.concurrent_fits,
            options.partitions,
            options.max_category_bytes,
            options.cache_node_ids,
        ),
        ledger_path=options.ledger,
    )
    run.tuning.report(spark).show(len(run.tuning.mean_scores))
    print(run.output_path)


def _run_score(spark: SparkSession, options: argparse.Namespace) -> None:
    positive_class = load_classes(spark, options.run_folder).positive
    logging.getLogger(__name__).info(
        "Writing the probabilities of class %r", positive_class
    )
    score_files(
        spark,
        options.unlabelled,
        f"{options.run_folder}/model",
        options.output,
        load_feature_types(spark, options.run_folder),
        target=options.target,
        id_column=options.id_column,
        single_file=not options.many_files,
        without_python=options.without_python,
    )
    print(options.output)


def _run_extend(spark: SparkSession, options: argparse.Namespace) -> None:
    new_run_folder = extend_run(
        spark,
        options.run_folder,
        options.labelled,
        options.output_base,
        BoostingParams(options.trees, options.depth, options.step),
        options.patience,
        options.seed,
        TrainingResources(n_partitions=options.partitions),
        options.journal,
    )
    print(new_run_folder)


def _run_publish(spark: SparkSession, options: argparse.Namespace) -> None:
    publish_run(spark, options.run_folder, options.output, options.name)
    print(options.output)


def _run_export(spark: SparkSession, options: argparse.Namespace) -> None:
    export_run(spark, options.run_folder, options.output)
    print(options.output)


def _run_import(spark: SparkSession, options: argparse.Namespace) -> None:
    print(import_mllib_run(spark, options.stages, options.output_base, options.flags))


def _run_profile(spark: SparkSession, options: argparse.Namespace) -> None:
    raw_df = read_raw_csv(spark, options.files)
    profile_fields(raw_df).orderBy("ordinal").show(len(raw_df.columns))


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--target", default=DEFAULT_TARGET, help="the label's column"
    )
    output_parser.add_argument(
        "--id-column", default=DEFAULT_ID, help="copied to the result"
    )
    output_parser.add_argument(
        "--many-files", action="store_true", help="write the result in parallel"
    )

    parser = argparse.ArgumentParser(prog="oddsmith", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    train = subparsers.add_parser(
        "train", parents=[output_parser], help="tune a model and predict"
    )
    train.set_defaults(command=_run_train)
    train.add_argument("labelled", help="CSV files with the target")
    train.add_argument("unlabelled", help="CSV files to score")
    train.add_argument("output_base", help="gets one folder per run")
    train.add_argument(
        "--exclude", nargs="+", default=[], help="columns that are no features"
    )
    train.add_argument(
        "--positive", help="the class to predict; by default the rarer one"
    )
    train.add_argument("--metric", choices=METRICS, default="areaUnderROC")
    train.add_argument("--trees", nargs="+", type=int, default=TREE_COUNTS)
    train.add_argument("--depths", nargs="+", type=int, default=DEPTHS)
    train.add_argument("--steps", nargs="+", type=float, default=STEP_SIZES)
    train.add_argument("--folds", type=int, default=N_FOLDS)
    train.add_argument("--seed", type=int, default=SEED, help="draws the folds")
    train.add_argument(
        "--ledger", help="a table of results from which a stopped search resumes"
    )
    train.add_argument(
        "--concurrent-fits", type=int, help="by default as many as keep cores busy"
    )
    train.add_argument(
        "--partitions", type=int, help="tasks per fit; by default by its rows"
    )
    train.add_argument(
        "--max-category-bytes", type=int, default=TrainingResources.max_category_bytes
    )
    train.add_argument("--cache-node-ids", action="store_true", help="for deep trees")

    score = subparsers.add_parser(
        "score", parents=[output_parser], help="predict with a stored model"
    )
    score.set_defaults(command=_run_score)
    score.add_argument("run_folder", help="a folder that train, extend or adopt wrote")
    score.add_argument("unlabelled", help="CSV files to score")
    score.add_argument("output", help="a new folder for the result")
    score.add_argument(
        "--without-python", action="store_true", help="score inside the JVM"
    )

    extend = subparsers.add_parser(
        "extend", help="grow further trees for a stored model"
    )
    extend.set_defaults(command=_run_extend)
    extend.add_argument("run_folder", help="a folder that train, extend or adopt wrote")
    extend.add_argument("labelled", help="CSV files with the run's features and target")
    extend.add_argument("output_base", help="gets one folder per run")
    extend.add_argument(
        "--trees", type=int, default=BoostingParams.max_iter, help="how many at most"
    )
    extend.add_argument("--depth", type=int, default=BoostingParams.max_depth)
    extend.add_argument("--step", type=float, default=BoostingParams.step_size)
    extend.add_argument(
        "--patience", type=int, help="stop after so many trees without a gain"
    )
    extend.add_argument(
        "--seed", type=int, default=SEED, help="draws the rows that are held out"
    )
    extend.add_argument(
        "--journal", help="a folder of trees from which a stopped job resumes"
    )
    extend.add_argument(
        "--partitions", type=int, help="tasks per fit; by default by its rows"
    )

    publish = subparsers.add_parser(
        "publish", help="write a stored model as a SQL script"
    )
    publish.set_defaults(command=_run_publish)
    publish.add_argument(
        "run_folder", help="a folder that train, extend or adopt wrote"
    )
    publish.add_argument("output", help="a new folder for the script")
    publish.add_argument(
        "--name", default=DEFAULT_MODEL, help="the function is <name>_margin"
    )

    export = subparsers.add_parser(
        "export", help="save a stored model as an MLlib pipeline"
    )
    export.set_defaults(command=_run_export)
    export.add_argument("run_folder", help="a folder that train, extend or adopt wrote")
    export.add_argument("output", help="a new folder for the pipeline")

    adopt = subparsers.add_parser(
        "adopt", help="make a run of a model that MLlib saved"
    )
    adopt.set_defaults(command=_run_import)
    adopt.add_argument(
        "stages", nargs="+", help="saved pipelines or stages, in their order"
    )
    adopt.add_argument("output_base", help="gets one folder per run")
    adopt.add_argument(
        "--flags", nargs="+", default=[], help="features that hold true and false"
    )

    profile = subparsers.add_parser(
        "profile", help="report types, nulls and statistics"
    )
    profile.set_defaults(command=_run_profile)
    profile.add_argument("files", help="CSV files that share a header")
    return parser
