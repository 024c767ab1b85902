"""Test that exporting models to MLlib and importing them from MLlib preserves their margins."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Binarizer, StringIndexer, VectorAssembler
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith import cli
from oddsmith.execution import create_local_dataframe
from oddsmith.models.mllib_export import (
    OUTPUT_COLUMNS,
    score_with_pipelines,
    to_pipeline,
    with_margin,
)
from oddsmith.models.mllib_import import import_mllib_model, load_stage
from oddsmith.models.trees import TreeModel
from oddsmith.operators.features import FeatureLayout
from oddsmith.operators.labels import Classes
from oddsmith.sinks.csv import read_result
from tests import brute_force, made_up
from tests.support import assert_same_rows, get_physical_plan, list_scratch_entries
from tests.test_publishing import EDGE_CASE_STRINGS, TWO_FEATURE_LAYOUT, make_stump
from tests.test_scoring import LAYOUT, make_random_model

SIMPLE_CASES_SCHEMA = (
    "id bigint, age int, level double, flag boolean, ward string, y string"
)


@pytest.fixture(scope="module")
def plain_cases(spark) -> DataFrame:
    return create_local_dataframe(
        spark, made_up.make_case_rows(400), SIMPLE_CASES_SCHEMA
    ).coalesce(1)


@pytest.fixture(scope="module")
def encoding(plain_cases):
    stages = [
        StringIndexer(
            inputCols=["ward"], outputCols=["ward_indexed"], handleInvalid="keep"
        ),
        StringIndexer(inputCol="y", outputCol="label"),
        VectorAssembler(
            inputCols=["age", "ward_indexed", "level", "flag"], outputCol="features"
        ),
    ]
    return Pipeline(stages=stages).fit(plain_cases)


@pytest.fixture(scope="module")
def search(plain_cases, encoding):
    gbt = GBTClassifier(maxIter=3, seed=1)
    return CrossValidator(
        estimator=gbt,
        estimatorParamMaps=[{gbt.maxDepth: depth} for depth in (0, 3)],
        evaluator=BinaryClassificationEvaluator(),
        numFolds=2,
        seed=1,
    ).fit(encoding.transform(plain_cases))


def test_pipelines_match_brute_force_in_single_scan_without_python_udfs(
    spark, tmp_path
):
    made_up.make_cases(spark).withColumn("Probability", -F.col("id")).write.parquet(
        f"{tmp_path}/cases"
    )
    cases_df = spark.read.parquet(f"{tmp_path}/cases")
    scratch_before = list_scratch_entries(spark)
    models = {f"depth {n}": make_random_model(n, n) for n in (0, 2, 7)} | {
        "empty": TreeModel({})
    }
    pipelines = {
        name: to_pipeline(spark, model, LAYOUT) for name, model in models.items()
    }
    expected = [
        (
            name,
            -row.id,
            (
                None
                if row.id in (-1, -2, -3)
                else float(brute_force.predict_margin(model, row))
            ),
        )
        for row in cases_df.collect()
        for name, model in models.items()
    ]
    scored_df = score_with_pipelines(cases_df, pipelines, ["Probability"])
    assert_same_rows(scored_df, expected)
    plan = get_physical_plan(scored_df)
    assert plan.count("FileScan") == 1 and not re.search("EvalPython|Exchange", plan)
    assert list_scratch_entries(spark) == scratch_before
    assert score_with_pipelines(cases_df.limit(0), pipelines, ["id"]).collect() == []


def test_saved_pipeline_loads_losslessly_in_jvm(spark, tmp_path):
    threshold = 0.1 + 0.2
    trees = [
        make_stump("x", threshold, None, 1 / 3),
        make_stump("margin", None, [*EDGE_CASE_STRINGS, None], -0.25),
    ]
    trees += [
        make_stump("x", math.nan, None, 7.0),
        make_stump("x", -math.inf, None, 9.0),
    ]
    to_pipeline(spark, TreeModel(dict(enumerate(trees))), TWO_FEATURE_LAYOUT).save(
        f"{tmp_path}/model"
    )

    above_threshold = math.nextafter(threshold, 1)
    expected = {(above_threshold, text): -0.25 for text in EDGE_CASE_STRINGS}
    expected |= {
        (above_threshold, text): 0.0
        for text in ("It's", "it's ", "-- é", "__unknown", None)
    }
    expected |= {(threshold, "b"): 1 / 3, (None, ""): None, (math.inf, ""): None}
    cases_df = create_local_dataframe(spark, expected, "x double, margin string")
    jvm_pipeline = spark._jvm.org.apache.spark.ml.PipelineModel.load(
        f"{tmp_path}/model"
    )
    scored_df = DataFrame(jvm_pipeline.transform(cases_df._jdf), spark)
    assert scored_df.columns == ["x", "margin", *OUTPUT_COLUMNS]
    rows = scored_df.collect()
    assert len(rows) == len(expected)
    for x, text, raw_prediction, probability, prediction in rows:
        if (margin := expected[x, text]) is None:
            assert raw_prediction is probability is prediction is None
        else:
            assert list(raw_prediction) == [-margin, margin] and prediction == (
                margin > 0
            )
            assert probability[1] == pytest.approx(1 / (1 + math.exp(-2 * margin)))


def test_features_can_share_names_with_output_columns(spark):
    layout = FeatureLayout(("probability", "prediction"), ("prediction",))
    trees = {
        1: make_stump("probability", 0.5, None, 1.0),
        2: make_stump("prediction", None, ["a"], 2.0),
    }
    cases_df = create_local_dataframe(
        spark, [(0.1, "a"), (0.9, None)], "probability double, prediction string"
    )
    scored_df = with_margin(cases_df, to_pipeline(spark, TreeModel(trees), layout))
    assert_same_rows(scored_df, [(0.1, "a", 3.0), (0.9, None, 0.0)])


def test_pipeline_scores_streaming_dataframe(spark, tmp_path):
    model = make_random_model(3, 3)
    cases_df = made_up.make_cases(spark, 30).where("id >= 0")
    cases_df.write.parquet(f"{tmp_path}/cases")
    stream_df = spark.readStream.schema(cases_df.schema).parquet(f"{tmp_path}/cases")
    scored_df = with_margin(stream_df, to_pipeline(spark, model, LAYOUT)).select(
        "id", "margin"
    )
    writer = scored_df.writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/state"
    ).awaitTermination()
    expected = [
        (row.id, brute_force.predict_margin(model, row)) for row in cases_df.collect()
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected)


def test_export_raises_on_missing_feature_column(spark):
    with pytest.raises(ValueError, match="lacks"):
        to_pipeline(spark, make_random_model(1, 4), FeatureLayout(("flag",), ()))


def assert_same_margins(
    imported_model, encoding, mllib_model, cases_df: DataFrame
) -> None:
    cases_df = cases_df.union(
        cases_df.withColumns({"id": -1 - F.col("id"), "ward": F.lit("unseen")})
    )
    mllib_rows = mllib_model.transform(encoding.transform(cases_df)).collect()
    expected = [
        (row.id, float(row.rawPrediction[1]), float(row.probability[1]))
        for row in mllib_rows
    ]
    assert_same_rows(
        imported_model.score(cases_df).select("id", "margin", "probability"), expected
    )
    assert any(
        node.left_values
        for tree in imported_model.trees.trees.values()
        for node in tree.values()
    )


def test_imported_cross_validator_model_preserves_margins(
    spark, tmp_path, plain_cases, encoding, search
):
    encoding.save(f"{tmp_path}/encoding")
    search.save(f"{tmp_path}/search")
    stages = [
        load_stage(spark, f"{tmp_path}/{name}") for name in ("encoding", "search")
    ]
    imported_model = import_mllib_model(spark, *stages)
    assert imported_model.layout == FeatureLayout(
        ("age", "ward", "level", "flag"), ("ward",)
    )
    assert (imported_model.classes, imported_model.n_usable) == (
        Classes("y", "no", "yes"),
        400,
    )
    assert_same_margins(imported_model, encoding, search, plain_cases)


def test_continuous_splits_on_indexed_strings_import_as_categorical(
    spark, plain_cases, encoding
):
    no_metadata_df = encoding.transform(plain_cases).select(
        F.col("label").alias("is_ill"), F.col("features").alias("features", metadata={})
    )
    gbt_model = GBTClassifier(labelCol="is_ill", maxIter=2, maxDepth=4, seed=1).fit(
        no_metadata_df
    )
    imported_model = import_mllib_model(spark, encoding, gbt_model)
    assert imported_model.classes == Classes("is_ill", 0.0, 1.0)
    assert_same_margins(imported_model, encoding, gbt_model, plain_cases)


def test_cli_imports_scores_and_exports(spark, tmp_path, plain_cases, encoding, search):
    original = PipelineModel([*encoding.stages, search.bestModel])
    original.save(f"{tmp_path}/original")
    expected = [
        (row.id, row.probability[1])
        for row in original.transform(plain_cases).collect()
    ]
    with pytest.raises(ValueError, match="no numeric features"):
        cli.main(
            ["adopt", f"{tmp_path}/original", f"{tmp_path}/runs", "--flags", "ward"]
        )
    cli.main(["adopt", f"{tmp_path}/original", f"{tmp_path}/runs", "--flags", "flag"])
    (run_dir,) = map(str, (tmp_path / "runs").iterdir())

    cli.main(["export", run_dir, f"{tmp_path}/exported"])
    scored_df = PipelineModel.load(f"{tmp_path}/exported").transform(plain_cases)
    assert_same_rows(
        [(row.id, row.probability[1]) for row in scored_df.collect()], expected
    )

    # Exclude empty strings because CSV cannot distinguish them from nulls.
    csv_safe_df = plain_cases.where(~F.col("ward").eqNullSafe(""))
    csv_safe_df.write.csv(
        f"{tmp_path}/cases", header=True, ignoreLeadingWhiteSpace=False
    )
    cli.main(
        [
            "score",
            run_dir,
            f"{tmp_path}/cases",
            f"{tmp_path}/scored",
            "--without-python",
        ]
    )
    ids = {row.id for row in csv_safe_df.collect()}
    expected = [pair for pair in expected if pair[0] in ids]
    assert_same_rows(read_result(spark, f"{tmp_path}/scored"), expected)


def test_import_rejects_unsupported_or_missing_stages(
    spark, tmp_path, encoding, search
):
    unsupported_stage = Binarizer(inputCol="level", outputCol="is_high")
    unsupported_stage.save(f"{tmp_path}/other")
    with pytest.raises(ValueError, match="Binarizer"):
        load_stage(spark, f"{tmp_path}/other")
    stages_by_error = {
        "Binarizer": [unsupported_stage, encoding, search],
        "no GBTClassificationModel": [encoding],
        "column of its own": [search],
        "no indexer made them": [encoding.stages[-1], search],
    }
    for message, stages in stages_by_error.items():
        with pytest.raises(ValueError, match=message):
            import_mllib_model(spark, *stages)
