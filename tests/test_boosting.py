"""Tests for training individual boosted tree models and decision stumps."""

from __future__ import annotations

import random
import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import functions as F

from oddsmith.models.boosting import BoostingParams, train
from oddsmith.models.stumps import boost_stumps
from oddsmith.models.training_set import TrainingResources, select_usable_examples
from oddsmith.operators.features import FeatureLayout
from oddsmith.operators.labels import Classes
from tests import brute_force, made_up
from tests.support import assert_same_rows, list_scratch_entries

SMALL_MODEL_SETTINGS = BoostingParams(max_iter=4, max_depth=3, step_size=0.1)
CLASSES = Classes("y", "no", "yes")


def assert_node_stats_match_rows(model, rows, step_size=0.1):
    """Assert that each node stores the count and weighted mean target of the rows that reach it."""
    signs = np.array([1 if row.y == "yes" else -1 for row in rows])
    margins = np.zeros(len(rows))
    for tree_id, tree in model.trees.items():
        gradients = 4 * signs / (1 + np.exp(2 * signs * margins))
        targets = signs if tree_id == 1 else step_size * gradients
        targets_by_node = defaultdict(list)
        for row_index, row in enumerate(rows):
            path = brute_force.get_decision_path(tree, row)
            for node_id in path:
                targets_by_node[node_id].append(targets[row_index])
            margins[row_index] += tree[path[-1]].value
        assert set(targets_by_node) == set(tree)
        for node_id, node in tree.items():
            assert node.n_rows == len(targets_by_node[node_id])
            assert node.value == pytest.approx(
                np.mean(targets_by_node[node_id]), abs=1e-9
            )


@pytest.mark.parametrize("spread", [False, True])
def test_extracted_node_stats_match_usable_rows(spark, request, spread):
    if spread:
        request.getfixturevalue("small_tasks")
    df = made_up.make_cases(spark)
    model = train(df, "y", settings=SMALL_MODEL_SETTINGS)
    assert (model.n_usable, model.classes) == (400, CLASSES)
    assert_node_stats_match_rows(model.trees, df.where("id >= 0").collect())


@pytest.mark.usefixtures("small_tasks")
def test_training_recovers_from_cache_eviction(spark, monkeypatch):
    monkeypatch.setattr("oddsmith.models.boosting.CHECKPOINT_INTERVAL", 2)
    df = made_up.make_cases(spark).repartition(3)
    n_evicted = 0
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(train, df, "y", settings=BoostingParams(8, 2, 0.1))
        while not future.done():
            for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                rdd.unpersist()
                n_evicted += 1
            time.sleep(0.2)
    assert n_evicted > 0
    assert_node_stats_match_rows(future.result().trees, df.where("id >= 0").collect())


def test_margins_match_mllib_pipeline(spark):
    df = (
        made_up.make_cases(spark)
        .where("id >= 0")
        .toDF("id", "age", "level", "flag", "ward", "y")
    )
    stages = [
        StringIndexer(
            inputCols=["ward", "y"], outputCols=["code", "label"], handleInvalid="keep"
        ),
        VectorAssembler(
            inputCols=["age", "level", "flag", "code"], outputCol="features"
        ),
        GBTClassifier(maxIter=4, maxDepth=2, stepSize=0.1),
    ]
    mllib_rows = Pipeline(stages=stages).fit(df).transform(df).collect()
    scored_df = train(df, "y", settings=BoostingParams(4, 2, 0.1)).score(df)
    assert_same_rows(
        scored_df.select("id", "margin", "probability", "prediction"),
        [
            (r.id, float(r.rawPrediction[1]), float(r.probability[1]), r.prediction)
            for r in mllib_rows
        ],
    )


def test_keeps_all_categories_and_caps_numeric_thresholds_at_31(spark):
    rng = random.Random(0)
    rows = [(i, rng.random(), f"v{i % 300}") for i in range(1_500)]
    rows = [
        (i, x, text, "yes" if (i % 300) % 3 == 0 and x > 0.3 else "no")
        for i, x, text in rows
    ]
    df = spark.createDataFrame(rows, "id int, x double, text string, y string")
    model = train(df, "y", settings=BoostingParams(6, 4, 0.1))
    nodes = [node for tree in model.trees.trees.values() for node in tree.values()]
    assert len(model.categories["text"]) == 300
    assert len({node.threshold for node in nodes if node.feature == "x"}) <= 31
    assert_node_stats_match_rows(model.trees, df.collect())


def test_fits_high_cardinality_feature_with_long_value_exactly(spark):
    text_expr = "IF(id % 50000 = 7, repeat('long', 500), concat('v', id % 50000))"
    df = spark.range(100_000).selectExpr(f"{text_expr} AS text")
    df = df.selectExpr("*", "IF(crc32(text) % 3 = 0, 'yes', 'no') AS y")
    model = train(df, "y", settings=BoostingParams(1, 1, 0.1))
    assert (
        len(model.categories["text"]) == 50_000
        and "long" * 500 in model.categories["text"]
    )
    assert model.score(df).where("(prediction = 1) <> (y = 'yes')").count() == 0


def test_exceeding_max_category_bytes_raises_with_column_name(spark):
    df = made_up.make_cases(spark).withColumn("remark", F.concat(F.lit("no. "), "id"))
    scratch_before = list_scratch_entries(spark)
    with pytest.raises(ValueError, match="column 'remark'"):
        train(
            df,
            "y",
            settings=SMALL_MODEL_SETTINGS,
            resources=TrainingResources(max_category_bytes=10_000),
        )
    assert list_scratch_entries(spark) == scratch_before


def test_resource_settings_do_not_change_model(spark):
    df = made_up.make_cases(spark)
    resources = TrainingResources(n_partitions=3, cache_node_ids=True)
    model = train(df, "y", settings=SMALL_MODEL_SETTINGS, resources=resources)
    assert_node_stats_match_rows(model.trees, df.where("id >= 0").collect())


@pytest.mark.parametrize("schema", ["x double, y string", "x string, y string"])
def test_trains_on_two_rows_with_single_feature(spark, schema):
    values = (1.0, 2.0) if "double" in schema else ("a", "b")
    df = spark.createDataFrame(list(zip(values, ("no", "yes"))), schema)
    scored_df = train(df, "y", settings=BoostingParams(2, 2, 0.1)).score(df)
    assert_same_rows(scored_df.select("y", "prediction"), [("no", 0.0), ("yes", 1.0)])


def test_training_raises_without_two_classes_or_usable_rows(spark):
    df = made_up.make_cases(spark, 20)
    with pytest.raises(ValueError, match="two classes"):
        train(df.where("y = 'no'"), "y")
    with pytest.raises(ValueError, match="No row"):
        train(df.withColumn("flag", F.lit(None).cast("boolean")), "y")


@pytest.fixture(params=["locally", "on Spark"])
def either_search(request, monkeypatch):
    if request.param == "on Spark":
        request.getfixturevalue("small_tasks")
        monkeypatch.setattr("oddsmith.models.stumps.LOCAL_CELL_BYTES", 0)


@pytest.mark.usefixtures("either_search")
def test_stumps_match_exhaustive_split_search(spark):
    # The "copy" column ties with age at every split and must never be selected.
    df = made_up.make_cases(spark, 200).withColumn("copy", F.col("`age.years`") * 2)
    layout = FeatureLayout.of(df.schema, {"id", "y"})
    rows = df.where("id >= 0").collect()
    expected = brute_force.stumps(
        [{name: row[name] for name in layout.names} for row in rows],
        [int(row.y == "yes") for row in rows],
        n_stumps=6,
    )
    scorecard = boost_stumps(
        select_usable_examples(df, layout, CLASSES), layout, n_stumps=6
    )
    assert {"label", "age.years"} <= {stump[0] for stump in expected}
    assert_same_rows(
        scorecard.stumps.drop("threshold"),
        [(round_no, *stump) for round_no, stump in enumerate(expected, 1)],
    )
    left_values = scorecard.left_values.collect()
    for stump in scorecard.stumps.collect():
        left_categories = {
            value for round_no, value in left_values if round_no == stump.round_no
        }
        n_left = sum(row.label in left_categories for row in rows)
        assert n_left == (stump.n_left if stump.feature == "label" else 0)


@pytest.mark.usefixtures("either_search")
def test_stump_boosting_stops_early_only_when_no_split_exists(spark):
    def fit_splits(rows: list[tuple]) -> tuple[list, list]:
        df = spark.createDataFrame(rows, "x double, text string, y string")
        layout = FeatureLayout.of(df.schema, {"y"})
        scorecard = boost_stumps(
            select_usable_examples(df, layout, CLASSES), layout, n_stumps=2
        )
        stumps_df = scorecard.stumps.select("round_no", "feature", "n_left")
        return sorted(stumps_df.collect()), sorted(scorecard.left_values.collect())

    assert fit_splits([]) == ([], [])
    assert fit_splits([(0.0, None, "no"), (-0.0, None, "yes")]) == ([], [])
    equal_mean_rows = [
        (1.0, text, y) for text in ("b", None, "a") for y in ("no", "yes")
    ]
    assert fit_splits(equal_mean_rows) == (
        [(1, "text", 2), (2, "text", 2)],
        [(1, "a"), (2, "a")],
    )
