"""Test that scoring matches a brute-force, row-by-row tree traversal."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from oddsmith.models.diagnostics import (
    permutation_importance,
    split_importance,
    with_donor_features,
)
from oddsmith.models.scoring import margin, score_with_models, compute_staged_losses
from oddsmith.models.training_set import select_usable_examples
from oddsmith.models.trees import TreeNode, TreeModel, load_model, save_model
from oddsmith.operators.features import FeatureLayout
from oddsmith.operators.labels import Classes
from tests import brute_force, made_up
from tests.support import assert_same_rows, get_physical_plan

LAYOUT = FeatureLayout(("age.years", "features", "flag", "label"), ("label",))
CLASSES = Classes("y", "no", "yes")


def make_random_model(seed: int, depth: int) -> TreeModel:
    """Build a random tree ensemble with shallow leaves, missing children and null split rules."""
    rng = random.Random(seed)
    rule_factories = {
        "age.years": lambda: (float(rng.randrange(20, 40)), None),
        "features": lambda: (round(rng.random(), 1), None),
        "flag": lambda: (rng.choice([0.0, None]), None),
        "label": lambda: (None, rng.sample([*made_up.WARDS[:-1], "other"], 3)),
    }
    trees = {}
    for tree_no in (1, 2, 5):
        trees[tree_no] = {}
        for node_no in range(1, 2 ** (depth + 1)):
            if node_no == 1 or rng.random() > 0.03:
                is_leaf = node_no >= 2 ** depth or (node_no > 3 and rng.random() < 0.03)
                feature = None if is_leaf else rng.choice(LAYOUT.names)
                split_rule = (None, None) if is_leaf else rule_factories[feature]()
                trees[tree_no][node_no] = TreeNode(
                    feature, *split_rule, rng.gauss(0, 1)
                )
    return TreeModel(trees)


@pytest.mark.parametrize("depth", [0, 2, 4, 6, 8])
def test_margins_match_brute_force(spark, depth):
    model = make_random_model(depth, depth)
    cases_df = made_up.make_cases(spark)
    expected = [
        (
            row.id,
            None if row.id in (-1, -2, -3) else brute_force.predict_margin(model, row),
        )
        for row in cases_df.collect()
    ]
    assert_same_rows(cases_df.select("id", margin(model, LAYOUT)), expected)


def test_multiple_models_share_single_scan_and_python_eval(spark, small_dir):
    cases_df = spark.read.parquet(f"{small_dir}/test_cases.parquet")
    stump = TreeModel(
        {1: {1: TreeNode("age", 50.0, None, 0.5), 2: TreeNode(None, None, None, -1.0)}}
    )
    models = {"one": stump, "none": TreeModel({})}
    scored_df = score_with_models(
        cases_df, models, FeatureLayout.of(cases_df.schema, {"id"}), ["id"]
    )
    plan = get_physical_plan(scored_df)
    assert (
        plan.count("FileScan"),
        plan.count("EvalPython"),
        plan.count("Exchange"),
    ) == (1, 1, 0)
    margins_df = scored_df.dropna().select("model_name", "margin").distinct()
    assert_same_rows(margins_df, [("one", -1.0), ("one", 0.5), ("none", 0.0)])


def test_margin_raises_on_missing_feature_column():
    with pytest.raises(ValueError, match="lacks"):
        margin(make_random_model(1, 4), FeatureLayout(("flag",), ()))


def test_model_save_load_round_trip(spark, tmp_path):
    model = make_random_model(1, 3)
    nodes_df = save_model(spark, model, "mine", str(tmp_path / "model"))
    assert load_model(nodes_df, "mine") == model
    with pytest.raises(ValueError, match="no model"):
        load_model(nodes_df, "other")


def test_staged_losses_return_one_row_per_tree_for_empty_input(spark):
    examples_df = select_usable_examples(
        made_up.make_cases(spark).limit(0), LAYOUT, CLASSES
    )
    losses_df = compute_staged_losses(
        examples_df, {"m": make_random_model(1, 2)}, LAYOUT
    )
    assert_same_rows(losses_df, [("m", tree_no, 0, None, 0) for tree_no in (1, 2, 5)])


def test_split_importance_corrects_for_tree_weights(spark):
    def make_stump(
        feature: str, left_value: float, right_value: float
    ) -> dict[int, TreeNode]:
        leaves = {
            2: TreeNode(None, None, None, left_value, 5),
            3: TreeNode(None, None, None, right_value, 5),
        }
        return {
            1: TreeNode(feature, 0.0, None, (left_value + right_value) / 2, 10),
            **leaves,
        }

    model = TreeModel(
        {1: make_stump("flag", 0.0, 1.0), 2: make_stump("features", 0.0, 0.2)}
    )
    assert_same_rows(
        split_importance(spark, model, LAYOUT, step_size=0.1),
        [
            (1, "features", 0.8, 1),
            (2, "flag", 0.2, 1),
            (3, "age.years", 0.0, 0),
            (4, "label", 0.0, 0),
        ],
    )


@pytest.mark.usefixtures("small_tasks")
def test_donor_permutation_is_uncorrelated_with_row_order(spark):
    df = spark.range(2_000).withColumn("features", F.struct("id"))
    id_pairs = np.array(
        with_donor_features(df, "id").select("id", "donor.id").collect()
    )
    assert sorted(id_pairs[:, 1]) == list(range(2_000))
    assert abs(np.corrcoef(id_pairs.T)[0, 1]) < 0.08


def test_permutation_importance_matches_brute_force(spark):
    leaves = {
        n: TreeNode(None, None, None, value)
        for n, value in ((3, 1.0), (4, 0.5), (5, -1.0))
    }
    splits = {
        1: TreeNode("age.years", 31.0, None, 0.0),
        2: TreeNode("label", None, ["A"], 0.0),
    }
    model = TreeModel({1: splits | leaves})
    cases_df = made_up.make_cases(spark, 3_000)
    examples_df = select_usable_examples(cases_df, LAYOUT, CLASSES, carry=["id"])
    importance_df = permutation_importance(examples_df, "id", model, LAYOUT)
    importance_by_feature = {row.feature: row for row in importance_df.collect()}

    rows = [row.asDict() for row in cases_df.where("id >= 0").collect()]
    labels = [row["y"] == "yes" for row in rows]
    rng = random.Random(0)

    def compute_permuted_auc(feature: str | None) -> float:
        donors = rng.sample(rows, len(rows))
        permuted_rows = [
            row | {feature: donor.get(feature)} for row, donor in zip(rows, donors)
        ]
        return brute_force.roc_area(
            [brute_force.predict_margin(model, row) for row in permuted_rows], labels
        )

    for feature in ("age.years", "label"):
        expected = np.mean([compute_permuted_auc(feature) for _ in range(10)])
        assert importance_by_feature[feature].base_roc == pytest.approx(
            compute_permuted_auc(None)
        )
        tolerance = 0.75 / min(sum(labels), len(labels) - sum(labels)) ** 0.5
        assert importance_by_feature[feature].shuffled_roc == pytest.approx(
            expected, abs=tolerance
        )
    assert (
        importance_by_feature["flag"].shuffled_roc
        == importance_by_feature["flag"].base_roc
    )

    single_class_importance_df = permutation_importance(
        examples_df.where("label = 1"), "id", model, LAYOUT
    )
    assert_same_rows(
        single_class_importance_df, [(name, None, None) for name in LAYOUT.names]
    )


@pytest.mark.usefixtures("small_tasks")
def test_permutation_importance_scales_partitions_with_score_count(spark, monkeypatch):
    conf_key = "spark.sql.shuffle.partitions"
    partition_counts = []
    original_value = spark.conf.get(conf_key)

    def record_partition_counts(scored_df, keys):
        partition_counts.append(
            (
                scored_df.rdd.getNumPartitions(),
                int(scored_df.sparkSession.conf.get(conf_key)),
            )
        )
        return []

    monkeypatch.setattr(
        "oddsmith.models.diagnostics.fetch_areas", record_partition_counts
    )
    examples_df = select_usable_examples(
        made_up.make_cases(spark, 2_000), LAYOUT, CLASSES, carry=["id"]
    )
    permutation_importance(examples_df, "id", make_random_model(1, 2), LAYOUT)
    assert (
        partition_counts == [(100, 100)] and spark.conf.get(conf_key) == original_value
    )
