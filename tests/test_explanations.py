"""Tests for Shapley values, checked against a brute-force average over all feature permutations."""

from __future__ import annotations

from itertools import permutations
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from oddsmith.models.explanations import explain
from oddsmith.models.trees import TreeNode, TreeModel
from oddsmith.operators.features import FeatureLayout
from oddsmith.plans import stored_models
from tests import brute_force, made_up
from tests.support import assert_same_rows

LAYOUT = FeatureLayout(("age.years", "features", "flag", "label"), ("label",))


def make_leaf(value: float) -> TreeNode:
    return TreeNode(None, None, None, value)


# The first tree splits on the same feature twice along one path, has an unreachable leaf, and is
# missing a child node. No tree splits on the "flag" feature.
MODEL = TreeModel(
    {
        1: {
            1: TreeNode("age.years", 30.0, None, 9.0),
            2: TreeNode("label", None, ["a", ""], 0.25),
            3: TreeNode("age.years", 25.0, None, 9.0),
            4: TreeNode("age.years", 24.0, None, 9.0),
            6: make_leaf(7.0),
            7: TreeNode("features", 0.5, None, 9.0),
            8: make_leaf(-1.0),
            9: make_leaf(2.0),
            14: make_leaf(0.5),
            15: make_leaf(-3.0),
        },
        2: {1: make_leaf(0.125)},
        3: {
            1: TreeNode("label", None, ["A"], 9.0),
            2: make_leaf(1.0),
            3: TreeNode("features", 0.2, None, 9.0),
            6: make_leaf(4.0),
            7: make_leaf(-0.5),
        },
    }
)


def test_contributions_match_brute_force_shapley_values(spark):
    cases_df = made_up.make_cases(spark, 12, seed=1)
    background_df = made_up.make_cases(spark, 40)
    background_rows = [
        row.asDict() for row in background_df.collect() if not -3 <= row.id < 0
    ]

    def evaluate_coalition(case, features) -> float:
        fixed_values = {name: case[name] for name in features}
        return fmean(
            brute_force.predict_margin(MODEL, row | fixed_values)
            for row in background_rows
        )

    expected = []
    for case in cases_df.collect():
        for name in LAYOUT.names:
            explanation = (None, evaluate_coalition(case, ()), None)
            if not -3 <= case.id < 0:
                coalitions = [
                    order[: order.index(name)] for order in permutations(LAYOUT.names)
                ]
                shapley_value = fmean(
                    evaluate_coalition(case, (*subset, name))
                    - evaluate_coalition(case, subset)
                    for subset in coalitions
                )
                explanation = (
                    evaluate_coalition(case, LAYOUT.names),
                    evaluate_coalition(case, ()),
                    shapley_value,
                )
            expected.append((case.id, name, *explanation))
    assert_same_rows(explain(cases_df, background_df, "id", MODEL, LAYOUT), expected)


def test_returns_only_margin_without_usable_background_rows(spark):
    cases_df = made_up.make_cases(spark, 3)
    rows = explain(
        cases_df.where("id >= 0"), cases_df.where("id = -1"), "id", MODEL, LAYOUT
    ).collect()
    assert len(rows) == 12
    assert all(row.margin is not None and row[3:] == (None, None) for row in rows)


def test_live_model_contributions_sum_to_margin_minus_base_margin(spark, small_dir):
    explanations_df = stored_models.explain_predictions(spark, small_dir)
    grouped_by_case = explanations_df.groupBy("id", "margin", "base_margin")
    totals_df = grouped_by_case.agg(F.count("*"), F.sum("contribution"))
    for _, margin, base_margin, n_features, total in totals_df.collect():
        assert n_features == 14
        assert (
            total is None
            if margin is None
            else total == pytest.approx(margin - base_margin)
        )
