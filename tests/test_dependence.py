"""Tests for partial dependence, checked by substituting each feature value into every row."""

from __future__ import annotations

import math
from collections import Counter
from statistics import fmean

import pytest

from oddsmith.models.dependence import partial_dependence
from oddsmith.models.trees import TreeNode, TreeModel
from oddsmith.operators.features import FeatureLayout
from oddsmith.plans import stored_models
from oddsmith.plans.screening import CASE_LAYOUT, load_live_model
from oddsmith.plans.screening_sql import IS_COMPLETE
from tests import brute_force, made_up
from tests.support import assert_same_rows, run_sql
from tests.test_scoring import LAYOUT, make_random_model


def reference_dependence_row(
    model: TreeModel, cases: list[dict], feature: str, value, is_categorical: bool
) -> tuple:
    margins = [
        brute_force.predict_margin(model, case | {feature: value}) for case in cases
    ]
    means = fmean(margins), fmean(1 / (1 + math.exp(-2 * margin)) for margin in margins)
    n_rows = sum(case[feature] == value for case in cases)
    return (
        feature,
        *((None, value) if is_categorical else (float(value), None)),
        n_rows,
        *means,
    )


@pytest.mark.parametrize("depth", [0, 3, 8])
def test_matches_brute_force_for_every_feature_value(spark, monkeypatch, depth):
    monkeypatch.setattr("oddsmith.models.dependence.SLICE_WORDS", 16)
    model = make_random_model(depth, depth)
    df = made_up.make_cases(spark, 120)
    cases = [row.asDict() for row in df.where("id NOT IN (-1, -2, -3)").collect()] * 2
    expected = [
        reference_dependence_row(model, cases, feature, value, feature in LAYOUT.text)
        for feature in LAYOUT.names
        for value in {case[feature] for case in cases}
    ]
    assert_same_rows(partial_dependence(df.union(df), model, LAYOUT), expected)


def test_single_feature_matches_hand_computed_values(spark):
    model = TreeModel(
        {1: {1: TreeNode("x", 0.0, None, 400.0), 2: TreeNode(None, None, None, -400.0)}}
    )
    df = spark.createDataFrame([(-0.0,), (0.0,), (1e300,), (None,)], "x double")
    assert_same_rows(
        partial_dependence(df, model, FeatureLayout(("x",), ())),
        [("x", 0.0, None, 2, -400.0, 0.0), ("x", 1e300, None, 1, 400.0, 1.0)],
    )


def test_result_is_empty_without_usable_rows(spark):
    invalid_df = made_up.make_cases(spark).where("id = -1")
    for df in (invalid_df, invalid_df.limit(0)):
        assert partial_dependence(df, make_random_model(1, 2), LAYOUT).collect() == []


def test_live_model_matches_reference_on_training_data(spark, small_dir):
    rows = stored_models.partial_dependence(spark, small_dir).collect()
    cases = run_sql(small_dir, f"FROM train_cases WHERE {IS_COMPLETE}").to_pylist()
    rows_by_key = {
        (r.feature, r.category if r.number_value is None else r.number_value): r
        for r in rows
    }
    counts = Counter((name, case[name]) for case in cases for name in CASE_LAYOUT.names)
    assert (
        len(rows_by_key) == len(rows)
        and {key: row.n_rows for key, row in rows_by_key.items()} == counts
    )
    model = load_live_model(spark, small_dir)
    for name in CASE_LAYOUT.names:
        expected = reference_dependence_row(
            model, cases, name, cases[0][name], name in CASE_LAYOUT.text
        )
        assert_same_rows([rows_by_key[name, cases[0][name]]], [expected])
