"""Test that models published as SQL match brute-force margins without Python or this library."""

from __future__ import annotations

import math
import re

import pytest

from oddsmith.execution import create_local_dataframe
from oddsmith.models.publishing import install_models, publish_models, score_published
from oddsmith.models.tree_sql import margin_expression
from oddsmith.models.trees import TreeNode, TreeModel
from oddsmith.operators.features import FeatureLayout
from tests import brute_force, made_up
from tests.support import assert_same_rows, get_physical_plan
from tests.test_scoring import LAYOUT, make_random_model

TWO_FEATURE_LAYOUT = FeatureLayout(("x", "margin"), ("margin",))

# Synthetic strings that could be altered, truncated or executed as SQL if not escaped correctly.
EDGE_CASE_STRINGS = [
    "it's",
    "a\\",
    "\\n",
    '"',
    "${env:HOME}",
    "a;\n\nDROP TABLE b",
    "-- é",
    "",
    "\x00",
]


def make_stump(
    feature: str,
    threshold: float | None,
    left_categories: list | None,
    left_leaf_value: float,
) -> dict:
    leaves = {
        2: TreeNode(None, None, None, left_leaf_value),
        3: TreeNode(None, None, None, 0.0),
    }
    return {1: TreeNode(feature, threshold, left_categories, 0.0), **leaves}


@pytest.mark.parametrize("depth", [0, 2, 7])
def test_margin_expression_matches_brute_force(spark, depth):
    model = make_random_model(depth, depth)
    cases_df = made_up.make_cases(spark)
    expected = [
        (
            row.id,
            None if row.id in (-1, -2, -3) else brute_force.predict_margin(model, row),
        )
        for row in cases_df.collect()
    ]
    scored_df = cases_df.select("id", margin_expression(model, LAYOUT))
    assert_same_rows(scored_df, expected)
    assert not re.search("EvalPython|Exchange", get_physical_plan(scored_df))


def test_standalone_sql_script_reproduces_exact_margins_in_new_session(spark, tmp_path):
    threshold = 0.1 + 0.2
    trees = [
        make_stump("x", threshold, None, 1 / 3),
        make_stump("margin", None, [*EDGE_CASE_STRINGS, None], 5e-324),
    ]
    trees += [
        make_stump("x", math.nan, None, 7.0),
        make_stump("x", -math.inf, None, 9.0),
    ]
    publish_models(
        spark,
        {"live": TreeModel(dict(enumerate(trees)))},
        TWO_FEATURE_LAYOUT,
        f"{tmp_path}/sql",
    )

    session = spark.newSession()
    session.conf.set("spark.sql.parser.escapedStringLiterals", "true")
    for statement in filter(
        str.strip, (tmp_path / "sql/live.sql").read_text("ascii").split(";")
    ):
        session.sql(statement)
    above_threshold = math.nextafter(threshold, 1)
    expected = {(above_threshold, text): 5e-324 for text in EDGE_CASE_STRINGS}
    expected |= {
        (above_threshold, text): 0.0
        for text in ("It's", "it's ", "\n", "-- e\u0301", None)
    }
    expected |= {(threshold, "b"): 1 / 3, (None, ""): None, (math.inf, ""): None}
    cases_df = create_local_dataframe(session, expected, "x double, margin string")
    rows = session.sql(
        "SELECT *, live_margin(x, margin) AS own, class_probabilities(own) AS two,"
        " positive_probability(two) AS second FROM {cases}",
        cases=cases_df,
    ).collect()
    assert {row[:2]: row.own for row in rows} == expected
    for _, _, margin, class_probs, positive_prob in rows:
        expected_probs = (
            None
            if margin is None
            else [1 / (1 + math.exp(sign * margin)) for sign in (2, -2)]
        )
        assert class_probs == pytest.approx(expected_probs) and positive_prob == (
            class_probs and class_probs[1]
        )


def test_positive_probability_is_null_when_missing(spark, tmp_path):
    publish_models(spark, {}, TWO_FEATURE_LAYOUT, f"{tmp_path}/sql")
    assert install_models(spark, f"{tmp_path}/sql") == {}
    array_exprs = ["array(0.25, 0.75)", "NULL", "array()", "array(1)", "array(1, NULL)"]
    actual = (
        spark.range(1)
        .selectExpr(*[f"positive_probability({expr})" for expr in array_exprs])
        .first()
    )
    assert tuple(actual) == (0.75, None, None, None, None)
    assert (
        score_published(spark.range(3), f"{tmp_path}/sql", ["id"], "y").collect() == []
    )
    with pytest.raises(FileExistsError):
        publish_models(spark, {}, TWO_FEATURE_LAYOUT, f"{tmp_path}/sql")


def test_publish_supports_arbitrary_model_names_and_thousands_of_trees(spark, tmp_path):
    large_model = TreeModel(
        {
            tree_no: make_stump("x", float(tree_no), None, 1.0)
            for tree_no in range(2_500)
        }
    )
    deep_tree = {
        2**depth: TreeNode("x", 30.0 - depth, None, float(depth)) for depth in range(30)
    }
    models = {
        "../A b": large_model,
        "../a b": TreeModel({1: deep_tree}),
        "empty": TreeModel({}),
    }
    publish_models(spark, models, TWO_FEATURE_LAYOUT, f"{tmp_path}/sql")
    cases_df = create_local_dataframe(
        spark, [(1, 4, "a"), (1, 4, "a")], "key int, x int, margin string"
    )
    scored_df = score_published(
        cases_df, f"{tmp_path}/sql", ["key"], "y", once_per_key=True
    )
    expected = [("../A b", 1, 2_496.0), ("../a b", 1, 27.0), ("empty", 1, 0.0)]
    assert_same_rows(scored_df.drop("probability", "y"), expected)
    assert [path.name for path in tmp_path.iterdir()] == ["sql"]


@pytest.mark.parametrize("once_per_key", [False, True])
def test_published_trees_are_evaluated_once_per_row(spark, tmp_path, once_per_key):
    model = TreeModel({1: make_stump("x", 12.375, None, 1.0)})
    publish_models(spark, {"live": model}, TWO_FEATURE_LAYOUT, f"{tmp_path}/sql")
    cases_df = spark.range(20).selectExpr("id", "id AS x", "'a' AS margin")
    scored_df = score_published(cases_df, f"{tmp_path}/sql", ["id"], "y", once_per_key)
    assert get_physical_plan(scored_df).count("12.375") == 1
    assert_same_rows(
        scored_df.select("id", "margin"), [(n, float(n < 13)) for n in range(20)]
    )
