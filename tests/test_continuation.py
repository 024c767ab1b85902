"""Tests that trees added incrementally from stored margins follow the gradient boosting update."""

from __future__ import annotations

import math
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest

from oddsmith.models.boosting import BoostingParams
from oddsmith.models.continuation import extend
from oddsmith.models.training_set import TrainingResources
from oddsmith.models.trees import TreeModel, load_model, save_model
from tests import brute_force, made_up
from tests.support import list_scratch_entries
from tests.test_scoring import CLASSES, make_random_model


def assert_added_nodes_match_residuals(
    model: TreeModel, base_model: TreeModel, cases: list, labels: list
):
    """Assert that each added node's value is 0.1 times the mean residual of the rows that reach it."""
    added_trees = list(model.trees.items())[len(base_model.trees) :]
    assert model.first(len(base_model.trees)) == base_model
    assert [tree_id for tree_id, _ in added_trees] == [
        max(base_model.trees) + n + 1 for n in range(len(added_trees))
    ]
    margins = [brute_force.predict_margin(base_model, case) for case in cases]
    for _, tree in added_trees:
        residuals = defaultdict(list)
        for row_index, (case, label) in enumerate(zip(cases, labels)):
            sign = 2 * label - 1
            path = brute_force.get_decision_path(tree, case)
            for node_id in path:
                residuals[node_id].append(
                    4 * sign / (1 + math.exp(2 * sign * margins[row_index]))
                )
            margins[row_index] += tree[path[-1]].value
        for node_id, node in tree.items():
            assert node.n_rows == len(residuals[node_id]) > 0
            assert node.value == pytest.approx(
                0.1 * fmean(residuals[node_id]), abs=1e-9
            )
            assert (
                (node.feature is not None)
                == (2 * node_id in tree)
                == (2 * node_id + 1 in tree)
            )
    return np.array(margins)


def test_extended_model_can_be_saved_and_extended_again(spark, tmp_path, trees_grown):
    df = made_up.make_cases(spark)
    base_model = make_random_model(3, 3)
    scratch_before = list_scratch_entries(spark)
    extended_once = extend(
        base_model,
        df,
        CLASSES,
        BoostingParams(2, 3),
        resources=TrainingResources(n_partitions=3),
    )
    loaded_model = load_model(
        save_model(spark, extended_once, "mine", str(tmp_path / "model")), "mine"
    )
    extended_twice = extend(loaded_model, df, CLASSES, BoostingParams(2, 3))
    rows = df.where("id >= 0").collect()
    assert_added_nodes_match_residuals(
        extended_twice, base_model, rows, [row.y == "yes" for row in rows]
    )
    assert list(extended_twice.trees) == [1, 2, 5, 6, 7, 8, 9] and len(trees_grown) == 4
    assert any(node.left_values for node in extended_twice.trees[6].values())
    assert list_scratch_entries(spark) == scratch_before


@pytest.mark.parametrize(("condition", "n_added"), [("id < 0", 0), ("id <= 0", 1)])
def test_adds_no_tree_without_usable_rows_and_single_leaf_for_one_row(
    spark, condition, n_added
):
    base_model = make_random_model(1, 2)
    model = extend(
        base_model,
        made_up.make_cases(spark).where(condition),
        CLASSES,
        BoostingParams(1),
    )
    assert model.first(3) == base_model
    assert [list(tree) for tree in model.trees.values()][3:] == [[1]] * n_added


def test_resuming_from_journal_skips_completed_trees(spark, tmp_path, trees_grown):
    df = made_up.make_cases(spark, 80)
    base_model = make_random_model(4, 2)

    def extend_with_journal(train_df, n_trees: int) -> TreeModel:
        return extend(
            base_model,
            train_df,
            CLASSES,
            BoostingParams(n_trees, 2),
            journal_path=str(tmp_path),
        )

    first_model = extend_with_journal(df, 1)
    resumed_model = extend_with_journal(df.repartition(3), 2)
    assert (
        resumed_model.first(4) == first_model == extend_with_journal(df, 1)
        and len(trees_grown) == 2
    )
    rows = df.where("id >= 0").collect()
    assert_added_nodes_match_residuals(
        resumed_model, base_model, rows, [row.y == "yes" for row in rows]
    )
    assert (
        extend_with_journal(df.where("id > 9"), 1) != first_model
        and len(trees_grown) == 3
    )
