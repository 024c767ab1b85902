"""Simple, unoptimised reference implementations used to validate the Spark jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd

from oddsmith.models.trees import TreeNode, TreeModel


def get_decision_path(tree: Mapping[int, TreeNode], case: Mapping) -> list[int]:
    """Return the ids of the nodes that a case visits, starting at the root."""
    path = [1]
    while (node := tree[path[-1]]).feature is not None:
        value = case[node.feature]
        if value is None or isinstance(value, str):
            goes_left = value is not None and value in (node.left_values or [])
        else:
            goes_left = node.threshold is not None and value <= node.threshold
        child_id = 2 * path[-1] + (not goes_left)
        if child_id not in tree:
            break
        path.append(child_id)
    return path


def predict_margin(model: TreeModel, case: Mapping) -> float:
    return sum(
        tree[get_decision_path(tree, case)[-1]].value for tree in model.trees.values()
    )


def mean_log_loss(margins: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, -2 * (2 * labels - 1) * margins)))


def roc_area(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Return ROC AUC: the fraction of positive-negative pairs ranked correctly, ties counting half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    positives = scores[labels == 1]
    negatives = np.sort(scores[labels == 0])
    doubled_ranks = np.searchsorted(negatives, positives) + np.searchsorted(
        negatives, positives, "right"
    )
    return float(doubled_ranks.sum() / 2 / len(positives) / len(negatives))


def pr_area(scores: Sequence[float], labels: Sequence[int]) -> float:
    counts = (
        pd.Series(labels).groupby(-np.asarray(scores)).agg(["sum", "count"]).cumsum()
    )
    precision = counts["sum"] / counts["count"]
    recall = counts["sum"] / np.sum(labels)
    return float(np.trapezoid([precision.iloc[0], *precision], [0, *recall]))


def stumps(cases: list[dict], labels: list[int], n_stumps: int) -> list[tuple]:
    """Boost stumps by exhaustive search; return each one's feature, left count, leaf values and loss."""
    signs = 2.0 * np.array(labels) - 1
    margins = np.zeros(len(cases))
    results = []
    for iteration in range(n_stumps):
        targets = 4 * signs / (1 + np.exp(2 * signs * margins)) if iteration else signs
        best_split = (math.inf, None, None)
        for feature in cases[0]:
            codes, values = pd.factorize(
                pd.Series([case[feature] for case in cases]), use_na_sentinel=False
            )
            means = np.bincount(codes, targets) / np.bincount(codes)
            order = np.argsort(means if values.dtype == object else values)
            for split_index in range(1, len(order)):
                is_left = np.isin(codes, order[:split_index])
                error = (
                    targets[is_left].var() * is_left.sum()
                    + targets[~is_left].var() * (~is_left).sum()
                )
                if error < best_split[0] - 1e-9:
                    best_split = (error, feature, is_left)
        _, feature, is_left = best_split
        if feature is None:
            break
        leaf_values = targets[is_left].mean(), targets[~is_left].mean()
        margins += (0.1 if iteration else 1) * np.where(is_left, *leaf_values)
        results.append(
            (
                feature,
                int(is_left.sum()),
                *leaf_values,
                mean_log_loss(margins, np.array(labels)),
            )
        )
    return results


def fit_predict_boosting(
    cases: pd.DataFrame,
    labels: np.ndarray,
    train_mask: np.ndarray,
    n_trees: int = 50,
    max_depth: int = 4,
    step_size: float = 0.1,
    initial_margins: np.ndarray | None = None,
) -> np.ndarray:
    """Fit boosted trees, optionally warm-started, and return every case's margin after each tree."""
    features = _encode_features(cases, train_mask)
    signs = 2.0 * labels - 1
    staged_margins = []
    margins = np.zeros(len(cases)) if initial_margins is None else initial_margins
    for iteration in range(n_trees):
        is_first = initial_margins is None and not iteration
        targets = signs if is_first else 4 * signs / (1 + np.exp(2 * signs * margins))
        predictions = _fit_predict_tree(
            lambda: features, targets, train_mask, max_depth
        )
        margins = margins + (1.0 if is_first else step_size) * predictions
        staged_margins.append(margins)
    return np.array(staged_margins)


def fit_predict_forest(
    cases: pd.DataFrame, labels: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Return the mean prediction of 50 bagged trees of depth 8, sampling four features per split."""
    rng = np.random.default_rng(0)
    features = _encode_features(cases, train_mask)

    def sample_features() -> list:
        return [features[index] for index in rng.permutation(len(features))[:4]]

    bootstrap_weights = rng.poisson(size=(50, len(cases))) * train_mask
    return np.mean(
        [
            _fit_predict_tree(sample_features, labels, weights, 8)
            for weights in bootstrap_weights
        ],
        axis=0,
    )


def fit_predict_logistic(
    cases: pd.DataFrame, labels: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with one-hot categories by Newton's method and return the log-odds."""
    x = pd.get_dummies(cases, dummy_na=True).to_numpy(float)
    x_train = x[train_mask]
    weights = np.zeros(x.shape[1])
    for _ in range(12):
        probs = (1 + np.tanh(x_train @ weights / 2)) / 2
        hessian = (x_train.T * probs * (1 - probs)) @ x_train + 1e-3 * np.eye(
            len(weights)
        )
        weights += np.linalg.solve(hessian, x_train.T @ (labels[train_mask] - probs))
    return x @ weights


def _encode_features(
    cases: pd.DataFrame, train_mask: np.ndarray
) -> list[tuple[np.ndarray, bool]]:
    """Return each feature's category codes or bin indices, and whether it is categorical."""
    return [
        (
            (pd.factorize(values, use_na_sentinel=False)[0], True)
            if values.dtype == object
            else (
                np.searchsorted(_compute_bin_thresholds(values[train_mask]), values),
                False,
            )
        )
        for _, values in cases.items()
    ]


def _fit_predict_tree(
    get_features: Callable[[], list],
    targets: np.ndarray,
    weights: np.ndarray,
    max_depth: int,
) -> np.ndarray:
    """Fit a weighted least-squares regression tree and return its prediction for every case."""
    predictions = np.zeros(len(targets))

    def grow_subtree(rows: np.ndarray, remaining_depth: int) -> None:
        train_rows = rows[weights[rows] > 0]
        best_score = -math.inf
        goes_left = None
        for codes, is_categorical in get_features() if remaining_depth else ():
            counts = np.bincount(codes[train_rows], weights[train_rows])
            sums = np.bincount(
                codes[train_rows], weights[train_rows] * targets[train_rows]
            )
            order = np.flatnonzero(counts)
            order = (
                order[np.argsort(sums[order] / counts[order])]
                if is_categorical
                else order
            )
            n_left = counts[order].cumsum()[:-1]
            sum_left = sums[order].cumsum()[:-1]
            scores = sum_left**2 / n_left + (sums.sum() - sum_left) ** 2 / (
                counts.sum() - n_left
            )
            if len(scores) and scores.max() > best_score:
                best_score = scores.max()
                left_codes = order[: scores.argmax() + 1]
                goes_left = (
                    np.isin(codes[rows], left_codes)
                    if is_categorical
                    else codes[rows] <= left_codes[-1]
                )
        if goes_left is None:
            predictions[rows] = np.average(
                targets[train_rows], weights=weights[train_rows]
            )
            return
        for child_mask in (goes_left, ~goes_left):
            grow_subtree(rows[child_mask], remaining_depth - 1)

    grow_subtree(np.arange(len(targets)), max_depth)
    return predictions


def _compute_bin_thresholds(values: pd.Series) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, 32) / 32, method="lower"))
