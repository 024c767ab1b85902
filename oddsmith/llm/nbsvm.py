"""Training for a support vector machine with Naive Bayes features (NBSVM).

Follows Wang and Manning, "Baselines and Bigrams" (2012): each binary feature is scaled by its
log-count ratio between the two classes. The hinge loss is minimised by dual coordinate descent
(Hsieh et al., 2008), and probabilities are calibrated by Platt scaling on out-of-fold margins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from oddsmith.llm.ngram_features import N_FEATURES, l2_normalisation_factors

CALIBRATION_FOLDS = 3
MAX_EPOCHS = 100

# Coordinate descent stops once every example's projected gradient is below this tolerance.
TOLERANCE = 0.05


class Example(NamedTuple):
    """A training example: the distinct feature indices of a text and its label, 0 or 1."""

    features: np.ndarray
    label: int


@dataclass(frozen=True)
class LinearModel:
    """The weights and bias of a linear model over L2-normalised binary features."""

    weights: np.ndarray
    bias: float

    def margins(
        self, text_idx: np.ndarray, features: np.ndarray, n_texts: int
    ) -> np.ndarray:
        """Compute each text's margin from parallel arrays of text and feature indices."""
        terms = self.weights[features] * l2_normalisation_factors(text_idx, features)
        return np.bincount(text_idx, terms, minlength=n_texts) + self.bias


def fit(
    examples: Sequence[Example], cost: float, smoothing: float, seed: int
) -> LinearModel:
    """Fit a calibrated model whose margin is the log-odds of label 1.

    The margin is +inf if there are no negative examples, and -inf if there are only negatives.
    """
    labels = np.array([example.label for example in examples], np.int64)
    if labels.all() or not labels.any():
        return LinearModel(np.zeros(N_FEATURES), np.inf if labels.all() else -np.inf)
    model = fit_svm(examples, cost, smoothing, seed)

    # Stratify the folds by label. A class with a single example cannot be held out.
    folds = np.argsort(np.argsort(labels, kind="stable")) % CALIBRATION_FOLDS
    margins = np.empty(len(examples))
    for fold in range(CALIBRATION_FOLDS):
        train_set = [
            example
            for example, example_fold in zip(examples, folds)
            if example_fold != fold
        ]
        fold_model = (
            fit_svm(train_set, cost, smoothing, seed)
            if np.bincount(labels).min() > 1
            else model
        )
        for i in np.flatnonzero(folds == fold):
            features = examples[i].features
            margins[i] = fold_model.margins(np.zeros_like(features), features, 1)[0]
    slope, intercept = fit_sigmoid(margins, labels)
    return LinearModel(slope * model.weights, slope * model.bias + intercept)


def log_count_ratios(examples: Sequence[Example], smoothing: float) -> np.ndarray:
    """Compute the log ratio of each feature's smoothed relative frequency in class 1 to class 0."""
    counts = np.zeros((2, N_FEATURES))
    for features, label in examples:
        counts[label, features] += 1
    is_seen = counts.any(axis=0)
    smoothed = counts[:, is_seen] + smoothing
    frequencies = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(N_FEATURES)
    ratios[is_seen] = np.log(frequencies[1] / frequencies[0])
    return ratios


def fit_svm(
    examples: Sequence[Example], cost: float, smoothing: float, seed: int
) -> LinearModel:
    """Minimise half the squared L2 norm of the weights and bias, plus ``cost`` times hinge loss."""
    ratios = log_count_ratios(examples, smoothing)
    rows = []
    for features, label in examples:
        values = ratios[features] * l2_normalisation_factors(
            np.zeros_like(features), features
        )
        rows.append(
            (features, values.astype(np.float32), 2 * label - 1, values @ values + 1)
        )

    weights = np.zeros(N_FEATURES)
    bias = 0.0
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(seed)
    all_indices = range(len(rows))
    active_set = all_indices
    for _ in range(MAX_EPOCHS):
        updated_indices, max_gradient = [], 0.0
        for i in rng.permutation(active_set).tolist():
            features, values, sign, curvature = rows[i]
            gradient = sign * (weights[features] @ values + bias) - 1
            dual = min(max(duals[i] - gradient / curvature, 0.0), cost)
            if dual != duals[i]:
                step = sign * (dual - duals[i])
                weights[features] += step * values
                bias += step
                duals[i] = dual
                updated_indices.append(i)
                max_gradient = max(max_gradient, abs(gradient))
        # Shrinking: skip examples whose dual variable stays at a bound until the rest converge.
        if max_gradient >= TOLERANCE:
            active_set = updated_indices
        elif len(active_set) < len(rows):
            active_set = all_indices
        else:
            break
    return LinearModel(weights * ratios, float(bias))


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log-odds, using damped Newton steps."""
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])

    def loss(coefficients: np.ndarray) -> float:
        log_odds = inputs @ coefficients
        return np.sum(np.logaddexp(0, log_odds) - targets * log_odds)

    coefficients = np.zeros(2)
    for _ in range(MAX_EPOCHS):
        probs = sigmoid(inputs @ coefficients)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (probs - targets))
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients -= step
        if np.abs(step).max() < 1e-8:
            break
    return float(coefficients[0]), float(coefficients[1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds, which may be infinite, to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2
