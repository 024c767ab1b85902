"""Conversions between margins, probabilities, predicted classes and losses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def positive_probability(probabilities: Column) -> Column:
    """Return the second element of a class probability array, or null if it is missing."""
    return F.get(probabilities, 1)


def is_valid_score(score: Column) -> Column:
    """Return true for scores in [0, 1], which excludes NaN."""
    return score.between(0.0, 1.0)


def margin_to_probability(margin: Column) -> Column:
    """Convert a margin to the positive-class probability under logistic loss."""
    return 1.0 / (1.0 + F.exp(-2.0 * margin))


def margin_to_prediction(margin: Column) -> Column:
    """Return 1.0 for a positive margin and 0.0 otherwise, preserving nulls."""
    return (margin > 0).cast("double")


def pseudo_residual(margin: Column, label: Column) -> Column:
    """Compute the next tree's target for a 0/1 label: twice the negative gradient of the log loss."""
    sign = 2.0 * label - 1.0
    return 4.0 * sign / (1.0 + F.exp(2.0 * sign * margin))


def log_loss(margin: Column, label: Column) -> Column:
    """Compute the negative log-likelihood of a 0/1 label, avoiding overflow."""
    exponent = (2.0 - 4.0 * label) * margin
    return F.greatest(exponent, F.lit(0.0)) + F.log1p(F.exp(-F.abs(exponent)))
