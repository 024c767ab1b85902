"""Small synthetic datasets with a learnable label and edge-case feature values."""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, SparkSession

CASES_SCHEMA = (
    "id bigint, `age.years` int, features double, flag boolean, label string, y string"
)
WARDS = ("a", "A", " a", "", "é", "é", None)


def make_case_rows(n_cases: int, seed: int = 0) -> list[tuple]:
    """Generate rows for ``CASES_SCHEMA``, whose column names are deliberately awkward.

    ``y`` is the target and ``label`` is a string feature.
    """
    rng, rows = random.Random(seed), []
    for case_id in range(n_cases):
        age = rng.randrange(20, 40)
        level = round(rng.random(), 1)
        ward = rng.choice(WARDS)
        log_odds = (age - 32) / 4 + 2 * (ward in (None, "A")) + level - 1
        is_positive = rng.random() < 1 / (1 + math.exp(-log_odds))
        rows.append(
            (
                case_id,
                age,
                level,
                rng.random() < 0.3,
                ward,
                "yes" if is_positive else "no",
            )
        )
    return rows


def make_cases(spark: SparkSession, n_cases: int = 400, seed: int = 0) -> DataFrame:
    """Create a DataFrame of valid cases, followed by five that are invalid for training."""
    invalid_rows = [
        (-1, None, 0.5, True, "a", "yes"),
        (-2, 30, math.nan, True, "a", "no"),
        (-3, 30, math.inf, True, "a", "no"),
        (-4, 30, 0.5, True, "a", None),
        (-5, 30, 0.5, True, "a", "Yes"),
    ]
    return spark.createDataFrame(
        make_case_rows(n_cases, seed) + invalid_rows, CASES_SCHEMA
    ).coalesce(2)
