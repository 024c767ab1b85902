"""Test that running totals, ranks and lookup joins do not depend on how rows are partitioned."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from oddsmith.operators.joins import join_lookup
from oddsmith.operators.ordering import (
    with_row_number,
    with_percentile_rank,
    with_running_totals,
)
from tests.support import assert_same_rows


@pytest.fixture(params=["one block", "many blocks"], autouse=True)
def both_plans(request):
    if request.param == "many blocks":
        request.getfixturevalue("small_tasks")


def test_running_totals_with_null_keys_and_adjacent_floats(spark):
    rng = random.Random(1)
    values = (
        [0.5 + i * 2**-53 for i in range(150)]
        + [rng.gauss(0, 9) for _ in range(150)]
        + [0.0]
    )
    rows = [(key, value, rng.randrange(9)) for key in ("a", None) for value in values]
    rows.append(("lonely", 1.0, 3))
    expected = [
        (
            key,
            value,
            n,
            sum(m for k, v, m in rows if k == key and v >= value),
            sum(m for k, _, m in rows if k == key),
        )
        for key, value, n in rows
    ]
    df = spark.createDataFrame(rows, "key string, value double, n bigint")
    actual = with_running_totals(df, ["key"], "value", ["n"]).collect()
    assert set(map(tuple, actual)) == set(expected)
    assert len(actual) == len(expected)


def test_percentile_rank_with_skewed_values(spark):
    rng = random.Random(2)
    rows = [
        (i, i % 2, rng.choice([0.5, rng.choice([0.0, -0.0, 1.0]), rng.random()]))
        for i in range(900)
    ]

    def compute_percentile_rank(run: int, score: float) -> float:
        run_scores = [row_score for _, row_run, row_score in rows if row_run == run]
        return (
            sum(s < score for s in run_scores) + sum(s == score for s in run_scores) / 2
        ) / len(run_scores)

    df = spark.createDataFrame(rows, "id bigint, run int, score double")
    actual_df = with_percentile_rank(df, ["run"], "score", "id")
    assert_same_rows(
        actual_df, [(*row, compute_percentile_rank(*row[1:])) for row in rows]
    )


def test_row_number_orders_strings_by_code_point(spark):
    texts = ["", " ", "a", "A", "é", "é", "￿", "😀", *(f"v{i}" for i in range(400))]
    rows = [(group, len(text) % 3, text) for group in ("x", "y") for text in texts]
    df = spark.createDataFrame(rows, "group string, n int, text string")
    sorted_texts = sorted(texts, key=lambda text: (-(len(text) % 3), text))
    actual_df = with_row_number(df, ["group"], [F.desc("n"), F.asc("text")], "place")
    assert_same_rows(actual_df, [(*row, sorted_texts.index(row[2])) for row in rows])


def test_join_lookup_preserves_rows_with_skewed_null_and_unmatched_keys(spark):
    keys = ["hot", None, "unknown"] * 200 + [f"k{i}" for i in range(1500)]
    df = spark.createDataFrame(list(enumerate(keys)), "i int, key string").repartition(
        4
    )
    values_by_key = {"hot": -1, **{f"k{i}": i for i in range(0, 1500, 2)}}
    lookup_df = spark.createDataFrame(
        list(values_by_key.items()), "key string, value int"
    )
    joined_df = join_lookup(df, lookup_df, "key", lookup_bytes=1_000).select(
        "i", "value"
    )
    assert_same_rows(
        joined_df, [(i, values_by_key.get(key)) for i, key in enumerate(keys)]
    )
