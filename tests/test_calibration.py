"""Tests for isotonic calibration, checked against the min-max formula for the least-squares fit."""

from __future__ import annotations

import random

import numpy as np
import pytest

from oddsmith.execution import create_local_dataframe
from oddsmith.operators.calibration import apply_calibration, fit_calibration
from oddsmith.plans.run_reports import recalibrate_scores
from tests.support import assert_same_rows, get_physical_plan, list_scratch_entries

SCHEMA = "run_id bigint, id bigint, probability array<double>, outcome int"
LABELLED_SCORES_SCHEMA = "run_id bigint, score double, label int"
STEPS_SCHEMA = "run_id bigint, lowest double, highest double, risk double"
SCORES_SCHEMA = "run_id bigint, id bigint, score double"


@pytest.fixture
def small_blocks(monkeypatch, small_tasks):
    monkeypatch.setattr("oddsmith.operators.calibration.BLOCK_ROWS", 8)


def reference_isotonic_fit(
    samples: list[tuple[float, int]],
) -> tuple[list[float], list[float]]:
    scores = sorted({score for score, _ in samples})
    n_rows = np.cumsum(
        [0] + [sum(value == score for value, _ in samples) for score in scores]
    )
    n_positives = np.cumsum([0] + [samples.count((score, 1)) for score in scores])
    return scores, [
        max(
            (
                (n_positives[i + 1 :] - n_positives[start])
                / (n_rows[i + 1 :] - n_rows[start])
            ).min()
            for start in range(i + 1)
        )
        for i in range(len(scores))
    ]


@pytest.mark.parametrize("spread", [False, True])
def test_calibrated_scores_match_reference_isotonic_fit(
    spark, tmp_path, request, spread
):
    if spread:
        request.getfixturevalue("small_tasks")
    rng, rows = random.Random(0), []
    for case_id in range(300):
        score = round(rng.random(), 2)
        outcome = rng.choice([int(rng.random() < score)] * 4 + [None, 2])
        # Run 2 has its classes swapped, and run 3 has no known outcome.
        rows += [(1, case_id, score, outcome), (2, case_id, 1 - score, outcome)]
    rows += [
        *rows[:20],
        (3, 0, 0.5, None),
        (4, 0, 0.5, 1),
        (4, 1, 0.0, None),
        (4, 1, 1.0, 2),
    ]
    invalid_rows = [
        (1, 900, probability, 1)
        for probability in (None, [], [0.0, 1.5], [0.0, np.nan])
    ]
    score_rows = [
        (run_id, case_id, [0.0, score], outcome)
        for run_id, case_id, score, outcome in rows
    ]
    spark.createDataFrame(score_rows + invalid_rows, SCHEMA).write.parquet(
        f"{tmp_path}/run_scores.parquet"
    )

    fits = {
        run_id: reference_isotonic_fit(
            [row[2:] for row in rows if row[0] == run_id and row[3] in (0, 1)]
        )
        for run_id in (1, 2, 4)
    }
    expected = [
        (
            run_id,
            case_id,
            score,
            float(np.interp(score, *fits[run_id])) if run_id in fits else None,
        )
        for run_id, case_id, score in {row[:3] for row in rows}
    ]
    assert_same_rows(recalibrate_scores(spark, str(tmp_path)), expected)


@pytest.mark.usefixtures("small_blocks")
def test_pools_across_blocks_when_steps_exceed_block_size(spark, tmp_path):
    # Risk increases stepwise, but the heavily weighted last score forces the top steps to be pooled.
    samples = [(n / 32, int(i < n)) for n in range(30) for i in range(30)]
    samples += [(1.0, i % 2) for i in range(400)]
    labelled_df = create_local_dataframe(
        spark, [(1, *row) for row in samples] + [(None, 0.5, 1)], LABELLED_SCORES_SCHEMA
    )
    scratch_before = list_scratch_entries(spark)
    steps = sorted(fit_calibration(labelled_df, f"{tmp_path}/steps").collect())
    scores, risks = reference_isotonic_fit(samples)
    actual = [
        step.risk
        for score in scores
        for step in steps
        if step.lowest <= score <= step.highest
    ]
    assert actual == pytest.approx(risks) and len(steps) == len(set(risks)) > 16
    assert list_scratch_entries(spark) == scratch_before


@pytest.mark.parametrize("in_pieces", [False, True])
def test_applies_calibration_with_and_without_shuffle(spark, request, in_pieces):
    if in_pieces:
        request.getfixturevalue("small_blocks")
    # The second run starts on a block boundary, and the last two run IDs are equal as doubles.
    rng = np.random.default_rng(0)
    knots = {}
    steps = []
    for run_id, n_steps in {0: 8, 3: 21, 2**62: 1, 2**62 + 1: 5}.items():
        bounds, risks = np.sort(rng.random(2 * n_steps)), np.sort(rng.random(n_steps))
        knots[run_id] = bounds, risks.repeat(2)
        steps += [(run_id, *step) for step in zip(bounds[::2], bounds[1::2], risks)]
    values = [-np.inf, *np.linspace(0, 1, 41), *knots[3][0], np.inf]
    expected = [
        (
            run_id,
            n,
            float(x),
            float(np.interp(x, *knots[run_id])) if run_id in knots else None,
        )
        for run_id in [*knots, -1, 1, 2**62 + 2, None]
        for n, x in enumerate(values)
    ]
    expected += [(3, -1, None, None), (3, -2, np.nan, None), expected[5]]
    scores_df = create_local_dataframe(
        spark, [row[:3] for row in expected], SCORES_SCHEMA
    )
    calibrated_df = apply_calibration(
        scores_df, create_local_dataframe(spark, steps[::-1], STEPS_SCHEMA)
    )
    assert ("Exchange" in get_physical_plan(calibrated_df)) == in_pieces
    assert_same_rows(calibrated_df, expected)


def test_calibrated_score_is_null_without_outcomes(spark, tmp_path):
    steps_df = fit_calibration(
        create_local_dataframe(spark, [], LABELLED_SCORES_SCHEMA), f"{tmp_path}/steps"
    )
    scores_df = create_local_dataframe(spark, [(1, 1, 0.5)], SCORES_SCHEMA)
    assert_same_rows(apply_calibration(scores_df, steps_df), [(1, 1, 0.5, None)])
