"""Tests for lockstep training on large tables, where validation or search models share data passes."""

from __future__ import annotations

import pytest

from oddsmith.execution import choose_wave_aligned_task_count
from oddsmith.models.booster import Booster


@pytest.fixture
def passes(monkeypatch) -> list:
    """Force all training to use ``Booster``, and return a list with one entry per data pass."""
    calls, original_total = [], Booster._total
    monkeypatch.setattr("oddsmith.models.boosting.MIN_BOOSTER_ROWS", 0)
    monkeypatch.setattr(
        Booster, "_total", lambda *args: calls.append(1) or original_total(*args)
    )
    return calls


def test_task_count_is_multiple_of_parallelism_for_large_inputs(spark):
    n_cores = spark.sparkContext.defaultParallelism
    assert choose_wave_aligned_task_count(spark, 100) == 1
    assert (
        choose_wave_aligned_task_count(spark, (n_cores + 1) * 1_000_000) == 2 * n_cores
    )
