"""Tests that histogram-based boosting on large tables follows the same rules as MLlib on small ones."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.ml.classification import GBTClassifier

from oddsmith.models.booster import Booster
from oddsmith.models.boosting import BoostingParams, train
from oddsmith.models.continuation import extend
from oddsmith.models.training_set import TrainingResources
from tests import made_up
from tests.support import list_scratch_entries
from tests.test_boosting import assert_node_stats_match_rows
from tests.test_continuation import assert_added_nodes_match_residuals
from tests.test_scoring import CLASSES, make_random_model


@pytest.fixture
def as_if_large(monkeypatch):
    """Force all training to use ``Booster``, and fail if ``GBTClassifier.fit`` is called."""
    monkeypatch.setattr("oddsmith.models.boosting.MIN_BOOSTER_ROWS", 0)
    monkeypatch.setattr(GBTClassifier, "fit", lambda *_: pytest.fail("MLlib boosted"))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("depth", "max_cells"), [(0, 2**21), (9, 2**21), (3, 100)])
def test_node_stats_match_rows_at_any_depth(spark, monkeypatch, depth, max_cells):
    monkeypatch.setattr("oddsmith.models.booster.MAX_CELLS", max_cells)
    df = made_up.make_cases(spark)
    resources = TrainingResources(n_partitions=3)
    model = train(df, "y", settings=BoostingParams(2, depth), resources=resources).trees
    assert_node_stats_match_rows(model, df.where("id >= 0").collect())
    assert max(model.trees[2]).bit_length() == depth + 1


@pytest.mark.usefixtures("as_if_large")
def test_recovers_from_cache_eviction_and_cleans_up(spark, monkeypatch):
    sc = spark.sparkContext
    original_grow = Booster.grow
    df = made_up.make_cases(spark)

    def evict_cache_and_grow(*args):
        for rdd in sc._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return original_grow(*args)

    def list_temp_paths() -> tuple:
        checkpoints = Path(sc.getCheckpointDir().removeprefix("file:")).glob("rdd-*")
        return list_scratch_entries(spark), set(checkpoints)

    monkeypatch.setattr("oddsmith.models.boosting.CHECKPOINT_INTERVAL", 2)
    monkeypatch.setattr(Booster, "grow", evict_cache_and_grow)
    paths_before = list_temp_paths()
    model = train(df, "y", settings=BoostingParams(6, 2, 0.1))
    assert_node_stats_match_rows(model.trees, df.where("id >= 0").collect())
    assert list_temp_paths() == paths_before and not sc._jsc.getPersistentRDDs()


@pytest.mark.usefixtures("as_if_large")
def test_booster_extends_existing_model(spark, trees_grown):
    df = made_up.make_cases(spark)
    base_model = make_random_model(3, 3)
    model = extend(base_model, df, CLASSES, BoostingParams(3, 3))
    rows = df.where("id >= 0").collect()
    assert_added_nodes_match_residuals(
        model, base_model, rows, [row.y == "yes" for row in rows]
    )
    assert len(model.trees) == len(base_model.trees) + 3 and not trees_grown
