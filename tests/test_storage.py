"""Tests for scratch directory resolution, cleanup and staged table partitioning."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from oddsmith.execution import run_concurrently, choose_task_count
from oddsmith.plans.encoding import stage_table
from oddsmith.plans.run_reports import auc_roc
from oddsmith.storage import (
    ScratchScope,
    StagedTable,
    materialize,
    scratch_folder,
    get_scratch_root,
    store,
    materialize_partitioned,
)
from tests.support import list_scratch_entries


def test_scratch_data_is_written_to_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        sparkContext=spark.sparkContext, conf={"spark.checkpoint.dir": str(tmp_path)}
    )
    assert Path(get_scratch_root(session)).parent == tmp_path
    file, *_ = materialize(spark.range(3), "numbers").inputFiles()
    assert get_scratch_root(spark).removeprefix("file:") in file


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_folder_is_removed_on_failure(spark):
    with pytest.raises(RuntimeError), scratch_folder(spark, "failing") as scratch_dir:
        store(spark.range(3), scratch_dir)
        raise RuntimeError
    assert not Path(scratch_dir.removeprefix("file:")).exists()


@pytest.mark.parametrize("query", [stage_table, auc_roc])
def test_scope_deletes_intermediate_tables_on_exit(spark, small_dir, query):
    entries_before = list_scratch_entries(spark)
    with ScratchScope(spark) as scope:
        assert scope.stored_bytes() == 0
        assert query(spark, small_dir).count() and scope.stored_bytes()
    assert list_scratch_entries(spark) == entries_before


def test_nested_scopes_export_to_parent_and_clean_up_on_failure(spark, tmp_path):
    entries_before = list_scratch_entries(spark)
    with pytest.raises(RuntimeError), ScratchScope(spark) as outer:
        with ScratchScope(spark) as inner:
            dfs = run_concurrently(spark, lambda n: materialize(spark.range(n)), [2, 3])
            exported_df = inner.export(dfs[0].union(dfs[1]))
            external_df = store(exported_df, str(tmp_path / "theirs"))
        assert (
            exported_df.count() == 5
            and outer.stored_bytes() > inner.stored_bytes() == 0
        )
        raise RuntimeError
    assert list_scratch_entries(spark) == entries_before and external_df.count() == 5
    assert "scope-" not in materialize(spark.range(1)).inputFiles()[0]


def test_scope_does_not_delete_tables_from_other_threads(spark):
    with ThreadPoolExecutor(1) as pool:
        with ScratchScope(spark):
            other_thread_df = pool.submit(materialize, spark.range(3)).result()
    assert other_thread_df.count() == 3


def test_materialize_partitioned_sets_partition_count_and_preserves_conf(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    partitioned_df = materialize_partitioned(
        session.range(1_000), 40, str(tmp_path / "parts")
    )
    assert (partitioned_df.rdd.getNumPartitions(), partitioned_df.count()) == (
        40,
        1_000,
    )
    assert partitioned_df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "3"
    assert session.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_concurrent_jobs_preserve_result_order_and_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "test")
    try:
        actual = run_concurrently(
            spark, lambda n: (n, context.getLocalProperty("owner")), range(5)
        )
    finally:
        context.setLocalProperty("owner", None)
    assert actual == [(n, "test") for n in range(5)]


def test_staged_table_balances_partitions_preserves_rows_and_cleans_up(spark):
    single_partition_df = spark.range(1_000, numPartitions=1)
    entries_before = list_scratch_entries(spark)
    with StagedTable(single_partition_df, 7) as df:
        sizes = [
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert len(sizes) == 7 and max(sizes) - min(sizes) <= 1
        assert sorted(df.collect()) == single_partition_df.collect()
        assert len(list_scratch_entries(spark) - entries_before) == 1
    assert list_scratch_entries(spark) == entries_before


@pytest.mark.usefixtures("small_tasks")
def test_stage_table_partition_count_matches_training_task_count(spark, small_dir):
    partition_counts_df = (
        stage_table(spark, small_dir).groupBy(F.spark_partition_id()).count()
    )
    sizes = [row["count"] for row in partition_counts_df.collect()]
    assert (
        len(sizes) == choose_task_count(spark, sum(sizes)) > 1
        and max(sizes) - min(sizes) <= 1
    )
