"""Test profiling of edge-case values and tables, and the error bounds of approximate statistics."""

from __future__ import annotations

import math
import re
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from oddsmith.jobs.monthly_profile import upsert_monthly_profile, read_profile
from oddsmith.operators.profile import (
    approx_distinct_counts,
    compute_bin_edges,
    null_counts,
    profile_fields,
    profile_table,
)
from oddsmith.operators.summaries import compare_populations
from oddsmith.plans import profiling
from tests.support import assert_same_rows, get_physical_plan

NAN, INF = math.nan, math.inf


def test_profile_propagates_nan_and_infinity_and_parses_numeric_strings(spark):
    df = spark.createDataFrame(
        [
            (1.0, INF, INF, "a", True, 7),
            (None, 1.0, -INF, " 10 ", None, None),
            (NAN, 2.0, 0.0, "", False, None),
            (3.0, 3.0, 0.0, "1e1", True, None),
        ],
        "`x.y` double, up double, both double, `it's` string, flag boolean, once int",
    )
    assert_same_rows(
        profile_table(df),
        [
            ("x.y", 1, "double", 4, 1, NAN, NAN, 1.0, NAN, None, None),
            ("up", 2, "double", 4, 0, INF, NAN, 1.0, INF, None, None),
            ("both", 3, "double", 4, 0, NAN, NAN, -INF, INF, None, None),
            ("it's", 4, "string", 4, 0, 10.0, 0.0, None, None, "", "a"),
            ("flag", 5, "boolean", 4, 1, None, None, None, None, None, None),
            ("once", 6, "int", 4, 3, 7.0, None, 7.0, 7.0, None, None),
        ],
    )


def test_profile_returns_one_row_per_column_for_empty_and_wide_tables(spark):
    empty_df = spark.createDataFrame([], "n int, s string")
    assert [row[3:] for row in profile_table(empty_df).collect()] == [
        (0, 0, *[None] * 6)
    ] * 2
    wide_df = spark.range(3).select(
        [(F.col("id") + i).alias(f"c{i}") for i in range(40)]
    )
    means_df = profile_table(wide_df).select("ordinal", "mean")
    assert_same_rows(means_df, [(i + 1, i + 1.0) for i in range(40)])


def test_null_counts_use_single_scan(spark, small_dir):
    report_df = null_counts(spark.read.parquet(f"{small_dir}/train_cases.parquet"))
    assert get_physical_plan(report_df).count("FileScan") == 1


def test_distinct_counts_include_empty_strings_and_nan(spark):
    rows = [("", NAN, None), ("a", NAN, None), ("A", 0.0, None)]
    df = spark.createDataFrame(rows, "s string, x double, n int")
    assert_same_rows(
        approx_distinct_counts(df), [("s", 3, 3), ("x", 3, 2), ("n", 0, 0)]
    )


def test_case_feed_distinct_counts_are_within_five_percent(spark, medium_dir):
    feed = spark.read.parquet(f"{medium_dir}/case_feed.parquet").toArrow()
    report = profiling.approx_distinct_counts(spark, medium_dir).collect()
    assert [row.column_name for row in report] == feed.column_names
    for name, n_values, n_distinct in report:
        values = feed[name].drop_null()
        assert n_values == len(values)
        assert n_distinct == pytest.approx(len(values.unique()), rel=0.05, abs=2)


def test_bin_edges_match_quantiles(spark, medium_dir):
    cases_pdf = pd.read_parquet(f"{medium_dir}/train_cases.parquet")
    report = profiling.numeric_bin_edges(spark, medium_dir).collect()
    assert len(report) == 9 * 31
    for feature, edge_no, n_values, edge in report:
        values = cases_pdf[feature].astype(float)
        values = values[np.isfinite(values)]
        assert n_values == len(values) and (values == edge).any()
        assert (values < edge).sum() <= (edge_no / 32 + 0.002) * n_values + 1
        assert (values <= edge).sum() >= (edge_no / 32 - 0.002) * n_values - 1


def test_bin_edges_are_null_without_finite_values(spark):
    df = spark.createDataFrame([(NAN,), (None,), (INF,)], "x double")
    assert_same_rows(
        compute_bin_edges(df, ["x"], 3), [("x", 1, 0, None), ("x", 2, 0, None)]
    )


def test_population_shift_is_null_for_constant_or_all_missing_features(spark):
    train_df = spark.createDataFrame([(1.0, None), (1.0, NAN)], "a double, b double")
    test_df = spark.createDataFrame([(2.0, 5.0)], "a double, b double")
    assert_same_rows(
        compare_populations(train_df, test_df, ["a", "b"]),
        [
            ("a", 0.0, 0.0, 1.0, 2.0, 0.0, None, None, 1),
            ("b", 1.0, 0.0, None, 5.0, None, None, None, 0),
        ],
    )


def test_upsert_monthly_profile_is_idempotent_and_order_independent(spark, tmp_path):
    offset = 1e9
    schema = "event_id int, arrived_at timestamp_ntz, x double"
    values_by_month = {1: [NAN], 2: [offset + 1], 3: [offset + 2, offset + 6, None]}
    for month in (3, 1, 2, 3):
        arrived_at = datetime(2025, month, 9)
        events = [
            (10 * month + i, arrived_at, x)
            for i, x in enumerate(values_by_month[month])
        ]
        upsert_monthly_profile(
            spark.createDataFrame(events * 2, schema), ["x"], str(tmp_path)
        )
    assert_same_rows(
        read_profile(spark, str(tmp_path)),
        [
            (date(2025, 1, 1), "x", 1, 1, None, None, None, None),
            (date(2025, 2, 1), "x", 2, 1, offset + 1, None, offset + 1, offset + 1),
            (
                date(2025, 3, 1),
                "x",
                5,
                2,
                offset + 3,
                math.sqrt(7),
                offset + 1,
                offset + 6,
            ),
        ],
    )


def test_reloading_month_replaces_previous_profile(spark, tmp_path):
    schema = "event_id bigint, arrived_at timestamp_ntz, x double"
    for values in ([1.0, 2.0, 3.0], [5.0]):
        events = [(i, datetime(2025, 1, 9), x) for i, x in enumerate(values)]
        upsert_monthly_profile(
            spark.createDataFrame(events, schema), ["x"], str(tmp_path)
        )
    assert_same_rows(
        read_profile(spark, str(tmp_path)),
        [(date(2025, 1, 1), "x", 1, 0, 5.0, None, 5.0, 5.0)],
    )


def test_profile_fields_shuffles_only_partial_aggregates(spark):
    fields_df = spark.range(100).selectExpr(
        "string(id) AS serial", "repeat('x', id) AS remark"
    )
    plan = get_physical_plan(profile_fields(fields_df))
    assert re.findall(r"\bExchange (\w+\([^)]*\))", re.sub(r"#\d+", "", plan)) == [
        f"hashpartitioning(column_name, {spark.conf.get('spark.sql.shuffle.partitions')})"
    ]
    assert "partial_count" in plan and "Sort" not in plan
