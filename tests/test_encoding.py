"""Tests for feature layouts, label classes and dictionary encoding."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.ml.feature import StringIndexer

from oddsmith.operators.dictionaries import (
    CODES_SCHEMA,
    FeatureEncoder,
    apply_dictionaries,
    fit_dictionaries,
    report_unseen_categories,
)
from oddsmith.operators.features import FeatureLayout, check_columns
from oddsmith.operators.labels import Classes, infer_label_classes
from tests.support import assert_same_rows


def make_text_df(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "v string")


def test_layout_excludes_by_exact_name_and_rejects_dates(spark):
    df = spark.createDataFrame([], "id int, Key int, s string, b boolean, day date")
    layout = FeatureLayout.of(df.schema, {"id", "key", "day"})
    assert layout == FeatureLayout(names=("Key", "s", "b"), text=("s",))
    with pytest.raises(ValueError, match="day"):
        FeatureLayout.of(df.schema, {"id"})


def test_check_columns_flags_32_categories_or_one_missing_number(spark):
    df = spark.createDataFrame(
        [
            (f"{i % 31}", f"{i}", None, 1.0 if i else math.inf, i > 0, None)
            for i in range(32)
        ],
        "few string, many string, none string, x double, b boolean, d date",
    )
    assert_same_rows(
        check_columns(df),
        [
            ("few", "category", 31, None, "ok"),
            ("many", "category", 32, None, "too_many_values"),
            ("none", "category", 0, None, "ok"),
            ("x", "number", None, 1, "missing_numbers"),
            ("b", "number", None, 0, "ok"),
            ("d", "unsupported", None, None, "unsupported_type"),
        ],
    )
    assert (
        len(check_columns(spark.createDataFrame([(date.today(),)], "d date")).collect())
        == 1
    )


def test_minority_string_label_is_positive_unless_overridden(spark):
    labels_df = make_text_df(spark, *["yes"] * 3, *["no"] * 2, *[None] * 9, "no ")
    assert infer_label_classes(labels_df, "v") == Classes("v", "yes", "no")
    assert infer_label_classes(labels_df, "v", positive="yes") == Classes(
        "v", "no", "yes"
    )
    with pytest.raises(ValueError, match="not one of"):
        infer_label_classes(labels_df, "v", positive="no ")


def test_numeric_and_boolean_targets_are_not_reindexed(spark):
    df = spark.createDataFrame(
        [(1, True), (1, True), (0, False), (2, None)], "n int, b boolean"
    )
    for target in df.columns:
        labels_df = df.select(infer_label_classes(df, target).require_both().label())
        assert_same_rows(labels_df, [(1.0,), (1.0,), (0.0,), (None,)])


def test_require_both_raises_for_single_class(spark):
    classes = infer_label_classes(make_text_df(spark, "yes", None), "v")
    assert classes == Classes("v", "yes", None)
    with pytest.raises(ValueError, match="two classes"):
        classes.require_both()


def test_codes_match_mllib_string_indexer(spark):
    train_df = make_text_df(spark, "b", "b", "c", "a", "", None)
    test_df = make_text_df(spark, "a", "b", "c", "", "z", None)
    indexer = StringIndexer(
        inputCol="v", outputCol="v_indexed", handleInvalid="keep"
    ).fit(train_df)
    encoded_df = apply_dictionaries(test_df, fit_dictionaries(train_df, ["v"]), ["v"])
    assert_same_rows(encoded_df, indexer.transform(test_df).collect())


def test_saved_encoder_transforms_data_with_different_schema(spark, tmp_path):
    train_df = spark.createDataFrame(
        [("x", 1, None), ("y", 2, None), ("y", 3, None)],
        "`a.b` string, features int, none string",
    )
    FeatureEncoder.fit(train_df, FeatureLayout.of(train_df.schema)).save(
        str(tmp_path / "encoder")
    )
    test_df = spark.createDataFrame(
        [(1, "new", 0.0, "x"), (2, None, math.nan, "z")],
        "key int, none string, features double, `a.b` string",
    )
    encoded_df = FeatureEncoder.load(spark, str(tmp_path / "encoder")).transform(
        test_df, ["key"]
    )
    assert_same_rows(encoded_df, [(1, [1.0, 0.0, 0.0], 1), (2, None, 2)])


def test_unseen_report_breaks_ties_by_code_point_and_handles_empty_tables(spark):
    train_df = make_text_df(spark, "a", None)
    test_df = make_text_df(spark, "a", "z", "B", None)
    empty_df = make_text_df(spark)
    assert_same_rows(
        report_unseen_categories(train_df, test_df, ["v"]),
        [("v", 1, 1, 2, 2, 0.75, "B")],
    )
    assert_same_rows(
        report_unseen_categories(empty_df, empty_df, ["v"]),
        [("v", 0, 0, 0, 0, None, None)],
    )


@pytest.mark.usefixtures("small_tasks")
def test_large_dictionaries_share_one_scan_for_hot_keys(spark):
    columns = ["a", "b.c", "d"]
    rows = [
        (n, "hot" if n % 2 else f"v{n}", None if n % 3 else "x", f"w{n % 7}")
        for n in range(60)
    ]
    df = spark.createDataFrame(
        rows, "id bigint, a string, `b.c` string, d string"
    ).coalesce(2)
    dictionary_rows = [
        ("a", "hot", 30, 0),
        ("b.c", "x", 20, 0),
        ("d", "w3", 9, 0),
        ("d", "w5", 8, 1),
    ]
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(batch.num_rows)
            yield batch

    instrumented_df = df.toDF("id", "a", "b", "d")
    instrumented_df = instrumented_df.mapInArrow(
        count_rows, instrumented_df.schema
    ).toDF("id", *columns)
    encoded_df = apply_dictionaries(
        instrumented_df, spark.createDataFrame(dictionary_rows, CODES_SCHEMA), columns
    )
    d_codes = {"w3": 0.0, "w5": 1.0}
    expected = [
        (n, a, b, d, float(a != "hot"), float(b is None), d_codes.get(d, 2.0))
        for n, a, b, d in rows
    ]
    assert_same_rows(encoded_df, expected)
    assert n_rows_read.value == 2 * len(rows)
