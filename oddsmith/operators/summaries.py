"""Feature summary statistics grouped by label, site, day or table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsmith.functions.columns import (
    finite_or_null_sql,
    quote_identifier,
    string_literal,
)
from oddsmith.operators.labels import Classes
from oddsmith.operators.reshape import cells

STATISTICS = ("mean", "stddev", "min_value", "max_value")


def summarize_numeric_columns(
    df: DataFrame, keys: Sequence[Column], columns: Sequence[str]
) -> DataFrame:
    """Return one row of statistics per group and numeric ``feature``, using a single aggregation.

    ``n_missing`` is ``n_null`` plus ``n_not_finite``. The ``STATISTICS`` cover only finite values,
    with boolean true treated as 1. Supports streaming DataFrames.
    """
    select_exprs, agg_exprs = [], []
    for i, name in enumerate(columns):
        select_exprs += [
            f"{finite_or_null_sql(name)} AS _number{i}",
            f"{quote_identifier(name)} IS NULL AS _is_null{i}",
        ]
        agg_exprs.append(
            f"""struct({string_literal(name)} AS feature, count(*) AS n_rows,
            count_if(_is_null{i}) AS n_null, count(*) - count(_number{i}) AS n_missing,
            avg(_number{i}) AS mean, stddev_samp(_number{i}) AS stddev,
            min(_number{i}) AS min_value, max(_number{i}) AS max_value)"""
        )
    numeric_df = df.select(*keys, *map(F.expr, select_exprs))
    key_names = [quote_identifier(name) for name in numeric_df.columns[: len(keys)]]
    return (
        numeric_df.groupBy(*key_names)
        .agg(F.expr(f"array({', '.join(agg_exprs)})").alias("_reports"))
        .select(*key_names, F.inline("_reports"))
        .withColumn("n_not_finite", F.col("n_missing") - F.col("n_null"))
    )


def accumulate_summaries(summaries_df: DataFrame, period_col: str) -> DataFrame:
    """Merge per-period summaries into cumulative statistics up to and including each period."""
    feature_window = Window.partitionBy("feature").orderBy(period_col)
    running_window = feature_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Center the means on the first non-null mean to avoid catastrophic cancellation on large values.
    baseline_df = summaries_df.withColumn(
        "anchor", F.first("mean", ignorenulls=True).over(running_window)
    )
    n = F.col("n_rows") - F.col("n_missing")
    centered_mean = F.col("mean") - F.col("anchor")
    sum_of_squares = (n - 1) * F.pow(
        F.coalesce("stddev", F.lit(0.0)), 2
    ) + n * centered_mean * centered_mean
    cumulative_df = baseline_df.select(
        period_col,
        "feature",
        "anchor",
        F.sum("n_rows").over(running_window).alias("n_rows"),
        F.sum("n_missing").over(running_window).alias("n_missing"),
        F.sum(n * centered_mean).over(running_window).alias("shifts"),
        F.sum(sum_of_squares).over(running_window).alias("squares"),
        F.min("min_value").over(running_window).alias("min_value"),
        F.max("max_value").over(running_window).alias("max_value"),
    )
    mean_shift = F.try_divide(F.col("shifts"), n)
    sum_squared_deviations = F.greatest(
        F.col("squares") - F.col("shifts") * mean_shift, F.lit(0.0)
    )
    return cumulative_df.select(
        period_col,
        "feature",
        "n_rows",
        "n_missing",
        (F.col("anchor") + mean_shift).alias("mean"),
        F.when(n > 1, F.sqrt(sum_squared_deviations / (n - 1))).alias("stddev"),
        "min_value",
        "max_value",
    )


def compare_populations(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare numeric feature statistics between training and test data, scanning each once.

    ``mean_shift`` is measured in training standard deviations. ``n_outside`` counts the test values
    outside the training range.
    """
    stats_by_feature = {
        row.feature: row
        for row in summarize_numeric_columns(train_df, [], columns).collect()
    }
    agg_exprs = []
    for name in columns:
        train_stats = stats_by_feature[name]
        value_sql = finite_or_null_sql(name)
        missing_rate = (
            train_stats.n_missing / train_stats.n_rows if train_stats.n_rows else None
        )
        agg_exprs.append(f"""struct({string_literal(name)} AS feature,
            {_double_literal(missing_rate)} AS train_missing,
            try_divide(count(*) - count({value_sql}), count(*)) AS test_missing,
            {_double_literal(train_stats.mean)} AS train_mean, avg({value_sql}) AS test_mean,
            {_double_literal(train_stats.stddev)} AS train_stddev, stddev_samp({value_sql}) AS test_stddev,
            try_divide(avg({value_sql}) - {_double_literal(train_stats.mean)}, {_double_literal(train_stats.stddev)}) AS mean_shift,
            count_if({value_sql} < {_double_literal(train_stats.min_value)} OR {value_sql} > {_double_literal(train_stats.max_value)})
                AS n_outside)""")
    return test_df.agg(F.expr(f"array({', '.join(agg_exprs)})").alias("all")).select(
        F.inline("all")
    )


def count_labels_by_category(
    df: DataFrame, columns: Sequence[str], classes: Classes
) -> DataFrame:
    """Count total, positive and negative rows per category of each string column, including null."""
    label = F.col("label")
    return (
        cells(df, columns, "feature", "category", [classes.label().alias("label")])
        .groupBy("feature", "category")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(label == 1).alias("n_positive"),
            F.count_if(label == 0).alias("n_negative"),
            F.avg(label).alias("positive_share"),
        )
    )


def _double_literal(value: float | None) -> str:
    return "double(NULL)" if value is None else f"double('{value!r}')"
