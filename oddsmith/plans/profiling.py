"""Data profiling queries: column statistics, missing values and drift between tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.execution import run_concurrently
from oddsmith.jobs.monthly_profile import upsert_monthly_profile, read_profile
from oddsmith.models.training_set import N_BINS
from oddsmith.operators import profile, summaries
from oddsmith.operators.features import check_columns
from oddsmith.operators.labels import infer_label_classes
from oddsmith.operators.metrics import compute_single_feature_auc
from oddsmith.operators.summaries import STATISTICS, summarize_numeric_columns
from oddsmith.plans.screening import ID_AND_TARGET, TARGET, infer_case_layout
from oddsmith.sources.tables import read_table, read_tables
from oddsmith.storage import new_scratch_path


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's type, nulls and statistics in the training, feed and lineitem tables."""
    table_names = ("train_cases", "case_feed", "lineitem")
    return _union_table_reports(spark, data_dir, profile.profile_table, *table_names)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, stddev, min and max of the test table's numeric and string columns."""
    return profile.describe_columns(read_table(spark, data_dir, "test_cases"))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the training, test and feed tables."""
    return _union_table_reports(
        spark, data_dir, profile.row_count, "train_cases", "test_cases", "case_feed"
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the training and test tables."""
    return _union_table_reports(
        spark, data_dir, profile.null_counts, "train_cases", "test_cases"
    )


def filter_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training cases that contain nulls, with the affected column names for follow-up."""
    cases_df = read_table(spark, data_dir, "train_cases")
    return profile.find_rows_with_nulls(
        cases_df, "id", [name for name in cases_df.columns if name != "id"]
    )


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the combinations of null features in the feed to help diagnose unscorable rows."""
    feed_df = read_table(spark, data_dir, "case_feed")
    return profile.count_null_patterns(
        feed_df, infer_case_layout(feed_df).names, "site_id"
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed column's cardinality. High values suggest an id or free text, not a category."""
    return profile.approx_distinct_counts(read_table(spark, data_dir, "case_feed"))


def numeric_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 31 bin edges per numeric training feature, showing how finely the trees can split it."""
    cases_df = read_table(spark, data_dir, "train_cases")
    return profile.compute_bin_edges(
        cases_df, infer_case_layout(cases_df).numeric, N_BINS
    )


def check_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the candidate features in the training and feed tables before a long training run."""
    return _union_table_reports(
        spark,
        data_dir,
        partial(check_columns, exclude=ID_AND_TARGET),
        "train_cases",
        "case_feed",
    )


def profile_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each numeric training feature by label, including unexpected and null labels."""
    cases_df = read_table(spark, data_dir, "train_cases")
    summary_df = summarize_numeric_columns(
        cases_df, [F.col(TARGET)], infer_case_layout(cases_df).numeric
    )
    return summary_df.select(TARGET, "feature", "n_rows", "n_missing", *STATISTICS)


def profile_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each numeric feed feature by site to detect faulty devices or recording practices."""
    feed_df = read_table(spark, data_dir, "case_feed")
    summary_df = summarize_numeric_columns(
        feed_df, [F.col("site_id")], infer_case_layout(feed_df).numeric
    )
    return summary_df.select(
        "site_id", "feature", "n_rows", "n_null", "n_not_finite", *STATISTICS
    )


def profile_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's monthly profile and return the cumulative statistics as of each month."""
    feed_df = read_table(spark, data_dir, "case_feed")
    path = new_scratch_path(spark, "feed-profile")
    upsert_monthly_profile(feed_df, infer_case_layout(feed_df).numeric, path)
    return read_profile(spark, path)


def category_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and positive rate per training category to show which are predictive."""
    cases_df = read_table(spark, data_dir, "train_cases")
    classes = infer_label_classes(cases_df, TARGET)
    return summaries.count_labels_by_category(
        cases_df, infer_case_layout(cases_df).text, classes
    )


def compare_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare train and test missing rates, means and ranges per numeric feature to detect drift."""
    train_df, test_df = read_tables(spark, data_dir, "train_cases", "test_cases")
    return summaries.compare_populations(
        train_df, test_df, infer_case_layout(train_df).numeric
    )


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric training feature's univariate AUC. Near 0 or 1 suggests target leakage."""
    cases_df = read_table(spark, data_dir, "train_cases")
    return compute_single_feature_auc(
        cases_df,
        infer_case_layout(cases_df).numeric,
        infer_label_classes(cases_df, TARGET),
    )


def _union_table_reports(
    spark: SparkSession,
    data_dir: str,
    report_fn: Callable[[DataFrame], DataFrame],
    *table_names: str,
) -> DataFrame:
    """Apply ``report_fn`` to each table and union the results, adding a ``table_name`` column."""

    def build_table_report(table_name: str) -> DataFrame:
        df = read_table(spark, data_dir, table_name)
        return report_fn(df).select(F.lit(table_name).alias("table_name"), "*")

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, build_table_report, table_names)
    )
