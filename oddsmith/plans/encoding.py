"""Queries that prepare training data: feature layout, labels, indexing, vectors and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.execution import choose_task_count
from oddsmith.jobs.training_tables import merge_diagnoses, quarantine
from oddsmith.operators import folds
from oddsmith.operators.dictionaries import (
    FeatureEncoder,
    apply_dictionaries,
    indexed_name,
    fit_dictionaries,
    report_unseen_categories,
)
from oddsmith.operators.features import (
    CATEGORY,
    FeatureLayout,
    describe_slots,
    get_feature_kind,
)
from oddsmith.operators.labels import infer_label_classes
from oddsmith.plans.screening import DIAGNOSES, ID_AND_TARGET, TARGET, infer_case_layout
from oddsmith.sources.tables import read_table, read_tables
from oddsmith.storage import StagedTable, new_scratch_path


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the feature vector layout: each slot's column, kind and number of category codes."""
    cases_df = read_table(spark, data_dir, "train_cases")
    return describe_slots(cases_df, FeatureLayout.of(cases_df.schema, ID_AND_TARGET))


def resolve_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each training case's label. Codes 0 and 1 are the negative and positive classes."""
    labels_df = read_table(spark, data_dir, "train_cases").select("id", TARGET)
    label = F.col(indexed_name(TARGET))
    is_class = F.col(TARGET).isNotNull() & (label <= 1)
    encoded_df = apply_dictionaries(
        labels_df, fit_dictionaries(labels_df, [TARGET]), [TARGET]
    )
    return encoded_df.select(
        "id", TARGET, label.alias("label"), is_class.alias("is_class")
    )


def index_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code and count of each training category, indexed by descending frequency."""
    cases_df = read_table(spark, data_dir, "train_cases")
    categorical_cols = [
        field.name
        for field in cases_df.schema
        if get_feature_kind(field.dataType) == CATEGORY
    ]
    return fit_dictionaries(cases_df, categorical_cols)


def index_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode test categories with the training dictionaries. Unseen values and nulls share a code."""
    train_df, test_df = read_tables(spark, data_dir, "train_cases", "test_cases")
    categorical_cols = infer_case_layout(train_df).text
    encoded_df = apply_dictionaries(
        test_df, fit_dictionaries(train_df, categorical_cols), categorical_cols
    )
    return encoded_df.select("id", *map(indexed_name, categorical_cols))


def index_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each exam's note using a dictionary that may be far too large to broadcast."""
    notes_df = read_table(spark, data_dir, "case_feed").select("event_id", "note")
    return apply_dictionaries(
        notes_df, fit_dictionaries(notes_df, ["note"]), ["note"]
    ).drop("note")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training case's feature array (numeric values and category codes) and label."""
    cases_df = read_table(spark, data_dir, "train_cases")
    layout = infer_case_layout(cases_df)
    dictionaries_df = fit_dictionaries(cases_df, [*layout.text, TARGET])
    labelled_df = apply_dictionaries(
        cases_df, dictionaries_df, [TARGET]
    ).withColumnRenamed(indexed_name(TARGET), "label")
    features_df = FeatureEncoder(layout, dictionaries_df).transform(
        labelled_df, keep=["id", "label"]
    )
    return features_df.select("id", "features", "label")


def preprocess_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an encoder on the training table, save and reload it, then encode the feed's exams."""
    cases_df = read_table(spark, data_dir, "train_cases")
    path = new_scratch_path(spark, "encoder")
    FeatureEncoder.fit(cases_df, infer_case_layout(cases_df)).save(path)
    feed_df = read_table(spark, data_dir, "case_feed")
    return FeatureEncoder.load(spark, path).transform(feed_df, keep=["event_id"])


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per categorical feature, the fraction of test cases with a value unseen in training."""
    train_df, test_df = read_tables(spark, data_dir, "train_cases", "test_cases")
    return report_unseen_categories(train_df, test_df, infer_case_layout(train_df).text)


def fold_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes fitted on each fold's training split and the held-out values they miss."""
    cases_df = read_table(spark, data_dir, "train_cases")
    return folds.fold_codes(
        cases_df, infer_case_layout(cases_df).text, folds.fold_by_key("id")
    )


def fold_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and positives per fold and check if its training split flips the positive class."""
    cases_df = read_table(spark, data_dir, "train_cases")
    classes = infer_label_classes(cases_df, TARGET)
    return folds.fold_balance(
        cases_df, infer_case_layout(cases_df), classes, folds.fold_by_key("id")
    )


def stage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the training table in evenly sized partitions, as is done before every model fit.

    The result reads from the staged files, so they are kept until the caller's ``ScratchScope`` ends.
    """
    cases_df = read_table(spark, data_dir, "train_cases")
    return StagedTable(cases_df, choose_task_count(spark, cases_df.count())).rows


def quarantine_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected training cases separately and return the rejection reasons."""
    cases_df = read_table(spark, data_dir, "train_cases")
    path = new_scratch_path(spark, "quarantine")
    _, rejected_df = quarantine(
        cases_df, TARGET, f"{path}/accepted", f"{path}/rejected"
    )
    return rejected_df.select("id", "rejection.reason", "rejection.column_name")


def merge_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the next training table by upserting the feed's diagnosed cases into the current one."""
    tables = read_tables(spark, data_dir, "train_cases", "case_feed", "outcomes")
    return merge_diagnoses(
        *tables, TARGET, DIAGNOSES, new_scratch_path(spark, "training-table")
    )
