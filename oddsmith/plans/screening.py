"""Shared schema definitions and loaders for the heart-screening tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsmith.execution import run_concurrently
from oddsmith.models.trees import TreeModel, load_model, load_models
from oddsmith.operators.cases import diagnosed_cases
from oddsmith.operators.features import FeatureLayout
from oddsmith.operators.labels import Classes
from oddsmith.sources.tables import read_table, read_tables
from oddsmith.sources.uploads import write_uploads_as_csv
from oddsmith.storage import new_scratch_path

# Name of the label column in tables and in CSV files.
TARGET = "heart_disease"
CSV_TARGET = "Heart Disease"

# The only valid diagnoses in an outcome report; the stored models treat the second as positive.
DIAGNOSES = ("no", "yes")
DIAGNOSIS_CLASSES = Classes(TARGET, *DIAGNOSES)

LIVE_MODEL = "live"

# Feature columns in table order, with the data types used to parse CSV uploads.
FEATURE_TYPES = {
    "age": "int",
    "sex": "string",
    "chest_pain": "string",
    "resting_bp": "int",
    "cholesterol": "int",
    "high_sugar": "boolean",
    "resting_ecg": "string",
    "max_heart_rate": "int",
    "exercise_angina": "int",
    "st_depression": "double",
    "vessels": "int",
    "bmi": "double",
    "smoking": "string",
    "referral": "string",
}
CASE_TYPES = {"id": "bigint", **FEATURE_TYPES}
CASE_LAYOUT = FeatureLayout(
    tuple(FEATURE_TYPES),
    tuple(name for name, dtype in FEATURE_TYPES.items() if dtype == "string"),
)

# Non-feature columns of a case table, and the additional metadata columns in the feed.
ID_AND_TARGET = ("id", TARGET)
EXAM_METADATA_COLUMNS = ("event_id", "site_id", "measured_at", "arrived_at", "note")


def infer_case_layout(cases: DataFrame) -> FeatureLayout:
    """Infer the feature layout of a case or exam table from its schema."""
    return FeatureLayout.of(cases.schema, {*ID_AND_TARGET, *EXAM_METADATA_COLUMNS})


def load_stored_models(spark: SparkSession, data_dir: str) -> dict[str, TreeModel]:
    """Load all stored models, keyed by name."""
    return load_models(read_table(spark, data_dir, "model_nodes"))


def load_live_model(spark: SparkSession, data_dir: str) -> TreeModel:
    """Load the stored model that is currently in production."""
    return load_model(read_table(spark, data_dir, "model_nodes"), LIVE_MODEL)


def load_labelled_exams(
    spark: SparkSession, data_dir: str, metadata_column: str
) -> DataFrame:
    """Load the feed's diagnosed cases with their features, label and one exam metadata column."""
    feed, outcomes = read_tables(spark, data_dir, "case_feed", "outcomes")
    return diagnosed_cases(
        feed,
        outcomes,
        [metadata_column, *infer_case_layout(feed).names],
        TARGET,
        DIAGNOSES,
    )


def unpack_csv_folders(
    spark: SparkSession, data_dir: str, *folders: str, root: str | None = None
) -> list[str]:
    """Write the given upload folders as CSV under ``root`` or a scratch path; return their paths."""
    uploads, root = read_table(spark, data_dir, "csv_files"), root or new_scratch_path(
        spark, "uploads"
    )
    return run_concurrently(
        spark,
        lambda indexed_folder: write_uploads_as_csv(
            uploads, indexed_folder[1], f"{root}/{indexed_folder[0]}"
        ),
        enumerate(folders),
    )
