"""Tests that compare report output on tiny tables with hand-calculated results."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from oddsmith.plans import encoding, profiling, run_reports, stored_models
from oddsmith.plans.screening import FEATURE_TYPES
from tests.support import assert_same_rows

FEATURES_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in FEATURE_TYPES.items())
DEFAULT_VALUES_BY_TYPE = {"int": 1, "double": 1.0, "boolean": True, "string": "same"}


def features(**given) -> tuple:
    return tuple(
        given.get(name, DEFAULT_VALUES_BY_TYPE[dtype])
        for name, dtype in FEATURE_TYPES.items()
    )


def make_score_row(
    run_id: int, case_id: int, score: float | None, outcome: int | None, site=1
) -> tuple:
    return run_id, case_id, site, None if score is None else [1 - score, score], outcome


def make_exam_row(
    event_id: int, case_id: int, site: int | None, month: int, **given
) -> tuple:
    measured_at = datetime(2025, month, 15)
    return event_id, case_id, site, measured_at, measured_at, *features(**given), None


TABLES = {
    "run_scores": (
        "run_id bigint, id bigint, site_id bigint, probability array<double>, outcome int",
        [
            make_score_row(1, 1, 1.0, 1),
            make_score_row(1, 2, 0.5, 1),
            make_score_row(1, 3, 0.5, 0, site=None),
            make_score_row(1, 4, 0.75, 0),
            make_score_row(2, 1, 0.25, 0),
            make_score_row(2, 1, 0.25, 0),
            make_score_row(2, 2, 0.75, None),
            make_score_row(2, 2, 0.0, 2),
            make_score_row(2, 3, 1.5, 1),
            make_score_row(2, 4, math.nan, 1),
            make_score_row(2, 5, None, 1),
        ],
    ),
    "runs": (
        "run_id bigint, started_at timestamp_ntz",
        [(1, datetime(2025, 1, 1)), (3, datetime(2025, 1, 3))],
    ),
    "sites": (
        "site_id bigint, site_name string, site_kind string",
        [(1, "North", None)],
    ),
    "train_cases": (
        f"id bigint, {FEATURES_SCHEMA}, heart_disease string",
        [
            (0, *features(age=30, sex="f"), "no"),
            (1, *features(age=50, sex="F", bmi=math.nan), "no"),
            (2, *features(age=None, sex=None), "no"),
            (5, *features(age=50, sex="f"), "yes"),
            (6, *features(age=40, sex="F"), "yes"),
            (7, *features(age=90, sex=""), None),
        ],
    ),
    "test_cases": (
        f"id bigint, {FEATURES_SCHEMA}",
        [
            (10, *features(age=50, sex="f")),
            (11, *features(age=56, sex="7")),
            (12, *features(age=None, sex="F")),
        ],
    ),
    "case_feed": (
        "event_id bigint, id bigint, site_id bigint, measured_at timestamp_ntz, "
        f"arrived_at timestamp_ntz, {FEATURES_SCHEMA}, note string",
        [
            make_exam_row(1, 1, 1, 1, age=20),
            make_exam_row(2, 1, 2, 2, age=70),
            make_exam_row(3, 2, None, 2, age=30, sex=None),
            make_exam_row(3, 2, None, 2, age=30, sex=None),
            make_exam_row(4, 3, 1, 2, age=None, sex=None),
            make_exam_row(5, 4, 1, 3, age=30, sex=""),
            make_exam_row(6, 5, 1, 2, age=80, bmi=math.nan),
            make_exam_row(7, 6, 1, 2, age=80),
        ],
    ),
    "outcomes": (
        "report_id bigint, id bigint, reported_at timestamp_ntz, heart_disease string",
        [
            (report_id, case_id, datetime(2025, 4, report_id), label)
            for report_id, (case_id, label) in enumerate(
                [
                    (1, "no"),
                    (1, "yes"),
                    (1, "?"),
                    (2, "no"),
                    (3, "yes"),
                    (4, "yes"),
                    (5, "no"),
                ],
                1,
            )
        ],
    ),
    "model_nodes": (
        "node_id bigint, model_name string, tree_no int, node_no int, feature string, "
        "threshold double, left_values array<string>, node_value double",
        [
            (1, "live", 1, 1, "age", 50.0, None, 0.0),
            (2, "live", 1, 2, None, None, None, -0.5),
            (3, "live", 1, 3, None, None, None, 1.0),
        ],
    ),
}


def loss(signed_margin: float) -> float:
    return math.log(1 + math.exp(-2 * signed_margin))


def risk(margin: float) -> float:
    return 1 / (1 + math.exp(-2 * margin))


EXAMPLES = [
    (
        encoding.select_features,
        "slot < 3 OR slot = 5 OR slot > 12",
        [
            (0, "age", "number", None),
            (1, "sex", "category", 4),
            (2, "chest_pain", "category", 2),
            (5, "high_sugar", "number", None),
            (13, "referral", "category", 2),
        ],
    ),
    (
        encoding.resolve_label,
        "id > 1",
        [
            (2, "no", 0.0, True),
            (5, "yes", 1.0, True),
            (6, "yes", 1.0, True),
            (7, None, 2.0, False),
        ],
    ),
    (
        stored_models.project_result,
        "true",
        [(10, risk(-0.5)), (11, risk(1.0)), (12, None)],
    ),
    (
        profiling.describe_columns,
        "column_name IN ('age', 'sex', 'high_sugar')",
        [
            ("age", 2, 53.0, math.sqrt(18), 50.0, 56.0, None, None),
            ("sex", 3, 7.0, None, None, None, "7", "f"),
        ],
    ),
    (
        profiling.row_count,
        "true",
        [("train_cases", 6), ("test_cases", 3), ("case_feed", 8)],
    ),
    (
        stored_models.residual_profile,
        "feature = 'sex'",
        [
            ("sex", None, "F", 1, 1, risk(-0.5), 4 * risk(0.5)),
            ("sex", None, "f", 2, 1, 2 * risk(-0.5), 2 * risk(0.5) - 2 * risk(-0.5)),
        ],
    ),
    (
        run_reports.run_scorecard,
        "run_id = 1",
        [(1, 2, 2, 0.625, 0.75, 0.5, 1.0, 2 / 3)],
    ),
    (
        run_reports.confusion_counts,
        "true",
        [(1, 1, 1, 1, 1, 0.5, 0.5, 0.5, 0.5), (2, 0, 0, 2, 0, 1.0, None, None, None)],
    ),
    (
        run_reports.calibration_table,
        "true",
        [
            (1, 5, 2, 1, 0.5, 0.5, 0.25),
            (1, 7, 1, 0, 0.75, 0.0, 0.5625),
            (1, 9, 1, 1, 1.0, 1.0, 0.0),
            (2, 2, 2, 0, 0.25, 0.0, 0.0625),
        ],
    ),
    (
        run_reports.metric_curves,
        "true",
        [
            (1, 1.0, 1, 0, 0.5, 0.0, 1.0),
            (1, 0.75, 1, 1, 0.5, 0.5, 0.5),
            (1, 0.5, 2, 2, 1.0, 1.0, 0.5),
            (2, 0.25, 0, 2, None, 1.0, 0.0),
        ],
    ),
    (run_reports.compare_runs, "true", [(1, 2, 2, 0.5, 0.75, 2, -1.0)]),
    (
        run_reports.top_risk_cases,
        "true",
        [
            (1, 1, 1, 1, 1.0, "North"),
            (1, 1, 2, 4, 0.75, "North"),
            (1, 1, 3, 2, 0.5, "North"),
            (1, None, 1, 3, 0.5, None),
            (2, 1, 1, 2, 0.75, "North"),
            (2, 1, 2, 1, 0.25, "North"),
        ],
    ),
    (
        run_reports.validate_run_outputs,
        "true",
        [
            (1, True, 4, 4, 0, 0, 0, 1, True),
            (2, False, 7, 5, 2, 2, 1, 0, False),
            (3, True, 0, 0, 0, 0, 0, 5, False),
        ],
    ),
    (
        profiling.null_patterns,
        "true",
        [("", 5, 2, 0.625), ("sex", 2, 0, 0.25), ("age,sex", 1, 1, 0.125)],
    ),
    (profiling.filter_null_rows, "true", [(2, "age,sex", 2), (7, "heart_disease", 1)]),
    (
        profiling.category_label_counts,
        "feature IN ('sex', 'smoking')",
        [
            ("sex", "f", 2, 1, 1, 0.5),
            ("sex", "F", 2, 1, 1, 0.5),
            ("sex", None, 1, 0, 1, 0.0),
            ("sex", "", 1, 0, 0, None),
            ("smoking", "same", 6, 2, 3, 0.4),
        ],
    ),
    (
        profiling.single_feature_auc,
        "feature IN ('age', 'bmi', 'high_sugar')",
        [("age", 2, 2, 0.625), ("bmi", 2, 2, 0.5), ("high_sugar", 2, 3, 0.5)],
    ),
    (
        encoding.fold_dictionaries,
        "feature = 'sex' AND fold IN (0, 3)",
        [
            (0, "sex", "F", 2, 0, 0),
            (0, "sex", "", 1, 0, 1),
            (0, "sex", "f", 0, 2, 2),
            (3, "sex", "F", 2, 0, 0),
            (3, "sex", "f", 2, 0, 1),
            (3, "sex", "", 1, 0, 2),
        ],
    ),
    (
        stored_models.evaluate_stored_models,
        "true",
        [
            ("live", date(2025, 2, 1), 2, 1, 1.0, (loss(1.0) + loss(0.5)) / 2),
            ("live", date(2025, 3, 1), 1, 1, 1.0, loss(-0.5)),
        ],
    ),
]


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("worked")
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "shown", "expected"),
    EXAMPLES,
    ids=[example[0].__name__ for example in EXAMPLES],
)
def test_report_matches_expected_rows(spark, tiny_dir, query, shown, expected):
    assert_same_rows(query(spark, tiny_dir).where(shown), expected)
