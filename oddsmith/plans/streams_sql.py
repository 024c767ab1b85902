"""DuckDB SQL defining the expected output tables of the streaming jobs."""

from oddsmith.plans.screening import CASE_TYPES
from oddsmith.plans.screening_sql import (
    CSV_FIELDS_CTE,
    LATEST_EXAMS_CTE,
    STATISTICS,
    unpivot_numeric_sql,
    unpivot_categorical_sql,
    tree_traversal_ctes,
    typed_lines_sql,
)

_SCORED_EVENTS_CTE = f"""
exams AS (SELECT DISTINCT * FROM case_feed),
{tree_traversal_ctes("exams", "event_id", "model_name = 'live'")},
scored AS (FROM exams LEFT JOIN margins ON key = event_id)"""

STREAM_CSV_INGEST = f"""
WITH {CSV_FIELDS_CTE}
SELECT * EXCLUDE (file_id, line_no) FROM ({typed_lines_sql("test", CASE_TYPES)})"""

STREAM_SCORE = f"""
WITH RECURSIVE {_SCORED_EVENTS_CTE}
SELECT event_id, id, site_id, probability, prediction FROM scored"""

STREAM_LATEST_RISK = f"""
WITH RECURSIVE {LATEST_EXAMS_CTE}, {tree_traversal_ctes("latest_exams", "id", "model_name = 'live'")}
SELECT id, event_id, site_id, probability FROM latest_exams LEFT JOIN margins ON key = id"""

STREAM_OUTCOME_MATCH = f"""
WITH RECURSIVE {_SCORED_EVENTS_CTE}
SELECT event_id, report_id, id, probability, (heart_disease = 'yes')::INT AS outcome
FROM scored JOIN (SELECT DISTINCT * FROM outcomes) USING (id)
WHERE heart_disease IN ('yes', 'no')
    AND reported_at BETWEEN measured_at AND measured_at + INTERVAL 720 HOURS"""

STREAM_DAILY_PROFILE = f"""
SELECT exam_day, feature, count(*) AS n_rows, count(*) - count(x) AS n_missing, {STATISTICS}
FROM ({unpivot_numeric_sql("case_feed", "measured_at::DATE AS exam_day")}) GROUP BY exam_day, feature"""

STREAM_UNSEEN_CATEGORIES = f"""
SELECT feature, category, count(DISTINCT event_id) AS n_events,
    min(arrived_at)::DATE AS first_day, max(arrived_at)::DATE AS last_day
FROM ({unpivot_categorical_sql("case_feed", "event_id, arrived_at")})
ANTI JOIN ({unpivot_categorical_sql("train_cases")}) USING (feature, category)
WHERE category IS NOT NULL GROUP BY feature, category"""
