"""DuckDB SQL equivalents of the CSV queries."""

from oddsmith.plans.screening import CASE_TYPES
from oddsmith.plans.screening_sql import (
    CSV_FIELDS_CTE,
    DECIMAL_PATTERN,
    SCORES_CTE,
    tree_traversal_ctes,
    typed_lines_sql,
)

_COLUMN_TYPES_CTE = rf"""{CSV_FIELDS_CTE},
checked AS (
    SELECT folder, column_name, field,
        regexp_full_match(field, '[+-]?\d{{1,38}}') AS is_whole,
        regexp_full_match(field, '{DECIMAL_PATTERN}|NaN') AS is_number,
        regexp_full_match(field, '\d{{4}}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?')
            AND try_cast(field AS TIMESTAMP) IS NOT NULL AS is_time
    FROM fields WHERE field IS NOT NULL),
column_types AS (
    SELECT folder, column_name, ordinal,
        CASE WHEN count(field) = 0 THEN 'string'
            WHEN bool_and(is_whole) THEN CASE
                WHEN count(try_cast(field AS INT)) = count(field) THEN 'int'
                WHEN count(try_cast(field AS BIGINT)) = count(field) THEN 'bigint'
                ELSE 'decimal' END
            WHEN bool_and(is_number) THEN 'double'
            WHEN bool_and(is_time) THEN if(max(length(field)) = 10, 'date', 'timestamp')
            WHEN bool_and(lower(field) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS data_type,
        data_type IN ('int', 'bigint', 'decimal', 'double') AS is_numeric,
        count(*) FILTER (NOT is_number) AS n_not_number
    FROM headers LEFT JOIN checked USING (folder, column_name)
    GROUP BY folder, column_name, ordinal)"""

CSV_SCAN = f"""
WITH {CSV_FIELDS_CTE}
SELECT {", ".join(CASE_TYPES)}, "Heart Disease" AS heart_disease
FROM ({typed_lines_sql("train", {**CASE_TYPES, "Heart Disease": "string"})})"""

CSV_SCHEMA_CONFLICTS = f"""
WITH {_COLUMN_TYPES_CTE}
SELECT column_name, a.data_type AS train_type, b.data_type AS test_type,
    CASE WHEN b.folder IS NULL THEN 'train_only' WHEN a.folder IS NULL THEN 'test_only'
        WHEN a.data_type = b.data_type THEN 'same'
        WHEN a.is_numeric AND b.is_numeric THEN 'compatible' ELSE 'conflict' END AS status,
    CASE WHEN a.is_numeric THEN b.n_not_number END AS n_not_number
FROM (FROM column_types WHERE folder = 'train') a
FULL JOIN (FROM column_types WHERE folder = 'test') b USING (column_name)"""

CSV_MALFORMED_LINES = f"""
WITH {CSV_FIELDS_CTE}
SELECT file_id, l.line_no::INT AS line_no, l.folder, len(l.parts)::INT AS n_fields,
    len(h.parts)::INT AS n_expected, l.line AS raw_line
FROM split_lines l JOIN split_lines h USING (file_id)
WHERE h.line_no = 1 AND len(l.parts) <> len(h.parts)"""

PROFILE_CSV = f"""
WITH {_COLUMN_TYPES_CTE},
numbers AS (
    SELECT *, if(regexp_full_match(field, ' *{DECIMAL_PATTERN} *'), field::DOUBLE, NULL) AS x,
        is_numeric AND field = 'NaN' AS is_nan
    FROM column_types LEFT JOIN fields USING (folder, column_name, ordinal))
SELECT folder, column_name, ordinal::INT AS ordinal, data_type,
    count(line_no) AS n_rows, count(line_no) - count(field) AS n_null,
    if(bool_or(is_nan), 'NaN'::DOUBLE, avg(x)) AS mean,
    if(bool_or(is_nan) AND count(field) > 1, 'NaN'::DOUBLE, stddev_samp(x)) AS stddev,
    min(try_cast(field AS DOUBLE)) FILTER (is_numeric) AS min_number,
    max(try_cast(field AS DOUBLE)) FILTER (is_numeric) AS max_number,
    min(field) FILTER (data_type = 'string') AS min_text,
    max(field) FILTER (data_type = 'string') AS max_text
FROM numbers GROUP BY folder, column_name, ordinal, data_type"""

CSV_SINK_SINGLE = f"""
WITH {SCORES_CTE}
SELECT id, score AS probability FROM scores
WHERE run_id = (
    SELECT run_id FROM runs SEMI JOIN scores USING (run_id)
    ORDER BY started_at DESC, run_id DESC LIMIT 1)"""

CSV_SINK_VERSIONED = f"""
WITH {SCORES_CTE},
owners AS (
    SELECT run_id, strftime(started_at, '%Y-%m-%d_%H:%M:%S') AS run_stamp
    FROM runs SEMI JOIN scores USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY run_stamp ORDER BY started_at DESC, run_id DESC) = 1)
SELECT run_stamp, id, score AS probability FROM scores JOIN owners USING (run_id)"""

_SCORING_TYPES = {
    name: "double" if data_type == "int" else data_type
    for name, data_type in CASE_TYPES.items()
}

SCORE_CSV = f"""
WITH RECURSIVE {CSV_FIELDS_CTE},
cases AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY file_id, line_no) AS line_key, *
    FROM ({typed_lines_sql("test", _SCORING_TYPES)})),
{tree_traversal_ctes("cases", "line_key", "model_name = 'live'")}
SELECT id, probability FROM cases LEFT JOIN margins ON key = line_key"""
