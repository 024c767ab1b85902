"""DuckDB SQL defining the expected results of the profiling queries."""

from oddsmith.plans.screening_sql import (
    CLASS_LABELS_CTE,
    DECIMAL_PATTERN,
    FEATURES,
    STATISTICS,
    curve_area_ctes,
    unpivot_numeric_sql,
    union_all_sql,
    unpivot_categorical_sql,
)


def _cells(*tables: str) -> str:
    """Build the ``cells`` CTE: the tables unpivoted to text, with column position and type."""
    unpivot_sql = union_all_sql(
        tables,
        lambda table: f"""SELECT '{table}' AS table_name, column_name, value
            FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
            UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))""",
    )
    return f"""
typed_columns AS (
    SELECT table_name, column_name, ordinal_position::INT AS ordinal,
        CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            ELSE lower(data_type) END AS data_type
    FROM information_schema.columns),
cells AS (
    SELECT *, data_type IN ('int', 'bigint', 'double') AS is_number,
        CASE WHEN is_number
            OR (data_type = 'string' AND regexp_full_match(value, ' *{DECIMAL_PATTERN} *'))
            THEN value::DOUBLE END AS x
    FROM ({unpivot_sql}) JOIN typed_columns USING (table_name, column_name))"""


def _null_column_names_sql(columns: list[str]) -> str:
    null_checks = ", ".join(
        f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in columns
    )
    return f"concat_ws(',', {null_checks})"


_COLUMN_STATISTICS = """
    avg(x) AS mean,
    if(count(x) > 1 AND NOT bool_and(isfinite(x)), 'NaN'::DOUBLE,
        stddev_samp(x) FILTER (isfinite(x))) AS stddev,
    min(x) FILTER (is_number) AS min_number, max(x) FILTER (is_number) AS max_number,
    min(value) FILTER (data_type = 'string') AS min_text,
    max(value) FILTER (data_type = 'string') AS max_text"""

PROFILE_TABLE = f"""
WITH {_cells("train_cases", "case_feed", "lineitem")}
SELECT table_name, column_name, ordinal, data_type, count(*) AS n_rows,
    count(*) - count(value) AS n_null, {_COLUMN_STATISTICS}
FROM cells GROUP BY table_name, column_name, ordinal, data_type"""

DESCRIBE_COLUMNS = f"""
WITH {_cells("test_cases")}
SELECT column_name, count(value) AS n_values, {_COLUMN_STATISTICS}
FROM cells WHERE is_number OR data_type = 'string' GROUP BY column_name"""

ROW_COUNT = union_all_sql(
    ["train_cases", "test_cases", "case_feed"],
    lambda table: f"SELECT '{table}' AS table_name, count(*) AS n_rows FROM {table}",
)

NULL_COUNTS = f"""
WITH {_cells("train_cases", "test_cases")}
SELECT table_name, column_name, count(*) - count(value) AS n_null FROM cells GROUP BY ALL"""

FILTER_NULL_ROWS = f"""
SELECT id, {_null_column_names_sql([*FEATURES, "heart_disease"])} AS null_columns,
    len(string_split(null_columns, ','))::INT AS n_null
FROM train_cases WHERE null_columns <> ''"""

NULL_PATTERNS = f"""
SELECT {_null_column_names_sql(FEATURES)} AS null_columns, count(*) AS n_rows,
    count(DISTINCT site_id) AS n_sites, count(*) / (SELECT count(*) FROM case_feed) AS share
FROM case_feed GROUP BY null_columns"""

CHECK_FEATURE_COLUMNS = f"""
WITH {_cells("train_cases", "case_feed")},
kinds AS (
    SELECT *, CASE WHEN data_type = 'string' THEN 'category'
        WHEN is_number OR data_type = 'boolean' THEN 'number' ELSE 'unsupported' END AS kind
    FROM cells WHERE column_name NOT IN ('id', 'heart_disease'))
SELECT table_name, column_name, kind,
    CASE WHEN kind = 'category' THEN count(DISTINCT value) END AS n_distinct,
    if(kind = 'number', count(*) FILTER (value IS NULL OR NOT isfinite(x)), NULL) AS n_missing,
    CASE WHEN kind = 'unsupported' THEN 'unsupported_type'
        WHEN n_distinct > 31 THEN 'too_many_values'
        WHEN n_missing > 0 THEN 'missing_numbers' ELSE 'ok' END AS verdict
FROM kinds GROUP BY table_name, column_name, kind"""

PROFILE_BY_LABEL = f"""
SELECT heart_disease, feature, count(*) AS n_rows, count(*) - count(x) AS n_missing, {STATISTICS}
FROM ({unpivot_numeric_sql("train_cases", "heart_disease")}) GROUP BY heart_disease, feature"""

PROFILE_BY_SITE = f"""
SELECT site_id, feature, count(*) AS n_rows, count(*) - count(raw) AS n_null,
    count(raw) - count(x) AS n_not_finite, {STATISTICS}
FROM ({unpivot_numeric_sql("case_feed", "site_id")}) GROUP BY site_id, feature"""

PROFILE_INCREMENTAL = f"""
WITH events AS (SELECT DISTINCT *, date_trunc('month', arrived_at)::DATE AS arrival FROM case_feed),
months AS (SELECT DISTINCT arrival AS load_month FROM events)
SELECT load_month, feature, count(*) AS n_events, count(*) - count(x) AS n_missing, {STATISTICS}
FROM ({unpivot_numeric_sql("events", "arrival")}) JOIN months ON arrival <= load_month
GROUP BY load_month, feature"""

CATEGORY_LABEL_COUNTS = f"""
WITH {CLASS_LABELS_CTE}
SELECT feature, category, count(*) AS n_rows, count(*) FILTER (y = 1) AS n_positive,
    count(*) FILTER (y = 0) AS n_negative,
    n_positive / nullif(n_positive + n_negative, 0) AS positive_share
FROM ({unpivot_categorical_sql("classified", "y")}) GROUP BY feature, category"""

COMPARE_TRAIN_TEST = f"""
WITH known AS (
    SELECT feature, avg((x IS NULL)::INT) AS missing, {STATISTICS}
    FROM ({unpivot_numeric_sql("train_cases")}) GROUP BY feature)
SELECT feature, missing AS train_missing, avg((x IS NULL)::INT) AS test_missing,
    mean AS train_mean, avg(x) AS test_mean, stddev AS train_stddev, stddev_samp(x) AS test_stddev,
    (avg(x) - mean) / nullif(stddev, 0) AS mean_shift,
    count(*) FILTER (x < min_value OR x > max_value) AS n_outside
FROM known JOIN ({unpivot_numeric_sql("test_cases")}) USING (feature)
GROUP BY feature, missing, mean, stddev"""

SINGLE_FEATURE_AUC = f"""
WITH {CLASS_LABELS_CTE},
numbers AS ({unpivot_numeric_sql("classified", "y")}),
scored AS (SELECT feature, x AS score, y FROM numbers WHERE x IS NOT NULL AND y IS NOT NULL),
{curve_area_ctes("scored", "feature")}
SELECT feature, coalesce(n_positive, 0) AS n_positive, coalesce(n_negative, 0) AS n_negative,
    coalesce(roc_area, 0) AS roc_area
FROM (SELECT DISTINCT feature FROM numbers) LEFT JOIN areas USING (feature)"""
