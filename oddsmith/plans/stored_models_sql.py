"""DuckDB SQL defining the expected results of the stored model queries."""

from oddsmith.plans.screening_sql import (
    DIAGNOSED_CASES_CTE,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
    curve_area_ctes,
    tree_traversal_ctes,
)

BATCH_SCORE = f"""
WITH RECURSIVE {tree_traversal_ctes("test_cases", "id")}
SELECT names.model_name, id, margin, probability, prediction
FROM (SELECT DISTINCT model_name FROM model_nodes) names CROSS JOIN test_cases
LEFT JOIN margins ON key = id AND margins.model_name = names.model_name"""

SCORE_WITHOUT_PYTHON = BATCH_SCORE

MODEL_AS_PIPELINE = BATCH_SCORE

MODEL_AS_SQL = f"""
WITH RECURSIVE exams AS (SELECT DISTINCT ON (event_id) * FROM case_feed),
{tree_traversal_ctes("exams", "event_id")}
SELECT names.model_name, event_id, margin,
    CASE WHEN margin IS NOT NULL THEN [1 / (1 + exp(2 * margin)), margins.probability] END
        AS probability,
    margins.probability AS heart_disease
FROM (SELECT DISTINCT model_name FROM model_nodes) names CROSS JOIN exams
LEFT JOIN margins ON key = event_id AND margins.model_name = names.model_name"""

PROJECT_RESULT = f"""
WITH RECURSIVE {tree_traversal_ctes("test_cases", "id", "model_name = 'live'")}
SELECT id, probability AS heart_disease FROM test_cases LEFT JOIN margins ON key = id"""

EVALUATE_STORED_MODELS = f"""
WITH RECURSIVE {DIAGNOSED_CASES_CTE},
{tree_traversal_ctes("diagnosed", "id")},
scored AS (
    SELECT model_name, date_trunc('month', measured_at)::DATE AS exam_month, margin AS score,
        (heart_disease = 'yes')::INT AS y
    FROM diagnosed JOIN margins ON key = id),
{curve_area_ctes("scored", "model_name, exam_month")}
SELECT model_name, exam_month, n_rows AS n_cases, n_positive, roc_area,
    avg(ln(1 + exp(-2 * (2 * y - 1) * score))) AS log_loss
FROM scored JOIN areas USING (model_name, exam_month) GROUP BY ALL"""

_FEATURE_VALUES_SQL = " UNION ALL BY NAME ".join(
    [
        f"SELECT id, '{name}' AS feature, {name}::DOUBLE AS number_value FROM cases"
        for name in NUMERIC_FEATURES
    ]
    + [
        f"SELECT id, '{name}' AS feature, {name} AS category FROM cases"
        for name in TEXT_FEATURES
    ]
)

RESIDUAL_PROFILE = f"""
WITH RECURSIVE cases AS (FROM train_cases WHERE heart_disease IN ('yes', 'no')),
{tree_traversal_ctes("cases", "id", "model_name = 'live'")},
signs AS (SELECT id, if(heart_disease = 'yes', 1, -1) AS y FROM cases)
SELECT feature, number_value, category, count(*) AS n_rows, count(*) FILTER (y = 1) AS n_positive,
    sum(probability) AS n_expected, avg(4 * y / (1 + exp(2 * y * margin))) AS mean_residual
FROM ({_FEATURE_VALUES_SQL}) JOIN signs USING (id) JOIN margins ON key = id GROUP BY ALL"""

STAGED_LOSS = f"""
WITH RECURSIVE labelled AS (FROM train_cases WHERE heart_disease IN ('yes', 'no')),
{tree_traversal_ctes("labelled", "id")},
staged AS (
    SELECT model_name, tree_no, if(heart_disease = 'yes', 1, -1) AS y,
        sum(node_value) OVER (PARTITION BY key, model_name ORDER BY tree_no) AS margin
    FROM stops JOIN labelled ON id = key)
SELECT model_name, tree_no, count(y) AS n_rows, avg(ln(1 + exp(-2 * y * margin))) AS log_loss,
    count(*) FILTER ((margin > 0) <> (y = 1)) AS n_wrong
FROM (SELECT DISTINCT model_name, tree_no FROM model_nodes)
LEFT JOIN staged USING (model_name, tree_no)
GROUP BY model_name, tree_no"""
