"""DuckDB SQL equivalents of the encoding queries."""

from oddsmith.plans.screening_sql import (
    CLASS_LABELS_CTE,
    DIAGNOSED_CASES_CTE,
    FEATURES,
    IS_COMPLETE,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
    union_all_sql,
    unpivot_categorical_sql,
)


def _codes_cte(table: str, columns: list[str]) -> str:
    return f"""
codes AS (
    SELECT feature, category, count(*) AS n_rows,
        row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1 AS code
    FROM ({unpivot_categorical_sql(table, names=columns)}) WHERE category IS NOT NULL GROUP BY feature, category)"""


def _extra_code_sql(name: str) -> str:
    return f"(SELECT count(*) FROM codes WHERE feature = '{name}')"


def _code_lookup_sql(name: str) -> str:
    lookup_sql = (
        f"(SELECT code FROM codes WHERE feature = '{name}' AND category = {name})"
    )
    return f"coalesce({lookup_sql}, {_extra_code_sql(name)})::DOUBLE"


_TRAINING_CODES_CTE = _codes_cte("train_cases", [*TEXT_FEATURES, "heart_disease"])
_FEATURE_SLOTS = ", ".join(
    _code_lookup_sql(name) if name in TEXT_FEATURES else f"{name}::DOUBLE"
    for name in FEATURES
)
_FEATURE_VECTOR = f"CASE WHEN {IS_COMPLETE} THEN [{_FEATURE_SLOTS}] END"
_FOLD = "((id % 5 + 5) % 5)::INT"

SELECT_FEATURES = union_all_sql(
    FEATURES,
    lambda name: f"""SELECT {FEATURES.index(name)} AS slot, '{name}' AS column_name,
        '{"category" if name in TEXT_FEATURES else "number"}' AS kind,
        CASE WHEN kind = 'category' THEN count(DISTINCT {name}) + 1 END AS n_codes
        FROM train_cases""",
)

RESOLVE_LABEL = f"""
WITH {_TRAINING_CODES_CTE}
SELECT *, heart_disease IS NOT NULL AND label IN (0, 1) AS is_class
FROM (SELECT id, heart_disease, {_code_lookup_sql("heart_disease")} AS label FROM train_cases)"""

INDEX_STRINGS = f"""
WITH {_TRAINING_CODES_CTE}
SELECT feature AS column_name, category, n_rows, code FROM codes"""

INDEX_UNSEEN = f"""
WITH {_TRAINING_CODES_CTE}
SELECT id, {", ".join(f"{_code_lookup_sql(name)} AS {name}_indexed" for name in TEXT_FEATURES)} FROM test_cases"""

INDEX_FREE_TEXT = f"""
WITH {_codes_cte("case_feed", ["note"])}
SELECT event_id, {_code_lookup_sql("note")} AS note_indexed FROM case_feed"""

ASSEMBLE_FEATURES = f"""
WITH {_TRAINING_CODES_CTE}
SELECT id, {_FEATURE_VECTOR} AS features, {_code_lookup_sql("heart_disease")} AS label FROM train_cases"""

PREPROCESS_REPLAY = f"""
WITH {_TRAINING_CODES_CTE}
SELECT event_id, {_FEATURE_VECTOR} AS features,
    {" + ".join(f"({_code_lookup_sql(name)} = {_extra_code_sql(name)})::INT" for name in TEXT_FEATURES)} AS n_extra
FROM case_feed"""

UNSEEN_CATEGORY_REPORT = f"""
WITH {_TRAINING_CODES_CTE},
tested AS ({unpivot_categorical_sql("test_cases")}),
unseen AS (
    SELECT feature, category, count(*) AS n FROM tested ANTI JOIN codes USING (feature, category)
    WHERE category IS NOT NULL GROUP BY ALL)
SELECT feature, (SELECT count(*) FROM codes WHERE feature = t.feature) AS n_known, n_null,
    coalesce(n_unseen, 0)::BIGINT AS n_unseen, coalesce(n_unseen_values, 0) AS n_unseen_values,
    (n_null + coalesce(n_unseen, 0)) / n_all AS extra_share, top_unseen
FROM (
    SELECT feature, count(*) AS n_all, count(*) - count(category) AS n_null
    FROM tested GROUP BY feature) t
LEFT JOIN (
    SELECT feature, sum(n) AS n_unseen, count(*) AS n_unseen_values,
        first(category ORDER BY n DESC, category) AS top_unseen
    FROM unseen GROUP BY feature) USING (feature)"""

FOLD_DICTIONARIES = f"""
WITH counts AS (
    SELECT fold::INT AS fold, feature, category, count(*) FILTER (own_fold <> fold) AS n_train,
        count(*) FILTER (own_fold = fold) AS n_held_out
    FROM ({unpivot_categorical_sql("train_cases", f"{_FOLD} AS own_fold")}), range(5) folds(fold)
    WHERE category IS NOT NULL GROUP BY ALL)
SELECT *, if(n_train > 0,
    row_number() OVER (PARTITION BY fold, feature ORDER BY n_train DESC, category) - 1,
    count(*) FILTER (n_train > 0) OVER (PARTITION BY fold, feature)) AS code
FROM counts"""

FOLD_BALANCE = f"""
WITH {CLASS_LABELS_CTE},
sizes AS (
    SELECT {_FOLD} AS fold, count(*) AS n_rows,
        count(*) FILTER (y IS NOT NULL AND {IS_COMPLETE}) AS n_usable,
        count(*) FILTER (y = 1 AND {IS_COMPLETE}) AS n_positive
    FROM classified GROUP BY fold),
own_positives AS (
    SELECT fold, heart_disease AS own_positive FROM sizes JOIN train_cases ON {_FOLD} <> fold
    WHERE heart_disease IS NOT NULL GROUP BY fold, heart_disease
    QUALIFY row_number() OVER (PARTITION BY fold ORDER BY count(*) DESC, heart_disease) = 2)
SELECT sizes.*, n_positive / nullif(n_usable, 0) AS positive_share, own_positive,
    coalesce(own_positive = (SELECT label FROM labels WHERE place = 2), false) AS agrees
FROM sizes LEFT JOIN own_positives USING (fold)"""

STAGE_TABLE = "SELECT * FROM train_cases"

_NUMERIC_REJECTION_CASES = " ".join(
    f"""WHEN {name} IS NULL THEN ['null_number', '{name}']
        WHEN isnan({name}::DOUBLE) THEN ['nan_number', '{name}']
        WHEN isinf({name}::DOUBLE) THEN ['infinite_number', '{name}']"""
    for name in NUMERIC_FEATURES
)

QUARANTINE_TRAINING_ROWS = f"""
WITH {CLASS_LABELS_CTE}
SELECT id, fault[1] AS reason, fault[2] AS column_name
FROM (
    SELECT id, CASE WHEN heart_disease IS NULL THEN ['null_label', 'heart_disease']
        WHEN y IS NULL THEN ['other_label', 'heart_disease'] {_NUMERIC_REJECTION_CASES} END AS fault
    FROM classified)
WHERE fault IS NOT NULL"""

MERGE_TRAINING_TABLE = f"""
WITH {DIAGNOSED_CASES_CTE}
SELECT id, if(id IN (SELECT id FROM train_cases), 'updated', 'inserted') AS origin,
    {", ".join(FEATURES)}, heart_disease
FROM diagnosed
UNION ALL
SELECT id, 'kept', {", ".join(FEATURES)}, heart_disease
FROM train_cases ANTI JOIN diagnosed USING (id)"""
