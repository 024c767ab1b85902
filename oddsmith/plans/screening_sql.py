"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from oddsmith.plans.screening import FEATURE_TYPES

FEATURES = list(FEATURE_TYPES)
TEXT_FEATURES = [name for name, dtype in FEATURE_TYPES.items() if dtype == "string"]
NUMERIC_FEATURES = [name for name in FEATURES if name not in TEXT_FEATURES]

IS_COMPLETE = " AND ".join(
    f"coalesce(isfinite({name}::DOUBLE), false)" for name in NUMERIC_FEATURES
)

STATISTICS = (
    "avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value, max(x) AS max_value"
)

CLASS_LABELS_CTE = """
labels AS (
    SELECT heart_disease AS label,
        row_number() OVER (ORDER BY count(*) DESC, heart_disease) AS place
    FROM train_cases WHERE heart_disease IS NOT NULL GROUP BY heart_disease),
classified AS (
    SELECT train_cases.*, place - 1 AS y
    FROM train_cases LEFT JOIN labels ON label = heart_disease AND place <= 2)"""

LATEST_EXAMS_CTE = """
latest_exams AS (
    SELECT * FROM case_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY measured_at DESC, event_id DESC) = 1)"""

DIAGNOSED_CASES_CTE = f"""{LATEST_EXAMS_CTE},
last_reports AS (
    SELECT id, heart_disease FROM outcomes WHERE heart_disease IN ('yes', 'no')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY reported_at DESC, report_id DESC) = 1),
diagnosed AS (SELECT * FROM latest_exams JOIN last_reports USING (id))"""

SCORES_CTE = "scores AS (SELECT *, probability[2] AS score FROM run_scores)"

LABELLED_SCORES_CTE = f"""{SCORES_CTE},
judged AS (
    SELECT run_id, site_id, score, outcome AS y FROM scores
    WHERE score BETWEEN 0 AND 1 AND outcome IN (0, 1))"""

# Split each non-empty line of the uploads into fields and map data fields to their header names.
CSV_FIELDS_CTE = r"""
numbered_lines AS (
    SELECT file_id, folder, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, string_split_regex(csv_text, '\r?\n') AS lines FROM csv_files)),
split_lines AS (
    SELECT *, regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1) AS parts
    FROM numbered_lines WHERE line <> ''),
headers AS (
    SELECT DISTINCT folder, unnest(parts) AS column_name, generate_subscripts(parts, 1) AS ordinal
    FROM split_lines WHERE line_no = 1),
fields AS (
    SELECT folder, file_id, line_no, column_name, ordinal,
        nullif(trim(parts[ordinal], '"'), '') AS field
    FROM split_lines JOIN headers USING (folder) WHERE line_no > 1)"""

DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": f"{DECIMAL_PATTERN}|NaN",
    "boolean": "(?i)true|false",
    "string": "(?s).*",
}


def union_all_sql(names: Iterable[str], build_query: Callable[[str], str]) -> str:
    """Build one query per name and combine them with ``UNION ALL``."""
    return " UNION ALL ".join(f"({build_query(name)})" for name in names)


def unpivot_numeric_sql(table: str, id_columns: str = "1 AS one") -> str:
    """Build SQL that unpivots numeric features to ``feature``, ``raw`` and ``x``.

    ``x`` is the raw value if it is finite, and null otherwise.
    """
    return union_all_sql(
        NUMERIC_FEATURES,
        lambda name: f"""SELECT {id_columns}, '{name}' AS feature, {name}::DOUBLE AS raw,
            CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END AS x FROM {table}""",
    )


def unpivot_categorical_sql(
    table: str, id_columns: str = "1 AS one", names: Iterable[str] = TEXT_FEATURES
) -> str:
    """Build SQL that unpivots categorical features to ``feature`` and ``category``."""
    return union_all_sql(
        names,
        lambda name: f"SELECT {id_columns}, '{name}' AS feature, {name} AS category FROM {table}",
    )


def typed_lines_sql(folder: str, column_types: dict[str, str]) -> str:
    """Build SQL that parses a folder's CSV data lines into typed columns.

    ``n_misfit`` counts the fields in each line that fail to cast. Requires ``CSV_FIELDS_CTE``.
    """
    raw_columns = ", ".join(
        f"max(field) FILTER (column_name = '{name}') AS \"{name}\""
        for name in column_types
    )
    cast_exprs = {
        name: f"""CASE WHEN regexp_full_match("{name}", '{_TYPE_PATTERNS[dtype]}')
            THEN try_cast("{name}" AS {dtype}) END"""
        for name, dtype in column_types.items()
    }
    typed_columns = ", ".join(
        f'{expr} AS "{name}"' for name, expr in cast_exprs.items()
    )
    cast_failure_count = " + ".join(
        f'("{name}" IS NOT NULL AND {expr} IS NULL)::INT'
        for name, expr in cast_exprs.items()
    )
    return f"""
        SELECT file_id, line_no, {typed_columns}, {cast_failure_count} AS n_misfit
        FROM (
            SELECT file_id, line_no, {raw_columns} FROM fields WHERE folder = '{folder}' GROUP BY ALL)"""


def tree_traversal_ctes(table: str, key_column: str, model_filter: str = "true") -> str:
    """Build recursive CTEs that score each case whose numeric features are all finite.

    ``stops`` holds the final ``node_value`` per case and tree; ``margins`` sums them per case
    and model.
    """
    numeric_branches = " ".join(
        f"WHEN '{name}' THEN c.{name}::DOUBLE" for name in NUMERIC_FEATURES
    )
    categorical_branches = " ".join(
        f"WHEN '{name}' THEN c.{name}" for name in TEXT_FEATURES
    )
    return f"""
walk AS (
    SELECT {key_column} AS key, n.* FROM {table}, model_nodes n
    WHERE node_no = 1 AND {model_filter} AND {IS_COMPLETE}
    UNION ALL
    SELECT step.key, n.* FROM (
        SELECT key, model_name, tree_no, 2 * node_no + CASE
            WHEN CASE feature {numeric_branches} END <= threshold THEN 0
            WHEN list_contains(left_values, CASE feature {categorical_branches} END) THEN 0 ELSE 1 END AS node_no
        FROM walk JOIN {table} c ON c.{key_column} = key WHERE feature IS NOT NULL) step
    JOIN model_nodes n USING (model_name, tree_no, node_no)),
stops AS (
    SELECT key, model_name, tree_no, arg_max(node_value, node_no) AS node_value
    FROM walk GROUP BY ALL),
margins AS (
    SELECT key, model_name, sum(node_value) AS margin,
        1 / (1 + exp(-2 * sum(node_value))) AS probability,
        (sum(node_value) > 0)::DOUBLE AS prediction
    FROM stops GROUP BY key, model_name)"""


def curve_area_ctes(table: str, group_keys: str) -> str:
    """Build CTEs for the ROC and PR curves (``points``, ``segments``) and their AUCs (``areas``).

    The table must have a ``score`` column and a 0/1 label column ``y``.
    """
    return f"""
points AS (
    SELECT {group_keys}, score, sum(y) AS positives, sum(1 - y) AS negatives,
        (sum(sum(y)) OVER down)::BIGINT AS tp, (sum(sum(1 - y)) OVER down)::BIGINT AS fp,
        (sum(sum(y)) OVER whole)::BIGINT AS n_positive,
        (sum(sum(1 - y)) OVER whole)::BIGINT AS n_negative
    FROM {table} GROUP BY {group_keys}, score
    WINDOW down AS (PARTITION BY {group_keys} ORDER BY score DESC), whole AS (PARTITION BY {group_keys})),
segments AS (
    SELECT *, tp / (tp + fp) AS ppv,
        coalesce(lag(tp / (tp + fp)) OVER down, tp / (tp + fp)) AS previous_ppv,
        coalesce(lag(tp) OVER down, 0) AS previous_tp
    FROM points WINDOW down AS (PARTITION BY {group_keys} ORDER BY score DESC)),
areas AS (
    SELECT {group_keys}, n_positive, n_negative, n_positive + n_negative AS n_rows,
        CASE WHEN n_positive = 0 THEN 0 WHEN n_negative = 0 THEN 1
            ELSE sum(negatives * (tp + previous_tp) / 2) / n_positive / n_negative END AS roc_area,
        CASE WHEN n_positive = 0 THEN 0
            ELSE sum(positives * (ppv + previous_ppv) / 2) / n_positive END AS pr_area
    FROM segments GROUP BY {group_keys}, n_positive, n_negative)"""
