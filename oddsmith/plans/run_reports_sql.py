"""DuckDB SQL defining the expected results of the run report queries."""

from oddsmith.plans.screening_sql import (
    LABELLED_SCORES_CTE,
    SCORES_CTE,
    curve_area_ctes,
)

_AUC_BY_RUN_CTE = f"{LABELLED_SCORES_CTE}, {curve_area_ctes('judged', 'run_id')}"

_MAX_SCORES_CTE = f"""{SCORES_CTE},
best AS (
    SELECT run_id, id, max(score) AS score FROM scores WHERE score BETWEEN 0 AND 1 GROUP BY ALL)"""

EXTRACT_PROBABILITY = (
    "SELECT run_id, id, probability[2] AS heart_disease FROM run_scores"
)

VALIDATE_RUN_OUTPUTS = f"""
WITH {SCORES_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY run_id, id) AS n_copies FROM scores)
SELECT run_id, bool_or(started_at IS NOT NULL) AS is_listed, count(id) AS n_rows,
    count(DISTINCT id) AS n_ids, count(DISTINCT id) FILTER (n_copies > 1) AS n_repeated_ids,
    count(id) FILTER (score IS NULL OR isnan(score)) AS n_no_score,
    count(id) FILTER (NOT isnan(score) AND score NOT BETWEEN 0 AND 1) AS n_out_of_range,
    (SELECT count(DISTINCT id) FROM scores) - count(DISTINCT id) AS n_absent_ids,
    n_rows > 0 AND n_repeated_ids + n_no_score + n_out_of_range = 0 AS is_sound
FROM counted FULL JOIN runs USING (run_id) GROUP BY run_id"""

UPSERT_LATEST_SCORES = f"""
WITH {_MAX_SCORES_CTE}
SELECT id, run_id, score AS probability FROM best JOIN runs USING (run_id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY started_at DESC, run_id DESC) = 1"""

COMPARE_RUNS = f"""
WITH {_MAX_SCORES_CTE}
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS n_shared,
    avg(abs(a.score - b.score)) AS mean_abs_diff, max(abs(a.score - b.score)) AS max_abs_diff,
    count(*) FILTER ((a.score > 0.5) <> (b.score > 0.5)) AS n_flipped,
    CASE WHEN count(DISTINCT a.score) > 1 AND count(DISTINCT b.score) > 1
        THEN corr(a.score, b.score) END AS correlation
FROM best a JOIN best b ON a.id = b.id AND a.run_id < b.run_id GROUP BY run_a, run_b"""

BLEND_RUNS = f"""
WITH {_MAX_SCORES_CTE},
ranked AS (
    SELECT id, score,
        (rank() OVER (PARTITION BY run_id ORDER BY score) - 1
            + count(*) OVER (PARTITION BY run_id, score) / 2)
        / count(*) OVER (PARTITION BY run_id) AS share
    FROM best)
SELECT id, count(*) AS n_runs, avg(score) AS mean_score, avg(share) AS mean_rank
FROM ranked GROUP BY id"""

TOP_RISK_CASES = f"""
WITH {SCORES_CTE},
placed AS (
    SELECT run_id, site_id, id, max(score) AS probability,
        row_number() OVER (PARTITION BY run_id, site_id ORDER BY max(score) DESC, id)::INT AS place
    FROM scores WHERE score BETWEEN 0 AND 1 GROUP BY run_id, site_id, id)
SELECT run_id, site_id, place, id, probability, site_name
FROM placed LEFT JOIN sites USING (site_id) WHERE place <= 10"""

AUC_ROC = (
    f"WITH {_AUC_BY_RUN_CTE} SELECT run_id, n_positive, n_negative, roc_area FROM areas"
)

AUC_PR = f"WITH {_AUC_BY_RUN_CTE} SELECT run_id, n_rows, n_positive, pr_area FROM areas"

AUC_BY_SITE = f"""
WITH {LABELLED_SCORES_CTE}, {curve_area_ctes("judged", "run_id, site_id")}
SELECT run_id, site_id, site_kind, n_positive, n_negative, roc_area, pr_area
FROM areas LEFT JOIN sites USING (site_id)"""

METRIC_CURVES = f"""
WITH {_AUC_BY_RUN_CTE}
SELECT run_id, score AS threshold, tp, fp, tp / nullif(n_positive, 0) AS tp_rate,
    fp / nullif(n_negative, 0) AS fp_rate, ppv
FROM segments"""

CONFUSION_COUNTS = f"""
WITH {LABELLED_SCORES_CTE}
SELECT run_id,
    count(*) FILTER (score > 0.5 AND y = 1) AS tp, count(*) FILTER (score > 0.5 AND y = 0) AS fp,
    count(*) FILTER (score <= 0.5 AND y = 0) AS tn, count(*) FILTER (score <= 0.5 AND y = 1) AS fn,
    (tp + tn) / count(*) AS accuracy, tp / nullif(tp + fp, 0) AS ppv,
    tp / nullif(tp + fn, 0) AS recall, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM judged GROUP BY run_id"""

CALIBRATION_TABLE = f"""
WITH {LABELLED_SCORES_CTE}
SELECT run_id, least(floor(10 * score), 9)::INT AS band, count(*) AS n_rows,
    sum(y)::BIGINT AS n_positive, avg(score) AS mean_score, sum(y) / count(*) AS positive_share,
    avg((score - y) ** 2) AS brier
FROM judged GROUP BY run_id, band"""

BEST_THRESHOLD = f"""
WITH {_AUC_BY_RUN_CTE}
SELECT run_id, score AS threshold, tp, fp, n_positive - tp AS fn, 2 * tp / (2 * tp + fp + fn) AS f1
FROM points QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, score DESC) = 1"""

RUN_SCORECARD = f"""
WITH {_AUC_BY_RUN_CTE},
cut_offs AS (
    SELECT run_id, max([2 * tp / (tp + fp + n_positive), score]) AS best FROM points GROUP BY ALL),
hits AS (SELECT run_id, avg(((score > 0.5) = (y = 1))::INT) AS accuracy FROM judged GROUP BY ALL)
SELECT run_id, n_positive, n_negative, roc_area, pr_area, accuracy,
    best[2] AS best_threshold, best[1] AS best_f1
FROM areas JOIN hits USING (run_id) JOIN cut_offs USING (run_id)"""
