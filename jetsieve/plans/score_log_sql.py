"""DuckDB reference queries over the input tables, used by the tests to verify the score log jobs."""

VALID_SCORES_CTE = """
scores AS (
    SELECT DISTINCT *, (logit > 0.5)::INT AS prediction,
        if(logit > 100, logit, ln(1 + exp(least(logit, 100)))) - label * logit AS loss
    FROM score_log WHERE label IN (0, 1) AND isfinite(logit)
)"""

CONFUSION_MATRIX_SQL = f"""
WITH {VALID_SCORES_CTE},
cells AS (SELECT DISTINCT run_name, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction FROM scores)
SELECT cells.*, count(score_id) AS n FROM cells LEFT JOIN scores USING (run_name, label, prediction) GROUP BY ALL
"""

BINARY_METRICS_SQL = f"""
WITH {VALID_SCORES_CTE},
predicted AS (
    SELECT *, logit > threshold::DOUBLE AS says_yes FROM (SELECT *, unnest(['0', '0.5']) AS threshold FROM scores)
)
SELECT run_name, threshold, count(*) AS n,
    count(*) FILTER (label = 1 AND says_yes) AS tp, count(*) FILTER (label = 0 AND says_yes) AS fp,
    count(*) FILTER (label = 1 AND NOT says_yes) AS fn, count(*) FILTER (label = 0 AND NOT says_yes) AS tn,
    (tp + tn) / n AS accuracy, tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
    CASE WHEN tp > 0 THEN 2 * "precision" * recall / ("precision" + recall) END AS f1
FROM predicted GROUP BY run_name, threshold
"""

LOSS_CURVES_SQL = f"""
WITH {VALID_SCORES_CTE},
curves AS (
    SELECT run_name, epoch_no, count(*) AS n, avg(loss) AS log_loss, avg((prediction = label)::INT) AS accuracy
    FROM scores GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY run_name ORDER BY log_loss, epoch_no) = 1 AS is_best FROM curves
"""

ERRORS_BY_AIRLINE_SQL = f"""
WITH {VALID_SCORES_CTE}
SELECT run_name, airline, count(*) AS n, count(*) FILTER (prediction > label) AS false_yes,
    count(*) FILTER (prediction < label) AS false_no, (false_yes + false_no) / n AS error_rate
FROM scores LEFT JOIN review_texts USING (review_id) GROUP BY run_name, airline
"""

BEST_THRESHOLDS_SQL = f"""
WITH {VALID_SCORES_CTE},
candidates AS (
    SELECT DISTINCT run_name, logit AS threshold,
        count(*) FILTER (label = 1) OVER run - count(*) FILTER (label = 1) OVER up_to AS tp,
        count(*) FILTER (label = 0) OVER run - count(*) FILTER (label = 0) OVER up_to AS fp,
        count(*) FILTER (label = 1) OVER up_to AS fn
    FROM scores WINDOW run AS (PARTITION BY run_name), up_to AS (PARTITION BY run_name ORDER BY logit)
)
SELECT *, if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
FROM candidates QUALIFY row_number() OVER (PARTITION BY run_name ORDER BY f1 DESC, threshold) = 1
"""
