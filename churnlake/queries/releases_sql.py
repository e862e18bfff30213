"""DuckDB reference SQL for the release evaluation queries."""

MODEL_METRICS_BY_RELEASE = """
WITH judged AS (
    SELECT model_tag, churned, prediction, CASE WHEN p_churn BETWEEN 0 AND 1 THEN p_churn END AS p,
        rank() OVER (PARTITION BY model_tag ORDER BY p NULLS LAST)
            + (count(*) OVER (PARTITION BY model_tag, p) - 1) / 2 AS midrank
    FROM prediction_log WHERE churned IN (0, 1) AND prediction IN (0, 1)
)
SELECT * EXCLUDE (positives) FROM (
    SELECT model_tag, count(*) AS n,
        count(*) FILTER (churned = 1 AND prediction = 1) AS tp, count(*) FILTER (churned = 0 AND prediction = 1) AS fp,
        count(*) FILTER (churned = 0 AND prediction = 0) AS tn, count(*) FILTER (churned = 1 AND prediction = 0) AS fn,
        (tp + tn) / n AS accuracy_score, tp / greatest(tp + fp, 1) AS precision_score,
        tp / greatest(tp + fn, 1) AS recall_score, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score,
        count(p) AS n_scored,
        avg(-ln(greatest(CASE WHEN churned = 1 THEN p ELSE 1 - p END, 1e-15))) FILTER (p IS NOT NULL) AS log_loss,
        count(p) FILTER (churned = 1) AS positives,
        (sum(midrank) FILTER (churned = 1 AND p IS NOT NULL) - positives * (positives + 1) / 2)
            / nullif(positives * (n_scored - positives), 0) AS roc_auc
    FROM judged GROUP BY model_tag
)
"""

CONFUSION_BY_SEGMENT = """
SELECT subscription_type, contract_length, cell // 2 AS churned, cell % 2 AS prediction,
    count(*) FILTER (own_cell = cell) AS n, avg((own_cell = cell)::INTEGER) AS share
FROM (
    SELECT subscription_type, contract_length, 2 * churned + prediction AS own_cell, unnest(range(4)) AS cell
    FROM prediction_log WHERE churned IN (0, 1) AND prediction IN (0, 1)
) GROUP BY ALL
"""

ROC_CURVE_BY_RELEASE = """
SELECT DISTINCT model_tag, p_churn AS threshold,
    (sum(churned) OVER from_top)::BIGINT AS tp, (sum(1 - churned) OVER from_top)::BIGINT AS fp,
    tp / nullif(sum(churned) OVER whole, 0) AS tpr, fp / nullif(sum(1 - churned) OVER whole, 0) AS fpr
FROM prediction_log WHERE churned IN (0, 1) AND p_churn BETWEEN 0 AND 1
WINDOW whole AS (PARTITION BY model_tag), from_top AS (whole ORDER BY p_churn DESC)
"""
