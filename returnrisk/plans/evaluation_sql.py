"""DuckDB reference queries for the evaluation jobs."""

from returnrisk.plans.shared_sql import (
    MODEL_DATA_CTE,
    FRAUD_CLASS_METRICS,
    LINES_CTES,
    SCORES_CTES,
    is_probability,
    grouped_metrics_sql,
    confusion_counts_sql,
)

_SCORES_BY_STEP = "(SELECT *, unnest(range(101))::INT AS step FROM judged)"
_STEP_OUTCOMES = confusion_counts_sql("score >= step * 0.01::DOUBLE")

LOGGED_MODEL_COMPARISON = f"""
WITH {SCORES_CTES}
SELECT *, row_number() OVER (ORDER BY f1 DESC, model <> 'incumbent', model) = 1 AS is_best
FROM (SELECT model, row_count, accuracy, {FRAUD_CLASS_METRICS}, roc_auc
      FROM {grouped_metrics_sql("judged", "model")})"""

CONFUSION_MATRICES = f"""
WITH {SCORES_CTES}
SELECT model, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
       unnest([tn, fp, fn, tp]) AS row_count
FROM (SELECT model, {confusion_counts_sql()} FROM judged GROUP BY 1)"""

ROC_CURVES = f"""
WITH {SCORES_CTES},
rises AS (
    SELECT model, score, sum(return_fraud) AS frauds, sum(1 - return_fraud) AS others
    FROM judged GROUP BY ALL
),
points AS (
    SELECT model, score AS threshold,
           sum("others") OVER falling / nullif(sum("others") OVER (PARTITION BY model), 0) AS fpr,
           sum(frauds) OVER falling / nullif(sum(frauds) OVER (PARTITION BY model), 0) AS tpr
    FROM rises WINDOW falling AS (PARTITION BY model ORDER BY score DESC)
    QUALIFY row_number() OVER falling = 1 OR frauds IS DISTINCT FROM lead(frauds) OVER falling
        OR "others" IS DISTINCT FROM lead("others") OVER falling
)
SELECT model, row_number() OVER (PARTITION BY model ORDER BY threshold DESC) AS point_no,
       threshold, fpr, tpr
FROM points
UNION ALL SELECT model, 0, NULL, max(fpr) * 0, max(tpr) * 0 FROM points GROUP BY 1"""

THRESHOLD_SWEEP = f"""
WITH {SCORES_CTES}
SELECT model, step, step * 0.01::DOUBLE AS threshold, tp + fp AS flagged_count,
       {FRAUD_CLASS_METRICS}
FROM (SELECT model, step, {_STEP_OUTCOMES} FROM {_SCORES_BY_STEP} GROUP BY 1, 2)"""

COST_BENEFIT = f"""
WITH {SCORES_CTES},
priced AS (
    SELECT model, tp, fp, fn,
           if(tp > 0, floor(110 * tp / (tp + fn) + 0.5), 0)::BIGINT AS frauds_caught,
           if(tp > 0, floor(frauds_caught * fp / tp + 0.5), 0)::BIGINT AS false_alarms,
           150 * frauds_caught - 50 * false_alarms AS net_saving
    FROM (SELECT model, {confusion_counts_sql()} FROM judged GROUP BY 1)
),
today AS (SELECT net_saving FROM priced WHERE model = 'incumbent' AND net_saving > 0)
SELECT *, 100 * (net_saving - (FROM today)) / (FROM today) AS gain_percent FROM priced"""

BEST_THRESHOLD_BY_RETAILER = f"""
WITH {SCORES_CTES}
SELECT retailer_id, model, step AS best_step, tp, fp, 150 * tp - 50 * fp AS net_saving,
       max(net_saving) FILTER (step = 50) OVER (PARTITION BY retailer_id, model) AS default_saving
FROM (SELECT retailer_id, model, step, {_STEP_OUTCOMES} FROM {_SCORES_BY_STEP} GROUP BY 1, 2, 3)
QUALIFY row_number() OVER (
    PARTITION BY retailer_id, model ORDER BY net_saving DESC, step DESC) = 1"""

INCUMBENT_METRICS_BY_RETAILER = f"""
WITH {SCORES_CTES}
SELECT retailer_id, tp, fp, fn, tn, accuracy, {FRAUD_CLASS_METRICS}, roc_auc
FROM {grouped_metrics_sql("(FROM judged WHERE model = 'incumbent')", "retailer_id")}"""

MONTHLY_MODEL_METRICS = f"""
WITH {SCORES_CTES}, {LINES_CTES},
dated AS (
    SELECT judged.*, date_trunc('month', return_time)::DATE AS month_start
    FROM judged JOIN returned USING (retailer_id, transaction_id, item_id)
)
SELECT model, month_start, row_count, fraud_count, tp + fp AS flagged_count,
       {FRAUD_CLASS_METRICS}, roc_auc
FROM {grouped_metrics_sql("dated", "model, month_start")}"""

MODEL_DISAGREEMENTS = f"""
WITH {SCORES_CTES}
SELECT model_name, retailer_id, transaction_id, item_id, score, model_pred, return_fraud,
       if(score >= 0.5, 'newly_flagged', 'newly_cleared') AS direction,
       CASE return_fraud WHEN (score >= 0.5)::INT THEN 'fixed'
            WHEN (model_pred >= 0.5)::INT THEN 'broken' ELSE 'undecided' END AS outcome
FROM latest JOIN model_data USING (retailer_id, transaction_id, item_id)
WHERE {is_probability("model_pred")} AND (score >= 0.5) <> (model_pred >= 0.5)"""

PREDICTION_OVERVIEW = f"""
WITH {SCORES_CTES}
SELECT model, count(*) AS scored_returns, count(*) FILTER (score >= 0.5) AS predicted_frauds,
       100 * predicted_frauds / scored_returns AS fraud_percent, avg(score) AS mean_probability
FROM scores GROUP BY 1"""

SCORE_HISTOGRAM = f"""
WITH {SCORES_CTES}
SELECT model, bin_no, bin_no / 50 AS bin_low, (bin_no + 1) / 50 AS bin_high,
       count(*) FILTER (least(floor(score * 50), 49) = bin_no) AS row_count
FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM scores) GROUP BY 1, 2"""

HIGH_RISK_RETURNS = f"""
WITH {MODEL_DATA_CTE}
SELECT retailer_id, transaction_id, item_id,
       row_number() OVER (ORDER BY model_pred DESC, retailer_id, transaction_id, item_id)
           AS review_rank,
       return_fraud, model_pred AS fraud_probability, 1 AS fraud_prediction,
       return_rate, num_pur, num_ret, amt_ret, amount
FROM entries WHERE model_pred >= 0.5"""
