"""DuckDB reference queries that compute the incremental jobs' final results from the full input."""

from returnrisk.plans.shared_sql import (
    FRAUD_CLASS_METRICS,
    HISTORY_CTES,
    LINES_CTES,
    SAME_CUSTOMER,
    SCORES_CTES,
    IN_PRIOR_YEAR,
    is_probability,
    confusion_counts_sql,
)

CLEAN_LINES = f"WITH {LINES_CTES} SELECT * FROM lines"

DAILY_ACTIVITY = f"""
WITH {LINES_CTES}
SELECT retailer_id, transaction_time::DATE AS activity_date,
       count(*) FILTER (sale = 'Y') AS purchase_lines, count(*) FILTER (sale = 'N') AS return_lines,
       coalesce(sum(abs(amount)) FILTER (sale = 'Y'), 0) AS purchased,
       coalesce(sum(abs(amount)) FILTER (sale = 'N'), 0) AS refunded,
       count(*) FILTER (loaded_at > transaction_time + INTERVAL 24 HOUR) AS late_lines
FROM lines GROUP BY 1, 2"""

VOIDS = f"""
WITH {LINES_CTES}
SELECT retailer_id, transaction_id, item_id, orig_transaction_id, return_time, purchase_time,
       (epoch_us(return_time) - epoch_us(purchase_time)) / 1e6 AS gap_seconds
FROM returned WHERE is_void"""

CUSTOMER_PROFILES = f"""
WITH {LINES_CTES}
SELECT retailer_id, customer_id, last_return_time, count(*) AS num_ret,
       count(*) FILTER (NOT is_void) AS num_true_ret, coalesce(sum(abs(amount)), 0) AS amt_ret
FROM (SELECT *, max(return_time) OVER (PARTITION BY retailer_id, customer_id) AS last_return_time
      FROM returned WHERE customer_id IS NOT NULL)
WHERE return_time >= last_return_time - INTERVAL 365 DAY GROUP BY 1, 2, 3"""

COUNTS_ON_ARRIVAL = f"""
WITH {LINES_CTES},
known AS (
    SELECT r.retailer_id, r.transaction_id, r.item_id
    FROM returned r JOIN returned p
        ON {SAME_CUSTOMER} AND {IN_PRIOR_YEAR} AND p.loaded_at <= r.loaded_at
    LEFT JOIN (SELECT DISTINCT retailer_id, transaction_id, transaction_time, loaded_at
               FROM lines WHERE sale = 'Y') bought
        ON bought.retailer_id = p.retailer_id AND bought.transaction_id = p.orig_transaction_id
        AND bought.loaded_at <= r.loaded_at
    GROUP BY 1, 2, 3, p.transaction_id, p.item_id, p.return_time
    HAVING coalesce(p.return_time >= min(bought.transaction_time) + INTERVAL 300 SECOND, true)
)
SELECT retailer_id, transaction_id, item_id, loaded_at, count(known.item_id) AS num_true_ret
FROM returned LEFT JOIN known USING (retailer_id, transaction_id, item_id) GROUP BY 1, 2, 3, 4"""

REVIEW_QUEUE = f"""
WITH {SCORES_CTES}
SELECT model_name, retailer_id, transaction_id, item_id, score_id, score, scored_at
FROM latest WHERE score >= 0.5"""

DAILY_MODEL_METRICS = f"""
SELECT *, {FRAUD_CLASS_METRICS}
FROM (
    SELECT model_name, scored_at::DATE AS score_date, {confusion_counts_sql()}
    FROM (SELECT DISTINCT * FROM score_log)
    JOIN model_data USING (retailer_id, transaction_id, item_id)
    WHERE {is_probability("score")} AND return_fraud IN (0, 1) GROUP BY 1, 2)"""

_STORED_HISTORY = f"""
WITH {HISTORY_CTES}
SELECT retailer_id, transaction_id, item_id, num_true_ret,
       days_since_oldest_return AS days_since_last_return
FROM history"""

REFRESHED_FEATURES = f"""
WITH first_load AS (
    SELECT * FROM transaction_lines
    WHERE loaded_at < (SELECT max(loaded_at) FROM transaction_lines) - INTERVAL 90 DAY
),
earlier AS ({_STORED_HISTORY.replace("transaction_lines", "first_load")}),
later AS ({_STORED_HISTORY})
SELECT later.*,
       CASE WHEN earlier.num_true_ret IS NULL THEN 'inserted'
            WHEN earlier.num_true_ret <> later.num_true_ret
              OR earlier.days_since_last_return IS DISTINCT FROM later.days_since_last_return
            THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM later LEFT JOIN earlier USING (retailer_id, transaction_id, item_id)"""
