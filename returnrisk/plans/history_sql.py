"""DuckDB reference queries for the history jobs."""

from returnrisk.plans.shared_sql import (
    HISTORY_CTES,
    LINES_CTES,
    SAME_CUSTOMER,
    IN_PRIOR_YEAR,
    days_between,
)

_TRAILING_YEAR_INCLUSIVE = "p.transaction_time BETWEEN r.transaction_time - INTERVAL 365 DAY AND r.transaction_time"

CLASSIFIED_RETURNS = f"""
WITH {LINES_CTES}
SELECT retailer_id, transaction_id, item_id, return_time, orig_transaction_id, customer_id,
       purchase_time,
       (epoch_us(return_time) - epoch_us(purchase_time)) / 60e6 AS minutes_since_purchase, is_void
FROM returned"""

RETURN_RECENCY = f"""
WITH {HISTORY_CTES}
SELECT retailer_id, transaction_id, item_id, days_since_latest_return, days_since_oldest_return,
       if(num_true_ret = 0, 1, 0) AS is_first_return
FROM history"""

ITEM_REPEAT_RETURNS = f"""
WITH {HISTORY_CTES}
SELECT retailer_id, transaction_id, item_id, repeat_item_returns, total_true_returns,
       repeat_item_returns / nullif(total_true_returns, 0) AS item_repeat_return_ratio
FROM history"""

RETURN_ACCELERATION_COUNTS = f"""
WITH {HISTORY_CTES}
SELECT retailer_id, transaction_id, item_id, returns_last_90, returns_91_365,
       returns_last_90 / nullif(returns_91_365, 0) - 1 AS return_acceleration
FROM history"""

RUNNING_RETURN_COUNTS = f"""
WITH {LINES_CTES}
SELECT r.retailer_id, r.transaction_id, r.item_id, r.sale, r.customer_id, r.transaction_time,
       count(p.item_id) AS num_ret, count(*) FILTER (NOT p.is_void) AS num_true_ret
FROM owned_lines r
LEFT JOIN (SELECT *, return_time AS transaction_time FROM returned) p
    ON {SAME_CUSTOMER} AND {_TRAILING_YEAR_INCLUSIVE}
GROUP BY ALL"""

TRAILING_YEAR_BASE_FEATURES = f"""
WITH {LINES_CTES}
SELECT r.retailer_id, r.transaction_id, r.item_id, r.customer_id,
       count(*) FILTER (p.sale = 'Y') AS num_pur, count(*) FILTER (p.sale = 'N') AS num_ret,
       coalesce(sum(abs(p.amount)) FILTER (p.sale = 'N'), 0) AS amt_ret,
       amt_ret / nullif(sum(abs(p.amount)) FILTER (p.sale = 'Y'), 0) AS return_rate
FROM owned_lines r JOIN owned_lines p ON {SAME_CUSTOMER} AND {_TRAILING_YEAR_INCLUSIVE}
WHERE r.sale = 'N' GROUP BY 1, 2, 3, 4"""

VOID_CUTOFF_SENSITIVITY = f"""
WITH {LINES_CTES},
cutoffs AS (SELECT unnest([1, 2, 5, 10, 30, 60]) AS cutoff_minutes),
ruled AS (
    SELECT *, coalesce(return_time < purchase_time + to_minutes(cutoff_minutes), false) AS voided
    FROM (SELECT *, unnest([1, 2, 5, 10, 30, 60]) AS cutoff_minutes FROM returned)
),
counted AS (
    SELECT r.cutoff_minutes, r.retailer_id, r.transaction_id, r.item_id, r.voided,
           count(p.item_id) AS past
    FROM ruled r LEFT JOIN ruled p
        ON p.cutoff_minutes = r.cutoff_minutes AND {SAME_CUSTOMER} AND {IN_PRIOR_YEAR}
        AND NOT p.voided
    GROUP BY ALL
)
SELECT cutoff_minutes, count(past) AS return_lines, count(*) FILTER (voided) AS void_lines,
       count(*) FILTER (past = 0) AS lines_without_history, avg(past) AS avg_num_true_ret
FROM cutoffs LEFT JOIN counted USING (cutoff_minutes) GROUP BY 1"""

MONTHLY_CUSTOMER_SNAPSHOTS = f"""
WITH {LINES_CTES},
months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(transaction_time))::TIMESTAMP,
        date_trunc('month', max(transaction_time)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS taken
    FROM transaction_lines
)
SELECT retailer_id, customer_id, taken::DATE AS snapshot_date, count(*) AS num_true_ret,
       count(DISTINCT transaction_id) AS total_true_returns,
       count(DISTINCT transaction_id) FILTER (return_time >= taken - INTERVAL 90 DAY)
           AS returns_last_90,
       {days_between("max(return_time)", "taken")} AS days_since_latest_return
FROM returned JOIN months ON return_time >= taken - INTERVAL 365 DAY AND return_time < taken
WHERE NOT is_void AND customer_id IS NOT NULL
GROUP BY retailer_id, customer_id, taken"""
