"""DuckDB SQL reference queries for the investigation jobs."""

from returnrisk.plans.shared_sql import (
    MODEL_DATA_CTE,
    LINES_CTES,
    SAME_CUSTOMER,
    IN_PRIOR_YEAR,
    days_between,
    is_probability,
)

_RETURN_SUMMARY_EXPRS = """
    min(return_time) AS first_return_time, max(return_time) AS last_return_time,
    coalesce(sum(abs(amount)), 0) AS refunded"""

_CLASSIFIED_LINES = f"""{LINES_CTES},
marked AS (
    SELECT retailer_id, item_id, transaction_time, sale FROM lines WHERE sale = 'Y'
    UNION ALL BY NAME
    SELECT retailer_id, item_id, return_time AS transaction_time, 'N' AS sale, is_void,
           purchase_time IS NULL AS is_orphan
    FROM returned
)"""

RETURN_HISTORY_EVIDENCE = f"""
WITH {LINES_CTES}, {MODEL_DATA_CTE},
cases AS (
    SELECT returned.*, model_pred
    FROM returned JOIN entries USING (retailer_id, transaction_id, item_id)
    WHERE model_pred IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY retailer_id, customer_id ORDER BY model_pred DESC, transaction_id, item_id) = 1
)
SELECT r.retailer_id, r.customer_id, r.transaction_id, r.item_id, r.model_pred,
       p.transaction_id AS past_transaction_id, p.item_id AS past_item_id,
       p.is_void AS past_is_void, {days_between("p.return_time", "r.return_time")} AS days_before
FROM cases r JOIN returned p ON {SAME_CUSTOMER} AND {IN_PRIOR_YEAR}"""

REPEAT_ITEM_RETURNERS = f"""
WITH {LINES_CTES},
real AS (SELECT * FROM returned WHERE NOT is_void),
counted AS (
    SELECT r.*, count(*) AS in_year
    FROM real r JOIN real p ON {SAME_CUSTOMER} AND p.item_id = r.item_id
        AND p.return_time BETWEEN r.return_time - INTERVAL 365 DAY AND r.return_time
    GROUP BY ALL
)
SELECT retailer_id, customer_id, item_id, max(in_year) AS peak_year_returns,
       count(*) AS true_returns, {_RETURN_SUMMARY_EXPRS}
FROM counted GROUP BY 1, 2, 3 HAVING max(in_year) >= 2"""

RECEIPT_MISMATCHES = f"""
WITH {LINES_CTES},
claims AS (
    SELECT *, EXISTS (
        SELECT 1 FROM lines p WHERE p.sale = 'Y' AND p.retailer_id = r.retailer_id
            AND p.transaction_id = r.orig_transaction_id AND p.item_id = r.item_id) AS on_receipt
    FROM returned r WHERE purchase_time IS NOT NULL
)
SELECT retailer_id, orig_transaction_id, item_id,
       if(on_receipt, 'returned_repeatedly', 'not_on_receipt') AS finding,
       count(*) AS return_lines, {_RETURN_SUMMARY_EXPRS}
FROM claims GROUP BY 1, 2, 3, on_receipt HAVING NOT on_receipt OR count(*) >= 2"""

MATCHED_ORPHAN_RETURNS = f"""
WITH {LINES_CTES}
SELECT r.retailer_id, r.transaction_id, r.item_id, r.customer_id,
       p.transaction_id AS matched_transaction_id, p.transaction_time AS matched_time,
       {days_between("p.transaction_time", "r.return_time")} AS days_since_purchase,
       coalesce(r.return_time < p.transaction_time + INTERVAL 300 SECOND, false) AS looks_void
FROM returned r LEFT JOIN owned_lines p
    ON {SAME_CUSTOMER} AND p.item_id = r.item_id AND p.sale = 'Y'
    AND p.transaction_id <> r.transaction_id AND p.transaction_time <= r.return_time
WHERE r.purchase_time IS NULL
QUALIFY row_number() OVER (
    PARTITION BY r.retailer_id, r.transaction_id, r.item_id
    ORDER BY p.transaction_time DESC, p.transaction_id) = 1"""

TOP_RISK_RETURNS = f"""
WITH {LINES_CTES}
SELECT retailer_id, transaction_id, item_id, date_trunc('month', return_time)::DATE AS month_start,
       (row_number() OVER (PARTITION BY retailer_id, month_start
                           ORDER BY model_pred DESC, transaction_id, item_id))::INT AS risk_rank,
       return_time, customer_id, model_pred, if(model_pred >= 0.5, 1, 0) AS fraud_prediction
FROM returned JOIN model_data USING (retailer_id, transaction_id, item_id)
WHERE {is_probability("model_pred")} QUALIFY risk_rank <= 20"""

MONTHLY_VOID_RATES = f"""
WITH {_CLASSIFIED_LINES}
SELECT retailer_id, date_trunc('month', transaction_time)::DATE AS month_start,
       count(*) FILTER (sale = 'Y') AS purchase_lines, count(*) FILTER (sale = 'N') AS return_lines,
       count(*) FILTER (is_void) AS void_lines, count(*) FILTER (is_orphan) AS orphan_lines,
       void_lines / nullif(return_lines, 0) AS void_share,
       (return_lines - void_lines) / nullif(purchase_lines, 0) AS true_return_rate
FROM marked GROUP BY 1, 2"""

MOST_RETURNED_ITEMS = f"""
WITH {_CLASSIFIED_LINES},
items AS (
    SELECT retailer_id, item_id, count(*) FILTER (sale = 'Y') AS purchase_lines,
           count(*) FILTER (is_void) AS void_lines, count(*) FILTER (NOT is_void) AS true_returns
    FROM marked GROUP BY 1, 2
)
SELECT retailer_id, item_id,
       (row_number() OVER (PARTITION BY retailer_id ORDER BY true_returns DESC, item_id))::INT
           AS item_rank,
       purchase_lines, void_lines, true_returns,
       true_returns / nullif(purchase_lines, 0) AS true_return_rate
FROM items WHERE true_returns > 0 QUALIFY item_rank <= 10"""

EXCHANGE_CHAINS = f"""
WITH RECURSIVE {LINES_CTES},
starts AS (
    SELECT retailer_id, transaction_id, min(transaction_time) AS began FROM lines GROUP BY ALL
),
parents AS (
    SELECT r.retailer_id, r.transaction_id, min(r.orig_transaction_id) AS parent
    FROM returned r JOIN starts own USING (retailer_id, transaction_id)
    JOIN starts p ON p.retailer_id = r.retailer_id AND p.transaction_id = r.orig_transaction_id
    WHERE r.purchase_time IS NOT NULL AND p.began < own.began GROUP BY ALL
),
walk(retailer_id, transaction_id, reached, steps) AS (
    SELECT DISTINCT retailer_id, transaction_id, transaction_id, 0 FROM returned
    UNION ALL
    SELECT w.retailer_id, w.transaction_id, p.parent, w.steps + 1
    FROM walk w JOIN parents p ON p.retailer_id = w.retailer_id AND p.transaction_id = w.reached
)
SELECT w.retailer_id, w.transaction_id, reached AS root_transaction_id, steps AS chain_depth,
       {days_between("root.began", "own.began")} AS days_since_root
FROM walk w JOIN starts own USING (retailer_id, transaction_id)
JOIN starts root ON root.retailer_id = w.retailer_id AND root.transaction_id = w.reached
QUALIFY steps = max(steps) OVER (PARTITION BY w.retailer_id, w.transaction_id)"""

LINKED_CUSTOMER_GROUPS = f"""
WITH RECURSIVE {LINES_CTES},
crossed AS (
    SELECT r.retailer_id, r.customer_id, p.customer_id AS other
    FROM returned r
    JOIN owners p ON p.retailer_id = r.retailer_id AND p.transaction_id = r.orig_transaction_id
    WHERE r.purchase_time IS NOT NULL AND r.customer_id <> p.customer_id
),
neighbours AS (
    SELECT DISTINCT * FROM (
        SELECT * FROM crossed UNION ALL SELECT retailer_id, other, customer_id FROM crossed)
),
reach(retailer_id, customer_id, origin) AS (
    SELECT retailer_id, customer_id, customer_id FROM neighbours
    UNION
    SELECT retailer_id, other, origin
    FROM reach JOIN neighbours USING (retailer_id, customer_id) WHERE origin < other
),
members AS (
    SELECT *
    FROM (SELECT retailer_id, customer_id, min(origin) AS group_id FROM reach GROUP BY ALL)
    JOIN (SELECT retailer_id, customer_id, count(*) AS direct_links FROM neighbours GROUP BY ALL)
        USING (retailer_id, customer_id)
    LEFT JOIN (SELECT retailer_id, customer_id, count(*) AS made FROM crossed GROUP BY ALL)
        USING (retailer_id, customer_id)
)
SELECT retailer_id, customer_id, group_id, count(*) OVER same_group AS group_size, direct_links,
       (sum(made) OVER same_group)::BIGINT AS group_cross_returns
FROM members WINDOW same_group AS (PARTITION BY retailer_id, group_id)"""
