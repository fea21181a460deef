"""DuckDB SQL reference queries for the intake jobs."""

from returnrisk.operators.quality import AUDIT_CHECKS
from returnrisk.plans.history_sql import TRAILING_YEAR_BASE_FEATURES
from returnrisk.plans.shared_sql import (
    MODEL_DATA_CTE,
    INPUT_FEATURES_CTE,
    LINES_CTES,
    cells,
    format_each,
)
from returnrisk.schemas import FEATURES, FORM_FIELDS, LABEL, TABLE_SCHEMAS

_COLUMN_PROFILES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {number} AS column_no,
               '{TABLE_SCHEMAS["feature_rows"][name]}' AS data_type, count(*) AS row_count,
               count(*) - count({name}) AS missing_count FROM handed_in"""
    for number, name in enumerate([LABEL, *FEATURES], start=1)
)

FEATURE_PROFILE = f"""
WITH {INPUT_FEATURES_CTE}
SELECT *, missing_count / nullif(row_count, 0) AS missing_share FROM ({_COLUMN_PROFILES})"""

SOURCE_AUDIT = f"""
WITH {LINES_CTES},
once AS (SELECT DISTINCT * FROM transaction_lines),
offending(retailer_id, check_name) AS (
    SELECT retailer_id, 'repeated_line' FROM (FROM transaction_lines EXCEPT ALL FROM once)
    UNION ALL SELECT retailer_id, 'bad_sale_code' FROM once WHERE sale NOT IN ('Y', 'N')
    UNION ALL SELECT retailer_id, 'several_times' FROM once
        GROUP BY retailer_id, transaction_id HAVING count(DISTINCT transaction_time) > 1
    UNION ALL SELECT retailer_id, 'no_customer'
        FROM once LEFT JOIN customer_links USING (retailer_id, transaction_id)
        GROUP BY retailer_id, transaction_id HAVING count(customer_id) = 0
    UNION ALL SELECT retailer_id, 'several_customers' FROM customer_links
        GROUP BY retailer_id, transaction_id HAVING count(DISTINCT customer_id) > 1
    UNION ALL SELECT retailer_id, 'link_without_lines'
        FROM customer_links ANTI JOIN once USING (retailer_id, transaction_id)
        GROUP BY retailer_id, transaction_id
    UNION ALL SELECT retailer_id, 'unmatched_original' FROM returned
        WHERE orig_transaction_id IS NOT NULL AND purchase_time IS NULL
    UNION ALL SELECT retailer_id, 'return_without_entry'
        FROM returned ANTI JOIN model_data USING (retailer_id, transaction_id, item_id)
    UNION ALL SELECT retailer_id, 'entry_without_return'
        FROM model_data ANTI JOIN returned USING (retailer_id, transaction_id, item_id)
    UNION ALL SELECT retailer_id, 'no_label' FROM model_data
        WHERE return_fraud IS NULL OR return_fraud NOT IN (0, 1)
),
grid AS (
    SELECT retailer_id, unnest([{format_each("'{0}'", AUDIT_CHECKS)}]) AS check_name
    FROM (SELECT retailer_id FROM once UNION SELECT retailer_id FROM customer_links
          UNION SELECT retailer_id FROM model_data)
)
SELECT retailer_id, check_name, count(offending.check_name) AS offenders
FROM grid LEFT JOIN offending USING (retailer_id, check_name) GROUP BY ALL"""

RECONCILED_COUNTS = f"""
WITH {MODEL_DATA_CTE}, recomputed AS ({TRAILING_YEAR_BASE_FEATURES}),
compared AS (
    SELECT retailer_id, unnest(['num_pur', 'num_ret']) AS feature,
           unnest([e.num_pur - r.num_pur, e.num_ret - r.num_ret]) AS excess
    FROM entries e LEFT JOIN recomputed r USING (retailer_id, transaction_id, item_id)
)
SELECT retailer_id, feature, count(*) - count(excess) AS skipped_count,
       count(*) FILTER (excess = 0) AS equal_count, count(*) FILTER (excess > 0) AS higher_count,
       count(*) FILTER (excess < 0) AS lower_count, avg(abs(excess)) AS mean_abs_difference
FROM compared GROUP BY 1, 2"""

_BOUNDS = ", ".join(
    f"('{name}', {minimum}::DOUBLE, {'NULL' if maximum is None else maximum}::DOUBLE)"
    for name, (_, minimum, maximum) in FORM_FIELDS.items()
)

INPUT_RANGE_VIOLATIONS = f"""
WITH {INPUT_FEATURES_CTE}, bounds(feature, min_allowed, max_allowed) AS (VALUES {_BOUNDS})
SELECT feature, min_allowed, max_allowed, count(cell.feature) - count(value) AS missing_count,
       count(*) FILTER (value < min_allowed) AS below_count,
       count(*) FILTER (value > max_allowed) AS above_count,
       below_count + above_count
           + count(*) FILTER (feature = 'high_value_return_flag' AND value > 0 AND value < 1)
           AS violations
FROM bounds LEFT JOIN {cells("handed_in")} cell USING (feature) GROUP BY 1, 2, 3"""

_FILLED_FIELDS = ", ".join(
    f"coalesce({name}, {field.default}) AS {name}"
    for name, field in FORM_FIELDS.items()
)

COMPLETED_FORM_ENTRIES = f"""
WITH {INPUT_FEATURES_CTE}
SELECT row_id, {_FILLED_FIELDS}, {format_each("if({0} IS NULL, 1, 0)", separator=" + ")} AS defaults_used
FROM handed_in WHERE entry_mode = 'form'"""

_MEASURES = [
    name for name, dtype in TABLE_SCHEMAS["prediction_log"].items() if dtype == "double"
]

PREDICTION_RECORDS = f"""
SELECT *, coalesce(new_pred, model_pred) = return_fraud AS is_correct,
       num_true_ret / nullif(num_pur, 0) AS true_return_rate
FROM (
    SELECT * REPLACE ({format_each("coalesce({0}, false) AS {0}", [LABEL, "model_pred"])},
                      {format_each("if(NOT isnan({0}), {0}, 0) AS {0}", _MEASURES)})
    FROM prediction_log
    WHERE retailer_id IS NOT NULL AND transaction_id IS NOT NULL AND item_id IS NOT NULL)"""

PREDICTION_RECORD_ACCURACY = f"""
SELECT retailer_id, count(*) AS record_count, count(*) FILTER (is_correct) AS correct_count,
       correct_count / record_count AS accuracy,
       count(*) FILTER (new_pred <> model_pred) AS overridden_count,
       count(*) FILTER (new_pred <> model_pred AND is_correct) AS fixed_count,
       overridden_count - fixed_count AS broken_count
FROM ({PREDICTION_RECORDS}) GROUP BY 1"""
