"""DuckDB reference queries for the feature jobs."""

from returnrisk.plans.shared_sql import FEATURES_CTES, MODEL_DATA_CTE, format_each
from returnrisk.schemas import DERIVED_FEATURES, TABLE_SCHEMAS

RETURN_FEATURES = f"WITH {FEATURES_CTES} SELECT * FROM built"

TRUE_RETURN_COUNTS = f"""
WITH {FEATURES_CTES} SELECT {format_each("{0}", TABLE_SCHEMAS["model_data"])}, num_true_ret FROM built"""

VOID_IMPACT = f"""
WITH {FEATURES_CTES}
SELECT count(*) AS row_count, avg(num_ret) AS avg_num_ret,
       avg(built.num_true_ret) AS avg_num_true_ret,
       avg(num_ret - built.num_true_ret) AS avg_difference, avg(if(is_void, 1, 0)) AS void_share
FROM built LEFT JOIN returned USING (retailer_id, transaction_id, item_id)"""

FRAUD_RATE_BY_HISTORY = f"""
WITH {FEATURES_CTES}
SELECT least(num_true_ret, 10)::INT AS history_band, count(*) AS row_count,
       count(*) FILTER (return_fraud = 1) AS fraud_count, avg(return_fraud) AS fraud_rate,
       count(*) FILTER (return_fraud = 1 AND model_pred >= 0.5) AS caught_count
FROM built WHERE return_fraud IN (0, 1) GROUP BY 1"""

FEATURE_SUMMARY = f"""
WITH {FEATURES_CTES}
SELECT count(*) AS total_rows, {format_each("avg({0}) AS avg_{0}", DERIVED_FEATURES[:-1])},
       count(*) FILTER (high_value_return_flag = 1) AS high_value_returns
FROM built"""

FEATURE_PREVIEW = f"""
WITH {FEATURES_CTES}
SELECT retailer_id, transaction_id, item_id, num_ret, {format_each("{0}", DERIVED_FEATURES)}
FROM built ORDER BY 1, 2, 3 LIMIT 5"""

HIGH_VALUE_THRESHOLDS = f"""
WITH {MODEL_DATA_CTE},
valued AS (
    SELECT retailer_id, 'signed' AS basis, amount AS value FROM entries
    UNION ALL SELECT retailer_id, 'magnitude', abs(amount) FROM entries
),
overall AS (
    SELECT basis, list(value ORDER BY value DESC NULLS LAST)[count(*) // 10 + 1] AS overall_cut
    FROM valued GROUP BY 1
),
own AS (
    SELECT retailer_id, basis,
           list(value ORDER BY value DESC NULLS LAST)[count(*) // 10 + 1] AS retailer_cut
    FROM valued GROUP BY 1, 2
)
SELECT retailer_id, basis, count(*) AS row_count, overall_cut, retailer_cut,
       count(*) FILTER (value >= overall_cut) AS flagged_by_overall,
       count(*) FILTER (value >= retailer_cut) AS flagged_by_retailer
FROM valued JOIN overall USING (basis) JOIN own USING (retailer_id, basis) GROUP BY ALL"""
