"""DuckDB SQL reference queries for the preparation jobs."""

from returnrisk.plans.shared_sql import (
    FEATURES_CTES,
    FEATURE_NAMES_CTE,
    INPUT_FEATURES_CTE,
    cells,
    format_each,
    grouped_metrics_sql,
)
from returnrisk.schemas import PREDICTORS

_IMPUTED_COLUMNS = (
    format_each(
        "coalesce({0}::DOUBLE, (SELECT median({0}::DOUBLE) FROM training)) AS {0}"
    )
    + ", if(source.days_since_last_return IS NULL, 1, 0) AS is_first_return"
)

_TRAINING_CTES = (
    f"{INPUT_FEATURES_CTE}, training AS (FROM handed_in WHERE return_fraud IN (0, 1))"
)

CLASS_BALANCE = """
SELECT return_fraud, row_count, row_count / sum(row_count) OVER () AS share,
       (row_number() OVER (ORDER BY row_count DESC, return_fraud))::INT AS size_rank,
       sum(row_count) OVER () / (count(*) OVER () * row_count) AS balanced_weight,
       if(return_fraud = 0, 1, (sum(row_count) OVER () - row_count) / row_count) AS boosting_weight
FROM (SELECT return_fraud, count(*) AS row_count FROM model_data
      WHERE return_fraud IN (0, 1) GROUP BY 1)"""

TRAINING_WEIGHTS = f"""
SELECT retailer_id, transaction_id, item_id, return_fraud, balanced_weight, boosting_weight
FROM model_data JOIN ({CLASS_BALANCE}) USING (return_fraud)"""

FEATURE_MEDIANS = f"""
WITH {INPUT_FEATURES_CTE}, {FEATURE_NAMES_CTE}
SELECT feature, count(value) AS value_count, median(value) AS median_value
FROM names LEFT JOIN {cells("handed_in")} USING (feature) GROUP BY 1"""

TRAINING_MATRIX = f"""
WITH {FEATURES_CTES}, training AS MATERIALIZED (FROM built WHERE return_fraud IN (0, 1))
SELECT retailer_id, transaction_id, item_id, return_fraud, {_IMPUTED_COLUMNS} FROM training source"""

IMPUTED_SCORING_INPUT = f"""
WITH {_TRAINING_CTES} SELECT row_id, {_IMPUTED_COLUMNS} FROM handed_in source WHERE return_fraud IS NULL"""

_STANDARDIZE_TEMPLATE = """
    ({0} - (SELECT if(min({0}) = max({0}), min({0}), avg({0})) FROM filled WHERE is_training))
    / (SELECT if(min({0}) = max({0}), 1, stddev_pop({0})) FROM filled WHERE is_training) AS {0}"""

STANDARDIZED_FEATURES = f"""
WITH {_TRAINING_CTES},
filled AS MATERIALIZED (
    SELECT row_id, coalesce(return_fraud IN (0, 1), false) AS is_training, {_IMPUTED_COLUMNS}
    FROM handed_in source
)
SELECT row_id, is_training, {format_each(_STANDARDIZE_TEMPLATE, PREDICTORS)} FROM filled"""

SINGLE_FEATURE_AUC = f"""
WITH {_TRAINING_CTES}, {FEATURE_NAMES_CTE},
scored AS (SELECT *, value AS score FROM {cells("training")} WHERE value IS NOT NULL)
SELECT feature, coalesce(row_count, 0) AS row_count, coalesce(fraud_count, 0) AS fraud_count,
       roc_auc,
       (row_number() OVER (ORDER BY round(abs(roc_auc - 0.5), 14) DESC NULLS LAST, feature))::INT
           AS feature_rank
FROM names LEFT JOIN {grouped_metrics_sql("scored", "feature")} USING (feature)"""

SCORING_INPUT_DRIFT = f"""
WITH {FEATURES_CTES}, {INPUT_FEATURES_CTE}, {FEATURE_NAMES_CTE},
pooled AS (
    SELECT *, true AS is_train FROM {cells("built")}
    UNION ALL SELECT *, false FROM {cells("handed_in")}
),
shares AS (
    SELECT *, count(value) FILTER (is_train) OVER up_to
                  / nullif(count(value) FILTER (is_train) OVER whole, 0)
              - count(value) FILTER (NOT is_train) OVER up_to
                  / nullif(count(value) FILTER (NOT is_train) OVER whole, 0) AS gap
    FROM pooled
    WINDOW up_to AS (PARTITION BY feature ORDER BY value), whole AS (PARTITION BY feature)
)
SELECT feature, avg((value IS NULL)::INT) FILTER (is_train) AS train_missing_share,
       avg((value IS NULL)::INT) FILTER (NOT is_train) AS input_missing_share,
       median(value) FILTER (is_train) AS train_median,
       median(value) FILTER (NOT is_train) AS input_median, max(abs(gap)) AS max_cdf_gap
FROM names LEFT JOIN shares USING (feature) GROUP BY 1"""
