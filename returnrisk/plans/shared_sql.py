"""Common table expressions shared by the DuckDB reference queries of several jobs.

They implement the definitions with naive pairwise joins and sorts. This would not scale, but it
shares no algorithms with the Spark jobs, so it provides an independent check of their results.
"""

from collections.abc import Iterable

from returnrisk.schemas import FEATURES, SUPPLIED_FEATURES


def format_each(
    template: str, names: Iterable[str] = FEATURES, separator: str = ", "
) -> str:
    """Substitute each name for ``{0}`` in the template and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def days_between(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) / 86400e6"


def is_probability(score: str) -> str:
    """Build a [0, 1] predicate. Exclude NaN explicitly: DuckDB skips range checks that file stats satisfy."""
    return f"{score} BETWEEN 0 AND 1 AND NOT isnan({score})"


NAN_TO_NULL = "CASE WHEN NOT isnan({0}) THEN {0} END AS {0}"

LINES_CTES = f"""
lines AS (
    SELECT DISTINCT * REPLACE ({NAN_TO_NULL.format("amount")})
    FROM transaction_lines WHERE sale IN ('Y', 'N')
),
receipts AS (
    SELECT retailer_id, transaction_id AS orig_transaction_id,
           min(transaction_time) AS purchase_time
    FROM lines WHERE sale = 'Y' GROUP BY ALL
),
owners AS (
    SELECT retailer_id, transaction_id, min(customer_id) AS customer_id
    FROM customer_links GROUP BY ALL HAVING count(DISTINCT customer_id) = 1
),
owned_lines AS (SELECT * FROM lines JOIN owners USING (retailer_id, transaction_id)),
returned AS (
    SELECT retailer_id, transaction_id, item_id, transaction_time AS return_time,
           orig_transaction_id, customer_id, purchase_time, amount, loaded_at,
           coalesce(transaction_time < purchase_time + INTERVAL 300 SECOND, false) AS is_void
    FROM lines
    LEFT JOIN receipts USING (retailer_id, orig_transaction_id)
    LEFT JOIN owners USING (retailer_id, transaction_id)
    WHERE sale = 'N'
)"""

SAME_CUSTOMER = "p.retailer_id = r.retailer_id AND p.customer_id = r.customer_id"
IN_PRIOR_YEAR = "p.return_time >= r.return_time - INTERVAL 365 DAY AND p.return_time < r.return_time"

HISTORY_CTES = f"""{LINES_CTES},
history AS (
    SELECT r.retailer_id, r.transaction_id, r.item_id, r.is_void, r.return_time,
           count(p.item_id) AS num_true_ret,
           {days_between("max(p.return_time)", "r.return_time")} AS days_since_latest_return,
           {days_between("min(p.return_time)", "r.return_time")} AS days_since_oldest_return,
           count(DISTINCT p.transaction_id) FILTER (p.item_id = r.item_id) AS repeat_item_returns,
           count(DISTINCT p.transaction_id) AS total_true_returns,
           count(DISTINCT p.transaction_id)
               FILTER (p.return_time >= r.return_time - INTERVAL 90 DAY) AS returns_last_90,
           count(DISTINCT p.transaction_id)
               FILTER (p.return_time < r.return_time - INTERVAL 90 DAY) AS returns_91_365
    FROM returned r LEFT JOIN returned p ON {SAME_CUSTOMER} AND {IN_PRIOR_YEAR} AND NOT p.is_void
    GROUP BY 1, 2, 3, 4, 5
)"""

MODEL_DATA_CTE = f"""
entries AS (
    SELECT * REPLACE ({format_each(NAN_TO_NULL, ["model_pred", *SUPPLIED_FEATURES])}) FROM model_data
)"""

FEATURES_CTES = f"""{HISTORY_CTES}, {MODEL_DATA_CTE},
cut AS (
    SELECT amount FROM entries
    QUALIFY row_number() OVER (ORDER BY amount DESC NULLS LAST) - 1 = count(*) OVER () // 10
),
built AS (
    SELECT entries.*, coalesce(history.num_true_ret, 0) AS num_true_ret,
           days_since_oldest_return AS days_since_last_return,
           repeat_item_returns / nullif(total_true_returns, 0) AS item_repeat_return_ratio,
           returns_last_90 / nullif(returns_91_365, 0) - 1 AS return_acceleration,
           if(num_pur > 0, coalesce(history.num_true_ret, 0) / num_pur, NULL)
               AS return_to_purchase_ratio,
           amt_ret / nullif(history.num_true_ret, 0) AS avg_return_amount,
           if(amount >= (SELECT amount FROM cut), 1, 0) AS high_value_return_flag
    FROM entries LEFT JOIN history USING (retailer_id, transaction_id, item_id)
)"""

INPUT_FEATURES_CTE = (
    f"handed_in AS (SELECT * REPLACE ({format_each(NAN_TO_NULL)}) FROM feature_rows)"
)

FEATURE_NAMES_CTE = f"""names(feature) AS (VALUES {format_each("('{0}')")})"""


def cells(table: str) -> str:
    """Build a subquery that unpivots a table's features into (feature, value, return_fraud) rows."""
    select_template = (
        f"SELECT '{{0}}' AS feature, {{0}}::DOUBLE AS value, return_fraud FROM {table}"
    )
    return f"({format_each(select_template, separator=' UNION ALL ')})"


SCORES_CTES = f"""
latest AS (
    SELECT * FROM score_log WHERE {is_probability("score")}
    QUALIFY row_number() OVER (
        PARTITION BY model_name, retailer_id, transaction_id, item_id
        ORDER BY scored_at DESC, score_id DESC) = 1
),
scores AS (
    SELECT model_name AS model, retailer_id, transaction_id, item_id, score
    FROM latest WHERE model_name <> 'incumbent'
    UNION ALL
    SELECT 'incumbent', retailer_id, transaction_id, item_id, model_pred
    FROM model_data WHERE {is_probability("model_pred")}
),
judged AS (
    SELECT scores.*, return_fraud
    FROM scores JOIN model_data USING (retailer_id, transaction_id, item_id)
    WHERE return_fraud IN (0, 1)
)"""


def confusion_counts_sql(is_flagged: str = "score >= 0.5") -> str:
    return f"""
        count(*) FILTER ({is_flagged} AND return_fraud = 1) AS tp,
        count(*) FILTER ({is_flagged} AND return_fraud = 0) AS fp,
        count(*) FILTER (NOT {is_flagged} AND return_fraud = 1) AS fn,
        count(*) FILTER (NOT {is_flagged} AND return_fraud = 0) AS tn"""


FRAUD_CLASS_METRICS = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""


def grouped_metrics_sql(table: str, group_by: str) -> str:
    """Build a subquery for per-group confusion counts, accuracy and ROC-AUC (Mann-Whitney mid-ranks)."""
    return f"""(
    SELECT {group_by}, count(*) AS row_count, {confusion_counts_sql()}, tp + fn AS fraud_count,
           (tp + tn) / row_count AS accuracy,
           (sum(mid_rank * return_fraud) - fraud_count * (fraud_count + 1) / 2)
               / nullif(fraud_count * (fp + tn), 0) AS roc_auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
                  + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mid_rank
        FROM {table})
    GROUP BY {group_by})"""
