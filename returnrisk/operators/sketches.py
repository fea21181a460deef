"""Single-pass approximations using mergeable sketches, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.functions.numbers import present
from returnrisk.functions.times import month_start
from returnrisk.operators.features import TOP_FRACTION
from returnrisk.operators.metrics import area_under_curve
from returnrisk.operators.skew import group_window
from returnrisk.schemas import FEATURES, LABEL

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
PERCENTILES = (1, 25, 50, 75, 99)

# 2**14 registers per HyperLogLog sketch give a standard error below 1%.
_SKETCH_LOG_SIZE = 14


def estimate_high_value_thresholds(
    df: DataFrame, top_fraction: float = TOP_FRACTION
) -> DataFrame:
    """Estimate each retailer's signed amount cutoff for ``top_fraction``, within 0.01% in rank."""
    amount = present("amount")
    return df.groupBy("retailer_id").agg(
        F.count(amount).alias("value_count"),
        F.percentile_approx(amount, 1 - top_fraction, QUANTILE_ACCURACY).alias(
            "approx_cut"
        ),
    )


def estimate_feature_quantiles(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Return one estimate per feature and percentile, with a rank error of at most 0.01%."""
    probabilities = F.lit([percentile / 100 for percentile in percentiles])
    summaries = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count(value).alias("value_count"),
            F.percentile_approx(value, probabilities, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        for name, value in zip(features, map(present, features))
    ]
    return (
        df.agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("place", "percentile")
        )
        .selectExpr(
            "feature", "percentile", "value_count", "estimates[place] AS approx_value"
        )
    )


def approximate_roc_auc(
    scored_df: DataFrame, group_cols: Sequence[str], num_quantiles: int = 1000
) -> DataFrame:
    """Estimate ROC-AUC with guaranteed bounds from evenly spaced quantiles of each class.

    The approximate CDF of a class differs from its true CDF by at most half the quantile spacing
    plus the sketch's rank error. AUC is the integral of one CDF with respect to the other, so its
    error is at most the sum of the two CDF errors, regardless of tied or clustered scores.
    """
    probabilities = F.expr(
        f"array({', '.join(f'{(i + 0.5) / num_quantiles}D' for i in range(num_quantiles))})"
    )
    error_bound = 2 * (0.5 / num_quantiles + 2 / QUANTILE_ACCURACY)
    is_fraud = F.col(LABEL) == 1
    score_counts_df = (
        scored_df.groupBy(*group_cols, LABEL)
        .agg(
            F.count("*").alias("size"),
            F.percentile_approx("score", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .repartition(*group_cols)
        .withColumn("score", F.explode("quantiles"))
        .groupBy(*group_cols, "score")
        .agg(
            F.count_if(is_fraud).alias("frauds"),
            F.count_if(~is_fraud).alias("others"),
            F.max(F.when(is_fraud, F.col("size")).otherwise(0)).alias("all_frauds"),
            F.max(F.when(~is_fraud, F.col("size")).otherwise(0)).alias("all_others"),
        )
    )
    class_sizes = [F.max(name).alias(name) for name in ("all_frauds", "all_others")]
    auc = F.col("roc_auc")
    return area_under_curve(
        score_counts_df, group_cols, *class_sizes, small_groups=True
    ).select(
        *group_cols,
        (F.col("all_frauds") + F.col("all_others")).alias("row_count"),
        F.col("all_frauds").alias("fraud_count"),
        auc.alias("approx_auc"),
        F.when(auc < error_bound, 0.0).otherwise(auc - error_bound).alias("auc_low"),
        F.when(auc > 1 - error_bound, 1.0)
        .otherwise(auc + error_bound)
        .alias("auc_high"),
    )


def estimate_returning_customers(
    customer_returns_df: DataFrame, months: int = 12
) -> DataFrame:
    """Estimate distinct customers with returns per retailer, monthly and over trailing ``months``.

    The rolling count merges monthly HyperLogLog sketches, which avoids shuffling customer IDs.
    """
    monthly_groups = customer_returns_df.groupBy(
        "retailer_id", month_start("return_time").alias("month_start")
    )
    sketches_df = monthly_groups.agg(
        F.count("*").alias("return_lines"),
        F.hll_sketch_agg("customer_id", _SKETCH_LOG_SIZE).alias("customers"),
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    trailing_window = (
        group_window(["retailer_id"]).orderBy(month_index).rangeBetween(1 - months, 0)
    )
    return sketches_df.select(
        "retailer_id",
        "month_start",
        "return_lines",
        F.hll_sketch_estimate("customers").alias("month_customers"),
        F.hll_sketch_estimate(F.hll_union_agg("customers").over(trailing_window)).alias(
            "year_customers"
        ),
    )


def find_heavy_returners(
    customer_returns_df: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Find accounts with at least ``1 / share_denominator`` of all returns.

    Uses a frequent-items sketch that never underestimates, and overestimates by less than a
    quarter of that share. No qualifying account is missed and none far below it is included.
    """
    account_key_sql = "concat(customer_id, ' ', retailer_id)"
    frequent_items = F.expr(
        f"approx_top_k({account_key_sql}, {2 * share_denominator}, {16 * share_denominator})"
    )
    return (
        customer_returns_df.agg(
            F.count("*").alias("total_returns"), frequent_items.alias("frequent")
        )
        .select(
            "total_returns", F.inline("frequent").alias("account", "approx_returns")
        )
        .filter(F.col("approx_returns") * share_denominator >= F.col("total_returns"))
        .selectExpr(
            "substring(account, instr(account, ' ') + 1) AS retailer_id",
            "CAST(substring_index(account, ' ', 1) AS bigint) AS customer_id",
            "approx_returns",
            "total_returns",
        )
    )
