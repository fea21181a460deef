"""Build and summarize the feature table: supplied features joined with return history."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.functions import features as derived
from returnrisk.functions.decisions import is_labelled, predicts_fraud
from returnrisk.functions.numbers import flag, present, integer_divide
from returnrisk.operators.history import (
    COUNT_MEASURES,
    HISTORY_DAYS,
    RECENT_DAYS,
    compute_base_features,
    compute_return_history,
)
from returnrisk.operators.joins import skew_safe_join
from returnrisk.operators.ordered import Position, get_values_at_positions
from returnrisk.operators.returns import VOID_MINUTES, get_customer_returns
from returnrisk.schemas import DERIVED_FEATURES, FEATURES, LABEL, RETURN_KEY
from returnrisk.scratch import materialize
from returnrisk.session import run_concurrently

TOP_FRACTION = 0.1
ANCHORS = ("oldest", "latest")


@dataclass(frozen=True)
class FeatureRules:
    """Feature table configuration. Training and scoring must use the same rules.

    ``anchor`` selects which prior return ``days_since_last_return`` is measured from. Despite
    the column's name, the established definition uses the oldest.

    Refunds are negative and the high-value flag ranks signed amounts by default, so it marks
    the smallest refunds. Set ``by_magnitude`` to mark the largest instead.
    """

    void_minutes: float = VOID_MINUTES
    history_days: int = HISTORY_DAYS
    recent_days: int = RECENT_DAYS
    anchor: str = "oldest"
    top_share: float = TOP_FRACTION
    by_magnitude: bool = False

    def __post_init__(self):
        if self.anchor not in ANCHORS:
            raise ValueError(f"anchor must be one of {ANCHORS}, not {self.anchor!r}")
        if not 0 <= self.top_share < 1:
            raise ValueError("top_share must be at least 0 and below 1")

    @property
    def recency_measure(self) -> str:
        return f"days_since_{self.anchor}_return"

    def return_value(self) -> Column:
        return F.abs(present("amount")) if self.by_magnitude else present("amount")

    def high_value_flag(self, threshold: float | None) -> Column:
        return derived.high_value_return_flag(self.return_value(), threshold)


def attach_features(
    model_data: DataFrame,
    history: DataFrame,
    columns: Sequence[str] = ("num_true_ret",),
) -> DataFrame:
    """Left join history columns, filling counts with 0 for rows without a return line."""
    joined = skew_safe_join(
        model_data, history.select(*RETURN_KEY, *columns), RETURN_KEY
    )
    return joined.fillna(0, [name for name in columns if name in COUNT_MEASURES])


def _top_position(top_share: float) -> Position:
    """Return the sorted position with ``floor(top_share * size)`` values above it."""
    fraction = Fraction(top_share).limit_denominator(10_000)
    return (
        lambda size: size
        - 1
        - integer_divide(size * fraction.numerator, fraction.denominator)
    )


def high_value_threshold(
    df: DataFrame, rules: FeatureRules = FeatureRules()
) -> float | None:
    """Compute the exact amount threshold for the top ``rules.top_share`` of rows.

    Missing amounts are included and rank lowest. Returns None if the input is empty or the
    amount at the threshold position is missing.
    """
    value_counts = materialize(df.groupBy(rules.return_value().alias("value")).count())
    position = {"cut": _top_position(rules.top_share)}
    return get_values_at_positions(
        value_counts, [], "value", position, weight="count"
    ).first()["cut"]


def high_value_thresholds(df: DataFrame, top_share: float = TOP_FRACTION) -> DataFrame:
    """Compute overall and per-retailer thresholds and flagged counts, signed and absolute."""
    amounts = materialize(
        df.groupBy("retailer_id", present("amount").alias("signed")).count()
    )
    values = amounts.withColumn("magnitude", F.abs("signed")).unpivot(
        ["retailer_id", "count"], ["signed", "magnitude"], "basis", "value"
    )

    def compute_thresholds(keys: list[str], name: str) -> DataFrame:
        thresholds = get_values_at_positions(
            values, keys, "value", {name: _top_position(top_share)}, "count"
        )
        return thresholds.drop("value_count")

    def count_flagged(threshold_col: str) -> Column:
        return F.sum(flag(F.col("value") >= F.col(threshold_col)) * F.col("count"))

    group_keys = ["retailer_id", "basis"]
    overall_thresholds = F.broadcast(compute_thresholds(["basis"], "overall_cut"))
    return (
        skew_safe_join(
            values.join(overall_thresholds, "basis"),
            compute_thresholds(group_keys, "retailer_cut"),
            group_keys,
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("row_count"),
            F.max("overall_cut").alias("overall_cut"),
            F.max("retailer_cut").alias("retailer_cut"),
            count_flagged("overall_cut").alias("flagged_by_overall"),
            count_flagged("retailer_cut").alias("flagged_by_retailer"),
        )
    )


@dataclass(frozen=True)
class FeatureBuild:
    """The feature table, including ``return_time``, and the high-value threshold applied."""

    timed: DataFrame
    high_value_cut: float | None

    @property
    def table(self) -> DataFrame:
        return self.timed.drop("return_time")


def _derived_features(rules: FeatureRules, threshold: float | None) -> list[Column]:
    """Build the seven derived features from the five base features and the history measures."""
    return [
        F.col("num_true_ret"),
        F.col(rules.recency_measure).alias("days_since_last_return"),
        derived.item_repeat_return_ratio().alias("item_repeat_return_ratio"),
        derived.return_acceleration().alias("return_acceleration"),
        derived.return_to_purchase_ratio().alias("return_to_purchase_ratio"),
        derived.avg_return_amount().alias("avg_return_amount"),
        rules.high_value_flag(threshold).alias("high_value_return_flag"),
    ]


def build_features(
    lines: DataFrame,
    links: DataFrame,
    model_data: DataFrame,
    rules: FeatureRules = FeatureRules(),
) -> FeatureBuild:
    """Add the seven derived features to every ``model_data`` row."""
    measures = [*COUNT_MEASURES, rules.recency_measure]
    returns = get_customer_returns(lines, links, rules.void_minutes)
    history, threshold = run_concurrently(
        lines.sparkSession,
        [
            lambda: compute_return_history(
                returns, measures, rules.history_days, rules.recent_days
            ),
            lambda: high_value_threshold(model_data, rules),
        ],
    )
    features_with_time = attach_features(
        model_data, history, [*measures, "return_time"]
    ).select(*model_data.columns, *_derived_features(rules, threshold), "return_time")
    return FeatureBuild(features_with_time, threshold)


def features_from_lines(
    lines: DataFrame, links: DataFrame, rules: FeatureRules, threshold: float | None
) -> DataFrame:
    """Compute all twelve features from the raw lines for every return line, including voids.

    Trailing-year totals are null without a customer. ``threshold`` is the high-value threshold.
    """
    measures = [*COUNT_MEASURES, rules.recency_measure]
    window_days = (rules.history_days, rules.recent_days)
    returns = get_customer_returns(lines, links, rules.void_minutes)
    history, totals = run_concurrently(
        lines.sparkSession,
        [
            lambda: compute_return_history(
                returns, measures, *window_days, keep=["amount"]
            ),
            lambda: compute_base_features(lines, links).drop("customer_id"),
        ],
    )
    joined = skew_safe_join(history, totals, RETURN_KEY)
    features = joined.select(
        *totals.columns, "amount", *_derived_features(rules, threshold)
    )
    return features.select(*RETURN_KEY, *FEATURES)


def _void_impact_exprs() -> list[Column]:
    return [
        F.avg("num_ret").alias("avg_num_ret"),
        F.avg("num_true_ret").alias("avg_num_true_ret"),
        F.avg(F.col("num_ret") - F.col("num_true_ret")).alias("avg_difference"),
    ]


def _feature_summary_exprs(names: Sequence[str]) -> list[Column]:
    means = [
        F.avg(name).alias(f"avg_{name}")
        for name in names
        if name != "high_value_return_flag"
    ]
    return [
        *means,
        F.count_if(F.col("high_value_return_flag") == 1).alias("high_value_returns"),
    ]


def compute_void_impact(df: DataFrame) -> DataFrame:
    """Compare mean ``num_ret`` and ``num_true_ret``, and report the actual void rate."""
    void_share = F.avg(flag(F.col("is_void"))).alias("void_share")
    return df.agg(F.count("*").alias("row_count"), *_void_impact_exprs(), void_share)


def summarize_features(features: DataFrame) -> DataFrame:
    """Return one row with the row count, derived feature means and high-value return count."""
    return features.agg(
        F.count("*").alias("total_rows"), *_feature_summary_exprs(DERIVED_FEATURES)
    )


def build_report(features: DataFrame, threshold: float | None) -> DataFrame:
    """Compute a one-row validation report for a feature build in a single scan."""
    return features.agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.col("num_true_ret").isNull()).alias("null_num_true_ret"),
        F.lit(threshold).cast("double").alias("high_value_cut"),
        *_void_impact_exprs(),
        *_feature_summary_exprs(
            [name for name in DERIVED_FEATURES if name != "num_true_ret"]
        ),
    )


def preview_features(features: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return ``num_ret`` and the derived features for the first ``num_rows`` returns by key."""
    preview = features.select(*RETURN_KEY, "num_ret", *DERIVED_FEATURES)
    return preview.orderBy(*RETURN_KEY).limit(num_rows)


def fraud_rate_by_history(df: DataFrame, max_band: int = 10) -> DataFrame:
    """Report fraud and incumbent true positives by ``num_true_ret``, capped at ``max_band``."""
    is_fraud = F.col(LABEL) == 1
    band = F.least("num_true_ret", F.lit(max_band)).cast("int").alias("history_band")
    return (
        df.filter(is_labelled())
        .groupBy(band)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_fraud).alias("fraud_count"),
            F.avg(LABEL).alias("fraud_rate"),
            F.count_if(is_fraud & (predicts_fraud("model_pred") == 1)).alias(
                "caught_count"
            ),
        )
    )
