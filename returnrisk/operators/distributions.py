"""Exact feature statistics: medians, drift and single-feature ROC AUC.

Spark's exact ``median`` collects all distinct values in one task. These operators compute value
counts for all features in one shuffle and then process sorted ranges of those counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.functions.decisions import is_labelled
from returnrisk.functions.numbers import ratio
from returnrisk.operators.metrics import roc_auc
from returnrisk.operators.ordered import (
    MIDDLE_POSITIONS,
    covers_position,
    midpoint,
    with_running_aggregates,
    sum_fold,
    get_values_at_positions,
)
from returnrisk.schemas import FEATURES, LABEL
from returnrisk.scratch import materialize
from returnrisk.session import create_local_df


def unpivot_features(
    df: DataFrame, features: Sequence[str] = FEATURES, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features into (feature, value) rows, casting to double and replacing NaN with null."""
    stack_args = ", ".join(
        f"'{name}', nanvl(CAST({name} AS double), NULL)" for name in features
    )
    return df.selectExpr(
        *id_cols, f"stack({len(features)}, {stack_args}) AS (feature, value)"
    )


def add_missing_feature_rows(
    stats_df: DataFrame, features: Sequence[str], count_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a row for each missing feature and fill nulls in ``count_cols`` with 0.

    ``stats_df`` must have at most one row per feature.
    """
    feature_names_df = create_local_df(
        stats_df.sparkSession, [[name] for name in features], {"feature": "string"}
    )
    return feature_names_df.join(F.broadcast(stats_df), "feature", "left").fillna(
        0, list(count_cols)
    )


def fit_medians(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute each feature's ``value_count`` and exact ``median_value`` (null if no values)."""
    value_counts_df = materialize(
        unpivot_features(df, features).dropna().groupBy("feature", "value").count()
    )
    middle_values_df = get_values_at_positions(
        value_counts_df, ["feature"], "value", MIDDLE_POSITIONS, weight="count"
    )
    median = midpoint(*map(F.col, MIDDLE_POSITIONS)).alias("median_value")
    medians_df = middle_values_df.select("feature", "value_count", median)
    return add_missing_feature_rows(medians_df, features, ["value_count"])


def single_feature_auc(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Rank features by how far their ROC AUC is from chance when used alone as the fraud score."""
    values_df = unpivot_features(df.filter(is_labelled()), features, [LABEL]).dropna()
    auc_df = roc_auc(values_df.withColumnRenamed("value", "score"), ["feature"])
    all_features_df = add_missing_feature_rows(
        auc_df, features, ["row_count", "fraud_count"]
    )
    output_cols = ["feature", "row_count", "fraud_count", "roc_auc"]
    sort_struct = F.struct(-F.coalesce("separation", F.lit(-1.0)), *output_cols)
    return (
        all_features_df.agg(
            F.sort_array(F.collect_list(sort_struct)).alias("one_per_feature")
        )
        .select(F.posexplode("one_per_feature").alias("place", "entry"))
        .selectExpr(
            *[f"entry.{name}" for name in output_cols], "place + 1 AS feature_rank"
        )
    )


def compute_input_drift(
    train_df: DataFrame, scoring_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute both datasets' null rates, medians and Kolmogorov-Smirnov distance per feature."""
    datasets = ("train", "input")
    values_df = unpivot_features(train_df, features).withColumn("side", F.lit("train"))
    values_df = values_df.union(
        unpivot_features(scoring_df, features).withColumn("side", F.lit("input"))
    )
    value_counts_df = materialize(
        values_df.groupBy("feature", "value").agg(
            *[
                F.count_if(F.col("side") == dataset).alias(dataset)
                for dataset in datasets
            ]
        )
    )
    is_missing = F.col("value").isNull()

    def build_completeness_aggs(dataset: str) -> list[Column]:
        missing_count = F.sum(F.when(is_missing, F.col(dataset)).otherwise(0))
        return [
            (F.sum(dataset) - missing_count).alias(f"{dataset}_values"),
            ratio(missing_count, F.sum(dataset)).alias(f"{dataset}_missing_share"),
        ]

    def build_median_agg(dataset: str) -> Column:
        count_below = F.col(f"{dataset}_below")
        frequency = F.col(dataset)
        total_count = F.col(f"{dataset}_values")
        middle_values = [
            F.max(
                F.when(
                    covers_position(count_below, frequency, position_fn(total_count)),
                    F.col("value"),
                )
            )
            for position_fn in MIDDLE_POSITIONS.values()
        ]
        return midpoint(*middle_values).alias(f"{dataset}_median")

    def compute_ecdf(dataset: str) -> Column:
        return ratio(F.col(f"{dataset}_below") + F.col(dataset), f"{dataset}_values")

    completeness_df = value_counts_df.groupBy("feature").agg(
        *build_completeness_aggs("train"), *build_completeness_aggs("input")
    )
    running_counts = {
        f"{dataset}_below": sum_fold(F.when(~is_missing, F.col(dataset)))
        for dataset in datasets
    }
    cdf_gap = F.when(~is_missing, F.abs(compute_ecdf("train") - compute_ecdf("input")))
    drift_df = (
        with_running_aggregates(value_counts_df, ["feature"], ["value"], running_counts)
        .join(F.broadcast(completeness_df), "feature")
        .groupBy("feature", "train_missing_share", "input_missing_share")
        .agg(
            build_median_agg("train"),
            build_median_agg("input"),
            F.max(cdf_gap).alias("max_cdf_gap"),
        )
    )
    return add_missing_feature_rows(drift_df, features)
