"""Model summaries and per-return score explanations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.models.classifiers import (
    BOOSTED,
    FOREST,
    LOGISTIC,
    TREE_KINDS,
    FraudModel,
)
from returnrisk.models.prepare import impute_predictor
from returnrisk.operators.review import PROBABILITY
from returnrisk.session import create_local_df

MODEL_DISPLAY_NAMES = {
    LOGISTIC: "Logistic Regression",
    FOREST: "Random Forest",
    BOOSTED: "Gradient-Boosted Trees",
}

_DESCRIPTION_SCHEMA = {
    "feature": "string",
    "feature_no": "int",
    "is_input": "boolean",
    "fill_value": "double",
    "importance": "double",
    "importance_rank": "int",
    "model_kind": "string",
    "tree_count": "int",
    "predictor_count": "int",
    "high_value_cut": "double",
}


def describe_predictors(spark: SparkSession, model: FraudModel) -> DataFrame:
    """Return one row per predictor with its fill value and, for trees, its importance and rank."""
    names = model.predictors.names
    medians = model.predictors.medians
    importances, num_trees = dict.fromkeys(names, (None, None)), 0
    if model.kind in TREE_KINDS:
        ranking = enumerate(model.ranked_importances().items(), start=1)
        importances = {name: (importance, rank) for rank, (name, importance) in ranking}
        num_trees = model.classifier.getNumTrees
    high_value_threshold = (model.feature_rules or {}).get("high_value_cut")
    model_info = (
        MODEL_DISPLAY_NAMES[model.kind],
        num_trees,
        len(names),
        high_value_threshold,
    )
    rows = [
        (
            name,
            i,
            name in model.predictors.inputs,
            medians[name],
            *importances[name],
            *model_info,
        )
        for i, name in enumerate(names, start=1)
    ]
    return create_local_df(spark, rows, _DESCRIPTION_SCHEMA)


def compute_predictor_effects(
    model: FraudModel, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute, per row and predictor, the score minus the score with that predictor at its median.

    The other predictors are held fixed, even those derived from the replaced one. Effects are
    ranked in descending order, with ties broken by name. Variants are scored and sorted within
    each row, which avoids shuffling the much larger output.
    """
    predictors = model.predictors
    variants = {f"_at_{name}": [name] for name in predictors.names}
    scored_df = model.with_probabilities(df, {PROBABILITY: [], **variants})

    def build_reason(name: str) -> Column:
        score_at_median = F.col(f"_at_{name}")
        return F.struct(
            (score_at_median - F.col(PROBABILITY)).alias("order"),
            F.lit(name).alias("feature"),
            impute_predictor(name, predictors.medians)
            .cast("double")
            .alias("feature_value"),
            F.lit(predictors.medians[name]).cast("double").alias("typical_value"),
            score_at_median.alias("probability_at_typical"),
        )

    reasons = F.sort_array(F.array(*map(build_reason, predictors.names)))
    exploded_df = scored_df.select(
        *keys, PROBABILITY, F.posexplode_outer(reasons).alias("place", "reason")
    )
    return exploded_df.select(
        *keys,
        "reason.feature",
        "reason.feature_value",
        "reason.typical_value",
        PROBABILITY,
        "reason.probability_at_typical",
        (F.col(PROBABILITY) - F.col("reason.probability_at_typical")).alias("effect"),
        (F.col("place") + 1).alias("reason_rank"),
    )
