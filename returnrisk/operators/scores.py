"""Resolve current scores from the model table (incumbent) and the score log (candidates)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.functions.decisions import is_labelled, is_probability, predicts_fraud
from returnrisk.operators.joins import skew_safe_join
from returnrisk.schemas import INCUMBENT, LABEL, RETURN_KEY


def get_latest_scores(score_log_df: DataFrame) -> DataFrame:
    """Select the latest valid score per model and return, by ``scored_at`` then ``score_id``."""
    latest_score = F.max_by("score", F.struct("scored_at", "score_id"))
    # This runs as a sort-based aggregation, so put the most selective key first.
    return (
        score_log_df.filter(is_probability("score"))
        .groupBy("transaction_id", "item_id", "retailer_id", "model_name")
        .agg(latest_score.alias("score"))
        .select("model_name", *RETURN_KEY, "score")
    )


def get_incumbent_scores(model_df: DataFrame) -> DataFrame:
    """Select the incumbent's valid scores as (model, return key, score, label)."""
    return model_df.filter(is_probability("model_pred")).select(
        F.lit(INCUMBENT).alias("model"),
        *RETURN_KEY,
        F.col("model_pred").alias("score"),
        LABEL,
    )


def _get_candidate_scores(score_log_df: DataFrame) -> DataFrame:
    candidates_df = score_log_df.filter(F.col("model_name") != INCUMBENT)
    return get_latest_scores(candidates_df).withColumnRenamed("model_name", "model")


def get_model_scores(model_df: DataFrame, score_log_df: DataFrame) -> DataFrame:
    """Select one score per model and return, including unknown and unlabelled returns."""
    return (
        get_incumbent_scores(model_df)
        .drop(LABEL)
        .unionByName(_get_candidate_scores(score_log_df))
    )


def with_labels(scores_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Join scores to their labels, dropping unlabelled returns."""
    labels_df = model_df.filter(is_labelled()).select(*RETURN_KEY, LABEL)
    return skew_safe_join(scores_df, labels_df, RETURN_KEY, "inner")


def get_labelled_scores(model_df: DataFrame, score_log_df: DataFrame) -> DataFrame:
    """Select one score per model and labelled return, with the label for evaluation."""
    candidates_df = with_labels(_get_candidate_scores(score_log_df), model_df)
    return (
        get_incumbent_scores(model_df).filter(is_labelled()).unionByName(candidates_df)
    )


def disagreements(model_df: DataFrame, score_log_df: DataFrame) -> DataFrame:
    """Find returns where a candidate and the incumbent disagree, and report which was correct."""
    incumbent_df = model_df.filter(is_probability("model_pred")).select(
        *RETURN_KEY, "model_pred", LABEL
    )
    prediction = predicts_fraud("score")
    direction = F.when(prediction == 1, "newly_flagged").otherwise("newly_cleared")
    outcome = F.when(prediction == F.col(LABEL), "fixed").when(is_labelled(), "broken")
    return (
        skew_safe_join(
            get_latest_scores(score_log_df), incumbent_df, RETURN_KEY, "inner"
        )
        .filter(prediction != predicts_fraud("model_pred"))
        .select(
            "model_name",
            *RETURN_KEY,
            "score",
            "model_pred",
            LABEL,
            direction.alias("direction"),
            outcome.otherwise("undecided").alias("outcome"),
        )
    )
