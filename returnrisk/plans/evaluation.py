"""Jobs that evaluate the incumbent and the logged candidate models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.functions.decisions import DEFAULT_THRESHOLD, OUTCOMES, is_labelled
from returnrisk.functions.times import month_start
from returnrisk.operators import metrics, review, savings, scores
from returnrisk.operators.calibration import fit_calibration_bands
from returnrisk.operators.joins import skew_safe_join
from returnrisk.operators.returns import get_return_lines
from returnrisk.operators.review import PREDICTION, PROBABILITY
from returnrisk.operators.savings import CostAssumptions
from returnrisk.schemas import INCUMBENT, LABEL, RETURN_KEY, SUPPLIED_FEATURES
from returnrisk.scratch import materialize
from returnrisk.sources.exports import export_high_risk
from returnrisk.sources.store import Destination, Store
from returnrisk.sources.tables import SourceLike, as_source

MODEL_KEY = ["model"]
FRAUD_CLASS_METRICS = ["precision", "recall", "f1"]
CLASSIFICATION_METRICS = ["accuracy", *FRAUD_CLASS_METRICS, "roc_auc"]


def _load_labelled_scores(spark: SparkSession, source: SourceLike) -> DataFrame:
    tables = as_source(spark, source)
    return scores.get_labelled_scores(tables.model_data(), tables.read("score_log"))


def _load_predictions(spark: SparkSession, source: SourceLike) -> DataFrame:
    tables = as_source(spark, source)
    scored = scores.get_model_scores(tables.model_data(), tables.read("score_log"))
    return review.apply_threshold(scored.withColumnRenamed("score", PROBABILITY))


def compare_logged_models(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute five exact metrics per model and flag the best by F1. The incumbent wins ties."""
    model_metrics = metrics.classification_metrics(
        _load_labelled_scores(spark, source), MODEL_KEY
    )
    comparison = metrics.flag_best_model(
        model_metrics, ties=[F.col("model") != INCUMBENT, "model"]
    )
    return comparison.select("model", "row_count", *CLASSIFICATION_METRICS, "is_best")


def confusion_matrices(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each model's confusion matrix."""
    return metrics.confusion_matrix(_load_labelled_scores(spark, source), MODEL_KEY)


def calibrate_model_scores(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Calibrate each model's scores into bands of increasing observed fraud rate.

    Class weighting makes the raw scores overstate that rate.
    """
    return fit_calibration_bands(_load_labelled_scores(spark, source))


def roc_curves(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each model's exact ROC curve."""
    return metrics.roc_curve(_load_labelled_scores(spark, source), MODEL_KEY)


def threshold_sweep(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each model's precision, recall and F1 at thresholds from 0 to 1 in steps of 0.01."""
    threshold_metrics = metrics.threshold_sweep(
        _load_labelled_scores(spark, source), MODEL_KEY
    )
    return threshold_metrics.select(
        "model", "step", "threshold", "flagged_count", *FRAUD_CLASS_METRICS
    )


def cost_benefit(
    spark: SparkSession,
    source: SourceLike,
    economics: CostAssumptions = CostAssumptions(),
) -> DataFrame:
    """Compute each model's daily net saving in dollars and its gain over the incumbent."""
    return savings.cost_benefit(
        metrics.count_outcomes(_load_labelled_scores(spark, source), MODEL_KEY),
        economics,
    )


def best_threshold_by_retailer(
    spark: SparkSession,
    source: SourceLike,
    economics: CostAssumptions = CostAssumptions(),
) -> DataFrame:
    """Find the threshold that maximizes net saving for each retailer and model."""
    return savings.find_best_thresholds(
        _load_labelled_scores(spark, source), ["retailer_id", *MODEL_KEY], economics
    )


def incumbent_metrics_by_retailer(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the incumbent's classification metrics for each retailer."""
    scored = scores.get_incumbent_scores(as_source(spark, source).model_data()).filter(
        is_labelled()
    )
    retailer_metrics = metrics.classification_metrics(scored, ["retailer_id"])
    return retailer_metrics.select("retailer_id", *OUTCOMES, *CLASSIFICATION_METRICS)


def monthly_model_metrics(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each model's metrics by return month to detect performance degradation."""
    tables = as_source(spark, source)
    return_months = get_return_lines(tables.lines()).select(
        *RETURN_KEY, month_start("return_time").alias("month_start")
    )
    scores_with_month = skew_safe_join(
        _load_labelled_scores(spark, tables), return_months, RETURN_KEY, "inner"
    )
    group_keys = [*MODEL_KEY, "month_start"]
    return metrics.classification_metrics(scores_with_month, group_keys).selectExpr(
        *group_keys,
        "row_count",
        "fraud_count",
        "tp + fp AS flagged_count",
        *FRAUD_CLASS_METRICS,
        "roc_auc"
    )


def model_disagreements(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find returns where a candidate's prediction differs from the incumbent's."""
    tables = as_source(spark, source)
    return scores.disagreements(tables.model_data(), tables.read("score_log"))


def prediction_overview(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the returns each model scored and flagged."""
    return review.prediction_overview(_load_predictions(spark, source), MODEL_KEY)


def score_histogram(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute a histogram of each model's probabilities with 50 equal-width bins."""
    return review.score_histogram(_load_predictions(spark, source), MODEL_KEY)


def export_high_risk_returns(
    spark: SparkSession,
    source: SourceLike,
    destination: Destination = None,
    threshold: float = DEFAULT_THRESHOLD,
    min_probability: float | None = None,
    only_fraud: bool = True,
) -> DataFrame:
    """Export the returns the incumbent scores as high risk to a ranked CSV, and read it back.

    ``min_probability`` defaults to the threshold. Lower it and disable ``only_fraud`` to also
    include returns scored just below the threshold.
    """
    scored = (
        as_source(spark, source)
        .model_data()
        .withColumnRenamed("model_pred", PROBABILITY)
    )
    probability_cutoff = threshold if min_probability is None else min_probability
    high_risk = review.filter_high_risk(
        review.apply_threshold(scored, threshold), probability_cutoff, only_fraud
    )
    ranked = review.rank_by_risk(high_risk).select(
        *RETURN_KEY, "review_rank", LABEL, PROBABILITY, PREDICTION, *SUPPLIED_FEATURES
    )
    return export_high_risk(materialize(ranked), Store(spark, destination), threshold)
