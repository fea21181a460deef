"""Approximate jobs that accept a small, documented error in exchange for a single cheap pass."""

from pyspark.sql import DataFrame, SparkSession

from returnrisk.operators import sketches
from returnrisk.operators.returns import attach_customer, get_return_lines
from returnrisk.operators.scores import get_labelled_scores
from returnrisk.sources.tables import SourceLike, as_source


def _load_returns_with_customer(spark: SparkSession, source: SourceLike) -> DataFrame:
    tables = as_source(spark, source)
    return attach_customer(get_return_lines(tables.lines()), tables.links(), "inner")


def approx_high_value_threshold(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate each retailer's top-decile amount threshold without sorting."""
    return sketches.estimate_high_value_thresholds(
        as_source(spark, source).model_data()
    )


def approx_feature_quantiles(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate the median, quartiles and tail quantiles of every input feature."""
    return sketches.estimate_feature_quantiles(as_source(spark, source).feature_rows())


def approx_roc_auc(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate each model's ROC-AUC, with bounds guaranteed to contain the exact value."""
    tables = as_source(spark, source)
    labelled_scores = get_labelled_scores(tables.model_data(), tables.read("score_log"))
    return sketches.approximate_roc_auc(labelled_scores, ["model"])


def approx_returning_customers(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate the distinct count of customers with a return, per month and over twelve months."""
    return sketches.estimate_returning_customers(
        _load_returns_with_customer(spark, source)
    )


def approx_heavy_returners(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find accounts with at least 0.1% of all returns, such as shared walk-in accounts."""
    return sketches.find_heavy_returners(_load_returns_with_customer(spark, source))
