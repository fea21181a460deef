"""Jobs that preprocess and profile labelled returns for training."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.functions.decisions import is_labelled
from returnrisk.models import prepare, splits
from returnrisk.operators import distributions, quality
from returnrisk.plans.features import derive_features
from returnrisk.schemas import FEATURES, LABEL, PREDICTORS, RETURN_KEY
from returnrisk.scratch import materialize
from returnrisk.sources.store import Destination, Store
from returnrisk.sources.tables import SourceLike, as_source

log = logging.getLogger(__name__)

MEDIANS_TABLE = "feature_medians"


def _load_labels(spark: SparkSession, source: SourceLike) -> DataFrame:
    return as_source(spark, source).read("model_data", [*RETURN_KEY, LABEL])


def class_balance(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the class distribution and the weights that correct for class imbalance."""
    return prepare.class_distribution(_load_labels(spark, source))


def training_weights(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Add class weights to each labelled return, for training outside this library."""
    return prepare.with_class_weights(_load_labels(spark, source))


def feature_medians(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the exact median of each input feature."""
    return distributions.fit_medians(as_source(spark, source).feature_rows())


def prepare_training_matrix(
    spark: SparkSession, source: SourceLike, destination: Destination = None
) -> DataFrame:
    """Build the training matrix: key, label and thirteen imputed predictors per labelled return.

    Writes ``feature_medians`` for later scoring and the pre-imputation ``missing_values`` profile.
    """
    features_df = derive_features(as_source(spark, source)).table
    train_df = materialize(prepare.select_model_columns(features_df, RETURN_KEY))
    stored_tables = Store(spark, destination).replace_all(
        {
            MEDIANS_TABLE: distributions.fit_medians(train_df),
            "missing_values": quality.profile_columns(train_df.select(*FEATURES)),
        }
    )
    missing_counts = (
        stored_tables["missing_values"].select("column_name", "missing_count").collect()
    )
    log.info("Missing values before filling: %s", dict(missing_counts))
    return prepare.impute(
        train_df, prepare.collect_medians(stored_tables[MEDIANS_TABLE])
    )


def impute_with_stored_medians(
    spark: SparkSession, source: SourceLike, destination: Destination = None
) -> DataFrame:
    """Store the medians of the labelled rows and impute unlabelled rows from the stored values."""
    features_df = as_source(spark, source).feature_rows()
    medians_df = distributions.fit_medians(features_df.filter(is_labelled()))
    stored_medians_df = Store(spark, destination).replace(MEDIANS_TABLE, medians_df)
    unlabelled_df = features_df.filter(F.col(LABEL).isNull()).drop(LABEL)
    return prepare.impute(unlabelled_df, prepare.collect_medians(stored_medians_df))


def standardize_features(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Impute and standardize all input rows using statistics fitted on labelled rows only."""
    features_df = as_source(spark, source).feature_rows()
    medians = prepare.collect_medians(
        distributions.fit_medians(features_df.filter(is_labelled()))
    )
    imputed_df = prepare.impute(features_df, medians)
    scaled_df = prepare.standardize(
        imputed_df, prepare.fit_scaling(imputed_df.filter(is_labelled()))
    )
    return scaled_df.select(
        "row_id", is_labelled().eqNullSafe(True).alias("is_training"), *PREDICTORS
    )


def stratified_holdout_split(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Split labelled returns 80/20, stratified by label, and log each split's fraud rate."""
    split_df = splits.stratified_split(_load_labels(spark, source))
    for summary in splits.split_summary(split_df).collect():
        log.info("Split: %s", summary.asDict())
    return split_df


def holdout_split_summary(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report the size and fraud rate of the training and holdout sets."""
    return splits.split_summary(splits.stratified_split(_load_labels(spark, source)))


def stratified_folds(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Assign labelled returns to five folds, stratified by label."""
    return splits.stratified_folds(_load_labels(spark, source))


def single_feature_auc(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Rank input features by how well each separates the classes, using univariate ROC AUC."""
    return distributions.single_feature_auc(as_source(spark, source).feature_rows())


def scoring_input_drift(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Measure distribution drift between the training feature table and the scoring input."""
    tables = as_source(spark, source)
    return distributions.compute_input_drift(
        derive_features(tables).table, tables.feature_rows()
    )
