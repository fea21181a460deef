"""Jobs that fit models and report on them."""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.errors import ReturnRiskError
from returnrisk.models import experiments, prepare, splits
from returnrisk.models.bundle import DEFAULT_BUNDLE_NAME, load_bundle, save_bundle
from returnrisk.models.classifiers import (
    BOOSTED,
    FOREST,
    LOGISTIC,
    Predictors,
    TrainingSettings,
    feature_importance,
    fit_model,
    materialize_training_data,
)
from returnrisk.models.experiments import TrainingSet
from returnrisk.operators import metrics, quality
from returnrisk.operators.features import FeatureRules
from returnrisk.operators.review import PREDICTION, PROBABILITY
from returnrisk.plans.features import (
    derive_features,
    load_feature_rules,
    write_feature_table,
)
from returnrisk.schemas import FEATURES, LABEL, RETURN_KEY
from returnrisk.scratch import materialize
from returnrisk.session import run_concurrently, create_local_df
from returnrisk.sources.store import Destination, Store
from returnrisk.sources.tables import Source, SourceLike, as_source, load_table

log = logging.getLogger(__name__)

DEFAULT_SETTINGS = TrainingSettings()
ROW_KEY = ["row_id"]

# Number of rows used to verify that a reloaded model scores the same as the original.
RELOAD_CHECK_ROWS = 1000


def load_training_set(
    features: Source, settings: TrainingSettings, folds: bool = False
) -> TrainingSet:
    """Load the labelled returns from the stored feature table and split them for training."""
    features_df = load_table(features, LABEL, [*FEATURES, "model_pred", *RETURN_KEY])
    return TrainingSet.of(features_df, RETURN_KEY, settings, folds=folds)


def _log_table(title: str, small_df: DataFrame) -> None:
    for row in small_df.collect():
        log.info("%s: %s", title, row.asDict())


def compare_on_stored_features(
    store: Store, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train and compare the models on the store's existing feature table.

    Writes and returns ``model_comparison``. Also writes ``cross_validation``,
    ``confusion_matrices``, ``roc_curves``, ``daily_savings``, ``feature_importances``,
    ``missing_values`` and ``split_summary``.
    """
    dataset = load_training_set(store, settings, folds=True)
    log.info("Decided returns: %s", dataset.counts)
    reports = store.replace_all(
        {
            **experiments.compare_models(dataset),
            "missing_values": quality.profile_columns(dataset.rows.select(*FEATURES)),
            "split_summary": splits.split_summary(dataset.rows),
        }
    )
    for table_name in ("missing_values", "split_summary", "model_comparison"):
        _log_table(table_name, reports[table_name])
    return reports["model_comparison"].orderBy("model_order")


def train_and_save_from_stored_features(
    store: Store, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit the production random forest on the store's feature table and save it there as a bundle.

    The bundle is reloaded and must reproduce the fitted model's scores exactly on a holdout sample.
    Returns one row per predictor of the reloaded model, with metrics on the full holdout set.
    """
    dataset = load_training_set(store, settings)
    model = dataset.fit(FOREST)
    save_bundle(model, store, feature_rules=load_feature_rules(store))
    reloaded = load_bundle(store)
    comparison_df = reloaded.with_probability(
        model.with_probability(dataset.test.limit(RELOAD_CHECK_ROWS), "score")
    )
    scored_df = reloaded.classify(dataset.test).select(
        LABEL, F.col(PROBABILITY).alias("score"), PREDICTION
    )
    mismatch_count, predictions_df = run_concurrently(
        store.spark,
        [
            comparison_df.filter(f"score != {PROBABILITY}").count,
            partial(materialize, scored_df),
        ],
    )
    if mismatch_count:
        raise ReturnRiskError(
            f"{store.path(DEFAULT_BUNDLE_NAME)} scores differently from the fitted model"
        )
    reports = store.replace_all(
        {
            "split_summary": splits.split_summary(dataset.rows),
            "holdout_metrics": metrics.classification_metrics(
                predictions_df, prediction=PREDICTION
            ),
        }
    )
    for table_name, report_df in reports.items():
        _log_table(table_name, report_df)
    metrics_row = reports["holdout_metrics"].select("f1", "roc_auc").first()
    split_sizes = (dataset.counts.total - dataset.test_size, dataset.test_size)
    rows = [
        (
            name,
            feature_no,
            reloaded.predictors.medians[name],
            importance,
            *split_sizes,
            *metrics_row,
        )
        for feature_no, (name, importance) in enumerate(
            reloaded.importances().items(), start=1
        )
    ]
    schema = {
        "feature": "string",
        "feature_no": "int",
        "fill_value": "double",
        "importance": "double",
        "train_rows": "bigint",
        "test_rows": "bigint",
        "f1": "double",
        "roc_auc": "double",
    }
    return create_local_df(store.spark, rows, schema)


def train_and_compare_models(
    spark: SparkSession,
    source: SourceLike,
    destination: Destination = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the features, then compare three classifiers with the incumbent and flag the best."""
    store = Store(spark, destination)
    write_feature_table(as_source(spark, source), store)
    return compare_on_stored_features(store, settings)


def train_and_save_model(
    spark: SparkSession,
    source: SourceLike,
    destination: Destination = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the features, then fit and save the production random forest."""
    store = Store(spark, destination)
    write_feature_table(as_source(spark, source), store)
    return train_and_save_from_stored_features(store, settings)


def resolve_production_store(
    spark: SparkSession,
    folder: Destination,
    source: SourceLike | None,
    settings: TrainingSettings,
) -> Store:
    """Return the model store at ``folder`` or, if unset, a scratch store with a newly trained model."""
    store = Store(spark, folder)
    if not folder:
        if source is None:
            raise ReturnRiskError("Name a saved model, or a source to train one on")
        log.info("No saved model was named; training one in %s", store.location)
        train_and_save_model(spark, source, store.location, settings)
    return store


def run_full_workflow(
    spark: SparkSession,
    source: SourceLike,
    destination: Destination = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    rules: FeatureRules = FeatureRules(),
) -> DataFrame:
    """Write the feature table from raw tables, compare the models, and report on both stages."""
    tables = as_source(spark, source)
    store = Store(spark, destination)
    features = write_feature_table(tables, store, rules)
    labelled_count = prepare.ClassCounts.of(features.rows).total
    return compare_on_stored_features(store, settings).select(
        "model",
        "model_order",
        F.lit(features.report["total_rows"]).cast("bigint").alias("stored_rows"),
        F.lit(labelled_count).cast("bigint").alias("labelled_rows"),
        "test_rows",
        F.lit(features.report["avg_num_true_ret"])
        .cast("double")
        .alias("avg_num_true_ret"),
        F.lit(features.report["high_value_cut"]).cast("double").alias("high_value_cut"),
        "f1",
        "roc_auc",
        "is_best",
    )


def incumbent_holdout_metrics(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute baseline metrics for the incumbent on the holdout set, without fitting a model."""
    model_data = as_source(spark, source).model_data()
    return experiments.evaluate_incumbent(splits.stratified_split(model_data))


def new_feature_uplift(
    spark: SparkSession,
    source: SourceLike,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Measure the uplift of the true-return count and other derived features over the five supplied."""
    features_df = materialize(derive_features(as_source(spark, source)).table)
    return experiments.compute_feature_uplift(
        TrainingSet.of(features_df, RETURN_KEY, settings)
    )


def out_of_time_backtest(
    spark: SparkSession,
    source: SourceLike,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Backtest a random forest, retrained at the start of each year, against the incumbent."""
    return experiments.backtest(
        derive_features(as_source(spark, source)).timed, settings
    )


def _training_set_from_source(
    spark: SparkSession, source: SourceLike, settings: TrainingSettings, **parts: bool
) -> TrainingSet:
    return TrainingSet.of(
        as_source(spark, source).feature_rows(), ROW_KEY, settings, **parts
    )


def _fit_and_predict(kind: str, dataset: TrainingSet) -> DataFrame:
    scored_df = dataset.fit(kind).classify(dataset.rows)
    return scored_df.select(*ROW_KEY, LABEL, "split", PROBABILITY, PREDICTION)


def train_logistic_model(
    spark: SparkSession,
    source: SourceLike,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit logistic regression on the input rows, and score the training and holdout sets."""
    return _fit_and_predict(
        LOGISTIC, _training_set_from_source(spark, source, settings)
    )


def train_forest_model(
    spark: SparkSession,
    source: SourceLike,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit a random forest on the input rows, and score the training and holdout sets."""
    return _fit_and_predict(FOREST, _training_set_from_source(spark, source, settings))


def train_boosted_model(
    spark: SparkSession,
    source: SourceLike,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit boosted trees on the input rows, and score the training and holdout sets."""
    return _fit_and_predict(BOOSTED, _training_set_from_source(spark, source, settings))


def cross_validate_models(
    spark: SparkSession,
    source: SourceLike,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Measure each classifier's ROC-AUC stability with five-fold cross-validation on the input rows."""
    dataset = _training_set_from_source(
        spark, source, settings, holdout=False, folds=True
    )
    return experiments.cross_validate(dataset)


def tree_feature_importances(
    spark: SparkSession,
    source: SourceLike,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return feature importances for the random forest and the boosted trees."""
    return feature_importance(
        spark, _training_set_from_source(spark, source, settings).fit_trees()
    )


def logistic_coefficients(
    spark: SparkSession,
    source: SourceLike,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each predictor's effect on the log-odds of fraud per standard deviation.

    Constant or all-null predictors get 0. The result is empty unless both classes are present.
    """
    train_df = prepare.select_model_columns(
        as_source(spark, source).feature_rows(), ROW_KEY
    )
    coefficients = {}
    if (class_counts := prepare.ClassCounts.of(train_df)).has_both:
        train_df = materialize_training_data(train_df, ROW_KEY, class_counts.total)
        predictors = Predictors.ignoring_empty(
            prepare.fit_predictor_medians(train_df)
        ).scaled_on(train_df)
        # Coefficients of correlated predictors converge much more slowly than the probabilities.
        strict_settings = replace(
            settings, logistic_tolerance=min(settings.logistic_tolerance, 1e-10)
        )
        coefficients = fit_model(
            LOGISTIC, train_df, class_counts, predictors, strict_settings
        ).coefficients()
    return create_local_df(
        spark, coefficients.items(), {"term": "string", "coefficient": "double"}
    )
