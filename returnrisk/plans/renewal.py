"""Jobs that tune the production model's hyperparameters or retrain it on newer returns."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from returnrisk.models import experiments, splits
from returnrisk.models.bundle import get_feature_rules, load_bundle, save_bundle
from returnrisk.models.classifiers import (
    FOREST,
    FraudModel,
    Predictors,
    TrainingSettings,
    fit_model,
    materialize_training_data,
)
from returnrisk.models.prepare import (
    ClassCounts,
    select_model_columns,
    fit_predictor_medians,
)
from returnrisk.operators import metrics
from returnrisk.operators.features import FeatureRules
from returnrisk.operators.ordered import with_row_number
from returnrisk.operators.review import PREDICTION, PROBABILITY
from returnrisk.plans.features import (
    derive_features,
    load_feature_rules,
    write_feature_table,
)
from returnrisk.plans.training import DEFAULT_SETTINGS, load_training_set
from returnrisk.schemas import RETURN_KEY
from returnrisk.scratch import materialize
from returnrisk.session import run_concurrently, create_local_df
from returnrisk.sources.store import Destination, Store
from returnrisk.sources.tables import SourceLike, as_source

log = logging.getLogger(__name__)

DEPTHS = (4, 8, 12)
TUNED_FOLDER = "tuned_model"
CURRENT, RETRAINED = "current", "retrained"

_COUNT_COLUMNS = ["train_rows", "train_frauds", "test_rows", "test_frauds", "tp", "fp"]
_COMPARISON_SCHEMA = {
    "model": "string",
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    "f1": "double",
    "roc_auc": "double",
    "in_production": "boolean",
}


def tune_on_stored_features(
    store: Store,
    depths: Sequence[int] = DEPTHS,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Tune the forest's depth on the stored feature table; write and return ``depth_search``.

    The holdout set is excluded from medians, training and model selection. The best model is
    refitted and saved to the store's ``tuned_model`` folder, which scoring jobs accept as their
    ``model_folder``.
    """
    training_set = load_training_set(store, replace(settings, medians_from="train"))
    best_model, report_df = experiments.tune_depth(training_set, RETURN_KEY, depths)
    tuned_store = Store(store.spark, str(store.path(TUNED_FOLDER)))
    save_bundle(best_model, tuned_store, feature_rules=load_feature_rules(store))
    return store.replace("depth_search", report_df)


def tune_forest_depth(
    spark: SparkSession,
    source: SourceLike,
    destination: Destination = None,
    depths: Sequence[int] = DEPTHS,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build features, tune the forest's depth by cross-validation and save the model separately."""
    store = Store(spark, destination)
    write_feature_table(as_source(spark, source), store)
    return tune_on_stored_features(store, depths, settings)


def _rank_by_return_time(features_df: DataFrame) -> tuple[DataFrame, ClassCounts]:
    """Materialize labelled, timestamped returns for training, ranked by time from 1 in ``place``."""
    sort_columns = ["return_time", *RETURN_KEY]
    labelled_df = materialize(
        select_model_columns(features_df.dropna(subset="return_time"), sort_columns)
    )
    counts = ClassCounts.of(labelled_df)
    counts.require_both()
    return (
        materialize_training_data(
            with_row_number(labelled_df, [], sort_columns, "place"),
            RETURN_KEY,
            counts.total,
        ),
        counts,
    )


def _evaluate_saved_model(model: FraudModel, test: DataFrame) -> Row:
    """Evaluate a saved model, flagging high-value returns with its own fitted threshold."""
    rules, high_value_threshold = get_feature_rules(model)
    scored_df = model.classify(
        test.withColumn(
            "high_value_return_flag", rules.high_value_flag(high_value_threshold)
        )
    )
    predictions_df = scored_df.withColumnRenamed(PROBABILITY, "score")
    metrics_df = metrics.classification_metrics(predictions_df, prediction=PREDICTION)
    return metrics_df.select(
        "row_count", "fraud_count", "tp", "fp", "f1", "roc_auc"
    ).first()


def retrain_and_promote_model(
    spark: SparkSession,
    source: SourceLike,
    model_folder: Destination = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Retrain the forest and promote it if it beats the current model's F1 on the latest returns.

    Both models are loaded from their bundles and evaluated on the latest ``test_share`` of the
    labelled returns; the rest are used for retraining. The production store is written last and
    only gains a new version, so a failed or interrupted run leaves a complete model in place. If
    the current model was trained on the test returns, data leakage biases the comparison in its
    favour; wait for newer data.

    Without ``model_folder`` this is a dry run in a scratch folder: a forest fitted on the first
    three quarters of the training returns serves as the current model.
    """
    stores = {CURRENT: Store(spark, model_folder), RETRAINED: Store(spark)}
    models = {CURRENT: load_bundle(stores[CURRENT])} if model_folder else {}
    rules = get_feature_rules(models[CURRENT])[0] if model_folder else FeatureRules()
    feature_build = derive_features(as_source(spark, source), rules)
    applied_rules = asdict(rules) | {"high_value_cut": feature_build.high_value_cut}
    ranked_df, counts = _rank_by_return_time(feature_build.timed)
    train_size = (
        counts.total - splits.compute_holdout_sizes(counts, settings.test_share).total
    )
    train_size_by_model = {CURRENT: train_size * 3 // 4, RETRAINED: train_size}

    def train_and_reload(name: str) -> FraudModel:
        train_df = ranked_df.filter(F.col("place") <= train_size_by_model[name])
        train_counts = ClassCounts.of(train_df)
        train_counts.require_both()
        forest = fit_model(
            FOREST,
            train_df,
            train_counts,
            Predictors(fit_predictor_medians(train_df)),
            settings,
        )
        save_bundle(forest, stores[name], feature_rules=applied_rules)
        return load_bundle(stores[name])

    untrained = [name for name in stores if name not in models]
    models |= zip(
        untrained,
        run_concurrently(
            spark, [partial(train_and_reload, name) for name in untrained]
        ),
    )
    test_df = ranked_df.filter(F.col("place") > train_size)
    evaluation_tasks = [
        partial(_evaluate_saved_model, model, test_df) for model in models.values()
    ]
    results = dict(zip(models, run_concurrently(spark, evaluation_tasks)))
    best_model_name = (
        RETRAINED if results[RETRAINED].f1 > results[CURRENT].f1 else CURRENT
    )
    if best_model_name == RETRAINED:
        save_bundle(models[RETRAINED], stores[CURRENT], feature_rules=applied_rules)
    log.info(
        "The %s model is in production at %s", best_model_name, stores[CURRENT].location
    )

    def build_report_row(name: str) -> tuple:
        train_counts = models[name].train_counts
        train_stats = (
            (train_counts.total, train_counts.frauds) if train_counts else (None, None)
        )
        return name, *train_stats, *results[name], name == best_model_name

    return create_local_df(spark, map(build_report_row, stores), _COMPARISON_SCHEMA)
