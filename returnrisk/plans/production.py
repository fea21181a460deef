"""Jobs that use the saved production model without modifying it.

Each job loads the model from ``model_folder``, which defaults to the destination, and fails if the
folder has no model. If neither is set, a model is first trained on the source for this call only.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.functions.decisions import DEFAULT_THRESHOLD
from returnrisk.models import explanations
from returnrisk.models.bundle import get_feature_rules, load_bundle
from returnrisk.models.classifiers import TrainingSettings
from returnrisk.operators.features import features_from_lines
from returnrisk.plans.features import derive_features
from returnrisk.plans.scoring import store_scores
from returnrisk.plans.training import DEFAULT_SETTINGS, resolve_production_store
from returnrisk.schemas import FEATURE_TABLE, LABEL, RETURN_KEY
from returnrisk.scratch import materialize, scratch_scope
from returnrisk.sources.store import Destination, Store
from returnrisk.sources.tables import SourceLike, as_source, read_full_table


def describe_saved_model(
    spark: SparkSession,
    source: SourceLike | None,
    destination: Destination = None,
    model_folder: Destination = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Report model type, predictors, fill values and ranked importances using only the bundle."""
    model_store = resolve_production_store(
        spark, model_folder or destination, source, settings
    )
    return explanations.describe_predictors(spark, load_bundle(model_store))


def score_stored_table(
    spark: SparkSession,
    source: SourceLike | None,
    destination: Destination = None,
    model_folder: Destination = None,
    table: str = "feature_rows",
    threshold: float = DEFAULT_THRESHOLD,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score a table that has the twelve features, keeping all its rows and columns.

    ``table`` is a source table name, or a Parquet path if there is no source. Writes and returns
    ``scored_table``; the ``review_*`` tables hold its summary and the metrics for labelled rows.
    """
    input_df = read_full_table(spark, source, table)
    model = load_bundle(
        resolve_production_store(spark, model_folder or destination, source, settings)
    )
    return store_scores(model, input_df, Store(spark, destination), threshold)


def score_raw_returns(
    spark: SparkSession,
    source: SourceLike,
    destination: Destination = None,
    model_folder: Destination = None,
    threshold: float = DEFAULT_THRESHOLD,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score all returns using only transaction lines and customer links; write ``scored_lines``.

    All twelve features are derived with the model's saved rules and high-value threshold, so a
    return can be scored before its supplied features arrive. The output features are not imputed.
    """
    tables = as_source(spark, source)
    store = Store(spark, destination)
    model = load_bundle(
        resolve_production_store(spark, model_folder or destination, tables, settings)
    )
    rules, high_value_threshold = get_feature_rules(model)
    with scratch_scope(spark):
        features_df = features_from_lines(
            tables.lines("amount"), tables.links(), rules, high_value_threshold
        )
        return store.replace("scored_lines", model.score(features_df, threshold))


def explain_undecided_returns(
    spark: SparkSession,
    source: SourceLike,
    destination: Destination = None,
    model_folder: Destination = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each predictor's score effect per unlabelled return, relative to a typical value."""
    tables = as_source(spark, source)
    model_location = model_folder or destination
    model_store = resolve_production_store(spark, model_location, tables, settings)
    model = load_bundle(model_store)
    if model_location:
        rules, _ = get_feature_rules(model)
        features_df = derive_features(tables, rules).table
    else:
        features_df = model_store.read(FEATURE_TABLE)
    unlabelled_df = materialize(features_df.filter(F.col(LABEL).isNull()))
    return explanations.compute_predictor_effects(model, unlabelled_df, RETURN_KEY)
