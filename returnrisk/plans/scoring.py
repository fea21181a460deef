"""Jobs that score new returns and prepare them for review."""

import logging
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.errors import SourceError
from returnrisk.functions.decisions import DEFAULT_THRESHOLD, is_labelled
from returnrisk.models.bundle import load_bundle, save_bundle
from returnrisk.models.classifiers import (
    FOREST,
    FraudModel,
    TrainingSettings,
    feature_importance,
)
from returnrisk.models.experiments import TrainingSet
from returnrisk.operators import metrics, review
from returnrisk.operators.joins import skew_safe_join
from returnrisk.operators.review import PREDICTION, PROBABILITY
from returnrisk.plans import intake
from returnrisk.plans.evaluation import CLASSIFICATION_METRICS
from returnrisk.plans.features import derive_features
from returnrisk.plans.training import (
    DEFAULT_SETTINGS,
    ROW_KEY,
    resolve_production_store,
)
from returnrisk.schemas import FEATURES, LABEL, RETURN_KEY
from returnrisk.scratch import materialize
from returnrisk.session import run_concurrently
from returnrisk.sources.exports import export_high_risk, export_uploads
from returnrisk.sources.store import Destination, Store
from returnrisk.sources.tables import SourceLike, as_source
from returnrisk.sources.uploads import UploadsLike, accepted_layouts, upload_files

log = logging.getLogger(__name__)

INPUT_MODEL_BUNDLE = "handed_in_model"
SCORED_TABLE = "scored_table"
TOP_FEATURES = 10
UPLOAD_KEY = ["upload_id"]


def fit_and_save_forest(
    rows: DataFrame, store: Store, name: str, settings: TrainingSettings
) -> FraudModel:
    """Fit a random forest on all labelled input rows, save it as ``name``, and reload it."""
    save_bundle(
        TrainingSet.of(rows, ROW_KEY, settings, holdout=False).fit(FOREST), store, name
    )
    return load_bundle(store, name)


def score_with_saved_model(
    spark: SparkSession,
    source: SourceLike,
    destination: Destination = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    model_folder: Destination = None,
) -> DataFrame:
    """Score every input row with a saved random forest, leaving the input values unchanged.

    Uses the production model in ``model_folder`` if given. Otherwise, fits one on the labelled
    rows and saves it in the destination as ``handed_in_model``, alongside any production model.
    """
    features_df = as_source(spark, source).feature_rows()
    if model_folder:
        model = load_bundle(Store(spark, model_folder))
    else:
        model = fit_and_save_forest(
            features_df, Store(spark, destination), INPUT_MODEL_BUNDLE, settings
        )
    return review.select_review_columns(model.score(features_df), ROW_KEY)


def score_form_entries(
    spark: SparkSession,
    source: SourceLike,
    destination: Destination = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    model_folder: Destination = None,
) -> DataFrame:
    """Score manually entered returns, filling unset fields with the form defaults.

    Loads the production model from ``model_folder``, falling back to the destination. If neither
    is given, fits a temporary random forest on the labelled input rows.
    """
    tables = as_source(spark, source)
    if folder := model_folder or destination:
        model = load_bundle(Store(spark, folder))
    else:
        model = fit_and_save_forest(
            tables.feature_rows(), Store(spark), INPUT_MODEL_BUNDLE, settings
        )
    scored_df = model.score(intake.complete_form_entries(spark, tables))
    return review.select_review_columns(scored_df, [*ROW_KEY, "defaults_used"])


def score_unlabelled_returns(
    spark: SparkSession,
    source: SourceLike,
    destination: Destination = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train on labelled returns, then write the unlabelled ones ranked by risk per retailer."""
    features_df = materialize(derive_features(as_source(spark, source)).table)
    model = TrainingSet.of(features_df, RETURN_KEY, settings, holdout=False).fit(FOREST)
    output_cols = [
        *RETURN_KEY,
        "amount",
        "model_pred",
        "num_true_ret",
        PROBABILITY,
        PREDICTION,
    ]
    scored_df = materialize(model.score(features_df).select(*output_cols, LABEL))
    labelled_df = scored_df.filter(is_labelled()).withColumnRenamed(
        PROBABILITY, "score"
    )
    train_auc = metrics.roc_auc(labelled_df).select("roc_auc").scalar()
    unlabelled_df = scored_df.filter(F.col(LABEL).isNull()).drop(LABEL)
    ranked_df = review.rank_by_risk(
        unlabelled_df, RETURN_KEY[1:], ["retailer_id"], "risk_rank"
    )
    return Store(spark, destination).replace(
        "scored_returns", ranked_df.withColumn("train_auc", train_auc)
    )


def _store_review(
    model: FraudModel,
    scored_df: DataFrame,
    store: Store,
    top_n: int,
    groups_df: DataFrame | None = None,
) -> None:
    """Write score summaries and metrics on labelled rows, overall or per group in ``groups_df``."""
    group_cols = [] if groups_df is None else groups_df.columns
    overview_df = review.prediction_overview(scored_df, group_cols)
    if groups_df is not None:
        zero_fill_cols = ["scored_returns", "predicted_frauds", "fraud_percent"]
        overview_df = groups_df.join(overview_df, group_cols, "left").fillna(
            0, zero_fill_cols
        )
    label = F.col(LABEL) if LABEL in scored_df.columns else F.lit(None).cast("int")
    labelled_df = scored_df.select(
        *group_cols, label.alias(LABEL), PREDICTION, F.col(PROBABILITY).alias("score")
    ).filter(is_labelled())
    store.replace_all(
        {
            "review_overview": overview_df,
            "review_histogram": review.score_histogram(scored_df, group_cols),
            "review_metrics": metrics.classification_metrics(
                labelled_df, group_cols, PREDICTION
            ),
            "review_confusion": metrics.confusion_matrix(
                labelled_df, group_cols, PREDICTION
            ),
            "review_sweep": metrics.threshold_sweep(labelled_df, group_cols),
            "review_top_features": feature_importance(store.spark, [model], top_n),
        }
    )


def store_scores(
    model: FraudModel,
    rows: DataFrame,
    store: Store,
    threshold: float = DEFAULT_THRESHOLD,
    top_features: int = TOP_FEATURES,
) -> DataFrame:
    """Score ``rows``, write ``scored_table`` and its summaries, and return the scored rows."""
    if store.is_read_by(SCORED_TABLE, rows):
        raise SourceError(
            f"{store.path(SCORED_TABLE)} is the input; choose another destination"
        )
    scored_df = store.replace(SCORED_TABLE, model.score(rows, threshold))
    _store_review(model, scored_df, store, top_features)
    log.info("Scored: %s", store.read("review_overview").first().asDict())
    if (metrics_row := store.read("review_metrics").first()).row_count:
        log.info("On the labelled rows: %s", metrics_row.asDict())
    return scored_df


def score_and_export_table(
    model: FraudModel,
    rows: DataFrame,
    store: Store,
    threshold: float = DEFAULT_THRESHOLD,
    min_probability: float | None = None,
    only_fraud: bool = True,
    top_features: int = TOP_FEATURES,
) -> DataFrame:
    """Score any table with the twelve features, write its summaries, and export high-risk rows.

    All scored rows are written to ``scored_table``. The export keeps every input column and is
    read back to produce the return value.
    """
    scored_df = store_scores(model, rows, store, threshold, top_features)
    export_threshold = threshold if min_probability is None else min_probability
    high_risk_df = review.filter_high_risk(scored_df, export_threshold, only_fraud)
    indexed_df = materialize(
        high_risk_df.withColumn("_row", F.monotonically_increasing_id())
    )
    tiebreak_cols = [
        name for name in (*ROW_KEY, *RETURN_KEY, "_row") if name in indexed_df.columns
    ]
    ranked_df = review.rank_by_risk(indexed_df, tiebreak_cols)
    return export_high_risk(materialize(ranked_df.drop("_row")), store, threshold)


def review_uploads(
    model: FraudModel,
    uploads: UploadsLike,
    store: Store,
    min_probability: float | None = None,
    only_fraud: bool = True,
    top_features: int = TOP_FEATURES,
    overrides: DataFrame | None = None,
) -> DataFrame:
    """Score the valid records of all accepted uploads, using each upload's own threshold.

    Writes ``rejected_uploads``, ``bad_records`` and the per-upload ``review_*`` summaries, and
    returns ``scored_uploads``. Records scoring at least ``min_probability`` (default: the upload's
    threshold) are ranked and exported; ``only_fraud`` restricts these to predicted frauds.
    ``overrides`` sets per-upload controls; the effective values are written to ``review_controls``.
    """
    layouts_df = accepted_layouts(uploads).select(
        *UPLOAD_KEY, "threshold", "has_labels", "extra_names"
    )
    controls_df = review.with_controls(
        layouts_df, min_probability, only_fraud, top_features, overrides
    )
    accepted_df = store.replace("review_controls", controls_df)
    records_df = intake.store_uploads(uploads, store)
    store.replace(
        "bad_records",
        records_df.filter("is_bad").select(*UPLOAD_KEY, "record_no", "bad_text"),
    )
    valid_df = records_df.filter("NOT is_bad").drop("is_bad", "bad_text", "threshold")
    criteria_df = accepted_df.select(
        *UPLOAD_KEY, "threshold", "min_probability", "only_fraud"
    )
    # Score before the join, which would concentrate a large upload's records in few partitions.
    joined_df = skew_safe_join(
        model.with_probability(valid_df), criteria_df, UPLOAD_KEY
    )
    scored_df = materialize(review.apply_threshold(joined_df, F.col("threshold")))
    needs_review = review.is_high_risk(F.col("min_probability"), F.col("only_fraud"))
    ranked_df = review.rank_by_risk(
        scored_df.filter(needs_review), ["record_no"], UPLOAD_KEY
    )
    stored_df = store.replace(
        "scored_uploads",
        ranked_df.unionByName(
            scored_df.filter(~needs_review), allowMissingColumns=True
        ),
    )
    run_concurrently(
        store.spark,
        [
            lambda: _store_review(
                model, stored_df, store, top_features, accepted_df.select(*UPLOAD_KEY)
            ),
            lambda: export_uploads(
                stored_df.filter(needs_review), store, accepted=accepted_df
            ),
        ],
    )
    return stored_df


def report_on_uploads(model: FraudModel, store: Store) -> DataFrame:
    """Write and return ``review_report``, one row per accepted upload. Run after ``review_uploads``.

    Counts are 0 when an upload has no matching records; metrics are null when it has no labels.
    """

    def count_by_upload(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*UPLOAD_KEY).agg(F.count("*").alias(name))

    report_df = store.read("review_controls")
    for stats_df in (
        store.read("review_overview").withColumnRenamed(
            "scored_returns", "scored_rows"
        ),
        store.read("review_metrics").withColumnRenamed("row_count", "labelled_rows"),
        count_by_upload(store.read("bad_records"), "bad_rows"),
        count_by_upload(
            store.read("scored_uploads").dropna(subset="review_rank"), "listed_rows"
        ),
    ):
        report_df = report_df.join(stats_df, UPLOAD_KEY, "left")
    ranked_features = F.lit(list(model.ranked_importances()))
    top_feature_names = F.slice(
        ranked_features, 1, F.greatest("top_features", F.lit(0))
    )
    output_df = report_df.fillna(
        0, ["bad_rows", "labelled_rows", "listed_rows"]
    ).select(
        *UPLOAD_KEY,
        "threshold",
        "scored_rows",
        "bad_rows",
        "labelled_rows",
        "predicted_frauds",
        "fraud_percent",
        "mean_probability",
        "listed_rows",
        *CLASSIFICATION_METRICS,
        F.array_join(top_feature_names, ",").alias("top_features"),
    )
    return store.replace("review_report", output_df)


def score_and_review_uploads(
    spark: SparkSession,
    source: SourceLike | None,
    destination: Destination = None,
    model_folder: Destination = None,
    csv_folder: str | PathLike | None = None,
    threshold: float | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Validate, score, summarise and export uploaded files with the saved production model.

    Loads the model from ``model_folder``, falling back to the destination. If neither is given,
    trains a temporary model first. Pass ``csv_folder`` to read CSV files instead of the uploads
    table. ``threshold`` is the default for uploads that do not specify their own.
    """
    uploads = upload_files(spark, source, csv_folder, threshold)
    model_store = resolve_production_store(
        spark, model_folder or destination, source, settings
    )
    return review_uploads(
        load_bundle(model_store), uploads, Store(spark, destination)
    ).select(
        *UPLOAD_KEY,
        "record_no",
        LABEL,
        PROBABILITY,
        PREDICTION,
        *FEATURES,
        "threshold",
        "review_rank",
    )


def upload_review_report(
    spark: SparkSession,
    source: SourceLike | None,
    destination: Destination = None,
    model_folder: Destination = None,
    csv_folder: str | PathLike | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    min_probability: float | None = 0.4,
    only_fraud: bool = False,
    top_features: int = 5,
    overrides: DataFrame | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Review uploads as ``score_and_review_uploads`` does, and report on each accepted file.

    By default, the review also includes borderline records just below the threshold. See
    ``review_uploads`` for the review controls and per-upload ``overrides``.
    """
    uploads = upload_files(spark, source, csv_folder, threshold)
    store = Store(spark, destination)
    model = load_bundle(
        resolve_production_store(spark, model_folder or destination, source, settings)
    )
    review_uploads(
        model, uploads, store, min_probability, only_fraud, top_features, overrides
    )
    return report_on_uploads(model, store)
