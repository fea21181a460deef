"""Streaming jobs that consume candidate scores and submitted feature rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.functions.decisions import (
    DEFAULT_THRESHOLD,
    decision_metrics,
    is_probability,
)
from returnrisk.functions.features import is_first_return
from returnrisk.functions.times import as_date
from returnrisk.models.bundle import has_bundle, load_bundle
from returnrisk.models.classifiers import TrainingSettings
from returnrisk.operators.metrics import count_outcomes
from returnrisk.operators.review import PREDICTION, PROBABILITY
from returnrisk.operators.scores import with_labels
from returnrisk.plans.scoring import fit_and_save_forest
from returnrisk.schemas import FIRST_RETURN, LABEL, RETURN_KEY
from returnrisk.scratch import materialize
from returnrisk.session import temporary_settings
from returnrisk.sources.batches import REMOVED
from returnrisk.sources.lookups import LookupTable
from returnrisk.sources.store import Destination, Store
from returnrisk.sources.tables import SourceLike
from returnrisk.streaming.feeds import (
    FeedLike,
    resolve_feed,
    consume,
    foreach_batch_sink,
    resolve_static_tables,
)
from returnrisk.streaming.tables import (
    MODEL_DAY_KEY,
    QUEUE_KEY,
    SCORES,
    get_output_table,
    get_seen_keys_table,
)

STREAM_BUNDLE = "stream_model"

# Keep state on executor disk rather than on the heap, and use changelog checkpointing.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_review_queue(
    spark: SparkSession,
    source: FeedLike,
    destination: Destination = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Maintain ``review_queue``: returns whose latest score from a model meets the threshold.

    The state store holds one small row per model and return, including cleared returns, so a late,
    stale score cannot restore a removed entry. Invalid scores are written to ``invalid_scores``.
    """
    store = Store(spark, destination)
    queue = get_output_table(store, "review_queue")
    quarantine = get_output_table(store, "invalid_scores")
    feed = resolve_feed(source, SCORES, store)
    scores = feed.stream(spark, SCORES)
    latest_scores = (
        scores.filter(is_probability("score"))
        .groupBy(*reversed(QUEUE_KEY))
        .agg(
            F.max(F.struct("scored_at", "score_id", "score")).alias("latest"),
            F.max("score").alias("highest"),
        )
    )

    def update_queue(updates: DataFrame, batch_id: int) -> None:
        ever_flagged = updates.filter(F.col("highest") >= threshold).select(
            *QUEUE_KEY, "latest.*"
        )
        queue.write(
            batch_id, ever_flagged.withColumn(REMOVED, F.col("score") < threshold)
        )

    sinks = {
        queue.name: foreach_batch_sink(latest_scores, update_queue).outputMode(
            "update"
        ),
        quarantine.name: foreach_batch_sink(
            scores.filter(~is_probability("score")),
            lambda df, batch_id: quarantine.add(batch_id, df),
        ),
    }
    with temporary_settings(spark, _ROCKSDB_STATE_SETTINGS):
        consume(feed, store, sinks)
    return queue.read()


def stream_model_metrics(
    spark: SparkSession,
    source: FeedLike,
    destination: Destination = None,
    tables: SourceLike | None = None,
) -> DataFrame:
    """Maintain ``daily_model_outcomes`` by evaluating each scoring event once against known labels.

    ``tables`` provides the ``model_data`` table containing the labels.
    """
    store = Store(spark, destination)
    static_tables = resolve_static_tables(spark, source, tables)
    outcomes = get_output_table(store, "daily_model_outcomes")
    seen_keys = get_seen_keys_table(store, outcomes.name, SCORES)
    folder = f"ledgers/{outcomes.name}/labels"
    columns = [*RETURN_KEY, LABEL]
    labels = LookupTable(
        store, folder, static_tables, "model_data", columns, RETURN_KEY
    )

    def process_batch(scores: DataFrame, batch_id: int) -> None:
        new_scores = materialize(seen_keys.unseen(batch_id, scores))
        seen_keys.write(batch_id, new_scores)
        labelled_scores = with_labels(new_scores, labels.find(new_scores))
        scores_with_date = labelled_scores.withColumn(
            "score_date", as_date("scored_at")
        )
        outcomes.accumulate(batch_id, count_outcomes(scores_with_date, MODEL_DAY_KEY))

    feed = resolve_feed(source, SCORES, store)
    valid_scores = feed.stream(spark, SCORES).filter(is_probability("score"))
    consume(
        feed, store, {outcomes.name: foreach_batch_sink(valid_scores, process_batch)}
    )
    return outcomes.read().withColumns(decision_metrics()).drop("accuracy")


def stream_score_returns(
    spark: SparkSession,
    source: FeedLike,
    destination: Destination = None,
    model_folder: Destination = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Score submitted rows as they arrive, appending each exactly once to ``scored_rows``.

    Uses the production model in ``model_folder`` if given. Otherwise, a forest is fitted on the
    source's labelled rows and saved in the destination as ``stream_model`` for later runs to reuse.
    """
    store = Store(spark, destination)
    if model_folder:
        model = load_bundle(Store(spark, model_folder))
    elif has_bundle(store, STREAM_BUNDLE):
        model = load_bundle(store, STREAM_BUNDLE)
    else:
        training_df = resolve_static_tables(spark, source, None).feature_rows()
        model = fit_and_save_forest(training_df, store, STREAM_BUNDLE, settings)
    feed = resolve_feed(source, "feature_rows", store)
    predictions = model.score(feed.stream(spark, "feature_rows")).select(
        "row_id",
        "submitted_at",
        LABEL,
        is_first_return().alias(FIRST_RETURN),
        PROBABILITY,
        PREDICTION,
    )
    output_path = str(store.path("scored_rows"))
    sink = predictions.writeStream.format("parquet").option("path", output_path)
    consume(feed, store, {"scored_rows": sink})
    return spark.read.schema(predictions.schema).parquet(output_path)
