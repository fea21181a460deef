"""Incrementally refresh stored history features, one load at a time, without a full rebuild."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.functions.times import timestamp_literal
from returnrisk.operators.history import HISTORY_DAYS, compute_return_history
from returnrisk.operators.joins import skew_safe_join
from returnrisk.schemas import RETURN_KEY
from returnrisk.scratch import materialize, scratch_scope
from returnrisk.sources.batches import BATCH
from returnrisk.sources.store import Destination, Store
from returnrisk.sources.tables import Source, SourceLike, as_source
from returnrisk.streaming.ledger import Ledger, LedgerView
from returnrisk.streaming.tables import HISTORY_FEATURES, get_output_table


def _with_history_features(
    view: LedgerView, returns: DataFrame, *keep: str
) -> DataFrame:
    measures = ["num_true_ret", "days_since_oldest_return"]
    history = compute_return_history(view.judge(returns), measures, keep=keep)
    return history.withColumnsRenamed(dict(zip(measures, HISTORY_FEATURES)))


def _recompute_affected_features(view: LedgerView) -> DataFrame:
    """Recompute features for affected returns and for returns whose history includes them."""
    affected = materialize(view.touched_returns())
    history = view.returns_around(affected, HISTORY_DAYS, HISTORY_DAYS)
    unlinked = affected.filter("customer_id IS NULL").withColumn(
        "since", F.col("return_time")
    )
    features = _with_history_features(
        view, materialize(history.unionByName(unlinked)), "since"
    )
    return features.filter("return_time >= since").select(
        *RETURN_KEY, *HISTORY_FEATURES
    )


class HistoryTable:
    """The stored ``history_features`` table, which matches a full rebuild after each load.

    ``tables`` provides the customer links, which are snapshotted when the first load is merged.
    """

    def __init__(self, store: Store, tables: Source):
        self.spark = store.spark
        self.table = get_output_table(store, "history_features")
        self.ledger = Ledger(store, self.table.name, tables)

    @property
    def next_load(self) -> int:
        return self.table.last_batch() + 1

    def apply(self, load_id: int, lines: DataFrame) -> None:
        """Merge the load with zero-based ``load_id``, skipping it if already merged."""
        if self.table.has(load_id):
            return
        if load_id != (expected_id := self.next_load):
            raise ValueError(
                f"Load {expected_id} has to be merged before load {load_id}"
            )
        with scratch_scope(self.spark):
            self.table.write(
                load_id, self._changes(load_id, self.ledger.add(load_id, lines))
            )

    def _changes(self, load_id: int, view: LedgerView) -> DataFrame:
        if load_id == 0:
            initial_features = _with_history_features(view, view.new_returns)
            return initial_features.withColumn("merge_action", F.lit("inserted"))
        recomputed = materialize(_recompute_affected_features(view))
        values = F.struct(*HISTORY_FEATURES)
        stored = self.table.state(load_id, recomputed).select(
            *RETURN_KEY, values.alias("stored")
        )
        action = F.when(F.col("stored").isNull(), "inserted").otherwise("updated")
        upserts = skew_safe_join(recomputed, stored, RETURN_KEY).filter(
            ~values.eqNullSafe(F.col("stored"))
        )
        return upserts.withColumn("merge_action", action)

    def read(self) -> DataFrame:
        """Read every return's features, with the ``merge_action`` applied by the latest load."""
        last_batch_id = self.table.last_batch()
        action = F.when(F.col(BATCH) == last_batch_id, F.col("merge_action")).otherwise(
            "unchanged"
        )
        return (
            self.table.state(last_batch_id + 1)
            .withColumn("merge_action", action)
            .drop(BATCH)
        )


def incremental_feature_refresh(
    spark: SparkSession,
    source: SourceLike,
    destination: Destination = None,
    recent_days: int = 90,
) -> DataFrame:
    """Backfill features as of ``recent_days`` before the last load, then merge the newer lines."""
    tables = as_source(spark, source)
    store = Store(spark, destination)
    lines = tables.read("transaction_lines")
    history = HistoryTable(store, tables)
    num_rows, max_loaded_at = lines.agg(F.count("*"), F.max("loaded_at")).first()
    if num_rows:
        store.require_same_input(
            history.table.name, num_rows, max_loaded_at, recent_days
        )
        is_recent = F.col("loaded_at") >= timestamp_literal(
            max_loaded_at - timedelta(recent_days)
        )
        history.apply(0, lines.filter(~is_recent))
        history.apply(1, lines.filter(is_recent))
    return history.read()
