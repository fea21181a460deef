"""Streaming jobs that consume the transaction line feed.

``source`` is a ``Feed``, or a table source whose lines are replayed as one. Each job processes
all available input and returns the current state of its output table.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.functions import dollars
from returnrisk.functions.times import (
    DAY,
    SECOND,
    elapsed,
    micros_between,
    timestamp_literal,
)
from returnrisk.operators.activity import daily_activity
from returnrisk.operators.arrival import (
    count_returns_as_of_load,
    compute_history_changes,
)
from returnrisk.operators.history import HISTORY_DAYS
from returnrisk.operators.joins import skew_safe_join
from returnrisk.operators.returns import has_sale_code
from returnrisk.schemas import CUSTOMER_KEY
from returnrisk.scratch import materialize, scratch_scope
from returnrisk.session import run_concurrently
from returnrisk.sources.batches import BATCH, REMOVED
from returnrisk.sources.store import Destination, Store
from returnrisk.sources.tables import Source, SourceLike
from returnrisk.streaming.feeds import (
    BatchHandler,
    FeedLike,
    resolve_feed,
    consume,
    foreach_batch_sink,
    resolve_static_tables,
)
from returnrisk.streaming.ledger import Ledger, LedgerView
from returnrisk.streaming.tables import LINES, get_output_table, get_seen_keys_table


def _consume_line_feed(
    source: FeedLike, store: Store, job_name: str, handler: BatchHandler
) -> None:
    feed = resolve_feed(source, LINES, store)
    consume(
        feed,
        store,
        {job_name: foreach_batch_sink(feed.stream(store.spark, LINES), handler)},
    )


def stream_line_ingest(
    spark: SparkSession, source: FeedLike, destination: Destination = None
) -> DataFrame:
    """Ingest lines exactly once into ``clean_lines``; bad sale codes go to ``quarantined_lines``."""
    store = Store(spark, destination)
    clean = get_output_table(store, "clean_lines")
    quarantine = get_output_table(store, "quarantined_lines")

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            [
                lambda: clean.add(batch_id, lines.filter(has_sale_code())),
                lambda: quarantine.add(batch_id, lines.filter(~has_sale_code())),
            ],
        )

    _consume_line_feed(source, store, clean.name, process_batch)
    return clean.read()


def stream_daily_activity(
    spark: SparkSession, source: FeedLike, destination: Destination = None
) -> DataFrame:
    """Maintain ``daily_activity``: totals by retailer and event date, including late lines."""
    store = Store(spark, destination)
    activity = get_output_table(store, "daily_activity")
    seen_keys = get_seen_keys_table(store, activity.name, LINES)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        new_lines = materialize(
            seen_keys.unseen(batch_id, lines.filter(has_sale_code()))
        )
        seen_keys.write(batch_id, new_lines)
        activity.accumulate(batch_id, daily_activity(new_lines))

    _consume_line_feed(source, store, activity.name, process_batch)
    return activity.read()


def stream_void_detection(
    spark: SparkSession, source: FeedLike, destination: Destination = None
) -> DataFrame:
    """Maintain ``voids``. A late purchase line can insert, update or delete rows."""
    store = Store(spark, destination)
    voids = get_output_table(store, "voids")
    ledger = Ledger(store, voids.name)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        view = ledger.add(batch_id, lines)
        affected_returns = view.new_returns.withColumn(
            "is_new", F.lit(True)
        ).unionByName(view.reopened_returns().withColumn("is_new", F.lit(False)))
        gap = elapsed("purchase_time", "return_time", SECOND)
        changes = view.judge(materialize(affected_returns)).filter(
            "is_void OR NOT is_new"
        )
        voids.write(
            batch_id,
            changes.withColumns({"gap_seconds": gap, REMOVED: ~F.col("is_void")}),
        )

    _consume_line_feed(source, store, voids.name, process_batch)
    return voids.read()


def _compute_affected_profiles(view: LedgerView) -> DataFrame:
    returns = materialize(
        view.returns_of_customers(materialize(view.touched_returns()))
    )
    latest_times = returns.groupBy(*CUSTOMER_KEY).agg(
        F.max("return_time").alias("last_return_time")
    )
    in_window = micros_between("return_time", "last_return_time") <= HISTORY_DAYS * DAY
    return (
        view.judge(
            skew_safe_join(returns, latest_times, CUSTOMER_KEY, "inner").filter(
                in_window
            )
        )
        .groupBy(*CUSTOMER_KEY, "last_return_time")
        .agg(
            F.count("*").alias("num_ret"),
            F.count_if(~F.col("is_void")).alias("num_true_ret"),
            dollars.total().alias("amt_ret"),
        )
    )


def stream_customer_profiles(
    spark: SparkSession,
    source: FeedLike,
    destination: Destination = None,
    tables: SourceLike | None = None,
) -> DataFrame:
    """Maintain ``customer_profiles``: totals for the year up to each customer's latest return.

    Each batch recomputes only the affected customers. ``tables`` provides the customer links.
    """
    store = Store(spark, destination)
    profiles = get_output_table(store, "customer_profiles")
    ledger = Ledger(store, profiles.name, resolve_static_tables(spark, source, tables))

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        profiles.write(
            batch_id, _compute_affected_profiles(ledger.add(batch_id, lines))
        )

    _consume_line_feed(source, store, profiles.name, process_batch)
    return profiles.read()


def _is_loaded_after(time: datetime | None) -> Column:
    return F.lit(True) if time is None else F.col("loaded_at") > timestamp_literal(time)


class _ArrivalCounts:
    """Writer for ``arrival_counts`` that emits each return's count exactly once.

    A count can only be computed once all lines of the return's load have arrived. If a batch can
    end mid-load, the returns of its last load are deferred. Batch N writes to part 2N of the table,
    reserving part 2N + 1 for the returns still pending if the run ends after that batch.
    """

    def __init__(self, store: Store, tables: Source, whole_loads: bool):
        self.table = get_output_table(store, "arrival_counts")
        self.ledger = Ledger(store, self.table.name, tables)
        self.whole_loads = whole_loads
        self._parts_read, self._answered = 0, None

    def _answer(self, part: int, view: LedgerView, returns: DataFrame) -> None:
        history = materialize(view.returns_around(returns, HISTORY_DAYS))
        changes = compute_history_changes(history, view.purchases_behind(history))
        self.table.write(part, count_returns_as_of_load(returns, changes))

    def _last_answered_load(self, part: int) -> datetime | None:
        """Return the latest ``loaded_at`` written before ``part``. Parts are read once per run."""
        unread_parts = self.table.before(part, f"{BATCH} >= {self._parts_read}")
        (max_loaded_at,) = unread_parts.agg(F.max("loaded_at")).first()
        self._parts_read = part
        self._answered = max(
            filter(None, (self._answered, max_loaded_at)), default=None
        )
        return self._answered

    def add(self, lines: DataFrame, batch_id: int) -> None:
        view = self.ledger.add(batch_id, lines)
        ready = view.new_returns
        if not self.whole_loads:
            high_water_mark = self._last_answered_load(2 * batch_id)
            pending = ready.unionByName(view.old_returns(high_water_mark))
            is_last_load = (
                F.col("loaded_at") == pending.agg(F.max("loaded_at")).scalar()
            )
            ready = materialize(
                pending.filter(~(_is_loaded_after(high_water_mark) & is_last_load))
            )
        self._answer(2 * batch_id, view, ready)

    def finish_run(self) -> None:
        part = self.table.last_batch() + 1
        if not self.whole_loads and part % 2 == 1:
            view = self.ledger.view(part // 2)
            high_water_mark = self._last_answered_load(part)
            pending = view.new_returns.filter(_is_loaded_after(high_water_mark))
            with scratch_scope(self.ledger.spark):
                self._answer(
                    part, view, pending.unionByName(view.old_returns(high_water_mark))
                )


def stream_true_return_counts(
    spark: SparkSession,
    source: FeedLike,
    destination: Destination = None,
    tables: SourceLike | None = None,
) -> DataFrame:
    """Append each return's true-return count, as of its load time, to ``arrival_counts``.

    Files should arrive in ``loaded_at`` order, and a run should start between loads, because
    emitted counts are never updated. ``tables`` provides the customer links.
    """
    store = Store(spark, destination)
    static_tables = resolve_static_tables(spark, source, tables)
    feed = resolve_feed(source, LINES, store, in_order=True)
    counts = _ArrivalCounts(
        store, static_tables, whole_loads=feed.files_per_batch is None
    )
    _consume_line_feed(feed, store, counts.table.name, counts.add)
    counts.finish_run()
    return counts.table.read()
