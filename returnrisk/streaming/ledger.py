"""Persistent state needed to process late-arriving transaction lines.

A late return changes its customer's subsequent history. A late purchase can reclassify earlier
returns as voids, or the reverse. The ledger stores narrow tables of returns keyed by customer and
by receipt, and of purchase times and customer links keyed by transaction. A batch reads only the
buckets of the affected keys, and shuffles only those keys' rows.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.errors import SourceError
from returnrisk.functions.times import DAY, micros_between, timestamp_literal
from returnrisk.operators.joins import skew_safe_join
from returnrisk.operators.returns import (
    attach_customer,
    flag_voids,
    is_purchase,
    is_return,
    attach_purchase_time,
)
from returnrisk.schemas import (
    CUSTOMER_KEY,
    RETURN_KEY,
    RETURN_KEY_TYPES,
    TRANSACTION_KEY,
)
from returnrisk.session import run_concurrently
from returnrisk.sources.batches import BatchTable, DeduplicatedTable
from returnrisk.sources.lookups import LookupTable
from returnrisk.sources.store import Store
from returnrisk.sources.tables import Source

_RETURN_SCHEMA = {
    **RETURN_KEY_TYPES,
    "return_time": "timestamp_ntz",
    "orig_transaction_id": "bigint",
    "amount": "double",
    "loaded_at": "timestamp_ntz",
    "customer_id": "bigint",
}
_PURCHASE_SCHEMA = {
    "retailer_id": "string",
    "transaction_id": "bigint",
    "purchase_time": "timestamp_ntz",
    "loaded_at": "timestamp_ntz",
}
_RECEIPT_KEY = ["retailer_id", "orig_transaction_id"]


@dataclass(frozen=True)
class LedgerView:
    """A snapshot of the ledger after a batch, exposing both its new rows and the prior state."""

    ledger: "Ledger"
    batch: int

    @property
    def new_returns(self) -> DataFrame:
        return self.ledger.returns.of_batch(self.batch)

    def old_returns(self, loaded_after: datetime | None) -> DataFrame:
        """Get earlier batches' returns loaded after ``loaded_after``, or all of them if None."""
        if loaded_after is None:
            return self.ledger.returns.before(self.batch).select(*_RETURN_SCHEMA)
        recent_returns = self.ledger.returns.from_day_of(self.batch, loaded_after)
        return recent_returns.filter(
            F.col("loaded_at") > timestamp_literal(loaded_after)
        )

    def reopened_returns(self) -> DataFrame:
        """Get earlier returns whose receipt has a purchase line in this batch."""
        receipts = (
            self.ledger.purchases.of_batch(self.batch)
            .select(*TRANSACTION_KEY)
            .toDF(*_RECEIPT_KEY)
        )
        return self.ledger.claims.find(self.batch, receipts)

    def touched_returns(self) -> DataFrame:
        """Get returns that are new or whose void status may have changed."""
        return self.new_returns.unionByName(self.reopened_returns())

    def returns_of_customers(self, df: DataFrame) -> DataFrame:
        return self.ledger.returns.find(self.batch + 1, df)

    def returns_around(
        self, df: DataFrame, days_before: int, days_after: int = 0
    ) -> DataFrame:
        """Get returns around each customer's time range in ``df``, which starts at ``since``."""
        time_ranges = df.groupBy(*CUSTOMER_KEY).agg(
            F.min("return_time").alias("since"), F.max("return_time").alias("until")
        )
        customer_returns = self.returns_of_customers(df)
        if min_time := df.agg(F.min("return_time")).first()[0]:
            window_start = timestamp_literal(min_time) - F.make_dt_interval(
                F.lit(days_before)
            )
            customer_returns = customer_returns.filter(
                F.col("return_time") >= window_start
            )
        return (
            skew_safe_join(customer_returns, time_ranges, CUSTOMER_KEY, "inner")
            .filter(micros_between("return_time", "since") <= days_before * DAY)
            .filter(micros_between("until", "return_time") <= days_after * DAY)
            .drop("until")
        )

    def purchases_behind(self, returns: DataFrame) -> DataFrame:
        """Look up purchase times, with their first load times, for the receipts of ``returns``."""
        receipts = returns.select(*_RECEIPT_KEY).toDF(*TRANSACTION_KEY)
        return self.ledger.purchases.find(self.batch + 1, receipts)

    def judge(self, returns: DataFrame) -> DataFrame:
        """Add ``purchase_time`` and ``is_void`` using all purchases known as of this batch."""
        purchases = self.purchases_behind(returns).groupBy(*TRANSACTION_KEY)
        earliest_purchases = purchases.agg(
            F.min("purchase_time").alias("purchase_time")
        )
        return flag_voids(attach_purchase_time(returns, earliest_purchases))


class Ledger:
    """Per-job state for the line feed. ``customer_id`` is null unless ``tables`` provides links."""

    def __init__(self, store: Store, job_name: str, tables: Source | None = None):
        self.spark, self.links = store.spark, None
        folder = f"ledgers/{job_name}"
        if tables is not None:
            columns = [*TRANSACTION_KEY, "customer_id"]
            self.links = LookupTable(
                store,
                f"{folder}/links",
                tables,
                "customer_links",
                columns,
                TRANSACTION_KEY,
            )
        self.purchases = BatchTable(
            store, f"{folder}/purchases", _PURCHASE_SCHEMA, TRANSACTION_KEY
        )
        self.claims = BatchTable(
            store, f"{folder}/claims", _RETURN_SCHEMA, _RECEIPT_KEY
        )
        self.returns = DeduplicatedTable(
            store,
            f"{folder}/returns",
            _RETURN_SCHEMA,
            RETURN_KEY,
            "loaded_at",
            CUSTOMER_KEY,
        )

    def add(self, batch_id: int, lines: DataFrame) -> LedgerView:
        if batch_id and not self.claims.has(batch_id - 1):
            raise SourceError(
                f"{self.claims.name} lacks batch {batch_id - 1}; use a new destination"
            )

        def write_returns() -> DataFrame:
            incoming = lines.filter(is_return()).withColumnRenamed(
                "transaction_time", "return_time"
            )
            new_returns = self.returns.unseen(batch_id, incoming)
            if self.links is None:
                enriched_returns = new_returns.withColumn("customer_id", F.lit(None))
            else:
                enriched_returns = attach_customer(
                    new_returns, self.links.find(incoming)
                )
            stored_returns = self.returns.write(batch_id, enriched_returns)
            return self.claims.write(
                batch_id, stored_returns.dropna(subset=_RECEIPT_KEY)
            )

        def write_purchases() -> DataFrame:
            grouped = lines.filter(is_purchase()).groupBy(
                *TRANSACTION_KEY, F.col("transaction_time").alias("purchase_time")
            )
            return self.purchases.write(
                batch_id, grouped.agg(F.min("loaded_at").alias("loaded_at"))
            )

        run_concurrently(self.spark, [write_returns, write_purchases])
        return self.view(batch_id)

    def view(self, batch_id: int) -> LedgerView:
        return LedgerView(self, batch_id)
