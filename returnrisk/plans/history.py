"""Jobs that compute trailing-year history per return or per customer."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.functions import features as derived
from returnrisk.functions.times import MINUTE, elapsed
from returnrisk.operators import history, snapshots
from returnrisk.operators.returns import get_customer_returns
from returnrisk.schemas import FIRST_RETURN, RETURN_KEY
from returnrisk.sources.store import Destination, Store
from returnrisk.sources.tables import SourceLike, as_source

VOID_CUTOFFS = (1, 2, 5, 10, 30, 60)
SNAPSHOT_TABLE = "customer_snapshots"


def _load_customer_returns(spark: SparkSession, source: SourceLike) -> DataFrame:
    tables = as_source(spark, source)
    return get_customer_returns(tables.lines(), tables.links())


def _compute_history_measures(
    spark: SparkSession, source: SourceLike, measures: Sequence[str]
) -> DataFrame:
    return history.compute_return_history(
        _load_customer_returns(spark, source), measures
    ).select(*RETURN_KEY, *measures)


def classify_returns(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List each returned item with its customer, original purchase and cashier void flag."""
    return _load_customer_returns(spark, source).select(
        *RETURN_KEY,
        "return_time",
        "orig_transaction_id",
        "customer_id",
        "purchase_time",
        elapsed("purchase_time", "return_time", MINUTE).alias("minutes_since_purchase"),
        "is_void",
    )


def return_recency(spark: SparkSession, source: SourceLike) -> DataFrame:
    """For each return, compute days since the customer's latest and oldest prior-year true return."""
    recency = _compute_history_measures(spark, source, history.RECENCY_MEASURES)
    return recency.withColumn(
        FIRST_RETURN, derived.is_first_return("days_since_latest_return")
    )


def item_repeat_returns(spark: SparkSession, source: SourceLike) -> DataFrame:
    """For each return, count the customer's prior returns of the same item, a sign of wardrobing."""
    counts = _compute_history_measures(
        spark, source, ["repeat_item_returns", "total_true_returns"]
    )
    return counts.withColumn(
        "item_repeat_return_ratio", derived.item_repeat_return_ratio()
    )


def return_acceleration_counts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """For each return, compare the customer's return visits in the last 90 days with days 91-365."""
    counts = _compute_history_measures(
        spark, source, ["returns_last_90", "returns_91_365"]
    )
    return counts.withColumn("return_acceleration", derived.return_acceleration())


def running_return_counts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the customer's trailing-year returns, with and without voids, at each purchase and return."""
    tables = as_source(spark, source)
    return history.running_return_counts(tables.lines(), tables.links())


def trailing_year_base_features(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Recompute the four supplied trailing-year features from the raw transaction lines."""
    tables = as_source(spark, source)
    return history.compute_base_features(tables.lines("amount"), tables.links())


def void_cutoff_sensitivity(
    spark: SparkSession, source: SourceLike, cutoffs: Sequence[int] = VOID_CUTOFFS
) -> DataFrame:
    """Compare void and true return counts across different void cutoffs."""
    return history.compare_void_cutoffs(_load_customer_returns(spark, source), cutoffs)


def monthly_customer_snapshots(
    spark: SparkSession,
    source: SourceLike,
    destination: Destination = None,
    only: date | None = None,
) -> DataFrame:
    """Write a snapshot of every customer's return history as of the first of each month.

    If ``only`` is set, that date's partition is overwritten and the others are left unchanged.
    """
    tables = as_source(spark, source)
    store = Store(spark, destination)
    lines = tables.lines()
    returns = get_customer_returns(lines, tables.links())
    if only is not None:
        snapshot_df = snapshots.build_customer_snapshots(returns, last=only, first=only)
        return store.replace_partition(
            SNAPSHOT_TABLE, snapshot_df, "snapshot_date", only
        )
    (last_snapshot,) = lines.agg(
        snapshots.next_snapshot_date(F.max("transaction_time"))
    ).first()
    snapshot_df = snapshots.build_customer_snapshots(
        returns, last=last_snapshot or date.min
    )
    return store.replace(SNAPSHOT_TABLE, snapshot_df, partition_by="snapshot_date")
