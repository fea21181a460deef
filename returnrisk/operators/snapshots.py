"""Point-in-time snapshots of customer return history, as of midnight on the first of each month."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.functions.numbers import ColumnOrName
from returnrisk.functions.times import date_literal, as_date, elapsed, month_start
from returnrisk.operators.history import HISTORY_DAYS, RECENT_DAYS
from returnrisk.operators.returns import filter_true_returns
from returnrisk.operators.skew import group_window
from returnrisk.schemas import CUSTOMER_KEY, TRANSACTION_KEY


def next_snapshot_date(event_time: ColumnOrName) -> Column:
    """Return the date of the first snapshot that includes an event at ``event_time``."""
    return F.add_months(month_start(event_time), 1)


def _midnight(day: date) -> Column:
    return date_literal(day).cast("timestamp_ntz")


def _first_of_transaction_within(days: int) -> Column:
    """Flag each transaction's first day in the ``days`` before the snapshot, so it counts once."""
    window_start = F.date_sub("snapshot_date", days)
    return (F.col("day") >= window_start) & F.coalesce(
        F.col("previous_day") < window_start, F.lit(True)
    )


def build_customer_snapshots(
    returns: DataFrame, last: date, first: date | None = None
) -> DataFrame:
    """Build one row per customer and month, up to ``last``, with a true return in the prior year.

    A return contributes to at most twelve snapshots, so it is exploded to each and aggregated,
    which avoids sorting by customer. The only window is over the days of a single transaction.
    """
    if any(snapshot_date.day != 1 for snapshot_date in (first or last, last)):
        raise ValueError("Snapshots are taken on the first of a month")
    history = filter_true_returns(returns).filter(
        F.col("return_time") < _midnight(last)
    )
    first_snapshot = next_snapshot_date("day")
    if first is not None:
        history = history.filter(
            F.col("return_time") >= _midnight(first - timedelta(HISTORY_DAYS))
        )
        first_snapshot = F.greatest(first_snapshot, date_literal(first))
    last_snapshot = F.least(
        month_start(F.date_add("day", HISTORY_DAYS)), date_literal(last)
    )
    month_offsets = F.sequence(
        F.lit(0), F.months_between(last_snapshot, first_snapshot).cast("int")
    )
    return (
        history.groupBy(
            *CUSTOMER_KEY, "transaction_id", as_date("return_time").alias("day")
        )
        .agg(F.count("*").alias("lines"), F.max("return_time").alias("return_time"))
        .withColumn(
            "previous_day",
            F.lag("day").over(group_window(TRANSACTION_KEY).orderBy("day")),
        )
        .withColumn("months", F.explode(month_offsets))
        .withColumn("snapshot_date", F.add_months(first_snapshot, F.col("months")))
        .groupBy(*CUSTOMER_KEY, "snapshot_date")
        .agg(
            F.sum("lines").alias("num_true_ret"),
            F.count_if(_first_of_transaction_within(HISTORY_DAYS)).alias(
                "total_true_returns"
            ),
            F.count_if(_first_of_transaction_within(RECENT_DAYS)).alias(
                "returns_last_90"
            ),
            elapsed(
                F.max("return_time"), F.col("snapshot_date").cast("timestamp_ntz")
            ).alias("days_since_latest_return"),
        )
    )
