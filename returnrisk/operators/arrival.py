"""Point-in-time true return counts, as of each return's load time.

The counts are bitemporal: a past return counts if its *event time* is in the preceding year and,
as of the query's *load time*, it had been loaded and was not classified as a void. To evaluate many
queries without joining each to the full history, a customer's loads are arranged as a binary
indexed tree (Fenwick, 1994). The load-time cutoff maps to a logarithmic number of tree nodes,
leaving an ordinary trailing sum over event time within each node.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.functions.times import MINUTE, epoch_micros
from returnrisk.operators import trailing
from returnrisk.operators.history import HISTORY_DAYS
from returnrisk.operators.ordered import (
    max_fold,
    min_fold,
    with_running_aggregates,
    sum_fold,
)
from returnrisk.operators.returns import VOID_MINUTES
from returnrisk.operators.skew import apply_by_group_size, materialize_if_needed
from returnrisk.operators.trailing import EVENT_TIME_COL, WindowBound, Measure, Span
from returnrisk.schemas import CUSTOMER_KEY, RETURN_KEY
from returnrisk.scratch import materialize

# A query reads the nodes found by successively clearing the low bits of its load number; a change
# updates those found by rounding up. They share exactly one node if the change is not later.
_INDEX_NODES_SQL = """
filter(
    array_distinct(transform(
        sequence(0, length(bin(loads))),
        bits -> if(is_question, load_no >> bits << bits, -(-load_no >> bits << bits)))),
    node -> node < loads)"""
_TYPICAL_NODE_COUNT = 4


def _with_purchase_loads(
    returns_df: DataFrame, purchases_df: DataFrame, void_minutes: float
) -> DataFrame:
    """Add the earliest load times of the purchase lines that classify each return.

    ``suspected_at`` is when one first suggests a void; ``cleared_at`` is when one rules it out.
    """
    purchase_events_df = purchases_df.select(
        "retailer_id",
        F.col("transaction_id").alias("orig_transaction_id"),
        epoch_micros("purchase_time").alias(EVENT_TIME_COL),
        F.col("loaded_at").alias("purchase_loaded_at"),
    )
    return_events_df = returns_df.select(
        *CUSTOMER_KEY,
        "orig_transaction_id",
        "loaded_at",
        epoch_micros("return_time").alias(EVENT_TIME_COL),
    )
    events_df = materialize(
        return_events_df.unionByName(purchase_events_df, allowMissingColumns=True)
    )
    earliest_load = min_fold("purchase_loaded_at")
    void_offset = -round(void_minutes * MINUTE)
    measures = {
        "suspected_at": Measure(
            [WindowBound(earliest_load, void_offset, beyond=True)],
            lambda load_time: load_time,
        ),
        "cleared_at": Measure(
            [WindowBound(earliest_load, void_offset)], lambda load_time: load_time
        ),
    }
    has_receipt = F.col("orig_transaction_id").isNotNull()
    return trailing.add_measures(
        events_df.filter(has_receipt),
        ["retailer_id", "orig_transaction_id"],
        measures,
        wanted=F.col("loaded_at").isNotNull(),
    ).unionByName(events_df.filter(~has_receipt), allowMissingColumns=True)


def compute_history_changes(
    returns_df: DataFrame, purchases_df: DataFrame, void_minutes: float = VOID_MINUTES
) -> DataFrame:
    """Build a load-time changelog of returns entering (+1) or leaving (-1) customer history."""
    loaded_at, suspected_at, cleared_at = map(
        F.col, ["loaded_at", "suspected_at", "cleared_at"]
    )
    void_from = F.greatest(loaded_at, suspected_at)
    ever_void = suspected_at.isNotNull() & (
        cleared_at.isNull() | (void_from < cleared_at)
    )
    void_on_load = ever_void & (void_from == loaded_at)

    def build_change(condition: Column, load_time: Column, delta: int) -> Column:
        return F.when(
            condition,
            F.struct(load_time.alias("loaded_at"), F.lit(delta).alias("change")),
        )

    changes = F.array(
        build_change(~void_on_load, loaded_at, 1),
        build_change(ever_void & ~void_on_load, void_from, -1),
        build_change(ever_void & cleared_at.isNotNull(), cleared_at, 1),
    )
    load_times_df = _with_purchase_loads(returns_df, purchases_df, void_minutes)
    return load_times_df.select(
        *CUSTOMER_KEY, EVENT_TIME_COL, F.inline(changes)
    ).dropna(subset="change")


def _answer(rows: DataFrame, small_groups: bool) -> DataFrame:
    """Number each customer's loads that contain a query, then sum changes by Fenwick tree node."""

    def aggregate_in_load_order(df: DataFrame, **aggregates) -> DataFrame:
        order_by = [
            "loaded_at",
            "is_question",
            EVENT_TIME_COL,
            "transaction_id",
            "item_id",
        ]
        return with_running_aggregates(
            df, CUSTOMER_KEY, order_by, small_groups=small_groups, **aggregates
        )

    query_time = F.when(F.col("is_question"), F.col("loaded_at"))
    is_first_query_in_load = F.col("is_question") & ~F.col("last_asked").eqNullSafe(
        F.col("loaded_at")
    )
    flagged_df = aggregate_in_load_order(
        rows, before={"last_asked": max_fold(query_time)}
    )
    flagged_df = flagged_df.select(
        *rows.columns, is_first_query_in_load.cast("int").alias("opens")
    )
    numbered_df = aggregate_in_load_order(
        materialize_if_needed(flagged_df, small_groups),
        before={"opened": sum_fold("opens")},
        after={"unopened": sum_fold("opens")},
    ).selectExpr(
        *rows.columns,
        "opened + opens - if(is_question, 1, 0) AS load_no",
        "opened + opens + unopened AS loads",
    )
    node = F.explode(F.expr(_INDEX_NODES_SQL)).alias("node")
    exploded_df = materialize_if_needed(
        numbered_df.select(*rows.columns, node), small_groups
    )
    measures = {"known": trailing.total(F.col("change"), Span.before(HISTORY_DAYS))}
    node_totals_df = trailing.add_measures(
        exploded_df,
        [*CUSTOMER_KEY, "node"],
        measures,
        F.col("is_question"),
        small_groups,
    )
    return (
        node_totals_df.groupBy(*RETURN_KEY, "customer_id", "loaded_at")
        .agg(F.sum("known").alias("num_true_ret"))
        .drop("customer_id")
    )


def count_returns_as_of_load(returns_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Compute ``num_true_ret`` for each return from the changes available at its load time."""
    has_customer = F.col("customer_id").isNotNull()
    queries_df = returns_df.filter(has_customer).select(
        *RETURN_KEY,
        "customer_id",
        "loaded_at",
        epoch_micros("return_time").alias(EVENT_TIME_COL),
    )
    events_df = queries_df.unionByName(changes_df, allowMissingColumns=True)
    materialized_df = materialize(
        events_df.withColumn("is_question", F.col("change").isNull())
    )
    anonymous_df = returns_df.filter(~has_customer).select(
        *RETURN_KEY, "loaded_at", F.lit(0)
    )
    return apply_by_group_size(
        materialized_df, CUSTOMER_KEY, _answer, growth=_TYPICAL_NODE_COUNT
    ).union(anonymous_df)
