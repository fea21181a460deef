"""Detect suspicious return patterns for fraud investigation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.functions import dollars
from returnrisk.functions.decisions import is_probability, predicts_fraud
from returnrisk.functions.numbers import present
from returnrisk.functions.times import (
    DAY,
    elapsed,
    epoch_micros,
    micros_between,
    month_start,
)
from returnrisk.operators import trailing
from returnrisk.operators.history import HISTORY_DAYS
from returnrisk.operators.joins import skew_safe_join, bloom_filter_by_keys
from returnrisk.operators.ordered import (
    max_fold,
    with_running_aggregates,
    top_n_per_group,
)
from returnrisk.operators.returns import (
    attach_customer,
    is_void,
    get_classified_returns,
    get_purchase_lines,
    get_purchase_times,
    get_return_lines,
    filter_true_returns,
)
from returnrisk.operators.skew import apply_by_group_size, materialize_if_needed
from returnrisk.operators.trailing import EVENT_TIME_COL, Span
from returnrisk.schemas import (
    CUSTOMER_KEY,
    CUSTOMER_ITEM_KEY,
    RETURN_KEY,
    TRANSACTION_KEY,
)
from returnrisk.scratch import materialize


def _return_summary_exprs() -> list[Column]:
    return [
        F.min("return_time").alias("first_return_time"),
        F.max("return_time").alias("last_return_time"),
        dollars.total().alias("refunded"),
    ]


def get_riskiest_returns(returns: DataFrame, model_data: DataFrame) -> DataFrame:
    """Select each customer's return with the top incumbent score, breaking ties by lowest key."""
    scores = model_data.select(
        *RETURN_KEY, present("model_pred").alias("model_pred")
    ).dropna()
    detail_cols = ["transaction_id", "item_id", "model_pred", "return_time"]
    riskiest = F.min(F.struct(-F.col("model_pred"), *detail_cols))
    return (
        skew_safe_join(
            returns.dropna(subset="customer_id"), scores, RETURN_KEY, "inner"
        )
        .groupBy(*reversed(CUSTOMER_KEY))
        .agg(riskiest.alias("case"))
        .select(*CUSTOMER_KEY, *[f"case.{name}" for name in detail_cols])
    )


def join_prior_returns(
    cases: DataFrame, returns: DataFrame, days: int = HISTORY_DAYS
) -> DataFrame:
    """Join one selected return per customer to their returns in the preceding ``days``.

    With a single case per customer the result is never larger than ``returns``.
    """
    prior_returns = returns.select(
        *CUSTOMER_KEY,
        F.col("transaction_id").alias("past_transaction_id"),
        F.col("item_id").alias("past_item_id"),
        F.col("is_void").alias("past_is_void"),
        F.col("return_time").alias("past_time"),
    )
    age_micros = micros_between("past_time", "return_time")
    return (
        skew_safe_join(prior_returns, cases, CUSTOMER_KEY, "inner")
        .filter(age_micros.between(1, days * DAY))
        .select(
            *[name for name in cases.columns if name != "return_time"],
            "past_transaction_id",
            "past_item_id",
            "past_is_void",
            (age_micros / DAY).alias("days_before"),
        )
    )


def return_history_evidence(returns: DataFrame, model_data: DataFrame) -> DataFrame:
    """Join each customer's riskiest return to their prior returns, including voids."""
    customer_returns = materialize(
        returns.dropna(subset="customer_id").select(
            *RETURN_KEY, "customer_id", "return_time", "is_void"
        )
    )
    return join_prior_returns(
        get_riskiest_returns(customer_returns, model_data), customer_returns
    )


def repeat_item_returners(returns: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Find customer-item pairs with at least two true returns in any window of ``days``."""
    true_returns = filter_true_returns(returns).select(
        *CUSTOMER_ITEM_KEY, "transaction_id", "return_time", "amount"
    )
    lines = materialize(
        true_returns.withColumn(EVENT_TIME_COL, epoch_micros("return_time"))
    )
    measures = {"year_returns": trailing.total(F.lit(1), Span.through(days))}
    return (
        trailing.add_measures(lines, CUSTOMER_ITEM_KEY, measures)
        .groupBy(*CUSTOMER_ITEM_KEY)
        .agg(
            F.max("year_returns").alias("peak_year_returns"),
            F.count("*").alias("true_returns"),
            *_return_summary_exprs(),
        )
        .filter(F.col("peak_year_returns") >= 2)
    )


def find_receipt_mismatches(lines: DataFrame) -> DataFrame:
    """Find returned items that are missing from a known receipt or refunded on it repeatedly."""
    returned_items = (
        get_return_lines(lines.dropna(subset="orig_transaction_id"))
        .groupBy(
            "retailer_id",
            F.col("orig_transaction_id").alias("transaction_id"),
            "item_id",
        )
        .agg(F.count("*").alias("return_lines"), *_return_summary_exprs())
    )
    purchased_items = get_purchase_lines(lines).select(
        *RETURN_KEY, F.lit(True).alias("on_receipt")
    )
    finding = F.when(F.col("on_receipt").isNull(), "not_on_receipt").when(
        F.col("return_lines") >= 2, "returned_repeatedly"
    )
    # Both sides were just deduplicated on the join key, so the join needs no extra shuffle.
    joined = returned_items.join(purchased_items, RETURN_KEY, "left").withColumn(
        "finding", finding
    )
    mismatches = materialize(joined.dropna(subset="finding"))
    receipts = get_purchase_times(
        bloom_filter_by_keys(lines, mismatches.select(*TRANSACTION_KEY))
    )
    return skew_safe_join(mismatches, receipts, TRANSACTION_KEY, "left_semi").select(
        "retailer_id",
        F.col("transaction_id").alias("orig_transaction_id"),
        "item_id",
        "finding",
        "return_lines",
        "first_return_time",
        "last_return_time",
        "refunded",
    )


def _find_latest_prior_purchase(events: DataFrame, small_groups: bool) -> DataFrame:
    """As-of join each return to its latest prior purchase using two running maxima.

    A transaction buys an item at most once, so if the latest purchase is in the return's own
    transaction (an exchange), the previous one is the match. Each purchase therefore stores
    its predecessor.
    """
    order = ["time", "is_return", F.bitwise_not("transaction_id")]
    is_purchase_event = ~F.col("is_return")
    purchase = F.struct(
        "time", F.bitwise_not("transaction_id").alias("tie"), "transaction_id"
    )

    def with_latest_purchase(df: DataFrame, name: str, value: Column) -> DataFrame:
        aggregates = {name: max_fold(F.when(is_purchase_event, value))}
        return with_running_aggregates(
            df, CUSTOMER_ITEM_KEY, order, aggregates, small_groups=small_groups
        )

    with_previous = materialize_if_needed(
        with_latest_purchase(events, "earlier", purchase), small_groups
    )
    with_candidates = with_latest_purchase(
        with_previous, "found", F.struct(purchase.alias("latest"), "earlier")
    )
    is_same_transaction = F.col("found.latest.transaction_id") == F.col(
        "transaction_id"
    )
    match = F.when(is_same_transaction, F.col("found.earlier")).otherwise(
        F.col("found.latest")
    )
    return with_candidates.filter("is_return").select(
        *events.columns,
        match["transaction_id"].alias("matched_transaction_id"),
        match["time"].alias("purchase_time"),
    )


def match_orphan_returns(lines: DataFrame, links: DataFrame) -> DataFrame:
    """Match returns with no known purchase to the customer's latest prior purchase of the item."""
    orphans = get_classified_returns(lines).filter(F.col("purchase_time").isNull())
    events = orphans.select(
        *RETURN_KEY, F.col("return_time").alias("time"), F.lit(True).alias("is_return")
    ).union(
        get_purchase_lines(lines).select(*RETURN_KEY, "transaction_time", F.lit(False))
    )
    customer_events = materialize(attach_customer(events, links))
    has_customer = F.col("customer_id").isNotNull()
    return (
        apply_by_group_size(
            customer_events.filter(has_customer),
            CUSTOMER_ITEM_KEY,
            _find_latest_prior_purchase,
        )
        .unionByName(
            customer_events.filter(~has_customer & F.col("is_return")),
            allowMissingColumns=True,
        )
        .withColumnRenamed("time", "return_time")
        .select(
            *RETURN_KEY,
            "customer_id",
            "matched_transaction_id",
            F.col("purchase_time").alias("matched_time"),
            elapsed("purchase_time", "return_time").alias("days_since_purchase"),
            is_void().alias("looks_void"),
        )
    )


def top_risk_returns(
    lines: DataFrame, links: DataFrame, model_data: DataFrame, top_n: int = 20
) -> DataFrame:
    """Select the ``top_n`` returns by incumbent score for each retailer and month."""
    scores = model_data.filter(is_probability("model_pred")).select(
        *RETURN_KEY, "model_pred"
    )
    return_times = get_return_lines(lines).select(
        *RETURN_KEY, "return_time", month_start("return_time").alias("month_start")
    )
    scored_returns = skew_safe_join(scores, return_times, RETURN_KEY, "inner")
    order = [F.desc("model_pred"), "transaction_id", "item_id"]
    group_keys = ["retailer_id", "month_start"]
    top_returns = materialize(
        top_n_per_group(scored_returns, group_keys, order, top_n, "risk_rank")
    )
    return attach_customer(
        top_returns, bloom_filter_by_keys(links, top_returns.select(*TRANSACTION_KEY))
    ).select(
        *RETURN_KEY,
        "month_start",
        "risk_rank",
        "return_time",
        "customer_id",
        "model_pred",
        predicts_fraud("model_pred").alias("fraud_prediction"),
    )
