"""Jobs that detect return abuse directly from transaction lines."""

from pyspark.sql import DataFrame, SparkSession

from returnrisk.operators import activity, graphs, investigations
from returnrisk.operators.returns import get_customer_returns
from returnrisk.sources.tables import SourceLike, as_source


def return_history_evidence(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Join each customer's highest-risk return to their returns from the preceding year."""
    tables = as_source(spark, source)
    returns_df = get_customer_returns(tables.lines(), tables.links())
    return investigations.return_history_evidence(returns_df, tables.model_data())


def repeat_item_returners(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find customers with multiple non-void returns of the same item within a year."""
    tables = as_source(spark, source)
    returns_df = get_customer_returns(tables.lines("amount"), tables.links())
    return investigations.repeat_item_returners(returns_df)


def receipt_mismatches(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find returned items missing from their receipt or refunded against it more than once."""
    return investigations.find_receipt_mismatches(
        as_source(spark, source).lines("amount")
    )


def match_orphan_returns(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Match each return without a valid receipt to its most likely original purchase."""
    tables = as_source(spark, source)
    return investigations.match_orphan_returns(tables.lines(), tables.links())


def top_risk_returns(
    spark: SparkSession, source: SourceLike, count: int = 20
) -> DataFrame:
    """List the highest-risk returns per retailer and month, with their customer IDs."""
    tables = as_source(spark, source)
    lines_df = tables.lines()
    links_df = tables.links()
    return investigations.top_risk_returns(
        lines_df, links_df, tables.model_data(), count
    )


def monthly_void_rates(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Aggregate purchases, returns, voids and orphan returns by retailer and month."""
    return activity.monthly_void_rates(as_source(spark, source).lines())


def most_returned_items(
    spark: SparkSession, source: SourceLike, count: int = 10
) -> DataFrame:
    """List each retailer's top items by number of non-void returns."""
    return activity.most_returned_items(as_source(spark, source).lines(), count)


def exchange_chains(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each return's exchange chain depth and the days since its root purchase."""
    return graphs.trace_exchange_chains(as_source(spark, source).lines())


def linked_customer_groups(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Group accounts that return each other's purchases, which per-customer history would miss."""
    tables = as_source(spark, source)
    return graphs.find_linked_customer_groups(tables.lines(), tables.links())
