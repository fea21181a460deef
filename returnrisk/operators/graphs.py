"""Graph operators for exchange chains and customers who return each other's purchases.

Both need a number of iterations logarithmic in the longest chain. Each iteration is written to
scratch storage, so query plans stay short and a lost executor costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.functions.times import elapsed
from returnrisk.operators.components import (
    symmetrize_edges,
    connected_components,
    build_undirected_edges,
)
from returnrisk.operators.joins import skew_safe_join
from returnrisk.operators.returns import (
    has_sale_code,
    is_purchase,
    is_return,
    get_classified_returns,
    resolve_transaction_customers,
)
from returnrisk.schemas import TRANSACTION_KEY
from returnrisk.scratch import materialize

_ANCESTOR_KEY = ["retailer_id", "ancestor"]
_SCOPE_KEY = ["retailer_id"]
_NODE_KEY = [*_SCOPE_KEY, "node"]


def _find_parents(lines: DataFrame, transactions: DataFrame) -> DataFrame:
    """Find each transaction's parent: the lowest-ID earlier purchase that it returns against."""
    receipt_refs = (
        lines.filter(is_return())
        .select(*TRANSACTION_KEY, F.col("orig_transaction_id").alias("ancestor"))
        .dropna()
        .distinct()
    )
    receipts = transactions.filter("buys").selectExpr(
        "retailer_id", "transaction_id AS ancestor", "start AS ancestor_start"
    )
    refs_with_time = skew_safe_join(
        receipt_refs, transactions.filter("returns"), TRANSACTION_KEY, "inner"
    )
    return (
        skew_safe_join(refs_with_time, receipts, _ANCESTOR_KEY, "inner")
        .filter("ancestor_start < start")
        .groupBy(*TRANSACTION_KEY)
        .agg(
            F.min("ancestor").alias("ancestor"),
            F.min_by("ancestor_start", "ancestor").alias("ancestor_start"),
        )
    )


def _find_roots(parents: DataFrame) -> DataFrame:
    """Find roots by pointer jumping: repeatedly replace each ancestor with its own ancestor."""
    non_roots = parents.selectExpr(
        "retailer_id", "transaction_id AS ancestor", "false AS at_root"
    )
    initial = skew_safe_join(parents, non_roots, _ANCESTOR_KEY).fillna(True, "at_root")
    current = materialize(initial.withColumn("depth", F.lit(1)))
    resolved = current.filter("at_root")
    while not (unresolved := current.filter("NOT at_root")).isEmpty():
        next_hops = resolved.unionByName(unresolved).select(
            "retailer_id",
            F.struct("ancestor", "ancestor_start", "at_root", "depth").alias("next"),
            F.col("transaction_id").alias("ancestor"),
        )
        current = materialize(
            skew_safe_join(unresolved, next_hops, _ANCESTOR_KEY, "inner").selectExpr(
                *TRANSACTION_KEY,
                "next.ancestor",
                "next.ancestor_start",
                "next.at_root",
                "depth + next.depth AS depth",
            )
        )
        resolved = resolved.unionByName(current.filter("at_root"))
    return resolved


def trace_exchange_chains(lines: DataFrame) -> DataFrame:
    """Trace each return transaction through its exchanges to the original purchase."""
    transactions = materialize(
        lines.filter(has_sale_code())
        .groupBy(*TRANSACTION_KEY)
        .agg(
            F.min("transaction_time").alias("start"),
            F.bool_or(is_purchase()).alias("buys"),
            F.bool_or(is_return()).alias("returns"),
        )
    )
    roots = _find_roots(materialize(_find_parents(lines, transactions)))
    return skew_safe_join(
        transactions.filter("returns"), roots, TRANSACTION_KEY
    ).select(
        *TRANSACTION_KEY,
        F.coalesce("ancestor", "transaction_id").alias("root_transaction_id"),
        F.coalesce("depth", F.lit(0)).alias("chain_depth"),
        elapsed(F.coalesce("ancestor_start", "start"), "start").alias(
            "days_since_root"
        ),
    )


def _count_cross_customer_returns(lines: DataFrame, links: DataFrame) -> DataFrame:
    """Count lines bought by one customer and returned by another, per unordered pair."""
    customers = materialize(resolve_transaction_customers(links))
    buyers = customers.toDF("retailer_id", "orig_transaction_id", "buyer_id")
    matched = get_classified_returns(lines).filter(F.col("purchase_time").isNotNull())
    with_buyer = skew_safe_join(
        matched, buyers, ["retailer_id", "orig_transaction_id"], "inner"
    )
    with_customers = skew_safe_join(with_buyer, customers, TRANSACTION_KEY, "inner")
    pairs = build_undirected_edges(
        with_customers, "customer_id", "buyer_id", _SCOPE_KEY
    )
    return pairs.groupBy(*pairs.columns).agg(F.count("*").alias("lines"))


def find_linked_customer_groups(lines: DataFrame, links: DataFrame) -> DataFrame:
    """Find connected components of customers linked by returning each other's purchases."""
    edges = materialize(_count_cross_customer_returns(lines, links))
    low_endpoint_lines = F.when(F.col("node") == F.col("low"), F.col("lines"))
    customers = (
        symmetrize_edges(edges)
        .groupBy(*_NODE_KEY)
        .agg(
            F.count("*").alias("direct_links"), F.sum(low_endpoint_lines).alias("lines")
        )
    )
    members = materialize(
        skew_safe_join(customers, connected_components(edges, _SCOPE_KEY), _NODE_KEY)
    )
    group_keys = ["retailer_id", "leader"]
    groups = members.groupBy(*group_keys).agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("lines").alias("group_cross_returns"),
    )
    return skew_safe_join(members, groups, group_keys).selectExpr(
        "retailer_id",
        "node AS customer_id",
        "group_id",
        "group_size",
        "direct_links",
        "group_cross_returns",
    )
