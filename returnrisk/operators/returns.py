"""Extract and classify returns from raw transaction lines.

A *void* is a return recorded within minutes of its purchase, indicating a cashier correction
rather than a customer return. Every other return is a *true* return, including one whose
original purchase is unknown.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.functions.times import MINUTE, micros_between
from returnrisk.operators.joins import skew_safe_join
from returnrisk.schemas import LINE_KEY, RETURN_KEY, TRANSACTION_KEY

# Sale codes for purchase and return lines, and the time window in which a return is a void.
PURCHASE = "Y"
RETURN = "N"
VOID_MINUTES = 5


def is_purchase() -> Column:
    return F.col("sale") == PURCHASE


def is_return() -> Column:
    return F.col("sale") == RETURN


def has_sale_code() -> Column:
    """Check for an exact purchase or return code. Padded or lowercase codes do not match."""
    return F.col("sale").isin(PURCHASE, RETURN)


def is_void(void_minutes: float = VOID_MINUTES) -> Column:
    """Check whether ``return_time`` is earlier than ``purchase_time`` plus ``void_minutes``."""
    is_before_cutoff = micros_between("purchase_time", "return_time") < round(
        void_minutes * MINUTE
    )
    return F.coalesce(is_before_cutoff, F.lit(False))


def get_sale_lines(lines_df: DataFrame) -> DataFrame:
    """Select deduplicated purchase and return lines."""
    return lines_df.filter(has_sale_code()).dropDuplicates(LINE_KEY)


def get_purchase_lines(lines_df: DataFrame) -> DataFrame:
    """Select deduplicated purchase lines."""
    return lines_df.filter(is_purchase()).drop("sale").dropDuplicates(RETURN_KEY)


def get_return_lines(lines_df: DataFrame) -> DataFrame:
    """Select deduplicated return lines, renaming ``transaction_time`` to ``return_time``."""
    returns_df = lines_df.filter(is_return()).drop("sale").dropDuplicates(RETURN_KEY)
    return returns_df.withColumnRenamed("transaction_time", "return_time")


def get_purchase_times(lines_df: DataFrame) -> DataFrame:
    """Return the earliest purchase timestamp for each transaction with a purchase line."""
    grouped_purchases = lines_df.filter(is_purchase()).groupBy(*TRANSACTION_KEY)
    return grouped_purchases.agg(F.min("transaction_time").alias("purchase_time"))


def get_linked_customers(links_df: DataFrame) -> DataFrame:
    """Return the min and max customer ID per linked transaction, or nulls if it has none."""
    return links_df.groupBy(*TRANSACTION_KEY).agg(
        F.min("customer_id").alias("lowest_customer_id"),
        F.max("customer_id").alias("highest_customer_id"),
    )


def resolve_transaction_customers(links_df: DataFrame) -> DataFrame:
    """Return the customer ID for each transaction linked to exactly one customer."""
    unambiguous_df = get_linked_customers(links_df).filter(
        "lowest_customer_id = highest_customer_id"
    )
    return unambiguous_df.select(
        *TRANSACTION_KEY, F.col("lowest_customer_id").alias("customer_id")
    )


def contested_transactions(links_df: DataFrame) -> DataFrame:
    """Find transactions linked to multiple customers. These are excluded from customer history."""
    return get_linked_customers(links_df).filter(
        "lowest_customer_id <> highest_customer_id"
    )


def attach_customer(df: DataFrame, links_df: DataFrame, how: str = "left") -> DataFrame:
    """Add ``customer_id``. With ``how="inner"``, rows without a customer are dropped."""
    return skew_safe_join(
        df, resolve_transaction_customers(links_df), TRANSACTION_KEY, how
    )


def attach_purchase_time(returns_df: DataFrame, purchases_df: DataFrame) -> DataFrame:
    """Add the ``purchase_time`` of each return's original transaction, or null if unknown."""
    original_id = F.col("orig_transaction_id")
    # Returns without a receipt use their own transaction ID as the join key to avoid null-key skew.
    keyed_df = returns_df.withColumn(
        "_receipt", F.coalesce(original_id, "transaction_id")
    )
    receipts_df = purchases_df.select(
        "retailer_id", F.col("transaction_id").alias("_receipt"), "purchase_time"
    )
    joined_df = skew_safe_join(keyed_df, receipts_df, ["retailer_id", "_receipt"])
    purchase_time = F.when(original_id.isNotNull(), F.col("purchase_time"))
    return joined_df.select(*returns_df.columns, purchase_time.alias("purchase_time"))


def flag_voids(returns_df: DataFrame, void_minutes: float = VOID_MINUTES) -> DataFrame:
    """Add ``is_void``, which is false for true returns and never null."""
    return returns_df.withColumn("is_void", is_void(void_minutes))


def get_classified_returns(
    lines_df: DataFrame, void_minutes: float = VOID_MINUTES
) -> DataFrame:
    """Select return lines and add ``purchase_time`` and ``is_void``."""
    returns_df = attach_purchase_time(
        get_return_lines(lines_df), get_purchase_times(lines_df)
    )
    return flag_voids(returns_df, void_minutes)


def get_customer_returns(
    lines_df: DataFrame, links_df: DataFrame, void_minutes: float = VOID_MINUTES
) -> DataFrame:
    """Select return lines and add ``purchase_time``, ``is_void`` and, if known, ``customer_id``."""
    return attach_customer(get_classified_returns(lines_df, void_minutes), links_df)


def filter_true_returns(returns_df: DataFrame) -> DataFrame:
    """Filter the output of ``get_customer_returns`` to non-void returns with a known customer."""
    return returns_df.filter(~F.col("is_void") & F.col("customer_id").isNotNull())
