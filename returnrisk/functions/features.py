"""Column expressions for row-level derived features."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from returnrisk.functions.numbers import ColumnOrName, as_column, flag, present, ratio


def item_repeat_return_ratio(
    repeat_returns: ColumnOrName = "repeat_item_returns",
    total_returns: ColumnOrName = "total_true_returns",
) -> Column:
    """Compute the fraction of past return transactions that included the same item."""
    return ratio(repeat_returns, total_returns)


def return_acceleration(
    recent_count: ColumnOrName = "returns_last_90",
    older_count: ColumnOrName = "returns_91_365",
) -> Column:
    """Compute the growth rate of the return count, without adjusting for unequal window lengths."""
    return ratio(recent_count, older_count) - 1


def return_to_purchase_ratio(
    true_returns: ColumnOrName = "num_true_ret", purchases: ColumnOrName = "num_pur"
) -> Column:
    """Compute true returns per purchased item; null unless the purchase count is positive."""
    return ratio(true_returns, purchases)


def avg_return_amount(
    refund_amount: ColumnOrName = "amt_ret", true_returns: ColumnOrName = "num_true_ret"
) -> Column:
    """Divide the total refund amount, including voids, by the number of true returns."""
    return ratio(refund_amount, true_returns)


def true_return_rate(
    true_returns: ColumnOrName = "num_true_ret", purchases: ColumnOrName = "num_pur"
) -> Column:
    """Like ``return_to_purchase_ratio``, but allow negative divisors; zero still gives null."""
    return F.try_divide(true_returns, purchases)


def high_value_return_flag(amount: ColumnOrName, threshold: float | None) -> Column:
    """Return 1 if the amount is at or above the threshold; 0 otherwise or if either is null."""
    return flag(as_column(amount) >= F.lit(threshold).cast("double"))


def is_first_return(days_since: ColumnOrName = "days_since_last_return") -> Column:
    """Return 1 if the customer has no true return in the past year. Compute before imputation."""
    return flag(present(days_since).isNull())
