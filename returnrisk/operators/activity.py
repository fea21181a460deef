"""Aggregate purchase, return and void volumes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.functions import dollars
from returnrisk.functions.numbers import ratio
from returnrisk.functions.times import HOUR, as_date, micros_between, month_start
from returnrisk.operators.ordered import top_n_per_group
from returnrisk.operators.returns import (
    is_purchase,
    is_return,
    get_classified_returns,
    get_purchase_lines,
)

LATE_AFTER_HOURS = 24


def _count_lines_by_type(lines_df: DataFrame, group_col: Column) -> DataFrame:
    """Count purchase, return, void and orphan lines by retailer and ``group_col``."""
    returns_df = get_classified_returns(lines_df).withColumnRenamed(
        "return_time", "transaction_time"
    )
    is_return_line = F.col("is_void").isNotNull()
    return (
        get_purchase_lines(lines_df)
        .unionByName(returns_df, allowMissingColumns=True)
        .groupBy("retailer_id", group_col)
        .agg(
            F.count_if(~is_return_line).alias("purchase_lines"),
            F.count_if(is_return_line).alias("return_lines"),
            F.count_if("is_void").alias("void_lines"),
            F.count_if(is_return_line & F.col("purchase_time").isNull()).alias(
                "orphan_lines"
            ),
        )
    )


def _true_return_line_count() -> Column:
    return F.col("return_lines") - F.col("void_lines")


def monthly_void_rates(lines_df: DataFrame) -> DataFrame:
    """Compute line counts by type, void share and true return rate per retailer and month."""
    return _count_lines_by_type(
        lines_df, month_start("transaction_time").alias("month_start")
    ).withColumns(
        {
            "void_share": ratio("void_lines", "return_lines"),
            "true_return_rate": ratio(_true_return_line_count(), "purchase_lines"),
        }
    )


def most_returned_items(lines_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each retailer's ``top_n`` items by true return count."""
    items_df = _count_lines_by_type(lines_df, F.col("item_id")).withColumn(
        "true_returns", _true_return_line_count()
    )
    order_by = [F.desc("true_returns"), "item_id"]
    top_items_df = top_n_per_group(
        items_df.filter("true_returns > 0"),
        ["retailer_id"],
        order_by,
        top_n,
        "item_rank",
    )
    return top_items_df.select(
        "retailer_id",
        "item_id",
        "item_rank",
        "purchase_lines",
        "void_lines",
        "true_returns",
        ratio("true_returns", "purchase_lines").alias("true_return_rate"),
    )


def daily_activity(distinct_lines_df: DataFrame) -> DataFrame:
    """Compute additive activity totals per retailer and day."""
    is_late = micros_between("transaction_time", "loaded_at") > LATE_AFTER_HOURS * HOUR
    activity_date = as_date("transaction_time").alias("activity_date")
    return distinct_lines_df.groupBy("retailer_id", activity_date).agg(
        F.count_if(is_purchase()).alias("purchase_lines"),
        F.count_if(is_return()).alias("return_lines"),
        dollars.total(is_purchase()).alias("purchased"),
        dollars.total(is_return()).alias("refunded"),
        F.count_if(is_late).alias("late_lines"),
    )
