"""Data quality checks on input tables. They report issues without dropping or modifying rows."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.functions.decisions import is_labelled
from returnrisk.functions.numbers import present
from returnrisk.operators.joins import skew_safe_join
from returnrisk.operators.returns import (
    has_sale_code,
    is_purchase,
    is_return,
    get_linked_customers,
)
from returnrisk.schemas import FORM_FIELDS, LINE_KEY, RETURN_KEY, TRANSACTION_KEY
from returnrisk.scratch import materialize

AUDIT_CHECKS = (
    "repeated_line",
    "bad_sale_code",
    "several_times",
    "no_customer",
    "several_customers",
    "link_without_lines",
    "unmatched_original",
    "return_without_entry",
    "entry_without_return",
    "no_label",
)


def _aggregate_to_rows(
    df: DataFrame, agg_structs: list[Column], *keys: str
) -> DataFrame:
    """Evaluate structs of aggregates in a single scan and explode them into one row each."""
    aggregated_df = df.groupBy(*keys).agg(F.array(*agg_structs).alias("reports"))
    return aggregated_df.select(*keys, F.inline("reports"))


def profile_columns(df: DataFrame, only_missing: bool = False) -> DataFrame:
    """Report each column's position, data type and missing (null or NaN) value count."""

    def build_stats(position: int, name: str, dtype: str) -> Column:
        value = df[f"`{name}`"]
        value = present(value) if dtype in ("double", "float") else value
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(dtype).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("missing_count"),
        )

    agg_structs = [
        build_stats(position, *column)
        for position, column in enumerate(df.dtypes, start=1)
    ]
    missing_share = F.try_divide("missing_count", "row_count")
    profile_df = _aggregate_to_rows(df, agg_structs).withColumn(
        "missing_share", missing_share
    )
    return profile_df.filter("missing_count > 0") if only_missing else profile_df


def profile_cardinality(df: DataFrame) -> DataFrame:
    """Report each column's position, null count and exact distinct count."""
    agg_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
            F.count_distinct(name).alias("distinct_count"),
        )
        for position, name in enumerate(df.columns, start=1)
    ]
    return _aggregate_to_rows(df, agg_structs)


def check_input_ranges(df: DataFrame) -> DataFrame:
    """Count the values of each feature that fall outside the entry form's allowed range."""

    def build_stats(name: str, minimum: float, maximum: float | None) -> Column:
        value = present(name)
        upper_bound = F.lit(maximum).cast("double")
        is_invalid = (value < minimum) | (value > upper_bound)
        if name == "high_value_return_flag":
            is_invalid = (value != 0) & (value != 1)
        return F.struct(
            F.lit(name).alias("feature"),
            F.lit(minimum).alias("min_allowed"),
            upper_bound.alias("max_allowed"),
            F.count_if(value.isNull()).alias("missing_count"),
            F.count_if(value < minimum).alias("below_count"),
            F.count_if(value > upper_bound).alias("above_count"),
            F.count_if(is_invalid).alias("violations"),
        )

    agg_structs = [
        build_stats(name, field.minimum, field.maximum)
        for name, field in FORM_FIELDS.items()
    ]
    return _aggregate_to_rows(df, agg_structs)


def reconcile_counts(model_df: DataFrame, recomputed_df: DataFrame) -> DataFrame:
    """Compare the supplied ``num_pur`` and ``num_ret`` with recomputed values, per retailer."""
    features = ("num_pur", "num_ret")

    def build_stats(name: str) -> Column:
        diff = present(name) - F.col(f"own_{name}")
        return F.struct(
            F.lit(name).alias("feature"),
            F.count_if(diff.isNull()).alias("skipped_count"),
            F.count_if(diff == 0).alias("equal_count"),
            F.count_if(diff > 0).alias("higher_count"),
            F.count_if(diff < 0).alias("lower_count"),
            F.avg(F.abs(diff)).alias("mean_abs_difference"),
        )

    expected_df = recomputed_df.selectExpr(
        *RETURN_KEY, *[f"{name} AS own_{name}" for name in features]
    )
    joined_df = skew_safe_join(model_df, expected_df, RETURN_KEY)
    return _aggregate_to_rows(
        joined_df, [build_stats(name) for name in features], "retailer_id"
    )


def _find_failed_checks(
    df: DataFrame, keys: list[str], checks: Mapping[str, Column]
) -> DataFrame:
    """Return one row per key and failed check. Each check is a violation count or boolean flag."""
    results = [
        F.struct(
            F.lit(name).alias("check_name"), check.cast("bigint").alias("offenders")
        )
        for name, check in checks.items()
    ]
    return df.select(*keys, F.inline(F.array(*results))).filter("offenders > 0")


def find_audit_violations(
    lines_df: DataFrame, links_df: DataFrame, model_df: DataFrame
) -> DataFrame:
    """Return the keys that fail ``AUDIT_CHECKS``, with ``item_id`` and ``sale`` if applicable."""
    deduped_df = materialize(
        lines_df.groupBy(*LINE_KEY).agg(
            F.count("*").alias("copies"),
            F.min("transaction_time").alias("time"),
            F.min("orig_transaction_id").alias("original"),
        )
    )
    line_checks = {
        "repeated_line": F.col("copies") - 1,
        "bad_sale_code": ~has_sale_code(),
    }

    transactions_df = deduped_df.groupBy(*TRANSACTION_KEY).agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time")
    )
    has_lines = F.col("first_time").isNotNull()
    transaction_checks = {
        "several_times": F.col("first_time") != F.col("last_time"),
        "no_customer": has_lines & F.col("lowest_customer_id").isNull(),
        "several_customers": F.col("lowest_customer_id")
        != F.col("highest_customer_id"),
        "link_without_lines": ~has_lines,
    }
    linked_df = transactions_df.join(
        get_linked_customers(links_df), TRANSACTION_KEY, "full"
    )

    returns_df = deduped_df.filter(is_return())
    receipts_df = deduped_df.filter(is_purchase()).selectExpr(
        "retailer_id", "transaction_id AS original"
    )
    unmatched_df = skew_safe_join(
        returns_df.dropna(subset="original"),
        receipts_df.distinct(),
        receipts_df.columns,
        "left_anti",
    )

    entries_df = model_df.select(
        *RETURN_KEY, is_labelled().eqNullSafe(True).alias("labelled")
    )
    entry_checks = {
        "return_without_entry": F.col("labelled").isNull(),
        "entry_without_return": F.col("sale").isNull(),
        "no_label": ~F.col("labelled"),
    }
    return (
        _find_failed_checks(deduped_df, LINE_KEY, line_checks)
        .union(
            _find_failed_checks(
                unmatched_df, LINE_KEY, {"unmatched_original": F.lit(1)}
            )
        )
        .union(
            _find_failed_checks(
                skew_safe_join(returns_df, entries_df, RETURN_KEY, "full"),
                LINE_KEY,
                entry_checks,
            )
        )
        .unionByName(
            _find_failed_checks(linked_df, TRANSACTION_KEY, transaction_checks),
            allowMissingColumns=True,
        )
    )


def summarize_audit(violations_df: DataFrame, *tables: DataFrame) -> DataFrame:
    """Count violations per check for every retailer in ``tables``, including zero counts."""
    retailers_df = reduce(
        DataFrame.union, [table.select("retailer_id") for table in tables]
    )
    zero_counts_df = retailers_df.distinct().select(
        "retailer_id", F.explode(F.lit(list(AUDIT_CHECKS))), F.lit(0)
    )
    return (
        violations_df.select("retailer_id", "check_name", "offenders")
        .union(zero_counts_df)
        .groupBy("retailer_id", "check_name")
        .agg(F.sum("offenders").alias("offenders"))
    )
