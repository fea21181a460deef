"""Normalize records supplied by users or external systems: form entries and prediction logs."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.functions.decisions import is_correct, predicts_fraud
from returnrisk.functions.features import true_return_rate
from returnrisk.functions.numbers import flag, present
from returnrisk.schemas import (
    FEATURES,
    FORM_FIELDS,
    RETURN_KEY,
    TABLE_SCHEMAS,
    require_columns,
)
from returnrisk.session import create_local_df


def _column_or_null(df: DataFrame, name: str) -> Column:
    """Return the named column, or a null literal if it does not exist."""
    return F.col(name) if name in df.columns else F.lit(None)


def fill_form_defaults(entries_df: DataFrame) -> DataFrame:
    """Fill missing features with the form defaults and count them in ``defaults_used``."""
    input_cols = {name: present(_column_or_null(entries_df, name)) for name in FEATURES}
    filled_cols = {
        name: F.coalesce(value, F.lit(FORM_FIELDS[name].default))
        for name, value in input_cols.items()
    }
    missing_count = sum(flag(value.isNull()) for value in input_cols.values())
    return entries_df.withColumns({**filled_cols, "defaults_used": missing_count})


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, float | None]]
) -> DataFrame:
    """Build scoring input from manually entered records, with a 1-based ``row_id``."""
    rows = []
    for row_id, record in enumerate(records, start=1):
        if unknown_fields := sorted(set(record) - set(FEATURES)):
            raise ValueError(
                f"Entry {row_id} has unknown fields: {', '.join(unknown_fields)}"
            )
        values = [record.get(name) for name in FEATURES]
        rows.append(
            [row_id, *[None if value is None else float(value) for value in values]]
        )
    schema = {"row_id": "bigint", **dict.fromkeys(FEATURES, "double")}
    return fill_form_defaults(create_local_df(spark, rows, schema))


def _has_return_key() -> Column:
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in RETURN_KEY))


def get_records_missing_keys(log_df: DataFrame) -> DataFrame:
    """Return the raw log rows that ``build_prediction_records`` drops for having a null key."""
    return log_df.filter(~_has_return_key())


def build_prediction_records(log_df: DataFrame) -> DataFrame:
    """Normalize the prediction log and add ``is_correct`` and ``true_return_rate``.

    The return key is required. Missing flags default to false and missing numbers to 0, but a
    missing ``new_pred`` stays null because the newer model made no prediction. If ``model_pred``
    holds probabilities, it is binarized at the default threshold.
    """
    require_columns(log_df.columns, RETURN_KEY, "The prediction log")
    source_types = dict(log_df.dtypes)

    def normalize_column(name: str, dtype: str) -> Column:
        value = _column_or_null(log_df, name)
        if dtype == "double":
            return F.coalesce(present(value), F.lit(0.0))
        if dtype == "boolean" and source_types.get(name) in ("double", "float"):
            value = F.when(present(value).isNotNull(), predicts_fraud(value))
        if dtype == "boolean" and name != "new_pred":
            return F.coalesce(value.cast(dtype), F.lit(False))
        return value.cast(dtype)

    columns = [
        normalize_column(name, dtype).alias(name)
        for name, dtype in TABLE_SCHEMAS["prediction_log"].items()
    ]
    records_df = log_df.filter(_has_return_key()).select(*columns)
    return records_df.withColumns(
        {"is_correct": is_correct(), "true_return_rate": true_return_rate()}
    )


def compute_record_accuracy(records_df: DataFrame) -> DataFrame:
    """Compute accuracy per retailer and count the newer model's correct and incorrect overrides."""
    correct = F.col("is_correct")
    overridden = F.col("new_pred") != F.col("model_pred")
    return records_df.groupBy("retailer_id").agg(
        F.count("*").alias("record_count"),
        F.count_if(correct).alias("correct_count"),
        F.avg(flag(correct)).alias("accuracy"),
        F.count_if(overridden).alias("overridden_count"),
        F.count_if(overridden & correct).alias("fixed_count"),
        F.count_if(overridden & ~correct).alias("broken_count"),
    )
