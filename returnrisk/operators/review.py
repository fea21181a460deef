"""Summarize and rank scored returns for investigators to review."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.errors import SourceError
from returnrisk.functions.decisions import DEFAULT_THRESHOLD, predicts_fraud
from returnrisk.functions.numbers import present, ratio_or_zero
from returnrisk.operators.grids import densify_counts
from returnrisk.operators.ordered import with_row_number
from returnrisk.schemas import FEATURES, LABEL, RETURN_KEY, require_columns

PROBABILITY = "fraud_probability"
PREDICTION = "fraud_prediction"
HISTOGRAM_BINS = 50

# Settings that a reviewer can override per upload.
CONTROLS_SCHEMA = {
    "threshold": "double",
    "min_probability": "double",
    "only_fraud": "boolean",
    "top_features": "int",
}


def apply_threshold(
    scored_df: DataFrame,
    threshold: Column | float = DEFAULT_THRESHOLD,
    score_col: str = PROBABILITY,
) -> DataFrame:
    """Add ``fraud_prediction``, which is 1 when the score is at or above the threshold."""
    return scored_df.withColumn(PREDICTION, predicts_fraud(score_col, threshold))


def with_controls(
    uploads_df: DataFrame,
    min_probability: float | None,
    only_fraud: bool,
    top_features: int,
    overrides_df: DataFrame | None = None,
) -> DataFrame:
    """Resolve the effective ``CONTROLS_SCHEMA`` settings for each upload.

    ``uploads_df`` must have a ``threshold`` column. ``overrides_df`` has at most one row per
    ``upload_id`` and any subset of the controls; its non-null values take precedence. An unset
    minimum probability defaults to the effective threshold.
    """
    override_cols = {
        name: F.lit(None).cast(dtype) for name, dtype in CONTROLS_SCHEMA.items()
    }
    joined_df = uploads_df
    if overrides_df is not None:
        require_columns(overrides_df.columns, ["upload_id"], "The table of controls")
        if unknown_cols := sorted(
            set(overrides_df.columns) - {"upload_id", *CONTROLS_SCHEMA}
        ):
            raise SourceError(
                f"Unknown controls {unknown_cols}; choose from {list(CONTROLS_SCHEMA)}"
            )
        aliases = {
            name: f"_{name}" for name in CONTROLS_SCHEMA if name in overrides_df.columns
        }
        keyed_df = overrides_df.withColumn(
            "upload_id", F.col("upload_id").cast("bigint")
        )
        if (
            duplicate := keyed_df.groupBy("upload_id")
            .count()
            .filter("count > 1")
            .first()
        ):
            raise SourceError(
                f"Upload {duplicate.upload_id} has several rows of controls"
            )
        joined_df = uploads_df.join(
            keyed_df.withColumnsRenamed(aliases), "upload_id", "left"
        )
        override_cols |= {
            name: F.col(alias).cast(CONTROLS_SCHEMA[name])
            for name, alias in aliases.items()
        }
    threshold = F.coalesce(present(override_cols["threshold"]), "threshold")
    effective_min_probability = F.coalesce(
        present(override_cols["min_probability"]), F.lit(min_probability), threshold
    )
    return joined_df.select(
        *[name for name in uploads_df.columns if name not in CONTROLS_SCHEMA],
        threshold.alias("threshold"),
        effective_min_probability.alias("min_probability"),
        F.coalesce(override_cols["only_fraud"], F.lit(only_fraud)).alias("only_fraud"),
        F.coalesce(override_cols["top_features"], F.lit(top_features)).alias(
            "top_features"
        ),
    )


def is_high_risk(min_probability: Column | float, only_fraud: Column | bool) -> Column:
    meets_minimum = (F.col(PROBABILITY) >= min_probability) & ~F.isnan(PROBABILITY)
    return (
        meets_minimum
        if only_fraud is False
        else meets_minimum & ((F.col(PREDICTION) == 1) | ~F.lit(only_fraud))
    )


def filter_high_risk(
    scored_df: DataFrame,
    min_probability: Column | float = DEFAULT_THRESHOLD,
    only_fraud: bool = True,
) -> DataFrame:
    """Keep returns at or above ``min_probability``, by default only those predicted as fraud."""
    return scored_df.filter(is_high_risk(min_probability, only_fraud))


def select_review_columns(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Select the keys, label (if present), probability, prediction and features for review."""
    label_cols = [LABEL] if LABEL in scored_df.columns else []
    return scored_df.select(*keys, *label_cols, PROBABILITY, PREDICTION, *FEATURES)


def rank_by_risk(
    scored_df: DataFrame,
    tiebreakers: Sequence[str] = RETURN_KEY,
    group_cols: Sequence[str] = (),
    rank_col: str = "review_rank",
) -> DataFrame:
    """Rank returns by descending fraud probability, within ``group_cols`` or globally.

    ``scored_df`` is scanned several times, so materialize model output before ranking it.
    """
    return with_row_number(
        scored_df, group_cols, [-F.col(PROBABILITY), *tiebreakers], rank_col
    )


def prediction_overview(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the return count, predicted fraud count and percentage, and mean probability."""
    fraud_count = F.count_if(F.col(PREDICTION) == 1)
    return scored_df.groupBy(*group_cols).agg(
        F.count("*").alias("scored_returns"),
        fraud_count.alias("predicted_frauds"),
        ratio_or_zero(100 * fraud_count, F.count("*")).alias("fraud_percent"),
        F.avg(present(PROBABILITY)).alias("mean_probability"),
    )


def score_histogram(
    scored_df: DataFrame, group_cols: Sequence[str] = (), num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count scores in equal-width bins on [0, 1], including empty bins; 1 falls in the last bin."""
    bin_no = F.least(F.floor(F.col(PROBABILITY) * num_bins), F.lit(num_bins - 1)).cast(
        "int"
    )
    counts_df = (
        scored_df.dropna(subset=PROBABILITY)
        .groupBy(*group_cols, bin_no.alias("bin_no"))
        .agg(F.count("*").alias("row_count"))
    )
    return densify_counts(counts_df, group_cols, "bin_no", num_bins).select(
        *group_cols,
        "bin_no",
        (F.col("bin_no") / num_bins).alias("bin_low"),
        ((F.col("bin_no") + 1) / num_bins).alias("bin_high"),
        "row_count",
    )
