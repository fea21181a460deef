"""Column expressions for predictions, confusion matrix counts and classification metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from returnrisk.functions.numbers import (
    ColumnOrName,
    as_column,
    flag,
    present,
    ratio_or_zero,
)
from returnrisk.schemas import LABEL

DEFAULT_THRESHOLD = 0.5
OUTCOMES = ["tp", "fp", "fn", "tn"]


def is_labelled(label: ColumnOrName = LABEL) -> Column:
    """Check whether the return has a label of 0 or 1."""
    return as_column(label).isin(0, 1)


def is_probability(score: ColumnOrName) -> Column:
    """Check whether the score is in [0, 1]; false for null and NaN."""
    return as_column(score).isNotNull() & as_column(score).between(0.0, 1.0)


def predicts_fraud(
    score: ColumnOrName, threshold: Column | float = DEFAULT_THRESHOLD
) -> Column:
    """Return 1 if the score is at or above the threshold, and 0 if it is lower or missing."""
    return flag(present(score) >= threshold)


def predicted_class(probability: ColumnOrName) -> Column:
    """Return the classifier's default prediction; a probability of exactly 0.5 is not fraud."""
    return flag(as_column(probability) > 0.5)


def is_correct(
    label: ColumnOrName = LABEL,
    model_pred: ColumnOrName = "model_pred",
    new_pred: ColumnOrName = "new_pred",
) -> Column:
    """Check whether ``new_pred``, or ``model_pred`` if it is null, matches the label."""
    return F.coalesce(new_pred, model_pred).eqNullSafe(as_column(label))


def outcome_counts(
    flagged: Column, positives: Column, negatives: Column
) -> list[Column]:
    """Aggregate ``tp``, ``fp``, ``fn`` and ``tn`` from per-row fraud and non-fraud counts."""
    cells = [
        (flagged, positives),
        (flagged, negatives),
        (~flagged, positives),
        (~flagged, negatives),
    ]
    return [
        F.coalesce(F.sum(F.when(condition, count)), F.lit(0)).alias(name)
        for name, (condition, count) in zip(OUTCOMES, cells)
    ]


def decision_metrics() -> dict[str, Column]:
    """Compute accuracy and fraud-class precision, recall and F1 from confusion matrix counts."""
    tp, fp, fn, tn = map(F.col, OUTCOMES)
    return {
        "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }
