"""Exact classification metrics, computed for any number of models at once.

Every operator takes rows with a 0/1 ``return_fraud`` and a non-missing ``score``, and reports per
group of ``by``. Rows are aggregated to counts per distinct score before sorting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnrisk.functions.decisions import (
    OUTCOMES,
    decision_metrics,
    outcome_counts,
    predicts_fraud,
)
from returnrisk.functions.numbers import ColumnOrName, as_column, ratio
from returnrisk.operators.grids import densify_counts
from returnrisk.operators.ordered import (
    min_fold,
    with_row_number,
    with_running_aggregates,
    sum_fold,
)
from returnrisk.operators.skew import group_window
from returnrisk.schemas import LABEL
from returnrisk.scratch import materialize

SWEEP_STEPS = 100

# Wide enough for the product of two 64-bit counts.
_COUNT_TYPE = "decimal(19,0)"


def _class_count_exprs() -> list[Column]:
    label = F.col(LABEL)
    return [
        F.count_if(label == 1).alias("frauds"),
        F.count_if(label == 0).alias("others"),
    ]


def _is_flagged(prediction: ColumnOrName | None) -> Column:
    return (
        predicts_fraud("score") if prediction is None else as_column(prediction)
    ) == 1


def count_outcomes(
    scored: DataFrame, by: Sequence[str] = (), prediction: ColumnOrName | None = None
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` for a 0/1 prediction (default ``score >= 0.5``)."""
    label = F.col(LABEL)
    return scored.groupBy(*by).agg(
        *outcome_counts(_is_flagged(prediction), label, 1 - label)
    )


def unpivot_confusion_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot outcome counts into four (actual, predicted, row_count) rows, including zeros."""
    stack_expr = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, row_count)"
    return counts.selectExpr(*by, stack_expr)


def confusion_matrix(
    scored: DataFrame, by: Sequence[str] = (), prediction: ColumnOrName | None = None
) -> DataFrame:
    """Compute the 2x2 confusion matrix of actual versus predicted fraud."""
    return unpivot_confusion_counts(count_outcomes(scored, by, prediction), by)


def area_under_curve(
    score_counts: DataFrame,
    by: Sequence[str],
    *extra_aggs: Column,
    small_groups: bool = False
) -> DataFrame:
    """Compute ROC-AUC and ``extra_aggs`` from ``frauds`` and ``others`` per distinct ``score``.

    AUC is the fraction of (fraud, non-fraud) pairs in which the fraud scores higher, with ties
    counting half, and is null if a class is absent. Pairs are counted with integer arithmetic,
    never enumerated. ``separation`` is ``abs(AUC - 0.5)``, unchanged if the score is inverted.
    """
    cumulative = with_running_aggregates(
        score_counts,
        by,
        ["score"],
        {"below": sum_fold("others")},
        small_groups=small_groups,
    )
    twice_u_statistic = F.sum(
        F.col("frauds").cast(_COUNT_TYPE) * (2 * F.col("below") + F.col("others"))
    )
    pair_count = F.sum("frauds").cast(_COUNT_TYPE) * F.sum("others")

    def normalize(doubled_count: Column) -> Column:
        return ratio(doubled_count.cast("double"), 2 * pair_count.cast("double"))

    return cumulative.groupBy(*by).agg(
        F.coalesce(F.sum(F.col("frauds") + F.col("others")), F.lit(0)).alias(
            "row_count"
        ),
        F.coalesce(F.sum("frauds"), F.lit(0)).alias("fraud_count"),
        *extra_aggs,
        normalize(twice_u_statistic).alias("roc_auc"),
        normalize(F.abs(twice_u_statistic - pair_count)).alias("separation"),
    )


def roc_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count``, ``fraud_count``, exact ``roc_auc`` and ``separation``."""
    return area_under_curve(
        materialize(scored.groupBy(*by, "score").agg(*_class_count_exprs())), by
    )


def classification_metrics(
    scored: DataFrame, by: Sequence[str] = (), prediction: ColumnOrName | None = None
) -> DataFrame:
    """Compute row and outcome counts, accuracy, precision, recall, F1 and exact ROC-AUC."""
    score_counts = materialize(count_outcomes(scored, [*by, "score"], prediction))
    class_counts = score_counts.selectExpr(
        "*", "tp + fn AS frauds", "fp + tn AS others"
    )
    totals = area_under_curve(
        class_counts, by, *[sum_fold(name).total().alias(name) for name in OUTCOMES]
    )
    rates = [value.alias(name) for name, value in decision_metrics().items()]
    return totals.select(*by, "row_count", "fraud_count", *OUTCOMES, *rates, "roc_auc")


def roc_curve(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC curve: the origin (point 0), then one point per distinct score, descending.

    Points halfway between their neighbours are dropped because they do not change the curve.
    """
    score_counts = materialize(scored.groupBy(*by, "score").agg(*_class_count_exprs()))
    negated_score = -F.col("score")
    increment = F.struct("frauds", "others")
    cumulative = with_running_aggregates(
        score_counts,
        by,
        [negated_score],
        before={"frauds_above": sum_fold("frauds"), "others_above": sum_fold("others")},
        after={
            "fn": sum_fold("frauds"),
            "tn": sum_fold("others"),
            "next": min_fold(
                F.struct(negated_score.alias("order"), increment.alias("rise"))
            ),
        },
    )
    tp = F.col("frauds_above") + F.col("frauds")
    fp = F.col("others_above") + F.col("others")
    is_first = F.col("frauds_above") + F.col("others_above") == 0
    points = cumulative.filter(
        is_first | ~increment.eqNullSafe(F.col("next.rise"))
    ).select(
        *by,
        "score",
        ratio(fp, fp + F.col("tn")).alias("fpr"),
        ratio(tp, tp + F.col("fn")).alias("tpr"),
        is_first.alias("is_first"),
    )
    points = materialize(points)
    origin = points.filter("is_first").selectExpr(
        *by, "0", "NULL", "fpr * 0", "tpr * 0"
    )
    numbered = with_row_number(points, by, [negated_score], "point_no")
    return numbered.selectExpr(
        *by, "point_no", "score AS threshold", "fpr", "tpr"
    ).union(origin)


def threshold_sweep(
    scored: DataFrame, by: Sequence[str] = (), steps: int = SWEEP_STEPS
) -> DataFrame:
    """Compute outcome counts and metrics at ``steps + 1`` thresholds from 0 to 1 in one scan.

    Each threshold is ``step * step_size``, as is usual for evenly spaced grids, which is not
    always the double nearest to ``step / steps``. Scores must be probabilities.
    """
    step_size, score = 1 / steps, F.col("score")
    nearest_step = F.floor(score * steps + 0.5).cast("int")
    score_bin = F.when(score >= nearest_step * step_size, nearest_step).otherwise(
        nearest_step - 1
    )
    counts = scored.groupBy(*by, score_bin.alias("step")).agg(*_class_count_exprs())
    window = group_window(by).orderBy("step")
    # Subtract from the total: Spark would recompute an unbounded-following frame for every row.
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    outcomes = densify_counts(counts, by, "step", steps + 1).select(
        *by,
        "step",
        (F.col("step") * step_size).alias("threshold"),
        (
            sum_fold("frauds").over(full_frame)
            - sum_fold("frauds").over(preceding_frame)
        ).alias("tp"),
        (
            sum_fold("others").over(full_frame)
            - sum_fold("others").over(preceding_frame)
        ).alias("fp"),
        sum_fold("frauds").over(preceding_frame).alias("fn"),
        sum_fold("others").over(preceding_frame).alias("tn"),
    )
    return outcomes.withColumns(
        {"flagged_count": F.col("tp") + F.col("fp"), **decision_metrics()}
    )


def select_best_model(
    comparison: DataFrame,
    metric: str = "f1",
    ties: Sequence[ColumnOrName] = ("model_order",),
) -> DataFrame:
    """Return the row with the highest ``metric`` from a per-model comparison table."""
    return comparison.orderBy(F.desc_nulls_last(metric), *ties).limit(1)


def flag_best_model(
    comparison: DataFrame,
    metric: str = "f1",
    ties: Sequence[ColumnOrName] = ("model_order",),
) -> DataFrame:
    """Add ``is_best``, true only for the model chosen by ``select_best_model``."""
    materialized = materialize(comparison)
    best_model = select_best_model(materialized, metric, ties).select("model").scalar()
    return materialized.withColumn("is_best", F.col("model") == best_model)
