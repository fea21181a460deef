"""Cost-benefit analysis of model predictions, in dollars."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.functions.decisions import DEFAULT_THRESHOLD
from returnrisk.functions.numbers import ratio, integer_divide
from returnrisk.operators.metrics import SWEEP_STEPS, threshold_sweep
from returnrisk.schemas import INCUMBENT


@dataclass(frozen=True)
class CostAssumptions:
    """Assumed dollars per true and false positive, daily return volume and fraud rate."""

    fraud_value: int = 150
    false_alarm_cost: int = 50
    daily_returns: int = 10_000
    fraud_rate: float = 0.011

    def saving(self, tp_col: str, fp_col: str) -> Column:
        return self.fraud_value * F.col(tp_col) - self.false_alarm_cost * F.col(fp_col)


def _divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide using exact arithmetic and round half up. Return 0 if there are no true positives."""
    return F.when(
        F.col("tp") > 0, integer_divide(2 * dividend + divisor, 2 * divisor)
    ).otherwise(0)


def cost_benefit(
    confusion_df: DataFrame, assumptions: CostAssumptions = CostAssumptions()
) -> DataFrame:
    """Scale each model's confusion counts to a typical day and compare savings to the incumbent."""
    daily_frauds = assumptions.daily_returns * Fraction(str(assumptions.fraud_rate))
    tp, fp, fn = (F.col(name).cast("decimal(19,0)") for name in ("tp", "fp", "fn"))
    daily_tp = _divide_half_up(
        tp * daily_frauds.numerator, (tp + fn) * daily_frauds.denominator
    )
    savings_df = (
        confusion_df.select("model", "tp", "fp", "fn", daily_tp.alias("frauds_caught"))
        .withColumn("false_alarms", _divide_half_up(fp * F.col("frauds_caught"), tp))
        .withColumn("net_saving", assumptions.saving("frauds_caught", "false_alarms"))
    )
    incumbent_saving = (
        savings_df.filter(F.col("model") == INCUMBENT).select("net_saving").scalar()
    )
    gain_percent = ratio(100 * (F.col("net_saving") - F.col("today")), "today")
    return (
        savings_df.withColumn("today", incumbent_saving)
        .withColumn("gain_percent", gain_percent)
        .drop("today")
    )


def find_best_thresholds(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    assumptions: CostAssumptions = CostAssumptions(),
) -> DataFrame:
    """Find the threshold step that maximizes net savings for each group.

    Ties resolve to the highest threshold. Savings at the default threshold are also reported.
    """
    sweep_df = threshold_sweep(scored_df, group_cols).withColumn(
        "net_saving", assumptions.saving("tp", "fp")
    )
    is_default_step = F.col("step") == round(DEFAULT_THRESHOLD * SWEEP_STEPS)
    best_df = sweep_df.groupBy(*group_cols).agg(
        F.max(F.struct("net_saving", "step", "tp", "fp")).alias("best"),
        F.max(F.when(is_default_step, F.col("net_saving"))).alias("default_saving"),
    )
    return best_df.selectExpr(
        *group_cols,
        "best.step AS best_step",
        "best.tp",
        "best.fp",
        "best.net_saving",
        "default_saving",
    )
