"""Learn an ordered list of threshold rules by sequential covering.

Implements incremental reduced-error pruning (Fürnkranz and Widmer, 1994): grow a conjunction on the
growing set, prune it on the pruning set, remove the examples it covers, and repeat. Counts are
aggregated in Spark; only histograms of a few thousand rows are collected for split selection.
"""

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Candidate thresholds lie between log-scale bins about 2% wide, regardless of a statistic's scale.
BINS_PER_DOUBLING = 32


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"

    def holds(self) -> Column:
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...] = ()

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))

    def holds(self) -> Column:
        return reduce(
            operator.and_, (cond.holds() for cond in self.conditions), F.lit(True)
        )


@dataclass(frozen=True)
class DecisionList:
    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Build a CASE expression returning the first matching rule's SQL text, or null."""
        initial_case = F.when(F.lit(False), F.lit(None).cast("string"))
        return reduce(
            lambda acc, rule: acc.when(rule.holds(), str(rule)),
            self.rules,
            initial_case,
        )


def _collect_histograms(examples: DataFrame, statistics: Sequence[str]) -> list[Row]:
    values_df = examples.unpivot(
        "target", list(statistics), "statistic", "value"
    ).dropna()
    bins_df = values_df.groupBy(
        "statistic", F.floor(F.log2("value") * BINS_PER_DOUBLING)
    ).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count_if("target").alias("hits"),
        F.count("*").alias("rows"),
    )
    return sorted(
        bins_df.collect(), key=lambda row: (statistics.index(row.statistic), row.low)
    )


def _choose_split_threshold(low: float, high: float) -> float:
    """Choose a threshold with few significant digits in the middle half of ``[low, high]``."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        value for value in candidates if abs(value - midpoint) <= (high - low) / 4
    )


def _iter_split_gains(
    statistic: str, bins: list[Row]
) -> Iterator[tuple[float, Condition]]:
    """Yield the FOIL information gain and condition of each split that improves precision."""
    total_positives = sum(row.hits for row in bins)
    total_rows = sum(row.rows for row in bins)
    positives_below = rows_below = 0
    for lower, upper in pairwise(bins):
        positives_below = positives_below + lower.hits
        rows_below = rows_below + lower.rows
        split_counts = {
            False: (positives_below, rows_below),
            True: (total_positives - positives_below, total_rows - rows_below),
        }
        for above, (positives, rows) in split_counts.items():
            if positives * total_rows > total_positives * rows:
                gain = positives * math.log2(
                    positives * total_rows / (rows * total_positives)
                )
                yield gain, Condition(
                    statistic, above, _choose_split_threshold(lower.high, upper.low)
                )


def _grow_rule(
    examples: DataFrame, statistics: Sequence[str], max_conditions: int
) -> Rule:
    rule = Rule()
    while len(rule.conditions) < max_conditions:
        histograms = _collect_histograms(examples.filter(rule.holds()), statistics)
        splits = [
            split
            for statistic, bins in groupby(histograms, operator.attrgetter("statistic"))
            for split in _iter_split_gains(statistic, list(bins))
        ]
        if not splits:
            break
        rule = Rule((*rule.conditions, max(splits, key=operator.itemgetter(0))[1]))
    return rule


def _prune_rule(examples: DataFrame, rule: Rule) -> Rule | None:
    """Return the shortest prefix with the lowest error, or None if none beats having no rule."""
    prefixes = [Rule(rule.conditions[: i + 1]) for i in range(len(rule.conditions))]
    if not prefixes:
        return None
    target = F.col("target")
    margins = examples.select(
        [
            F.count_if(prefix.holds() & target) - F.count_if(prefix.holds() & ~target)
            for prefix in prefixes
        ]
    ).first()
    return prefixes[list(margins).index(max(margins))] if max(margins) > 0 else None


def learn_decision_list(
    examples: DataFrame,
    statistics: Sequence[str],
    max_rules: int = 12,
    max_conditions: int = 3,
) -> DecisionList:
    """Learn rules that match the examples whose boolean ``target`` column is true.

    The boolean ``pruning`` column marks the examples held out for pruning. Statistics must be
    non-negative, and nulls never satisfy a condition. Ties between splits are broken by the order
    of ``statistics``, then by the lower threshold. The list is empty unless there are both
    positive and negative examples.
    """
    rules = []
    while len(rules) < max_rules:
        unpruned_rule = _grow_rule(
            examples.filter("NOT pruning"), statistics, max_conditions
        )
        rule = _prune_rule(examples.filter("pruning"), unpruned_rule)
        if rule is None:
            break
        rules.append(rule)
        examples = examples.filter(~rule.holds().eqNullSafe(True))
    return DecisionList(tuple(rules))
