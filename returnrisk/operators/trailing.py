"""Rolling time-window aggregates, at a cost linear in the number of rows.

A sliding frame is re-aggregated for every row, and a range self-join is quadratic in group size.
Instead, each measure is derived from cumulative aggregates at the two bounds of its window.
Non-skewed groups compute those with expanding window frames. Skewed groups use a single sweep
over a timeline that is partitioned across many tasks.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from returnrisk.functions.times import DAY
from returnrisk.operators.ordered import (
    Fold,
    max_fold,
    min_fold,
    with_running_aggregates,
    sum_fold,
)
from returnrisk.operators.skew import apply_by_group_size, group_window
from returnrisk.scratch import materialize

# Event time of each row, in microseconds.
EVENT_TIME_COL = "at_micros"


class Span(NamedTuple):
    """An inclusive time window, given as microsecond offsets from a row's event time."""

    start: int
    end: int

    @classmethod
    def before(cls, days: int, skip_days: int = 0) -> "Span":
        """Return ``[t - days, t - skip_days)``, which covers only events before the current row."""
        return cls(-days * DAY, -skip_days * DAY - 1)

    @classmethod
    def through(cls, days: int) -> "Span":
        """Return ``[t - days, t]``, which includes the current row and rows with the same timestamp."""
        return cls(-days * DAY, 0)

    @property
    def length(self) -> int:
        return self.end - self.start + 1


class WindowBound(NamedTuple):
    """An aggregate over a group's rows up to event time + ``offset``, or after it if ``beyond``."""

    fold: Fold
    offset: int
    beyond: bool = False


class Measure(NamedTuple):
    """Cumulative aggregates and the function that combines them into the final value."""

    edges: Sequence[WindowBound]
    finish: Callable[..., Column]


def net_total(entry_value: Column, exit_value: Column, span: Span) -> Measure:
    """Add ``entry_value`` as rows enter the window and subtract ``exit_value`` as they leave."""
    edges = [
        WindowBound(sum_fold(entry_value), span.end),
        WindowBound(sum_fold(exit_value), span.start - 1),
    ]
    return Measure(edges, lambda entry_sum, exit_sum: entry_sum - exit_sum)


def total(value: Column, span: Span) -> Measure:
    return net_total(value, value, span)


def count(condition: Column, span: Span) -> Measure:
    return total(condition.cast("int"), span)


def age_of_latest(condition: Column, span: Span) -> Measure:
    """Measure days since the latest matching row in the window, or null if none matches."""
    bound = WindowBound(max_fold(F.when(condition, F.col(EVENT_TIME_COL))), span.end)
    return Measure([bound], lambda time: _age_within(time, span))


def age_of_oldest(condition: Column, span: Span) -> Measure:
    """Measure days since the oldest matching row in the window, or null if none matches."""
    bound = WindowBound(
        min_fold(F.when(condition, F.col(EVENT_TIME_COL))), span.start - 1, beyond=True
    )
    return Measure([bound], lambda time: _age_within(time, span))


def _age_within(time: Column, span: Span) -> Column:
    offset = time - F.col(EVENT_TIME_COL)
    return F.when(offset.between(span.start, span.end), -offset / DAY)


def _aggregate_with_frames(
    rows: DataFrame,
    keys: Sequence[str],
    edges: Mapping[str, WindowBound],
    wanted: Column,
) -> DataFrame:
    asc_window = group_window(keys).orderBy(EVENT_TIME_COL)
    desc_window = group_window(keys).orderBy(F.desc(EVENT_TIME_COL))

    def build_frame(bound: WindowBound) -> WindowSpec:
        if bound.beyond:
            return desc_window.rangeBetween(
                Window.unboundedPreceding, -bound.offset - 1
            )
        return asc_window.rangeBetween(Window.unboundedPreceding, bound.offset)

    columns = {
        name: bound.fold.over(build_frame(bound)) for name, bound in edges.items()
    }
    return rows.withColumns(columns).filter(wanted)


def _aggregate_with_timeline(
    rows: DataFrame,
    keys: Sequence[str],
    edges: Mapping[str, WindowBound],
    wanted: Column,
) -> DataFrame:
    """Pre-aggregate by timestamp, shift by each bound's offset, and compute running aggregates."""
    timestamp_totals = materialize(
        rows.groupBy(*keys, EVENT_TIME_COL).agg(
            *[bound.fold.total().alias(f"{name}_step") for name, bound in edges.items()]
        )
    )
    # Output rows sort after the partial aggregates at the same timestamp. They are salted so that
    # even a single hot timestamp can be split into slices.
    salt = F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 30)) + 1
    timeline = rows.filter(wanted).withColumn("_turn", salt)
    for offset in sorted({bound.offset for bound in edges.values()}):
        step_cols = [
            f"{name}_step" for name, bound in edges.items() if bound.offset == offset
        ]
        shifted_totals = timestamp_totals.select(
            *keys,
            (F.col(EVENT_TIME_COL) - offset).alias(EVENT_TIME_COL),
            F.lit(0).alias("_turn"),
            *step_cols,
        )
        timeline = timeline.unionByName(shifted_totals, allowMissingColumns=True)

    def get_folds(beyond: bool) -> dict[str, Fold]:
        bounds = {
            name: bound for name, bound in edges.items() if bound.beyond == beyond
        }
        return {name: bound.fold.of(f"{name}_step") for name, bound in bounds.items()}

    aggregated = with_running_aggregates(
        timeline,
        keys,
        [EVENT_TIME_COL, "_turn"],
        before=get_folds(False),
        after=get_folds(True),
    )
    return aggregated.filter(F.col("_turn") > 0).select(*rows.columns, *edges)


def add_measures(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    wanted: Column | None = None,
    small_groups: bool = False,
) -> DataFrame:
    """Compute ``measures`` over all rows with the same ``keys`` and return rows matching ``wanted``.

    ``rows`` must have ``EVENT_TIME_COL`` and non-null keys. Unless ``small_groups`` is set to
    declare that no group is skewed, it is read several times and should be materialized.
    """
    wanted = F.lit(True) if wanted is None else wanted
    edges, result_cols = {}, {}
    for name, measure in measures.items():
        measure_bounds = {
            f"_{name}_{i}": bound for i, bound in enumerate(measure.edges)
        }
        edges |= measure_bounds
        result_cols[name] = measure.finish(*map(F.col, measure_bounds))

    def aggregate_bounds(df: DataFrame, use_frames: bool) -> DataFrame:
        return (_aggregate_with_frames if use_frames else _aggregate_with_timeline)(
            df, keys, edges, wanted
        )

    aggregated = (
        aggregate_bounds(rows, True)
        if small_groups
        else apply_by_group_size(rows, keys, aggregate_bounds)
    )
    return aggregated.withColumns(result_cols).drop(*edges)
