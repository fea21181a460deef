"""Exact running aggregates, ranks and order statistics for groups of any size.

A window function sorts a whole group in one task. To avoid this, large groups are first
range-partitioned into slices. The window is evaluated within each slice, and the result is
merged with the totals of the other slices.

These operators scan their input several times. Pass a materialized table, or a cheap projection
of one (see ``returnrisk.scratch.materialize``).
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from returnrisk.functions.numbers import ColumnOrName, as_column, integer_divide
from returnrisk.operators.skew import (
    IS_SLICED_COL,
    SLICE_COL,
    attach_to_slices,
    group_window,
    slice_groups,
)
from returnrisk.schemas import quote_columns


@dataclass(frozen=True)
class Fold:
    """An aggregate whose partial results can be re-aggregated or merged pairwise."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    if_empty: int | None = None

    def total(self) -> Column:
        return self._or_empty(self.aggregate(self.value))

    def over(self, window: WindowSpec) -> Column:
        return self._or_empty(self.aggregate(self.value).over(window))

    def _or_empty(self, result: Column) -> Column:
        return (
            result
            if self.if_empty is None
            else F.coalesce(result, F.lit(self.if_empty))
        )

    def of(self, value: ColumnOrName) -> "Fold":
        """Return the same aggregate over another column, usually one holding partial results."""
        return replace(self, value=as_column(value))


def sum_fold(value: ColumnOrName) -> Fold:
    return Fold(
        as_column(value),
        F.sum,
        lambda left, right: left + F.coalesce(right, F.lit(0)),
        0,
    )


def min_fold(value: ColumnOrName) -> Fold:
    return Fold(as_column(value), F.min, F.least)


def max_fold(value: ColumnOrName) -> Fold:
    return Fold(as_column(value), F.max, F.greatest)


Folds = Mapping[str, Fold]


def _with_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    before: Folds,
    after: Folds,
) -> DataFrame:
    # Spark recomputes an unbounded-following frame for every row, so aggregate the following rows
    # with an unbounded-preceding frame in reverse sort order.
    columns = {}
    for folds, direction in ((before, F.asc), (after, F.desc)):
        if folds:
            window = group_window(keys).orderBy(*map(direction, order))
            frame = window.rowsBetween(Window.unboundedPreceding, -1)
            columns |= {name: fold.over(frame) for name, fold in folds.items()}
    return rows.withColumns(columns)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    before: Folds | None = None,
    after: Folds | None = None,
    small_groups: bool = False,
) -> DataFrame:
    """Add aggregates over the rows strictly ``before`` and ``after`` each row in its group.

    ``order`` is ascending and ties are broken arbitrarily. Set ``small_groups`` to skip the
    group size check when every group is known to fit in one task.
    """
    before, after, order = before or {}, after or {}, [as_column(col) for col in order]
    sliced_df = None if small_groups else slice_groups(rows, keys, order)
    if sliced_df is None:
        return _with_window_aggregates(rows, keys, order, before, after)

    def build_cross_slice_folds(folds: Folds) -> Folds:
        return {f"_other_{name}": fold.of(name) for name, fold in folds.items()}

    folds = {**before, **after}
    slice_totals_df = (
        sliced_df.filter(IS_SLICED_COL)
        .groupBy(*keys, SLICE_COL)
        .agg(*[fold.total().alias(name) for name, fold in folds.items()])
    )
    cross_slice_df = _with_window_aggregates(
        slice_totals_df,
        keys,
        [F.col(SLICE_COL)],
        build_cross_slice_folds(before),
        build_cross_slice_folds(after),
    ).drop(*folds)
    within_slice_df = _with_window_aggregates(
        sliced_df.drop(IS_SLICED_COL), [*keys, SLICE_COL], order, before, after
    )
    merged_cols = {
        name: fold.merge(F.col(name), F.col(f"_other_{name}"))
        for name, fold in folds.items()
    }
    merged_df = attach_to_slices(within_slice_df, cross_slice_df, keys).withColumns(
        merged_cols
    )
    return merged_df.select(*quote_columns(rows.columns), *folds)


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a 1-based, 64-bit row number within each group, sorted by ``order``."""
    counted_df = with_running_aggregates(
        rows.drop(output_col), keys, order, {output_col: sum_fold(F.lit(1))}
    )
    return counted_df.withColumn(output_col, F.col(output_col) + 1)


Position = Callable[[Column], Column]

MIDDLE_POSITIONS: dict[str, Position] = {
    "lower_middle": lambda size: integer_divide(size - 1, 2),
    "upper_middle": lambda size: integer_divide(size, 2),
}


def covers_position(offset: Column, weight: Column, position: Column) -> Column:
    """Check whether the zero-based ``position`` falls in ``[offset, offset + weight)``."""
    return (offset <= position) & (position < offset + weight)


def get_values_at_positions(
    rows: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    positions: Mapping[str, Position],
    weight: ColumnOrName | None = None,
) -> DataFrame:
    """Return each group's ``value_count`` and its values at the given positions in sort order.

    Each position maps the group size to a zero-based index in ascending order, nulls first. A
    row counts ``weight`` times; pre-aggregate heavily repeated values into weights. For large
    groups, only the slices containing a requested position are shuffled and sorted.
    """
    weight = F.lit(1) if weight is None else as_column(weight)
    values_df = rows.select(
        *keys, as_column(value).alias("_value"), weight.alias("_weight")
    )
    offset = F.col("_below")
    row_weight = F.col("_weight")
    size = F.col("value_count")

    def with_offsets(
        df: DataFrame, partition_cols: Sequence[str], order: str
    ) -> DataFrame:
        offsets_df = _with_window_aggregates(
            df, partition_cols, [F.col(order)], {"_below": sum_fold(row_weight)}, {}
        )
        return offsets_df.withColumn(
            "value_count", F.sum(row_weight).over(group_window(partition_cols))
        )

    conditions = {
        name: covers_position(offset, row_weight, position(size))
        for name, position in positions.items()
    }
    sliced_df = slice_groups(values_df, keys, [F.col("_value")])
    if sliced_df is None:
        ranked_df = with_offsets(values_df, keys, "_value")
    else:
        weights_df = (
            sliced_df.filter(IS_SLICED_COL)
            .groupBy(*keys, SLICE_COL)
            .agg(F.sum(row_weight).alias("_weight"))
        )
        target_slices_df = (
            with_offsets(weights_df, keys, SLICE_COL)
            .filter(reduce(operator.or_, conditions.values()))
            .select(
                *keys, SLICE_COL, offset.alias("_skipped"), size.alias("_group_size")
            )
        )
        pruned_df = attach_to_slices(sliced_df, target_slices_df, keys).filter(
            ~F.col(IS_SLICED_COL) | F.col("_skipped").isNotNull()
        )
        ranked_df = with_offsets(pruned_df, [*keys, SLICE_COL], "_value").withColumns(
            {
                "_below": offset + F.coalesce("_skipped", F.lit(0)),
                "value_count": F.coalesce("_group_size", size),
            }
        )
    value_aggs = [
        F.max(F.when(condition, F.col("_value"))).alias(name)
        for name, condition in conditions.items()
    ]
    return ranked_df.groupBy(*keys).agg(F.max(size).alias("value_count"), *value_aggs)


def midpoint(low: Column, high: Column) -> Column:
    """Return the mean of two numbers without overflowing near the maximum double value."""
    return F.when(low == high, low).otherwise(low / 2 + high / 2)


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(group_window(keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
