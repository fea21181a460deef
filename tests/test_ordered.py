"""Check operators that slice large groups against brute-force reference implementations."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from returnrisk.functions.times import DAY
from returnrisk.operators import skew, trailing
from returnrisk.operators.distributions import fit_medians
from returnrisk.operators.ordered import (
    max_fold,
    min_fold,
    with_row_number,
    with_running_aggregates,
    sum_fold,
    get_values_at_positions,
)
from returnrisk.operators.skew import (
    MAX_GROUP_ROWS_KEY,
    IS_SLICED_COL,
    SLICE_COL,
    slice_groups,
)
from returnrisk.operators.trailing import EVENT_TIME_COL, Span
from returnrisk.session import create_local_df, temporary_settings
from tests.support import assert_same_rows, to_pandas, collect_rows

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)
task_sizes = st.sampled_from(["2", "9"])
values = st.one_of(st.none(), st.integers(-5, 5))


def rows_strategy(keys, order):
    return st.lists(
        st.tuples(st.sampled_from(keys), order, values), min_size=25, max_size=60
    )


@few_examples
@given(rows_strategy(["hot", "hot", "cold", None], st.integers(0, 4)), task_sizes)
def test_running_aggregates(spark, generated_rows, task_size):
    rows = [(*row, row_id) for row_id, row in enumerate(generated_rows)]
    schema = {"key": "string", "place": "int", "value": "int", "number": "int"}
    expected = []
    for key, position, value, row_id in rows:
        non_null_rows = [(p, n, v) for k, p, v, n in rows if k == key and v is not None]
        preceding = [v for p, n, v in non_null_rows if (p, n) < (position, row_id)]
        following = [v for p, n, v in non_null_rows if (p, n) > (position, row_id)]
        aggregates = (
            sum(preceding),
            max(preceding, default=None),
            sum(following),
            min(following, default=None),
        )
        expected.append((key, position, value, row_id, *aggregates))
    with temporary_settings(spark, {MAX_GROUP_ROWS_KEY: task_size}):
        result = with_running_aggregates(
            create_local_df(spark, rows, schema),
            ["key"],
            ["place", "number"],
            before={"sum_before": sum_fold("value"), "max_before": max_fold("value")},
            after={"sum_after": sum_fold("value"), "min_after": min_fold("value")},
        )
    assert_same_rows(result, expected)


@few_examples
@given(rows_strategy(["hot", "hot", "cold", None], st.integers(1, 4)), task_sizes)
def test_values_at_positions(spark, rows, task_size):
    expected = []
    for key in {row[0] for row in rows}:
        repeated = [
            value for k, weight, value in rows if k == key for _ in range(weight)
        ]
        ordered = sorted(
            repeated, key=lambda value: -math.inf if value is None else value
        )
        expected.append((key, len(ordered), ordered[len(ordered) // 3], ordered[-1]))
    positions = {"third": lambda size: F.floor(size / 3), "last": lambda size: size - 1}
    weighted_df = create_local_df(
        spark, rows, {"key": "string", "weight": "int", "value": "int"}
    )
    with temporary_settings(spark, {MAX_GROUP_ROWS_KEY: task_size}):
        assert_same_rows(
            get_values_at_positions(weighted_df, ["key"], "value", positions, "weight"),
            expected,
        )


@few_examples
@given(
    rows_strategy(["hot", "hot", "hot", "cold"], st.integers(0, 12)),
    task_sizes,
    st.integers(-2, 0),
)
def test_trailing_measures(spark, rows, task_size, end):
    span = Span(-5, end)
    expected = []
    for key, time, value in rows:
        window_rows = [
            (t, v)
            for k, t, v in rows
            if k == key and -5 <= t - time <= end and v is not None
        ]
        ages = [(time - t) / DAY for t, v in window_rows if v > 0]
        aggregates = (
            sum(v for _, v in window_rows),
            min(ages, default=None),
            max(ages, default=None),
        )
        expected.append((key, time, value, *aggregates))
    measures = {
        "total": trailing.total(F.col("value"), span),
        "latest": trailing.age_of_latest(F.col("value") > 0, span),
        "oldest": trailing.age_of_oldest(F.col("value") > 0, span),
    }
    events_df = create_local_df(
        spark, rows, {"key": "string", EVENT_TIME_COL: "bigint", "value": "int"}
    )
    with temporary_settings(spark, {MAX_GROUP_ROWS_KEY: task_size}):
        assert_same_rows(trailing.add_measures(events_df, ["key"], measures), expected)


def test_row_numbers_follow_spark_sort_order_for_edge_case_doubles(spark, tiny_tasks):
    ordered = [None, -math.inf, -1e-320, 0.0, 0.1 + 0.2, 1e308, math.inf, math.nan]
    rows = [(value, 30 * i + j) for i, value in enumerate(ordered) for j in range(30)]
    reversed_df = create_local_df(
        spark, rows[::-1], {"value": "double", "number": "int"}
    )
    result = with_row_number(reversed_df, [], ["value", "number"], "rank")
    assert result.where("rank <> number + 1").count() == 0


@pytest.fixture
def hot_third(spark):
    return spark.range(90_000).selectExpr("if(id % 3 = 0, -1, id div 10) AS key", "id")


def test_only_hot_key_is_sliced_and_slices_respect_row_limit(spark, hot_third):
    with temporary_settings(spark, {MAX_GROUP_ROWS_KEY: "2000"}):
        hot_keys_df = skew.large_groups(hot_third, ["key"], skew.Workload.of(hot_third))
        assert collect_rows(hot_keys_df) == [(-1,)]
        sliced_df = slice_groups(hot_third, ["key"], [F.col("id")])
    slice_sizes = to_pandas(sliced_df.groupBy("key", SLICE_COL, IS_SLICED_COL).count())
    assert slice_sizes["count"].max() <= 2000
    assert (slice_sizes[IS_SLICED_COL] == (slice_sizes["key"] == -1)).all()


def test_slice_count_is_bounded(spark, hot_third, tiny_tasks, monkeypatch):
    monkeypatch.setattr(skew, "MAX_SLICES", 30)
    sliced_df = slice_groups(hot_third, [], [F.col("id")])
    assert 20 <= sliced_df.select(SLICE_COL).distinct().count() <= 31


def test_row_numbers_are_exact_with_ten_thousand_slices(hot_third, spark):
    with temporary_settings(spark, {MAX_GROUP_ROWS_KEY: "1"}):
        assert (
            with_row_number(hot_third, [], ["id"], "rank")
            .where("rank <> id + 1")
            .count()
            == 0
        )


def test_median_averages_middle_values_for_even_count(spark):
    rows = [(1.0, 1.7e308), (2.0, 1.5e308), (3.0, None), (4.0, None), (None, None)]
    result = fit_medians(
        create_local_df(spark, rows, {"a": "double", "b": "double"}), ["a", "b"]
    )
    assert_same_rows(result, [("a", 4, 2.5), ("b", 2, 1.6e308)])
