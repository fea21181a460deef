"""Helpers for comparing Spark results with SQL or Python reference implementations."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from returnrisk.models.classifiers import TrainingSettings
from returnrisk.operators.skew import MAX_GROUP_ROWS_KEY
from returnrisk.schemas import TABLE_SCHEMAS
from returnrisk.session import create_local_df

# Treat groups of over 20 rows as too large for one task, and disable automatic broadcast joins.
TINY_TASK_SETTINGS = {
    MAX_GROUP_ROWS_KEY: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Small models for job integration tests; the default sizes are tested separately.
SMALL_MODELS = TrainingSettings(
    forest_trees=12, forest_depth=5, boosted_trees=4, boosted_depth=3
)


def run_sql(sql: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def _sort_key(row: tuple):
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-11)
    return one == other


def assert_same_rows(actual, expected) -> None:
    """Assert rows are equal as multisets, with a float tolerance to allow for summation order."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir) -> None:
    """Assert column names, types and rows match the DuckDB query's result on the same tables."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    schemas = [
        [(field.name, str(field.type)) for field in t.schema]
        for t in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert_same_rows(actual, expected)


def pairwise_auc(labels, scores) -> float:
    """Compute ROC-AUC by comparing every pair of fraud and non-fraud scores."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    margins = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((np.sign(margins).mean() + 1) / 2)


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def metric_total(df: DataFrame, node_name: str, metric: str) -> int:
    """Sum a metric over plan nodes matching ``node_name``. ``df`` must already be collected."""

    def sum_subtree(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return sum_subtree(
                node.executedPlan() if node_type.startswith("Adaptive") else node.plan()
            )
        value = (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(node_name)
            else 0
        )
        return value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    return sum_subtree(df._jdf.queryExecution().executedPlan())


def table(spark, name: str, rows) -> DataFrame:
    """Create a DataFrame with the named table's schema, padding short rows with nulls."""
    num_cols = len(TABLE_SCHEMAS[name])
    return create_local_df(
        spark,
        [(*row, *[None] * (num_cols - len(row))) for row in rows],
        TABLE_SCHEMAS[name],
    )


def to_pandas(df: DataFrame):
    """Convert a small Spark DataFrame to pandas."""
    return df.toArrow().to_pandas()
