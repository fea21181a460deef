"""Test that each estimate is within its documented error bound of the exact result."""

import numpy as np
import pytest

from returnrisk.operators import metrics, sketches
from returnrisk.plans import estimates, evaluation_sql
from returnrisk.plans.shared_sql import LINES_CTES
from returnrisk.schemas import FEATURES
from tests.support import to_pandas, collect_rows, run_sql


@pytest.fixture(params=["sample_tables", "awkward_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(column, count, estimate, quantile):
    values = column.dropna().to_numpy()
    assert count == len(values) and (estimate is None) == (count == 0)
    if count:
        assert (values < estimate).sum() <= (quantile + 0.001) * count + 1
        assert (values <= estimate).sum() >= (quantile - 0.001) * count - 1


def test_approx_high_value_threshold_is_within_rank_error(spark, tables):
    exact = run_sql("SELECT retailer_id, amount FROM model_data", tables).to_pandas()
    actual = collect_rows(estimates.approx_high_value_threshold(spark, tables))
    assert len(actual) == exact.retailer_id.nunique()
    for retailer, count, threshold in actual:
        assert_near_rank(
            exact.amount[exact.retailer_id == retailer], count, threshold, 0.9
        )


def test_approx_feature_quantiles_are_within_rank_error(spark, tables):
    exact = run_sql("FROM feature_rows", tables).to_pandas()
    actual = collect_rows(estimates.approx_feature_quantiles(spark, tables))
    assert [row[:2] for row in actual] == [
        (n, p) for n in FEATURES for p in (1, 25, 50, 75, 99)
    ]
    for feature, percentile, count, value in actual:
        assert_near_rank(exact[feature], count, value, percentile / 100)


def assert_bounds_contain_exact(estimate, exact):
    if exact is None:
        assert estimate == (None, None, None)
    else:
        auc, lower, upper = estimate
        assert 0 <= lower <= min(auc, exact) and max(auc, exact) <= upper <= 1
        assert upper - lower <= 0.003


def test_roc_auc_bounds_hold_for_logged_models(spark, tables):
    exact = run_sql(evaluation_sql.LOGGED_MODEL_COMPARISON, tables).to_pylist()
    actual = {
        row[0]: row for row in collect_rows(estimates.approx_roc_auc(spark, tables))
    }
    assert len(actual) == len(exact)
    for expected in exact:
        assert actual[expected["model"]][1] == expected["row_count"]
        assert_bounds_contain_exact(actual[expected["model"]][3:], expected["roc_auc"])


def test_roc_auc_bounds_hold_for_clustered_and_tied_scores(spark):
    df = spark.range(0, 150_000, 1, 8).selectExpr(
        "int(id % 50 = 0) AS return_fraud", "rand(1) r"
    )
    scores_expr = """stack(4,
        'bunched', 0.5 + (r + 0.3 * return_fraud) * 1e-9,
        'tied', floor(3 * r + 0.5 * return_fraud) / 4,
        'constant', 0.5D,
        'perfect', (r + return_fraud) / 2) AS (model, score)"""
    scored_df = df.selectExpr("return_fraud", scores_expr)
    exact = {row[0]: row for row in collect_rows(metrics.roc_auc(scored_df, ["model"]))}
    for row in collect_rows(sketches.approximate_roc_auc(scored_df, ["model"])):
        assert row[:3] == exact[row[0]][:3]
        assert_bounds_contain_exact(row[3:], exact[row[0]][3])


def test_approx_returning_customers_is_within_relative_error(spark, tables):
    exact_sql = f"""
        WITH {LINES_CTES},
        dated AS (SELECT *, date_trunc('month', return_time)::DATE AS month FROM returned
                  WHERE customer_id IS NOT NULL)
        SELECT retailer_id, month, count(*), count(DISTINCT customer_id),
               (SELECT count(DISTINCT customer_id) FROM dated p WHERE p.retailer_id = r.retailer_id
                AND p.month BETWEEN r.month - INTERVAL 11 MONTH AND r.month)
        FROM dated r GROUP BY 1, 2"""
    actual = sorted(collect_rows(estimates.approx_returning_customers(spark, tables)))
    expected = sorted(collect_rows(run_sql(exact_sql, tables)))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert np.allclose(
        [row[3:] for row in actual], [row[3:] for row in expected], rtol=0.03
    )


def test_approx_heavy_returners_match_sql(spark, tables):
    exact_sql = f"""
        WITH {LINES_CTES}
        SELECT retailer_id, customer_id, count(*) AS own, (sum(own) OVER ())::BIGINT AS total
        FROM returned WHERE customer_id IS NOT NULL GROUP BY 1, 2 QUALIFY own * 1000 >= total"""
    actual_df = estimates.approx_heavy_returners(spark, tables)
    assert sorted(collect_rows(actual_df)) == sorted(
        collect_rows(run_sql(exact_sql, tables))
    )


def test_finds_heavy_returners_when_cardinality_exceeds_sketch_capacity(spark):
    hot_key_cases = "CASE WHEN id % 1000 = 1 THEN -2 WHEN id % 2500 = 2 THEN -3 WHEN id % 4 = 0 THEN -1"
    returns_df = spark.range(0, 500_000, 1, 8).selectExpr(
        "'A B' AS retailer_id", f"{hot_key_cases} ELSE id END AS customer_id"
    )
    actual = to_pandas(sketches.find_heavy_returners(returns_df)).set_index(
        "customer_id"
    )
    assert set(actual.index) == {-1, -2} and set(actual.retailer_id) == {"A B"}
    assert np.allclose(
        actual.approx_returns[[-1, -2]], [125_000, 500], rtol=0, atol=125
    )
