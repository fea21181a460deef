"""Check metrics, savings and review lists against hand-calculated results."""

import csv

import pytest

from returnrisk.functions.decisions import OUTCOMES, decision_metrics
from returnrisk.operators import metrics, review
from returnrisk.operators.savings import CostAssumptions, cost_benefit
from returnrisk.plans.evaluation import export_high_risk_returns
from returnrisk.schemas import LABEL
from returnrisk.session import create_local_df
from returnrisk.sources.exports import export_high_risk
from returnrisk.sources.store import Store
from tests.made_up import NAN, write_tables
from tests.support import assert_same_rows, collect_rows


def make_scored_df(spark, labels, scores):
    return create_local_df(
        spark, zip(labels, scores), {LABEL: "int", "score": "double"}
    )


@pytest.fixture
def counts(spark):
    rows = [("incumbent", 1, 24, 5, 70, 8393), ("forest", 3, 64, 14, 30, 8384)]
    schema = {
        "model": "string",
        "model_order": "int",
        **dict.fromkeys(OUTCOMES, "bigint"),
    }
    return create_local_df(spark, [*rows, ("twin", 4, *rows[1][2:])], schema)


@pytest.mark.parametrize(
    ("labels", "scores", "area"),
    [
        ([0, 0, 1, 1], [0.1, 0.5, 0.5, 0.9], 0.875),
        ([1, 0], [-3, 7], 0),
        ([1, 1], [0.2, 0.4], None),
    ],
)
def test_roc_auc(spark, labels, scores, area):
    assert (
        metrics.roc_auc(make_scored_df(spark, labels, scores)).first()["roc_auc"]
        == area
    )


def test_roc_auc_does_not_overflow_on_trillions_of_rows(spark):
    trillion = 10**12
    rows = [(0.1, trillion, 3 * trillion), (0.9, 3 * trillion, trillion)]
    counts_df = create_local_df(
        spark, rows, {"score": "double", "frauds": "bigint", "others": "bigint"}
    )
    assert metrics.area_under_curve(counts_df, []).first()["roc_auc"] == 0.75


def test_precision_recall_and_f1_are_zero_without_positive_predictions(spark):
    row = metrics.classification_metrics(
        make_scored_df(spark, [0, 1], [0.1, 0.2])
    ).first()
    assert [row[name] for name in ("accuracy", "precision", "recall", "f1")] == [
        0.5,
        0,
        0,
        0,
    ]


def test_roc_curve_drops_collinear_points(spark):
    curve_df = metrics.roc_curve(
        make_scored_df(spark, [1, 0, 0, 0, 1], [0.9, 0.8, 0.7, 0.6, 0.5])
    )
    expected = [
        (0, None, 0.0, 0.0),
        (1, 0.9, 0.0, 0.5),
        (2, 0.6, 1.0, 0.5),
        (3, 0.5, 1.0, 1.0),
    ]
    assert_same_rows(curve_df, expected)


def test_threshold_sweep_handles_scores_on_step_boundaries(spark):
    scores = [step / 100 for step in range(101)]
    sweep_df = metrics.threshold_sweep(make_scored_df(spark, [1] * 101, scores))
    expected = [
        (step, sum(score >= step * 0.01 for score in scores)) for step in range(101)
    ]
    assert_same_rows(sweep_df.select("step", "flagged_count"), expected)


def test_select_best_model_breaks_ties_by_model_order(counts):
    best = metrics.select_best_model(counts.withColumns(decision_metrics())).first()
    rates = [
        round(100 * best[name], 2) for name in ("accuracy", "precision", "recall", "f1")
    ]
    assert (best["model"], rates) == ("forest", [99.48, 82.05, 68.09, 74.42])


def test_daily_savings(counts):
    def compute_savings(assumptions):
        return [
            row[4:] for row in collect_rows(cost_benefit(counts, assumptions).limit(2))
        ]

    assert_same_rows(
        compute_savings(CostAssumptions()),
        [(28, 6, 3900, 0.0), (75, 16, 10450, 6550 / 39)],
    )
    costly_false_alarms = CostAssumptions(
        fraud_value=10, false_alarm_cost=100, daily_returns=47, fraud_rate=0.5
    )
    assert compute_savings(costly_false_alarms) == [
        (6, 1, -40, None),
        (16, 4, -240, None),
    ]


def test_prediction_overview_handles_empty_input(spark):
    empty_df = review.apply_threshold(
        create_local_df(spark, [], {review.PROBABILITY: "double"})
    )
    assert collect_rows(review.prediction_overview(empty_df)) == [(0, 0, 0.0, None)]


@pytest.mark.parametrize(
    ("options", "exported"),
    [
        ({}, [0.9, 0.5]),
        ({"min_probability": 0.6}, [0.9]),
        ({"min_probability": 0.2}, [0.9, 0.5]),
        ({"min_probability": 0.2, "only_fraud": False}, [0.9, 0.5, 0.3]),
        ({"threshold": 0}, [0.9, 0.5, 0.3, 0.1]),
    ],
)
def test_export_options(spark, tmp_path, options, exported):
    scores = [0.3, 0.9, None, 0.1, NAN, 0.5]
    source = write_tables(
        tmp_path, model_data=[("A", n, 1, 0, s) for n, s in enumerate(scores)]
    )
    result = export_high_risk_returns(spark, source, **options).orderBy("review_rank")
    assert [row[review.PROBABILITY] for row in result.collect()] == exported


def test_export_orders_files_by_rank_and_overwrites_previous_output(spark, tmp_path):
    store = Store(spark, tmp_path)
    for size in (500, 120):
        ranked_df = spark.range(size).selectExpr(f"{size} - id AS review_rank")
        export_high_risk(ranked_df, store, 0.5, rows_per_file=10)
    files = sorted((tmp_path / "high_risk_transactions_threshold_0.5").glob("*.csv"))
    records = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert len(files) > 10
    assert [int(row["review_rank"]) for row in records] == list(range(1, 121))
