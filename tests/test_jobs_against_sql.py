"""Check that every job with an exactly defined result matches its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from returnrisk.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    history,
    history_sql,
    intake,
    intake_sql,
    investigations,
    investigations_sql,
    preparation,
    preparation_sql,
)
from returnrisk.streaming import lines, refresh, results_sql, scores
from tests.support import TINY_TASK_SETTINGS, assert_matches_sql

SQL_BY_JOB = {
    features.build_return_features: features_sql.RETURN_FEATURES,
    features.true_return_counts: features_sql.TRUE_RETURN_COUNTS,
    features.void_impact: features_sql.VOID_IMPACT,
    features.fraud_rate_by_history: features_sql.FRAUD_RATE_BY_HISTORY,
    features.feature_summary: features_sql.FEATURE_SUMMARY,
    features.feature_preview: features_sql.FEATURE_PREVIEW,
    features.high_value_thresholds: features_sql.HIGH_VALUE_THRESHOLDS,
    history.classify_returns: history_sql.CLASSIFIED_RETURNS,
    history.return_recency: history_sql.RETURN_RECENCY,
    history.item_repeat_returns: history_sql.ITEM_REPEAT_RETURNS,
    history.return_acceleration_counts: history_sql.RETURN_ACCELERATION_COUNTS,
    history.running_return_counts: history_sql.RUNNING_RETURN_COUNTS,
    history.trailing_year_base_features: history_sql.TRAILING_YEAR_BASE_FEATURES,
    history.void_cutoff_sensitivity: history_sql.VOID_CUTOFF_SENSITIVITY,
    history.monthly_customer_snapshots: history_sql.MONTHLY_CUSTOMER_SNAPSHOTS,
    investigations.return_history_evidence: investigations_sql.RETURN_HISTORY_EVIDENCE,
    investigations.repeat_item_returners: investigations_sql.REPEAT_ITEM_RETURNERS,
    investigations.receipt_mismatches: investigations_sql.RECEIPT_MISMATCHES,
    investigations.match_orphan_returns: investigations_sql.MATCHED_ORPHAN_RETURNS,
    investigations.top_risk_returns: investigations_sql.TOP_RISK_RETURNS,
    investigations.monthly_void_rates: investigations_sql.MONTHLY_VOID_RATES,
    investigations.most_returned_items: investigations_sql.MOST_RETURNED_ITEMS,
    investigations.exchange_chains: investigations_sql.EXCHANGE_CHAINS,
    investigations.linked_customer_groups: investigations_sql.LINKED_CUSTOMER_GROUPS,
    intake.load_and_profile_features: intake_sql.FEATURE_PROFILE,
    intake.audit_source_tables: intake_sql.SOURCE_AUDIT,
    intake.reconcile_supplied_features: intake_sql.RECONCILED_COUNTS,
    intake.check_input_ranges: intake_sql.INPUT_RANGE_VIOLATIONS,
    intake.complete_form_entries: intake_sql.COMPLETED_FORM_ENTRIES,
    intake.conform_prediction_records: intake_sql.PREDICTION_RECORDS,
    intake.prediction_record_accuracy: intake_sql.PREDICTION_RECORD_ACCURACY,
    evaluation.compare_logged_models: evaluation_sql.LOGGED_MODEL_COMPARISON,
    evaluation.confusion_matrices: evaluation_sql.CONFUSION_MATRICES,
    evaluation.roc_curves: evaluation_sql.ROC_CURVES,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.cost_benefit: evaluation_sql.COST_BENEFIT,
    evaluation.best_threshold_by_retailer: evaluation_sql.BEST_THRESHOLD_BY_RETAILER,
    evaluation.incumbent_metrics_by_retailer: evaluation_sql.INCUMBENT_METRICS_BY_RETAILER,
    evaluation.monthly_model_metrics: evaluation_sql.MONTHLY_MODEL_METRICS,
    evaluation.model_disagreements: evaluation_sql.MODEL_DISAGREEMENTS,
    evaluation.prediction_overview: evaluation_sql.PREDICTION_OVERVIEW,
    evaluation.score_histogram: evaluation_sql.SCORE_HISTOGRAM,
    evaluation.export_high_risk_returns: evaluation_sql.HIGH_RISK_RETURNS,
    preparation.class_balance: preparation_sql.CLASS_BALANCE,
    preparation.training_weights: preparation_sql.TRAINING_WEIGHTS,
    preparation.feature_medians: preparation_sql.FEATURE_MEDIANS,
    preparation.prepare_training_matrix: preparation_sql.TRAINING_MATRIX,
    preparation.impute_with_stored_medians: preparation_sql.IMPUTED_SCORING_INPUT,
    preparation.standardize_features: preparation_sql.STANDARDIZED_FEATURES,
    preparation.single_feature_auc: preparation_sql.SINGLE_FEATURE_AUC,
    preparation.scoring_input_drift: preparation_sql.SCORING_INPUT_DRIFT,
    refresh.incremental_feature_refresh: results_sql.REFRESHED_FEATURES,
    lines.stream_line_ingest: results_sql.CLEAN_LINES,
    lines.stream_daily_activity: results_sql.DAILY_ACTIVITY,
    lines.stream_void_detection: results_sql.VOIDS,
    lines.stream_customer_profiles: results_sql.CUSTOMER_PROFILES,
    lines.stream_true_return_counts: results_sql.COUNTS_ON_ARRIVAL,
    scores.stream_review_queue: results_sql.REVIEW_QUEUE,
    scores.stream_model_metrics: results_sql.DAILY_MODEL_METRICS,
}

# One job per strategy for slicing large groups.
SLICING_JOBS = [
    features.build_return_features,
    features.high_value_thresholds,
    history.return_recency,
    history.running_return_counts,
    history.trailing_year_base_features,
    history.void_cutoff_sensitivity,
    investigations.repeat_item_returners,
    investigations.match_orphan_returns,
    evaluation.compare_logged_models,
    evaluation.roc_curves,
    evaluation.export_high_risk_returns,
    preparation.feature_medians,
    preparation.single_feature_auc,
    preparation.scoring_input_drift,
    lines.stream_true_return_counts,
]

CASES = [
    *[
        (dataset, job)
        for dataset in ("sample", "small", "awkward", "empty")
        for job in SQL_BY_JOB
    ],
    *[("sliced", job) for job in SLICING_JOBS],
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, sample_tables, awkward_tables, empty_tables):
    """Yield a future per selected case, run concurrently since small jobs leave most cores idle."""
    slicing_session = spark.newSession()
    for setting, value in TINY_TASK_SETTINGS.items():
        slicing_session.conf.set(setting, value)
    inputs = {
        "sample": (spark, sample_tables),
        "small": (spark, data_dir / "sf0.001"),
        "awkward": (spark, awkward_tables),
        "empty": (spark, empty_tables),
        "sliced": (slicing_session, awkward_tables),
    }

    def compare_with_sql(dataset, job):
        session, source_dir = inputs[dataset]
        assert_matches_sql(job(session, source_dir), SQL_BY_JOB[job], source_dir)

    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_cases = [item.callspec.params["case"] for item in module_tests]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare_with_sql, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "case", CASES, ids=lambda case: f"{case[0]}-{case[1].__name__}"
)
def test_job_matches_reference_sql(comparisons, case):
    comparisons[case].result()
