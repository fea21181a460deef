"""Jobs that build, write and summarize the feature table."""

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from returnrisk.operators import features
from returnrisk.operators.features import FeatureBuild, FeatureRules
from returnrisk.operators.history import compute_return_history
from returnrisk.operators.returns import contested_transactions, get_customer_returns
from returnrisk.schemas import FEATURE_TABLE
from returnrisk.scratch import scratch_scope
from returnrisk.session import run_concurrently
from returnrisk.sources.store import Destination, Store
from returnrisk.sources.tables import Source, SourceLike, as_source

log = logging.getLogger(__name__)

FEATURE_REPORT = "feature_report"


@dataclass(frozen=True)
class StoredFeatures:
    rows: DataFrame
    report: Row


def derive_features(
    tables: Source, rules: FeatureRules = FeatureRules()
) -> FeatureBuild:
    return features.build_features(
        tables.lines(), tables.links(), tables.model_data(), rules
    )


def write_feature_table(
    tables: Source, store: Store, rules: FeatureRules = FeatureRules()
) -> StoredFeatures:
    """Overwrite the feature table, and write and log its data quality reports."""

    def report_ambiguous_transactions() -> None:
        ambiguous = store.replace(
            "contested_transactions", contested_transactions(tables.links())
        )
        if count := ambiguous.count():
            log.warning(
                "%d transactions name several customers and count for none", count
            )

    def write_summary() -> Row:
        summary = features.build_report(feature_df, build.high_value_cut)
        rules_json = F.lit(json.dumps(asdict(rules)))
        return store.replace(
            FEATURE_REPORT, summary.withColumn("feature_rules", rules_json)
        ).first()

    with scratch_scope(tables.spark):
        build = derive_features(tables, rules)
        feature_df, _ = run_concurrently(
            tables.spark,
            [
                lambda: store.replace(FEATURE_TABLE, build.table),
                report_ambiguous_transactions,
            ],
        )
        report, preview = run_concurrently(
            tables.spark, [write_summary, features.preview_features(feature_df).collect]
        )
    log.info("Stored %s: %s", store.path(FEATURE_TABLE), report.asDict())
    for row in preview:
        log.info("Preview: %s", row.asDict())
    return StoredFeatures(feature_df, report)


def load_feature_rules(store: Store) -> dict | None:
    """Load the feature table's rules and high-value threshold, or None if the store has no report."""
    if not store.path(FEATURE_REPORT).is_committed():
        return None
    report = store.scan(FEATURE_REPORT).first().asDict()
    rules = json.loads(report.get("feature_rules", "{}"))
    return rules | {"high_value_cut": report["high_value_cut"]}


def build_return_features(
    spark: SparkSession,
    source: SourceLike,
    destination: Destination = None,
    rules: FeatureRules = FeatureRules(),
) -> DataFrame:
    """Build and write per-return features from each customer's trailing year, excluding voids.

    Also writes ``feature_report`` (row count, means, high-value threshold) and
    ``contested_transactions`` (transactions linked to multiple customers).
    """
    return write_feature_table(
        as_source(spark, source), Store(spark, destination), rules
    ).rows


def _with_true_return_counts(tables: Source, *extra_cols: str) -> DataFrame:
    model_data = tables.model_data()
    history = compute_return_history(
        get_customer_returns(tables.lines(), tables.links()), ["num_true_ret"]
    )
    return features.attach_features(model_data, history, ["num_true_ret", *extra_cols])


def true_return_counts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Add each customer's prior-year count of returned items, excluding voids, to the model table."""
    return _with_true_return_counts(as_source(spark, source))


def void_impact(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the void rate and how much excluding voids reduces the yearly return count."""
    return features.compute_void_impact(
        _with_true_return_counts(as_source(spark, source), "is_void")
    )


def fraud_rate_by_history(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the fraud rate and the incumbent's true positives by prior-year true return count."""
    return features.fraud_rate_by_history(
        _with_true_return_counts(as_source(spark, source))
    )


def feature_summary(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Summarize the feature table in one row: row count, feature means and high-value return count."""
    return features.summarize_features(derive_features(as_source(spark, source)).table)


def feature_preview(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Preview the derived features of the first five returns in key order."""
    return features.preview_features(derive_features(as_source(spark, source)).table)


def high_value_thresholds(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute exact top-decile amount thresholds and flagged row counts, overall and per retailer."""
    return features.high_value_thresholds(as_source(spark, source).model_data())
