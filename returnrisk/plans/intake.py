"""Ingestion and data quality jobs that run before downstream processing."""

import logging
from collections.abc import Sequence
from functools import reduce
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.operators import quality, records
from returnrisk.operators.history import compute_base_counts
from returnrisk.schemas import FEATURES, LABEL, TABLE_SCHEMAS
from returnrisk.sources import uploads
from returnrisk.sources.store import Destination, Store
from returnrisk.sources.tables import Source, SourceLike, as_source, load_table

log = logging.getLogger(__name__)

SOURCE_TABLES = ("transaction_lines", "customer_links", "model_data")
OPTIONAL_LINE_COLUMNS = ("amount", "loaded_at")


def ingest_tables(
    source: Source, destination: Destination = None, bare_lines: bool = False
) -> DataFrame:
    """Ingest the three source tables (e.g. from SQLite) as typed Parquet and profile the output.

    With ``bare_lines``, the transaction line columns ``amount`` and ``loaded_at`` are skipped;
    features and models do not use them.
    """

    def read_table(name: str) -> DataFrame:
        skipped = (
            OPTIONAL_LINE_COLUMNS if bare_lines and name == "transaction_lines" else ()
        )
        return source.read(
            name, [column for column in TABLE_SCHEMAS[name] if column not in skipped]
        )

    store = Store(source.spark, destination)
    stored_tables = store.replace_all(
        {name: read_table(name) for name in SOURCE_TABLES}
    )
    profiles = [
        quality.profile_cardinality(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in stored_tables.items()
    ]
    return reduce(DataFrame.union, profiles)


def load_and_profile_features(
    spark: SparkSession,
    source: SourceLike,
    table: str = "feature_rows",
    target: str = LABEL,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Load a label and features by name, and report each column's type and missing values."""
    return quality.profile_columns(
        load_table(as_source(spark, source), target, features, table)
    )


def audit_source_tables(
    spark: SparkSession, source: SourceLike, destination: Destination = None
) -> DataFrame:
    """Count key and referential integrity violations per retailer; write them to ``quarantine``."""
    tables = as_source(spark, source)
    source_dfs = tables.lines(), tables.links(), tables.model_data()
    violations_df = Store(spark, destination).replace(
        "quarantine", quality.find_audit_violations(*source_dfs)
    )
    return quality.summarize_audit(violations_df, *source_dfs)


def reconcile_supplied_features(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Reconcile the supplied yearly purchase and return counts against the transaction lines."""
    tables = as_source(spark, source)
    model_data = tables.model_data()
    return quality.reconcile_counts(
        model_data, compute_base_counts(tables.lines(), tables.links())
    )


def check_upload_columns(
    spark: SparkSession,
    source: SourceLike | None,
    csv_folder: str | PathLike | None = None,
) -> DataFrame:
    """Validate each upload's header and report whether it includes the label column."""
    uploads_df = uploads.upload_files(spark, source, csv_folder)
    return uploads.check_headers(uploads_df).drop("file_name")


def store_uploads(uploads_df: DataFrame, store: Store) -> DataFrame:
    """Write ``upload_records`` and ``rejected_uploads``, and return the parsed records."""
    tables = {
        "upload_records": uploads.parse_uploads(uploads_df),
        "rejected_uploads": uploads.rejected_uploads(uploads_df),
    }
    stored_tables = store.replace_all(tables)
    if rejected_count := stored_tables["rejected_uploads"].count():
        log.warning(
            "%d uploads lack features; see %s",
            rejected_count,
            store.path("rejected_uploads"),
        )
    return stored_tables["upload_records"]


def parse_feature_uploads(
    spark: SparkSession,
    source: SourceLike | None,
    destination: Destination = None,
    csv_folder: str | PathLike | None = None,
) -> DataFrame:
    """Parse all uploads into one typed table, regardless of column order, and flag bad records.

    The stored ``upload_records`` table also preserves each file's extra columns.
    """
    uploads_df = uploads.upload_files(spark, source, csv_folder)
    parsed_df = store_uploads(uploads_df, Store(spark, destination))
    return parsed_df.select("upload_id", "record_no", *FEATURES, LABEL, "is_bad")


def check_input_ranges(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the input values outside the entry form's bounds for each feature."""
    return quality.check_input_ranges(as_source(spark, source).feature_rows())


def complete_form_entries(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Prepare manually entered returns for scoring by filling missing values with form defaults."""
    features_df = as_source(spark, source).feature_rows("entry_mode")
    form_df = features_df.filter(F.col("entry_mode") == "form").select(
        "row_id", *FEATURES
    )
    return records.fill_form_defaults(form_df)


def conform_prediction_records(
    spark: SparkSession, source: SourceLike, destination: Destination = None
) -> DataFrame:
    """Conform logged predictions, writing rows with missing keys to ``keyless_predictions``."""
    predictions_df = as_source(spark, source).scan("prediction_log")
    conformed_df = records.build_prediction_records(predictions_df)
    Store(spark, destination).replace(
        "keyless_predictions", records.get_records_missing_keys(predictions_df)
    )
    return conformed_df


def prediction_record_accuracy(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute logged prediction accuracy and the newer model's override counts per retailer."""
    predictions_df = as_source(spark, source).scan("prediction_log")
    return records.compute_record_accuracy(
        records.build_prediction_records(predictions_df)
    )
