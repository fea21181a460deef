"""Parse uploaded CSV files, each with its own header and column order, into typed scoring input.

Spark's CSV reader applies one header to all files, so uploads are split with regular expressions
instead. Parsing stays in the JVM, and a large upload's records are distributed across all tasks.
"""

import math
from os import PathLike
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.errors import SourceError
from returnrisk.functions import csv
from returnrisk.functions.decisions import DEFAULT_THRESHOLD
from returnrisk.functions.numbers import present
from returnrisk.schemas import FEATURES, LABEL, require_columns
from returnrisk.scratch import materialize
from returnrisk.sources.csv_records import read_csv_records
from returnrisk.sources.files import SharedPath
from returnrisk.sources.tables import SourceLike, as_source

# Parsing is expensive relative to input size, so use smaller partitions than Spark's default.
PARSE_TASK_BYTES = 16 << 20
MAX_EXTRA_COLUMNS = 10_000

_KNOWN_COLUMNS = [*FEATURES, LABEL]


class Uploads(NamedTuple):
    """Upload metadata in ``files`` (upload_id, file_name, threshold, first_record), plus raw data.

    ``records`` has (upload_id, record_no, record). ``sizes.bytes`` sums to the total input size.
    """

    files: DataFrame
    records: DataFrame
    sizes: DataFrame


# A DataFrame is treated as an ``upload_files`` table, which stores each file's text in one value.
UploadsLike = Uploads | DataFrame


class FeatureCsv(NamedTuple):
    """A CSV table's valid ``rows`` and its ``bad_records`` (file_name, record_no, bad_text)."""

    rows: DataFrame
    bad_records: DataFrame


def _as_uploads(uploads: UploadsLike) -> Uploads:
    if isinstance(uploads, Uploads):
        return uploads
    text = F.col("csv_text")
    header = csv.extract_header_record(text).alias("first_record")
    records = F.posexplode(csv.records(text)).alias("record_no", "record")
    return Uploads(
        uploads.select("upload_id", "file_name", "threshold", header),
        uploads.select("upload_id", records).filter("record_no > 0"),
        uploads.select(F.octet_length(text).alias("bytes")),
    )


def _read_files(
    spark: SparkSession, path: str | PathLike, threshold: float | None = None, **options
) -> Uploads:
    if not SharedPath(spark, path).exists():
        raise SourceError(f"CSV input not found: {path}")
    records = read_csv_records(spark, str(path), recursiveFileLookup=True, **options)
    records = records.withColumnRenamed("file_id", "upload_id")
    files = records.filter("record_no = 0").withColumn(
        "threshold", F.lit(threshold).cast("double")
    )
    return Uploads(
        files.selectExpr(
            "upload_id", "file_name", "threshold", "record AS first_record"
        ),
        records.filter("record_no > 0").drop("file_name"),
        records.select(F.octet_length("record").alias("bytes")),
    )


def read_upload_folder(
    spark: SparkSession, folder: str | PathLike, threshold: float | None = None
) -> Uploads:
    """Recursively read each ``*.csv``, of any size, as an upload with a path-derived ID."""
    return _read_files(spark, folder, threshold, pathGlobFilter="*.[cC][sS][vV]")


def upload_files(
    spark: SparkSession,
    source: SourceLike | None,
    csv_folder: str | PathLike | None = None,
    threshold: float | None = None,
) -> Uploads:
    """Load uploads from ``csv_folder`` if given, otherwise from the ``upload_files`` source table.

    ``threshold`` is the default for uploads that do not specify one.
    """
    if csv_folder is not None:
        return read_upload_folder(spark, csv_folder, threshold)
    uploads_df = as_source(spark, source).read("upload_files")
    effective_threshold = F.coalesce("threshold", F.lit(threshold))
    return _as_uploads(uploads_df.withColumn("threshold", effective_threshold))


def _with_header(uploads: UploadsLike) -> DataFrame:
    column_names = F.coalesce(
        csv.fields(F.col("first_record")), F.array().cast("array<string>")
    )
    files = _as_uploads(uploads).files.withColumn(
        "header", F.explode(F.array(column_names))
    )
    return files.withColumn("missing", F.array_except(F.lit(FEATURES), "header"))


def _extra_positions() -> Column:
    """Return the zero-based positions of columns that are neither a feature nor the label."""
    positions = F.transform(
        "header", lambda name, i: F.when(~name.isin(_KNOWN_COLUMNS), i)
    )
    return F.array_compact(positions)


def check_headers(uploads: UploadsLike) -> DataFrame:
    """Validate each upload's header and list any missing features."""
    return _with_header(uploads).select(
        "upload_id",
        "file_name",
        F.size("header").alias("column_count"),
        F.array_join("missing", ",").alias("missing_features"),
        (F.size("missing") == 0).alias("is_accepted"),
        F.array_contains("header", LABEL).alias("has_labels"),
        F.size(_extra_positions()).alias("extra_count"),
    )


def rejected_uploads(uploads: UploadsLike) -> DataFrame:
    rejected = check_headers(uploads).filter(~F.col("is_accepted"))
    return rejected.select("upload_id", "file_name", "missing_features")


def accepted_layouts(uploads: UploadsLike) -> DataFrame:
    """Return the threshold and column layout of each accepted upload."""
    return (
        _with_header(uploads)
        .filter(F.size("missing") == 0)
        .select(
            "upload_id",
            F.coalesce(present("threshold"), F.lit(DEFAULT_THRESHOLD)).alias(
                "threshold"
            ),
            F.array_contains("header", LABEL).alias("has_labels"),
            F.size("header").alias("width"),
            F.transform(
                F.lit(_KNOWN_COLUMNS),
                lambda name: F.array_position("header", name).cast("int") - 1,
            ).alias("positions"),
            _extra_positions().alias("extra_positions"),
            F.filter("header", lambda name: ~name.isin(_KNOWN_COLUMNS)).alias(
                "extra_names"
            ),
        )
    )


def _parse_records(uploads: Uploads) -> DataFrame:
    """Parse records like ``parse_uploads``, but without restricting the label to 0 or 1."""
    layouts = accepted_layouts(uploads)
    total_bytes = uploads.sizes.agg(F.sum("bytes")).first()[0] or 0
    parallelism = layouts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(total_bytes / PARSE_TASK_BYTES))
    records_with_layout = uploads.records.join(layouts, "upload_id")
    records = records_with_layout.repartition(num_partitions, "upload_id", "record_no")

    def get_fields(positions_col: str) -> Column:
        return F.transform(
            positions_col, lambda i: F.coalesce(F.get("fields", i), F.lit(""))
        )

    def is_invalid_feature(text: Column, index: Column) -> Column:
        is_feature = index < len(FEATURES)
        return (
            is_feature
            & F.get("numbers", index).isNull()
            & ~text.isin(*csv.MISSING_MARKERS)
        )

    is_bad = (F.size("fields") > F.col("width")) | (
        F.size(F.filter("texts", is_invalid_feature)) > 0
    )
    return (
        records.withColumn("fields", F.explode(F.array(csv.fields(F.col("record")))))
        .withColumn(
            "texts", F.transform(get_fields("positions"), lambda text: F.trim(text))
        )
        .withColumn("numbers", F.transform("texts", csv.number))
        .withColumns(
            {
                "is_bad": is_bad,
                LABEL: F.get("numbers", len(FEATURES)),
                "extra_values": get_fields("extra_positions"),
            }
        )
        .selectExpr(
            "upload_id",
            "CAST(record_no AS bigint) AS record_no",
            *[f"numbers[{i}] AS {name}" for i, name in enumerate(FEATURES)],
            LABEL,
            "is_bad",
            "threshold",
            "has_labels",
            "extra_names",
            "extra_values",
            "if(is_bad, record, NULL) AS bad_text",
        )
    )


def parse_uploads(uploads: UploadsLike) -> DataFrame:
    """Parse accepted uploads into one row per data record, numbered from 1 within each upload.

    Features are doubles, null where a field is not a finite number. ``is_bad`` is set if such a
    field is not a recognized missing-value marker, or if the record has more fields than the
    header; ``bad_text`` then holds the raw record. Other columns are stored in ``extra_names``
    and ``extra_values``, in file order.
    """
    label = F.when(F.col(LABEL) == 0, 0).when(F.col(LABEL) == 1, 1)
    return _parse_records(_as_uploads(uploads)).withColumn(LABEL, label)


def _extra_columns(headers: DataFrame) -> list[Column]:
    """Build an expression for each extra column in any file, appending ``_`` on name collisions."""

    def describe_column(index: Column) -> Column:
        name = F.get("header", index)
        occurrence = F.size(
            F.filter(F.slice("header", 1, index), lambda other: other == name)
        )
        return F.struct(
            name.alias("name"), occurrence.alias("earlier"), index.alias("place")
        )

    all_extras = headers.select(
        F.inline(F.transform(_extra_positions(), describe_column))
    )
    distinct_extras = all_extras.groupBy("name", "earlier").agg(
        F.min("place").alias("place")
    )
    extras = (
        distinct_extras.orderBy("place", "name").limit(MAX_EXTRA_COLUMNS + 1).collect()
    )
    if len(extras) > MAX_EXTRA_COLUMNS:
        raise SourceError(
            f"The files have over {MAX_EXTRA_COLUMNS} columns; read them as uploads"
        )

    def get_values(name: str) -> Column:
        return F.filter("extra_values", lambda _, i: F.get("extra_names", i) == name)

    columns, used_names = [], {"", *_KNOWN_COLUMNS}
    for name, occurrence, _ in extras:
        output_name = name
        while output_name.lower() in used_names:
            output_name += "_"
        used_names.add(output_name.lower())
        columns.append(
            F.nullif(F.get(get_values(name), occurrence), F.lit("")).alias(output_name)
        )
    return columns


def read_feature_csv(spark: SparkSession, path: str | PathLike) -> FeatureCsv:
    """Read a CSV file or folder as one table with typed features and label; the rest are strings.

    Each file is parsed using its own header, and a missing feature column raises an error. Records
    that ``parse_uploads`` would flag as bad go to ``bad_records`` as raw text instead of ``rows``.
    """
    uploads = _read_files(spark, path)
    headers = _with_header(uploads)
    least_complete = (
        headers.orderBy(F.size("missing").desc()).select("header", "file_name").first()
    )
    header, file_name = least_complete or ([], path)
    require_columns(header, FEATURES, f"CSV input {file_name}")
    records = materialize(_parse_records(uploads))
    label = F.when(F.col(LABEL) % 1 == 0, F.col(LABEL).try_cast("int")).alias(LABEL)
    label_columns = (
        [] if headers.filter(F.array_contains("header", LABEL)).isEmpty() else [label]
    )
    bad_records = records.filter("is_bad").join(uploads.files, "upload_id")
    return FeatureCsv(
        records.filter("NOT is_bad").select(
            *FEATURES, *label_columns, *_extra_columns(headers)
        ),
        bad_records.select("file_name", "record_no", "bad_text"),
    )
