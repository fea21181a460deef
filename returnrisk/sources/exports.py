"""Export high-risk returns as CSV files with headers, for review in spreadsheets."""

from collections.abc import Callable, Iterator
from itertools import groupby
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.functions import csv
from returnrisk.functions.numbers import integer_divide
from returnrisk.operators.review import PREDICTION, PROBABILITY
from returnrisk.schemas import FEATURES, LABEL
from returnrisk.sources.store import Store, replacing_writer

EXPORT_PREFIX = "high_risk_transactions_threshold_"
UPLOAD_EXPORTS = "upload_exports"

# Stay within the row limit of common spreadsheet applications.
ROWS_PER_FILE = 1_000_000

# Part numbers have five digits; beyond that, filename order would no longer match rank order.
_MAX_PARTS = 100_000

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_high_risk(
    ranked_df: DataFrame,
    store: Store,
    threshold: float,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Overwrite the export for ``threshold`` with a materialized table's rows and read it back.

    Every file has a header. Reading the files in name order yields rows in ``review_rank`` order.
    """
    output_path = str(store.path(f"{EXPORT_PREFIX}{float(threshold)}"))
    num_partitions = min(ranked_df.count() // rows_per_file + 1, _MAX_PARTS)
    sorted_df = ranked_df.repartitionByRange(
        num_partitions, "review_rank"
    ).sortWithinPartitions("review_rank")
    replacing_writer(sorted_df).csv(output_path, header=True, **_CSV_OPTIONS)
    # With a null marker that never occurs, unquoted empty fields are null and quoted ones are not.
    reader = store.spark.read.options(
        header=True, multiLine=True, nullValue="\0", **_CSV_OPTIONS
    )
    return reader.csv(output_path, ranked_df.schema)


def _format_upload_line(to_column: Callable[[str], Column], extras_col: str) -> Column:
    """Format one CSV line of an upload's export; ``to_column`` maps a column name to its value."""

    def to_string_array(*names: str) -> Column:
        return F.array(*[to_column(name).cast("string") for name in names])

    leading_fields = F.when(
        F.col("has_labels"), to_string_array("review_rank", "record_no", LABEL)
    )
    model_fields = to_string_array(PROBABILITY, PREDICTION, *FEATURES)
    fields = F.concat(
        leading_fields.otherwise(to_string_array("review_rank", "record_no")),
        model_fields,
        extras_col,
    )
    return csv.to_csv_record(fields).alias("line")


def _write_on_mounted_disk(sorted_df: DataFrame, root: Path) -> DataFrame:
    """Return an empty DataFrame that, when evaluated, writes the export files under ``root``.

    On a mounted disk, Hadoop's writer can spawn several processes per file, and the driver then
    moves the files into place sequentially. Here each task renames a file once it is fully
    written, so retries are idempotent.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (export, upload), group_rows in groupby(rows, lambda row: row[:2]):
            output_dir = (
                root / quote(export, safe="") / f"upload={quote(upload, safe='')}"
            )
            output_dir.mkdir(parents=True, exist_ok=True)
            temp_path = output_dir / f".attempt-{TaskContext.get().taskAttemptId()}"
            with temp_path.open("wb") as file:
                file.writelines(row[2] for row in group_rows)
            temp_path.replace(output_dir / "part-00000.txt")
        yield from ()

    line_bytes = F.concat_ws("", "line", F.lit("\n")).cast("binary")
    return sorted_df.withColumn("line", line_bytes).mapInArrow(
        write_partition, sorted_df.schema
    )


def export_uploads(
    flagged_df: DataFrame,
    store: Store,
    rows_per_file: int = ROWS_PER_FILE,
    accepted: DataFrame | None = None,
) -> None:
    """Overwrite all upload exports, each with its own header and its flagged rows in rank order.

    Each export is written to ``upload_exports/high_risk_transactions_threshold_<threshold>/`` under
    ``upload=<id>``. Exports longer than ``rows_per_file`` continue in ``upload=<id>_000001`` and so
    on, each written by a single task. Headers and records are written as text lines, so one Spark
    job can handle uploads with different schemas; Spark gives these CSV files a ``.txt`` extension.
    Uploads in ``accepted`` get a header even if they have no flagged rows.
    """
    row_index = F.col("review_rank") - 1
    part_index = integer_divide(row_index, rows_per_file)
    part_suffix = F.when(part_index > 0, F.format_string("%06d", part_index))
    partition_cols = {
        "export": F.concat(F.lit(EXPORT_PREFIX), F.col("threshold").cast("string")),
        "upload": F.concat_ws("_", F.col("upload_id").cast("string"), part_suffix),
    }
    output_df = flagged_df.withColumns(partition_cols)
    body_df = output_df.select(
        *partition_cols, "review_rank", _format_upload_line(F.col, "extra_values")
    )
    metadata_cols = ["upload_id", "threshold", "has_labels", "extra_names"]
    file_starts_df = flagged_df.filter(row_index % rows_per_file == 0).select(
        *metadata_cols, "review_rank"
    )
    if accepted is not None:
        file_starts_df = file_starts_df.filter(row_index > 0).union(
            accepted.select(*metadata_cols, F.lit(1))
        )
    headers_df = file_starts_df.withColumns(partition_cols).select(
        *partition_cols, F.lit(0), _format_upload_line(F.lit, "extra_names")
    )
    # Repartition explicitly: AQE does not account for the cost of opening many small files.
    num_partitions = max(
        store.spark.sparkContext.defaultParallelism, flagged_df.count() // rows_per_file
    )
    lines_df = body_df.union(headers_df).repartition(num_partitions, *partition_cols)
    sorted_df = lines_df.sortWithinPartitions(*partition_cols, "review_rank").drop(
        "review_rank"
    )
    root = store.path(UPLOAD_EXPORTS)
    if (root_uri := root.absolute()).startswith("file:"):
        # The Spark writer below then only clears old exports first and writes the _SUCCESS marker.
        sorted_df = _write_on_mounted_disk(
            sorted_df, Path(root_uri.removeprefix("file:"))
        )
    replacing_writer(sorted_df).partitionBy(*partition_cols).text(str(root))
    for name in root.names():
        if name.startswith("export="):
            (root / name).rename(root / name.removeprefix("export="))
