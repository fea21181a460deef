"""Read records from CSV files of any size in parallel, even with multiline fields.

A task that starts in the middle of a file cannot know whether it is inside a quoted field. However,
each line either resets the quote state to a known value, preserves it or toggles it. Files are
therefore read as lines, and running aggregates over these transitions identify continuation lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.functions import csv
from returnrisk.operators.ordered import max_fold, with_running_aggregates, sum_fold
from returnrisk.operators.skew import apply_by_group_size, materialize_if_needed
from returnrisk.scratch import materialize, materialize_steps

FILE_KEY = ["file_id"]
_LINE_ORDER_COLUMNS = ["block_start", "line_order"]


def _read_lines(spark: SparkSession, path: str, options: dict) -> DataFrame:
    decoded_name = F.url_decode(
        F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    )
    line = F.col("value")
    return spark.read.text(path, lineSep="\n", **options).select(
        F.shiftrightunsigned(F.xxhash64("_metadata.file_path"), 1).alias("file_id"),
        decoded_name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        # Each block is read by a single task, so this preserves line order across retries.
        F.monotonically_increasing_id().alias("line_order"),
        line.alias("line"),
        csv.ends_in_quotes(line).alias("opens"),
        csv.ends_in_quotes(line, starts_in_quotes=True).alias("leaves_open"),
        csv.closes_quotes(line).alias("closes"),
    )


def _assign_record_numbers(lines: DataFrame, small_groups: bool) -> DataFrame:
    """Assign each line a zero-based ``record_no``, dropping empty lines between records."""

    def with_file_aggregates(df: DataFrame, **aggregates) -> DataFrame:
        return with_running_aggregates(
            df, FILE_KEY, _LINE_ORDER_COLUMNS, small_groups=small_groups, **aggregates
        )

    toggle_counts_df = with_file_aggregates(
        lines,
        before={"turns": sum_fold(F.expr("int(opens AND NOT leaves_open)"))},
        after={"closed_later": max_fold("closes")},
    )
    reset_state = F.struct(
        *_LINE_ORDER_COLUMNS, F.expr("int(opens) + turns").alias("parity")
    )
    quote_state_df = with_file_aggregates(
        materialize_if_needed(toggle_counts_df, small_groups),
        before={
            "settled": max_fold(F.when(F.expr("opens = leaves_open"), reset_state))
        },
    )
    # Treat an unterminated quote as a literal character.
    in_quotes = F.expr(
        "(nvl(settled.parity, 0) + turns) % 2 = 1 AND (closes OR closed_later)"
    )
    flagged_df = quote_state_df.select(
        *lines.columns, (~in_quotes.eqNullSafe(True)).alias("starts")
    )
    record_lines_df = flagged_df.filter(
        ~(F.col("starts") & F.col("line").isin("", "\r"))
    )
    start_counts_df = with_file_aggregates(
        materialize_if_needed(record_lines_df, small_groups),
        before={"started": sum_fold(F.expr("int(starts)"))},
    )
    return start_counts_df.withColumn("record_no", F.expr("started - int(NOT starts)"))


def read_csv_records(spark: SparkSession, path: str, **options) -> DataFrame:
    """Return (file_id, file_name, record_no, record) rows, splitting files like ``csv.records``.

    The header is record 0. A file with only empty lines yields a single row with a null header.
    """

    def assemble_records() -> DataFrame:
        lines_df = materialize(_read_lines(spark, path, options))
        sorted_lines = F.sort_array(
            F.collect_list(F.struct(*_LINE_ORDER_COLUMNS, "line"))
        )["line"]
        records_df = (
            apply_by_group_size(lines_df, FILE_KEY, _assign_record_numbers)
            .groupBy(*FILE_KEY, "file_name", "record_no")
            .agg(
                F.regexp_replace(F.array_join(sorted_lines, "\n"), r"\r\z", "").alias(
                    "record"
                )
            )
        )
        is_empty = F.bool_and(F.col("line").isin("", "\r")).alias("is_empty")
        empty_files_df = (
            lines_df.groupBy(*FILE_KEY, "file_name").agg(is_empty).filter("is_empty")
        )
        return records_df.union(
            empty_files_df.select(*FILE_KEY, "file_name", F.lit(0), F.lit(None))
        )

    return materialize_steps(spark, assemble_records)
