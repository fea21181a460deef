"""Corpus table schemas and helpers for joining per-document results back to the documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.scratch import materialize
from returnrisk.sources.tables import SourceLike, as_source, conform_to_schema

TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}

# Row limit for broadcasting a table of a few numeric columns; larger tables use a shuffle join.
BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, source: SourceLike, name: str) -> DataFrame:
    """Read one of ``TABLES`` and conform it to its declared schema."""
    return conform_to_schema(
        as_source(spark, source).read(name, list(TABLES[name])), TABLES[name]
    )


def document_key(documents: DataFrame) -> Column:
    """Build a compact, non-null join key that distinguishes different texts with the same id."""
    return F.struct(
        documents["doc_id"], F.xxhash64(documents["text"]).alias("text_hash")
    )


def broadcast_if_small(table: DataFrame, rows: int) -> DataFrame:
    """Broadcast a narrow table if ``rows`` is within the limit, to avoid shuffling the texts."""
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table


def prepare_join_table(table: DataFrame) -> DataFrame:
    """Materialize a narrow table and choose its join strategy from its row count."""
    materialized_df = materialize(table)
    return broadcast_if_small(materialized_df, materialized_df.count())


def semi_join_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``document_key`` is in ``keys.key``, keeping all columns."""
    lookup_df = prepare_join_table(keys.select("key"))
    return documents.join(
        lookup_df, document_key(documents) == lookup_df["key"], "left_semi"
    )


def anti_join_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``document_key`` is not in ``keys.key``, keeping all columns."""
    lookup_df = prepare_join_table(keys.select("key"))
    return documents.join(
        lookup_df, document_key(documents) == lookup_df["key"], "left_anti"
    )


def resolve_quality_labels(labels: DataFrame) -> DataFrame:
    """Return one (doc_id, good) row per labelled document, dropping null and conflicting labels."""
    return (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("quality").alias("lowest"), F.max("quality").alias("highest"))
        .filter("lowest = highest")
        .select("doc_id", (F.col("lowest") > 0).alias("good"))
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def count_covered_positions(starts: Column, window_size: int) -> Column:
    """Count the distinct positions covered by windows of ``window_size`` at ``starts``."""

    def sum_coverage(sorted_starts: Column) -> Column:
        gaps = F.transform(
            sorted_starts, lambda start, i: F.get(sorted_starts, i + 1) - start
        )
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(window_size))
        )

    return bind_once(F.sort_array(starts), sum_coverage)
