"""Corpus pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes the session, the previous stage's output, and the source directory for the other
tables. All stages but the last preserve their input columns. Intermediate results are materialized
as Parquet in the shared scratch directory, so losing an executor recomputes only part of one stage.

Null and empty texts fail the quality rules. Deduplication keeps one of each set of duplicate rows.
Empty input yields empty output. Extra columns pass through unless the last stage adds a column
with the same name.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from returnrisk.llm.corpus import read_table
from returnrisk.llm.decontamination import drop_contaminated, find_contamination
from returnrisk.llm.piece_model import load_piece_model
from returnrisk.llm.quality_rules import drop_rejected, learn_quality_rules
from returnrisk.llm.secret_scan import find_secret_candidates, redact_secrets
from returnrisk.llm.simhash import drop_near_duplicates
from returnrisk.llm.tokenization import encode
from returnrisk.scratch import materialize_steps


def filter_by_quality_rules(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the fixed rules or by rules learned from ``labels``."""
    return drop_rejected(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker without dropping any documents."""
    return redact_secrets(docs, find_secret_candidates(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ids, token count, and whether the ids decode back to its text."""
    return encode(docs, load_piece_model())


STAGES = [
    ("quality_rules", filter_by_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_steps(spark, partial(stage, spark, docs, sf_dir))
    return docs
