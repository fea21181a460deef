"""Queries that run each corpus operator on a full source table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.llm import secret_scan
from returnrisk.llm.corpus import read_table
from returnrisk.llm.decontamination import find_contamination, flag_contaminated
from returnrisk.llm.html_extraction import extract_main_text
from returnrisk.llm.language_id import identify_languages, train_language_model
from returnrisk.llm.licenses import scan_licenses
from returnrisk.llm.perplexity import classify_quality
from returnrisk.llm.piece_model import load_piece_model
from returnrisk.llm.quality_rules import evaluate_quality, learn_quality_rules
from returnrisk.llm.repeats import remove_duplicate_substrings
from returnrisk.llm.simhash import find_near_duplicate_groups
from returnrisk.llm.tokenization import encode
from returnrisk.sources.tables import SourceLike


def quality_rules(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each document's text counts and quality result under rules learned from ``labels``."""
    documents = read_table(spark, source, "documents")
    rules = learn_quality_rules(documents, read_table(spark, source, "labels"))
    return evaluate_quality(documents, rules)


def sentencepiece_tokens(
    spark: SparkSession, source: SourceLike, model_path: str | None = None
) -> DataFrame:
    """Return each document's token IDs, token count and whether decoding restores its text."""
    documents = read_table(spark, source, "documents").select("doc_id", "text")
    return encode(documents, load_piece_model(model_path)).drop("text")


def html_main_text(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Extract the main article text from each row of ``pages``."""
    return extract_main_text(read_table(spark, source, "pages"))


def license_scan(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Detect known licenses in each document, from either the full license text or a notice."""
    return scan_licenses(read_table(spark, source, "documents"))


def perplexity_quality(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Train on documents labelled good and return each document's perplexity and ``kept`` flag."""
    documents, labels = (
        read_table(spark, source, name) for name in ("documents", "labels")
    )
    return classify_quality(documents, labels)


def benchmark_decontamination(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Flag whether each document contains ``benchmark`` items and report which ones."""
    documents = read_table(spark, source, "documents")
    contamination_df = find_contamination(
        documents, read_table(spark, source, "benchmark")
    )
    return flag_contaminated(documents, contamination_df)


def simhash_near_dedup(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each document's SimHash (16 hex digits) and its near-duplicate group's smallest ID."""
    groups_df = find_near_duplicate_groups(read_table(spark, source, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_id(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    documents = read_table(spark, source, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions_df = identify_languages(
        documents, train_language_model(documents.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def suffix_array_dedup(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report how much of each document duplicates an earlier one, and hash the remaining text."""
    return remove_duplicate_substrings(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _count_spans(field: str, value: str) -> Column:
    return F.size(F.filter("spans", lambda span: span[field] == value)).cast("bigint")


def _format_spans(spans: Column) -> Column:
    def build_sort_entry(span: Column) -> Column:
        start = F.when(span.base, span.match_start).otherwise(span.start)
        kind_rank = F.array_position(F.lit(secret_scan.KINDS), span.kind)
        return F.struct(
            start,
            kind_rank,
            F.concat_ws(":", span.kind, start, span.end).alias("label"),
        )

    return F.array_join(
        F.sort_array(F.transform(spans, build_sort_entry))["label"], ","
    )


def secret_findings(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its base spans, and all spans.

    Spans are formatted as ``kind:start:end`` and sorted by start, then kind. A base span covers
    the full pattern match, so an assignment starts at its keyword. ``n_live`` counts spans that
    look like live secrets and have few owners; ``n_examples`` counts spans shared by enough owners
    to be classified as examples.
    """
    documents = read_table(spark, source, "documents")
    findings_df = secret_scan.find_secret_spans(
        documents, secret_scan.find_secret_candidates(documents)
    )
    kinds = [pattern.kind for pattern in secret_scan.BASE_PATTERNS]
    return findings_df.select(
        "doc_id",
        *[_count_spans("kind", kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(_format_spans(F.filter("spans", lambda span: span.base)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans")).alias("spans"),
        _count_spans("verdict", secret_scan.LIVE).alias("n_live"),
        _count_spans("verdict", secret_scan.EXAMPLE).alias("n_examples"),
    )
