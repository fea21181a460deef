"""Detect credentials and use owner counts to distinguish live secrets from examples.

Fixed patterns produce the *base* spans, which are always treated as secrets. Broader patterns
produce additional candidates, far too many to redact them all, so these are filtered by ownership:
a tutorial key appears under many unrelated owners, while a live key stays with one owner however
often it is copied. Distinct repositories and owners are counted per candidate across the corpus,
and candidates that look random and have few owners are added to the spans.

Uses only built-in Spark expressions. Candidate values are hashed before being shuffled or stored.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnrisk.llm.corpus import broadcast_if_small, document_key, bind_once
from returnrisk.operators.joins import skew_safe_join
from returnrisk.scratch import materialize

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"
CHUNK_CHARS = 2048


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose capture ``group`` holds the candidate and must end the match.

    Candidates shorter than ``min_chars`` are dropped. Every match must contain one of the
    ``signs`` substrings, which serve as a cheap prefilter.
    """

    kind: str
    regex: str
    group: int = 0
    min_chars: int = 1
    signs: tuple[str, ...] = ("",)


BASE_PATTERNS = [
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
        signs=(":", "="),
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}", signs=("AKIA",)),
    SecretPattern("hex", "[0-9a-f]{24,}"),
]

# Match any long token containing a digit, and passwords embedded in URLs.
BROAD_PATTERNS = [
    SecretPattern(
        "opaque", r"(?<![\w+/-])(?=[\w+/-]{20})[A-Za-z_+/-]*+[0-9][\w+/-]*+={0,2}"
    ),
    SecretPattern(
        "url", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1, min_chars=6, signs=("://",)
    ),
]

KINDS = [pattern.kind for pattern in BASE_PATTERNS + BROAD_PATTERNS]

# Match dummy values and UUIDs, which are identifiers rather than credentials.
_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx|123456|abcdefg"
    "|^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"
)
# These character class transitions occur at one in three positions in random text, rarely in names.
_CLASS_CHANGE = "[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z]"
MIN_CLASS_CHANGES = 0.14


def _is_likely_secret(value: Column) -> Column:
    class_changes = F.regexp_count(value, F.lit(_CLASS_CHANGE))
    return (class_changes >= MIN_CLASS_CHANGES * F.length(value)) & ~value.rlike(
        _PLACEHOLDER_PATTERN
    )


def _find_matches(text: Column, pattern: SecretPattern) -> Column:
    """Return all matches in order; ``advance`` is the distance between consecutive match ends."""
    regex = F.lit(pattern.regex)

    def build_match_struct(match: Column, ordinal: Column) -> Column:
        value = match["value"]
        return F.struct(
            F.lit(KINDS.index(pattern.kind)).alias("rank"),
            ordinal.alias("ordinal"),
            (F.length(match["gap"]) + F.length(match["whole"])).alias("advance"),
            F.length(value).alias("size"),
            F.length(match["whole"]).alias("match_size"),
            F.when(F.length(value) >= pattern.min_chars, F.sha2(value, 256)).alias(
                "digest"
            ),
            _is_likely_secret(value).alias("looks_live"),
        )

    def build_match_array(full_matches: Column) -> Column:
        parts = F.arrays_zip(
            full_matches,
            F.slice(F.split(text, pattern.regex), 1, F.size(full_matches)),
            (
                F.regexp_extract_all(text, regex, pattern.group)
                if pattern.group
                else full_matches
            ),
        ).cast("array<struct<whole string, gap string, value string>>")
        return F.when(
            F.size(full_matches) > 0, F.transform(parts, build_match_struct)
        ).otherwise(F.array())

    passes_prefilter = reduce(operator.or_, map(text.contains, pattern.signs))
    return bind_once(
        F.when(passes_prefilter, F.regexp_extract_all(text, regex, 0)),
        build_match_array,
    )


def find_secret_candidates(
    documents: DataFrame,
    repository: Column | None = None,
    owner: Column | None = None,
    example_owners: int = 3,
) -> DataFrame:
    """Return one row per candidate in each distinct document, with ownership counts and a verdict.

    The columns are ``key``, ``kind``, ``start`` and ``end`` (code points, end exclusive), the
    value's SHA-256 ``digest``, its distinct ``repositories`` and ``owners`` counts, and
    ``verdict``: ``example`` if it has at least ``example_owners`` owners, else ``live`` if it looks
    random, else ``placeholder``. The repository defaults to ``source``, and the owner to the part
    of the repository before the first slash. Null owners count as one additional owner, and
    likewise for repositories.

    ``start`` is the offset of the value and ``match_start`` is the offset of the full match, which
    for an assignment begins at the keyword.
    """
    repository = F.col("source") if repository is None else repository
    owner = F.substring_index(repository, "/", 1) if owner is None else owner
    match_arrays = [
        _find_matches(F.col("text"), pattern)
        for pattern in BASE_PATTERNS + BROAD_PATTERNS
    ]
    matches = materialize(
        documents.select(
            document_key(documents).alias("key"),
            repository.alias("repository"),
            owner.alias("owner"),
            "text",
        ).select("key", "repository", "owner", F.inline(F.concat(*match_arrays)))
    )
    ownership = (
        matches.select("digest", "owner", "repository")
        .dropna(subset="digest")
        .distinct()
        .groupBy("digest", "owner")
        .count()
        .groupBy("digest")
        .agg(F.sum("count").alias("repositories"), F.count("*").alias("owners"))
    )
    match_window = Window.partitionBy("key", "rank").orderBy("ordinal")
    matches_with_offsets = (
        matches.drop("repository", "owner")
        .distinct()
        .withColumn("end", F.sum("advance").over(match_window))
    )
    verdict = (
        F.when(F.col("owners") >= example_owners, EXAMPLE)
        .when(F.col("looks_live"), LIVE)
        .otherwise(PLACEHOLDER)
    )
    return skew_safe_join(matches_with_offsets, ownership, ["digest"], "inner").select(
        "key",
        F.get(F.lit(KINDS), "rank").alias("kind"),
        (F.col("end") - F.col("size")).alias("start"),
        "end",
        (F.col("end") - F.col("match_size")).alias("match_start"),
        "digest",
        "repositories",
        "owners",
        verdict.alias("verdict"),
    )


def _aggregate_spans(candidates: DataFrame) -> DataFrame:
    """Collect sorted spans per key: base spans, plus live candidates not inside a base span."""
    rank = F.array_position(F.lit(KINDS), F.col("kind"))
    is_base = rank <= len(BASE_PATTERNS)
    max_base_end = F.max(F.when(is_base, F.col("end"))).over(
        Window.partitionBy("key").orderBy("start", rank)
    )
    is_uncovered_live = (F.col("verdict") == LIVE) & (
        F.col("end") > F.coalesce(max_base_end, F.lit(0))
    )
    span = F.struct(
        "start",
        rank.alias("rank"),
        "end",
        "kind",
        is_base.alias("base"),
        "verdict",
        "match_start",
    )
    sorted_spans = F.transform(
        F.sort_array(F.collect_list(span)), lambda x: x.dropFields("rank")
    )
    selected = candidates.withColumn("chosen", is_base | is_uncovered_live).filter(
        "chosen"
    )
    return selected.groupBy("key").agg(sorted_spans.alias("spans"))


def find_secret_spans(documents: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and ``spans`` (start, end, kind, base, verdict, match_start).

    Spans are sorted by start, then by kind in ``KINDS`` order, and different kinds may overlap. A
    null or empty text has no spans.
    """
    keys = documents.select(document_key(documents).alias("key"))
    joined = keys.join(_aggregate_spans(candidates), "key", "left")
    return joined.select("key.doc_id", F.coalesce("spans", F.array()).alias("spans"))


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace each group of overlapping spans with a single marker."""

    def join_gaps(chunks: Column) -> Column:
        def extract_gap_text(gap: Column) -> Column:
            first = F.floor(gap["start"] / CHUNK_CHARS)
            last = F.floor(gap["end"] / CHUNK_CHARS)
            gap_chunks = F.transform(
                F.sequence(first, last), lambda n: F.get(chunks, n.cast("int"))
            )
            size = gap["end"] - gap["start"]
            return F.substr(
                F.array_join(gap_chunks, ""), gap["start"] % CHUNK_CHARS + 1, size
            )

        # With starts and ends sorted independently, a gap runs from the nth end to the next start.
        gaps = F.zip_with(
            F.array_prepend(F.sort_array(spans["end"]), F.lit(0).cast("bigint")),
            F.array_append(spans["start"], F.length(text).cast("bigint")),
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )
        valid_gaps = F.filter(gaps, lambda gap: gap["start"] <= gap["end"])
        return F.array_join(F.transform(valid_gaps, extract_gap_text), marker)

    # Locating a code point scans from the start of the string, so chunk the text to bound the scan.
    return bind_once(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK_CHARS}}}"), 0), join_gaps
    )


def redact_secrets(
    documents: DataFrame, candidates: DataFrame, marker: str = "[SECRET]"
) -> DataFrame:
    """Replace the spans from ``find_secret_spans`` with ``marker`` in the ``text`` column.

    All rows and columns are preserved, and overlapping spans share one marker. ``n_chars``, if
    present, is updated for redacted rows. Other rows, including null texts, are unchanged.
    """
    spans = materialize(_aggregate_spans(candidates))
    span_lookup = broadcast_if_small(
        spans, spans.agg(F.sum(F.size("spans"))).first()[0] or 0
    )
    keyed_documents = documents.select(
        document_key(documents).alias("key"), F.struct("*").alias("document")
    )
    document = F.col("document")

    def replace_text(text: Column) -> Column:
        updated = document.withField("text", text)
        if "n_chars" not in documents.columns:
            return updated
        length = F.length(text).cast(documents.schema["n_chars"].dataType)
        return updated.withField("n_chars", length)

    redacted = bind_once(
        _redact_spans(document["text"], F.col("spans"), marker), replace_text
    )
    output_row = F.when(F.col("spans").isNull(), document).otherwise(redacted)
    return keyed_documents.join(span_lookup, "key", "left").select(
        F.inline(F.array(output_row))
    )
