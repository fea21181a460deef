"""License detection by hashing normalized text.

Following the SPDX matching guidelines, normalization ignores case, whitespace, punctuation, list
markers, copyright lines, the holder's name in a BSD endorsement clause, and equivalent spellings.
The SHA-256 digest of the resulting canonical text is the join key against a license catalogue.
Each document is matched as a whole to detect license files, and by paragraph and line to detect
notices. Any other change in wording breaks the match, so a modified license is not reported as the
original.
"""

import re
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.llm.arrays import as_bytes, map_column
from returnrisk.llm.corpus import document_key, prepare_join_table
from returnrisk.llm.known_licenses import FULL_TEXT_DIGESTS, iter_license_texts
from returnrisk.session import create_local_df

SCOPES = ["document", "paragraph", "line"]

# Maps spelling variants to their canonical form, with spaces removed.
EQUIVALENT_SPELLINGS = {
    b"&": b"and",
    b"acknowledgement": b"acknowledgment",
    b"analyse": b"analyze",
    b"authoris": b"authoriz",
    b"centre": b"center",
    b"copyrightowner": b"copyrightholder",
    b"favour": b"favor",
    b"https": b"http",
    b"judgement": b"judgment",
    b"licenc": b"licens",
    b"offence": b"offense",
    b"organis": b"organiz",
    b"programme": b"program",
    b"recognis": b"recogniz",
    b"utilis": b"utiliz",
    b"whilst": b"while",
    b"wilful": b"willful",
}

_ALL_RIGHTS_RESERVED = b"allrightsreserved"
_LINE_START = r"(?m)^[^a-z0-9\n]*"
# Require a symbol or a year to distinguish copyright statements from wrapped lines of license text.
_COPYRIGHT = r"(?:©|\(c\) *(?:[0-9]|copyright)|copyright[ :]*(?:©|\(c\)|[0-9\[<]))"
_LIST_MARKER = r"(?:[0-9]{1,2}\.|(?:[0-9]{1,2}|[a-z]|[ivx]{2,4})\))[ \t]"
_NORMALIZATION_RULES = {
    rf"{_LINE_START}{_COPYRIGHT}(?:.*(all rights reserved))?.*": r"\1",
    rf"{_LINE_START}{_LIST_MARKER}": "",
    r"[^\x00-\x7F\pL\pN]": "",
}
_STRIPPED_ASCII_BYTES = bytes(
    byte for byte in range(128) if not chr(byte).isalnum() and byte not in b"&\n"
)
_ENDORSEMENT_CLAUSE = re.compile(b"(neitherthenameof).{1,60}?(northenamesof)")
_BLANK_LINES = re.compile(b"\n\n+")


def _compute_scope_digests(canonical_text: bytes) -> list[list[bytes]]:
    """Return the digests of the distinct non-empty texts for each scope in ``SCOPES``."""
    for variant, spelling in EQUIVALENT_SPELLINGS.items():
        canonical_text = canonical_text.replace(variant, spelling)

    def normalize_block(lines: bytes) -> bytes:
        # Treat "all rights reserved" as part of the copyright statement unless it is the only text.
        body = lines.replace(b"\n", b"").replace(_ALL_RIGHTS_RESERVED, b"")
        return _ENDORSEMENT_CLAUSE.sub(rb"\1\2", body) or lines.strip()

    paragraphs = _BLANK_LINES.split(canonical_text) if b"\n\n" in canonical_text else []
    texts_by_scope = [
        {normalize_block(canonical_text)},
        set(map(normalize_block, paragraphs)),
        set(canonical_text.split()),
    ]
    return [
        [sha256(text).digest() for text in texts if text] for texts in texts_by_scope
    ]


def _compute_canonical_digests(texts: pa.Array) -> list[list[list[bytes]]]:
    texts = pc.utf8_lower(texts)
    for pattern, replacement in _NORMALIZATION_RULES.items():
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return [
        _compute_scope_digests(text.translate(None, _STRIPPED_ASCII_BYTES))
        for text in as_bytes(texts).to_pylist()
    ]


def _with_digests(df: DataFrame, passthrough_col: Column | str) -> DataFrame:
    def hash_batch(texts: pa.Array) -> list:
        return [_compute_canonical_digests(texts)]

    text = F.make_valid_utf8("text")
    return map_column(
        df, [passthrough_col], text, lambda: hash_batch, "digests array<array<binary>>"
    )


def compute_license_digests(catalogue: DataFrame) -> DataFrame:
    """Return distinct (license_id, digest) rows for a (license_id, text) catalogue.

    Empty texts are skipped. An optional ``digest`` column supplies precomputed digests for
    licenses whose text is not in the catalogue.
    """
    document_digest = F.explode(F.col("digests")[0]).alias("digest")
    digests_df = _with_digests(catalogue, "license_id").select(
        "license_id", document_digest
    )
    if "digest" in catalogue.columns:
        digests_df = digests_df.union(catalogue.select("license_id", "digest"))
    return digests_df.dropna().distinct()


def build_default_catalogue(spark: SparkSession) -> DataFrame:
    """Build a catalogue from ``known_licenses`` that can be used directly or extended."""
    entries = [(license_id, text, None) for license_id, text in iter_license_texts()]
    for license_id, digests in FULL_TEXT_DIGESTS.items():
        entries += [(license_id, None, bytes.fromhex(digest)) for digest in digests]
    schema = {"license_id": "string", "text": "string", "digest": "binary"}
    return create_local_df(spark, entries, schema)


def scan_licenses(
    documents: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Return each ``doc_id`` with its primary ``license``, match ``scope`` and all ``licenses``.

    The primary license is the match with the widest scope in ``SCOPES``, with ties broken
    alphabetically by ID. If nothing matches, as for null or empty text, ``license`` is null and
    the sorted ``licenses`` array is empty. ``catalogue`` may contain multiple rows per license;
    see ``compute_license_digests``.
    """
    catalogue_df = (
        build_default_catalogue(documents.sparkSession)
        if catalogue is None
        else catalogue
    )
    key = document_key(documents).alias("key")
    matches_df = (
        _with_digests(documents, key)
        .select("key", F.posexplode("digests").alias("scope", "digests"))
        .select("key", "scope", F.explode("digests").alias("digest"))
        .join(prepare_join_table(compute_license_digests(catalogue_df)), "digest")
        .groupBy("key")
        .agg(
            F.min(F.struct("scope", "license_id")).alias("main"),
            F.sort_array(F.collect_set("license_id")).alias("licenses"),
        )
    )
    return (
        documents.select(key)
        .join(matches_df, "key", "left")
        .select(
            "key.doc_id",
            F.col("main.license_id").alias("license"),
            F.get(F.lit(SCOPES), F.col("main.scope")).alias("scope"),
            F.coalesce("licenses", F.array()).alias("licenses"),
        )
    )
