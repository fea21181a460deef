"""Tests for secret scanning. All credentials here are fake, generated from random characters."""

import hashlib
import random
import re
import string

import pytest

from returnrisk.llm import corpus, queries
from returnrisk.llm.secret_scan import (
    find_secret_candidates,
    redact_secrets,
    find_secret_spans,
)
from tests.llm.corpora import documents, random_text, with_edge_case_rows
from tests.support import assert_same_rows

ASSIGNMENT = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = {
    "assign": (ASSIGNMENT, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def random_string(
    seed: int, length: int = 32, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def reference_secret_scan(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    return (
        *(serialized.count(kind) for kind in SECRET_RULES),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def test_base_spans_match_reference(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        "token",
        "API_KEY",
        "apikey",
        "Passwd",
        "ſecret",
        "=",
        ": ",
        " = '",
        '"',
        " ",
        "\n",
        "🙂é",
        "abc",
    ]
    parts += [
        "AKIA",
        random_string(1, 15, "QZ7"),
        "Q",
        random_string(2, 23, "0a9f"),
        "e",
        "secret=token: abcdefgh",
    ]
    texts = [f"{random_text(1, 50_000)} " + "token=abcdef 🙂 " * 3000]
    rows = with_edge_case_rows(
        texts + ["".join(rng.choices(parts, k=25)) for _ in range(200)]
    )
    documents(spark, rows).write.parquet(str(tmp_path / "documents"))
    result_df = queries.secret_findings(spark, tmp_path)
    assert_same_rows(
        result_df.select(result_df.columns[:5]),
        [(n, *reference_secret_scan(text)) for n, text in rows],
    )


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    hex_secret = random_string(1, 24, "0123456789abcdef")
    text = f'🙂 Token = "{hex_secret}" db://me:{random_string(2, 12)}@host'
    documents(spark, [(1, text)]).write.parquet(str(tmp_path / "documents"))
    actual = queries.secret_findings(spark, tmp_path).first()
    assert actual.spans == "assign:2:35,hex:11:35,url:45:57"
    assert actual.base_sha256 == hashlib.sha256(b"assign:2:35,hex:11:35").hexdigest()


def test_owner_count_separates_examples_from_live_credentials(spark):
    example_secret = random_string(1)
    live_secret = random_string(2)
    hex_secret = random_string(3, 30, "0123456789abcdef")
    rows = [
        (n, f"{example_secret} {hex_secret}", None, f"owner{n}/demo") for n in range(3)
    ]
    rows += [(10 + n, f"use {live_secret}", None, f"one/repo{n % 4}") for n in range(9)]
    rows += [
        (20, "docs/2031/release-notes-final", None, None),
        (21, f"db://me:{live_secret[:12]}@host", None, None),
    ]
    docs_df = documents(spark, rows + rows[:1])
    candidates_df = find_secret_candidates(docs_df)
    assert_same_rows(
        candidates_df.select("kind", "repositories", "owners", "verdict").distinct(),
        [
            ("opaque", 3, 3, "example"),
            ("hex", 3, 3, "example"),
            ("opaque", 4, 1, "live"),
            ("opaque", 1, 1, "placeholder"),
            ("url", 1, 1, "live"),
        ],
    )
    expected = [(n, ["hex"], [33]) for n in (0, 0, 1, 2)] + [
        (10 + n, ["opaque"], [4]) for n in range(9)
    ]
    result_df = find_secret_spans(docs_df, candidates_df).select(
        "doc_id", "spans.kind", "spans.start"
    )
    assert_same_rows(result_df, [*expected, (20, [], []), (21, ["url"], [8])])


@pytest.mark.parametrize("broadcast_rows", [0, corpus.BROADCAST_ROWS])
def test_redacts_each_secret_once_and_preserves_other_data(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", broadcast_rows)
    hex_secret = random_string(1, 30, "0123456789abcdef")
    filler = random_text(1, 700, "xy🙂\n")
    cases = {
        f'token = "x{hex_secret}.{hex_secret}" é': 'token = "[SECRET]" é',
        hex_secret: "[SECRET]",
        f"{filler} {hex_secret} " * 40: f"{filler} [SECRET] " * 40,
    }
    rows = [
        (doc_id, text, "xx", "one", -1)
        for doc_id, text in with_edge_case_rows(list(cases))
    ]
    docs_df = documents(spark, rows)
    redacted_df = redact_secrets(docs_df, find_secret_candidates(docs_df))
    assert redacted_df.dtypes == docs_df.dtypes
    assert_same_rows(
        redacted_df.select("doc_id", "text", "n_chars", "spans"),
        [
            (n, cases.get(t, t), len(cases[t]) if t in cases else -1, "extra")
            for n, t, *_ in rows
        ],
    )


def test_empty_table(spark):
    empty_df = documents(spark, [])
    candidates_df = find_secret_candidates(empty_df)
    assert (
        find_secret_spans(empty_df, candidates_df).isEmpty()
        and redact_secrets(empty_df, candidates_df).isEmpty()
    )
