import random
import re

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from returnrisk.llm import corpus, queries
from returnrisk.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from returnrisk.llm.tiling import find_greedy_tiles
from tests.llm.corpora import (
    make_corpus_df,
    documents,
    random_text,
    with_edge_case_rows,
)
from tests.support import assert_same_rows

TOKENS = st.lists(st.integers(0, 2), max_size=30)


def brute_force_tiles(pattern: list, text: list, min_match: int) -> list[tuple]:
    pattern = [*pattern, "end"]
    text = [*text, "stop"]
    tiles = []
    while True:
        best = (0, 0, 0)
        for p in range(len(pattern)):
            for t in range(len(text)):
                length = 0
                while pattern[p + length] == text[t + length]:
                    length += 1
                best = (p, t, length) if length > best[2] else best
        p, t, length = best
        if length < min_match:
            return tiles
        tiles.append(best)
        pattern[p : p + length], text[t : t + length] = ["end"] * length, [
            "stop"
        ] * length


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").upper())


@settings(deadline=None, max_examples=500)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(pattern, text, min_match):
    actual = find_greedy_tiles(
        np.array(pattern, np.uint64), np.array(text, np.uint64), min_match
    )
    assert actual == brute_force_tiles(pattern, text, min_match)


def test_contamination_matches_all_pairs_tiling(spark, monkeypatch):
    rng = random.Random(1)
    template = "which of the following is true"
    items = [(n, f"{template} {random_text(n, 2 * n)}") for n in range(12)]
    items += [
        (20, None),
        (21, "too short"),
        (None, random_text(50, 20)),
        items[11],
        (22, items[11][1]),
    ]
    words = items[11][1].split()
    texts = [
        f"{random_text(60)} {items[9][1]} {random_text(61)}",
        " … ".join(
            " ".join(words[start : start + 7]) for start in (14, 0, 21, 7)
        ).upper(),
        " ".join(words[6:12] * 5),
        f"{template} {random_text(62)}",
        random_text(50, 20).replace(" ", ",\n"),
        "too short",
        *(
            " ".join(
                w if rng.random() < 0.85 else "x"
                for w in rng.choice(items[:12])[1].split()
            )
            for _ in range(40)
        ),
    ]
    rows = with_edge_case_rows(texts)
    expected = []
    for doc_id, text in rows:
        coverage_by_item = {
            item_id: sum(
                tile[2] for tile in brute_force_tiles(pattern, split_words(text), 4)
            )
            / len(pattern)
            for item_id, item_text in items
            if (pattern := split_words(item_text))
        }
        matches = {
            item_id: coverage
            for item_id, coverage in coverage_by_item.items()
            if coverage >= 0.6
        }
        expected.append(
            (
                doc_id,
                bool(matches),
                max(matches.values(), default=None),
                sorted(matches.keys() - {None}),
            )
        )
    assert expected[1][1:] == (True, 1.0, [0, 1, 2, 11, 22]) and not expected[2][1]

    monkeypatch.setattr(corpus, "BROADCAST_ROWS", 0)
    docs_df = documents(spark, rows)
    contamination_df = find_contamination(
        docs_df, make_corpus_df(spark, "benchmark", items)
    )
    assert_same_rows(flag_contaminated(docs_df, contamination_df), expected)
    clean_df = drop_contaminated(docs_df, contamination_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [r for r, e in zip(rows, expected) if not e[1]],
    )


def test_finds_match_at_end_of_long_text_and_handles_empty_tables(spark):
    item_text = random_text(1, 30)
    docs_df = documents(spark, [(1, f"{random_text(2, 300_000)} {item_text}")])
    benchmark_df = make_corpus_df(spark, "benchmark", [(5, item_text)])
    assert find_contamination(docs_df, benchmark_df).first().tiles == [(0, 300_000, 30)]
    assert find_contamination(docs_df, make_corpus_df(spark, "benchmark", [])).isEmpty()
    assert find_contamination(documents(spark, []), benchmark_df).isEmpty()


def test_flags_only_sample_documents_containing_benchmark_items(spark, sample_tables):
    docs, items = (
        pq.read_table(f"{sample_tables}/{n}.parquet").to_pylist()
        for n in ("documents", "benchmark")
    )
    item_texts = [" ".join(split_words(item["text"])) for item in items]
    doc_texts = {row["doc_id"]: " ".join(split_words(row["text"])) for row in docs}
    expected = [
        (doc_id, any(item_text in text for item_text in item_texts))
        for doc_id, text in doc_texts.items()
    ]
    result_df = queries.benchmark_decontamination(spark, sample_tables)
    assert_same_rows(result_df.select("doc_id", "contaminated"), expected)
