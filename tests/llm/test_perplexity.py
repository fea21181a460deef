import math
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from returnrisk.llm import kneser_ney
from returnrisk.llm.perplexity import (
    classify_quality,
    compute_language_thresholds,
    score_perplexity,
)
from returnrisk.session import create_local_df
from tests.llm.corpora import (
    make_corpus_df,
    documents,
    random_text,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, collect_rows


def byte_ngrams(text: str | None, order: int) -> list[bytes]:
    data = b"\xfe" * (order - 1) + (text or "").encode() + b"\xff"
    return [data[start : start + order] for start in range(len(data) - order + 1)]


def fit_reference_model(texts, order: int):
    counts = {
        order: Counter(ngram for text in texts for ngram in byte_ngrams(text, order))
    }
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(ngram[1:] for ngram in counts[size + 1])
    discounts = {
        n: (0, *kneser_ney.estimate_discounts(Counter(c.values())))
        for n, c in counts.items()
    }
    counts_by_context = defaultdict(list)
    for ngram_counts in counts.values():
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)

    @cache
    def probability(ngram: bytes) -> float:
        lower_order_prob = probability(ngram[1:]) if ngram[1:] else 1 / 256
        if not (context_counts := counts_by_context[ngram[:-1]]):
            return lower_order_prob
        count = counts[len(ngram)][ngram]
        discount = discounts[len(ngram)]
        backoff_mass = sum(discount[min(c, 3)] for c in context_counts)
        return (
            count - discount[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(context_counts)

    return probability


def test_discounts_match_hand_computed_values():
    assert kneser_ney.estimate_discounts({1: 60, 2: 20, 3: 10, 4: 5}) == pytest.approx(
        (0.6, 1.1, 1.8)
    )
    assert kneser_ney.estimate_discounts({1: 9}) == kneser_ney.FALLBACK_DISCOUNTS


@pytest.mark.parametrize(("order", "broadcast_grams"), [(5, 1 << 21), (3, 40), (7, 1)])
def test_perplexity_matches_reference_model_for_any_broadcast_limit(
    spark, order, broadcast_grams
):
    rows = with_edge_case_rows(
        [
            *(random_text(seed, 80, "aabcdé") for seed in range(20)),
            random_text(1, 9000),
            random_text(2),
        ]
    )
    trusted_ids = [1, 1, *range(3, 15), 23, 999, None]
    probability = fit_reference_model(
        [text for doc_id, text in rows if doc_id and doc_id in trusted_ids], order
    )
    context = byte_ngrams(rows[0][1], order)[9][:-1]
    assert sum(
        probability(context + bytes([next_byte])) for next_byte in range(256)
    ) == pytest.approx(1)

    trusted_df = make_corpus_df(spark, "labels", [(doc_id,) for doc_id in trusted_ids])
    scored_df = score_perplexity(
        documents(spark, rows), trusted_df, order, broadcast_grams
    ).fillna(0)
    expected = []
    for doc_id, text in rows:
        log_probs = [math.log(probability(ngram)) for ngram in byte_ngrams(text, order)]
        expected.append(
            (doc_id or 0, math.exp(-sum(log_probs) / len(log_probs)) if text else 0)
        )
    actual = sorted(collect_rows(scored_df.select("doc_id", "perplexity")))
    assert actual == [pytest.approx(row) for row in sorted(expected)]


def test_computes_quantile_threshold_per_language(spark):
    rows = (
        [("a", float(n)) for n in range(1, 101)]
        + [("a", None), ("b", None)]
        + [(None, 7.0)] * 5
    )
    scored_df = create_local_df(spark, rows, {"lang": "string", "perplexity": "double"})
    thresholds = dict(collect_rows(compute_language_thresholds(scored_df, 0.9, 2)))
    assert thresholds == pytest.approx({"a": 180, None: 14}, rel=1e-3)


def test_rejects_only_empty_documents_when_no_text_is_trusted(spark):
    labels_df = make_corpus_df(spark, "labels", [(1, None), (2, 0), (3, 1), (3, 0)])
    docs_df = documents(spark, [(1, None, "a"), (2, "", None), (3, "text", None)])
    assert_same_rows(
        classify_quality(docs_df, labels_df),
        [
            (1, "a", None, None, False),
            (2, None, None, None, False),
            (3, None, 256.0, None, True),
        ],
    )
    assert classify_quality(documents(spark, []), labels_df).isEmpty()


def test_separates_high_and_low_quality_held_out_documents(spark, sample_tables):
    docs_df, labels_df = (
        spark.read.parquet(f"{sample_tables}/{n}.parquet")
        for n in ("documents", "labels")
    )
    classified_df = classify_quality(docs_df, labels_df.filter("doc_id % 2 = 0"))
    held_out_df = classified_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        collect_rows(
            held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.3
