from collections import Counter

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from returnrisk.llm import queries
from returnrisk.llm.decision_lists import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from returnrisk.llm.quality_rules import (
    BASE_STATISTICS_SQL,
    drop_rejected,
    evaluate_quality,
    learn_quality_rules,
)
from returnrisk.session import create_local_df
from tests.llm.corpora import (
    make_corpus_df,
    documents,
    random_text,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, executed_plan


def reference_quality_metrics(text: str | None) -> tuple:
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    failed = len(words) < 10 or 100 * num_repeated > 20 * len(words)
    num_symbols = sum(byte in b"#*$%&|<>" for byte in data)
    num_chars = len(b"".join(words).decode())
    return (
        len(words),
        num_chars,
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
        not failed,
    )


def test_quality_metrics_match_reference(spark):
    five_gram = "one two three four five"
    texts = [
        random_text(1),
        f"{five_gram} {random_text(2, 40)} {five_gram}",
        f"{five_gram} {random_text(2, 39)} {five_gram}",
        "a#b *\n \n \na#b *\r\na#b *\n<>|&%$\n\n\n",
        *(random_text(seed, 30, "ab") for seed in range(10)),
        *(" ".join(random_text(seed, 12, "ab").replace(" ", "")) for seed in range(10)),
        *("w " * count for count in (4, 5, 6, 9, 10)),
        random_text(3, 150_000) + " " + random_text(3, 10_000),
    ]
    rows = with_edge_case_rows(texts)
    result_df = evaluate_quality(documents(spark, rows), DecisionList())
    assert_same_rows(
        result_df,
        [(doc_id, *reference_quality_metrics(text), None) for doc_id, text in rows],
    )


def test_learns_conjunction_and_single_threshold_despite_label_noise(spark):
    grid = [(float(x), float(y)) for x in range(20) for y in range(20)]
    rows = [
        (x, y, (x > 9 and y > 9 or y < 3) != (i % 41 == split), bool(split))
        for split in (0, 1)
        for i, (x, y) in enumerate(grid)
    ]
    schema = {"x": "double", "y": "double", "target": "boolean", "pruning": "boolean"}
    examples_df = create_local_df(spark, rows, schema)
    decision_list = learn_decision_list(examples_df, ["x", "y"])
    ground_truth = F.expr("x > 9 AND y > 9 OR y < 3")
    assert examples_df.filter(
        decision_list.first_match().isNotNull() != ground_truth
    ).isEmpty()
    assert sorted(len(rule.conditions) for rule in decision_list.rules) == [1, 2]


def test_reports_first_matching_rule_and_filters_without_shuffle_or_udf(spark):
    rules = DecisionList(
        (
            Rule((Condition("symbol_share", True, 0.2),)),
            Rule((Condition("n_words", False, 20),)),
        )
    )
    texts = [
        random_text(1),
        random_text(2, 15).replace(" ", "### "),
        random_text(3, 15),
        "short",
    ]
    docs_df = documents(spark, enumerate(texts))
    assert_same_rows(
        evaluate_quality(docs_df, rules).select("doc_id", "kept", "rule"),
        [
            (0, True, None),
            (1, False, "symbol_share > 0.2"),
            (2, False, "n_words <= 20"),
            (3, False, None),
        ],
    )
    filtered_df = drop_rejected(docs_df, rules)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df, docs_df.filter("doc_id = 0"))
    assert not any(
        node in executed_plan(filtered_df) for node in ("Exchange", "Python", "Arrow")
    )


def test_learns_no_rules_from_null_conflicting_or_missing_labels(spark):
    docs_df = documents(spark, [(n, random_text(n)) for n in range(30)])
    labels = [(n, label) for n in range(20) for label in (0, 1)] + [
        (25, None),
        (None, 0),
        (99, 0),
    ]
    labels = make_corpus_df(spark, "labels", labels)
    assert learn_quality_rules(docs_df, labels) == DecisionList()
    empty_df = documents(spark, [])
    assert evaluate_quality(empty_df, learn_quality_rules(empty_df, labels)).isEmpty()


def test_sample_metrics_match_reference_sql(spark, sample_tables):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{sample_tables}/documents.parquet")
        )
        expected = connection.sql(BASE_STATISTICS_SQL).fetchall()
    assert_same_rows(
        queries.quality_rules(spark, sample_tables).drop("kept", "rule"), expected
    )


def test_learned_rules_outperform_base_rules_on_held_out_labels(spark, sample_tables):
    docs_df, labels_df = (
        spark.read.parquet(f"{sample_tables}/{n}.parquet")
        for n in ("documents", "labels")
    )
    rules = learn_quality_rules(docs_df, labels_df.filter("doc_id % 3 != 0"))
    held_out_df = evaluate_quality(docs_df, rules).join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    )
    learned_accuracy, base_accuracy = held_out_df.selectExpr(
        "avg(int(kept = (quality = 1)))", "avg(int(base_failed = (quality = 0)))"
    ).first()
    assert learned_accuracy > 0.95 and learned_accuracy > base_accuracy
