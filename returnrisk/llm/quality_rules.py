"""Interpretable quality filtering: two fixed rules, then a decision list learned from labels.

All rules are row-level built-in Spark expressions, so evaluating a corpus takes one scan and
no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.llm.corpus import (
    count_covered_positions,
    prepare_join_table,
    bind_once,
    resolve_quality_labels,
)
from returnrisk.llm.decision_lists import DecisionList, learn_decision_list
from returnrisk.scratch import materialize, scratch_scope

# Word separators other than the space character.
OTHER_WHITESPACE = "\t\n\v\f\r"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Regex character class for each count column.
CHARACTER_COUNTS = {
    "n_symbols": "#*$%&|<>",
    "n_stops": ".!?",
    "n_digits": "0123456789",
    "n_capitals": r"\p{Lu}",
}

# Features available to learned rules in addition to n_words, as (numerator, denominator) columns.
RATIOS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}
STATISTICS = [*RATIOS, "n_words"]

BASE_STATISTICS_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT row_id, unnest(range(1, len(words) - 3)) AS start,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS gram
    FROM texts
), repeated AS (
    SELECT row_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY row_id, gram) > 1
), covered AS (
    SELECT row_id, count(DISTINCT start + step) AS n FROM repeated, range(5) AS steps(step)
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row_id)
"""


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by any ``WINDOW_WORDS``-word window that occurs more than once."""

    def get_window(start: Column) -> Column:
        return F.concat_ws(
            " ", *[F.get(words, start + offset) for offset in range(WINDOW_WORDS)]
        )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = F.get(sorted_windows, i - 1)
            next_entry = F.get(sorted_windows, i + 1)
            return (entry.window == prev_entry.window) | (
                entry.window == next_entry.window
            )

        return F.filter(sorted_windows, is_duplicate).start

    def count_covered_words(windows: Column) -> Column:
        indexed_windows = F.transform(
            windows, lambda w, i: F.struct(w.alias("window"), i.alias("start"))
        )
        covered_count = count_covered_positions(
            bind_once(F.sort_array(indexed_windows), find_duplicate_starts),
            WINDOW_WORDS,
        )
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows), covered_count
        ).otherwise(0)

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), get_window
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, bind_once(windows, count_covered_words)
    ).otherwise(0)


def _compute_text_counts(text: Column) -> Column:
    def build_counts(parsed_text: Column) -> Column:
        words = parsed_text.words
        lines = parsed_text.lines
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
        }
        for name, char_class in CHARACTER_COUNTS.items():
            counts[name] = F.regexp_count(parsed_text.counted, F.lit(f"[{char_class}]"))
        return F.struct(
            *[value.cast("bigint").alias(name) for name, value in counts.items()]
        )

    # Regex matching is the bottleneck, so only one regex scans the full text.
    normalized_text = text
    for whitespace_char in OTHER_WHITESPACE:
        normalized_text = F.replace(normalized_text, F.lit(whitespace_char), F.lit(" "))
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^ {OTHER_WHITESPACE}]")
    )
    matched_chars = F.regexp_extract_all(
        text, F.lit(f"[{''.join(CHARACTER_COUNTS.values())}]+"), 0
    )
    parsed_text = F.struct(
        F.array_remove(F.split(normalized_text, " "), "").alias("words"),
        non_blank_lines.alias("lines"),
        F.array_join(matched_chars, "").alias("counted"),
    )
    return bind_once(parsed_text, build_counts)


def compute_text_statistics(
    documents: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Return ``passthrough_cols``, the counts and ``RATIOS`` for ``text``, and ``base_failed``."""
    # Use a generator so the counts are evaluated once, however many downstream filters use them.
    counts = F.inline(F.array(_compute_text_counts(F.coalesce("text", F.lit("")))))
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return documents.select(*passthrough_cols, counts).select(
        "*",
        *[F.try_divide(*operands).alias(name) for name, operands in RATIOS.items()],
        ((F.col("n_words") < MIN_WORDS) | too_repetitive).alias("base_failed"),
    )


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn rules to reject documents labelled ``quality`` 0 that pass the fixed rules.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their ID, with
    a third held out for pruning. Null labels, conflicting labels and labels without a matching
    document are ignored. With no usable labels, the decision list is empty and rejects nothing.
    """
    with scratch_scope(documents.sparkSession):
        valid_labels_df = resolve_quality_labels(labels).join(
            documents.select("doc_id"), "doc_id", "left_semi"
        )
        sampled_labels_df = prepare_join_table(
            valid_labels_df.orderBy(F.xxhash64("doc_id")).limit(max_examples)
        )
        statistics_df = compute_text_statistics(
            documents.select("doc_id", "text").join(sampled_labels_df, "doc_id"),
            (~F.col("good")).alias("target"),
            (F.pmod(F.hash("doc_id"), F.lit(3)) == 0).alias("pruning"),
        )
        examples_df = statistics_df.filter("NOT base_failed").select(
            "target", "pruning", *STATISTICS
        )
        num_partitions = documents.sparkSession.sparkContext.defaultParallelism
        return learn_decision_list(
            materialize(examples_df.repartition(num_partitions)), STATISTICS
        )


def _apply_quality_rules(
    documents: DataFrame, rules: DecisionList, passthrough_col: Column | str
) -> DataFrame:
    passes_base_rules = ~F.col("base_failed")
    return (
        compute_text_statistics(documents, passthrough_col)
        .withColumn("rule", F.when(passes_base_rules, rules.first_match()))
        .withColumn("kept", passes_base_rules & F.col("rule").isNull())
    )


def evaluate_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Return each document's ``BASE_COUNTS``, ``base_failed``, ``kept`` and matching ``rule``.

    A document fails the fixed rules if it has fewer than 10 words (including null or empty text)
    or if more than 20% of its words fall in repeated 5-word windows. Learned rules apply only to
    documents that pass the fixed rules.
    """
    evaluated_df = _apply_quality_rules(documents, rules, "doc_id")
    return evaluated_df.select("doc_id", *BASE_COUNTS, "base_failed", "kept", "rule")


def drop_rejected(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, preserving all input columns."""
    evaluated_df = _apply_quality_rules(
        documents, rules, F.struct("*").alias("document")
    )
    return evaluated_df.filter("kept").select("document.*")
