"""Quality filtering by perplexity under a language model trained on trusted text.

The model is a Kneser-Ney model over UTF-8 bytes, so it needs no tokenizer and supports any script.

1. Pre-aggregate total and trusted n-gram counts within each task, before any shuffle.
2. Join the partitioned counts to compute each n-gram's cost (negative log probability) in bits.
3. Join documents to those costs. N-grams frequent enough to be hot keys are broadcast and looked
   up during the scan; the rest use a shuffle join. This step never shuffles document text.
4. Keep a document unless its perplexity is far above that of trusted text in the same language.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnrisk.llm import kneser_ney
from returnrisk.llm.arrays import (
    Kernel,
    as_bytes,
    run_start_mask,
    sliding_uint64,
    flatten_bytes,
    to_list_array,
    map_column,
    sizes_to_offsets,
    slice_batches,
    valid_window_mask,
)
from returnrisk.llm.corpus import (
    document_key,
    prepare_join_table,
    resolve_quality_labels,
)
from returnrisk.scratch import materialize, materialize_steps

# Start- and end-of-text sentinels. Neither byte occurs in valid UTF-8.
START, END = b"\xfe", b"\xff"

# Costs are fixed-point integers at this scale, so sums do not depend on aggregation order.
UNITS_PER_BIT = 1 << 24
BINS_PER_DOUBLING = 1000
COUNT_BATCH_SIZE = 1 << 20
CALIBRATION_STEP = 4


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per byte and end sentinel, along with each text's offset into them."""
    prefix, suffix, separator = pa.array(
        [START * (order - 1), END, b""], pa.large_binary()
    )
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(prefix, as_bytes(texts), suffix, separator)
    )
    ngrams = sliding_uint64(data) & np.uint64((1 << 8 * order) - 1)
    sizes = np.diff(offsets)
    return ngrams.view(np.int64)[valid_window_mask(sizes, order)], sizes_to_offsets(
        sizes - order + 1
    )


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(keys[order]))
    return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts keyed by ``2 * ngram + is_trusted``."""
    partial_counts = []
    for batch in slice_batches(batches):
        ngrams, offsets = _extract_ngrams(batch["text"], order)
        is_trusted = np.repeat(
            batch["trusted"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        partial_counts.append(np.unique(2 * ngrams + is_trusted, return_counts=True))
        if sum(len(keys) for keys, _ in partial_counts[1:]) > COUNT_BATCH_SIZE:
            partial_counts = [_merge_counts(partial_counts)]
        if len(partial_counts[0][0]) > COUNT_BATCH_SIZE:
            yield pa.record_batch(list(partial_counts.pop(0)), names=["key", "n"])
    if partial_counts:
        yield pa.record_batch(list(_merge_counts(partial_counts)), names=["key", "n"])


def _compute_ngram_costs(marked: DataFrame, order: int) -> DataFrame:
    """Return (gram, cost, uses) for every n-gram, using a model trained on trusted documents."""
    counts_df = materialize(
        marked.select("trusted", "text")
        .mapInArrow(partial(_count_ngrams, order=order), "key bigint, n bigint")
        .groupBy(F.expr("key >> 1").alias("gram"))
        .agg(F.sum(F.expr("n * (key & 1)")).alias("count"), F.sum("n").alias("uses"))
    )
    cost = F.round(-F.log2("probability") * UNITS_PER_BIT).cast("bigint").alias("cost")
    return (
        kneser_ney.probabilities(counts_df, order)
        .join(counts_df, "gram")
        .select("gram", cost, "uses")
    )


def _make_frequent_cost_kernel(frequent: Broadcast, order: int) -> Kernel:
    ngram_index = pd.Index(frequent.value[0])
    costs = np.append(frequent.value[1], 0)

    def score_batch(texts: pa.Array) -> list:
        ngrams, offsets = _extract_ngrams(texts, order)
        cost_indices = ngram_index.get_indexer(ngrams)
        rare_positions = np.flatnonzero(cost_indices < 0)
        rare_ngrams = to_list_array(
            ngrams[rare_positions], np.searchsorted(rare_positions, offsets)
        )
        return [
            np.diff(offsets),
            np.add.reduceat(costs[cost_indices], offsets[:-1]),
            rare_ngrams,
        ]

    return score_batch


def _compute_perplexities(
    marked: DataFrame, order: int, max_broadcast_ngrams: int
) -> DataFrame:
    spark = marked.sparkSession
    costs_df = materialize_steps(spark, partial(_compute_ngram_costs, marked, order))
    total_occurrences = costs_df.agg(F.sum("uses")).first()[0] or 0
    # At most ``max_broadcast_ngrams`` n-grams can reach this frequency, which bounds the broadcast.
    hot_ngrams = (
        costs_df.where(F.col("uses") >= total_occurrences / max_broadcast_ngrams)
        .select("gram", "cost")
        .toArrow()
    )
    frequent = spark.sparkContext.broadcast(
        [column.to_numpy() for column in hot_ngrams.columns]
    )
    partial_scores_df = materialize(
        map_column(
            marked,
            [document_key(marked).alias("key"), "lang"],
            F.col("text"),
            partial(_make_frequent_cost_kernel, frequent, order),
            "symbols bigint, cost bigint, rare array<bigint>",
        )
    )
    frequent.destroy()
    # Duplicate rows share a key, so divide the summed cost by the number of copies.
    rare_costs_df = (
        partial_scores_df.select(
            "key", F.size("rare").alias("n_rare"), F.explode("rare").alias("gram")
        )
        .join(costs_df.select("gram", "cost"), "gram")
        .groupBy("key")
        .agg(F.expr("sum(cost) DIV (count(*) DIV max(n_rare))").alias("rare_cost"))
    )
    total_bits = (F.col("cost") + F.coalesce("rare_cost", F.lit(0))) / UNITS_PER_BIT
    return partial_scores_df.join(rare_costs_df, "key", "left").select(
        "key.doc_id",
        "lang",
        F.when(F.col("symbols") > 1, F.pow(2.0, total_bits / F.col("symbols"))).alias(
            "perplexity"
        ),
    )


def score_perplexity(
    documents: DataFrame,
    trusted_ids: DataFrame,
    order: int = 5,
    max_broadcast_ngrams: int = 1 << 21,
) -> DataFrame:
    """Return ``doc_id``, ``lang`` and per-byte ``perplexity`` for each document.

    The model is trained on all documents whose ``doc_id`` is in ``trusted_ids``, and is uniform if
    there are none. Perplexity is null for null or empty text. ``max_broadcast_ngrams`` limits the
    number of broadcast costs and does not affect the result.
    """
    if not 2 <= order <= kneser_ney.MAX_ORDER:
        raise ValueError(f"order must be between 2 and {kneser_ney.MAX_ORDER}")

    def score_documents() -> DataFrame:
        trusted_df = prepare_join_table(
            trusted_ids.select("doc_id", F.lit(True).alias("trusted")).distinct()
        )
        marked = documents.select("doc_id", "lang", "text").join(
            trusted_df, "doc_id", "left"
        )
        return _compute_perplexities(
            marked.fillna(False, "trusted"), order, max_broadcast_ngrams
        )

    return materialize_steps(documents.sparkSession, score_documents)


def compute_language_thresholds(
    scores_df: DataFrame, quantile: float, tolerance: float
) -> DataFrame:
    """Return (lang, threshold) rows: ``tolerance`` times each language's perplexity ``quantile``.

    The quantile comes from a histogram of all scored documents with bins 0.07% wide, so the
    cumulative sum covers only a few thousand rows per language.
    """
    histogram_df = (
        scores_df.dropna(subset="perplexity")
        .groupBy("lang", F.ceil(F.log2("perplexity") * BINS_PER_DOUBLING).alias("bin"))
        .count()
    )
    lang_window = Window.partitionBy("lang")
    total = F.sum("count")
    reaches_quantile = total.over(lang_window.orderBy("bin")) >= quantile * total.over(
        lang_window
    )
    return (
        histogram_df.withColumn("reached", reaches_quantile)
        .where("reached")
        .groupBy("lang")
        .agg(
            (tolerance * F.pow(2.0, F.min("bin") / BINS_PER_DOUBLING)).alias(
                "threshold"
            )
        )
    )


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    order: int = 5,
    quantile: float = 0.95,
    tolerance: float = 1.5,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``perplexity``, ``threshold`` and ``kept`` for each document.

    A document is trusted if its only ``quality`` label is 1. Perplexity is biased low on training
    data, so one in ``CALIBRATION_STEP`` trusted documents is held out to calibrate the thresholds.
    A document is kept if its perplexity is at or below its language's threshold. A null ``lang``
    is treated as a separate language. Languages without calibration documents have no threshold,
    and their documents are kept. Null or empty texts are always rejected.
    """
    trusted_df = resolve_quality_labels(labels).where("good")
    is_calibration = F.pmod(F.hash("doc_id"), F.lit(CALIBRATION_STEP)) == 0
    scores_df = score_perplexity(documents, trusted_df.where(~is_calibration), order)
    calibration_df = scores_df.join(
        trusted_df.where(is_calibration), "doc_id", "left_semi"
    )
    thresholds_df = prepare_join_table(
        compute_language_thresholds(calibration_df, quantile, tolerance)
    )
    within_threshold = F.col("perplexity") <= F.coalesce("threshold", "perplexity")
    return scores_df.join(
        thresholds_df, scores_df["lang"].eqNullSafe(thresholds_df["lang"]), "left"
    ).select(
        "doc_id",
        scores_df["lang"],
        "perplexity",
        "threshold",
        within_threshold.eqNullSafe(True).alias("kept"),
    )
