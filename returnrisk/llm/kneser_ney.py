"""Interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998) as joins of count tables.

The ``gram`` column packs an n-gram of up to seven one-byte symbols into an integer, with the
oldest symbol in the least significant byte. Dropping that symbol is a bit shift, and extracting
the context is a bit mask. All tables stay distributed: each group has at most 256 rows, and every
join is keyed on an n-gram.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnrisk.scratch import materialize

SYMBOLS = 256
MAX_ORDER = 7

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def estimate_discounts(count_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the three discounts for one order from the number of n-grams with counts 1 to 4."""
    n = [count_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return FALLBACK_DISCOUNTS
    ratio = n[1] / (n[1] + 2 * n[2])
    discounts = tuple(k - (k + 1) * ratio * n[k + 1] / n[k] for k in (1, 2, 3))
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _count_all_orders(counts: DataFrame, order: int) -> DataFrame:
    """Return (size, gram, count) rows, using continuation counts below the highest order."""
    suffixes = (
        counts.withColumn("size", F.explode(F.lit(list(range(2, order + 1)))))
        .groupBy("size", F.expr(f"gram >> 8 * ({order} - size)").alias("gram"))
        .agg(F.bool_or(F.col("count") > 0).alias("seen"))
    )
    continuations = suffixes.groupBy(F.col("size") - 1, F.expr("gram >> 8")).agg(
        F.count_if("seen")
    )
    return counts.select(F.lit(order).alias("size"), "gram", "count").union(
        continuations
    )


def _apply_discounts(counts: DataFrame, order: int) -> DataFrame:
    """Discount the counts and return (size, gram, own, passed) rows.

    ``own`` is the n-gram's discounted probability and ``passed`` is its context's backoff weight.
    """
    count_of_counts = (
        counts.filter("count BETWEEN 1 AND 4")
        .groupBy("size", "count")
        .agg(F.count("*"))
    )
    histograms = {size: {} for size in range(order + 1)}
    for size, count, num_ngrams in count_of_counts.collect():
        histograms[size][count] = num_ngrams
    discounts = F.array(
        *[F.lit([0.0, *estimate_discounts(hist)]) for hist in histograms.values()]
    )
    discount = discounts[F.col("size")][F.least("count", F.lit(3))]
    context = Window.partitionBy("size", F.expr("gram & (1L << 8 * (size - 1)) - 1"))
    total = F.sum("count").over(context)
    return counts.select(
        "size",
        "gram",
        F.coalesce(F.try_divide(F.col("count") - discount, total), F.lit(0.0)).alias(
            "own"
        ),
        F.coalesce(
            F.try_divide(F.sum(discount).over(context), total), F.lit(1.0)
        ).alias("passed"),
    )


def probabilities(counts: DataFrame, order: int) -> DataFrame:
    """Return (gram, probability) rows with the probability of each last symbol given its context.

    ``counts`` must have one (gram, count) row for every n-gram of length ``order`` to be scored,
    with its count in the training text, which may be zero.
    """
    discounted = materialize(
        _apply_discounts(materialize(_count_all_orders(counts, order)), order)
    )
    interpolated = (F.col("own") + F.col("passed") * F.col("lower")).alias(
        "probability"
    )
    unigrams = discounted.filter("size = 1").withColumn("lower", F.lit(1 / SYMBOLS))
    probs = unigrams.select("gram", interpolated)
    for size in range(2, order + 1):
        ngrams = discounted.filter(F.col("size") == size).withColumn(
            "suffix", F.expr("gram >> 8")
        )
        probs = ngrams.join(probs.toDF("suffix", "lower"), "suffix").select(
            "gram", interpolated
        )
    return probs
