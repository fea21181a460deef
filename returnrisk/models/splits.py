"""Stratified holdout splits and cross-validation folds with exact sizes.

Each class is ordered by a seeded 64-bit hash of the row key. Only the hashes at the split
boundaries are collected. Rows are then assigned by comparing against those boundaries, which
needs no shuffle and is deterministic regardless of input order or partitioning.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.functions.decisions import is_labelled
from returnrisk.functions.numbers import flag
from returnrisk.models.prepare import ClassCounts
from returnrisk.operators.ordered import Position, get_values_at_positions
from returnrisk.schemas import LABEL, RETURN_KEY

SEED = 42
TEST_FRACTION = 0.2
NUM_FOLDS = 5

SAMPLE_WEIGHT_COL = "stands_for"


def compute_holdout_sizes(
    counts: ClassCounts, test_share: float = TEST_FRACTION
) -> ClassCounts:
    """Return test class counts, with the total rounded up and allocated by largest remainder."""
    if not 0 < test_share < 1:
        raise ValueError("test_share must lie between 0 and 1")
    test_size = math.ceil(counts.total * Fraction(str(test_share)))
    frauds = math.floor(
        Fraction(test_size * counts.frauds, counts.total or 1) + Fraction(1, 2)
    )
    return ClassCounts(test_size - frauds, frauds)


def compute_fold_sizes(
    counts: ClassCounts, folds: int = NUM_FOLDS
) -> list[ClassCounts]:
    """Return class counts per fold, allocating non-frauds and then frauds round-robin."""
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    non_frauds = [len(range(fold, counts.others, folds)) for fold in range(folds)]
    totals = [len(range(fold, counts.total, folds)) for fold in range(folds)]
    return [
        ClassCounts(count, total - count) for count, total in zip(non_frauds, totals)
    ]


def _assign_split_index(
    rows: DataFrame, row_hash: Column, split_sizes: Sequence[ClassCounts]
) -> Column:
    """Return each row's split index.

    Each class is ordered by ``row_hash`` and divided into consecutive ranges of ``split_sizes``.
    """

    def select_by_label(non_fraud_value: int | None, fraud_value: int | None) -> Column:
        return F.when(F.col(LABEL) == 1, fraud_value).otherwise(non_fraud_value)

    def make_position(start: tuple[int, int]) -> Position:
        return lambda size: select_by_label(*start)

    start_offsets = zip(*[accumulate(sizes) for sizes in zip(*split_sizes[:-1])])
    positions = {
        f"start_{i}": make_position(start) for i, start in enumerate(start_offsets)
    }
    boundary_rows = get_values_at_positions(
        rows, [LABEL], row_hash, positions
    ).collect()
    boundaries = {row[LABEL]: row.asDict() for row in boundary_rows}
    return sum(
        flag(
            row_hash
            >= select_by_label(
                *[boundaries.get(label, {}).get(name) for label in (0, 1)]
            )
        )
        for name in positions
    )


def holdout_column(
    labelled_df: DataFrame,
    keys: Sequence[str],
    counts: ClassCounts,
    test_share: float,
    seed: int,
) -> Column:
    test_counts = compute_holdout_sizes(counts, test_share)
    row_hash = F.xxhash64(F.lit(f"holdout {seed}"), *keys)
    split_index = _assign_split_index(
        labelled_df, row_hash, [test_counts, counts.without(test_counts)]
    )
    return F.when(split_index == 0, "test").otherwise("train")


def fold_column(
    labelled_df: DataFrame,
    keys: Sequence[str],
    counts: ClassCounts,
    folds: int,
    seed: int,
) -> Column:
    row_hash = F.xxhash64(F.lit(f"folds {seed}"), *keys)
    return _assign_split_index(labelled_df, row_hash, compute_fold_sizes(counts, folds))


def stratified_split(
    rows: DataFrame,
    keys: Sequence[str] = RETURN_KEY,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Filter to labelled returns and add ``split`` ('train' or 'test'). ``keys`` must be unique."""
    labelled_df = rows.filter(is_labelled())
    counts = ClassCounts.of(labelled_df)
    return labelled_df.withColumn(
        "split", holdout_column(labelled_df, keys, counts, test_share, seed)
    )


def stratified_folds(
    rows: DataFrame,
    keys: Sequence[str] = RETURN_KEY,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Filter to labelled returns and add a zero-based ``fold``. ``keys`` must be unique."""
    labelled_df = rows.filter(is_labelled())
    counts = ClassCounts.of(labelled_df)
    return labelled_df.withColumn(
        "fold", fold_column(labelled_df, keys, counts, folds, seed)
    )


def bounded_sample(
    labelled_df: DataFrame, counts: ClassCounts, size: int, seed: int = SEED
) -> DataFrame:
    """Sample about ``size`` of the distinct rows and add the sample weight ``stands_for``.

    The minority class is kept in full if it makes up at most half of the sample. Rows are sampled
    by a hash of their values, so a recomputed partition selects the same rows.
    """
    counts.require_both()
    minority = min(*counts, size // 2)
    targets = (
        (size - minority, minority)
        if counts.frauds <= counts.others
        else (minority, size - minority)
    )
    non_fraud_fraction, fraud_fraction = (
        min(n / total, 1.0) for n, total in zip(targets, counts)
    )
    fraction = F.when(F.col(LABEL) == 1, fraud_fraction).otherwise(non_fraud_fraction)
    uniform_hash = (
        F.shiftrightunsigned(
            F.xxhash64(F.lit(f"sample {seed}"), *labelled_df.columns), 11
        )
        / 2**53
    )
    return labelled_df.filter(uniform_hash < fraction).withColumn(
        SAMPLE_WEIGHT_COL, 1 / fraction
    )


def split_summary(rows: DataFrame, group_col: str = "split") -> DataFrame:
    """Return the row count, fraud count and fraud rate for each value of ``group_col``."""
    return rows.groupBy(group_col).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col(LABEL) == 1).alias("fraud_count"),
        F.avg(LABEL).alias("fraud_rate"),
    )
