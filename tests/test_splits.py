import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from returnrisk.models.prepare import ClassCounts
from returnrisk.models.splits import (
    compute_fold_sizes,
    compute_holdout_sizes,
    stratified_folds,
    stratified_split,
)
from returnrisk.plans import preparation
from returnrisk.plans.training import incumbent_holdout_metrics
from returnrisk.schemas import LABEL, RETURN_KEY
from returnrisk.sources.tables import as_source
from tests.support import assert_same_rows, to_pandas, pairwise_auc, collect_rows, table

class_counts = st.builds(ClassCounts, st.integers(0, 10**13), st.integers(0, 10**13))


@settings(database=None)
@given(class_counts)
def test_holdout_sizes_are_exact_and_proportional(counts):
    holdout_counts = compute_holdout_sizes(counts)
    assert holdout_counts.total == (counts.total + 4) // 5
    for holdout_size, class_size in zip(holdout_counts, counts):
        assert 0 <= holdout_size <= class_size
        assert (
            2 * abs(holdout_size * counts.total - class_size * holdout_counts.total)
            <= counts.total
        )


@settings(database=None)
@given(class_counts, st.integers(2, 9))
def test_fold_sizes_differ_by_at_most_one_per_class_and_in_total(counts, n_folds):
    sizes = [(*size, size.total) for size in compute_fold_sizes(counts, n_folds)]
    for per_fold, total in zip(zip(*sizes), (*counts, counts.total)):
        assert sum(per_fold) == total and max(per_fold) - min(per_fold) <= 1


def class_counts_by(df, group_column):
    counts = to_pandas(df).groupby([group_column, LABEL]).size()
    return lambda group: ClassCounts(
        *[counts.get((group, label), 0) for label in (0, 1)]
    )


def test_split_and_fold_counts_match_computed_sizes(
    spark, sample_tables, both_group_sizes
):
    counts = ClassCounts.of(as_source(spark, sample_tables).model_data())
    get_split_counts = class_counts_by(
        preparation.stratified_holdout_split(spark, sample_tables), "split"
    )
    assert (
        get_split_counts("test")
        == compute_holdout_sizes(counts)
        == counts.without(get_split_counts("train"))
    )
    get_fold_counts = class_counts_by(
        preparation.stratified_folds(spark, sample_tables), "fold"
    )
    assert list(map(get_fold_counts, range(5))) == compute_fold_sizes(counts)


@pytest.mark.parametrize("labels", [[], [1], [0, 0, 0], [0, 0, 0, 0, 0, 0, 1, None, 2]])
def test_splits_handle_small_and_imbalanced_tables(spark, labels):
    df = table(
        spark, "model_data", [("A", i, 1, label) for i, label in enumerate(labels)]
    )
    counts = ClassCounts(labels.count(0), labels.count(1))
    assert class_counts_by(stratified_split(df), "split")(
        "test"
    ) == compute_holdout_sizes(counts)
    assert list(
        map(class_counts_by(stratified_folds(df), "fold"), range(5))
    ) == compute_fold_sizes(counts)


@pytest.mark.parametrize("assign", [stratified_split, stratified_folds])
def test_assignment_depends_on_seed_not_partitioning(spark, sample_tables, assign):
    df = as_source(spark, sample_tables).read("model_data", [*RETURN_KEY, LABEL])
    baseline = set(collect_rows(assign(df)))
    assert (
        set(collect_rows(assign(df.repartition(7).sortWithinPartitions("item_id"))))
        == baseline
    )
    assert set(collect_rows(assign(df, seed=43))) != baseline


def test_holdout_is_uncorrelated_with_inputs_and_matches_reports(spark, sample_tables):
    assignments = to_pandas(
        stratified_split(as_source(spark, sample_tables).model_data())
    )
    is_holdout = (assignments.split == "test").astype(float)
    for column in (*RETURN_KEY, "model_pred", "amount"):
        assert abs(is_holdout.corr(assignments[column].rank())) < 4 / math.sqrt(
            len(assignments)
        )
    summary = assignments.groupby("split")[LABEL].agg(["size", "sum", "mean"])
    assert_same_rows(
        preparation.holdout_split_summary(spark, sample_tables),
        list(summary.itertuples(name=None)),
    )
    test = assignments[assignments.split == "test"].dropna(subset="model_pred")
    metrics = incumbent_holdout_metrics(spark, sample_tables).first()
    assert metrics["row_count"] == len(test)
    assert metrics["tp"] == test[LABEL][test.model_pred >= 0.5].sum()
    assert metrics["roc_auc"] == pytest.approx(
        pairwise_auc(test[LABEL], test.model_pred)
    )
