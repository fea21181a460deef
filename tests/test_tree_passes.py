from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD

from returnrisk.models import classifiers, trees
from returnrisk.models.binning import BinnedBlock

FOREST = trees.Forest(
    np.ones(2), 4, 16, depth=11, trees=2, offered=2, seed=1, bootstrap=True
)


@pytest.fixture(scope="module")
def blocks() -> list[BinnedBlock]:
    """Return random binned blocks, with fraud limited to some bin ranges so leaf depths vary."""
    rng, binned_blocks = np.random.default_rng(3), []
    for block_index, size in enumerate([3001, 1, 2500]):
        bins = rng.integers(0, 16, (4, size), np.uint8)
        labels = (bins[0] > 3) & (rng.random(size) < bins[1] / 20)
        binned_blocks.append(
            BinnedBlock((0, block_index), labels.astype(np.uint8), bins)
        )
    return binned_blocks


@pytest.fixture(scope="module")
def grown(spark, blocks) -> list[trees.Tree]:
    return FOREST.fit(spark.sparkContext.parallelize(blocks, 1))


def test_bitmaps_route_every_row_to_its_leaf(blocks, grown):
    for tree in grown:
        assert tree.depth == FOREST.depth
        for block in blocks:
            bitmaps = np.packbits(
                [
                    feature > threshold
                    for feature in block.bins
                    for threshold in range(16)
                ],
                axis=1,
            )
            row_indices = np.arange(0, len(block.labels), 2)
            assert np.array_equal(
                tree.router(16)(block, bitmaps, row_indices),
                tree.nodes_of(block)[row_indices],
            )


def test_forest_is_unchanged_by_low_bitmap_memory_limit(
    spark, blocks, grown, monkeypatch
):
    monkeypatch.setattr(trees, "_TASK_BITMAP_BYTES", 1)
    shallow_trees = replace(FOREST, depth=3).fit(
        spark.sparkContext.parallelize(blocks, 1)
    )
    for tree, expected in zip(shallow_trees, grown, strict=True):
        assert tree.depth == 3 and np.array_equal(
            tree.sums, expected.sums[: len(tree.sums)]
        )


def test_boosting_pass_uses_few_tasks_of_bounded_size(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        classifiers._choose_task_count(spark, classifiers.BOOSTED, 3_000_000 * cores, 1)
        == cores
    )
    assert (
        classifiers._choose_task_count(
            spark, classifiers.BOOSTED, 40_000_000 * cores, 1
        )
        == 10 * cores
    )


def test_small_boosting_pass_uses_single_task(spark):
    assert classifiers._choose_task_count(spark, classifiers.BOOSTED, 400_000, 1) == 1


@pytest.mark.parametrize("bins", [1, 2, 10, 64, 256, 300])
def test_bitmaps_mark_rows_above_each_split_threshold(bins):
    binned_features = np.random.default_rng(bins).integers(
        0, bins, (3, 1001), np.min_scalar_type(bins - 1)
    )
    expected = np.packbits(
        [
            feature > threshold
            for feature in binned_features
            for threshold in range(bins)
        ],
        axis=1,
    )
    actual = trees.build_split_bitmaps(
        BinnedBlock((0, 0), np.zeros(1001, np.uint8), binned_features), bins
    )
    assert np.array_equal(actual, expected)


@pytest.mark.parametrize("depth", [0, 1, 6, 9])
def test_finds_rows_in_selected_leaves(blocks, grown, depth):
    tree = grown[0].cut_back(depth)
    leaves = tree.frontier[::3]
    for block in blocks:
        leaf_by_row = tree.router(16)(
            block, trees.build_split_bitmaps(block, 16), np.arange(len(block.labels))
        )
        row_indices, leaf_indices = tree.rows_in(block, leaves)
        assert np.array_equal(row_indices, np.flatnonzero(np.isin(leaf_by_row, leaves)))
        assert np.array_equal(leaves[leaf_indices], leaf_by_row[row_indices])


def test_boosting_computes_root_row_counts_once(spark, blocks):
    histogram_depths = []

    class BoostingSpy(trees.Boosting):
        def _histogram(self, scored, tree, nodes):
            histogram_depths.append(tree.depth)
            return super()._histogram(scored, tree, nodes)

    boosting = BoostingSpy(
        np.ones(2), 4, 16, depth=2, rounds=3, learning_rate=0.1, leaf_share=0.01
    )
    fitted_trees = boosting.fit(spark.sparkContext.parallelize(blocks, 1))
    assert histogram_depths == [0, 1, 1, 1]
    assert [tree.sums[0, :2].sum() for tree in fitted_trees] == [5502] * 3


def test_boosting_persists_margins_periodically_without_changing_trees(
    spark, blocks, monkeypatch
):
    persist_calls, original_persist = [], RDD.persist
    monkeypatch.setattr(
        RDD, "persist", lambda *args: persist_calls.append(1) or original_persist(*args)
    )
    boosting = trees.Boosting(
        np.ones(2), 4, 16, 3, rounds=10, learning_rate=0.1, leaf_share=0.01
    )
    blocks_rdd = spark.sparkContext.parallelize(blocks * 20, 2)
    fitted_trees = boosting.fit(blocks_rdd)
    assert len(persist_calls) == 2
    monkeypatch.setattr(trees, "_STORE_ROUNDS", 1)
    for tree, expected in zip(fitted_trees, boosting.fit(blocks_rdd), strict=True):
        assert np.array_equal(tree.cut, expected.cut) and np.array_equal(
            tree.sums, expected.sums
        )
