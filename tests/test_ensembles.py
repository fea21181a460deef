from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from returnrisk.models import classifiers
from returnrisk.models.binning import BLOCK_ROWS, compute_bin_edges, binned_blocks
from returnrisk.models.bundle import load_bundle, save_bundle
from returnrisk.models.ensembles import fit_binned
from returnrisk.models.experiments import TrainingSet
from returnrisk.models.prepare import ClassCounts
from returnrisk.models.trees import Forest
from returnrisk.schemas import LABEL
from returnrisk.sources.store import Store
from returnrisk.sources.tables import as_source
from tests.support import SMALL_MODELS, assert_same_rows, to_pandas, pairwise_auc


def assert_fits_like_mllib(spark, estimator):
    """Assert the binned fit matches MLlib's.

    Features have fewer distinct values than bins, so both use the same candidate splits.
    """
    column_exprs = [
        f"double(pmod(hash(id, '{name}'), 12)) AS {name}"
        for name in ("a", "b", "c", "noise")
    ]
    df = spark.range(0, 4000, 1, 2).selectExpr(*column_exprs)
    df = df.selectExpr(
        "double(a * b + 3 * c + 9 * noise > 140) AS label", "a", "b", "c"
    )
    df = df.withColumn("weight", 1 + F.col("label") * 3.7)
    vectors_df = df.withColumn("features", array_to_vector(F.array("a", "b", "c")))
    actual = fit_binned(estimator.setWeightCol("weight"), df, 3)
    expected = estimator.fit(vectors_df)
    output_cols = ["a", "b", "c", vector_to_array("probability")[1]]
    assert_same_rows(
        *(
            model.transform(vectors_df).select(output_cols)
            for model in (actual, expected)
        )
    )
    assert np.allclose(
        actual.featureImportances.toArray(), expected.featureImportances.toArray()
    )
    assert actual.treeWeights == expected.treeWeights


def test_binned_forest_without_sampling_matches_mllib(spark):
    settings = {
        "numTrees": 2,
        "maxDepth": 4,
        "featureSubsetStrategy": "3",
        "bootstrap": False,
    }
    assert_fits_like_mllib(spark, RandomForestClassifier(**settings))


def test_binned_boosting_matches_mllib(spark, monkeypatch):
    monkeypatch.setattr("returnrisk.models.trees._CHECKPOINT_ROUNDS", 2)
    settings = {"maxIter": 4, "maxDepth": 4, "minWeightFractionPerNode": 0.03}
    assert_fits_like_mllib(spark, GBTClassifier(**settings))


def test_all_rows_are_binned_and_trees_use_distinct_bootstrap_samples(spark):
    df = spark.range(0, 180_000, 1, 2).selectExpr(
        "int(id % 9 = 0) AS label",
        "id / 7 AS many",
        "double(id % 5) AS few",
        "1D AS constant",
    )
    edges = compute_bin_edges(df, np.ones(2), 10)
    assert list(edges[1]) == [0.5, 1.5, 2.5, 3.5] and not len(edges[2])
    blocks = binned_blocks(df, edges, 3)
    bins = [block.bins for block in blocks.collect()]
    assert max(block_bins.shape[1] for block_bins in bins) <= BLOCK_ROWS
    assert np.hstack(bins).nbytes == 3 * 180_000
    assert np.bincount(np.hstack(bins)[0]) == pytest.approx([18_000] * 10, rel=0.01)
    forest = Forest(
        np.ones(2), 3, 10, depth=2, trees=8, offered=1, seed=42, bootstrap=True
    )
    trees = forest.fit(blocks)
    assert len({tuple(tree.sums[0]) for tree in trees}) == 8
    assert len({tree.feature[0] for tree in trees}) > 1
    for tree, single_partition_tree in zip(trees, forest.fit(blocks.coalesce(1))):
        assert tree.sums[0] == pytest.approx([160_000, 20_000], rel=0.04)
        assert np.array_equal(tree.sums, single_partition_tree.sums)


@pytest.mark.parametrize("kind", classifiers.TREE_KINDS)
def test_large_training_set_uses_binned_fit_and_model_round_trips(
    spark, learnable_tables, tmp_path, monkeypatch, kind
):
    monkeypatch.setattr(classifiers, "BINNED_FIT_ROWS", 100)
    monkeypatch.delattr("pyspark.ml.Estimator.fit")
    features_df = as_source(spark, learnable_tables).feature_rows()
    dataset = TrainingSet.of(
        features_df, ["row_id"], replace(SMALL_MODELS, boosted_trees=3)
    )
    model = dataset.fit(kind)
    predictions = to_pandas(model.classify(dataset.test))
    assert pairwise_auc(predictions[LABEL], predictions.fraud_probability) >= 0.85
    importances = model.ranked_importances()
    assert next(iter(importances)) == "num_true_ret" and importances["num_ret"] == 0
    save_bundle(model, Store(spark, tmp_path))
    assert_same_rows(
        load_bundle(Store(spark, tmp_path)).score(dataset.test),
        model.score(dataset.test),
    )


def test_very_large_fit_uses_all_rows_with_bounded_task_size(spark, monkeypatch):
    monkeypatch.setattr(classifiers, "fit_binned", mock_fit := Mock())
    counts = ClassCounts(24_000_000, 1_000_000)
    df = spark.range(counts.total).selectExpr(
        f"int(id % 25 = 0) AS {LABEL}", "id / 2 AS amount"
    )
    predictors = classifiers.Predictors({"amount": 0.0}, ("amount",))
    classifiers.fit_model(classifiers.FOREST, df, counts, predictors)
    _, train_df, num_tasks = mock_fit.call_args.args
    assert train_df.count() == counts.total and num_tasks >= 25
