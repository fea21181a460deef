from dataclasses import replace
from unittest.mock import Mock

from returnrisk.models import classifiers, ensembles
from returnrisk.models.experiments import TrainingSet, tune_depth
from returnrisk.sources.tables import as_source
from tests.support import SMALL_MODELS


def binned_training_set(spark, tables, monkeypatch) -> TrainingSet:
    monkeypatch.setattr(classifiers, "BINNED_FIT_ROWS", 100)
    settings = replace(SMALL_MODELS, forest_trees=3, folds=2)
    return TrainingSet.of(as_source(spark, tables).feature_rows(), ["row_id"], settings)


def test_multi_depth_fit_matches_separately_fitted_forests(
    spark, learnable_tables, monkeypatch
):
    dataset = binned_training_set(spark, learnable_tables, monkeypatch)
    fit_args = (
        dataset.train,
        dataset.train_counts,
        dataset.predictors,
        dataset.settings,
    )
    for depth, joint_model in classifiers.fit_forests([0, 5, 3], *fit_args).items():
        separate_model = replace(
            dataset, settings=replace(dataset.settings, forest_depth=depth)
        ).fit("forest")
        actual, expected = (
            model.classifier.toDebugString.splitlines()
            for model in (joint_model, separate_model)
        )
        assert (
            actual[1:] == expected[1:]
            and joint_model.importances() == separate_model.importances()
        )
        assert joint_model.classifier.getMaxDepth() == depth


def test_tuning_fits_one_forest_per_fold_and_refits_best_depth(
    spark, learnable_tables, monkeypatch
):
    dataset = binned_training_set(spark, learnable_tables, monkeypatch)
    monkeypatch.setattr(
        ensembles, "binned_blocks", binning_spy := Mock(wraps=ensembles.binned_blocks)
    )
    _, report_df = tune_depth(dataset, ["row_id"], [1, 3])
    assert binning_spy.call_count == 3
    assert report_df.filter("roc_auc IS NOT NULL").count() == 4
