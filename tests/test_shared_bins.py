from dataclasses import replace
from unittest.mock import Mock

import pytest

from returnrisk.models import classifiers, ensembles
from returnrisk.models.experiments import TrainingSet, compare_models
from returnrisk.sources.tables import as_source
from tests.support import SMALL_MODELS, assert_same_rows

FEW_TREES = replace(
    SMALL_MODELS, forest_trees=3, forest_depth=3, boosted_trees=2, folds=2
)


@pytest.fixture
def binnings(monkeypatch) -> Mock:
    monkeypatch.setattr(classifiers, "BINNED_FIT_ROWS", 100)
    monkeypatch.setattr(ensembles, "binned_blocks", Mock(wraps=ensembles.binned_blocks))
    return ensembles.binned_blocks


@pytest.fixture(scope="module")
def data(spark, learnable_tables) -> TrainingSet:
    df = (
        as_source(spark, learnable_tables)
        .feature_rows()
        .selectExpr("*", "0.5D AS model_pred")
    )
    return TrainingSet.of(df, ["row_id"], FEW_TREES, folds=True)


def test_compare_models_bins_each_training_set_once(data, binnings):
    cv_df = compare_models(data)["cross_validation"]
    assert binnings.call_count == 1 + FEW_TREES.folds
    assert (
        cv_df.filter("roc_auc IS NOT NULL").count()
        == len(classifiers.MODEL_KINDS) * FEW_TREES.folds
    )


def test_shared_bin_models_match_independently_fitted_models(data, binnings):
    for kind, shared_bin_model in zip(
        classifiers.TREE_KINDS, data.fit_trees(), strict=True
    ):
        standalone_model = data.fit(kind)
        assert shared_bin_model.kind == kind
        assert shared_bin_model.importances() == pytest.approx(
            standalone_model.importances()
        )
        assert_same_rows(
            shared_bin_model.score(data.test), standalone_model.score(data.test)
        )
