from dataclasses import replace

import pytest
from pyspark.ml.functions import vector_to_array

from returnrisk.models import classifiers
from returnrisk.models.bundle import load_bundle, save_bundle
from returnrisk.models.experiments import TrainingSet
from returnrisk.schemas import FEATURES
from returnrisk.session import create_local_df
from returnrisk.sources.store import Store
from returnrisk.sources.tables import as_source
from tests.support import SMALL_MODELS


@pytest.mark.parametrize(("kind", "tolerance"), [("forest", 0), ("boosted", 1e-14)])
def test_vectorized_scoring_of_large_trees_matches_mllib(
    spark, learnable_tables, tmp_path, monkeypatch, capsys, kind, tolerance
):
    monkeypatch.setattr(classifiers, "BINNED_FIT_ROWS", 100)
    features_df = as_source(spark, learnable_tables).feature_rows()
    fitted_model = TrainingSet.of(
        features_df, ["row_id"], replace(SMALL_MODELS, forest_depth=10)
    ).fit(kind)
    save_bundle(fitted_model, Store(spark, tmp_path))
    thresholds = set(fitted_model.classifier.nodes["threshold"].to_pylist())
    edge_values = [None, float("nan"), float("inf"), -float("inf"), *thresholds]
    edge_rows = [[value] * len(FEATURES) for value in edge_values]
    features_df = features_df[FEATURES].union(
        create_local_df(spark, edge_rows, dict.fromkeys(FEATURES, "double"))
    )
    for model in (fitted_model, load_bundle(Store(spark, tmp_path))):
        scored_df = model.with_probability(features_df, "found")
        scored_df.explain()
        assert "ArrowEvalPython" in capsys.readouterr().out
        comparison_df = model.classifier.transform(
            scored_df.withColumn("_vector", model.predictors.vector)
        )
        probability_pairs = comparison_df.select(
            "found", vector_to_array("_chances")[1]
        ).collect()
        assert all(
            abs(actual - expected) <= tolerance
            for actual, expected in probability_pairs
        )
