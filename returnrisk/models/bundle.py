"""Save and load fitted models and their scoring metadata on shared storage.

A bundle is a directory of numbered versions. Each contains the MLlib ``classifier`` and a JSON
``manifest`` of input names, predictor names, medians and feature rules. The manifest is written
last as a commit marker, and the latest committed version is the active model. An interrupted save
therefore leaves the previous model active, and a save never modifies a version that may be in use.
"""

import json
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame

from returnrisk.errors import SourceError
from returnrisk.models.classifiers import (
    BOOSTED,
    FOREST,
    LOGISTIC,
    FraudModel,
    Predictors,
)
from returnrisk.models.prepare import ClassCounts, Scale
from returnrisk.models.votes import load_tree_nodes
from returnrisk.operators.features import FeatureRules
from returnrisk.session import create_local_df
from returnrisk.sources.files import SharedPath
from returnrisk.sources.store import Store, replacing_writer

# The name of the production model. Jobs that fit a model for their own use choose another name.
DEFAULT_BUNDLE_NAME = "fraud_model"

_VERSION_PREFIX = "version-"
_CLASSIFIERS = {
    LOGISTIC: LogisticRegressionModel,
    FOREST: RandomForestClassificationModel,
    BOOSTED: GBTClassificationModel,
}


def _find_latest_version(store: Store, name: str) -> SharedPath | None:
    """Find the latest committed version, falling back to a legacy unversioned bundle in the root."""
    root = store.path(name)
    version_dirs = [
        root / f"{_VERSION_PREFIX}{version}"
        for version in reversed(root.numbers(_VERSION_PREFIX))
    ]
    return next(
        (path for path in [*version_dirs, root] if (path / "manifest").is_committed()),
        None,
    )


def _manifest(store: Store, name: str) -> tuple[SharedPath, dict]:
    if (version_dir := _find_latest_version(store, name)) is None:
        raise SourceError(
            f"No saved model at {store.path(name)}; train and save one first"
        )
    return version_dir, json.loads(
        store.spark.read.text(str(version_dir / "manifest")).first()["value"]
    )


def has_bundle(store: Store, name: str = DEFAULT_BUNDLE_NAME) -> bool:
    return _find_latest_version(store, name) is not None


def save_bundle(
    model: FraudModel,
    store: Store,
    name: str = DEFAULT_BUNDLE_NAME,
    feature_rules: Mapping | None = None,
) -> None:
    """Save ``model`` as a new version of the named bundle, superseding any earlier version."""
    root = store.path(name)
    predictors = model.predictors
    version_dir = (
        root / f"{_VERSION_PREFIX}{max(root.numbers(_VERSION_PREFIX), default=0) + 1}"
    )
    model.classifier.save(str(version_dir / "classifier"))
    manifest = {
        "kind": model.kind,
        "classifier_id": model.classifier.uid,
        "inputs": predictors.inputs,
        "predictors": list(predictors.names),
        "medians": dict(predictors.medians),
        "scaling": predictors.scaling,
        "train_counts": model.train_counts,
        "feature_rules": feature_rules,
    }
    manifest_df = create_local_df(
        store.spark, [[json.dumps(manifest)]], {"value": "string"}
    )
    replacing_writer(manifest_df).text(str(version_dir / "manifest"))


def load_bundle(store: Store, name: str = DEFAULT_BUNDLE_NAME) -> FraudModel:
    """Load the model from the latest committed version of the named bundle."""
    version_dir, manifest = _manifest(store, name)
    partial_save_error = SourceError(
        f"The model at {version_dir} was only partly saved; save it again"
    )
    try:
        classifier = _CLASSIFIERS[manifest["kind"]].load(
            str(version_dir / "classifier")
        )
    except AnalysisException as error:
        raise partial_save_error from error
    if classifier.uid != manifest["classifier_id"]:
        raise partial_save_error
    scaling = {
        column: Scale(*scale) for column, scale in (manifest["scaling"] or {}).items()
    }
    predictors = Predictors(
        manifest["medians"], tuple(manifest["predictors"]), scaling or None
    )
    counts = manifest.get("train_counts") and ClassCounts(*manifest["train_counts"])
    rules = manifest.get("feature_rules")
    model = FraudModel(manifest["kind"], classifier, predictors, counts, rules)
    if model.has_large_trees:
        classifier.nodes = load_tree_nodes(store.spark, str(version_dir / "classifier"))
    return model


def get_feature_rules(model: FraudModel) -> tuple[FeatureRules, float | None]:
    """Return the rules and high-value threshold used to build a loaded model's features."""
    if model.feature_rules is None:
        raise SourceError(
            "The model was saved without its feature rules; build the features and save it again"
        )
    rules = dict(model.feature_rules)
    high_value_threshold = rules.pop("high_value_cut")
    return FeatureRules(**rules), high_value_threshold


def describe_bundle(store: Store, name: str = DEFAULT_BUNDLE_NAME) -> DataFrame:
    """Return one row per predictor with its imputation value, reading only the manifest."""
    _, manifest = _manifest(store, name)
    rules_json = manifest.get("feature_rules") and json.dumps(manifest["feature_rules"])
    rows = [
        (
            manifest["kind"],
            manifest["classifier_id"],
            feature,
            manifest["medians"][feature],
            rules_json,
        )
        for feature in manifest["predictors"]
    ]
    string_fields = dict.fromkeys(["model", "model_id", "feature"], "string")
    return create_local_df(
        store.spark, rows, {**string_fields, "fill_value": "double", "rules": "string"}
    )
