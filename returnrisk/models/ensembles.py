"""Fitting MLlib's tree ensembles from binned blocks, which suits large tables.

The result is an ordinary MLlib model, so it is saved and explained like any other. It keeps the
table of its ``nodes``, from which ``returnrisk.models.votes`` scores rows in batches.
"""

import json
import time
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.models.binning import (
    compute_bin_edges,
    binned_blocks,
    partition_blocks_by_key,
)
from returnrisk.models.trees import BLOCK_STORAGE, Boosting, Forest, Tree
from returnrisk.scratch import scratch_path, scratch_scope, get_checkpoint_folder
from returnrisk.session import run_concurrently, create_local_df

Ensemble = RandomForestClassifier | GBTClassifier
EnsembleModel = RandomForestClassificationModel | GBTClassificationModel


def _build_node_table(
    tree: Tree,
    edges: Sequence[np.ndarray],
    prediction: np.ndarray,
    **figures: np.ndarray,
) -> pa.Table:
    """A row per node. As in MLlib, sibling leaves that predict the same are merged."""
    inner = tree.left != np.arange(len(tree.left))
    left = tree.left
    right = tree.left + inner
    kept = np.full(len(inner), True)
    for _ in range(tree.depth):
        merged = (
            inner
            & ~inner[left]
            & ~inner[right]
            & (prediction[left] == prediction[right])
        )
        inner[merged] = kept[left[merged]] = kept[right[merged]] = False
    ids = kept.cumsum(dtype=np.int32) - 1
    thresholds = np.zeros(len(inner))
    thresholds[inner] = [
        edges[one][cut] for one, cut in zip(tree.feature[inner], tree.cut[inner])
    ]
    columns = {
        "id": ids,
        "prediction": prediction,
        "rawCount": tree.sums[:, :2].sum(axis=1).astype(np.int64),
        "leftChild": np.where(inner, ids[left], -1),
        "rightChild": np.where(inner, ids[right], -1),
        "featureIndex": np.where(inner, tree.feature, -1).astype(np.int32),
        "threshold": thresholds,
    }
    return pa.table(columns | figures).filter(kept)


def _forest_nodes(forest: Forest, tree: Tree, edges: Sequence[np.ndarray]) -> pa.Table:
    """The Gini impurity of two classes is twice the variance of the label."""
    weights = tree.sums * forest.class_weights
    share = weights[:, 1] / weights.sum(axis=1)
    figures = {"impurity": 2 * share * (1 - share), "impurityStats": list(weights)}
    return _build_node_table(
        tree, edges, weights.argmax(axis=1).astype(float), gain=2 * tree.gain, **figures
    )


def _boosted_nodes(
    boosting: Boosting, tree: Tree, edges: Sequence[np.ndarray]
) -> pa.Table:
    """Sums of squares enter neither scores nor importances, and are left unknown."""
    unknown = np.full(len(tree.left), np.nan)
    sums = np.column_stack(
        [tree.sums[:, :2] @ boosting.class_weights, tree.sums[:, 2], unknown]
    )
    figures = {"impurity": unknown, "impurityStats": list(sums)}
    return _build_node_table(
        tree, edges, boosting.predictions(tree), gain=tree.gain, **figures
    )


def _to_mllib_model(
    spark: SparkSession,
    estimator: Ensemble,
    trees: Sequence[pa.Table],
    weights: Sequence[float],
    features: int,
) -> EnsembleModel:
    """Store the trees as a saved MLlib model with the estimator's parameters, and load that."""
    if isinstance(estimator, GBTClassifier):
        model, member = GBTClassificationModel, "regression.DecisionTreeRegressionModel"
    else:
        model = RandomForestClassificationModel
        member = "classification.DecisionTreeClassificationModel"

    def metadata(name: str, uid: str, parameters: dict, **sizes: int) -> str:
        origin = {
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": uid,
        }
        maps = {"paramMap": parameters, "defaultParamMap": {}}
        return json.dumps(
            {"class": f"org.apache.spark.ml.{name}", **origin, **maps, **sizes}
        )

    parameters = {key.name: value for key, value in estimator.extractParamMap().items()}
    sizes = {"numFeatures": features, "numClasses": 2, "numTrees": len(trees)}
    whole = metadata(
        f"classification.{model.__name__}", estimator.uid, parameters, **sizes
    )
    members = [
        (number, metadata(member, f"{estimator.uid}_{number}", {}), weight)
        for number, weight in enumerate(weights)
    ]
    numbers = np.arange(len(trees), dtype=np.int32).repeat(
        [len(tree) for tree in trees]
    )
    nodes = pa.concat_tables(trees).append_column("treeID", [numbers])
    node = """struct(
        id, prediction, impurity, impurityStats, rawCount, if(leftChild < 0, -1D, gain) AS gain,
        leftChild, rightChild,
        struct(
            featureIndex,
            if(leftChild < 0, array(), array(threshold)) AS leftCategoriesOrThreshold,
            -1 AS numCategories
        ) AS split
    ) AS nodeData"""
    with scratch_scope(spark):
        path = scratch_path(spark, "model")
        create_local_df(spark, [[whole]], {"value": "string"}).write.text(
            f"{path}/metadata"
        )
        columns = {"treeID": "int", "metadata": "string", "weights": "double"}
        create_local_df(spark, members, columns).coalesce(1).write.parquet(
            f"{path}/treesMetadata"
        )
        spark.createDataFrame(nodes).selectExpr("treeID", node).write.parquet(
            f"{path}/data"
        )
        loaded = model.load(path)
    loaded.nodes = nodes
    return loaded


def _class_weights(instances: DataFrame) -> np.ndarray:
    by_class = dict(instances.groupBy("label").agg(F.max("weight")).collect())
    return np.array([by_class[0], by_class[1]])


def _bin_instances(
    instances: DataFrame, class_weights: np.ndarray, bins: int, tasks: int
) -> tuple[list[np.ndarray], RDD]:
    rows = instances.select(
        F.col("label").cast("int"), *instances.drop("label", "weight").columns
    )
    edges = compute_bin_edges(rows, class_weights, bins)
    return edges, binned_blocks(rows, edges, tasks)


def _grow_trees(
    spark: SparkSession,
    estimator: Ensemble,
    class_weights: np.ndarray,
    edges: Sequence[np.ndarray],
    blocks: RDD,
) -> Callable[[Ensemble], EnsembleModel]:
    """Grow the trees. The result makes a model of them, down to a given estimator's depth."""
    get_checkpoint_folder(spark)
    shape = (
        class_weights,
        len(edges),
        max(map(len, edges)) + 1,
        estimator.getMaxDepth(),
    )
    if isinstance(estimator, GBTClassifier):
        leaf_share = estimator.getMinWeightFractionPerNode()
        method = Boosting(
            *shape, estimator.getMaxIter(), estimator.getStepSize(), leaf_share
        )
        nodes_of, weights = _boosted_nodes, method.tree_weights
    else:
        count = estimator.getNumTrees()
        offered = int(estimator.getFeatureSubsetStrategy())
        method = Forest(
            *shape, count, offered, estimator.getSeed(), estimator.getBootstrap()
        )
        nodes_of, weights = _forest_nodes, [1.0] * count
    blocks.persist(BLOCK_STORAGE)
    try:
        trees = method.fit(blocks)
    finally:
        blocks.unpersist()

    def model(wanted: Ensemble) -> EnsembleModel:
        nodes = [
            nodes_of(method, tree.cut_back(wanted.getMaxDepth()), edges)
            for tree in trees
        ]
        return _to_mllib_model(spark, wanted, nodes, weights, len(edges))

    return model


def _bin_training_data(
    estimator: Ensemble, instances: DataFrame, tasks: int
) -> Callable[[Ensemble], EnsembleModel]:
    weights = _class_weights(instances)
    edges, blocks = _bin_instances(instances, weights, estimator.getMaxBins(), tasks)
    return _grow_trees(instances.sparkSession, estimator, weights, edges, blocks)


def fit_binned(estimator: Ensemble, instances: DataFrame, tasks: int) -> EnsembleModel:
    """Fit on all ``instances``: a 0/1 ``label``, its class's ``weight``, and the predictors."""
    return _bin_training_data(estimator, instances, tasks)(estimator)


def fit_with_shared_bins(
    fits: Sequence[tuple[Ensemble, DataFrame, int]],
) -> list[EnsembleModel]:
    """What ``fit_binned`` gives for each of the ``fits``, with the rows binned only once.

    They must have the same rows and number of bins, and weights that differ only by a factor.
    """
    first, instances, first_tasks = fits[0]
    spark = instances.sparkSession
    weights = run_concurrently(
        spark, [partial(_class_weights, own) for _, own, _ in fits]
    )
    edges, blocks = _bin_instances(
        instances, weights[0], first.getMaxBins(), first_tasks
    )

    def fitted(
        estimator: Ensemble, class_weights: np.ndarray, own: RDD
    ) -> EnsembleModel:
        return _grow_trees(spark, estimator, class_weights, edges, own)(estimator)

    growths = [
        partial(
            fitted, estimator, class_weights, partition_blocks_by_key(blocks, tasks)
        )
        for (estimator, _, tasks), class_weights in zip(fits, weights)
    ]
    return run_concurrently(spark, growths)


def fit_binned_forests(
    estimators: Sequence[RandomForestClassifier], instances: DataFrame, tasks: int
) -> list[RandomForestClassificationModel]:
    """What ``fit_binned`` gives for each of some forests that differ only in their depth.

    No draw or split depends on the levels below it, so all are tops of the deepest forest.
    """
    deepest = max(estimators, key=RandomForestClassifier.getMaxDepth)
    return list(map(_bin_training_data(deepest, instances, tasks), estimators))
