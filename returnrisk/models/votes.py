"""Vectorised batch scoring for tree ensembles, matching MLlib's probabilities.

MLlib traverses every tree one row at a time, which has poor CPU cache locality for large trees.
"""

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from returnrisk.models.binning import BinnedBlock
from returnrisk.models.trees import NO_CUT, Tree, build_split_bitmaps

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def load_tree_nodes(spark: SparkSession, path: str) -> pa.Table:
    """Load the MLlib ensemble saved at ``path`` as an Arrow table with one row per node."""
    nodes_df = spark.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.*", "nodeData.split.*"
    )
    threshold = F.get("leftCategoriesOrThreshold", 0).alias("threshold")
    id_cols = ["treeID", "id", "leftChild", "rightChild"]
    return nodes_df.select(
        *id_cols, "featureIndex", threshold, "prediction", "impurityStats"
    ).toArrow()


def _order_nodes_by_level(
    nodes: pa.Table, bin_edges: Sequence[np.ndarray]
) -> tuple[Tree, pa.Table]:
    """Convert one tree's ``nodes``, sorted by ID, to a ``Tree`` and a level-ordered node table."""
    children = np.column_stack([nodes["leftChild"], nodes["rightChild"]])
    levels = [np.zeros(1, np.intp)]
    while (child_ids := children[levels[-1]]).max() >= 0:
        levels.append(child_ids[child_ids >= 0])
    nodes = nodes.take(np.concatenate(levels))
    feature = nodes["featureIndex"].to_numpy()
    threshold = nodes["threshold"].to_numpy()
    is_internal = feature >= 0
    cut = np.full(len(nodes), NO_CUT, np.int32)
    for feature_index, feature_edges in enumerate(bin_edges):
        cut[feature == feature_index] = feature_edges.searchsorted(
            threshold[feature == feature_index]
        )
    left = np.where(is_internal, 2 * is_internal.cumsum() - 1, np.arange(len(nodes)))
    unused_fields = dict.fromkeys(["gain", "sums", "frontier"], np.empty(0))
    return (
        Tree(
            feature.clip(0).astype(np.intp),
            cut,
            left,
            depth=len(levels) - 1,
            **unused_fields,
        ),
        nodes,
    )


def _compute_class_probabilities(nodes: pa.Table) -> np.ndarray:
    weights = (
        nodes["impurityStats"].combine_chunks().flatten().to_numpy().reshape(-1, 2)
    )
    totals = weights.sum(axis=1, keepdims=True)
    return weights / np.where(totals == 0, 1, totals)


def build_batch_scorer(
    nodes: pa.Table, num_features: int, tree_weights: Sequence[float] | None = None
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that maps a feature array to a fraud probability.

    Pass ``tree_weights`` only for boosted trees.
    """
    feature = nodes["featureIndex"].to_numpy()
    threshold = nodes["threshold"].to_numpy()
    bin_edges = [
        np.unique(threshold[feature == feature_index])
        for feature_index in range(num_features)
    ]
    num_bins = max(map(len, bin_edges)) + 1
    nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
    node_counts = np.bincount(nodes["treeID"])
    ensemble = []
    for tree_id, end in enumerate(node_counts.cumsum()):
        tree, tree_nodes = _order_nodes_by_level(
            nodes[end - node_counts[tree_id] : end], bin_edges
        )
        node_scores = (
            tree_nodes["prediction"].to_numpy() * tree_weights[tree_id]
            if tree_weights
            else _compute_class_probabilities(tree_nodes)
        )
        ensemble.append((tree, node_scores))

    def fraud_probability(batch: pa.Array) -> pa.Array:
        feature_values = batch.flatten().to_numpy().reshape(len(batch), num_features).T
        bins = np.array(
            list(map(np.searchsorted, bin_edges, feature_values)),
            np.min_scalar_type(num_bins - 1),
        )
        block = BinnedBlock((0, 0), np.zeros(len(batch), np.uint8), bins)
        rows = np.arange(len(batch))
        bitmaps = build_split_bitmaps(block, num_bins)
        raw_scores = 0.0
        for tree, node_scores in ensemble:
            raw_scores += node_scores.take(
                tree.router(num_bins)(block, bitmaps, rows), axis=0
            )
        if tree_weights:
            with np.errstate(over="ignore"):
                return pa.array(1 - 1 / (1 + np.exp(2 * raw_scores)))
        return pa.array(raw_scores[:, 1] / raw_scores.sum(axis=1))

    return F.arrow_udf(fraud_probability, "double")
