"""Encode training rows as distributed blocks of bin indices, using one byte per predictor."""

import math
import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Small enough for one block's arrays to fit in a CPU core's cache.
BLOCK_ROWS = 65_536
_SUMMARY_POINTS = 4096


class BinnedBlock(NamedTuple):
    """A block of binned rows with a unique ``key``. ``bins`` has shape (predictors, rows)."""

    key: tuple[int, int]
    labels: np.ndarray
    bins: np.ndarray


def _pack_rows(rows: DataFrame) -> DataFrame:
    """Pack each row into an array, which Spark sends to Python much faster than many columns."""
    return rows.select(F.array(*rows.columns).cast("array<double>").alias("cells"))


def _unpack_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a batch into labels and a value matrix of shape (predictors, rows)."""
    matrix = batch["cells"].flatten().to_numpy().reshape(len(batch), -1).T
    return matrix[0].astype(np.intp), np.ascontiguousarray(matrix[1:])


def _build_quantile_summary(
    values: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted summary points, each with the weight accumulated since the previous point."""
    unique_values, inverse_indices = np.unique(values, return_inverse=True)
    cum_weights = np.bincount(inverse_indices, weights).cumsum()
    if len(unique_values) > _SUMMARY_POINTS:
        summary_indices = np.unique(
            cum_weights.searchsorted(np.linspace(0, cum_weights[-1], _SUMMARY_POINTS))
        )
        unique_values = unique_values[summary_indices]
        cum_weights = cum_weights[summary_indices]
    return unique_values, np.diff(cum_weights, prepend=0)


def _equal_weight_edges(
    values: np.ndarray, weights: np.ndarray, num_bins: int
) -> list[float]:
    """Choose midpoint edges that give each bin a roughly equal share of the remaining weight."""
    edges = []
    while num_bins > 1 and len(values) > 1:
        deviations = np.abs(weights[:-1].cumsum() - weights.sum() / num_bins)
        bin_size = 1 if len(values) <= num_bins else deviations.argmin() + 1
        edges.append(values[bin_size - 1] / 2 + values[bin_size] / 2)
        values = values[bin_size:]
        weights = weights[bin_size:]
        num_bins = num_bins - 1
    return edges


def compute_bin_edges(
    rows: DataFrame, class_weights: np.ndarray, num_bins: int
) -> list[np.ndarray]:
    """Compute weighted quantile bin edges for each predictor over all ``rows``.

    The first column must be a 0/1 label, followed by the predictors.
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = {}
        for batch in filter(len, batches):
            labels, predictors = _unpack_batch(batch)
            for feature, new_values in enumerate(predictors):
                if not np.isfinite(new_values).all():
                    raise ValueError("Predictors must not be NaN or infinite")
                old_values, weights = summaries.get(feature, ([], []))
                summaries[feature] = _build_quantile_summary(
                    np.r_[old_values, new_values], np.r_[weights, class_weights[labels]]
                )
        for feature, (values, weights) in summaries.items():
            columns = [np.full(len(values), feature), values, weights]
            yield pa.record_batch(columns, names=["feature", "value", "weight"])

    def merge_summaries(points: pa.Table) -> pa.Table:
        points = points.sort_by("weight")
        summary = _build_quantile_summary(
            points["value"].to_numpy(), points["weight"].to_numpy()
        )
        return pa.table({"feature": points["feature"][:1]}).append_column(
            "edges",
            pa.array([_equal_weight_edges(*summary, num_bins)], pa.list_(pa.float64())),
        )

    summaries_df = _pack_rows(rows).mapInArrow(
        summarise_partition, "feature long, value double, weight double"
    )
    edges_df = summaries_df.groupBy("feature").applyInArrow(
        merge_summaries, "feature long, edges array<double>"
    )
    return [np.array(edges) for _, edges in sorted(edges_df.collect())]


def partition_blocks_by_key(blocks: RDD, tasks: int) -> RDD:
    """Repartition blocks deterministically by key, regardless of their current partitioning."""
    return blocks.keyBy(lambda block: sum(block.key)).partitionBy(tasks, int).values()


def binned_blocks(rows: DataFrame, edges: Sequence[np.ndarray], tasks: int) -> RDD:
    """Bin ``rows`` into blocks in ``tasks`` partitions. A value on an edge gets the lower bin."""
    bin_dtype = np.min_scalar_type(max(map(len, edges)))

    def bin_batch(batch: pa.RecordBatch) -> np.ndarray:
        labels, predictors = _unpack_batch(batch)
        return np.array([labels, *map(np.searchsorted, edges, predictors)], bin_dtype)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if binned_batches := [bin_batch(batch) for batch in filter(len, batches)]:
            matrix = np.hstack(binned_batches)
            partition_id = TaskContext.get().partitionId()
            blocks = np.array_split(
                matrix, math.ceil(matrix.shape[1] / BLOCK_ROWS), axis=1
            )
            for block_index, block in enumerate(blocks):
                columns = [[partition_id], [block_index], [block.tobytes()]]
                yield pa.record_batch(columns, names=["part", "number", "cells"])

    def decode_block(row: Row) -> BinnedBlock:
        matrix = np.frombuffer(row.cells, bin_dtype).reshape(len(edges) + 1, -1)
        return BinnedBlock((row.part, row.number), matrix[0], matrix[1:])

    encoded_df = _pack_rows(rows).mapInArrow(
        encode_partition, "part long, number long, cells binary"
    )
    return partition_blocks_by_key(encoded_df.rdd.map(decode_block), tasks)
