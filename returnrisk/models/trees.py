"""Histogram-based random forests and gradient-boosted trees for large, pre-binned datasets.

Each tree level is one Spark job: tasks build histograms by node, feature and bin, and splits are
chosen from the merged histograms. Bootstrap samples and node assignments are recomputed on every
pass, so memory per row stays at a few bytes regardless of the number of trees.
"""

import gc
import math
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle

from returnrisk.models.binning import BLOCK_ROWS, BinnedBlock

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# PySpark's usual storage levels compress data, forcing every pass to decompress all blocks.
BLOCK_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER

_CHECKPOINT_ROUNDS = 20
# Persisting all blocks with updated margins costs more than re-evaluating a few trees per pass.
_STORE_ROUNDS = 4
# Above this many tasks, histograms are merged with treeReduce.
_DIRECT_SUM_TASKS = 64
# Near the root, comparing whole columns at every node is faster than per-row traversal.
_COMPARED_LEVELS = 6
# Trees share those comparisons as bitmaps. A row's path through this many levels fits in a byte.
_BITMAP_LEVELS = 7
_TASK_BITMAP_BYTES = 160 << 20
# Up to this size, building a new histogram per block is faster than updating one row by row.
_SMALL_HISTOGRAM_CELLS = 20_000
# Far more objects than a pass allocates, and far fewer than imported libraries hold.
_GC_FREEZE_THRESHOLD = 20_000
NO_CUT = np.iinfo(np.int32).max


def _at(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` for valid indices. Skipping bounds checks halves the runtime."""
    return values.take(indices, mode="wrap")


def _freeze_library_objects() -> None:
    """Exclude long-lived objects from the per-task GC, which can take longer than a short pass."""
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def build_split_bitmaps(block: BinnedBlock, num_bins: int) -> np.ndarray:
    """Build one bitmap per feature and threshold, marking rows whose bin exceeds the threshold.

    Bins are compared with all thresholds at once, bit by bit from the least significant.
    """
    num_bits = (num_bins - 1).bit_length()
    bitmaps = np.zeros(
        (len(block.bins), 1 << num_bits, math.ceil(len(block.labels) / 8)), np.uint8
    )
    for feature_bins, feature_bitmaps in zip(block.bins, bitmaps):
        for bit in range(num_bits):
            bit_value = 1 << bit
            is_set = np.packbits(feature_bins & bit_value != 0)
            np.bitwise_and(
                feature_bitmaps[:bit_value],
                is_set,
                out=feature_bitmaps[bit_value : 2 * bit_value],
            )
            feature_bitmaps[:bit_value] |= is_set
    return bitmaps[:, :num_bins].reshape(len(bitmaps) * num_bins, -1)


@dataclass(frozen=True)
class Tree:
    """A binary decision tree stored as node arrays in level order.

    Rows with a bin above ``cut`` go to the right child, ``left + 1``. A leaf's ``left`` points to
    itself. Each node's ``sums`` start with its non-fraud and fraud counts. ``frontier`` holds the
    nodes at ``depth``, which may still be split.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    gain: np.ndarray
    sums: np.ndarray
    frontier: np.ndarray
    depth: int

    @classmethod
    def root(cls, sums: np.ndarray) -> "Tree":
        zeros = np.zeros(1, np.intp)
        return cls(
            zeros,
            np.full(1, NO_CUT, np.int32),
            zeros,
            np.zeros(1),
            sums[None],
            zeros,
            0,
        )

    def _marks_below(
        self,
        block: BinnedBlock,
        node_codes: np.ndarray,
        node: int = 0,
        levels: int = _COMPARED_LEVELS,
    ) -> np.ndarray | np.uint8:
        if not levels or (left := int(self.left[node])) == node:
            return np.uint8(node_codes[node])
        left_codes = self._marks_below(block, node_codes, left, levels - 1)
        right_codes = self._marks_below(block, node_codes, left + 1, levels - 1)
        if left_codes.ndim == right_codes.ndim == 0 and left_codes == right_codes:
            return left_codes
        row_codes = (block.bins[self.feature[node]] > int(self.cut[node])).view(
            np.uint8
        )
        row_codes *= np.subtract(right_codes, left_codes)
        row_codes += left_codes
        return row_codes

    def _followed(
        self, block: BinnedBlock, rows: np.ndarray, node_ids: np.ndarray, level: int
    ) -> np.ndarray:
        """Return the leaf IDs of ``rows``, resuming traversal from ``node_ids`` at ``level``."""
        flat_bins = block.bins.ravel()
        feature_offsets = self.feature * len(block.labels)
        for _ in range(level, self.depth):
            indices = _at(feature_offsets, node_ids)
            indices += rows
            goes_right = _at(flat_bins, indices) > _at(self.cut, node_ids)
            node_ids = _at(self.left, node_ids)
            node_ids += goes_right
        return node_ids

    def nodes_of(self, block: BinnedBlock) -> np.ndarray:
        """Return the leaf ID of each row in the block."""
        num_rows = len(block.labels)
        all_node_ids = np.arange(len(self.left))
        node_ids = np.broadcast_to(
            self._marks_below(block, all_node_ids), num_rows
        ).astype(np.intp)
        if self.depth <= _COMPARED_LEVELS:
            return node_ids
        return self._followed(block, np.arange(num_rows), node_ids, _COMPARED_LEVELS)

    def rows_in(
        self, block: BinnedBlock, leaves: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of rows that reach ``leaves`` and each one's index into ``leaves``."""
        node_codes = np.zeros(len(self.left), np.intp)
        node_codes[leaves] = np.arange(len(leaves)) + 1
        if self.depth <= _COMPARED_LEVELS:
            row_codes = np.broadcast_to(
                self._marks_below(block, node_codes), len(block.labels)
            )
        else:
            row_codes = _at(node_codes, self.nodes_of(block))
        rows = np.flatnonzero(row_codes > 0)
        return rows, _at(row_codes, rows).astype(np.intp) - 1

    def router(
        self, num_bins: int
    ) -> Callable[[BinnedBlock, np.ndarray, np.ndarray], np.ndarray]:
        """Build a faster ``nodes_of`` for selected rows, using ``build_split_bitmaps`` output."""
        splits_by_level, node_by_path = [], np.zeros(1, np.intp)
        for _ in range(min(self.depth, _BITMAP_LEVELS)):
            splits_by_level.append(
                self.feature[node_by_path] * num_bins
                + np.minimum(self.cut[node_by_path], num_bins - 1)
            )
            left = self.left[node_by_path]
            node_by_path = np.r_[left, left + (left != node_by_path)]

        def route(
            block: BinnedBlock, bitmaps: np.ndarray, rows: np.ndarray
        ) -> np.ndarray:
            path_masks = np.empty(
                (max(len(node_by_path) // 2, 1), bitmaps.shape[1]), np.uint8
            )
            path_masks[0], decisions = 255, []
            for splits in splits_by_level:
                node_masks = path_masks[: len(splits)]
                right_masks = bitmaps.take(splits, axis=0)
                right_masks &= node_masks
                decisions.append(np.bitwise_or.reduce(right_masks))
                if len(decisions) < len(splits_by_level):
                    node_masks ^= right_masks
                    path_masks[len(splits) : 2 * len(splits)] = right_masks
            paths = np.zeros(len(block.labels), np.uint8)
            for decision in reversed(decisions):
                paths += paths
                paths += np.unpackbits(decision, count=len(paths))
            return self._followed(
                block, rows, _at(node_by_path, _at(paths, rows)), len(splits_by_level)
            )

        return route

    def grown(
        self,
        histogram: np.ndarray,
        offered: np.ndarray,
        weight: np.ndarray,
        target: np.ndarray,
        leaf_share: float = 0.0,
    ) -> "Tree":
        """Return the tree grown by one level, choosing splits by weighted variance reduction.

        Frontier nodes with no positive gain remain leaves. ``histogram`` holds sums by node,
        candidate feature (``offered``) and bin. Their dot products with ``weight`` and ``target``
        give the total weight and the total weighted target.
        """
        left_sums = histogram.cumsum(axis=2)
        right_sums = left_sums[:, :, -1:] - left_sums
        left_weight = left_sums @ weight
        right_weight = right_sums @ weight
        min_child_weight = np.minimum(left_weight, right_weight)
        is_valid = (histogram @ weight > 0) & (min_child_weight > 0)
        is_valid &= min_child_weight >= leaf_share * (self.sums[0] @ weight)
        with np.errstate(divide="ignore", invalid="ignore"):
            mean_diff = (
                left_sums @ target / left_weight - right_sums @ target / right_weight
            )
            gains = np.where(
                is_valid,
                left_weight
                * right_weight
                * (mean_diff / (left_weight + right_weight)) ** 2,
                0,
            )
        gains = gains.reshape(len(self.frontier), -1)
        to_split = np.flatnonzero(gains.max(axis=1) > np.finfo(float).eps)
        best_candidate, best_cut = np.divmod(
            gains[to_split].argmax(axis=1), histogram.shape[2]
        )
        children = len(self.left) + np.arange(2 * len(to_split))
        child_sums = np.stack(
            [
                left_sums[to_split, best_candidate, best_cut],
                right_sums[to_split, best_candidate, best_cut],
            ],
            axis=1,
        )

        def append_children(
            node_values: np.ndarray, parent_values: np.ndarray, child_values
        ) -> np.ndarray:
            extended = np.r_[
                node_values, np.full(len(children), child_values, node_values.dtype)
            ]
            extended[self.frontier[to_split]] = parent_values
            return extended

        return Tree(
            append_children(self.feature, offered[to_split, best_candidate], 0),
            append_children(self.cut, best_cut, NO_CUT),
            append_children(self.left, children[::2], children),
            append_children(self.gain, gains[to_split].max(axis=1), 0),
            np.vstack([self.sums, child_sums.reshape(-1, len(weight))]),
            children,
            self.depth + 1,
        )

    def cut_back(self, depth: int) -> "Tree":
        """Return the tree pruned to at most ``depth``."""
        if depth >= self.depth:
            return self
        frontier = np.zeros(1, np.intp)
        for _ in range(depth):
            num_splits = np.count_nonzero(self.left[frontier] != frontier)
            frontier = frontier[-1] + 1 + np.arange(2 * num_splits)

        def truncate(node_values: np.ndarray, leaf_values) -> np.ndarray:
            return np.r_[
                node_values[: frontier[0]],
                np.full(len(frontier), leaf_values, node_values.dtype),
            ]

        return Tree(
            truncate(self.feature, 0),
            truncate(self.cut, NO_CUT),
            truncate(self.left, frontier),
            truncate(self.gain, 0),
            self.sums[: frontier[-1] + 1],
            frontier,
            depth,
        )


@dataclass(frozen=True)
class Forest:
    """Random forest trainer using Gini impurity and Poisson bootstrap sampling.

    Each split considers a random subset of the features, of size ``offered``.
    """

    class_weights: np.ndarray
    features: int
    bins: int
    depth: int
    trees: int
    offered: int
    seed: int
    bootstrap: bool

    def _random(self, *spawn_key: int) -> np.random.Generator:
        return np.random.default_rng(
            np.random.SeedSequence(self.seed % 2**64, spawn_key=spawn_key)
        )

    def _offered(self, number: int, tree: Tree) -> np.ndarray:
        draws = self._random(number, tree.depth).random(
            (len(tree.frontier), self.features)
        )
        return np.sort(draws.argsort(axis=1)[:, : self.offered], axis=1)

    def _copies_by_draw(self) -> np.ndarray:
        """Build a lookup table from a 16-bit random draw to a row's bootstrap sample count."""
        if not self.bootstrap:
            return np.ones(2**16, np.uint8)
        poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
        return poisson_cdf.searchsorted((np.arange(2**16) + 0.5) / 2**16).astype(
            np.uint8
        )

    def _count(
        self, broadcast_trees: Broadcast, blocks: Iterable[BinnedBlock]
    ) -> Iterator[tuple]:
        """Build a partition's histograms, batching blocks to fit the bitmap memory budget."""
        bitmap_bytes = self.features * self.bins * BLOCK_ROWS // 8
        for batch in batched(blocks, max(_TASK_BITMAP_BYTES // bitmap_bytes, 1)):
            yield from self._count_together(broadcast_trees, batch)

    def _count_together(
        self, broadcast_trees: Broadcast, blocks: Iterable[BinnedBlock]
    ) -> Iterator[tuple]:
        """Yield one sparse histogram per tree for a batch of blocks."""
        weight_by_draw = self._copies_by_draw()
        cell_dtype = np.min_scalar_type(2 * self.bins)
        min_sampled_draw = int(weight_by_draw.searchsorted(1))
        prepared_blocks = [
            (
                block,
                build_split_bitmaps(block, self.bins),
                block.bins + block.labels * cell_dtype.type(self.bins),
            )
            for block in blocks
        ]
        for tree_id, fields in broadcast_trees.value.items():
            tree = Tree(**fields)
            candidate_features = self._offered(tree_id, tree)
            route = tree.router(self.bins)
            # Rows in finalised leaves go to a dummy node at index 0, which is dropped below.
            node_slots = np.maximum(np.arange(len(tree.left)) - tree.frontier[0] + 1, 0)
            cells_per_candidate = (len(candidate_features) + 1) * 2 * self.bins
            node_features = candidate_features[node_slots - 1].T
            node_offsets = (node_slots * 2 * self.bins).astype(
                np.min_scalar_type(cells_per_candidate)
            )
            counts = np.zeros((self.offered, cells_per_candidate), np.int32)
            is_small = cells_per_candidate <= _SMALL_HISTOGRAM_CELLS
            for block, bitmaps, cells in prepared_blocks:
                num_rows = len(block.labels)
                random_bits = self._random(
                    tree_id, *block.key
                ).bit_generator.random_raw(num_rows // 4 + 1)
                draws = random_bits.view(np.uint16)[:num_rows]
                rows = np.flatnonzero(draws >= min_sampled_draw)
                sample_weights = _at(weight_by_draw, _at(draws, rows))
                sample_weights = sample_weights.astype(float if is_small else np.int32)
                node_ids = route(block, bitmaps, rows)
                offsets = _at(node_offsets, node_ids)
                for feature_by_node, candidate_counts in zip(node_features, counts):
                    indices = _at(feature_by_node * num_rows, node_ids)
                    indices += rows
                    indices[:] = offsets + _at(cells, indices)
                    if is_small:
                        candidate_counts += np.bincount(
                            indices, sample_weights, cells_per_candidate
                        ).astype(np.int32)
                    else:
                        np.add.at(candidate_counts, indices, sample_weights)
            counts_by_node = (
                counts.reshape(self.offered, -1, 2 * self.bins)
                .swapaxes(0, 1)[1:]
                .ravel()
            )
            nonzero_indices = np.flatnonzero(counts_by_node > 0).astype(np.int32)
            yield tree_id, (nonzero_indices, counts_by_node[nonzero_indices])

    def _split(
        self, broadcast_trees: Broadcast, tree_histograms: tuple[int, Iterable]
    ) -> tuple[int, dict]:
        tree_id, partial_histograms = tree_histograms
        tree = Tree(**broadcast_trees.value[tree_id])
        counts = np.zeros((len(tree.frontier), self.offered, 2, self.bins))
        for nonzero_indices, values in partial_histograms:
            counts.ravel()[nonzero_indices] += values
        histogram = np.ascontiguousarray(counts.swapaxes(2, 3))
        if tree.depth == 0:
            tree = Tree.root(histogram[0, 0].sum(axis=0))
        if tree.depth < self.depth:
            weight = self.class_weights
            tree = tree.grown(
                histogram, self._offered(tree_id, tree), weight, weight * [0, 1]
            )
        return tree_id, vars(tree)

    def fit(self, blocks: RDD) -> list[Tree]:
        """Train all trees in parallel, shuffling histograms by tree to find splits on executors."""
        trees, active_trees = {}, dict.fromkeys(
            range(self.trees), Tree.root(np.zeros(2))
        )
        while active_trees:
            # Broadcast plain dicts: unlike task closures, broadcasts cannot pickle classes by value.
            broadcast_trees = blocks.context.broadcast(
                {tree_id: vars(tree) for tree_id, tree in active_trees.items()}
            )
            histograms = blocks.mapPartitions(partial(self._count, broadcast_trees))
            histograms_by_tree = histograms.groupByKey(
                min(len(active_trees), blocks.getNumPartitions()), int
            )
            for tree_id, fields in histograms_by_tree.map(
                partial(self._split, broadcast_trees)
            ).collect():
                trees[tree_id] = Tree(**fields)
            broadcast_trees.destroy()
            active_trees = {
                tree_id: tree
                for tree_id, tree in trees.items()
                if tree.depth < self.depth and len(tree.frontier)
            }
        return [trees[tree_id] for tree_id in range(self.trees)]


def _sum_arrays(parts: RDD) -> np.ndarray:
    if parts.getNumPartitions() > _DIRECT_SUM_TASKS:
        return parts.treeReduce(np.add)
    return parts.reduce(np.add)


# Pairs of a tree and its per-node margin updates.
BoostingSteps = tuple[tuple[Tree, np.ndarray], ...]


class _ScoredBlocks(NamedTuple):
    """Blocks with per-row margins, plus the ``latest`` boosting steps not yet applied to them."""

    stored: RDD
    latest: BoostingSteps = ()


def _update_margins(
    steps: BoostingSteps, scored: tuple
) -> tuple[BinnedBlock, np.ndarray | None]:
    block, margins = scored
    for tree, node_deltas in steps:
        row_deltas = _at(node_deltas, tree.nodes_of(block))
        margins = (
            row_deltas
            if margins is None
            else np.add(margins, row_deltas, out=row_deltas)
        )
    return block, margins


def _gather_leaf_blocks(
    tree: Tree, leaves: np.ndarray, scored: Iterable
) -> Iterator[tuple]:
    """Rebatch the rows in ``leaves``, yielding (block, margins, indices into ``leaves``)."""

    def concat_parts(parts: list[tuple]) -> tuple:
        labels, margins, leaf_indices, *bins = (
            None if arrays[0] is None else np.concatenate(arrays)
            for arrays in zip(*parts)
        )
        return BinnedBlock((0, 0), labels, np.array(bins)), margins, leaf_indices

    parts, num_rows = [], 0
    for block, margins in scored:
        rows, leaf_indices = tree.rows_in(block, leaves)
        selected_margins = None if margins is None else _at(margins, rows)
        bins = [_at(feature_bins, rows) for feature_bins in block.bins]
        parts.append((_at(block.labels, rows), selected_margins, leaf_indices, *bins))
        num_rows += len(rows)
        if num_rows >= BLOCK_ROWS // 2:
            yield concat_parts(parts)
            parts, num_rows = [], 0
    if num_rows:
        yield concat_parts(parts)


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted tree trainer for log loss.

    As in MLlib, the first tree fits labels of -1 and 1, and later trees fit negative gradients.
    """

    class_weights: np.ndarray
    features: int
    bins: int
    depth: int
    rounds: int
    learning_rate: float
    leaf_share: float

    @property
    def tree_weights(self) -> list[float]:
        return [1.0] + [self.learning_rate] * (self.rounds - 1)

    def predictions(self, tree: Tree) -> np.ndarray:
        return tree.sums[:, 2] / (tree.sums[:, :2] @ self.class_weights)

    def _targets(self, labels: np.ndarray, margins: np.ndarray | None) -> np.ndarray:
        """Compute each row's class-weighted regression target for the next tree."""
        targets = _at(self.class_weights * [-1.0, 1.0], labels)
        if margins is None:
            return targets
        divisor = margins * (4 * labels.astype(np.int8) - 2)
        with np.errstate(over="ignore"):
            np.exp(divisor, out=divisor)
        divisor += 1
        targets *= 4
        targets /= divisor
        return targets

    def _count(
        self, latest: BoostingSteps, tree: Tree, nodes: np.ndarray, scored: Iterable
    ) -> Iterator[np.ndarray]:
        _freeze_library_objects()
        # Accumulate target sums (real part) and row counts (imaginary part) in one operation.
        sums = np.zeros((self.features, len(nodes) * 2 * self.bins), complex)
        for block, margins, indices in _gather_leaf_blocks(tree, nodes, scored):
            labels, (_, margins) = block.labels, _update_margins(
                latest, (block, margins)
            )
            offsets = ((2 * indices + labels) * self.bins).astype(
                np.min_scalar_type(sums.shape[1])
            )
            increments = self._targets(labels, margins) + 1j
            for feature_bins, feature_sums in zip(block.bins, sums):
                indices[:] = offsets + feature_bins
                np.add.at(feature_sums, indices, increments)
        sums = sums.reshape(self.features, len(nodes), 2, self.bins)
        counts_and_targets = [sums.imag, sums.real.sum(axis=2, keepdims=True)]
        yield np.concatenate(counts_and_targets, axis=2).transpose(1, 0, 3, 2)

    def _sum_targets(
        self, latest: BoostingSteps, scored: Iterable
    ) -> Iterator[np.ndarray]:
        """Sum the targets of all rows in a partition by feature and bin."""
        sums = np.zeros((self.features, self.bins))
        for block, margins in map(partial(_update_margins, latest), scored):
            targets = self._targets(block.labels, margins)
            sums += [
                np.bincount(feature_bins, targets, self.bins)
                for feature_bins in block.bins
            ]
        yield sums

    def _histogram(
        self, scored: _ScoredBlocks, tree: Tree, nodes: np.ndarray
    ) -> np.ndarray:
        return _sum_arrays(
            scored.stored.mapPartitions(
                partial(self._count, scored.latest, tree, nodes)
            )
        )

    def _root_targets(self, scored: _ScoredBlocks) -> np.ndarray:
        return _sum_arrays(
            scored.stored.mapPartitions(partial(self._sum_targets, scored.latest))
        )

    def _next_tree(self, scored: _ScoredBlocks, histogram: np.ndarray) -> Tree:
        """Grow a tree from its root ``histogram``.

        Uses histogram subtraction: only the smaller sibling is aggregated, and the larger one's
        histogram is derived from the parent's.
        """
        weight = np.r_[self.class_weights, 0]
        target = np.array([0.0, 0.0, 1.0])
        tree = Tree.root(histogram[0, 0].sum(axis=0))
        while tree.depth < self.depth and len(parents := tree.frontier):
            candidate_features = np.tile(np.arange(self.features), (len(parents), 1))
            tree = tree.grown(
                histogram, candidate_features, weight, target, self.leaf_share
            )
            if tree.depth < self.depth and len(tree.frontier):
                row_counts = tree.sums[tree.frontier, :2].sum(axis=1)
                smaller_siblings = np.arange(0, len(row_counts), 2) + (
                    row_counts[1::2] < row_counts[::2]
                )
                smaller_histogram = self._histogram(
                    scored, tree, tree.frontier[smaller_siblings]
                )
                larger_histogram = (
                    histogram[tree.left[parents] != parents] - smaller_histogram
                )
                histogram = larger_histogram.repeat(2, axis=0)
                histogram[smaller_siblings] = smaller_histogram
        return tree

    def fit(self, blocks: RDD) -> list[Tree]:
        """Train trees sequentially, caching per-row margins alongside each block."""
        previous_rdd = blocks.map(lambda block: (block, None))
        scored = _ScoredBlocks(previous_rdd)
        root = Tree.root(np.zeros(3))
        root_histogram = self._histogram(scored, root, root.frontier)
        trees = [self._next_tree(scored, root_histogram)]
        try:
            for tree_weight in self.tree_weights[:-1]:
                pending_steps = (
                    *scored.latest,
                    (trees[-1], tree_weight * self.predictions(trees[-1])),
                )
                should_checkpoint = len(trees) % _CHECKPOINT_ROUNDS == 0
                if should_checkpoint or len(pending_steps) == _STORE_ROUNDS:
                    previous_rdd = scored.stored
                    scored = _ScoredBlocks(
                        previous_rdd.map(
                            partial(_update_margins, pending_steps)
                        ).persist(BLOCK_STORAGE)
                    )
                    if should_checkpoint:
                        scored.stored.checkpoint()
                else:
                    scored = _ScoredBlocks(scored.stored, pending_steps)
                # The root always contains all rows, so only its target sums change between rounds.
                root_histogram[0, :, :, 2] = self._root_targets(scored)
                trees.append(self._next_tree(scored, root_histogram))
                if not scored.latest:
                    previous_rdd.unpersist()
        finally:
            previous_rdd.unpersist()
            scored.stored.unpersist()
        return trees
