"""Split texts into overlapping fragments so that identical windows can be grouped together.

Each fixed-length window selects a content-defined *anchor* spanning just over half of its bytes
(the mod-minimizer of Groot Koerkamp and Pibiri, 2024). Adjacent windows usually share an anchor,
and each such run forms a *fragment*. Every window belongs to exactly one fragment, and identical
windows belong to fragments with identical anchors, regardless of their position in the corpus.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from returnrisk.llm.arrays import (
    run_start_mask,
    sliding_uint64,
    flatten_bytes,
    sizes_to_offsets,
    valid_window_mask,
)

# Fibonacci hashing constant (2^64 / golden ratio): odd, with well-distributed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
POSITION_MASK = np.uint64((1 << 24) - 1)
WINDOW_BATCH_SIZE = 1 << 15


def stand_ins(texts: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    """Return the index of each fragment's representative, used to deduplicate lookups.

    Identical fragments must be ordered by document. Copies in the first document share one lookup
    result and all other copies share another, so two representatives cover any number of copies.
    """
    codes = texts.dictionary_encode().indices.to_numpy().astype(np.int64)
    _, first_indices = np.unique(codes, return_index=True)
    group_keys = 2 * codes + (doc_ids > doc_ids[first_indices][codes])
    _, representatives, group_ids = np.unique(
        group_keys, return_index=True, return_inverse=True
    )
    return representatives[group_ids]


class DocumentBlock:
    """A batch of documents concatenated in deterministic order and split into fragments.

    Fragment ``i`` contains ``windows[i]`` windows starting at ``starts[i]``, belongs to
    ``doc_ids[i]`` and has anchor hash ``anchors[i]``. Documents with a null id have no fragments.
    """

    def __init__(self, documents: pa.Table, length: int):
        self.length = length
        self.documents = documents.sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        )
        self.data, self.offsets = flatten_bytes(self.documents["text"].combine_chunks())
        self._words = sliding_uint64(self.data)
        self._probe_bytes = min(7 + length % 2, length - 1)
        self._most_windows = (length - self._probe_bytes + 1) // 2

        non_null_ids = self.documents["doc_id"].drop_null().to_numpy()
        is_valid = valid_window_mask(np.diff(self.offsets)[: len(non_null_ids)], length)
        is_valid = is_valid[: max(len(is_valid) - length + 1, 0)]
        batches = [
            self._fragments(offset, is_valid[offset : offset + WINDOW_BATCH_SIZE])
            for offset in range(0, len(is_valid), WINDOW_BATCH_SIZE)
        ]
        self.starts, self.windows, anchor_starts = np.hstack(
            [np.empty((3, 0), np.int64), *batches]
        )
        self.anchors = self.hashes(anchor_starts, length - self._most_windows + 1)
        self.doc_ids = non_null_ids[
            np.searchsorted(self.offsets, self.starts, side="right") - 1
        ]

    def _fragments(self, offset: int, is_valid: np.ndarray) -> np.ndarray:
        """Return fragment starts, window counts and anchor starts for the batch at ``offset``."""
        num_probes = 2 * self._most_windows
        positions = np.arange(len(is_valid) + num_probes - 1, dtype=np.uint64)
        words = self._words[offset : offset + len(positions)] << np.uint64(
            64 - 8 * self._probe_bytes
        )
        minima = words * HASH_MULTIPLIER & ~POSITION_MASK | positions
        width = 1
        while width < num_probes:
            step = min(width, num_probes - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        min_positions = (minima & POSITION_MASK).astype(np.int32)
        in_second_half = (
            min_positions - np.arange(len(is_valid), dtype=np.int32)
            >= self._most_windows
        )
        anchors = np.where(
            is_valid, min_positions - in_second_half * np.int32(self._most_windows), -1
        )
        starts = np.flatnonzero(run_start_mask(anchors))
        columns = [
            offset + starts,
            np.diff(starts, append=len(is_valid)),
            offset + anchors[starts],
        ]
        return np.array(columns)[:, is_valid[starts]]

    def hashes(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Hash ``size`` bytes from each start. Used for partitioning, never to confirm a match."""
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(0, size, 8):
            excess_bits = np.uint64(8 * max(0, offset + 8 - size))
            hashes = (
                hashes ^ self._words[starts + offset] << excess_bits >> excess_bits
            ) * HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(29)
        return hashes

    def cut(self, starts: np.ndarray, window_counts: np.ndarray) -> pa.Array:
        """Extract the bytes spanned by the given number of windows from each start."""
        width = self.length + self._most_windows - 1
        sizes = window_counts + self.length - 1
        rows = sliding_window_view(np.pad(self.data, (0, width)), width)[starts]
        data = rows[np.arange(width) < sizes[:, None]]
        buffers = [None, pa.py_buffer(sizes_to_offsets(sizes)), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)

    def stand_ins(self, indices: np.ndarray) -> np.ndarray:
        """Map fragment indices, which must be in ascending order, to their representatives."""
        texts = self.cut(self.starts[indices], self.windows[indices])
        return indices[stand_ins(texts, self.doc_ids[indices])]
