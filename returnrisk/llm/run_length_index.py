"""A run-length encoded Burrows-Wheeler transform (BWT) for computing matching statistics.

Only the BWT runs are stored, with the suffix array sampled at both ends of each run (Gagie,
Navarro and Prezza, 2020). Queries are scanned from right to left (Boucher et al., 2021). When the
BWT symbol equals the query byte, the match is extended backwards by one. On a mismatch, the best
match resumes at the nearest run of that byte, whose sample gives its position in the text.

One index holds many independent *collections* of texts, and all queries advance in lockstep, so
each step is vectorized no matter how small the collections are.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from returnrisk.llm.arrays import run_start_mask, flatten_bytes, sizes_to_offsets

# A symbol is the byte value plus one; zero is reserved for the text terminator.
SYMBOL_BITS = 9
RUN_BITS = 30
COMPARISON_BATCH_SIZE = 16


def _build_suffix_array(
    symbols: np.ndarray, sizes: np.ndarray, collection_ids: np.ndarray
) -> np.ndarray:
    """Sort suffixes by collection, content up to the terminator, then position (prefix doubling)."""
    positions = np.arange(len(symbols))
    suffix_lengths = np.repeat(np.cumsum(sizes), sizes) - positions
    depth = (63 - int(collection_ids[-1]).bit_length()) // SYMBOL_BITS
    keys = collection_ids.copy()
    padded = np.pad(symbols, (0, depth))
    for step in range(depth):
        keys <<= SYMBOL_BITS
        keys |= padded[step : step + len(symbols)]
    excess_bits = SYMBOL_BITS * np.maximum(depth - suffix_lengths, 0)
    keys = keys >> excess_bits << excess_bits

    suffixes = positions.copy()
    ranks = np.empty_like(positions)
    tied_rows = positions
    while len(tied_rows):
        order = np.argsort(keys)
        suffixes[tied_rows] = active = suffixes[tied_rows[order]]
        is_group_start = run_start_mask(keys[order])
        ranks[active] = np.maximum.accumulate(tied_rows * is_group_start)
        tied_rows = tied_rows[~(is_group_start & np.append(is_group_start[1:], True))]
        active = suffixes[tied_rows]
        next_ranks = np.where(
            suffix_lengths[active] > depth,
            ranks.take(active + depth, mode="clip"),
            active,
        )
        keys = ranks[active] * len(symbols) + next_ranks
        depth *= 2
    return suffixes


class RunLengthIndex:
    """An index over ``texts``, whose ``collections`` are numbered 0, 1, 2, ... in ascending order.

    Positions are offsets into the concatenated texts, with one terminator after each text.
    """

    def __init__(self, texts: pa.Array, collections: np.ndarray):
        data, offsets = flatten_bytes(texts)
        symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)
        sizes = np.diff(offsets) + 1
        collection_ids = np.repeat(collections.astype(np.int64), sizes)
        suffixes = _build_suffix_array(symbols, sizes, collection_ids)
        bwt = symbols[suffixes - 1]

        is_collection_start = run_start_mask(collection_ids)
        self.first_rows = np.flatnonzero(run_start_mask(bwt) | is_collection_start)
        self.last_rows = np.append(self.first_rows[1:], len(symbols)) - 1
        self.heads = bwt[self.first_rows]
        self.first_samples = suffixes[self.first_rows]
        self.last_samples = suffixes[self.last_rows]
        self.opening_runs = np.flatnonzero(is_collection_start[self.first_rows])

        runs = np.arange(len(self.heads))
        self.by_symbol = np.sort(
            self._run_keys(collection_ids[self.first_rows], self.heads, runs)
        )
        order = self.by_symbol & (1 << RUN_BITS) - 1
        # LF mapping: a row plus its run's step is the row of the suffix starting one byte earlier.
        self.steps = np.empty_like(runs)
        self.steps[order] = sizes_to_offsets(
            (self.last_rows - self.first_rows + 1)[order]
        )[:-1]
        self.steps -= self.first_rows
        self.text = sliding_window_view(
            np.pad(symbols, (0, COMPARISON_BATCH_SIZE)), COMPARISON_BATCH_SIZE
        )

    @staticmethod
    def _run_keys(
        collections: np.ndarray, symbols: np.ndarray, runs: np.ndarray
    ) -> np.ndarray:
        return (collections << SYMBOL_BITS | symbols) << RUN_BITS | runs

    def _common_lengths(
        self, left: np.ndarray, right: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix length per position pair, capped at ``max_lengths``."""
        lengths = np.zeros_like(max_lengths)
        pairs, offset = np.flatnonzero(max_lengths), 0
        while len(pairs):
            is_mismatch = (
                self.text[left[pairs] + offset] != self.text[right[pairs] + offset]
            )
            first_mismatch = is_mismatch.argmax(axis=1)
            all_equal = (first_mismatch == 0) & ~is_mismatch[:, 0]
            lengths[pairs] = offset + np.where(
                all_equal, COMPARISON_BATCH_SIZE, first_mismatch
            )
            offset += COMPARISON_BATCH_SIZE
            pairs = pairs[all_equal & (max_lengths[pairs] > offset)]
        return np.minimum(lengths, max_lengths)

    def _nearest_runs(
        self, keys: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Select the previous or next run of the target symbol, whichever gives the longer match.

        Returns the run, row, position and retained match length (-1 if the symbol does not occur).
        """
        next_slot = np.searchsorted(self.by_symbol, keys)
        candidates = []
        for slot, rows, samples in (
            (next_slot - 1, self.last_rows, self.last_samples),
            (next_slot, self.first_rows, self.first_samples),
        ):
            run_keys = self.by_symbol.take(slot, mode="clip")
            exists = run_keys >> RUN_BITS == keys >> RUN_BITS
            run = run_keys & (1 << RUN_BITS) - 1
            prefix_lengths = self._common_lengths(
                positions, samples[run], lengths * exists
            )
            candidates.append(
                (run, rows[run], samples[run], np.where(exists, prefix_lengths, -1))
            )
        return np.where(candidates[0][-1] >= candidates[1][-1], *candidates)

    def matching_statistics(
        self, queries: pa.Array, collections: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest match's length and position for each byte of the concatenated queries.

        The longest match is the longest substring of the query that starts at that byte and occurs
        in a text of the query's collection.
        """
        data, offsets = flatten_bytes(queries)
        symbols = data.astype(np.uint16) + 1
        match_lengths, match_positions = np.empty((2, len(data)), np.int32)
        start = offsets[:-1]
        cursor = offsets[1:] - 1
        collection = collections.astype(np.int64)
        run = self.opening_runs[collection]
        row = self.first_rows[run]
        position = self.first_samples[run]
        length = np.zeros_like(cursor)
        while (is_active := cursor >= start).any():
            if not is_active.all():
                state = (start, cursor, collection, row, position, length)
                start, cursor, collection, row, position, length = (
                    array[is_active] for array in state
                )
            symbol = symbols[cursor]
            run = np.searchsorted(self.first_rows, row, side="right") - 1
            if len(mismatched := np.flatnonzero(self.heads[run] != symbol)):
                keys = self._run_keys(
                    collection[mismatched], symbol[mismatched], run[mismatched]
                )
                nearest = self._nearest_runs(
                    keys, position[mismatched], length[mismatched]
                )
                (
                    run[mismatched],
                    row[mismatched],
                    position[mismatched],
                    length[mismatched],
                ) = nearest
            row = row + self.steps[run]
            position = position - 1
            length = length + 1
            if len(absent := mismatched[length[mismatched] == 0]):
                first_run = self.opening_runs[collection[absent]]
                row[absent], position[absent] = (
                    self.first_rows[first_run],
                    self.first_samples[first_run],
                )
            match_lengths[cursor], match_positions[cursor] = length, position
            cursor = cursor - 1
        return match_lengths, match_positions
