"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), on arrays of tokens."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np

# The base of the polynomial hash. It is odd, so it has an inverse modulo 2^64.
HASH_BASE = 0x9E3779B97F4A7C15
INVERSE_HASH_BASE = pow(HASH_BASE, -1, 1 << 64)


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def rolling_hashes(tokens: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every sliding window of tokens from a single prefix sum."""
    prefix_sums = np.append(
        np.uint64(0), np.cumsum(tokens * _powers(HASH_BASE, len(tokens)))
    )
    num_windows = max(len(tokens) - window_size + 1, 0)
    return (prefix_sums[window_size:] - prefix_sums[:num_windows]) * _powers(
        INVERSE_HASH_BASE, num_windows
    )


def _hash_unmarked_windows(
    tokens: np.ndarray, marked: np.ndarray, window_size: int
) -> tuple[np.ndarray, ...]:
    marked_counts = np.append(0, np.cumsum(marked))
    starts = np.flatnonzero(marked_counts[window_size:] == marked_counts[:-window_size])
    return starts, rolling_hashes(tokens, window_size)[starts]


class _GreedyTiler:
    def __init__(self, pattern: np.ndarray, text: np.ndarray):
        self.pattern, self.text = pattern, text
        self.in_pattern = np.zeros(len(pattern), bool)
        self.in_text = np.zeros(len(text), bool)
        self.tiles: list[Tile] = []

    def _matching(self, p: int, t: int, length: int) -> np.ndarray:
        """Return a mask of equal, unmarked token pairs starting at offsets ``p`` and ``t``."""
        pattern_slice = slice(p, p + length)
        text_slice = slice(t, t + length)
        unmarked = ~(self.in_pattern[pattern_slice] | self.in_text[text_slice])
        return unmarked & (self.pattern[pattern_slice] == self.text[text_slice])

    def _maximal_matches(self, min_length: int) -> Iterator[tuple[int, int, int]]:
        """Yield (-length, pattern start, text start) for unmarked matches >= ``min_length``."""
        pattern_starts, pattern_hashes = _hash_unmarked_windows(
            self.pattern, self.in_pattern, min_length
        )
        if not len(pattern_starts):
            return
        starts_by_hash = defaultdict(list)
        for p, window_hash in zip(pattern_starts.tolist(), pattern_hashes.tolist()):
            starts_by_hash[window_hash].append(p)
        text_starts, text_hashes = _hash_unmarked_windows(
            self.text, self.in_text, min_length
        )
        hits = np.isin(text_hashes, pattern_hashes)
        match_end_by_diagonal = {}
        for t, window_hash in zip(
            text_starts[hits].tolist(), text_hashes[hits].tolist()
        ):
            for p in starts_by_hash[window_hash]:
                if t >= match_end_by_diagonal.get(t - p, 0):
                    max_length = min(len(self.pattern) - p, len(self.text) - t)
                    length = int(
                        np.append(self._matching(p, t, max_length), False).argmin()
                    )
                    match_end_by_diagonal[t - p] = t + length
                    yield -length, p, t

    def mark(self, min_length: int) -> None:
        """Mark tiles of at least ``min_length`` tokens, longest first.

        If a match overlaps an existing tile, requeue its unmarked runs that are long enough.
        """
        queue = sorted(self._maximal_matches(min_length))
        while queue:
            negative_length, p, t = heapq.heappop(queue)
            for is_match, run in groupby(
                self._matching(p, t, -negative_length).tolist()
            ):
                length = len(list(run))
                if is_match and length >= min_length and length == -negative_length:
                    self.in_pattern[p : p + length] = self.in_text[t : t + length] = (
                        True
                    )
                    self.tiles.append(Tile(p, t, length))
                elif is_match and length >= min_length:
                    heapq.heappush(queue, (-length, p, t))
                p, t = p + length, t + length


def find_greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly tile the longest common run of unmarked tokens, down to length ``min_match``.

    Tokens are unsigned 64-bit integers. Tiles may appear in any order in the two sequences. Ties
    are broken by the earliest start in the pattern, then in the text.
    """
    tiler = _GreedyTiler(pattern, text)
    num_passes = (min(len(pattern), len(text)) // min_match).bit_length()
    for shift in reversed(range(num_passes)):
        tiler.mark(min_match << shift)
    return tiler.tiles
