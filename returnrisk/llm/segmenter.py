"""Segment text into pieces with a Viterbi search, in one pass of an Aho-Corasick automaton.

At each character the automaton follows its output links to all pieces that end there, and each of
them relaxes the best score at that position. For a unigram model, a path's score is the sum of its
piece scores. BPE scores are merge ranks and cannot be meaningfully summed, so a transition has zero
cost if BPE merging would leave the two pieces adjacent, and is disallowed otherwise. The only valid
path is then the BPE segmentation (van Antwerpen and Neubeck, 2024).

Two characters that are never adjacent within a piece always form a piece boundary. Texts are split
there into *words*, and all distinct words are searched in lockstep, with one array operation per
position and output link.
"""

import math
from collections.abc import Callable
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from returnrisk.llm.arrays import to_list_array, sizes_to_offsets
from returnrisk.llm.piece_model import BYTE, NORMAL, UNKNOWN, PieceModel

# The automaton's root state, and the state for out-of-vocabulary characters.
ROOT, STRANGER = 0, 1
UNKNOWN_PENALTY = 10
NO_MERGE = -math.inf

# At or below this many remaining words, vectorization costs more than it saves.
SMALL_BATCH_WORDS = 16
CACHE_BITS = 20
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
# The first code points that need two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = [0x80, 0x800, 0x10000]


class _VectorizedCache:
    """Apply a function of two small integers elementwise, memoized in a fixed-size cache."""

    def __init__(self, function: Callable[[int, int], int], dtype: type):
        self._function = function
        self._keys = np.full(1 << CACHE_BITS, -1)
        self._values = np.zeros(1 << CACHE_BITS, dtype)

    def __call__(self, inputs: np.ndarray, others: np.ndarray) -> np.ndarray:
        keys = inputs.astype(np.int64) << 32 | others
        slots = keys * _HASH_MULTIPLIER >> 64 - CACHE_BITS
        values = self._values[slots]
        if len(misses := np.flatnonzero(self._keys[slots] != keys)):
            unique_keys, inverse = np.unique(keys[misses], return_inverse=True)
            results = [
                self._function(*divmod(key, 1 << 32)) for key in unique_keys.tolist()
            ]
            values[misses] = np.array(results)[inverse]
            self._keys[slots[misses]], self._values[slots[misses]] = (
                keys[misses],
                values[misses],
            )
        return values


class Segmenter:
    """An Aho-Corasick automaton for a piece model. States are piece prefixes, sorted by length."""

    def __init__(self, model: PieceModel):
        entries = list(enumerate(zip(model.pieces, model.kinds)))
        ids = {piece: piece_id for piece_id, (piece, kind) in entries if kind == NORMAL}
        self._piece_scores = {
            piece: model.scores[piece_id] for piece, piece_id in ids.items()
        }
        self._byte_ids = np.array(
            [piece_id for piece_id, (_, kind) in entries if kind == BYTE]
        )
        self._unknown_id = model.kinds.index(UNKNOWN)

        prefixes = {piece[:size] for piece in ids for size in range(1, len(piece) + 1)}
        self._texts = ["", "\ud800", *sorted(prefixes, key=len)]
        self._states = {text: state for state, text in enumerate(self._texts)}
        self._failures, longest = [ROOT], [ROOT]
        for state, text in enumerate(self._texts[1:], start=1):
            parent_failure = self._failures[self._states[text[:-1]]]
            self._failures.append(
                self._next_state(parent_failure, ord(text[-1])) if text[1:] else ROOT
            )
            longest.append(
                state if text in ids or not text[1:] else longest[self._failures[-1]]
            )
        # The longest piece ending at each state, and each piece's link to the next shorter one.
        self._longest_pieces = np.array(longest)
        self._output_links = self._longest_pieces[self._failures]

        unknown_score = min(self._piece_scores.values()) - UNKNOWN_PENALTY
        scores = np.array(
            [self._piece_scores.get(text, unknown_score) for text in self._texts]
        )
        self._scores = np.zeros_like(scores) if model.merges_pairs else scores
        self._sizes = np.array(list(map(len, self._texts)))
        self._ids = np.array(
            [ids.get(text, self._unknown_id) for text in self._texts], np.int32
        )
        bigrams = {text[-2:] for text in prefixes}
        self._joined = _VectorizedCache(
            lambda left, right: chr(left) + chr(right) in bigrams, bool
        )
        self._next_states = _VectorizedCache(self._next_state, np.int32)
        self._history = cache(self._merge_history)
        self._allowed = (
            _VectorizedCache(self._merging_keeps, bool) if model.merges_pairs else None
        )

    def _next_state(self, state: int, code_point: int) -> int:
        while (text := self._texts[state] + chr(code_point)) not in self._states:
            if state == ROOT:
                return STRANGER
            state = self._failures[state]
        return self._states[text]

    def _merge_history(self, state: int) -> list[tuple[str, str, float]]:
        """Return (first part, last part, next merge rank) at each step of a piece's BPE merges."""
        parts = list(self._texts[state])
        get_rank = self._piece_scores.get
        history = []
        while True:
            ranks = [
                get_rank(left + right, NO_MERGE) for left, right in pairwise(parts)
            ]
            best_rank = max(ranks, default=NO_MERGE)
            history.append((parts[0], parts[-1], best_rank))
            if best_rank == NO_MERGE:
                return history
            merge_idx = ranks.index(best_rank)
            parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]

    def _merging_keeps(self, left: int, right: int) -> bool:
        """Replay both pieces' merges by rank and check that no cross-boundary merge comes first."""
        right_history = self._history(right)
        if right_history[-1][0] != self._texts[right] or left == ROOT:
            return right_history[-1][0] == self._texts[right]
        left_history, i, j = self._history(left), 0, 0
        while True:
            (_, tail, left_rank), (head, _, right_rank) = (
                left_history[i],
                right_history[j],
            )
            boundary_rank = self._piece_scores.get(tail + head, NO_MERGE)
            if boundary_rank > left_rank and boundary_rank >= right_rank:
                return False
            if left_rank == right_rank == NO_MERGE:
                return True
            i, j = (i + 1, j) if left_rank >= right_rank else (i, j + 1)

    def _last_pieces(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return Viterbi backpointers: the last piece of the best path ending at each character."""
        best_scores = np.full(len(code_points), -np.inf)
        backpointers = np.full(len(code_points), ROOT)
        cursors = offsets[:-1]
        ends = offsets[1:]
        states = np.full(len(offsets) - 1, ROOT)
        chars_read = 0
        while len(cursors) > SMALL_BATCH_WORDS:
            states = self._next_states(states, code_points[cursors])
            pieces = self._longest_pieces[states]
            positions = cursors
            while len(pieces):
                sizes = self._sizes[pieces]
                has_prev = sizes <= chars_read
                prev_positions = positions - sizes
                scores = (
                    np.where(has_prev, best_scores[prev_positions], 0)
                    + self._scores[pieces]
                )
                improved = np.flatnonzero(scores > best_scores[positions])
                if self._allowed:
                    prev_pieces = np.where(
                        has_prev[improved], backpointers[prev_positions[improved]], ROOT
                    )
                    improved = improved[self._allowed(prev_pieces, pieces[improved])]
                best_scores[positions[improved]], backpointers[positions[improved]] = (
                    scores[improved],
                    pieces[improved],
                )
                pieces = self._output_links[pieces]
                if self._allowed:
                    pieces[improved] = ROOT
                pending = np.flatnonzero(pieces != ROOT)
                pieces = pieces[pending]
                positions = positions[pending]
            unfinished = np.flatnonzero(cursors + 1 < ends)
            cursors = cursors[unfinished] + 1
            ends = ends[unfinished]
            states = states[unfinished]
            chars_read += 1
        for start, end, state in zip(
            (cursors - chars_read).tolist(), ends.tolist(), states.tolist()
        ):
            word = slice(start, end)
            backpointers[word] = self._finish_word(
                code_points[word],
                best_scores[word],
                backpointers[word],
                chars_read,
                state,
            )
        return backpointers

    def _finish_word(
        self,
        code_points: np.ndarray,
        scores: np.ndarray,
        pieces: np.ndarray,
        chars_read: int,
        state: int,
    ) -> list[int]:
        """Resume the Viterbi search for a single word after its first ``chars_read`` characters."""
        best_scores = [0.0, *scores.tolist()]
        backpointers = [ROOT, *pieces.tolist()]
        for end, code_point in enumerate(
            code_points[chars_read:].tolist(), start=chars_read + 1
        ):
            state = self._next_state(state, code_point)
            piece = self._longest_pieces.item(state)
            while piece != ROOT:
                start = end - self._sizes.item(piece)
                score = best_scores[start] + self._scores.item(piece)
                if score > best_scores[end]:
                    if not self._allowed or self._merging_keeps(
                        backpointers[start], piece
                    ):
                        best_scores[end], backpointers[end] = score, piece
                piece = self._output_links.item(piece)
        return backpointers[1:]

    def _word_ids(self, words: pa.LargeBinaryArray) -> pa.LargeListArray:
        offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1) // 4
        code_points = np.frombuffer(words.buffers()[2], np.int32, offsets[-1])
        backpointers = self._last_pieces(code_points, offsets)
        on_path = np.zeros(len(code_points), bool)
        starts, cursors = offsets[:-1], offsets[1:] - 1
        while len(cursors):
            on_path[cursors] = True
            cursors = cursors - self._sizes[backpointers[cursors]]
            starts, cursors = starts[cursors >= starts], cursors[cursors >= starts]
        ends = np.flatnonzero(on_path)
        ids = self._ids[backpointers[ends]]
        counts = np.ones_like(ends)
        if len(self._byte_ids):
            unknown = code_points[ends[ids == self._unknown_id]]
            counts[ids == self._unknown_id] += np.searchsorted(
                _UTF8_LENGTH_BOUNDARIES, unknown, side="right"
            )
            utf8_bytes = np.frombuffer(
                unknown.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            ids = np.repeat(ids, counts)
            ids[ids == self._unknown_id] = self._byte_ids[utf8_bytes]
        bounds = sizes_to_offsets(counts)[np.searchsorted(ends, offsets)]
        return pa.LargeListArray.from_arrays(bounds, ids)

    def ids(self, texts: list[str]) -> pa.ListArray:
        """Encode normalised texts as piece ids.

        Out-of-vocabulary spans use byte fallback if available, otherwise a single unknown id.
        """
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.int32)
        text_offsets = sizes_to_offsets(list(map(len, texts)))
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._joined(code_points[:-1], code_points[1:])
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(4 * word_offsets), pa.py_buffer(code_points)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids_per_word = self._word_ids(words.dictionary).take(words.indices)
        ids = ids_per_word.values.to_numpy()
        offsets = ids_per_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        unknown_idx = np.flatnonzero(ids == self._unknown_id)
        repeated_unknowns = np.setdiff1d(
            unknown_idx[1:][np.diff(unknown_idx) == 1], offsets
        )
        offsets = offsets - np.searchsorted(repeated_unknowns, offsets)
        return to_list_array(np.delete(ids, repeated_unknowns), offsets)
