"""Generate join keys so that any two 64-bit fingerprints within Hamming distance 4 share a key.

The binary Golay code is perfect: every 23-bit word lies within three bits of exactly one of its
4,096 codewords, and within four bits of one or six. These are the word's *nearby* codewords. If
two words differ in one bit, the nearest codeword of each is nearby for the other. If they differ
in two, the nearest codeword of a word halfway between them is nearby for both.

A fingerprint is split into three segments. By the pigeonhole principle, four errors leave either

- one segment intact and another with at most two errors, or
- two segments with one error each and the third with at most two.

The keys therefore consist of each exact segment paired with each nearby codeword of another
segment, plus the triples of nearby codewords in which at least one is the nearest. This gives
about 100 keys per fingerprint, and at most 127.
"""

from itertools import combinations, permutations, product

import numpy as np

MAX_DISTANCE = 4

WORD_BITS = 23
INDEX_BITS = 12
CHECK_BITS = WORD_BITS - INDEX_BITS
MAX_NEARBY_CODEWORDS = 6

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101

# The (bit offset, width) of each fingerprint segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


def _build_error_patterns() -> np.ndarray:
    """Map each syndrome to its error patterns of weight <= 4, sorted by weight, padded with -1."""
    patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(MAX_DISTANCE + 1)
        for bits in combinations(range(WORD_BITS), weight)
    ]
    table = np.full((1 << CHECK_BITS, MAX_NEARBY_CODEWORDS), -1, np.int32)
    pattern_counts = [0] * len(table)
    for pattern, syndrome in zip(
        patterns, _compute_syndromes(np.array(patterns)).tolist()
    ):
        table[syndrome, pattern_counts[syndrome]] = pattern
        pattern_counts[syndrome] += 1
    return table


_ERROR_PATTERNS = _build_error_patterns()


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return each word's nearby codeword indices, nearest first and padded with negative values."""
    return (words[:, None] ^ _ERROR_PATTERNS[_compute_syndromes(words)]) >> CHECK_BITS


def generate_fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand signed fingerprints into parallel arrays of join keys and source fingerprints."""
    segments = [fingerprints >> offset & (1 << width) - 1 for offset, width in SEGMENTS]
    nearby = [find_nearby_codewords(segment) for segment in segments]
    triples = np.array(
        [
            triple
            for triple in product(range(MAX_NEARBY_CODEWORDS), repeat=3)
            if 0 in triple
        ]
    )
    first, second, third = (
        indices[:, ranks] for indices, ranks in zip(nearby, triples.T)
    )
    key_families = [first << 2 * INDEX_BITS | second << INDEX_BITS | third]
    for exact, fuzzy in permutations(range(len(SEGMENTS)), 2):
        family_prefix = len(key_families) << 3 * INDEX_BITS
        key_families.append(
            family_prefix | segments[exact][:, None] << INDEX_BITS | nearby[fuzzy]
        )
    keys = np.hstack(key_families)
    is_valid = keys >= 0
    return keys[is_valid], np.repeat(fingerprints, is_valid.sum(axis=1))
