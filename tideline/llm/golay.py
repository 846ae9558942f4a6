"""Blocking keys for fuzzy matching of 64-bit fingerprints, based on the binary Golay code.

This is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of 4,096
codewords. A fingerprint is split into three segments, and each key encodes the codewords of two.

If two fingerprints differ in at most four bits, excluding the segment with the most differences
leaves at most two. Some word is therefore within one bit of both. Its codewords form a shared key,
because every single-bit variant of each fingerprint is also decoded.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

GENERATOR_POLYNOMIAL = 0b1100_0111_0101
WORD_BITS, CHECK_BITS, INDEX_BITS = 23, 11, 12
SEGMENTS = ((0, 22), (22, 21), (43, 21))
NUM_NEARBY_CODEWORDS = 6
MAX_DISTANCE = 5


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator polynomial. Codewords have a syndrome of zero."""
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        words = words ^ ((words >> bit) & 1) * (
            GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    patterns = [
        bits for weight in range(4) for bits in combinations(range(WORD_BITS), weight)
    ]
    errors = np.array([sum(1 << bit for bit in bits) for bits in patterns], np.int32)
    return errors[np.argsort(compute_syndromes(errors))]


ERRORS_BY_SYNDROME = _build_syndrome_table()


def find_nearby_codewords(words: np.ndarray, width: int) -> np.ndarray:
    """Return each word's codeword index, then those of its single-bit variants, padded with -1."""
    flip_masks = np.array([0, *(1 << bit for bit in range(width))], np.int32)
    errors = ERRORS_BY_SYNDROME[
        compute_syndromes(words)[:, None] ^ compute_syndromes(flip_masks)
    ]
    indices = (words[:, None] ^ flip_masks ^ errors) >> CHECK_BITS
    nearest = indices[:, :1]
    neighbors = np.sort(indices[:, 1:], axis=1)
    neighbors[
        (neighbors == nearest) | (np.diff(neighbors, axis=1, prepend=-1) == 0)
    ] = -1
    return np.hstack(
        [nearest, np.sort(neighbors, axis=1)[:, 1 - NUM_NEARBY_CODEWORDS :]]
    )


def generate_blocking_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(keys, fingerprints)`` such that any pair within ``max_distance`` shares a key.

    Distances up to 4 need at most 33 keys per fingerprint. At distance 5, two segments still differ
    in at most two bits each, so a bit is flipped in both at once, producing at most 108 keys.
    """
    segment_codewords = [
        find_nearby_codewords(
            ((fingerprints >> shift) & ((1 << width) - 1)).astype(np.int32), width
        )
        for shift, width in SEGMENTS
    ]
    left_indices, right_indices = np.indices(
        (NUM_NEARBY_CODEWORDS, NUM_NEARBY_CODEWORDS)
    ).reshape(2, -1)
    is_required = (left_indices == 0) | (right_indices == 0) | (max_distance > 4)
    keys = []
    for pair_idx, (left, right) in enumerate(combinations(segment_codewords, 2)):
        left = left[:, left_indices[is_required]]
        right = right[:, right_indices[is_required]]
        composite_keys = (((pair_idx << INDEX_BITS) | left) << INDEX_BITS) | right
        keys.append(np.where((left < 0) | (right < 0), -1, composite_keys))
    key_matrix = np.hstack(keys)
    row_indices, col_indices = np.nonzero(key_matrix >= 0)
    return key_matrix[row_indices, col_indices], fingerprints[row_indices]
