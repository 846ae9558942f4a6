"""Sliding-window SimHash computation and an index for Hamming distance search."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import zip_longest

import numpy as np

from tideline.llm.words import expand

BLOCKS, BLOCK_BITS = 4, 16
BLOCK_VALUES = np.arange(1 << BLOCK_BITS, dtype=np.uint16)
# Bitmask selecting each block's flag within that block's byte.
OWN_FLAGS = (1 << np.arange(BLOCKS, dtype=np.uint8)).view(np.uint32)
# Most block hits are false positives. Up to this size, a scan rejects them faster than a lookup.
FEW_FINGERPRINTS = 64

Counters = list[np.ndarray]


def window_simhashes(
    hashes: np.ndarray, sizes: Iterable[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield every window's SimHash (bitwise majority of ``hashes``) for each size that fits.

    A window's 64 vote counters are bit-sliced: array ``k`` holds bit ``k`` of every counter.
    Extending to the next size therefore takes only a few word-level operations per window.
    """
    votes_by_power = [[hashes]]
    votes = []
    current_size = 0
    for size in sorted(size for size in sizes if size <= len(hashes)):
        while current_size < size:
            power = (size - current_size).bit_length() - 1
            while len(votes_by_power) <= power:
                half_size = 1 << (len(votes_by_power) - 1)
                planes = [plane.copy() for plane in votes_by_power[-1]]
                votes_by_power.append(
                    _extend_windows(planes, half_size, votes_by_power[-1], half_size)
                )
            votes = _extend_windows(
                votes, current_size, votes_by_power[power], 1 << power
            )
            current_size += 1 << power
        yield size, _threshold_votes(votes, size // 2 + 1)


def span_simhashes(
    hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute SimHashes for a small set of spans, given their ``starts`` and positive ``sizes``."""
    _, hash_indices = expand(starts, sizes)
    bits = np.unpackbits(hashes[hash_indices].view(np.uint8)).reshape(-1, 64)
    votes = np.add.reduceat(bits, np.cumsum(sizes) - sizes, dtype=np.int32)
    return np.packbits(2 * votes > sizes[:, None]).view(np.uint64)


def _extend_windows(
    head: Counters, head_size: int, tail: Counters, tail_size: int
) -> Counters:
    """Add the adjacent ``tail`` window's counts to each ``head`` window, mutating ``head``."""
    planes, carry = [plane[:-tail_size] for plane in head], None
    tail_planes = [plane[head_size:] for plane in tail]
    while len(planes) < (head_size + tail_size).bit_length():
        planes.append(np.zeros_like(tail_planes[0]))
    for plane, tail_plane in zip_longest(planes, tail_planes):
        addends, carry = [
            addend for addend in (tail_plane, carry) if addend is not None
        ], None
        for addend in addends:
            if plane is not planes[-1]:
                carry = plane & addend if carry is None else carry | (plane & addend)
            plane ^= addend
    return planes


def _threshold_votes(votes: Counters, threshold: int) -> np.ndarray:
    lowest_set_bit = (threshold & -threshold).bit_length() - 1
    meets_threshold = votes[lowest_set_bit]
    result = None
    for bit in range(lowest_set_bit + 1, len(votes)):
        combine = np.bitwise_and if threshold >> bit & 1 else np.bitwise_or
        meets_threshold = result = combine(votes[bit], meets_threshold, out=result)
    return meets_threshold.copy() if result is None else result


class HammingIndex:
    """Index for finding all 64-bit fingerprints within Hamming distance ``radius`` of a query.

    Each of the four blocks is indexed with all its variants up to a per-block tolerance. Exceeding
    all four tolerances requires more than ``radius`` differing bits, so every match hits at least
    one block. Most pairs just outside the radius also hit; those within ``radius + slack`` are kept.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, slack: int = 0) -> None:
        self._fingerprints = fingerprints
        self._reach = radius + slack
        self._flags = np.zeros(len(BLOCK_VALUES), np.uint8)
        keys = []
        fingerprint_indices = []
        popcounts = np.bitwise_count(BLOCK_VALUES)
        for block, values in enumerate(
            fingerprints.view(np.uint16).reshape(-1, BLOCKS).T
        ):
            flip_masks = BLOCK_VALUES[popcounts <= (radius - block) // BLOCKS]
            variants = (values[:, None] ^ flip_masks).ravel()
            self._flags[variants] |= 1 << block
            keys.append(variants.astype(np.int32) * BLOCKS + block)
            fingerprint_indices.append(
                np.repeat(np.arange(len(values), dtype=np.int32), len(flip_masks))
            )
        order = np.argsort(keys := np.concatenate(keys))
        self._owners = np.concatenate(fingerprint_indices)[order]
        self._keys, offsets = np.unique(keys[order], return_index=True)
        self._firsts = np.append(offsets, len(keys)).astype(np.int32)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and stored fingerprint indices of the matching pairs."""
        values = queries.view(np.uint16)
        flags = self._flags.take(values, mode="wrap").view(np.uint32)
        flags &= OWN_FLAGS
        candidates = np.flatnonzero(flags != 0)
        if len(candidates) and len(self._fingerprints) <= FEW_FINGERPRINTS:
            candidates = candidates[self._within_reach(queries.take(candidates))]
        if not len(candidates):
            return candidates, candidates
        rows, blocks = np.divmod(
            np.flatnonzero(flags[candidates].view(np.uint8) != 0), BLOCKS
        )
        hits = candidates[rows]
        keys = values[hits * BLOCKS + blocks].astype(np.int32) * BLOCKS + blocks.astype(
            np.int32
        )
        key_indices = np.searchsorted(self._keys, keys)
        starts = self._firsts[key_indices]
        hit_indices, entries = expand(starts, self._firsts[key_indices + 1] - starts)
        query_indices = hits[hit_indices]
        fingerprint_indices = self._owners[entries]
        is_match = (
            np.bitwise_count(
                queries[query_indices] ^ self._fingerprints[fingerprint_indices]
            )
            <= self._reach
        )
        count = len(self._fingerprints)
        return np.divmod(
            np.unique(query_indices[is_match] * count + fingerprint_indices[is_match]),
            count,
        )

    def _within_reach(self, queries: np.ndarray) -> np.ndarray:
        has_match = np.zeros(len(queries), bool)
        for fingerprint in self._fingerprints:
            has_match |= np.bitwise_count(queries ^ fingerprint) <= self._reach
        return has_match
