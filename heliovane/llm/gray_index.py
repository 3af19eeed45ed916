"""A hierarchical index of 64-bit fingerprints in Gray code order, for Hamming distance range queries.

In Gray code order, neighbours differ in few bits, and every aligned range of ranks has a common bit prefix. Each
node represents one such range and stores only the bits common to its fingerprints that no ancestor already stores.
A search accumulates the probe's Hamming distance over these bits as it descends, and prunes a subtree as soon as
the distance exceeds the radius. Based on the HA-Index of Tang et al. (EDBT 2015).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

RANK_SHIFTS = (1, 2, 4, 8, 16, 32)
_PROBE_BATCH_SIZE = 1024


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return the rank of each fingerprint in the reflected binary Gray code."""
    ranks = fingerprints.copy()
    for shift in RANK_SHIFTS:
        ranks ^= ranks >> shift
    return ranks


def find_aligned_boundary(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the number in the interval (`low`, `high`] with the most trailing zero bits."""
    diff_mask = low ^ high
    for shift in RANK_SHIFTS:
        diff_mask |= diff_mask >> shift
    return high & ~(diff_mask >> 1)


class _Level(NamedTuple):
    mask: np.ndarray
    pattern: np.ndarray
    last_entry: np.ndarray
    first_child: np.ndarray


class GrayIndex:
    """An index of entries with distinct, ascending Gray `ranks`.

    An entry is a single fingerprint or a group, described by bitmasks of the bits set in all of its members (`ones`)
    and in none of them (`zeros`).
    """

    def __init__(self, ranks: np.ndarray, ones: np.ndarray, zeros: np.ndarray):
        self.ranks, self._levels = ranks, []
        ones, zeros = (np.append(bits, np.uint64(0)) for bits in (ones, zeros))
        ranges = np.array([[0, len(ranks)]])[: len(ranks)]
        ancestor_mask = np.zeros(1, np.uint64)
        while len(ranges):
            pattern = np.bitwise_and.reduceat(ones, ranges.ravel())[::2]
            shared_mask = pattern | np.bitwise_and.reduceat(zeros, ranges.ravel())[::2]
            is_internal = ranges[:, 1] - ranges[:, 0] > 1
            first_child = np.where(is_internal, 2 * np.cumsum(is_internal) - 2, -1)
            self._levels.append(
                _Level(
                    shared_mask & ~ancestor_mask, pattern, ranges[:, 1] - 1, first_child
                )
            )
            start, end = ranges[is_internal].T
            split = np.searchsorted(
                ranks, find_aligned_boundary(ranks[start], ranks[end - 1])
            )
            ranges = np.stack([start, split, split, end], axis=1).reshape(-1, 2)
            ancestor_mask = np.repeat(shared_mask[is_internal], 2)

    def search(
        self, probes: np.ndarray, radius: int, first_entry: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of (probe, entry) index pairs within `radius`, starting at each probe's `first_entry`.

        A group is returned if its shared bits do not rule out a member within `radius`.
        """
        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            probe_idx = np.arange(start, min(start + _PROBE_BATCH_SIZE, len(probes)))
            node = np.zeros_like(probe_idx)
            distances = np.zeros(len(probe_idx), np.uint8)
            matches = [np.zeros((0, 2), int)]
            for level in self._levels:
                distances += np.bitwise_count(
                    (probes[probe_idx] ^ level.pattern[node]) & level.mask[node]
                )
                is_candidate = (distances <= radius) & (
                    level.last_entry[node] >= first_entry[probe_idx]
                )
                child = level.first_child[node]
                leaf_idx = np.flatnonzero(is_candidate & (child < 0))
                internal_idx = np.flatnonzero(is_candidate & (child >= 0))
                matches.append(
                    np.stack(
                        [probe_idx[leaf_idx], level.last_entry[node[leaf_idx]]], axis=1
                    )
                )
                probe_idx = np.tile(probe_idx[internal_idx], 2)
                distances = np.tile(distances[internal_idx], 2)
                node = np.concatenate([child[internal_idx], child[internal_idx] + 1])
            yield np.concatenate(matches)
