"""Multi-index hashing: find all 64-bit fingerprints within a Hamming radius using lookups on 16-bit blocks."""

import numpy as np

_N_BLOCKS, _BLOCK_VALUES = 4, 2**16
_BLOCK_FLAGS = 1 << np.arange(_N_BLOCKS, dtype=np.uint8)


class BlockIndex:
    """An index over a small set of fingerprints, optimised for a large number of probes.

    Each block has its own radius, chosen so that exceeding all of them implies exceeding `radius`. Any fingerprint
    within `radius` therefore matches in at least one block, so there are no false negatives. The Hamming neighbours
    of each block are precomputed, so a probe needs only one table lookup per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        # For each 16-bit value, a bitmask of the blocks in which it is a neighbour of an indexed fingerprint.
        self._flags = np.zeros(_BLOCK_VALUES, np.uint8)
        values = np.arange(_BLOCK_VALUES, dtype=np.int32)
        keys = []
        for block, block_values in enumerate(_split_into_blocks(fingerprints).T):
            neighbours = (
                block_values[:, None]
                ^ values[
                    np.bitwise_count(values).astype(int)
                    <= (radius - block) // _N_BLOCKS
                ]
            )
            self._flags[neighbours] |= _BLOCK_FLAGS[block]
            keys.append(block * _BLOCK_VALUES + neighbours)
        keys = np.concatenate(keys, axis=1)
        order = np.argsort(keys, axis=None)
        # Append a sentinel key that no block can produce.
        self._keys = np.append(keys.ravel()[order], _N_BLOCKS * _BLOCK_VALUES)
        self._owners = order // keys.shape[1]

    def search(self, probes: np.ndarray) -> list[tuple[int, int, int]]:
        """Return sorted (probe index, fingerprint index, distance) tuples for all pairs within the radius."""
        probe_blocks = _split_into_blocks(probes)
        matches = set()
        # Test all four flags of a probe at once as a single 32-bit integer.
        flags = self._flags.take(probe_blocks.ravel(), mode="wrap").view(
            np.uint32
        ) & _BLOCK_FLAGS.view(np.uint32)
        hits = (flags != 0).nonzero()[0]
        hit_idx, block = flags[hits].view(np.uint8).reshape(-1, _N_BLOCKS).nonzero()
        probe_idx = hits[hit_idx]
        entry_idx = self._keys.searchsorted(
            block * _BLOCK_VALUES + probe_blocks[probe_idx, block]
        )
        # Each iteration advances every probe to the next fingerprint stored under its key.
        while len(probe_idx):
            fingerprint_idx = self._owners[entry_idx]
            distance = np.bitwise_count(
                probes[probe_idx] ^ self._fingerprints[fingerprint_idx]
            )
            if len(match_idx := (distance <= self._radius).nonzero()[0]):
                matches.update(
                    zip(
                        probe_idx[match_idx].tolist(),
                        fingerprint_idx[match_idx].tolist(),
                        distance[match_idx].tolist(),
                    )
                )
            has_more = self._keys[entry_idx + 1] == self._keys[entry_idx]
            probe_idx = probe_idx[has_more]
            entry_idx = entry_idx[has_more] + 1
        return sorted(matches)


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _N_BLOCKS)
