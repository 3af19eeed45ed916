"""Compute sliding-window SimHashes over a sequence of word hashes, for multiple window sizes.

A window's 64 per-bit counters are stored as bit planes: plane k holds bit k of every counter. One bitwise operation
therefore updates all 64 counters. Larger windows are built incrementally by adding the counts of subsequent hashes.
"""

from collections.abc import Iterable, Iterator

import numpy as np


def simhash(hashes: np.ndarray) -> np.uint64:
    """Return the SimHash of `hashes`: the bits that are set in more than half of them."""
    bit_counts = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.uint64)[0]


def window_simhashes(
    hashes: np.ndarray, sizes: Iterable[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each size with the SimHashes of its windows. `sizes` must be ascending; oversized ones are skipped."""
    sizes = [size for size in sizes if size <= len(hashes)]
    counts_by_power, current_size = [hashes[None]], 1
    counts = np.pad(hashes[None], [(0, max(sizes, default=1).bit_length() - 1), (0, 0)])
    for size in sizes:
        while current_size < size:
            power = min(size - current_size, current_size).bit_length() - 1
            while len(counts_by_power) <= power:
                half_size = 2 ** (len(counts_by_power) - 1)
                counts_by_power.append(
                    np.pad(counts_by_power[-1][:, :-half_size], [(0, 1), (0, 0)])
                )
                _add_bit_counts(counts_by_power[-1], counts_by_power[-2][:, half_size:])
            counts = counts[:, : -(2**power)]
            _add_bit_counts(
                counts[: (current_size + 2**power).bit_length()],
                counts_by_power[power][:, current_size:],
            )
            current_size += 2**power
        yield size, _bits_above_threshold(counts[: size.bit_length()], size // 2)


def _add_bit_counts(counts: np.ndarray, addend: np.ndarray) -> None:
    """Add `addend` to `counts` in place. `addend` must have fewer bit planes."""
    carry = counts[0] & addend[0]
    next_carry = np.empty_like(counts[0])
    counts[0] ^= addend[0]
    for plane_index, plane in enumerate(counts[1:], start=1):
        np.bitwise_and(plane, carry, out=next_carry)
        plane ^= carry
        if plane_index < len(addend):
            next_carry |= plane & addend[plane_index]
            plane ^= addend[plane_index]
        carry, next_carry = next_carry, carry


def _bits_above_threshold(counts: np.ndarray, threshold: int) -> np.ndarray:
    """Return masks of the bits whose count exceeds `threshold`, comparing from the least significant plane up."""
    lowest_zero_bit = (threshold ^ (threshold + 1)).bit_length() - 1
    is_above = counts[lowest_zero_bit].copy()
    for plane_index, plane in enumerate(
        counts[lowest_zero_bit + 1 :], start=lowest_zero_bit + 1
    ):
        (np.bitwise_and if threshold >> plane_index & 1 else np.bitwise_or)(
            is_above, plane, out=is_above
        )
    return is_above
