"""Length-limited canonical Huffman coding with table-based decoding of independent blocks."""

import numpy as np

# The decoding table has 2**n entries, where n is the longest code length.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return optimal prefix code lengths of at most `max_bits`, with 0 for symbols that never occur.

    Uses the package-merge algorithm of Larmore and Hirschberg. When counts tie, the lower symbol gets the longer
    code. If only one symbol occurs, it gets a one-bit code.
    """
    symbols = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(symbols) > 2**max_bits:
        raise ValueError(
            f"{len(symbols)} symbols need a limit that is large enough for them, and at most {MAX_CODE_BITS}."
        )
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    weights = counts[symbols].astype(np.int64)
    levels, packages = [], weights[:0]
    for _ in range(max_bits):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(symbols))
        packages = merged[order][: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(symbols) - 2, 1)
    for is_symbol in reversed(levels):
        n_symbols = int(is_symbol[:n_selected].sum())
        lengths[symbols[:n_symbols]] += 1
        n_selected = 2 * (n_selected - n_symbols)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from per-symbol code lengths. Codes are ordered by length, then by symbol.

    A bit stream is a sequence of 32-bit words, packed most significant bit first.
    """

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._bits = int(lengths.max(initial=1))
        symbols = np.flatnonzero(lengths)
        sorted_symbols = symbols[np.argsort(lengths[symbols], kind="stable")]
        n_entries = 1 << (self._bits - lengths[sorted_symbols].astype(np.int64))
        self._top_aligned = np.zeros(len(lengths), np.uint64)
        self._top_aligned[sorted_symbols] = (np.cumsum(n_entries) - n_entries).astype(
            np.uint64
        ) << (64 - self._bits)
        # Pack the code length into the low five bits so that one lookup returns both symbol and length.
        self._table = np.repeat(
            (sorted_symbols << 5 | lengths[sorted_symbols]).astype(np.uint32), n_entries
        )

    def encode(
        self, symbols: np.ndarray, block_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the encoded bit stream and its checkpoints: the bit offset of every `block_size`-th symbol."""
        symbols = symbols.astype(np.intp)
        lengths = self.lengths[symbols]
        if not lengths.all():
            raise ValueError("A symbol has no code.")
        offsets = np.cumsum(lengths, dtype=np.uint64) - lengths
        offsets_in_word = offsets & 31
        # Codes are shorter than a word, so a decrease in the in-word offset marks the first code of a new word.
        is_first_in_word = np.ones(len(symbols), bool)
        is_first_in_word[1:] = offsets_in_word[1:] < offsets_in_word[:-1]
        pairs = np.bitwise_or.reduceat(
            self._top_aligned[symbols] >> offsets_in_word,
            np.flatnonzero(is_first_in_word),
        )
        words = np.zeros(len(pairs) + 1, np.uint32)
        words[:-1] = pairs >> 32
        words[1:] |= pairs.astype(np.uint32)
        return words, offsets[::block_size]

    def decode(
        self, words: np.ndarray, checkpoints: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode one row of `block_size` symbols per checkpoint. Symbols past the end of the stream are undefined.

        Blocks are independent, so decoding is vectorised across them, with one table lookup per symbol.
        """
        pairs = words.astype(np.uint64) << 32
        pairs[:-1] |= words[1:]
        offsets = checkpoints.astype(np.uint64)
        entries = np.empty((block_size, len(offsets)), np.uint32)
        for step_entries in entries:
            lookahead = pairs.take((offsets >> 5).view(np.int64), mode="clip") << (
                offsets & 31
            )
            self._table.take(
                (lookahead >> (64 - self._bits)).view(np.int64),
                mode="clip",
                out=step_entries,
            )
            offsets += step_entries & 31
        return entries.T >> 5
