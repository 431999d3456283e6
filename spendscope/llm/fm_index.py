"""An FM-index over integer symbols (Ferragina and Manzini, 2000) with vectorized queries."""

import numpy as np

from spendscope.llm import ragged

SAMPLE_RATE = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The input must end with a sentinel 0 that appears nowhere else.

    Each round sorts only the suffixes that are still tied. In natural language, few remain after the first round.
    """
    size = len(symbols)
    order = np.arange(size)
    tied = np.arange(size)
    rank = symbols.astype(np.int64)
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = (rank[suffixes] << 32) | rank[
            np.minimum(suffixes + prefix_length, size - 1)
        ]
        sort_idx = np.argsort(keys)
        suffixes = suffixes[sort_idx]
        is_group_start = np.diff(keys[sort_idx], prepend=-1) != 0
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_length = 2 * prefix_length
    return order


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self.ones_before = ragged.bounds_from_lengths(np.bitwise_count(self.blocks))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.blocks[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_idx = positions >> 6
        lower_bits_mask = (1 << (positions & 63).view(np.uint64)) - 1
        return self.ones_before[block_idx] + np.bitwise_count(
            self.blocks[block_idx] & lower_bits_mask
        )


class WaveletTree:
    """A wavelet tree in levelwise layout (a wavelet matrix), with one bit vector per symbol bit.

    Each level stably partitions the sequence by one bit, least significant first, so the leaves end up sorted. Tracing
    a position down a symbol's bits therefore gives the number of smaller symbols plus its rank at that position.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels: list[tuple[BitVector, int]] = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            zero_positions = np.flatnonzero(~bits)
            one_positions = np.flatnonzero(bits)
            self.levels.append((BitVector(bits), len(zero_positions)))
            symbols = symbols.take(np.concatenate([zero_positions, one_positions]))

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the number of smaller symbols plus the symbol's rank at each position (the LF mapping).

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for level, (bits, n_zeros) in enumerate(self.levels):
            ones_before = bits.rank(positions)
            is_bit_set = bits[positions] if symbols is None else symbols & (1 << level)
            positions = np.where(
                is_bit_set, n_zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """An index of positive symbols: their Burrows-Wheeler transform in a wavelet tree, plus a sampled suffix array."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_rate == 0
        self.size = len(text)
        self.largest_symbol = text.max()
        self.transform = WaveletTree(text[suffixes - 1])
        self.sampled = BitVector(is_sampled)
        self.samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array range matching each phrase ``symbols[start:end]``, using backward search."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self.size)
        n_invalid_before = ragged.bounds_from_lengths(
            (symbols < 1) | (symbols > self.largest_symbol)
        )
        high[n_invalid_before[ends] > n_invalid_before[starts]] = 0
        for step in range(1, (ends - starts).max(initial=0) + 1):
            active = np.flatnonzero((low < high) & (ends - step >= starts))
            symbol = symbols[ends[active] - step]
            low[active], high[active] = (
                self.transform.sorted_rank(bound[active], symbol)
                for bound in (low, high)
            )
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by following the LF mapping back to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self.sampled[rows]
            positions[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            rows = self.transform.sorted_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
