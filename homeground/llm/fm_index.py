"""An FM-index (Ferragina and Manzini, 2000) over the words of one shard, with batched phrase search."""

from __future__ import annotations

import numpy as np

from homeground.kernels.arrays import offsets, run_start_mask

SAMPLE_INTERVAL = 16


class BitVector:
    """A bit vector with cumulative counts per 64-bit word, so a rank query is a lookup plus a popcount."""

    def __init__(self, bits: np.ndarray) -> None:
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        self._words.view(np.uint8)[: (len(bits) + 7) // 8] = np.packbits(
            bits, bitorder="little"
        )
        self._ones_before = offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (self._words[positions >> 6] >> (positions & 63).view(np.uint64)) & 1 > 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """Symbol rank queries using one bit vector per level (the wavelet matrix of Claude and Navarro, 2012)."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self._levels = []
        for bit in reversed(range((alphabet_size - 1).bit_length())):
            goes_right = symbols & (1 << bit) != 0
            self._levels.append((bit, BitVector(goes_right)))
            symbols = symbols[
                np.concatenate(
                    [np.flatnonzero(~goes_right), np.flatnonzero(goes_right)]
                )
            ]
        self._leaf_start = np.zeros(alphabet_size, np.int64)
        starts = np.flatnonzero(run_start_mask(symbols))
        self._leaf_start[symbols[starts]] = starts

    @staticmethod
    def _descend(
        level: BitVector, positions: np.ndarray, goes_right: np.ndarray
    ) -> np.ndarray:
        ones_before = level.rank(positions)
        return np.where(goes_right, level.zeros + ones_before, positions - ones_before)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count occurrences of each symbol before the given position. Each symbol must occur in the sequence."""
        for bit, level in self._levels:
            positions = self._descend(level, positions, symbols & (1 << bit) != 0)
        return positions - self._leaf_start[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        symbols = np.zeros(len(positions), np.int64)
        for _, level in self._levels:
            goes_right = level[positions]
            symbols = 2 * symbols + goes_right
            positions = self._descend(level, positions, goes_right)
        return symbols, positions - self._leaf_start[symbols]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of the suffixes in lexicographic order. The last symbol must be the only 0.

    Uses prefix doubling, and each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    symbol_bits = max(1, int(symbols.max()).bit_length())
    keys = np.zeros(size, np.int64)
    prefix_len = min(62 // symbol_bits, 4)
    for offset in range(min(prefix_len, size)):
        keys[: size - offset] |= symbols[offset:].astype(np.int64) << symbol_bits * (
            prefix_len - 1 - offset
        )
    suffix_array = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[tied][sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        suffix_array[tied], rank[suffixes] = suffixes, np.maximum.accumulate(
            tied * is_run_start
        )
        still_tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_len]
        prefix_len = 2 * prefix_len
    return suffix_array


class FMIndex:
    """A substring index over a symbol sequence, which must contain every symbol from 1 to its maximum."""

    def __init__(self, symbols: np.ndarray) -> None:
        symbols = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(symbols)
        self._size = len(symbols)
        self._smaller = offsets(np.bincount(symbols))
        self._preceding = WaveletTree(symbols[suffix_array - 1], len(self._smaller) - 1)
        is_sampled = suffix_array % SAMPLE_INTERVAL == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the suffix array range `(low, high)` matching each phrase `symbols[starts[i]:ends[i]]`.

        Runs backward search on all phrases at once, dropping each when its range is empty. Symbol 0 never matches.
        """
        ranges = np.tile(np.array([[0], [self._size]]), len(starts))
        active = np.arange(len(starts))
        positions = ends - 1
        while len(active):
            symbol = symbols[positions]
            ranges[:, active] = (
                self._smaller[symbol] + self._preceding.rank(symbol, ranges[:, active])
            ) * (symbol > 0)
            still_active = (ranges[0, active] < ranges[1, active]) & (
                positions > starts[active]
            )
            active = active[still_active]
            positions = positions[still_active] - 1
        return ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text offsets by following the LF mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_INTERVAL):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            if not len(pending := pending[~is_sampled]):
                break
            symbol, rank = self._preceding.symbol_and_rank(rows[~is_sampled])
            rows = self._smaller[symbol] + rank
        return positions
