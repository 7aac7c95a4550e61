"""Tokenize a batch of texts into flat word arrays, and hash word n-grams."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from homeground.kernels.arrays import offsets, ragged_indices
from homeground.kernels.batches import group_into_lists, pack_binary, record
from homeground.llm.batches import unpack_binary

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_class_table(pattern: bytes) -> bytes:
    """Build a `bytes.translate` table that maps bytes matching the pattern to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
LETTER_OR_DIGIT = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class TokenizedTexts:
    """Word `i` is `content[starts[i]:stops[i]]`; text `t` has the words from `bounds[t]` up to `bounds[t + 1]`."""

    content: bytes
    in_word: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array | pa.ChunkedArray,
        word_bytes: bytes = NOT_SPACE,
        fold_case: bool = False,
    ) -> TokenizedTexts:
        """Split each text into maximal runs of `word_bytes`. Nulls have no words; `fold_case` lowercases A-Z only."""
        data, text_starts = unpack_binary(texts, np.uint8)
        content = data.tobytes().lower() if fold_case else data.tobytes()
        in_word = np.frombuffer(content.translate(word_bytes), bool)
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[1:-1] = ~(in_word[1:] & in_word[:-1])
        is_boundary[text_starts] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        stops = np.flatnonzero(in_word & is_boundary[1:]) + 1
        return cls(
            content,
            in_word,
            text_starts,
            starts,
            stops,
            np.searchsorted(starts, text_starts),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def lengths(self) -> np.ndarray:
        return self.stops - self.starts

    def strings(self) -> pa.Array:
        """Return all words in order, as UTF-8 in a binary array."""
        return pack_binary(
            np.frombuffer(self.content, np.uint8)[self.in_word], offsets(self.lengths)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed eight bytes at a time."""
        lanes = np.ndarray(
            len(self.content) + 1, "<u8", self.content + bytes(8), strides=(1,)
        )

        def hash_lanes(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            values = lanes[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return splitmix64_finalize(
                values + remaining.astype(np.uint64) * np.uint64(_HASH_BASE)
            )

        hashes = hash_lanes(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        word_idx, lane_idx = ragged_indices((self.lengths[long_words] - 1) // 8)
        word_idx = long_words[word_idx]
        lane_offset = 8 * (lane_idx + 1)
        np.add.at(
            hashes,
            word_idx,
            hash_lanes(
                self.starts[word_idx] + lane_offset,
                self.lengths[word_idx] - lane_offset,
            ),
        )
        return hashes

    def windows(
        self, size: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the `(text, start word, end word)` indices of every sliding window of `size` words within a text.

        With `keep_short`, a non-empty text with fewer than `size` words produces a single window.
        """
        sizes = (
            np.clip(self.counts, 1, size)
            if keep_short
            else np.full(len(self.counts), size)
        )
        text_idx, position = ragged_indices(np.maximum(self.counts - sizes + 1, 0))
        start = self.bounds[text_idx] + position
        return text_idx, start, start + sizes[text_idx]

    def run_hashes(
        self, start: np.ndarray, end: np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """Compute a 64-bit rolling hash of each word range, in O(1) per range. Each seed gives an independent hash."""
        values = (
            splitmix64_finalize(self.hashes + np.uint64(seed)) if seed else self.hashes
        )
        powers, inverses = (
            np.cumprod(np.full(len(values), pow(_HASH_BASE, n, 1 << 64), np.uint64))
            for n in (1, -1)
        )
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers, out=prefix_sums[1:])
        return splitmix64_finalize(
            (prefix_sums[end] - prefix_sums[start]) * inverses[start]
        )

    def covered(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return a mask of the words covered by any `[start, end)` range."""
        size = len(self.starts) + 1
        return (
            np.cumsum(
                np.bincount(start, minlength=size) - np.bincount(end, minlength=size)
            )[:-1]
            > 0
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word boolean or integer values for each text."""
        return np.diff(offsets(values)[self.bounds])

    def spans(self, word_mask: np.ndarray) -> pa.Array:
        """Return each text's maximal runs of selected words as `SPANS_TYPE`, with end-exclusive code point offsets."""
        is_boundary = np.ones(len(word_mask) + 1, bool)
        is_boundary[1:-1] = word_mask[1:] != word_mask[:-1]
        is_boundary[self.bounds] = True
        first = np.flatnonzero(word_mask & is_boundary[:-1])
        last = np.flatnonzero(word_mask & is_boundary[1:])
        text_idx = np.searchsorted(self.bounds, first, "right") - 1
        continuation_bytes = np.flatnonzero(
            np.frombuffer(self.content, np.uint8) >> 6 == 0b10
        )
        byte_offsets = np.stack(
            [self.text_starts[text_idx], self.starts[first], self.stops[last]]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_bytes, byte_offsets
        )
        return group_into_lists(
            record(start=start - text_start, end=end - text_start),
            text_idx,
            len(self.counts),
        )
