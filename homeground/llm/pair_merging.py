"""Vectorised byte-pair encoding (BPE) merges, using an inverted index of pair positions.

Words are concatenated into a doubly linked list of symbols. The index maps each merge rank to the positions
of its pair. Each step applies the lowest pending rank at all its positions, then indexes the new pairs formed
on either side. Stale positions are discarded lazily when their rank is processed.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from homeground.kernels.arrays import offsets, run_start_mask

_GAP, _MERGED_AWAY = -1, -2


class MergeTable:
    """Lookup table of BPE merge rules, stored as `(left, right, result)` token ids in rank order."""

    def __init__(self, triples: Sequence[tuple[int, int, int]]) -> None:
        self.triples = np.array(triples, np.int64).reshape(-1, 3)
        last_rank_by_token = {
            result: rank for rank, (_, _, result) in enumerate(triples)
        }
        if any(
            last_rank_by_token.get(token, -1) >= rank
            for rank, triple in enumerate(triples)
            for token in triple[:2]
        ):
            raise ValueError(
                "Every merge must come after the merges that make its parts"
            )
        keys = np.append(
            self.triples[:, 0] << 32 | self.triples[:, 1], np.iinfo(np.int64).max
        )
        self._ranks = np.argsort(keys)
        self._keys = keys[self._ranks]

    def find(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the mergeable pairs and the ranks of those pairs."""
        keys = left.astype(np.int64) << 32 | right
        indices = self._keys.searchsorted(keys)
        is_mergeable = self._keys[indices] == keys
        return is_mergeable, self._ranks[indices[is_mergeable]]


def merge_pairs(
    symbols: np.ndarray, bounds: np.ndarray, merges: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply merges to the words delimited by `bounds`, returning the token ids and the new word boundaries."""
    symbols = np.insert(symbols.astype(np.int32), bounds, _GAP)
    next_pos = np.arange(1, len(symbols) + 1, dtype=np.int32)
    prev_pos = np.arange(-1, len(symbols) - 1, dtype=np.int32)
    positions_by_rank: dict[int, list[np.ndarray]] = {}
    rank_heap: list[int] = []

    def index_pairs(positions: np.ndarray) -> None:
        is_mergeable, ranks = merges.find(
            symbols[positions], symbols[next_pos[positions]]
        )
        entries = np.sort(ranks << 32 | positions[is_mergeable])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = np.flatnonzero(run_start_mask(ranks))
        for rank, (start, stop) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), len(ranks)])
        ):
            if rank not in positions_by_rank:
                heapq.heappush(rank_heap, rank)
            positions_by_rank.setdefault(rank, []).append(positions[start:stop])

    for start in range(0, len(symbols) - 1, 1 << 19):
        index_pairs(np.arange(start, min(start + (1 << 19), len(symbols) - 1)))
    while rank_heap:
        rank = heapq.heappop(rank_heap)
        (left, right, result), merge_pos = merges.triples[
            rank
        ].tolist(), np.concatenate(positions_by_rank.pop(rank))
        merge_pos = merge_pos[
            (symbols[merge_pos] == left) & (symbols[next_pos[merge_pos]] == right)
        ]
        if left == right:
            merge_pos = _select_non_overlapping_pairs(np.unique(merge_pos), next_pos)
        symbols[merge_pos], symbols[next_pos[merge_pos]] = result, _MERGED_AWAY
        next_pos[merge_pos] = next_pos[next_pos[merge_pos]]
        prev_pos[next_pos[merge_pos]] = merge_pos
        index_pairs(np.concatenate([prev_pos[merge_pos], merge_pos]))

    is_token = symbols >= 0
    return symbols[is_token], offsets(is_token)[bounds + np.arange(len(bounds))]


def _select_non_overlapping_pairs(
    positions: np.ndarray, next_pos: np.ndarray
) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in "aaaa"), starting with the first."""
    indices = np.arange(len(positions))
    is_run_start = positions != np.roll(next_pos[positions], 1)
    return positions[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]
