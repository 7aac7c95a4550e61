"""Indexing utilities for vectorizing NumPy operations across all rows of a batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PAIRS_PER_CHUNK = 1 << 18
BOXES_FOR_TWO_STRIPS = 256


def offsets(counts: np.ndarray) -> np.ndarray:
    """Given run lengths, return the start offset of each run, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_ids(counts: np.ndarray) -> np.ndarray:
    """Given run lengths, return the run ID of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run lengths, return each element's run ID and its position within that run."""
    run_id = run_ids(counts)
    return run_id, np.arange(len(run_id)) - offsets(counts)[run_id]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def iter_ragged_chunks(counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield `ragged_indices` in chunks of about `PAIRS_PER_CHUNK` elements, without splitting runs."""
    chunk_starts = np.flatnonzero(
        run_start_mask(offsets(counts)[:-1] // PAIRS_PER_CHUNK)
    )
    for start, stop in zip(chunk_starts, [*chunk_starts[1:], len(counts)]):
        run_id, position = ragged_indices(counts[start:stop])
        run_id += start
        yield run_id, position


def _sort_and_mark_groups(
    first_key: np.ndarray, *other_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and a mask of where each distinct key tuple starts in sorted order.

    Keys must be exactly representable as doubles: pairs are packed into complex numbers, which sort
    lexicographically. Re-sorting nearly sorted data one key at a time is faster than `np.lexsort`.
    """
    order = np.argsort(first_key, kind="stable")
    is_start = run_start_mask(first_key[order])
    for key in other_keys:
        composite_key = np.cumsum(is_start) + 1j * key[order]
        permutation = np.argsort(composite_key, kind="stable")
        order = order[permutation]
        is_start = run_start_mask(composite_key[permutation])
    return order, is_start


def sort_order(*keys: np.ndarray) -> np.ndarray:
    """Return the indices of a stable sort by the given keys, most significant key first."""
    return _sort_and_mark_groups(*keys)[0]


def dense_ids(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based dense rank of each key tuple and the index of each rank's first occurrence."""
    order, is_start = _sort_and_mark_groups(*keys)
    ids = np.empty(len(order), np.int64)
    ids[order] = np.cumsum(is_start) - 1
    return ids, order[is_start]


def indices_to_mask(indices: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` that is true at the given indices."""
    return np.bincount(indices, minlength=size) > 0


def query_intervals(
    group: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    probe_group: np.ndarray,
    probe: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Range-join intervals to probes in the same group, yielding chunks of (interval, probe) indices.

    Positions are quantized to fit in one sort key with the group, so results may include false
    positives just outside an interval.
    """
    if not len(group) or not len(probe):
        return
    base = min(low.min(), probe.min())
    position_bits = int(max(high.max(), probe.max()) - base).bit_length()
    shift = max(
        0, position_bits + int(max(group.max(), probe_group.max())).bit_length() - 62
    )

    def pack_key(groups: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (groups << (position_bits - shift)) + ((positions - base) >> shift)

    keys = pack_key(probe_group, probe)
    order = np.argsort(keys)
    first_match = np.searchsorted(keys[order], pack_key(group, low), "left")
    counts = np.searchsorted(keys[order], pack_key(group, high), "right") - first_match
    for interval, offset in iter_ragged_chunks(counts):
        yield interval, order[first_match[interval] + offset]


def _assign_strips(
    group: np.ndarray, bottom: np.ndarray, top: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the box index, strip ID and a lowest-strip flag for every strip that each box overlaps."""
    strip_counts = (
        np.sqrt(np.bincount(group) / BOXES_FOR_TWO_STRIPS).astype(np.int64) + 1
    )
    min_y = np.full_like(strip_counts, 1 << 62)
    height = np.ones_like(strip_counts)
    np.minimum.at(min_y, group, bottom)
    np.maximum.at(height, group, (top - min_y[group]) // strip_counts[group] + 1)
    first_strip, last_strip = (
        (y - min_y[group]) // height[group] for y in (bottom, top)
    )
    box, offset = ragged_indices(last_strip - first_strip + 1)
    return box, (offsets(strip_counts)[group] + first_strip)[box] + offset, offset == 0


def find_intersecting_boxes(
    group: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    is_probe: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of unique index pairs for intersecting bounding boxes in the same group.

    If `is_probe` is given, the flagged boxes are points and only (unflagged box, point) pairs are
    yielded. Large groups are swept in horizontal strips to reduce the number of candidate pairs.
    """
    box, strip, is_lowest_strip = _assign_strips(group, low[:, 1], high[:, 1])
    (x0, y0), (x1, y1) = low.T.take(box, axis=1), high.T.take(box, axis=1)
    intervals = probes = np.arange(len(box))
    if is_probe is not None:
        intervals = intervals[~is_probe[box]]
        probes = probes[is_probe[box]]
    for i, j in query_intervals(
        strip[intervals], x0[intervals], x1[intervals], strip[probes], x0[probes]
    ):
        i, j = intervals[i], probes[j]
        overlaps_y = (y0[i] <= y1[j]) & (y0[j] <= y1[i]) & (i != j)
        i, j = i[overlaps_y], j[overlaps_y]
        dedup_mask = is_lowest_strip[i] | is_lowest_strip[j]
        if is_probe is None:
            dedup_mask &= (x0[i] < x0[j]) | ((x0[i] == x0[j]) & (i < j))
        yield box[i[dedup_mask]], box[j[dedup_mask]]


def components(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Label nodes 0..size-1 with the smallest node ID in their connected component, given (left, right) edges."""
    labels = np.arange(size)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
        is_unmerged = labels[left] != labels[right]
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
    return labels
