"""Topology-preserving Douglas-Peucker line simplification.

A shortcut segment is accepted only if no other vertex lies between it and the chain it replaces
(de Berg, van Kreveld and Schirra, 1998). The check uses all original vertices, so each line can be
simplified independently without introducing crossings between lines.
"""

from __future__ import annotations

import numpy as np

from homeground.kernels.arrays import (
    find_intersecting_boxes,
    dense_ids,
    indices_to_mask,
    offsets,
    ragged_indices,
    iter_ragged_chunks,
    run_start_mask,
)
from homeground.kernels.batches import Edges, points_equal
from homeground.kernels.segments import SNAP_TOLERANCE, cross_product

CLEARANCE = 2 * SNAP_TOLERANCE


def simplify_lines(
    points: np.ndarray,
    line_ids: np.ndarray,
    group: np.ndarray,
    is_pinned: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Return a mask of the grid points retained after simplification.

    Pinned points are always retained, and both endpoints of each line must be pinned. Topology is
    only preserved within each group.
    """
    keep_mask = is_pinned.copy()
    deviation = np.zeros(len(points))
    farthest = np.zeros(len(points), np.int64)
    first, last = _kept_segments(keep_mask, line_ids)
    while len(first):
        is_active = np.isin(group, group[first])
        deviation[first] = 0
        first, last = _split_to_tolerance(points, keep_mask, first, last, tolerance)
        deviation[first], farthest[first] = find_farthest_points(points, first, last)
        encloses_point = indices_to_mask(
            first[_encloses_other_point(points, group, first, last, deviation[first])],
            len(points),
        )

        first, last = _kept_segments(keep_mask & is_active, line_ids)
        is_invalid = encloses_point[first] | _collapses_ring(
            Edges(group[first], points[first], points[last]), deviation[first]
        )
        first, last = first[is_invalid], last[is_invalid]
        keep_mask[farthest[first]] = True
        first, last = _split_ranges(first, farthest[first], last)
    return keep_mask


def _kept_segments(
    keep_mask: np.ndarray, line_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of consecutive retained points on each line."""
    retained_idx = np.flatnonzero(keep_mask)
    same_line = line_ids[retained_idx[:-1]] == line_ids[retained_idx[1:]]
    return retained_idx[:-1][same_line], retained_idx[1:][same_line]


def _split_ranges(
    first: np.ndarray, middle: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([first, middle]), np.concatenate([middle, last])


def _point_segment_distance(
    start: np.ndarray, end: np.ndarray, point: np.ndarray
) -> np.ndarray:
    (ex, ey), (px, py) = (end - start).T.astype(float), (point - start).T.astype(float)
    fraction = np.clip((px * ex + py * ey) / np.maximum(ex * ex + ey * ey, 1), 0, 1)
    return np.hypot(px - fraction * ex, py - fraction * ey)


def find_farthest_points(
    points: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distance and index of each shortcut's farthest skipped point. Each must skip at least one."""
    shortcut, offset = ragged_indices(last - first - 1)
    interior_idx = first[shortcut] + 1 + offset
    distance = _point_segment_distance(
        *(
            points.take(idx, axis=0)
            for idx in (first[shortcut], last[shortcut], interior_idx)
        )
    )
    max_distance = np.maximum.reduceat(distance, offsets(last - first - 1)[:-1])
    ties = np.flatnonzero(distance == max_distance[shortcut])
    tie_counts = np.bincount(shortcut[ties])
    return max_distance, interior_idx[ties[offsets(tie_counts)[:-1] + tie_counts // 2]]


def _split_to_tolerance(
    points: np.ndarray,
    keep_mask: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Split shortcuts until within tolerance, updating `keep_mask` in place. Return those that still skip points."""
    accepted = [np.empty((2, 0), np.int64)]
    while (skips_points := last - first > 1).any():
        first = first[skips_points]
        last = last[skips_points]
        deviation, farthest = find_farthest_points(points, first, last)
        needs_split = deviation > tolerance
        keep_mask[farthest[needs_split]] = True
        accepted.append(np.stack([first[~needs_split], last[~needs_split]]))
        first, last = _split_ranges(
            first[needs_split], farthest[needs_split], last[needs_split]
        )
    return tuple(np.concatenate(accepted, axis=1))


def _encloses_other_point(
    points: np.ndarray,
    group: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    deviation: np.ndarray,
) -> np.ndarray:
    """Check whether another point lies on or inside the ring formed by each shortcut and the chain it replaces."""
    encloses_point = np.zeros(len(first), bool)
    start = points[first]
    end = points[last]
    radius = deviation.astype(np.int64) + CLEARANCE + 1
    candidate_idx = np.flatnonzero(np.isin(group, group[first]))
    low = np.concatenate(
        [np.minimum(start, end) - radius[:, None], points[candidate_idx]]
    )
    high = np.concatenate(
        [np.maximum(start, end) + radius[:, None], points[candidate_idx]]
    )
    source = np.concatenate([first, candidate_idx])
    for shortcut, probe in find_intersecting_boxes(
        group[source], low, high, is_probe=np.arange(len(source)) >= len(first)
    ):
        point_idx = source[probe]
        outside_chain = (point_idx < first[shortcut]) | (point_idx > last[shortcut])
        shortcut = shortcut[outside_chain]
        point = points[point_idx[outside_chain]]
        is_near = (
            _point_segment_distance(start[shortcut], end[shortcut], point)
            <= radius[shortcut]
        )
        is_near &= ~points_equal(point, start[shortcut]) & ~points_equal(
            point, end[shortcut]
        )
        shortcut = shortcut[is_near]
        nearby_points = point[is_near]

        # Process in chunks to limit memory: a detailed outline has both many nearby points and many ring edges.
        edge_counts = (last - first + 1)[shortcut]
        for pair_idx, offset in iter_ragged_chunks(edge_counts):
            ring_start = first[shortcut[pair_idx]]
            point = nearby_points[pair_idx]
            edge_start = points[ring_start + offset]
            edge_end = points[ring_start + (offset + 1) % edge_counts[pair_idx]]
            crosses_ray = (edge_start[:, 0] <= point[:, 0]) != (
                edge_end[:, 0] <= point[:, 0]
            )
            crosses_ray &= (cross_product(edge_start, edge_end, point) > 0) == (
                edge_start[:, 0] < edge_end[:, 0]
            )
            encloses_point[
                shortcut[
                    np.bincount(pair_idx[crosses_ray], minlength=len(shortcut)) % 2 == 1
                ]
            ] = True
            encloses_point[
                shortcut[
                    pair_idx[
                        _point_segment_distance(edge_start, edge_end, point)
                        <= CLEARANCE
                    ]
                ]
            ] = True
    return encloses_point


def _collapses_ring(segments: Edges, deviation: np.ndarray) -> np.ndarray:
    """Check whether each shortcut has zero length or duplicates another segment with a smaller deviation."""
    group, start, end = segments.flip(segments.backward())
    segment_ids, _ = dense_ids(group, *start.T, *end.T)
    order = np.lexsort((deviation, segment_ids))
    is_duplicate = indices_to_mask(
        order[~run_start_mask(segment_ids[order])], len(deviation)
    )
    return (points_equal(start, end) | is_duplicate) & (deviation > 0)
