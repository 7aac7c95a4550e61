"""Boolean operations on outlines: split edges at intersections, then keep those that bound the result."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from homeground.kernels.arrays import (
    find_intersecting_boxes,
    components,
    dense_ids,
    indices_to_mask,
    run_ids,
    ragged_indices,
    sort_order,
    query_intervals,
)
from homeground.kernels.batches import UNITS_PER_DEGREE, Edges, points_equal

# A vertex within this many grid units of an edge counts as on it, to absorb rounding errors from earlier splits.
SNAP_TOLERANCE = 3
MAX_NODING_PASSES = 64
SMALL_GROUP = 2000
# Outlines are unioned incrementally when more than this many have a similar size and location.
OVERLAP_DEPTH_THRESHOLD = 8
MERGE_FAN_IN = 4


def cross_product(start: np.ndarray, end: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Return twice the triangle's signed area, positive if `point` is left of the line from `start` to `end`.

    The sign is exact. Integer products may overflow, but their difference is correct whenever the
    true value fits in int64.
    """
    (ux, uy), (vx, vy) = (end - start).T, (point - start).T
    estimate = ux.astype(float) * vy - uy.astype(float) * vx
    return np.where(np.abs(estimate) < 2.0**62, ux * vy - uy * vx, estimate)


def signed_areas(edges: Edges, group_count: int) -> np.ndarray:
    """Return the signed area of each closed outline in square degrees."""
    origin = edges.bounds(group_count)[0][edges.group]
    return np.bincount(
        edges.group, cross_product(origin, edges.start, edges.end), group_count
    ) / (2 * UNITS_PER_DEGREE**2)


def perimeters(edges: Edges, group_count: int) -> np.ndarray:
    """Return the total length of each group's edges in degrees."""
    return (
        np.bincount(edges.group, np.hypot(*(edges.end - edges.start).T), group_count)
        / UNITS_PER_DEGREE
    )


def split(
    edges: Edges, edge_idx: np.ndarray, points: np.ndarray
) -> tuple[Edges, np.ndarray]:
    """Split the indexed edges at the given points. Return all resulting edges and their parent edge indices."""
    targets = edges.take(edge_idx)
    projection = (
        (points - targets.start) * (targets.end - targets.start).astype(float)
    ).sum(axis=1)
    order = np.lexsort((*points.T, projection, edge_idx))
    parent = run_ids(np.bincount(edge_idx, minlength=len(edges.group)) + 1)
    segments = edges.take(parent)
    split_idx = edge_idx[order] + np.arange(len(edge_idx))
    segments.end[split_idx] = segments.start[split_idx + 1] = points[order]
    has_length = ~points_equal(segments.start, segments.end)
    return segments.take(has_length), parent[has_length]


def _find_candidate_pairs(
    edges: Edges, is_dirty: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield same-group edge pairs with intersecting bounding boxes and at least one dirty (unchecked) edge.

    Consecutive edges are skipped if they connect end to start and turn by at most 90 degrees.
    """
    active_idx = np.flatnonzero(np.isin(edges.group, edges.group[is_dirty]))
    (group, start, end), is_dirty = edges.take(active_idx), is_dirty[active_idx]
    dx, dy = (end - start).T.astype(float)
    continues_forward = points_equal(end[:-1], start[1:]) & (
        dx[:-1] * dx[1:] + dy[:-1] * dy[1:] >= 0
    )
    for i, j in find_intersecting_boxes(
        group, np.minimum(start, end), np.maximum(start, end)
    ):
        is_candidate = (is_dirty[i] | is_dirty[j]) & ~(
            (np.abs(i - j) == 1) & continues_forward[np.minimum(i, j)]
        )
        yield active_idx[i[is_candidate]], active_idx[j[is_candidate]]


def _on_edge_interior(edges: Edges, point: np.ndarray, cross: np.ndarray) -> np.ndarray:
    """Check whether each point lies on its edge, excluding endpoints, given the precomputed cross product."""
    (ax, ay), (bx, by) = (edges.start - point).T, (edges.end - point).T
    sign_x = np.sign(ax) * np.sign(bx)
    sign_y = np.sign(ay) * np.sign(by)
    is_between = (sign_x <= 0) & (sign_y <= 0) & (sign_x + sign_y < 0)
    return is_between & (
        np.abs(cross) <= SNAP_TOLERANCE * np.maximum(np.abs(bx - ax), np.abs(by - ay))
    )


def find_intersections(
    edges: Edges, is_dirty: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the edge index, point and proper-crossing flag for each intersection in an edge's interior."""
    intersections = [
        (np.empty(0, np.int64), np.empty((0, 2), np.int64), np.empty(0, bool))
    ]
    for i, j in _find_candidate_pairs(edges, is_dirty):
        edges_i, edges_j = edges.take(i), edges.take(j)
        crosses = np.ones(len(i), bool)
        for edge_idx, line, probe in ((i, edges_i, edges_j), (j, edges_j, edges_i)):
            cross_products = [
                cross_product(line.start, line.end, point)
                for point in (probe.start, probe.end)
            ]
            crosses &= cross_products[0] * cross_products[1] < 0
            for point, cross in zip((probe.start, probe.end), cross_products):
                touches = _on_edge_interior(line, point, cross)
                crosses &= ~touches
                intersections.append(
                    (edge_idx[touches], point[touches], np.zeros(touches.sum(), bool))
                )
        start_cross, end_cross = (cross[crosses, None] for cross in cross_products)
        _, start, end = edges_i.take(crosses)
        point = start + np.rint(
            (end - start) * (start_cross / (start_cross - end_cross))
        ).astype(np.int64)
        intersections += [
            (edge_idx[crosses], point, np.ones(len(point), bool)) for edge_idx in (i, j)
        ]
    return tuple(map(np.concatenate, zip(*intersections)))


def node(edges: Edges) -> tuple[Edges, np.ndarray]:
    """Split edges until each group's edges intersect only at endpoints. Return them with their source indices.

    Rounding intersections to the grid shifts edges slightly, so newly split edges are checked again.
    """
    source = np.arange(len(edges.group))
    is_dirty = np.ones(len(edges.group), bool)
    for _ in range(MAX_NODING_PASSES):
        edge_idx, points, _ = find_intersections(edges, is_dirty)
        if not len(edge_idx):
            return edges, source
        edges, parent = split(edges, edge_idx, points)
        source = source[parent]
        is_dirty = indices_to_mask(edge_idx, len(is_dirty))[parent]
    raise RuntimeError("Rounding keeps creating new crossings between edges")


def cancel_opposite_edges(
    edges: Edges, weights: np.ndarray
) -> tuple[Edges, np.ndarray]:
    """Orient all edges forwards, sum the signed weights of duplicates and drop edges that net to zero."""
    is_backward = edges.backward()
    edges, weights = edges.flip(is_backward), np.where(is_backward, -weights, weights)
    ids, first_idx = dense_ids(edges.group, *edges.start.T, *edges.end.T)
    totals = np.array(
        [np.bincount(ids, operand_weights) for operand_weights in weights], np.int64
    )
    is_nonzero = totals.any(axis=0)
    return edges.take(first_idx[is_nonzero]), totals[:, is_nonzero]


def find_edges_below(
    edges: Edges, probes: Edges
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of (edge, probe) indices for the forward edges that pass below each probe's midpoint."""
    start = 2 * edges.start
    end = 2 * edges.end
    midpoint = probes.start + probes.end
    left, right, x, y = start[:, 0].copy(), end[:, 0].copy(), *midpoint.T.copy()
    bottom = np.minimum(start[:, 1], end[:, 1])
    top = np.maximum(start[:, 1], end[:, 1])
    for edge, probe in query_intervals(edges.group, left, right, probes.group, x):
        is_candidate = (
            (bottom[edge] < y[probe])
            & (left[edge] <= x[probe])
            & (x[probe] < right[edge])
        )
        edge = edge[is_candidate]
        probe = probe[is_candidate]
        is_below = top[edge] < y[probe]
        ambiguous = np.flatnonzero(~is_below)
        is_below[ambiguous] = (
            cross_product(
                start[edge[ambiguous]], end[edge[ambiguous]], midpoint[probe[ambiguous]]
            )
            > 0
        )
        yield edge[is_below], probe[is_below]


def _label_chains(edges: Edges) -> tuple[np.ndarray, np.ndarray]:
    """Label unbranched chains, returning each edge's chain ID and one representative edge per chain.

    Winding numbers are constant along each side of a chain. For small groups, it is faster to treat
    every edge as its own chain.
    """
    edge_count = len(edges.group)
    if np.bincount(edges.group).max(initial=0) <= SMALL_GROUP:
        return np.arange(edge_count), np.arange(edge_count)
    vertex, first_idx = dense_ids(
        np.tile(edges.group, 2), *np.concatenate([edges.start, edges.end]).T
    )
    degree_two_idx = np.flatnonzero(np.bincount(vertex)[vertex] == 2)
    return dense_ids(
        components(
            degree_two_idx % edge_count,
            first_idx[vertex[degree_two_idx]] % edge_count,
            edge_count,
        )
    )


class Arrangement(NamedTuple):
    """Edges that intersect only at endpoints, with each operand's winding number on either side."""

    edges: Edges
    left: np.ndarray
    right: np.ndarray

    @classmethod
    def of(cls, *operands: Edges) -> Arrangement:
        edges, source = node(Edges(*map(np.concatenate, zip(*operands))))
        operand_ids = run_ids([len(operand.group) for operand in operands])[source]
        edges, weights = cancel_opposite_edges(
            edges, (operand_ids == np.arange(len(operands))[:, None]).astype(np.int64)
        )
        chain, first_edge = _label_chains(edges)
        winding_sums = weights[:, first_edge]
        for edge, probe in find_edges_below(edges, edges.take(first_edge)):
            for total, weight in zip(winding_sums, weights):
                np.add.at(total, probe, 2 * weight[edge])
        return cls(
            edges,
            (winding_sums[:, chain] + weights) // 2,
            (winding_sums[:, chain] - weights) // 2,
        )

    @classmethod
    def around(cls, subject: Edges, other: Edges, group_count: int) -> Arrangement:
        """Build a two-operand arrangement, pruning edges of `other` that cannot affect the subject's region."""
        low, high = (corner[other.group] for corner in subject.bounds(group_count))
        reaches_min_x = np.maximum(other.start, other.end)[:, 0] >= low[:, 0]
        return cls.of(
            subject,
            other.take(
                reaches_min_x & (np.minimum(other.start, other.end) <= high).all(axis=1)
            ),
        )

    def outline(self, inside: Callable[..., np.ndarray]) -> Edges:
        """Return the outline of the region whose winding numbers (one argument per operand) satisfy `inside`."""
        left = inside(*self.left)
        right = inside(*self.right)
        return self.edges.flip(right).take(left != right)


def classify_trivial_overlays(
    subject: Edges, other: Edges, group_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Check per group whether the edges of `other` avoid the subject's bounding box and, if so, enclose it."""
    low, high = subject.bounds(group_count)
    is_outside = np.maximum(other.start, other.end) < low[other.group]
    is_outside |= np.minimum(other.start, other.end) > high[other.group]
    is_trivial = ~indices_to_mask(
        other.group[~is_outside.any(axis=1)], group_count
    ) & indices_to_mask(subject.group, group_count)
    corners = Edges(np.arange(group_count), low, low).take(is_trivial)
    crossings = np.zeros(group_count, np.int64)
    for _, probe in find_edges_below(other.flip(other.backward()), corners):
        np.add.at(crossings, corners.group[probe], 1)
    return is_trivial, crossings % 2 == 1


def even_odd_outline(edges: Edges) -> Edges:
    """Return the outline of each group's rings under the even-odd fill rule."""
    return Arrangement.of(edges).outline(lambda winding: winding % 2 == 1)


def union(edges: Edges) -> Edges:
    """Return the outline of the union of each group's regions."""
    return Arrangement.of(edges).outline(lambda winding: winding > 0)


def group_outlines(edges: Edges, group_sizes: np.ndarray) -> Edges:
    """Combine consecutive outlines into groups of the given sizes.

    Heavily overlapping outlines are first unioned in small batches to avoid a quadratic number of
    intersections.
    """
    group_ids = run_ids(group_sizes)
    while True:
        nonempty_ids = np.flatnonzero(np.bincount(edges.group))
        low, high = (corner[nonempty_ids] for corner in edges.bounds(len(group_ids)))
        scale = np.log2((high - low).max(axis=1)).astype(np.int64)
        bucket, _ = dense_ids(group_ids[nonempty_ids], scale, *(low.T >> scale))
        order = sort_order(bucket)
        order = order[np.bincount(bucket)[bucket[order]] > OVERLAP_DEPTH_THRESHOLD]
        if not len(order):
            return edges.regroup(group_ids[edges.group])
        overlapping_ids, (_, position) = nonempty_ids[order], ragged_indices(
            np.bincount(bucket[order])
        )
        merge_target = np.full(len(group_ids), -1)
        merge_target[overlapping_ids] = overlapping_ids[
            np.arange(len(overlapping_ids)) - position % MERGE_FAN_IN
        ]
        regrouped = edges.regroup(merge_target[edges.group])
        edges = edges.take(regrouped.group < 0).plus(
            union(regrouped.take(regrouped.group >= 0))
        )
