"""Assemble outline edges into rings and valid polygons."""

from __future__ import annotations

import numpy as np

from homeground.kernels.arrays import (
    components,
    dense_ids,
    indices_to_mask,
    offsets,
    ragged_indices,
    run_start_mask,
    sort_order,
)
from homeground.kernels.batches import UNITS_PER_DEGREE, Edges, Shapes
from homeground.kernels.segments import signed_areas, find_edges_below

HUG_INSIDE, HUG_OUTSIDE = -1, 1


def find_successors(edges: Edges, turn: int) -> np.ndarray:
    """Return each edge's successor index, or its own if it has none. `turn` selects the branch at junctions."""
    edge_count = len(edges.group)
    group, (x, y) = np.tile(edges.group, 2), np.concatenate([edges.start, edges.end]).T
    dx, dy = np.concatenate([edges.end - edges.start, edges.start - edges.end]).T
    half_edges = sort_order(vertex_ids := dense_ids(group, x, y)[0], np.arctan2(dy, dx))
    degree = np.bincount(vertex_ids)
    vertex, position = ragged_indices(degree)
    adjacent = np.empty_like(half_edges)
    adjacent[half_edges] = half_edges[
        offsets(degree)[vertex] + (position + turn) % degree[vertex]
    ]
    return np.where(
        adjacent[edge_count:] < edge_count, adjacent[edge_count:], np.arange(edge_count)
    )


def _find_cycles(successor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest index in each element's cycle and the number of steps to it, using pointer doubling."""
    root = np.arange(len(successor))
    steps = np.zeros(len(successor), np.int64)
    stride = 1
    while (is_lower := root[successor] < root).any():
        root = np.where(is_lower, root[successor], root)
        steps = np.where(is_lower, steps[successor] + stride, steps)
        successor = successor[successor]
        stride = 2 * stride
    return root, steps


def stretches(edges: Edges) -> tuple[Edges, np.ndarray]:
    """Order a partial polygon boundary into closed or open chains. Return the edges and each chain's source group."""
    edge_idx = np.arange(len(edges.group))
    successor = find_successors(edges, HUG_OUTSIDE)
    chain, first_edge = dense_ids(components(edge_idx, successor, len(edge_idx)))
    is_last = successor == edge_idx
    sizes = np.bincount(chain)
    open_chain_starts = np.flatnonzero(
        ~indices_to_mask(successor[~is_last], len(edge_idx))
    )
    first_edge[chain[open_chain_starts]] = open_chain_starts
    _, steps = _find_cycles(np.where(is_last, first_edge[chain], successor))
    order = np.empty_like(edge_idx)
    order[offsets(sizes)[chain] + (steps[first_edge[chain]] - steps) % sizes[chain]] = (
        edge_idx
    )
    return edges.regroup(chain).take(order), edges.group[first_edge]


def _find_enclosing_shells(
    edges: Edges, row_of_ring: np.ndarray, area: np.ndarray
) -> np.ndarray:
    """Map each hole (negative area) to its smallest enclosing shell, and every other ring to itself.

    Uses ray casting: a shell encloses a hole if it passes below it an odd number of times. Crossings
    are reduced to their parity after each chunk, since a large shape has far more crossings than edges.
    """
    ring = edges.group
    row_edges = edges.regroup(row_of_ring[edges.group]).flip(edges.backward())
    shell_edges = np.flatnonzero(area[ring] > 0)
    probes = np.flatnonzero((area[ring] <= 0) & run_start_mask(ring))
    enclosing_pairs = np.empty(0, np.int64)
    for edge_idx, probe_idx in find_edges_below(
        row_edges.take(shell_edges), row_edges.take(probes)
    ):
        hits = ring[probes[probe_idx]] * len(area) + ring[shell_edges[edge_idx]]
        pairs, crossings = np.unique(
            np.concatenate([enclosing_pairs, hits]), return_counts=True
        )
        enclosing_pairs = pairs[crossings % 2 == 1]
    hole, shell = np.divmod(enclosing_pairs, len(area))
    order = sort_order(hole, area[shell], shell)
    smallest = order[run_start_mask(hole[order])]
    shell_of_ring = np.arange(len(area))
    shell_of_ring[hole[smallest]] = shell[smallest]
    return shell_of_ring


def group_rings_into_polygons(rings: Shapes, edges: Edges) -> Shapes:
    """Group shells and holes into polygons. `edges` must be in ring order, with shells anticlockwise."""
    row = rings.row_of_ring
    ring_count = len(rings.polygon_of_ring)
    shell = _find_enclosing_shells(edges, row, signed_areas(edges, ring_count))
    order = np.lexsort((shell != np.arange(ring_count), shell))
    shells, polygon = np.unique(shell[order], return_inverse=True)
    sizes = np.bincount(rings.ring_of_point, minlength=ring_count)
    ring, position = ragged_indices(sizes[order])
    return Shapes(
        rings.points[offsets(sizes)[order][ring] + position],
        ring,
        polygon,
        row[shells],
        rings.rows,
    )


def _trace_rings(edges: Edges) -> tuple[Edges, np.ndarray]:
    """Order outlines into simple rings starting at their leftmost point. Return the edges and each ring's row.

    The first pass turns towards the interior at junctions, separating polygons that touch at a point.
    The second turns towards the exterior within each resulting cycle, separating holes from any
    shell or hole that they touch.
    """
    edges = edges.take(sort_order(edges.group, *edges.start.T, *edges.end.T))
    cycle, _ = _find_cycles(find_successors(edges, HUG_INSIDE))
    first_edge, steps_to_first = _find_cycles(
        find_successors(edges.regroup(cycle), HUG_OUTSIDE)
    )
    ring_starts, ring, sizes = np.unique(
        first_edge, return_inverse=True, return_counts=True
    )
    order = np.empty_like(ring)
    order[offsets(sizes)[ring] + -steps_to_first % sizes[ring]] = np.arange(len(ring))
    return edges.regroup(ring).take(order), edges.group[ring_starts]


def group_by_polygon(outlines: Edges) -> tuple[Edges, np.ndarray]:
    """Regroup outlines by connected polygon. Return the edges and each polygon's source group."""
    edges, row = _trace_rings(outlines)
    shells, polygon = np.unique(
        _find_enclosing_shells(edges, row, signed_areas(edges, len(row))),
        return_inverse=True,
    )
    return edges.regroup(polygon[edges.group]), row[shells]


def assemble_shapes(outlines: Edges, row_count: int) -> Shapes:
    """Build valid shapes in degrees, with closed rings, anticlockwise shells and clockwise holes."""
    edges, row = _trace_rings(outlines)
    sizes = np.bincount(edges.group)
    ring, position = ragged_indices(sizes + 1)
    points = (
        edges.start[offsets(sizes)[ring] + position % sizes[ring]] / UNITS_PER_DEGREE
    )
    return group_rings_into_polygons(
        Shapes(points, ring, np.arange(len(row)), row, row_count), edges
    )
