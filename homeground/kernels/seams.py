"""Clip outlines to the tile grid and dissolve the seams between the resulting pieces."""

from __future__ import annotations

import numpy as np

from homeground.kernels.arrays import dense_ids, run_ids, ragged_indices
from homeground.kernels.batches import Edges
from homeground.kernels.segments import cancel_opposite_edges, node, split

# Input vertices snap to even grid units, while tile lines fall on odd ones, offset from round degrees.
# No input edge can then coincide with a tile line, so shapes that touch always do so inside a tile.
VERTEX_STEP = 2
TILE_ORIGIN = 61_803_398_875
MIN_TILE_SIZE = 1 << 22


def on_tile_line(points: np.ndarray) -> np.ndarray:
    """Return a mask, per point and axis, of coordinates that could lie on a tile line at some tile size."""
    return (points - TILE_ORIGIN) & (MIN_TILE_SIZE - 1) == 0


def is_seam(edges: Edges) -> np.ndarray:
    """Return a mask of the seams: edges added only to close a clipped piece along its tile boundary."""
    return (on_tile_line(edges.start) & (edges.start == edges.end)).any(axis=1)


def _slice(edges: Edges, axis: int, size: int) -> tuple[Edges, np.ndarray, np.ndarray]:
    """Split outlines into closed strips. Return the edges and each strip's source group and index along `axis`."""
    _, low, high = edges.flip(edges.start[:, axis] > edges.end[:, axis])
    first_line = low[:, axis] // size + 1
    edge_idx, offset = ragged_indices(
        np.maximum((high[:, axis] - 1) // size - first_line + 1, 0)
    )
    low, delta = low[edge_idx], high[edge_idx] - low[edge_idx]
    fraction = ((first_line[edge_idx] + offset) * size - low[:, axis]) / delta[:, axis]
    edges, _ = split(
        edges, edge_idx, low + np.rint(delta * fraction[:, None]).astype(np.int64)
    )

    edges = edges.take(
        (edges.start[:, axis] != edges.end[:, axis])
        | (edges.start[:, axis] % size != 0)
    )
    grid_idx = np.minimum(edges.start, edges.end)[:, axis] // size
    strip, first_edge = dense_ids(edges.group, grid_idx)
    strips = edges.regroup(strip)
    return (
        strips.plus(_build_closing_seams(strips, axis, size)),
        edges.group[first_edge],
        grid_idx[first_edge],
    )


def _build_closing_seams(edges: Edges, axis: int, size: int) -> Edges:
    """Build edges along the clip lines, from where an outline exits its strip to where it re-enters."""
    points = np.concatenate([edges.end, edges.start])
    group = np.tile(edges.group, 2)
    boundary_idx = np.flatnonzero(points[:, axis] % size == 0)
    vertex_ids, first_idx = dense_ids(
        group[boundary_idx], points[boundary_idx, axis], points[boundary_idx, 1 - axis]
    )
    net_flow = np.cumsum(
        np.bincount(vertex_ids, np.where(boundary_idx < len(edges.group), 1, -1))
    ).astype(np.int64)
    gap_idx = run_ids(np.abs(net_flow))
    start_idx = boundary_idx[first_idx[gap_idx]]
    end_idx = boundary_idx[first_idx[gap_idx + 1]]
    return Edges(group[start_idx], points[start_idx], points[end_idx]).flip(
        net_flow[gap_idx] < 0
    )


def cut(edges: Edges, size: int) -> tuple[Edges, np.ndarray, np.ndarray, np.ndarray]:
    """Clip outlines into one closed piece per tile. Return the edges and each piece's source group, column and row."""
    shifted = Edges(edges.group, edges.start - TILE_ORIGIN, edges.end - TILE_ORIGIN)
    strips, source, column = _slice(shifted, 0, size)
    (piece, start, end), strip, row = _slice(strips, 1, size)
    return (
        Edges(piece, start + TILE_ORIGIN, end + TILE_ORIGIN),
        source[strip],
        column[strip],
        row,
    )


def clip_to_buffered_tiles(
    edges: Edges, size: int, margin: int
) -> tuple[Edges, np.ndarray, np.ndarray]:
    """Clip outlines to overlapping tiles buffered by `margin`.

    Return the pieces in tile-local coordinates, with each piece's source group and tile.
    Columns (or rows) of the same parity do not overlap, so they can be clipped in a single pass.
    """
    source = np.arange(edges.group.max(initial=-1) + 1)
    tile = np.zeros((edges.group.max(initial=-1) + 1, 2), np.int64)
    for axis, unit_vector in enumerate(np.eye(2, dtype=np.int64)):
        parity_results = []
        for parity in (0, 1):
            strips, parent, grid_idx = _slice(
                _translate_edges(edges, (margin - parity * size) * unit_vector),
                axis,
                2 * size,
            )
            # Each strip starts with its buffered tile. Shift that tile's upper bound to 0 and keep the negative side.
            strips = _translate_edges(
                strips,
                -(grid_idx[strips.group, None] * 2 * size + size + 2 * margin)
                * unit_vector,
            )
            pieces, strip, side = _slice(strips, axis, 4 * size)
            pieces = _translate_edges(
                pieces.take(side[pieces.group] < 0), (size + margin) * unit_vector
            )
            parity_results.append((pieces, parent[strip], 2 * grid_idx[strip] + parity))
        (even_edges, *_), (odd_edges, *_) = parity_results
        parent, grid_idx = (
            np.concatenate([result[i] for result in parity_results]) for i in (1, 2)
        )
        edges = even_edges.plus(
            odd_edges.regroup(odd_edges.group + len(parity_results[0][1]))
        )
        source = source[parent]
        tile = tile[parent] + grid_idx[:, None] * unit_vector
    return edges, source, tile


def _translate_edges(edges: Edges, offset: np.ndarray) -> Edges:
    return Edges(edges.group, edges.start + offset, edges.end + offset)


def dissolve_seams(edges: Edges) -> Edges:
    """Remove seams shared by adjacent pieces in the same group."""
    touches_tile_line = (on_tile_line(edges.start) | on_tile_line(edges.end)).any(
        axis=1
    )
    noded_edges, _ = node(edges.take(touches_tile_line))
    noded_edges, (weight,) = cancel_opposite_edges(
        noded_edges, np.ones((1, len(noded_edges.group)), np.int64)
    )
    return edges.take(~touches_tile_line).plus(noded_edges.flip(weight < 0))
