"""Column functions for outlines, the intermediate representation of a region between overlay steps.

An outline is an unordered array of directed edges on the integer grid, with the interior on their
left. Unlike rings, outlines can be split, shuffled and concatenated by Spark without bookkeeping.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from homeground.functions.arrow import arrow_function
from homeground.functions.geometry import POLYGONS_TYPE
from homeground.kernels import rings, seams, segments, thinning
from homeground.kernels.arrays import dense_ids, indices_to_mask, offsets
from homeground.kernels.batches import (
    UNITS_PER_DEGREE,
    Edges,
    Shapes,
    lengths,
    group_into_lists,
    pack_binary,
    record,
    points_equal,
    to_grid,
)
from homeground.kernels.segments import Arrangement

OUTLINE_TYPE = "array<struct<x1: bigint, y1: bigint, x2: bigint, y2: bigint>>"
TILE_TYPE = "struct<size: bigint, x: bigint, y: bigint>"
JUNCTION_TYPE = "struct<point: binary, heading: double>"
BBOX_TYPE = "struct<west: bigint, south: bigint, east: bigint, north: bigint>"


def extract_region_edges(polygons: pa.Array) -> Edges:
    """Extract the outline of each geometry in a batch using the even-odd rule. Accepts invalid geometries."""
    shapes = Shapes.from_arrow(polygons)
    edges = shapes.edges(seams.VERTEX_STEP)
    return segments.even_odd_outline(edges.regroup(shapes.row_of_ring[edges.group]))


def _group_outline_lists(outline_lists: pa.Array) -> Edges:
    return segments.group_outlines(
        Edges.from_arrow(outline_lists.flatten()), lengths(outline_lists)
    )


def _inside_both(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (one > 0) & (other > 0)


def _intersects(arrangement: Arrangement, num_rows: int) -> np.ndarray:
    edges = arrangement.edges
    group = np.tile(arrangement.edges.group, 2)
    vertex_ids, unique_idx = dense_ids(
        group, *np.concatenate([edges.start, edges.end]).T
    )
    is_shared = _inside_both(
        *(
            np.bincount(vertex_ids, np.tile(is_boundary, 2))
            for is_boundary in arrangement.left != arrangement.right
        )
    )
    return indices_to_mask(group[unique_idx[is_shared]], num_rows) | indices_to_mask(
        edges.group[_inside_both(*arrangement.left)], num_rows
    )


def _bounding_boxes(edges: Edges, num_groups: int) -> pa.Array:
    (west, south), (east, north) = (corner.T for corner in edges.bounds(num_groups))
    return record(west=west, south=south, east=east, north=north)


@arrow_function(OUTLINE_TYPE)
def from_polygons(polygons: pa.Array) -> pa.Array:
    """Convert polygons to an outline using the even-odd rule. Null input produces an empty outline."""
    return extract_region_edges(polygons).to_arrow(len(polygons))


@arrow_function(POLYGONS_TYPE)
def to_polygons(outline: pa.Array) -> pa.Array:
    """Build valid polygons from an outline or its concatenated pieces, dissolving the tile seams."""
    shapes = rings.assemble_shapes(
        seams.dissolve_seams(Edges.from_arrow(outline)), len(outline)
    )
    points = to_grid(shapes.points)
    pinned = ~seams.on_tile_line(points).any(axis=1)
    pinned[np.concatenate(shapes.ring_ends())] = True
    keep_mask = thinning.simplify_lines(
        points,
        shapes.ring_of_point,
        shapes.row_of_point,
        pinned,
        segments.SNAP_TOLERANCE,
    )
    return shapes.keep_points(keep_mask).to_arrow()


@arrow_function(
    f"array<struct<tile: {TILE_TYPE}, box: {BBOX_TYPE}, area: double, outline: {OUTLINE_TYPE}>>"
)
def cut(outline: pa.Array, *, size: int) -> pa.Array:
    """Split a region into one piece for each tile of the given size that it overlaps."""
    pieces, source_rows, x, y = seams.cut(Edges.from_arrow(outline), size)
    num_pieces = len(source_rows)
    fields = record(
        tile=record(size=np.full(num_pieces, size), x=x, y=y),
        box=_bounding_boxes(pieces, num_pieces),
        area=segments.signed_areas(pieces, num_pieces),
        outline=pieces.to_arrow(num_pieces),
    )
    return group_into_lists(fields, source_rows, len(outline))


@arrow_function(OUTLINE_TYPE)
def union(outlines: pa.Array) -> pa.Array:
    """Compute the union of an array of outlines."""
    return segments.union(_group_outline_lists(outlines)).to_arrow(len(outlines))


@arrow_function(f"struct<area: double, outline: {OUTLINE_TYPE}>")
def intersection(outline: pa.Array, other: pa.Array) -> pa.Array:
    """Compute the intersection of two regions. Passing the smaller region first is faster."""
    num_rows = len(outline)
    overlap = Arrangement.around(
        Edges.from_arrow(outline), Edges.from_arrow(other), num_rows
    ).outline(_inside_both)
    return record(
        area=segments.signed_areas(overlap, num_rows),
        outline=overlap.to_arrow(num_rows),
    )


@arrow_function(f"struct<meets: boolean, area: double, outline: {OUTLINE_TYPE}>")
def difference(outline: pa.Array, others: pa.Array) -> pa.Array:
    """Subtract an array of outlines from a region, and report whether any of them intersects it."""
    num_rows = len(outline)
    arrangement = Arrangement.around(
        Edges.from_arrow(outline), _group_outline_lists(others), num_rows
    )
    remainder = arrangement.outline(lambda subject, mask: (subject > 0) & (mask <= 0))
    return record(
        meets=_intersects(arrangement, num_rows),
        area=segments.signed_areas(remainder, num_rows),
        outline=remainder.to_arrow(num_rows),
    )


def _overlay_outlines(
    outline: pa.Array, other: pa.Array
) -> tuple[Arrangement, np.ndarray, np.ndarray]:
    """Return the arrangement of non-trivial pairs, a mask of pieces contained in `other`, and the intersection areas."""
    num_rows = len(outline)
    subject = Edges.from_arrow(outline)
    clip = Edges.from_arrow(other)
    is_trivial, is_contained = segments.classify_trivial_overlays(
        subject, clip, num_rows
    )
    arrangement = Arrangement.around(
        subject.take(~is_trivial[subject.group]), clip, num_rows
    )
    return (
        arrangement,
        is_contained,
        segments.signed_areas(
            arrangement.outline(_inside_both).plus(
                subject.take(is_contained[subject.group])
            ),
            num_rows,
        ),
    )


@arrow_function("double")
def shared_area(outline: pa.Array, other: pa.Array) -> pa.Array:
    return pa.array(_overlay_outlines(outline, other)[2])


@arrow_function("struct<meets: boolean, area: double, length: double>")
def contact(outline: pa.Array, other: pa.Array) -> pa.Array:
    """Return whether two pieces in the same tile intersect, their overlap area and their shared boundary length."""
    num_rows, (arrangement, is_contained, area) = len(outline), _overlay_outlines(
        outline, other
    )
    is_shared_boundary = _inside_both(
        *(arrangement.left != arrangement.right)
    ) & ~seams.is_seam(arrangement.edges)
    return record(
        meets=is_contained | _intersects(arrangement, num_rows),
        area=area,
        length=segments.perimeters(
            arrangement.edges.take(is_shared_boundary), num_rows
        ),
    )


@arrow_function(
    f"array<struct<box: {BBOX_TYPE}, area: double, perimeter: double, shore: {OUTLINE_TYPE}, seams: {OUTLINE_TYPE}>>"
)
def faces(outline: pa.Array) -> pa.Array:
    """Split a piece into connected polygons, separating true boundary edges (`shore`) from tile seams."""
    edges, source_rows = rings.group_by_polygon(Edges.from_arrow(outline))
    num_faces = len(source_rows)
    is_seam = seams.is_seam(edges)
    fields = record(
        box=_bounding_boxes(edges, num_faces),
        area=segments.signed_areas(edges, num_faces),
        perimeter=segments.perimeters(edges.take(~is_seam), num_faces),
        shore=edges.take(~is_seam).to_arrow(num_faces),
        seams=edges.take(is_seam).to_arrow(num_faces),
    )
    return group_into_lists(fields, source_rows, len(outline))


@arrow_function(
    f"array<struct<area: double, start: {JUNCTION_TYPE}, inner: binary, end: {JUNCTION_TYPE}, closed: boolean>>"
)
def ring_stretches(shore: pa.Array) -> pa.Array:
    """Split a polygon's boundary within a tile into chains of consecutive ring edges.

    Each chain includes its contribution to the ring's signed area and its points packed as big-endian doubles.
    """
    (chain_ids, start, end), source_rows = rings.stretches(Edges.from_arrow(shore))
    (x1, y1), (x2, y2), chain_offsets = start.T, end.T, offsets(np.bincount(chain_ids))
    first = chain_offsets[:-1]
    last = chain_offsets[1:] - 1
    unit_offsets = np.arange(len(chain_offsets))

    def pack_points(points: np.ndarray, point_offsets: np.ndarray) -> pa.Array:
        return pack_binary((points / UNITS_PER_DEGREE).astype(">f8"), 2 * point_offsets)

    def build_junction(points: np.ndarray, edge_idx: np.ndarray) -> pa.Array:
        return record(
            point=pack_points(points[edge_idx], unit_offsets),
            heading=np.arctan2((y2 - y1)[edge_idx], (x2 - x1)[edge_idx]),
        )

    fields = record(
        area=np.bincount(chain_ids, (x1 - x2) * ((y1 + y2) / 2)) / UNITS_PER_DEGREE**2,
        start=build_junction(start, first),
        inner=pack_points(
            np.delete(start, first, axis=0), chain_offsets - unit_offsets
        ),
        end=build_junction(end, last),
        closed=points_equal(start[first], end[last]),
    )
    return group_into_lists(fields, source_rows, len(shore))
