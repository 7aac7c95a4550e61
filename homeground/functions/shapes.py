"""Column functions that measure, validate, repair or simplify individual geometries in Arrow batches.

They take and return a geometry's `polygons`, in degrees. Geometries follow the even-odd rule: a point is
in the region if it is inside an odd number of rings. This is also well defined for invalid geometries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from homeground.functions.arrow import arrow_function
from homeground.functions.geometry import POLYGONS_TYPE
from homeground.functions.outlines import extract_region_edges
from homeground.kernels import rings, segments, thinning, validity
from homeground.kernels.arrays import indices_to_mask, offsets, ragged_indices
from homeground.kernels.batches import (
    UNITS_PER_DEGREE,
    Shapes,
    is_null,
    lengths,
    group_into_lists,
    points_from_arrow,
    points_to_arrow,
    record,
    to_grid,
    with_nulls,
)


def _is_invalid(polygons: pa.Array) -> np.ndarray:
    return validity.find_validity_errors(Shapes.from_arrow(polygons)).astype(bool)


def _replace(polygons: pa.Array, mask: np.ndarray, replacements: pa.Array) -> pa.Array:
    """Replace the rows selected by `mask` with `replacements`, in order."""
    take_idx = np.where(mask, len(mask) + np.cumsum(mask) - 1, np.arange(len(mask)))
    return pa.concat_arrays([polygons.cast(replacements.type), replacements]).take(
        take_idx
    )


def _grid_tolerance(tolerance: float) -> float:
    """Convert a tolerance to grid units, less a small margin so the bound also holds in double precision."""
    return tolerance * UNITS_PER_DEGREE - thinning.CLEARANCE


@arrow_function("double")
def region_area(polygons: pa.Array) -> pa.Array:
    """Compute the planar area of the even-odd region for coordinates of any magnitude; null for null input."""
    shapes, scale = Shapes.from_arrow(polygons).shrunk()
    areas = segments.signed_areas(
        extract_region_edges(shapes.to_arrow()), len(polygons)
    )
    return pa.array(areas * scale * scale, mask=is_null(polygons))


@arrow_function(POLYGONS_TYPE)
def pressed_into(
    polygons: pa.Array, *, box: tuple[float, float, float, float]
) -> pa.Array:
    """Clamp a geometry to the bounding box `(west, south, east, north)`. The region inside is unchanged."""
    shapes = Shapes.from_arrow(polygons)
    for axis, limit, clamp in zip(
        (0, 1, 0, 1), box, (np.maximum, np.maximum, np.minimum, np.minimum)
    ):
        (first, last), next_idx = shapes.ring_ends(), np.arange(
            1, len(shapes.points) + 1
        )
        next_idx[last] = first
        side = np.sign(shapes.points[:, axis] - limit)
        crossing_idx = np.flatnonzero(side * side[next_idx] < 0)
        start = shapes.points[crossing_idx]
        end = shapes.points[next_idx[crossing_idx]]
        intersections = (
            start
            + (end - start)
            * ((limit - start[:, axis]) / (end - start)[:, axis])[:, None]
        )
        points = np.insert(shapes.points, crossing_idx + 1, intersections, axis=0)
        points[:, axis] = clamp(points[:, axis], limit)
        ring_ids = np.insert(
            shapes.ring_of_point, crossing_idx + 1, shapes.ring_of_point[crossing_idx]
        )
        shapes = shapes._replace(points=points, ring_of_point=ring_ids)
    return with_nulls(shapes.to_arrow(), is_null(polygons))


@arrow_function("string")
def fault(polygons: pa.Array) -> pa.Array:
    """Return a message describing one Simple Features validity error, or null for a valid geometry."""
    errors = validity.find_validity_errors(Shapes.from_arrow(polygons))
    errors[is_null(polygons)] = "shape is missing"
    return pa.array(errors, pa.string())


@arrow_function(f"struct<repaired: boolean, polygons: {POLYGONS_TYPE}>")
def repair(polygons: pa.Array) -> pa.Array:
    """Replace each invalid geometry with its even-odd region. Valid and null geometries are unchanged."""
    is_invalid = _is_invalid(polygons)
    repaired_shapes = rings.assemble_shapes(
        extract_region_edges(polygons.filter(is_invalid)), int(is_invalid.sum())
    )
    return record(
        repaired=is_invalid,
        polygons=_replace(polygons, is_invalid, repaired_shapes.to_arrow()),
    )


@arrow_function(POLYGONS_TYPE)
def orient(polygons: pa.Array, *, clockwise: bool = False) -> pa.Array:
    """Orient a valid geometry's shells in the given winding order and its holes in the opposite order."""
    shapes = Shapes.from_arrow(polygons)
    num_rings = len(shapes.polygon_of_ring)
    ring_ids = shapes.ring_of_point
    needs_reversal = (segments.signed_areas(shapes.edges(), num_rings) > 0) != (
        shapes.is_shell != clockwise
    )
    point_idx = np.arange(len(ring_ids))
    ring_offsets = offsets(np.bincount(ring_ids, minlength=num_rings))
    take_idx = np.where(
        needs_reversal[ring_ids],
        ring_offsets[ring_ids] + ring_offsets[ring_ids + 1] - 1 - point_idx,
        point_idx,
    )
    return with_nulls(
        shapes._replace(points=shapes.points[take_idx]).to_arrow(), is_null(polygons)
    )


@arrow_function(POLYGONS_TYPE)
def thin(
    polygons: pa.Array, *, tolerance: float, known_valid: bool = False
) -> pa.Array:
    """Simplify a valid geometry by dropping points within `tolerance` degrees of the edge that replaces them.

    The geometry stays valid and keeps all its polygons and holes. Invalid geometries are unchanged;
    set `known_valid` to skip the validity check.
    """
    should_simplify = (
        ~is_null(polygons)
        if known_valid
        else ~is_null(polygons) & ~_is_invalid(polygons)
    )
    shapes = Shapes.from_arrow(polygons.filter(should_simplify))
    grid_points = to_grid(shapes.points)
    pinned = indices_to_mask(np.concatenate(shapes.ring_ends()), len(shapes.points))
    keep_mask = thinning.simplify_lines(
        grid_points,
        shapes.ring_of_point,
        shapes.row_of_point,
        pinned,
        _grid_tolerance(tolerance),
    )
    return _replace(polygons, should_simplify, shapes.keep_points(keep_mask).to_arrow())


@arrow_function("array<array<double>>")
def thin_line(
    line_then_obstacles: pa.Array,
    line_points: pa.Array,
    bent: pa.Array,
    *,
    tolerance: float,
) -> pa.Array:
    """Simplify the line formed by the first `line_points` points without moving it across the remaining points.

    Endpoints are preserved. Where `bent` is true, the line never collapses to a single segment.
    """
    sizes = lengths(line_then_obstacles)
    line_points = line_points.to_numpy()
    points, (row_ids, position) = points_from_arrow(
        line_then_obstacles.flatten()
    ), ragged_indices(sizes)
    grid_points = to_grid(points)
    pinned = (position == 0) | (position >= line_points[row_ids] - 1)
    bent_rows = np.flatnonzero(bent.to_numpy(zero_copy_only=False) & (line_points > 2))
    first = offsets(sizes)[bent_rows]
    pinned[
        thinning.find_farthest_points(
            grid_points, first, first + line_points[bent_rows] - 1
        )[1]
    ] = True
    is_obstacle = position >= line_points[row_ids]
    line_ids = np.cumsum((position == 0) | is_obstacle)
    keep_mask = (
        thinning.simplify_lines(
            grid_points, line_ids, row_ids, pinned, _grid_tolerance(tolerance)
        )
        & ~is_obstacle
    )
    return group_into_lists(
        points_to_arrow(points[keep_mask]), row_ids[keep_mask], len(sizes)
    )
