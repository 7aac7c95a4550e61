"""Flat NumPy representations of batches of shapes and outlines, with Arrow conversions.

Overlay operations use an integer grid with a resolution of 1e-12 degrees. Coordinates with up to
eleven decimal places convert losslessly, so collinearity and point equality tests are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from homeground.kernels.arrays import offsets, run_ids, run_start_mask

UNITS_PER_DEGREE = 1e12
MAX_DEGREES = 2000
EDGE_FIELDS = ("x1", "y1", "x2", "y2")


def to_grid(points: np.ndarray, step: int = 1) -> np.ndarray:
    """Convert degrees to grid units, rounded to the nearest multiple of `step`."""
    if not np.all(np.abs(points) <= MAX_DEGREES):
        raise ValueError(
            "Coordinates must be finite degrees; reproject the layer first"
        )
    return np.rint(points * (UNITS_PER_DEGREE / step)).astype(np.int64) * step


def lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, treating null lists as empty."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def is_null(values: pa.Array) -> np.ndarray:
    return values.is_null().to_numpy(zero_copy_only=False)


def with_nulls(values: pa.Array, mask: np.ndarray) -> pa.Array:
    return values.take(pa.array(np.arange(len(values)), mask=mask))


def chunks(batches: Iterable[pa.RecordBatch], max_bytes: int) -> Iterator[pa.Table]:
    """Combine a task's record batches into tables, flushing once the buffer reaches `max_bytes`."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def slices(columns: Sequence[pa.Array], max_bytes: int) -> Iterator[Sequence[pa.Array]]:
    """Split a batch's columns into row slices of at most `max_bytes`. An oversized row gets its own slice."""
    middle = len(columns[0]) // 2
    if not middle or sum(column.nbytes for column in columns) <= max_bytes:
        yield columns
        return
    yield from slices([column[:middle] for column in columns], max_bytes)
    yield from slices([column[middle:] for column in columns], max_bytes)


def group_into_lists(
    values: pa.Array, parent_ids: np.ndarray, list_count: int
) -> pa.Array:
    """Group values into `list_count` lists. Values must already be sorted by parent ID."""
    return pa.ListArray.from_arrays(
        offsets(np.bincount(parent_ids, minlength=list_count)), values
    )


def pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the slices between consecutive `bounds` as binary values, the cheapest format for shuffling numbers."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def record(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class Edges(NamedTuple):
    """Directed segments in grid coordinates. When a group forms an outline, its interior is left of each edge."""

    group: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def from_arrow(cls, outlines: pa.Array) -> Edges:
        x1, y1, x2, y2 = (field.to_numpy() for field in outlines.flatten().flatten())
        return cls(
            run_ids(lengths(outlines)),
            np.column_stack([x1, y1]),
            np.column_stack([x2, y2]),
        )

    def to_arrow(self, group_count: int) -> pa.Array:
        edges = self.take(np.argsort(self.group, kind="stable"))
        return group_into_lists(
            record(**dict(zip(EDGE_FIELDS, [*edges.start.T, *edges.end.T]))),
            edges.group,
            group_count,
        )

    def take(self, selection: np.ndarray) -> Edges:
        indices = np.flatnonzero(selection) if selection.dtype == bool else selection
        return Edges(*(column.take(indices, axis=0) for column in self))

    def plus(self, other: Edges) -> Edges:
        return Edges(*map(np.concatenate, zip(self, other)))

    def regroup(self, group: np.ndarray) -> Edges:
        return Edges(group, self.start, self.end)

    def flip(self, mask: np.ndarray) -> Edges:
        mask = mask[:, None]
        return Edges(
            self.group,
            np.where(mask, self.end, self.start),
            np.where(mask, self.start, self.end),
        )

    def backward(self) -> np.ndarray:
        """Return a mask of the edges that point leftwards or straight down."""
        dx, dy = (self.end - self.start).T
        return (dx < 0) | ((dx == 0) & (dy < 0))

    def bounds(self, group_count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each closed outline's lower-left and upper-right bounds. Empty groups have inverted bounds."""
        low = np.full((2, group_count), 1 << 62)
        high = np.full((2, group_count), -(1 << 62))
        for axis in (0, 1):
            np.minimum.at(low[axis], self.group, self.start[:, axis])
            np.maximum.at(high[axis], self.group, self.start[:, axis])
        return low.T, high.T


class Shapes(NamedTuple):
    """A batch of multipolygons, stored as a flat point array with parent indices for each nesting level."""

    points: np.ndarray
    ring_of_point: np.ndarray
    polygon_of_ring: np.ndarray
    row_of_polygon: np.ndarray
    rows: int

    @classmethod
    def from_arrow(cls, shapes: pa.Array) -> Shapes:
        polygons = shapes.flatten()
        rings = polygons.flatten()
        parent_ids = (run_ids(lengths(level)) for level in (rings, polygons, shapes))
        return cls(points_from_arrow(rings.flatten()), *parent_ids, len(shapes))

    @classmethod
    def from_lists(cls, shapes: Sequence[Sequence[Sequence[np.ndarray]]]) -> Shapes:
        """Build a batch from shapes given as lists of polygons, each a list of point arrays."""
        polygons = [polygon for shape in shapes for polygon in shape]
        rings = [ring for polygon in polygons for ring in polygon]
        parent_ids = (
            run_ids(np.fromiter(map(len, level), np.int64))
            for level in (rings, polygons, shapes)
        )
        return cls(np.concatenate([np.empty((0, 2)), *rings]), *parent_ids, len(shapes))

    def to_lists(self) -> list[list[list[np.ndarray]]]:
        items = self.points
        levels = (self.ring_of_point, self.polygon_of_ring, self.row_of_polygon)
        for parent_ids, size in zip(
            levels, (len(self.polygon_of_ring), len(self.row_of_polygon), self.rows)
        ):
            items = [
                items[start:stop]
                for start, stop in pairwise(
                    offsets(np.bincount(parent_ids, minlength=size))
                )
            ]
        return items

    def to_arrow(self) -> pa.Array:
        rings = group_into_lists(
            points_to_arrow(self.points), self.ring_of_point, len(self.polygon_of_ring)
        )
        polygons = group_into_lists(
            rings, self.polygon_of_ring, len(self.row_of_polygon)
        )
        return group_into_lists(polygons, self.row_of_polygon, self.rows)

    @property
    def row_of_ring(self) -> np.ndarray:
        return self.row_of_polygon[self.polygon_of_ring]

    @property
    def row_of_point(self) -> np.ndarray:
        return self.row_of_ring[self.ring_of_point]

    @property
    def is_shell(self) -> np.ndarray:
        return run_start_mask(self.polygon_of_ring)

    def keep_points(self, mask: np.ndarray) -> Shapes:
        return self._replace(
            points=self.points[mask], ring_of_point=self.ring_of_point[mask]
        )

    def shrunk(self) -> tuple[Shapes, np.ndarray]:
        """Scale each shape down losslessly by a power of two to fit the grid. Return the shapes and divisors."""
        max_abs_coord = np.full(self.rows, MAX_DEGREES / 2)
        np.maximum.at(
            max_abs_coord, self.row_of_point, np.maximum(*np.abs(self.points).T)
        )
        divisor = np.ldexp(1.0, np.frexp(max_abs_coord / MAX_DEGREES)[1])
        return (
            self._replace(points=self.points / divisor[self.row_of_point, None]),
            divisor,
        )

    def ring_ends(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last point indices of each non-empty ring."""
        bounds = np.unique(offsets(np.bincount(self.ring_of_point)))
        return bounds[:-1], bounds[1:] - 1

    def edges(self, step: int = 1) -> Edges:
        """Return grid-snapped edges grouped by ring, closing open rings and dropping zero-length edges."""
        points = to_grid(self.points, step)
        first, last = self.ring_ends()
        next_idx = np.arange(1, len(points) + 1)
        next_idx[last] = first
        edges = Edges(self.ring_of_point, points, points[next_idx])
        return edges.take(~points_equal(edges.start, edges.end))


def points_equal(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, 0] == right[:, 0]) & (left[:, 1] == right[:, 1])


def points_from_arrow(points: pa.Array) -> np.ndarray:
    if np.any(lengths(points) != 2):
        raise ValueError("Every point must have exactly two coordinates")
    return points.flatten().to_numpy(zero_copy_only=False).reshape(-1, 2)


def points_to_arrow(points: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, points.size + 1, 2), pa.array(points.ravel())
    )
