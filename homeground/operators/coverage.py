"""Estimate the fraction of each geometry covered by a mask, using point sampling instead of an overlay.

Each geometry is sampled with `NUM_SCANLINES` horizontal scanlines at equal-area intervals, with 64 evenly
spaced points along the chords (interior segments) of each scanline. Every nearby mask geometry produces a
bitmap of the points it covers. Spark ORs the bitmaps, so overlapping and duplicate mask geometries count
once and no task has to collect a geometry's entire mask.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeground.functions.arrow import arrow_function
from homeground.functions.geometry import (
    EPSILON,
    bounds,
    get_points,
    get_polygons,
    to_wgs84,
)
from homeground.functions.outlines import extract_region_edges
from homeground.kernels import segments
from homeground.kernels.arrays import (
    dense_ids,
    offsets,
    run_ids,
    ragged_indices,
    query_intervals,
)
from homeground.kernels.batches import (
    UNITS_PER_DEGREE,
    Edges,
    Shapes,
    lengths,
    group_into_lists,
    pack_binary,
    record,
)
from homeground.kernels.seams import VERTEX_STEP
from homeground.operators.joins import hint_shuffle_join
from homeground.operators.tiles import get_label_columns

# A boundary parallel to the scanlines biases an estimate by at most half of one scanline's weight.
NUM_SCANLINES = 128
CELL_DEGREES = 0.25

_GOLDEN_RATIO = (5**0.5 - 1) / 2
_ALL_POINTS_MASK = np.uint64((1 << 64) - 1)
_SAMPLE_TYPE = """struct<area: double, cells: array<struct<x: bigint, y: bigint>>, box: array<double>,
    heights: array<bigint>, chords: array<int>, ends: array<double>>"""


def estimate_coverage(
    layer: DataFrame, mask: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each geometry's labels and the `share` covered by mask geometries with the same `by` values.

    Geometries without area are dropped. The share is exactly 0 if no matching mask geometry intersects.
    """
    labels = get_label_columns(layer)
    samples = (
        layer.select(
            *labels, _sample(get_polygons(to_wgs84("geometry"))).alias("sample")
        )
        .filter(F.col("sample.area") > EPSILON)
        .select(*labels, "sample.*", F.explode("sample.cells").alias("cell"))
    )
    shapes = mask.select(
        *(F.col(name).alias(f"mask_{name}") for name in by),
        to_wgs84("geometry").alias("shape"),
    )
    shapes = shapes.select(
        "*", *bounds(get_points("shape"), ("west", "south", "east", "north"))
    )
    shapes = shapes.withColumn("x", _explode_grid_cells("west", "east")).withColumn(
        "y", _explode_grid_cells("south", "north")
    )
    spatial_predicate = "cell.x = x AND cell.y = y AND box[0] <= east AND box[1] <= north AND box[2] >= west AND box[3] >= south"
    conditions = [
        F.expr(spatial_predicate),
        *(F.col(name) == F.col(f"mask_{name}") for name in by),
    ]
    pairs = samples.join(hint_shuffle_join(shapes), conditions, "left")
    sample_cols = (
        F.when(F.isnotnull("x"), F.col(name)) for name in ("heights", "chords", "ends")
    )
    return (
        pairs.select(
            *labels,
            _covered_points(get_polygons("shape"), *sample_cols).alias("covered"),
        )
        .groupBy(*labels)
        .agg(
            (F.bitmap_count(F.bitmap_or_agg("covered")) / (NUM_SCANLINES * 64)).alias(
                "share"
            )
        )
    )


def _explode_grid_cells(min_col: str, max_col: str) -> Column:
    return F.explode(
        F.sequence(
            F.floor(F.col(min_col) / CELL_DEGREES),
            F.floor(F.col(max_col) / CELL_DEGREES),
        )
    )


@arrow_function(_SAMPLE_TYPE)
def _sample(polygons: pa.Array) -> pa.Array:
    """Compute each geometry's scanline heights, chord count per scanline and chord endpoints."""
    edges = extract_region_edges(polygons)
    num_rows = len(polygons)
    row, heights = _equal_area_heights(edges, num_rows)
    line, ends = _sorted_crossings(edges, row, heights)
    x, y = (
        np.floor(coords / (CELL_DEGREES * UNITS_PER_DEGREE)).astype(np.int64)
        for coords in (ends, heights)
    )
    chord, cell_offset = ragged_indices(x[1::2] - x[::2] + 1)
    cells = row[line[2 * chord]], x[2 * chord] + cell_offset, y[line[2 * chord]]
    cell_row, x, y = np.stack(cells)[:, dense_ids(*cells)[1]]
    return record(
        area=segments.signed_areas(edges, num_rows),
        cells=group_into_lists(record(x=x, y=y), cell_row, num_rows),
        box=group_into_lists(
            np.hstack(edges.bounds(num_rows)).ravel() / UNITS_PER_DEGREE,
            np.arange(4 * num_rows) // 4,
            num_rows,
        ),
        heights=group_into_lists(heights, row, num_rows),
        chords=group_into_lists(
            np.bincount(line[::2], minlength=len(row)).astype(np.int32), row, num_rows
        ),
        ends=group_into_lists(ends, row[line], num_rows),
    )


def _equal_area_heights(edges: Edges, num_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each scanline's row index and height. Width varies linearly between consecutive vertex heights."""
    _, first_edge = dense_ids(edges.group, edges.start[:, 1])
    row = edges.group[first_edge]
    vertex_y = edges.start[first_edge, 1]
    slab = np.flatnonzero(row[1:] == row[:-1])
    row = row[slab]
    bottom = vertex_y[slab]
    slab_height = vertex_y[slab + 1] - vertex_y[slab]

    bottom_width, top_width = np.zeros((2, len(slab)))
    for edge, crossed, x in _iter_edge_crossings(edges, row, bottom + 1):
        (dx, dy), origin = (edges.end - edges.start)[edge].T, edges.start[
            first_edge[slab[crossed]], 0
        ]
        bottom_width += np.bincount(crossed, np.sign(dy) * (x - origin), len(slab))
        top_width += np.bincount(
            crossed,
            np.sign(dy) * (x - origin + dx / dy * (slab_height[crossed] - 2)),
            len(slab),
        )
    bottom_width = np.maximum(bottom_width, 1)
    top_width = np.maximum(top_width, 1)
    area_share = (bottom_width + top_width) * slab_height
    area_share /= np.bincount(row, area_share, num_rows)[row]

    nonempty_rows = np.unique(row)
    quantiles = (np.arange(len(nonempty_rows) * NUM_SCANLINES) + 0.5) / NUM_SCANLINES
    slab = np.searchsorted(np.cumsum(area_share), quantiles)
    area_frac = 1 - (np.cumsum(area_share)[slab] - quantiles) / area_share[slab]
    bottom_width = bottom_width[slab]
    top_width = top_width[slab]
    height_frac = (
        area_frac
        * (bottom_width + top_width)
        / (
            bottom_width
            + np.sqrt(
                np.abs(bottom_width**2 + area_frac * (top_width**2 - bottom_width**2))
            )
        )
    )
    return (
        row[slab],
        (
            bottom[slab]
            + np.clip(height_frac * slab_height[slab], 0, slab_height[slab] - 1).astype(
                np.int64
            )
        )
        | 1,
    )


def _iter_edge_crossings(
    edges: Edges, row: np.ndarray, heights: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield chunks of (edge, line, x) where edges cross the scanlines of their row.

    Scanlines have odd heights, so they never pass through a vertex.
    """
    _, low, high = edges.flip(edges.start[:, 1] > edges.end[:, 1])
    for edge, line in query_intervals(edges.group, low[:, 1], high[:, 1], row, heights):
        crosses = (low[edge, 1] < heights[line]) & (heights[line] < high[edge, 1])
        edge, line = edge[crosses], line[crosses]
        (x, y), (dx, dy) = low[edge].T, (high[edge] - low[edge]).T
        yield edge, line, x + (heights[line] - y) / dy * dx


def _sorted_crossings(
    edges: Edges, row: np.ndarray, heights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the scanline index and x coordinate of every crossing, sorted by scanline and then by x."""
    crossings = np.sort(
        np.concatenate(
            [
                [],
                *(
                    line + 1j * x
                    for _, line, x in _iter_edge_crossings(edges, row, heights)
                ),
            ]
        )
    )
    return crossings.real.astype(np.int64), crossings.imag.copy()


@arrow_function("binary")
def _covered_points(
    polygons: pa.Array, heights: pa.Array, chords: pa.Array, ends: pa.Array
) -> pa.Array:
    """Return a bitmask of the sample points inside the polygons.

    Uses the even-odd rule: each crossing flips all subsequent bits on its scanline.
    """
    shapes = Shapes.from_arrow(polygons)
    line_counts = lengths(heights)
    edges = shapes.edges(VERTEX_STEP)
    chords = chords.flatten().to_numpy()
    ends = ends.flatten().to_numpy()
    line, x = _sorted_crossings(
        edges.regroup(shapes.row_of_ring[edges.group]),
        run_ids(line_counts),
        heights.flatten().to_numpy(),
    )

    chord_line = run_ids(chords)
    widths = np.maximum(ends[1::2] - ends[::2], 1e-9)
    shares = widths / np.bincount(chord_line, widths)[chord_line]
    chord = np.searchsorted(chord_line + 1j * ends[::2], line + 1j * x, "right") - 1
    chord = np.maximum(chord, offsets(chords)[line])
    line_frac = (
        np.cumsum(shares)[chord]
        - line
        - shares[chord] * np.clip((ends[1::2][chord] - x) / widths[chord], 0, 1)
    )
    jitter = ((line % NUM_SCANLINES + 1) * _GOLDEN_RATIO) % 1
    bits = np.zeros(len(chords), np.uint64)
    np.bitwise_xor.at(
        bits, line, _ALL_POINTS_MASK << (64 * line_frac + jitter).astype(np.uint64)
    )
    return pack_binary(bits, offsets(line_counts))
