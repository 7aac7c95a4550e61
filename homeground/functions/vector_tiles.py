"""Mapbox Vector Tiles (MVT) version 2: clipping geometries to tiles and encoding them as protobuf."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from homeground.functions.arrow import arrow_function
from homeground.functions.outlines import extract_region_edges
from homeground.kernels import rings, seams, segments
from homeground.kernels.arrays import (
    dense_ids,
    indices_to_mask,
    offsets,
    run_ids,
    ragged_indices,
    run_start_mask,
)
from homeground.kernels.batches import (
    Edges,
    Shapes,
    is_null,
    lengths,
    group_into_lists,
    pack_binary,
    record,
    to_grid,
)

TILE_EXTENT = 8192
# In tile units. At 16 units per screen pixel, this is a 4-pixel overlap.
TILE_BUFFER = 64
# Encoding only copies its input a few times, and a single low-zoom tile can be several megabytes.
BYTES_PER_ENCODE_BATCH = 6 << 20

# Geometry command IDs and the geometry type, as defined by the MVT specification.
MOVE_TO, LINE_TO, CLOSE_PATH = 1, 2, 7
POLYGON_GEOM_TYPE = 3

_SMALLEST_SQUARE = np.array([[0, 0], [1, 0], [1, 1], [0, 1]]) * seams.VERTEX_STEP


@arrow_function("array<struct<tile_x: int, tile_y: int, points: int, drawing: binary>>")
def draw_in_tiles(polygons: pa.Array) -> pa.Array:
    """Clip and encode a geometry for each buffered tile it overlaps. One grid unit equals one tile unit.

    A geometry that collapses when snapped to the grid is replaced by a minimal square so it stays visible on the map.
    """
    encoded, source_rows = _encode_tile_outlines(extract_region_edges(polygons))
    shapes = Shapes.from_arrow(polygons)
    anchor_idx = np.flatnonzero(
        run_start_mask(shapes.row_of_point)
        & ~indices_to_mask(source_rows, len(polygons))[shapes.row_of_point]
    )
    corners = (
        to_grid(shapes.points[anchor_idx], seams.VERTEX_STEP)[:, None]
        + _SMALLEST_SQUARE
    )
    endpoints = (
        points.reshape(-1, 2) for points in (corners, np.roll(corners, -1, axis=1))
    )
    placeholders, placeholder_rows = _encode_tile_outlines(
        Edges(np.repeat(shapes.row_of_point[anchor_idx], 4), *endpoints)
    )
    source_rows = np.concatenate([source_rows, placeholder_rows])
    return group_into_lists(
        pa.concat_arrays([encoded, placeholders]).take(
            np.argsort(source_rows, kind="stable")
        ),
        source_rows,
        len(polygons),
    )


def _encode_tile_outlines(outlines: Edges) -> tuple[pa.Array, np.ndarray]:
    pieces, source_rows, tile_coords = seams.clip_to_buffered_tiles(
        outlines, TILE_EXTENT, TILE_BUFFER
    )
    is_clipped = indices_to_mask(
        pieces.group[
            np.isin(pieces.start, [-TILE_BUFFER, TILE_EXTENT + TILE_BUFFER]).any(axis=1)
        ],
        len(source_rows),
    )
    pieces = segments.union(pieces.take(is_clipped[pieces.group])).plus(
        pieces.take(~is_clipped[pieces.group])
    )
    shapes = rings.assemble_shapes(pieces, len(source_rows))
    (x, y), point_counts = tile_coords.T.astype(np.int32), np.bincount(
        shapes.row_of_point, minlength=len(source_rows)
    ).astype(np.int32)
    return (
        record(
            tile_x=x,
            tile_y=y,
            points=point_counts,
            drawing=_encode_geometry_commands(shapes),
        ).filter(point_counts > 0),
        source_rows[point_counts > 0],
    )


def _encode_geometry_commands(shapes: Shapes) -> pa.Array:
    """Encode each ring as MoveTo, LineTo and ClosePath commands with delta-encoded coordinates."""
    shapes = shapes.keep_points(
        ~indices_to_mask(shapes.ring_ends()[1], len(shapes.points))
    )
    points = to_grid(shapes.points)
    ring_sizes = np.bincount(shapes.ring_of_point)
    deltas = _encode_zigzag(
        points
        - np.roll(points, 1, axis=0) * ~run_start_mask(shapes.row_of_point)[:, None]
    )
    (ring_ids, position), ring_offsets = ragged_indices(ring_sizes), offsets(
        2 * ring_sizes + 3
    )
    commands = np.empty(ring_offsets[-1], np.int64)
    coord_idx = ring_offsets[ring_ids] + 2 * position + 1 + (position > 0)
    commands[coord_idx], commands[coord_idx + 1] = deltas.T
    commands[ring_offsets[:-1]], commands[ring_offsets[:-1] + 3] = (
        MOVE_TO | 1 << 3,
        LINE_TO | (ring_sizes - 1) << 3,
    )
    commands[ring_offsets[1:] - 1] = CLOSE_PATH | 1 << 3
    return _encode_varints(
        commands,
        ring_offsets[offsets(np.bincount(shapes.row_of_ring, minlength=shapes.rows))],
    )


@arrow_function("binary", BYTES_PER_ENCODE_BATCH)
def encode_tile(features: pa.Array, *, name: str) -> pa.Array:
    """Encode an array of `struct<properties, drawing>` features as a single-layer tile."""
    (properties, geometries), tile_idx = features.flatten().flatten(), run_ids(
        lengths(features)
    )
    keys = [field.name for field in properties.type]
    num_tiles = len(features)

    # Values are dictionary-encoded per tile, and a feature's tags are (key index, value index) pairs.
    feature_idx, key_idx = np.divmod(np.arange(len(tile_idx) * len(keys)), len(keys))
    values = pa.concat_arrays(map(_encode_values, properties.flatten())).take(
        key_idx * len(tile_idx) + feature_idx
    )
    feature_idx = feature_idx[~is_null(values)]
    key_idx = key_idx[~is_null(values)]
    values = values.drop_null()
    value_idx, unique_idx = dense_ids(
        tile_idx[feature_idx], values.dictionary_encode().indices.to_numpy()
    )
    value_idx -= offsets(
        np.bincount(tile_idx[feature_idx[unique_idx]], minlength=num_tiles)
    )[tile_idx[feature_idx]]
    tags = _encode_varints(
        np.column_stack([key_idx, value_idx]).ravel(),
        2 * offsets(np.bincount(feature_idx, minlength=len(tile_idx))),
    )

    encoded_features = _encode_length_delimited_field(
        2,
        _concat_bytes(
            _encode_length_delimited_field(2, tags),
            _encode_varint_field(3, POLYGON_GEOM_TYPE),
            _encode_length_delimited_field(4, geometries),
        ),
    )
    layer = _concat_bytes(
        _encode_varint_field(15, 2),
        *_encode_length_delimited_field(1, pa.array([name.encode()])),
        pc.binary_join(group_into_lists(encoded_features, tile_idx, num_tiles), b""),
        *_encode_length_delimited_field(3, pa.array([key.encode() for key in keys])),
        pc.binary_join(
            group_into_lists(
                _encode_length_delimited_field(4, values.take(unique_idx)),
                tile_idx[feature_idx[unique_idx]],
                num_tiles,
            ),
            b"",
        ),
        _encode_varint_field(5, TILE_EXTENT),
    )
    return _encode_length_delimited_field(3, layer)


def _encode_values(column: pa.Array) -> pa.Array:
    """Encode each value as an MVT `Value` message (double, signed integer or string). Nulls are preserved."""
    unit_offsets = np.arange(len(column) + 1)
    if pa.types.is_floating(column.type):
        encoded = _concat_bytes(
            bytes([3 << 3 | 1]),
            pack_binary(column.fill_null(0).to_numpy().astype("<f8"), unit_offsets),
        )
    elif pa.types.is_integer(column.type):
        encoded = _concat_bytes(
            bytes([6 << 3]),
            _encode_varints(
                _encode_zigzag(column.fill_null(0).to_numpy().astype(np.int64)),
                unit_offsets,
            ),
        )
    else:
        encoded = _encode_length_delimited_field(
            1, column.cast(pa.string()).cast(pa.binary()).fill_null(b"")
        )
    return pc.if_else(column.is_valid(), encoded, None)


def _encode_zigzag(values: np.ndarray) -> np.ndarray:
    return (values << 1) ^ (values >> 63)


def _concat_bytes(*parts: pa.Array | pa.Scalar | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")


def _encode_varint_field(field_number: int, value: int) -> pa.Scalar:
    return _encode_varints(np.array([field_number << 3, value]), np.array([0, 2]))[0]


def _encode_length_delimited_field(field_number: int, payloads: pa.Array) -> pa.Array:
    length_prefixes = _encode_varints(
        pc.binary_length(payloads).to_numpy(), np.arange(len(payloads) + 1)
    )
    return _concat_bytes(bytes([field_number << 3 | 2]), length_prefixes, payloads)


def _encode_varints(values: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Encode values as base-128 varints, with one binary value per pair of consecutive `row_offsets`."""
    values = values.astype(np.uint64)
    byte_counts = 1 + np.searchsorted(
        np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64), values, "right"
    )
    value_idx, byte_idx = ragged_indices(byte_counts)
    payload_bits = (values[value_idx] >> (7 * byte_idx).astype(np.uint64)).astype(
        np.uint8
    ) & 0x7F
    return pack_binary(
        payload_bits | (byte_idx + 1 < byte_counts[value_idx]).astype(np.uint8) << 7,
        offsets(byte_counts)[row_offsets],
    )
