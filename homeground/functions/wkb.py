"""Column functions for converting between polygons and well-known binary (WKB)."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from homeground.functions.arrow import arrow_function
from homeground.functions.geometry import POLYGONS_TYPE
from homeground.kernels.arrays import offsets
from homeground.kernels.batches import (
    Shapes,
    is_null,
    lengths,
    pack_binary,
    points_from_arrow,
    record,
    with_nulls,
)

# WKB geometry type codes and byte order markers.
POLYGON, MULTIPOLYGON = 3, 6
BYTE_ORDERS = {0: ">", 1: "<"}
POINT_BYTES = 16

STATUS_OK = "ok"


@arrow_function(f"struct<status: string, polygons: {POLYGONS_TYPE}>")
def from_wkb(values: pa.Array) -> pa.Array:
    """Decode two-dimensional Polygons and MultiPolygons in either byte order.

    The status is `ok`, `missing`, `unsupported` (another geometry type) or `corrupt`.
    `polygons` is null unless the status is `ok`.
    """
    statuses, shapes = (
        zip(*map(_decode_wkb, values.to_pylist())) if len(values) else ((), ())
    )
    statuses = np.array(statuses, object)
    shapes = Shapes.from_lists(shapes)
    statuses[
        shapes.row_of_ring[
            shapes.ring_of_point[np.flatnonzero(~np.isfinite(shapes.points)) // 2]
        ]
    ] = "corrupt"
    return record(
        status=pa.array(statuses, pa.string()),
        polygons=with_nulls(shapes.to_arrow(), statuses != STATUS_OK),
    )


def encode_wkb(polygons: pa.Array) -> pa.Array:
    """Encode a batch of shapes as little-endian WKB MultiPolygons."""
    parts = polygons.flatten()
    rings = parts.flatten()

    def encode_headers(lists: pa.Array, *type_code: int) -> pa.Array:
        prefix = np.frombuffer(
            struct.pack("<BI", 1, *type_code) if type_code else b"", np.uint8
        )
        headers = np.hstack(
            [
                np.tile(prefix, (len(lists), 1)),
                lengths(lists).astype("<u4")[:, None].view(np.uint8),
            ]
        )
        return pack_binary(headers, np.arange(len(lists) + 1) * headers.shape[1])

    points = pack_binary(
        points_from_arrow(rings.flatten()).astype("<f8"), 2 * offsets(lengths(rings))
    )
    encoded = pc.binary_join_element_wise(encode_headers(rings), points, b"")
    for lists, type_code in ((parts, POLYGON), (polygons, MULTIPOLYGON)):
        payload = pc.binary_join(
            pa.ListArray.from_arrays(offsets(lengths(lists)), encoded), b""
        )
        encoded = pc.binary_join_element_wise(
            encode_headers(lists, type_code), payload, b""
        )
    return with_nulls(encoded, is_null(polygons))


def encode_wkb_ring(points: Column) -> Column:
    """Encode a closed WKB ring from its distinct points, packed as big-endian doubles."""
    count = _encode_uint32_be(F.length(points) / POINT_BYTES + 1)
    return F.concat(count, points, F.substring(points, 1, POINT_BYTES))


def encode_wkb_polygon(ring_count: Column, rings: Column) -> Column:
    """Encode a single-polygon, big-endian MultiPolygon from concatenated `encode_wkb_ring` values."""
    return F.concat(
        F.lit(struct.pack(">BIIBI", 0, MULTIPOLYGON, 1, 0, POLYGON)),
        _encode_uint32_be(ring_count),
        rings,
    )


def _encode_uint32_be(count: Column) -> Column:
    return F.unhex(F.lpad(F.hex(count.cast("bigint")), 8, "0"))


def _decode_wkb(data: bytes | None) -> tuple[str, list[list[np.ndarray]]]:
    if data is None:
        return "missing", []
    try:
        (type_code,) = struct.unpack_from(BYTE_ORDERS[data[0]] + "I", data, 1)
        if type_code not in (POLYGON, MULTIPOLYGON):
            return "unsupported", []
        (count,) = struct.unpack_from(BYTE_ORDERS[data[0]] + "I", data, 5)
        polygons, offset = [], 9
        if type_code == POLYGON and count:
            count, offset = 1, 0
        for _ in range(count):
            rings, offset = _read_polygon(data, offset)
            polygons.append(rings)
    except (LookupError, ValueError, struct.error):
        return "corrupt", []
    return (STATUS_OK, polygons) if offset == len(data) else ("corrupt", [])


def _read_polygon(data: bytes, offset: int) -> tuple[list[np.ndarray], int]:
    byte_order = BYTE_ORDERS[data[offset]]
    type_code, ring_count = struct.unpack_from(byte_order + "II", data, offset + 1)
    rings, offset = [], offset + 9
    for _ in range(ring_count):
        (point_count,) = struct.unpack_from(byte_order + "I", data, offset)
        rings.append(
            np.frombuffer(data, byte_order + "f8", 2 * point_count, offset + 4).reshape(
                -1, 2
            )
        )
        offset += 4 + POINT_BYTES * point_count
    if type_code != POLYGON:
        raise ValueError("not a polygon")
    return rings, offset
