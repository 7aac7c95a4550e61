"""Tests that decode the generated vector tiles and verify their contents."""

import math
import struct
from collections import Counter, defaultdict

import pytest

from homeground.functions.vector_tiles import TILE_EXTENT, TILE_BUFFER
from homeground.operators.web_tiles import SIMPLIFY_TOLERANCE, build_vector_tiles
from homeground.plans.maps import ZOOMS, map_vector_tiles
from homeground.sinks.output import Output
from tests import brute_force as brute
from tests.brute_force import box
from tests.support import collect_by_key, layer, polygons, collect_rows


def decode_varints(stream):
    value = shift = 0
    for byte in stream:
        value = value | (byte & 127) << shift
        shift = shift + 7
        if byte < 128:
            yield value
            value = shift = 0


def signed(value):
    return -(value + 1) // 2 if value % 2 else value // 2


def message(data):
    fields, stream = defaultdict(list), iter(data)
    for tag in (varints := decode_varints(stream)):
        size = 8 if tag % 8 == 1 else next(varints)
        fields[tag // 8].append(
            bytes(next(stream) for _ in range(size)) if tag % 8 else size
        )
    return fields


def decode_geometry(commands):
    shape, x, y = [], 0, 0
    for command in (varints := decode_varints(commands)):
        if command % 8 == 1:
            points = []
        for _ in range(command // 8 if command % 8 != 7 else 0):
            points.append(
                [x := x + signed(next(varints)), y := y + signed(next(varints))]
            )
        if command % 8 == 7:
            shape += [[]] if brute.signed_area([*points, points[0]]) > 0 else []
            shape[-1].append([*points, points[0]])
    return shape


def decode(tile):
    """Decode a single-layer tile into its extent and a list of (properties, shape) features."""
    layer_fields = message(*message(tile)[3])
    assert (layer_fields[15], layer_fields[1]) == ([2], [b"places"])
    decoders = {1: bytes.decode, 3: lambda raw: struct.unpack("<d", raw)[0], 6: signed}
    values = [
        decoders[value_type](*raw)
        for value in layer_fields[4]
        for value_type, raw in message(value).items()
    ]
    features = []
    for feature in map(message, layer_fields[2]):
        tags = list(decode_varints(*feature[2]))
        properties = {
            layer_fields[3][key].decode(): values[value]
            for key, value in zip(tags[::2], tags[1::2])
        }
        features.append((properties, decode_geometry(*feature[4])))
    return layer_fields[5][0], features


def project_shape(shape, world_size):
    def project_point(lon, lat):
        return [
            world_size * (lon + 180) / 360,
            world_size * (1 - math.asinh(math.tan(math.radians(lat))) / math.pi) / 2,
        ]

    return [
        [[project_point(*point) for point in ring] for ring in polygon]
        for polygon in shape
    ]


def test_tile_pyramid_has_valid_geometries_and_preserves_place_areas(
    spark, world, tmp_path
):
    manifest = collect_by_key(
        map_vector_tiles(spark, world.path, str(tmp_path)), "zoom", "tile_x", "tile_y"
    )
    tiles = collect_rows(
        spark.read.parquet(Output.at(spark, str(tmp_path)).current("vector_tiles").path)
    )
    places_by_id = collect_by_key(world.expected("map_layer"), "place_2020_id")
    areas = Counter()
    tile_index = collect_by_key(
        world.expected("map_tile_index"), "zoom", "tile_x", "tile_y"
    )
    assert set(manifest) <= {
        (zoom, x + dx, y + dy)
        for zoom, x, y in tile_index
        for dx in (-1, 0, 1)
        for dy in (-1, 0, 1)
    }
    for tile in tiles:
        extent, features = decode(tile["tile"])
        assert (len(features), len(tile["tile"])) == (tile["features"], tile["bytes"])
        for properties, shape in features:
            assert properties.items() <= places_by_id[
                properties["place_2020_id"]
            ].items() and brute.is_valid(shape)
            assert (
                -TILE_BUFFER <= min(brute.get_bbox(shape))
                and max(brute.get_bbox(shape)) <= extent + TILE_BUFFER
            )
            areas[properties["place_2020_id"], tile["zoom"]] += brute.shared_area(
                shape, [[box(0, 0, extent, extent)]]
            )
    for row in (
        row for row in world.rows("place_shapes") if row["geoid"] in places_by_id
    ):
        assert areas[row["geoid"], ZOOMS[-1]] > 0
        for zoom in ZOOMS:
            assert (row["geoid"], zoom) in areas
            shape = project_shape(polygons(row), extent << zoom)
            assert areas[row["geoid"], zoom] == pytest.approx(
                brute.area(shape), abs=SIMPLIFY_TOLERANCE * brute.perimeter(shape)
            )


def test_dense_tile_is_not_split_and_keeps_tiny_features(spark):
    shapes = {
        f"{x} {y}": [[box(x, y, x + 0.5, y + 0.5)]]
        for x in range(3, 13)
        for y in range(3, 13)
    }
    shapes["speck"] = [[box(20, 20, 20.00001, 20.00001)]]
    (tile,) = collect_rows(
        build_vector_tiles(
            layer(spark, "id", shapes | {"none": None}), "places", range(1, 2)
        )
    )
    assert sorted(
        properties["id"] for properties, _ in decode(tile["tile"])[1]
    ) == sorted(shapes)


def test_geometry_is_included_in_buffers_of_adjacent_tiles(spark):
    shapes_df = layer(spark, "id", {"a": [[box(0.5, 0.5, 9, 9)]]})
    tiles = collect_by_key(
        build_vector_tiles(shapes_df, "places", range(1, 2)), "tile_x", "tile_y"
    )
    assert set(tiles) == {(0, 0), (0, 1), (1, 0), (1, 1)}
    ((_, clipped_shape),) = decode(tiles[0, 1]["tile"])[1]
    assert list(brute.get_bbox(clipped_shape)) == [
        TILE_EXTENT + 22,
        -TILE_BUFFER,
        TILE_EXTENT + TILE_BUFFER,
        -22,
    ]
