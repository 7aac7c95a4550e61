"""Compute web map tile coverage and build vector tiles from a layer."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeground.functions import shapes, vector_tiles
from homeground.functions.geometry import bounds, map_points, get_polygons, to_wgs84
from homeground.functions.vector_tiles import TILE_EXTENT
from homeground.kernels.batches import UNITS_PER_DEGREE
from homeground.operators.tiles import get_label_columns

# Half a screen pixel, in tile coordinates (16 units per pixel).
SIMPLIFY_TOLERANCE = 8


def _mercator_x(lon: Column) -> Column:
    """Convert longitude to normalized Web Mercator x, from 0 (west) to 1 (east)."""
    return (lon + 180) / 360


def _mercator_y(lat: Column) -> Column:
    """Convert latitude to normalized Web Mercator y, from 0 (north) to 1 (south)."""
    return (1 - F.asinh(F.tan(F.radians(lat))) / math.pi) / 2


def covered_tiles(layer: DataFrame, zooms: range) -> DataFrame:
    """Return each geometry's labels with the `zoom`, `tile_x` and `tile_y` of every tile in its bounding boxes.

    Bounding boxes are computed per polygon, so a geometry on both sides of the antimeridian does not span the globe.
    """
    label_columns = get_label_columns(layer)

    def explode_tile_range(*bound_columns: str) -> Column:
        first, last = (
            f"int(greatest(0, least((1 << zoom) - 1, floor((1 << zoom) * {bound}))))"
            for bound in bound_columns
        )
        return F.expr(f"explode(sequence({first}, {last}))")

    return (
        layer.select(
            *label_columns, F.explode(get_polygons(to_wgs84("geometry"))).alias("rings")
        )
        .select(*label_columns, *bounds(F.flatten("rings")))
        .dropna(subset="min_lon")
        .withColumns(
            {
                "west": _mercator_x(F.col("min_lon")),
                "east": _mercator_x(F.col("max_lon")),
            }
        )
        .withColumns(
            {
                "north": _mercator_y(F.col("max_lat")),
                "south": _mercator_y(F.col("min_lat")),
            }
        )
        .withColumn("zoom", F.explode(F.lit(list(zooms))))
        .withColumn("tile_x", explode_tile_range("west", "east"))
        .select(
            *label_columns,
            "zoom",
            "tile_x",
            explode_tile_range("north", "south").alias("tile_y"),
        )
        .distinct()
    )


def build_vector_tiles(layer: DataFrame, layer_name: str, zooms: range) -> DataFrame:
    """Encode valid geometries as vector tiles with a single layer, `layer_name`; labels become properties.

    Returns one row per `zoom`, `tile_x` and `tile_y`, with `features` and `points` counts and the encoded `tile`.
    Each geometry is simplified and clipped to the tile grid once per zoom level, and appears at every level.
    """

    def to_tile_coordinates(point: Column) -> Column:
        return F.array(
            *(
                point[axis] * ((TILE_EXTENT << zooms[-1]) / UNITS_PER_DEGREE)
                for axis in (0, 1)
            )
        )

    return (
        _simplify_per_zoom(layer, zooms)
        .withColumn(
            "drawn",
            vector_tiles.draw_in_tiles(map_points("polygons", to_tile_coordinates)),
        )
        .select(
            "zoom",
            F.struct(*get_label_columns(layer)).alias("properties"),
            F.inline("drawn"),
        )
        .filter("least(tile_x, tile_y) >= 0 AND greatest(tile_x, tile_y) < 1 << zoom")
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(
            F.count("*").alias("features"),
            F.sum("points").alias("points"),
            F.sort_array(F.collect_list(F.struct("properties", "drawing"))).alias(
                "tile"
            ),
        )
        .withColumn("tile", vector_tiles.encode_tile("tile", name=layer_name))
    )


def _simplify_per_zoom(layer: DataFrame, zooms: range) -> DataFrame:
    """Return simplified `polygons` per geometry and zoom level, halving the coordinate scale at each lower level.

    This keeps the pixel size constant, so a single tolerance applies to all zoom levels.
    """

    def to_mercator(point: Column) -> Column:
        return F.array(_mercator_x(point[0]), _mercator_y(point[1]))

    def scale_to_zoom(point: Column) -> Column:
        return F.array(point[0] * F.col("side"), point[1] * F.col("side"))

    return (
        layer.withColumn(
            "polygons", map_points(get_polygons(to_wgs84("geometry")), to_mercator)
        )
        .withColumn("zoom", F.explode(F.lit(list(zooms))))
        .hint("rebalance")
        .withColumn("side", F.pow(2.0, F.col("zoom") - zooms[-1]))
        .select(
            *get_label_columns(layer),
            "zoom",
            map_points("polygons", scale_to_zoom).alias("polygons"),
        )
        .withColumn(
            "polygons",
            shapes.thin(
                "polygons",
                tolerance=SIMPLIFY_TOLERANCE / (TILE_EXTENT << zooms[-1]),
                known_valid=True,
            ),
        )
    )
