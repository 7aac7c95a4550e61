"""Native Spark column functions for geometries; no Python worker is required.

A geometry is `struct<srid, polygons>`. Polygons are nested as polygon, ring (shell first, then holes),
point, `[x, y]`. An empty geometry has no polygons and a missing geometry is null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from homeground.functions import ColumnOrName, as_column

POLYGONS_TYPE = "array<array<array<array<double>>>>"
GEOMETRY_TYPE = f"struct<srid: int, polygons: {POLYGONS_TYPE}>"

WGS84, NAD83, WEB_MERCATOR = 4326, 4269, 3857
SUPPORTED_SRIDS = (WGS84, NAD83, WEB_MERCATOR)
EARTH_RADIUS_METRES = 6378137.0

# Areas, lengths and distances up to this tolerance, in (square) degrees, are treated as zero.
EPSILON = 1e-9

LON_LAT_BOUNDS = ("min_lon", "min_lat", "max_lon", "max_lat")


def make_geometry(polygons: ColumnOrName, srid: Column | int = WGS84) -> Column:
    """Build a geometry struct from polygons, or return null if they are null."""
    return F.when(
        F.isnotnull(polygons), F.struct(F.lit(srid), polygons).cast(GEOMETRY_TYPE)
    )


def get_polygons(geometry: ColumnOrName) -> Column:
    return as_column(geometry)["polygons"]


def polygon_count(geometry: ColumnOrName) -> Column:
    return F.array_size(get_polygons(geometry))


def ring_count(geometry: ColumnOrName) -> Column:
    return F.array_size(F.flatten(get_polygons(geometry)))


def hole_count(geometry: ColumnOrName) -> Column:
    """Count the interior rings, i.e. all rings after the first in each polygon."""
    return F.aggregate(
        get_polygons(geometry),
        F.lit(0),
        lambda acc, rings: acc + F.greatest(F.size(rings) - 1, F.lit(0)),
    )


def point_count(geometry: ColumnOrName) -> Column:
    """Count all points, including closing and duplicate points."""
    return F.array_size(get_points(geometry))


def get_points(geometry: ColumnOrName) -> Column:
    return F.flatten(F.flatten(get_polygons(geometry)))


def bounds(points: ColumnOrName, names: Sequence[str] = LON_LAT_BOUNDS) -> list[Column]:
    """Return the bounding box columns (min x, min y, max x, max y) of a point array; null if it is empty."""
    xs = F.transform(points, lambda point: point[0])
    ys = F.transform(points, lambda point: point[1])
    bbox_columns = [F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)]
    return [column.alias(name) for column, name in zip(bbox_columns, names)]


def ring_area(ring: Column) -> Column:
    """Compute the planar area of a simple ring, regardless of winding order."""
    base_y = F.get(ring, 0)[1]
    trapezoids = F.zip_with(
        ring,
        F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1)),
        lambda start, end: (start[0] - end[0])
        * ((start[1] - base_y) + (end[1] - base_y)),
    )
    return F.abs(_total(trapezoids)) / 2


def polygon_area(geometry: ColumnOrName) -> Column:
    """Compute the planar area of the shells minus the holes. Assumes a valid geometry."""

    def signed_ring_areas(rings: Column) -> Column:
        return F.transform(
            rings,
            lambda ring, index: F.when(index == 0, 1).otherwise(-1) * ring_area(ring),
        )

    return _total(F.flatten(F.transform(get_polygons(geometry), signed_ring_areas)))


def largest_polygon(geometry: ColumnOrName) -> Column:
    """Return the rings of the polygon with the largest shell area."""
    with_area = F.transform(
        get_polygons(geometry),
        lambda rings: F.struct(ring_area(F.get(rings, 0)), rings.alias("rings")),
    )
    return F.array_max(with_area)["rings"]


def interior_point(rings: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the `[x, y]` midpoint of a valid polygon's widest interval along the scanline at `y`.

    Unlike a centroid, this point never falls in a hole or concavity.
    """
    y = as_column(y)

    def crossing_x(start: Column, end: Column) -> Column:
        return F.when(
            (start[1] <= y) != (end[1] <= y),
            start[0] + (y - start[1]) / (end[1] - start[1]) * (end[0] - start[0]),
        )

    def widest_interval_midpoint(xs: Column) -> Column:
        intervals = F.transform(
            xs,
            lambda x, i: F.when(
                i % 2 == 1, F.array(x - xs[i - 1], (x + xs[i - 1]) / 2)
            ),
        )
        return F.array(F.array_max(intervals)[1], y)

    crossings = F.transform(
        rings, lambda ring: F.zip_with(ring, F.slice(ring, 2, F.size(ring)), crossing_x)
    )
    return F.transform(
        F.array(F.sort_array(F.array_compact(F.flatten(crossings)))),
        widest_interval_midpoint,
    )[0]


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def zero_if_negligible(measure: ColumnOrName) -> Column:
    measure = as_column(measure)
    return F.when(measure <= EPSILON, 0.0).otherwise(measure)


def to_wkt(geometry: ColumnOrName) -> Column:
    """The shape as MULTIPOLYGON text, with coordinates that read back to the same doubles."""

    def format_list(items: Column, format_item: Callable[[Column], Column]) -> Column:
        joined = F.concat(
            F.lit("("), F.array_join(F.transform(items, format_item), ", "), F.lit(")")
        )
        return F.when(F.size(items) == 0, "EMPTY").otherwise(joined)

    def format_ring(ring: Column) -> Column:
        return format_list(
            ring, lambda point: F.array_join(point.cast("array<string>"), " ")
        )

    return F.concat(
        F.lit("MULTIPOLYGON "),
        format_list(
            get_polygons(geometry), lambda rings: format_list(rings, format_ring)
        ),
    )


def map_points(polygons: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Apply a function to every point."""
    return F.transform(
        polygons, lambda rings: F.transform(rings, lambda ring: F.transform(ring, func))
    )


def to_wgs84(geometry: ColumnOrName) -> Column:
    """Reproject a geometry to EPSG:4326, raising an error if its SRID is not in `SUPPORTED_SRIDS`.

    NAD83 coordinates are left unchanged, since the two datums differ by only a metre or two.
    """

    def from_mercator(point: Column) -> Column:
        x = point[0] / EARTH_RADIUS_METRES
        y = point[1] / EARTH_RADIUS_METRES
        return F.array(F.degrees(x), F.degrees(F.atan(F.sinh(y))))

    geometry = as_column(geometry)
    srid = geometry["srid"]
    polygons = geometry["polygons"]
    reprojected = (
        F.when(srid.isin(WGS84, NAD83), polygons)
        .when(srid == WEB_MERCATOR, map_points(polygons, from_mercator))
        .otherwise(
            F.raise_error(F.format_string("Cannot reproject from EPSG:%s", srid))
        )
    )
    return F.when(
        geometry.isNotNull(), F.struct(F.lit(WGS84), reprojected).cast(GEOMETRY_TYPE)
    )


def reproject(geometry: ColumnOrName, srid: int) -> Column:
    """Reproject a geometry to one of the `SUPPORTED_SRIDS`."""

    def to_mercator(point: Column) -> Column:
        x = F.radians(point[0])
        y = F.asinh(F.tan(F.radians(point[1])))
        return F.array(x * EARTH_RADIUS_METRES, y * EARTH_RADIUS_METRES)

    if srid not in SUPPORTED_SRIDS:
        raise ValueError(f"Cannot reproject to EPSG:{srid}")
    if srid == WGS84:
        return to_wgs84(geometry)
    wgs84_polygons = get_polygons(to_wgs84(geometry))
    return make_geometry(
        (
            map_points(wgs84_polygons, to_mercator)
            if srid == WEB_MERCATOR
            else wgs84_polygons
        ),
        srid,
    )
