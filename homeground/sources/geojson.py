"""Parse GeoJSON features with Spark's built-in JSON parser."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeground.functions import evaluate_once
from homeground.functions.geometry import POLYGONS_TYPE, make_geometry, map_points
from homeground.functions.text import STRICT_JSON_OPTIONS, is_complete_json, split_lines

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def parse_geojson(files: DataFrame, properties_ddl: str) -> DataFrame:
    """Return one row per feature in the `.geojson` (FeatureCollection) and `.geojsonl` (newline-delimited) files.

    The output has `file_path`, `feature_no`, the raw feature `text`, the properties in `properties_ddl`,
    `geometry_type` and `geometry`; the last two are null unless the feature is a Polygon or MultiPolygon.
    A malformed collection or line produces a row with a `reason`. Features are rebalanced before
    their coordinates are parsed, so one large file does not cause skew.
    """
    schema = f"type string, properties struct<{properties_ddl}>, geometry struct<type: string, coordinates: string>"
    feature = F.when(
        is_complete_json("text"), F.from_json("text", schema, STRICT_JSON_OPTIONS)
    )
    geometry_type = F.col("feature.geometry.type")
    coordinates = F.col("feature.geometry.coordinates")
    is_single_polygon = (geometry_type == "Polygon") & ~coordinates.rlike(r"\A\[\s*\]")
    multipolygon_json = F.when(
        is_single_polygon, F.concat(F.lit("["), coordinates, F.lit("]"))
    )
    multipolygon_json = multipolygon_json.when(
        geometry_type.isin("Polygon", "MultiPolygon"), coordinates
    )
    invalid_feature_reason = F.when(
        ~F.col("feature.type").eqNullSafe("Feature"), "not a complete Feature"
    )
    return (
        _extract_feature_json(files)
        .hint("rebalance")
        .withColumn("feature", evaluate_once(feature))
        .withColumn(
            "polygons",
            evaluate_once(
                F.from_json(multipolygon_json, POLYGONS_TYPE, STRICT_JSON_OPTIONS)
            ),
        )
        .withColumn("polygons", _force_2d(F.col("polygons")))
        .select(
            "file_path",
            "feature_no",
            "feature.properties.*",
            F.when(F.isnotnull("polygons"), geometry_type).alias("geometry_type"),
            make_geometry("polygons").alias("geometry"),
            "text",
            F.coalesce("reason", invalid_feature_reason).alias("reason"),
        )
    )


def _extract_feature_json(files: DataFrame) -> DataFrame:
    is_geojsonl = F.col("file_path").endswith(".geojsonl")
    features = F.from_json("text", "features array<string>", STRICT_JSON_OPTIONS)[
        "features"
    ]
    return (
        files.filter(is_geojsonl | F.col("file_path").endswith(".geojson"))
        .select(
            "file_path",
            F.ltrim(F.col("content").cast("string"), F.lit(BYTE_ORDER_MARK)).alias(
                "text"
            ),
        )
        .withColumn(
            "texts",
            F.when(is_geojsonl, split_lines("text")).when(
                is_complete_json("text"), features
            ),
        )
        .withColumn(
            "reason", F.when(F.isnull("texts"), "not a complete FeatureCollection")
        )
        .select(
            "file_path",
            "reason",
            F.posexplode(F.coalesce("texts", F.array(F.lit(None)))),
        )
        .filter("trim(col) IS DISTINCT FROM ''")
        .selectExpr(
            "file_path",
            "if(reason IS NULL, pos + 1, NULL) AS feature_no",
            "col AS text",
            "reason",
        )
    )


def _force_2d(polygons: Column) -> Column:
    """Drop Z coordinates. Return null if any polygon, ring, point or X/Y coordinate is missing."""
    points = F.flatten(F.flatten(polygons))
    is_complete = F.forall(
        points, lambda point: F.isnotnull(F.get(point, 0) + F.get(point, 1))
    )
    is_2d = F.size(F.flatten(points)) == 2 * F.size(points)
    polygons_2d = map_points(polygons, lambda point: F.slice(point, 1, 2))
    return F.when(is_complete, F.when(is_2d, polygons).otherwise(polygons_2d))
