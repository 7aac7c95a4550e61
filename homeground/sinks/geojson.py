"""Write GeoJSON (RFC 7946), with one FeatureCollection per shard."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeground.folders import Folder
from homeground.functions import shapes
from homeground.functions.geometry import get_polygons, to_wgs84
from homeground.sinks.files import write_files


def write_geojson(layer: DataFrame, folder: Folder) -> None:
    """Write a layer of valid geometries as GeoJSON. All other columns become properties, including nulls."""
    properties = F.struct(*layer.drop("geometry").columns)
    geometry = F.struct(
        F.lit("MultiPolygon").alias("type"), F.col("geometry").alias("coordinates")
    )
    feature = F.struct(
        F.lit("Feature").alias("type"),
        properties.alias("properties"),
        F.when(F.isnotnull("geometry"), geometry).alias("geometry"),
    )
    features = layer.withColumn(
        "geometry", shapes.orient(get_polygons(to_wgs84("geometry")))
    )
    write_files(
        features.select(F.to_json(feature, {"ignoreNullFields": "false"})),
        folder,
        _encode_feature_collection,
    )


def _encode_feature_collection(
    features: Iterator[pa.Table], stem: str
) -> Iterator[tuple[str, bytes]]:
    filename, separator = f"{stem}.geojson", "\n"
    yield filename, b'{"type": "FeatureCollection", "features": ['
    for table in features:
        yield filename, (separator + ",\n".join(table.column(0).to_pylist())).encode()
        separator = ",\n"
    yield filename, b"\n]}\n"
