"""Read stored datasets with an explicit schema, so that IDs remain strings and empty datasets can be read."""

from __future__ import annotations

import json
from urllib.parse import unquote

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from homeground.folders import Folder, resolve_arrow_filesystem
from homeground.functions.geometry import WGS84, make_geometry, get_polygons
from homeground.functions.wkb import from_wkb

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_parquet(folder: Folder, schema: StructType | str) -> DataFrame:
    return folder.spark.read.schema(schema).parquet(folder.path)


def read_csv(folder: Folder, schema: str) -> DataFrame:
    """Read CSV whose header must match the schema. Unquoted empty fields are null; quoted ones are empty strings."""
    reader = folder.spark.read.schema(schema).options(**CSV_DIALECT)
    return reader.options(
        multiLine=True, nullValue="\0", enforceSchema=False, mode="FAILFAST"
    ).csv(folder.path)


def read_geoparquet(
    folder: Folder, attributes_ddl: str, predicate: str = "true"
) -> DataFrame:
    """Read the columns in `attributes_ddl` and the decoded `geometry` for rows matching `predicate`.

    The predicate is pushed down to the scan, so non-matching partitions and row groups are skipped.
    """
    df = read_parquet(folder, f"{attributes_ddl}, geometry binary")
    status = F.col("geometry.status")
    polygons = F.when(
        status.isin("unsupported", "corrupt"),
        F.raise_error(F.concat(status, F.lit(" geometry"))),
    )
    return (
        df.filter(predicate)
        .withColumn("geometry", from_wkb("geometry"))
        .withColumn(
            "geometry",
            make_geometry(
                polygons.otherwise(get_polygons("geometry")),
                _read_srid(df.inputFiles()),
            ),
        )
    )


def _read_srid(file_uris: list[str]) -> int:
    """Read the EPSG code from the first file's footer, falling back to the GeoParquet default of WGS 84 lon/lat."""
    if not file_uris:
        return WGS84
    filesystem, path = resolve_arrow_filesystem(unquote(file_uris[0]))
    geo_metadata = json.loads(
        pq.read_metadata(path, filesystem=filesystem).metadata[b"geo"]
    )
    crs = geo_metadata["columns"]["geometry"].get("crs")
    return (
        WGS84 if crs is None or crs["id"]["code"] == "CRS84" else int(crs["id"]["code"])
    )
