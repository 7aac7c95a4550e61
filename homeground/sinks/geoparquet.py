"""GeoParquet 1.1 writer: Parquet with a WKB `geometry` column and CRS metadata."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter
from tempfile import TemporaryFile
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from homeground.folders import Folder
from homeground.functions.geometry import WGS84, get_polygons, to_wgs84
from homeground.functions.wkb import encode_wkb
from homeground.sinks.files import iter_file_chunks, write_files

# EPSG:4326 in PROJJSON, the CRS format that GeoParquet uses.
WGS84_DEFINITION = {
    "type": "GeographicCRS",
    "name": "WGS 84",
    "datum": {
        "type": "GeodeticReferenceFrame",
        "name": "World Geodetic System 1984",
        "ellipsoid": {
            "name": "WGS 84",
            "semi_major_axis": 6378137,
            "inverse_flattening": 298.257223563,
        },
    },
    "coordinate_system": {
        "subtype": "ellipsoidal",
        "axis": [
            {
                "name": "Geodetic latitude",
                "abbreviation": "Lat",
                "direction": "north",
                "unit": "degree",
            },
            {
                "name": "Geodetic longitude",
                "abbreviation": "Lon",
                "direction": "east",
                "unit": "degree",
            },
        ],
    },
    "id": {"authority": "EPSG", "code": WGS84},
}
GEO_METADATA = {
    "version": "1.1.0",
    "primary_column": "geometry",
    "columns": {
        "geometry": {
            "encoding": "WKB",
            "geometry_types": ["MultiPolygon"],
            "crs": WGS84_DEFINITION,
        }
    },
}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_geoparquet(
    layer: DataFrame,
    folder: Folder,
    order: Sequence[str] = (),
    partition_by: str | None = None,
) -> None:
    """Write a layer as GeoParquet in EPSG:4326, with optional global sorting and partitioning by a column.

    A binary `geometry` column is assumed to be WKB in EPSG:4326 and is written unchanged.
    Sorting evaluates the layer twice, so checkpoint it first if it is expensive to compute.
    """
    is_wkb = dict(layer.dtypes)["geometry"] == "binary"

    def encode_files(
        tables: Iterator[pa.Table], stem: str
    ) -> Iterator[tuple[str, bytes]]:
        wkb_tables = tables if is_wkb else map(_with_wkb, tables)
        partitions = (
            partition
            for table in wkb_tables
            for partition in _split_by_partition(table, partition_by)
        )
        for prefix, group in groupby(partitions, itemgetter(0)):
            yield from _encode_parquet_file(
                f"{prefix}{stem}.parquet", map(itemgetter(1), group)
            )

    if order := [*filter(None, [partition_by]), *order]:
        layer = layer.orderBy(*order)
    if not is_wkb:
        layer = layer.withColumn("geometry", get_polygons(to_wgs84("geometry")))
    write_files(layer, folder, encode_files)


def _with_wkb(table: pa.Table) -> pa.Table:
    geometry = pa.chunked_array(map(encode_wkb, table["geometry"].chunks))
    return table.set_column(table.column_names.index("geometry"), "geometry", geometry)


def _encode_parquet_file(
    file_name: str, row_groups: Iterator[pa.Table]
) -> Iterator[tuple[str, bytes]]:
    first_group = next(row_groups)
    with TemporaryFile() as temp_file:
        with pq.ParquetWriter(
            temp_file,
            first_group.schema.with_metadata({"geo": json.dumps(GEO_METADATA)}),
        ) as writer:
            for table in chain([first_group], row_groups):
                writer.write_table(table)
        yield from iter_file_chunks(file_name, temp_file)


def _split_by_partition(
    table: pa.Table, column: str | None
) -> Iterator[tuple[str, pa.Table]]:
    if column is None:
        yield "", table
        return
    for value in table[column].unique():
        escaped = (
            quote(str(value.as_py()), safe="") if value.is_valid else _NULL_PARTITION
        )
        yield f"{column}={escaped}/", table.filter(
            pc.is_in(table[column], pa.array([value]))
        ).drop_columns(column)
