"""Write zipped polygon shapefiles, one self-contained archive per shard."""

from __future__ import annotations

import csv
import io
import pickle
import shutil
import struct
import time
import zipfile
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from itertools import count
from tempfile import TemporaryFile
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from homeground.folders import Folder
from homeground.functions import shapes
from homeground.functions.geometry import get_polygons, to_wgs84
from homeground.kernels.arrays import offsets
from homeground.kernels.batches import Shapes
from homeground.sinks.files import iter_file_chunks, write_files
from homeground.sources.shapefiles import (
    FILE_HEADER_BYTES,
    NULL_SHAPE,
    POLYGON_HEADER,
    POLYGON_TYPES,
)

# Shapefile format limits, header constants, and EPSG:4326 in ESRI WKT.
MAX_NAME_BYTES, MAX_TEXT_BYTES = 10, 254
FILE_CODE, FILE_VERSION = 9994, 1000
WGS84_DEFINITION = (
    'GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",SPHEROID["WGS_1984",6378137.0,298.257223563]],'
    'PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]'
)
NAMES_FILE = "column_names.csv"


def shorten_column_names(columns: Sequence[str]) -> dict[str, str]:
    """Map each column to a unique name of at most 10 bytes, adding a numeric suffix on collision."""
    names: dict[str, str] = {}
    for column in columns:
        suffixes = (f"_{number}" if number else "" for number in count())
        candidates = (
            _truncate_utf8(column, MAX_NAME_BYTES - len(suffix)).decode() + suffix
            for suffix in suffixes
        )
        names[column] = next(
            name
            for name in candidates
            if name.lower() not in map(str.lower, names.values())
        )
    return names


def write_shapefiles(layer: DataFrame, folder: Folder) -> None:
    """Write a layer of valid shapes under its `short_names`, which `column_names.csv` lists.

    The format cuts text at 254 bytes. Where it does, `<archive>.cut_cells.csv` holds the whole texts.
    """
    short_names = shorten_column_names(layer.drop("geometry").columns)

    def encode_files(
        tables: Iterator[pa.Table], stem: str
    ) -> Iterator[tuple[str, bytes]]:
        with ExitStack() as stack:
            shp, shx, dbf, spill_file, archive = (
                stack.enter_context(TemporaryFile()) for _ in range(5)
            )
            truncation_report = stack.enter_context(
                TemporaryFile("w+", encoding="utf-8", newline="")
            )
            shape_writer = _ShapeWriter(shp, shx)
            dbf_writer = _DbfWriter(dbf, spill_file)
            for table in tables:
                for row_no, name, text in _find_truncated_cells(
                    table.select(list(short_names))
                ):
                    header = (
                        []
                        if truncation_report.tell()
                        else [("record_no", "column_name", "text")]
                    )
                    csv.writer(truncation_report).writerows(
                        [*header, (shape_writer.count + row_no, name, text)]
                    )
                shape_writer.add(Shapes.from_arrow(table["geometry"].combine_chunks()))
                dbf_writer.add(
                    table.select(list(short_names)).rename_columns(
                        list(short_names.values())
                    )
                )
            shape_writer.finish()
            dbf_writer.finish()
            prj = io.BytesIO(WGS84_DEFINITION.encode())
            cpg = io.BytesIO(b"UTF-8")
            _write_zip(archive, stem, shp=shp, shx=shx, dbf=dbf, prj=prj, cpg=cpg)
            yield from iter_file_chunks(f"{stem}.zip", archive)
            truncation_report.flush()
            yield from iter_file_chunks(
                f"{stem}.cut_cells.csv", truncation_report.buffer
            )

    clockwise_polygons = shapes.orient(
        get_polygons(to_wgs84("geometry")), clockwise=True
    )
    write_files(layer.withColumn("geometry", clockwise_polygons), folder, encode_files)
    lines = [
        "short_name,column_name",
        *(f"{short_name},{column}" for column, short_name in short_names.items()),
    ]
    folder.write(NAMES_FILE, "\n".join([*lines, ""]).encode())


def _truncate_utf8(text: str, max_bytes: int) -> bytes:
    """Encode text as UTF-8, truncated to at most `max_bytes` at a character boundary."""
    return text.encode()[:max_bytes].decode(errors="ignore").encode()


def _find_truncated_cells(table: pa.Table) -> Iterator[tuple[int, str, str]]:
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_string(column.type):
            for row_index in pc.indices_nonzero(
                pc.greater(pc.binary_length(column), MAX_TEXT_BYTES)
            ).to_pylist():
                yield row_index + 1, name, column[row_index].as_py()


def _bounding_box(points: np.ndarray) -> list[float]:
    return [*points.min(axis=0), *points.max(axis=0)] if len(points) else [0.0] * 4


def _write_zip(target: BinaryIO, stem: str, **members: BinaryIO) -> None:
    with zipfile.ZipFile(target, "w") as archive:
        for suffix, member in members.items():
            entry = zipfile.ZipInfo(f"{stem}.{suffix}", time.localtime()[:6])
            entry.compress_type, entry.file_size = zipfile.ZIP_DEFLATED, member.seek(
                0, io.SEEK_END
            )
            member.seek(0)
            with archive.open(entry, "w") as stream:
                shutil.copyfileobj(member, stream)


class _ShapeWriter:
    """Writes the .shp and .shx files. Headers are written last, as they need the file size and overall bounding box."""

    def __init__(self, shp: BinaryIO, shx: BinaryIO) -> None:
        self._shp = shp
        self._shx = shx
        self._corners = np.empty((0, 2))
        self.count = 0
        for file in (shp, shx):
            file.seek(FILE_HEADER_BYTES)

    def add(self, layer: Shapes) -> None:
        for shape in layer.to_lists():
            content = struct.pack("<i", NULL_SHAPE)
            if rings := [ring for polygon in shape for ring in polygon]:
                points = np.concatenate(rings)
                ring_offsets = offsets([len(ring) for ring in rings])[:-1]
                content = POLYGON_HEADER.pack(
                    POLYGON_TYPES[0], *_bounding_box(points), len(rings), len(points)
                )
                content += (
                    ring_offsets.astype("<i4").tobytes()
                    + points.astype("<f8").tobytes()
                )
            self.count += 1
            self._shx.write(
                struct.pack(">ii", self._shp.tell() // 2, len(content) // 2)
            )
            self._shp.write(struct.pack(">ii", self.count, len(content) // 2) + content)
        if len(layer.points):
            self._corners = np.reshape(
                _bounding_box(np.concatenate([self._corners, layer.points])), (2, 2)
            )

    def finish(self) -> None:
        for file in (self._shp, self._shx):
            prefix = struct.pack(">i20xi", FILE_CODE, file.tell() // 2)
            file.seek(0)
            file.write(
                prefix
                + struct.pack(
                    "<ii4d32x",
                    FILE_VERSION,
                    POLYGON_TYPES[0],
                    *_bounding_box(self._corners),
                )
            )


class _DbfWriter:
    """Writes a dBase III table. Nulls are written as blanks, and doubles keep full precision.

    Field widths depend on the longest value, so batches are spilled to a temporary file until all have been added.
    """

    def __init__(self, dbf: BinaryIO, spill_file: BinaryIO) -> None:
        self._dbf = dbf
        self._scratch = spill_file
        self._tables = 0
        self._rows = 0
        self._widths: dict[pa.Field, int] = {}

    def add(self, table: pa.Table) -> None:
        columns = [[b" "] * table.num_rows]
        for field, column in zip(table.schema, table.columns):
            cells = [
                b"" if value is None else _truncate_utf8(str(value), MAX_TEXT_BYTES)
                for value in column.to_pylist()
            ]
            self._widths[field] = max(self._widths.get(field, 1), *map(len, cells))
            columns.append(cells)
        pickle.dump(columns, self._scratch)
        self._tables += 1
        self._rows += table.num_rows

    def finish(self) -> None:
        descriptors = []
        pad_funcs = [bytes.ljust]
        widths = [1]
        for field, width in self._widths.items():
            field_type, decimals, pad = b"C", 0, bytes.ljust
            if pa.types.is_integer(field.type):
                field_type, width, pad = b"N", max(18, width), bytes.rjust
            elif pa.types.is_floating(field.type):
                field_type, width, decimals, pad = b"N", 24, 15, bytes.rjust
            descriptors.append(
                struct.pack(
                    "<11sc4xBB14x", field.name.encode(), field_type, width, decimals
                )
            )
            pad_funcs.append(pad)
            widths.append(width)
        header = struct.pack(
            "<4BIHH20x",
            3,
            70,
            1,
            1,
            self._rows,
            33 + 32 * len(descriptors),
            sum(widths),
        )
        self._dbf.writelines([header, *descriptors, b"\r"])
        self._scratch.seek(0)
        for _ in range(self._tables):
            columns = zip(pickle.load(self._scratch), pad_funcs, widths)
            padded = [
                [pad(cell, width) for cell in cells] for cells, pad, width in columns
            ]
            self._dbf.writelines(map(b"".join, zip(*padded)))
        self._dbf.write(b"\x1a")
