"""Reference readers and writers for the file formats, using only the standard library."""

import csv
import io
import json
import math
import re
import struct
import zipfile

from tests import brute_force as brute

BLOCK_COLUMNS = ["block_2020", "p50_avm_202312", "avg_annual_hpa_2012_2024"]
CROSSWALK_TEXT_COLUMNS = [
    "county",
    "tract",
    "block",
    "state",
    "place",
    "stab",
    "placename",
]


def build_zip(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def number(text, kind=float):
    """Parse text as a finite double or a 32-bit integer, returning None if it is invalid or out of range."""
    try:
        return (
            value
            if abs(value := kind(text)) < (2**31 if kind is int else math.inf)
            else None
        )
    except ValueError:
        return None


def iter_valid_archives(files):
    for file in files:
        if file["file_path"].endswith(".zip") and zipfile.is_zipfile(
            buffer := io.BytesIO(file["content"])
        ):
            yield file["file_path"], zipfile.ZipFile(buffer)


def block_lines(files):
    for path, archive in iter_valid_archives(files):
        for member in filter(
            re.compile(r"datablock_.*\.csv").fullmatch, archive.namelist()
        ):
            header, *lines = (
                next(csv.reader([line]))
                for line in archive.read(member).decode("utf-8-sig").split("\n")
            )
            for line_no, line in enumerate(lines, start=2):
                if len(line) == len(header) and set(BLOCK_COLUMNS) <= set(header):
                    block_id, *measures = (
                        line[header.index(name)] for name in BLOCK_COLUMNS
                    )
                    fields = zip(
                        BLOCK_COLUMNS, [block_id or None, *map(number, measures)]
                    )
                    yield {
                        "file_path": path,
                        "member": member,
                        "line_no": line_no,
                        **dict(fields),
                    }


def crosswalk_lines(files):
    for file in files:
        lines = [
            next(csv.reader([line]))
            for line in file["content"].decode("latin-1").split("\n")
            if "/xwalk2022" in file["file_path"]
        ]
        for line_no, line in enumerate(lines[2:], start=3):
            if len(line) == 9:
                text_fields = {
                    name: value or None
                    for name, value in zip(CROSSWALK_TEXT_COLUMNS, line)
                }
                numeric_fields = {
                    "pop20": number(line[7], int),
                    "afact": number(line[8]),
                }
                yield {
                    "file_path": file["file_path"],
                    "line_no": line_no,
                    **text_fields,
                    **numeric_fields,
                }


def geojson_features(files):
    def parse_json(text):
        try:
            return json.loads(text)
        except ValueError:
            return {}

    for path, content in ((file["file_path"], file["content"]) for file in files):
        collection = (
            parse_json(content).get("features", []) if path.endswith(".geojson") else []
        )
        for feature_no, feature in enumerate(
            (
                map(parse_json, content.split(b"\n"))
                if path.endswith(".geojsonl")
                else collection
            ),
            1,
        ):
            geometry_type, coordinates = map(
                (feature.get("geometry") or {}).get, ("type", "coordinates")
            )
            metrics = dict.fromkeys(
                ["geometry_type", "polygons", "holes", "points", "area"]
            )
            if geometry_type in ("Polygon", "MultiPolygon"):
                shape = (
                    [coordinates]
                    if geometry_type == "Polygon" and coordinates
                    else coordinates
                )
                counts = [
                    len(shape),
                    len(brute.get_rings(shape)) - len(shape),
                    len(brute.get_points(shape)),
                ]
                metrics = dict(
                    zip(metrics, [geometry_type, *counts, brute.area(shape)])
                )
            properties = {
                name.lower(): (feature.get("properties") or {}).get(name)
                for name in ("GEOID", "NAMELSAD", "STUSPS")
            }
            if feature:
                yield {
                    "file_path": path,
                    "feature_no": feature_no,
                    **properties,
                    **metrics,
                }


def build_shapefile(records, encoding):
    """Build the .shp and .dbf members from (deleted, name, rings) records, following the shapefile specification."""
    shp = bytes(100)
    dbf = (
        struct.pack("<4xIHH20x", len(records), 65, 13)
        + struct.pack("<11sc4xB15x", b"NAMELSAD", b"C", 12)
        + b"\r"
    )
    for record_no, (deleted, name, rings) in enumerate(records, start=1):
        content = struct.pack("<i", 0)
        if rings:
            coordinates = [value for ring in rings for point in ring for value in point]
            ring_offsets = [sum(map(len, rings[:n])) for n in range(len(rings))]
            struct_format = f"<i32xii{len(rings)}i{len(coordinates)}d"
            content = struct.pack(
                struct_format,
                5,
                len(rings),
                len(coordinates) // 2,
                *ring_offsets,
                *coordinates,
            )
        shp += struct.pack(">ii", record_no, len(content) // 2) + content
        dbf += (b"*" if deleted else b" ") + name.encode(encoding).ljust(12)
    return {"layer.shp": shp, "layer.dbf": dbf}


def wkb(shape, byte_order="<", multi=True):
    def pack_header(kind, count):
        return struct.pack(f"{byte_order}BII", byte_order == "<", kind, count)

    def pack_ring(ring):
        return struct.pack(
            f"{byte_order}I{2 * len(ring)}d",
            len(ring),
            *(value for point in ring for value in point),
        )

    body = b"".join(
        pack_header(3, len(polygon)) + b"".join(map(pack_ring, polygon))
        for polygon in shape
    )
    return pack_header(6, len(shape)) + body if multi else body
