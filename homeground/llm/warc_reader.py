"""Read WARC records from ZIP packages (the WACZ layout) using byte-range reads, without extracting them.

One task per package parses the central directory, locates the uncompressed WARC members and converts the CDXJ
indexes into a DataFrame of byte ranges, which can be filtered like any other. It is then partitioned by
offset range, so a large package is read by many tasks and adjacent records are fetched in one request.
"""

from __future__ import annotations

import json
import posixpath
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeground.folders import Folder, resolve_arrow_filesystem
from homeground.llm import zip_ranges
from homeground.llm.batches import map_rows
from homeground.llm.warc_writer import MANIFEST
from homeground.operators.joins import join_salted

BYTES_PER_RANGE = 1 << 20
HEADER_READ_BYTES = 1 << 16
PACKAGE_PATTERN = "*.{wacz,zip}"

INDEX_SCHEMA = "package string, member string, offset bigint, length bigint, url string"
RECORD_SCHEMA = """package string, offset bigint, record_type string, record_id string, refers_to_record string,
    page_id bigint, url string, date string, stated_digest string, status int, payload binary"""

_GZIP, _BLANK_LINE = b"\x1f\x8b", b"\r\n\r\n"


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List the `package` paths in a folder's manifest, or all `.wacz` and `.zip` files if it has no manifest."""
    root = Folder(spark, folder)
    if root.has(MANIFEST):
        manifest = spark.read.schema("file string").parquet((root / MANIFEST).path)
        return manifest.select(F.concat(F.lit(f"{root.uri}/"), "file").alias("package"))
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=PACKAGE_PATTERN
    )
    return reader.load(folder).select(F.col("path").alias("package"))


def read_index(packages: DataFrame) -> DataFrame:
    """Return the byte range of each record within its package, as `INDEX_SCHEMA` rows.

    Unindexed WARC members are scanned record by record. A corrupt package, or one with deflated WARC
    members, fails the job with an error naming it; use `validate_packages` to detect these beforehand.
    """

    def locate_records(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (package,) in rows:
            with _open_package(package) as file:
                yield from ((package, *entry) for entry in _iter_index_entries(file))

    return map_rows(_distribute_packages(packages), locate_records, INDEX_SCHEMA)


def validate_packages(packages: DataFrame) -> DataFrame:
    """Return each distinct `package` with its number of `records`, or the `reason` they cannot be located."""

    def count_records(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (package,) in rows:
            try:
                with _open_package(package) as file:
                    yield package, sum(1 for _ in _iter_index_entries(file)), None
            except ValueError as error:
                yield package, None, str(error)

    return map_rows(
        _distribute_packages(packages),
        count_records,
        "package string, records bigint, reason string",
    )


def _distribute_packages(packages: DataFrame) -> DataFrame:
    num_partitions = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        packages.select("package")
        .dropna()
        .repartition(num_partitions, "package")
        .distinct()
    )


def read_records(index: DataFrame, range_bytes: int = BYTES_PER_RANGE) -> DataFrame:
    """Read the indexed records as `RECORD_SCHEMA` rows. The payload is the raw HTTP body, or null for a revisit."""

    def fetch_records(rows: Iterator[tuple]) -> Iterator[tuple]:
        for package, package_rows in groupby(rows, itemgetter(0)):
            with _open_package(package) as file:
                for _, chunk_rows in groupby(package_rows, itemgetter(1)):
                    ranges = [row[2:] for row in chunk_rows]
                    start = ranges[0][0]
                    data = file.read_at(max(map(sum, ranges)) - start, start)
                    for offset, length in ranges:
                        yield package, offset, *_parse_record(
                            data[offset - start : offset - start + length]
                        )

    ranges = index.selectExpr(
        "package", f"offset div {range_bytes} AS stretch", "offset", "length"
    )
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = ranges.repartition(
        num_partitions, "package", "stretch"
    ).sortWithinPartitions("package", "offset")
    return map_rows(ranges, fetch_records, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame, *inherited_cols: str) -> DataFrame:
    """Fill each revisit's `inherited_cols` from the referenced record, and add that record's page ID as `refers_to`.

    These columns are null if the referenced record is not in the input. The input is scanned more than once.
    """
    originals = records.filter("record_type != 'revisit'").groupBy(
        F.col("record_id").alias("_refers_to")
    )
    originals = originals.agg(
        F.max(F.struct("page_id", *inherited_cols)).alias("_original")
    )
    is_revisit = F.col("record_type") == "revisit"
    records = records.withColumn(
        "_refers_to", F.when(is_revisit, F.col("refers_to_record"))
    )
    joined = join_salted(
        records, originals, ["_refers_to"], F.struct("package", "offset"), "left"
    )
    columns = {
        name: F.when(is_revisit, F.col("_original")[name]).otherwise(F.col(name))
        for name in inherited_cols
    }
    return joined.withColumns(columns | {"refers_to": F.col("_original.page_id")}).drop(
        "_refers_to", "_original"
    )


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    fs, path = resolve_arrow_filesystem(package)
    try:
        with fs.open_input_file(path) as file:
            yield file
    except (ValueError, KeyError, zlib.error) as error:
        raise ValueError(f"Cannot read {package}: {error!r}") from error


def _iter_index_entries(
    file: pa.NativeFile,
) -> Iterator[tuple[str, int, int, str | None]]:
    all_members = list(zip_ranges.members(file))
    warc_members = [
        member for member in all_members if member.name.endswith((".warc", ".warc.gz"))
    ]
    indexes = [
        member
        for member in all_members
        if member.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
    ]
    members_by_name = {
        posixpath.basename(member.name): member for member in warc_members
    }
    if indexes and len(members_by_name) < len(warc_members):
        raise ValueError("Its index cannot tell apart WARC members of one name")
    if any(member.method != zip_ranges.STORED for member in warc_members):
        raise ValueError(
            "WARC members must be stored, not deflated, to be read by ranges"
        )
    content_offsets = {
        member: zip_ranges.read_content_offset(file, member) for member in warc_members
    }
    indexed = set()
    for line in (line for index in indexes for line in zip_ranges.lines(file, index)):
        if line.strip() and not line.startswith(b"!"):
            entry = json.loads(line.split(b" ", 2)[-1])
            member = members_by_name[posixpath.basename(entry["filename"])]
            offset = int(entry["offset"])
            length = int(entry["length"])
            if not 0 <= offset <= offset + length <= member.stored_size:
                raise ValueError(f"Its index points outside {member.name}")
            indexed.add(member)
            yield member.name, content_offsets[member] + offset, length, entry.get(
                "url"
            )
    for member in (member for member in warc_members if member not in indexed):
        position = content_offsets[member]
        stop = content_offsets[member] + member.stored_size
        while position < stop:
            length, fields = _read_record_metadata(file, position, stop)
            yield member.name, position, length, fields.get("warc-target-uri")
            position += length


def _read_record_metadata(
    file: pa.NativeFile, offset: int, stop: int
) -> tuple[int, dict[str, str]]:
    """Return a record's stored length and header fields. Gzipped records must be read in full to find the length."""
    chunk = file.read_at(min(HEADER_READ_BYTES, stop - offset), offset)
    if not chunk.startswith(_GZIP):
        fields, _, end = _parse_header(chunk)
        if offset + end > stop:
            raise ValueError("A record is cut off")
        return min(end + len(_BLANK_LINE), stop - offset), fields
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    header = b""
    uncompressed_size = 0
    length = 0
    while chunk:
        content = decompressor.decompress(chunk)
        header = (header + content)[:HEADER_READ_BYTES]
        uncompressed_size = uncompressed_size + len(content)
        length += len(chunk) - len(decompressor.unused_data)
        chunk = (
            b""
            if decompressor.eof
            else file.read_at(
                min(HEADER_READ_BYTES, stop - offset - length), offset + length
            )
        )
    fields, _, end = _parse_header(header)
    if not decompressor.eof or not end <= uncompressed_size <= end + len(_BLANK_LINE):
        raise ValueError("Each gzip member must hold one whole record")
    return length, fields


def _parse_header_fields(lines: Iterable[str]) -> dict[str, str]:
    return {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _parse_header(data: bytes) -> tuple[dict[str, str], int, int]:
    """Parse the leading WARC header and return its fields with the content block's start and end offsets."""
    start = data.find(_BLANK_LINE) + len(_BLANK_LINE)
    fields = _parse_header_fields(
        data[:start].decode("utf-8", "replace").split("\r\n")[1:]
    )
    if (
        not data.startswith(b"WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise ValueError("A record is damaged")
    return fields, start, start + int(fields["content-length"])


def _parse_record(data: bytes) -> tuple:
    if data.startswith(_GZIP):
        data = zlib.decompress(data, 16 + zlib.MAX_WBITS)
    fields, start, end = _parse_header(data)
    if len(data) < end:
        raise ValueError("A record is cut off")
    payload, status = data[start:end], None
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_BLANK_LINE)
        status = (
            int(http_header.split(None, 2)[1])
            if http_header.startswith(b"HTTP/")
            else None
        )
    return (
        fields.get("warc-type"),
        fields.get("warc-record-id"),
        fields.get("warc-refers-to"),
        int(fields["page-id"]) if "page-id" in fields else None,
        fields.get("warc-target-uri"),
        fields.get("warc-date"),
        fields.get("warc-payload-digest"),
        status,
        None if fields.get("warc-type") == "revisit" else payload,
    )
