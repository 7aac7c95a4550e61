"""Parse block values from zipped CSV downloads."""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeground.functions import evaluate_once
from homeground.functions.numbers import DECIMAL_PATTERN, parse_number
from homeground.functions.text import split_csv_fields, csv_value, split_lines
from homeground.sources.archives import Rows, unpack_archives

MEMBER_PATTERN = "datablock_*.csv"
MEASURES = ("p50_avm_202312", "avg_annual_hpa_2012_2024")
COLUMNS = ("block_2020", *MEASURES)
CHUNK_BYTES = 1 << 20


def parse_block_archives(files: DataFrame) -> DataFrame:
    """Return one row per non-empty data line and one per unreadable archive in a download table.

    Columns are resolved by name from each archive member's header. Rows also include `file_path`,
    `member` and `line_no`; rejected rows carry a `reason` and the raw `line`.
    """
    chunks = unpack_archives(
        files,
        _iter_line_chunks,
        "member string, header string, first_line bigint, text string",
    )
    header = F.transform(split_csv_fields("header"), csv_value)
    lines = (
        chunks.withColumn("header", header)
        .withColumns(
            {
                name: (F.array_position("header", name) - 1).cast("int")
                for name in COLUMNS
            }
        )
        .withColumn("width", F.size("header"))
        .select("*", F.posexplode_outer(split_lines("text")).alias("offset", "line"))
        .filter("line IS DISTINCT FROM ''")
        .withColumn("fields", evaluate_once(split_csv_fields("line")))
    )
    reason = F.coalesce(
        "reason",
        F.when(F.least(*COLUMNS) < 0, "member lacks a required column"),
        F.when(F.size("fields") != F.col("width"), "wrong number of fields"),
    )

    def get_field(name: str) -> Column:
        return F.when(F.isnull("reason"), csv_value(F.get("fields", name)))

    return lines.withColumn("reason", reason).select(
        "file_path",
        "member",
        (F.col("first_line") + F.col("offset")).alias("line_no"),
        get_field("block_2020").alias("block_2020"),
        *(
            parse_number(get_field(name), DECIMAL_PATTERN, "double").alias(name)
            for name in MEASURES
        ),
        F.when(F.isnotnull("reason"), F.col("line")).alias("line"),
        "reason",
    )


def _iter_line_chunks(archive: zipfile.ZipFile) -> Iterator[Rows]:
    """Stream each matching member in line-aligned chunks that can be parsed independently."""
    for member in archive.infolist():
        if fnmatchcase(posixpath.basename(member.filename), MEMBER_PATTERN):
            with io.BufferedReader(archive.open(member)) as stream:
                header, line_no = (
                    stream.readline().decode("utf-8-sig", "replace").rstrip("\r\n"),
                    2,
                )
                while chunk := stream.read(CHUNK_BYTES) + stream.readline():
                    text = chunk.decode("utf-8", "replace")
                    yield [
                        {
                            "member": member.filename,
                            "header": header,
                            "first_line": line_no,
                            "text": text,
                        }
                    ]
                    line_no += chunk.count(b"\n")
