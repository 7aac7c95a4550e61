"""Schemas and readers for the input tables, stored as `<data_dir>/<name>.parquet` (a file or a directory)."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeground.folders import Folder
from homeground.functions.geometry import GEOMETRY_TYPE

_BLOCK_VALUES_SCHEMA = (
    "block_2020 string, p50_avm_202312 double, avg_annual_hpa_2012_2024 double"
)
_FILES_SCHEMA = "file_path string, modified_at timestamp, content binary"
_FEED_TIMESTAMP_FIELDS = "revised_at timestamp, received_at timestamp"

SCHEMAS = {
    "block_values": _BLOCK_VALUES_SCHEMA,
    "block_crosswalk": """src_file string, line_no bigint, county string, tract string, block string, state string,
        place string, stab string, placename string, intptlon double, intptlat double, pop20 int, afact double""",
    "survey_responses": "response_id bigint, table_code string, fetched_at timestamp, payload string",
    "place_shapes": f"geoid string, namelsad string, stusps string, geometry {GEOMETRY_TYPE}",
    "cbsa_shapes": f"geoid string, name string, geometry {GEOMETRY_TYPE}",
    "county_list": "geoid string, statefp string, countyfp string, stusps string, namelsad string",
    "water_shapes": f"hydroid bigint, statefp string, countyfp string, fullname string, geometry {GEOMETRY_TYPE}",
    "block_revisions": f"revision_id bigint, {_BLOCK_VALUES_SCHEMA}, withdrawn boolean, {_FEED_TIMESTAMP_FIELDS}",
    "place_revisions": f"""change_id bigint, geoid string, namelsad string, stusps string, srid int, wkb binary,
        {_FEED_TIMESTAMP_FIELDS}""",
    "raw_files": _FILES_SCHEMA,
    "boundary_files": _FILES_SCHEMA,
}

MAX_BYTES_PER_BATCH = 64 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def fingerprint_table_files(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> str:
    """Hash the tables' file metadata to detect added, removed, moved or rewritten files. No content is read."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load([f"{data_dir}/{name}.parquet" for name in names]).coalesce(1)
    return str(
        files.selectExpr("bit_xor(xxhash64(path, length, modificationTime))").first()[0]
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if `df` has fewer partitions. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream, picking up new files regardless of their modification time."""
    if not Folder(spark, data_dir).has(f"{name}.parquet"):
        raise FileNotFoundError(f"There is no table {name} in {data_dir}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(maxBytesPerTrigger=MAX_BYTES_PER_BATCH, maxFileAge="36500d")
        .parquet(
            f"{data_dir}/{{{name}.parquet}}"
        )  # Use a glob so that the path can also be a single file.
    )


def read_downloads(spark: SparkSession, download_dir: str) -> DataFrame:
    """Recursively read all files in a directory as `(file_path, modified_at, content)`, with relative paths."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(download_dir)
    )
    root_uri = re.sub("^file:/+", "file:/", Folder(spark, download_dir).uri)
    return files.select(
        F.substr("path", F.lit(len(root_uri) + 2)).alias("file_path"),
        F.col("modificationTime").alias("modified_at"),
        "content",
    )
