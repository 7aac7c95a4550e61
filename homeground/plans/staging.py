"""Stage downloaded files as input tables, so that a release can be built from raw files alone.

Expected directory layout:

    values/*.zip              block values
    crosswalk/xwalk2022*      crosswalk shards, with columns resolved by header name
    survey/B19013*.json       saved responses, each filename prefixed with its table code
    places/, metros/, counties/, water/    zipped shapefiles; water filenames include the county, e.g. `_08043_`
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from homeground.plans.downloads import load_block_lines, load_crosswalk_lines
from homeground.session import run_concurrently
from homeground.sinks.output import Output, write_parquet
from homeground.sources.shapefiles import parse_shapefiles
from homeground.sources.tables import SCHEMAS, read_downloads, read_table

_COUNTY_FILENAME_PATTERN = r"'_([0-9]{2})([0-9]{3})_[^/]*$'"

# Maps each boundary table to its source folder and its column expressions over a shapefile record.
LAYERS = {
    "place_shapes": (
        "places",
        {
            "geoid": "attributes.GEOID",
            "namelsad": "attributes.NAMELSAD",
            "stusps": "attributes.STUSPS",
        },
    ),
    "cbsa_shapes": ("metros", {"geoid": "attributes.GEOID", "name": "attributes.NAME"}),
    "county_list": (
        "counties",
        {
            name: f"attributes.{name.upper()}"
            for name in ("geoid", "statefp", "countyfp", "stusps", "namelsad")
        },
    ),
    "water_shapes": (
        "water",
        {
            "hydroid": "bigint(attributes.HYDROID)",
            "statefp": f"regexp_extract(file_path, {_COUNTY_FILENAME_PATTERN}, 1)",
            "countyfp": f"regexp_extract(file_path, {_COUNTY_FILENAME_PATTERN}, 2)",
            "fullname": "attributes.FULLNAME",
        },
    ),
}


def _stage_survey_responses(files: DataFrame) -> DataFrame:
    return files.select(
        F.xxhash64("file_path").alias("response_id"),
        F.regexp_extract("file_path", r"([A-Z][0-9]+)[^/]*$", 1).alias("table_code"),
        F.col("modified_at").alias("fetched_at"),
        F.col("content").cast("string").alias("payload"),
    )


def _stage_crosswalk(output: Output, files: DataFrame) -> DataFrame:
    return load_crosswalk_lines(output, files, by_header=True).withColumnRenamed(
        "file_path", "src_file"
    )


def _layer(
    output: Output, table: str, columns: Mapping[str, str], files: DataFrame
) -> DataFrame:
    records = output.screen(f"{table}_records", parse_shapefiles(files))
    return records.withColumns(
        {name: F.expr(expression) for name, expression in columns.items()}
    )


def stage_downloads(
    spark: SparkSession, download_dir: str, output_dir: str
) -> DataFrame:
    """Convert downloaded files into a new folder of input tables, and return each table's row count."""
    output = Output.at(spark, output_dir)
    sources = {
        "block_values": ("values", partial(load_block_lines, output)),
        "block_crosswalk": ("crosswalk", partial(_stage_crosswalk, output)),
        "survey_responses": ("survey", _stage_survey_responses),
        **{
            table: (folder, partial(_layer, output, table, columns))
            for table, (folder, columns) in LAYERS.items()
        },
    }

    def stage_table(table: str) -> DataFrame:
        folder, parse = sources[table]
        df = parse(read_downloads(spark, f"{download_dir}/{folder}"))
        write_parquet(
            df.to(StructType.fromDDL(SCHEMAS[table])),
            output.folder / f"{table}.parquet",
        )
        return read_table(spark, output_dir, table).agg(
            F.lit(table).alias("table"), F.count("*").alias("rows")
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(stage_table, table) for table in sources)),
    )


JOBS = (stage_downloads,)
