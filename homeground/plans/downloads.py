"""Ingest downloaded files and saved responses, quarantining records that cannot be parsed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeground.functions import shapes
from homeground.functions.geometry import (
    hole_count,
    point_count,
    polygon_area,
    polygon_count,
    get_polygons,
    to_wkt,
)
from homeground.plans.home_values import (
    NAME_CONFLICTS_SCHEMA,
    write_place_values,
    write_tract_values,
)
from homeground.plans.quality import build_rollup_report
from homeground.plans.survey import rejected_responses
from homeground.session import run_concurrently
from homeground.sinks.output import Output
from homeground.sources import block_archives
from homeground.sources.crosswalk_files import parse_crosswalk_files
from homeground.sources.geojson import parse_geojson
from homeground.sources.shapefiles import parse_shapefiles
from homeground.sources.stored import read_parquet
from homeground.sources.survey import parse_responses, explode_survey_cells
from homeground.sources.tables import read_downloads, read_table, spread

BOUNDARY_ATTRIBUTES = ("GEOID", "NAMELSAD", "STUSPS")


def load_block_lines(output: Output, files: DataFrame) -> DataFrame:
    return output.screen(
        "block_lines", block_archives.parse_block_archives(files)
    ).drop("line")


def load_crosswalk_lines(
    output: Output, files: DataFrame, by_header: bool = False
) -> DataFrame:
    return output.screen(
        "crosswalk_lines", parse_crosswalk_files(files, by_header=by_header)
    ).drop("line")


def parse_boundary_files(files: DataFrame) -> DataFrame:
    """Return each successfully parsed shapefile record and GeoJSON feature, with its file `position` and place id."""
    records = parse_shapefiles(files).select(
        "reason", "file_path", "record_no", "attributes.GEOID", "geometry"
    )
    features = parse_geojson(files, "GEOID string").select(
        "reason", "file_path", "feature_no", "GEOID", "geometry"
    )
    valid_records = records.union(features).filter("reason IS NULL").drop("reason")
    return valid_records.toDF("file_path", "position", "place_2020_id", "geometry")


def run_rollup_from_files(output: Output, files: DataFrame) -> DataFrame:
    """Compute and write place and tract medians and their checks from downloaded files. Return the place medians."""
    spark = files.sparkSession
    block_values, crosswalk = run_concurrently(
        spark,
        lambda: load_block_lines(output, files),
        lambda: load_crosswalk_lines(output, files),
    )
    block_values, crosswalk = block_values.select(
        *block_archives.COLUMNS
    ), crosswalk.withColumnRenamed("file_path", "src_file")
    places, tracts = run_concurrently(
        spark,
        lambda: write_place_values(output, block_values, crosswalk),
        lambda: write_tract_values(output, block_values),
    )
    conflicts = read_parquet(
        output.current("place_name_conflicts"), NAME_CONFLICTS_SCHEMA
    )
    output.publish("rollup_checks", build_rollup_report(places, tracts, conflicts))
    return places


def _shape_counts() -> list[Column]:
    count_fns = {"polygons": polygon_count, "holes": hole_count, "points": point_count}
    return [count_fn("geometry").alias(name) for name, count_fn in count_fns.items()]


def read_block_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load block values from zipped CSV downloads, selecting columns by name and keeping ids as strings.

    Returns one row per data line, with its archive, member and line number. Writes `block_lines`.
    """
    return load_block_lines(
        Output.at(spark, output_dir), read_table(spark, data_dir, "raw_files")
    )


def read_crosswalk_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and union all crosswalk shards: Latin-1 CSV files with two header lines each.

    Returns one row per data line, with its file and line number. Writes `crosswalk_lines`.
    """
    return load_crosswalk_lines(
        Output.at(spark, output_dir), read_table(spark, data_dir, "raw_files")
    )


def place_home_values_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute place and tract medians from the archives and shards in the `raw_files` table.

    Returns the place medians. Writes the parsed lines, all outputs of `place_home_values` and
    `tract_home_values`, and `rollup_checks`.
    """
    return run_rollup_from_files(
        Output.at(spark, output_dir), read_table(spark, data_dir, "raw_files")
    )


def place_home_values_from_folder(
    spark: SparkSession, download_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute place and tract medians from a directory of downloaded archives and shards."""
    return run_rollup_from_files(
        Output.at(spark, output_dir), read_downloads(spark, download_dir)
    )


def read_survey_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode all survey responses into a long-format table, so that any variable or annotation can be queried.

    Returns one row per response, record and column. Writes `survey_responses_quarantine`.
    """
    parsed = parse_responses(read_table(spark, data_dir, "survey_responses"))
    Output.at(spark, output_dir).quarantine(
        "survey_responses", rejected_responses(parsed)
    )
    return explode_survey_cells(parsed)


def read_shapefile_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a boundary layer from multiple zipped shapefiles.

    Returns one row per non-deleted record with its names, counts, area and WKT. Writes `shapefile_records`.
    """
    records = parse_shapefiles(read_table(spark, data_dir, "boundary_files"))
    return (
        Output.at(spark, output_dir)
        .screen("shapefile_records", records)
        .select(
            "file_path",
            "record_no",
            *(
                F.col("attributes")[name].alias(name.lower())
                for name in BOUNDARY_ATTRIBUTES
            ),
            *_shape_counts(),
            polygon_area("geometry").alias("area"),
            to_wkt("geometry").alias("wkt"),
        )
    )


def read_geojson_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load features from standard or line-delimited GeoJSON files into one spatial table.

    Returns one row per feature with its names, counts and area. Writes `geojson_features`.
    """
    properties_schema = ", ".join(f"{name} string" for name in BOUNDARY_ATTRIBUTES)
    features = parse_geojson(
        spread(read_table(spark, data_dir, "boundary_files")), properties_schema
    )
    return (
        Output.at(spark, output_dir)
        .screen(
            "geojson_features",
            features.withColumn("text", F.expr("if(reason IS NULL, NULL, text)")),
        )
        .select(
            "file_path",
            "feature_no",
            *(F.col(name).alias(name.lower()) for name in BOUNDARY_ATTRIBUTES),
            "geometry_type",
            *_shape_counts(),
            shapes.region_area(get_polygons("geometry")).alias("area"),
        )
    )


JOBS = (
    read_block_archives,
    read_crosswalk_files,
    place_home_values_from_files,
    place_home_values_from_folder,
    read_survey_cells,
    read_shapefile_archives,
    read_geojson_features,
)
