"""Publish the classified places as GeoJSON and as shapefiles, with their data dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from homeground.folders import Folder
from homeground.functions.geometry import polygon_area
from homeground.operators.checks import ChecksFailedError
from homeground.plans.layers import repair_geometries
from homeground.plans.ratios import CLASSIFIED_SCHEMA
from homeground.plans.study import Study
from homeground.sinks.csv import write_csv
from homeground.sinks.geojson import write_geojson
from homeground.sinks.output import Output
from homeground.sinks.shapefiles import shorten_column_names, write_shapefiles
from homeground.sources.geojson import parse_geojson
from homeground.sources.shapefiles import parse_shapefiles
from homeground.sources.tables import read_downloads

# The released columns and their published descriptions.
COLUMN_DESCRIPTIONS = {
    "place_2020_id": "Place identifier",
    "avm_income_ratio": "Home Value to Income Ratio",
    "census_income_ratio": "Home Value to Income Ratio (ACS Home Values)",
    "avm_2023": "Median Home Value",
    "place_home_value_census_2022": "Median Home Value (ACS)",
    "cbsa_income_2022": "Median Household Income (CBSA)",
    "avm_income_ratio_category": "Home Value to Income Ratio Category",
    "census_income_ratio_category": "Home Value to Income Ratio Category (ACS Home Values)",
    "hpa_2012_2024": "Average Annual Home Price Appreciation (2012-2024)",
    "place_name": "Place Name",
    "cbsa_name": "CBSA Name",
}


def get_releasable_places(study: Study) -> DataFrame:
    """Return the classified places with their geometries, repairing any that are invalid."""
    return repair_geometries(study.with_shapes(study.classified))


def _require_no_rejected_rows(parsed: DataFrame) -> DataFrame:
    """Assert that no row was rejected when reading back one of our own exports."""
    return parsed.filter(
        F.assert_true(
            F.isnull("reason"), F.concat_ws(": ", "file_path", "reason")
        ).isNull()
    )


def write_geojson_export(output: Output, layer: DataFrame) -> DataFrame:
    """Publish classified places as GeoJSON, then read back and return the features."""
    published_dir = output.publish("places_geojson", layer, write_geojson)
    return _require_no_rejected_rows(
        parse_geojson(
            read_downloads(published_dir.spark, published_dir.path), CLASSIFIED_SCHEMA
        )
    )


def write_shapefile_export(output: Output, layer: DataFrame) -> Folder:
    return output.publish("places_shapefile", layer, write_shapefiles)


def read_shapefile_export(export_dir: Folder) -> DataFrame:
    """Read the exported places with their original column names and types, plus `geometry` and `archive`."""
    schema = StructType.fromDDL(CLASSIFIED_SCHEMA)
    short_names = shorten_column_names(schema.names)
    return _require_no_rejected_rows(
        parse_shapefiles(read_downloads(export_dir.spark, export_dir.path))
    ).select(
        *(
            F.col("attributes")[short_names[field.name]]
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ),
        "geometry",
        F.col("file_path").alias("archive"),
    )


def write_dictionary(output: Output, classified: DataFrame) -> None:
    """Publish the column descriptions. Raise `ChecksFailedError` if a described column is missing."""
    if missing_columns := [
        name for name in COLUMN_DESCRIPTIONS if name not in classified.columns
    ]:
        raise ChecksFailedError(
            f"described columns are missing: {', '.join(missing_columns)}"
        )
    entries = F.explode(
        F.map_from_arrays(
            F.lit(list(COLUMN_DESCRIPTIONS)), F.lit(list(COLUMN_DESCRIPTIONS.values()))
        )
    )
    single_row_df = classified.sparkSession.range(0, 1, numPartitions=1)
    output.publish(
        "data_dictionary",
        single_row_df.select(entries.alias("Column Name", "Description")),
        write_csv,
    )


def export_geojson(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the classified places with their geometries as GeoJSON, and return the written features.

    Each row is a feature read back from `places_geojson`, with its area and its JSON text.
    """
    return write_geojson_export(
        Output.at(spark, output_dir), get_releasable_places(Study.of(spark, data_dir))
    ).select(
        "place_2020_id",
        "place_name",
        "avm_income_ratio",
        "avm_income_ratio_category",
        polygon_area("geometry").alias("area"),
        F.col("text").alias("feature"),
    )


def export_shapefile_zip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the classified places as zipped shapefiles, and return the written records.

    Each row is a record read back from `places_shapefile`. The format limits column names to ten characters;
    `column_names.csv`, written alongside the archives, maps the short names to the originals.
    """
    published_dir = write_shapefile_export(
        Output.at(spark, output_dir), get_releasable_places(Study.of(spark, data_dir))
    )
    return read_shapefile_export(published_dir).select(
        "place_2020_id",
        "place_name",
        "cbsa_income_2022",
        "avm_income_ratio",
        "census_income_ratio",
        "avm_income_ratio_category",
        "census_income_ratio_category",
        polygon_area("geometry").alias("area"),
        "archive",
    )


def data_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the description of each released column, and count its non-null values.

    Writes `data_dictionary` (CSV), and raises `ChecksFailedError` if a described column does not exist.
    """
    classified = Study.of(spark, data_dir).classified
    write_dictionary(Output.at(spark, output_dir), classified)
    entries = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(description).alias("description"),
            F.count(name).alias("filled_rows"),
        )
        for name, description in COLUMN_DESCRIPTIONS.items()
    )
    return classified.agg(F.array(*entries).alias("entries")).select(
        F.inline("entries")
    )


JOBS = (export_geojson, export_shapefile_zip, data_dictionary)
