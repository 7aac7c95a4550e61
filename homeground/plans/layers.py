"""Boundary layer readers with standardised column names, and the two spatial overlays most jobs share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeground.functions import shapes
from homeground.functions.geometry import get_polygons
from homeground.operators.overlay import erase, join_largest_overlap
from homeground.session import checkpoint
from homeground.sources.tables import read_table, spread

PLACE_COLUMN_MAPPING = {
    "geoid": "place_2020_id",
    "namelsad": "place_name",
    "stusps": "state",
}
METRO_COLUMN_MAPPING = {"geoid": "cbsa_2020_id", "name": "cbsa_name"}
PLACE_ATTRIBUTES = "place_2020_id string, place_name string, state string"
METRO_ATTRIBUTES = "cbsa_2020_id string, cbsa_name string"


def read_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "place_shapes")).withColumnsRenamed(
        PLACE_COLUMN_MAPPING
    )


def read_metros(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cbsa_shapes").withColumnsRenamed(
        METRO_COLUMN_MAPPING
    )


def read_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all water features and look up their `state` by county; it is null for unknown counties."""
    counties = read_table(spark, data_dir, "county_list").selectExpr(
        "statefp", "countyfp", "stusps AS state"
    )
    return spread(read_table(spark, data_dir, "water_shapes")).join(
        counties, ["statefp", "countyfp"], "left"
    )


def assign_metros(places: DataFrame, metros: DataFrame) -> DataFrame:
    """Assign each place to the metro with the largest overlap, with no minimum overlap threshold."""
    assigned = join_largest_overlap(places, metros, "place_2020_id", "cbsa_2020_id")
    return assigned.withColumnRenamed("overlap_area", "intersection_area")


def erase_water(places: DataFrame, water: DataFrame) -> DataFrame:
    """Subtract water from each place's geometry, ignoring water features from other states."""
    return erase(places, water.dropna(subset="state"), by=["state"])


def erase_water_and_checkpoint(places: DataFrame, water: DataFrame) -> DataFrame:
    """Checkpoint `erase_water` so downstream steps reuse its Python workers instead of starting more."""
    return checkpoint(erase_water(places, water))


def with_polygons(layer: DataFrame, polygons: Column) -> DataFrame:
    """Replace the `polygons` field of the layer's `geometry` column."""
    staged = layer.withColumn("_polygons", polygons)
    return staged.withColumn(
        "geometry", F.col("geometry").withField("polygons", F.col("_polygons"))
    ).drop("_polygons")


def repair_geometries(layer: DataFrame) -> DataFrame:
    return with_polygons(layer, shapes.repair(get_polygons("geometry"))["polygons"])
