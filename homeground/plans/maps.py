"""Build the layers, legend, extent and tiles for a web map of the classified places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeground.functions.geometry import (
    LON_LAT_BOUNDS,
    EPSILON,
    bounds,
    interior_point,
    largest_polygon,
    get_points,
    to_wkt,
)
from homeground.functions.text import (
    dollars,
    render_template,
    format_decimal,
    search_key,
)
from homeground.operators.columns import columns_matching, transform_matching
from homeground.operators.overlay import clip_union, erase
from homeground.operators.quantiles import exact_medians
from homeground.operators.web_tiles import covered_tiles, build_vector_tiles
from homeground.plans.exports import get_releasable_places, write_geojson_export
from homeground.plans.layers import repair_geometries
from homeground.plans.ratios import fill_color, is_exclusionary, filter_mappable_places
from homeground.plans.study import Study
from homeground.session import checkpoint
from homeground.sinks.geoparquet import write_geoparquet
from homeground.sinks.output import Output
from homeground.sources.stored import read_parquet

# Dollar columns are identified by a single-year suffix.
DOLLAR_COLUMN_PATTERN = r"[a-z]_\d{4}$"
# Template lines for the place tooltip. Whitespace is preserved verbatim.
TOOLTIP_LINES = (
    "Price to Income Ratio: {avm_income_ratio}",
    "Home Value (2023 Place Median): {avm_2023}",
    "Household Income (CBSA, 2022 Median): {cbsa_income_2022}",
    "Place:{place_name}",
    "CBSA: {cbsa_name} ",
    "Source: valuation model, survey",
)
ZOOMS = range(4, 13)


def style_places(classified_places: DataFrame) -> DataFrame:
    """Return mappable places with geometry, formatted dollar amounts, class rank, fill colour and tooltip."""
    tooltip = render_template(
        "<br>".join(TOOLTIP_LINES),
        avm_income_ratio=format_decimal("avm_income_ratio", 1),
    )
    return (
        filter_mappable_places(classified_places)
        .transform(transform_matching, DOLLAR_COLUMN_PATTERN, dollars)
        .select(
            "place_2020_id",
            "place_name",
            "avm_income_ratio",
            "avm_income_ratio_category",
            "class_rank",
            fill_color("class_rank").alias("fill_color"),
            *columns_matching(classified_places, DOLLAR_COLUMN_PATTERN),
            tooltip.alias("tooltip"),
            "geometry",
        )
    )


def write_map_layer(output: Output, exported_places: DataFrame) -> DataFrame:
    """Write the styled places as GeoParquet and return them without the geometry column."""
    layer = style_places(exported_places)
    return read_parquet(
        output.publish("map_layer", layer, write_geoparquet),
        layer.drop("geometry").schema,
    )


def map_layer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the map layer from the GeoJSON export, so that the map matches the published data.

    Returns one row per classified place, with its colour and tooltip. Writes `places_geojson` and `map_layer`
    (GeoParquet).
    """
    output = Output.at(spark, output_dir)
    return write_map_layer(
        output,
        write_geojson_export(output, get_releasable_places(Study.of(spark, data_dir))),
    )


def map_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the classes present on the map. Colours are derived from class rank, so they match the map."""
    label = F.col("avm_income_ratio_category").alias("label")
    color = fill_color("class_rank").alias("fill_color")
    return (
        Study.of(spark, data_dir)
        .mapped.groupBy("class_rank", label, color)
        .agg(F.count("*").alias("places"))
    )


def map_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounding box of the initial map view. It does not wrap around the antimeridian."""
    study = Study.of(spark, data_dir)
    extent_aggregates = (
        agg_func(name).alias(name)
        for agg_func, name in zip((F.min, F.min, F.max, F.max), LON_LAT_BOUNDS)
    )
    place_bounds = study.places.select("place_2020_id", *bounds(get_points("geometry")))
    return place_bounds.join(study.mapped, "place_2020_id", "left_semi").agg(
        F.count("*").alias("places"), *extent_aggregates
    )


def metro_outline_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the background layer: metros that intersect a mapped place, with all mapped places subtracted.

    Metros that are fully covered by mapped places are dropped.
    """
    study = Study.of(spark, data_dir)
    return (
        erase(study.metros, study.with_shapes(study.mapped))
        .filter(F.col("met") & (F.col("area") > EPSILON))
        .withColumn("wkt", to_wkt("geometry"))
        .selectExpr(
            "cbsa_2020_id",
            "cbsa_name",
            "area_before AS metro_area",
            "area AS remaining_area",
            "wkt",
        )
    )


def metro_class_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve each metro's places by class into an overview layer, with the share of metro area covered.

    Returns one row per metro and class. Places are clipped to their assigned metro's boundary.
    """
    study = Study.of(spark, data_dir)
    keys = ["cbsa_2020_id", "class_rank"]
    places = study.with_shapes(study.mapped).select(*keys, "geometry")
    return (
        clip_union(places, study.metros.drop("cbsa_name"), by=["cbsa_2020_id"])
        .join(study.mapped.groupBy(*keys).agg(F.count("*").alias("places")), keys)
        .withColumn("wkt", to_wkt("geometry"))
        .selectExpr(
            *keys, "places", "area", "least(1, area / whole_area) AS metro_share", "wkt"
        )
    )


def map_tile_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mapped places by web map tile, so that a large map can load by area and zoom level.

    Returns one row per non-empty tile at zooms 4 to 12, with total and exclusionary place counts and median ratio.
    """
    study = Study.of(spark, data_dir)
    places = study.with_shapes(
        study.mapped.select("place_2020_id", "class_rank", "avm_income_ratio")
    )
    return exact_medians(
        checkpoint(covered_tiles(places, ZOOMS)),
        ["zoom", "tile_x", "tile_y"],
        {"median_ratio": "avm_income_ratio"},
        F.count("*").alias("places"),
        F.count_if(is_exclusionary()).alias("exclusionary_places"),
    )


def map_vector_tiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the map layer as a pyramid of clipped, simplified vector tiles and return the tile metadata.

    Tiling lets a browser load only the current viewport. Writes `vector_tiles`, a table of encoded tiles at
    zooms 4 to 12. Places too small to render at a zoom level are represented as dots.
    """
    study = Study.of(spark, data_dir)
    layer = style_places(study.with_shapes(study.classified))
    layer = layer.drop(
        "avm_income_ratio_category", *columns_matching(layer, DOLLAR_COLUMN_PATTERN)
    )
    tiles = build_vector_tiles(repair_geometries(layer), "places", ZOOMS)
    stored_tiles = Output.at(spark, output_dir).table(
        "vector_tiles", tiles.withColumn("bytes", F.length("tile"))
    )
    return stored_tiles.drop("tile")


def map_search_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the map search index: a search key, marker location and bounding box for each named place.

    The marker and bounding box use the place's largest polygon, so outlying islands do not skew them.
    """
    study = Study.of(spark, data_dir)
    named_places = study.mapped.dropna(subset="place_name").select(
        "place_2020_id", "place_name", "state"
    )
    entries = (
        repair_geometries(study.with_shapes(named_places))
        .select(*named_places.columns, largest_polygon("geometry").alias("rings"))
        .select("*", *bounds(F.col("rings")[0]))
        .withColumn(
            "pin", interior_point("rings", (F.col("min_lat") + F.col("max_lat")) / 2)
        )
        .withColumn("search_key", search_key(F.concat_ws(" ", "place_name", "state")))
        .selectExpr(
            "search_key",
            *named_places.columns,
            "pin[0] AS lon",
            "pin[1] AS lat",
            *LON_LAT_BOUNDS,
        )
    )
    return Output.at(spark, output_dir).table(
        "map_search_index", checkpoint(entries).orderBy("search_key", "place_2020_id")
    )


JOBS = (
    map_layer,
    map_legend,
    map_extent,
    metro_outline_layer,
    metro_class_footprints,
    map_tile_index,
    map_vector_tiles,
    map_search_index,
)
