"""Prepare the boundary layers: reproject, erase water, simplify, validate and repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeground.functions import shapes
from homeground.functions.geometry import (
    EPSILON,
    WGS84,
    bounds,
    hole_count,
    make_geometry,
    point_count,
    get_points,
    polygon_area,
    polygon_count,
    get_polygons,
    ring_count,
    to_wkt,
    zero_if_negligible,
)
from homeground.operators.borders import thin_shared_borders
from homeground.operators.checks import (
    expect_no_rows,
    require_checks_passed,
    run_checks,
)
from homeground.operators.joins import hint_shuffle_join
from homeground.operators.ranking import first_per_key
from homeground.plans.layers import (
    METRO_ATTRIBUTES,
    PLACE_ATTRIBUTES,
    erase_water,
    repair_geometries,
    read_metros,
    read_places,
    read_water,
    erase_water_and_checkpoint,
    with_polygons,
)
from homeground.session import checkpoint, run_concurrently
from homeground.sinks.geoparquet import write_geoparquet
from homeground.sinks.output import Output
from homeground.sources.stored import read_geoparquet
from homeground.sources.tables import read_table

# In degrees: about a hundred metres.
SIMPLIFY_TOLERANCE = 0.001
LAND_ATTRIBUTES = f"{PLACE_ATTRIBUTES}, land_area double"
LANDLESS_SCHEMA = "state string, place_2020_id string, area_before double"


def _geometry_validity_error() -> Column:
    return shapes.fault(get_polygons("geometry"))


def _with_region_area(stored_layer: DataFrame) -> DataFrame:
    """Add `area` to a stored layer. The decoded layer is checkpointed first, so the area step reuses the Python workers."""
    return checkpoint(stored_layer).withColumn(
        "area", shapes.region_area(get_polygons("geometry"))
    )


def simplify_layer(layer: DataFrame, known_valid: bool = False) -> DataFrame:
    polygons = shapes.thin(
        get_polygons("geometry"), tolerance=SIMPLIFY_TOLERANCE, known_valid=known_valid
    )
    return with_polygons(layer, polygons)


def find_landless_places(land: DataFrame) -> DataFrame:
    """Return the places with no land area; `area_before` is their area before water was erased."""
    return land.filter(F.col("area") <= EPSILON).select(
        "state", "place_2020_id", "area_before"
    )


def _ensure_valid_geometries(layer: DataFrame) -> DataFrame:
    """Checkpoint a layer with validity errors in `fault`. Repair invalid geometries and raise if any remain."""
    is_invalid = F.isnotnull("fault") & F.isnotnull("geometry")
    layer = checkpoint(layer.withColumn("fault", _geometry_validity_error()))
    if layer.filter(is_invalid).count():
        layer = checkpoint(
            repair_geometries(layer).withColumn("fault", _geometry_validity_error())
        )
        require_checks_passed(
            run_checks(layer, [expect_no_rows("invalid_shapes", is_invalid)])
        )
    return layer


def write_land_layer(output: Output, places: DataFrame, water: DataFrame) -> DataFrame:
    """Write simplified, valid land geometries with their `fault` validation column, and a list of places without land."""
    land = erase_water_and_checkpoint(places, water).fillna(
        0.0, ["area_before", "area"]
    )
    # In a single stage, simplification and validation would each hold a Python worker on every core.
    land = _ensure_valid_geometries(checkpoint(simplify_layer(land, known_valid=True)))
    layer = (
        land.filter(F.col("area") > EPSILON)
        .withColumnRenamed("area", "land_area")
        .drop("area_before", "met")
    )
    published_dir, _ = run_concurrently(
        places.sparkSession,
        lambda: output.publish(
            "place_land_boundaries", layer, write_geoparquet, ["place_2020_id"]
        ),
        lambda: output.publish("places_without_land", find_landless_places(land)),
    )
    return read_geoparquet(published_dir, LAND_ATTRIBUTES)


def write_metro_layer(output: Output, metros: DataFrame) -> DataFrame:
    published_dir = output.publish(
        "metro_boundaries", metros, write_geoparquet, ["cbsa_2020_id"]
    )
    return read_geoparquet(published_dir, METRO_ATTRIBUTES)


def place_land_boundaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reproject the place layer to EPSG:4326, erase each state's water, then simplify and validate it.

    Returns one row per place with land; `land_area` is computed before simplification. Writes `place_land_boundaries`
    (GeoParquet, sorted by id) and `places_without_land`.
    """
    layer = write_land_layer(
        Output.at(spark, output_dir),
        read_places(spark, data_dir),
        read_water(spark, data_dir),
    )
    return layer.select(
        "place_2020_id",
        "place_name",
        "state",
        "geometry.srid",
        "land_area",
        point_count("geometry").alias("points"),
        to_wkt("geometry").alias("wkt"),
    )


def metro_boundaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the metro layer in EPSG:4326, otherwise unchanged, then read it back and summarize it.

    Returns one row per metro with its counts, area and bounds. Writes `metro_boundaries` (GeoParquet,
    sorted by id).
    """
    return _with_region_area(
        write_metro_layer(Output.at(spark, output_dir), read_metros(spark, data_dir))
    ).select(
        "cbsa_2020_id",
        "cbsa_name",
        F.lit(WGS84).alias("srid"),
        polygon_count("geometry").alias("polygons"),
        ring_count("geometry").alias("rings"),
        point_count("geometry").alias("points"),
        "area",
        *bounds(get_points("geometry")),
    )


def stage_state_water(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated water features partitioned by state, then read them back and summarize them.

    If several counties in a state list a feature, the row with the lowest `countyfp` is kept. Writes `state_water`
    (GeoParquet) and `water_of_unlisted_counties`.
    """
    output = Output.at(spark, output_dir)
    water = read_water(spark, data_dir)
    deduplicated = first_per_key(
        water.dropna(subset="state").drop("statefp"), ["state", "hydroid"], ["countyfp"]
    )
    published_dir, _ = run_concurrently(
        spark,
        lambda: output.publish(
            "state_water", deduplicated, write_geoparquet, ["hydroid"], "state"
        ),
        lambda: output.publish(
            "water_of_unlisted_counties", water.filter("state IS NULL").drop("state")
        ),
    )
    stored_layer = read_geoparquet(
        published_dir, "state string, hydroid bigint, countyfp string, fullname string"
    )
    return _with_region_area(stored_layer).select(
        "state",
        "hydroid",
        "countyfp",
        "fullname",
        F.lit(WGS84).alias("srid"),
        ring_count("geometry").alias("rings"),
        point_count("geometry").alias("points"),
        "area",
    )


def erase_state_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract each state's water from its places; places without land are kept as empty geometries.

    Returns one row per place with its area before and after, and the unsimplified land geometry as WKT.
    """
    return erase_water(
        read_places(spark, data_dir).drop("place_name"), read_water(spark, data_dir)
    ).select(
        "place_2020_id",
        "state",
        zero_if_negligible("area_before").alias("area_before"),
        zero_if_negligible("area").alias("land_area"),
        F.when(F.col("area") <= EPSILON, "MULTIPOLYGON EMPTY")
        .otherwise(to_wkt("geometry"))
        .alias("wkt"),
    )


def validate_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the place, metro and water layers, reporting one violated rule per invalid geometry.

    Returns one row per layer and shape id. Empty geometries are valid; null geometries are invalid.
    """
    layers = (
        read_places(spark, data_dir)
        .selectExpr("'place' AS layer", "place_2020_id AS shape_id", "geometry")
        .union(
            read_metros(spark, data_dir).selectExpr(
                "'cbsa'", "cbsa_2020_id", "geometry"
            )
        )
        .union(
            first_per_key(
                read_table(spark, data_dir, "water_shapes"),
                ["hydroid"],
                ["statefp", "countyfp"],
            ).selectExpr("'water'", "string(hydroid)", "geometry")
        )
    )
    return layers.withColumn("reason", _geometry_validity_error()).selectExpr(
        "layer", "shape_id", "reason IS NULL AS is_valid", "reason"
    )


def repair_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair invalid place geometries and leave valid ones unchanged.

    Repair applies the even-odd rule to the rings: a bow tie becomes two triangles, and spikes are
    removed. Places with a null geometry are dropped.
    """
    return (
        read_places(spark, data_dir)
        .dropna(subset="geometry")
        .withColumn("result", shapes.repair(get_polygons("geometry")))
        .withColumn("geometry", make_geometry("result.polygons"))
        .select(
            "place_2020_id",
            "result.repaired",
            polygon_count("geometry").alias("polygons"),
            hole_count("geometry").alias("holes"),
            polygon_area("geometry").alias("area"),
            to_wkt("geometry").alias("wkt"),
        )
    )


def _build_simplification_report(layer: DataFrame) -> DataFrame:
    return layer.select(
        "place_2020_id",
        "points_before",
        point_count("geometry").alias("points_after"),
        to_wkt("geometry").alias("wkt"),
    )


def simplify_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each place's geometry independently, without collapsing or crossing its rings.

    Returns one row per place with its point counts and simplified geometry. Shared borders may diverge;
    `simplify_shared_borders` prevents that at a higher cost.
    """
    return _build_simplification_report(
        simplify_layer(
            read_places(spark, data_dir).withColumn(
                "points_before", point_count("geometry")
            )
        )
    )


def simplify_shared_borders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify valid place geometries together, so that no gaps or slivers appear between neighbours."""
    places = read_places(spark, data_dir).filter(polygon_count("geometry") > 0)
    valid_places = places.withColumn("fault", _geometry_validity_error()).filter(
        "fault IS NULL"
    )
    original_counts = places.select(
        "place_2020_id", point_count("geometry").alias("points_before")
    )
    simplified = thin_shared_borders(valid_places, "place_2020_id", SIMPLIFY_TOLERANCE)
    return _build_simplification_report(
        hint_shuffle_join(simplified).join(original_counts, "place_2020_id")
    )


JOBS = (
    place_land_boundaries,
    metro_boundaries,
    stage_state_water,
    erase_state_water,
    validate_shapes,
    repair_shapes,
    simplify_places,
    simplify_shared_borders,
)
