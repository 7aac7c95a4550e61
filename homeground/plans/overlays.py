"""Spatial relationships between places, metros, water features and blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeground.functions.geometry import EPSILON, to_wkt, zero_if_negligible
from homeground.functions.ids import NO_PLACE_CODE
from homeground.operators.dissolve import DissolvedLayer, group_touching_geometries
from homeground.operators.joins import (
    materialize_lookup,
    join_aggregated,
    estimate_num_partitions,
)
from homeground.operators.overlay import (
    find_contacts,
    intersect_layers,
    find_neighbouring_geometry_groups,
)
from homeground.operators.proximity import locate, find_nearest_disjoint_region
from homeground.operators.stacks import (
    expand_member_pairs,
    deduplicate_geometries,
    with_geometry_group,
)
from homeground.plans.home_values import deduplicate_crosswalk
from homeground.plans.layers import (
    assign_metros,
    read_metros,
    read_places,
    read_water,
    erase_water_and_checkpoint,
)
from homeground.session import checkpoint, run_concurrently
from homeground.sinks.geoparquet import write_geoparquet
from homeground.sinks.output import Output
from homeground.sources.tables import read_table


def _with_canonical_place(
    blocks: DataFrame, places: DataFrame, geometry_groups: DataFrame
) -> DataFrame:
    """Add the canonical id of each block's listed place: the lowest place id with an identical geometry."""
    duplicate_groups = geometry_groups.filter("depth > 1").selectExpr(
        "stack", "holder AS listed_holder"
    )
    canonical_lookup = materialize_lookup(
        with_geometry_group(places)
        .toDF("listed_place", "stack")
        .join(duplicate_groups, "stack")
        .drop("stack")
    )
    if canonical_lookup is None:
        return blocks.withColumn("listed_holder", F.col("listed_place"))
    joined = blocks.join(canonical_lookup, "listed_place", "left")
    return joined.withColumn(
        "listed_holder", F.coalesce("listed_holder", "listed_place")
    )


def place_metro_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intersection geometry and names of each overlapping place and metro.

    Pairs that only touch are excluded. `place_share` is the fraction of the place's area inside the metro.
    """
    return intersect_layers(
        read_places(spark, data_dir), read_metros(spark, data_dir), "place_2020_id"
    ).select(
        "place_2020_id",
        "cbsa_2020_id",
        "place_name",
        "state",
        "cbsa_name",
        F.col("area").alias("intersection_area"),
        F.expr("least(1, area / whole_area) AS place_share"),
        to_wkt("geometry").alias("wkt"),
    )


def place_metro_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each place to the metro area with the largest overlap.

    Uses the original geometries, including water. Places that overlap no metro are excluded. `candidates`
    is the number of metros that a place overlaps.
    """
    return assign_metros(read_places(spark, data_dir), read_metros(spark, data_dir))


def metros_meeting_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metros that intersect any place, with counts of all such places and of those that only touch."""
    places = deduplicate_geometries(
        read_places(spark, data_dir), "place_2020_id"
    ).select("place_2020_id", "depth", "geometry")
    metros = read_metros(spark, data_dir)
    touching_count = F.when(F.col("overlap_area") <= EPSILON, F.col("depth")).otherwise(
        0
    )
    counts = (
        find_contacts(
            places,
            deduplicate_geometries(metros, "cbsa_2020_id").select("stack", "geometry"),
        )
        .groupBy("stack")
        .agg(
            F.sum("depth").alias("places"), F.sum(touching_count).alias("touching_only")
        )
    )
    return join_aggregated(with_geometry_group(metros), counts, ["stack"]).drop("stack")


def place_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of places that touch or overlap, with their shared border length and overlap area.

    Each pair appears once, with the lower id first. Both measures are 0 where places share only a corner.
    """
    places = read_places(spark, data_dir)
    group_pairs, members = run_concurrently(
        spark,
        lambda: find_neighbouring_geometry_groups(places, "place_2020_id"),
        lambda: checkpoint(with_geometry_group(places)),
    )
    return expand_member_pairs(
        group_pairs, members, "place_2020_id", ("place_a", "place_b")
    )


def nearest_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest metro for each place that overlaps none and would be excluded from the map.

    The distance is in degrees between the closest points of the two geometries, and 0 if they touch.
    """
    metros = read_metros(spark, data_dir)
    return (
        find_nearest_disjoint_region(
            read_places(spark, data_dir), metros, "place_2020_id", "cbsa_2020_id"
        )
        .join(metros, "cbsa_2020_id")
        .select(
            "place_2020_id",
            "cbsa_2020_id",
            "cbsa_name",
            zero_if_negligible("distance").alias("distance"),
        )
    )


def locate_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the downloaded crosswalk with a point-in-polygon join of blocks to places.

    Returns one row per block with the count and lowest id of the places that contain its point. `agrees`
    indicates whether the listed place is correct, and is null if the point or listed place is missing.
    """
    crosswalk = read_table(spark, data_dir, "block_crosswalk")
    blocks = deduplicate_crosswalk(crosswalk, "intptlon", "intptlat").selectExpr(
        "block_2020", "place_2020_id AS listed_place", "intptlon", "intptlat"
    )
    places = read_places(spark, data_dir).selectExpr(
        "place_2020_id AS holder", "geometry"
    )
    geometry_groups = checkpoint(deduplicate_geometries(places, "holder"))
    located = _with_canonical_place(
        locate(blocks, geometry_groups.drop("stack"), "intptlon", "intptlat"),
        places,
        geometry_groups,
    )
    decidable_sql = (
        "listed_place IS NOT NULL AND intptlon IS NOT NULL AND intptlat IS NOT NULL"
    )
    agrees_sql = (
        f"if(holders = 0, endswith(listed_place, '{NO_PLACE_CODE}'), holds_listed)"
    )
    block_columns = ["block_2020", "listed_place", "listed_holder", "decidable"]
    return (
        located.withColumn("decidable", F.expr(decidable_sql))
        .select(*block_columns, "holder", "depth")
        .repartition(estimate_num_partitions(spark, crosswalk.count()), "block_2020")
        .distinct()
        .groupBy(*block_columns)
        .agg(
            F.min("holder").alias("located_place"),
            F.expr("int(coalesce(sum(depth), 0)) AS holders"),
            F.expr("bool_or(holder = listed_holder) AS holds_listed"),
        )
        .selectExpr(
            "block_2020",
            "listed_place",
            "located_place",
            "holders",
            f"if(decidable, {agrees_sql}, NULL) AS agrees",
        )
    )


def dissolve_state_water(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dissolve each state's water features into a mask without overlaps or internal boundaries.

    Returns one row per state with the mask's area, perimeter and polygon count. Writes `state_water_masks`
    (GeoParquet).
    """
    water = read_water(spark, data_dir).dropna(subset="state")
    masks = DissolvedLayer(water.select("state", "geometry"))
    Output.at(spark, output_dir).publish(
        "state_water_masks", masks.shapes(), write_geoparquet
    )
    totals = (
        masks.polygons()
        .groupBy("state")
        .agg(
            F.sum("area").alias("area"),
            F.sum("perimeter").alias("perimeter"),
            F.count_if(F.col("area") > EPSILON).alias("polygons"),
        )
    )
    feature_counts = water.groupBy("state").agg(
        F.count_distinct("hydroid").alias("features")
    )
    return feature_counts.join(totals, "state", "left").fillna(0)


def dissolve_places(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dissolve all places into a single layer and summarize each connected polygon.

    Returns one row per polygon with its lowest place id, place and hole counts, area and perimeter. Writes
    `merged_places` (GeoParquet).
    """
    dissolved = DissolvedLayer(
        read_places(spark, data_dir).select("place_2020_id", "geometry"),
        member="place_2020_id",
    )
    members, _ = run_concurrently(
        spark,
        lambda: checkpoint(dissolved.members()),
        lambda: Output.at(spark, output_dir).publish(
            "merged_places", dissolved.shapes(), write_geoparquet
        ),
    )
    members = members.groupBy("polygon_id").agg(
        F.min("place_2020_id").alias("first_place"), F.count("*").alias("places")
    )
    hole_counts = (
        dissolved.holes()
        .groupBy("polygon_id")
        .agg(F.count_if(F.col("area") > EPSILON).alias("holes"))
    )
    return (
        dissolved.polygons()
        .filter(F.col("area") > EPSILON)
        .join(members, "polygon_id", "left")
        .join(hole_counts, "polygon_id", "left")
        .select("first_place", "places", "holes", "area", "perimeter")
        .fillna(0)
    )


def connected_water_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group county-level water features into connected river and lake systems.

    Returns one row per feature. Features that touch are connected, and `body_id` is the body's lowest feature id.
    """
    water = read_table(spark, data_dir, "water_shapes")
    features = checkpoint(group_touching_geometries(water, "hydroid", "body_id"))
    body_stats = (
        features.join(water.select("hydroid", "statefp").distinct(), "hydroid")
        .groupBy("body_id")
        .agg(
            F.count_distinct("hydroid").alias("body_features"),
            F.count_distinct("statefp").alias("body_states"),
        )
    )
    return join_aggregated(features, body_stats, ["body_id"]).select(
        "hydroid", *body_stats.columns
    )


def metro_changes_without_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the places whose metro assignment changes or is lost when water is erased from their geometry."""
    places = read_places(spark, data_dir).drop("place_name")
    metros = read_metros(spark, data_dir).drop("cbsa_name")

    def compute_assignment(layer: DataFrame, output_column: str) -> DataFrame:
        assigned = assign_metros(layer.select("place_2020_id", "geometry"), metros)
        return checkpoint(
            assigned.select("place_2020_id", F.col("cbsa_2020_id").alias(output_column))
        )

    original_assignment, land_assignment = run_concurrently(
        spark,
        lambda: compute_assignment(places, "shape_cbsa_id"),
        lambda: compute_assignment(
            erase_water_and_checkpoint(places, read_water(spark, data_dir)),
            "land_cbsa_id",
        ),
    )
    return original_assignment.join(land_assignment, "place_2020_id", "left").filter(
        "shape_cbsa_id IS DISTINCT FROM land_cbsa_id"
    )


JOBS = (
    place_metro_overlaps,
    place_metro_assignment,
    metros_meeting_places,
    place_neighbours,
    nearest_metro,
    locate_blocks,
    dissolve_state_water,
    dissolve_places,
    connected_water_bodies,
    metro_changes_without_water,
)
