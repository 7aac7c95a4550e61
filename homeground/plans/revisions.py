"""Apply the block revision and boundary change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeground.functions import evaluate_once, shapes
from homeground.functions.geometry import (
    GEOMETRY_TYPE,
    SUPPORTED_SRIDS,
    bounds,
    make_geometry,
    point_count,
    get_points,
    polygon_count,
    get_polygons,
    ring_count,
    to_wgs84,
)
from homeground.functions.numbers import nan_to_null
from homeground.functions.wkb import STATUS_OK, from_wkb
from homeground.operators.joins import (
    MAX_FILTER_KEYS,
    colocated_keys,
    join_unique_lookup,
)
from homeground.operators.ranking import first_per_key, latest_per_key, with_next_value
from homeground.plans.home_values import (
    GROWTH,
    PLACE_VALUES_SCHEMA,
    VALUE,
    join_blocks_to_places,
    deduplicate_crosswalk,
    place_medians,
    with_ids,
    with_tract,
)
from homeground.plans.layers import PLACE_ATTRIBUTES, PLACE_COLUMN_MAPPING, read_places
from homeground.plans.study import Study
from homeground.session import checkpoint, run_concurrently
from homeground.sinks.keyed_table import DELETED_COLUMN, KeyedTable, apply_changes
from homeground.sinks.output import Output
from homeground.sources.tables import SCHEMAS, read_table

REVISION_ORDER_COLUMNS = ("revised_at", "revision_id")
CHANGE_ORDER_COLUMNS = ("revised_at", "change_id")
BLOCKS_PER_PARTITION = 1_000_000


def _normalize_blocks(blocks: DataFrame) -> DataFrame:
    """Replace NaN with null and add the tract ID used for block lookups."""
    return with_tract(blocks).withColumns(
        {name: nan_to_null(name) for name in (VALUE, GROWTH)}
    )


def to_block_changes(revisions: DataFrame) -> DataFrame:
    """Convert revisions to change records for the block table, dropping those without a block ID."""
    return (
        _normalize_blocks(revisions.dropna(subset="block_2020"))
        .withColumnRenamed("withdrawn", DELETED_COLUMN)
        .drop("received_at")
    )


def county_partition_expr(df: DataFrame, id_column: str) -> str:
    """Return a SQL expression that hash-partitions blocks or tracts by county, sized by the row count of `df`."""
    return f"pmod(xxhash64(left({id_column}, 5)), {df.count() // BLOCKS_PER_PARTITION + 1})"


def open_block_table(output: Output, block_values: DataFrame) -> KeyedTable:
    """Open the stored block table, initialising it from `block_values` if it does not exist."""
    schema = f"{SCHEMAS['block_values']}, revision_id bigint, revised_at timestamp, tract_2020_id string"
    partition_expr = county_partition_expr(block_values, "block_2020")
    table = KeyedTable(
        output,
        "revised_block_values",
        schema,
        ["block_2020"],
        REVISION_ORDER_COLUMNS,
        partition_expr,
    )
    table.initialise(lambda: _normalize_blocks(block_values))
    return table


def _join_blocks_with_changes(study: Study, changes: DataFrame) -> DataFrame:
    """Run `join_blocks_to_places` on the union of block values and changes, shuffling each table once.

    `is_change` flags change records, and `revised` flags all rows of a changed block. Both are otherwise null.
    """

    def join_to_places(
        blocks: DataFrame, revised_keys: DataFrame, raw_crosswalk: DataFrame
    ) -> DataFrame:
        crosswalk = deduplicate_crosswalk(raw_crosswalk).join(
            revised_keys, colocated_keys(revised_keys, "block_2020"), "left"
        )
        return join_blocks_to_places(blocks, crosswalk).drop("pop20")

    block_values = study.table("block_values")
    raw_crosswalk = with_ids(study.table("block_crosswalk"))
    blocks = changes.withColumn("is_change", F.lit(True)).unionByName(
        block_values, allowMissingColumns=True
    )
    return study.by_tract.run(
        join_to_places,
        blocks,
        changes.selectExpr("block_2020", "true AS revised"),
        raw_crosswalk,
    )


def revised_place_medians(study: Study) -> DataFrame:
    """Recompute the medians of places with revised blocks. A median is null if no values remain.

    When few places are affected, filter to them before aggregating. Otherwise filter afterwards, because
    filtering first would add a shuffle of the blocks that costs more than computing the extra medians.
    """
    latest_changes = latest_per_key(
        to_block_changes(study.table("block_revisions")),
        ["block_2020"],
        REVISION_ORDER_COLUMNS,
    )
    joined = checkpoint(
        _join_blocks_with_changes(
            study,
            checkpoint(
                latest_changes.select("block_2020", VALUE, GROWTH, DELETED_COLUMN)
            ),
        )
    )
    revised = checkpoint(joined.filter("revised"))
    existing_rows = revised.filter("is_change IS NULL")
    changes = revised.filter("is_change")
    affected_places, updated_blocks = run_concurrently(
        study.spark,
        lambda: checkpoint(changes.select("place_2020_id").distinct()),
        lambda: checkpoint(apply_changes(existing_rows, changes, ["block_2020"])),
    )
    blocks = joined.filter("revised IS NULL").unionByName(updated_blocks)
    if affected_places.count() <= MAX_FILTER_KEYS:
        blocks = join_unique_lookup(
            blocks, F.broadcast(affected_places), ["place_2020_id"]
        )
    return affected_places.join(place_medians(blocks), "place_2020_id", "left")


def decode_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate boundary changes and decode their WKB into a `status` and a `geometry` in the source CRS."""
    decoded = first_per_key(changes, ["change_id"], ["received_at"]).withColumn(
        "decoded", from_wkb("wkb")
    )
    geometry = make_geometry("decoded.polygons", F.col("srid"))
    return decoded.select(
        *changes.columns, "decoded.status", geometry.alias("geometry")
    )


def validate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes and reproject valid ones to EPSG:4326. Invalid ones get a `reason` and keep their WKB."""
    decode_error = F.when(
        F.col("status") != STATUS_OK, F.concat("status", F.lit(" shape"))
    )
    reason = decode_error.when(
        F.isnull("srid") | ~F.col("srid").isin(*SUPPORTED_SRIDS),
        "unknown reference system",
    )
    is_valid = F.isnull("reason")
    return (
        decode_changes(changes)
        .withColumn("reason", evaluate_once(reason))
        .withColumns(
            {
                "geometry": F.when(is_valid, to_wgs84("geometry")),
                "wkb": F.when(~is_valid, F.col("wkb")),
            }
        )
        .drop("status")
    )


def merge_block_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge revisions into the stored block table as inserts, updates and deletes.

    The latest revision wins regardless of arrival order, so the feed can be replayed or applied incrementally.
    Returns the full table. Maintains `revised_block_values` and writes `block_revisions_quarantine`.
    """
    output = Output.at(spark, output_dir)
    revisions = read_table(spark, data_dir, "block_revisions")
    table, _ = run_concurrently(
        spark,
        lambda: open_block_table(output, read_table(spark, data_dir, "block_values")),
        lambda: output.quarantine(
            "block_revisions",
            revisions.withColumn(
                "reason", F.when(F.isnull("block_2020"), "no block id")
            ),
        ),
    )
    table.upsert(to_block_changes(revisions))
    return table.read().drop("revised_at", "tract_2020_id")


def refresh_changed_places(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored medians of places with revised blocks, and return those whose value changed.

    Only affected places are rewritten, with medians over all of their blocks. Maintains `revised_place_values`.
    """
    study = Study.of(spark, data_dir)
    place_key = "place_2020_id"
    table = KeyedTable(
        Output.at(spark, output_dir),
        "revised_place_values",
        PLACE_VALUES_SCHEMA,
        [place_key],
    )
    updates, _ = run_concurrently(
        spark,
        lambda: revised_place_medians(study),
        lambda: table.initialise(lambda: study.place_values),
    )
    table.upsert(updates.withColumn(DELETED_COLUMN, F.isnull("avm_2023")))
    change_type = (
        F.when(F.isnull("old_avm"), "added")
        .when(F.isnull("new_avm"), "removed")
        .otherwise("updated")
    )
    return (
        table.changes()
        .selectExpr(place_key, "avm_2023 AS new_avm")
        .join(
            table.base().selectExpr(place_key, "avm_2023 AS old_avm"), place_key, "left"
        )
        .filter("old_avm IS DISTINCT FROM new_avm")
        .select(place_key, "old_avm", "new_avm", change_type.alias("change"))
    )


def block_value_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each revised block's history as SCD Type 2 validity intervals. A withdrawal leaves a gap.

    Supports point-in-time queries. Writes `block_value_history`.
    """
    changes = to_block_changes(read_table(spark, data_dir, "block_revisions"))
    versions = checkpoint(
        first_per_key(changes, ["block_2020", "revised_at"], [F.desc("revision_id")])
    )
    history = (
        with_next_value(versions, ["block_2020"], "revised_at", "valid_to")
        .filter(f"NOT {DELETED_COLUMN}")
        .selectExpr(
            "revision_id",
            "block_2020",
            VALUE,
            GROWTH,
            "revised_at AS valid_from",
            "valid_to",
        )
        .withColumn("is_current", F.isnull("valid_to"))
    )
    return Output.at(spark, output_dir).table("block_value_history", history)


def decode_wkb_boundaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the boundary feed's well-known binary (WKB) into geometries, quarantining records that fail.

    Returns one row per change with its status, counts and bounds in source CRS units. Writes `decoded_boundaries`.
    """
    decoded = checkpoint(
        decode_changes(read_table(spark, data_dir, "place_revisions"))
        .withColumn("reason", F.nullif("status", F.lit(STATUS_OK)))
        .withColumn("wkb", F.expr("if(reason IS NULL, NULL, wkb)"))
    )
    Output.at(spark, output_dir).screen("decoded_boundaries", decoded)
    return decoded.select(
        "change_id",
        "geoid",
        "srid",
        "status",
        polygon_count("geometry").alias("polygons"),
        ring_count("geometry").alias("rings"),
        point_count("geometry").alias("points"),
        *bounds(get_points("geometry"), ("min_x", "min_y", "max_x", "max_y")),
    )


def reproject_boundaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reproject boundaries from their source CRS to EPSG:4326 and store them.

    Returns one row per valid change with its point count, area and bounds. Writes `boundary_changes`.
    """
    changes = validate_changes(read_table(spark, data_dir, "place_revisions"))
    return (
        Output.at(spark, output_dir)
        .screen("boundary_changes", changes)
        .select(
            "change_id",
            "geoid",
            F.col("srid").alias("source_srid"),
            point_count("geometry").alias("points"),
            shapes.region_area(get_polygons("geometry")).alias("area"),
            *bounds(get_points("geometry")),
        )
    )


def merge_place_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert boundary changes into the stored place layer by place ID.

    The latest valid change wins, and a place keeps its name if the change has none. Returns one row per place
    with the `action` taken. Maintains `revised_places` and writes `boundary_changes`.
    """
    output = Output.at(spark, output_dir)
    schema = f"{PLACE_ATTRIBUTES}, geometry {GEOMETRY_TYPE}, action string, change_id bigint, revised_at timestamp"
    table = KeyedTable(
        output, "revised_places", schema, ["place_2020_id"], CHANGE_ORDER_COLUMNS
    )
    changes, _ = run_concurrently(
        spark,
        lambda: output.screen(
            "boundary_changes",
            validate_changes(read_table(spark, data_dir, "place_revisions")),
        ),
        lambda: table.initialise(
            lambda: read_places(spark, data_dir).withColumn(
                "geometry", to_wgs84("geometry")
            )
        ),
    )
    existing_places = table.base().selectExpr(
        "place_2020_id", "place_name AS known_name", "'updated' AS action"
    )
    table.upsert(
        changes.withColumnsRenamed(PLACE_COLUMN_MAPPING)
        .join(existing_places, "place_2020_id", "left")
        .withColumn("place_name", F.coalesce("place_name", "known_name"))
        .fillna("inserted", "action")
    )
    return table.read().select(
        "place_2020_id",
        "place_name",
        "state",
        F.coalesce("action", F.lit("kept")).alias("action"),
        "change_id",
        point_count("geometry").alias("points"),
        shapes.region_area(get_polygons("geometry")).alias("area"),
    )


JOBS = (
    merge_block_revisions,
    refresh_changed_places,
    block_value_history,
    decode_wkb_boundaries,
    reproject_boundaries,
    merge_place_revisions,
)
