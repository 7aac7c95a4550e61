"""Streaming jobs for the block revision and place boundary change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeground.functions import shapes
from homeground.functions.geometry import get_polygons
from homeground.functions.ids import UNKNOWN_STATE, parent_id
from homeground.kernels.batches import UNITS_PER_DEGREE
from homeground.operators.joins import filter_by_keys, join_unique_lookup
from homeground.operators.overlay import join_largest_overlap_deduplicated
from homeground.operators.ranking import latest_per_key
from homeground.operators.stacks import deduplicate_geometries
from homeground.operators.tiles import cut_layer_into_tiles
from homeground.plans.home_values import (
    GROWTH,
    VALUE,
    tract_medians,
    valued,
    with_tract,
)
from homeground.plans.layers import (
    PLACE_COLUMN_MAPPING,
    read_metros,
    read_places,
    with_polygons,
)
from homeground.plans.revisions import (
    CHANGE_ORDER_COLUMNS,
    to_block_changes,
    county_partition_expr,
    open_block_table,
    validate_changes,
)
from homeground.session import checkpoint, run_concurrently
from homeground.sinks.keyed_table import DELETED_COLUMN, KeyedTable
from homeground.sinks.output import Output
from homeground.sources.stored import read_parquet
from homeground.sources.tables import read_table, stream_table
from homeground.streaming.runner import (
    get_batch_dataset_name,
    run_available_now,
    list_published_batches,
)

TRACTS_SCHEMA = (
    f"tract_2020_id string, block_rows bigint, avm_2023 double, {GROWTH} double"
)
ACTIVITY_SCHEMA = """day date, state_code string, revisions bigint, withdrawals bigint, late bigint,
    max_delay_seconds bigint"""
ALERTS_SCHEMA = f"revision_id bigint, block_2020 string, {VALUE} double, tract_avm double, direction string"
REASSIGNMENT_SCHEMA = """place_2020_id string, change_id bigint, old_cbsa_id string, new_cbsa_id string,
    intersection_area double, moved boolean, revised_at timestamp"""

SECONDS_PER_DAY = 86_400
LATE_AFTER_SECONDS = SECONDS_PER_DAY
# Alert when a value is above or below its tract's median by more than this factor.
ALERT_FACTOR = 3

_EPOCH_DAY_EXPR = f"int(floor(unix_seconds(revised_at) / {SECONDS_PER_DAY}))"


def deduplicate_revisions(
    output: Output, name: str, revisions: DataFrame, batch_id: int
) -> DataFrame:
    """Deduplicate revisions within and across micro-batches. A replayed batch returns the same rows.

    Duplicates can arrive arbitrarily late, so seen IDs never expire. Since duplicates share an event
    date, the IDs are partitioned by that date and each batch reads only the partitions it needs.
    """
    schema = "revision_id bigint, revised_at timestamp, earliness bigint"
    seen_ids = KeyedTable(
        output, f"{name}_ids", schema, ["revision_id"], ["earliness"], _EPOCH_DAY_EXPR
    )
    revisions = checkpoint(revisions.dropDuplicates(["revision_id"]))
    previously_seen = seen_ids.read(near=revisions).filter(
        F.col("earliness") > -batch_id
    )
    seen_ids.upsert(revisions.withColumn("earliness", F.lit(-batch_id)))
    return revisions.join(previously_seen, "revision_id", "left_anti")


def aggregate_daily_activity(revisions: DataFrame) -> DataFrame:
    """Count revisions, withdrawals and late arrivals per state and UTC event date. Expects deduplicated input."""
    delay_seconds = (F.unix_micros("received_at") - F.unix_micros("revised_at")) / 1e6
    state = F.coalesce(parent_id("block_2020", "state"), F.lit(UNKNOWN_STATE))
    return revisions.groupBy(
        F.expr(f"date_from_unix_date({_EPOCH_DAY_EXPR}) AS day"),
        state.alias("state_code"),
    ).agg(
        F.count("*").alias("revisions"),
        F.count_if("withdrawn").alias("withdrawals"),
        F.count_if(delay_seconds > LATE_AFTER_SECONDS).alias("late"),
        F.floor(F.max(delay_seconds)).alias("max_delay_seconds"),
    )


def value_alerts(revisions: DataFrame, tracts: DataFrame) -> DataFrame:
    """Return revisions whose value differs from their tract's `tract_avm` by more than a factor of `ALERT_FACTOR`."""
    value, median = F.col(VALUE), F.col("tract_avm")
    direction = F.when(value > ALERT_FACTOR * median, "high").when(
        ALERT_FACTOR * value < median, "low"
    )
    return (
        join_unique_lookup(
            with_tract(valued(revisions.filter("NOT withdrawn"))),
            tracts.filter(median > 0),
            ["tract_2020_id"],
        )
        .select(
            "revision_id",
            "block_2020",
            VALUE,
            "tract_avm",
            direction.alias("direction"),
            "revised_at",
        )
        .dropna(subset="direction")
    )


def _with_tile_key(pieces: DataFrame) -> DataFrame:
    return pieces.withColumn("tile_key", F.expr("shiftleft(tile.x, 32) + tile.y"))


class TiledMetros:
    """Metro geometries, tiled once and stored sorted by tile key so that small lookups read few pieces."""

    def __init__(self, output: Output, metros: DataFrame) -> None:
        if not output.has("metro_pieces"):
            distinct_metros = deduplicate_geometries(metros, "cbsa_2020_id").select(
                "cbsa_2020_id", "depth", "geometry"
            )
            output.publish(
                "metro_pieces",
                _with_tile_key(cut_layer_into_tiles(distinct_metros)).orderBy(
                    "tile_key"
                ),
            )
        self._pieces = metros.sparkSession.read.parquet(
            output.current("metro_pieces").path
        )
        bounds = self._pieces.selectExpr(
            "min(box.west)", "min(box.south)", "max(box.east)", "max(box.north)"
        ).first()
        self._surroundings = tuple(
            (bound or 0) / UNITS_PER_DEGREE + padding
            for bound, padding in zip(bounds, (-1, -1, 1, 1))
        )

    def assign(self, places: DataFrame) -> DataFrame:
        """Return each place with the `cbsa_2020_id` and `overlap_area` of its largest metro overlap.

        Coordinates outside the valid longitude and latitude range are supported.
        """
        places = places.select("place_2020_id", "geometry")
        place_pieces = cut_layer_into_tiles(
            with_polygons(
                places,
                shapes.pressed_into(get_polygons("geometry"), box=self._surroundings),
            )
        )
        metro_pieces = filter_by_keys(
            self._pieces, _with_tile_key(place_pieces), "tile_key"
        ).drop("tile_key")
        return join_largest_overlap_deduplicated(
            place_pieces, metro_pieces, "place_2020_id", "cbsa_2020_id"
        ).drop("candidates")


def stream_tract_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update exact tract medians, recomputing only the tracts affected by each micro-batch.

    A tract is deleted once all its blocks are withdrawn. Maintains `revised_block_values` and
    `revised_tract_values`.
    """
    output = Output.at(spark, output_dir)
    block_values = read_table(spark, data_dir, "block_values")
    tract_key = "tract_2020_id"
    tracts = KeyedTable(
        output,
        "revised_tract_values",
        TRACTS_SCHEMA,
        [tract_key],
        partition=county_partition_expr(block_values, tract_key),
    )

    def aggregate_by_tract(df: DataFrame) -> DataFrame:
        return tract_medians(df, F.count("*").alias("block_rows"))

    blocks, _ = run_concurrently(
        spark,
        lambda: open_block_table(output, block_values),
        lambda: tracts.initialise(lambda: aggregate_by_tract(block_values)),
    )

    def upsert_batch(revisions: DataFrame, _batch_id: int) -> None:
        changes = to_block_changes(revisions)
        blocks.upsert(changes)
        affected_tracts = changes.select(tract_key).distinct()
        medians = aggregate_by_tract(
            checkpoint(filter_by_keys(blocks.read(near=changes), changes, tract_key))
        )
        tracts.upsert(
            medians.join(affected_tracts, tract_key, "right").withColumn(
                DELETED_COLUMN, F.isnull("block_rows")
            )
        )

    run_available_now(
        stream_table(spark, data_dir, "block_revisions").writeStream.foreachBatch(
            upsert_batch
        ),
        output,
        tracts.name,
    )
    return tracts.read()


def stream_revision_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the revision feed with daily per-state counts of revisions, withdrawals and late arrivals.

    A revision is late if it arrives more than a day after its event time. Maintains `revision_activity`.
    """
    output = Output.at(spark, output_dir)
    keys = ["day", "state_code"]
    schema = f"{ACTIVITY_SCHEMA}, batch_id bigint"
    counts = KeyedTable(
        output, "revision_activity", schema, keys, ["batch_id"], "unix_date(day)"
    )

    def upsert_batch(revisions: DataFrame, batch_id: int) -> None:
        """Add the batch's counts to the totals. Replays are ignored, as their batch ID is not newer than the stored one."""
        batch_counts = checkpoint(
            aggregate_daily_activity(
                deduplicate_revisions(output, counts.name, revisions, batch_id)
            )
        )
        combined_counts = (
            counts.read(near=batch_counts)
            .drop("batch_id")
            .join(batch_counts, keys, "left_semi")
            .unionByName(batch_counts)
        )
        sums = (
            F.sum(name).alias(name) for name in ("revisions", "withdrawals", "late")
        )
        totals = combined_counts.groupBy(*keys).agg(
            *sums, F.max("max_delay_seconds").alias("max_delay_seconds")
        )
        counts.upsert(totals.withColumn("batch_id", F.lit(batch_id)))

    run_available_now(
        stream_table(spark, data_dir, "block_revisions").writeStream.foreachBatch(
            upsert_batch
        ),
        output,
        counts.name,
    )
    return counts.read().drop("batch_id")


def stream_value_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert exactly once for each incoming block value that is far from its tract's published median.

    The first run snapshots the medians as `alert_baseline`. Each micro-batch appends its alerts to
    `value_alerts`, deduplicated against earlier batches.
    """
    output = Output.at(spark, output_dir)
    if not output.has("alert_baseline"):
        tracts = tract_medians(read_table(spark, data_dir, "block_values"))
        output.publish(
            "alert_baseline",
            tracts.selectExpr("tract_2020_id", "avm_2023 AS tract_avm"),
        )
    baseline = read_parquet(
        output.current("alert_baseline"), "tract_2020_id string, tract_avm double"
    )

    def append_batch(revisions: DataFrame, batch_id: int) -> None:
        alerts = deduplicate_revisions(
            output, "value_alerts", value_alerts(revisions, baseline), batch_id
        )
        output.publish(
            get_batch_dataset_name("value_alerts", batch_id), alerts.drop("revised_at")
        )

    run_available_now(
        stream_table(spark, data_dir, "block_revisions").writeStream.foreachBatch(
            append_batch
        ),
        output,
        "value_alerts",
    )
    batches = list_published_batches(output, "value_alerts")
    return spark.read.schema(ALERTS_SCHEMA).parquet(*(batch.path for batch in batches))


def stream_metro_assignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reassign places to metros as boundary changes arrive, and flag places whose metro changed.

    Returns one row per place with a valid change. Maintains `metro_reassignments` and stores the
    validated feed under `boundary_feed`. The first run snapshots the metros as `metro_pieces` and
    the initial assignment as `original_metros`.
    """
    output = Output.at(spark, output_dir)
    place_key = "place_2020_id"
    state_partition_expr = "try_cast(left(place_2020_id, 2) AS int)"
    assignments = KeyedTable(
        output,
        "metro_reassignments",
        REASSIGNMENT_SCHEMA,
        [place_key],
        CHANGE_ORDER_COLUMNS,
        state_partition_expr,
    )
    metros = TiledMetros(output, read_metros(spark, data_dir))
    if not output.has("original_metros"):
        output.publish(
            "original_metros",
            checkpoint(metros.assign(read_places(spark, data_dir))).orderBy(place_key),
        )
    baseline = read_parquet(
        output.current("original_metros"), "place_2020_id string, cbsa_2020_id string"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_changes = output.screen(
            get_batch_dataset_name("boundary_feed", batch_id),
            validate_changes(batch_df),
        )
        latest_changes = checkpoint(
            latest_per_key(valid_changes, ["geoid"], CHANGE_ORDER_COLUMNS)
        ).withColumnsRenamed(PLACE_COLUMN_MAPPING)
        old_assignments = filter_by_keys(baseline, latest_changes, place_key).toDF(
            place_key, "old_cbsa_id"
        )
        new_assignments = metros.assign(latest_changes).toDF(
            place_key, "new_cbsa_id", "intersection_area"
        )
        joined = (
            latest_changes.drop("geometry")
            .join(old_assignments, place_key, "left")
            .join(new_assignments, place_key, "left")
        )
        assignments.upsert(
            joined.selectExpr("*", "old_cbsa_id IS DISTINCT FROM new_cbsa_id AS moved")
        )

    changes = stream_table(spark, data_dir, "place_revisions")
    run_available_now(
        changes.writeStream.foreachBatch(upsert_batch), output, assignments.name
    )
    return assignments.read().drop("revised_at")


JOBS = (
    stream_tract_values,
    stream_revision_activity,
    stream_value_alerts,
    stream_metro_assignment,
)
