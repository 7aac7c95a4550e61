"""Aggregate block-level home values to places and tracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeground.functions.ids import block_id, parent_id, place_id
from homeground.functions.numbers import nan_to_null, round_half_even
from homeground.operators.joins import TASK_COLUMN, colocated_keys, join_unique_lookup
from homeground.operators.quantiles import exact_medians
from homeground.operators.ranking import first_per_key
from homeground.session import checkpoint, run_concurrently
from homeground.sinks.csv import write_quoted_csv
from homeground.sinks.output import Output
from homeground.sources.stored import read_csv
from homeground.sources.tables import read_table

VALUE = "p50_avm_202312"
GROWTH = "avg_annual_hpa_2012_2024"

PLACE_VALUES_SCHEMA = f"place_2020_id string, placename string, stab string, avm_2023 double, {GROWTH} double"
TRACT_VALUES_SCHEMA = f"tract_2020_id string, avm_2023 double, {GROWTH} double"
NAME_CONFLICTS_SCHEMA = (
    "place_2020_id string, names bigint, first_name string, last_name string"
)


def with_ids(crosswalk: DataFrame) -> DataFrame:
    """Add `block_2020` and `place_2020_id` columns to the crosswalk."""
    return crosswalk.withColumns(
        {
            "block_2020": block_id("county", "tract", "block"),
            "place_2020_id": place_id("state", "place"),
        }
    )


def deduplicate_crosswalk(crosswalk: DataFrame, *extra_columns: str) -> DataFrame:
    """Keep the first crosswalk row for each block, ordered by file name and line number.

    Rows from a `Colocation` already have the `with_ids` columns and keep their partitioning.
    """
    keys = colocated_keys(crosswalk, "block_2020")
    crosswalk = crosswalk if TASK_COLUMN in keys else with_ids(crosswalk)
    deduplicated = first_per_key(
        crosswalk.filter("block_2020 IS NOT NULL"), keys, ["src_file", "line_no"]
    )
    return deduplicated.select(
        *keys, "place_2020_id", "placename", "stab", "pop20", *extra_columns
    )


def in_named_place() -> Column:
    return F.expr(
        "place_2020_id IS NOT NULL AND placename IS NOT NULL AND stab IS NOT NULL"
    )


def join_blocks_to_places(block_values: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Inner join block values to their named places, preserving duplicate value rows."""
    return join_unique_lookup(
        block_values,
        crosswalk.filter(in_named_place()).hint("merge"),
        colocated_keys(block_values, "block_2020"),
    )


def valued(blocks: DataFrame) -> DataFrame:
    """Drop rows whose home value is null or NaN. Zero and negative values are kept."""
    return blocks.filter(nan_to_null(VALUE).isNotNull())


def with_tract(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn("tract_2020_id", parent_id("block_2020", "tract"))


def median_values(blocks: DataFrame, keys: list[str], *aggregates: Column) -> DataFrame:
    """Compute the median home value (`avm_2023`, in whole dollars) and median appreciation per key."""
    medians = exact_medians(
        blocks, keys, {"avm_2023": VALUE, GROWTH: GROWTH}, *aggregates
    )
    return medians.withColumn("avm_2023", round_half_even("avm_2023"))


def place_medians(matched_blocks: DataFrame) -> DataFrame:
    """Compute medians for each place with a home value. Grouping by id keeps name variants in one row."""
    name_aggregates = F.min("placename").alias("placename"), F.min("stab").alias("stab")
    return median_values(matched_blocks, ["place_2020_id"], *name_aggregates).dropna(
        subset="avm_2023"
    )


def tract_medians(block_values: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute medians for each tract, including blocks that belong to no place."""
    return median_values(with_tract(block_values), ["tract_2020_id"], *aggregates)


def find_name_conflicts(matched_blocks: DataFrame) -> DataFrame:
    """Return place ids that have more than one name or state abbreviation."""
    return (
        matched_blocks.select("place_2020_id", "placename", "stab")
        .distinct()
        .groupBy("place_2020_id")
        .agg(
            F.count("*").alias("names"),
            F.min("placename").alias("first_name"),
            F.max("placename").alias("last_name"),
        )
        .filter("names > 1")
    )


def write_place_values(
    output: Output, block_values: DataFrame, raw_crosswalk: DataFrame
) -> DataFrame:
    """Write both cleaned inputs, the place medians and the name conflicts, and return the medians."""
    block_values, crosswalk = run_concurrently(
        block_values.sparkSession,
        lambda: output.table("block_values", block_values),
        lambda: output.table("clean_crosswalk", deduplicate_crosswalk(raw_crosswalk)),
    )
    matched_blocks = checkpoint(
        join_blocks_to_places(block_values, crosswalk).drop("block_2020", "pop20")
    )
    published, _ = run_concurrently(
        block_values.sparkSession,
        lambda: output.publish(
            "place_home_values", place_medians(matched_blocks), write_quoted_csv
        ),
        lambda: output.publish(
            "place_name_conflicts", find_name_conflicts(matched_blocks)
        ),
    )
    return read_csv(published, PLACE_VALUES_SCHEMA)


def write_tract_values(output: Output, block_values: DataFrame) -> DataFrame:
    return read_csv(
        output.publish(
            "tract_home_values", tract_medians(block_values), write_quoted_csv
        ),
        TRACT_VALUES_SCHEMA,
    )


def clean_crosswalk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build block and place ids from the crosswalk's component columns and write one row per block.

    The source files contain duplicate blocks, which would double-count their values. Blocks that belong
    to no place are kept. Writes `clean_crosswalk`.
    """
    raw_crosswalk = read_table(spark, data_dir, "block_crosswalk")
    return Output.at(spark, output_dir).table(
        "clean_crosswalk", deduplicate_crosswalk(raw_crosswalk)
    )


def place_home_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and write the median home value and appreciation for each place.

    Returns one row per place with at least one block value. Writes `place_home_values` (CSV), along with
    `block_values`, `clean_crosswalk` and `place_name_conflicts`.
    """
    block_values, raw_crosswalk = (
        read_table(spark, data_dir, name)
        for name in ("block_values", "block_crosswalk")
    )
    return write_place_values(Output.at(spark, output_dir), block_values, raw_crosswalk)


def tract_home_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and write the median home value and appreciation for each tract.

    The tract id is a prefix of the raw block id, so malformed ids produce separate tracts. Tracts
    without values are kept with null medians. Writes `tract_home_values` (CSV).
    """
    return write_tract_values(
        Output.at(spark, output_dir), read_table(spark, data_dir, "block_values")
    )


JOBS = (clean_crosswalk, place_home_values, tract_home_values)
