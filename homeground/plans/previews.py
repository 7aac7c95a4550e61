"""Approximate previews of the input data, mostly computed with fixed-size, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeground.functions.ids import (
    NO_PLACE_CODE,
    UNKNOWN_STATE,
    is_block_id,
    explode_state_and_national,
    parent_id,
)
from homeground.operators.coverage import estimate_coverage
from homeground.plans.home_values import (
    VALUE,
    join_blocks_to_places,
    deduplicate_crosswalk,
    valued,
    with_ids,
)
from homeground.plans.layers import read_places, read_water
from homeground.sources.tables import read_table

# Relative rank error of quantiles is at most 1 / accuracy. Sketches of 2^14 hashes have about 0.8% count error.
QUANTILE_ACCURACY = 1000
DISTINCT_SKETCH_BITS = 14


def approx_place_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate place medians in one pass, even when blocks are heavily skewed towards one place.

    Each estimate is an observed value for that place, with a rank error of at most 0.1%.
    """
    block_values, crosswalk = (
        read_table(spark, data_dir, name)
        for name in ("block_values", "block_crosswalk")
    )
    median = F.percentile_approx(VALUE, 0.5, QUANTILE_ACCURACY)
    return (
        join_blocks_to_places(valued(block_values), deduplicate_crosswalk(crosswalk))
        .groupBy("place_2020_id")
        .agg(F.count("*").alias("valued_rows"), median.alias("approx_median"))
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentiles of block values per state and nationally, as break points for map scales."""
    percentiles = F.percentile_approx(
        VALUE, [percent / 100 for percent in range(1, 100)], QUANTILE_ACCURACY
    )
    return (
        valued(read_table(spark, data_dir, "block_values"))
        .filter(is_block_id("block_2020"))
        .select(
            explode_state_and_national(parent_id("block_2020", "state")).alias(
                "state_code"
            ),
            VALUE,
        )
        .groupBy("state_code")
        .agg(F.count("*").alias("valued_rows"), percentiles.alias("values"))
        .select("*", F.posexplode("values"))
        .selectExpr(
            "state_code", "pos + 1 AS percentile", "valued_rows", "col AS approx_value"
        )
    )


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct blocks, tracts and places a crosswalk covers, per state and overall.

    Theta sketches retain the lowest hashes, so duplicates and row order do not affect the estimates.
    """
    id_columns = {
        "approx_blocks": F.col("block_2020"),
        "approx_tracts": parent_id("block_2020", "tract"),
        "approx_places": F.when(
            F.col("place") != NO_PLACE_CODE, F.col("place_2020_id")
        ),
    }
    return (
        with_ids(read_table(spark, data_dir, "block_crosswalk"))
        .groupBy(F.coalesce("state", F.lit(UNKNOWN_STATE)).alias("state_code"))
        .agg(
            F.count("*").alias("lines"),
            *(
                F.theta_sketch_agg(column, DISTINCT_SKETCH_BITS).alias(name)
                for name, column in id_columns.items()
            ),
        )
        .withColumn("state_code", explode_state_and_national(F.col("state_code")))
        .groupBy("state_code")
        .agg(
            F.sum("lines").alias("lines"),
            *(
                F.theta_sketch_estimate(
                    F.theta_union_agg(name, DISTINCT_SKETCH_BITS)
                ).alias(name)
                for name in id_columns
            ),
        )
    )


def approx_water_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each place's water share from 8,192 sample points inside it, without computing an overlay."""
    places = read_places(spark, data_dir).drop("place_name")
    water = read_water(spark, data_dir).dropna(subset="state")
    return estimate_coverage(places, water, by=["state"]).withColumnRenamed(
        "share", "water_share"
    )


JOBS = (
    approx_place_medians,
    approx_value_quantiles,
    approx_distinct_coverage,
    approx_water_share,
)
