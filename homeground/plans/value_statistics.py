"""Distribution statistics for the block values underlying the medians."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeground.functions.ids import is_block_id, parent_id
from homeground.operators.joins import (
    KeySkew,
    join_unique_lookup,
    with_group_aggregates,
)
from homeground.operators.quantiles import (
    exact_medians,
    exact_quantiles,
    with_group_median,
)
from homeground.operators.ranking import running_totals
from homeground.plans.home_values import (
    GROWTH,
    VALUE,
    join_blocks_to_places,
    median_values,
    deduplicate_crosswalk,
    valued,
    with_tract,
)
from homeground.plans.study import Study
from homeground.session import checkpoint
from homeground.sources.block_archives import parse_block_archives
from homeground.sources.tables import read_table

LEVELS = ("block_group", "tract", "county", "state")
SPREAD_PERCENTILES = (10, 25, 50, 75, 90)
# A value is an outlier beyond this many median absolute deviations from its tract's median.
OUTLIER_DEVIATIONS = 10


def filter_valid_blocks(blocks: DataFrame) -> DataFrame:
    """Return rows with a well-formed block ID and a positive value."""
    return valued(blocks).filter(is_block_id("block_2020") & (F.col(VALUE) > 0))


def allocate_tracts(crosswalk: DataFrame) -> DataFrame:
    """Compute each place's block count, population and population share per tract, and flag the main place."""
    tract_place_totals = (
        with_tract(crosswalk.dropna(subset="place_2020_id"))
        .groupBy("tract_2020_id", "place_2020_id")
        .agg(
            F.count("*").alias("blocks"),
            F.expr("coalesce(sum(pop20), 0) AS population"),
        )
    )
    return with_group_aggregates(
        tract_place_totals,
        ["tract_2020_id"],
        F.sum("population").alias("total"),
        F.expr(
            "min_by(place_2020_id, struct(-population, -blocks, place_2020_id)) AS main_place"
        ),
    ).selectExpr(
        *tract_place_totals.columns,
        "try_divide(population, total) AS share",
        "place_2020_id = main_place AS is_main",
    )


def value_medians_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute block group, tract, county, state and national medians directly from block values.

    A median of medians would weight small and large areas equally. Malformed block IDs are excluded.
    """
    area_ids = {level: parent_id("block_2020", level) for level in LEVELS} | {
        "nation": F.lit("all")
    }
    areas = F.array(
        *(
            F.struct(F.lit(level).alias("level"), area_id.alias("area_id"))
            for level, area_id in area_ids.items()
        )
    )
    blocks = read_table(spark, data_dir, "block_values").filter(
        is_block_id("block_2020")
    )
    return median_values(
        blocks.select(F.inline(areas), VALUE, GROWTH),
        ["level", "area_id"],
        F.count("*").alias("block_rows"),
        F.count(VALUE).alias("valued_rows"),
    ).withColumnRenamed(GROWTH, "hpa_2012_2024")


def weighted_place_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each place's population-weighted median, so that sparsely populated blocks do not bias it.

    The weighted median is the lowest value at which the cumulative population reaches half of the total.
    The unweighted median of the same populated blocks is included for comparison.
    """
    block_values, crosswalk = (
        read_table(spark, data_dir, name)
        for name in ("block_values", "block_crosswalk")
    )
    populated_blocks = join_blocks_to_places(
        valued(block_values), deduplicate_crosswalk(crosswalk).filter("pop20 > 0")
    )
    populated_blocks = checkpoint(
        populated_blocks.select("place_2020_id", VALUE, "pop20")
    )
    lower_median, upper_median = (
        f"max(if(rows_below <= (rows_total - {n}) DIV 2, {VALUE}, NULL))"
        for n in (1, 0)
    )
    return (
        running_totals(
            populated_blocks,
            ["place_2020_id"],
            VALUE,
            {"residents": F.col("pop20"), "rows": F.lit(1)},
        )
        .groupBy("place_2020_id")
        .agg(
            F.sum("residents").alias("total_weight"),
            F.expr(
                f"min(if(2 * (residents_below + residents) >= residents_total, {VALUE}, NULL)) AS weighted_median"
            ),
            F.expr(f"({lower_median} + {upper_median}) / 2 AS plain_median"),
        )
    )


def place_value_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread of block values within each place.

    Returns one row per place with five exact percentiles and the p90/p10 ratio.
    """
    quantiles = {
        f"p{percentile}": (VALUE, percentile / 100) for percentile in SPREAD_PERCENTILES
    }
    blocks = valued(Study.of(spark, data_dir).matched)
    spread = exact_quantiles(
        blocks, ["place_2020_id"], quantiles, F.count("*").alias("valued_rows")
    )
    return spread.selectExpr("*", "if(p10 >= 1, p90 / p10, NULL) AS p90_to_p10")


def block_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outlier block values within each tract, for review before a release.

    `score` is the signed distance from the tract's median, in median absolute deviations (MAD).
    """
    tract_keys = ["tract_2020_id"]
    blocks = with_tract(valued(read_table(spark, data_dir, "block_values"))).drop(
        GROWTH
    )
    skew = KeySkew.of(blocks, tract_keys)
    blocks_with_median = with_group_median(
        blocks, tract_keys, "tract_median", VALUE, skew
    )
    blocks_with_median = checkpoint(
        blocks_with_median.selectExpr("*", f"abs({VALUE} - tract_median) AS deviation")
    )
    return (
        with_group_median(
            blocks_with_median, tract_keys, "tract_mad", "deviation", skew
        )
        .filter(f"tract_mad > 0 AND deviation > {OUTLIER_DEVIATIONS} * tract_mad")
        .select("block_2020", VALUE, *tract_keys, "tract_median", "tract_mad")
        .distinct()
        .selectExpr("*", f"({VALUE} - tract_median) / tract_mad AS score")
    )


def tract_place_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a tract-to-place crosswalk with population shares and each tract's main place."""
    return allocate_tracts(
        deduplicate_crosswalk(read_table(spark, data_dir, "block_crosswalk"))
    )


def appreciation_by_value_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median price appreciation by block value decile within each state.

    Tied values share a decile, so deciles can differ in size or be absent.
    """
    blocks = filter_valid_blocks(read_table(spark, data_dir, "block_values"))
    blocks = blocks.select(
        parent_id("block_2020", "state").alias("state_code"), VALUE, GROWTH
    )
    deciles = running_totals(
        blocks, ["state_code"], VALUE, {"rows": F.lit(1)}
    ).selectExpr(
        "state_code", VALUE, "int(10 * rows_below DIV rows_total) + 1 AS decile"
    )
    return exact_medians(
        checkpoint(join_unique_lookup(blocks, deciles, ["state_code", VALUE])),
        ["state_code", "decile"],
        {"median_hpa": GROWTH},
        F.count("*").alias("block_rows"),
        F.min(VALUE).alias("min_value"),
        F.max(VALUE).alias("max_value"),
    )


def tract_release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current block values with the previously downloaded release, by tract.

    Counts retained, added and removed blocks. `median_factor` is the median ratio of new value to old value.
    """
    old_blocks = filter_valid_blocks(
        parse_block_archives(read_table(spark, data_dir, "raw_files"))
    )
    new_blocks = filter_valid_blocks(read_table(spark, data_dir, "block_values"))
    combined = checkpoint(
        old_blocks.selectExpr("block_2020", f"{VALUE} AS old")
    ).unionByName(
        new_blocks.selectExpr("block_2020", f"{VALUE} AS new"), allowMissingColumns=True
    )
    block_medians = exact_medians(
        combined, ["block_2020"], {"old": "old", "new": "new"}
    )
    return exact_medians(
        checkpoint(
            with_tract(block_medians).selectExpr(
                "tract_2020_id", "old", "new", "new / old AS factor"
            )
        ),
        ["tract_2020_id"],
        {"median_factor": "factor"},
        F.count("factor").alias("kept_blocks"),
        F.count_if(F.isnull("old")).alias("added_blocks"),
        F.count_if(F.isnull("new")).alias("removed_blocks"),
    )


JOBS = (
    value_medians_all_levels,
    weighted_place_values,
    place_value_spread,
    block_value_outliers,
    tract_place_allocation,
    appreciation_by_value_decile,
    tract_release_changes,
)
