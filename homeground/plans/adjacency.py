"""Place adjacency analysis: border value gaps, clusters, hop distances and market regions.

These jobs operate on groups of identical or overlapping geometries instead of place pairs; see `operators.neighbourhoods`.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeground.operators.dissolve import group_touching_geometries
from homeground.operators.graph import find_nearest_targets
from homeground.operators.joins import join_aggregated, with_group_aggregates
from homeground.operators.neighbourhoods import Neighbourhoods
from homeground.operators.regions import MergeLimits, grow_regions
from homeground.plans.home_values import GROWTH
from homeground.plans.ratios import AT_RISK_RANK, is_exclusionary
from homeground.plans.study import Study
from homeground.session import checkpoint, run_concurrently

# Maximum difference in log value and annual appreciation between two neighbours, and between any two places in a market.
MARKET_LIMITS = {
    "log_value": MergeLimits(math.log(1.25), math.log(1.5)),
    "hpa_2012_2024": MergeLimits(0.01, 0.02),
}


def _with_neighbourhoods(
    study: Study, build_places: Callable[[], DataFrame]
) -> tuple[DataFrame, Neighbourhoods]:
    """Return `build_places()` with a nullable `stack` column, and the stack adjacency. Inputs are computed concurrently."""
    places, stacks, neighbourhoods = run_concurrently(
        study.spark, build_places, lambda: study.stacks, lambda: study.neighbourhoods
    )
    return checkpoint(places.join(stacks, "place_2020_id", "left")), neighbourhoods


def find_cheapest_neighbours(
    places: DataFrame, neighbourhoods: Neighbourhoods
) -> DataFrame:
    """Return the places that have neighbours, with a `neighbours` count and the `cheapest` one's value and id.

    Within a group, the cheapest place is the cheapest neighbour of every other member; its own is the second cheapest.
    """
    candidates = places.withColumn("offer", F.struct("avm_2023", "place_2020_id"))
    group_stats = (
        with_group_aggregates(
            neighbourhoods.in_groups(candidates),
            ["other"],
            F.min("offer").alias("best"),
        )
        .groupBy("other", "best")
        .agg(
            F.count("*").alias("places"),
            F.expr("min(offer) FILTER (WHERE offer != best) AS runner_up"),
        )
    )
    neighbour_stats = (
        join_aggregated(neighbourhoods.groups_met(), group_stats, ["other"])
        .groupBy("stack")
        .agg(
            F.expr("sum(places) - count_if(is_own) AS neighbours"),
            F.expr("min(best) FILTER (WHERE NOT is_own) AS best_outside"),
            F.expr("min(best) FILTER (WHERE is_own) AS best"),
            F.expr("min(runner_up) FILTER (WHERE is_own) AS runner_up"),
        )
        .filter("neighbours > 0")
    )
    cheapest_expr = "least(best_outside, if(offer = best, runner_up, best)) AS cheapest"
    return join_aggregated(candidates, neighbour_stats, ["stack"]).selectExpr(
        *places.columns, "neighbours", cheapest_expr
    )


def border_value_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each place with its cheapest neighbour to show home value gaps across city boundaries.

    Neighbours must share more than a corner. `value_gap` is below 1 for a place cheaper than all of them.
    """
    study = Study.of(spark, data_dir)
    columns = "place_2020_id", "avm_2023"
    places, neighbourhoods = _with_neighbourhoods(
        study, lambda: study.place_values.filter("avm_2023 > 0").select(*columns)
    )
    return find_cheapest_neighbours(places, neighbourhoods.adjoining()).selectExpr(
        *columns,
        "neighbours",
        "cheapest.place_2020_id AS cheapest_neighbour",
        "cheapest.avm_2023 AS neighbour_avm",
        "avm_2023 / cheapest.avm_2023 AS value_gap",
    )


def exclusionary_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous clusters (connected components) of exclusionary places.

    Returns one row per exclusionary place. Any two that touch are connected, and the cluster id is the lowest place id.
    """
    study = Study.of(spark, data_dir)
    places = study.mapped.filter(is_exclusionary()).select(
        "place_2020_id", "cbsa_2020_id", "avm_income_ratio"
    )
    clusters = group_touching_geometries(
        study.with_shapes(places), "place_2020_id", "cluster_id"
    )
    return with_group_aggregates(
        checkpoint(places.join(clusters, "place_2020_id")),
        ["cluster_id"],
        F.count("*").alias("cluster_places"),
        F.count_distinct("cbsa_2020_id").alias("cluster_metros"),
        F.max("avm_income_ratio").alias("cluster_max_ratio"),
    ).drop("cbsa_2020_id", "avm_income_ratio")


def steps_to_inclusive_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boundary crossings on the shortest path from each place to an inclusive place.

    Paths may pass through any place, mapped or not. Both result columns are null if no inclusive place is reachable.
    """
    study = Study.of(spark, data_dir)
    targets, neighbourhoods = _with_neighbourhoods(
        study, lambda: study.mapped.filter(F.col("class_rank") < AT_RISK_RANK)
    )
    min_target_by_group = (
        neighbourhoods.in_groups(targets)
        .groupBy("other")
        .agg(F.min("place_2020_id").alias("target"))
    )
    adjacent_targets = join_aggregated(
        neighbourhoods.groups_met(), min_target_by_group, ["other"]
    ).select("stack", "target")
    # Edge weights are in half steps, so that a step within an overlap group (pile) can route through a node for that group.
    edges = neighbourhoods.links.selectExpr("stack_a", "stack_b", "2").union(
        neighbourhoods.piles.selectExpr("*", "1")
    )
    nearest_targets = find_nearest_targets(edges, adjacent_targets)
    return (
        study.stacks.join(
            nearest_targets.withColumnRenamed("node", "stack"), "stack", "left"
        )
        .join(
            targets.selectExpr("place_2020_id", "true AS is_target"),
            "place_2020_id",
            "left",
        )
        .selectExpr(
            "place_2020_id",
            "if(is_target, 0, int(steps / 2) + 1) AS steps",
            "if(is_target, place_2020_id, target) AS nearest_inclusive",
        )
    )


def contiguous_market_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent places with similar values and appreciation into contiguous housing markets.

    Unlike metros, regions are price-based. Returns one row per place with a home value; the region id is the lowest place id.
    """
    study = Study.of(spark, data_dir)
    columns = (
        "place_2020_id",
        "avm_2023",
        f"{GROWTH} AS hpa_2012_2024",
        "ln(avm_2023) AS log_value",
    )
    places, neighbourhoods = _with_neighbourhoods(
        study, lambda: study.place_values.filter("avm_2023 > 0").selectExpr(*columns)
    )
    regions = grow_regions(
        places, "place_2020_id", neighbourhoods.adjoining(), MARKET_LIMITS, "region_id"
    )
    return with_group_aggregates(
        regions.drop("log_value", "stack"),
        ["region_id"],
        F.count("*").alias("region_places"),
        F.min("avm_2023").alias("region_min_avm"),
        F.max("avm_2023").alias("region_max_avm"),
        F.avg("hpa_2012_2024").alias("region_mean_hpa"),
    )


JOBS = (
    border_value_gaps,
    exclusionary_clusters,
    steps_to_inclusive_place,
    contiguous_market_regions,
)
