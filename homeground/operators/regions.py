"""Cluster geometries with similar measures into contiguous regions, merging the most similar neighbours first."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homeground.operators.graph import with_component
from homeground.operators.joins import join_aggregated, with_group_aggregates
from homeground.operators.neighbourhoods import Neighbourhoods
from homeground.operators.ranking import first_per_key
from homeground.session import checkpoint, checkpoint_iteration

STEPS_PER_GAP = 4


class MergeLimits(NamedTuple):
    """Limits for one measure: the maximum `gap` between merging regions and `spread` (max - min) within a region."""

    gap: float
    spread: float


def grow_regions(
    df: DataFrame,
    key: str,
    neighbourhoods: Neighbourhoods,
    limits: Mapping[str, MergeLimits],
    output_col: str,
) -> DataFrame:
    """Assign each row to a region and add the region's lowest key as `output_col`.

    Requires the `stack` (geometry group ID) column. Rows with a null measure are never merged.

    In each iteration, every region selects the neighbour that minimises their combined spread. Mutual best
    matches merge, along with regions that selected either of them, as far as the limits allow. Iteration stops
    when no neighbours can merge. Geometries in the same overlap cluster or geometry group whose measures fall
    in the same buckets start as one region, which bounds the number of links regardless of their count.
    """
    buckets = (
        F.floor(F.col(measure) / (limit.gap / STEPS_PER_GAP))
        for measure, limit in limits.items()
    )
    adjacency = neighbourhoods.groups_met()
    linked_df = (
        df.dropna(subset=list(limits))
        .join(adjacency, "stack", "left_semi")
        .join(neighbourhoods.piles, "stack", "left")
        .withColumn("kind", F.struct(F.coalesce("pile", "stack"), *buckets))
    )
    linked_df = checkpoint(
        with_group_aggregates(linked_df, ["kind"], F.min(key).alias("region"))
    )

    region_groups = linked_df.select("region", "stack").distinct()
    adjacent_groups = (
        region_groups.join(adjacency, "stack")
        .selectExpr("region AS a", "other")
        .distinct()
    )
    links = adjacent_groups.join(
        neighbourhoods.in_groups(region_groups)
        .selectExpr("region AS b", "other")
        .distinct(),
        "other",
    )
    agg_specs = [
        (agg_fn, f"{agg_fn}_{measure}")
        for measure in limits
        for agg_fn in ("min", "max")
    ]
    regions = linked_df.selectExpr(
        "region", *(f"{column[4:]} AS {column}" for _, column in agg_specs)
    )
    all_merges = linked_df.select(key, "region")
    while True:
        regions = regions.groupBy("region").agg(
            *(F.expr(f"{agg_fn}({column}) AS {column}") for agg_fn, column in agg_specs)
        )
        regions = checkpoint_iteration(regions)
        links = checkpoint_iteration(
            _find_merge_candidates(
                links.filter("a != b").select("a", "b").distinct(), regions, limits
            )
        )
        if links.filter("near").isEmpty():
            return with_component(df, key, all_merges, output_col)
        merges = checkpoint(_select_merges(links, limits))
        all_merges = all_merges.union(merges)
        regions = _relabel_merged_regions(regions, merges, "region")
        links = _relabel_merged_regions(
            _relabel_merged_regions(links, merges, "a"), merges, "b"
        )


def _find_merge_candidates(
    links: DataFrame, regions: DataFrame, limits: Mapping[str, MergeLimits]
) -> DataFrame:
    """Return the links whose combined spread is within the limits.

    Adds `cost` (the largest normalised spread), `own` (the min and max values of region `a`) and
    `near` (whether the gap limits are satisfied).
    """
    for endpoint, side in (("a", "own"), ("b", "partner")):
        links = join_aggregated(
            links,
            regions.selectExpr(f"region AS {endpoint}", f"struct(*) AS {side}"),
            [endpoint],
        )
    spreads, gap_conditions = [], []
    for measure, limit in limits.items():
        max_cols, min_cols = (
            f"own.{agg_fn}_{measure}, partner.{agg_fn}_{measure}"
            for agg_fn in ("max", "min")
        )
        spreads.append(f"(greatest({max_cols}) - least({min_cols})) / {limit.spread}D")
        gap_conditions.append(
            f"greatest({min_cols}) - least({max_cols}) <= {limit.gap}D"
        )
    scored_links = links.selectExpr(
        "a", "b", "own", "partner", f"greatest(0, {', '.join(spreads)}) AS cost"
    )
    return (
        scored_links.filter("cost <= 1")
        .withColumn("near", F.expr(" AND ".join(gap_conditions)))
        .drop("partner")
    )


def _select_merges(links: DataFrame, limits: Mapping[str, MergeLimits]) -> DataFrame:
    """Return the regions to merge in this iteration, each with its `target` region."""
    tiebreaker = F.expr("xxhash64(least(a, b), greatest(a, b))")
    best_matches = checkpoint(
        first_per_key(links.filter("near"), ["a"], ["cost", tiebreaker])
    )
    mutual_matches = best_matches.join(
        best_matches.selectExpr("b AS a", "a AS b"), ["a", "b"]
    )
    pairs = mutual_matches.selectExpr("b", "a AS mate", "least(a, b) AS target")
    running_window = Window.partitionBy("target").orderBy(
        F.expr("a != mate"), "cost", "a"
    )
    spreads = (
        (
            F.max(f"own.max_{measure}").over(running_window)
            - F.min(f"own.min_{measure}").over(running_window)
        )
        / limit.spread
        for measure, limit in limits.items()
    )
    candidates = best_matches.join(pairs, "b").withColumn(
        "spread", F.greatest(F.lit(0), *spreads)
    )
    return candidates.filter("spread <= 1").select("a", "target")


def _relabel_merged_regions(
    df: DataFrame, merges: DataFrame, region_col: str
) -> DataFrame:
    joined = df.join(merges.toDF(region_col, "target"), region_col, "left")
    return joined.withColumn(region_col, F.coalesce("target", region_col)).drop(
        "target"
    )
