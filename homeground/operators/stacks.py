"""Group and deduplicate identical geometries.

A geometry group (the `stack` column) contains the rows of a layer that have identical rings, as when
bad source data gives many places the same placeholder outline. Spatial operations run once per group
and are weighted by its row count (`depth`), so n duplicates cost the same as one geometry and are
never compared pairwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeground.functions.geometry import polygon_count, get_polygons
from homeground.operators.joins import join_aggregated, with_group_aggregates
from homeground.session import checkpoint

MEMBERS_PER_SALT = 200


def with_geometry_group(layer: DataFrame) -> DataFrame:
    """Replace the `geometry` column with `stack`, the ID of each row's geometry group."""
    return layer.withColumn("stack", _geometry_group_id()).drop("geometry")


def deduplicate_geometries(layer: DataFrame, key: str) -> DataFrame:
    """Keep the lowest-key row per non-empty geometry, adding its group ID (`stack`) and row count (`depth`)."""
    return (
        layer.filter(polygon_count("geometry") > 0)
        .groupBy(_geometry_group_id().alias("stack"))
        .agg(
            F.min_by(F.struct(*layer.columns), key).alias("lowest"),
            F.count("*").alias("depth"),
        )
        .select("lowest.*", "stack", "depth")
    )


def expand_member_pairs(
    links: DataFrame, members: DataFrame, key: str, output_cols: tuple[str, str]
) -> DataFrame:
    """Expand links between groups `stack_a` and `stack_b` into pairs of member keys, with the lower key first.

    Use this only when the output requires the individual pairs. Large groups are salted to spread
    their output across many tasks.
    """
    num_salts = F.ceil(F.count("*") / MEMBERS_PER_SALT).alias("salts")
    members = checkpoint(
        with_group_aggregates(members.select(key, "stack"), ["stack"], num_salts)
    )
    left = members.selectExpr("stack AS stack_a", f"{key} AS one")
    right = members.selectExpr(
        "stack AS stack_b", f"{key} AS other", f"pmod(xxhash64({key}), salts) AS salt"
    )
    salted_links = join_aggregated(links, right.drop("other").distinct(), ["stack_b"])
    return (
        salted_links.join(left, "stack_a")
        .repartition("stack_b", "salt")
        .join(right, ["stack_b", "salt"])
        .filter("stack_a != stack_b OR one < other")
        .select(
            F.least("one", "other").alias(output_cols[0]),
            F.greatest("one", "other").alias(output_cols[1]),
            *links.drop("stack_a", "stack_b").columns,
        )
    )


def _geometry_group_id() -> Column:
    """Build a group ID from the first vertex's coordinates, floored to whole degrees, and a 128-bit hash.

    The coordinate prefix makes nearby geometries sort together. Each ring is hashed separately and in
    both directions, so the hash is independent of winding order.
    """
    rings = F.flatten(get_polygons("geometry"))
    degrees = (F.floor(F.get(F.get(rings, 0), 0)[axis]) for axis in (0, 1))

    def hash_geometry(seed: Column) -> Column:
        ring_hashes = F.transform(
            rings,
            lambda ring: F.least(
                F.xxhash64(seed, ring), F.xxhash64(seed, F.reverse(ring))
            ),
        )
        return F.hex(F.xxhash64("geometry.srid", ring_hashes))

    return F.concat_ws(" ", *degrees, hash_geometry(F.lit(0)), hash_geometry(F.lit(1)))
