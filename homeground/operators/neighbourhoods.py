"""Find the intersecting geometries in a layer without enumerating or overlaying every pair in a clique.

Near-duplicate geometries all overlap each other. One test per geometry proves this: any two that cover
most of the same small probe square must overlap. They form a clique (`pile`), and only pairs that are not
in the same clique are overlaid and listed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeground.functions.geometry import (
    bounds,
    interior_point,
    largest_polygon,
    make_geometry,
    get_polygons,
    to_wgs84,
)
from homeground.operators.joins import materialize_lookup
from homeground.operators.overlay import find_contacts, find_geometry_group_contacts
from homeground.operators.stacks import deduplicate_geometries
from homeground.operators.tiles import DEFAULT_TILING, Tiling
from homeground.session import checkpoint

# Minimum number of distinct geometries with similar bounding boxes that triggers clique detection.
MIN_CLIQUE_SIZE = 8
# Side length in degrees. Two geometries that each cover 75% of a probe square have a non-negligible overlap.
PROBE_SQUARE_SIZE = 1e-4


class Neighbourhoods(NamedTuple):
    """An intersection graph over groups of identical geometries (`stack`) and cliques (`pile`).

    Two geometries intersect if they are in the same clique or if their groups are linked, but never both.

    `piles` holds `(stack, pile)` for each group in a clique. `links` holds `stack_a`, `stack_b`, `shared_length`
    and `overlap_area`; a group of several geometries that is not in any clique has a self-loop.
    """

    piles: DataFrame
    links: DataFrame

    @classmethod
    def of(
        cls, layer: DataFrame, key: str, tiling: Tiling = DEFAULT_TILING
    ) -> Neighbourhoods:
        geometry_groups = checkpoint(
            deduplicate_geometries(layer.select(key, "geometry"), key).drop(key)
        )
        if (
            representatives := materialize_lookup(
                _select_representatives(geometry_groups)
            )
        ) is None:
            empty_cliques = geometry_groups.selectExpr("stack", "stack AS pile").limit(
                0
            )
            return cls(
                empty_cliques,
                checkpoint(find_geometry_group_contacts(geometry_groups, tiling)),
            )
        probe_squares = _build_probe_squares(
            geometry_groups.join(representatives, "stack")
        )
        cliques = checkpoint(
            find_contacts(geometry_groups.drop("depth"), probe_squares, tiling)
            .filter(F.col("overlap_area") > 0.75 * PROBE_SQUARE_SIZE**2)
            .groupBy("stack")
            .agg(F.min("pile").alias("pile"))
        )
        return cls(
            cliques,
            checkpoint(
                find_geometry_group_contacts(
                    geometry_groups.join(cliques, "stack", "left"), tiling
                )
            ),
        )

    def adjoining(self) -> Neighbourhoods:
        """Return a copy without the links between geometry groups that touch only at a corner."""
        return self._replace(
            links=self.links.filter("shared_length > 0 OR overlap_area > 0")
        )

    def groups_met(self) -> DataFrame:
        """Pair each `stack` with every geometry group or clique it intersects (`other`); `is_own` flags its own."""
        directions = "struct(stack_a AS stack, stack_b AS other), struct(stack_b AS stack, stack_a AS other)"
        directed_links = self.links.selectExpr(
            f"inline(slice(array({directions}), 1, if(stack_a = stack_b, 1, 2)))"
        )
        return directed_links.selectExpr("*", "stack = other AS is_own").union(
            self.piles.selectExpr("*", "true")
        )

    def in_groups(self, rows: DataFrame) -> DataFrame:
        """Emit each row once for its geometry group (`stack`) and once for its clique, if any, with that ID as `other`."""
        clique_rows = rows.join(self.piles, "stack").withColumnRenamed("pile", "other")
        return rows.withColumn("other", F.col("stack")).unionByName(clique_rows)


def _select_representatives(geometry_groups: DataFrame) -> DataFrame:
    """Bucket geometries by the size and centre of their first ring and select one `stack` per large enough bucket."""
    boxes = geometry_groups.select(
        "stack", *bounds(F.get(F.flatten(get_polygons("geometry")), 0), "wsen")
    )
    boxes = boxes.withColumn(
        "scale", F.expr("pow(2, floor(log2(greatest(e - w, n - s))))")
    )
    buckets = boxes.groupBy(
        "scale", F.expr("floor((w + e) / scale)"), F.expr("floor((s + n) / scale)")
    )
    return (
        buckets.agg(
            F.expr(f"if(count(*) >= {MIN_CLIQUE_SIZE}, min(stack), NULL) AS stack")
        )
        .select("stack")
        .dropna()
    )


def _build_probe_squares(shapes: DataFrame) -> DataFrame:
    """Build a small square around an interior point of each geometry, returning `pile` (clique ID) and `geometry`."""
    largest = shapes.select(
        "stack", largest_polygon(to_wgs84("geometry")).alias("rings")
    )
    centre = interior_point("rings", F.expr("(min_lat + max_lat) / 2"))
    centres = largest.select("*", *bounds(F.get("rings", 0))).select(
        "stack", centre.alias("centre")
    )
    (x, y), half_size = (
        F.col("centre")[axis] for axis in (0, 1)
    ), PROBE_SQUARE_SIZE / 2
    ring = F.array(
        *(
            F.array(x + dx * half_size, y + dy * half_size)
            for dx, dy in ((-1, -1), (1, -1), (1, 1), (-1, 1))
        )
    )
    square = make_geometry(F.array(F.array(ring)))
    return centres.filter(x.isNotNull()).select(
        F.expr("stack || ' pile' AS pile"), square.alias("geometry")
    )
