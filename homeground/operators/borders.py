"""Simplify a polygon layer while preserving topology, so adjacent shapes keep their shared borders.

Rings are split into arcs at junctions, where borders meet or diverge. An arc shared by two shapes is
simplified once, without crossing any nearby vertices, and the result is used for both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeground.functions import shapes
from homeground.functions.geometry import make_geometry, get_polygons, to_wgs84
from homeground.operators.joins import join_aggregated, hint_shuffle_join
from homeground.session import checkpoint

# Grid cell size for obstacle lookups, as a multiple of the tolerance.
CELL_SIZE_IN_TOLERANCES = 8


def thin_shared_borders(layer: DataFrame, key: str, tolerance: float) -> DataFrame:
    """Return the key and simplified `geometry` of each shape. Input shapes must be valid and non-empty."""
    ring_arcs = checkpoint(_split_rings_into_arcs(_extract_rings(layer, key), key))
    arcs = ring_arcs.select("arc_id", "arc").dropDuplicates(["arc_id"])
    endpoints = F.expr("struct(arc[0] AS first, element_at(arc, -1) AS last)").alias(
        "ends"
    )
    endpoint_pairs = arcs.groupBy(endpoints).agg((F.count("*") > 1).alias("has_twin"))
    simplified = (
        arcs.select("*", endpoints)
        .join(hint_shuffle_join(endpoint_pairs), "ends")
        .join(
            hint_shuffle_join(_find_obstacle_vertices(arcs, tolerance)),
            "arc_id",
            "left",
        )
        .withColumn("points", F.expr("concat(arc, coalesce(obstacles, array()))"))
        .select(
            "arc_id",
            shapes.thin_line(
                "points", F.size("arc"), "has_twin", tolerance=tolerance
            ).alias("arc"),
        )
    )
    return _rebuild_geometries(
        join_aggregated(
            ring_arcs.drop("arc"), hint_shuffle_join(simplified), ["arc_id"]
        ),
        key,
    )


def _extract_rings(layer: DataFrame, key: str) -> DataFrame:
    """Return one row per ring, dropping its closing point and consecutive duplicate points."""
    return checkpoint(
        layer.select(
            key,
            F.posexplode(get_polygons(to_wgs84("geometry"))).alias(
                "polygon_no", "rings"
            ),
        )
        .select(key, "polygon_no", F.posexplode("rings").alias("ring_no", "ring"))
        .withColumn(
            "ring", F.expr("filter(ring, (point, i) -> point != get(ring, i + 1))")
        )
    )


def _split_rings_into_arcs(rings: DataFrame, key: str) -> DataFrame:
    """Return one row per arc of each ring. Shapes that share an arc get the same `arc_id` and `arc`.

    A vertex is a junction if its two neighbours are not the same in every ring that passes through it.
    A ring without a junction is split at its smallest vertex, so duplicate rings split identically.
    """
    ring_key = [key, "polygon_no", "ring_no"]
    prev_point = "ring[pmod(i - 1, size(ring))]"
    next_point = "ring[pmod(i + 1, size(ring))]"
    vertices = rings.selectExpr(
        *ring_key,
        f"""inline(transform(ring, (point, i) -> struct(
            i AS position, point[0] AS x, point[1] AS y,
            xxhash64(least({prev_point}, {next_point}), greatest({prev_point}, {next_point})) AS passage)))""",
    )
    junctions = (
        vertices.groupBy("x", "y")
        .agg((F.min("passage") != F.max("passage")).alias("forks"))
        .filter("forks")
    )
    split_positions = (
        join_aggregated(vertices, junctions, ["x", "y"], "left_semi")
        .groupBy(*ring_key)
        .agg(F.sort_array(F.collect_list("position")).alias("cuts"))
    )
    arc_end = "coalesce(get(cuts, n + 1), cuts[0] + size(ring))"
    return (
        rings.join(split_positions, ring_key, "left")
        .withColumn(
            "cuts",
            F.expr(
                "coalesce(cuts, array(int(array_position(ring, array_min(ring))) - 1))"
            ),
        )
        .selectExpr(
            *ring_key,
            f"""posexplode(transform(cuts, (cut, n) -> transform(sequence(cut, {arc_end}), i -> ring[i % size(ring)])))
                AS (arc_no, arc)""",
        )
        .selectExpr(
            *ring_key,
            "arc_no",
            "reverse(arc) < arc AS reversed",
            "least(arc, reverse(arc)) AS arc",
        )
        .withColumn(
            "arc_id",
            F.expr(
                "struct(arc[0][0] AS x1, arc[0][1] AS y1, arc[1][0] AS x2, arc[1][1] AS y2)"
            ),
        )
    )


def _find_obstacle_vertices(arcs: DataFrame, tolerance: float) -> DataFrame:
    """For each arc that can be simplified, find the vertices of other arcs that simplification might cross."""
    cell_size = CELL_SIZE_IN_TOLERANCES * tolerance
    vertices = (
        arcs.selectExpr("arc_id AS owner", "explode(arc) AS vertex")
        .selectExpr("owner", "vertex[0] AS x", "vertex[1] AS y")
        .withColumns(
            {f"cell_{axis}": F.floor(F.col(axis) / cell_size) for axis in "xy"}
        )
    )
    bounding_boxes = _surroundings(arcs.filter("size(arc) > 2"), tolerance, cell_size)
    return (
        join_aggregated(
            vertices, hint_shuffle_join(bounding_boxes), ["cell_x", "cell_y"]
        )
        .filter(
            "owner != arc_id AND x BETWEEN low_x AND high_x AND y BETWEEN low_y AND high_y"
        )
        .groupBy("arc_id")
        .agg(F.collect_set(F.array("x", "y")).alias("obstacles"))
    )


def _surroundings(arcs: DataFrame, tolerance: float, cell_size: float) -> DataFrame:
    """Return a bounding box per arc and grid cell, covering that part of the arc buffered by the tolerance.

    Edges are split into segments of at most one cell, so a long edge only covers the cells along its path.
    """
    segments = (
        arcs.selectExpr(
            "arc_id",
            "inline(transform(slice(arc, 2, size(arc)), (b, i) -> struct(arc[i] AS a, b)))",
        )
        .withColumn(
            "steps",
            F.ceil(F.expr("greatest(abs(b[0] - a[0]), abs(b[1] - a[1]))") / cell_size),
        )
        .withColumn("step", F.expr("explode(sequence(1, steps))"))
    )
    for index, axis in enumerate("xy"):
        start = F.col("a")[index]
        stride = F.expr(f"(b[{index}] - a[{index}]) / steps")
        endpoints = [
            start + (F.col("step") - 1) * stride,
            start + F.col("step") * stride,
        ]
        low = F.least(*endpoints) - tolerance
        high = F.greatest(*endpoints) + tolerance
        cells = F.explode(
            F.sequence(F.floor(low / cell_size), F.floor(high / cell_size))
        )
        segments = segments.withColumns(
            {f"low_{axis}": low, f"high_{axis}": high, f"cell_{axis}": cells}
        )
    return segments.groupBy("arc_id", "cell_x", "cell_y").agg(
        *(F.min(bound).alias(bound) for bound in ("low_x", "low_y")),
        *(F.max(bound).alias(bound) for bound in ("high_x", "high_y")),
    )


def _rebuild_geometries(ring_arcs: DataFrame, key: str) -> DataFrame:
    """Assemble arcs into closed rings, rings into polygons and polygons into geometries, in a single shuffle."""

    def collect_sorted(order_col: str, item_sql: str) -> Column:
        return F.sort_array(
            F.collect_list(F.struct(order_col, F.expr(item_sql).alias("item")))
        )["item"]

    without_last_point = "slice(if(reversed, reverse(arc), arc), 1, size(arc) - 1)"
    return (
        ring_arcs.repartition(key)
        .groupBy(key, "polygon_no", "ring_no")
        .agg(F.flatten(collect_sorted("arc_no", without_last_point)).alias("ring"))
        .groupBy(key, "polygon_no")
        .agg(
            collect_sorted("ring_no", "concat(ring, slice(ring, 1, 1))").alias("rings")
        )
        .groupBy(key)
        .agg(collect_sorted("polygon_no", "rings").alias("polygons"))
        .select(key, make_geometry("polygons").alias("geometry"))
    )
