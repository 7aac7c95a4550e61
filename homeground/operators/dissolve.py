"""Dissolve overlapping and adjacent geometries into polygons of arbitrary size.

Geometries are unioned within each tile to produce faces. Faces that share a seam (an edge on a tile
boundary) are linked, and each connected component of faces is one polygon of the union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homeground.functions import outlines
from homeground.functions.geometry import EPSILON
from homeground.functions.wkb import POINT_BYTES, encode_wkb_polygon, encode_wkb_ring
from homeground.kernels.seams import TILE_ORIGIN
from homeground.operators.graph import (
    connected_components,
    compute_cycle_positions,
    with_component,
)
from homeground.operators.joins import join_aggregated, with_group_aggregates
from homeground.operators.overlay import find_piece_contacts
from homeground.operators.stacks import deduplicate_geometries, with_geometry_group
from homeground.operators.tiles import (
    DEFAULT_TILING,
    Tiling,
    get_label_columns,
    merge_per_tile,
    tile_layers,
)
from homeground.session import checkpoint, run_concurrently

MAX_VALUE_BYTES = (1 << 31) - 1024
# A vertex on a tile boundary is a clipping artifact if the ring turns there by less than this many radians.
COLLINEARITY_TOLERANCE = 1e-6


class DissolvedLayer:
    """The union of a layer's geometries per label, as polygons identified by `polygon_id`.

    Parts that touch only at points are separate polygons. If `member` is given, that column is treated
    as the source geometry ID rather than a label, and `members` maps those IDs to their polygons.
    """

    def __init__(
        self,
        layer: DataFrame,
        member: str | None = None,
        tiling: Tiling = DEFAULT_TILING,
    ) -> None:
        mask, originals = (layer.drop(member), [layer]) if member else (layer, [])
        self._labels = get_label_columns(mask)
        if member and self._labels:
            raise ValueError(
                "Members can only be traced in a layer without other labels"
            )
        *self._originals, mask_pieces = tile_layers(
            *originals, mask=mask, tiling=tiling
        ).pieces
        faces = _faces(mask_pieces)
        links = _link_faces_across_seams(faces, self._labels, tiling)
        self._faces = checkpoint(with_component(faces, "face", links, "polygon_id"))
        self._stretches = _order_ring_segments(
            self._faces, [*self._labels, "polygon_id"]
        )

    def polygons(self) -> DataFrame:
        """Return the labels, `polygon_id`, `area` and `perimeter` of each polygon."""
        return self._faces.groupBy(*self._labels, "polygon_id").agg(
            F.sum("area").alias("area"), F.sum("perimeter").alias("perimeter")
        )

    def holes(self) -> DataFrame:
        """Return the `polygon_id` and `area` of each hole."""
        rings = self._stretches.groupBy("polygon_id", "ring").agg(
            (-F.sum("area")).alias("area")
        )
        return rings.filter("area > 0").drop("ring")

    def members(self) -> DataFrame:
        """Return the member ID and `polygon_id` for each overlapping pair of source geometry and polygon."""
        (originals,) = self._originals
        contacts = find_piece_contacts(
            originals, _faces_to_pieces(self._faces, "polygon_id")
        )
        return contacts.filter(F.col("overlap_area") > EPSILON).drop(
            "overlap_area", "shared_length"
        )

    def shapes(self) -> DataFrame:
        """Return the labels, `polygon_id` and `geometry` (a complete, valid WKB polygon) of each polygon.

        Spark concatenates the packed ring segments, so no Python call has to order all edges of a polygon.
        Raises ValueError only if a polygon is too large for a single Parquet value.
        """
        polygon_keys = [*self._labels, "polygon_id"]
        sizes = self._stretches.groupBy(*polygon_keys).agg(
            F.sum(F.length("points") + 4 + POINT_BYTES).alias("bytes")
        )
        if oversized := sizes.filter(F.col("bytes") > MAX_VALUE_BYTES).first():
            raise ValueError(
                f"A merged polygon exceeds the size of one value: {oversized.asDict()}"
            )
        rings = self._stretches.groupBy(*polygon_keys, "ring").agg(
            F.sum("area").alias("area"),
            F.expr("listagg(points) WITHIN GROUP (ORDER BY steps DESC) AS points"),
        )
        return (
            rings.withColumn("points", encode_wkb_ring(F.col("points")))
            .groupBy(*polygon_keys)
            .agg(
                F.count("*").alias("count"),
                F.expr("listagg(points) WITHIN GROUP (ORDER BY area DESC) AS rings"),
            )
            .select(
                *polygon_keys,
                encode_wkb_polygon(F.col("count"), F.col("rings")).alias("geometry"),
            )
        )


def group_touching_geometries(
    layer: DataFrame, key: str, name: str, tiling: Tiling = DEFAULT_TILING
) -> DataFrame:
    """Map each distinct key to the minimum key in its connected component of touching geometries, as `name`.

    Geometries are linked to the dissolved faces they intersect rather than to each other, so n mutually
    overlapping geometries produce n graph edges instead of n squared.
    """
    layer = layer.select(key, "geometry")
    unique_shapes = deduplicate_geometries(layer, key).select("stack", "geometry")
    members, (pieces, mask_pieces) = run_concurrently(
        layer.sparkSession,
        lambda: checkpoint(with_geometry_group(layer).distinct()),
        lambda: tile_layers(
            unique_shapes, mask=unique_shapes.drop("stack"), tiling=tiling
        ).pieces,
    )
    group_contacts = find_piece_contacts(
        pieces, _faces_to_pieces(_faces(mask_pieces), "face")
    )
    key_faces = checkpoint(
        join_aggregated(members, group_contacts, ["stack"]).select(key, "face")
    )
    links = with_group_aggregates(
        key_faces, [key], F.min("face").alias("first_face")
    ).drop(key)
    key_components = (
        key_faces.groupBy(key)
        .agg(F.min("face").alias("node"))
        .join(connected_components(links), "node")
    )
    group_ids = with_group_aggregates(
        key_components, ["component"], F.min(key).alias(name)
    )
    return (
        members.select(key)
        .distinct()
        .join(group_ids, key, "left")
        .select(key, F.coalesce(name, key).alias(name))
    )


def _faces(mask_pieces: DataFrame) -> DataFrame:
    labels = get_label_columns(mask_pieces)
    return checkpoint(
        merge_per_tile(mask_pieces, then=outlines.faces)
        .select(*labels, "tile", F.inline("outline"))
        .withColumn("face", F.monotonically_increasing_id())
    )


def _order_ring_segments(faces: DataFrame, polygon_keys: list[str]) -> DataFrame:
    """Return each ring segment's `area`, `points` (excluding the first), `ring` and remaining `steps` in that ring."""
    segments = checkpoint(
        faces.groupBy(*polygon_keys, "tile")
        .agg(F.flatten(F.collect_list("shore")).alias("shore"))
        .select(*polygon_keys, outlines.ring_stretches("shore").alias("stretches"))
        .select(*polygon_keys, F.inline("stretches"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    def rank_endpoints(side: str) -> DataFrame:
        heading_rank = F.row_number().over(
            Window.partitionBy("polygon_id", "point").orderBy("heading", "node")
        )
        return (
            segments.filter("NOT closed")
            .select("polygon_id", "node", f"{side}.*")
            .withColumn("turn", heading_rank)
        )

    successors = rank_endpoints("start").withColumnsRenamed(
        {"node": "next", "heading": "next_heading"}
    )
    junctions = checkpoint(
        rank_endpoints("end").join(successors, ["polygon_id", "point", "turn"])
    )
    is_cut = (
        F.abs(F.sin((F.col("heading") - F.col("next_heading")) / 2))
        < COLLINEARITY_TOLERANCE / 2
    )
    return checkpoint(
        segments.join(junctions.select("node", is_cut.alias("is_cut")), "node", "left")
        .join(compute_cycle_positions(junctions.select("node", "next")), "node", "left")
        .withColumn("points", F.expr("if(is_cut, inner, inner || end.point)"))
        .select(
            *polygon_keys,
            "area",
            "points",
            F.coalesce("cycle", "node").alias("ring"),
            "steps",
        )
    )


def _faces_to_pieces(faces: DataFrame, label: str) -> DataFrame:
    return faces.select(
        label, "tile", "box", F.concat("shore", "seams").alias("outline")
    )


def _link_faces_across_seams(
    faces: DataFrame, labels: list[str], tiling: Tiling
) -> DataFrame:
    """Find pairs of faces with overlapping seams by sweeping along each side of the largest tiles.

    Seams on the same side of a tile boundary never overlap, so each seam only needs to be compared
    with the preceding seam that has the greatest end coordinate.
    """
    seams = faces.select(*labels, "face", F.inline("seams")).selectExpr(
        *labels,
        "face",
        "x1 = x2 AS vertical",
        "if(x1 = x2, x1, y1) AS line",
        "if(x1 = x2, least(y1, y2), least(x1, x2)) AS low",
        "if(x1 = x2, greatest(y1, y2), greatest(x1, x2)) AS high",
    )
    tile_index = F.floor((F.col("low") - TILE_ORIGIN) / tiling.size)
    sweep_window = Window.partitionBy(*labels, "vertical", "line", tile_index).orderBy(
        "low", "face"
    )
    preceding_max = F.max(F.struct("high", "face")).over(
        sweep_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        seams.withColumn("other", preceding_max)
        .filter("other.high > low")
        .select("face", "other.face")
    )
