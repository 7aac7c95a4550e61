"""Spatial joins and overlays of polygon layers.

All operators follow the same plan: split the layers into tiles, join the pieces on their tile,
process each pair in an Arrow batch, and aggregate the results per geometry. Geometries use the
even-odd rule and include their boundaries. Measurements are planar, in degrees. The label columns
of two layers must have different names, except for the `by` columns, which are additional join keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeground.functions import outlines
from homeground.functions.geometry import EPSILON, make_geometry, zero_if_negligible
from homeground.operators.joins import join_aggregated, hint_shuffle_join
from homeground.operators.ranking import first_per_key
from homeground.operators.stacks import deduplicate_geometries
from homeground.operators.tiles import (
    DEFAULT_TILING,
    Tiling,
    get_label_columns,
    merge_per_tile,
    tile_layers,
)

_SAME_TILE_AND_SALT = "tile = other_tile AND _salt = _other_salt"
_BBOXES_INTERSECT = """box.west <= other_box.east AND other_box.west <= box.east
    AND box.south <= other_box.north AND other_box.south <= box.north"""


def find_contacts(
    layer: DataFrame, other: DataFrame, tiling: Tiling = DEFAULT_TILING
) -> DataFrame:
    """Return both layers' labels, `overlap_area` and `shared_length` for each pair that touches or overlaps."""
    return find_piece_contacts(*tile_layers(layer, other, tiling=tiling).pieces)


def find_neighbouring_geometry_groups(
    layer: DataFrame, key: str, tiling: Tiling = DEFAULT_TILING
) -> DataFrame:
    """Return one row per pair of geometry groups (`stack_a`, `stack_b`) that touch or overlap within a layer.

    A group with multiple rows is also paired with itself. Negligible measurements are returned as 0.
    """
    return find_geometry_group_contacts(
        deduplicate_geometries(layer.select(key, "geometry"), key).drop(key), tiling
    )


def find_geometry_group_contacts(
    geometry_groups: DataFrame, tiling: Tiling = DEFAULT_TILING
) -> DataFrame:
    """Find contacts between deduplicated geometries, skipping pairs that share a non-null `pile` (cluster ID)."""
    (pieces,) = tile_layers(geometry_groups, tiling=tiling).pieces
    left, right = (
        pieces.withColumnRenamed("stack", name) for name in ("stack_a", "stack_b")
    )
    conditions = [F.expr("stack_a < stack_b OR (stack_a = stack_b AND depth > 1)")]
    if "pile" in geometry_groups.columns:
        # Replicate each piece per other cluster in its tile, so the equi-join never generates intra-cluster pairs.
        right = right.withColumn("other_pile", F.coalesce("pile", F.lit(""))).drop(
            "pile"
        )
        tile_clusters = right.selectExpr("tile", "other_pile AS wanted").distinct()
        left = join_aggregated(hint_shuffle_join(left), tile_clusters, ["tile"]).filter(
            "wanted IS DISTINCT FROM pile"
        )
        conditions.append(F.expr("wanted = other_pile"))
    measures = (
        zero_if_negligible(name).alias(name)
        for name in ("shared_length", "overlap_area")
    )
    return find_piece_contacts(left, right.drop("depth"), *conditions).select(
        "stack_a", "stack_b", *measures
    )


def find_piece_contacts(
    pieces: DataFrame, other_pieces: DataFrame, *conditions: Column
) -> DataFrame:
    """Like `find_contacts`, for layers that have already been tiled together."""
    return (
        _join_by_tile_and_bbox(pieces, other_pieces, *conditions)
        .withColumn("contact", outlines.contact("outline", "other_outline"))
        .filter("contact.meets")
        .groupBy(*get_label_columns(pieces), *get_label_columns(other_pieces))
        .agg(
            F.sum("contact.area").alias("overlap_area"),
            F.sum("contact.length").alias("shared_length"),
        )
    )


def join_largest_overlap(
    layer: DataFrame,
    regions: DataFrame,
    key: str,
    region_key: str,
    tiling: Tiling = DEFAULT_TILING,
) -> DataFrame:
    """Join each geometry to the labels of the region it overlaps most, with `overlap_area` and a `candidates` count.

    Geometries that overlap no region are dropped. Overlaps within `EPSILON` of the largest are tied.
    Ties are broken by the lowest region key, so the result does not depend on summation order.
    """
    return join_largest_overlap_deduplicated(
        layer,
        deduplicate_geometries(regions, region_key).drop("stack"),
        key,
        region_key,
        tiling,
    )


def join_largest_overlap_deduplicated(
    layer: DataFrame,
    regions: DataFrame,
    key: str,
    region_key: str,
    tiling: Tiling = DEFAULT_TILING,
) -> DataFrame:
    """Like `join_largest_overlap`, for regions already deduplicated by geometry, with their row count in `depth`."""
    key_window, (pieces, region_pieces) = (
        Window.partitionBy(key),
        tile_layers(layer, regions, tiling=tiling).pieces,
    )
    overlaps = (
        _join_by_tile_and_bbox(pieces, region_pieces)
        .withColumn("shared", outlines.shared_area("outline", "other_outline"))
        .select(*get_label_columns(pieces), *get_label_columns(region_pieces), "shared")
        .repartition(key)
        .groupBy(*get_label_columns(pieces), *get_label_columns(region_pieces))
        .agg(F.sum("shared").alias("overlap_area"))
        .filter(F.col("overlap_area") > EPSILON)
        .withColumn("candidates", F.sum("depth").over(key_window).cast("int"))
        .withColumn(
            "_behind",
            F.col("overlap_area") < F.max("overlap_area").over(key_window) - EPSILON,
        )
    )
    return first_per_key(overlaps, [key], ["_behind", region_key]).drop(
        "_behind", "depth"
    )


def intersect_layers(
    layer: DataFrame, other: DataFrame, key: str, tiling: Tiling = DEFAULT_TILING
) -> DataFrame:
    """Return both layers' labels, `area`, `geometry` and the first geometry's `whole_area` per overlapping pair."""
    pieces, other_pieces = tile_layers(layer, other, tiling=tiling).pieces
    intersections = _assemble_intersections(
        _join_by_tile_and_bbox(pieces, other_pieces),
        [*get_label_columns(layer), *get_label_columns(other)],
    )
    return hint_shuffle_join(intersections).join(
        pieces.groupBy(key).agg(F.sum("area").alias("whole_area")), key
    )


def clip_union(
    mask: DataFrame,
    clip_layer: DataFrame,
    by: Sequence[str],
    tiling: Tiling = DEFAULT_TILING,
) -> DataFrame:
    """Union the mask's geometries per label and clip each result to the `clip_layer` geometry matched on `by`.

    Returns the mask's labels, `area`, `geometry` and the clip geometry's `whole_area`.
    """
    clip_pieces, mask_pieces = tile_layers(clip_layer, mask=mask, tiling=tiling).pieces
    clip_outlines = hint_shuffle_join(
        clip_pieces.withColumnRenamed("outline", "other_outline")
    )
    pairs = merge_per_tile(mask_pieces).join(clip_outlines, [*by, "tile"])
    clip_areas = clip_pieces.groupBy(*by).agg(F.sum("area").alias("whole_area"))
    return hint_shuffle_join(
        _assemble_intersections(pairs, get_label_columns(mask))
    ).join(clip_areas, list(by))


def erase(
    layer: DataFrame,
    mask: DataFrame,
    by: Sequence[str] = (),
    tiling: Tiling = DEFAULT_TILING,
) -> DataFrame:
    """Subtract the mask's geometries from the layer's geometries that have the same `by` values.

    Returns every row with `area_before`, the remaining `area` and `geometry`, and `met` (whether the
    mask touches or overlaps it). The first three are null for a null geometry. The mask is never
    unioned globally: each piece is joined only to mask pieces in its tile with an intersecting bounding box.
    """
    labels = get_label_columns(layer)
    pieces, mask_pieces = tile_layers(
        layer, mask=mask.select(*by, "geometry"), tiling=tiling
    ).pieces
    near_mask = F.size("others") > 0
    unchanged_piece = F.expr("struct(false AS meets, area, outline)")
    remainders = (
        _with_mask_nearby(pieces, mask_pieces, by)
        .withColumn(
            "rest", outlines.difference(F.when(near_mask, F.col("outline")), "others")
        )
        .withColumn("rest", F.when(near_mask, F.col("rest")).otherwise(unchanged_piece))
        .select(*labels, F.col("area").alias("area_before"), "rest.*")
    )
    default_area = F.when(F.col("geometry.srid").isNotNull(), 0.0)
    default_rows = layer.select(
        *labels,
        default_area.alias("area_before"),
        default_area.alias("area"),
        F.lit(False).alias("meets"),
    )
    return (
        remainders.unionByName(default_rows, allowMissingColumns=True)
        .transform(
            _assemble_pieces,
            labels,
            F.sum("area_before").alias("area_before"),
            F.bool_or("meets").alias("met"),
        )
        .withColumn("geometry", F.when(F.col("area").isNotNull(), F.col("geometry")))
    )


def compute_area_changes(
    old: DataFrame, new: DataFrame, key: str, tiling: Tiling = DEFAULT_TILING
) -> DataFrame:
    """Return `old_area`, `new_area`, `gained_area` and `lost_area` for each key with a geometry in both layers.

    Each piece is joined only to the other version of its own geometry, regardless of tile density.
    """
    old, new = (layer.select(key, "geometry").dropna() for layer in (old, new))
    old_pieces, new_pieces = tile_layers(old, new, tiling=tiling).pieces
    new_pieces = new_pieces.selectExpr(
        key, "tile", "area AS new_area", "outline AS new_outline"
    )
    totals = (
        old_pieces.join(new_pieces, [key, "tile"], "full")
        .withColumn("kept", outlines.contact("outline", "new_outline"))
        .groupBy(key)
        .agg(
            F.sum("area").alias("old_area"),
            F.sum("new_area").alias("new_area"),
            F.sum("kept.area").alias("kept"),
        )
    )
    return (
        old.select(key)
        .intersect(new.select(key))
        .join(totals, key, "left")
        .fillna(0.0)
        .selectExpr(
            key,
            "old_area",
            "new_area",
            "new_area - kept AS gained_area",
            "old_area - kept AS lost_area",
        )
    )


def _with_mask_nearby(
    pieces: DataFrame, mask_pieces: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Collect the mask outlines near each piece into `others`. Their total size is bounded by the tiling."""
    renamed_mask = mask_pieces.withColumnsRenamed(
        {name: f"other_{name}" for name in by}
    )
    return (
        _join_by_tile_and_bbox(
            pieces,
            renamed_mask,
            *(F.col(name) == F.col(f"other_{name}") for name in by),
            how="left",
        )
        .groupBy(*get_label_columns(pieces), "tile", "_salt")
        .agg(
            F.first("area").alias("area"),
            F.first("outline").alias("outline"),
            F.collect_list("other_outline").alias("others"),
        )
    )


def _join_by_tile_and_bbox(
    pieces: DataFrame, other_pieces: DataFrame, *conditions: Column, how: str = "inner"
) -> DataFrame:
    """Join pieces that share a tile and have intersecting bounding boxes.

    To handle skewed tiles, `pieces` is salted and `other_pieces` is replicated for each salt.
    """
    pieces = pieces.withColumn(
        "_salt", F.pmod(F.xxhash64(*get_label_columns(pieces)), "tile.salts")
    )
    other_pieces = other_pieces.drop("area").withColumnsRenamed(
        {name: f"other_{name}" for name in ("tile", "box", "outline")}
    )
    other_pieces = other_pieces.selectExpr(
        "*", "explode(sequence(0, other_tile.salts - 1)) AS _other_salt"
    )
    return pieces.join(
        hint_shuffle_join(other_pieces),
        [F.expr(f"{_SAME_TILE_AND_SALT} AND {_BBOXES_INTERSECT}"), *conditions],
        how,
    )


def _assemble_intersections(pairs: DataFrame, labels: Sequence[str]) -> DataFrame:
    intersections = pairs.select(
        *labels, outlines.intersection("outline", "other_outline").alias("shared")
    )
    return _assemble_pieces(intersections.select(*labels, "shared.*"), labels).filter(
        F.col("area") > EPSILON
    )


def _assemble_pieces(
    pieces: DataFrame, labels: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Reassemble processed pieces into geometries. Each group collects only the edges of its one output geometry."""
    return (
        pieces.groupBy(*labels)
        .agg(
            *aggregates,
            F.sum("area").alias("area"),
            F.flatten(F.collect_list("outline")).alias("outline"),
        )
        .withColumn("geometry", outlines.to_polygons("outline"))
        .withColumn("geometry", make_geometry("geometry"))
        .drop("outline")
    )
