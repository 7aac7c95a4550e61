"""Partition polygon layers into tiles of bounded geometric complexity.

A layer is a DataFrame with a `geometry` column; its other columns are its labels. Each geometry is
clipped into one piece per tile it intersects, so that spatial operations become equi-joins and
group-bys on the tile. Hot tiles are split recursively, using the same splits for every layer.
Tiles with heavily overlapping geometries, where splitting cannot reduce skew, are salted instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeground.functions import outlines
from homeground.functions.geometry import get_polygons, to_wgs84
from homeground.kernels.seams import MIN_TILE_SIZE
from homeground.operators.joins import materialize_lookup
from homeground.session import checkpoint

PIECE_COLUMNS = ("tile", "box", "area", "outline")
SPLIT_PER_SIDE = 4
MAX_GROWTH_BY_SPLITTING = 3


@dataclass(frozen=True)
class Tiling:
    """Spatial partitioning settings. They affect performance, not results.

    `size` is the side length of the largest tiles in grid units, a power of two; the default is about
    a quarter of a degree. A tile with more than `max_edges` edges is considered hot.
    """

    size: int = 1 << 38
    max_edges: int = 20_000

    def __post_init__(self) -> None:
        if self.size < MIN_TILE_SIZE or self.size.bit_count() != 1:
            raise ValueError(
                f"The tile size must be a power of two and at least {MIN_TILE_SIZE}"
            )


DEFAULT_TILING = Tiling()


class TiledLayers(NamedTuple):
    """Pieces per layer (labels and `PIECE_COLUMNS`), tile size per level, and split tiles per level except the last."""

    pieces: list[DataFrame]
    sizes: list[int]
    splits: list[DataFrame]


def get_label_columns(df: DataFrame) -> list[str]:
    """Return the columns that identify a geometry in a layer or its pieces."""
    return [name for name in df.columns if name not in ("geometry", *PIECE_COLUMNS)]


def cut_layer_into_tiles(
    layer: DataFrame, tiling: Tiling = DEFAULT_TILING
) -> DataFrame:
    """Clip a layer to the top-level tiles. The result can be persisted and passed to `tile_layers` in place of the layer."""
    if conflicting_columns := set(PIECE_COLUMNS).intersection(layer.columns):
        raise ValueError(
            f"Rename or drop these columns, which tiling needs for itself: {sorted(conflicting_columns)}"
        )
    return _materialize_pieces(
        layer,
        outlines.cut(
            outlines.from_polygons(get_polygons(to_wgs84("geometry"))), size=tiling.size
        ),
    )


def tile_layers(
    *layers: DataFrame, mask: DataFrame | None = None, tiling: Tiling = DEFAULT_TILING
) -> TiledLayers:
    """Clip the layers and the optional mask to a common set of tiles. The mask's pieces are returned last.

    A layer's labels identify a single geometry. For the mask, only the area covered per label
    matters, so its overlapping pieces may be pre-aggregated. `tile.salts` is the number of
    bounded-size salt buckets needed for the first layer's pieces.
    """
    inputs = [*layers, *([] if mask is None else [mask])]
    tagged = [df.withColumn("_layer", F.lit(index)) for index, df in enumerate(inputs)]
    if untiled := [df for df in tagged if "geometry" in df.columns]:
        tagged = [
            cut_layer_into_tiles(_union_by_name(untiled), tiling),
            *(df for df in tagged if "geometry" not in df.columns),
        ]
    pieces = _union_by_name(tagged)

    leaf_pieces = []
    splits = []
    sizes = [tiling.size]
    mask_predicate = f"_layer = {len(layers)}"
    while (
        hot_tiles := materialize_lookup(
            _find_hot_tiles(pieces, mask_predicate, tiling.max_edges)
        )
    ) is not None:
        pieces = pieces.join(hot_tiles, "tile", "left")
        if hot_tiles.filter("_split").isEmpty():
            break
        leaf_pieces.append(pieces.filter("_split IS NOT TRUE"))
        splits.append(hot_tiles.filter("_split").select("tile"))
        sizes.append(sizes[-1] // SPLIT_PER_SIDE)
        pieces = pieces.filter("_split").drop("_split", "_salts")
        if mask is not None:
            pieces = _union_by_name(
                [
                    pieces.filter(f"NOT {mask_predicate}"),
                    _preaggregate_mask_pieces(pieces.filter(mask_predicate)),
                ]
            )
        pieces = _materialize_pieces(
            pieces.drop("_mask_salts"), outlines.cut("outline", size=sizes[-1])
        )

    pieces = _union_by_name(map(_with_salts, [*leaf_pieces, pieces]))
    pieces_by_layer = [
        pieces.filter(f"_layer = {n}").select(*get_label_columns(df), *PIECE_COLUMNS)
        for n, df in enumerate(inputs)
    ]
    return TiledLayers(pieces_by_layer, sizes, splits)


def merge_per_tile(
    mask_pieces: DataFrame, then: Callable[[Column], Column] = lambda merged: merged
) -> DataFrame:
    """Union the pieces into one outline per tile and label. Tiling has already bounded the size of each group.

    An outline function passed as `then` runs in the same Python worker as the union, and its result replaces the outline.
    """
    grouped = mask_pieces.groupBy(*get_label_columns(mask_pieces), "tile").agg(
        F.collect_list("outline").alias("outline")
    )
    return grouped.withColumn("outline", then(outlines.union("outline")))


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _materialize_pieces(df: DataFrame, pieces: Column) -> DataFrame:
    label_columns = get_label_columns(df)
    return checkpoint(
        df.select(*label_columns, pieces.alias("_pieces")).select(
            *label_columns, F.inline("_pieces")
        )
    )


def _with_salts(pieces: DataFrame) -> DataFrame:
    salt_count = "coalesce(_salts, 1L)" if "_salts" in pieces.columns else "1L"
    return pieces.withColumn(
        "tile", F.col("tile").withField("salts", F.expr(salt_count))
    )


def _find_hot_tiles(
    pieces: DataFrame, mask_predicate: str, max_edges: int
) -> DataFrame:
    """Return the hot tiles with a `_split` flag and salt bucket counts for the first layer and the mask.

    Splitting only multiplies duplicate geometries and overlapping geometries that each span the
    tile, so tiles that are hot for those reasons are not split.
    """
    child_size = f"(tile.size DIV {SPLIT_PER_SIDE})"
    added_seam_edges = f"4 * ((box.east - box.west) / {child_size} + 1) * ((box.north - box.south) / {child_size} + 1)"
    approx_distinct_edges = "greatest(max(size(outline)), avg(size(outline)) * approx_count_distinct(box, 0.15))"
    should_split = f"mask_edges > {max_edges} OR (edges > {max_edges} AND growth <= {MAX_GROWTH_BY_SPLITTING})"
    return (
        pieces.groupBy("tile")
        .agg(
            F.expr(f"{approx_distinct_edges} AS edges"),
            F.expr("sum(if(_layer = 0, size(outline), 0)) AS first_edges"),
            F.expr(f"sum(if({mask_predicate}, size(outline), 0)) AS mask_edges"),
            F.expr(f"sum({added_seam_edges}) / sum(size(outline)) AS growth"),
        )
        .selectExpr(
            "tile",
            f"({should_split}) AND {child_size} >= {MIN_TILE_SIZE} AS _split",
            f"first_edges DIV {max_edges} + 1 AS _salts",
            f"mask_edges DIV {max_edges} + 1 AS _mask_salts",
        )
        .filter("_split OR _salts > 1")
    )


def _preaggregate_mask_pieces(mask_pieces: DataFrame) -> DataFrame:
    """Deduplicate mask pieces and union them per salt bucket to reduce overlap before splitting."""
    salt = F.expr("pmod(xxhash64(outline), _mask_salts)")
    return merge_per_tile(mask_pieces.distinct().withColumn("_mask_salts", salt))
