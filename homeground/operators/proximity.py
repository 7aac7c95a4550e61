"""Point-in-polygon and nearest-region searches, implemented as joins on the edges of tiled layers."""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeground.functions.geometry import EPSILON
from homeground.kernels.batches import MAX_DEGREES, UNITS_PER_DEGREE
from homeground.kernels.seams import TILE_ORIGIN
from homeground.operators.joins import (
    MAX_ROWS_PER_KEY,
    hot_keys,
    hint_shuffle_join,
    estimate_num_partitions,
)
from homeground.operators.overlay import find_piece_contacts
from homeground.operators.ranking import first_per_key
from homeground.operators.stacks import deduplicate_geometries
from homeground.operators.tiles import (
    DEFAULT_TILING,
    TiledLayers,
    Tiling,
    get_label_columns,
    tile_layers,
)
from homeground.session import checkpoint, run_concurrently

BANDS_PER_TILE = 32
# Columns that uniquely identify a band of a tile. Band numbers continue across vertically adjacent tiles.
_BAND_KEYS = ("_tile_middle", "_band")
# Distance tolerance, in grid units.
TOLERANCE_GRID_UNITS = round(EPSILON * UNITS_PER_DEGREE)
# The hierarchical search grid starts with 70-degree cells, and each level divides the side length by 16.
COARSEST_CELL_BITS, CELL_BITS_PER_LEVEL = 46, 4


def _distance_to_edge_sql(x: str, y: str, edge: str) -> str:
    """Return SQL for the distance from a point to an edge, in grid units."""
    px = f"double({x} - {edge}.x1)"
    py = f"double({y} - {edge}.y1)"
    dx = f"double({edge}.x2 - {edge}.x1)"
    dy = f"double({edge}.y2 - {edge}.y1)"
    projection = f"greatest(0, least(1, ({px} * {dx} + {py} * {dy}) / ({dx} * {dx} + {dy} * {dy})))"
    return (
        f"sqrt(pow({px} - {projection} * {dx}, 2) + pow({py} - {projection} * {dy}, 2))"
    )


def locate(
    points: DataFrame,
    layer: DataFrame,
    lon: str,
    lat: str,
    tiling: Tiling = DEFAULT_TILING,
    max_points: int = MAX_ROWS_PER_KEY,
) -> DataFrame:
    """Left-join points to the labels of the geometries that contain them, within tolerance.

    Uses ray casting over horizontal bands of each tile. A point is tested only against a geometry's
    edges in its band, and is inside if an odd number of them cross to its left. The result may contain
    duplicate point-geometry matches and extra rows with null labels, so aggregate it per point.

    Bands with more than about `max_points` points are salted, and points without coordinates bypass the join.
    The join uses one partition per `max_points` points and edges, which keeps the sort size per task bounded.
    Points and edges are each shuffled once, and columns derived from their coordinates are computed afterwards.
    """
    jobs = partial(tile_layers, layer, tiling=tiling), partial(checkpoint, points)
    tiled, points = run_concurrently(layer.sparkSession, *jobs)
    in_bounds = (F.abs(lon) <= MAX_DEGREES) & (F.abs(lat) <= MAX_DEGREES)
    grid_coords = {
        "_x": F.col(lon) * UNITS_PER_DEGREE,
        "_y": F.col(lat) * UNITS_PER_DEGREE,
    }
    query_points = _with_tile_and_band(
        points.filter(in_bounds).withColumns(grid_coords), tiled
    ).select(*points.columns, *_BAND_KEYS)
    (pieces,) = tiled.pieces
    hot_bands, point_count, (edge_count,) = run_concurrently(
        layer.sparkSession,
        partial(hot_keys, query_points, _BAND_KEYS, max_points, parts="_salts"),
        points.count,
        pieces.selectExpr("coalesce(sum(size(outline)), 0)").first,
    )
    num_partitions = estimate_num_partitions(
        layer.sparkSession, point_count + edge_count, max_points
    )
    query_points, edges, join_keys = _copartition_with_salt(
        query_points,
        _edges_by_band(pieces),
        hot_bands,
        F.xxhash64(*points.columns),
        num_partitions,
    )
    query_points, bands = query_points.withColumns(grid_coords), _collect_band_edges(
        edges, [*join_keys, *get_label_columns(layer)]
    )
    crosses_ray = "e.bottom <= _y AND _y < e.top AND e.x1 + (_y - e.y1) * e.slope < _x"
    in_edge_bbox = f"e.bottom - {TOLERANCE_GRID_UNITS} <= _y AND _y <= e.top + {TOLERANCE_GRID_UNITS} AND e.west <= _x AND _x <= e.east"
    contains_point = f"""
        _shape.west <= _x AND _x <= _shape.east
        AND (size(filter(_shape.edges, e -> {crosses_ray})) % 2 = 1
             OR exists(_shape.edges, e -> {in_edge_bbox} AND {_distance_to_edge_sql("_x", "_y", "e")} <= {TOLERANCE_GRID_UNITS}))"""
    pairs = query_points.join(
        hint_shuffle_join(bands),
        [
            *(query_points[key] == bands[key] for key in join_keys),
            F.expr(contains_point),
        ],
        "left",
    )
    located = pairs.select(*points.columns, *get_label_columns(layer))
    return located.unionByName(
        points.filter(~in_bounds.eqNullSafe(True)), allowMissingColumns=True
    )


def _copartition_with_salt(
    points: DataFrame,
    edges: DataFrame,
    hot_bands: DataFrame | None,
    row_hash: Column,
    num_partitions: int,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Co-partition the points and edges, and return both with the partition keys.

    In hot bands, points are salted and edges are replicated for each salt.
    """
    keys = list(_BAND_KEYS)
    if hot_bands is not None:
        num_salts = F.coalesce("_salts", F.lit(1))
        points = points.join(hot_bands, keys, "left").withColumn(
            "_salt", F.pmod(row_hash, num_salts)
        )
        edges = edges.join(hot_bands, keys, "left").withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        keys.append("_salt")
    return (
        points.repartition(num_partitions, *keys),
        edges.repartition(num_partitions, *keys),
        keys,
    )


def _with_tile_and_band(points: DataFrame, tiled: TiledLayers) -> DataFrame:
    """Add band keys by indexing each point on the finest grid, then descending through split tiles to its leaf tile."""
    finest_size = tiled.sizes[-1]
    tile_x, band = (
        f"floor({index_col} / (_size DIV {finest_size}))"
        for index_col in ("_column", "_band")
    )
    tile = F.expr(
        f"struct(bigint(_size) AS size, {tile_x} AS x, floor({band} / {BANDS_PER_TILE}) AS y)"
    )
    points = points.withColumns(
        {
            "_size": F.lit(tiled.sizes[0]),
            "_column": _explode_cells_within_tolerance("_x", "_x", str(finest_size)),
        }
    )
    points = points.withColumn(
        "_band",
        _explode_cells_within_tolerance(
            "_y", "_y", f"{finest_size} / {BANDS_PER_TILE}"
        ),
    )
    for split_tiles, child_size in zip(tiled.splits, tiled.sizes[1:]):
        points = points.join(
            split_tiles.toDF("_split"), tile == F.col("_split"), "left"
        )
        points = points.withColumn(
            "_size", F.expr(f"if(_split IS NULL, _size, {child_size})")
        ).drop("_split")
    return points.withColumns(
        {"_tile_middle": _tile_centre_x(tile), "_band": F.expr(band)}
    )


def _tile_centre_x(tile: Column) -> Column:
    """Return the x coordinate of a tile's centre relative to the tile origin. Tiles of different sizes never share it."""
    return tile["x"] * tile["size"] + F.shiftright(tile["size"], 1)


def _explode_cells_within_tolerance(low: str, high: str, cell_size: str) -> Column:
    """Explode an interval into the indices of the grid cells it intersects, within tolerance."""
    start = f"({low} - {TILE_ORIGIN + TOLERANCE_GRID_UNITS})"
    end = f"({high} - {TILE_ORIGIN - TOLERANCE_GRID_UNITS})"
    return F.expr(
        f"explode_outer(sequence(floor({start} / ({cell_size})), floor({end} / ({cell_size}))))"
    )


def _edges_by_band(pieces: DataFrame) -> DataFrame:
    """Return each edge's labels and endpoints, once for every band it intersects in its own tile."""
    band = _explode_cells_within_tolerance(
        "double(least(y1, y2))",
        "double(greatest(y1, y2))",
        f"tile.size / {BANDS_PER_TILE}",
    )
    return (
        pieces.select(*get_label_columns(pieces), "tile", F.inline("outline"))
        .withColumns({"_tile_middle": _tile_centre_x(F.col("tile")), "_band": band})
        .filter(f"floor(_band / {BANDS_PER_TILE}) = tile.y")
        .drop("tile")
    )


def _collect_band_edges(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Group by `keys` and collect each geometry's edges in a band into a `_shape` struct."""
    edge_sql = f"""struct(
        x1, y1, x2, y2, try_divide(x2 - x1, y2 - y1) AS slope,
        double(least(y1, y2)) AS bottom, double(greatest(y1, y2)) AS top,
        double(least(x1, x2) - {TOLERANCE_GRID_UNITS}) AS west, double(greatest(x1, x2) + {TOLERANCE_GRID_UNITS}) AS east)"""
    return (
        edges.withColumn("e", F.expr(edge_sql))
        .groupBy(*keys)
        .agg(
            F.collect_list("e").alias("edges"),
            F.min("e.west").alias("west"),
            F.max("e.east").alias("east"),
        )
        .select(*keys, F.struct("edges", "west", "east").alias("_shape"))
    )


def find_nearest_disjoint_region(
    layer: DataFrame,
    regions: DataFrame,
    key: str,
    region_key: str,
    tiling: Tiling = DEFAULT_TILING,
) -> DataFrame:
    """Find the nearest region for each geometry that has non-zero area and overlaps no region.

    Returns both keys and the `distance`. The search radius is unbounded. Distances within `EPSILON`
    of the minimum are tied, and ties are broken by the lowest region key.
    """
    regions = deduplicate_geometries(regions, region_key).select(region_key, "geometry")
    tiled = tile_layers(layer.select(key, "geometry"), regions, tiling=tiling)
    pieces, region_pieces = tiled.pieces
    contacts = checkpoint(find_piece_contacts(pieces, region_pieces))
    non_overlapping_keys = checkpoint(
        pieces.groupBy(key)
        .agg(F.sum("area").alias("area"))
        .filter(F.col("area") > EPSILON)
        .join(contacts.filter(F.col("overlap_area") > EPSILON), key, "left_anti")
        .select(key)
    )
    touching = contacts.join(non_overlapping_keys, key, "left_semi").select(
        key, region_key, F.lit(0.0).alias("gap")
    )
    edge_distances = _distances_to_candidate_edges(
        pieces.join(non_overlapping_keys, key, "left_semi"),
        region_pieces,
        key,
        tiled.sizes[-1],
    )
    nearest_regions = (
        touching.unionByName(edge_distances)
        .groupBy(key, region_key)
        .agg(F.min("gap").alias("gap"))
        .withColumn("distance", F.min("gap").over(Window.partitionBy(key)))
        .filter(F.col("gap") <= F.col("distance") + EPSILON)
    )
    return first_per_key(nearest_regions, [key], [region_key]).drop("gap")


def _distances_to_candidate_edges(
    pieces: DataFrame, region_pieces: DataFrame, key: str, min_tile_size: int
) -> DataFrame:
    """Compute the distances from each geometry to a candidate set of region edges that includes the nearest ones.

    Uses branch and bound over progressively finer cells, each summarised by a bounding box and one sample edge.
    At each level, cells whose bounding box is farther away than the nearest sample edge are pruned.
    """
    levels = [COARSEST_CELL_BITS]
    while 1 << levels[-1] > min_tile_size:
        levels.append(levels[-1] - CELL_BITS_PER_LEVEL)

    state_cols = [key, "tile", "box", "own", "bound"]
    candidates = pieces.withColumns(
        {"own": F.col("outline")[0], "bound": F.lit(math.inf)}
    )
    candidates = candidates.select(
        *state_cols, F.explode(_coarsest_cells(region_pieces)).alias("cell")
    )
    for parent_bits, bits in pairwise([levels[0], *levels]):
        children = candidates.join(
            _summarize_cells(region_pieces, parent_bits, bits), "cell"
        )
        candidates = _prune_by_distance_bound(children, key).selectExpr(
            *state_cols, "child AS cell"
        )

    point_edge_pairs = [
        ("own.x1", "own.y1", "e"),
        ("e.x1", "e.y1", "own"),
        ("e.x2", "e.y2", "own"),
    ]
    distance = (
        F.least(*(F.expr(_distance_to_edge_sql(*pair)) for pair in point_edge_pairs))
        / UNITS_PER_DEGREE
    )
    edges = candidates.join(
        hint_shuffle_join(_edges_by_cell(region_pieces, levels[-1])), "cell"
    )
    return (
        _prune_by_distance_bound(edges, key)
        .join(hint_shuffle_join(pieces.select(key, "tile", "outline")), [key, "tile"])
        .withColumn("own", F.explode("outline"))
        .select(key, *get_label_columns(region_pieces), distance.alias("gap"))
    )


def _grid_cell(bits: int) -> Column:
    """Return the cell of side length 2^bits that contains a piece's lower-left corner."""
    return F.expr(f"array(shiftright(box.west, {bits}), shiftright(box.south, {bits}))")


def _coarsest_cells(pieces: DataFrame) -> Column:
    """Return the occupied top-level cells as a literal.

    Collecting them is safe because coordinates are bounded, and 24 cells cover the globe.
    """
    cells = pieces.select(_grid_cell(COARSEST_CELL_BITS)).distinct().collect()
    return F.lit([cell for (cell,) in cells]).cast("array<array<bigint>>")


def _summarize_cells(pieces: DataFrame, parent_bits: int, bits: int) -> DataFrame:
    return pieces.groupBy(
        _grid_cell(parent_bits).alias("cell"), _grid_cell(bits).alias("child")
    ).agg(
        *(F.min(f"box.{side}").alias(side) for side in ("west", "south")),
        *(F.max(f"box.{side}").alias(side) for side in ("east", "north")),
        F.min(F.col("outline")[0]).alias("e"),
    )


def _edges_by_cell(pieces: DataFrame, bits: int) -> DataFrame:
    return pieces.select(
        *get_label_columns(pieces),
        _grid_cell(bits).alias("cell"),
        F.explode("outline").alias("e"),
    ).selectExpr(
        "*",
        "least(e.x1, e.x2) AS west",
        "least(e.y1, e.y2) AS south",
        "greatest(e.x1, e.x2) AS east",
        "greatest(e.y1, e.y2) AS north",
    )


def _prune_by_distance_bound(candidates: DataFrame, key: str) -> DataFrame:
    """Tighten each geometry's distance `bound` using its nearest candidate edge, and drop bounding boxes beyond it."""
    axis_distances = "greatest(0, west - box.east, box.west - east), greatest(0, south - box.north, box.south - north)"
    within_bound = f"hypot({axis_distances}) <= bound + {2 * TOLERANCE_GRID_UNITS}"
    upper_bound = F.min(F.expr("hypot(own.x1 - e.x1, own.y1 - e.y1)")).over(
        Window.partitionBy(key)
    )
    return (
        candidates.filter(within_bound)
        .withColumn("bound", upper_bound)
        .filter(within_bound)
    )
