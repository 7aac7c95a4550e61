"""Test the spatial operators on hand-built geometries, using small tiles and a low edge limit to force splits."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from homeground.functions.geometry import make_geometry
from homeground.functions.wkb import from_wkb
from homeground.operators import dissolve, overlay, stacks
from homeground.operators.borders import thin_shared_borders
from homeground.operators.coverage import estimate_coverage
from homeground.operators.dissolve import DissolvedLayer, group_touching_geometries
from homeground.operators.neighbourhoods import Neighbourhoods
from homeground.operators.proximity import locate, find_nearest_disjoint_region
from homeground.operators.tiles import Tiling, tile_layers
from tests import brute_force as brute
from tests.brute_force import box, ring
from tests.support import (
    collect_by_key,
    close,
    create_df,
    layer,
    polygons,
    collect_rows,
)

LOW_EDGE_LIMIT_TILING = Tiling(size=1 << 42, max_edges=60)

EDGE_CASE_SHAPES = {
    "holed": [[box(0, 0, 10, 10), box(3, 3, 7, 7)]],
    "bow tie": [[ring((12, 0), (14, 2), (14, 0), (12, 2))]],
    "open": [[box(10, 10, 12, 12)[:-1]]],
    "spiked": [[ring((20, 0), (22, 0), (22, 2), (30, 2), (22, 2), (20, 2))]],
    "islands": [[box(-179.9, 50, -179.5, 51)], [box(179.5, 50, 179.9, 51)]],
    "empty": [],
    "missing": None,
}


def generate_clustered_triangles(count, seed=3):
    """Generate small, often overlapping triangles clustered near the origin."""
    rng = random.Random(seed)
    centres = ((rng.uniform(-0.2, 3.5), rng.uniform(-0.2, 3.5)) for _ in range(count))
    triangles = (
        [(x + rng.uniform(-0.3, 0.3), y + rng.uniform(-0.3, 0.3)) for _ in range(3)]
        for x, y in centres
    )
    return {
        f"pond {n:03}": [[ring(*[(round(x, 6), round(y, 6)) for x, y in vertices])]]
        for n, vertices in enumerate(triangles)
    }


def test_tiling_splits_dense_tiles_and_merges_overlapping_masks(spark):
    near_duplicates = {
        f"copy {n}": [[box(5 + n % 7 / 1e3, 5, 6, 6 + n % 11 / 1e3)]]
        for n in range(400)
    }
    mask_df = layer(
        spark, "name", generate_clustered_triangles(150) | near_duplicates
    ).drop("name")
    (tiled_df, tiled_mask_df), tile_sizes, _ = tile_layers(
        layer(spark, "id", EDGE_CASE_SHAPES), mask=mask_df, tiling=LOW_EDGE_LIMIT_TILING
    )
    edge_counts_df = tiled_mask_df.groupBy("tile").agg(
        F.sum(F.size("outline")).alias("edges")
    )
    assert (
        len(tile_sizes) > 1
        and edge_counts_df.agg(F.max("edges")).first()[0]
        <= LOW_EDGE_LIMIT_TILING.max_edges
    )
    areas = dict(tiled_df.groupBy("id").sum("area").collect())
    assert areas == pytest.approx(
        {key: brute.area(shape) for key, shape in EDGE_CASE_SHAPES.items() if shape}
    )


@pytest.mark.parametrize(
    ("side", "shift"), [(0.01, 0), (4, 0.001)], ids=["copies", "near copies"]
)
def test_tiling_avoids_row_explosion_for_overlapping_geometries(spark, side, shift):
    overlapping_df = layer(
        spark,
        "id",
        {
            str(n): [[box(0.1 + n * shift, 0.1, 0.1 + side, 0.1 + side)]]
            for n in range(200)
        },
    )
    (tiled_df,), tile_sizes, _ = tile_layers(
        overlapping_df, tiling=LOW_EDGE_LIMIT_TILING
    )
    assert (tiled_df.count(), len(tile_sizes)) == (200, 1)


def test_skewed_tile_is_salted_without_duplicating_matches(spark, many_tasks):
    skewed_df = layer(
        spark, "id", {str(n): [[box(0.1 + n / 1e4, 0.1, 4, 4)]] for n in range(200)}
    )
    lake_df = layer(spark, "other", {"lake": [[box(1, 1, 2, 3)]]})
    (tiled_df, _), _, _ = tile_layers(skewed_df, lake_df, tiling=LOW_EDGE_LIMIT_TILING)
    assert tiled_df.select("tile.salts").distinct().collect() == [
        (200 * 4 // LOW_EDGE_LIMIT_TILING.max_edges + 1,)
    ]
    assert [
        row.overlap_area
        for row in overlay.find_contacts(
            skewed_df, lake_df, LOW_EDGE_LIMIT_TILING
        ).collect()
    ] == [2] * 200
    erased = overlay.erase(skewed_df, lake_df, tiling=LOW_EDGE_LIMIT_TILING).collect()
    assert [row.area_before - row.area for row in erased] == pytest.approx([2] * 200)


def test_tiling_rejects_reserved_column_names(spark):
    with pytest.raises(ValueError, match="area"):
        tile_layers(layer(spark, "area", EDGE_CASE_SHAPES))


def test_erase_result_is_independent_of_tiling(spark):
    water = generate_clustered_triangles(150) | {
        "river": [[box(8, -1, 9, 11)]],
        "sea": [[box(11, -1, 15, 3)]],
        "far": [[box(25, 1, 26, 3)]],
    }
    shapes_df = layer(spark, "id", EDGE_CASE_SHAPES)
    mask_df = layer(spark, "name", water | {"none": None})
    fine, coarse = (
        collect_by_key(overlay.erase(shapes_df, mask_df, tiling=tiling), "id")
        for tiling in (LOW_EDGE_LIMIT_TILING, Tiling(1 << 46))
    )
    assert {key for key, row in fine.items() if row["met"]} == {"holed", "bow tie"}
    assert (
        fine["missing"]["area"] is fine["missing"]["geometry"] is None
        and polygons(fine["bow tie"]) == []
    )
    for key in EDGE_CASE_SHAPES.keys() - {"missing"}:
        shape = polygons(fine[key])
        assert brute.is_valid(shape) and close(fine[key]["area"], brute.area(shape))
        assert (
            brute.compute_mismatch_area(
                shape, [EDGE_CASE_SHAPES[key], *water.values()], {0}.__eq__
            )
            < 1e-10
        )
        assert sorted(map(len, brute.get_rings(shape))) == sorted(
            map(len, brute.get_rings(polygons(coarse[key])))
        )


def test_contacts_include_touches_but_exclude_bbox_hole_and_spike_matches(spark):
    other_shapes = {
        "in the hole": [[box(4, 4, 6, 6)]],
        "enclave": [[box(3, 3, 7, 7)]],
        "beside": [[box(10, 2, 11, 5)]],
        "at a corner": [[box(-1, -1, 0, 0)]],
        "over": [[box(0, 0, 5, 5)]],
        "on the spike": [[box(25, 1, 26, 3)]],
        "in the notch": [[box(12.9, 0, 13.1, 0.5)]],
    }
    result_df = overlay.find_contacts(
        layer(spark, "id", EDGE_CASE_SHAPES),
        layer(spark, "other", other_shapes),
        LOW_EDGE_LIMIT_TILING,
    )
    assert {
        key: (row["overlap_area"], row["shared_length"])
        for key, row in collect_by_key(result_df, "other").items()
    } == {
        "enclave": (0, pytest.approx(16)),
        "beside": (0, pytest.approx(3)),
        "at a corner": (0, 0),
        "over": pytest.approx((21, 10)),
    }


def test_intersection_rounding_error_is_bounded_by_grid_unit_times_perimeter(spark):
    sliver = [
        [
            ring(
                (-101.65625, 29.40625),
                (-101.59375, 29.5),
                (-101.62451171875, 29.45361328125),
            )
        ]
    ]
    west = [[box(-102.3125, 29.3125, -101.625, 29.875)]]
    result_df = overlay.intersect_layers(
        layer(spark, "id", {"sliver": sliver}),
        layer(spark, "other", {"west": west}),
        "id",
    )
    expected = brute.shared_area(sliver, west), brute.area(sliver)
    (actual,) = result_df.select("area", "whole_area").collect()
    assert tuple(actual) == pytest.approx(
        expected, rel=0, abs=1e-12 * brute.perimeter(sliver)
    )


def test_largest_overlap_breaks_ties_by_lowest_key(spark):
    places = {
        "even": [[box(3, 0, 5, 1)]],
        "mostly b": [[box(3.9, 1, 5, 2)]],
        "touching": [[box(0, 4, 8, 5)]],
        "none": None,
    }
    metros_df = layer(
        spark,
        "metro",
        {"b": [[box(4, 0, 8, 4)]], "a": [[box(0, 0, 4, 4)[::-1]]], "empty": []},
    )
    result_df = overlay.join_largest_overlap(
        layer(spark, "id", places), metros_df, "id", "metro", LOW_EDGE_LIMIT_TILING
    )
    assert sorted(result_df.select("id", "metro", "candidates").collect()) == [
        ("even", "a", 2),
        ("mostly b", "b", 2),
    ]


def test_largest_overlap_counts_duplicate_regions_and_selects_lowest_key(spark):
    metros_df = layer(
        spark,
        "metro",
        dict.fromkeys("dcb", [[box(0, 0, 1, 1)]]) | {"a": [[box(1, 0, 2, 1)]]},
    )
    result_df = overlay.join_largest_overlap(
        layer(spark, "id", {"x": [[box(0, 0, 1.1, 1)]]}),
        metros_df,
        "id",
        "metro",
        LOW_EDGE_LIMIT_TILING,
    )
    assert result_df.select("id", "metro", "candidates").collect() == [("x", "b", 4)]


def test_duplicate_geometries_are_overlaid_once_and_expand_to_all_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(stacks, "MEMBERS_PER_SALT", 7)
    square, line = box(0, 0, 1, 1), box(5, 5, 6, 5)
    duplicates = {f"copy {n:02}": [[square]] for n in range(40)}
    # "regrouped" has the same vertices as the square, but split into zero-area rings.
    degenerate_shapes = {
        "regrouped": [[square[:2], square[2:4], square[4:]]],
        "line": [[line]],
        "same line": [[line]],
    }
    shapes_df = layer(
        spark,
        "id",
        duplicates
        | degenerate_shapes
        | {"beside": [[box(1, 0, 2, 1)]], "none": None, "neither": None},
    )
    group_pairs_df = overlay.find_neighbouring_geometry_groups(
        shapes_df, "id", LOW_EDGE_LIMIT_TILING
    )
    assert group_pairs_df.count() == 2
    expected = [("beside", key, 1, 0) for key in duplicates] + [
        (*pair, 4, 1) for pair in combinations(duplicates, 2)
    ]
    assert (
        sorted(
            stacks.expand_member_pairs(
                group_pairs_df, stacks.with_geometry_group(shapes_df), "id", ("a", "b")
            ).collect()
        )
        == expected
    )


def test_dissolve_merges_polygons_and_holes_across_tiles(spark):
    shapes = generate_clustered_triangles(120, seed=4) | {
        "west": [
            [
                ring(
                    (10, 0),
                    (20, 0),
                    (20, 1),
                    (11, 1),
                    (11, 9),
                    (20, 9),
                    (20, 10),
                    (10, 10),
                )
            ]
        ],
        "east": [[box(20, 0, 30, 10), ring((25, 0), (27, 2), (23, 2))]],
        "corner": [[box(30, 10, 31, 11)]],
        "island": [[box(12, 2, 13, 3)]],
        "missing": None,
    }
    dissolved = DissolvedLayer(
        layer(spark, "id", shapes), member="id", tiling=LOW_EDGE_LIMIT_TILING
    )
    shapes_by_id = dict(
        dissolved.shapes()
        .select("polygon_id", from_wkb("geometry")["polygons"])
        .collect()
    )
    union = [polygon for (polygon,) in shapes_by_id.values()]
    assert (
        brute.is_valid(union)
        and brute.compute_mismatch_area(union, list(shapes.values()), bool) < 1e-10
    )

    holes = collect_rows(dissolved.holes())
    members = collect_by_key(dissolved.members(), "id")
    assert (
        members["west"]["polygon_id"]
        == members["east"]["polygon_id"]
        != members["corner"]["polygon_id"]
    )
    assert set(members) == shapes.keys() - {"missing"}
    for key, row in collect_by_key(dissolved.polygons(), "polygon_id").items():
        assert close(row["area"], brute.area(shapes_by_id[key])) and close(
            row["perimeter"], brute.perimeter(shapes_by_id[key])
        )
        expected = sorted(brute.area([[hole]]) for hole in shapes_by_id[key][0][1:])
        assert sorted(
            hole["area"] for hole in holes if hole["polygon_id"] == key
        ) == pytest.approx(expected, abs=1e-10)
    assert [
        len(ring_points)
        for ring_points in shapes_by_id[members["west"]["polygon_id"]][0]
    ] == [8, 4, 5]


def test_dissolve_preserves_polygon_with_over_half_a_million_edges(spark, monkeypatch):
    segments_per_strip, num_strips = 4000, 130
    top_points_sql = f"transform(sequence({segments_per_strip}, 0), n -> array(id / 4 + n / {4 * segments_per_strip}, 0.01D + n % 2 / 1000))"
    ring_sql = f"array(array(id / 4, 0D), array((id + 1) / 4, 0D)) || {top_points_sql}"
    shape = make_geometry(F.expr(f"array(array({ring_sql}))"))
    dissolved = DissolvedLayer(spark.range(num_strips).select(shape.alias("geometry")))
    (((shell,),),) = (
        dissolved.shapes()
        .select(from_wkb("geometry")["polygons"])
        .toArrow()
        .column(0)
        .to_pylist()
    )
    assert (
        len(shell) - 1
        == len(set(map(tuple, shell)))
        == segments_per_strip * num_strips + num_strips + 2
    )
    assert brute.signed_area(shell) == pytest.approx(num_strips / 4 * 0.0105)
    assert sum(end[0] > start[0] for start, end in pairwise(shell)) == num_strips

    monkeypatch.setattr(dissolve, "MAX_VALUE_BYTES", 1 << 20)
    with pytest.raises(ValueError, match="exceeds the size"):
        dissolved.shapes()


def test_near_duplicates_are_grouped_without_pairwise_links(spark):
    near_duplicates = {
        f"{n:03}": [[box(n / 1e4, 0, 1, 1 + n / 1e4)]] for n in range(150)
    }
    neighbourhoods = Neighbourhoods.of(
        layer(spark, "id", near_duplicates | {"beside": [[box(1, 0, 2, 1)]]}),
        "id",
        Tiling(1 << 42),
    )
    assert [
        count for _, count in neighbourhoods.piles.groupBy("pile").count().collect()
    ] == [150]
    assert neighbourhoods.links.count() == 150


def test_skewed_and_null_points_are_distributed_across_partitions(
    spark, many_tasks, settings
):
    settings({"spark.sql.adaptive.skewJoin.enabled": "false"})
    coordinate_sql = "element_at(array(0.5D, NULL, id / 1000), int(id % 3) + 1)"
    points_df = spark.range(9000, numPartitions=8).selectExpr(
        "id AS point", f"{coordinate_sql} AS x", f"{coordinate_sql} AS y"
    )
    located_df = locate(
        points_df,
        layer(spark, "id", {"a": [[box(0, 0, 4, 4)]]}),
        "x",
        "y",
        Tiling(1 << 42),
        max_points=100,
    )
    result = collect_by_key(
        located_df.withColumn("task", F.spark_partition_id()), "point"
    )
    assert all(
        result[n]["id"] == ["a", None, "a" if n <= 4000 else None][n % 3]
        for n in range(9000)
    )
    assert max(Counter(row["task"] for row in result.values()).values()) < 1500


def test_estimate_coverage_handles_edge_case_geometries(spark):
    thin_l_shape = [
        [ring((40, 0), (50, 0), (50, 0.001), (40.001, 0.001), (40.001, 10), (40, 10))]
    ]
    water_bboxes = [
        (0, 0, 5, 10),
        (0, 0, 5, 5),
        (23, 1, 29, 3),
        (179, 49, 180, 52),
        (41, -1, 51, 1),
        (9, 12, 13, 13),
    ]
    mask_df = layer(
        spark,
        "name",
        {str(n): [[box(*bbox)]] for n, bbox in enumerate(water_bboxes * 2)},
    )
    shares = dict(
        estimate_coverage(
            layer(spark, "id", EDGE_CASE_SHAPES | {"mast": thin_l_shape}), mask_df
        ).collect()
    )
    assert [shares.pop(key) for key in ("bow tie", "open", "spiked")] == [0, 0, 0]
    assert shares == pytest.approx(
        {"holed": 0.5, "islands": 0.5, "mast": 0.45}, abs=0.01
    )


def test_touching_geometries_are_grouped_into_connected_components(spark):
    disjoint_shapes = {
        "lake": [[box(10, 0, 20, 10), box(12, 2, 18, 8)]],
        "on the island": [[box(14, 4, 15, 5)]],
    }
    shapes = (
        generate_clustered_triangles(80)
        | disjoint_shapes
        | {"corner": [[box(20, 10, 21, 11)]]}
    )
    duplicates = {f"z copy {n}": [[box(19, 1, 22, 2)]] for n in range(300)}
    edges = [
        (a, b)
        for a in shapes
        for b in shapes
        if brute.distance(shapes[a], shapes[b]) == 0
    ]
    expected = brute.find_connected_components(
        [*shapes, "missing"], edges
    ) | dict.fromkeys(duplicates, "corner")
    result_df = group_touching_geometries(
        layer(spark, "id", shapes | duplicates | {"missing": None}),
        "id",
        "group",
        LOW_EDGE_LIMIT_TILING,
    )
    assert dict(result_df.collect()) == expected


def test_locate_includes_boundaries_but_excludes_holes_and_spikes(spark):
    rng = random.Random(5)
    shapes = EDGE_CASE_SHAPES | generate_clustered_triangles(100)
    expected = {
        (5, 5): set(),
        (7, 5): {"holed"},
        (10, 10): {"holed", "open"},
        (10 + 5e-10, 5): {"holed"},
        (10 + 2e-9, 5): set(),
        (25, 2): set(),
        (13, 1): {"bow tie"},
        (0, 50.5): set(),
        (-179.7, 50.5): {"islands"},
        (1e30, 5): set(),
        (None, 5): set(),
    }
    for point in ((rng.uniform(-1, 4), rng.uniform(-1, 4)) for _ in range(400)):
        expected[point] = {
            key
            for key, shape in shapes.items()
            if brute.contains_point(brute.get_edges(shape), point)
        }
    actual = {}
    for row in locate(
        create_df(spark, list(expected), "x double, y double"),
        layer(spark, "id", shapes),
        "x",
        "y",
        LOW_EDGE_LIMIT_TILING,
    ).collect():
        actual.setdefault((row.x, row.y), set()).update({row.id} - {None})
    assert actual == expected


def test_nearest_region_has_no_distance_limit_and_breaks_ties_by_lowest_key(spark):
    regions = generate_clustered_triangles(60) | {
        "a": [[box(20, 0, 22, 2)]],
        "b": [[box(26, 0, 28, 2)]],
        "ring": [[box(40, 0, 50, 10), box(42, 2, 48, 8)]],
    }
    outside_shapes = {
        "between": [[box(23, 0, 25, 1)]],
        "touching": [[box(28, 2, 29, 3)]],
        "in the hole": [[box(44, 3, 45, 4)]],
        "remote": EDGE_CASE_SHAPES["islands"],
        "by the ponds": [[ring((-3, 1), (-1, 2), (-3, 3))]],
    }
    shapes_df = layer(
        spark, "id", outside_shapes | {"inside": [[box(21, 1, 23, 3)]], "empty": []}
    )
    result = collect_by_key(
        find_nearest_disjoint_region(
            shapes_df,
            layer(spark, "region", regions),
            "id",
            "region",
            LOW_EDGE_LIMIT_TILING,
        ),
        "id",
    )
    expected = {
        key: min((brute.distance(shape, regions[name]), name) for name in regions)
        for key, shape in outside_shapes.items()
    }
    assert {
        key: (pytest.approx(row["distance"]), row["region"])
        for key, row in result.items()
    } == expected
    assert find_nearest_disjoint_region(
        shapes_df,
        layer(spark, "region", {"empty": []}),
        "id",
        "region",
        Tiling(1 << 46),
    ).isEmpty()


def test_shared_border_simplification_preserves_topology(spark):
    def make_wavy_border(x):
        return [
            (round(x + 0.05 * math.sin(n) + 0.2 * math.sin(n / 7), 6), n / 10)
            for n in range(41)
        ]

    def make_circle(x, y, radius):
        return ring(
            *[
                (
                    round(x + radius * math.cos(n / 3), 6),
                    round(y + radius * math.sin(n / 3), 6),
                )
                for n in range(18)
            ]
        )

    shapes = {
        "west": [
            [ring((-2, 4), (-2, 0), *make_wavy_border(0)), make_circle(-1, 2, 0.3)]
        ],
        "east": [
            [
                ring(
                    *make_wavy_border(0),
                    *make_wavy_border(2)[::-1],
                    make_wavy_border(2)[0],
                )
            ]
        ],
        "across a gap": [[ring(*make_wavy_border(2.01), (4, 4), (4, 0))]],
        "enclave": [
            [ring(*make_circle(-1, 2, 0.3)[5:0:-1], *make_circle(-1, 2, 0.3)[:5:-1])]
        ],
        "above": [[ring((10, 0), (11, 0.01), (12, 0), (11, 2))]],
        "sliver": [[ring((10, 0), (11, -0.01), (12, 0), (11, 0.01))]],
        "below": [
            [ring((10, 0), (11, -2), (12, 0), (11, -0.01))],
            [make_circle(20, 0, 0.01)],
        ],
    }
    result = {
        key: polygons(row)
        for key, row in collect_by_key(
            thin_shared_borders(layer(spark, "id", shapes), "id", 0.1), "id"
        ).items()
    }
    brute.assert_simplification_preserves_topology(result, shapes, 0.1)
    assert (
        len(brute.get_points(result["west"]))
        < len(brute.get_points(shapes["west"])) / 2
    )
