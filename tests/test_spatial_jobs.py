"""Test the spatial jobs against brute-force reference implementations."""

import json
from collections import Counter, defaultdict, deque
from itertools import combinations
from statistics import median

import pytest

from homeground.plans import (
    adjacency,
    boundaries,
    comparisons,
    indicators,
    maps,
    overlays,
    previews,
    quality,
)
from homeground.sinks.output import Output
from homeground.sources.stored import read_geoparquet
from tests import brute_force as brute
from tests.support import (
    assert_same_rows,
    collect_by_key,
    close,
    polygons,
    collect_rows,
)

TINY, TOLERANCE = 1e-9, 0.001


def only_first(covering):
    return covering == {0}


def assert_is_region(shape, input_shapes, predicate):
    assert brute.is_valid(shape)
    assert brute.compute_mismatch_area(shape, input_shapes, predicate) < 1e-11


def covers_point(edges, point):
    return (
        brute.contains_point(edges, point)
        or min(brute.distance_to_edge(point, *edge) for edge in edges) <= TINY
    )


def find_bbox_candidates(left, right):
    """Map each key in `left` to the keys in `right` whose bounding boxes intersect its bounding box."""
    right_bboxes = {key: brute.get_bbox(shape) for key, shape in right.items() if shape}
    left_bboxes = {key: shape and brute.get_bbox(shape) for key, shape in left.items()}
    return {
        key: [
            right_key
            for right_key in right_bboxes
            if bbox and brute.bboxes_intersect(bbox, right_bboxes[right_key])
        ]
        for key, bbox in left_bboxes.items()
    }


def find_intersecting_pairs(left, right):
    candidates = find_bbox_candidates(left, right).items()
    return [
        (a, b)
        for a, right_keys in candidates
        for b in right_keys
        if brute.distance(left[a], right[b]) < 1e-11
    ]


@pytest.fixture(scope="module")
def places(world):
    return {row["geoid"]: polygons(row) for row in world.rows("place_shapes")}


@pytest.fixture(scope="module")
def states(world):
    return {row["geoid"]: row["stusps"] for row in world.rows("place_shapes")}


@pytest.fixture(scope="module")
def metros(world):
    return {row["geoid"]: polygons(row) for row in world.rows("cbsa_shapes")}


@pytest.fixture(scope="module")
def water(world):
    """Return water rows for counties in `county_list`, with the state abbreviation added."""
    state_by_county = {row["geoid"]: row["stusps"] for row in world.rows("county_list")}
    rows = (
        row | {"state": state_by_county.get(row["statefp"] + row["countyfp"])}
        for row in world.rows("water_shapes")
    )
    return [row for row in rows if row["state"]]


@pytest.fixture(scope="module")
def with_water(places, states, water):
    """Map each place to its geometry, followed by same-state water geometries with intersecting bounding boxes."""
    candidates = find_bbox_candidates(places, dict(enumerate(map(polygons, water))))
    return {
        key: [
            places[key],
            *(
                polygons(water[n])
                for n in candidates[key]
                if water[n]["state"] == states[key]
            ),
        ]
        for key in places
    }


@pytest.fixture(scope="module")
def land_areas(with_water):
    return {
        key: brute.compute_overlay_area(shapes, only_first)
        for key, shapes in with_water.items()
    }


@pytest.fixture(scope="module")
def repaired(spark, world):
    return collect_by_key(boundaries.repair_shapes(spark, world.path), "place_2020_id")


@pytest.fixture(scope="module")
def regions(repaired):
    """Return the repaired place geometries, verified by `test_repair_preserves_even_odd_regions`."""
    return {key: brute.parse_wkt(row["wkt"]) for key, row in repaired.items()}


@pytest.fixture(scope="module")
def erased(spark, world):
    return collect_by_key(
        boundaries.erase_state_water(spark, world.path), "place_2020_id"
    )


@pytest.fixture(scope="module")
def neighbours(regions):
    measures = {"shared_length": brute.shared_length, "overlap_area": brute.shared_area}
    return [
        {"place_a": a, "place_b": b}
        | {
            name: size if (size := measure(regions[a], regions[b])) > TINY else 0.0
            for name, measure in measures.items()
        }
        for a, b in find_intersecting_pairs(regions, regions)
        if a < b
    ]


@pytest.fixture(scope="module")
def mapped(world):
    return collect_by_key(world.expected("mapped_places"), "place_2020_id")


@pytest.fixture(scope="module")
def first_lines(world):
    """Deduplicate the crosswalk by block, keeping the first row by source file and line number."""
    rows = sorted(
        world.expected("crosswalk_lines"),
        key=lambda row: (row["src_file"], row["line_no"]),
    )
    return {
        row["block_2020"]: row
        for row in reversed(rows)
        if row["block_2020"] is not None
    }


def test_validate_shapes_flags_invalid_geometries(spark, world, places, metros):
    water_rows_desc = sorted(
        world.rows("water_shapes"),
        key=lambda row: (row["statefp"], row["countyfp"]),
        reverse=True,
    )
    layers = {
        "place": places,
        "cbsa": metros,
        "water": {str(row["hydroid"]): polygons(row) for row in water_rows_desc},
    }
    result = collect_by_key(
        boundaries.validate_shapes(spark, world.path), "layer", "shape_id"
    )
    expected = {
        (name, key): brute.is_valid(shape)
        for name, shapes in layers.items()
        for key, shape in shapes.items()
    }
    assert {key: row["is_valid"] for key, row in result.items()} == expected
    assert all(bool(row["reason"]) != row["is_valid"] for row in result.values())


def test_repair_preserves_even_odd_regions(places, repaired, regions):
    assert set(repaired) == {key for key, shape in places.items() if shape is not None}
    for key, row in repaired.items():
        assert row["repaired"] != brute.is_valid(places[key])
        assert row["repaired"] or regions[key] == places[key]
        assert_is_region(regions[key], [places[key]], bool)
        assert (row["polygons"], row["holes"]) == (
            len(regions[key]),
            sum(len(polygon) - 1 for polygon in regions[key]),
        )
        assert close(row["area"], brute.area(places[key]))


def test_erase_state_water(places, with_water, land_areas, erased):
    assert set(erased) == set(places)
    for key, row in erased.items():
        if places[key] is None:
            assert row["area_before"] is row["land_area"] is row["wkt"] is None
            continue
        area_before = brute.area(places[key])
        assert close(row["area_before"], area_before if area_before > TINY else 0)
        if land_areas[key] <= TINY:
            assert (row["land_area"], row["wkt"]) == (0, "MULTIPOLYGON EMPTY")
        else:
            assert close(row["land_area"], land_areas[key])
            assert_is_region(brute.parse_wkt(row["wkt"]), with_water[key], only_first)


def test_place_land_boundaries(spark, world, erased, tmp_path):
    land_shapes = {
        key: brute.parse_wkt(row["wkt"])
        for key, row in erased.items()
        if row["land_area"]
    }
    result = collect_by_key(
        boundaries.place_land_boundaries(spark, world.path, str(tmp_path)),
        "place_2020_id",
    )
    assert set(result) == set(land_shapes)
    for key, row in result.items():
        shape = brute.parse_wkt(row["wkt"])
        assert brute.is_valid(shape) and brute.is_simplified_from(
            shape, land_shapes[key], TOLERANCE
        )
        assert (row["srid"], row["points"]) == (4326, len(brute.get_points(shape)))
        assert close(row["land_area"], erased[key]["land_area"])
    baseline_point_count = sum(
        brute.douglas_peucker_count(shape, TOLERANCE) for shape in land_shapes.values()
    )
    assert sum(row["points"] for row in result.values()) <= 1.15 * baseline_point_count
    no_land_df = spark.read.parquet(
        Output.at(spark, str(tmp_path)).current("places_without_land").path
    )
    assert set(collect_by_key(no_land_df, "place_2020_id")) == set(erased) - set(
        land_shapes
    )


def test_boundary_checks(spark, world, places, states, land_areas):
    expected = []
    for state in set(states.values()):
        place_ids = [key for key in places if states[key] == state]
        no_area_ids = [key for key in place_ids if brute.area(places[key]) <= TINY]
        fully_erased_ids = [
            key
            for key in place_ids
            if key not in no_area_ids and land_areas[key] <= TINY
        ]
        counts = {"places": len(place_ids), "shapeless": len(no_area_ids)}
        counts |= {
            "invalid": sum(not brute.is_valid(places[key]) for key in place_ids),
            "lost": len(fully_erased_ids),
        }
        outcome = {
            "with_land": len(place_ids) - len(no_area_ids + fully_erased_ids),
            "passed": not no_area_ids + fully_erased_ids,
        }
        expected.append(
            {
                "state": state,
                **counts,
                "first_lost": min(fully_erased_ids, default=None),
                **outcome,
            }
        )
    assert_same_rows(quality.boundary_checks(spark, world.path), expected)


def test_approx_water_share(spark, world, places, with_water, land_areas):
    result = collect_by_key(
        previews.approx_water_share(spark, world.path), "place_2020_id"
    )
    assert set(result) == {
        key for key, shape in places.items() if brute.area(shape) > TINY
    }
    for key, row in result.items():
        assert row["water_share"] == pytest.approx(
            1 - land_areas[key] / brute.area(places[key]), abs=0.01
        )
        assert row["water_share"] == 0 or len(with_water[key]) > 1


def test_simplify_places(spark, world, places):
    result = collect_by_key(
        boundaries.simplify_places(spark, world.path), "place_2020_id"
    )
    valid_shapes = {
        key: shape for key, shape in places.items() if brute.is_valid(shape)
    }
    assert set(result) == set(places)
    for key, row in result.items():
        shape = row["wkt"] and brute.parse_wkt(row["wkt"])
        if key in valid_shapes:
            assert brute.is_valid(shape) and brute.is_simplified_from(
                shape, places[key], TOLERANCE
            )
            assert [row["points_before"], row["points_after"]] == [
                len(brute.get_points(s)) for s in (places[key], shape)
            ]
        else:
            assert shape == places[key]
    baseline_point_count = sum(
        brute.douglas_peucker_count(shape, TOLERANCE) for shape in valid_shapes.values()
    )
    assert (
        sum(result[key]["points_after"] for key in valid_shapes)
        <= 1.1 * baseline_point_count
    )


def test_simplify_shared_borders(spark, world, places):
    valid_shapes = {
        key: shape for key, shape in places.items() if shape and brute.is_valid(shape)
    }
    result = collect_by_key(
        boundaries.simplify_shared_borders(spark, world.path), "place_2020_id"
    )
    brute.assert_simplification_preserves_topology(
        {key: brute.parse_wkt(row["wkt"]) for key, row in result.items()},
        valid_shapes,
        TOLERANCE,
    )
    baseline_point_count = sum(
        brute.douglas_peucker_count(shape, TOLERANCE) for shape in valid_shapes.values()
    )
    assert (
        sum(row["points_after"] for row in result.values())
        <= 1.25 * baseline_point_count
    )


def test_stored_metro_and_water_layers(spark, world, metros, water):
    def assert_geometry_stats(row, shape):
        measures = [
            len(brute.get_rings(shape)),
            len(brute.get_points(shape)),
            brute.area(shape),
        ]
        assert row["srid"] == 4326
        assert all(
            map(
                close,
                [row["rings"], row["points"], row["area"]],
                [None] * 3 if shape is None else measures,
            )
        )

    result = collect_by_key(
        boundaries.metro_boundaries(spark, world.path), "cbsa_2020_id"
    )
    assert set(result) == set(metros)
    for key, row in result.items():
        assert_geometry_stats(row, metros[key])
        assert tuple(row.values())[-4:] == (
            brute.get_bbox(metros[key]) if metros[key] else (None,) * 4
        )

    deduplicated_water = {
        (row["state"], row["hydroid"]): row
        for row in sorted(water, key=lambda row: row["countyfp"], reverse=True)
    }
    result = collect_by_key(
        boundaries.stage_state_water(spark, world.path), "state", "hydroid"
    )
    assert set(result) == set(deduplicated_water)
    for key, row in result.items():
        assert (row["countyfp"], row["fullname"]) == (
            deduplicated_water[key]["countyfp"],
            deduplicated_water[key]["fullname"],
        )
        assert_geometry_stats(row, polygons(deduplicated_water[key]))


def test_place_metro_overlaps(spark, world, places, metros):
    expected = collect_by_key(
        world.expected("place_metro_overlap_areas"), "place", "metro"
    )
    result = collect_by_key(
        overlays.place_metro_overlaps(spark, world.path),
        "place_2020_id",
        "cbsa_2020_id",
    )
    assert set(result) == set(expected)
    for (place, metro), row in result.items():
        area = expected[place, metro]["area"]
        assert close(row["intersection_area"], area)
        assert row["place_share"] == pytest.approx(
            area / brute.area(places[place]), abs=1e-9
        )
        assert_is_region(
            brute.parse_wkt(row["wkt"]), [places[place], metros[metro]], {0, 1}.__eq__
        )


def test_counts_intersecting_places_per_metro(spark, world, regions, metros):
    touch_flags_by_metro = defaultdict(list)
    for place, metro in find_intersecting_pairs(regions, metros):
        touch_flags_by_metro[metro].append(
            brute.shared_area(regions[place], metros[metro]) <= TINY
        )
    result = collect_by_key(
        overlays.metros_meeting_places(spark, world.path), "cbsa_2020_id"
    )
    expected = {
        metro: (len(flags), sum(flags)) for metro, flags in touch_flags_by_metro.items()
    }
    assert {
        key: (row["places"], row["touching_only"]) for key, row in result.items()
    } == expected


def test_place_neighbours(spark, world, neighbours):
    assert_same_rows(overlays.place_neighbours(spark, world.path), neighbours)


def test_nearest_metro(spark, world, regions, metros):
    assignments = collect_by_key(
        world.expected("place_metro_assignment"), "place_2020_id"
    )
    result = collect_by_key(overlays.nearest_metro(spark, world.path), "place_2020_id")
    assert set(result) == {
        key
        for key, shape in regions.items()
        if key not in assignments and brute.area(shape) > TINY
    }
    for key, row in result.items():
        distances = {
            metro: brute.distance(regions[key], shape)
            for metro, shape in metros.items()
            if shape
        }
        min_distance = min(distances.values())
        assert row["cbsa_2020_id"] == min(
            metro for metro in distances if distances[metro] <= min_distance + TINY
        )
        assert close(row["distance"], min_distance)


def test_locate_blocks(spark, world, regions, first_lines):
    shapes = [
        (key, brute.get_bbox(shape), brute.get_edges(shape))
        for key, shape in sorted(regions.items())
        if shape
    ]
    expected = []
    for block, row in first_lines.items():
        listed_place, (x, y) = row["place_2020_id"], (row["intptlon"], row["intptlat"])
        covering_places = [
            key
            for key, (west, south, east, north), edges in (
                [] if None in (x, y) else shapes
            )
            if west - TINY <= x <= east + TINY and south - TINY <= y <= north + TINY
            if covers_point(edges, (x, y))
        ]
        is_match = (
            None
            if None in (listed_place, x, y)
            else listed_place in covering_places
            or (listed_place.endswith("99999") and not covering_places)
        )
        location = {
            "located_place": min(covering_places, default=None),
            "holders": len(covering_places),
            "agrees": is_match,
        }
        expected.append({"block_2020": block, "listed_place": listed_place, **location})
    assert_same_rows(overlays.locate_blocks(spark, world.path), expected)


def test_unincorporated_affordability(spark, world, tables, metros, first_lines):
    crosswalk = {
        key: row | {"place": "99999"} if row["line_no"] % 3 else row
        for key, row in first_lines.items()
    }
    unchanged_tables = {
        name: world.table(name)
        for name in ("block_values", "survey_responses", "cbsa_shapes")
    }
    edges = {key: brute.get_edges(shape) for key, shape in metros.items() if shape}
    prices_by_metro = defaultdict(list)
    for row in world.expected("block_measures"):
        crosswalk_row = crosswalk.get(row["block_2020"], {})
        point = crosswalk_row.get("intptlon"), crosswalk_row.get("intptlat")
        if crosswalk_row.get("place") == "99999" and None not in (
            row["price"],
            crosswalk_row["state"],
            *point,
        ):
            prices_by_metro[
                min(
                    (key for key in edges if covers_point(edges[key], point)),
                    default=None,
                )
            ].append(row["price"])
    dataset = tables(block_crosswalk=list(crosswalk.values()), **unchanged_tables)
    result = collect_by_key(
        indicators.unincorporated_affordability(spark, dataset.path), "cbsa_2020_id"
    )
    incomes = dict(map(dict.values, world.expected("metro_incomes")))
    assert result and set(result) == set(prices_by_metro) & set(incomes)
    for key, row in result.items():
        median_price = round(median(prices_by_metro[key]))
        income = incomes[key]
        ratio = round(median_price / income * 10) / 10 if income else None
        assert list(row.values())[1:5] == [
            len(prices_by_metro[key]),
            median_price,
            income,
            ratio,
        ]


def test_boundary_changes_between_vintages(spark, world, tables, places):
    def translate_x(shape, offset):
        return [
            [[[x + offset, y] for x, y in ring] for ring in polygon]
            for polygon in shape
        ]

    def make_boundary_file(path, shapes):
        geometries = {
            key: {"type": "MultiPolygon", "coordinates": shape}
            for key, shape in shapes.items()
        }
        features = (
            {
                "type": "Feature",
                "properties": {"GEOID": key},
                "geometry": geometries[key],
            }
            for key in shapes
        )
        return {
            "file_path": path,
            "content": "\n".join(map(json.dumps, features)).encode(),
        }

    old_shapes = {
        key: shape and translate_x(shape, [0, 1 / 64, 1][n % 3])
        for n, (key, shape) in enumerate(places.items())
    }
    superseded_shapes = {key: [] for key, shape in old_shapes.items() if shape} | {
        "dissolved": [[brute.box(0, 0, 1, 1)]]
    }
    files = [
        make_boundary_file("b.geojsonl", superseded_shapes),
        make_boundary_file("a.geojsonl", old_shapes),
    ]
    dataset = tables(boundary_files=files, place_shapes=world.table("place_shapes"))
    result = collect_by_key(
        comparisons.boundary_vintage_changes(spark, dataset.path), "place_2020_id"
    )
    assert set(result) == {key for key, shape in places.items() if shape is not None}
    for key, row in result.items():
        vintages = [old_shapes[key], places[key]]
        areas = [
            *map(brute.area, vintages),
            brute.compute_overlay_area(vintages[::-1], only_first),
            brute.compute_overlay_area(vintages, only_first),
        ]
        assert list(row.values())[1:] == pytest.approx(areas, abs=TINY)


def test_dissolve_state_water(spark, world, water, tmp_path):
    result = collect_by_key(
        overlays.dissolve_state_water(spark, world.path, str(tmp_path)), "state"
    )
    stored_rows = collect_rows(
        read_geoparquet(
            Output.at(spark, str(tmp_path)).current("state_water_masks"), "state string"
        )
    )
    assert set(result) == {row["state"] for row in water}
    for state, row in result.items():
        state_features = [feature for feature in water if feature["state"] == state]
        mask = [
            polygon
            for mask_row in stored_rows
            if mask_row["state"] == state
            for polygon in polygons(mask_row)
        ]
        assert_is_region(mask, list(map(polygons, state_features)), bool)
        assert row["features"] == len(
            {feature["hydroid"] for feature in state_features}
        )
        assert row["polygons"] == sum(brute.area([polygon]) > TINY for polygon in mask)
        assert close(row["area"], brute.area(mask)) and close(
            row["perimeter"], brute.perimeter(mask)
        )


def test_dissolve_places(spark, world, places, tmp_path):
    result_df = overlays.dissolve_places(spark, world.path, str(tmp_path))
    stored_df = read_geoparquet(
        Output.at(spark, str(tmp_path)).current("merged_places"), "polygon_id bigint"
    )
    dissolved = {
        key: polygons(row)
        for key, row in collect_by_key(stored_df, "polygon_id").items()
    }
    assert_is_region(
        [polygon for shape in dissolved.values() for polygon in shape],
        list(places.values()),
        bool,
    )
    expected = []
    for key, candidates in find_bbox_candidates(dissolved, places).items():
        ((_, *holes),) = shape = dissolved[key]
        members = [
            place
            for place in candidates
            if brute.shared_area(shape, places[place]) > TINY
        ]
        counts = {
            "places": len(members),
            "holes": sum(brute.area([[hole]]) > TINY for hole in holes),
        }
        measures = {"area": brute.area(shape), "perimeter": brute.perimeter(shape)}
        expected.append(
            {"first_place": min(members, default=None), **counts, **measures}
        )
    assert_same_rows(result_df, [row for row in expected if row["area"] > TINY])


def test_connected_water_bodies(spark, world, tables):
    rows = world.rows("water_shapes")
    water_as_places = tables(
        place_shapes=[
            {"geoid": str(n), "geometry": row["geometry"]} for n, row in enumerate(rows)
        ]
    )
    valid_shapes = {
        int(r["place_2020_id"]): brute.parse_wkt(r["wkt"])
        for r in collect_rows(boundaries.repair_shapes(spark, water_as_places.path))
    }
    edges = [
        (rows[a]["hydroid"], rows[b]["hydroid"])
        for a, b in find_intersecting_pairs(valid_shapes, valid_shapes)
    ]
    components = brute.find_connected_components(
        {row["hydroid"] for row in rows}, edges
    )
    feature_counts = Counter(components.values())
    state_counts = Counter(
        root
        for root, _ in {(components[row["hydroid"]], row["statefp"]) for row in rows}
    )
    expected = [
        {
            "hydroid": key,
            "body_id": root,
            "body_features": feature_counts[root],
            "body_states": state_counts[root],
        }
        for key, root in components.items()
    ]
    assert_same_rows(overlays.connected_water_bodies(spark, world.path), expected)


def test_metro_outline_layer(spark, world, regions, metros, mapped):
    masks_by_metro = defaultdict(list)
    for place, metro in find_intersecting_pairs(
        {key: regions[key] for key in mapped}, metros
    ):
        masks_by_metro[metro].append(regions[place])
    remaining_areas = {
        key: brute.compute_overlay_area([metros[key], *shapes], only_first)
        for key, shapes in masks_by_metro.items()
    }
    result = collect_by_key(maps.metro_outline_layer(spark, world.path), "cbsa_2020_id")
    assert set(result) == {key for key, area in remaining_areas.items() if area > TINY}
    for key, row in result.items():
        assert close(row["metro_area"], brute.area(metros[key])) and close(
            row["remaining_area"], remaining_areas[key]
        )
        assert_is_region(
            brute.parse_wkt(row["wkt"]), [metros[key], *masks_by_metro[key]], only_first
        )


def test_metro_class_footprints(spark, world, places, metros, mapped):
    member_shapes = defaultdict(list)
    for key, row in mapped.items():
        member_shapes[row["cbsa_2020_id"], row["class_rank"]].append(places[key])
    result = collect_by_key(
        maps.metro_class_footprints(spark, world.path), "cbsa_2020_id", "class_rank"
    )
    assert set(result) == set(member_shapes)
    for key, row in result.items():
        shape = brute.parse_wkt(row["wkt"])
        metro = metros[key[0]]
        assert_is_region(
            shape, [metro, *member_shapes[key]], lambda covering: covering > {0}
        )
        assert row["places"] == len(member_shapes[key]) and close(
            row["area"], brute.area(shape)
        )
        assert close(row["metro_share"], row["area"] / brute.area(metro))


def test_border_value_gaps(spark, world, neighbours):
    home_values = {
        row["place_2020_id"]: row["avm_2023"]
        for row in world.expected("place_home_values")
        if row["avm_2023"] > 0
    }
    neighbours_by_place = defaultdict(list)
    for a, b, length, area in map(dict.values, neighbours):
        if (length or area) and a in home_values and b in home_values:
            neighbours_by_place[a].append((home_values[b], b))
            neighbours_by_place[b].append((home_values[a], a))
    expected = [
        {
            "place_2020_id": key,
            "avm_2023": home_values[key],
            "neighbours": len(adjacent),
            "cheapest_neighbour": min(adjacent)[1],
        }
        | {
            "neighbour_avm": min(adjacent)[0],
            "value_gap": home_values[key] / min(adjacent)[0],
        }
        for key, adjacent in neighbours_by_place.items()
    ]
    assert_same_rows(adjacency.border_value_gaps(spark, world.path), expected)


def test_exclusionary_clusters(spark, world, neighbours, mapped):
    exclusionary_ids = {key for key, row in mapped.items() if row["class_rank"] >= 4}
    components = brute.find_connected_components(
        exclusionary_ids,
        [
            (a, b)
            for a, b, *_ in map(dict.values, neighbours)
            if {a, b} <= exclusionary_ids
        ],
    )
    expected = []
    for key, root in components.items():
        members = [
            mapped[place_id]
            for place_id in exclusionary_ids
            if components[place_id] == root
        ]
        counts = {
            "cluster_places": len(members),
            "cluster_metros": len({row["cbsa_2020_id"] for row in members}),
        }
        max_ratio = max(row["avm_income_ratio"] for row in members)
        expected.append(
            {
                "place_2020_id": key,
                "cluster_id": root,
                **counts,
                "cluster_max_ratio": max_ratio,
            }
        )
    assert_same_rows(adjacency.exclusionary_clusters(spark, world.path), expected)


def test_steps_to_inclusive_place(spark, world, places, neighbours, mapped):
    adjacency_list = defaultdict(list)
    for a, b, *_ in map(dict.values, neighbours):
        adjacency_list[a].append(b)
        adjacency_list[b].append(a)
    visited = {
        key: (0, key) for key in sorted(mapped) if mapped[key]["class_rank"] <= 2
    }
    queue = deque(visited)
    while queue:
        steps, target = visited[place := queue.popleft()]
        for neighbour in adjacency_list[place]:
            if neighbour not in visited:
                visited[neighbour] = (steps + 1, target)
                queue.append(neighbour)
    result = collect_by_key(
        adjacency.steps_to_inclusive_place(spark, world.path), "place_2020_id"
    )
    expected = {key: visited.get(key, (None, None)) for key in places}
    assert {
        key: (row["steps"], row["nearest_inclusive"]) for key, row in result.items()
    } == expected


def test_market_regions_are_contiguous_and_homogeneous(spark, world, neighbours):
    result = collect_by_key(
        adjacency.contiguous_market_regions(spark, world.path), "place_2020_id"
    )
    assert set(result) == {
        row["place_2020_id"]
        for row in world.expected("place_home_values")
        if row["avm_2023"] > 0
    }
    region_by_place = {key: row["region_id"] for key, row in result.items()}
    edges = [
        (a, b) for a, b, length, area in map(dict.values, neighbours) if length or area
    ]
    intra_region_edges = [
        (a, b)
        for a, b in edges
        if a in region_by_place and region_by_place[a] == region_by_place.get(b)
    ]
    assert (
        brute.find_connected_components(region_by_place, intra_region_edges)
        == region_by_place
    )
    for left, right in combinations(result.values(), 2):
        if left["region_id"] == right["region_id"]:
            assert 1 / 1.5 <= left["avm_2023"] / right["avm_2023"] <= 1.5
            assert abs(left["hpa_2012_2024"] - right["hpa_2012_2024"]) <= 0.02
    region_sizes = Counter(region_by_place.values())
    assert all(
        row["region_places"] == region_sizes[row["region_id"]]
        for row in result.values()
    )


def test_search_markers_lie_in_largest_polygon(spark, world, regions, mapped):
    result = collect_by_key(maps.map_search_index(spark, world.path), "place_2020_id")
    assert set(result) == {
        key for key, row in mapped.items() if row["place_name"] is not None
    }
    for key, row in result.items():
        (selected_polygon,) = (
            polygon
            for polygon in regions[key]
            if brute.get_bbox([polygon]) == tuple(row.values())[-4:]
        )
        assert close(
            brute.area([selected_polygon[:1]]),
            max(brute.area([polygon[:1]]) for polygon in regions[key]),
        )
        marker, edges = (row["lon"], row["lat"]), brute.get_edges([selected_polygon])
        assert (
            brute.contains_point(edges, marker)
            or min(brute.distance_to_edge(marker, *edge) for edge in edges) <= TINY
        )


def test_release_checks(spark, world, places):
    rows = sorted(
        world.expected("place_affordability"), key=lambda row: row["place_2020_id"]
    )
    ids = [row["place_2020_id"] for row in rows]
    known_metro_names = [
        row["cbsa_name"] for row in rows if row["place_name"] == "Grand Ulvermere city"
    ]
    violation_counts = {
        "missing_columns": 0,
        "bad_categories": 0,
        "repeated_ids": 0,
        "ratio_mismatches": sum(
            row["cbsa_income_2022"] == 0 and row["avm_2023"] is not None for row in rows
        ),
        "null_ids": 0,
        "null_place_names": sum(row["place_name"] is None for row in rows),
        "null_cbsa_names": 0,
        "invalid_shapes": sum(not brute.is_valid(places[key]) for key in ids),
    }
    presence_counts = {
        "state_72": sum(key.startswith("72") for key in ids),
        "shapes_present": len(ids),
        "known_metro": int(
            bool(known_metro_names)
            and known_metro_names[0].startswith("Grand Ulvermere")
        ),
    }
    state_count = len({key[:2] for key in ids})
    expected = {
        "place_count": (len(ids), len(ids) > 20_000),
        "state_codes": (state_count, state_count == 52),
    }
    expected |= {name: (count, count == 0) for name, count in violation_counts.items()}
    expected |= {name: (count, count > 0) for name, count in presence_counts.items()}
    report = quality.release_checks(spark, world.path).collect()
    assert {row.check_name: (row.observed, row.passed) for row in report} == expected
