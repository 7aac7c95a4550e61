"""Property-based tests for the batch geometry kernels, using shapes generated on a coarse lattice.

A coarse lattice makes shared vertices, touching rings and overlapping edges common.
"""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from homeground.functions import outlines, shapes
from homeground.kernels import arrays, rings, segments
from homeground.kernels.batches import (
    UNITS_PER_DEGREE,
    Edges,
    group_into_lists,
    to_grid,
)
from tests import brute_force as brute
from tests.brute_force import box, ring

SHAPE_TYPE = pa.list_(pa.list_(pa.list_(pa.list_(pa.float64()))))
HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)
EPSILON = 1e-10

lattice_rings = st.lists(
    st.tuples(st.integers(-3, 3), st.integers(-3, 3)), min_size=1, max_size=6
)
any_shapes = st.lists(
    st.lists(lattice_rings.map(lambda points: ring(*points)), min_size=1, max_size=2),
    max_size=2,
)
batches = st.lists(any_shapes, min_size=1, max_size=4)
pair_batches = st.lists(st.tuples(any_shapes, any_shapes), min_size=1, max_size=3)


@pytest.fixture(
    scope="module", autouse=True, params=["as small shapes", "as large shapes"]
)
def size_thresholds(request):
    """Run each test with the default thresholds, then with thresholds that force the large-shape code paths."""
    with pytest.MonkeyPatch.context() as patch:
        if request.param == "as large shapes":
            patch.setattr(segments, "SMALL_GROUP", 0)
            patch.setattr(arrays, "BOXES_FOR_TWO_STRIPS", 2)
            patch.setattr(arrays, "PAIRS_PER_CHUNK", 200)
        yield


def run(func, *args, **kwargs):
    """Call a column function's underlying Arrow function directly."""
    return func.__wrapped__(*args, **kwargs)


def as_arrow(batch):
    return pa.array(batch, SHAPE_TYPE)


def to_outline(batch):
    return run(outlines.from_polygons, as_arrow(batch))


def to_polygons(outline):
    return run(outlines.to_polygons, outline).to_pylist()


def test_cross_product_sign_is_exact_beyond_double_precision():
    large = 10**14
    start = np.zeros((3, 2), np.int64)
    end = np.full((3, 2), [large, large - 1])
    points = np.array(
        [[large + 1, large], [2 * large, 2 * large - 2], [large - 1, large - 2]]
    )
    assert segments.cross_product(start, end, points).tolist() == [1, 0, -1]


def test_to_grid_rejects_non_degree_coordinates():
    for value in (1e7, np.nan):
        with pytest.raises(ValueError, match="reproject"):
            to_grid(np.array([[value, 0.0]]))


@HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30))))
def test_components_match_union_find(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    assert dict(
        enumerate(arrays.components(left, right, 31))
    ) == brute.find_connected_components(range(31), edges)


@pytest.mark.parametrize(
    ("shape", "expected"),
    [
        (None, "shape is missing"),
        ([], None),
        ([[box(0, 0, 4, 4)[::-1], box(1, 1, 2, 2)[::-1]]], None),
        ([[ring((0, 0), (0, 0), (2, 0), (4, 0), (4, 4))]], None),
        ([[box(0, 0, 4, 4), ring((0, 2), (2, 1), (2, 3))]], None),
        ([[box(0, 0, 1, 1)], [box(1, 1, 2, 2)]], None),
        ([[box(0, 0, 9, 9), box(1, 1, 8, 8)], [box(2, 2, 3, 3)]], None),
        ([[box(0, 0, 1, 1)[:-1]]], "ring is not closed"),
        ([[ring((0, 0), (1, 1))]], "ring has fewer than three distinct points"),
        ([[[]]], "ring has fewer than three distinct points"),
        ([[ring((0, 0), (2, 2), (2, 0), (0, 2))]], "edges cross"),
        ([[ring((0, 0), (2, 0), (3, 0), (2, 0), (2, 2))]], "ring touches itself"),
        ([[ring((0, 0), (1, 0), (2, 0))]], "ring touches itself"),
        ([[box(0, 0, 1, 1)], [box(1, 0, 2, 3)]], "rings share an edge"),
        (
            [[box(0, 0, 1, 1), box(2, 2, 3, 3)]],
            "hole lies outside its shell or inside another hole",
        ),
        (
            [[box(0, 0, 9, 9), box(1, 1, 8, 8), box(2, 2, 3, 3)]],
            "hole lies outside its shell or inside another hole",
        ),
        ([[box(0, 0, 9, 9)], [box(1, 1, 2, 2)]], "polygons overlap"),
        (
            [[box(0, 0, 4, 4), ring((0, 2), (2, 1), (4, 2), (2, 3))]],
            "interior is disconnected",
        ),
    ],
)
def test_each_validity_rule(shape, expected):
    assert run(shapes.fault, as_arrow([shape])).to_pylist() == [expected]
    assert brute.is_valid(shape) == (expected is None)


@HYPOTHESIS_SETTINGS
@given(batches)
def test_validity_matches_brute_force(batch):
    errors = run(shapes.fault, as_arrow(batch)).to_pylist()
    assert [error is None for error in errors] == [
        brute.is_valid(shape) for shape in batch
    ]


@HYPOTHESIS_SETTINGS
@given(batches)
def test_repair_returns_valid_even_odd_region_and_is_idempotent(batch):
    results = run(shapes.repair, as_arrow(batch))
    areas = run(shapes.region_area, as_arrow(batch)).to_pylist()
    for shape, result, area in zip(batch, results.to_pylist(), areas):
        assert brute.is_valid(result["polygons"])
        assert result["repaired"] or result["polygons"] == shape
        assert brute.compute_mismatch_area(result["polygons"], [shape], bool) < EPSILON
        assert area == pytest.approx(brute.area(shape), abs=EPSILON)
    assert not any(
        run(shapes.repair, results.field("polygons")).field("repaired").to_pylist()
    )


@HYPOTHESIS_SETTINGS
@given(pair_batches)
def test_boolean_operations_match_slab_areas(pairs):
    left, right = (to_outline(side) for side in zip(*pairs))
    row_ids = np.arange(len(pairs))
    grouped = group_into_lists(
        to_outline([shape for pair in pairs for shape in pair]),
        row_ids.repeat(2),
        len(pairs),
    )
    results = [
        (run(outlines.intersection, left, right).field("outline"), {0, 1}.__eq__),
        (
            run(
                outlines.difference, left, group_into_lists(right, row_ids, len(pairs))
            ).field("outline"),
            {0}.__eq__,
        ),
        (run(outlines.union, grouped), bool),
    ]
    for outline, is_inside in results:
        for pair, result in zip(pairs, to_polygons(outline)):
            assert brute.is_valid(result)
            assert brute.compute_mismatch_area(result, pair, is_inside) < EPSILON


@HYPOTHESIS_SETTINGS
@given(pair_batches)
def test_contact_matches_brute_force(pairs):
    left, right = (to_outline(side) for side in zip(*pairs))
    contacts = run(outlines.contact, left, right).to_pylist()
    for pair, left_shape, right_shape, contact in zip(
        pairs, to_polygons(left), to_polygons(right), contacts
    ):
        assert contact["meets"] == bool(
            left_shape
            and right_shape
            and brute.distance(left_shape, right_shape) < EPSILON
        )
        assert contact["area"] == pytest.approx(brute.shared_area(*pair), abs=EPSILON)
        if all(map(brute.is_valid, pair)):
            assert contact["length"] == pytest.approx(
                brute.shared_length(*pair), abs=EPSILON
            )


@HYPOTHESIS_SETTINGS
@given(batches, st.sampled_from([1 << 39, 1 << 41]))
def test_tiling_and_stitching_round_trip(batch, tile_size):
    outline = to_outline(batch)
    tiles = run(outlines.cut, outline, size=tile_size).to_pylist()
    stitched = pa.array(
        [[edge for tile in row for edge in tile["outline"]] for row in tiles],
        outline.type,
    )
    assert to_polygons(stitched) == to_polygons(outline)
    for shape, row in zip(batch, tiles):
        assert sum(tile["area"] for tile in row) == pytest.approx(
            brute.area(shape), abs=EPSILON
        )


@HYPOTHESIS_SETTINGS
@given(batches, st.sampled_from([0.3, 1.0, 10.0]))
def test_simplification_keeps_shapes_valid_and_within_tolerance(batch, tolerance):
    valid = to_polygons(to_outline(batch))
    for original, simplified in zip(
        valid, run(shapes.thin, as_arrow(valid), tolerance=tolerance).to_pylist()
    ):
        assert brute.is_valid(simplified)
        assert brute.is_simplified_from(simplified, original, tolerance)


def test_simplification_removes_bump_unless_it_exceeds_tolerance_or_contains_hole():
    def make_ring_with_bump(depth):
        return ring((0, 0), (0.5, -depth), (1, 0), (1, 1), (0, 1))

    hole = ring((0.49, -0.0002), (0.51, -0.0002), (0.5, -0.0001))
    batch = [
        [[make_ring_with_bump(0.0005)]],
        [[make_ring_with_bump(0.002)]],
        [[make_ring_with_bump(0.0005), hole]],
        None,
        [],
    ]
    assert run(shapes.thin, as_arrow(batch), tolerance=0.001).to_pylist() == [
        [[box(0, 0, 1, 1)]],
        *batch[1:],
    ]


def test_simplification_preserves_gap_between_polygons_touching_at_two_points():
    shape = [
        [ring((0, 0), (5, 5), (4, 5), (0, 2))],
        [ring((0, 2), (1, 4), (4, 5), (3, 5), (0, 5))],
    ]
    assert brute.is_valid(
        *run(shapes.thin, as_arrow([shape]), tolerance=1.3).to_pylist()
    )


def test_union_merges_near_duplicates_into_one_polygon():
    offsets = np.random.default_rng(1).integers(0, 1000, (3000, 2)) / 1e4
    squares = to_outline(
        [[[box(x, y, x + 1, y + 1)]] for x, y in offsets] + [[[box(0, 0, 1.1, 1.1)]]]
    )
    (merged,) = to_polygons(
        run(
            outlines.union,
            group_into_lists(squares, np.zeros(len(squares), np.int64), 1),
        )
    )
    assert brute.is_valid(merged) and len(merged) == 1
    assert brute.area(merged) == pytest.approx(1.21)


@pytest.mark.parametrize("span", [3, 8, 40])
def test_snap_rounding_converges_for_shapes_at_grid_resolution(span):
    points = np.random.default_rng(span).integers(0, span, (300, 9, 2))
    edges = Edges(
        np.arange(300).repeat(9),
        points.reshape(-1, 2),
        np.roll(points, -1, axis=1).reshape(-1, 2),
    )
    result = rings.assemble_shapes(
        segments.even_odd_outline(edges.take((edges.start != edges.end).any(axis=1))),
        300,
    )
    grid_shapes = result._replace(points=np.rint(result.points * UNITS_PER_DEGREE))
    assert all(map(brute.is_valid, grid_shapes.to_arrow().to_pylist()))
