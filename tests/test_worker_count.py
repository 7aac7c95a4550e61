"""Check that expensive jobs have at most one Python plan node per stage, since each node needs a worker per core."""

import re

import pytest

from homeground.plans import boundaries, overlays
from tests.brute_force import box
from tests.support import geometry


def count_max_python_nodes_per_stage(df):
    """Return the maximum number of Python nodes chained in the physical plan without an intervening exchange."""
    ancestors, max_count = [(-1, 0)], 0
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        indent, node = re.match(r"([ :+-]*)(\S*)", line).groups()
        ancestors = [
            (depth, node_count)
            for depth, node_count in ancestors
            if depth < len(indent)
        ]
        node_count = 0 if "Exchange" in node else ancestors[-1][1] + ("Arrow" in node)
        ancestors.append((len(indent), node_count))
        max_count = max(max_count, node_count)
    return max_count


@pytest.fixture
def lakeside(tables):
    """Create two adjacent places: one mostly in the west metro, where a lake covers it, and one on land in the east."""
    return tables(
        place_shapes=[
            {
                "geoid": "0100001",
                "stusps": "AA",
                "geometry": geometry([[box(0.25, 0, 1.25, 1)]]),
            },
            {
                "geoid": "0100002",
                "stusps": "AA",
                "geometry": geometry([[box(1.25, 0, 1.75, 1)]]),
            },
        ],
        cbsa_shapes=[
            {
                "geoid": "10000",
                "name": "West",
                "geometry": geometry([[box(0, 0, 1, 1)]]),
            },
            {
                "geoid": "20000",
                "name": "East",
                "geometry": geometry([[box(1, 0, 3, 1)]]),
            },
        ],
        county_list=[
            {"geoid": "01001", "statefp": "01", "countyfp": "001", "stusps": "AA"}
        ],
        water_shapes=[
            {
                "hydroid": 1,
                "statefp": "01",
                "countyfp": "001",
                "geometry": geometry([[box(0, 0, 1, 1)]]),
            }
        ],
    )


@pytest.fixture
def with_one_worker_per_core(spark, lakeside, monkeypatch):
    """Run a job and collect the given columns, asserting one Python node per stage in its result and checkpoints."""

    def run_job(job, *columns):
        node_counts = []
        original_checkpoint = type(spark.range(0)).checkpoint
        monkeypatch.setattr(
            type(spark.range(0)),
            "checkpoint",
            lambda df: node_counts.append(count_max_python_nodes_per_stage(df))
            or original_checkpoint(df),
        )
        result = job(spark, lakeside.path)
        assert max([*node_counts, count_max_python_nodes_per_stage(result)]) == 1
        return sorted(tuple(row[name] for name in columns) for row in result.collect())

    return run_job


def test_water_removal_and_metro_assignment_share_python_workers(
    with_one_worker_per_core,
):
    columns = "place_2020_id", "shape_cbsa_id", "land_cbsa_id"
    assert with_one_worker_per_core(overlays.metro_changes_without_water, *columns) == [
        ("0100001", "10000", "20000")
    ]


def test_water_removal_simplification_and_validation_share_python_workers(
    with_one_worker_per_core,
):
    rows = with_one_worker_per_core(
        boundaries.place_land_boundaries, "place_2020_id", "land_area", "points"
    )
    assert rows == [
        ("0100001", pytest.approx(0.25), 5),
        ("0100002", pytest.approx(0.5), 5),
    ]


def test_place_dissolve_and_polygon_split_share_python_workers(
    with_one_worker_per_core,
):
    rows = with_one_worker_per_core(
        overlays.dissolve_places, "first_place", "places", "holes", "area", "perimeter"
    )
    assert rows == [("0100001", 2, 0, pytest.approx(1.5), pytest.approx(5))]


def test_metro_decoding_and_area_calculation_share_python_workers(
    with_one_worker_per_core,
):
    rows = with_one_worker_per_core(boundaries.metro_boundaries, "cbsa_2020_id", "area")
    assert rows == [("10000", pytest.approx(1)), ("20000", pytest.approx(2))]


def test_water_decoding_and_area_calculation_share_python_workers(
    with_one_worker_per_core,
):
    assert with_one_worker_per_core(
        boundaries.stage_state_water, "hydroid", "area"
    ) == [(1, pytest.approx(1))]
