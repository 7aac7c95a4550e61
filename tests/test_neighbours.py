"""Tests for the adjacency jobs, using a row of squares that includes duplicate and near-duplicate geometries."""

import pytest

from homeground.plans import adjacency
from tests.brute_force import box
from tests.odd_world import make_survey_response
from tests.support import geometry, write_tables


def square(position, left_offset=0.0):
    return box(position / 100 + left_offset, 0, (position + 1) / 100, 0.01)


# Place name -> (ring, home value in thousands). With an income of 50, values below 248 are classed as inclusive.
PLACES = {
    "under": (square(0), 215),
    "over": (square(0)[::-1], 265),
    "aside": (square(1), 275),
    "dear": (square(2), 900),
    **{
        name: (square(3 + n), value)
        for n, (name, value) in enumerate(zip("abcde", (300, 370, 444, 456, 560)))
    },
    **{f"pile{n}": (square(8, n / 1e5), 2000 + n % 2 * 2000 + n) for n in range(10)},
    "last": (square(9), 4100),
}


@pytest.fixture(scope="module")
def street(spark, tmp_path_factory):
    base = {
        "src_file": "a",
        "county": "01001",
        "tract": "0001.00",
        "state": "",
        "stab": "AA",
        "placename": "x",
    }
    return write_tables(
        tmp_path_factory.mktemp("street"),
        block_values=[
            {
                "block_2020": f"01001000100{name}",
                "p50_avm_202312": 1000.0 * value,
                "avg_annual_hpa_2012_2024": 0.05,
            }
            for name, (_, value) in PLACES.items()
        ],
        block_crosswalk=[
            base | {"line_no": n, "block": name, "place": name.ljust(7)}
            for n, name in enumerate(PLACES)
        ],
        place_shapes=[
            {"geoid": name.ljust(7), "stusps": "AA", "geometry": geometry([[ring]])}
            for name, (ring, _) in PLACES.items()
        ],
        cbsa_shapes=[
            {
                "geoid": "10000",
                "name": "All",
                "geometry": geometry([[box(0, 0, 0.2, 0.2)]]),
            }
        ],
        survey_responses=[
            make_survey_response(1, "B19013", {"10000": "50000"}),
            make_survey_response(2, "B25077", {name.ljust(7): "1" for name in PLACES}),
        ],
    ).path


def named(df, *columns):
    rows = (
        [value.strip() if isinstance(value, str) else value for value in row]
        for row in df.collect()
    )
    return {
        row[0]: tuple(row[df.columns.index(column)] for column in columns)
        for row in rows
    }


def test_most_similar_neighbours_merge_first_and_duplicate_geometries_keep_all_edges(
    spark, street
):
    regions = {}
    for name, (region,) in sorted(
        named(adjacency.contiguous_market_regions(spark, street), "region_id").items()
    ):
        regions.setdefault(region, []).append(name)
    assert regions == {
        "aside": ["aside", "over", "under"],
        "dear": ["dear"],
        "a": ["a"],
        "b": ["b", "c", "d"],
        "e": ["e"],
        "pile0": ["pile0", "pile2", "pile4", "pile6", "pile8"],
        "last": ["last", "pile1", "pile3", "pile5", "pile7", "pile9"],
    }


def test_near_duplicate_geometries_are_all_neighbours(spark, street):
    actual = named(
        adjacency.border_value_gaps(spark, street), "neighbours", "cheapest_neighbour"
    )
    assert [actual[name] for name in ("under", "e", "pile0", "pile2", "last")] == [
        (2, "over"),
        (2, "d"),
        (11, "e"),
        (10, "pile0"),
        (10, "pile0"),
    ]


def test_traversing_near_duplicate_geometries_takes_one_hop(spark, street):
    actual = named(
        adjacency.steps_to_inclusive_place(spark, street), "steps", "nearest_inclusive"
    )
    assert [
        actual[name]
        for name in ("under", "over", "aside", "e", "pile0", "pile7", "last")
    ] == [(hops, "under") for hops in (0, 1, 1, 7, 8, 9, 9)]
