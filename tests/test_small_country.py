"""Test the core business rules on a small, hand-checkable dataset with one place per edge case."""

import math

import pytest

from homeground.plans import affordability, home_values, maps, overlays, quality
from tests.brute_force import box
from tests.odd_world import make_survey_response
from tests.support import collect_by_key, geometry, write_tables

METROS = {"10000": (0, "50000"), "20000": (1, "0"), "30000": (2, None)}
# Place name -> (western longitude, block values, survey value). "absent" omits the survey record.
PLACES = {
    "plain": (0.1, [140_000, 155_001, math.nan, None], "2000001"),
    "split": (0.95, [100_000, 100_001], "-666666666"),
    "no model": (0.3, [], "150000"),
    "no values": (0.5, [None], None),
    "no record": (0.7, [1], "absent"),
    "no income": (1.5, [1], "1"),
    "no income row": (2.5, [1], "1"),
    "rural": (3.0, [1], "1"),
    "no shape": (None, [1], "1"),
}
PLACE_IDS = {name: f"01{index:05}" for index, name in enumerate(PLACES)}


@pytest.fixture(scope="module")
def country(spark, tmp_path_factory):
    blocks = [
        (name, value) for name, (_, values, _) in PLACES.items() for value in values
    ]
    base_row = {
        "src_file": "b",
        "county": "01001",
        "tract": "0001.00",
        "state": "01",
        "stab": "AA",
    }
    crosswalk_rows = [
        base_row
        | {
            "line_no": n,
            "block": f"{n:04}",
            "place": PLACE_IDS[name][2:],
            "placename": name,
        }
        for n, (name, _) in enumerate(blocks)
    ]
    dirty_rows = [
        crosswalk_rows[0] | {"src_file": "c", "place": PLACE_IDS["split"][2:]},
        crosswalk_rows[0] | {"line_no": 99, "block": None},
    ]
    value_rows = [
        {"block_2020": f"01001000100{n:04}", "p50_avm_202312": value}
        for n, (_, value) in enumerate(blocks)
    ]
    return write_tables(
        tmp_path_factory.mktemp("country"),
        block_values=[
            *value_rows,
            {"block_2020": None, "p50_avm_202312": 5.0},
            {"block_2020": "7", "p50_avm_202312": None},
        ],
        block_crosswalk=crosswalk_rows + dirty_rows,
        survey_responses=[
            make_survey_response(
                1,
                "B19013",
                {key: income for key, (_, income) in METROS.items() if income},
            ),
            make_survey_response(
                2,
                "B25077",
                {
                    PLACE_IDS[name]: value
                    for name, (*_, value) in PLACES.items()
                    if value != "absent"
                },
            ),
        ],
        place_shapes=[
            {
                "geoid": PLACE_IDS[name],
                "stusps": "AA",
                "geometry": geometry(west and [[box(west, 0.1, west + 0.1, 0.2)]]),
            }
            for name, (west, *_) in PLACES.items()
        ],
        cbsa_shapes=[
            {
                "geoid": key,
                "name": "A & B",
                "geometry": geometry([[box(west, 0, west + 1, 1)]]),
            }
            for key, (west, _) in METROS.items()
        ],
        county_list=[
            {"geoid": "01001", "statefp": "01", "countyfp": "001", "stusps": "AA"}
        ],
        water_shapes=[
            {
                "hydroid": 1,
                "statefp": "01",
                "countyfp": "001",
                "geometry": geometry([[box(0.65, 0, 0.97, 1)]]),
            },
            {
                "hydroid": 2,
                "statefp": "01",
                "countyfp": "999",
                "geometry": geometry([[box(0, 0, 1, 1)]]),
            },
        ],
    ).path


def test_medians_skip_missing_values_and_round_half_to_even(spark, country):
    places = collect_by_key(home_values.place_home_values(spark, country), "placename")
    assert (places["plain"]["avm_2023"], places["split"]["avm_2023"]) == (
        147_500,
        100_000,
    )
    assert "no values" not in places
    assert sorted(home_values.tract_home_values(spark, country).collect()) == [
        ("01001000100", 1, None),
        ("7", None, None),
    ]


def test_ratios_are_rounded_before_classification(spark, country):
    result = collect_by_key(
        affordability.place_affordability(spark, country), "place_2020_id"
    )
    assert {key: tuple(row.values())[-4:] for key, row in result.items()} == {
        PLACE_IDS["plain"]: (
            3.0,
            40.0,
            "Inclusive: 3-4.9",
            "Extremely Exclusionary: 15+",
        ),
        PLACE_IDS["split"]: (2.0, -13333.3, "Highly Inclusive: 0-2.9", "No Data"),
        PLACE_IDS["no model"]: (None, 3.0, "No Data", "Inclusive: 3-4.9"),
    }


def test_dropped_places_reports_reason_for_each_place(spark, country):
    reasons = {
        row.place_2020_id: row.reason
        for row in quality.dropped_places(spark, country).collect()
    }
    expected = [
        "no_class",
        "no_ratio",
        "no_survey_row",
        "no_ratio",
        "no_income_row",
        "no_metro",
        "no_shape",
    ]
    assert list(map(reasons.get, PLACE_IDS.values())) == [None, None, *expected]


def test_map_layer_formats_tooltip(spark, country):
    assert collect_by_key(maps.map_layer(spark, country), "place_2020_id")[
        PLACE_IDS["plain"]
    ]["tooltip"] == (
        "Price to Income Ratio: 3<br>Home Value (2023 Place Median): $147,500<br>"
        "Household Income (CBSA, 2022 Median): $50,000<br>Place:NA<br>CBSA: A & B <br>Source: valuation model, survey"
    )


def test_erasing_water_changes_or_removes_metro_assignment(spark, country):
    changes = overlays.metro_changes_without_water(spark, country).collect()
    assert sorted(changes) == [
        (PLACE_IDS["split"], "10000", "20000"),
        (PLACE_IDS["no record"], "10000", None),
    ]
