"""Test statistics and data quality jobs against hand-calculated results for four places and about a dozen blocks."""

import json
import math
import statistics

import pytest

from homeground.plans import (
    comparisons,
    downloads,
    indicators,
    maps,
    quality,
    revisions,
    value_statistics,
)
from homeground.plans.ratios import CATEGORIES
from tests.brute_force import box
from tests.support import assert_same_rows, geometry, make_timestamp, write_tables

HIGHLY, INCLUSIVE, AT_RISK, EXCLUSIONARY, EXTREMELY, NO_DATA = CATEGORIES
A = "0100001"
B = "0100002"
C = "0200001"
D = "0200002"
WEST, EAST = "10000", "20000"
T1 = "01001000100"
T2 = "01001000200"
T3 = "02001000100"
T4 = "03001000100"
DAY = {day: make_timestamp(day).replace(tzinfo=None) for day in (1, 2, 3)}

# Block ID -> (place ID, population, list of (value, appreciation) rows).
BLOCKS = {
    f"{T1}1001": (A, 1, [(100, 0.01)]),
    f"{T1}1002": (A, 1, [(200, 0.02)]),
    f"{T1}1003": (A, 2, [(400, 0.03)]),
    f"{T1}1004": (A, None, [(1000, None)]),
    f"{T1}2001": (B, 4, [(1000, 0.05)]),
    f"{T1}3001": ("0199999", 4, [(50_000, math.nan)]),
    f"{T2}1001": (B, 6, [(math.nan, None)]),
    f"{T3}1001": (C, 0, [(600, 0.04), (600, 0.04)]),
    f"{T3}2001": (None, None, [(0, None), (-1, None)]),
    f"{T3}3001": (None, None, [(0, None)]),
    f"{T4}1001": ("0399999", None, []),
    "7": (None, None, [(None, None)]),
    None: (None, None, [(5, None)]),
}
SHAPES = {
    A: (0.1, 0.1, 0.2, 0.2),
    B: (0.3, 0.1, 0.4, 0.3),
    C: (1.1, 0.05, 1.2, 0.2),
    D: (1.5, 0, 1.6, 0.9),
}
# Survey responses, oldest first, with (id, estimate, margin) records.
RESPONSES = [
    ("B25077", [(A, "480", "1"), ("0900001", "5", "1")]),
    (
        "B25077",
        [
            (A, "490", "0"),
            (B, "2000001", "-333333333"),
            (C, "20", "40"),
            (D, "400", None),
        ],
    ),
    ("B25077", [("0900001", "-666666666", None)]),
    ("B19013", [(WEST, "100", "10"), (EAST, "200", "0")]),
]
# Revisions as (revision ID, block ID, revision day, value); a value of None marks the block as withdrawn.
REVISIONS = [
    (1, f"{T1}1001", 1, 700),
    (2, f"{T1}1001", 1, 900),
    (5, f"{T1}1001", 2, None),
    (3, None, 1, 1),
]
REVISIONS += [(4, f"{T1}1001", 3, 5000)] * 2 + [(6, f"{T2}1001", 1, math.nan)]

WITHIN_VARIANCE = statistics.pvariance(map(math.log, [100, 200, 400, 1000])) * 4 / 5
TOTAL_VARIANCE = statistics.pvariance(map(math.log, [100, 200, 400, 1000, 1000]))
CLASS_SHARES = {
    ("01", INCLUSIVE): (1, 0.5, 0.02),
    ("01", EXCLUSIONARY): (1, 0.5, 0.05),
    ("02", INCLUSIVE): (1, 0.5, 0.04),
    ("02", NO_DATA): (1, 0.5, None),
    ("all", INCLUSIVE): (2, 0.5, 0.03),
    ("all", EXCLUSIONARY): (1, 0.25, 0.05),
    ("all", NO_DATA): (1, 0.25, None),
}

EXPECTED = {
    maps.map_legend: [(2, INCLUSIVE, "#a6d96a", 2), (4, EXCLUSIONARY, "#fdae61", 1)],
    maps.map_extent: [(3, 0.1, 0.05, 1.2, 0.3)],
    quality.validate_block_values: [
        ("??", "null_id", 1),
        ("??", "malformed_id", 1),
        ("01", "ok", 6),
        ("01", "no_value", 1),
        ("02", "ok", 1),
        ("02", "repeated_row", 1),
        ("02", "conflicting_id", 2),
        ("02", "not_positive", 1),
    ],
    quality.crosswalk_coverage: [
        ("01", 7, 0, 0, 6, 1.0),
        ("02", 1, 2, 0, 1, 1 / 3),
        ("03", 0, 0, 1, 0, None),
        ("7", 0, 1, 0, 0, 0.0),
    ],
    quality.survey_conflicts: [
        ("B25077", A, 2, 2, 490, 480, 490, False),
        ("B25077", "0900001", 2, 2, -666666666, 5, 5, True),
    ],
    value_statistics.value_medians_all_levels: [
        ("block_group", f"{T1}1", 4, 4, 300.0, 0.02),
        ("block_group", f"{T1}2", 1, 1, 1000.0, 0.05),
        ("block_group", f"{T1}3", 1, 1, 50_000.0, None),
        ("block_group", f"{T2}1", 1, 0, None, None),
        ("block_group", f"{T3}1", 2, 2, 600.0, 0.04),
        ("block_group", f"{T3}2", 2, 2, 0.0, None),
        ("block_group", f"{T3}3", 1, 1, 0.0, None),
        ("tract", T1, 6, 6, 700.0, 0.025),
        ("tract", T2, 1, 0, None, None),
        ("tract", T3, 5, 5, 0.0, 0.04),
        ("county", "01001", 7, 6, 700.0, 0.025),
        ("county", "02001", 5, 5, 0.0, 0.04),
        ("state", "01", 7, 6, 700.0, 0.025),
        ("state", "02", 5, 5, 0.0, 0.04),
        ("nation", "all", 12, 11, 400.0, 0.035),
    ],
    value_statistics.weighted_place_values: [
        (A, 4, 200.0, 200.0),
        (B, 4, 1000.0, 1000.0),
    ],
    value_statistics.place_value_spread: [
        (A, 4, 130.0, 175.0, 300.0, 550.0, 820.0, 820 / 130),
        (B, 1, *[1000.0] * 5, 1.0),
        (C, 2, *[600.0] * 5, 1.0),
    ],
    value_statistics.block_value_outliers: [
        (f"{T1}3001", 50_000.0, T1, 700.0, 400.0, 123.25),
        (f"{T3}1001", 600.0, T3, 0.0, 1.0, 600.0),
    ],
    value_statistics.tract_place_allocation: [
        (T1, A, 4, 4, 1 / 3, True),
        (T1, B, 1, 4, 1 / 3, False),
        (T1, "0199999", 1, 4, 1 / 3, False),
        (T2, B, 1, 6, 1.0, True),
        (T3, C, 1, 0, None, True),
        (T4, "0399999", 1, 0, None, True),
    ],
    value_statistics.appreciation_by_value_decile: [
        ("01", 1, 1, 100.0, 100.0, 0.01),
        ("01", 2, 1, 200.0, 200.0, 0.02),
        ("01", 4, 1, 400.0, 400.0, 0.03),
        ("01", 6, 2, 1000.0, 1000.0, 0.05),
        ("01", 9, 1, 50_000.0, 50_000.0, None),
        ("02", 1, 2, 600.0, 600.0, 0.04),
    ],
    indicators.metro_affordability: [
        (WEST, "Metro", 100, 2, 1, 400.0, 4.0, 14, 10 / 14),
        (EAST, "Metro", 200, 1, 0, 600.0, 3.0, 0, None),
    ],
    indicators.tract_affordability: [
        (T1, A, WEST, 700.0, 100, 7.0, AT_RISK),
        (T2, B, WEST, None, 100, None, NO_DATA),
        (T3, C, EAST, 0.0, 200, 0.0, NO_DATA),
    ],
    indicators.affordable_block_share: [
        (A, WEST, 4, 3, 0, 1, 0.75),
        (B, WEST, 1, 0, 0, 1, 0.0),
        (C, EAST, 2, 2, 0, 0, 1.0),
    ],
    indicators.class_shares_by_state: [
        (state, category, *CLASS_SHARES.get((state, category), (0, 0.0, None)))
        for state in ("01", "02", "all")
        for category in CATEGORIES
    ],
    indicators.least_affordable_places: [
        (WEST, 1, B, "Town", 10.0, 10 / 6.5),
        (WEST, 2, A, "Town", 3.0, 3 / 6.5),
        (EAST, 1, C, "Town", 3.0, 1.0),
    ],
    indicators.national_ratio_ranks: [
        (B, "01", 10.0, 1, 1, 1.0),
        (A, "01", 3.0, 2, 2, 2 / 3),
        (C, "02", 3.0, 2, 1, 2 / 3),
    ],
    indicators.class_agreement: [
        (INCLUSIVE, INCLUSIVE, 1, 0, 1, 300 / 490),
        (EXCLUSIONARY, EXTREMELY, 1, 1, 0, None),
        (INCLUSIVE, HIGHLY, 1, 0, 1, 30.0),
        (NO_DATA, HIGHLY, 1, 0, 0, None),
    ],
    indicators.ratio_margins: [
        (A, 4.9, 0.49, INCLUSIVE, AT_RISK, False),
        (C, 0.1, 0.2, HIGHLY, HIGHLY, True),
    ],
    indicators.metro_value_sorting: [
        (
            WEST,
            2,
            5,
            WITHIN_VARIANCE,
            TOTAL_VARIANCE - WITHIN_VARIANCE,
            1 - WITHIN_VARIANCE / TOTAL_VARIANCE,
        )
    ],
    revisions.block_value_history: [
        (2, f"{T1}1001", 900.0, None, DAY[1], DAY[2], False),
        (4, f"{T1}1001", 5000.0, None, DAY[3], None, True),
        (6, f"{T2}1001", None, None, DAY[1], None, True),
    ],
    revisions.refresh_changed_places: [(A, 300.0, 700.0, "updated")],
    comparisons.class_changes_after_revisions: [
        (A, "Town", 3.0, 7.0, INCLUSIVE, AT_RISK)
    ],
}


@pytest.fixture(scope="module")
def country(spark, tmp_path_factory):
    def make_crosswalk_row(block, place, population):
        ids = {
            "county": block[:5],
            "tract": block[5:11],
            "block": block[11:],
            "state": place[:2],
            "place": place[2:],
        }
        name = "Town" if place in SHAPES else None
        return ids | {
            "src_file": block,
            "line_no": 3,
            "stab": "AA",
            "placename": name,
            "pop20": population,
        }

    def make_response(response_id, table_code, records):
        payload = json.dumps(
            [["GEO_ID", f"{table_code}_001E", f"{table_code}_001M"], *records]
        )
        return {
            "response_id": response_id,
            "table_code": table_code,
            "fetched_at": make_timestamp(1),
            "payload": payload,
        }

    def make_revision(revision_id, block, day, value):
        block_fields = {
            "block_2020": block,
            "p50_avm_202312": value,
            "withdrawn": value is None,
        }
        return block_fields | {
            "revision_id": revision_id,
            "revised_at": make_timestamp(day),
            "received_at": make_timestamp(9),
        }

    return write_tables(
        tmp_path_factory.mktemp("worked"),
        block_values=[
            {
                "block_2020": block,
                "p50_avm_202312": value,
                "avg_annual_hpa_2012_2024": appreciation,
            }
            for block, (*_, rows) in BLOCKS.items()
            for value, appreciation in rows
        ],
        block_crosswalk=[
            make_crosswalk_row(block, place, population)
            for block, (place, population, _) in BLOCKS.items()
            if place
        ],
        survey_responses=[
            make_response(response_id, *response)
            for response_id, response in enumerate(RESPONSES)
        ],
        place_shapes=[
            {
                "geoid": place,
                "namelsad": "Town",
                "stusps": place[:2],
                "geometry": geometry([[box(*bounds)]]),
            }
            for place, bounds in SHAPES.items()
        ],
        cbsa_shapes=[
            {
                "geoid": metro,
                "name": "Metro",
                "geometry": geometry([[box(west, 0, west + 1, 1)]]),
            }
            for west, metro in enumerate([WEST, EAST])
        ],
        block_revisions=[make_revision(*revision) for revision in REVISIONS],
    ).path


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_rows(spark, country, job):
    result_df = job(spark, country)
    assert_same_rows(
        result_df,
        [dict(zip(result_df.columns, row, strict=True)) for row in EXPECTED[job]],
    )


def test_survey_cells_preserve_raw_text_and_align_with_header(spark, tables):
    payloads = [
        json.dumps([["A", "b"], ["x\n", None, "beyond"], [" y"]]),
        '[["header"]]',
        '[["cut"], ["off',
        None,
    ]
    responses = [
        {"response_id": i, "table_code": "Z", "payload": payload}
        for i, payload in enumerate(payloads)
    ]
    assert sorted(
        downloads.read_survey_cells(
            spark, tables(survey_responses=responses).path
        ).collect()
    ) == [
        (0, "Z", 1, 1, "a", "x\n"),
        (0, "Z", 1, 2, "b", None),
        (0, "Z", 2, 1, "a", " y"),
        (0, "Z", 2, 2, "b", None),
    ]
