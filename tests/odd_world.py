"""Generate small synthetic input tables with far more edge cases than real data.

Shapes are generated randomly on a coarse lattice, so most are invalid and many touch at vertices or
in the middle of an edge. Some places and metros have identical geometries. The data includes nulls,
NaN, duplicates, invalid IDs and skewed block counts per place.
"""

import json
import math
import random

from tests.brute_force import box, ring
from tests.support import geometry, make_timestamp

STATES = {"01": "AA", "07": "BB", "72": "CC"}
PLACES, WATER_PIECES, METROS = 240, 300, 6
COINCIDENT_PLACE_COUNT = 36


def lattice_to_lon_lat(x, y):
    return -103 + x / 32, 28.5 + y / 32


def random_shape(rng):
    if rng.random() < 0.04:
        return rng.choice([None, geometry([])])
    x, y = rng.randrange(75), rng.randrange(55)

    def sample_point():
        return lattice_to_lon_lat(x + rng.randint(-2, 2), y + rng.randint(-2, 2))

    def sample_ring():
        points = (
            box(*sample_point(), *sample_point())
            if rng.random() < 0.4
            else ring(*(sample_point() for _ in range(rng.randint(2, 5))))
        )
        if (
            rng.random() < 0.3
        ):  # Add a slightly offset midpoint that simplification may remove.
            points.insert(1, [(a + b) / 2 + 2**-11 for a, b in zip(*points[:2])])
        return points[:-1] if rng.random() < 0.05 else points[:: rng.choice([1, -1])]

    return geometry(
        [
            [sample_ring() for _ in range(rng.choice([1, 1, 2]))]
            for _ in range(rng.choice([1, 1, 2]))
        ]
    )


def make_coincident_shape(index):
    """Return one of four boxes: two that share an edge, one that touches at a corner and one with zero area."""
    bounds = [
        (30, 0, 39, 9),
        (30, 0, 39, 9),
        (39, 0, 42, 4),
        (27, -3, 30, 0),
        (30, 30, 35, 30),
    ][index % 5]
    return geometry(
        [[box(*lattice_to_lon_lat(*bounds[:2]), *lattice_to_lon_lat(*bounds[2:]))]]
    )


def make_metro_shape(index):
    """Return a metro polygon adjacent to its row neighbours, with a hole touching its western boundary."""
    x, y = index % 3 * 22, index // 3 * 26
    shell = [(0, 0), (22, 0), (22, 18), (10, 24), (0, 19)]
    hole = [(0, 5), (6, 5), (6, 11)]
    return geometry(
        [
            [
                ring(*(lattice_to_lon_lat(x + dx, y + dy) for dx, dy in offsets))
                for offsets in (shell, hole)
            ]
        ]
    )


def make_survey_response(response_id, table_code, estimates):
    payload = json.dumps(
        [
            ["GEO_ID", f"{table_code}_001E"],
            *([f"US{key}", value] for key, value in estimates.items()),
        ]
    )
    return {
        "response_id": response_id,
        "table_code": table_code,
        "fetched_at": make_timestamp(1),
        "payload": payload,
    }


def blocks(rng, price_levels, county="001"):
    value_rows, crosswalk_lines = [], []
    for index, (place, price_level) in enumerate(price_levels.items()):
        for _ in range(600 if index == 0 else 10):
            line = {"src_file": f"a{county}", "line_no": len(crosswalk_lines)}
            line |= {
                "county": place[:2] + county,
                "block": f"{len(crosswalk_lines):04}",
            }
            line |= {
                "tract": f"{index // 9:04}.00",
                "state": place[:2],
                "place": place[2:],
                "stab": "AA",
            }
            line |= dict(
                zip(
                    ("intptlon", "intptlat"),
                    lattice_to_lon_lat(rng.randrange(150) / 2, rng.randrange(110) / 2),
                )
            )
            value = rng.choices(
                [
                    round(price_level * rng.lognormvariate(0, 0.1)),
                    None,
                    math.nan,
                    0,
                    -5,
                ],
                [60, 1, 1, 1, 1],
            )
            row = {
                "block_2020": line["county"]
                + line["tract"].replace(".", "")
                + line["block"]
            }
            row |= {
                "p50_avm_202312": value[0],
                "avg_annual_hpa_2012_2024": rng.gauss(0.06, 0.01),
            }
            value_rows += [row] * (
                0 if place.startswith("72") else rng.choice([1] * 20 + [2])
            )
            null_column = rng.choice(
                ["tract", "state", "place", "placename", "intptlon", *["afact"] * 100]
            )
            crosswalk_lines.append(line | {"placename": place, null_column: None})
    return (
        value_rows
        + [{"block_2020": key, "p50_avm_202312": 1.0} for key in (None, "", "1 ")],
        crosswalk_lines,
    )


def random_tables(rng):
    price_levels = {
        f"{list(STATES)[n % 3]}{n:05}": rng.lognormvariate(12.9, 0.5)
        for n in range(PLACES)
    }
    value_rows, crosswalk_lines = blocks(rng, price_levels)
    estimates = {
        place: rng.choices(
            [
                str(round(price_level * rng.lognormvariate(-0.2, 0.1))),
                None,
                "-666666666",
            ],
            [30, 1, 1],
        )[0]
        for place, price_level in price_levels.items()
    }
    names = [
        "Plain city",
        'Ca\N{LATIN SMALL LETTER N WITH TILDE}on "Old", & Co ',
        "",
        None,
    ]
    water = [
        {
            "hydroid": n,
            "statefp": rng.choice(list(STATES)),
            "countyfp": "001",
            "geometry": random_shape(rng),
        }
        for n in range(WATER_PIECES)
    ]
    places = [
        {
            "geoid": key,
            "namelsad": rng.choice(names),
            "stusps": STATES[key[:2]],
            "geometry": random_shape(rng),
        }
        for key in price_levels
    ]
    unlisted_water = [
        row | {"countyfp": "999", "geometry": random_shape(rng)} for row in water[:9]
    ]
    return {
        "block_values": value_rows,
        "block_crosswalk": crosswalk_lines
        + [
            line | {"src_file": "b", "place": "99999"} for line in crosswalk_lines[::50]
        ],
        "survey_responses": [
            make_survey_response(1, "B25077", estimates),
            make_survey_response(
                2, "B19013", {f"{n:05}": "50000" if n else "0" for n in range(METROS)}
            ),
        ],
        "place_shapes": places,
        "cbsa_shapes": [
            *(
                {
                    "geoid": f"{n:05}",
                    "name": f"Metro {n}",
                    "geometry": make_metro_shape(n),
                }
                for n in range(METROS)
            ),
            {"geoid": "99998", "name": "Empty", "geometry": geometry([])},
            {"geoid": "99999", "name": "Missing"},
        ],
        "county_list": [
            {"geoid": f"{code}001", "statefp": code, "countyfp": "001", "stusps": name}
            for code, name in STATES.items()
        ],
        "water_shapes": water + water[:5] + unlisted_water,
    }


def generate_coincident_tables(rng):
    """Return extra rows: places and metros with identical geometries, and a place with values but no shape row."""
    price_levels = {
        f"019{n:04}": rng.lognormvariate(12.7, 0.5)
        for n in range(COINCIDENT_PLACE_COUNT + 1)
    }
    value_rows, crosswalk_lines = blocks(rng, price_levels, county="002")
    estimates = {
        place: str(round(0.8 * price_level))
        for place, price_level in price_levels.items()
    }
    return {
        "block_values": value_rows,
        "block_crosswalk": crosswalk_lines,
        "survey_responses": [make_survey_response(3, "B25077", estimates)],
        "place_shapes": [
            {
                "geoid": key,
                "namelsad": "Copy",
                "stusps": "AA",
                "geometry": make_coincident_shape(index),
            }
            for index, key in zip(range(COINCIDENT_PLACE_COUNT), price_levels)
        ],
        "cbsa_shapes": [
            {"geoid": f"5000{n}", "name": f"Copy {n}", "geometry": make_metro_shape(1)}
            for n in range(2)
        ],
    }


def generate_edge_case_tables(seed=1):
    rng = random.Random(seed)
    tables = random_tables(rng)
    extra_tables = generate_coincident_tables(rng)
    return {name: rows + extra_tables.get(name, []) for name, rows in tables.items()}
