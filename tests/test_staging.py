"""End-to-end test from raw downloaded files to a classified place."""

import json

import pytest

from homeground.folders import Folder
from homeground.functions.geometry import GEOMETRY_TYPE
from homeground.plans.quality import Expectations
from homeground.plans.refresh import full_refresh
from homeground.plans.staging import stage_downloads
from homeground.sinks.shapefiles import write_shapefiles
from tests import brute_force as brute
from tests.plain_formats import BLOCK_COLUMNS, build_zip
from tests.support import create_df, geometry

LAYERS = {
    "places": (
        {"GEOID": "0811810", "NAMELSAD": "Example city", "STUSPS": "CO"},
        brute.box(0, 0, 0.2, 0.2),
    ),
    "metros": ({"GEOID": "15860", "NAME": "Example, CO"}, brute.box(0, 0, 1, 1)),
    "counties": (
        {"GEOID": "08043", "STATEFP": "08", "COUNTYFP": "043", "STUSPS": "CO"},
        brute.box(0, 0, 1, 1),
    ),
    "water": (
        {"HYDROID": "11", "FULLNAME": "Example Lake"},
        brute.box(0.1, 0.1, 0.3, 0.3),
    ),
}
SINGLE_PLACE_EXPECTATIONS = Expectations(
    known_place_id="0811810",
    known_place_name="Example city",
    known_metro_name="Example",
    valued_places_above=0,
    released_places_above=0,
    valued_states=1,
    released_states=1,
    state_without_values="08",
)
FILES = {
    "values/blocks.zip": build_zip(
        {"datablock_1.csv": ",".join(BLOCK_COLUMNS) + "\n080430201001000,500000,0.05"}
    ),
    "crosswalk/xwalk2022.csv": b"names\nlabels\n08043,0201.00,1000,08,11810,CO,Example,5,1",
    "survey/B19013.json": json.dumps(
        [["GEO_ID", "B19013_001E"], ["US15860", "50000"]]
    ).encode(),
    "survey/B25077_CO2.json": json.dumps(
        [["GEO_ID", "B25077_001E"], ["US0811810", "400000"]]
    ).encode(),
}


def test_builds_release_from_raw_downloads(spark, tmp_path):
    downloads_dir = tmp_path / "downloads"
    for name, content in FILES.items():
        (downloads_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (downloads_dir / name).write_bytes(content)
    for name, (attributes, ring) in LAYERS.items():
        schema = ", ".join(
            [
                *(f"{column} string" for column in attributes),
                f"geometry {GEOMETRY_TYPE}",
            ]
        )
        layer_df = create_df(
            spark, [(*attributes.values(), geometry([[ring]]))], schema
        )
        write_shapefiles(layer_df, Folder(spark, str(downloads_dir / name)))
    next(downloads_dir.glob("water/*.zip")).rename(
        downloads_dir / "water" / "2020_08043_water.zip"
    )

    row_counts = stage_downloads(
        spark, str(downloads_dir), str(tmp_path / "tables")
    ).collect()
    assert [row.rows for row in row_counts] == [1, 1, 2, 1, 1, 1, 1]
    (place,) = full_refresh(
        spark,
        str(tmp_path / "tables"),
        stop_on_failed_checks=True,
        expect=SINGLE_PLACE_EXPECTATIONS,
    ).collect()
    assert (place.cbsa_name, place.avm_income_ratio, place.census_income_ratio) == (
        "Example, CO",
        10,
        8,
    )
    assert brute.area(brute.parse_wkt(place.wkt)) == pytest.approx(0.03)
