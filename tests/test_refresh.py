"""End-to-end tests for the refresh pipeline: output rows, stopping on failed checks and resuming."""

import pytest

from homeground.operators.checks import ChecksFailedError
from homeground.plans.layers import PLACE_ATTRIBUTES
from homeground.plans.refresh import Refresh, full_refresh
from homeground.sinks.output import Output
from homeground.sources.stored import read_geoparquet
from tests import brute_force as brute
from tests.odd_world import make_survey_response
from tests.support import assert_same_rows, collect_by_key, geometry, polygons

EXPORTS = ("places_geojson", "places_shapefile", "data_dictionary", "map_layer")


def test_resumes_correctly_after_interruption_and_failed_checks(
    spark, world, tables, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "out")
    output = Output.at(spark, output_dir)

    def compute_ratios(_pipeline):
        output.next_version("place_ratios_raw").write("part-0.csv", b"half a line")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Refresh, "compute_ratios", compute_ratios)
        full_refresh(spark, world.path, output_dir)
    with pytest.raises(ChecksFailedError, match="place_count"):
        full_refresh(spark, world.path, output_dir, stop_on_failed_checks=True)
    assert output.has("stage_checks") and not any(map(output.has, EXPORTS))

    result = collect_by_key(
        full_refresh(spark, world.path, output_dir), "place_2020_id"
    )
    for name in (
        "place_home_values",
        "metro_incomes",
        "place_land_boundaries",
        "place_affordability",
        *EXPORTS,
    ):
        assert len(output.attempts(name)) == len(output.versions(name)) == 1

    boundaries = read_geoparquet(
        output.current("place_land_boundaries"), PLACE_ATTRIBUTES
    )
    boundaries = collect_by_key(
        boundaries.toDF("geoid", "namelsad", "stusps", "geometry"), "geoid"
    )
    assert all(
        brute.parse_wkt(row.pop("wkt")) == polygons(boundaries[key])
        for key, row in result.items()
    )
    unchanged = {
        name: world.table(name)
        for name in (
            "block_values",
            "block_crosswalk",
            "survey_responses",
            "cbsa_shapes",
        )
    }
    assert_same_rows(
        list(result.values()),
        tables(place_shapes=list(boundaries.values()), **unchanged).expected(
            "place_affordability"
        ),
    )


def test_reruns_only_stages_downstream_of_changed_input(spark, tables, tmp_path):
    shape = geometry([[brute.box(0, 0, 0.1, 0.1)]])
    output_dir = str(tmp_path / "out")
    data = tables(
        place_shapes=[{"geoid": "0100001", "stusps": "AA", "geometry": shape}],
        cbsa_shapes=[{"geoid": "10000", "name": "A", "geometry": shape}],
        survey_responses=[
            make_survey_response(1, "B19013", {"10000": "100"}),
            make_survey_response(2, "B25077", {"0100001": "300"}),
        ],
    )
    with pytest.raises(ChecksFailedError):
        full_refresh(spark, data.path, output_dir, stop_on_failed_checks=True)
    tables(survey_responses=[make_survey_response(3, "B19013", {"10000": "50"})])
    assert [
        row.census_income_ratio
        for row in full_refresh(spark, data.path, output_dir).collect()
    ] == [6]
    datasets = (
        "place_home_values",
        "place_land_boundaries",
        "metro_incomes",
        "place_affordability",
    )
    assert [len(Output.at(spark, output_dir).versions(name)) for name in datasets] == [
        1,
        1,
        2,
        2,
    ]
