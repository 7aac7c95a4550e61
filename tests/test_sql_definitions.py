"""Test that each job expressible in SQL returns the same rows as its DuckDB reference query."""

import pytest

from homeground.plans import (
    affordability,
    comparisons,
    downloads,
    exports,
    home_values,
    indicators,
    maps,
    overlays,
    quality,
    revisions,
    survey,
    value_statistics,
)
from tests.support import assert_same_rows

JOBS = [
    home_values.clean_crosswalk,
    home_values.place_home_values,
    home_values.tract_home_values,
    survey.metro_incomes,
    survey.place_survey_values,
    downloads.read_survey_cells,
    overlays.place_metro_assignment,
    affordability.place_ratios_raw,
    affordability.place_affordability,
    exports.data_dictionary,
    maps.map_layer,
    maps.map_legend,
    maps.map_extent,
    maps.map_tile_index,
    quality.rollup_checks,
    quality.dropped_places,
    quality.validate_block_values,
    quality.crosswalk_coverage,
    quality.crosswalk_conflicts,
    quality.survey_conflicts,
    value_statistics.value_medians_all_levels,
    value_statistics.weighted_place_values,
    value_statistics.place_value_spread,
    value_statistics.block_value_outliers,
    value_statistics.tract_place_allocation,
    value_statistics.appreciation_by_value_decile,
    indicators.metro_affordability,
    indicators.tract_affordability,
    indicators.affordable_block_share,
    indicators.class_shares_by_state,
    indicators.least_affordable_places,
    indicators.national_ratio_ranks,
    indicators.class_agreement,
    indicators.ratio_margins,
    indicators.metro_value_sorting,
    revisions.merge_block_revisions,
    revisions.refresh_changed_places,
    revisions.block_value_history,
    comparisons.class_changes_after_revisions,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_its_sql_definition(spark, sample, job):
    assert_same_rows(job(spark, sample.path), sample.expected(job.__name__))
