"""Compare affordability classes and place boundaries between releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeground.functions.geometry import zero_if_negligible
from homeground.operators.overlay import compute_area_changes
from homeground.operators.ranking import first_per_key
from homeground.plans.downloads import parse_boundary_files
from homeground.plans.layers import read_places
from homeground.plans.ratios import category, rounded
from homeground.plans.revisions import revised_place_medians
from homeground.plans.study import Study
from homeground.session import checkpoint, run_concurrently
from homeground.sources.tables import read_table


def class_changes_after_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places whose affordability class changes when the block corrections are applied.

    Previews the effect of a revision feed on the published map before it is merged. Writes no output, and
    only reclassifies places with corrected blocks.
    """
    study = Study.of(spark, data_dir)
    ratios, revised_medians = run_concurrently(
        spark, lambda: study.ratios, lambda: checkpoint(revised_place_medians(study))
    )
    return (
        ratios.join(
            revised_medians.selectExpr("place_2020_id", "avm_2023 AS new_avm"),
            "place_2020_id",
        )
        .select(
            "place_2020_id",
            "place_name",
            rounded("avm_income_ratio").alias("old_ratio"),
            rounded(F.try_divide("new_avm", "cbsa_income_2022")).alias("new_ratio"),
        )
        .withColumns(
            {
                "old_category": category("old_ratio"),
                "new_category": category("new_ratio"),
            }
        )
        .filter("old_category != new_category")
    )


def boundary_vintage_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area each place gained and lost relative to the earlier, downloaded boundary vintage.

    A change in a median may only reflect an annexation. Returns one row per place with a geometry in both vintages.
    Downloads are deduplicated to the first geometry per place by file path and position. Areas are in square degrees.
    """
    downloads = parse_boundary_files(
        read_table(spark, data_dir, "boundary_files")
    ).dropna()
    previous_boundaries = first_per_key(
        downloads, ["place_2020_id"], ["file_path", "position"]
    )
    changes = compute_area_changes(
        checkpoint(previous_boundaries), read_places(spark, data_dir), "place_2020_id"
    )
    return changes.select(
        "place_2020_id",
        *(zero_if_negligible(name).alias(name) for name in changes.columns[1:]),
    )


JOBS = (class_changes_after_revisions, boundary_vintage_changes)
