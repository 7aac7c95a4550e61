"""Data quality checks on inputs, intermediate tables and the release. Failures are reported as rows, not raised."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeground.functions import shapes
from homeground.functions.geometry import EPSILON, polygon_count, get_polygons
from homeground.functions.ids import UNKNOWN_STATE, is_block_id, parent_id
from homeground.functions.numbers import nan_to_null
from homeground.operators import checks
from homeground.operators.checks import Check, run_checks
from homeground.operators.joins import join_aggregated
from homeground.operators.quantiles import exact_medians
from homeground.plans.exports import COLUMN_DESCRIPTIONS
from homeground.plans.home_values import (
    GROWTH,
    VALUE,
    in_named_place,
    find_name_conflicts,
    deduplicate_crosswalk,
    tract_medians,
    with_ids,
)
from homeground.plans.layers import erase_water, read_places, read_water
from homeground.plans.ratios import CATEGORIES, NO_DATA
from homeground.plans.study import Study
from homeground.plans.survey import (
    RECORD_ORDER_COLUMNS,
    extract_area_records,
    validate_responses,
)
from homeground.session import checkpoint, run_concurrently
from homeground.sinks.output import Output
from homeground.sources.tables import read_table


@dataclass(frozen=True)
class Expectations:
    """Expected values and thresholds for a complete national release."""

    known_place_id: str = "0744100"
    known_place_name: str = "Grand Ulvermere city"
    known_metro_name: str = "Grand Ulvermere"
    valued_places_above: int = 30_000
    released_places_above: int = 20_000
    valued_states: int = 51
    released_states: int = 52
    state_without_values: str = "72"
    median_value_above: float = 200_000
    ratio_tolerance: float = 0.1


NATIONAL_EXPECTATIONS = Expectations()


def build_rollup_report(
    places: DataFrame,
    tracts: DataFrame,
    conflicts: DataFrame,
    expect: Expectations = NATIONAL_EXPECTATIONS,
) -> DataFrame:
    """Run checks on the place medians, the tract ids and the output of `find_name_conflicts`."""
    extra_name_count = F.coalesce(F.sum(F.col("names") - 1), F.lit(0))
    national_median = exact_medians(
        places.withColumn("nation", F.lit(0)), ["nation"], {"median": "avm_2023"}
    )
    place_checks = [
        checks.expect_one_row(
            "known_place", F.col("place_2020_id") == expect.known_place_id
        ),
        checks.expect_row_count_above("place_count", expect.valued_places_above),
        checks.expect_distinct_count(
            "place_states", parent_id("place_2020_id", "state"), expect.valued_states
        ),
    ]
    check_suites = (
        (
            conflicts,
            [Check("repeated_places", extra_name_count, lambda count: count == 0)],
        ),
        (places, place_checks),
        (
            tracts,
            [
                checks.expect_distinct_count(
                    "tract_states",
                    parent_id("tract_2020_id", "state"),
                    expect.valued_states,
                )
            ],
        ),
        (
            national_median,
            [
                checks.exceeds(
                    "median_value", F.max("median"), expect.median_value_above
                )
            ],
        ),
    )
    return reduce(
        DataFrame.union, (run_checks(df, suite, "double") for df, suite in check_suites)
    )


def with_validity(layer: DataFrame) -> DataFrame:
    """Replace the geometry column with a `has_shape` flag and the geometry's validation error, `fault`."""
    validity_columns = {
        "has_shape": F.isnotnull("geometry"),
        "fault": shapes.fault(get_polygons("geometry")),
    }
    return layer.withColumns(validity_columns).drop("geometry")


def build_land_report(land: DataFrame, landless_places: DataFrame) -> DataFrame:
    """Check the stored land layer for invalid geometries and missing places. `land` must have a `fault` column."""
    validity_report = run_checks(
        land, [checks.expect_no_rows("invalid_land_shapes", F.isnotnull("fault"))]
    )
    return validity_report.union(
        run_checks(
            landless_places, [checks.expect_no_rows("places_without_land", F.lit(True))]
        )
    )


def build_release_report(
    places: DataFrame, expect: Expectations = NATIONAL_EXPECTATIONS
) -> DataFrame:
    """Run checks on the classified places, which must have the columns added by `with_validity`."""
    return run_checks(
        places,
        [
            checks.expect_row_count_above("place_count", expect.released_places_above),
            checks.expect_columns("missing_columns", places, COLUMN_DESCRIPTIONS),
            checks.expect_any_rows(
                f"state_{expect.state_without_values}",
                F.col("place_2020_id").startswith(expect.state_without_values),
            ),
            checks.expect_distinct_count(
                "state_codes",
                parent_id("place_2020_id", "state"),
                expect.released_states,
            ),
            checks.expect_values_in_set(
                "bad_categories", "avm_income_ratio_category", CATEGORIES
            ),
            checks.unique("repeated_ids", "place_2020_id"),
            checks.expect_approx_equal(
                "ratio_mismatches",
                "avm_income_ratio",
                F.try_divide("avm_2023", "cbsa_income_2022"),
                expect.ratio_tolerance,
                where=F.isnotnull("avm_2023") & F.isnotnull("cbsa_income_2022"),
            ),
            checks.expect_not_null("null_ids", "place_2020_id"),
            checks.expect_not_null("null_place_names", "place_name"),
            checks.expect_not_null("null_cbsa_names", "cbsa_name"),
            checks.expect_any_rows("shapes_present", F.col("has_shape")),
            checks.expect_no_rows("invalid_shapes", F.isnotnull("fault")),
            checks.expect_first_match(
                "known_metro",
                where=F.col("place_name") == expect.known_place_name,
                order="place_2020_id",
                expected=F.col("cbsa_name").startswith(expect.known_metro_name),
            ),
        ],
    )


def build_study_report(
    study: Study, expect: Expectations = NATIONAL_EXPECTATIONS
) -> DataFrame:
    """Run `build_release_report` on a study. Geometries are validated on read to avoid shuffling them."""
    validity = with_validity(
        read_places(study.spark, study.data_dir).select("place_2020_id", "geometry")
    )
    classified, checkpointed_validity = run_concurrently(
        study.spark, lambda: study.classified, lambda: checkpoint(validity)
    )
    return build_release_report(
        classified.join(checkpointed_validity, "place_2020_id"), expect
    )


def screen_block_values(block_values: DataFrame) -> DataFrame:
    """Return each distinct row per validation `outcome`, with the number of input rows in `copies`.

    Identical rows are aggregated first, so even heavily duplicated rows are shuffled only once.
    """
    measures = F.struct(VALUE, GROWTH)
    row_counts = checkpoint(
        block_values.groupBy(
            "block_2020", *(nan_to_null(name).alias(name) for name in (VALUE, GROWTH))
        ).count()
    )
    conflicts = row_counts.groupBy("block_2020").agg(
        (F.min(measures) != F.max(measures)).alias("conflicts")
    )
    id_error = (
        F.when(F.isnull("block_2020"), "null_id")
        .when(~is_block_id("block_2020"), "malformed_id")
        .when(F.col("conflicts"), "conflicting_id")
    )
    value_outcome = (
        F.when(F.isnull(VALUE), "no_value")
        .when(F.col(VALUE) <= 0, "not_positive")
        .otherwise("ok")
    )
    outcomes_sql = """inline(array(
        struct(coalesce(for_all, for_first) AS outcome, if(for_all IS NULL, 1, count) AS copies),
        struct('repeated_row' AS outcome, if(for_all IS NULL, count - 1, 0) AS copies)))"""
    return (
        join_aggregated(
            row_counts, conflicts.filter("conflicts"), ["block_2020"], "left"
        )
        .withColumns({"for_all": id_error, "for_first": value_outcome})
        .selectExpr("block_2020", VALUE, GROWTH, outcomes_sql)
        .filter("copies > 0")
    )


def rollup_checks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    expect: Expectations = NATIONAL_EXPECTATIONS,
) -> DataFrame:
    """Validate the roll-ups: unique ids, a known place, row count, state coverage and a plausible median.

    Returns one row per check against `expect`. Writes `rollup_checks` and `areas_per_state`.
    """
    study = Study.of(spark, data_dir)
    output = Output.at(spark, output_dir)
    places, tracts = run_concurrently(
        spark,
        lambda: study.place_values,
        lambda: checkpoint(tract_medians(study.table("block_values"))),
    )
    counts_by_state = (
        tracts.select(
            parent_id("tract_2020_id", "state").alias("state_code"),
            F.lit(True).alias("is_tract"),
        )
        .union(places.select(parent_id("place_2020_id", "state"), F.lit(False)))
        .groupBy("state_code")
        .agg(
            F.count_if("is_tract").alias("tracts"),
            F.count_if(~F.col("is_tract")).alias("places"),
        )
    )
    report, _ = run_concurrently(
        spark,
        lambda: output.table(
            "rollup_checks",
            build_rollup_report(
                places, tracts, find_name_conflicts(study.matched), expect
            ),
        ),
        lambda: output.publish("areas_per_state", counts_by_state),
    )
    return report


def boundary_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check per state that erasing water removes no place, and count missing and invalid geometries.

    A place is `lost` if it had area but is fully covered by its state's water. A state passes only if all
    its places retain some land. Writes `lost_places`.
    """
    places = read_places(spark, data_dir).drop("place_name")
    has_no_area = F.coalesce("area_before", F.lit(0.0)) <= EPSILON
    outcomes = checkpoint(
        erase_water(places, read_water(spark, data_dir)).select(
            "state",
            "place_2020_id",
            has_no_area.alias("shapeless"),
            (~has_no_area & (F.col("area") <= EPSILON)).alias("lost"),
        )
    )
    Output.at(spark, output_dir).publish(
        "lost_places", outcomes.filter("lost").select("state", "place_2020_id")
    )
    return (
        outcomes.join(with_validity(places.drop("state")), "place_2020_id")
        .groupBy("state")
        .agg(
            F.count("*").alias("places"),
            F.count_if("shapeless").alias("shapeless"),
            F.count("fault").alias("invalid"),
            F.count_if("lost").alias("lost"),
            F.expr("min(if(lost, place_2020_id, NULL)) AS first_lost"),
        )
        .selectExpr(
            "*",
            "places - shapeless - lost AS with_land",
            "shapeless + lost = 0 AS passed",
        )
    )


def release_checks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    expect: Expectations = NATIONAL_EXPECTATIONS,
) -> DataFrame:
    """Validate the classified places before release: row count, coverage, ids, ratios, names and geometries.

    Returns one row per check against `expect`. Writes `release_checks`.
    """
    return Output.at(spark, output_dir).table(
        "release_checks", build_study_report(Study.of(spark, data_dir), expect)
    )


def dropped_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the places that are missing from the map, with the reason each was dropped.

    Every place appears exactly once across this result and `map_layer`.
    """
    study = Study.of(spark, data_dir)
    categories = study.classified.select("place_2020_id", "avm_income_ratio_category")
    reason = (
        F.when(F.coalesce("polygons", F.lit(0)) == 0, "no_shape")
        .when(F.isnull("cbsa_2020_id"), "no_metro")
        .when(F.isnull("has_income"), "no_income_row")
        .when(F.isnull("has_survey_value"), "no_survey_row")
        .when(F.isnull("avm_income_ratio_category"), "no_ratio")
        .when(F.col("avm_income_ratio_category") == NO_DATA, "no_class")
    )
    metro_assignment = study.assignment.select("place_2020_id", "cbsa_2020_id").join(
        study.incomes.selectExpr("cbsa_2020_id", "true AS has_income"),
        "cbsa_2020_id",
        "left",
    )
    return (
        study.places.select(
            "place_2020_id", "state", polygon_count("geometry").alias("polygons")
        )
        .join(metro_assignment, "place_2020_id", "left")
        .join(
            study.survey_values.selectExpr("place_2020_id", "true AS has_survey_value"),
            "place_2020_id",
            "left",
        )
        .join(categories, "place_2020_id", "left")
        .select("place_2020_id", "state", "cbsa_2020_id", reason.alias("reason"))
        .dropna(subset="reason")
    )


def validate_block_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the input block values, quarantine invalid rows and count the outcomes per state.

    Writes `screened_block_values`, in which identical rows with the same outcome are deduplicated and
    counted in `copies`.
    """
    validated = screen_block_values(read_table(spark, data_dir, "block_values"))
    with_reason = validated.withColumn("reason", F.nullif("outcome", F.lit("ok"))).drop(
        "outcome"
    )
    Output.at(spark, output_dir).screen("screened_block_values", with_reason)
    state_code = F.when(
        is_block_id("block_2020"), parent_id("block_2020", "state")
    ).otherwise(UNKNOWN_STATE)
    return validated.groupBy(state_code.alias("state_code"), "outcome").agg(
        F.sum("copies").alias("row_count")
    )


def crosswalk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched blocks between the value table and the crosswalk, per state.

    Distinct block ids are counted without normalization. `match_share` is the fraction of the value table's
    ids found in the crosswalk.
    """
    value_block_ids = (
        read_table(spark, data_dir, "block_values")
        .select("block_2020")
        .dropna()
        .distinct()
    )
    crosswalk = deduplicate_crosswalk(read_table(spark, data_dir, "block_crosswalk"))
    return (
        value_block_ids.withColumn("in_values", F.lit(True))
        .join(
            crosswalk.select("block_2020", in_named_place().alias("named")),
            "block_2020",
            "full",
        )
        .groupBy(parent_id("block_2020", "state").alias("state_code"))
        .agg(
            F.expr("count_if(in_values AND named IS NOT NULL) AS matched"),
            F.expr("count_if(named IS NULL) AS values_only"),
            F.expr("count_if(in_values IS NULL) AS crosswalk_only"),
            F.expr("count_if(in_values AND named) AS in_named_place"),
        )
        .selectExpr("*", "try_divide(matched, matched + values_only) AS match_share")
    )


def crosswalk_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the blocks mapped to multiple places, and whether their first crosswalk row has the primary place.

    The primary place is the one that contains the largest share of the block.
    """
    largest_share_order_sql = "if(place_2020_id IS NULL, NULL, struct(afact IS NULL, -afact + 0, src_file, line_no))"
    return (
        with_ids(read_table(spark, data_dir, "block_crosswalk"))
        .dropna(subset="block_2020")
        .groupBy("block_2020")
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct("place_2020_id").alias("places"),
            F.expr("min_by(place_2020_id, struct(src_file, line_no)) AS kept_place"),
            F.expr(
                f"min_by(place_2020_id, {largest_share_order_sql}) AS largest_place"
            ),
        )
        .filter("places > 1")
        .selectExpr("*", "kept_place <=> largest_place AS agrees")
    )


def survey_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the areas with conflicting estimates in the saved survey responses, and which estimate was kept.

    `amount_lost` flags the areas whose latest record has no valid amount although an older record had one.
    """
    records = extract_area_records(
        validate_responses(read_table(spark, data_dir, "survey_responses"))
    )
    amount = F.when(F.col("estimate") >= 0, F.col("estimate"))
    return (
        records.groupBy("table_code", "area_id")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct(F.struct("estimate")).alias("estimates"),
            F.max_by("estimate", F.struct(*RECORD_ORDER_COLUMNS)).alias(
                "kept_estimate"
            ),
            F.min(amount).alias("lowest_amount"),
            F.max(amount).alias("highest_amount"),
        )
        .filter("estimates > 1")
        .selectExpr(
            "*",
            "coalesce(kept_estimate, -1) < 0 AND highest_amount IS NOT NULL AS amount_lost",
        )
    )


JOBS = (
    rollup_checks,
    boundary_checks,
    release_checks,
    dropped_places,
    validate_block_values,
    crosswalk_coverage,
    crosswalk_conflicts,
    survey_conflicts,
)
