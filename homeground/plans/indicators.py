"""Affordability indicators by metro, tract, block and state, plus rankings and margins of error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeground.functions.ids import (
    NO_PLACE_CODE,
    explode_state_and_national,
    parent_id,
)
from homeground.functions.numbers import round_half_even
from homeground.operators.joins import join_unique_lookup, with_group_aggregates
from homeground.operators.proximity import locate
from homeground.operators.quantiles import exact_medians
from homeground.operators.ranking import running_totals, top_n_per_key
from homeground.operators.stacks import deduplicate_geometries
from homeground.plans.home_values import (
    GROWTH,
    VALUE,
    median_values,
    deduplicate_crosswalk,
    tract_medians,
    valued,
)
from homeground.plans.ratios import (
    AT_RISK_RANK,
    CATEGORIES,
    category,
    class_rank,
    is_exclusionary,
    rounded,
)
from homeground.plans.study import Study
from homeground.plans.survey import HOME_VALUES, INCOMES, TOP_HOME_VALUE
from homeground.plans.value_statistics import tract_place_allocation
from homeground.session import checkpoint, run_concurrently

PLACES_PER_METRO = 5
MIN_VALID_RATIO = 0.1


def _filter_valid_ratios(ratios: DataFrame) -> DataFrame:
    """Keep places with a positive model value and income, which excludes missing-value sentinels."""
    return ratios.filter("avm_2023 > 0 AND cbsa_income_2022 > 0")


def _with_ratio_and_class(areas: DataFrame) -> DataFrame:
    """Add the ratio of `avm_2023` to `cbsa_income_2022` and its class, using the same rules as for places."""
    with_ratio = areas.withColumn(
        "avm_income_ratio", rounded(F.try_divide("avm_2023", "cbsa_income_2022"))
    )
    return with_ratio.withColumn(
        "avm_income_ratio_category", category("avm_income_ratio")
    )


def metro_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metro's value-to-income ratio and the share of its population in exclusionary places.

    Only mapped places are included. The metro home value is the median of block values, not of place medians.
    """
    study = Study.of(spark, data_dir)
    places = study.mapped
    place_to_metro = places.select("place_2020_id", "cbsa_2020_id")
    blocks = checkpoint(
        join_unique_lookup(study.matched, place_to_metro, ["place_2020_id"]).select(
            "cbsa_2020_id", VALUE
        )
    )
    crosswalk = deduplicate_crosswalk(study.table("block_crosswalk"))
    place_populations = crosswalk.groupBy("place_2020_id").agg(
        F.expr("coalesce(sum(pop20), 0) AS residents")
    )
    metro_columns = ["cbsa_2020_id", "cbsa_name", "cbsa_income_2022"]
    return (
        places.join(place_populations, "place_2020_id")
        .groupBy(*metro_columns)
        .agg(
            F.count("*").alias("places"),
            F.count_if(is_exclusionary()).alias("exclusionary_places"),
            F.sum("residents").alias("population"),
            F.sum(F.when(is_exclusionary(), F.col("residents")).otherwise(0)).alias(
                "priced_out"
            ),
        )
        .join(
            exact_medians(blocks, ["cbsa_2020_id"], {"metro_avm": VALUE}),
            "cbsa_2020_id",
        )
        .withColumn("metro_avm", round_half_even("metro_avm"))
        .selectExpr(
            *metro_columns,
            "places",
            "exclusionary_places",
            "metro_avm",
            "try_divide(metro_avm, cbsa_income_2022) AS metro_ratio",
            "population",
            "try_divide(priced_out, population) AS exclusionary_share",
        )
    )


def unincorporated_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the affordability of each metro's unincorporated area, which the place map omits.

    Blocks with no place in the crosswalk are assigned to the metro containing their internal point, with ties
    broken by lowest id. Returns one row per metro with an income record and a home value for any such block.
    """
    study = Study.of(spark, data_dir)
    block_points = deduplicate_crosswalk(
        study.table("block_crosswalk"), "intptlon", "intptlat"
    )
    unincorporated = block_points.filter(
        F.col("place_2020_id").endswith(NO_PLACE_CODE)
    ).select("block_2020", "intptlon", "intptlat")
    metros = deduplicate_geometries(study.metros, "cbsa_2020_id").select(
        "cbsa_2020_id", "geometry"
    )
    block_to_metro = (
        locate(unincorporated, metros, "intptlon", "intptlat")
        .dropna(subset="cbsa_2020_id")
        .groupBy("block_2020")
        .agg(F.min("cbsa_2020_id").alias("cbsa_2020_id"))
    )
    blocks = checkpoint(
        join_unique_lookup(
            valued(study.table("block_values")), block_to_metro, ["block_2020"]
        )
    )
    return (
        median_values(blocks, ["cbsa_2020_id"], F.count("*").alias("valued_rows"))
        .drop(GROWTH)
        .join(study.incomes, "cbsa_2020_id")
        .transform(_with_ratio_and_class)
    )


def tract_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tract's value-to-income ratio and class, using the metro income of its main place.

    Tracts are dropped if their main place has no metro or the metro has no income record.
    """
    study = Study.of(spark, data_dir)
    metro_assignments, incomes, tracts, main_places = run_concurrently(
        spark,
        lambda: study.assignment,
        lambda: study.incomes,
        lambda: tract_medians(study.table("block_values")),
        lambda: checkpoint(tract_place_allocation(spark, data_dir).filter("is_main")),
    )
    return (
        tracts.join(main_places, "tract_2020_id")
        .join(metro_assignments.join(incomes, "cbsa_2020_id"), "place_2020_id")
        .select(
            "tract_2020_id",
            "place_2020_id",
            "cbsa_2020_id",
            "avm_2023",
            "cbsa_income_2022",
        )
        .transform(_with_ratio_and_class)
    )


def affordable_block_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each place's blocks that are affordable at the metro's median household income.

    Positive block values are classified with the place thresholds; affordable means inclusive or better.
    """
    study = Study.of(spark, data_dir)
    places = study.ratios.filter("cbsa_income_2022 > 0").select(
        "place_2020_id", "cbsa_2020_id", "cbsa_income_2022"
    )
    rank = F.coalesce(
        class_rank(rounded(F.col(VALUE) / F.col("cbsa_income_2022"))), F.lit(1)
    )
    return (
        join_unique_lookup(
            valued(study.matched).filter(F.col(VALUE) > 0), places, ["place_2020_id"]
        )
        .withColumn("rank", rank)
        .groupBy("place_2020_id", "cbsa_2020_id")
        .agg(
            F.count("*").alias("valued_rows"),
            F.count_if(F.col("rank") < AT_RISK_RANK).alias("inclusive_rows"),
            F.count_if(F.col("rank") == AT_RISK_RANK).alias("at_risk_rows"),
            F.count_if(F.col("rank") > AT_RISK_RANK).alias("exclusionary_rows"),
        )
        .selectExpr("*", "inclusive_rows / valued_rows AS inclusive_share")
    )


def class_shares_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count places per affordability class by state and nationally, including empty classes."""
    places = Study.of(spark, data_dir).classified.select(
        explode_state_and_national(parent_id("place_2020_id", "state")).alias(
            "state_code"
        ),
        F.col("avm_income_ratio_category").alias("category"),
        "hpa_2012_2024",
    )
    keys = ["state_code", "category"]
    class_stats = exact_medians(
        places, keys, {"median_hpa": "hpa_2012_2024"}, F.count("*").alias("places")
    )
    return (
        places.groupBy("state_code")
        .count()
        .withColumn("category", F.explode(F.lit(CATEGORIES)))
        .join(class_stats, keys, "left")
        .fillna(0, "places")
        .selectExpr(*keys, "places", "places / count AS share", "median_hpa")
    )


def least_affordable_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five least affordable places per metro and compare each with the metro's median ratio."""
    places = _filter_valid_ratios(Study.of(spark, data_dir).ratios)
    metro_keys = ["cbsa_2020_id"]
    return (
        top_n_per_key(
            places,
            metro_keys,
            [F.desc("avm_income_ratio"), "place_2020_id"],
            PLACES_PER_METRO,
        )
        .join(
            exact_medians(places, metro_keys, {"metro_median": "avm_income_ratio"}),
            metro_keys,
        )
        .selectExpr(
            *metro_keys,
            "position",
            "place_2020_id",
            "place_name",
            "avm_income_ratio",
            "avm_income_ratio / metro_median AS times_metro_median",
        )
    )


def national_ratio_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank places by descending value-to-income ratio, within their state and nationally.

    Ties share a rank. The percentile is the share of places with an equal or lower ratio.
    """
    places = _filter_valid_ratios(Study.of(spark, data_dir).ratios).select(
        "place_2020_id", "state", "avm_income_ratio"
    )
    scoped_places = places.selectExpr(
        "*", "stack(2, true, '', false, state) AS (national, scope)"
    )
    keys = ["national", "scope"]
    ranks = running_totals(
        scoped_places, keys, "avm_income_ratio", {"places": F.lit(1)}
    ).selectExpr(
        *keys,
        "avm_income_ratio",
        "places_total - places_below - places + 1 AS rank",
        "(places_below + places) / places_total AS percentile",
    )
    return (
        scoped_places.join(ranks, [*keys, "avm_income_ratio"])
        .groupBy(*places.columns)
        .agg(
            F.expr("max(rank) FILTER (WHERE national) AS national_rank"),
            F.expr("max(rank) FILTER (WHERE NOT national) AS state_rank"),
            F.expr("max(percentile) FILTER (WHERE national) AS national_percentile"),
        )
    )


def class_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate model-based and survey-based classes, and count top-coded survey values.

    Returns one row per class pair. The median model-to-survey ratio excludes top-coded and missing survey values.
    """
    survey_value = F.col("place_home_value_census_2022")
    model_to_survey = F.when(
        (F.col("avm_2023") > 0) & survey_value.between(1, TOP_HOME_VALUE),
        F.col("avm_2023") / survey_value,
    )
    return exact_medians(
        Study.of(spark, data_dir).classified.withColumn("factor", model_to_survey),
        ["avm_income_ratio_category", "census_income_ratio_category"],
        {"median_model_to_survey": "factor"},
        F.count("*").alias("places"),
        F.count_if(survey_value > TOP_HOME_VALUE).alias("capped_places"),
        F.count("factor").alias("compared_places"),
    )


def ratio_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the margin of error of each survey-based ratio and flag uncertain classes.

    The value and income margins are propagated as independent errors. A class is certain if it contains
    both bounds of the confidence interval.
    """
    study = Study.of(spark, data_dir)
    metro_assignments, estimates = run_concurrently(
        spark, lambda: study.assignment, lambda: study.estimates
    )
    valid_estimates = estimates.filter("estimate > 0 AND margin >= 0")
    ratio = F.col("census_income_ratio")
    margin = F.col("margin")
    bounds = {"low_category": ratio - margin, "high_category": ratio + margin}
    return (
        metro_assignments.join(
            INCOMES.pick(valid_estimates, "margin AS income_margin"), "cbsa_2020_id"
        )
        .join(
            HOME_VALUES.pick(valid_estimates, "margin AS value_margin"), "place_2020_id"
        )
        .withColumn(
            "census_income_ratio",
            F.expr("place_home_value_census_2022 / cbsa_income_2022"),
        )
        .selectExpr(
            "place_2020_id",
            "census_income_ratio",
            "sqrt(pow(value_margin, 2) + pow(census_income_ratio * income_margin, 2)) / cbsa_income_2022 AS margin",
        )
        .withColumns(
            {
                name: category(rounded(F.greatest(bound, F.lit(MIN_VALID_RATIO))))
                for name, bound in bounds.items()
            }
        )
        .selectExpr("*", "low_category = high_category AS class_certain")
    )


def metro_value_sorting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each metro's variance in log home values into between-place and within-place components.

    A `between_share` near 1 means places are segregated by home value; near 0, they have a similar mix.
    """
    study = Study.of(spark, data_dir)
    matched_blocks, metro_assignments = run_concurrently(
        spark, lambda: study.matched, lambda: study.assignment
    )
    place_stats = (
        valued(matched_blocks)
        .filter(F.col(VALUE) > 0)
        .groupBy("place_2020_id")
        .agg(
            F.count("*").alias("n"),
            F.avg(F.log(VALUE)).alias("mean"),
            F.var_pop(F.log(VALUE)).alias("variance"),
        )
        .join(
            metro_assignments.select("place_2020_id", "cbsa_2020_id"), "place_2020_id"
        )
    )
    return (
        with_group_aggregates(
            checkpoint(place_stats),
            ["cbsa_2020_id"],
            F.expr("sum(n * mean) / sum(n) AS metro_mean"),
        )
        .groupBy("cbsa_2020_id")
        .agg(
            F.count("*").alias("places"),
            F.sum("n").alias("valued_rows"),
            F.expr("sum(n * variance) / sum(n) AS within_variance"),
            F.expr("sum(n * pow(mean - metro_mean, 2)) / sum(n) AS between_variance"),
        )
        .filter("places > 1")
        .selectExpr(
            "*",
            "try_divide(between_variance, within_variance + between_variance) AS between_share",
        )
    )


JOBS = (
    metro_affordability,
    unincorporated_affordability,
    tract_affordability,
    affordable_block_share,
    class_shares_by_state,
    least_affordable_places,
    national_ratio_ranks,
    class_agreement,
    ratio_margins,
    metro_value_sorting,
)
