"""Value-to-income ratios and their affordability classes."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from homeground.functions import ColumnOrName, as_column
from homeground.functions.numbers import bucketize, round_half_even
from homeground.plans.home_values import GROWTH
from homeground.plans.layers import METRO_ATTRIBUTES, PLACE_ATTRIBUTES


class RatioClass(NamedTuple):
    above: float
    label: str
    fill_color: str


# Ordered by rank. Each class covers rounded ratios from its lower bound (exclusive) to the next one (inclusive).
RATIO_CLASSES = (
    RatioClass(0.0, "Highly Inclusive: 0-2.9", "#00ff00"),
    RatioClass(2.9, "Inclusive: 3-4.9", "#a6d96a"),
    RatioClass(4.9, "At-Risk: 5-9.9", "#ffffbf"),
    RatioClass(9.9, "Exclusionary: 10-14.9", "#fdae61"),
    RatioClass(14.9, "Extremely Exclusionary: 15+", "#ff0000"),
)
NO_DATA = "No Data"
CATEGORIES = [*(ratio_class.label for ratio_class in RATIO_CLASSES), NO_DATA]
# Ranks below this one are inclusive, and those above it exclusionary.
AT_RISK_RANK = 3

RATIO_NUMERATORS = {
    "avm_income_ratio": "avm_2023",
    "census_income_ratio": "place_home_value_census_2022",
}

_AREA_FIELDS = f"{PLACE_ATTRIBUTES}, {METRO_ATTRIBUTES}, cbsa_income_2022 bigint, place_home_value_census_2022 bigint"
_MEASURE_FIELDS = "avm_2023 double, hpa_2012_2024 double, avm_income_ratio double, census_income_ratio double"
RAW_RATIOS_SCHEMA = f"{_AREA_FIELDS}, placename string, stab string, {_MEASURE_FIELDS}"
CLASSIFIED_SCHEMA = f"{_AREA_FIELDS}, {_MEASURE_FIELDS}, avm_income_ratio_category string, census_income_ratio_category string"


def rounded(ratio: ColumnOrName) -> Column:
    return round_half_even(ratio, 1)


def class_rank(rounded_ratio: ColumnOrName) -> Column:
    """Return the class rank from 1 to 5, or null for a missing, zero or negative ratio."""
    return bucketize(
        rounded_ratio, [ratio_class.above for ratio_class in RATIO_CLASSES]
    )


def category(rounded_ratio: ColumnOrName) -> Column:
    return F.element_at(
        F.lit(CATEGORIES), F.coalesce(class_rank(rounded_ratio), F.lit(len(CATEGORIES)))
    )


def fill_color(rank: ColumnOrName) -> Column:
    return F.element_at(
        F.lit([ratio_class.fill_color for ratio_class in RATIO_CLASSES]),
        as_column(rank),
    )


def is_exclusionary() -> Column:
    return F.col("class_rank") > AT_RISK_RANK


def compute_raw_ratios(
    assignment: DataFrame,
    incomes: DataFrame,
    survey_values: DataFrame,
    place_values: DataFrame,
) -> DataFrame:
    """Divide each assigned place's AVM and census home values by its metro's income.

    A place must have a match in both survey tables. AVM values are left-joined because the model does
    not cover every state.
    """
    return (
        assignment.join(incomes, "cbsa_2020_id")
        .join(survey_values, "place_2020_id")
        .join(
            place_values.withColumnRenamed(GROWTH, "hpa_2012_2024"),
            "place_2020_id",
            "left",
        )
        .withColumns(
            {
                ratio: F.try_divide(numerator, "cbsa_income_2022")
                for ratio, numerator in RATIO_NUMERATORS.items()
            }
        )
        .select(*StructType.fromDDL(RAW_RATIOS_SCHEMA).names)
    )


def classify_ratios(ratios: DataFrame) -> DataFrame:
    """Round and then classify the ratios, dropping places where both are missing."""
    return (
        ratios.drop("placename", "stab")
        .dropna("all", subset=list(RATIO_NUMERATORS))
        .withColumns({ratio: rounded(ratio) for ratio in RATIO_NUMERATORS})
        .withColumns(
            {f"{ratio}_category": category(ratio) for ratio in RATIO_NUMERATORS}
        )
    )


def filter_mappable_places(classified: DataFrame) -> DataFrame:
    """Keep the places whose AVM ratio has an affordability class, and add their `class_rank`."""
    mappable = classified.filter(F.col("avm_income_ratio_category") != NO_DATA)
    return mappable.withColumn("class_rank", class_rank("avm_income_ratio"))
