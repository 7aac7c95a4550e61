"""Build tables of survey estimates: household income per metro and home value per place."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeground.functions.ids import METRO_ID_WIDTH, PLACE_ID_WIDTH
from homeground.operators.ranking import latest_per_key
from homeground.session import checkpoint, run_concurrently
from homeground.sinks.csv import write_csv
from homeground.sinks.output import Output
from homeground.sources.stored import read_csv
from homeground.sources.survey import (
    extract_estimates,
    locate_estimate_columns,
    parse_responses,
)
from homeground.sources.tables import read_table


class SurveyTable(NamedTuple):
    """A survey table definition, with the output column names for its IDs and estimates."""

    code: str
    dataset: str
    id_column: str
    id_width: int
    estimate_column: str

    @property
    def schema(self) -> str:
        return f"{self.id_column} string, {self.estimate_column} bigint"

    def pick(self, estimates: DataFrame, *extra_columns: str) -> DataFrame:
        """Filter the result of `get_latest_estimates` to this table and apply its output column names."""
        table_estimates = estimates.filter(F.col("table_code") == self.code)
        return table_estimates.selectExpr(
            f"area_id AS {self.id_column}",
            f"estimate AS {self.estimate_column}",
            *extra_columns,
        )


INCOMES = SurveyTable(
    "B19013", "metro_incomes", "cbsa_2020_id", METRO_ID_WIDTH, "cbsa_income_2022"
)
HOME_VALUES = SurveyTable(
    "B25077",
    "place_survey_values",
    "place_2020_id",
    PLACE_ID_WIDTH,
    "place_home_value_census_2022",
)
SURVEY_TABLES = (INCOMES, HOME_VALUES)

# The survey top-codes home values above this amount.
TOP_HOME_VALUE = 2_000_000
RECORD_ORDER_COLUMNS = ("fetched_at", "response_id", "record_index")


def validate_responses(
    responses: DataFrame, tables: tuple[SurveyTable, ...] = SURVEY_TABLES
) -> DataFrame:
    """Parse the responses for the given tables, flagging invalid ones with a `reason`."""
    return locate_estimate_columns(
        parse_responses(
            responses.filter(F.col("table_code").isin([table.code for table in tables]))
        )
    )


def rejected_responses(parsed_responses: DataFrame) -> DataFrame:
    return parsed_responses.select(
        "response_id", "table_code", "fetched_at", "payload", "reason"
    )


def extract_area_records(validated_responses: DataFrame) -> DataFrame:
    """Extract valid records, deriving `area_id` from the suffix of `geo_id`."""
    id_widths = F.create_map(
        *(
            F.lit(value)
            for table in SURVEY_TABLES
            for value in (table.code, table.id_width)
        )
    )
    area_id = F.right("geo_id", id_widths[F.col("table_code")])
    return (
        extract_estimates(validated_responses)
        .withColumn("area_id", area_id)
        .drop("geo_id")
    )


def get_latest_estimates(validated_responses: DataFrame) -> DataFrame:
    """Return the most recently fetched record per `table_code` and `area_id`, even if its estimate is null.

    Negative missing-value codes pass through unchanged and are classified as "No Data" downstream.
    """
    return latest_per_key(
        extract_area_records(validated_responses),
        ["table_code", "area_id"],
        RECORD_ORDER_COLUMNS,
    )


def write_survey_tables(
    output: Output, responses: DataFrame, *tables: SurveyTable
) -> list[DataFrame]:
    """Write each table's estimates as CSV and quarantine its invalid responses."""
    validated_responses = validate_responses(responses, tables)
    if len(tables) > 1:
        validated_responses = checkpoint(validated_responses)

    def write_table(table: SurveyTable) -> DataFrame:
        table_responses = validated_responses.filter(F.col("table_code") == table.code)
        published_folder, _ = run_concurrently(
            responses.sparkSession,
            lambda: output.publish(
                table.dataset,
                table.pick(get_latest_estimates(table_responses)),
                write_csv,
            ),
            lambda: output.quarantine(
                table.dataset, rejected_responses(table_responses)
            ),
        )
        return read_csv(published_folder, table.schema)

    return run_concurrently(
        responses.sparkSession, *(partial(write_table, table) for table in tables)
    )


def metro_incomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the latest estimate of median household income for every metro area.

    Writes `metro_incomes` (CSV) and `metro_incomes_quarantine`.
    """
    responses = read_table(spark, data_dir, "survey_responses")
    return write_survey_tables(Output.at(spark, output_dir), responses, INCOMES)[0]


def place_survey_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the survey's latest estimate of median home value for every place.

    The estimate is the fallback where the valuation model has no value, but is capped at $2 million. Writes
    `place_survey_values` (CSV) and `place_survey_values_quarantine`.
    """
    responses = read_table(spark, data_dir, "survey_responses")
    return write_survey_tables(Output.at(spark, output_dir), responses, HOME_VALUES)[0]


JOBS = (metro_incomes, place_survey_values)
