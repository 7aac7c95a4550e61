"""Parse stored survey API responses: JSON arrays of rows in which the first row is the header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeground.functions import evaluate_once
from homeground.functions.numbers import parse_number
from homeground.functions.text import STRICT_JSON_OPTIONS, is_complete_json

INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
# Lowercase column names; the two suffixes are appended to the table code.
ID_COLUMN = "geo_id"
ESTIMATE_SUFFIX = "_001e"
MARGIN_SUFFIX = "_001m"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add each payload's lowercase `header`, its `records`, and a `reason` if it cannot be parsed."""
    parsed_payload = F.from_json("payload", "array<array<string>>", STRICT_JSON_OPTIONS)
    all_rows_are_arrays = F.size(F.array_compact("rows")).eqNullSafe(
        F.json_array_length("payload")
    )
    reason = (
        F.when(F.isnull("payload"), "no payload")
        .when(~is_complete_json("payload"), "not complete JSON")
        .when(F.isnull("rows") | ~all_rows_are_arrays, "not an array of arrays")
        .when(F.size("rows") == 0, "no header")
    )
    return responses.withColumn("rows", evaluate_once(parsed_payload)).select(
        *responses.columns,
        F.transform(F.get("rows", 0), F.lower).alias("header"),
        F.slice("rows", 2, F.array_size("rows")).alias("records"),
        evaluate_once(reason).alias("reason"),
    )


def explode_survey_cells(parsed_responses: DataFrame) -> DataFrame:
    """Explode valid responses into one row per record and header column, with 1-based positions for both."""
    return (
        parsed_responses.filter("reason IS NULL")
        .select(
            "response_id",
            "table_code",
            "header",
            F.posexplode("records").alias("record_index", "record"),
        )
        .hint("rebalance")
        .select("*", F.posexplode("header").alias("column_index", "column_name"))
        .selectExpr(
            "response_id",
            "table_code",
            "record_index + 1 AS record_no",
            "column_index + 1 AS column_no",
            "column_name",
            "get(record, column_index) AS cell",
        )
    )


def _header_index(name: Column) -> Column:
    return (F.array_position("header", name) - 1).cast("int")


def locate_estimate_columns(parsed_responses: DataFrame) -> DataFrame:
    """Add the ID, estimate and margin column indexes, rejecting responses that lack the ID or estimate column."""
    table_code = F.lower("table_code")
    missing_column_reason = F.when(
        F.least("id_index", "estimate_index") < 0, "id or estimate column missing"
    )
    return parsed_responses.withColumns(
        {
            "id_index": _header_index(F.lit(ID_COLUMN)),
            "estimate_index": _header_index(
                F.concat(table_code, F.lit(ESTIMATE_SUFFIX))
            ),
            "margin_index": _header_index(F.concat(table_code, F.lit(MARGIN_SUFFIX))),
        }
    ).withColumn("reason", F.coalesce("reason", missing_column_reason))


def extract_estimates(indexed_responses: DataFrame) -> DataFrame:
    """Extract `geo_id`, `estimate` and `margin` from each record with an ID. Non-integer measures become null."""
    measures = (
        parse_number(F.get("record", f"{name}_index"), INTEGER_PATTERN, "bigint").alias(
            name
        )
        for name in ("estimate", "margin")
    )
    return (
        indexed_responses.filter("reason IS NULL")
        .select("*", F.posexplode("records").alias("record_index", "record"))
        .withColumn("geo_id", F.get("record", "id_index"))
        .select(
            "response_id",
            "table_code",
            "fetched_at",
            "record_index",
            "geo_id",
            *measures,
        )
        .filter("geo_id IS NOT NULL")
    )
