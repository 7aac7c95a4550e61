"""Parse the block-to-place crosswalk from downloaded CSV shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeground.functions import evaluate_once
from homeground.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, parse_number
from homeground.functions.text import split_csv_fields, csv_value, split_lines

# Each shard is a Latin-1 CSV with two header lines (column names, then labels) and these columns.
FILE_PREFIX = "xwalk2022"
HEADER_LINES = 2
COLUMNS = (
    "county",
    "tract",
    "block",
    "state",
    "place",
    "stab",
    "placename",
    "pop20",
    "afact",
)
POINT_COLUMNS = ("intptlon", "intptlat")


def parse_crosswalk_files(
    files: DataFrame, prefix: str = FILE_PREFIX, by_header: bool = False
) -> DataFrame:
    """Return one row per non-empty data line of the shards in a download table, with `file_path` and `line_no`.

    With `by_header`, columns are resolved by name for shards whose header includes `block`, which allows extra,
    missing or reordered columns, and `POINT_COLUMNS` are also returned. Rejected rows carry a `reason` and the raw
    `line`. Spark's CSV reader does not provide line numbers, which are needed to deduplicate a block's records.
    """
    shards = files.filter(F.substring_index("file_path", "/", -1).startswith(prefix))
    shards = shards.select(
        "file_path",
        evaluate_once(split_lines(F.decode("content", "ISO-8859-1"))).alias("lines"),
    )
    names = F.transform(
        split_csv_fields(F.lower(F.col("lines")[0])),
        lambda field: F.regexp_extract(field, r"\w+", 0),
    )
    header = F.when(F.array_contains(names, "block"), names).otherwise(
        F.lit(list(COLUMNS))
    )
    schema = ", ".join(f"{name} string" for name in (*COLUMNS, "misfit"))
    options = {"escape": '"', "columnNameOfCorruptRecord": "misfit"}
    lines = (
        shards.withColumn("header", header)
        .select("file_path", "header", F.posexplode("lines").alias("index", "line"))
        .filter((F.col("index") >= HEADER_LINES) & (F.col("line") != ""))
        .hint("rebalance")
        .withColumn(
            "fields",
            evaluate_once(
                split_csv_fields("line")
                if by_header
                else F.from_csv("line", schema, options)
            ),
        )
    )

    def get_field(name: str) -> Column:
        return csv_value(
            F.get("fields", F.array_position("header", name).cast("int") - 1)
        )

    if by_header:
        is_valid, fields = F.size("fields") == F.size("header"), {
            name: get_field(name) for name in COLUMNS + POINT_COLUMNS
        }
    else:
        is_valid, fields = F.isnull("fields.misfit"), {
            name: F.col("fields")[name] for name in COLUMNS
        }
    fields["pop20"] = parse_number(fields["pop20"], INTEGER_PATTERN, "int")
    for name in fields.keys() & {"afact", *POINT_COLUMNS}:
        fields[name] = parse_number(fields[name], DECIMAL_PATTERN, "double")
    return lines.select(
        "file_path",
        (F.col("index").cast("bigint") + 1).alias("line_no"),
        *(F.when(is_valid, field).alias(name) for name, field in fields.items()),
        F.when(~is_valid, F.col("line")).alias("line"),
        F.when(~is_valid, "wrong number of fields").alias("reason"),
    )
