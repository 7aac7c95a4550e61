"""Write CSV that round-trips losslessly, with a header in every shard."""

from __future__ import annotations

import fnmatch
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StructField

from homeground.folders import MAX_CONCURRENT_RENAMES, Folder
from homeground.functions.text import format_decimal
from homeground.sources.stored import CSV_DIALECT

# Spark numbers the rows of each partition in the low 33 bits of `monotonically_increasing_id`.
_ROWS_PER_PARTITION = 1 << 33


def write_csv(rows: DataFrame, folder: Folder) -> None:
    """Write CSV, quoting fields only where needed."""
    rows.select(*map(_format_as_string, rows.schema)).write.options(**CSV_DIALECT).csv(
        folder.path
    )


def write_quoted_csv(rows: DataFrame, folder: Folder) -> None:
    """Write CSV with non-numeric fields quoted, so that other tools preserve leading zeros in IDs.

    Spark's CSV writer only supports full or minimal quoting, so the lines are built manually.
    """

    def format_field(field: StructField) -> Column:
        text = _format_as_string(field)
        if not isinstance(field.dataType, NumericType):
            text = F.concat(
                F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
            )
        return F.coalesce(text, F.lit(""))

    header = ",".join(f'"{name}"' for name in rows.columns) + "\n"
    header_prefix = F.when(
        F.monotonically_increasing_id() % _ROWS_PER_PARTITION == 0, header
    ).otherwise("")
    lines = rows.select(
        F.concat(header_prefix, F.concat_ws(",", *map(format_field, rows.schema)))
    )
    lines.write.option("maxRecordsPerFile", 0).text(folder.path)
    shards = fnmatch.filter(folder.names(), "*.txt")
    with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                folder.rename,
                shards,
                (shard.removesuffix(".txt") + ".csv" for shard in shards),
            )
        )


def _format_as_string(field: StructField) -> Column:
    """Cast a column to string, avoiding scientific notation such as `1.2E7` for large doubles."""
    column = F.col(f"`{field.name}`")
    text = column.cast("string")
    if isinstance(field.dataType, DoubleType):
        text = F.when(
            F.abs(column).between(1e7, 1e18), format_decimal(column, 12)
        ).otherwise(text)
    return text.alias(field.name)
