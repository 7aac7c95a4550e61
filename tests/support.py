"""Test helpers for accessing input tables without Spark and comparing results."""

from __future__ import annotations

import datetime
import math
from functools import cache, cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from homeground.definitions import build_sql_query
from homeground.functions.geometry import GEOMETRY_TYPE, NAD83
from homeground.sources.tables import SCHEMAS


class SampleDataset:
    """A directory of Parquet input tables."""

    def __init__(self, folder: Path) -> None:
        self.folder, self.path = folder, str(folder)
        self.rows = cache(lambda name: self.table(name).to_pylist())

    def table(self, name: str) -> pa.Table:
        return pq.read_table(self.folder / f"{name}.parquet")

    @cached_property
    def database(self):
        connection = duckdb.connect()
        for name in SCHEMAS:
            connection.register(name, self.table(name))
        return connection

    def expected(self, statement: str) -> list[dict]:
        """Run one of the library's SQL definitions in DuckDB and return its rows."""
        return collect_rows(
            self.database.sql(build_sql_query(statement)).to_arrow_table()
        )


def write_tables(folder: Path, **tables: list[dict] | pa.Table) -> SampleDataset:
    """Append a Parquet file to each given input table and create any other missing input tables as empty."""
    for name, ddl in SCHEMAS.items():
        rows = tables.get(name, [])
        table_path = folder / f"{name}.parquet"
        if name in tables or not table_path.exists():
            table_path.mkdir(parents=True, exist_ok=True)
            if isinstance(rows, list):
                rows = pa.Table.from_pylist(
                    rows, to_arrow_schema(StructType.fromDDL(ddl))
                )
            pq.write_table(
                rows, table_path / f"part-{len(list(table_path.iterdir()))}.parquet"
            )
    return SampleDataset(folder)


def geometry(polygons, srid=NAD83):
    return None if polygons is None else {"srid": srid, "polygons": polygons}


def polygons(row):
    return row["geometry"] and row["geometry"]["polygons"]


def layer(spark, key_column: str, shapes: dict) -> DataFrame:
    rows = [(name, geometry(shape)) for name, shape in shapes.items()]
    return create_df(spark, rows, f"{key_column} string, geometry {GEOMETRY_TYPE}")


def create_df(spark, rows: list[tuple], ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def collect_by_key(result: DataFrame | list[dict], *key_columns: str) -> dict:
    """Index rows by the given key columns, asserting that the keys are unique."""
    rows = result if isinstance(result, list) else collect_rows(result)
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[name] for name in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float | int):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-11)
    return one == other


def assert_same_rows(result: DataFrame | list[dict], expected: list[dict]) -> None:
    def sort_key(row):
        exact_values = [
            repr(value) for value in row.values() if not isinstance(value, float)
        ]
        # Offset by pi to move short decimals off rounding boundaries, where floating-point error would reorder rows.
        return exact_values, [
            round(value + math.pi, 8)
            for value in row.values()
            if isinstance(value, float)
        ]

    rows = result if isinstance(result, list) else collect_rows(result)
    assert len(rows) == len(expected)
    for row, expected_row in zip(
        sorted(rows, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(row) == list(expected_row)
        assert all(
            map(close, row.values(), expected_row.values())
        ), f"{row} != {expected_row}"


def make_timestamp(day: int, hour: int = 0) -> datetime.datetime:
    return datetime.datetime(2024, 6, day, hour, tzinfo=datetime.UTC)
