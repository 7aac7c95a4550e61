"""Select columns by name pattern, so that transformations adapt to the schema of each release."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame


def columns_matching(rows: DataFrame, pattern: str) -> list[str]:
    """Return the column names that contain a match for the regex, sorted alphabetically."""
    return sorted(name for name in rows.columns if re.search(pattern, name))


def transform_matching(
    rows: DataFrame, pattern: str, function: Callable[[Column], Column]
) -> DataFrame:
    """Apply `function` to every column whose name matches `pattern`."""
    return rows.withColumns(
        {name: function(rows[name]) for name in columns_matching(rows, pattern)}
    )
