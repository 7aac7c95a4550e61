"""Column functions that take columns and return a column, like `pyspark.sql.functions`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def evaluate_once(column: Column) -> Column:
    """Wrap a column in a single-row generator so Spark cannot inline it into later filters, as it does aliases."""
    return F.explode(F.array(column))
