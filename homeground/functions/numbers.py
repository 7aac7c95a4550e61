"""Numeric column functions for missing values, rounding, binning and strict parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from homeground.functions import ColumnOrName, as_column

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def nan_to_null(number: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return F.nanvl(number, F.lit(None))


def round_half_even(number: ColumnOrName, decimals: int = 0) -> Column:
    """Scale, round half to even and scale back in double precision. Never returns negative zero.

    Spark's `bround` rounds the double's decimal representation instead, so it differs on some ties.
    """
    scale = 10.0**decimals
    return F.rint(as_column(number) * scale) / scale + 0.0


def bucketize(number: ColumnOrName, bin_edges: Sequence[float]) -> Column:
    """Return the 1-based bin index. Bins are `(lower, upper]`, and the last has no upper bound.

    Returns null for null, NaN and values at or below the first edge.
    """
    number, result = nan_to_null(number), F
    for bin_index, edge in reversed(list(enumerate(bin_edges, start=1))):
        result = result.when(number > edge, bin_index)
    return result


def parse_number(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Parse text as a number, returning null unless it matches the pattern and fits the type.

    A plain cast would also accept surrounding whitespace and literals such as `NaN` or `Infinity`.
    """
    text = as_column(text)
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def deterministic_mean(number: ColumnOrName) -> Column:
    """Aggregate to a mean that is independent of row order, by summing at 12 decimal places."""
    return F.sum(as_column(number).cast("decimal(28, 12)")).cast("double") / F.nullif(
        F.count(number), F.lit(0)
    )
