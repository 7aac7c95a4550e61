"""Census identifiers: fixed-width strings in which each area's ID is prefixed by its parent's ID."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from homeground.functions import ColumnOrName, as_column

ID_WIDTHS = {"state": 2, "county": 5, "tract": 11, "block_group": 12, "block": 15}
PLACE_ID_WIDTH, METRO_ID_WIDTH = 7, 5

# Sentinel place code for blocks that do not belong to any place.
NO_PLACE_CODE = "99999"
# Sentinel state codes used in reports for rows without a valid state and for the national total.
UNKNOWN_STATE, ALL_STATES = "??", "all"


def block_id(county: ColumnOrName, tract: ColumnOrName, block: ColumnOrName) -> Column:
    """Concatenate county, tract (dot removed) and block without padding; null if any component is null."""
    return F.concat(county, F.replace(tract, F.lit(".")), block)


def place_id(state: ColumnOrName, place: ColumnOrName) -> Column:
    return F.concat(state, place)


def parent_id(identifier: ColumnOrName, level: str) -> Column:
    """Return the ID of the parent area at the given `ID_WIDTHS` level."""
    return F.substring(identifier, 1, ID_WIDTHS[level])


def is_block_id(identifier: ColumnOrName) -> Column:
    return as_column(identifier).rlike(rf"\A[0-9]{{{ID_WIDTHS['block']}}}\z")


def explode_state_and_national(state_code: Column) -> Column:
    """Explode each row into one for its state and one for the national total."""
    return F.explode(F.array(state_code, F.lit(ALL_STATES)))


def digit_sum(identifier: ColumnOrName) -> Column:
    length = F.length(identifier)
    return sum(
        digit * (length - F.length(F.replace(identifier, F.lit(str(digit)))))
        for digit in range(1, 10)
    )
