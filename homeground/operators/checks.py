"""Data quality checks. All checks on a DataFrame run in a single pass and produce a report instead of raising."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeground.functions import ColumnOrName, as_column


class Check(NamedTuple):
    """An aggregate metric and the predicate it must satisfy for the check to pass."""

    name: str
    observed: Column
    passes: Callable[[Column], Column]


class ChecksFailedError(Exception):
    """Raised by `require_checks_passed` with the names of the failed checks."""


def run_checks(
    df: DataFrame, checks: Sequence[Check], observed_type: str = "bigint"
) -> DataFrame:
    """Run the checks and return a `(check_name, observed, passed)` report. A check that evaluates to null fails."""
    metrics = df.agg(
        *(check.observed.cast(observed_type).alias(check.name) for check in checks)
    )
    results = (
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.col(check.name).alias("observed"),
            check.passes(F.col(check.name)).eqNullSafe(True).alias("passed"),
        )
        for check in checks
    )
    return metrics.select(F.inline(F.array(*results)))


def require_checks_passed(report: DataFrame) -> None:
    """Raise `ChecksFailedError` if any check in the report failed."""
    failed = sorted(
        row.check_name
        for row in report.filter("NOT passed").select("check_name").collect()
    )
    if failed:
        raise ChecksFailedError(", ".join(failed))


def expect_no_rows(name: str, condition: Column) -> Check:
    return Check(name, F.count_if(condition), lambda count: count == 0)


def expect_one_row(name: str, condition: Column) -> Check:
    return Check(name, F.count_if(condition), lambda count: count == 1)


def expect_any_rows(name: str, condition: Column) -> Check:
    return exceeds(name, F.count_if(condition), 0)


def expect_row_count_above(name: str, threshold: int) -> Check:
    return exceeds(name, F.count("*"), threshold)


def exceeds(name: str, aggregate: Column, threshold: float) -> Check:
    return Check(name, aggregate, lambda value: value > threshold)


def unique(name: str, key: ColumnOrName) -> Check:
    """Check that `key` is unique, reporting the number of duplicate rows beyond the first per key."""
    return Check(
        name, F.count("*") - F.count_distinct(F.struct(key)), lambda count: count == 0
    )


def expect_distinct_count(name: str, column: ColumnOrName, expected: int) -> Check:
    return Check(name, F.count_distinct(column), lambda count: count == expected)


def expect_not_null(name: str, column: ColumnOrName) -> Check:
    return expect_no_rows(name, F.isnull(column))


def expect_values_in_set(
    name: str, column: ColumnOrName, allowed: Iterable[object]
) -> Check:
    """Check that every value is non-null and in `allowed`, reporting the number of violations."""
    return expect_no_rows(name, F.isnull(column) | ~as_column(column).isin(*allowed))


def expect_approx_equal(
    name: str, stored: ColumnOrName, recomputed: Column, tolerance: float, where: Column
) -> Check:
    """Check that the values agree within `tolerance` on rows matching `where`, reporting the number of violations."""
    return expect_no_rows(
        name,
        where & ~(F.abs(as_column(stored) - recomputed) < tolerance).eqNullSafe(True),
    )


def expect_first_match(
    name: str, where: Column, order: ColumnOrName, expected: Column
) -> Check:
    """Check that the first row matching `where`, by `order`, exists and satisfies `expected`, reporting 1 or 0."""
    is_satisfied = F.min_by(expected, F.when(where, as_column(order))).eqNullSafe(True)
    return Check(name, is_satisfied.cast("int"), lambda value: value == 1)


def expect_columns(name: str, df: DataFrame, required: Iterable[str]) -> Check:
    """Check that all required columns exist, reporting the number missing."""
    return Check(
        name, F.lit(len(set(required) - set(df.columns))), lambda count: count == 0
    )
