"""Exact medians and quantiles per group, for groups of any size.

Spark's built-in `median` holds all of a group's values in one task's memory. This module detects
large groups first. Small groups are sorted directly. For large groups, an approximate quantile
sketch brackets the quantile, and only the values in that bracket are ranked, across range partitions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeground.functions.numbers import nan_to_null
from homeground.operators.joins import (
    MAX_ROWS_PER_KEY,
    KeySkew,
    materialize_lookup,
    join_unique_lookup,
)
from homeground.operators.ranking import range_partitioned_running_totals

SKETCH_ACCURACY = 1000

QuantileSpecs = Mapping[str, tuple[str, float]]


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    medians: Mapping[str, str],
    *aggregates: Column,
    max_group_rows: int = MAX_ROWS_PER_KEY,
) -> DataFrame:
    """Compute exact medians per key, specified as {output column: input column}. See `exact_quantiles`."""
    quantiles = {name: (column, 0.5) for name, column in medians.items()}
    return exact_quantiles(
        df, keys, quantiles, *aggregates, max_group_rows=max_group_rows
    )


def with_group_median(
    df: DataFrame, keys: Sequence[str], output_col: str, value_col: str, skew: KeySkew
) -> DataFrame:
    """Add the exact median of each row's group as `output_col`. Rows with a null key are dropped."""
    return join_unique_lookup(
        df,
        exact_quantiles(df, keys, {output_col: (value_col, 0.5)}, skew=skew),
        keys,
        skew=skew,
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: QuantileSpecs,
    *aggregates: Column,
    max_group_rows: int = MAX_ROWS_PER_KEY,
    skew: KeySkew | None = None,
) -> DataFrame:
    """Return one row per key with the aggregates and the quantiles {output column: (input column, fraction)}.

    Quantiles ignore null and NaN, interpolate linearly and are null if a group has no values. The
    aggregates also see NaN as null in those columns. Rows with a null key are dropped. The input is
    read more than once, so checkpoint it if it is expensive to compute.
    """
    value_cols = sorted({column for column, _ in quantiles.values()})
    df = df.dropna(subset=list(keys)).withColumns(
        {column: nan_to_null(column) for column in value_cols}
    )
    if (large_groups := (skew or KeySkew.of(df, keys, max_group_rows)).hot) is None:
        return _quantiles_by_sorting(
            df.withColumn("_large", F.lit(False)),
            keys,
            value_cols,
            quantiles,
            aggregates,
        )

    df = df.join(large_groups.withColumn("_large", F.lit(True)), list(keys), "left")
    large_group_quantiles = _quantiles_by_ranking(
        df.filter("_large"), keys, value_cols, quantiles
    )
    return (
        _quantiles_by_sorting(df, keys, value_cols, quantiles, aggregates)
        .join(large_group_quantiles, list(keys), "left")
        .withColumns(
            {name: F.coalesce(name, F.col("_ranked")[name]) for name in quantiles}
        )
        .drop("_ranked")
    )


def _interpolate_sql(low: str, high: str, position: str) -> str:
    """Return SQL for linear interpolation at a fractional position, using the arithmetic mean at the midpoint."""
    return f"if({position} % 1 = 0.5, ({low} + {high}) / 2, {low} + ({high} - {low}) * ({position} % 1))"


def _quantiles_by_sorting(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    quantiles: QuantileSpecs,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Compute the aggregates for all groups, and the quantiles for groups not flagged as `_large`."""
    array_cols = {column: f"_sorted_{index}" for index, column in enumerate(value_cols)}

    def build_quantile_expr(column: str, fraction: float) -> Column:
        position = f"(size({array_cols[column]}) - 1) * {fraction!r}D"
        low, high = (
            f"get({array_cols[column]}, int({round_fn}({position})))"
            for round_fn in ("floor", "ceil")
        )
        return F.expr(_interpolate_sql(low, high, position))

    sorted_arrays = (
        F.expr(f"sort_array(collect_list(if(_large, NULL, `{name}`)))").alias(
            array_cols[name]
        )
        for name in array_cols
    )
    return (
        df.groupBy(*keys)
        .agg(*aggregates, *sorted_arrays)
        .withColumns(
            {name: build_quantile_expr(*spec) for name, spec in quantiles.items()}
        )
        .drop(*array_cols.values())
    )


def _estimate_quantile_brackets(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    quantiles: QuantileSpecs,
) -> DataFrame:
    """Return `_bracket` per key, with lower and upper bounds for each quantile (null if there are too few values).

    Each bracket exceeds the sketch's error bound by at least two ranks on either side.
    """
    margin = 3 / SKETCH_ACCURACY
    fractions = [
        bound
        for _, fraction in quantiles.values()
        for bound in (max(0.0, fraction - margin), min(1.0, fraction + margin))
    ]

    def estimate_bounds(column: str) -> Column:
        bounds = F.percentile_approx(column, fractions, SKETCH_ACCURACY)
        return F.when(F.count(column) > SKETCH_ACCURACY, bounds).alias(column)

    brackets = (
        F.slice(quantiles[name][0], 2 * index + 1, 2).alias(name)
        for index, name in enumerate(quantiles)
    )
    return (
        df.groupBy(*keys)
        .agg(*map(estimate_bounds, value_cols))
        .select(*keys, F.struct(*brackets).alias("_bracket"))
    )


def _quantiles_by_ranking(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    quantiles: QuantileSpecs,
) -> DataFrame:
    """Return each key's quantiles in a `_ranked` struct.

    Values outside a bracket are replaced with -inf or +inf. This preserves ranks within the bracket
    and lets partial aggregation reduce those values to two rows before the shuffle. A quantile
    outside its bracket raises an error instead of producing a wrong value.
    """

    def build_quantile_input(name: str) -> Column:
        column, fraction = quantiles[name]
        return F.struct(
            F.lit(name).alias("_name"),
            F.lit(float(fraction)).alias("_fraction"),
            F.coalesce(F.col("_bracket")[name][0], F.lit(-math.inf)).alias("_floor"),
            F.coalesce(F.col("_bracket")[name][1], F.lit(math.inf)).alias("_ceiling"),
            F.col(column).cast("double").alias("_value"),
        )

    value = F.col("_value")
    lower_bound = F.col("_floor")
    upper_bound = F.col("_ceiling")
    values = (
        df.join(
            materialize_lookup(
                _estimate_quantile_brackets(df, keys, value_cols, quantiles)
            ),
            list(keys),
        )
        .select(*keys, F.inline(F.array(*map(build_quantile_input, quantiles))))
        .withColumn(
            "_value",
            F.when(value < lower_bound, -math.inf)
            .when(value > upper_bound, math.inf)
            .otherwise(value),
        )
    )
    group_cols = [*keys, "_name", "_fraction", "_floor", "_ceiling"]
    position = "(_rows_total - 1) * _fraction"
    low, high = (
        f"max(if(_rows_below <= {round_fn}({position}), _value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    out_of_bounds_error = F.raise_error(
        "A quantile lies outside the bracket that its sketch gave"
    )
    return (
        range_partitioned_running_totals(
            values, group_cols, "_value", {"_rows": F.lit(1)}
        )
        .groupBy(*group_cols)
        .agg(F.expr(_interpolate_sql(low, high, f"max({position})")).alias("_value"))
        .groupBy(*keys)
        .pivot("_name", list(quantiles))
        .agg(
            F.max(
                F.when(value.between(lower_bound, upper_bound), value).otherwise(
                    out_of_bounds_error
                )
            )
        )
        .select(*keys, F.struct(*quantiles).alias("_ranked"))
    )
