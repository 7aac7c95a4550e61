"""Skew-tolerant row selection and ranking within groups."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeground.functions import ColumnOrName
from homeground.operators.joins import MAX_ROWS_PER_KEY, split_by_hot_keys
from homeground.session import checkpoint


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first `n` rows for each key, numbered from 1 in `rank_col`.

    Spark also applies the limit before the shuffle, so each task shuffles at most `n` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key in the given order."""
    return top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordering by `recency_cols` descending."""
    return first_per_key(df, keys, [F.desc(column) for column in recency_cols])


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weights: Mapping[str, Column],
    max_rows: int = MAX_ROWS_PER_KEY,
) -> DataFrame:
    """Compute the cumulative distribution of `value_col` per key, without sorting a hot key in a single task.

    Returns one row per key and distinct value. For each weight, `<name>` is its sum at that value,
    `<name>_below` its sum at lower values and `<name>_total` its sum over the key. Rows with a null key
    or value are dropped. The input is read more than once, so checkpoint it if it is expensive to compute.
    """
    regular_df, hot_df = split_by_hot_keys(
        df.dropna(subset=[*keys, value_col]), keys, max_rows
    )
    totals = _with_cumulative_sums(
        _sum_weights_by_value(regular_df.repartition(*keys), keys, value_col, weights),
        keys,
        value_col,
        weights,
    )
    return (
        totals
        if hot_df is None
        else totals.unionByName(
            range_partitioned_running_totals(hot_df, keys, value_col, weights)
        )
    )


def range_partitioned_running_totals(
    df: DataFrame, keys: Sequence[str], value_col: str, weights: Mapping[str, Column]
) -> DataFrame:
    """Compute `running_totals` for keys that are known to be hot.

    Weights are first summed per distinct value, then each key is spread across range partitions. Each
    partition computes a local cumulative sum, offset by the total of the preceding partitions.
    """
    value_totals = _assign_range_partitions(
        _sum_weights_by_value(
            df.dropna(subset=[*keys, value_col]), keys, value_col, weights
        ),
        keys,
        value_col,
    )
    partition_totals = _sum_weights_by_value(
        value_totals, keys, "_slice", {name: F.col(name) for name in weights}
    )
    partition_offsets = _with_cumulative_sums(
        partition_totals, keys, "_slice", weights
    ).drop(*weights)
    running_window = Window.partitionBy(*keys, "_slice").orderBy(value_col)
    preceding_sums = {
        f"{name}_below": F.col(f"{name}_below")
        + F.sum(name).over(running_window)
        - F.col(name)
        for name in weights
    }
    return (
        value_totals.join(partition_offsets, [*keys, "_slice"])
        .withColumns(preceding_sums)
        .drop("_slice")
    )


def _sum_weights_by_value(
    df: DataFrame, keys: Sequence[str], value_col: str, weights: Mapping[str, Column]
) -> DataFrame:
    return df.groupBy(*keys, value_col).agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )


def _with_cumulative_sums(
    df: DataFrame, keys: Sequence[str], order_col: str, weight_cols: Collection[str]
) -> DataFrame:
    key_window = Window.partitionBy(*keys)
    preceding_sums = {
        f"{name}_below": F.sum(name).over(key_window.orderBy(order_col)) - F.col(name)
        for name in weight_cols
    }
    return df.withColumns(
        preceding_sums
        | {f"{name}_total": F.sum(name).over(key_window) for name in weight_cols}
    )


def with_next_value(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    max_rows: int = MAX_ROWS_PER_KEY,
) -> DataFrame:
    """Add the next higher `value_col` within each key as `output_col`.

    Keys must be non-null and values unique within a key. The input is read more than once, so
    checkpoint it if it is expensive to compute.
    """
    regular_df, hot_df = split_by_hot_keys(df, keys, max_rows)
    result = regular_df.withColumn(
        output_col, F.lead(value_col).over(Window.partitionBy(*keys).orderBy(value_col))
    )
    return (
        result
        if hot_df is None
        else result.unionByName(
            _range_partitioned_lead(hot_df, keys, value_col, output_col)
        )
    )


def _range_partitioned_lead(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute `lead` across range partitions. A partition's last row takes the next partition's first value."""
    partitioned_df = _assign_range_partitions(df, keys, value_col)
    next_partition_starts = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(F.min(value_col).alias(output_col))
        .withColumn(
            output_col,
            F.lead(output_col).over(Window.partitionBy(*keys).orderBy("_slice")),
        )
        .dropna(subset=output_col)
    )
    next_value = F.coalesce(
        F.lead(value_col).over(Window.partitionBy(*keys, "_slice").orderBy(value_col)),
        output_col,
    )
    return partitioned_df.join(next_partition_starts, [*keys, "_slice"], "left").select(
        *df.columns, next_value.alias(output_col)
    )


def _assign_range_partitions(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Repartition by range and add the partition ID as `_slice`.

    Range boundaries are sampled, so the checkpoint is needed to keep the assignment stable.
    """
    return checkpoint(
        df.repartitionByRange(*keys, value_col).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
