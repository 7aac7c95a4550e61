"""Skew-aware joins that keep partitions balanced when one key dominates a table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeground.session import checkpoint

MAX_BROADCAST_BYTES = 16 << 20
MAX_BROADCAST_ROWS = 100_000
MAX_FILTER_KEYS = 1000
MAX_ROWS_PER_KEY = 250_000
# Expected number of rows sampled during hot key detection for a key at the threshold.
SAMPLE_ROWS_AT_THRESHOLD = 200
# Partition ID column added by `Colocation`.
TASK_COLUMN = "_task"


def hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    max_rows: int = MAX_ROWS_PER_KEY,
    parts: str | None = None,
) -> DataFrame | None:
    """Return the keys with more than about `max_rows` rows via `materialize_lookup`, or None if there are none.

    If `parts` is given, that column holds the estimated row count divided by `max_rows`, rounded up.

    Hot keys only affect how rows are routed, never the result, so counts come from a small sample that
    is cheap to shuffle. A key at twice the threshold is missed with a probability below 1 in 10^27.
    """
    fraction = min(1.0, SAMPLE_ROWS_AT_THRESHOLD / max_rows)
    num_parts = F.ceil(F.count("*") / (max_rows * fraction)).alias("_parts")
    hot_keys_df = (
        rows.select(*keys)
        .dropna()
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(num_parts)
        .filter("_parts > 1")
    )
    return materialize_lookup(
        hot_keys_df.withColumnRenamed("_parts", parts)
        if parts
        else hot_keys_df.drop("_parts")
    )


@dataclass(frozen=True)
class KeySkew:
    """A `hot_keys` result that can be reused by steps that group or join the same rows on the same keys."""

    hot: DataFrame | None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], max_rows: int = MAX_ROWS_PER_KEY
    ) -> KeySkew:
        return cls(hot_keys(rows, keys, max_rows))


def split_by_hot_keys(
    rows: DataFrame, keys: Sequence[str], max_rows: int = MAX_ROWS_PER_KEY
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into those with regular keys and those with hot keys (None if there are no hot keys)."""
    if (hot_keys_df := hot_keys(rows, keys, max_rows)) is None:
        return rows, None
    regular_df, skewed_df = (
        rows.join(hot_keys_df, list(keys), how).select(*rows.columns)
        for how in ("left_anti", "left_semi")
    )
    return regular_df, skewed_df


def estimate_num_partitions(
    spark: SparkSession, rows: int, max_rows: int = MAX_ROWS_PER_KEY
) -> int:
    """Return a partition count giving at least one partition per core and at most about `max_rows` rows in each.

    Spark sizes partitions by compressed bytes and never exceeds the session's configured partition count.
    """
    return max(spark.sparkContext.defaultParallelism, -(-rows // max_rows))


@dataclass(frozen=True)
class Colocation:
    """Co-partitions tables by a `group` derived from their key, such as a block's tract.

    Hashing the key itself scatters related rows, increasingly so as the partition count grows. Colocated
    rows compress better, and a downstream aggregation can combine most of them before its own shuffle.
    """

    group: Column
    tasks: int
    hot: DataFrame | None

    @classmethod
    def of(
        cls, group: Column, *tables: DataFrame, max_rows: int = MAX_ROWS_PER_KEY
    ) -> Colocation:
        """Detect hot groups and allocate about one partition per `max_rows` rows, using a single small sample."""
        group, fraction = F.hash(group), min(1.0, SAMPLE_ROWS_AT_THRESHOLD / max_rows)
        samples = (
            rows.sample(fraction, seed=0).select(group.alias("_group"))
            for rows in tables
        )
        sample_df = checkpoint(reduce(DataFrame.union, samples))
        threshold = round(max_rows * fraction)
        return cls(
            group,
            estimate_num_partitions(
                sample_df.sparkSession, sample_df.count(), threshold
            ),
            hot_keys(sample_df, ["_group"], threshold),
        )

    def run(self, transform: Callable[..., DataFrame], *tables: DataFrame) -> DataFrame:
        """Apply a per-key transform to the tables. It needs no further shuffle if it uses `colocated_keys`.

        Rows in hot groups are processed separately, without repartitioning, and rely on the transform's
        own skew handling.
        """
        if self.hot is None:
            return transform(*map(self._partitioned, tables)).drop(TASK_COLUMN)
        regular_dfs, skewed_dfs = (
            [rows.join(self.hot, self.group == F.col("_group"), how) for rows in tables]
            for how in ("left_anti", "left_semi")
        )
        return (
            transform(*map(self._partitioned, regular_dfs))
            .drop(TASK_COLUMN)
            .unionByName(transform(*skewed_dfs))
        )

    def _partitioned(self, rows: DataFrame) -> DataFrame:
        """Repartition by ID, because a join reshuffles inputs that are hash-partitioned on a subset of its keys."""
        # Keep the ID non-nullable, or every join on it would recompute it just to filter out nulls.
        partition_id = F.coalesce(F.pmod(self.group, self.tasks), F.lit(0))
        return rows.withColumn(TASK_COLUMN, partition_id).repartitionById(
            self.tasks, TASK_COLUMN
        )


def colocated_keys(rows: DataFrame, *keys: str) -> list[str]:
    """Return the window or join keys that preserve any `Colocation` partitioning of the rows."""
    return [TASK_COLUMN, *keys] if TASK_COLUMN in rows.columns else list(keys)


def join_unique_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    max_rows: int = MAX_ROWS_PER_KEY,
    skew: KeySkew | None = None,
) -> DataFrame:
    """Inner-join rows to a lookup table of any size with one row per key.

    A freshly deduplicated lookup is already partitioned by the join key and is not reshuffled. Rows with
    hot keys are not shuffled at all: their few matching lookup rows are broadcast. `rows` is read more
    than once, so checkpoint it if it is expensive. Rows partitioned by a `Colocation` have no hot keys.
    """
    keys = list(keys)
    if (
        TASK_COLUMN in keys
        or (hot_keys_df := (skew or KeySkew.of(rows, keys, max_rows)).hot) is None
    ):
        return rows.join(lookup, keys)
    lookup = checkpoint(lookup)
    joined = rows.join(hot_keys_df, keys, "left_anti").join(lookup, keys)
    hot_lookup = materialize_lookup(lookup.join(hot_keys_df, keys, "left_semi"))
    return (
        joined
        if hot_lookup is None
        else joined.unionByName(rows.join(hot_lookup, keys))
    )


def join_aggregated(
    rows: DataFrame, aggregated_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to the output of an aggregation.

    Spark would reuse the aggregation's partitioning, which prevents it from splitting a hot key across
    tasks. Rebalancing the aggregated side restores skew join handling.
    """
    return rows.join(aggregated_df.hint("rebalance"), list(keys), how)


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join rows to a lookup with one row per key, salting each key across all partitions.

    `salt_by` is any expression that varies between rows with the same key. Lookup rows are replicated only
    for the salts their key uses, so regular keys do not fan out. `rows` is read twice.
    """
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
    salted_lookup = (
        salted.select(*keys, "_salt")
        .distinct()
        .join(hint_shuffle_join(lookup), list(keys))
    )
    return salted.join(hint_shuffle_join(salted_lookup), [*keys, "_salt"], how).drop(
        "_salt"
    )


def left_join_adaptive(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join large rows to a lookup with one row per key that is often, but not always, small.

    The lookup is materialized once and measured. If it fits in `max_bytes`, it is broadcast to avoid
    shuffling `rows`; otherwise this falls back to `join_salted`.
    """
    lookup = checkpoint(lookup)
    if (
        lookup.selectExpr("sum(64L + octet_length(to_json(struct(*))))").first()[0] or 0
    ) <= max_bytes:
        return rows.join(F.broadcast(lookup), list(keys), "left")
    return join_salted(rows, lookup, keys, salt_by, "left")


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table of geometries or text, or one exploded from such a table.

    Spark's size estimates assume one element per array, so they can be a hundred times too low.
    """
    return rows.hint("merge")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without moving a whole group to one task."""
    aggregated_df = rows.groupBy(*keys).agg(*aggregates)
    return join_aggregated(rows, aggregated_df, keys).select(
        *rows.columns, *aggregated_df.columns[len(keys) :]
    )


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs in `keys_df`.

    A small key set becomes an IN filter, which lets a Parquet scan skip most of a large table through
    predicate pushdown. Larger key sets use a semi join.
    """
    keys = keys_df.select(key).distinct()
    if len(key_rows := keys.take(MAX_FILTER_KEYS + 1)) > MAX_FILTER_KEYS:
        return join_aggregated(rows, keys, [key], "left_semi")
    return rows.filter(F.col(key).isin([row[key] for row in key_rows]))


def materialize_lookup(lookup: DataFrame) -> DataFrame | None:
    """Materialize a narrow lookup table, such as hot keys, for use in joins. Return None if it is empty.

    It is broadcast only if it has at most `MAX_BROADCAST_ROWS` rows. Otherwise it is checkpointed, and
    the join shuffles and relies on Spark's skew handling for hot keys.
    """
    arrow_table = lookup.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if len(arrow_table) > MAX_BROADCAST_ROWS:
        return checkpoint(lookup)
    return (
        F.broadcast(lookup.sparkSession.createDataFrame(arrow_table, lookup.schema))
        if len(arrow_table)
        else None
    )
