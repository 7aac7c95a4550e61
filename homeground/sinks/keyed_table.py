"""Upserts and deletes by key on plain Parquet."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from homeground.folders import Folder
from homeground.operators.joins import join_aggregated, hint_shuffle_join
from homeground.operators.ranking import latest_per_key
from homeground.session import checkpoint
from homeground.sinks.output import PUBLISHED_MARKER, Output, write_parquet

DELETED_COLUMN = "deleted"
PARTITION = "partition"
LOCATIONS = "_locations.json"
# Partition IDs are taken modulo this value, which bounds how many are collected to the driver.
MAX_PARTITIONS = 4096


def apply_changes(
    base_df: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace all rows of each changed key, or remove them if it is marked `deleted`. Expects one change per key."""
    unchanged = join_aggregated(base_df, changes.select(*keys), keys, "left_anti")
    return (
        changes.filter(f"NOT {DELETED_COLUMN}")
        .drop(DELETED_COLUMN)
        .unionByName(unchanged, allowMissingColumns=True)
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table consisting of an optional base table and a change table.

    Both are partitioned by an integer SQL expression on the keys. An upsert reads and rewrites only the
    affected partitions of the change table, then atomically publishes a manifest of partition locations.
    For each key, the change with the greatest values in the `newest` columns is kept, regardless of arrival
    order; without such columns, the last write wins. Deletes are retained as tombstones, so an older,
    late-arriving change cannot restore a deleted row.
    """

    output: Output
    name: str
    schema: str
    keys: Sequence[str]
    newest: Sequence[str] = ()
    partition: str = "0"

    @property
    def _changes_name(self) -> str:
        return f"{self.name}_changes"

    @property
    def _changes_schema(self) -> str:
        return f"{self.schema}, {DELETED_COLUMN} boolean"

    @cached_property
    def _partition(self) -> Column:
        """The partition ID column. Its expression is persisted on first use and is fixed from then on."""
        if not self.output.has(layout_name := f"{self.name}_layout"):
            (version := self.output.next_version(layout_name)).write(
                "partition", self.partition.encode()
            )
            version.write(PUBLISHED_MARKER)
        partition_expr = self.output.current(layout_name).read("partition").decode()
        return F.expr(f"pmod(coalesce({partition_expr}, 0), {MAX_PARTITIONS})").alias(
            PARTITION
        )

    def initialise(self, build_base: Callable[[], DataFrame]) -> None:
        """Write the base table if it does not exist yet. Missing columns and duplicate keys are allowed."""
        if not self.output.has(self.name):
            self.output.publish(self.name, build_base(), self._write, {})

    def base(self) -> DataFrame:
        """Return the base table with no changes applied."""
        return self._read(self.name, self.schema)

    def changes(self) -> DataFrame:
        """Return the latest change for each changed key, including its `deleted` flag."""
        return self._read(self._changes_name, self._changes_schema)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the current snapshot, optionally pruned to the partitions that the rows in `near` map to."""
        partitions = None if near is None else self._partitions_of(near)
        changes = self._read(self._changes_name, self._changes_schema, partitions)
        if not self.output.has(self.name):
            return changes.filter(f"NOT {DELETED_COLUMN}").drop(DELETED_COLUMN)
        return apply_changes(
            self._read(self.name, self.schema, partitions), changes, self.keys
        )

    def upsert(self, updates: DataFrame) -> None:
        """Insert or replace rows by key, or delete them where the optional `deleted` column is true.

        Stale and already stored rows are skipped; if no rows remain, nothing is written.
        """
        if DELETED_COLUMN not in updates.columns:
            updates = updates.withColumn(DELETED_COLUMN, F.lit(False))
        updates = updates.to(StructType.fromDDL(self._changes_schema))
        if self.newest:
            updates = latest_per_key(updates, self.keys, self.newest)
        if locations := self._locations(self._changes_name):
            updates = checkpoint(updates)
            existing = self._read(
                self._changes_name, self._changes_schema, self._partitions_of(updates)
            )
            updates = checkpoint(self._unseen(updates, existing))
            if updates.isEmpty():
                return
            updates = updates.unionByName(
                hint_shuffle_join(existing).join(updates, list(self.keys), "left_anti")
            )
        self.output.publish(self._changes_name, updates, self._write, locations)

    def _unseen(self, updates: DataFrame, existing: DataFrame) -> DataFrame:
        comparison_key = F.struct(*(self.newest or updates.columns))
        should_update = (
            comparison_key > F.col("_stored")
            if self.newest
            else comparison_key != F.col("_stored")
        )
        joined = updates.join(
            existing.select(*self.keys, comparison_key.alias("_stored")),
            list(self.keys),
            "left",
        )
        return joined.filter(F.isnull("_stored") | should_update).drop("_stored")

    def _partitions_of(self, df: DataFrame) -> set[str]:
        return {
            f"{PARTITION}={partition_id}"
            for (partition_id,) in df.select(self._partition).distinct().collect()
        }

    def _locations(self, dataset: str) -> dict[str, str]:
        """Read the manifest that maps each partition directory to the dataset version containing it."""
        return (
            json.loads(self.output.current(dataset).read(LOCATIONS))
            if self.output.has(dataset)
            else {}
        )

    def _write(
        self, df: DataFrame, version: Folder, previous_locations: dict[str, str]
    ) -> None:
        df = df.select("*", self._partition).hint("rebalance", PARTITION)
        write_parquet(
            df.sortWithinPartitions(PARTITION, *self.keys), version, PARTITION
        )
        locations = {
            name: posixpath.basename(version.path)
            for name in version.names()
            if name.startswith(PARTITION)
        }
        version.write(LOCATIONS, json.dumps(previous_locations | locations).encode())

    def _read(
        self, dataset: str, schema: str, partitions: set[str] | None = None
    ) -> DataFrame:
        root = self.output.folder / dataset
        locations = self._locations(dataset)
        paths = [
            (root / locations[name] / name).path
            for name in locations
            if partitions is None or name in partitions
        ]
        return root.spark.read.schema(schema).parquet(*paths)
