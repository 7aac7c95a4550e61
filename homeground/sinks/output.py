"""Versioned job output in which every dataset is published atomically."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeground.folders import Folder
from homeground.session import new_scratch_folder
from homeground.sources.stored import read_parquet

PUBLISHED_MARKER = "_PUBLISHED"


def write_parquet(rows: DataFrame, folder: Folder, *partition_by: str) -> None:
    rows.write.partitionBy(*partition_by).parquet(folder.path)


@dataclass(frozen=True)
class Output:
    """Versioned datasets stored as `<folder>/<name>/v000001`, `v000002` and so on.

    A version is committed once its `_PUBLISHED` marker exists, and readers use the latest committed
    version. A rerun therefore replaces a dataset atomically, an interrupted run leaves the
    previous version in place, and no file is ever overwritten or deleted.
    """

    folder: Folder

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None) -> Output:
        """Return an output rooted at `output_dir`, defaulting to a new directory under `spark.checkpoint.dir`."""
        return cls(
            Folder(spark, output_dir)
            if output_dir
            else new_scratch_folder(spark, "output")
        )

    def attempts(self, name: str) -> list[Folder]:
        """List all versions of a dataset, including unpublished ones, oldest first."""
        dataset_dir = self.folder / name
        return [
            dataset_dir / entry
            for entry in dataset_dir.names()
            if re.fullmatch(r"v\d{6}", entry)
        ]

    def versions(self, name: str) -> list[Folder]:
        return [
            version for version in self.attempts(name) if version.has(PUBLISHED_MARKER)
        ]

    def has(self, name: str) -> bool:
        return any(
            version.has(PUBLISHED_MARKER) for version in reversed(self.attempts(name))
        )

    def current(self, name: str) -> Folder:
        for version in reversed(self.attempts(name)):
            if version.has(PUBLISHED_MARKER):
                return version
        raise FileNotFoundError(f"{name} has not been published in {self.folder.path}")

    def next_version(self, name: str) -> Folder:
        max_version = max(
            (int(version.path[-6:]) for version in self.attempts(name)), default=0
        )
        return self.folder / name / f"v{max_version + 1:06d}"

    def publish(
        self,
        name: str,
        rows: DataFrame,
        writer: Callable[..., None] = write_parquet,
        *args,
    ) -> Folder:
        """Write a new dataset version with `writer(rows, folder, *args)`, then mark it as published."""
        version = self.next_version(name)
        writer(rows, version, *args)
        version.write(PUBLISHED_MARKER)
        return version

    def table(self, name: str, rows: DataFrame) -> DataFrame:
        """Publish rows as Parquet and read them back to avoid recomputation."""
        return read_parquet(self.publish(name, rows), rows.schema)

    def screen(self, name: str, rows: DataFrame) -> DataFrame:
        """Publish rows in one pass, those with a `reason` under `quarantined=true`; give the others."""
        rows = rows.withColumn("quarantined", F.isnotnull("reason"))
        published = read_parquet(
            self.publish(name, rows, write_parquet, "quarantined"), rows.schema
        )
        return published.filter("NOT quarantined").drop("quarantined", "reason")

    def quarantine(self, name: str, rows: DataFrame) -> None:
        """Publish only the rejected rows (non-null `reason`) as `<name>_quarantine`."""
        self.publish(f"{name}_quarantine", rows.filter("reason IS NOT NULL"))
