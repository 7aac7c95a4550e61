"""Spark session utilities: configuration, the shared scratch directory and concurrent execution."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from homeground.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_OWN_ARROW_BATCH_SETTING = "spark.homeground.arrowBytesPerBatch"

# These settings improve performance and reliability without affecting job results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.maxConcurrentOutputFileWriters": "2",
    "spark.sql.files.openCostInBytes": "1m",
    # A refresh or a streaming micro-batch generates more classes than the 100 that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_setup_lock = threading.RLock()
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, applying any overrides from `settings`.

    `master` and all other options default to the values passed to spark-submit.
    """
    builder = SparkSession.builder.appName("homeground").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_arrow_batches(spark: SparkSession, max_bytes: int) -> None:
    """Limit Arrow batches sent to Python to roughly `max_bytes`, unless the user has configured a limit."""
    with _setup_lock:
        if spark.conf.get(ARROW_BATCH_SETTING, None) in (
            None,
            spark.conf.get(_OWN_ARROW_BATCH_SETTING, None),
        ):
            spark.conf.set(_OWN_ARROW_BATCH_SETTING, max_bytes)
            spark.conf.set(ARROW_BATCH_SETTING, max_bytes)


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return this application's directory under `spark.checkpoint.dir`, accessible to all executors.

    Falls back to a temporary directory only in local mode, where all tasks share one filesystem.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if not configured_dir and sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="homeground-")
            )
    return Folder(spark, sc.getCheckpointDir())


def new_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a uniquely named scratch directory under the shared directory."""
    return get_shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_iteration(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and reset its plan statistics for the next iteration of a loop.

    A checkpoint preserves Spark's size estimate, and joins multiply estimates. Without a reset, their digit
    count would grow exponentially across iterations, until query planning took longer than execution.
    """
    spark = rows.sparkSession
    checkpointed_jdf = checkpoint(rows)._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            checkpointed_jdf.javaRDD(), checkpointed_jdf.schema()
        ),
        spark,
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that their Spark jobs share the cluster."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was already loaded from an archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _setup_lock:
        if sc in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        archive_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
        sc.addPyFile(get_shared_folder(spark).write(archive_name, buffer.getvalue()))
        _shipped_contexts.add(sc)
