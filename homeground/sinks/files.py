"""Write files from executor tasks, for formats that have no built-in Spark writer."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from homeground.folders import MAX_CONCURRENT_RENAMES, Folder, resolve_arrow_filesystem
from homeground.functions.arrow import BYTES_PER_BATCH
from homeground.kernels.batches import chunks
from homeground.session import limit_arrow_batches, ship_package

ROW_BYTES_PER_FILE = 128 << 20
BYTES_PER_STEP = 2 << 20
PENDING = "_pending"

Encoder = Callable[[Iterator[pa.Table], str], Iterator[tuple[str, bytes]]]


def write_files(df: DataFrame, folder: Folder, encode: Encoder) -> None:
    """Write the `(relative path, content)` pairs that `encode(tables, unique stem)` yields for each shard.

    Rows are streamed as small Arrow tables, so a shard is never fully loaded into memory. Consecutive
    pairs with the same path are written to one file.

    Tasks write to unique, hidden staging paths. Only files from successful task attempts are committed
    by renaming, so failed or retried tasks cannot duplicate or corrupt rows.
    """
    uri = folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_arrow_filesystem(uri)
        tables = chunks(batches, BYTES_PER_STEP)
        for shard_index, first_table in enumerate(tables):
            stem = f"part-{TaskContext.get().partitionId():06d}-{shard_index:04d}"
            for relative_path, parts in groupby(
                encode(_iter_shard_tables(first_table, tables), stem), itemgetter(0)
            ):
                pending_path = f"{root}/{PENDING}/_{uuid.uuid4().hex}"
                with fs.open_output_stream(pending_path) as stream:
                    for _, content in parts:
                        stream.write(content)
                yield pa.record_batch(
                    {"pending": [pending_path], "final": [f"{root}/{relative_path}"]}
                )

    ship_package(df.sparkSession)
    limit_arrow_batches(df.sparkSession, BYTES_PER_BATCH)
    fs, root = resolve_arrow_filesystem(uri)
    fs.create_dir(f"{root}/{PENDING}")
    staged_files = df.mapInArrow(
        write_partition, "pending string, final string"
    ).collect()
    for parent_dir in {posixpath.dirname(file.final) for file in staged_files}:
        fs.create_dir(parent_dir)
    with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(lambda file: fs.move(file.pending, file.final), staged_files))


def iter_file_chunks(relative_path: str, file: BinaryIO) -> Iterator[tuple[str, bytes]]:
    """Rewind a local file and yield its chunks as `(relative path, content)` pairs for `write_files`."""
    file.seek(0)
    while content := file.read(BYTES_PER_STEP):
        yield relative_path, content


def _iter_shard_tables(
    first_table: pa.Table, remaining_tables: Iterator[pa.Table]
) -> Iterator[pa.Table]:
    """Yield `first_table`, then further tables until the shard reaches `ROW_BYTES_PER_FILE`."""
    yield first_table
    shard_bytes = first_table.nbytes
    while (
        shard_bytes < ROW_BYTES_PER_FILE
        and (table := next(remaining_tables, None)) is not None
    ):
        yield table
        shard_bytes += table.nbytes
