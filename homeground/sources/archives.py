"""Unpack ZIP archives on the executors."""

from __future__ import annotations

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from homeground.session import ship_package

_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)

Rows = list[dict[str, object]]


def unpack_archives(
    files: DataFrame,
    read_rows: Callable[[zipfile.ZipFile], Iterator[Rows]],
    schema: str,
) -> DataFrame:
    """Unpack the `.zip` files of a download table into rows with `file_path`, the `schema` columns and `reason`.

    `read_rows` validates an intact archive, raising ValueError to reject it, and then returns an iterator
    of row batches. A corrupt or rejected archive produces a single row with the reason. Each archive is
    decompressed by a single task, so the rows are rebalanced before the more expensive parsing.
    """
    output_schema = StructType.fromDDL(f"file_path string, {schema}, reason string")
    arrow_schema = to_arrow_schema(output_schema)

    def read_archive(content: bytes) -> Iterator[Rows]:
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            if corrupt_member := archive.testzip():
                raise ValueError(f"{corrupt_member} is damaged")
            return read_rows(archive)
        except _CORRUPT_ARCHIVE_ERRORS as error:
            return iter([[{"reason": f"unreadable archive: {error}"}]])

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
                for rows in read_archive(content.as_py()):
                    yield pa.RecordBatch.from_pylist(
                        [{"file_path": path, **row} for row in rows], arrow_schema
                    )

    ship_package(files.sparkSession)
    archives = files.where(F.col("file_path").endswith(".zip")).select(
        "file_path", "content"
    )
    return archives.mapInArrow(unpack_partition, output_schema).hint("rebalance")
