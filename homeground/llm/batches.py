"""Run Arrow code over a table in pieces that are bounded by bytes, as texts differ widely in length."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from homeground.kernels.arrays import offsets, run_start_mask
from homeground.session import limit_arrow_batches, ship_package

BYTES_PER_BATCH = 15 << 20
BYTES_PER_CHUNK = 2 << 20


def text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def row_bytes(values: pa.Array) -> np.ndarray:
    """The size of each text or list of numbers; a fixed-width value counts as eight bytes."""
    if pa.types.is_list(values.type):
        return 8 + pc.list_value_length(values).fill_null(0).to_numpy() * np.int64(
            values.type.value_type.byte_width
        )
    if pa.types.is_primitive(values.type):
        return np.full(len(values), 8)
    return 8 + pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def pieces(sizes: np.ndarray, max_bytes: int = BYTES_PER_CHUNK) -> Iterator[slice]:
    """Runs of rows of about equal size. A run exceeds `max_bytes` by its last row at most."""
    ends = offsets(sizes)
    count = max(1, -(-int(ends[-1]) // max_bytes))
    starts = np.flatnonzero(run_start_mask(ends[:-1] * count // max(1, ends[-1])))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def with_computed_columns(
    rows: DataFrame,
    inputs: Sequence[str],
    compute: Callable[..., Iterable],
    schema: str,
    drop: Sequence[str] = (),
    max_bytes: int = BYTES_PER_CHUNK,
) -> DataFrame:
    """Add the columns of `schema`, which `compute(*input arrays)` gives for each piece. Nothing is shuffled.

    Columns of the same names are replaced, those in `drop` are left out, and all others pass through.
    """
    added = StructType.fromDDL(schema)
    types = [to_arrow_type(field.dataType) for field in added]
    # Columns travel under their positions, as their names may be anything.
    names = {f"_{position}": name for position, name in enumerate(rows.columns)}
    position_of = {name.lower(): position for position, name in names.items()}
    gone = {name.lower() for name in [*added.names, *drop]}
    kept = [position for position, name in names.items() if name.lower() not in gone]
    read = [position_of[name.lower()] for name in inputs]
    source = rows.toDF(*names).select(*dict.fromkeys(kept + read))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = [
                (
                    batch[one].cast(pa.string())
                    if pa.types.is_null(batch[one].type)
                    else batch[one]
                )
                for one in read
            ]
            for piece in pieces(sum(map(row_bytes, arrays)), max_bytes):
                results = map(
                    _as_arrow, compute(*(array[piece] for array in arrays)), types
                )
                yield pa.record_batch(
                    [*batch[piece].select(kept).columns, *results],
                    [*kept, *added.names],
                )

    run.__name__ = compute.__name__
    _configure_arrow_batch_size(rows.sparkSession)
    result = source.mapInArrow(
        run, StructType([*source.schema.fields[: len(kept)], *added])
    )
    return result.toDF(*map(names.get, kept), *added.names)


def pack_non_text_columns(docs: DataFrame) -> DataFrame:
    """`text`, and all other columns in one struct, where no result of an operator can replace them."""
    positions = [f"_{position}" for position in range(len(docs.columns))]
    text = positions[_find_text_column_index(docs)]
    others = [position for position in positions if position != text] or [F.lit(0)]
    return docs.toDF(*positions).select(
        F.col(text).alias("text"), F.struct(*others).alias("others")
    )


def original_columns(docs: DataFrame) -> list[Column]:
    """What to select from `text_and_others(docs)` to get the columns of `docs` back."""
    text = _find_text_column_index(docs)
    return [
        F.col("text" if at == text else f"others._{at}").alias(name)
        for at, name in enumerate(docs.columns)
    ]


def _find_text_column_index(docs: DataFrame) -> int:
    """Names are matched in any case, as Spark does; among several, the one spelt `text` counts."""
    names = docs.columns
    return (names if "text" in names else [name.lower() for name in names]).index(
        "text"
    )


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Unless the session says otherwise, keep Arrow batches small: the JVM and Python each hold several copies."""
    ship_package(spark)
    limit_arrow_batches(spark, BYTES_PER_BATCH)


def map_rows(
    rows: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each task's rows through `transform` as tuples. They travel as Arrow, a piece at a time."""
    result = to_arrow_schema(StructType.fromDDL(schema))

    def tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for piece in pieces(sum(map(row_bytes, batch.columns))):
                yield from zip(*(column.to_pylist() for column in batch[piece].columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(transform(tuples(batches)), result)

    run.__name__ = transform.__name__
    _configure_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(run, schema)


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    pending, size = [], 0
    for row in rows:
        pending.append(row)
        size += sum(map(sys.getsizeof, row))
        if size >= BYTES_PER_CHUNK:
            yield pa.record_batch(list(zip(*pending)), schema)
            pending, size = [], 0
    if pending:
        yield pa.record_batch(list(zip(*pending)), schema)


def _as_arrow(values: Iterable, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def unpack_binary(
    packed: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """The content of a binary or text column as one array, and the bounds of its rows. Null is empty."""
    packed = packed.cast(pa.large_binary()).fill_null(b"")
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    if not len(packed):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, ends, content = packed.buffers()
    bounds = np.frombuffer(ends, np.int64, len(packed) + 1, 8 * packed.offset)
    values = np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize
