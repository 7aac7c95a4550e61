"""Run a distributed lookup for every hash in a corpus, without a row per hash or a collect to the driver.

Documents are partitioned into shards by content hash, and the hash space is range-partitioned into slices.
A larger corpus gets more shards and slices rather than larger ones. Each shard sends each slice one packed
request of deduplicated hashes; the slice processes the requests from all shards together and responds with
one byte per hash. A later pass cogroups each shard with its responses. Spark shuffles the documents once
for all passes, and no step depends on row order, so any task is safe to retry.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeground.kernels.arrays import ragged_indices, run_start_mask
from homeground.kernels.batches import pack_binary
from homeground.llm.batches import text_or_empty, unpack_binary
from homeground.operators.joins import split_by_hot_keys
from homeground.session import ship_package

BYTES_PER_SHARD = 4 << 20
# A hash in a slice needs far less memory than the corresponding word in a shard.
SHARDS_PER_SLICE = 3
COPIES_PER_ROW = 200

REQUEST_SCHEMA = "shard int, slice int, position int"
RESPONSE_SCHEMA = "shard int, position int, answers binary"


@dataclass(frozen=True)
class Shards:
    """A sharded corpus and its slice count. Each `(shard, doc_id, text)` row represents `copies` input rows."""

    rows: DataFrame
    slices: int

    @classmethod
    def of(cls, docs: DataFrame, shard_bytes: int = BYTES_PER_SHARD) -> Shards:
        """Partition documents into shards of about `shard_bytes` of text. Processing one needs ~40x that in memory."""
        spark = docs.sparkSession
        ship_package(spark)
        docs = docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            text_or_empty("text").alias("text"),
        )
        total_bytes = (
            docs.agg(F.sum(F.octet_length("text") + F.lit(16).cast("bigint"))).first()[
                0
            ]
            or 0
        )
        num_slices = max(
            -(-total_bytes // (shard_bytes * SHARDS_PER_SLICE)),
            spark.sparkContext.defaultParallelism,
        )
        shard_id = F.pmod(
            F.xxhash64("doc_id", "text", "part"), F.lit(num_slices * SHARDS_PER_SLICE)
        ).cast("int")
        return cls(
            _split_skewed_ids(docs).select(
                shard_id.alias("shard"), "doc_id", "text", "copies"
            ),
            num_slices,
        )

    def map(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        return (
            _repartition_without_coalescing(self.rows, "shard")
            .groupBy("shard")
            .applyInArrow(func, schema)
        )

    def map_with(
        self,
        responses: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        docs, responses = (
            _repartition_without_coalescing(df, "shard").groupBy("shard")
            for df in (self.rows, responses)
        )
        return docs.cogroup(responses).applyInArrow(func, schema)


def _split_skewed_ids(docs: DataFrame) -> DataFrame:
    """Aggregate duplicate rows of hot ids into counts and salt them, so they do not all hash to one shard."""
    regular_docs, hot_docs = split_by_hot_keys(
        docs.withColumn("id_hash", F.xxhash64("doc_id")), ["id_hash"], COPIES_PER_ROW
    )
    unsalted_docs = regular_docs.selectExpr(
        "doc_id", "text", "0L AS part", "1L AS copies"
    )
    if hot_docs is None:
        return unsalted_docs
    duplicate_counts = hot_docs.groupBy("doc_id", "text").count()
    salted_docs = duplicate_counts.withColumn(
        "part", F.expr(f"explode(sequence(0, count - 1, {COPIES_PER_ROW}))")
    )
    return unsalted_docs.union(
        salted_docs.selectExpr(
            "doc_id", "text", "part", f"least(count - part, {COPIES_PER_ROW})"
        )
    )


def _repartition_without_coalescing(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` without AQE coalescing, since even small partitions are expensive to process here."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def build_requests(
    shard: pa.Table, num_slices: int, sorted_hashes: np.ndarray, **fields: np.ndarray
) -> pa.Table:
    """Build a shard's `REQUEST_SCHEMA` rows, packing each per-hash array in `fields` into a binary column."""
    slice_ids = ((sorted_hashes >> 32) * np.uint64(num_slices) >> 32).astype(np.int32)
    starts = np.flatnonzero(run_start_mask(slice_ids)).astype(np.int32)
    routing_columns = {
        "shard": pa.repeat(shard["shard"][0], len(starts)),
        "slice": slice_ids[starts],
        "position": starts,
    }
    bounds = np.append(starts, len(sorted_hashes))
    return pa.table(
        routing_columns
        | {name: pack_binary(values, bounds) for name, values in fields.items()}
    )


def answer_requests(
    requests: DataFrame,
    handler: Callable[..., np.ndarray],
    **dtypes: np.typing.DTypeLike,
) -> DataFrame:
    """Process the requests for each slice and return `RESPONSE_SCHEMA` rows.

    `handler(**fields)` receives a slice's concatenated requests and returns one byte per hash.
    All-zero responses are omitted.
    """

    def process_slice(table: pa.Table) -> pa.Table:
        unpacked = [unpack_binary(table[name], dtype) for name, dtype in dtypes.items()]
        results = handler(
            **{name: values for name, (values, _) in zip(dtypes, unpacked)}
        ).astype(np.uint8)
        bounds = unpacked[0][1]
        responses = pa.table(
            {
                "shard": table["shard"],
                "position": table["position"],
                "answers": pack_binary(results, bounds),
            }
        )
        return responses.filter(np.maximum.reduceat(results, bounds[:-1]) > 0)

    # End with a shuffle so Spark can reuse the responses in every pass that needs them.
    return _repartition_without_coalescing(
        _repartition_without_coalescing(requests, "slice")
        .groupBy("slice")
        .applyInArrow(process_slice, RESPONSE_SCHEMA),
        "shard",
    )


def answers(responses: pa.Table, num_hashes: int) -> np.ndarray:
    """Unpack a shard's responses into one byte per requested hash, in request order."""
    values, bounds = unpack_binary(responses["answers"], np.uint8)
    row_indices, offsets_in_row = ragged_indices(np.diff(bounds))
    result = np.zeros(num_hashes, np.uint8)
    result[responses["position"].to_numpy()[row_indices] + offsets_in_row] = values
    return result
