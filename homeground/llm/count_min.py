"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) whose width scales with the corpus.

Distinguishing unique hashes from duplicates takes a few counters per distinct hash, far too many to
broadcast, so the sketch's columns are partitioned across the slices of `shards`. Each shard's local
sketch is almost empty and is shuffled in sparse form, as the addresses and amounts of its increments.
Each slice merges its partition of these sketches and returns the estimates to the shards.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from homeground.llm.shards import (
    REQUEST_SCHEMA,
    Shards,
    answers,
    answer_requests,
    build_requests,
)
from homeground.llm.words import splitmix64_finalize

# These settings give a false positive rate of about 1% (unique hashes reported as duplicates).
SKETCH_DEPTH = 3
COUNTERS_PER_HASH = 4
MAX_COUNTER_VALUE = 255


def estimate_counts(
    shards: Shards, extract_hashes: Callable[[pa.Table], np.ndarray]
) -> DataFrame:
    """Sketch each shard's 64-bit hashes from `extract_hashes` and return the responses for `estimate_log2_counts`."""
    slices = shards.slices

    def sketch_shard(shard: pa.Table) -> pa.Table:
        hashes, counts = np.unique(extract_hashes(shard), return_counts=True)
        amounts = np.minimum(counts, MAX_COUNTER_VALUE).astype(np.uint8)
        return build_requests(
            shard, slices, hashes, addresses=hashes.astype(np.uint32), amounts=amounts
        )

    def merge_sketches(addresses: np.ndarray, amounts: np.ndarray) -> np.ndarray:
        return np.log2(
            count_min_estimates(addresses, amounts, COUNTERS_PER_HASH * len(addresses))
        )

    sketches = shards.map(
        sketch_shard, f"{REQUEST_SCHEMA}, addresses binary, amounts binary"
    )
    return answer_requests(
        sketches, merge_sketches, addresses=np.uint32, amounts=np.uint8
    )


def count_min_estimates(
    addresses: np.ndarray, amounts: np.ndarray, width: int
) -> np.ndarray:
    """Add each amount to its address's counter in every sketch row and return the minimum counter per address."""
    amounts = amounts.astype(np.uint32)
    estimates = np.full(len(addresses), np.iinfo(np.uint32).max, np.uint32)
    for row in range(SKETCH_DEPTH):
        columns = (
            (splitmix64_finalize(addresses + np.uint64(row << 32)) >> 32)
            * np.uint64(width)
            >> 32
        ).view(np.int64)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, columns, amounts)
        np.minimum(estimates, counters[columns], out=estimates)
    return estimates


def estimate_log2_counts(hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Return floor(log2) of the estimated corpus-wide count for each hash in a shard.

    A value of 0 guarantees that the hash occurs only once. A given hash has the same value in every shard.
    """
    distinct_hashes, inverse = np.unique(hashes, return_inverse=True)
    return answers(responses, len(distinct_hashes))[inverse]
