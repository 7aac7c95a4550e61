"""Exact Jaccard similarity self-join on word shingles, using size-banded tiles and bitmap signatures.

Each document becomes a set of word n-grams of length `shingle_words`, split on ASCII whitespace and with A-Z
lowercased. A shorter text yields one shingle. A null text, or one without words, yields an empty set and
never matches. Shingles are 64-bit hashes, and identical sets are deduplicated before comparison.

A tile holds sets from one size band. Within a tile, the Hamming distance between two hashed bitmaps gives an
upper bound on the overlap (Sandes, Teodoro and Melo, 2017), and only pairs that pass this filter are intersected
as sorted arrays. Comparing whole bands would be quadratic, so each band is partitioned further by prefix filtering
(Chaudhuri, Ganti and Kaushik, 2006): matching sets must share one of their rarest shingles. None of these filters
introduces false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homeground.kernels.arrays import offsets, run_ids, run_start_mask
from homeground.llm.batches import with_computed_columns
from homeground.llm.count_min import estimate_counts, estimate_log2_counts
from homeground.llm.shards import BYTES_PER_SHARD, Shards
from homeground.llm.tables import stored
from homeground.llm.tiles import find_connected_components, find_matching_pairs
from homeground.llm.words import TokenizedTexts
from homeground.operators.joins import (
    join_salted,
    join_unique_lookup,
    hint_shuffle_join,
)
from homeground.session import checkpoint

SHINGLES_PER_BLOCK = 1 << 20
BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class JaccardRule:
    """Matching rule based on Jaccard similarity. `block_sets` and `shard_bytes` affect task size, not results."""

    threshold: float = 0.8
    shingle_words: int = 5
    block_sets: int = 256
    shard_bytes: int = BYTES_PER_SHARD

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and a shingle needs at least one word"
            )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size, and minimum overlap, needed to match a set of `size` shingles."""
        return -(-size * self._ratio[0] // self._ratio[1])

    def suffices(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return overlap * self._ratio[1] >= self._ratio[0] * (total_size - overlap)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted shingle sets of all texts as one flat array, plus the offsets that delimit them."""
        words = TokenizedTexts.of(texts, fold_case=True)
        text_ids, window_starts, window_ends = words.windows(
            self.shingle_words, keep_short=True
        )
        shingles = words.run_hashes(window_starts, window_ends)
        for start, stop in pairwise(offsets(np.bincount(text_ids)).tolist()):
            shingles[start:stop].sort()
        distinct_mask = run_start_mask(shingles) | run_start_mask(text_ids)
        return shingles[distinct_mask], offsets(
            np.bincount(text_ids[distinct_mask], minlength=len(texts))
        )

    def prepare(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        shingles, bounds = self.shingle_sets(batch["text"])
        return np.split(shingles, bounds[1:-1])

    def screen(
        self, members: Sequence[np.ndarray]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        sizes = np.array([len(member) for member in members])
        signatures = build_bitmaps(members)

        def may_match(idx: int, candidates: np.ndarray) -> np.ndarray:
            size_sum = sizes[idx] + sizes[candidates]
            hamming = np.bitwise_count(signatures[candidates] ^ signatures[idx]).sum(
                axis=1, dtype=np.int64
            )
            return self.suffices(
                (size_sum - np.maximum(hamming, abs(sizes[candidates] - sizes[idx])))
                // 2,
                size_sum,
            )

        return may_match

    def measure(self, left: np.ndarray, right: np.ndarray) -> float | None:
        overlap = int(
            np.count_nonzero(
                right.take(np.searchsorted(right, left), mode="clip") == left
            )
        )
        size_sum = len(left) + len(right)
        return (
            overlap / (size_sum - overlap) if self.suffices(overlap, size_sum) else None
        )


def build_bitmaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build a bitmap for each set, setting one bit per shingle. A differing bit implies an unshared shingle."""
    sizes = [len(shingles) for shingles in sets]
    bits = np.zeros((len(sets), 64 * (max(sizes) * BITS_PER_SHINGLE // 64 + 1)), bool)
    bits[run_ids(sizes), np.concatenate(sets) % np.uint64(bits.shape[1])] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def group_by_jaccard(docs: DataFrame, rule: JaccardRule = JaccardRule()) -> DataFrame:
    """Cluster documents by Jaccard similarity, returning `(doc_id, n_shingles, component_id)` for each input row.

    `component_id` is the smallest `doc_id` in the row's connected component, or null if all its ids are null.
    Each row is matched on its own text, even if its `doc_id` is null or duplicated. Other columns are
    ignored, and empty input produces empty output.
    """
    return _with_representatives(docs, rule).select(
        "row.doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, rule: JaccardRule = JaccardRule()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each `group_by_jaccard` component, with all its columns.

    Null ids sort last. Ties on id are broken by a hash of the text, then by the remaining columns.
    Texts without words are all kept, except that rows with the same id and text are deduplicated.
    """
    representatives = (
        _with_representatives(docs, rule).filter("row = leader").select("row")
    )
    aliases = [f"_{position}" for position in range(len(docs.columns))]
    tiebreak_cols = [
        alias for alias, name in zip(aliases, docs.columns) if name != "text"
    ]
    rank = F.row_number().over(
        Window.partitionBy("row").orderBy(F.to_json(F.struct(*tiebreak_cols)))
    )
    filtered_df = (
        docs.select("*", F.expr(_ROW_SORT_KEY))
        .toDF(*aliases, "row")
        .join(hint_shuffle_join(representatives), "row", "left_semi")
    )
    return (
        filtered_df.withColumn("rank", rank)
        .filter("rank = 1")
        .select(*aliases)
        .toDF(*docs.columns)
    )


def find_similar_pairs(
    docs: DataFrame, rule: JaccardRule = JaccardRule()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct sets, `(set_a, set_b, similarity)`, and each row's `(doc_id, set_id)`.

    Rows with the same `set_id` match with similarity 1. `set_id` is null for an empty set.
    """
    pairs = find_matching_pairs(*_build_tiles(docs, rule), rule).toDF(
        "set_a", "set_b", "similarity"
    )
    return pairs, _with_set_ids(docs, rule).select(
        "row.doc_id", F.col("node").alias("set_id")
    )


_ROW_SORT_KEY = "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS text_hash)"


def _set_id(shingles: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(shingles) if len(shingles) else None


def _with_set_ids(docs: DataFrame, rule: JaccardRule) -> DataFrame:
    def compute_set_ids(texts: pa.Array) -> tuple:
        shingles, bounds = rule.shingle_sets(texts)
        return [
            _set_id(shingle_set) for shingle_set in np.split(shingles, bounds[1:-1])
        ], np.diff(bounds)

    keyed_df = docs.selectExpr(f"{_ROW_SORT_KEY} AS row", "text")
    return with_computed_columns(
        keyed_df,
        ["text"],
        compute_set_ids,
        "node binary, n_shingles bigint",
        drop=["text"],
    )


def _with_representatives(docs: DataFrame, rule: JaccardRule) -> DataFrame:
    """Return `(row, n_shingles, leader)`, where `leader` is the component's representative: its smallest row key."""
    components = find_connected_components(*_build_tiles(docs, rule), rule)
    sets = checkpoint(_with_set_ids(docs, rule))
    nodes = (
        sets.dropna(subset="node")
        .groupBy("node")
        .agg(F.min("row").alias("first"))
        .join(components, "node", "left")
    )
    nodes = checkpoint(nodes.withColumn("group", F.coalesce("group", "node")))
    representatives = join_salted(
        nodes,
        nodes.groupBy("group").agg(F.min("first").alias("leader")),
        ["group"],
        F.col("node"),
    )
    joined_df = join_salted(
        sets, representatives.select("node", "leader"), ["node"], F.col("row"), "left"
    )
    return joined_df.select(
        "row", "n_shingles", F.coalesce("leader", "row").alias("leader")
    )


def _build_tiles(docs: DataFrame, rule: JaccardRule) -> tuple[DataFrame, DataFrame]:
    """Return the tile assignments of the candidate sets, and one text per set.

    Band b covers sizes in [2^b, 2^(b+1)), and a set is also replicated to any lower band that could hold a
    match. Sets in a band that share a prefix shingle go to a tile keyed by the minimum hash among those sets.
    Near-duplicates are therefore compared in a few tiles rather than once per shared shingle.
    """
    candidates = stored(
        _find_candidate_sets(docs, rule).dropDuplicates(["node"]), "similar-sets"
    )
    bands = F.sequence(
        *(
            F.floor(F.log2(size_col)).cast("int")
            for size_col in ("smallest_partner", "size")
        )
    )
    postings = candidates.select("node", "prefix", F.explode(bands).alias("band"))
    postings = postings.select("node", "band", F.explode("prefix").alias("shingle"))
    tile_lookup = (
        postings.groupBy("band", "shingle")
        .agg(
            F.min(F.xxhash64("node", "band")).alias("tile"), F.count("*").alias("sets")
        )
        .filter("sets > 1")
    )
    capacity = F.expr(
        f"least({rule.block_sets}, greatest(2, shiftright({SHINGLES_PER_BLOCK}, band + 1)))"
    )
    members = join_unique_lookup(
        hint_shuffle_join(postings), tile_lookup.hint("rebalance"), ["band", "shingle"]
    )
    return members.select(
        "tile", capacity.alias("capacity"), "node"
    ).distinct(), candidates.select("node", "text")


def _find_candidate_sets(docs: DataFrame, rule: JaccardRule) -> DataFrame:
    """Return the sets that could have a match, with the prefix shingles that may occur in other documents.

    Shingles are ordered by estimated frequency, then by hash. The prefix length is one more than the number
    of shingles a matching set may lack. Most documents have only unique shingles in their prefix and are pruned here.
    """

    def find_prefixes(shard: pa.Table, estimates: pa.Table) -> pa.Table:
        shingles, bounds = rule.shingle_sets(shard["text"])
        log_counts = estimate_log2_counts(shingles, estimates)
        sizes = np.diff(bounds)
        num_unique = np.diff(offsets(log_counts == 0)[bounds])
        prefix_sizes = sizes - rule.smallest_partner(sizes) + 1
        rows = np.flatnonzero((num_unique < prefix_sizes) & (sizes > 0))
        row_by_set_id = {
            _set_id(shingles[bounds[row] : bounds[row + 1]]): row for row in rows
        }
        rows, prefixes = np.fromiter(row_by_set_id.values(), np.int64), []
        for row in rows:
            rarest_first = bounds[row] + np.argsort(
                log_counts[bounds[row] : bounds[row + 1]], kind="stable"
            )
            prefixes.append(
                shingles[rarest_first[num_unique[row] : prefix_sizes[row]]].view(
                    np.int64
                )
            )
        return pa.table(
            {
                "node": pa.array(list(row_by_set_id), pa.binary()),
                "size": sizes[rows],
                "smallest_partner": rule.smallest_partner(sizes[rows]),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                "text": shard["text"].take(rows),
            }
        )

    shards = Shards.of(docs, rule.shard_bytes)
    estimates = estimate_counts(
        shards, lambda shard: rule.shingle_sets(shard["text"])[0]
    )
    schema = "node binary, size bigint, smallest_partner bigint, prefix array<bigint>, text string"
    return shards.map_with(estimates, find_prefixes, schema)
