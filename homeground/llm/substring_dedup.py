"""Deduplicate substrings across a corpus, keeping the first occurrence of each.

1. Merge the shards' count-min sketches. They never underestimate, so no duplicate window is missed.
2. Group only the candidate duplicate windows exactly, to find the first occurrence of each. Each shard sends
   just its local first occurrence, so even a passage shared by a third of the corpus creates no hot key.
3. In each shard, remove the words covered by all later occurrences.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeground.kernels.arrays import offsets, run_start_mask
from homeground.llm.count_min import estimate_counts, estimate_log2_counts
from homeground.llm.shards import (
    BYTES_PER_SHARD,
    REQUEST_SCHEMA,
    Shards,
    answers,
    answer_requests,
    build_requests,
)
from homeground.llm.words import SPANS_TYPE, TokenizedTexts

WINDOW_WORDS = 20

# Windows are identified by 96 bits within a slice, so the collision probability for 100 TB is below 1e-8.
_OCCURRENCE_DTYPE = np.dtype(
    [("check", "<u8"), ("address", "<u4"), ("start", "<u4"), ("doc_id", "<i8")]
)
_RESULT_SCHEMA = f"doc_id bigint, text string, n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}"


def deduplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = BYTES_PER_SHARD
) -> DataFrame:
    """Remove duplicate passages, returning `(doc_id, text, n_words, n_removed, removed_spans)` per input row.

    Words are split on ASCII whitespace and compared without normalisation. A word is removed if it falls in
    a window that also occurs earlier: in a smaller `doc_id`, or at an earlier offset in the same one.
    The remaining words are joined by single spaces. Spans are code point offsets into the original text.

    Null text has no words, and text shorter than a window keeps all its words. A null `doc_id` sorts last.
    Rows that share a `doc_id` are treated as one document, so duplicate rows get the same result.
    Other columns are ignored, and empty input yields empty output.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    shards = Shards.of(docs, shard_bytes)
    num_slices = shards.slices

    def hash_windows(shard: pa.Table) -> np.ndarray:
        words = TokenizedTexts.of(shard["text"])
        return words.run_hashes(*words.windows(window)[1:])

    def emit_first_occurrences(shard: pa.Table, estimates: pa.Table) -> pa.Table:
        candidates = _CandidateWindows.of(shard, estimates, window)
        return build_requests(
            shard, num_slices, candidates.hashes, offers=candidates.offers
        )

    def remove_duplicates(shard: pa.Table, responses: pa.Table) -> pa.Table:
        candidates = _CandidateWindows.of(
            shard, responses.filter(~pc.field("exact")), window
        )
        has_earlier_match = (
            answers(responses.filter(pc.field("exact")), len(candidates.offers)) > 0
        )
        starts = candidates.first_word[
            candidates.is_later | has_earlier_match[candidates.offer]
        ]
        return _remove_words(
            shard, candidates.words, candidates.words.covered(starts, starts + window)
        )

    estimates = estimate_counts(shards, hash_windows)
    requests = shards.map_with(
        estimates, emit_first_occurrences, f"{REQUEST_SCHEMA}, offers binary"
    )
    duplicate_flags = answer_requests(
        requests, _flag_later_occurrences, offers=_OCCURRENCE_DTYPE
    )
    responses = estimates.selectExpr("*", "false AS exact").union(
        duplicate_flags.selectExpr("*", "true AS exact")
    )
    deduplicated = shards.map_with(
        responses, remove_duplicates, f"{_RESULT_SCHEMA}, copies bigint"
    )
    return deduplicated.withColumn(
        "copies", F.expr("explode(sequence(1, copies))")
    ).drop("copies")


class _CandidateWindows(NamedTuple):
    """A shard's candidate duplicate windows, with the hash and first occurrence (`offers`) of each distinct one."""

    words: TokenizedTexts
    first_word: np.ndarray
    is_later: np.ndarray
    offer: np.ndarray
    hashes: np.ndarray
    offers: np.ndarray

    @classmethod
    def of(cls, shard: pa.Table, estimates: pa.Table, window: int) -> _CandidateWindows:
        words = TokenizedTexts.of(shard["text"])
        text_ids, starts, ends = words.windows(window)
        hashes = words.run_hashes(starts, ends)
        candidate_idx = np.flatnonzero(estimate_log2_counts(hashes, estimates))
        text_ids = text_ids[candidate_idx]
        starts = starts[candidate_idx]
        ends = ends[candidate_idx]
        hashes = hashes[candidate_idx]

        occurrences = np.empty(len(candidate_idx), _OCCURRENCE_DTYPE)
        occurrences["check"], occurrences["address"] = (
            words.run_hashes(starts, ends, seed=1),
            hashes,
        )
        occurrences["doc_id"] = (
            shard["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()[text_ids]
        )
        occurrences["start"] = starts - words.bounds[text_ids]
        group_ids, is_later = _group_by_window(
            hashes, occurrences["check"], occurrences
        )
        first_idx = np.empty(group_ids.max(initial=-1) + 1, np.int64)
        first_idx[group_ids[~is_later]] = np.flatnonzero(~is_later)
        return cls(
            words,
            starts,
            is_later,
            group_ids,
            hashes[first_idx],
            occurrences[first_idx],
        )


def _group_by_window(
    keys: np.ndarray, checksums: np.ndarray, occurrences: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign group ids by sorted (key, checksum) pair, and flag the occurrences after the first in each group."""
    order = np.argsort(keys)
    if (run_start_mask(checksums[order]) & ~run_start_mask(keys[order])).any():
        order = np.lexsort((checksums, keys))
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = (
        np.cumsum(run_start_mask(keys[order]) | run_start_mask(checksums[order])) - 1
    )

    is_later = np.zeros(len(order), bool)
    for sort_key in (occurrences["doc_id"], occurrences["start"]):
        group_min = np.full(len(order), np.iinfo(sort_key.dtype).max, sort_key.dtype)
        np.minimum.at(group_min, group_ids[~is_later], sort_key[~is_later])
        is_later |= sort_key > group_min[group_ids]
    return group_ids, is_later


def _flag_later_occurrences(offers: np.ndarray) -> np.ndarray:
    return _group_by_window(offers["check"].copy(), offers["address"], offers)[1]


def _remove_words(
    shard: pa.Table, words: TokenizedTexts, is_removed: np.ndarray
) -> pa.Table:
    n_removed = words.totals(is_removed)
    remaining_words = pa.ListArray.from_arrays(
        offsets(words.counts - n_removed), words.strings().filter(~is_removed)
    )
    return pa.table(
        {
            "doc_id": shard["doc_id"],
            "text": pc.binary_join(remaining_words, b" ").view(pa.string()),
            "n_words": words.counts,
            "n_removed": n_removed,
            "removed_spans": words.spans(is_removed),
            "copies": shard["copies"],
        }
    )
