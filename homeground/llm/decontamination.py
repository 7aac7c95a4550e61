"""Detect and remove benchmark contamination in training documents, using one FM-index per shard.

Words are runs of digits, letters a-z and non-ASCII characters, after lower-casing A-Z. A window is an n-gram
of `window` words from a benchmark item, or the whole item if it is shorter and has at least one word. Each task
indexes its documents one shard at a time and searches the index for every window. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeground.folders import resolve_arrow_filesystem
from homeground.kernels.arrays import offsets, run_ids, ragged_indices
from homeground.llm.batches import (
    original_columns,
    pieces,
    row_bytes,
    pack_non_text_columns,
    text_or_empty,
    with_computed_columns,
)
from homeground.llm.fm_index import FMIndex
from homeground.llm.words import LETTER_OR_DIGIT, SPANS_TYPE, TokenizedTexts
from homeground.session import new_scratch_folder

WINDOW_WORDS = 10
BYTES_PER_SHARD = 2 << 20
ITEM_BYTES_PER_SEARCH = 1 << 19
MAX_BROADCAST_BYTES = 32 << 20

# Document separator symbol. Word symbols are higher, and 0 marks a word outside the shard's vocabulary.
_BOUNDARY = 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = BYTES_PER_SHARD,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Match `text` against `(item_id, text)` benchmark items, adding `n_words`, `n_hit`, `item_ids` and `hit_spans`.

    A word counts as a hit if it is part of a matched window. `item_ids` holds the distinct ids of the matched
    items as sorted strings, and `hit_spans` holds the merged matches as code point offsets.

    Null text has no words. Items with a null id produce hits but are not listed. Rows are processed independently,
    so duplicates are preserved. Other columns pass through, and columns named like the outputs are replaced.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    read_item_batches = _distribute_benchmark(benchmark, max_broadcast_bytes)

    def search_shard(texts: pa.Array) -> tuple:
        shard = _IndexedShard(texts)
        is_hit = np.zeros(len(shard.words.starts), bool)
        item_ids = [set() for _ in range(len(texts))]
        for batch in read_item_batches():
            for items in (
                batch[chunk]
                for chunk in pieces(row_bytes(batch["text"]), ITEM_BYTES_PER_SEARCH)
            ):
                hit_mask, doc_idx, item_idx = shard.search(items["text"], window)
                is_hit |= hit_mask
                for row, item_id in zip(
                    doc_idx.tolist(), items["item_id"].take(item_idx).to_pylist()
                ):
                    item_ids[row].add(item_id)
        words = shard.words
        return (
            words.counts,
            words.totals(is_hit),
            [sorted(ids - {None}) for ids in item_ids],
            words.spans(is_hit),
        )

    schema = (
        f"n_words bigint, n_hit bigint, item_ids array<string>, hit_spans {SPANS_TYPE}"
    )
    return with_computed_columns(
        docs, ["text"], search_shard, schema, max_bytes=shard_bytes
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, cut: bool = False
) -> DataFrame:
    """Return the documents that contain no benchmark window, with their columns and text unchanged.

    With `cut`, also keep contaminated documents, replacing each hit span with a newline.
    """
    annotated_df = find_contamination(pack_non_text_columns(docs), benchmark, window)
    if not cut:
        return annotated_df.filter("n_hit = 0").select(original_columns(docs))
    clean_segments_sql = """zip_with(array(0L) || hit_spans.end, hit_spans.start || array(bigint(length(text))),
        (start, stop) -> substring(text, start + 1, stop - start))"""
    clean_text = F.when(
        F.col("n_hit") > 0, F.array_join(F.expr(clean_segments_sql), "\n")
    ).otherwise(F.col("text"))
    return annotated_df.withColumn("text", clean_text).select(original_columns(docs))


def _distribute_benchmark(
    benchmark: DataFrame, max_bytes: int
) -> Callable[[], Iterable[pa.RecordBatch]]:
    """Return a benchmark reader for tasks. Items are broadcast if small enough, else streamed from shared storage."""
    spark = benchmark.sparkSession
    items_df = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"),
        text_or_empty("text").alias("text"),
    )
    if (
        items_df.selectExpr(
            "sum(16L + octet_length(concat_ws('', item_id, text)))"
        ).first()[0]
        or 0
    ) <= max_bytes:
        broadcast_items = spark.sparkContext.broadcast(
            items_df.toArrow().combine_chunks()
        )
        return lambda: broadcast_items.value.to_batches()
    uri = new_scratch_folder(spark, "benchmark").uri
    items_df.write.parquet(uri)

    def read_batches() -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve_arrow_filesystem(uri)
        dataset = ds.dataset(path, filesystem=filesystem)
        return dataset.to_batches(
            batch_size=2048, batch_readahead=1, fragment_readahead=1, use_threads=False
        )

    return read_batches


class _IndexedShard:
    """A shard of documents with a word-level FM-index."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = TokenizedTexts.of(texts, LETTER_OR_DIGIT, fold_case=True)
        encoded = self.words.strings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._index = FMIndex(
            np.insert(
                encoded.indices.to_numpy() + _BOUNDARY + 1,
                self.words.bounds[1:],
                _BOUNDARY,
            )
        )
        self._text_at = run_ids(self.words.counts + 1)

    def search(
        self, items: pa.Array, window: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of words matched by the items' windows, and the distinct `(document, item)` index pairs."""
        words = TokenizedTexts.of(items, LETTER_OR_DIGIT, fold_case=True)
        symbols = (
            pc.add(pc.index_in(words.strings(), self._vocabulary), _BOUNDARY + 1)
            .fill_null(0)
            .to_numpy()
        )
        item_idx, starts, ends = words.windows(window, keep_short=True)
        low, high = self._index.search(symbols, starts, ends)

        # Items share phrases, such as test instructions, so deduplicate to locate each phrase only once.
        matched_windows = np.flatnonzero(low < high)
        phrases, item_phrase_idx = np.unique(
            np.stack([low, high, ends - starts])[:, matched_windows],
            axis=1,
            return_inverse=True,
        )
        phrase_idx, offset = ragged_indices(phrases[1] - phrases[0])
        positions = self._index.locate(phrases[0, phrase_idx] + offset)
        doc_idx = self._text_at[positions]
        hit_mask = self.words.covered(
            positions - doc_idx, positions - doc_idx + phrases[2, phrase_idx]
        )

        phrase_idx, doc_idx = _distinct_pairs(phrase_idx, doc_idx)
        item_phrase_idx, item_idx = _distinct_pairs(
            item_phrase_idx, item_idx[matched_windows]
        )
        item_counts = np.bincount(item_phrase_idx)
        pair_idx, offset = ragged_indices(item_counts[phrase_idx])
        return hit_mask, *_distinct_pairs(
            doc_idx[pair_idx],
            item_idx[offsets(item_counts)[phrase_idx[pair_idx]] + offset],
        )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort the pairs formed by two parallel index arrays."""
    return np.divmod(np.unique(left << 32 | right), 1 << 32)
