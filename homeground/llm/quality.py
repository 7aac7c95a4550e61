"""Score document quality with an additive model that uses only text statistics as features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeground.kernels.arrays import run_ids, run_start_mask
from homeground.kernels.batches import pack_binary
from homeground.llm.additive_model import AdditiveModel
from homeground.llm.batches import (
    original_columns,
    pack_non_text_columns,
    unpack_binary,
    with_computed_columns,
)
from homeground.llm.words import TokenizedTexts, build_byte_class_table

MAX_TRAINING_ROWS = 50_000
QUALITY_THRESHOLD = 0.3
# Small enough for the working arrays to fit in the CPU cache.
BYTES_PER_CHUNK = 1 << 18

_CHARACTER_CLASSES = {
    "lower_case": build_byte_class_table(rb"[a-z]"),
    "upper_case": build_byte_class_table(rb"[A-Z]"),
    "digit": build_byte_class_table(rb"[0-9]"),
    "full_stop": build_byte_class_table(rb"[.]"),
    "pause": build_byte_class_table(rb"[,;:]"),
    "exclamation": build_byte_class_table(rb"[!?]"),
    "symbol": build_byte_class_table(rb"[#$%&*+<=>@\\^_{|}~]"),
    "not_ascii": build_byte_class_table(rb"[\x80-\xFF]"),
}
_BYTE_TO_CLASS = np.arange(1, len(_CHARACTER_CLASSES) + 1) @ np.array(
    [list(table) for table in _CHARACTER_CLASSES.values()]
)
_NOT_LINE_BREAK = build_byte_class_table(rb"[^\r\n]")


def extract_text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return length, character and repetition features of each full text, keyed by name. Empty text yields zeros."""
    words = TokenizedTexts.of(texts)
    lines = TokenizedTexts.of(texts, _NOT_LINE_BREAK)
    num_texts = len(texts)
    word_counts = np.maximum(words.counts, 1)
    word_text_ids = run_ids(words.counts)
    text_bytes = np.frombuffer(words.content, np.uint8)
    features = {
        "words": words.counts,
        "words_per_line": words.counts / np.maximum(lines.counts, 1),
        "word_length": words.totals(words.lengths) / word_counts,
        "short_words": words.totals((words.lengths > 1) & (words.lengths < 4))
        / word_counts,
        "long_words": words.totals(words.lengths > 20) / word_counts,
        "repeated_lines": _repetition_ratios(
            run_ids(lines.counts), lines.hashes, num_texts
        )[0],
    }
    features["repeated_words"], features["top_word"] = _repetition_ratios(
        word_text_ids, words.hashes, num_texts
    )
    for ngram_size in (2, 5):
        text_ids, starts, ends = words.windows(ngram_size)
        features[f"repeated_{ngram_size}_grams"] = _repetition_ratios(
            text_ids, words.run_hashes(starts, ends), num_texts
        )[0]

    byte_text_ids = run_ids(np.diff(words.text_starts))
    scopes = {
        "characters": (byte_text_ids, text_bytes),
        "endings": (word_text_ids, text_bytes[words.stops - 1]),
    }
    for scope, (text_ids, byte_values) in scopes.items():
        counts = np.bincount(
            (_BYTE_TO_CLASS * num_texts)[byte_values] + text_ids,
            minlength=(len(_CHARACTER_CLASSES) + 1) * num_texts,
        )
        counts = counts.reshape(len(_CHARACTER_CLASSES) + 1, num_texts)
        ratios = counts[1:] / np.maximum(counts.sum(axis=0), 1)
        features |= {
            f"{char_class}_{scope}": ratio
            for char_class, ratio in zip(_CHARACTER_CLASSES, ratios)
        }
    return features


def _repetition_ratios(
    text_ids: np.ndarray, hashes: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fraction of items that duplicate an earlier one and the top item's relative frequency."""
    id_bits = num_texts.bit_length()
    starts = np.flatnonzero(
        run_start_mask(
            np.sort(text_ids.astype(np.uint64) << 64 - id_bits | hashes >> id_bits)
        )
    )
    counts = np.bincount(text_ids, minlength=num_texts)
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, text_ids[starts], np.diff(starts, append=len(text_ids)))
    return (counts - np.bincount(text_ids[starts], minlength=num_texts)) / np.maximum(
        counts, 1
    ), max_counts / np.maximum(counts, 1)


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.stack(list(extract_text_features(texts).values()))


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return a predicate selecting the 20% of ids held out for evaluation. Null ids are never held out."""
    return (F.crc32(F.col(id_col).cast("string").cast("binary")) % 5).eqNullSafe(0)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> AdditiveModel:
    """Fit a model of `quality` (0 or 1) on at most `max_rows` labelled documents, sampled by id hash.

    Features (about 200 bytes per document) are collected to the driver; the text is not. Labels with a null id,
    a null value or no matching document are ignored, and multiple labels for a document are averaged.
    The result is independent of row order.
    """
    mean_labels = labels.groupBy("doc_id").agg(F.avg("quality").alias("label")).dropna()
    sampled_labels = (
        mean_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    sampled_labels = docs.sparkSession.createDataFrame(
        sampled_labels.toArrow(), sampled_labels.schema
    )

    def compute_features(texts: pa.Array) -> tuple:
        matrix = _build_feature_matrix(texts)
        return (pack_binary(matrix.T, np.arange(len(texts) + 1) * len(matrix)),)

    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = with_computed_columns(
        examples,
        ["text"],
        compute_features,
        "features binary",
        ["text"],
        BYTES_PER_CHUNK,
    )
    examples = (
        examples.distinct()
        .orderBy(F.xxhash64("doc_id", "features"))
        .limit(max_rows)
        .toArrow()
    )
    features = unpack_binary(examples["features"], np.float64)[0].reshape(
        -1, len(extract_text_features(pa.array([""])))
    )
    return AdditiveModel.fit(features.T, examples["label"].to_numpy())


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add or replace `score`, the predicted probability of good quality. Null text is treated as empty."""

    def score_batch(texts: pa.Array) -> tuple:
        return (model.probability(_build_feature_matrix(texts)),)

    return with_computed_columns(
        docs, ["text"], score_batch, "score double", max_bytes=BYTES_PER_CHUNK
    )


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `threshold`, preserving their columns and any duplicates."""
    return (
        score_quality(pack_non_text_columns(docs), model)
        .filter(F.col("score") >= threshold)
        .select(original_columns(docs))
    )
