"""Near-duplicate detection using fingerprints whose Hamming distance tracks edit distance.

A fingerprint is 128 hex-encoded bytes sampled from the `edit_embedding`. It depends only on the full text, so
fingerprints are comparable across runs and tables. Null text is treated as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeground.llm.batches import text_or_empty, with_computed_columns
from homeground.llm.edit_embedding import (
    SAMPLES_PER_WALK,
    NUM_WALKS,
    sample_walks,
    symbols_of,
)
from homeground.llm.tables import stored
from homeground.llm.tiles import find_connected_components
from homeground.operators.joins import join_salted

NUM_SAMPLES = NUM_WALKS * SAMPLES_PER_WALK
SAMPLES_PER_BAND = 8
MAX_EDIT_DISTANCE = 16
# A batch runs for as many steps as its longest text needs, so large batches amortize the cost best.
BYTES_PER_WALK = 32 << 20


def fingerprint_texts(
    df: DataFrame, column_map: Mapping[str, str], keep_texts: bool = False
) -> DataFrame:
    """Fingerprint each text column in `column_map` into its mapped output column, overwriting it if present.

    Identical texts have identical fingerprints, computed once per batch. Other columns and duplicate rows are kept.
    """

    def fingerprint_batch(*columns: pa.Array) -> Iterator[list[str]]:
        return map(_to_hex, _sample_columns(columns))

    schema = ", ".join(f"`{name}` string" for name in column_map.values())
    drop_cols = () if keep_texts else list(column_map)
    return with_computed_columns(
        df, list(column_map), fingerprint_batch, schema, drop_cols, BYTES_PER_WALK
    )


def compare_texts(
    df: DataFrame,
    text_col: str,
    other_cols: Sequence[str],
    max_edits: int = MAX_EDIT_DISTANCE,
) -> DataFrame:
    """Compare `text_col` with each of `other_cols` row by row: fingerprint, band and verify, without a shuffle.

    Each compared column is replaced by `<name>_fingerprint`. Each of `other_cols` also gets `<name>_edits`, its
    exact edit distance from `text_col`, which is null unless the two share a band and are within `max_edits`.
    Duplicate rows and other columns are kept, but existing columns with an output name are overwritten.
    """

    def compare_batch(*columns: pa.Array) -> Iterator[list]:
        samples = _sample_columns(columns)
        yield from map(_to_hex, samples)
        for column, col_samples in zip(columns[1:], samples[1:]):
            distances = [None] * len(column)
            band_matches = (
                (col_samples == samples[0])
                .reshape(len(column), -1, SAMPLES_PER_BAND)
                .all(axis=2)
            )
            for row in np.flatnonzero(band_matches.any(axis=1)).tolist():
                distances[row] = edit_distance(
                    columns[0][row].as_py() or "", column[row].as_py() or "", max_edits
                )
            yield distances

    names = [text_col, *other_cols]
    fields = [
        *(f"`{name}_fingerprint` string" for name in names),
        *(f"`{name}_edits` int" for name in other_cols),
    ]
    return with_computed_columns(
        df, names, compare_batch, ", ".join(fields), names, BYTES_PER_WALK
    )


def _sample_columns(columns: Sequence[pa.Array]) -> list[np.ndarray]:
    """Return a sample matrix for each column, with one row per text. Each distinct text is sampled once."""
    text_to_id: dict[bytes, int] = {}
    encoded_cols = (
        (symbols_of(text.as_py() or "") for text in column) for column in columns
    )
    text_ids = [
        [text_to_id.setdefault(symbols, len(text_to_id)) for symbols in column]
        for column in encoded_cols
    ]
    samples = sample_walks(list(text_to_id))
    return [samples[ids] for ids in text_ids]


def _to_hex(samples: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in samples]


def likeness(left: str, right: str) -> Column:
    """Return the fraction of matching samples in two fingerprint columns: 1 if identical, near 0 if unrelated."""
    return _count_matching_chunks(left, right, 1) / NUM_SAMPLES


def count_matching_bands(left: str, right: str) -> Column:
    """Count the matching LSH bands of two fingerprints. One match makes the pair a candidate for verification."""
    return _count_matching_chunks(left, right, SAMPLES_PER_BAND)


def _parts(fingerprint_col: str, samples: int) -> Column:
    starts = F.lit(list(range(1, 2 * NUM_SAMPLES, 2 * samples)))
    return F.transform(
        starts,
        lambda start: F.substring(
            F.col(fingerprint_col).cast("binary"), start, 2 * samples
        ),
    )


def _count_matching_chunks(left: str, right: str, samples: int) -> Column:
    return F.size(
        F.array_remove(
            F.zip_with(_parts(left, samples), _parts(right, samples), F.equal_null),
            False,
        )
    )


def edit_distance(left: str, right: str, limit: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds `limit`, using diagonal transitions (Ukkonen, 1985)."""
    if (
        abs(target_diag := len(right) - len(left)) > limit
        or _edit_distance_lower_bound(left, right) > limit
    ):
        return None
    frontier = {0: -1}
    for edits in range(limit + 1):
        previous, frontier = frontier, {}
        for diag in range(max(-edits, -len(left)), min(edits, len(right)) + 1):
            pos = max(
                previous.get(diag, -2) + 1,
                previous.get(diag + 1, -2) + 1,
                previous.get(diag - 1, -2),
            )
            frontier[diag] = _find_match_end(
                left, right, min(pos, len(left), len(right) - diag), diag
            )
        if frontier.get(target_diag) == len(left):
            return edits
    return None


def _edit_distance_lower_bound(left: str, right: str) -> int:
    """Return a cheap lower bound on edit distance from character histograms: each excess character needs an edit."""
    hist_a, hist_b = (
        np.bincount(np.frombuffer(symbols_of(text), np.uint8), minlength=256)
        for text in (left, right)
    )
    return max(len(left), len(right)) - int(np.minimum(hist_a, hist_b).sum())


def _find_match_end(left: str, right: str, pos: int, offset: int) -> int:
    step, end = 1, min(len(left), len(right) - offset)
    while step:
        if (
            pos + step <= end
            and left[pos : pos + step] == right[pos + offset : pos + offset + step]
        ):
            pos, step = pos + step, 2 * step
        else:
            step //= 2
    return pos


@dataclass(frozen=True)
class EditDistanceRule:
    """Matching rule for texts within `max_edits` code point insertions, deletions or substitutions.

    The exact distance is computed only if the fraction of matching samples reaches `min_likeness` in some walk.
    """

    max_edits: int = MAX_EDIT_DISTANCE
    min_likeness: float = 0.5
    block_texts: int = 64

    def prepare(self, batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
        return zip(
            batch["text"].to_pylist(),
            map(bytes.fromhex, batch["fingerprint"].to_pylist()),
        )

    def screen(
        self, members: Sequence[tuple[str, bytes]]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        walks = np.frombuffer(
            b"".join(samples for _, samples in members), np.uint8
        ).reshape(len(members), NUM_WALKS, -1)
        return (
            lambda idx, candidates: (walks[candidates] == walks[idx])
            .mean(axis=2)
            .max(axis=1)
            >= self.min_likeness
        )

    def measure(
        self, left: tuple[str, bytes], right: tuple[str, bytes]
    ) -> float | None:
        distance = edit_distance(left[0], right[0], self.max_edits)
        return (
            None
            if distance is None
            else 1 - distance / max(len(left[0]), len(right[0]))
        )


def group_by_edit_distance(
    docs: DataFrame, rule: EditDistanceRule = EditDistanceRule()
) -> DataFrame:
    """Cluster documents by edit distance, returning `(doc_id, fingerprint, group_id)` for each input row.

    `group_id` is the smallest `doc_id` in the connected component of identical or matching texts.
    Texts whose fingerprints share a band are candidates. Every match is verified, so there are no false positives.
    False negatives occur if no walk resynchronizes in time, which is rare when edits are far apart.
    Each row is matched on its own text regardless of its id, and other columns are ignored.
    """
    text = text_or_empty("text")
    rows = docs.select(
        "doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("node")
    )
    texts = rows.groupBy("node").agg(
        F.min("doc_id").alias("first"), F.first("text").alias("text")
    )
    texts = stored(
        fingerprint_texts(texts, {"text": "fingerprint"}, keep_texts=True),
        "fingerprints",
    )
    bands = texts.select(
        "node",
        F.posexplode(_parts("fingerprint", SAMPLES_PER_BAND)).alias("band", "samples"),
    )
    members = bands.selectExpr(
        "xxhash64(band, samples) AS tile", f"{rule.block_texts} AS capacity", "node"
    )

    components = find_connected_components(
        members, texts.select("node", "text", "fingerprint"), rule
    )
    nodes = (
        texts.drop("text")
        .join(components, "node", "left")
        .withColumn("group", F.coalesce("group", "node"))
    )
    nodes = join_salted(
        nodes,
        nodes.groupBy("group").agg(F.min("first").alias("group_id")),
        ["group"],
        F.col("node"),
    )
    return join_salted(rows.drop("text"), nodes, ["node"], F.col("doc_id")).select(
        "doc_id", "fingerprint", "group_id"
    )
