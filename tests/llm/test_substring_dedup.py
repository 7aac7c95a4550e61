import random

import numpy as np
import pytest

from homeground.llm.count_min import count_min_estimates
from homeground.llm.shards import Shards
from homeground.llm.substring_dedup import deduplicate_substrings
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    sort_rows,
    generate_words,
    split,
    with_clashing_columns,
)


def brute_force(rows, window):
    def iter_windows(doc_id, words):
        for start in range(len(words) - window + 1):
            yield tuple(words[start : start + window]), (
                doc_id is None,
                doc_id or 0,
                start,
            )

    first_positions, result = {}, []
    for doc_id, text in rows:
        for key, position in iter_windows(doc_id, split(text)):
            first_positions[key] = min(first_positions.get(key, position), position)
    for doc_id, text in rows:
        words, removed_indices = split(text), set()
        for key, position in iter_windows(doc_id, words):
            if first_positions[key] < position:
                removed_indices.update(range(position[2], position[2] + window))
        deduplicated_text = " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        result.append((doc_id, deduplicated_text, len(words), len(removed_indices)))
    return sort_rows(result)


def build_corpus():
    passage = generate_words("passage", 55)
    rng = random.Random(1)
    texts = [
        generate_words(n, rng.randrange(90))
        + passage[: rng.randrange(56)]
        + generate_words(-n, n % 30)
        for n in range(90)
    ]
    texts += (
        [apply_random_edits(texts[7], n, 2) for n in range(10)]
        + [texts[3]] * 40
        + [generate_words("long", 30_000) * 2]
    )
    texts = [
        rng.choice([" ", "\n", " \t"]).join(words) for words in texts
    ] + EDGE_CASE_TEXTS
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return (
        rows
        + rows[:5]
        + [
            (None, texts[0]),
            (None, " ".join(generate_words("own", 30))),
            (rows[9][0], texts[20]),
        ]
    )


@pytest.mark.parametrize("window, shard_bytes", [(20, 1 << 20), (3, 5000)])
def test_matches_brute_force(spark, window, shard_bytes):
    docs_df = with_clashing_columns(
        spark.createDataFrame(build_corpus(), DOCS_SCHEMA), "shard", "n_words"
    )
    actual = (
        deduplicate_substrings(docs_df, window, shard_bytes)
        .drop("removed_spans")
        .collect()
    )
    assert sort_rows(actual) == brute_force(build_corpus(), window)


def test_keeps_first_occurrence_and_reports_original_offsets(spark):
    docs_df = spark.createDataFrame(
        [(2, "é  a b\nc ü a b c"), (1, "a b c"), (3, "A b c")], DOCS_SCHEMA
    )
    actual = {
        row.doc_id: row for row in deduplicate_substrings(docs_df, window=3).collect()
    }
    assert [actual[doc_id].text for doc_id in (1, 2, 3)] == ["a b c", "é ü", "A b c"]
    assert [tuple(span) for span in actual[2].removed_spans] == [(3, 8), (11, 16)]


def test_duplicate_rows_do_not_skew_shards(spark):
    rows = [(None, "a b c d")] * 1001 + [(7, "b c d e")] * 300 + [(8, "c d e")]
    docs_df = spark.createDataFrame(rows, DOCS_SCHEMA)
    assert Shards.of(docs_df).rows.count() == 6 + 2 + 1
    assert sort_rows(
        deduplicate_substrings(docs_df, window=3).drop("removed_spans").collect()
    ) == brute_force(rows, 3)


def test_empty_input_returns_no_rows(spark):
    assert (
        deduplicate_substrings(spark.createDataFrame([], DOCS_SCHEMA)).collect() == []
    )


def test_document_shuffle_is_reused_across_passes(spark):
    result_df = deduplicate_substrings(
        spark.createDataFrame(build_corpus()[:20], DOCS_SCHEMA)
    )
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert (
        len(
            [
                line
                for line in plan.splitlines()
                if "ReusedExchange" in line and "text#" in line
            ]
        )
        >= 2
    )


@pytest.mark.parametrize("width, most_wrong", [(50, 1.0), (40_000, 0.02)])
def test_count_min_sketch_never_underestimates(width, most_wrong):
    keys = np.random.default_rng(0).integers(0, 60_000, 10_000).astype(np.uint32)
    estimates = count_min_estimates(keys, np.ones(len(keys), np.uint8), width)
    exact_counts = np.bincount(keys)[keys]
    assert (estimates >= exact_counts).all() and (
        estimates > exact_counts
    ).mean() <= most_wrong
