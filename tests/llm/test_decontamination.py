import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from homeground.llm.decontamination import decontaminate, find_contamination
from homeground.llm.fm_index import FMIndex, build_suffix_array
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    sort_rows,
    lower,
    generate_words,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def brute_force(text, items):
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in ((item_id, tokenize(item)) for item_id, item in items):
        ngram_size = min(10, len(item_words))
        ngrams = (
            {
                tuple(item_words[pos : pos + ngram_size])
                for pos in range(len(item_words) - ngram_size + 1)
            }
            if item_words
            else ()
        )
        for pos in (
            pos
            for pos in range(len(words))
            if tuple(words[pos : pos + ngram_size]) in ngrams
        ):
            matched_positions.update(range(pos, pos + ngram_size))
            matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize(
    "options",
    [{}, {"shard_bytes": 3000, "max_broadcast_bytes": 0}],
    ids=["broadcast", "stored"],
)
def test_matches_brute_force(spark, options):
    rng = random.Random(0)
    passages = [
        generate_words("common", 12) + generate_words(n, 5 + n) for n in range(12)
    ]
    items = [
        *enumerate(map(" ".join, passages)),
        (20, "CÔDE"),
        (21, "côde, 😀"),
        (22, None),
        (23, "?!"),
    ]
    items += [(24, "a " * 11), (None, "One"), (3, "w4"), items[0]]
    docs_with_excerpts = (
        generate_words(-n, 20)
        + rng.choice(passages)[rng.randrange(14) :]
        + generate_words(n + 99, n % 9)
        for n in range(80)
    )
    texts = [
        rng.choice([" ", ", ", "\n"]).join(words).replace("w", rng.choice("wW"))
        for words in docs_with_excerpts
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *map(
            " ".join,
            [
                passages[0][:5],
                passages[0][5:12],
                generate_words(1, 20_000) + passages[5],
            ],
        ),
    ]
    rows = [*enumerate(texts), (None, texts[0]), (1, texts[1])]

    docs = with_clashing_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA).coalesce(2), "n_hit"
    )
    actual = find_contamination(
        docs, spark.createDataFrame(items, ITEMS_SCHEMA), **options
    )
    expected = [(doc_id, *brute_force(text, items)) for doc_id, text in rows]
    assert sort_rows(
        actual.select("doc_id", "n_words", "n_hit", "item_ids").collect()
    ) == sort_rows(expected)


def test_decontaminate_drops_documents_or_removes_matched_spans(spark):
    rows = [(1, "Süß: A b, c d! Then b c d"), (2, "a b d"), (3, None)]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "row", "n_hit"
    )
    items = spark.createDataFrame([(1, "a b c d")], ITEMS_SCHEMA)
    assert sorted(decontaminate(docs, items, 3).collect()) == docs.collect()[1:]
    cleaned_rows = sorted(decontaminate(docs, items, 3, cut=True).collect())
    assert [row.text for row in cleaned_rows] == ["Süß: \n! Then \n", "a b d", None]


def test_empty_tables(spark):
    items = spark.createDataFrame([], ITEMS_SCHEMA)
    assert (
        find_contamination(spark.createDataFrame([], DOCS_SCHEMA), items).collect()
        == []
    )
    assert find_contamination(
        spark.createDataFrame([(1, "a b")], DOCS_SCHEMA), items
    ).first()[2:] == (2, 0, [], [])


@hypothesis_settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=90),
    st.lists(st.integers(0, 3), min_size=1, max_size=5),
)
def test_fm_index_locates_all_occurrences(symbols, pattern):
    symbols = [*symbols, 1, 2, 3]
    expected_suffix_array = sorted(
        range(len(symbols) + 1), key=lambda pos: symbols[pos:]
    )
    assert build_suffix_array(np.array([*symbols, 0])).tolist() == expected_suffix_array
    index = FMIndex(np.array(symbols))
    (low,), (high,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        pos
        for pos in range(len(symbols))
        if symbols[pos : pos + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected
