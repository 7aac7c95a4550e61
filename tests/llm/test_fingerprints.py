import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from homeground.llm.edit_embedding import (
    VECTORIZATION_THRESHOLD,
    sample_walks,
    symbols_of,
)
from homeground.llm.fingerprints import (
    compare_texts,
    edit_distance,
    fingerprint_texts,
    likeness,
    group_by_edit_distance,
)
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_words,
    with_clashing_columns,
)


def generate_text(seed):
    return " ".join(generate_words(seed, 150, vocabulary=10**6))


def add_typos(text, num_edits, seed=0):
    rng, chars = random.Random(seed), list(text)
    for _ in range(num_edits):
        pos = rng.randrange(len(chars))
        chars[pos : pos + 1] = rng.choice([[], ["#"], ["#", chars[pos]]])
    return "".join(chars)


def test_hamming_distance_grows_with_edit_distance():
    texts = [generate_text(n) for n in range(40)]
    versions = [
        [add_typos(text, num_edits, text) for text in texts]
        for num_edits in (0, 1, 10, 100)
    ] + [texts[::-1]]
    samples = [sample_walks([*map(symbols_of, version)]) for version in versions]
    identical, one_edit, ten_edits, hundred_edits, unrelated = (
        (sample == samples[0]).mean() for sample in samples
    )
    assert (
        1 == identical > one_edit > 0.95 > ten_edits > 0.6 > hundred_edits > unrelated
        and unrelated < 0.15
    )


def test_fingerprint_covers_full_text_and_is_batch_independent():
    long_text = " ".join(generate_words(0, 3000))
    batched = sample_walks(
        [*map(symbols_of, ["", "short", long_text, long_text[:-2000] + "y" * 2000])]
    )
    assert (
        batched[1:3]
        == np.vstack(
            [sample_walks([symbols_of(text)]) for text in ("short", long_text)]
        )
    ).all()
    assert 0.8 < (batched[2] == batched[3]).mean() < 1


def test_vectorized_walks_match_single_text_walks():
    texts = [symbols_of(generate_text(n)) for n in range(2 * VECTORIZATION_THRESHOLD)]
    assert (
        sample_walks(texts) == np.vstack([sample_walks([text]) for text in texts])
    ).all()


@given(st.text("ab", max_size=12), st.text("ab", max_size=12), st.integers(0, 8))
def test_edit_distance_matches_full_levenshtein_matrix(left, right, limit):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left):
        prev_row, row = row, [i + 1]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    assert edit_distance(left, right, limit) == (row[-1] if row[-1] <= limit else None)


def test_fingerprints_edge_case_texts(spark):
    docs = with_clashing_columns(
        spark.createDataFrame(
            [(None, text) for text in EDGE_CASE_TEXTS * 2], DOCS_SCHEMA
        ),
        "fingerprint",
    )
    actual = fingerprint_texts(docs, {"text": "fingerprint"}).withColumn(
        "same", likeness("fingerprint", "fingerprint")
    )
    fingerprints = [row.fingerprint for row in actual.filter("same = 1").collect()]
    assert (
        fingerprints[:7] == fingerprints[7:]
        and fingerprints[0] == fingerprints[1]
        and len(set(fingerprints)) == 6
    )
    assert fingerprint_texts(docs.limit(0), {"text": "fingerprint"}).collect() == []


def test_pairs_that_share_a_band_are_verified(spark):
    text = generate_text(1)
    pairs = [
        (text, text),
        (text, f"{text[:-1]}é😀"),
        (text, text[:-40] + "#" * 40),
        (text, generate_text(2)),
        (None, ""),
    ]
    pairs_df = with_clashing_columns(
        spark.createDataFrame(pairs * 2, "text string, other string"), "other_edits"
    )
    actual = compare_texts(pairs_df, "text", ["other"]).collect()
    assert [row.other_edits for row in actual] == [0, 2, None, None, 0] * 2
    assert (
        actual[0].text_fingerprint
        == fingerprint_texts(pairs_df, {"text": "fingerprint"}).first().fingerprint
    )
    assert (
        compare_texts(pairs_df, "text", ["other"], max_edits=40)
        .collect()[2]
        .other_edits
        == 40
    )
    assert compare_texts(pairs_df.limit(0), "text", ["other"]).collect() == []


def test_groups_near_duplicates_without_false_positives(spark):
    rows = [(n, generate_text(n)) for n in range(50)] + [
        (100 + n, add_typos(generate_text(n), n % 13, n)) for n in range(50)
    ]
    rows += [(200 + n, generate_text(n)[:-40]) for n in range(50)] + [
        (300, None),
        (301, ""),
        (None, ""),
    ]
    group_ids = {
        row.doc_id: row.group_id
        for row in group_by_edit_distance(
            spark.createDataFrame(rows, DOCS_SCHEMA)
        ).collect()
    }
    assert sum(group_ids[100 + n] == n for n in range(50)) >= 48
    assert all(
        group_ids[n] == n
        and group_ids[100 + n] in (n, 100 + n)
        and group_ids[200 + n] == 200 + n
        for n in range(50)
    )
    assert group_ids[300] == group_ids[301] == group_ids[None] == 300
