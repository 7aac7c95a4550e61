import random
from itertools import combinations

import numpy as np
import pytest

from homeground.llm import tiles
from homeground.llm.jaccard import (
    JaccardRule,
    drop_near_duplicates,
    group_by_jaccard,
    find_similar_pairs,
)
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    sort_rows,
    lower,
    generate_words,
    split,
    with_clashing_columns,
)


def shingles(text):
    words = split(lower(text))
    return (
        frozenset(tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1)))
        if words
        else frozenset()
    )


def links(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and b
            and 100 * (overlap := len(a & b)) >= 80 * (len(a) + len(b) - overlap)
        ):
            yield i, j, overlap / (len(a) + len(b) - overlap)


def brute_force(rows):
    labels = list(range(len(rows)))
    for i, j, _ in links(rows):
        labels = [labels[i] if label == labels[j] else label for label in labels]
    component_members = [
        [
            doc_id
            for (doc_id, _), doc_label in zip(rows, labels)
            if doc_label == label and doc_id is not None
        ]
        for label in labels
    ]
    return sort_rows(
        (doc_id, len(shingles(text)), min(member_ids, default=None))
        for (doc_id, text), member_ids in zip(rows, component_members)
    )


def build_corpus():
    """Build a corpus with clusters near the similarity threshold and size band boundaries, a chain and shared passages."""
    rng, texts = random.Random(2), []
    for cluster, size in enumerate([12, 36, 68, 68, 132, 132, 260]):
        texts += [
            apply_random_edits(
                generate_words(cluster, size),
                f"{cluster} {n}",
                rng.randrange(size // 16 + 2),
            )
            for n in range(22)
        ]
    texts += [
        generate_words("chain", 400)[start : start + 100] for start in range(0, 300, 9)
    ]
    texts += [
        generate_words("passage", 60) + generate_words(f"tail{n}", n) for n in range(30)
    ]
    texts += [
        generate_words("long", 20_000),
        apply_random_edits(generate_words("long", 20_000), 0, 200),
    ]
    texts = (
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS * 2
        + ["One", "one two", "ONE\ttwo"]
    )
    return list(zip(rng.sample(range(-999, 999), len(texts)), texts))


@pytest.mark.parametrize(
    "rule",
    [JaccardRule(), JaccardRule(block_sets=3, shard_bytes=9000)],
    ids=["whole", "split"],
)
def test_groups_match_brute_force(spark, rule):
    rows = build_corpus()
    rows += [
        *rows[:4],
        (None, rows[30][1]),
        (None, "without an id"),
        (rows[50][0], "another text"),
    ]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "node", "row", "component_id"
    )
    assert sort_rows(group_by_jaccard(docs, rule).collect()) == brute_force(rows)


def test_star_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    def counting_compare(tasks, *args, **kwargs):
        task_row_counts.append(tasks.count())
        return original_compare(tasks, *args, **kwargs)

    def make_near_duplicate(seed):
        changed_positions = random.Random(seed).sample(range(5, 100, 5), 2)
        return [
            f"own{seed}" if pos in changed_positions else word
            for pos, word in enumerate(base_words)
        ]

    base_words = generate_words("original", 104)
    task_row_counts = []
    original_compare = tiles._compare
    monkeypatch.setattr(tiles, "_compare", counting_compare)
    docs = spark.createDataFrame(
        enumerate(map(" ".join, [base_words, *map(make_near_duplicate, range(3000))])),
        DOCS_SCHEMA,
    ).coalesce(2)
    assert group_by_jaccard(docs, JaccardRule(block_sets=8)).select(
        "component_id"
    ).distinct().collect() == [(0,)]
    assert sum(task_row_counts) < 25 * task_row_counts[0]


def test_similar_pairs_and_membership_match_brute_force(spark):
    rows = build_corpus()
    pairs, membership = find_similar_pairs(
        spark.createDataFrame(rows, DOCS_SCHEMA), JaccardRule(block_sets=5)
    )
    set_ids = {
        row.doc_id: row.set_id and bytes(row.set_id) for row in membership.collect()
    }
    expected = {
        (*sorted([set_ids[rows[i][0]], set_ids[rows[j][0]]]), similarity)
        for i, j, similarity in links(rows)
        if similarity < 1
    }
    assert sorted(
        (bytes(a), bytes(b), similarity) for a, b, similarity in pairs.collect()
    ) == sorted(expected)
    assert len(expected) == 195 and any(
        similarity == 0.8 for *_, similarity in expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(generate_words(0, 99))
    near_duplicate = " ".join(generate_words(0, 98))
    rows = [
        (5, text, "b"),
        (5, text, "a"),
        (7, near_duplicate, "c"),
        (None, text, "d"),
        (None, "alone", "e"),
    ]
    rows += [(5, "same id", None), (8, None, "f"), (9, "", "g"), (9, "", "g")]
    deduplicated_df = drop_near_duplicates(
        spark.createDataFrame(rows, f"{DOCS_SCHEMA}, row string")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "row"]
    assert sort_rows(deduplicated_df.collect()) == sort_rows([rows[1], *rows[4:8]])


def test_empty_table_returns_empty_result(spark):
    assert group_by_jaccard(spark.createDataFrame([], DOCS_SCHEMA)).collect() == []


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives():
    rng = np.random.default_rng(0)
    rule = JaccardRule()
    hashes = rng.integers(0, 1 << 63, 600).astype(np.uint64)
    shingle_sets = [np.sort(hashes[offset : offset + 300]) for offset in range(300)]
    is_candidate = rule.screen(shingle_sets)(0, np.arange(300))
    is_match = np.array(
        [rule.measure(shingle_sets[0], other) is not None for other in shingle_sets]
    )
    assert is_candidate[is_match].all() and is_candidate[~is_match].mean() < 0.1
