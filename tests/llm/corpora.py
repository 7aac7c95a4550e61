"""Small synthetic corpora of random words for tests."""

import random
import re

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünï côde 😀 ΟΔΟΣ İ́ \x00\x1c end",
    "a " * 70,
    "x" * 5000,
]


def generate_words(seed, count, vocabulary=400):
    rng = random.Random(seed)
    return [
        f"{'wörd' * (number % 4)}w{number}"
        for number in (rng.randrange(vocabulary) for _ in range(count))
    ]


def apply_random_edits(words, seed, num_edits):
    """Return a copy of `words` with random substitutions, deletions and insertions."""
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return words


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").encode().lower().decode()


def with_clashing_columns(df, *names):
    """Add columns whose names collide with an operator's output and temporary columns."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*names, "_0", "_salt", "odd.name"))
    )


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
