"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import re

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from homeground.llm.deobfuscation import (
    OBFUSCATION_PREFILTER_PATTERN,
    DeobfuscatedText,
    deobfuscate_batch,
)
from homeground.llm.personal_data import (
    PII_DETECTORS,
    detect_pii_spans,
    find_pii,
    mask_pii,
    add_obfuscated_spans,
)
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    sort_rows,
    with_clashing_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OBFUSCATION_TOKENS = [
    *"at AT Dot one ZÉRO fünf plus point &#64; %40".split(),
    " oh",
    "double ",
    " one",
    " @ ",
    " . ",
]


def detect_pii(text):
    return [
        (span.kind, text[span.start : span.end])
        for span in add_obfuscated_spans(text, detect_pii_spans(text))
    ]


@hypothesis_settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*"a_@.+- (é0", "1.", "255.", "b.c", "x@y", "4111", "1111", "+1 555"]
        ),
        max_size=30,
    )
)
def test_linear_time_patterns_match_reference_patterns(parts):
    text = "".join(parts)
    for kind, (pattern, _) in PII_DETECTORS.items():
        actual = [match.span() for match in pattern.finditer(text) if len(match[0]) > 1]
        assert actual == [
            match.span() for match in re.finditer(REFERENCE_PATTERNS[kind], text)
        ]


@hypothesis_settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from([*"  .-[](a7é＠@_,l", *OBFUSCATION_TOKENS]), max_size=9)
)
def test_obfuscation_prefilter_has_no_false_negatives(parts):
    text = "".join(parts)
    assert (
        DeobfuscatedText(text).text == text
        or pc.match_substring_regex(
            pa.scalar(text), OBFUSCATION_PREFILTER_PATTERN
        ).as_py()
    )
    assert all(
        result.text == DeobfuscatedText(text).text
        for result in deobfuscate_batch(pa.array([None, text])).values()
    )


@pytest.mark.parametrize(
    "kind, identifier",
    [
        ("email", "ann.lee@example.com"),
        ("email", "ann [at] example (dot) com"),
        ("email", "ann dot lee at mail dot example DOT org"),
        ("email", "ann AT example.com"),
        ("email", "аnn＠exa\u200bmple．cоm"),
        ("email", "ann_at_example_dot_com"),
        ("email", "ann -at- my-example -dot- de"),
        ("email", "ann  [at]  example [dot] com"),
        ("email", "ann @ example . com"),
        ("email", "a n n @ e x a m p l e . c o m"),
        ("email", "ann%40example.com"),
        ("email", "&#97;nn&#x40;example&period;co&#109;"),
        ("ip", "010.0.0.255"),
        ("ip", "192 . 0 . 2 . 1"),
        ("ip", "192[.]0[.]2[.]1"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("card", "4111-1111 1111 1111"),
        ("card", "Four one one one 1111 1111 １１١𝟏"),
        (
            "card",
            "four one one one, one one one one, one triple one, double one double one",
        ),
        ("phone", "+1 (555) 010-0199"),
        ("phone", "+1 (555) 0l0-O199"),
        ("phone", "plus four four two oh seven nine four six double oh one"),
        ("phone", "plus vier neun 30 null eins zwei drei fünf"),
    ],
)
def test_spans_cover_exact_source_characters(kind, identifier):
    assert detect_pii(f"ﬁrst 😀\u200b, one two: {identifier}; then more") == [
        (kind, identifier)
    ]
    batch_result = deobfuscate_batch(pa.array([identifier])).get(
        0, DeobfuscatedText(identifier, ())
    )
    assert batch_result.text == DeobfuscatedText(identifier).text


@pytest.mark.parametrize(
    "text",
    [
        "look at example.com",
        "met at noon. One or two came",
        "1.2.3.256",
        "4111 1111 1111 1112",
        "+1 555 01",
        "a dot b",
    ],
)
def test_ignores_prose_and_invalid_identifiers(text):
    assert detect_pii(text) == []


@pytest.mark.parametrize(
    "text",
    ["look at polka dot dresses", "stay-at-home.org", "he was at home . It rained"],
)
def test_ignores_prose_resembling_obfuscation(text):
    assert detect_pii(text) == []


@pytest.mark.parametrize(
    "unit", ["a ", "- ", "l", "a at b dot ", "a-dot-", "one oh ", "one, ", " ", "&#1"]
)
def test_repeated_obfuscation_tokens_take_linear_time(unit):
    assert detect_pii(unit * 30_000 + "; b [at] example.org") == [
        ("email", "b [at] example.org")
    ]


def test_adding_obfuscated_spans_preserves_existing_spans():
    assert detect_pii("jоhn@example.com") == [
        ("email", "jоhn@example.com"),
        ("email", "hn@example.com"),
    ]


def test_number_is_not_extended_by_adjacent_number_word():
    assert detect_pii("+1 555 010 0199 un jour") == [("phone", "+1 555 010 0199")]
    assert detect_pii("order 411111111111111 one day late") == []


def test_long_character_runs_take_linear_time():
    assert detect_pii("a" * 300_000 + ", @, " + "1" * 300_000 + ".2 b@example.org") == [
        ("email", "b@example.org")
    ]


def test_masking_changes_only_pii(spark):
    clean_rows = [(None, text) for text in EDGE_CASE_TEXTS]
    pii_rows = [(1, "😀 jоhn@example.com or 10.0.0.1."), (1, "+1 555 010 0199")] * 2
    docs_df = with_clashing_columns(
        spark.createDataFrame(pii_rows + clean_rows, DOCS_SCHEMA), "spans"
    )
    masked_df = mask_pii(docs_df)
    assert masked_df.columns == docs_df.columns
    expected = [(1, "😀 [EMAIL] or [IP]."), (1, "[PHONE]")] * 2 + clean_rows
    assert sort_rows(row[:2] for row in masked_df.collect()) == sort_rows(expected)
    spans = find_pii(docs_df).first().spans
    assert list(map(tuple, spans)) == [
        ("email", 2, 18, True),
        ("email", 4, 18, False),
        ("ip", 22, 30, False),
    ]
    assert find_pii(docs_df.limit(0)).collect() == []
