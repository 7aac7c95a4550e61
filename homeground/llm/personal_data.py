"""Detect and mask PII (email and IPv4 addresses, card and phone numbers), including obfuscated forms.

Detection runs twice: on the raw text, and after normalising escapes, homoglyphs, spelled-out digits and
"at"/"dot" substitutions. Spans from the second pass are mapped back to offsets in the source text.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from homeground.llm.batches import (
    original_columns,
    pack_non_text_columns,
    with_computed_columns,
)
from homeground.llm.deobfuscation import (
    NUMBER_IN_PROSE_PATTERN,
    DeobfuscatedText,
    deobfuscate_batch,
    find_matching_rows,
)

PII_SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, disguised: boolean>>"
)


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_valid_ipv4(text: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in text.split(".")
    )


def _is_valid_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


# Pattern and validator for each PII kind. A match that fails after its first run of characters would also
# fail from any later start in that run, so (*SKIP) skips those starts to keep matching linear on long runs.
PII_DETECTORS = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]+(*SKIP)(?:\.[0-9]++){3}"), _is_valid_ipv4),
    "card": (regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"), _is_valid_card_number),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 8 <= len(_extract_digits(text)) <= 15,
    ),
}
PII_KINDS = tuple(PII_DETECTORS)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool = False


def detect_pii_spans(text: str) -> list[Span]:
    """Return the valid leftmost non-overlapping matches per kind. Substrings of invalid matches are not retried."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in PII_DETECTORS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def add_obfuscated_spans(
    text: str, plain_spans: list[Span], deobfuscated: DeobfuscatedText | None = None
) -> list[Span]:
    """Return `plain_spans` plus the spans found only after deobfuscation, sorted by kind and position."""
    deobfuscated = deobfuscated or DeobfuscatedText(text)
    known_spans = set(plain_spans)
    obfuscated_spans = set()
    for kind, *bounds, _ in (
        detect_pii_spans(deobfuscated.text) if deobfuscated.text != text else ()
    ):
        start, end = deobfuscated.source_span(*bounds)
        if Span(
            kind, start, end
        ) not in known_spans and not NUMBER_IN_PROSE_PATTERN.fullmatch(text[start:end]):
            obfuscated_spans.add(Span(kind, start, end, True))
    return sorted(
        [*plain_spans, *obfuscated_spans],
        key=lambda span: (PII_KINDS.index(span.kind), span),
    )


def _detect_pii_batch(texts: pa.Array) -> list[list[Span]]:
    """Return the PII spans of each text.

    A linear prefilter limits Python processing to texts with a digit, an "@" or possible obfuscation.
    """
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for row in find_matching_rows(texts, "[0-9@]"):
        spans_by_row[row] = detect_pii_spans(texts[row].as_py())
    for row, deobfuscated in deobfuscate_batch(texts).items():
        spans_by_row[row] = add_obfuscated_spans(
            texts[row].as_py(), spans_by_row[row], deobfuscated
        )
    return spans_by_row


def find_pii(docs: DataFrame) -> DataFrame:
    """Add a `spans` column (`PII_SPANS_TYPE`) locating the PII in `text`, sorted by kind and start.

    Offsets are in code points and end-exclusive. Null or empty text has no spans. Duplicate rows and other
    columns are preserved; an existing `spans` column is replaced.
    """

    def find_spans(texts: pa.Array) -> tuple:
        return (_detect_pii_batch(texts),)

    return with_computed_columns(docs, ["text"], find_spans, f"spans {PII_SPANS_TYPE}")


def mask_pii(docs: DataFrame) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`. Null text stays null.

    Overlapping spans are merged and take the kind of the earliest span, with ties going to the longest.
    """

    def mask_batch(texts: pa.Array) -> tuple:
        return (
            [
                _mask_spans(text, spans) if spans else text
                for text, spans in zip(texts.to_pylist(), _detect_pii_batch(texts))
            ],
        )

    return with_computed_columns(
        pack_non_text_columns(docs), ["text"], mask_batch, "text string"
    ).select(original_columns(docs))


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
