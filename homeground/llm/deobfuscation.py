"""Reverse common obfuscations of identifiers while tracking the source offsets of each rewrite."""

from __future__ import annotations

import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable
from functools import lru_cache
from html import unescape
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
import regex

# Maps Cyrillic, Greek and punctuation homoglyphs to their ASCII equivalents.
HOMOGLYPHS = str.maketrans(
    "аеорсухіјѕԁһԛԝАВЕКМНОРСТХІЈЅαικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ‐‒–−。",
    "aeopcyxijsdhqwABEKMHOPCTXIJSaikvopuABEZHIKMNOPTYX----.",
)
DIGIT_HOMOGLYPHS = str.maketrans("OoIl", "0011")
# The words for the digits 0 to 9, "@" and "." in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
AT_NAMES = "at|ät|arobase|arroba"
DOT_NAMES = "dot|punkt|point|punto"
REPEAT_COUNTS = {"double": 2, "triple": 3}
# Common and reserved top-level domains, excluding two-letter country codes.
TOP_LEVEL_DOMAINS = "app|biz|com|dev|edu|email|example|gov|info|int|invalid|mil|name|net|online|org|test|xyz"

NAME_TO_DIGIT = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGIT_NAME_PATTERN = "|".join(sorted(NAME_TO_DIGIT, key=len, reverse=True))


class Rewrite(NamedTuple):
    """A span in a transducer's output and the corresponding span in its input."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """A rewrite rule that replaces each match of `pattern` with `output(match)`.

    `cue` is a simpler RE2 prefilter pattern that matches every text the transducer would change.
    """

    pattern: regex.Pattern
    output: Callable[[regex.Match], str]
    cue: str

    def apply(self, text: str) -> tuple[str, list[Rewrite]]:
        rewrites = [Rewrite(0, 0, 0, 0)]

        def replace(match: regex.Match) -> str:
            replacement = self.output(match)
            if len(replacement) != len(match[0]):
                start = match.start() - rewrites[-1].source_end + rewrites[-1].end
                rewrites.append(Rewrite(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace, text), rewrites


@lru_cache(1 << 16)
def _fold_to_ascii(character: str) -> str:
    if unicodedata.category(character) == "Cf":
        return ""
    folded = str(
        unicodedata.digit(character, unicodedata.normalize("NFKC", character))
    ).translate(HOMOGLYPHS)
    return folded if folded.isascii() else character


def _bracketed_pattern(names: str) -> str:
    return rf" {{0,3}}[\[({{<] ?(?i:{names}) ?[\])}}>] {{0,3}}"


def _between_words_pattern(names: str) -> str:
    """Build a pattern matching any of `names` between two words, delimited by spaces, underscores or hyphens."""
    return rf"(?<=[A-Za-z0-9])(?: (?i:{names}) | ?_(?i:{names})_ ?| ?-(?i:{names})- ?)(?=[A-Za-z0-9])"


def _expand_repeated_digit(match: regex.Match) -> str:
    return " ".join([match["digit"]] * REPEAT_COUNTS.get(match["times"].casefold(), 1))


# An isolated word such as "one" is prose. Treat it as a digit only next to another digit or a dot between digits.
_SPELLED_DIGIT_PATTERN = rf"\b(?i:{_DIGIT_NAME_PATTERN})\b"
_DIGIT_PATTERN = rf"(?:[0-9]|{_SPELLED_DIGIT_PATTERN})"
_DOT_PATTERN = rf"(?:{_bracketed_pattern(DOT_NAMES + '|[.]')}|{_between_words_pattern('dot|punkt|punto')})"
_DOMAIN_LABEL_PATTERN = rf"(?:[A-Za-z0-9]|(?!{_DOT_PATTERN})-)++"
_TLD_PATTERN = rf"(?i:{TOP_LEVEL_DOMAINS}|[a-z]{{2}})\b"
_OBFUSCATED_DOMAIN_PATTERN = rf"{_DOMAIN_LABEL_PATTERN}(?:\.{_DOMAIN_LABEL_PATTERN})*+{_DOT_PATTERN}(?:{_DOMAIN_LABEL_PATTERN}(?:\.|{_DOT_PATTERN})){{0,8}}{_TLD_PATTERN}"
_ESCAPE_PATTERN = r"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|commat|period|plus);|%40"
_SPECIAL_CHAR_PATTERN = r"[^\x00-\x7F\xC0-\xFF]"

_CHARACTER_TRANSDUCERS = (
    Transducer(
        regex.compile(_ESCAPE_PATTERN),
        lambda match: unescape(unquote(match[0])),
        _ESCAPE_PATTERN,
    ),
    Transducer(
        regex.compile(_SPECIAL_CHAR_PATTERN),
        lambda match: _fold_to_ascii(match[0]),
        _SPECIAL_CHAR_PATTERN,
    ),
)
_SEPARATOR_TRANSDUCERS = (
    # Collapse email addresses written with a space after every character.
    Transducer(
        regex.compile(r"(?<!\S)[A-Za-z0-9](?: [A-Za-z0-9._@+-](?![A-Za-z0-9])){5,}+"),
        lambda match: match[0].replace(" ", "") if " @ " in match[0] else match[0],
        " @ ",
    ),
    # Treat a bare "at" as prose unless it is uppercase within lowercase text or the domain's dot is obfuscated.
    Transducer(
        regex.compile(
            rf"{_bracketed_pattern(AT_NAMES + '|@')}|(?<=[a-z0-9])(?: AT | @ |_AT_|-AT-)(?=[a-z0-9])"
            rf"|{_between_words_pattern(AT_NAMES)}(?={_OBFUSCATED_DOMAIN_PATTERN})"
        ),
        lambda _: "@",
        rf"[\[({{<] ?(?i:{AT_NAMES}|{DOT_NAMES}|[@.]) ?[\])}}>]|[ _-](?:AT|@|(?i:{DOT_NAMES}))[ _-]",
    ),
    Transducer(
        regex.compile(
            rf"{_DOT_PATTERN}|(?<=[0-9]) \. (?=[0-9])|(?<=[A-Za-z0-9]) \. (?=(?:{TOP_LEVEL_DOMAINS})\b)"
        ),
        lambda _: ".",
        rf"[ _\[({{<-](?i:{DOT_NAMES}|[.])[ _\])}}>-]",
    ),
)
_NUMBER_TRANSDUCERS = (
    # Replace letters used as digit homoglyphs within a number.
    Transducer(
        regex.compile(r"\b(?=[OoIl]*+[0-9])[0-9OoIl]{3,}+\b"),
        lambda match: match[0].translate(DIGIT_HOMOGLYPHS),
        "[0-9][OoIl]|[OoIl][0-9]",
    ),
    Transducer(
        regex.compile(
            rf"\b(?P<times>(?i:{'|'.join(REPEAT_COUNTS)})) (?P<digit>{_SPELLED_DIGIT_PATTERN}|(?i:oh)\b)"
        ),
        _expand_repeated_digit,
        rf"(?i:{'|'.join(REPEAT_COUNTS)}) ",
    ),
    Transducer(
        regex.compile(rf"\b(?i:oh)\b(?<={_SPELLED_DIGIT_PATTERN}(?i: oh){{1,3}})"),
        lambda _: "zero",
        r"(?i: oh)\b",
    ),
    Transducer(
        regex.compile(rf",(?<={_SPELLED_DIGIT_PATTERN},)(?= {_SPELLED_DIGIT_PATTERN})"),
        lambda _: "",
        rf"{_SPELLED_DIGIT_PATTERN}, {_SPELLED_DIGIT_PATTERN}",
    ),
    Transducer(
        regex.compile(rf"\b(?i:plus) (?={_DIGIT_PATTERN})"),
        lambda _: "+",
        rf"(?i:\bplus (?:[0-9]|{_DIGIT_NAME_PATTERN}))",
    ),
    Transducer(
        regex.compile(
            rf"(?:(?<=[0-9]) )?(?P<name>{_SPELLED_DIGIT_PATTERN})(?: (?={_DIGIT_PATTERN})|(?=[.-]{_DIGIT_PATTERN})|(?<={_DIGIT_PATTERN}[ .-]\w+))"
        ),
        lambda match: NAME_TO_DIGIT.get(match["name"].casefold(), match[0]),
        rf"{_SPELLED_DIGIT_PATTERN}[ .-]{_DIGIT_PATTERN}|[0-9][ .-]{_SPELLED_DIGIT_PATTERN}",
    ),
)
TRANSDUCERS = (*_CHARACTER_TRANSDUCERS, *_SEPARATOR_TRANSDUCERS, *_NUMBER_TRANSDUCERS)

# Plain digits next to a word such as "one" or "un" do not count as obfuscation, but dots surrounded by spaces do.
NUMBER_IN_PROSE_PATTERN = regex.compile(
    rf"(?!.* \. )(?i:{_DIGIT_NAME_PATTERN})?[0-9 ().+-]++(?i:{_DIGIT_NAME_PATTERN})?"
)

# Matches every text that a transducer would change, so non-matching texts can skip deobfuscation.
OBFUSCATION_PREFILTER_PATTERN = "|".join(transducer.cue for transducer in TRANSDUCERS)


class DeobfuscatedText:
    """Text rewritten by the given transducers (all by default), with an offset mapping to the original."""

    def __init__(
        self, text: str, transducers: Iterable[Transducer] = TRANSDUCERS
    ) -> None:
        self.text, self._rewrites = text, []
        for transducer in transducers:
            self.rewrite(transducer)

    def rewrite(self, transducer: Transducer) -> None:
        self.text, rewrites = transducer.apply(self.text)
        self._rewrites.append(rewrites)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the deobfuscated text to code point offsets in the original."""
        for rewrites in reversed(self._rewrites):
            start = _get_source_span(rewrites, start)[0]
            end = _get_source_span(rewrites, end - 1)[1]
        return start, end


def deobfuscate_batch(texts: pa.Array) -> dict[int, DeobfuscatedText]:
    """Deobfuscate texts that match the prefilter, keyed by row. Each transducer runs only where its `cue` matches."""
    rows = find_matching_rows(texts, OBFUSCATION_PREFILTER_PATTERN)
    candidates = [DeobfuscatedText(texts[row].as_py(), ()) for row in rows]
    for transducer in TRANSDUCERS if candidates else ():
        for idx in find_matching_rows(
            pa.array([candidate.text for candidate in candidates]), transducer.cue
        ):
            candidates[idx].rewrite(transducer)
    return dict(zip(rows, candidates))


def find_matching_rows(texts: pa.Array, pattern: str) -> list[int]:
    return pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist()


def _get_source_span(rewrites: list[Rewrite], position: int) -> tuple[int, int]:
    last_rewrite = rewrites[
        bisect_right(rewrites, position, key=lambda rewrite: rewrite.start) - 1
    ]
    if position < last_rewrite.end:
        return last_rewrite.source_start, last_rewrite.source_end
    source_position = position - last_rewrite.end + last_rewrite.source_end
    return source_position, source_position + 1
