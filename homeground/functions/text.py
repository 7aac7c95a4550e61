"""Column functions for formatting display text and parsing CSV and JSON strings."""

from __future__ import annotations

import unicodedata
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from homeground.functions import ColumnOrName

LATIN_CODE_POINTS = range(0xC0, 0x250)
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a comma and the following field. An unterminated quoted field extends to the end of the line.
_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+(?:"[^,]*+)?|[^,]*+)'
_QUOTED_PART_PATTERN = r'\A"((?:[^"]++|"")*+)"?'


def dollars(amount: ColumnOrName) -> Column:
    """Format an amount as whole dollars, such as `$1,234,567` or `-$1,234`. Nulls are preserved."""
    return F.regexp_replace(F.format_number(amount, 0), r"\A(-?)", r"$1\$")


def format_decimal(number: ColumnOrName, max_decimals: int) -> Column:
    """Format a number without scientific notation or trailing zeros: `3`, not `3.0`."""
    return F.call_function("format_number", number, F.lit("0." + "#" * max_decimals))


def render_template(template: str, missing: str = "NA", **values: Column) -> Column:
    """Replace each `{name}` placeholder with the given value, falling back to the column of that name."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name:
            parts.append(
                F.coalesce(values.get(name, F.col(name)).cast("string"), F.lit(missing))
            )
    return F.concat(*parts)


def search_key(text: ColumnOrName) -> Column:
    """Normalize text for search by lowercasing it and stripping accents and punctuation."""
    accented = [
        letter
        for letter in map(chr, LATIN_CODE_POINTS)
        if len(unicodedata.normalize("NFD", letter)) > 1
    ]
    unaccented = (unicodedata.normalize("NFD", letter)[0] for letter in accented)
    normalized = F.translate(F.lower(text), "".join(accented), "".join(unaccented))
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(normalized, r"[\p{M}'.]", ""), r"[^\p{L}\p{N}]+", " "
        )
    )


def split_lines(text: ColumnOrName) -> Column:
    """Split text on LF or CRLF line endings."""
    return F.split(text, r"\r?\n|\r\z")


def split_csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into fields, preserving quotes. Unlike `from_csv`, this does not require a schema."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN))


def csv_value(field: Column) -> Column:
    """Unquote a field from `split_csv_fields`, returning null if it is empty."""
    unquoted = F.replace(
        F.regexp_replace(field, _QUOTED_PART_PATTERN, "$1"), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '"', '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def is_complete_json(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one JSON value; `from_json` alone ignores trailing content."""
    return F.json_array_length(F.concat(F.lit("["), text, F.lit(", 0]"))).eqNullSafe(2)
