"""Allow or block URLs by matching host and path rules in a trie.

A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest
match (host plus path) takes precedence; ties go to the longer host, and then to block over allow.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeground.llm.batches import text_or_empty, with_computed_columns
from homeground.operators.joins import join_salted

RULES_SCHEMA = "host string, path string, verdict string"
VERDICTS = ("allow", "block")
# The trie takes about 300 bytes per host label or path segment in every Python worker.
MAX_TRIE_BYTES = 128 << 20


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_url_host(url_col: str) -> Column:
    """Extract the text from the first `://` to the next `/`, `?`, `#` or the end, lowercasing A-Z; empty if absent."""
    return _lower_ascii(F.regexp_extract(text_or_empty(url_col), "://([^/?#]*)", 1))


def extract_url_path(url_col: str) -> Column:
    """Extract the path after the host, excluding the query string and fragment."""
    return F.regexp_extract(text_or_empty(url_col), "://[^/?#]*([^?#]*)", 1)


class RuleMatch(NamedTuple):
    """A matching rule. Instances compare by precedence."""

    length: int
    host_length: int
    verdict: str
    rule: str | None


@dataclass(slots=True)
class RuleTrie:
    """A trie node. Edges are host labels from right to left, then path segments with their trailing `/`.

    A rule is stored at the node of its last complete segment, keyed by the remainder of its path.
    """

    children: dict[str, RuleTrie] = field(default_factory=dict)
    rules: dict[str, RuleMatch] = field(default_factory=dict)
    longest_rest: int = 0

    @classmethod
    def of(cls, rules: Iterable[tuple[str, str, str]]) -> RuleTrie:
        root = cls()
        for host, path, verdict in rules:
            *segments, remainder = path.split("/")
            node = root
            for edge in [
                *reversed(host.split(".")),
                *(f"{segment}/" for segment in segments),
            ]:
                node = node.children.setdefault(edge, cls())
            match = RuleMatch(len(host + path), len(host), verdict, host + path)
            node.rules[remainder] = max(match, node.rules.get(remainder, match))
            node.longest_rest = max(node.longest_rest, len(remainder))
        return root

    def matches(self, host: str, path: str) -> Iterator[RuleMatch]:
        segments, host_node = path.split("/"), self
        for label in reversed(host.split(".")):
            if (host_node := host_node.children.get(label)) is None:
                return
            path_node = host_node
            for segment in segments:
                prefixes = (
                    segment[:length]
                    for length in range(min(len(segment), path_node.longest_rest) + 1)
                )
                yield from filter(None, map(path_node.rules.get, prefixes))
                if (path_node := path_node.children.get(f"{segment}/")) is None:
                    break


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule` (host plus path) and its `verdict` to rows with a `url`.

    If no rule matches, `rule` is null and the verdict is `default`. A null URL, or one without `://`, has an
    empty host and path and matches nothing. Rules without a host are ignored, and a null path matches every path.
    Duplicate rows and other columns are preserved; existing columns with the four output names are overwritten.

    Rules that fit in `max_trie_bytes` are broadcast as a trie to avoid a shuffle; larger rule sets use a join.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}")
    rules = rules.select(
        _lower_ascii(F.col("host")).alias("host"),
        text_or_empty("path").alias("path"),
        "verdict",
    )
    rules = rules.filter("host != '' AND NOT contains(host, '/')")
    estimated_bytes, invalid_count = rules.selectExpr(
        "sum(300L * (2 + regexp_count(host || path, '[./]')) + 2L * octet_length(host || path))",
        f"count_if(verdict IS NULL OR verdict NOT IN {VERDICTS})",
    ).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} rules have a verdict that is not one of {VERDICTS}"
        )

    pages = pages.drop("rule", "verdict").withColumns(
        {"host": extract_url_host("url"), "path": extract_url_path("url")}
    )
    if (estimated_bytes or 0) > max_trie_bytes:
        return _apply_rules_by_join(pages, rules, default)
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie.of(rules.collect()))
    default_match = RuleMatch(0, 0, default, None)

    def match_urls(hosts: pa.Array, paths: pa.Array) -> tuple:
        matches_per_url = map(trie.value.matches, hosts.to_pylist(), paths.to_pylist())
        best_matches = [
            max(matches, default=default_match) for matches in matches_per_url
        ]
        return [match.rule for match in best_matches], [
            match.verdict for match in best_matches
        ]

    return with_computed_columns(
        pages, ["host", "path"], match_urls, "rule string, verdict string"
    )


def _apply_rules_by_join(pages: DataFrame, rules: DataFrame, default: str) -> DataFrame:
    """Run the trie lookup as a join: explode each URL into the nodes it would visit, then join the rules by node."""
    join_keys = ["site", "folder"]
    folder = F.regexp_extract("path", "(?s)^(.*/)", 1)
    match = F.expr(
        "struct(length(host || path) AS length, length(host) AS host_length, verdict, path)"
    )
    rule_nodes = rules.select(
        F.col("host").alias("site"), folder.alias("folder"), match.alias("match")
    ).distinct()
    url_nodes = (
        pages.select("host", "path")
        .distinct()
        .selectExpr(
            "*", "explode(sequence(1, regexp_count(host, '[.]') + 1)) AS labels"
        )
        .selectExpr("*", "explode(sequence(0, regexp_count(path, '/'))) AS segments")
        .withColumn("site", F.expr("substring_index(host, '.', -labels)"))
        .withColumn(
            "folder",
            F.expr("substring_index(path, '/', segments) || if(segments > 0, '/', '')"),
        )
    )
    best_matches = (
        url_nodes.join(rule_nodes.hint("rebalance"), join_keys)
        .filter(F.col("path").startswith(F.col("match.path")))
        .groupBy("host", "path")
        .agg(F.max(F.struct("match", "site")).alias("best"))
        .selectExpr(
            "host", "path", "best.site || best.match.path AS rule", "best.match.verdict"
        )
    )
    keyed_pages = pages.select("host", "path", F.struct("*").alias("row"))
    joined = join_salted(
        keyed_pages, best_matches, ["host", "path"], F.to_json("row"), "left"
    )
    return joined.select(
        "row.*", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )
