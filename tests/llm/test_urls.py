import itertools
import re

import pytest

from homeground.llm.jobs import URL_RULES
from homeground.llm.urls import MAX_TRIE_BYTES, RULES_SCHEMA, apply_url_rules
from tests.llm.corpora import sort_rows, lower, with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string"
EXTENDED_URL_RULES = [
    *URL_RULES,
    ("Example.org", "/ad", "block"),
    ("a.example.org", "", "allow"),
    ("org", "/fr/a/long/path", "block"),
    ("example.net", "/en/", "allow"),
    ("tie.com", "/", "allow"),
    ("tie.com", "/", "block"),
    ("any.com", None, "block"),
    (None, "/", "block"),
]


def brute_force(url):
    host, path = (
        match.groups()
        if (match := re.search("://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    rules = [
        (lower(domain), path_prefix or "", verdict)
        for domain, path_prefix, verdict in EXTENDED_URL_RULES
        if domain
    ]
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if f".{lower(host)}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return lower(host), path, rule, verdict


@pytest.mark.parametrize(
    "max_trie_bytes", [MAX_TRIE_BYTES, 0], ids=["broadcast", "joined"]
)
def test_matches_brute_force(spark, max_trie_bytes):
    hosts = [
        "",
        "net",
        "x.NET",
        "É.net",
        "net:80",
        "planet",
        "example.net",
        "notexample.net",
        "www.example.com",
    ]
    hosts += ["a.example.org", "b.example.org", "tie.com", "any.com"]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/1",
        "/en/a?b/c",
        "?/en/",
        "/ads/1",
        "/fr/a/long/path2#x",
        "//",
        "/de/\n",
    ]
    urls = [f"https://{host}{path}" for host, path in itertools.product(hosts, paths)]
    urls += [None, "", "example.net/en/", "a://b://net/", "http://a.net/" + "x/" * 500]
    rows = [*enumerate(urls), (None, urls[1]), (1, urls[1])]
    pages_df = with_clashing_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA), "Host", "rule", "site"
    )
    result_df = apply_url_rules(
        pages_df,
        spark.createDataFrame(EXTENDED_URL_RULES, RULES_SCHEMA),
        max_trie_bytes=max_trie_bytes,
    )
    actual = result_df.select(
        "page_id", "site", "host", "path", "rule", "verdict"
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (page_id, "extra", *brute_force(url)) for page_id, url in rows
    )


def test_applies_longest_matching_rule_or_default(spark):
    urls = [
        "http://m.example.net/en/1",
        "http://m.example.net/de/1",
        "http://example.com/en/",
    ]
    pages_df = spark.createDataFrame(enumerate(urls), PAGES_SCHEMA)
    rules_df = spark.createDataFrame(URL_RULES, RULES_SCHEMA)
    actual = [
        (row.rule, row.verdict)
        for row in sorted(
            apply_url_rules(pages_df, rules_df, default="block").collect()
        )
    ]
    assert actual == [("example.net/en/", "allow"), ("net/", "block"), (None, "block")]


def test_accepts_empty_tables_and_rejects_unknown_verdicts(spark):
    pages_df = spark.createDataFrame([], PAGES_SCHEMA)
    assert (
        apply_url_rules(pages_df, spark.createDataFrame([], RULES_SCHEMA)).collect()
        == []
    )
    with pytest.raises(ValueError, match="1 rules"):
        apply_url_rules(
            pages_df, spark.createDataFrame([("net", "/", "maybe")], RULES_SCHEMA)
        )
