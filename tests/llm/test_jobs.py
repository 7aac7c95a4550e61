"""Test the jobs on the sample tables against their SQL definitions or an independent reference."""

import hashlib
import html
import os
import re

import duckdb
import pytest
from tokenizers import Tokenizer

from homeground.llm import jobs
from homeground.llm.definitions import load_sql_query
from homeground.llm.personal_data import PII_DETECTORS
from tests.llm.test_personal_data import REFERENCE_PATTERNS
from tests.support import assert_same_rows, collect_by_key, collect_rows


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_groups",
        "url_verdicts",
        "archived_pages",
        "benchmark_overlap",
        "repeated_passages",
    ],
)
def test_job_output_matches_reference_sql(spark, sample, name):
    connection = duckdb.connect()
    for table in ("documents", "pages", "benchmark"):
        connection.register(table, sample.table(table))
    expected = collect_rows(connection.sql(load_sql_query(name)).to_arrow_table())
    assert_same_rows(getattr(jobs, name)(spark, sample.path), expected)


def test_page_texts_match_article_content(spark, sample):
    actual = collect_by_key(jobs.page_texts(spark, sample.path), "page_id")
    for page in sample.rows("pages"):
        article = "".join(re.findall("(?s)<article>(.*)</article>", page["html"] or ""))
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert list(actual[page["page_id"]].values())[1:] == [
            page["url"],
            text,
            len(text),
        ]


def test_quality_predictions_match_held_out_labels(spark, sample):
    actual = collect_by_key(jobs.quality_scores(spark, sample.path), "doc_id")
    held_out = [
        row
        for row in sample.rows("labels")
        if actual[row["doc_id"]]["held_out"] and row["quality"] is not None
    ]
    assert (
        sum(actual[row["doc_id"]]["predicted"] == row["quality"] for row in held_out)
        >= 0.98 * len(held_out)
        > 0
    )


def test_unobfuscated_pii_spans_match_reference_patterns(spark, sample):
    actual = collect_by_key(jobs.personal_data_spans(spark, sample.path), "doc_id")
    for doc in sample.rows("documents"):
        spans = [
            f"{kind}:{match.start()}:{match.end()}"
            for kind, pattern in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, doc["text"] or "")
            if PII_DETECTORS[kind][1](match[0])
        ]
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert list(actual[doc["doc_id"]].values())[1:] == [
            *counts,
            digest(",".join(spans)),
            ",".join(spans),
        ]


def test_token_digests_match_tokenizers_library(spark, sample):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE)
    )
    actual = collect_by_key(jobs.token_digests(spark, sample.path), "doc_id")
    for doc in sample.rows("documents"):
        ids = tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids
        expected = [
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(tokenizer.decode(ids, skip_special_tokens=False)),
        ]
        assert list(actual[doc["doc_id"]].values())[1:] == expected
