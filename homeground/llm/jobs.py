"""Jobs that run each operator on its full input table. Long values are reported as digests to compare runs."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeground.llm import (
    bpe,
    decontamination,
    fingerprints,
    jaccard,
    personal_data,
    quality,
    site_templates,
    substring_dedup,
    urls,
    warc_reader,
    warc_writer,
)
from homeground.llm.additive_model import AdditiveModel
from homeground.llm.tables import read_table
from homeground.session import checkpoint
from homeground.sinks.output import Output

VOCABULARY_FILE = "word_bpe_49k.json"

# Crawl policy rules as (host, path, verdict) tuples.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def train_quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train the quality model on the labeled documents, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~quality.is_held_out())
    return quality.fit_quality_model(_read_texts(spark, data_dir), train_labels)


def load_vocabulary(path: str | None = None) -> bpe.Vocabulary:
    """Load the BPE vocabulary from a local file, defaulting to `VOCABULARY_FILE` in `$TOKENIZER_DIR`."""
    return bpe.Vocabulary.read(
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return jaccard.group_by_jaccard(_read_texts(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest crawl rule that matches its URL. Unmatched pages are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts_df = urls.apply_url_rules(
        pages, spark.createDataFrame(URL_RULES, urls.RULES_SCHEMA)
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages as WARC records in ZIP packages, then read them back and report each record.

    Writes `page_archives`. Revisit records report the size and digest of the payload they refer to.
    """
    pages = read_table(spark, data_dir, "pages")
    archive_dir = Output.at(spark, output_dir).publish(
        "page_archives", pages, warc_writer.write_packages
    )
    records = warc_reader.read_records(
        warc_reader.read_index(warc_reader.list_packages(spark, archive_dir.path))
    )
    stats_cols = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha1("payload"),
    }
    records = checkpoint(
        records.withColumns(stats_cols).drop("payload", "stated_digest", "url")
    )
    return warc_reader.resolve_revisits(records, *stats_cols).select(
        "page_id", *stats_cols, "record_type", "refers_to"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per document, the words covered by a 10-gram from a benchmark item, and the items matched."""
    overlap_df = decontamination.find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page, removing the site template and other boilerplate."""
    texts = site_templates.extract_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and flag those in the holdout set."""
    scored_df = quality.score_quality(
        _read_texts(spark, data_dir), train_quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= quality.QUALITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        quality.is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find PII spans in each document. The counts and the digest exclude obfuscated spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(unobfuscated_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    unobfuscated_spans = F.filter("spans", lambda span: ~span.disguised)
    return personal_data.find_pii(_read_texts(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, personal_data.PII_KINDS),
        F.sha2(format_spans(unobfuscated_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document and cluster near-duplicates by character edit distance."""
    return fingerprints.group_by_edit_distance(_read_texts(spark, data_dir))


def token_digests(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Round-trip each document through BPE, reporting the token count and digests of the ids and decoded text."""
    return bpe.encode(
        _read_texts(spark, data_dir), load_vocabulary(vocabulary_path), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word sequences, keeping the first occurrence, and summarize each document's remaining text."""
    deduplicated_df = substring_dedup.deduplicate_substrings(
        _read_texts(spark, data_dir)
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


JOBS = (
    near_duplicate_groups,
    url_verdicts,
    archived_pages,
    benchmark_overlap,
    page_texts,
    quality_scores,
    personal_data_spans,
    near_copies,
    token_digests,
    repeated_passages,
)
