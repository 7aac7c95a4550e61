"""Convert raw documents to token IDs for training: filter, deduplicate, decontaminate, mask PII and tokenize.

Run as `spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR`. DATA_DIR contains the `documents`, `labels`
and `benchmark` tables, and the TOKENIZER_DIR environment variable points to the vocabulary directory.

Every stage except the last preserves its input columns. Null text is evaluated as an empty string but stays
null. Other nulls and extra columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeground.llm import bpe, decontamination, jaccard, jobs, personal_data, quality
from homeground.llm.tables import read_table
from homeground.session import build_session
from homeground.sinks.output import Output


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a model trained on the labelled documents."""
    return quality.drop_low_quality(docs, jobs.train_quality_model(spark, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, including repeated rows, keeping the row with the lowest ID per group."""
    return jaccard.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop any document that quotes a benchmark item. All of it is removed, as the answer is often near the quote."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`."""
    return personal_data.mask_pii(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, adding the `ids` and `n_tokens` columns."""
    return bpe.encode(docs, jobs.load_vocabulary(), keep_text=True).withColumn(
        "n_tokens", F.size("ids").cast("bigint")
    )


PIPELINE_STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", mask_identifiers),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on `documents`. Each stage is published as Parquet under its name and read back for the next.

    If `output_dir` is omitted, the tables are written to a new directory under `spark.checkpoint.dir`.
    """
    output = Output.at(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = output.table(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), *sys.argv[1:])
