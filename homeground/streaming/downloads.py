"""Ingest block archives and survey responses as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeground.plans.home_values import VALUE
from homeground.plans.survey import (
    RECORD_ORDER_COLUMNS,
    get_latest_estimates,
    rejected_responses,
    validate_responses,
)
from homeground.sinks.keyed_table import KeyedTable
from homeground.sinks.output import Output
from homeground.sources.block_archives import parse_block_archives
from homeground.sources.stored import read_parquet
from homeground.sources.tables import SCHEMAS, stream_table
from homeground.streaming.runner import (
    get_batch_dataset_name,
    run_available_now,
    list_published_batches,
)

INGESTED_LINES = "ingested_block_lines"
LINES_SCHEMA = (
    f"file_path string, member string, line_no bigint, {SCHEMAS['block_values']}"
)
INGEST_LOG_SCHEMA = """file_path string, status string, loaded_rows bigint, valued_rows bigint, rejected_lines bigint,
    batch_id bigint"""
ESTIMATES_SCHEMA = """table_code string, area_id string, estimate bigint, response_id bigint, fetched_at timestamp,
    record_index int"""


def build_ingest_log(archives: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each archive's load status and its counts of loaded rows, rows with a home value and rejected lines."""
    counts = lines.groupBy("file_path").agg(
        F.expr("if(bool_or(member IS NULL), 'unreadable', 'loaded') AS status"),
        F.expr("count_if(reason IS NULL) AS loaded_rows"),
        F.count(VALUE).alias("valued_rows"),
        F.expr("count_if(reason IS NOT NULL AND member IS NOT NULL) AS rejected_lines"),
    )
    return (
        archives.select("file_path")
        .join(counts, "file_path", "left")
        .fillna(0)
        .fillna("loaded")
    )


def read_ingested_blocks(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the valid block rows that `stream_archive_ingest` has loaded so far."""
    batches = list_published_batches(Output.at(spark, output_dir), INGESTED_LINES)
    valid_paths = [
        (batch / "quarantined=false").path
        for batch in batches
        if batch.has("quarantined=false")
    ]
    return spark.read.schema(LINES_SCHEMA).parquet(*valid_paths)


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each new block archive exactly once and record it in an ingest log.

    Returns the log, `archive_ledger`. Use `read_ingested_blocks` to read the loaded rows.
    """
    output = Output.at(spark, output_dir)
    ingest_log = KeyedTable(output, "archive_ledger", INGEST_LOG_SCHEMA, ["file_path"])

    def ingest_batch(files: DataFrame, batch_id: int) -> None:
        already_ingested = ingest_log.read().filter(F.col("batch_id") != batch_id)
        archives = files.filter(F.col("file_path").endswith(".zip")).join(
            already_ingested, "file_path", "left_anti"
        )
        lines = parse_block_archives(archives)
        dataset = get_batch_dataset_name(INGESTED_LINES, batch_id)
        output.screen(dataset, lines)
        log_entries = build_ingest_log(
            archives, read_parquet(output.current(dataset), lines.schema)
        )
        ingest_log.upsert(log_entries.withColumn("batch_id", F.lit(batch_id)))

    run_available_now(
        stream_table(spark, data_dir, "raw_files").writeStream.foreachBatch(
            ingest_batch
        ),
        output,
        ingest_log.name,
    )
    return ingest_log.read().drop("batch_id")


def stream_survey_estimates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the latest survey estimates; a late-arriving response never overwrites a newer one.

    Upserts into `survey_estimates` and quarantines invalid responses under `rejected_responses`.
    """
    output = Output.at(spark, output_dir)
    estimates = KeyedTable(
        output,
        "survey_estimates",
        ESTIMATES_SCHEMA,
        ["table_code", "area_id"],
        RECORD_ORDER_COLUMNS,
    )

    def upsert_batch(responses: DataFrame, batch_id: int) -> None:
        validated = validate_responses(responses)
        output.quarantine(
            get_batch_dataset_name("rejected_responses", batch_id),
            rejected_responses(validated),
        )
        estimates.upsert(get_latest_estimates(validated))

    run_available_now(
        stream_table(spark, data_dir, "survey_responses").writeStream.foreachBatch(
            upsert_batch
        ),
        output,
        estimates.name,
    )
    return estimates.read().drop("fetched_at", "record_index")


JOBS = (stream_archive_ingest, stream_survey_estimates)
