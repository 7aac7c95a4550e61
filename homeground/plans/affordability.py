"""Compute the primary output: the ratio of each place's median home value to its metro's median annual income."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homeground.plans.quality import (
    NATIONAL_EXPECTATIONS,
    Expectations,
    build_study_report,
)
from homeground.plans.ratios import CLASSIFIED_SCHEMA, RAW_RATIOS_SCHEMA
from homeground.plans.study import Study
from homeground.session import run_concurrently
from homeground.sinks.csv import write_csv
from homeground.sinks.geoparquet import write_geoparquet
from homeground.sinks.output import Output
from homeground.sources.stored import read_csv, read_parquet


def write_raw_ratios(output: Output, ratios: DataFrame) -> DataFrame:
    return read_csv(
        output.publish("place_ratios_raw", ratios, write_csv), RAW_RATIOS_SCHEMA
    )


def place_ratios_raw(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each place with its metro, the metro's income, both home values and the unrounded ratios.

    Includes the places that classification later filters out. Writes `place_ratios_raw` (CSV).
    """
    return write_raw_ratios(
        Output.at(spark, output_dir), Study.of(spark, data_dir).ratios
    )


def place_affordability(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    expect: Expectations = NATIONAL_EXPECTATIONS,
) -> DataFrame:
    """Classify places by value-to-income ratio and write them with their geometries and a data quality report.

    Returns one row per place with at least one ratio, based on the model or survey home value. Writes
    `place_affordability` (GeoParquet) and `release_checks`.
    """
    study = Study.of(spark, data_dir)
    output = Output.at(spark, output_dir)
    report = build_study_report(study, expect)
    layer = study.with_shapes(study.classified)
    published_dir, _ = run_concurrently(
        spark,
        lambda: output.publish("place_affordability", layer, write_geoparquet),
        lambda: output.publish("release_checks", report),
    )
    return read_parquet(published_dir, CLASSIFIED_SCHEMA)


JOBS = (place_ratios_raw, place_affordability)
