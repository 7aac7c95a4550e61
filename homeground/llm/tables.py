"""Read text tables from `<data_dir>/<name>.parquet` and materialise intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homeground.session import new_scratch_folder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents` (doc_id, text, ...), `labels` (doc_id, quality), `benchmark` (item_id, text) or `pages`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet to shared scratch storage, where it survives executor loss, and read it back.

    Shuffle file cleanup is enabled for the write to free disk space, as upstream shuffles are not needed again.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark, name).path
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
