"""Batch and stream readers for the input tables, always with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodflow.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table, a file or a folder of files, with its declared schema."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow a table as a stream: files present now first, then new ones.

    ``<data_dir>/<name>.parquet`` may be one file or a folder with many part
    files; new files dropped into the folder become new micro-batches.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Written as a pattern, the path may name a single file; a plain path has to be a folder.
    return reader.parquet(table_path(data_dir, name)[:-1] + "[t]")
