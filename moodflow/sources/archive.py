"""Archived release files: one small JSON object per file, with the archive's own key spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.schemas import ARCHIVE_KEYS
from moodflow.sources.topics import is_json_object, json_object, json_string

LINE_PREFIX = "custom format: "


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, body`` of every file in an archive folder (whole file as one value)."""
    return (spark.read.option("wholetext", True).text(folder)
            .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body")))


def parse_archive(files: DataFrame) -> DataFrame:
    """Release rows of files whose body is one JSON object; other files give no row."""
    parsed = files.select("file_name", json_object(F.col("body"), ARCHIVE_KEYS).alias("v")).where("v is not null")
    ts = F.col("Timestamp")
    strict = ts.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z")
    return (parsed.select("file_name", *[json_string(F.col("v")[key]).alias(key) for key in ARCHIVE_KEYS])
            .select(F.regexp_extract("file_name", r"^data_([0-9]+)\.json\z", 1).try_cast("long").alias("release_id"),
                    F.col("Genre").alias("genre"), F.col("Country").alias("country"), F.col("Artists_songs").alias("title"),
                    F.when(strict, F.try_to_timestamp(ts, F.lit("yyyy-MM-dd HH:mm:ss"))).alias("seen_at")))


def split_archive(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(file_name, line) of parsable files, and the names of files set aside."""
    ok = is_json_object(F.col("body"))
    lines = files.where(ok).select(
        "file_name", F.concat(F.lit(LINE_PREFIX), F.regexp_replace("body", r"(?U)\s+\z", "")).alias("line"))
    bad = files.where(~ok).select("file_name")
    return lines, bad


def release_message(genre="genre", country="country", title="title"):
    """JSON text of a live-topic release message with exactly its three keys (nulls kept)."""
    return F.to_json(F.struct(F.col(genre).alias("Genere"), F.col(country).alias("Country"),
                              F.col(title).alias("artists_songs")), {"ignoreNullFields": "false"})
