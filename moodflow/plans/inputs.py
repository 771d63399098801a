"""Shared inputs of the jobs: decoded topics, the catalog, lexicon, centres, store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodflow.operators.moods import centres_from_table
from moodflow.operators.store import latest_messages, stored_songs
from moodflow.sources.tables import read_table
from moodflow.sources.topics import decode_lyrics_messages, decode_release_messages


def releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded release topic, one row per message."""
    return decode_release_messages(read_table(spark, data_dir, "release_messages"))


def lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded lyrics topic, one row per message."""
    return decode_lyrics_messages(read_table(spark, data_dir, "lyrics_messages"))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lyrics_catalog")


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_lexicon")


def centres(spark: SparkSession, data_dir: str):
    return centres_from_table(read_table(spark, data_dir, "mood_centres"))


def songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored songs: newest lyrics message per title, scored and labelled."""
    return stored_songs(lyrics(spark, data_dir), lexicon(spark, data_dir), centres(spark, data_dir))


def song_rows(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """The stored songs without scores or clusters, for panels that never read them.

    Same rows and keys as :func:`songs` (newest message per title); of the
    genre, country and lyrics only ``columns`` are read and shuffled.
    """
    return latest_messages(lyrics(spark, data_dir), columns).withColumnRenamed("sent_at", "processed_at")
