"""Lyrics lookup: matching release titles to catalog tracks as of a time.

The catalog is reduced to one row per lookup key before any join, so a
join can never multiply messages, and messages are joined once, against the
lookup facts of their own distinct keys.  A catalog row is visible from its
``added_at`` on; among visible rows of one key the earliest (then the
smallest ``track_id``) is used, which is always the key's overall earliest
row, so "as of" reduces to comparing one time per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.functions.text import lookup_key, title_parts

FOUND, RETRY, UNKNOWN_ARTIST, INVALID = "found", "retry", "unknown_artist", "invalid"


def with_title_keys(df: DataFrame, title: str = "title") -> DataFrame:
    """Add ``valid``, ``artist_key`` and ``song_key`` parsed from a title column."""
    p = title_parts(F.col(title))
    return (df.withColumn("_p", p)
            .withColumn("valid", F.col("_p.valid"))
            .withColumn("artist_key", lookup_key(F.col("_p.artist")))
            .withColumn("song_key", lookup_key(F.col("_p.song")))
            .drop("_p"))


def catalog_keys(catalog: DataFrame) -> DataFrame:
    """One row per (artist_key, song_key): the row a lookup uses and key counts."""
    c = catalog.select(lookup_key("artist").alias("artist_key"), lookup_key("song").alias("song_key"),
                       "added_at", "track_id", F.col("lyrics").isNotNull().alias("has_lyrics"))
    return (c.groupBy("artist_key", "song_key")
            .agg(F.min(F.struct("added_at", "track_id", "has_lyrics")).alias("used"),
                 F.count(F.lit(1)).alias("tracks"),
                 F.count_if("has_lyrics").alias("with_lyrics"))
            .select("artist_key", "song_key",
                    F.col("used.added_at").alias("key_added_at"),
                    F.col("used.track_id").alias("used_track_id"),
                    F.col("used.has_lyrics").alias("used_has_lyrics"),
                    "tracks", "with_lyrics"))


def catalog_artists(catalog: DataFrame) -> DataFrame:
    """One row per artist key with the time its first track became searchable."""
    return (catalog.select(lookup_key("artist").alias("artist_key"), "added_at")
            .groupBy("artist_key").agg(F.min("added_at").alias("artist_added_at")))


def lookup_status(at: Column) -> Column:
    """Outcome of a lookup made at time ``at`` on rows joined with the catalog facts."""
    return (F.when(~F.col("valid"), F.lit(INVALID))
            .when(F.col("artist_added_at").isNull() | (F.col("artist_added_at") > at), F.lit(UNKNOWN_ARTIST))
            .when(F.col("key_added_at").isNull() | (F.col("key_added_at") > at)
                  | ~F.col("used_has_lyrics"), F.lit(RETRY))
            .otherwise(F.lit(FOUND)))


def lookup_lyrics(messages: DataFrame, catalog: DataFrame, at: str | Column = "sent_at",
                  title: str = "title") -> DataFrame:
    """Classify each row's lookup as found, retry, unknown_artist or invalid.

    ``messages`` needs a title column and the lookup time ``at`` (a column name
    or a Column such as a fixed sweep time).  Adds ``status`` and ``track_id``
    (the used track when found).  Repeated titles are judged row by row.

    Messages are read once and joined to two tables built from the catalog
    alone (one row per artist key, one per lookup key); the optimizer
    broadcasts them when their measured size allows, and otherwise shuffles
    with adaptive splitting of a hot title's partition.
    """
    at_col = F.col(at) if isinstance(at, str) else at
    keyed = with_title_keys(messages, title)
    keys = catalog_keys(catalog).drop("tracks", "with_lyrics")
    joined = (keyed.join(catalog_artists(catalog), "artist_key", "left")
              .join(keys, ["artist_key", "song_key"], "left"))
    return (joined.withColumn("status", lookup_status(at_col))
            .withColumn("track_id", F.when(F.col("status") == FOUND, F.col("used_track_id")))
            .drop("artist_added_at", "key_added_at", "used_track_id", "used_has_lyrics"))
