"""Streams over the message topics: hourly sightings and release-to-lyrics latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodflow.sources.topics import decode_lyrics_messages, decode_release_messages
from moodflow.streaming.state import BatchTable, run_batches

HOUR_PAIRS = T.StructType([T.StructField("hour_start", T.TimestampType()), T.StructField("title", T.StringType())])
HOUR_DELTAS = T.StructType([
    T.StructField("hour_start", T.TimestampType()), T.StructField("sightings", T.LongType()),
    T.StructField("titles", T.LongType()),
])
TITLE_FIRSTS = T.StructType([
    T.StructField("title", T.StringType()), T.StructField("first_release_at", T.TimestampType()),
    T.StructField("first_lyrics_at", T.TimestampType()),
])


class HourlySightings:
    """Running hourly counts of sightings and distinct titles by event time.

    No watermark: a message is counted whatever its lateness.  Exact distinct
    counts need the set of (hour, title) pairs seen so far; it is kept as a
    batch-partitioned table, and each batch adds only its new pairs.  Counts
    are stored as per-batch deltas, so the totals are a plain sum.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.pairs = BatchTable(spark, f"{state_dir}/pairs", HOUR_PAIRS)
        self.deltas = BatchTable(spark, f"{state_dir}/deltas", HOUR_DELTAS)
        self.updates = BatchTable(spark, f"{state_dir}/updates", HOUR_DELTAS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        msgs = (decode_release_messages(batch).where(F.col("event_at").isNotNull())
                .select(F.date_trunc("hour", "event_at").alias("hour_start"), "title").persist())
        sightings = msgs.groupBy("hour_start").agg(F.count(F.lit(1)).alias("sightings"))
        pairs = msgs.where(F.col("title").isNotNull()).select("hour_start", "title").distinct()
        new_pairs = pairs.join(self.pairs.read(before=batch_id).drop("batch_id"),
                               ["hour_start", "title"], "left_anti").persist()
        self.pairs.write(new_pairs, batch_id)
        titles = new_pairs.groupBy("hour_start").agg(F.count(F.lit(1)).alias("titles"))
        delta = (sightings.join(titles, "hour_start", "left")
                 .select("hour_start", "sightings", F.coalesce("titles", F.lit(0)).alias("titles")))
        self.deltas.write(delta, batch_id)
        touched = sightings.select("hour_start")
        updated = (self.deltas.read(before=batch_id + 1).join(touched, "hour_start", "left_semi")
                   .groupBy("hour_start").agg(F.sum("sightings").alias("sightings"),
                                              F.sum("titles").alias("titles")))
        self.updates.write(updated, batch_id)
        new_pairs.unpersist()
        msgs.unpersist()

    def result(self) -> DataFrame:
        return (self.deltas.read().groupBy("hour_start")
                .agg(F.sum("sightings").cast("long").alias("sightings"),
                     F.sum("titles").cast("long").alias("titles")))


def hourly_sightings(spark: SparkSession, release_stream: DataFrame, state_dir: str, checkpoint: str,
                     available_now: bool = True) -> HourlySightings:
    job = HourlySightings(spark, state_dir)
    run_batches(release_stream, job.process, checkpoint, available_now=available_now)
    return job


class TitleLatency:
    """Stream-stream join of the two topics on title, reduced to first event times.

    Each side is pre-aggregated to its least event time per title before the
    join, so a title re-sent thousands of times still contributes one row
    per batch and the join never pairs every message with every other.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.firsts = BatchTable(spark, f"{state_dir}/firsts", TITLE_FIRSTS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        mins = (batch.where(F.col("title").isNotNull() & F.col("event_at").isNotNull())
                .groupBy("title")
                .agg(F.min(F.when(F.col("side") == "release", F.col("event_at"))).alias("first_release_at"),
                     F.min(F.when(F.col("side") == "lyrics", F.col("event_at"))).alias("first_lyrics_at")))
        self.firsts.write(mins, batch_id)

    def result(self) -> DataFrame:
        both = (self.firsts.read().groupBy("title")
                .agg(F.min("first_release_at").alias("first_release_at"),
                     F.min("first_lyrics_at").alias("first_lyrics_at"))
                .where(F.col("first_release_at").isNotNull() & F.col("first_lyrics_at").isNotNull()))
        return both.withColumn("latency_seconds",
                               F.unix_seconds("first_lyrics_at") - F.unix_seconds("first_release_at"))


def title_latency(spark: SparkSession, release_stream: DataFrame, lyrics_stream: DataFrame,
                  state_dir: str, checkpoint: str, available_now: bool = True) -> TitleLatency:
    """Join the release and lyrics topics as streams on exact title."""
    rel = decode_release_messages(release_stream).select("title", "event_at", F.lit("release").alias("side"))
    lyr = decode_lyrics_messages(lyrics_stream).select("title", "event_at", F.lit("lyrics").alias("side"))
    job = TitleLatency(spark, state_dir)
    run_batches(rel.unionByName(lyr), job.process, checkpoint, available_now=available_now)
    return job
