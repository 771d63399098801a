"""The lyrics enrichment stream: look up, clean, publish, queue misses, retry daily.

Per micro-batch of release messages:

1. decode and look every message up in the catalog as of its arrival;
2. publish found songs to the lyrics topic: the message's own JSON object
   with the cleaned lyrics added under ``Lyrics``;
3. queue titles whose lookup missed (each title once) as ``enqueued`` events;
4. when a day has passed on the message clock since the last sweep, look
   every pending entry up again; found entries are published and leave the
   queue, then old entries are evicted with the repeatable random draw.

The queue is two event tables (enqueued, left) rather than a mutable list,
so every step is an append that a replayed batch simply rewrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodflow.functions.text import clean_lyrics
from moodflow.operators import lookup as lk
from moodflow.operators import queue as q
from moodflow.sources.topics import Topic, decode_release_messages
from moodflow.streaming.state import BatchTable, run_batches

SWEEP_EVERY_SECONDS = 86400

ENQUEUED = T.StructType([
    T.StructField("title", T.StringType()), T.StructField("genre", T.StringType()),
    T.StructField("country", T.StringType()), T.StructField("enqueued_at", T.TimestampType()),
])
LEFT = T.StructType([T.StructField("title", T.StringType()), T.StructField("reason", T.StringType()),
                     T.StructField("left_at", T.TimestampType())])
SUMMARY = T.StructType([
    T.StructField("clock", T.TimestampType()), T.StructField("messages", T.LongType()),
    T.StructField("found", T.LongType()), T.StructField("retry", T.LongType()),
    T.StructField("unknown_artist", T.LongType()), T.StructField("invalid", T.LongType()),
    T.StructField("enqueued", T.LongType()), T.StructField("swept", T.BooleanType()),
    T.StructField("recovered", T.LongType()), T.StructField("evicted", T.LongType()),
    T.StructField("queue_length", T.LongType()),
])


def with_lyrics_key(messages: DataFrame, texts: DataFrame) -> DataFrame:
    """``value`` of each message's own JSON object plus ``Lyrics`` from ``texts.clean``; of a repeated key the last counts."""
    entries = F.map_entries(F.from_json(F.col("value").cast("string"), "map<string,variant>"))  # keeps every value's type
    kept = F.filter("entries", lambda e, i: (e["key"] != "Lyrics") & ~F.array_contains(
        F.slice(F.col("entries.key"), i + 2, F.size("entries")), e["key"]))
    lyrics = F.create_map(F.lit("Lyrics"), F.col("clean").cast("variant"))
    return (messages.join(texts, "track_id", "left").select("msg_id", "clean", entries.alias("entries"))
            .select("msg_id", F.to_json(F.map_concat(F.map_from_entries(kept), lyrics)).alias("value")))


class Enrichment:
    def __init__(self, spark: SparkSession, catalog: DataFrame, lyrics_topic: Topic, state_dir: str,
                 seed: int = 0):
        self.spark, self.catalog, self.topic, self.seed = spark, catalog, lyrics_topic, seed
        self.enqueued = BatchTable(spark, f"{state_dir}/enqueued", ENQUEUED)
        self.left = BatchTable(spark, f"{state_dir}/left", LEFT)
        self.summary = BatchTable(spark, f"{state_dir}/summary", SUMMARY)
        self.texts = (catalog.where(F.col("lyrics").isNotNull())
                      .select("track_id", clean_lyrics("lyrics").alias("clean")))

    def pending(self, batch_id: int, swept: bool) -> DataFrame:
        """The queue with the misses of batch ``batch_id``, before or after its sweep.

        Before the sweep, what an interrupted attempt at the same batch took out still counts as queued.
        """
        gone = self.left.read(before=batch_id + 1 if swept else batch_id)
        return (self.enqueued.read(before=batch_id + 1).drop("batch_id")
                .join(gone.select("title"), "title", "left_anti"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        looked = lk.lookup_lyrics(decode_release_messages(batch, keep=("value",)), self.catalog).persist()
        counts = looked.groupBy().agg(
            F.max("sent_at").alias("clock"), F.count(F.lit(1)).alias("messages"),
            *[F.count_if(F.col("status") == s).alias(s)
              for s in (lk.FOUND, lk.RETRY, lk.UNKNOWN_ARTIST, lk.INVALID)]).first()
        if counts["messages"] == 0:
            looked.unpersist()
            return
        clock = counts["clock"]

        published = with_lyrics_key(looked.where(F.col("status") == lk.FOUND), self.texts)

        fresh = (q.enqueue_misses_unranked(looked)
                 .join(self.enqueued.read(before=batch_id).select("title"), "title", "left_anti"))
        self.enqueued.write(fresh, batch_id)

        started, last_sweep, sweeps = self.summary.read(before=batch_id).agg(
            F.min("clock"), F.max(F.when(F.col("swept"), F.col("clock"))), F.count_if("swept")).first()
        since = last_sweep or started or clock
        swept, recovered, evicted = False, 0, 0
        if (clock - since).total_seconds() >= SWEEP_EVERY_SECONDS:
            swept = True
            result = q.sweep(self.pending(batch_id, swept=False), self.catalog, F.lit(clock).cast("timestamp")).persist()
            hits = result.where("removed")
            message = F.to_json(F.struct(F.col("genre").alias("Genere"), F.col("country").alias("Country"),
                                         F.col("title").alias("artists_songs"), F.col("clean").alias("Lyrics")),
                                {"ignoreNullFields": "false"})
            retried = hits.join(self.texts, "track_id", "left").select(
                F.lit(None).cast("long").alias("msg_id"), message.alias("value"))
            published = published.unionByName(retried)
            waiting = result.where(~F.col("removed")).select("title", "enqueued_at")
            decided = q.evict(waiting, self.seed, sweeps + 1, order=("enqueued_at", "title"))
            gone = (hits.select("title", F.lit("recovered").alias("reason"))
                    .unionByName(decided.where("evicted").select("title", F.lit("evicted").alias("reason")))
                    .withColumn("left_at", F.lit(clock).cast("timestamp")))
            self.left.write(gone, batch_id)
            stats = self.left.written_by(batch_id).groupBy().agg(
                F.count_if(F.col("reason") == "recovered"), F.count_if(F.col("reason") == "evicted")).first()
            recovered, evicted = stats[0], stats[1]
            result.unpersist()
        self.topic.publish(published.select(F.col("msg_id").cast("string").alias("key"), "value"), batch_id)
        queue_length = self.pending(batch_id, swept=True).count()
        row = (clock, counts["messages"], counts[lk.FOUND], counts[lk.RETRY], counts[lk.UNKNOWN_ARTIST],
               counts[lk.INVALID], self.enqueued.written_by(batch_id).count(),
               swept, recovered, evicted, queue_length)
        self.summary.write(self.spark.createDataFrame([row], SUMMARY), batch_id)
        looked.unpersist()


def enrichment(spark: SparkSession, release_stream: DataFrame, catalog: DataFrame, lyrics_topic: Topic,
               state_dir: str, checkpoint: str, available_now: bool = True, seed: int = 0) -> Enrichment:
    job = Enrichment(spark, catalog, lyrics_topic, state_dir, seed)
    run_batches(release_stream, job.process, checkpoint, available_now=available_now)
    return job
