"""From listing pages to the song store: three streams with a topic between each two.

1. Pages are read for new releases, which are published once to the release topic.
2. Releases are looked up in the catalog.  Found ones are published with their
   cleaned lyrics to the lyrics topic; the others wait in a queue and are looked
   up again in every later batch, and once more whenever the queue is retried.
3. Songs are scored, labelled and upserted into the song store by title.

Every stream has its own checkpoint and can stop at any point.  A batch that runs
again publishes its messages again in new files, so the lookups leave out releases
that they know, and storing a song twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodflow.functions.text import clean_lyrics
from moodflow.operators.lookup import FOUND, lookup_lyrics
from moodflow.operators.moods import nearest_centre
from moodflow.operators.sentiment import with_sentiment
from moodflow.operators.store import SongStore
from moodflow.session import folders
from moodflow.sources.topics import Topic, decode_lyrics_messages, decode_release_messages
from moodflow.streaming.pages import scrape_to_topic
from moodflow.streaming.state import BatchTable, run_batches

MESSAGES = "key string, value string"
RELEASES = T.StructType([
    T.StructField("release_id", T.LongType()), T.StructField("seen_at", T.TimestampType()), T.StructField("title", T.StringType()),
    T.StructField("genre", T.StringType()), T.StructField("country", T.StringType()), T.StructField("status", T.StringType()),
])
STORED = {"title": "string", "release_id": "long", "genre": "string", "country": "string", "lyrics": "string",
          "polarity": "double", "subjectivity": "double", "cluster": "int"}


def read_published(spark: SparkSession, topic: Topic) -> DataFrame:
    """Follow a folder topic; the release id is the message id."""
    raw = spark.readStream.schema(MESSAGES).option("recursiveFileLookup", True).parquet(topic.folder)
    return raw.select(F.col("key").cast("long").alias("msg_id"), F.lit(0).alias("topic_partition"), F.lit(0).alias("msg_offset"),
                      F.lit(None).cast("timestamp").alias("sent_at"), "value")


class ListingToStore:
    """The three streams over one state folder; ``now`` is the time of all lookups, null for the present."""

    def __init__(self, spark: SparkSession, catalog: DataFrame, lexicon: DataFrame, centres, state_dir: str,
                 now: str | None = None):
        self.spark, self.catalog, self.lexicon, self.state_dir = spark, catalog, lexicon, state_dir
        self.now = F.lit(now).cast("timestamp") if now else F.current_timestamp()
        self.cluster, _ = nearest_centre(centres)
        self.releases = Topic("releases", folder=f"{state_dir}/release-topic")
        self.lyrics = Topic("lyrics", folder=f"{state_dir}/lyrics-topic")
        self.lookups = BatchTable(spark, f"{state_dir}/lookups", RELEASES)
        self.retries = BatchTable(spark, f"{state_dir}/retries", RELEASES)
        self.store = SongStore(spark, f"{state_dir}/store", order=("seen_at", "release_id"))

    def publish_releases(self, pages_stream: DataFrame) -> None:
        scrape_to_topic(self.spark, pages_stream, self.releases, f"{self.state_dir}/published",
                        f"{self.state_dir}/pages-checkpoint", stamped=True)

    def pending(self, before: int | None = None) -> DataFrame:
        """Releases whose lookups have all missed so far, retries included."""
        tried = self.lookups.read(before=before).unionByName(self.retries.read()).drop("batch_id")
        found = tried.where(F.col("status") == FOUND).select("release_id")
        return tried.join(found, "release_id", "left_anti").drop("status").distinct()

    def look_up(self, batch: DataFrame, batch_id: int) -> None:
        """Look up a batch of release messages, and everything that is pending."""
        new = decode_release_messages(batch).select(
            F.col("msg_id").alias("release_id"), F.col("event_at").alias("seen_at"), "title", "genre", "country")
        known = self.lookups.read(before=batch_id).select("release_id")
        new = new.dropDuplicates(["release_id"]).join(known, "release_id", "left_anti")
        self._publish_found(new.unionByName(self.pending(batch_id)), self.lyrics, self.lookups, batch_id)

    def retry(self) -> None:
        """Look up what is pending without waiting for new releases."""
        number = (self.retries.read().agg(F.max("batch_id")).first()[0] or 0) + 1
        self._publish_found(self.pending(), Topic("lyrics", folder=f"{self.lyrics.folder}/retries"), self.retries, number)

    def _publish_found(self, tried: DataFrame, topic: Topic, table: BatchTable, number: int) -> None:
        looked = lookup_lyrics(tried, self.catalog, at=self.now).persist()
        texts = self.catalog.select("track_id", clean_lyrics("lyrics").alias("clean"))
        stamp = F.date_format("seen_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("@timestamp")
        message = F.to_json(F.struct(F.col("genre").alias("Genere"), F.col("country").alias("Country"),
                                     F.col("title").alias("artists_songs"), F.col("clean").alias("Lyrics"), stamp),
                            {"ignoreNullFields": "false"})
        found = looked.where(F.col("status") == FOUND).join(texts, "track_id")
        topic.publish(found.select(F.col("release_id").cast("string").alias("key"), message.alias("value")), number)
        table.write(looked, number)
        looked.unpersist()

    def store_songs(self, batch: DataFrame, batch_id: int) -> None:
        songs = decode_lyrics_messages(batch).select(
            F.col("msg_id").alias("release_id"), F.col("event_at").alias("seen_at"), "title", "genre", "country", "lyrics")
        scored = with_sentiment(songs.dropDuplicates(["release_id"]), self.lexicon, key="release_id", text="lyrics")
        self.store.upsert(scored.withColumn("cluster", self.cluster), batch_id)

    def run(self, pages_stream: DataFrame) -> DataFrame:
        """Take all pages there are through the three streams and return the song store."""
        self.publish_releases(pages_stream)
        if folders(self.spark, self.releases.folder):
            run_batches(read_published(self.spark, self.releases), self.look_up, f"{self.state_dir}/lookup-checkpoint")
        return self.update_store()

    def update_store(self) -> DataFrame:
        """Store the songs published since the last time, and return the song store."""
        if folders(self.spark, self.lyrics.folder):
            run_batches(read_published(self.spark, self.lyrics), self.store_songs, f"{self.state_dir}/store-checkpoint")
        try:
            return self.store.current().select(*STORED)
        except ValueError:
            return self.spark.createDataFrame([], ", ".join(f"{name} {kind}" for name, kind in STORED.items()))
