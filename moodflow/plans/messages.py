"""Jobs over the release topic and the lyrics catalog: decoding, validation,
title parsing, lookups, the retry queue and topic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.functions.text import clean_lyrics, lookup_key, split_tags, title_parts, title_parts_compat
from moodflow.operators import lookup as lk
from moodflow.operators import queue as q
from moodflow.operators.misspelled import closest_tracks
from moodflow.operators.neardup import near_duplicates
from moodflow.operators.quarantine import REASONS, split_messages, with_reason
from moodflow.operators.sentiment import score_sentiment
from moodflow.operators.store import latest_per_key
from moodflow.plans import inputs
from moodflow.session import run_folder
from moodflow.sources import topics
from moodflow.sources.tables import read_table
from moodflow.sources.topics import Topic
from moodflow.streaming import queue_replay as qr
from moodflow.streaming.enrichment import with_lyrics_key
from moodflow.streaming.state import BatchTable

FAR_FUTURE = "9999-12-31 23:59:59"
DEFAULT_SWEEP_TIME = "2024-07-01 00:00:00"


# ---- decoding and validation -------------------------------------------------

def decode_release_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every release message as typed columns with its event time."""
    return inputs.releases(spark, data_dir)


def decode_lyrics_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lyrics message as typed columns, lyrics text included."""
    return inputs.lyrics(spark, data_dir)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write release messages that cannot be looked up to their own table, with a reason.

    The other messages are passed on unchanged, to a table beside it.
    """
    good, bad = split_messages(read_table(spark, data_dir, "release_messages"))
    folder = run_folder(spark, "quarantine")
    good.write.parquet(f"{folder}/passed")
    bad.write.parquet(f"{folder}/quarantined")
    return spark.read.parquet(f"{folder}/quarantined")


def message_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts per topic partition: messages, valid ones and each quarantine reason."""
    tagged = with_reason(read_table(spark, data_dir, "release_messages"))
    return (tagged.groupBy(F.to_date("sent_at").alias("day"), "topic_partition")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("reason").isNull()).alias("valid"),
                 *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS]))


# ---- titles, cleaning and lookups ---------------------------------------------

def _distinct_titles(spark, data_dir) -> DataFrame:
    return inputs.releases(spark, data_dir).where(F.col("title").isNotNull()).select("title").distinct()


def parse_release_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist, song, kind and year of every distinct release title."""
    p = title_parts("title")
    return _distinct_titles(spark, data_dir).select(
        "title", p["artist"].alias("artist"), p["song"].alias("song"), p["kind"].alias("kind"),
        p["year"].alias("year"), p["valid"].alias("valid"))


def parse_release_titles_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist and song of every distinct title the way the original lookup derived them."""
    p = title_parts_compat("title")
    return _distinct_titles(spark, data_dir).select("title", p["artist"].alias("artist"),
                                                     p["song"].alias("song"))


def clean_catalog_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lyrics of every catalog track that has lyrics."""
    cat = inputs.catalog(spark, data_dir).where(F.col("lyrics").isNotNull())
    return cat.select("track_id", clean_lyrics("lyrics").alias("lyrics"))


def clean_catalog_lyrics_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lyrics with the original header handling (cut at the first 'Lyrics')."""
    cat = inputs.catalog(spark, data_dir).where(F.col("lyrics").isNotNull())
    return cat.select("track_id", clean_lyrics("lyrics", compat=True).alias("lyrics"))


def catalog_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity and subjectivity of every catalog track's cleaned lyrics."""
    cleaned = clean_catalog_lyrics(spark, data_dir)
    return score_sentiment(cleaned, inputs.lexicon(spark, data_dir), key="track_id", text="lyrics")


def near_duplicate_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog tracks whose cleaned lyrics are near copies (MinHash candidates, exact Jaccard)."""
    cleaned = clean_catalog_lyrics(spark, data_dir)
    pairs = near_duplicates(cleaned, "track_id", "lyrics", threshold=0.6)
    return pairs.select(F.col("track_id_a").alias("track_a"), F.col("track_id_b").alias("track_b"), "jaccard_est")


def _looked_up(spark, data_dir) -> DataFrame:
    return lk.lookup_lyrics(inputs.releases(spark, data_dir), inputs.catalog(spark, data_dir))


def lookup_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of looking each release message up in the catalog as of its arrival."""
    return _looked_up(spark, data_dir).select("msg_id", "title", "status", "track_id")


def lookup_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and distinct titles per lookup outcome."""
    return (_looked_up(spark, data_dir).groupBy("status")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("title").alias("titles")))


def catalog_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup keys held by several catalog rows, with the row a lookup would use."""
    keys = lk.catalog_keys(inputs.catalog(spark, data_dir))
    return keys.where(F.col("tracks") >= 2).select(
        "artist_key", "song_key", "tracks", "with_lyrics", F.col("used_track_id").alias("kept_track_id"))


def title_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup keys reached by several differently written titles."""
    titles = lk.with_title_keys(_distinct_titles(spark, data_dir)).where("valid")
    return (titles.groupBy("artist_key", "song_key")
            .agg(F.count(F.lit(1)).alias("variants"), F.array_sort(F.collect_list("title")).alias("titles"))
            .where(F.col("variants") >= 2))


def attach_lyrics_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Found release messages with cleaned lyrics added, published to the lyrics topic."""
    raw = read_table(spark, data_dir, "release_messages")
    found = lk.lookup_lyrics(topics.decode_release_messages(raw, keep=("value",)), inputs.catalog(spark, data_dir)) \
        .where(F.col("status") == lk.FOUND)
    out = with_lyrics_key(found, clean_catalog_lyrics(spark, data_dir).withColumnRenamed("lyrics", "clean"))
    topic = Topic("lyrics", folder=run_folder(spark, "lyrics-topic"))
    topic.publish(out.select(F.col("msg_id").cast("string").alias("key"), "value"), batch_id=0)
    return topic.read(spark).select(F.col("key").cast("long").alias("msg_id"), "value")


# ---- the retry queue -----------------------------------------------------------

def _queue(spark, data_dir) -> DataFrame:
    return q.enqueue_misses(_looked_up(spark, data_dir))


def enqueue_lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pending retry queue: each missed title once, in arrival order, stored as a table."""
    path = run_folder(spark, "pending")
    _queue(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("title", "genre", "country", "enqueued_at", "misses", "position")


def _swept(spark, data_dir, now: str = DEFAULT_SWEEP_TIME) -> DataFrame:
    return q.sweep(_queue(spark, data_dir), inputs.catalog(spark, data_dir),
                   F.lit(now).cast("timestamp"))


def retry_pending_lookups(spark: SparkSession, data_dir: str, now: str = DEFAULT_SWEEP_TIME) -> DataFrame:
    """One sweep of the queue at ``now``: found entries are published and leave the queue."""
    swept = _swept(spark, data_dir, now).checkpoint(eager=True)
    folder = run_folder(spark, "sweep")
    found = swept.where("removed").join(
        clean_catalog_lyrics(spark, data_dir).withColumnRenamed("lyrics", "clean"), "track_id")
    message = F.to_json(F.struct(F.col("genre").alias("Genere"), F.col("country").alias("Country"),
                                 F.col("title").alias("artists_songs"), F.col("clean").alias("Lyrics")),
                        {"ignoreNullFields": "false"})
    Topic("lyrics", folder=f"{folder}/lyrics-topic").publish(
        found.select(F.col("title").alias("key"), message.alias("value")), batch_id=0)
    swept.where(~F.col("removed")).select("title", "genre", "country", "enqueued_at", "misses", "position") \
        .write.mode("overwrite").parquet(f"{folder}/pending")
    spark.createDataFrame([(now,)], "swept_at string").withColumn("swept_at", F.col("swept_at").cast("timestamp")) \
        .write.mode("overwrite").parquet(f"{folder}/last_sweep")
    return swept.select("title", "position", "status", "track_id", "removed")


def evict_pending_entries(spark: SparkSession, data_dir: str, seed: int = 0, sweep: int = 1) -> DataFrame:
    """After a sweep, the repeatable random eviction of old entries."""
    remaining = _swept(spark, data_dir).where(~F.col("removed")).select("title", "position")
    decided = q.evict(remaining, seed, sweep).checkpoint(eager=True)
    decided.where(~F.col("evicted")).select("title", "position") \
        .write.mode("overwrite").parquet(run_folder(spark, "pending-after-eviction"))
    return decided.select("title", "idx", "p", "evicted")


def retry_queue_replay_weekly(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """The retry queue over the whole history with one sweep a week; recovered titles are published with their lyrics."""
    folder = run_folder(spark, "queue-replay")
    looked = _looked_up(spark, data_dir)
    qr.weekly_misses(looked, inputs.catalog(spark, data_dir)).write.partitionBy("week").parquet(f"{folder}/misses")
    misses = spark.read.parquet(f"{folder}/misses")
    week = qr.iso_week("sent_at")
    first, last = inputs.releases(spark, data_dir).agg(F.min(week), F.max(week)).first()
    if first is None:
        first, last = 0, -1
    snapshots = BatchTable(spark, f"{folder}/queue", qr.ENTRIES, fanout=None)
    entries = qr.replay_queue(misses, snapshots, first, last, seed)
    texts = clean_catalog_lyrics(spark, data_dir).withColumnRenamed("lyrics", "clean")
    message = F.to_json(F.struct(F.col("title").alias("artists_songs"), F.col("clean").alias("Lyrics")))
    Topic("lyrics", folder=f"{folder}/lyrics-topic").publish(
        entries.where(F.col("outcome") == qr.RECOVERED).join(texts, "track_id").select(F.col("title").alias("key"), message.alias("value")),
        batch_id=0)
    return qr.weekly_report(entries, first, last)


# ---- topic reports ---------------------------------------------------------------

def duplicate_sighting_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title sent more than once: how often, first and last time, partitions."""
    rel = inputs.releases(spark, data_dir).where(F.col("title").isNotNull())
    return (rel.groupBy("title")
            .agg(F.count(F.lit(1)).alias("sightings"), F.min("sent_at").alias("first_sent_at"),
                 F.max("sent_at").alias("last_sent_at"),
                 F.count_distinct("topic_partition").alias("partitions"))
            .where(F.col("sightings") >= 2))


def late_message_report(spark: SparkSession, data_dir: str, late_after: int = 3600) -> DataFrame:
    """Per day: messages with an event time, and how many of them came more than an hour late."""
    rel = inputs.releases(spark, data_dir).where(F.col("event_at").isNotNull())
    lag = F.unix_seconds("sent_at") - F.unix_seconds("event_at")
    return (rel.select(F.to_date("sent_at").alias("day"), lag.alias("lag"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("lag") > late_after).alias("late"),
                 F.max("lag").alias("max_lag_seconds")))


def _tagged(spark, data_dir) -> DataFrame:
    return inputs.releases(spark, data_dir).select("*", F.explode(split_tags("genre")).alias("tag"))


def genre_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and distinct titles per single genre tag."""
    return (_tagged(spark, data_dir).groupBy("tag")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("title").alias("titles")))


def genre_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two genre tags are given to the same release."""
    rel = (inputs.releases(spark, data_dir).where(F.col("title").isNotNull() & F.col("genre").isNotNull())
           .select("title", "genre").distinct())
    tags = split_tags("genre")
    pairs = F.flatten(F.transform(tags, lambda a: F.transform(
        F.filter(tags, lambda b: a < b), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))
    return (rel.select(F.explode(pairs).alias("p")).groupBy("p.tag_a", "p.tag_b")
            .agg(F.count(F.lit(1)).alias("releases")))


def country_genre_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct releases per (country, genre tag)."""
    rel = (inputs.releases(spark, data_dir)
           .where(F.col("title").isNotNull() & F.col("genre").isNotNull() & F.col("country").isNotNull())
           .select("title", "genre", "country").distinct())
    cells = (rel.select("title", F.explode(split_tags("country")).alias("country"), "genre")
             .select("title", "country", F.explode(split_tags("genre")).alias("tag")))
    return (cells.groupBy("country", "tag").agg(F.count_distinct("title").alias("releases")))


def artist_release_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist: distinct releases, messages and the span of event times."""
    rel = lk.with_title_keys(inputs.releases(spark, data_dir)).where("valid")
    return rel.groupBy("artist_key").agg(
        F.count_distinct("song_key").alias("releases"), F.count(F.lit(1)).alias("messages"),
        F.min("event_at").alias("first_event_at"), F.max("event_at").alias("last_event_at"))


def release_kind_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """New releases per month of first sighting, by kind (single, EP, ... or 'none')."""
    rel = inputs.releases(spark, data_dir).where(F.col("title").isNotNull())
    first = rel.groupBy("title").agg(F.min("sent_at").alias("first_at"))
    p = title_parts("title")
    return (first.where(p["valid"])
            .select(F.trunc("first_at", "month").alias("month"),
                    F.coalesce(p["kind"], F.lit("none")).alias("kind"), "title")
            .groupBy("month", "kind").agg(F.count(F.lit(1)).alias("releases")))


def catalog_coverage_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of distinct releases per genre tag whose lyrics the catalog holds by the end."""
    rel = inputs.releases(spark, data_dir).where(F.col("title").isNotNull())
    latest = latest_per_key(rel, "title", ["sent_at", "msg_id"], ["genre"])
    titles = lk.with_title_keys(latest).where(F.col("valid") & F.col("genre").isNotNull())
    looked = lk.lookup_lyrics(titles.drop("valid", "artist_key", "song_key"), inputs.catalog(spark, data_dir),
                              at=F.lit(FAR_FUTURE).cast("timestamp"))
    tagged = looked.select("title", (F.col("status") == lk.FOUND).alias("covered"),
                           F.explode(split_tags("genre")).alias("tag"))
    return (tagged.groupBy("tag")
            .agg(F.count(F.lit(1)).alias("releases"), F.count_if("covered").alias("covered"))
            .withColumn("coverage", (F.col("covered") / F.col("releases")).cast("double")))


def approx_distinct_titles_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct titles per day (about 1% relative error)."""
    rel = inputs.releases(spark, data_dir).where(F.col("title").isNotNull())
    return (rel.groupBy(F.to_date("sent_at").alias("day"))
            .agg(F.approx_count_distinct("title", 0.01).alias("titles_est")))


def approx_top_genre_tags(spark: SparkSession, data_dir: str, share: float = 0.0075) -> DataFrame:
    """Genre tags holding at least ``share`` of all tag occurrences, with their counts.

    The counts are a distributed partial aggregation, so no task holds more
    than its own slice of tags; the total is one scalar subquery.
    """
    counts = _tagged(spark, data_dir).groupBy("tag").agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.agg(F.sum("est_count")).scalar()
    return counts.where(F.col("est_count") >= F.lit(share) * total)


def release_activity_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and new releases per UTC weekday (1 is Monday) and hour, all 168 hours of a week present."""
    rel = inputs.releases(spark, data_dir)
    hour_of = lambda at: [(F.weekday(at) + 1).alias("weekday"), F.hour(at).alias("hour")]
    messages = rel.groupBy(*hour_of("sent_at")).agg(F.count(F.lit(1)).alias("messages"))
    first = rel.where(F.col("title").isNotNull()).groupBy("title").agg(F.min("sent_at").alias("first"))
    releases = first.groupBy(*hour_of("first")).agg(F.count(F.lit(1)).alias("releases"))
    week = spark.range(168).select((F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday"),
                                   (F.col("id") % 24).cast("int").alias("hour"))
    return (week.join(messages, ["weekday", "hour"], "left").join(releases, ["weekday", "hour"], "left")
            .na.fill(0, ["messages", "releases"]))


def closest_lyrics_for_misses(spark: SparkSession, data_dir: str, max_distance: int = 2) -> DataFrame:
    """For titles that the catalog lacks, the track with lyrics whose artist and song are spelled almost the same."""
    titles = lk.with_title_keys(_distinct_titles(spark, data_dir)).where("valid").select("title", "artist_key", "song_key")
    tracks = inputs.catalog(spark, data_dir).where("lyrics is not null").select(
        lookup_key("artist").alias("artist_key"), lookup_key("song").alias("song_key"), "added_at", "track_id")
    return closest_tracks(titles, tracks, max_distance)
