"""Streaming jobs run over the input tables as streams (drain what exists, then stop).

Each run gets fresh state and checkpoint folders under the session's
``spark.checkpoint.dir``; the jobs in ``moodflow.streaming`` take explicit
folders and resume from them after a stop.
"""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodflow.operators import dashboard
from moodflow.operators.moods import fit_moods, nearest_centre
from moodflow.operators.sentiment import score_sentiment
from moodflow.operators.store import STORED_COLUMNS
from moodflow.plans import inputs
from moodflow.session import run_folder
from moodflow.sources import archive
from moodflow.sources.tables import read_table, read_table_stream
from moodflow.sources.topics import Topic, decode_lyrics_messages
from moodflow.streaming import enrichment as enr
from moodflow.streaming import moods as ms
from moodflow.streaming import pages as ps
from moodflow.streaming import topics as ts
from moodflow.streaming.journey import ListingToStore
from moodflow.streaming.panels import PanelHistory
from moodflow.streaming.replay import replay_by_time
from moodflow.streaming.state import run_batches


def listing_pages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable listing pages with page numbers, followed as a stream into a Parquet folder."""
    run = run_folder(spark, "pages-stream")
    ps.follow_usable_pages(read_table_stream(spark, data_dir, "listing_pages"), f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def first_seen_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each release id once, at its first sighting on the stream of page fetches."""
    run = run_folder(spark, "first-seen")
    emitted = ps.first_seen(spark, read_table_stream(spark, data_dir, "listing_pages"),
                            f"{run}/emitted", f"{run}/checkpoint")
    return emitted.read().drop("batch_id")


def listing_scrape_to_release_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """One release message per release id, published at its first paired sighting."""
    run = run_folder(spark, "scrape")
    topic = Topic("releases", folder=f"{run}/release-topic")
    published = ps.scrape_to_topic(spark, read_table_stream(spark, data_dir, "listing_pages"), topic,
                                   f"{run}/published", f"{run}/checkpoint")
    return published.read().drop("batch_id")


def release_sightings_per_hour_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly sightings and distinct titles by event time, from the release topic as a stream."""
    run = run_folder(spark, "sightings")
    job = ts.hourly_sightings(spark, read_table_stream(spark, data_dir, "release_messages"),
                              f"{run}/state", f"{run}/checkpoint")
    return job.result()


def release_to_lyrics_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title, the time from its first release message to its first lyrics message."""
    run = run_folder(spark, "latency")
    job = ts.title_latency(spark, read_table_stream(spark, data_dir, "release_messages"),
                           read_table_stream(spark, data_dir, "lyrics_messages"),
                           f"{run}/state", f"{run}/checkpoint")
    return job.result()


def mood_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score lyrics messages, fit mood clusters once after warm-up, keep one row per title."""
    run = run_folder(spark, "mood-scoring")
    job = ms.mood_scoring(spark, read_table_stream(spark, data_dir, "lyrics_messages"),
                          inputs.lexicon(spark, data_dir), f"{run}/state", f"{run}/checkpoint")
    return job.result()


def lyrics_enrichment_stream(spark: SparkSession, data_dir: str, hours: int = 91 * 24) -> DataFrame:
    """Look releases up, publish found lyrics, queue misses and retry them; one summary row per batch.

    The topic is replayed in order of time, ``hours`` at once.  Misses are retried in every batch that ends a day or
    more after the last retry, so 24 hours retry them daily, in as many batches as the topic has days.
    """
    run = run_folder(spark, "enrichment")
    topic = Topic("lyrics", folder=f"{run}/lyrics-topic")
    job = enr.Enrichment(spark, inputs.catalog(spark, data_dir), topic, f"{run}/state")
    replay_by_time(read_table(spark, data_dir, "release_messages"), job.process, f"{run}/checkpoint", hours=hours)
    return job.summary.read()


def release_listing_spells(spark: SparkSession, data_dir: str, horizon_days: int = 7, hours: int = 91 * 24) -> DataFrame:
    """Every stretch of time in which a release stayed on the listing, without pauses longer than the horizon."""
    run = run_folder(spark, "spells")
    job = ps.ListingSpells(spark, run, horizon_days)
    batches = replay_by_time(read_table(spark, data_dir, "listing_pages"), job.process, f"{run}/checkpoint", "fetched_at", hours)
    return job.result(batches - 1)


def listing_to_mood_store(spark: SparkSession, data_dir: str, now: str = "2024-07-01 00:00:00") -> DataFrame:
    """The song store of all releases on the fetched listing pages whose lyrics can be found at ``now``."""
    job = ListingToStore(spark, inputs.catalog(spark, data_dir), inputs.lexicon(spark, data_dir), inputs.centres(spark, data_dir),
                         run_folder(spark, "listing-to-store"), now)
    return job.run(read_table_stream(spark, data_dir, "listing_pages"))


# ---- warm-up gate ------------------------------------------------------------------

def _gate(spark, data_dir, hours: int = 1, threshold: int = ms.THRESHOLD) -> DataFrame:
    msgs = inputs.lyrics(spark, data_dir)
    start = F.timestamp_seconds(F.floor(F.unix_seconds("sent_at") / (3600 * hours)) * (3600 * hours))
    per = (msgs.select(start.alias("batch_start"), F.col("title").isNotNull().alias("ok"))
           .groupBy("batch_start").agg(F.count_if("ok").alias("rows")))
    # One row per hour of the topic: a short table, so one ordered window is cheap.
    w = Window.orderBy("batch_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per.withColumn("running_rows", F.sum("rows").over(w))
    before = F.col("running_rows") - F.col("rows")
    phase = (F.when(F.col("running_rows") <= threshold, F.lit("warmup"))
             .when(before <= threshold, F.lit("fit")).otherwise(F.lit("score")))
    return running.withColumn("phase", phase)


def warmup_gate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly micro-batches of the lyrics topic marked warm-up, fit or score."""
    return _gate(spark, data_dir).select("batch_start", "rows", "running_rows", "phase")


def warmup_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows of the warm-up batches and the crossing batch, kept durably for the fit."""
    gate = _gate(spark, data_dir).where(F.col("phase").isin("warmup", "fit")).select("batch_start")
    msgs = inputs.lyrics(spark, data_dir).where(F.col("title").isNotNull())
    msgs = msgs.withColumn("batch_start", F.timestamp_seconds(F.floor(F.unix_seconds("sent_at") / 3600) * 3600))
    chosen = msgs.join(gate, "batch_start", "left_semi")
    scores = score_sentiment(chosen, inputs.lexicon(spark, data_dir), key="msg_id", text="lyrics",
                             carry=("batch_start",))
    path = run_folder(spark, "warmup-rows")
    scores.select("msg_id", "batch_start", "polarity", "subjectivity").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def warmup_threshold_study(spark: SparkSession, data_dir: str,
                           thresholds: tuple[int, ...] = (30, 100, 300, 1000, 3000, 10_000)) -> DataFrame:
    """How well mood clusters fitted on a warm-up of more and more rows serve all stored songs.

    A threshold that the topic never exceeds, or with too few distinct scores, gives no rows.
    """
    over = [F.min(F.when(F.col("running_rows") > t, F.col("batch_start"))) for t in thresholds]
    last_hours = dict(zip(thresholds, _gate(spark, data_dir).agg(*over).first()))
    run = run_folder(spark, "warmup-study")
    lexicon = inputs.lexicon(spark, data_dir)
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("sent_at") / 3600) * 3600)
    msgs = inputs.lyrics(spark, data_dir).where("title is not null").withColumn("batch_start", hour)
    needed = max((h for h in last_hours.values() if h), default=None)
    score_sentiment(msgs.where(F.col("batch_start") <= F.lit(needed)), lexicon, carry=("batch_start",)).where(
        "polarity is not null").write.parquet(f"{run}/training")
    inputs.songs(spark, data_dir).where("polarity is not null").select("polarity", "subjectivity").write.parquet(f"{run}/songs")
    training, songs = spark.read.parquet(f"{run}/training"), spark.read.parquet(f"{run}/songs")

    study = spark.createDataFrame([], "threshold long, cluster int, polarity double, subjectivity double, "
                                      "training_rows long, songs long, mean_sq_distance double")
    for threshold, last_hour in last_hours.items():
        rows = training.where(F.col("batch_start") <= F.lit(last_hour))
        _, centres = fit_moods(rows) if last_hour else (None, [])
        if not centres:
            continue
        cluster, distance = nearest_centre(centres)
        sizes = rows.groupBy(cluster.alias("cluster")).agg(F.count(F.lit(1)).alias("training_rows"))
        served = songs.groupBy(cluster.alias("cluster")).agg(F.count(F.lit(1)).alias("songs"))
        found = (spark.createDataFrame(centres, "cluster int, polarity double, subjectivity double")
                 .join(sizes, "cluster", "left").join(served, "cluster", "left"))
        study = study.union(found.select(
            F.lit(threshold).cast("long"), "cluster", "polarity", "subjectivity", F.coalesce("training_rows", F.lit(0)),
            F.coalesce("songs", F.lit(0)), songs.agg(F.avg(distance * distance)).scalar()))
    return study


def scored_batch_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` scored and labelled messages of every hour of the lyrics stream, also printed as it runs."""
    run = run_folder(spark, "preview")
    lexicon = inputs.lexicon(spark, data_dir)
    cluster, _ = nearest_centre(inputs.centres(spark, data_dir))
    in_order = Window.partitionBy("batch_start").orderBy("sent_at", "msg_id")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("sent_at") / 3600) * 3600)

    def first(rows: DataFrame) -> DataFrame:
        return rows.withColumn("position", F.row_number().over(in_order)).where(F.col("position") <= n)

    def process(batch: DataFrame, batch_id: int) -> None:
        messages = decode_lyrics_messages(batch).where(F.col("title").isNotNull()).withColumn("batch_start", hour)
        scored = score_sentiment(first(messages), lexicon, carry=("batch_start", "sent_at", "title"))
        scored.withColumn("cluster", cluster).write.mode("overwrite").parquet(f"{run}/rows/batch_id={batch_id}")
        shown = first(spark.read.parquet(f"{run}/rows/batch_id={batch_id}")).drop("position").orderBy("batch_start", "sent_at", "msg_id")
        for hour_start, rows in groupby(shown.toLocalIterator(), itemgetter("batch_start")):
            print(f"-- {hour_start:%Y-%m-%d %H:%M}", *rows, sep="\n")

    run_batches(read_table_stream(spark, data_dir, "lyrics_messages"), process, f"{run}/checkpoint")
    # An hour can arrive in several micro-batches, so the first rows are picked once more.
    return first(spark.read.parquet(f"{run}/rows")).select(
        "batch_start", "position", "msg_id", "title", "polarity", "subjectivity", "cluster")


# ---- archive -------------------------------------------------------------------------

def read_archive_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release rows of the archived files, read with the archive's own explicit schema."""
    return archive.parse_archive(read_table(spark, data_dir, "archive_files"))


def archive_to_line_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsable archived record as one templated text line; others set aside by name."""
    run = run_folder(spark, "archive-lines")

    def process(batch: DataFrame, batch_id: int) -> None:
        lines, bad = archive.split_archive(batch)
        lines = lines.persist()
        lines.select("line").write.mode("overwrite").text(f"{run}/lines/batch_id={batch_id}")
        lines.write.mode("overwrite").parquet(f"{run}/named-lines/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{run}/set-aside/batch_id={batch_id}")
        lines.unpersist()

    run_batches(read_table_stream(spark, data_dir, "archive_files"), process, f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/named-lines").select("file_name", "line")


def encode_release_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived records as live-topic release messages, published to a release topic."""
    rows = read_archive_releases(spark, data_dir)
    out = rows.select("release_id", archive.release_message().alias("value"))
    topic = Topic("releases", folder=run_folder(spark, "release-topic"))
    topic.publish(out.select(F.col("release_id").cast("string").alias("key"), "value"), batch_id=0)
    return topic.read(spark).select(F.col("key").cast("long").alias("release_id"), "value")


# ---- stores and the dashboard ------------------------------------------------------------

def union_song_stores(spark: SparkSession, data_dir: str, pattern: str = "artists_songs*") -> DataFrame:
    """All stored-song tables whose names match ``pattern`` as one table, missing columns null.

    The stored songs are written as one table per year of processing time,
    the older ones without the lyrics column, then read back through the
    name pattern.
    """
    run = run_folder(spark, "stores")
    songs = inputs.songs(spark, data_dir).withColumn("year", F.year("processed_at")).persist()
    years = [r[0] for r in songs.select("year").distinct().collect() if r[0] is not None]
    latest = max(years) if years else None
    for y in years:
        part = songs.where(F.col("year") == y).drop("year")
        if y != latest:
            part = part.drop("lyrics")
        part.write.mode("overwrite").parquet(f"{run}/artists_songs_{y}")
    songs.unpersist()
    return read_store_tables(spark, run, pattern)


def read_store_tables(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Union of the tables under ``root`` whose folder names match ``pattern``.

    One glob scan with schema merging: a column missing from some tables
    reads as null there.
    """
    out = spark.read.option("mergeSchema", "true").parquet(f"{root}/{pattern}")
    return out.select(*[c for c in STORED_COLUMNS if c in out.columns])


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five dashboard panels over the stored songs, written side by side as JSON rows."""
    run = run_folder(spark, "dashboard")
    songs = inputs.songs(spark, data_dir)
    songs.write.mode("overwrite").parquet(f"{run}/songs")
    stored = spark.read.parquet(f"{run}/songs")
    panels = {
        "record_count": dashboard.record_count(stored),
        "top_genres": dashboard.top_terms(stored, "genre", 10),
        "top_countries": dashboard.top_terms(stored, "country", 10),
        "songs_over_time": dashboard.date_histogram(stored, "processed_at"),
        "mood_scatter": dashboard.scatter_points(stored, 1000),
    }
    out = None
    for name, df in panels.items():
        rows = df.select(F.lit(name).alias("panel"), F.to_json(F.struct(*df.columns)).alias("row"))
        out = rows if out is None else out.unionByName(rows)
    out.write.mode("overwrite").parquet(f"{run}/panels")
    return spark.read.parquet(f"{run}/panels")


def dashboard_panel_history(spark: SparkSession, data_dir: str, hours: int = 91 * 24) -> DataFrame:
    """The count, genre, country and time panels at the end of every day, kept up while lyrics messages arrive."""
    run = run_folder(spark, "panel-history")
    job = PanelHistory(spark, f"{run}/state")
    replay_by_time(read_table(spark, data_dir, "lyrics_messages"), job.process, f"{run}/checkpoint", hours=hours)
    return job.history()
