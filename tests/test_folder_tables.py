"""Tables stored as folders of part files, day reports, quarantine and small queries with hand-made rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from moodflow.operators.sentiment import score_sentiment
from moodflow.plans import messages, songs, streams
from moodflow.schemas import TABLES
from moodflow.streaming.moods import MoodScoring

STREAMS = [streams.listing_pages_stream, streams.first_seen_releases, streams.listing_scrape_to_release_topic,
           streams.release_sightings_per_hour_stream, streams.release_to_lyrics_latency, streams.archive_to_line_file,
           streams.scored_batch_preview]


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    """The smallest tables, each saved as a folder of three part files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in TABLES:
        df = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        df.repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_streams_read_folders_like_files(spark, data_root, folders, job):
    one, many = job(spark, f"{data_root}/sf0.001"), job(spark, folders)
    stable = [c for c in one.columns if c != "processed_at"]
    rows = one.select(*stable).collect()
    assert rows and sorted(map(str, rows)) == sorted(map(str, many.select(*stable).collect()))


def topic(spark, folder, name, values):
    """Made-up messages: (sent_at, value as an object or text)."""
    rows = [(i, 0, i, at, bytearray((v if isinstance(v, str) else json.dumps(v)).encode())) for i, (at, v) in enumerate(values)]
    spark.createDataFrame(rows, TABLES["release_messages"]).write.parquet(f"{folder}/{name}.parquet")


def test_release_reports(spark, scratch):
    day = lambda d, h: dt.datetime(2024, 1, d, h)  # 1 January 2024 was a Monday
    topic(spark, scratch, "release_messages", [
        (day(1, 10), {"artists_songs": "A - B (2024)", "@timestamp": "2024-01-01T10:00:00.000Z"}),
        (day(2, 10), {"artists_songs": "A - B (2024)", "@timestamp": "2024-01-02T08:00:00.000Z"}),
        (day(2, 11), {"artists_songs": "no separator", "@timestamp": "2024-01-02T11:00:00.000Z"}),
        (day(2, 11), '{"artists_songs": "A - B"} and more'),
    ])
    late = {r["day"].day: (r["messages"], r["late"]) for r in messages.late_message_report(spark, scratch).collect()}
    assert late[1] == (1, 0) and late[2][1] == 1
    bad = {r["msg_id"]: r["reason"] for r in messages.quarantine_bad_messages(spark, scratch).collect()}
    assert bad == {2: "no_separator", 3: "not_json"}
    week = {(r["weekday"], r["hour"]): (r["messages"], r["releases"])
            for r in messages.release_activity_by_weekday(spark, scratch).collect()}
    assert len(week) == 168 and week[1, 10] == (1, 1) and week[2, 10] == (1, 0) and week[7, 0] == (0, 0)


def test_replayed_batches_and_a_later_message_leave_one_row_per_title(spark, scratch):
    # Made-up songs and words.
    lexicon = spark.createDataFrame([("sun", 0.8, 0.5, 1.0), ("rain", -0.6, 0.7, 1.0), ("stone", 0.1, 0.1, 1.0)],
                                    "word string, polarity double, subjectivity double, intensity double")

    def batch(rows):
        return spark.createDataFrame([(i, 0, i, dt.datetime(2024, 1, 1 + i), bytearray(json.dumps(
            {"artists_songs": title, "Lyrics": lyrics}).encode())) for i, title, lyrics in rows], TABLES["lyrics_messages"])

    job = MoodScoring(spark, lexicon, scratch, threshold=1)
    first = batch([(0, "A - One", "sun"), (1, "A - Two", "rain"), (2, "A - Three", "stone")])
    later = batch([(3, "A - One", "rain rain")])
    for rows, batch_id in ((first, 0), (first, 0), (later, 1), (later, 1)):
        job.process(rows, batch_id)
    assert {r["title"]: r["lyrics"] for r in job.result().collect()} == {
        "A - One": "rain rain", "A - Two": "rain", "A - Three": "stone"}
    assert job.result().count() == 3


def test_moves_sum_to_songs_less_one(spark, data_root):
    folder = f"{data_root}/sf0.001"
    moved = songs.mood_transitions_by_artist(spark, folder).groupBy("artist_key").agg(F.sum("moves").alias("n")).collect()
    sizes = {r["artist_key"]: r["songs"] for r in songs.artist_mood_summary(spark, folder).collect()}
    assert moved and all(r["n"] <= sizes[r["artist_key"]] - 1 for r in moved)


def test_sentiment_plan_does_not_depend_on_the_lexicon_size(spark):
    schema = "word string, polarity double, subjectivity double, intensity double"
    texts = spark.createDataFrame([(1, "very happy"), (2, None), (3, "")], "msg_id long, lyrics string")
    base = [("happy", 0.4, 0.5, 1.0), ("very", 0.0, 0.0, 1.5)]
    small = score_sentiment(texts, spark.createDataFrame(base, schema)).collect()
    large = score_sentiment(texts, spark.createDataFrame(base + [(f"w{i}", 0.1, 0.1, 1.0) for i in range(3000)], schema)).collect()
    assert sorted(small) == sorted(large)


def test_panels_do_not_shuffle_lyrics(spark, data_root):
    for panel in (songs.top_genres, songs.top_countries, songs.songs_over_time):
        plan = panel(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
        assert "lyrics#" not in plan.split("from_json")[0]
