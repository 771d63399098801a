"""Streams: a micro-batch that runs again leaves the same rows, and newer messages replace stored songs."""

import datetime as dt
import glob
import json
import os

import pytest

from moodflow.sources.tables import read_table
from moodflow.sources.topics import Topic
from moodflow.streaming import enrichment as enr
from moodflow.streaming import moods as ms
from moodflow.streaming import topics as ts
from tests.test_streams import drop_files, split_table, stream


def sightings(spark, src, inbox, state, cp):
    return [ts.hourly_sightings(spark, stream(spark, inbox, "release_messages"), state, cp).result()]


def latency(spark, src, inbox, state, cp):
    return [ts.title_latency(spark, stream(spark, inbox, "release_messages"), stream(spark, inbox, "lyrics_messages"),
                             state, cp).result()]


def enrichment(spark, src, inbox, state, cp):
    topic = Topic("lyrics", folder=f"{state}-topic")
    job = enr.enrichment(spark, stream(spark, inbox, "release_messages"), read_table(spark, src, "lyrics_catalog"),
                         topic, state, cp)
    return [job.summary.read(), job.enqueued.read(), job.left.read(), topic.read(spark)]


def moods(spark, src, inbox, state, cp):
    return [ms.mood_scoring(spark, stream(spark, inbox, "lyrics_messages"), read_table(spark, src, "sentiment_lexicon"),
                            state, cp).result()]


@pytest.mark.parametrize("job", [ sightings, latency, enrichment, moods])
def test_a_repeated_batch_leaves_the_same_rows(spark, data_root, scratch, job):
    src, inbox = os.path.join(data_root, "odd"), os.path.join(scratch, "inbox")
    for name, order in [("listing_pages", "fetched_at"), ("release_messages", "sent_at"), ("lyrics_messages", "sent_at")]:
        drop_files(split_table(src, name, [order], 2, inbox))
    state, cp = os.path.join(scratch, "state"), os.path.join(scratch, "cp")

    def rows():
        return [sorted(map(repr, df.collect())) for df in job(spark, src, inbox, state, cp)]

    before = rows()
    assert any(before)
    # Without its commit, the last batch counts as interrupted and runs again under the same number.
    commits = glob.glob(f"{cp}/**/commits/1", recursive=True)
    assert commits
    for path in commits:
        os.remove(path)
        os.remove(path.replace("commits/1", "commits/.1.crc"))
    assert rows() == before
    assert all(map(os.path.exists, commits))


def test_newer_messages_replace_stored_songs(spark, scratch):
    # Made-up lyrics messages: (id, second of arrival, title, lyrics).
    def batch(*messages):
        rows = [(k, 0, k, dt.datetime(2024, 1, 1, 0, 0, second),
                 bytearray(json.dumps({"artists_songs": title, "Lyrics": text}).encode()))
                for k, second, title, text in messages]
        return spark.createDataFrame(rows, "msg_id long, topic_partition int, msg_offset long, sent_at timestamp, value binary")

    lexicon = spark.createDataFrame([("happy", 0.9, 0.9, 1.0), ("sad", -0.7, 0.8, 1.0), ("cold", -0.3, 0.2, 1.0)],
                                    "word string, polarity double, subjectivity double, intensity double")
    job = ms.MoodScoring(spark, lexicon, os.path.join(scratch, "state"), threshold=2)
    job.process(batch((1, 10, "A - One", "happy"), (2, 20, "A - Two", "sad"), (3, 30, "A - Three", "cold")), 0)
    job.process(batch((4, 40, "A - One", "sad"), (5, 5, "A - Two", "happy")), 1)  # a newer and an older message
    got = {r["title"]: (r["lyrics"], r["polarity"], r["batch_id"]) for r in job.result().collect()}
    assert got == {"A - One": ("sad", -0.7, 1), "A - Two": ("sad", -0.7, 0), "A - Three": ("cold", -0.3, 0)}
