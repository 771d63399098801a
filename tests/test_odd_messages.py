"""Messages and files that are almost right.  All of them are made up."""

import datetime as dt
import json

import pytest

from moodflow.operators.moods import nearest_centre
from moodflow.sources.archive import parse_archive
from moodflow.sources.topics import Topic, decode_release_messages
from moodflow.streaming.enrichment import Enrichment

TOPIC = "msg_id long, topic_partition int, msg_offset long, sent_at timestamp, value binary"


def messages(spark, *values):
    return spark.createDataFrame([(k, 0, k, dt.datetime(2024, 1, 1), v.encode()) for k, v in enumerate(values)], TOPIC)


@pytest.mark.parametrize("text", ['{"artists_songs":"A - B"}] junk', '{"artists_songs":"A - B"},{}] junk', "{}{}",
                                  '{"artists_songs":"A - B"},{"~end":"1"}] junk', '{"artists_songs":"A - B"}} junk', "", "[]"])
def test_text_around_an_object_makes_a_message_unreadable(spark, text):
    assert decode_release_messages(messages(spark, text)).first()["title"] is None


def test_a_repeated_key_does_not_stop_the_stream(spark, scratch):
    catalog = spark.createDataFrame([(1, "A", "B", "la la", dt.datetime(2023, 1, 1))],
                                    "track_id long, artist string, song string, lyrics string, added_at timestamp")
    topic = Topic("lyrics", folder=f"{scratch}/topic")
    text = '{"x":1,"artists_songs":"A - B","Lyrics":"old","x":[2],"Lyrics":"older"}'
    Enrichment(spark, catalog, topic, f"{scratch}/state").process(messages(spark, text), 0)
    assert [json.loads(r["value"]) for r in topic.read(spark).collect()] == [{"x": [2], "artists_songs": "A - B", "Lyrics": "la la"}]


def test_archive_values_are_strings_and_ids_can_be_long(spark):
    files = spark.createDataFrame([("data_1234567890123456789.json", '{"Genre":5,"Country":"X","Artists_songs":"A - B"}\n'),
                                   ("data_99999999999999999999.json", "{}"), ("data_3.json", "{}] junk")],
                                  "file_name string, body string")
    assert [tuple(r) for r in parse_archive(files).collect()] == [
        (1234567890123456789, None, "X", "A - B", None), (None, None, None, None, None)]


def test_nearest_of_many_centres(spark):
    centres = [(c, c / 1000 - 1, 0.5) for c in range(2000)]
    cluster, distance = nearest_centre(centres)
    df = spark.createDataFrame([(0.0, 0.5), (0.0004, 0.5), (None, 0.1)], "polarity double, subjectivity double")
    assert [tuple(r) for r in df.select(cluster, distance < 0.001).collect()] == [(1000, True), (1000, True), (None, None)]
