"""Streams: several micro-batches and a restart give the same result as one batch over the table."""

import json
import os
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from moodflow.operators.moods import load_moods
from moodflow.sources.tables import read_table, read_table_stream
from moodflow.sources.topics import Topic, decode_lyrics_messages, decode_release_messages
from moodflow.streaming import moods as ms
from moodflow.streaming import topics as ts


def split_table(src_folder, name, order, parts, dest):
    """Write ``name`` as ``parts`` files ordered by ``order``, oldest file first."""
    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[(c, "ascending") for c in order]))
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        os.makedirs(os.path.join(dest, f"{name}.parquet"), exist_ok=True)
        path = os.path.join(dest, f"{name}.parquet", f"part-{i:03d}.parquet")
        paths.append((path, chunk))
    return paths


def drop_files(paths):
    for i, (path, chunk) in enumerate(paths):
        pq.write_table(chunk, path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))


def stream(spark, folder, name):
    return read_table_stream(spark, folder, name, max_files_per_trigger=1)


def test_hourly_sightings_equal_batch_counts(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.01")
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    files = split_table(src, "release_messages", ["sent_at", "msg_id"], 5, inbox)
    drop_files(files[:3])
    state, cp = os.path.join(scratch, "state"), os.path.join(scratch, "cp")
    ts.hourly_sightings(spark, stream(spark, inbox, "release_messages"), state, cp)
    drop_files(files[3:])
    job = ts.hourly_sightings(spark, stream(spark, inbox, "release_messages"), state, cp)
    rel = decode_release_messages(read_table(spark, src, "release_messages")).where(F.col("event_at").isNotNull())
    expect = (rel.groupBy(F.date_trunc("hour", "event_at").alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("sightings"), F.count_distinct("title").alias("titles")))
    assert sorted(map(tuple, job.result().collect())) == sorted(map(tuple, expect.collect()))
    assert job.updates.read().select("batch_id").distinct().count() == 5


def test_latency_equals_batch_join(spark, data_root, scratch):
    src = os.path.join(data_root, "odd")
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    drop_files(split_table(src, "release_messages", ["sent_at", "msg_id"], 2, inbox)
               + split_table(src, "lyrics_messages", ["sent_at", "msg_id"], 2, inbox))
    job = ts.title_latency(spark, stream(spark, inbox, "release_messages"), stream(spark, inbox, "lyrics_messages"),
                           os.path.join(scratch, "state"), os.path.join(scratch, "cp"))
    rel = decode_release_messages(read_table(spark, src, "release_messages")).where("event_at is not null")
    lyr = decode_lyrics_messages(read_table(spark, src, "lyrics_messages")).where("event_at is not null")
    a = rel.groupBy("title").agg(F.min("event_at").alias("first_release_at"))
    b = lyr.groupBy("title").agg(F.min("event_at").alias("first_lyrics_at"))
    expect = a.join(b, "title").withColumn(
        "latency_seconds", F.unix_seconds("first_lyrics_at") - F.unix_seconds("first_release_at"))
    assert sorted(map(tuple, job.result().collect())) == sorted(map(tuple, expect.collect()))


def _lyrics_file(path, rows, start_id):
    # Made-up lyrics messages for the warm-up test.
    values, ids, times = [], [], []
    for i, text in enumerate(rows):
        values.append(json.dumps({"Genere": "G", "Country": "C", "artists_songs": f"A - Song {start_id + i}",
                                  "Lyrics": text}).encode())
        ids.append(start_id + i)
        times.append(1_700_000_000_000_000 + (start_id + i) * 1_000_000)
    table = pa.table({"msg_id": pa.array(ids, pa.int64()), "topic_partition": pa.array([0] * len(ids), pa.int32()),
                      "msg_offset": pa.array(ids, pa.int64()),
                      "sent_at": pa.array(times, pa.timestamp("us", tz="UTC")),
                      "value": pa.array(values, pa.binary())})
    return path, table


@pytest.mark.parametrize("sizes,fit_batch,stored", [([10, 20], None, 0), ([10, 20, 1, 5], 2, 36), ([100], 0, 100)])
def test_warmup_gate_and_single_fit(spark, scratch, sizes, fit_batch, stored):
    lex = spark.createDataFrame([("happy", 0.9, 0.9, 1.0), ("sad", -0.7, 0.9, 1.0), ("cold", -0.3, 0.2, 1.0)],
                                "word string, polarity double, subjectivity double, intensity double")
    texts = ["happy", "sad", "cold", "happy cold", "sad sad cold", "nothing here"]
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    os.makedirs(os.path.join(inbox, "lyrics_messages.parquet"))
    files, next_id = [], 0
    for b, n in enumerate(sizes):
        files.append(_lyrics_file(os.path.join(inbox, "lyrics_messages.parquet", f"part-{b:03d}.parquet"),
                                  [texts[(next_id + i) % len(texts)] for i in range(n)], next_id))
        next_id += n
    state, cp = os.path.join(scratch, "state"), os.path.join(scratch, "cp")
    drop_files(files[:-1])
    if len(files) > 1:
        ms.mood_scoring(spark, stream(spark, inbox, "lyrics_messages"), lex, state, cp)
    drop_files(files)
    job = ms.mood_scoring(spark, stream(spark, inbox, "lyrics_messages"), lex, state, cp)
    centres, fitted_in = load_moods(job.model_dir)
    assert fitted_in == fit_batch
    result = job.result()
    assert result.count() == stored
    if stored:
        assert {r[0] for r in result.select("cluster").distinct().collect()} <= {0, 1, 2}
        assert [c[1] for c in centres] == sorted(c[1] for c in centres)


def test_enrichment_stream_sweeps_and_restart(spark, data_root, scratch):
    from moodflow.streaming import enrichment as enr
    src = os.path.join(data_root, "sf0.01")
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    files = split_table(src, "release_messages", ["sent_at", "msg_id"], 4, inbox)
    drop_files(files[:2])
    topic = Topic("lyrics", folder=os.path.join(scratch, "lyrics-topic"))
    state, cp = os.path.join(scratch, "state"), os.path.join(scratch, "cp")
    catalog = read_table(spark, src, "lyrics_catalog")
    enr.enrichment(spark, stream(spark, inbox, "release_messages"), catalog, topic, state, cp)
    drop_files(files[2:])
    job = enr.enrichment(spark, stream(spark, inbox, "release_messages"), catalog, topic, state, cp)
    summary = sorted(job.summary.read().collect(), key=lambda r: r["batch_id"])
    assert [r["batch_id"] for r in summary] == [0, 1, 2, 3]
    assert sum(r["messages"] for r in summary) == read_table(spark, src, "release_messages").count()
    assert any(r["swept"] for r in summary[1:])
    enqueued = job.enqueued.read()
    assert enqueued.count() == enqueued.select("title").distinct().count()
    left = job.left.read()
    assert left.count() == left.select("title").distinct().count()
    published = topic.read(spark)
    found = sum(r["found"] for r in summary)
    recovered = sum(r["recovered"] for r in summary)
    assert published.count() == found + recovered
    for r in published.limit(50).collect():
        assert "Lyrics" in json.loads(r["value"])
    last = summary[-1]
    assert last["queue_length"] == enqueued.count() - left.count()
