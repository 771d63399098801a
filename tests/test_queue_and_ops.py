"""Retry queue, eviction draw, global ranks, archive readers and near duplicates."""

import hashlib
import itertools
import json
import os

import pyarrow.parquet as pq
import pytest

from moodflow.functions.text import tokens
from moodflow.operators.neardup import near_duplicates
from moodflow.operators.queue import evict
from moodflow.operators.ranking import global_rank
from moodflow.plans import messages, streams
from moodflow.sources.archive import parse_archive, split_archive


@pytest.mark.parametrize("n,expected", [(9, []), (10, [1.0]), (20, [1.0, 0.0]),
                                        (50, [1.0, 0.75, 0.5, 0.25, 0.0])])
def test_eviction_probabilities(spark, n, expected):
    queue = spark.createDataFrame([(f"t{i:03d}", i + 1) for i in range(n)], "title string, position long")
    rows = sorted(evict(queue, seed=0, sweep_no=1).collect(), key=lambda r: r["idx"])
    assert [r["idx"] for r in rows] == list(range(n))
    assert [r["p"] for r in rows if r["p"] > 0 or r["idx"] < len(expected)] == pytest.approx(expected)
    for r in rows:
        u = int(hashlib.md5(f"0:1:{r['title']}".encode()).hexdigest()[:8], 16) / 2 ** 32
        assert r["evicted"] == (u < r["p"])


def test_global_rank_matches_sort(spark):
    rows = [(i % 7, f"k{(i * 37) % 101:03d}") for i in range(101)]
    df = spark.createDataFrame(rows, "a int, b string")
    got = global_rank(df, ["a", "b"], "r", partitions=5).collect()
    expect = {r: i + 1 for i, r in enumerate(sorted(rows))}
    assert {(r["a"], r["b"]): r["r"] for r in got} == expect


def test_queue_positions_and_sweep(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    queue = messages.enqueue_lookup_misses(spark, folder).collect()
    assert sorted(r["position"] for r in queue) == list(range(1, len(queue) + 1))
    order = sorted(queue, key=lambda r: (r["enqueued_at"], r["title"].encode()))
    assert [r["position"] for r in order] == list(range(1, len(queue) + 1))
    swept = messages.retry_pending_lookups(spark, folder).collect()
    assert len(swept) == len(queue)
    assert all(r["removed"] == (r["status"] == "found") for r in swept)
    assert all((r["track_id"] is not None) == r["removed"] for r in swept)


def test_archive_readers(spark):
    # Made-up archive files with odd bodies.
    files = spark.createDataFrame([
        ("data_1.json", '{"Genre": "Metal", "Country": null, "Artists_songs": "A - B (2023)", "Timestamp": "2023-01-02 03:04:05"}\n'),
        ("data_2.json", '{"Genre": "Caf\\u00e9", "Artists_songs": "C - D", "Timestamp": "2023-01-02T03:04:05Z", "x": 1}'),
        ("data_3.json", '{"Genre": "Metal", "Coun'),
        ("data_4.json", ""),
    ], "file_name string, body string")
    rows = {r["release_id"]: r for r in parse_archive(files).collect()}
    assert set(rows) == {1, 2}
    assert rows[1]["country"] is None and str(rows[1]["seen_at"]) == "2023-01-02 03:04:05"
    assert rows[2]["genre"] == "Café" and rows[2]["seen_at"] is None
    lines, bad = split_archive(files)
    assert {r["file_name"] for r in bad.collect()} == {"data_3.json", "data_4.json"}
    got = {r["file_name"]: r["line"] for r in lines.collect()}
    assert got["data_1.json"].startswith("custom format: {") and got["data_1.json"].endswith("}")
    assert "\\u00e9" in got["data_2.json"]


def test_encode_release_messages_round_trip(spark, data_root):
    folder = os.path.join(data_root, "odd")
    encoded = {r["release_id"]: json.loads(r["value"]) for r in streams.encode_release_messages(spark, folder).collect()}
    rows = streams.read_archive_releases(spark, folder).collect()
    assert len(encoded) == len(rows)
    for r in rows:
        assert encoded[r["release_id"]] == {"Genere": r["genre"], "Country": r["country"], "artists_songs": r["title"]}


def test_near_duplicates_against_exact(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    cleaned = messages.clean_catalog_lyrics(spark, folder)
    sets = {r["track_id"]: r["toks"] for r in cleaned.select("track_id", tokens("lyrics").alias("toks")).collect()}
    shingles = {k: {" ".join(t[i:i + 3]) for i in range(len(t) - 2)} for k, t in sets.items() if len(t) >= 3}
    exact = {}
    for a, b in itertools.combinations(sorted(shingles), 2):
        j = len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        if j >= 0.5:
            exact[(a, b)] = j
    got = {(r["track_a"], r["track_b"]): r["jaccard_est"] for r in messages.near_duplicate_lyrics(spark, folder).collect()}
    assert all(exact.get(k, 0) >= 0.6 for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.1 for k in got)
    assert all(k in got for k, j in exact.items() if j >= 0.9)


def test_near_duplicates_small(spark):
    # Made-up texts: two near copies, one unrelated text and one too short to shingle.
    base = "the cold rain falls on the quiet empty town tonight and we walk"
    df = spark.createDataFrame([(1, base), (2, base + " again"), (3, "bright sun over golden fields of wheat"),
                                (4, "too short")], "k long, t string")
    got = near_duplicates(df, "k", "t").collect()
    assert [(r["k_a"], r["k_b"]) for r in got] == [(1, 2)]
