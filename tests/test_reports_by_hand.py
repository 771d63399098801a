"""Reports that SQL cannot state simply, against plain Python over the same inputs."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodflow.functions.text import split_tags, tokens
from moodflow.operators.misspelled import closest_tracks
from moodflow.operators.polls import poll_gaps
from moodflow.plans import inputs, messages, songs, streams
from moodflow.sources.topics import decode_release_messages


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_word_frequencies_remember_words_only(spark, data_root):
    """Words are not grouped by song as well, so memory does not grow with the songs."""
    found = songs.lyrics_word_frequencies(spark, f"{data_root}/sf0.001")
    groups = [line.split("]")[0] for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [" in line]
    assert any("word#" in keys for keys in groups)
    assert not any("word#" in keys and "title#" in keys for keys in groups)


def test_closest_tracks_sends_no_listed_names_to_every_task(spark):
    """Names are listed in many ways, so neither side of the join on them may be held whole in memory."""
    made_up = [(k, "ab", f"song {k}", dt.datetime(2024, 1, 1)) for k in range(20)]
    tracks = spark.createDataFrame(made_up, "track_id long, artist_key string, song_key string, added_at timestamp")
    titles = spark.createDataFrame([("miss", "abc", "song 7")], "title string, artist_key string, song_key string")
    found = closest_tracks(titles, tracks)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=merge" in plan
    assert [tuple(r) for r in found.collect()] == [("miss", 7, 1)]


def test_closest_tracks(spark):
    # Made-up names: an exact hit, a no-break space, edits in both keys, one edit too many, an empty song.
    titles = [("hit", "ab", "cd"), ("space", "red sun", "day"), ("both", "abcx", "defgx"), ("far", "zzzz", "yyyy"),
              ("empty", "ab", ""), ("swap", "night", "river")]
    tracks = [(1, "ab", "cd"), (2, "red sun", "day"), (3, "abc", "defg"), (4, "abc", "defg"), (5, "zz", "yyy"),
              (6, "ab", "c"), (7, "nihgt", "river"), (8, "night", "rivers")]
    got = closest_tracks(spark.createDataFrame(titles, "title string, artist_key string, song_key string"),
                         spark.createDataFrame([(i, a, s, dt.datetime(2024, 1, 20 - i)) for i, a, s in tracks],
                                               "track_id long, artist_key string, song_key string, added_at timestamp"))
    want = []
    for title, artist, song in titles:
        best = min((edits(artist, a) + edits(song, s), -i, i) for i, a, s in tracks)
        if 0 < best[0] <= 2:
            want.append((title, best[2], best[0]))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_closest_lyrics_are_misses_only(spark, data_root):
    found = messages.closest_lyrics_for_misses(spark, f"{data_root}/sf0.01").collect()
    assert found and all(1 <= r["distance"] <= 2 for r in found)
    assert len({r["title"] for r in found}) == len(found)


def test_poll_gaps(spark):
    at = lambda day, hour, minute=0: dt.datetime(2024, 1, day, hour, minute)
    polls = [(1, at(1, 8), [1, 2]), (2, at(1, 9), [2, 3]), (3, at(1, 12), [7]), (4, at(5, 0), [7, 8]), (5, at(9, 1), [9]),
             (6, at(9, 1), [10])]
    backfill = [(at(1, 8, 59),), (at(1, 9),), (at(1, 10, 30),), (at(1, 10, 30),), (at(1, 12),), (at(9, 1),), (at(9, 2),)]
    got = poll_gaps(spark.createDataFrame(polls, "page_id long, fetched_at timestamp, ids array<long>"),
                    spark.createDataFrame(backfill, "fetched_at timestamp")).collect()
    assert sorted(map(tuple, got)) == [(3, 2, at(1, 9), at(1, 12), 4), (5, 4, at(5, 0), at(9, 1), 1), (6, 5, at(9, 1), at(9, 1), 1)]


def test_genre_signature_words(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = inputs.song_rows(spark, folder, ["genre", "lyrics"]).where("lyrics is not null").select(
        split_tags("genre"), tokens("lyrics")).collect()
    held, by_tag, by_word = defaultdict(Counter), Counter(), Counter()
    for tags, words in rows:
        by_word.update(set(words))
        for tag in tags or []:
            by_tag[tag] += 1
            held[tag].update(set(words))
    want = {}
    for tag, words in held.items():
        others = len(rows) - by_tag[tag]
        ranked = sorted((-round(n / by_tag[tag] - ((by_word[w] - n) / others if others else 0), 9), w, n)
                        for w, n in words.items())
        want |= {(tag, i): (w, n, pytest.approx(-e, abs=2e-9)) for i, (e, w, n) in enumerate(ranked[:20], 1)}
    got = {(r["tag"], r["rank"]): (r["word"], r["songs"], r["excess"]) for r in songs.genre_signature_words(spark, folder).collect()}
    assert got and got == want


def test_warmup_threshold_study(spark, data_root):
    folder = f"{data_root}/sf0.001"
    study = streams.warmup_threshold_study(spark, folder, (30, 10**9)).orderBy("cluster").collect()
    points = np.array(inputs.songs(spark, folder).where("polarity is not null").select("polarity", "subjectivity").collect())
    centres = np.array([(r["polarity"], r["subjectivity"]) for r in study])
    distances = ((points[:, None] - centres) ** 2).sum(-1)
    training = streams.warmup_training_rows(spark, folder).where(F.col("polarity").isNotNull()).count()
    assert [(r["threshold"], r["cluster"]) for r in study] == [(30, 0), (30, 1), (30, 2)]
    assert sum(r["training_rows"] for r in study) == training
    assert [r["songs"] for r in study] == np.bincount(distances.argmin(1), minlength=3).tolist()
    assert all(r["mean_sq_distance"] == pytest.approx(distances.min(1).mean()) for r in study)
    assert streams.warmup_threshold_study(spark, folder, (10**9,)).count() == 0
