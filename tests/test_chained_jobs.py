"""Listing spells, the way from pages to the store, and songs close in mood, against plain Python versions."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F
from moodflow.operators.lookup import lookup_lyrics
from moodflow.operators.similar import cell_widths, nearest_by_mood
from moodflow.plans import inputs, messages, songs, streams
from moodflow.sources.tables import read_table, read_table_stream
from moodflow.streaming.journey import ListingToStore


def spells_of(sightings, days):
    """Rows of (release_id, start, end, first page, sightings)."""
    found = []
    for release_id, seen in sightings.items():
        spell = None
        for fetched_at, page_id in sorted(seen):
            if spell and fetched_at - spell[2] <= dt.timedelta(days=days):
                spell[2], spell[4] = fetched_at, spell[4] + 1
            else:
                spell = [release_id, fetched_at, fetched_at, page_id, 1]
                found.append(spell)
    return sorted(map(tuple, found))


def expected_store(spark, folder, now):
    published = streams.listing_scrape_to_release_topic(spark, folder)
    lines = {r["track_id"]: r["lyrics"] for r in messages.clean_catalog_lyrics(spark, folder).collect()}
    scores = {r["track_id"]: (r["polarity"], r["subjectivity"]) for r in messages.catalog_sentiment_scores(spark, folder).collect()}
    looked = lookup_lyrics(published, inputs.catalog(spark, folder), at=F.lit(now).cast("timestamp")).where("status = 'found'")
    best = {}
    for r in looked.collect():
        key = r["first_fetched_at"], r["release_id"]
        if r["title"] not in best or key > best[r["title"]][0]:
            best[r["title"]] = key, r
    centres = [tuple(r) for r in read_table(spark, folder, "mood_centres").collect()]
    rows = []
    for title, (_, r) in best.items():
        p, s = scores[r["track_id"]]
        cluster = min(centres, key=lambda c: ((p - c[1]) ** 2 + (s - c[2]) ** 2, c[0]))[0]
        rows.append((title, r["release_id"], r["genre"], r["country"], lines[r["track_id"]], round(p, 9), round(s, 9), cluster))
    return sorted(rows, key=str)


def stored(df):
    return sorted([(*r[:5], round(r[5], 9), round(r[6], 9), r[7]) for r in map(tuple, df.collect())], key=str)


def test_pages_reach_the_store_and_misses_are_retried(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    early, late = "2023-06-01 00:00:00", "2024-07-01 00:00:00"
    want = expected_store(spark, folder, late)
    assert len(want) > 20
    job = ListingToStore(spark, inputs.catalog(spark, folder), inputs.lexicon(spark, folder), inputs.centres(spark, folder), scratch, early)
    first = stored(job.run(read_table_stream(spark, folder, "listing_pages")))
    assert first == expected_store(spark, folder, early) and len(first) < len(want)
    # Later the same job looks its pending releases up again; the pages bring nothing new.
    job = ListingToStore(spark, inputs.catalog(spark, folder), inputs.lexicon(spark, folder), inputs.centres(spark, folder), scratch, late)
    assert stored(job.run(read_table_stream(spark, folder, "listing_pages"))) == first
    job.retry()
    assert stored(job.update_store()) == want


def nearest(rows, n):
    found = []
    for title, artist, tags, x, y in rows:
        near = sorted((round(math.hypot(x - b[3], y - b[4]), 9), b[0]) for b in rows
                      if b[1] != artist and set(tags) & set(b[2]))
        found += [(title, rank, other, distance) for rank, (distance, other) in enumerate(near[:n], 1)]
    return sorted(found)


def test_songs_closest_in_mood(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    stored_songs = songs.with_title_keys(inputs.songs(spark, folder)).where("valid and polarity is not null")
    rows = [(r["title"], r["artist_key"], r["tags"], r["polarity"], r["subjectivity"]) for r in
            stored_songs.withColumn("tags", songs.split_tags("genre")).collect() if r["tags"]]
    assert sorted(tuple(r) for r in songs.similar_mood_songs(spark, folder).collect()) == nearest(rows, 5)


def test_many_songs_in_one_mood(spark):
    """Made-up songs: most have equal scores, many are by one artist, one has no tag."""
    rows = [(f"A{k % 7} - {k}", f"a{k % 7}" if k % 3 else "a0", ["x", "y"][k % 2:], 0.0, 0.0) for k in range(300)]
    rows += [(f"B - {k}", "b", ["y", "z"], k / 50 - 1, (k * 7 % 50) / 50) for k in range(100)]
    rows += [("C - none", "c", [], 0.0, 0.0), ("C - far", "c", ["z"], 1.0, 1.0)]
    df = spark.createDataFrame(rows, "title string, artist string, tags array<string>, polarity double, subjectivity double")
    assert sorted(tuple(r) for r in nearest_by_mood(df, 3).collect()) == nearest(rows, 3)


def test_few_songs_share_a_mood_cell(spark):
    """However many songs there are, each is compared with a few others; made-up scores, as close together as real ones."""
    for songs_in_all in (2_000, 200_000):
        places = spark.range(songs_in_all).selectExpr("'x' tag", "-0.3 + 0.5 * rand(1) x", "0.5 + 0.2 * rand(2) y")
        width = cell_widths(places)[0]
        assert places.selectExpr(f"floor(x / {width}) i", f"floor(y / {width}) j").distinct().count() > songs_in_all / 6
