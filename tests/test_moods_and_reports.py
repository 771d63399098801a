"""Mood clusters, approximate reports, gates, stores and plan shape."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from moodflow.operators import dashboard
from moodflow.operators.moods import assign_moods, fit_moods
from moodflow.plans import inputs, messages, songs, streams


def test_fit_mood_clusters_laws(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    fitted = sorted(songs.fit_mood_clusters(spark, folder).collect())
    pts = np.array([(r["polarity"], r["subjectivity"]) for r in inputs.songs(spark, folder)
                    .where("polarity is not null").collect()])
    centres = np.array([(r["polarity"], r["subjectivity"]) for r in fitted])
    assert [r["cluster"] for r in fitted] == [0, 1, 2]
    assert list(centres[:, 0]) == sorted(centres[:, 0])
    d2 = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    nearest = d2.argmin(1)
    assert [r["songs"] for r in fitted] == [int((nearest == i).sum()) for i in range(3)]
    assert sum(r["songs"] for r in fitted) == len(pts)
    for i in range(3):
        assert np.allclose(pts[nearest == i].mean(0), centres[i], atol=1e-3)
    cost = d2.min(1).sum()
    vec = VectorAssembler(inputCols=["polarity", "subjectivity"], outputCol="features").transform(
        spark.createDataFrame([tuple(map(float, p)) for p in pts], "polarity double, subjectivity double"))
    best = min(KMeans(k=3, seed=s).fit(vec).summary.trainingCost for s in range(1, 11))
    assert cost <= 1.05 * best + 1e-12


def test_kmeans_recovers_blobs_and_needs_distinct_points(spark):
    rng = np.random.default_rng(0)
    blobs = np.concatenate([rng.normal(c, 0.01, size=(30, 2)) for c in [(-0.8, 0.2), (0.0, 0.5), (0.7, 0.9)]])
    df = spark.createDataFrame([tuple(map(float, p)) for p in blobs], "polarity double, subjectivity double")
    model, centres = fit_moods(df)
    assert np.allclose([c[1:] for c in centres], [(-0.8, 0.2), (0.0, 0.5), (0.7, 0.9)], atol=0.02)
    same = spark.createDataFrame([(0.1, 0.1)] * 40 + [(0.2, 0.2)] * 5, "polarity double, subjectivity double")
    assert fit_moods(same) == (None, [])


def test_assign_moods_ties_and_nulls(spark):
    centres = [(0, -0.5, 0.5), (1, 0.5, 0.5), (2, 0.0, 0.0)]
    df = spark.createDataFrame([(1, 0.0, 0.5), (2, 0.4, 0.6), (3, None, None), (4, -0.1, 0.05)],
                               "msg_id long, polarity double, subjectivity double")
    got = {r["msg_id"]: (r["cluster"], r["distance"]) for r in assign_moods(df, centres).collect()}
    assert got[1][0] == 0 and got[1][1] == pytest.approx(0.5)
    assert got[2][0] == 1 and got[3] == (None, None) and got[4][0] == 2


def test_approximate_reports_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rel = inputs.releases(spark, folder).where("title is not null")
    exact = {r[0]: r[1] for r in rel.groupBy(F.to_date("sent_at")).agg(F.count_distinct("title")).collect()}
    est = {r["day"]: r["titles_est"] for r in messages.approx_distinct_titles_per_day(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - n) <= max(2, 0.05 * n) for d, n in exact.items())

    counts = {r["tag"]: r["messages"] for r in messages.genre_tag_counts(spark, folder).collect()}
    total = sum(counts.values())
    heavy = {r["tag"]: r["est_count"] for r in messages.approx_top_genre_tags(spark, folder).collect()}
    assert {t for t, n in counts.items() if n > 0.01 * total} <= set(heavy)
    assert all(counts[t] >= 0.005 * total and counts[t] <= c <= counts[t] + 0.001 * total for t, c in heavy.items())

    pol = sorted(r[0] for r in inputs.songs(spark, folder).where("polarity is not null").select("polarity").collect())
    n = len(pol)
    for r in songs.approx_polarity_quantiles(spark, folder).collect():
        ranks = [i + 1 for i, v in enumerate(pol) if v == r["polarity"]]
        assert any(abs(k - r["q"] * n) <= 0.01 * n + 1 for k in ranks)


def test_warmup_gate_hand_traced(spark, data_root):
    rows = streams.warmup_gate_batches(spark, os.path.join(data_root, "sf0.01")).orderBy("batch_start").collect()
    running, seen_fit = 0, False
    for r in rows:
        running += r["rows"]
        assert r["running_rows"] == running
        expect = "warmup" if running <= 30 else ("score" if seen_fit else "fit")
        seen_fit = seen_fit or expect == "fit"
        assert r["phase"] == expect
    training = streams.warmup_training_rows(spark, os.path.join(data_root, "sf0.01")).count()
    assert training == sum(r["rows"] for r in rows if r["phase"] in ("warmup", "fit"))


def test_histogram_auto_interval_and_bounds(spark):
    base = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(base + dt.timedelta(seconds=s),) for s in (0, 5, 95, 95)], "processed_at timestamp")
    rows = dashboard.date_histogram(df).orderBy("bucket_start").collect()
    assert {r["interval_seconds"] for r in rows} == {1}
    assert len(rows) == 96 and sum(r["songs"] for r in rows) == 4
    wide = spark.createDataFrame([(base,), (base + dt.timedelta(days=400),)], "processed_at timestamp")
    rows = dashboard.date_histogram(wide).collect()
    assert {r["interval_seconds"] for r in rows} == {604800}
    assert min(r["bucket_start"] for r in rows).weekday() == 3


def test_union_and_dashboard(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    union = streams.union_song_stores(spark, folder)
    assert union.count() == inputs.songs(spark, folder).count()
    assert union.where("lyrics is null").count() > 0
    panels = {r["panel"] for r in streams.dashboard_refresh(spark, folder).select("panel").distinct().collect()}
    assert panels == {"record_count", "top_genres", "top_countries", "songs_over_time", "mood_scatter"}


@pytest.mark.parametrize("job", [songs.lyrics_sentiment_scores, messages.lookup_lyrics,
                                 messages.clean_catalog_lyrics, songs.upsert_scored_songs])
def test_plans_stay_in_the_jvm(spark, data_root, job):
    df = job(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scans_prune_columns(spark, data_root):
    df = songs.top_genres(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<msg_id:bigint,sent_at:timestamp,value:binary>" in plan
