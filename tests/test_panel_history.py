"""Panels kept up by changes equal those counted anew from all messages, whatever order the messages come in."""

import datetime as dt
import os
from collections import Counter

from moodflow.operators.dashboard import AUTO_INTERVALS, MAX_BUCKETS
from moodflow.plans import inputs
from moodflow.sources.tables import read_table
from moodflow.streaming.panels import PanelHistory
from tests.compare import diff

UTC = dt.timezone.utc


def counted_anew(messages, day):
    """All panels at the end of a day, from ``(sent_at, msg_id, title, genre, country)`` in order."""
    songs = {m[2]: m for m in messages if m[2] is not None and m[0].date() <= day}.values()
    rows = [(day, "count", 1, None, len(songs), None)]
    for panel, column in (("genre", 3), ("country", 4)):
        counts = Counter(s[column] for s in songs if s[column] is not None)
        top = sorted(counts.items(), key=lambda c: (-c[1], c[0].encode()))[:10]
        shown = sum(n for _, n in top)
        rows += [(day, panel, k, term, n, 100 * n / shown) for k, (term, n) in enumerate(top, 1)]
    if songs:
        seconds = [int(s[0].replace(microsecond=0, tzinfo=UTC).timestamp()) for s in songs]
        width = next(w for w in AUTO_INTERVALS if max(seconds) // w - min(seconds) // w < MAX_BUCKETS)
        counts = Counter(s // width for s in seconds)
        rows += [(day, "time", k, f"{dt.datetime.fromtimestamp(b * width, UTC):%Y-%m-%dT%H:%M:%SZ}", counts[b], None)
                 for k, b in enumerate(range(min(counts), max(counts) + 1), 1)]
    return rows


def days_of(messages):
    first, last = min(m[0] for m in messages).date(), max(m[0] for m in messages).date()
    return [first + dt.timedelta(days=k) for k in range((last - first).days + 1)]


def test_panels_follow_batches_that_are_out_of_order(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    raw = read_table(spark, folder, "lyrics_messages")
    messages = sorted((tuple(r) for r in inputs.lyrics(spark, folder).select("sent_at", "msg_id", "title", "genre", "country").collect()),
                      key=lambda m: m[:2])
    job = PanelHistory(spark, scratch)
    for batch in (0, 1, 1, 2):  # the second batch runs again
        job.process(raw.where(f"msg_id % 3 = {batch}"), batch)
        so_far = [m for m in messages if m[1] % 3 <= batch]
        problem = diff(job.current(batch).collect(), counted_anew(so_far, days_of(so_far)[-1]))
        assert not problem, problem
    problem = diff(job.history().collect(), [row for day in days_of(messages) for row in counted_anew(messages, day)])
    assert not problem, problem


def test_days_without_songs_have_a_count_of_zero(spark, scratch):
    # Made-up messages: none of them can be read.
    rows = [(1, 0, 1, dt.datetime(2024, 1, 1, 5), None), (2, 0, 2, dt.datetime(2024, 1, 3, 5), bytearray(b"{"))]
    raw = spark.createDataFrame(rows, "msg_id long, topic_partition int, msg_offset long, sent_at timestamp, value binary")
    job = PanelHistory(spark, scratch)
    job.process(raw.limit(0), 0)
    assert job.history().count() == 0
    job.process(raw, 1)
    assert sorted(map(tuple, job.history().collect())) == [(dt.date(2024, 1, d), "count", 1, None, 0, None) for d in (1, 2, 3)]
