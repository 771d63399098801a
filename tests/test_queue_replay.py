"""The weekly replay of the retry queue against a plain Python version of its rules."""

import datetime as dt
import hashlib
import os

from moodflow.plans import inputs, messages
from moodflow.streaming import queue_replay as qr

SWEEP = dt.timedelta(days=7)


def monday(moment):
    return dt.datetime.combine(moment.date() - dt.timedelta(days=moment.weekday()), dt.time())


def replay(misses, found_at, first, last):
    """Rows of (week start, queued, recovered, evicted, pending)."""
    queue, rows, week, number = {}, [], first, 1
    while week <= last:
        joined = 0
        for sent_at, title in sorted(m for m in misses if week <= m[0] < week + SWEEP):
            if title not in queue:
                queue[title], joined = sent_at, joined + 1
        recovered = [t for t in queue if found_at.get(t) and found_at[t] <= week + SWEEP]
        for title in recovered:
            del queue[title]
        oldest = sorted(queue, key=lambda t: (queue[t], t.encode()))
        at_risk = len(oldest) // 10
        evicted = [t for i, t in enumerate(oldest[:at_risk])
                   if int(hashlib.md5(f"0:{number}:{t}".encode()).hexdigest()[:8], 16) / 2**32
                   < (1 if at_risk == 1 else 1 - i / (at_risk - 1))]
        for title in evicted:
            del queue[title]
        rows.append((week.date(), joined, len(recovered), len(evicted), len(queue)))
        week, number = week + SWEEP, number + 1
    return rows


def test_replay_of_the_whole_topic(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    looked = messages.lookup_lyrics(spark, folder).where("status = 'retry'").select("msg_id")
    releases = inputs.releases(spark, folder)
    misses = [(r["sent_at"], r["title"]) for r in releases.join(looked, "msg_id").collect()]
    sent = [r[0] for r in releases.select("sent_at").collect()]
    swept = {r["title"]: r["found_at"] for r in qr.weekly_misses(
        releases.join(looked, "msg_id").selectExpr("*", "'retry' AS status"), inputs.catalog(spark, folder)).collect()}
    got = [tuple(r) for r in messages.retry_queue_replay_weekly(spark, folder).orderBy("week_start").collect()]
    assert got == replay(misses, swept, monday(min(sent)), monday(max(sent)))
