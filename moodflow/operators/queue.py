"""The retry queue of lookups that missed, as tables.

Entries are distinct by title.  A sweep looks every entry up again at one
time; found entries leave the queue and are published.  Afterwards old
entries are evicted at random, the oldest most likely, with a repeatable
md5-based draw so a replayed sweep evicts the same entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.operators.lookup import FOUND, RETRY, lookup_lyrics
from moodflow.operators.ranking import global_rank
from moodflow.operators.store import latest_per_key


def enqueue_misses_unranked(looked_up: DataFrame) -> DataFrame:
    """One entry per title with a 'retry' lookup: first miss, its details and miss count."""
    misses = looked_up.where(F.col("status") == RETRY)
    first = misses.groupBy("title").agg(
        F.min(F.struct("sent_at", "msg_id", "genre", "country")).alias("f"),
        F.count(F.lit(1)).alias("misses"))
    return first.select("title", F.col("f.genre").alias("genre"), F.col("f.country").alias("country"),
                        F.col("f.sent_at").alias("enqueued_at"), "misses")


def enqueue_misses(looked_up: DataFrame) -> DataFrame:
    """The queue in arrival order: entries numbered by (enqueued_at, title) as ``position``."""
    return global_rank(enqueue_misses_unranked(looked_up), ["enqueued_at", "title"], "position")


def add_to_queue(queue: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Queue entries plus new titles not already queued (each title once)."""
    fresh = new_entries.join(queue.select("title"), "title", "left_anti")
    return queue.unionByName(fresh, allowMissingColumns=True)


def sweep(queue: DataFrame, catalog: DataFrame, now: Column) -> DataFrame:
    """Look every entry up at ``now``: adds status, track_id and removed (found)."""
    looked = lookup_lyrics(queue, catalog, at=now)
    return looked.withColumn("removed", F.col("status") == FOUND)


def draw(seed: int, sweep_no: int, title: Column) -> Column:
    """Uniform [0, 1) draw from the first 8 hex digits of md5('seed:sweep:title')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:{sweep_no}:"), title))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(1 << 32))


def evict(remaining: DataFrame, seed: int = 0, sweep_no: int = 1,
          order: tuple[str, ...] = ("position", "title")) -> DataFrame:
    """Eviction decision for the entries left after a sweep, oldest first by ``order``.

    With n entries and m = n // 10, entry i < m goes with probability
    1 - i / (m - 1) (1 when m == 1); later entries stay.
    """
    ranked = global_rank(remaining, list(order), "_idx1")
    n = remaining.agg(F.count(F.lit(1))).scalar()
    m = F.floor(n / F.lit(10))
    idx = F.col("_idx1") - 1
    p = (F.when(idx >= m, F.lit(0.0))
         .when(m == 1, F.lit(1.0))
         .otherwise(F.lit(1.0) - idx / (m - 1)))
    return (ranked.withColumn("idx", idx.cast("long")).withColumn("p", p.cast("double"))
            .withColumn("evicted", draw(seed, sweep_no, F.col("title")) < F.col("p"))
            .drop("_idx1"))


def latest_genre_per_title(decoded: DataFrame) -> DataFrame:
    return latest_per_key(decoded, "title", ["sent_at", "msg_id"], ["genre"])
