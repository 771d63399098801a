"""Replay the retry queue over the whole history, one sweep a week.

When a title can be found follows from the catalog alone, so one join settles it
for the whole history.  Only evictions depend on who else is waiting.  Each week
takes the queue that the week before left, as a stored snapshot, adds the week's
misses and decides on all entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodflow.operators.lookup import RETRY, catalog_keys, with_title_keys
from moodflow.operators.queue import draw
from moodflow.operators.ranking import global_rank
from moodflow.streaming.state import BatchTable

PENDING, RECOVERED, EVICTED = "pending", "recovered", "evicted"
RANK_BLOCK = 1 << 14

ENTRIES = T.StructType([
    T.StructField("title", T.StringType()), T.StructField("seq", T.LongType()), T.StructField("found_at", T.TimestampType()),
    T.StructField("track_id", T.LongType()), T.StructField("joined", T.BooleanType()), T.StructField("outcome", T.StringType()),
])


def iso_week(moment: Column | str) -> Column:
    """Number of the week that holds a time, counted from the Monday before 1970-01-01."""
    return F.floor((F.unix_date(F.to_date(moment)) + 3) / 7).cast("int")


def week_start(week: Column) -> Column:
    return F.date_from_unix_date((week * 7 - 3).cast("int"))


def weekly_misses(looked_up: DataFrame, catalog: DataFrame) -> DataFrame:
    """``title, week, seq, found_at, track_id``: each title once for every week in which a lookup missed it.

    ``seq`` numbers the entries by their first miss of the week, then title; ``found_at`` is when the title can be
    found, null if never, and ``track_id`` the track that is then used.
    """
    misses = (looked_up.where(F.col("status") == RETRY).groupBy("title", iso_week("sent_at").alias("week"))
              .agg(F.min("sent_at").alias("enqueued_at")))
    usable = catalog_keys(catalog).where("used_has_lyrics").select(
        "artist_key", "song_key", F.col("key_added_at").alias("found_at"), F.col("used_track_id").alias("track_id"))
    facts = with_title_keys(misses.select("title").distinct()).join(usable, ["artist_key", "song_key"])
    return global_rank(misses.join(facts.select("title", "found_at", "track_id"), "title", "left"), ["enqueued_at", "title"], "seq")


def sweep_week(pending: DataFrame, fresh: DataFrame, end: Column, week_no: int, seed: int) -> DataFrame:
    """All entries of one week with their outcome at its end, the oldest tenth of those still waiting at risk."""
    fresh = fresh.join(pending.select("title"), "title", "left_anti")
    columns = ["title", "seq", "found_at", "track_id"]
    queue = pending.select(*columns, F.lit(False).alias("joined")).unionByName(fresh.select(*columns, F.lit(True).alias("joined")))
    queue = (queue.withColumn("found", F.coalesce(F.col("found_at") <= end, F.lit(False)))
             .withColumn("block", F.floor(F.col("seq") / RANK_BLOCK)))
    # Places in the whole queue: those inside a block of entries, after all entries of earlier blocks.
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    sizes = queue.where("not found").groupBy("block").count().select(
        "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"), F.sum("count").over(every).alias("waiting"))
    ranked = queue.join(sizes, "block", "left").withColumn(
        "place", F.col("before") + F.row_number().over(Window.partitionBy("found", "block").orderBy("seq")) - 1)
    at_risk = F.floor(F.col("waiting") / 10)
    chance = (F.when(F.col("place") >= at_risk, 0.0).when(at_risk == 1, 1.0)
              .otherwise(1 - F.col("place") / F.nullif(at_risk - 1, F.lit(0))))
    outcome = (F.when(F.col("found"), RECOVERED).when(draw(seed, week_no, F.col("title")) < chance, EVICTED).otherwise(PENDING))
    return ranked.withColumn("outcome", outcome)


def replay_queue(misses: DataFrame, snapshots: BatchTable, first_week: int, last_week: int, seed: int = 0) -> DataFrame:
    """Sweep the queue at the end of every week and return the entries of all weeks.

    ``misses`` is a stored table of :func:`weekly_misses`.  Weeks that ``snapshots`` already holds are not done again.
    """
    for number in range(1, last_week - first_week + 2):
        week = first_week + number - 1
        if not snapshots.holds(number):
            end = F.timestamp_seconds(F.lit(((week + 1) * 7 - 3) * 86400))
            pending = snapshots.written_by(number - 1).where(F.col("outcome") == PENDING)
            snapshots.write(sweep_week(pending, misses.where(F.col("week") == week), end, number, seed), number)
    return snapshots.read()


def weekly_report(entries: DataFrame, first_week: int, last_week: int) -> DataFrame:
    """Entries that joined, were recovered or evicted, and were left at the end of each week, quiet weeks included."""
    counted = entries.groupBy("batch_id").agg(
        F.count_if("joined").alias("queued"), *[F.count_if(F.col("outcome") == o).alias(o) for o in (RECOVERED, EVICTED, PENDING)])
    weeks = entries.sparkSession.range(1, last_week - first_week + 2).withColumnRenamed("id", "batch_id")
    return weeks.join(counted, "batch_id", "left").select(
        week_start(F.col("batch_id") + (first_week - 1)).alias("week_start"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("queued", RECOVERED, EVICTED, PENDING)])
