"""Gaps between polls of the first listing page."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _hour(c):
    return F.floor(F.unix_seconds(c) / 3600)


def with_previous_poll(polls: DataFrame) -> DataFrame:
    """Add ``previous``, the poll before each one in order of time, then page id; null for the first.

    Polls are ordered day by day, so no task sorts them all; a day's first poll
    follows the last one of the latest earlier day, found among one row a day.
    """
    poll = F.struct("fetched_at", "page_id", "ids")
    dated = polls.select("page_id", "fetched_at", "ids", F.to_date("fetched_at").alias("day"))
    last = dated.groupBy("day").agg(F.max(poll).alias("last"))
    before = last.select("day", F.lag("last").over(Window.orderBy("day")).alias("before"))
    in_day = Window.partitionBy("day").orderBy("fetched_at", "page_id")
    return (dated.withColumn("in_day", F.lag(poll).over(in_day)).join(before, "day")
            .select("page_id", "fetched_at", "ids", F.coalesce("in_day", "before").alias("previous")))


def poll_gaps(polls: DataFrame, backfill: DataFrame) -> DataFrame:
    """Successive polls that share no release id, and the ``backfill`` pages fetched between them.

    ``polls`` has ``page_id, fetched_at, ids``; ``backfill`` needs ``fetched_at``.
    Gaps meet backfill pages hour by hour.
    """
    gaps = with_previous_poll(polls).where(~F.arrays_overlap("ids", "previous.ids")).select(
        "page_id", F.col("previous.page_id").alias("previous_page_id"),
        F.col("previous.fetched_at").alias("gap_start"), F.col("fetched_at").alias("gap_end"))
    hourly = gaps.withColumn("hour", F.explode(F.sequence(_hour("gap_start"), _hour("gap_end"))))
    fetched = backfill.select(F.col("fetched_at").alias("at"), _hour("fetched_at").alias("at_hour"))
    between = (F.col("hour") == F.col("at_hour")) & F.col("at").between(F.col("gap_start"), F.col("gap_end"))
    return (hourly.join(fetched, between, "left").groupBy(*gaps.columns)
            .agg(F.count("at").alias("backfill_pages")))
