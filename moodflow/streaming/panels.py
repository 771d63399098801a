"""Dashboard panels that follow the lyrics topic, and how they stood at the end of every day.

A song counts for its newest message, so each message that arrives adds its song to a genre, a country and a time and
takes it out of earlier ones.  The job keeps these changes instead of counting all songs again.  They carry the day from
which they hold, so late messages correct the days that they belong to, whatever batch they come in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodflow.operators.dashboard import auto_interval
from moodflow.operators.store import SongStore
from moodflow.sources.topics import decode_lyrics_messages
from moodflow.streaming.state import BatchTable

DAY_SECONDS = 86_400
STILL_STORED = 2**31 - 1  # the last day of songs that no later message has replaced


def _columns(**types: type[T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind()) for name, kind in types.items()])


SONG_DAYS = _columns(title=T.StringType, day=T.IntegerType, sent_at=T.TimestampType, msg_id=T.LongType,
                     genre=T.StringType, country=T.StringType)
TERM_CHANGES = _columns(panel=T.StringType, term=T.StringType, day=T.IntegerType, change=T.LongType)
TIME_CHANGES = _columns(day=T.IntegerType, until=T.IntegerType, second=T.LongType, change=T.LongType)
TOPIC_DAYS = _columns(first=T.IntegerType, last=T.IntegerType)
PANELS = _columns(day=T.DateType, panel=T.StringType, position=T.IntegerType, term=T.StringType,
                  songs=T.LongType, share_pct=T.DoubleType)


def _stays(song_days: DataFrame) -> DataFrame:
    """For how long each day's newest message of a title stood for its song: from ``day`` to before ``until``."""
    later = F.lead("day").over(Window.partitionBy("title").orderBy("day"))
    return song_days.select("day", F.coalesce(later, F.lit(STILL_STORED)).alias("until"),
                            F.unix_seconds("sent_at").alias("second"), "genre", "country")


def _daily_totals(changes: DataFrame, keys: list[str], last: int | Column) -> DataFrame:
    """The running total of each key on every day from its first change to ``last``."""
    in_order = Window.partitionBy(*keys).orderBy("day")
    steps = changes.groupBy(*keys, "day").agg(F.sum("change").alias("change")).select(
        *keys, "day", F.sum("change").over(in_order).alias("songs"),
        F.coalesce(F.lead("day").over(in_order) - 1, F.lit(last)).alias("end"))
    return steps.select(*keys, "songs", F.explode(F.sequence("day", "end")).alias("day"))


class PanelHistory:
    """Count, genre, country and time panels under ``state_dir``, kept up to date batch by batch."""

    def __init__(self, spark: SparkSession, state_dir: str, slices: int = 10):
        self.spark, self.slices = spark, slices
        self.song_days = SongStore(spark, f"{state_dir}/song-days", order=("sent_at", "msg_id"), keys=("title", "day"))
        self.terms = BatchTable(spark, f"{state_dir}/terms", TERM_CHANGES)
        self.times = BatchTable(spark, f"{state_dir}/times", TIME_CHANGES)
        self.topic_days = BatchTable(spark, f"{state_dir}/topic-days", TOPIC_DAYS)
        self.panels = BatchTable(spark, f"{state_dir}/panels", PANELS, fanout=None)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Store the songs of a batch, note what they change, and write the current panels."""
        day = F.floor(F.unix_seconds("sent_at") / DAY_SECONDS).cast("int")
        self.topic_days.write(batch.agg(F.min(day).alias("first"), F.max(day).alias("last")), batch_id)
        self.song_days.upsert(decode_lyrics_messages(batch).withColumn("day", day).select(*SONG_DAYS.names), batch_id)
        replaced, stored = (
            _stays(self.spark.read.schema(SONG_DAYS).parquet(*paths) if paths else self.spark.createDataFrame([], SONG_DAYS))
            for paths in self.song_days.rewritten(batch_id))
        moved = stored.withColumn("change", F.lit(1)).union(replaced.withColumn("change", F.lit(-1)))
        self.times.write(moved.groupBy("day", "until", "second").agg(F.sum("change").alias("change")).where("change != 0"), batch_id)
        terms = moved.select("*", F.explode(F.create_map(
            F.lit("count"), F.lit(None).cast("string"), F.lit("genre"), F.col("genre"), F.lit("country"), F.col("country")
        )).alias("panel", "term")).where("panel = 'count' or term is not null")
        self.terms.write(
            terms.select("panel", "term", F.explode(F.array(
                F.struct("day", "change"), F.struct(F.col("until").alias("day"), (-F.col("change")).alias("change")))).alias("c"))
            .select("panel", "term", "c.*").where(F.col("day") < STILL_STORED)
            .groupBy("panel", "term", "day").agg(F.sum("change").alias("change")).where("change != 0"), batch_id)
        _, last = self._span(batch_id + 1)
        if last is not None:
            self.panels.write(self._at_end_of_days(last, last, batch_id + 1), batch_id)

    def current(self, batch_id: int) -> DataFrame:
        """The panels after a batch, as they stand on the last day that the topic has reached."""
        return self.panels.written_by(batch_id).drop("batch_id")

    def history(self) -> DataFrame:
        """The panels at the end of every day of the topic, quiet days included."""
        first, last = self._span()
        return self.spark.createDataFrame([], PANELS) if last is None else self._at_end_of_days(first, last)

    def _span(self, before: int | None = None) -> tuple[int | None, int | None]:
        return tuple(self.topic_days.read(before).agg(F.min("first"), F.max("last")).first())

    def _at_end_of_days(self, first: int, last: int, before: int | None = None) -> DataFrame:
        rows = self._top_terms(first, last, before).union(self._time_buckets(first, last, before))
        return rows.select(F.date_from_unix_date("day").alias("day"), *PANELS.names[1:])

    def _top_terms(self, first: int, last: int, before: int | None) -> DataFrame:
        changes = self.terms.read(before).where(F.col("day") <= last).select(
            "panel", "term", F.greatest("day", F.lit(first)).alias("day"), "change")
        # The count panel has a row even on days before the first song.
        no_songs = self.spark.range(first, last + 1).select(
            F.lit("count"), F.lit(None).cast("string"), F.col("id").cast("int"), F.lit(0).cast("long"))
        totals = _daily_totals(changes.union(no_songs), ["panel", "term"], last).where("songs > 0 or panel = 'count'")
        of_day = Window.partitionBy("day", "panel")
        position = F.row_number().over(of_day.orderBy(F.col("songs").desc(), "term"))
        share = F.when(F.col("panel") != "count", F.lit(100.0) * F.col("songs") / F.sum("songs").over(of_day))
        return (totals.withColumn("position", position).where(F.col("position") <= self.slices)
                .select("day", "panel", "position", "term", "songs", share.alias("share_pct")))

    def _time_buckets(self, first: int, last: int, before: int | None) -> DataFrame:
        stays = (self.times.read(before).where((F.col("day") <= last) & (F.col("until") > first))
                 .groupBy("day", "until", "second").agg(F.sum("change").alias("change")).where("change > 0"))

        # The oldest and newest song of every day.  Of the songs that came on one day, those that stay longest are
        # there on all its later days, so their times are carried from the longest stay to the shorter ones.
        longest_first = Window.partitionBy("day").orderBy(F.col("until").desc())
        spans = stays.groupBy("day", "until").agg(F.min("second").alias("lo"), F.max("second").alias("hi")).select(
            F.greatest(F.coalesce(F.lead("until").over(longest_first), "day"), F.lit(first)).alias("start"),
            F.least(F.col("until") - 1, F.lit(last)).alias("end"),
            F.min("lo").over(longest_first).alias("lo"), F.max("hi").over(longest_first).alias("hi"))
        days = (spans.where("start <= end").select(F.explode(F.sequence("start", "end")).alias("day"), "lo", "hi")
                .groupBy("day").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
                .withColumn("width", auto_interval(F.timestamp_seconds("lo"), F.timestamp_seconds("hi"))))

        # Songs are counted in buckets of each width that some day needs, over the days that need it.
        widths = days.groupBy("width").agg(F.min("day").alias("first"), F.max("day").alias("last"))
        needed = widths.agg(F.collect_list(F.struct("width", "first", "last"))).scalar()
        counted = stays.select("*", F.explode(needed).alias("w")).where("day <= w.last and until > w.first")
        changes = counted.select(
            "w.width", (F.floor(F.col("second") / F.col("w.width")) * F.col("w.width")).alias("bucket"), F.col("w.last").alias("last"),
            F.explode(F.array(F.struct(F.greatest("day", "w.first").alias("day"), F.col("change")),
                              F.struct(F.col("until").alias("day"), (-F.col("change")).alias("change")))).alias("c"))
        changes = changes.select("width", "bucket", "last", "c.*").where("day <= last")
        totals = _daily_totals(changes, ["width", "bucket", "last"], F.col("last")).drop("last")

        start, end = (F.floor(F.col(c) / F.col("width")) * F.col("width") for c in ("lo", "hi"))
        buckets = days.select("day", "width", F.posexplode(F.sequence(start, end, F.col("width"))).alias("position", "bucket"))
        return buckets.join(totals, ["day", "width", "bucket"], "left").select(
            "day", F.lit("time").alias("panel"), (F.col("position") + 1).alias("position"),
            F.date_format(F.timestamp_seconds("bucket"), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("term"),
            F.coalesce("songs", F.lit(0)).alias("songs"), F.lit(None).cast("double").alias("share_pct"))
