"""The song store: one scored, mood-labelled row per title.

Upserts are expressed as "latest row per key": the newest message of a title
(greatest ``sent_at``, then ``msg_id``) wins whatever order or batching the
messages came in.  The pick is a max-of-struct aggregate, so each task keeps
only its own best row per title before the shuffle and a title that holds a
large share of the messages costs no more than any other.

On disk the store is hashed by title, so that an upsert rewrites only the
buckets that it touches and a reader never meets a replaced row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.operators.moods import nearest_centre
from moodflow.operators.sentiment import with_sentiment
from moodflow.session import folders

STORED_COLUMNS = ["title", "genre", "country", "lyrics", "polarity", "subjectivity",
                  "cluster", "processed_at"]


def latest_per_key(df: DataFrame, key: str | list[str], order: list[str],
                   values: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple, with ``values``."""
    keys = [key] if isinstance(key, str) else key
    best = F.max(F.struct(*[F.col(c) for c in order + [v for v in values if v not in order]]))
    return df.groupBy(*keys).agg(best.alias("_best")).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in order + [v for v in values if v not in order]])


def latest_messages(decoded: DataFrame, columns: tuple[str, ...] | list[str] = ("genre", "country", "lyrics")) -> DataFrame:
    """The newest accepted lyrics message of each title (null titles are rejected)."""
    return latest_per_key(decoded.where(F.col("title").isNotNull()), "title",
                          ["sent_at", "msg_id"], list(columns))


def score_and_label(latest: DataFrame, lexicon: DataFrame, centres) -> DataFrame:
    """Attach sentiment scores and the nearest mood centre to per-title rows."""
    scored = with_sentiment(latest, lexicon, key="title", text="lyrics")
    cluster, _ = nearest_centre(centres)
    return scored.withColumn("cluster", cluster)


def stored_songs(decoded_lyrics: DataFrame, lexicon: DataFrame, centres,
                 keep_msg_id: bool = False) -> DataFrame:
    """The store's content as a plan: newest message per title, scored and labelled."""
    latest = latest_messages(decoded_lyrics)
    extra = ["msg_id"] if keep_msg_id else []
    return (score_and_label(latest, lexicon, centres)
            .withColumnRenamed("sent_at", "processed_at")
            .select(*STORED_COLUMNS, *extra))


class SongStore:
    """A Parquet song store keyed by title, in buckets hashed by title, with replay-safe upserts.

    More ``keys`` beside the title keep several rows of a title apart.

    An upsert merges its rows into the buckets that they fall into and writes these as a new version; the other
    buckets stay as they are.  Readers take the newest version of each bucket, which holds one row per title, so
    replaced rows are never read.  A replayed batch starts from the versions before it and rewrites its own.
    """

    def __init__(self, spark: SparkSession, path: str, order: tuple[str, ...] = ("processed_at", "msg_id"),
                 buckets: int = 32, keys: tuple[str, ...] = ("title",)):
        self.spark, self.path, self.order, self.buckets = spark, path.rstrip("/"), list(order), buckets
        self.keys = list(keys)

    def _newest(self, before: int | None = None) -> dict[str, str]:
        """Folder of the newest version of each bucket, by bucket."""
        versions = [int(name.removeprefix("version=")) for name in folders(self.spark, self.path, finished=True)]
        found: dict[str, str] = {}
        for version in sorted((v for v in versions if before is None or v < before), reverse=True):
            if len(found) == self.buckets:
                break
            folder = f"{self.path}/version={version}"
            found = {bucket: f"{folder}/{bucket}" for bucket in folders(self.spark, folder)} | found
        return found

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows that are newer than what is stored of their titles; rows without a title are rejected."""
        bucket = F.pmod(F.xxhash64("title"), F.lit(self.buckets)).cast("int")
        columns = [c for c in rows.columns if c not in (*self.keys, "batch_id")]
        new = latest_per_key(rows.where(F.col("title").isNotNull()), self.keys, self.order, columns)
        new = new.withColumn("batch_id", F.lit(batch_id).cast("long"))
        known = self._newest(before=batch_id)
        if known:
            new = new.persist()
            touched = [f"bucket={row[0]}" for row in new.select(bucket).distinct().collect()]
            earlier = [known[name] for name in touched if name in known]
            if earlier:
                both = new.unionByName(self.spark.read.schema(new.schema).parquet(*earlier))
                merged = latest_per_key(both, self.keys, self.order, [*columns, "batch_id"])
                self._write(merged, bucket, batch_id)
            else:
                self._write(new, bucket, batch_id)
            new.unpersist()
        else:
            self._write(new, bucket, batch_id)

    def _write(self, rows: DataFrame, bucket: Column, version: int) -> None:
        (rows.withColumn("bucket", bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket")
         .parquet(f"{self.path}/version={version}"))

    def rewritten(self, batch_id: int) -> tuple[list[str], list[str]]:
        """Folders of the buckets that a batch rewrote: those it replaced, and its own."""
        known, folder = self._newest(before=batch_id), f"{self.path}/version={batch_id}"
        buckets = folders(self.spark, folder)
        return [known[name] for name in buckets if name in known], [f"{folder}/{name}" for name in buckets]

    def current(self) -> DataFrame:
        """The stored row of every title."""
        paths = sorted(self._newest().values())
        if not paths:
            raise ValueError(f"empty song store at {self.path}")
        return self.spark.read.parquet(*paths)
