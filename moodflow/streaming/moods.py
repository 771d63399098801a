"""The mood scoring stream: score, warm up, fit once, label and upsert.

Accepted rows (non-null title) are scored at once.  Until the running
count of accepted rows exceeds the threshold, scored rows go to a durable
warm-up buffer.  The batch that crosses it fits k-means on the whole buffer
(itself included), saves the model tagged with its batch id, and labels and
stores every buffered row; later batches are labelled with the saved
centres.  A replay of the fitting batch finds the model tagged with its own
id and reuses it, so nothing is refitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodflow.operators.moods import fit_moods, load_moods, nearest_centre, save_moods
from moodflow.operators.sentiment import score_sentiment
from moodflow.operators.store import SongStore
from moodflow.sources.topics import decode_lyrics_messages
from moodflow.streaming.state import BatchTable, run_batches

WARMUP_ROWS = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("sent_at", T.TimestampType()),
    T.StructField("title", T.StringType()), T.StructField("genre", T.StringType()),
    T.StructField("country", T.StringType()), T.StructField("lyrics", T.StringType()),
    T.StructField("polarity", T.DoubleType()), T.StructField("subjectivity", T.DoubleType()),
])
BATCH_TIMES = T.StructType([T.StructField("processed_at", T.TimestampType())])

THRESHOLD = 30


class MoodScoring:
    """State and per-batch logic of the mood scoring stream under ``state_dir``."""

    def __init__(self, spark: SparkSession, lexicon: DataFrame, state_dir: str,
                 threshold: int = THRESHOLD, k: int = 3, seed: int = 42):
        self.spark, self.lexicon, self.threshold, self.k, self.seed = spark, lexicon, threshold, k, seed
        self.buffer = BatchTable(spark, f"{state_dir}/warmup", WARMUP_ROWS)
        self.times = BatchTable(spark, f"{state_dir}/batch_times", BATCH_TIMES)
        self.model_dir = f"{state_dir}/model"
        self.store = SongStore(spark, f"{state_dir}/store", order=("sent_at", "msg_id"))

    def _batch_time(self, batch_id: int):
        """Processing time of a batch, fixed at its first attempt."""
        known = self.times.read().where(F.col("batch_id") == batch_id).collect()
        if known:
            return known[0]["processed_at"]
        self.times.write(self.spark.range(1).select(F.current_timestamp().alias("processed_at")), batch_id)
        return self.times.read().where(F.col("batch_id") == batch_id).collect()[0]["processed_at"]

    def _score(self, batch: DataFrame) -> DataFrame:
        msgs = decode_lyrics_messages(batch).where(F.col("title").isNotNull())
        scores = score_sentiment(msgs.select("msg_id", "lyrics"), self.lexicon, key="msg_id", text="lyrics")
        return msgs.join(scores, "msg_id", "left").select(*WARMUP_ROWS.fieldNames())

    def _store(self, rows: DataFrame, centres, batch_id: int) -> None:
        cluster, _ = nearest_centre(centres)
        at = self._batch_time(batch_id)
        self.store.upsert(rows.withColumn("cluster", cluster)
                          .withColumn("processed_at", F.lit(at).cast("timestamp")), batch_id)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        centres, fitted_in = load_moods(self.model_dir)
        if centres is not None and fitted_in < batch_id:
            self._store(self._score(batch), centres, batch_id)
            return
        if centres is None:
            self.buffer.write(self._score(batch), batch_id)
            buffered = self.buffer.read(before=batch_id + 1)
            if buffered.count() <= self.threshold:
                return
            model, centres = fit_moods(buffered, k=self.k, seed=self.seed)
            if model is None:
                return
            save_moods(model, centres, self.model_dir, batch_id)
        buffered = self.buffer.read(before=batch_id + 1).drop("batch_id")
        self._store(buffered, centres, batch_id)

    def result(self) -> DataFrame:
        """One stored row per title: the latest message by sent_at, then msg_id."""
        cols = ["title", "genre", "country", "lyrics", "polarity", "subjectivity", "cluster",
                "processed_at", "batch_id"]
        try:
            return self.store.current().select(*cols)
        except ValueError:
            schema = ", ".join(f"{c} {t}" for c, t in zip(cols, [
                "string", "string", "string", "string", "double", "double", "int", "timestamp", "bigint"]))
            return self.spark.createDataFrame([], schema)


def mood_scoring(spark: SparkSession, lyrics_stream: DataFrame, lexicon: DataFrame, state_dir: str,
                 checkpoint: str, available_now: bool = True, **kw) -> MoodScoring:
    job = MoodScoring(spark, lexicon, state_dir, **kw)
    run_batches(lyrics_stream, job.process, checkpoint, available_now=available_now)
    return job
