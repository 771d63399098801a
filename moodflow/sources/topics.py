"""Message topics: decoding raw messages and publishing new ones.

A topic is either a Kafka topic or a folder of Parquet files with the same
columns as a Kafka record (``value`` binary plus partition, offset and time).
The folder form is what the tests and single-machine runs use.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.schemas import LYRICS_KEYS, RELEASE_KEYS


def _value_text() -> Column:
    return F.col("value").cast("string")


def iso_instant(c: Column) -> Column:
    """Parse an ISO-8601 instant such as 2023-01-02T09:01:45.000Z; other text gives null."""
    ok = c.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})\z")
    return F.when(ok, c.try_cast("timestamp"))


def json_object(text: Column, keys: list[str]) -> Column:
    """Struct of the given keys as variants; null unless the text is one JSON object and nothing else.

    The parser ignores what follows a complete value.  So the text is read as the first of two array elements, and the
    second one, which names a hash of the text, has to be found right after it.
    """
    fields = ", ".join([*(f"`{key}` variant" for key in keys), "`~end` string"])
    mark = F.xxhash64(text).cast("string")
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(',{"~end":"'), mark, F.lit('"}]')), f"array<struct<{fields}>>")
    return F.when((F.size(elements) == 2) & (F.get(elements, F.lit(1))["~end"] == mark), F.get(elements, F.lit(0)))


def json_string(value: Column) -> Column:
    """The text of a JSON string; null for numbers, booleans, objects, arrays and nulls."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object and nothing else."""
    return json_object(text, ["any"]).isNotNull()


def _with_strings(raw: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """``columns``, the string under each key of the message, and whether the value was a JSON object.

    Each step is a projection of its own, so that every value is parsed once.
    """
    parsed = raw.select(*columns, json_object(_value_text(), keys).alias("_message"))
    return parsed.select(*columns, F.col("_message").isNotNull().alias("is_object"),
                         *[json_string(F.col("_message")[key]).alias(key) for key in keys])


def decode_release_messages(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed, flat columns of release messages; every message gives one row.

    Keys are matched exactly (``Genere``, ``Country``, ``artists_songs``,
    ``@timestamp``); unreadable values and values that are not strings give
    nulls.  ``keep`` names columns of ``raw`` to pass along.
    """
    columns = ["msg_id", "topic_partition", "msg_offset", "sent_at", *keep]
    return _with_strings(raw, RELEASE_KEYS, columns).select(
        *columns, iso_instant(F.col("@timestamp")).alias("event_at"), F.col("Genere").alias("genre"),
        F.col("Country").alias("country"), F.col("artists_songs").alias("title"))


def decode_lyrics_messages(raw: DataFrame, with_flag: bool = False) -> DataFrame:
    """Typed, flat columns of lyrics messages, lyrics text included.

    ``with_flag`` adds ``is_object``: whether the value was a JSON object.
    """
    return _with_strings(raw, LYRICS_KEYS, ["msg_id", "sent_at"]).select(
        "msg_id", "sent_at", *(["is_object"] if with_flag else []),
        iso_instant(F.col("@timestamp")).alias("event_at"), F.col("Genere").alias("genre"),
        F.col("Country").alias("country"), F.col("artists_songs").alias("title"), F.col("Lyrics").alias("lyrics"))


@dataclass(frozen=True)
class Topic:
    """Where messages are published: a Kafka topic or a folder of Parquet batches."""

    name: str
    folder: str | None = None
    kafka_servers: str | None = None

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Publish ``value`` (JSON text) and an optional ``key`` column.

        Folder topics write one sub-folder per batch and overwrite it when the
        batch is replayed, so a retried micro-batch does not duplicate messages.
        """
        cols = [c for c in ("key", "value") if c in messages.columns]
        out = messages.select(*cols)
        if self.kafka_servers:
            (out.selectExpr(*[f"CAST({c} AS STRING) AS {c}" for c in cols])
             .write.format("kafka")
             .option("kafka.bootstrap.servers", self.kafka_servers)
             .option("topic", self.name).save())
        else:
            out.write.mode("overwrite").parquet(f"{self.folder}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Everything published so far (folder topics only)."""
        return spark.read.parquet(self.folder)


def read_topic(spark: SparkSession, kafka_servers: str, topic: str,
               starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to a Kafka topic; rows carry the same columns as the folder form."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets).load()
            .select((F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
                    F.col("partition").alias("topic_partition"),
                    F.col("offset").alias("msg_offset"),
                    F.col("timestamp").alias("sent_at"), "value"))

