"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

from moodflow.session import run_folder

WORD_CACHE_SIZE = 400_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    This cuts the lineage: what follows reads finished files, which survive a
    lost executor, instead of computing the same rows again.
    """
    path = run_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_key(df: DataFrame) -> DataFrame:
    """``df`` for a join that deals both sides over the tasks by key.

    Spark would rather collect a side with small files on the driver and send it
    to every task.  Stored numbers take many times the size of their files there.
    """
    return df.hint("merge")


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str,
                rows: int = 2000) -> DataFrame:
    """Apply ``work`` to all rows of ``df``, in Arrow batches of at most ``rows`` rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield work(batch.slice(start, rows))
    return df.mapInArrow(run, schema)


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def row_texts(batch: pa.RecordBatch, text_col: str) -> list[bytes]:
    """UTF-8 bytes of the texts inside the whole rows of a batch, so that texts need no column of their own."""
    return text_bytes(pc.struct_field(batch.column("row"), text_col))


class WordHashes(dict):
    """64-bit hash of each word, remembered up to a fixed number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORD_CACHE_SIZE:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive word hashes, in order."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, width, done = None, 1, 0
    power = words  # hash of the runs of `width` words, doubled until it covers `length`
    while True:
        if length >> (width.bit_length() - 1) & 1:
            part = power[done:done + n]
            out = part if out is None else mix(out * np.uint64(0x9E3779B97F4A7C15) + part)
            done += width
        if done == length:
            return mix(out + np.uint64(length))
        power = mix(power[:-width] * np.uint64(0xD6E8FEB86659FD93) + power[width:])
        width *= 2
