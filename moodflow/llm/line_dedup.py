"""Remove lines that many documents share, keeping each in one document.

The hashes of all lines are kept in sorted runs on levels.  Every new batch of
documents is merged against the runs: line hashes that the runs have already
settled are left out (an anti-join), the rest become the batch's own run.  When
a level is full, its runs are compacted into one run of the next level.  Only
hashes move between machines while the runs grow; texts are read once more at
the end, to drop the lines.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.llm.common import read_table, stored
from moodflow.session import run_folder

WHITE_SPACE = " \t\n\x0b\x0c\r"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z, and no other letters, in lower case."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def line_keys(text: Column) -> Column:
    """Each line of ``text`` in lower case and without white space at its ends."""
    return F.transform(F.split(lower_ascii(text), "\n", -1), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))


class LineRuns:
    """Levelled sorted runs of ``(hash, holders, keeper)``.

    ``holders`` is the number of documents with the line and ``keeper`` the
    largest document id among them; both add up over runs, as long as a
    document belongs to one batch.
    """

    def __init__(self, spark: SparkSession, min_documents: int, fanout: int = 2):
        self.spark = spark
        self.min_documents = min_documents
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def merged(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return self._merge(runs) if runs else None

    def add(self, lines: DataFrame) -> None:
        """Merge one batch of ``(hash, doc)`` rows into the runs."""
        own = (lines.select("hash", "doc").distinct()
               .groupBy("hash").agg(F.count(F.lit(1)).alias("holders"), F.max("doc").alias("keeper")))
        known = self.merged()
        if known is not None:
            settled = known.where(F.col("holders") >= self.min_documents).select(
                F.col("hash").alias("known_hash"), F.col("keeper").alias("known_keeper"))
            own = own.join(settled.hint("merge"),
                           (F.col("hash") == F.col("known_hash")) & (F.col("known_keeper") >= F.col("keeper")),
                           "left_anti")
        self._put(0, own)

    def repeated(self) -> DataFrame:
        """Lines held by at least ``min_documents`` documents, with their keeper."""
        return self.merged().where(F.col("holders") >= self.min_documents)

    def _put(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions("hash"), "line-run"))
        if len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._put(level + 1, self._merge(full))

    @staticmethod
    def _merge(runs: list[DataFrame]) -> DataFrame:
        return (reduce(DataFrame.unionByName, runs).groupBy("hash")
                .agg(F.sum("holders").alias("holders"), F.max("keeper").alias("keeper")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5, batches: int = 4,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(row, n_lines, n_dropped, kept)`` for every row of ``docs``.

    ``row`` is the whole input row as a struct, so no column name can clash.
    Lines whose key has at least ``min_chars`` characters and is found in at
    least ``min_documents`` documents are dropped everywhere but in the
    document with the largest id; ``kept`` has the other lines, joined by line
    feeds.  A null or empty text is one empty line.  Rows with the same id
    count as one document; a row without an id never keeps a shared line,
    unless no holder has an id.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    hashes = F.transform(line_keys(text), lambda key: F.when(
        F.char_length(key) >= min_chars, F.md5(key.cast("binary"))))
    lines = (docs.select(F.col(id_col).alias("doc"), F.xxhash64(text).alias("version"), F.posexplode(hashes))
             .where(F.col("col").isNotNull())
             .select("doc", "version", F.col("pos").alias("line"), F.col("col").alias("hash"),
                     F.pmod(F.xxhash64("doc"), F.lit(batches)).cast("int").alias("batch")))
    folder = run_folder(spark, "line-hashes")
    lines.write.partitionBy("batch").parquet(folder)
    lines = spark.read.schema(lines.schema).parquet(folder)

    runs = LineRuns(spark, min_documents)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch))
    repeated = runs.repeated().select("hash", "keeper")
    dropped = (lines.join(repeated, "hash").where(~F.col("doc").eqNullSafe(F.col("keeper")))
               .groupBy("doc", "version").agg(F.sort_array(F.collect_set("line")).alias("dropped")))

    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.col(id_col).alias("id"), text.alias("text"))
    joined = whole.join(dropped, F.col("id").eqNullSafe(F.col("doc"))
                        & (F.xxhash64("text") == F.col("version")), "left")
    # The lines between two dropped ones are one slice, so the work is linear in the lines.
    parts = F.split("text", "\n", -1)
    edges = F.concat(F.array(F.lit(-1)), "dropped", F.array(F.size(parts)))
    kept = F.flatten(F.transform(
        F.sequence(F.lit(1), F.size("dropped") + 1),
        lambda i: F.slice("parts", F.element_at("edges", i) + 2,
                          F.element_at("edges", i + 1) - F.element_at("edges", i) - 1)))
    return (joined.select("row", "text", "dropped", parts.alias("parts"), edges.alias("edges"))
            .select("row", F.size("parts").cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                    F.when(F.col("dropped").isNull(), F.col("text"))
                    .otherwise(F.array_join(kept, "\n")).alias("kept")))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and the digest of what is left of every document after line dedup."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
