"""Near-duplicate documents by MinHash with tensored banding.

Instead of separate hashes for every table, a few small collections of MinHash
values are computed and every pair of collections forms the key of one table:
12 collections of 3 values serve 66 tables with 36 values instead of 396.

Documents with equal shingle sets become one representative first.  Inside a
bucket nobody meets everybody: members are linked to the bucket's smallest
document and to a few others picked by hash, links are confirmed on the full
shingle sets, and only documents that this leaves in different components are
compared with all others there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.llm.common import WordHashes, by_key, map_batches, mix, read_table, stored, text_bytes, window_hashes
from moodflow.llm.graph import components

COLLECTIONS = 12
VALUES = 3
PARTNER_TURNS = 2
SMALL_GROUP = 50
BLOCK_DOCS = 2000
_SEEDS = mix(np.arange(1, 2 * COLLECTIONS * VALUES + 1, dtype=np.uint64)).reshape(2, -1)


class Shingler:
    """Distinct hashed word shingles of texts, in order of their hashes."""

    def __init__(self, length: int):
        self.length = length
        self.hashes = WordHashes()

    def __call__(self, text: bytes) -> np.ndarray:
        words = self.hashes.of(text.lower().split())
        return np.unique(window_hashes(words, min(self.length, len(words))) if len(words) else words)


def min_hashes(shingles: np.ndarray) -> list[int]:
    """One hash for each collection of MinHash values."""
    least = np.full(COLLECTIONS * VALUES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):  # a very long text stays within the memory of a short one
        part = shingles[start:start + 4096, None] * (_SEEDS[0] | np.uint64(1)) + _SEEDS[1]
        least = np.minimum(least, (part ^ (part >> np.uint64(32))).min(axis=0))
    least = mix(least).reshape(COLLECTIONS, VALUES)
    return mix(least[:, 0] + mix(least[:, 1] + mix(least[:, 2]))).view(np.int64).tolist()


def _signatures(length: int):
    shingler = Shingler(length)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, sets, parts = [], [], []
        for text in text_bytes(batch.column("text")):
            shingles = shingler(text)
            sizes.append(len(shingles))
            sets.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            parts.append(min_hashes(shingles) if len(shingles) else None)
        return pa.record_batch([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
                                pa.array(parts, pa.list_(pa.int64()))], names=["id", "n", "same", "parts"])
    return work


def _sets(length: int):
    shingler = Shingler(length)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingler(text).view(np.int64) for text in text_bytes(batch.column("text"))]
        ends = np.cumsum([0, *map(len, sets)])
        return pa.record_batch([batch.column("id"), pa.ListArray.from_arrays(
            pa.array(ends, pa.int32()), pa.array(np.concatenate(sets)))], names=["id", "shingles"])
    return work


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose shingle sets share at least ``percent`` percent of their union."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    both = pairs.join(by_key(left), "a").join(by_key(right), "b").withColumn("shared", F.size(F.array_intersect("left", "right")))
    return both.where(100 * F.col("shared") >= percent * (F.size("left") + F.size("right") - F.col("shared"))
                      ).select("a", "b")


def _labelled(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Bucket members with their component so far."""
    return stored(buckets.join(by_key(groups), "id", "left").select(
        "key", "id", "n", F.coalesce("component", "id").alias("component")), "bucket-components")


def _pairs(met: DataFrame) -> DataFrame:
    """Distinct pairs from rows where a member met another one of a different component."""
    return (met.where("component != other_component")
            .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())


def _links_across(labelled: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between bucket members that are still in different components.

    The largest component of a bucket is its main one; every other member is an
    outsider there and has to be compared with all the rest.  Around a small
    component these pairs are joined.  Around a large one they would be too many
    rows, so blocks of outsiders meet blocks of members inside tasks, and only
    links come out.
    """
    main = labelled.groupBy("key").agg(F.mode("component").alias("main"))
    apart = labelled.join(by_key(main), "key").where("component != main").select(
        "key", "main", F.col("id").alias("other"), F.col("n").alias("other_n"), F.col("component").alias("other_component"))
    outside = apart.select("main", F.col("other").alias("id"), F.col("other_component").alias("component")).distinct()
    inside = (labelled.select(F.col("component").alias("main"), "id", "component").distinct()
              .join(by_key(outside.select("main").distinct()), "main", "left_semi").union(outside))
    blocks = stored(inside.groupBy("main").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS).cast("int").alias("blocks"),
                                               (F.count(F.lit(1)) > SMALL_GROUP).alias("large")), "near-blocks")

    close = 100 * F.least("n", "other_n") >= percent * F.greatest("n", "other_n")
    few = apart.join(by_key(blocks.where("not large")), "main").drop("main", "blocks", "large")
    small = _confirmed(_pairs(labelled.join(by_key(few), "key").where(close)), sets, percent)

    one = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    each = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    large = by_key(blocks.where("large").select("main", "blocks"))
    left = outside.join(large, "main").join(by_key(sets), "id").select(
        "main", one.alias("x"), each.alias("y"), "id", "component", "shingles"
    ).toDF("main", "x", "y", "id", "component", "shingles")  # columns of its own, apart from the other side's
    right = inside.join(large, "main").join(by_key(sets), "id").select(
        "main", each.alias("x"), one.alias("y"), "id", "component", "shingles")
    kind = labelled.schema["id"].dataType.simpleString()
    across = left.groupBy("main", "x", "y").cogroup(right.groupBy("main", "x", "y")).applyInPandas(
        _compare(percent), f"a {kind}, b {kind}")
    return small.union(across)


def _compare(percent: int):
    """Compare every left document with all right ones; one link to each other component is enough."""
    def work(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            sizes = right["shingles"].map(len).to_numpy()
            values, numbers = np.unique(np.concatenate(right["shingles"].to_list()), return_inverse=True)
            starts = np.cumsum(sizes) - sizes
            for doc, component, shingles in zip(left["id"], left["component"], left["shingles"]):
                own = np.isin(values, shingles, assume_unique=True).astype(np.int32)
                shared = np.add.reduceat(own[numbers], starts)
                near = 100 * shared >= percent * (sizes + len(shingles) - shared)
                near = right[near & (right["component"] != component).to_numpy()].drop_duplicates("component")
                found += [(doc, other) for other in near["id"]]
        return pd.DataFrame(found, columns=["a", "b"])
    return work


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(id, n_shingles, component)`` for every row of ``docs``.

    Documents are linked when their sets of ``shingle_words``-word shingles
    (A-Z in lower case) share at least ``percent`` percent of their union;
    ``component`` is the smallest id that links reach.  A text with fewer words
    is one shingle.  Null texts and texts without words have no shingles and
    are linked with nothing.  Ids should be unique and not null: rows with the
    same id count as one document with several texts.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    signed = stored(map_batches(texts, _signatures(shingle_words),
                                f"id {id_type}, n long, same binary, parts array<long>"), "signatures")
    distinct = (signed.where("n > 0").groupBy("same")
                .agg(F.min("id").alias("id"), F.any_value("n").alias("n"), F.any_value("parts").alias("parts")))
    entries = (distinct.select("id", "n", "parts", F.posexplode("parts").alias("i", "first"))
               .select("id", "n", "i", "first", F.posexplode(F.slice("parts", F.col("i") + 2, COLLECTIONS))
                       .alias("j", "second"))
               .select(F.xxhash64("i", "j", "first", "second").alias("key"), "id", "n"))
    shared = (entries.groupBy("key").agg(F.min("id").alias("centre"), F.max("id").alias("other"))
              .where("centre != other").select("key", "centre"))
    buckets = stored(entries.join(by_key(shared), "key"), "buckets")

    # Each document against the bucket centre that it shares most tables with.
    stars = (buckets.where("id != centre").groupBy("id", "centre").agg(F.count(F.lit(1)).alias("tables"))
             .groupBy("id").agg(F.max(F.struct("tables", "centre"))["centre"].alias("centre"))
             .select(F.col("centre").alias("a"), F.col("id").alias("b")))
    members = buckets.select("id").distinct()
    sets = stored(map_batches(texts.join(by_key(members), "id", "left_semi"), _sets(shingle_words),
                              f"id {id_type}, shingles array<long>"), "shingle-sets")
    links = stored(_confirmed(stars, sets, percent), "near-links")
    groups = components(links)

    # Then against one member of each bucket, picked by a hash; a few turns join nearly all that belongs together.
    for turn in range(PARTNER_TURNS):
        labelled = _labelled(buckets, groups)
        partners = labelled.groupBy("key").agg(F.min(F.struct(
            F.xxhash64("id", F.lit(turn)).alias("order"), F.col("id").alias("other"),
            F.col("component").alias("other_component"))).alias("p")).select("key", "p.*")
        links = links.union(stored(_confirmed(_pairs(labelled.join(by_key(partners), "key")), sets, percent), "near-links"))
        groups = components(links)

    links = links.union(stored(_links_across(_labelled(buckets, groups), sets, percent), "near-links"))
    groups = components(links)

    classes = (distinct.select("same", F.col("id").alias("first")).join(
        by_key(groups), F.col("first") == F.col("id"), "left").select("same", F.coalesce("component", "first").alias("component")))
    return (signed.select("id", "n", "same").join(by_key(classes), "same", "left")
            .select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on two-word shingles; its smallest document is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs, shingle_words=2).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"))
