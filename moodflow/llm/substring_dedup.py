"""Remove long word passages that occur more than once anywhere.

Passages are found from anchors.  A difference cover is a set of residues such
that any two positions, moved on together by less than one period, both land on
it.  So if the same long passage starts at two places, it holds the same anchor
at the same distance from both starts, although only a few positions of each
period are hashed.  Anchors that occur twice are then extended: every window
around one is hashed in full and counts as repeated if it occurs again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodflow.llm.common import WordHashes, map_batches, read_table, text_bytes, window_hashes

# Perfect difference covers: residues by period.
COVERS = {21: (0, 1, 6, 8, 18), 13: (0, 1, 3, 9), 7: (0, 1, 3), 3: (0, 1), 1: (0,)}
BLOCK_WORDS = 1_000_000


def cover_for(length: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves anchors of at least a third of the passage."""
    return next((p, c) for p, c in COVERS.items() if length - p + 1 >= max(1, length // 3))


def _anchors(length: int):
    """Rows of ``(key, doc, places)`` with the anchors, or the full windows around known anchors."""
    period, residues = cover_for(length)
    on_cover = np.isin(np.arange(period), residues)
    hashes = WordHashes()

    def windows(text: bytes, known: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        words = hashes.of(text.split())
        if known is None:
            keys = window_hashes(words, length - period + 1)
            places = np.flatnonzero(np.resize(on_cover, len(keys)))
        else:
            keys = window_hashes(words, length)
            near = np.zeros(len(words) + 1, np.int64)
            np.add.at(near, np.maximum(known - period + 1, 0), 1)
            np.add.at(near, known + 1, -1)
            places = np.flatnonzero(np.cumsum(near)[:len(keys)] > 0)
        return keys[places], places

    def rows(ids: list, keys: list[np.ndarray], places: list[np.ndarray], kind: pa.DataType) -> pa.RecordBatch:
        key, place = np.concatenate(keys), np.concatenate(places)
        doc = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[True], key[order][1:] != key[order][:-1]])[:len(key)]
        group = np.cumsum(new) - 1
        repeated = np.empty(len(key), bool)
        repeated[order] = np.bincount(group)[group] > 1 if len(key) else False
        # A key met twice right here needs no partner from elsewhere: its places are known to be
        # repeated and travel under running numbers, which spread evenly and compress well; one row
        # without a document tells the others.
        witness = order[new & repeated[order]]
        first = key[:1] & np.uint64(0xFFFFFFFF00000000)
        spread = np.where(repeated, np.arange(len(key), dtype=np.uint64) + first, key) if len(key) else key
        ids = pa.array(ids, kind)
        return pa.record_batch([
            pa.array(np.concatenate([spread, key[witness]]).view(np.int64)),
            pa.concat_arrays([ids.take(pa.array(doc)), pa.nulls(len(witness), kind)]),
            pa.array(np.concatenate([place, np.zeros(len(witness), np.int64)]).astype(np.int32)),
            pa.array(np.concatenate([repeated, np.ones(len(witness), bool)]))],
            names=["key", "id", "place", "repeated"])

    def run(batches):
        for batch in batches:
            extend = "places" in batch.schema.names
            if extend:
                batch = batch.filter(batch.column("places").is_valid())
            known = ([np.array(at, np.int64) for at in batch.column("places").to_pylist()] if extend
                     else [None] * batch.num_rows)
            ids, keys, places, size = [], [], [], 0
            for doc, text, at in zip(batch.column("id").to_pylist(), text_bytes(batch.column("text")), known):
                key, place = windows(text, at)
                ids.append(doc)
                keys.append(key)
                places.append(place)
                size += len(key)
                if size >= BLOCK_WORDS:
                    yield rows(ids, keys, places, batch.column("id").type)
                    ids, keys, places, size = [], [], [], 0
            if ids:
                yield rows(ids, keys, places, batch.column("id").type)
    return run


def _repeated_places(texts: DataFrame, length: int) -> DataFrame:
    """``(id, places)``: where anchors, or windows, start that also start elsewhere."""
    kind = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(_anchors(length), f"key long, id {kind}, place int, repeated boolean")
    by_key = Window.partitionBy("key")
    return (found.withColumn("again", F.max("repeated").over(by_key) | (F.count(F.lit(1)).over(by_key) > 1))
            .where("again and id is not null").groupBy("id").agg(F.collect_list("place").alias("places")))


def _removal(length: int):
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, removed, kept = [], [], []
        for text, places in zip(text_bytes(batch.column("text")), batch.column("places").to_pylist()):
            words = text.split()
            cover = np.zeros(len(words) + 1, np.int64)
            at = np.array(places or [], np.int64)
            np.add.at(cover, at, 1)
            np.add.at(cover, at + length, -1)
            gone = np.cumsum(cover)[:-1] > 0
            counts.append(len(words))
            removed.append(int(gone.sum()))
            kept.append(b" ".join(w for w, g in zip(words, gone.tolist()) if not g) if len(at) else b" ".join(words))
        return pa.record_batch([batch.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                pa.array(kept, pa.binary()).cast(pa.string())],
                               names=["id", "n_words", "n_removed", "kept"])
    return work


def drop_repeated_passages(docs: DataFrame, length: int = 35, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Return ``(id, n_words, n_removed, kept)`` for every row of ``docs``.

    Every word inside a window of ``length`` consecutive words whose sequence
    also starts elsewhere, in the same document or another, is removed; the
    other words are joined by one space.  Words are split at ASCII white space
    and compared as they are.  Texts that are null or shorter than a window
    lose nothing.  Ids should be unique and not null.
    """
    texts = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")))
    kind = texts.schema["id"].dataType.simpleString()
    anchors = _repeated_places(texts, length)
    # Left joins on both sides, so that Spark shuffles the texts once and uses them twice.
    windows = _repeated_places(texts.join(anchors, "id", "left"), length)
    return map_batches(texts.join(windows, "id", "left"), _removal(length),
                       f"id {kind}, n_words long, n_removed long, kept string")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and the digest of what is left of every document without repeated passages."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed",
        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
