"""Language identification for texts that may mix several languages.

Every word gets a likelihood under each language from its letter n-grams.  For
each document, expectation-maximisation finds the proportions of the languages
that explain its words best.  A further language is only taken into the set if
it raises the likelihood by more than a penalty that grows with the length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.llm.common import map_batches, read_table, row_texts, text_bytes

BITS = 16
TURNS = 8
# Letters of words: a-z and everything beyond ASCII; all else separates words.
LETTERS = bytes(c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
UNDETERMINED = "und"
BLOCK_BYTES = 1 << 20


def text_blocks(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in order, in blocks that end once they hold ``BLOCK_BYTES``; this bounds the arrays over letters."""
    start = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size >= BLOCK_BYTES or end == len(texts):
            yield texts[start:end]
            start, size = end, 0


def word_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed three-byte grams around every letter, where each word starts in them, and each word's text."""
    data = np.frombuffer(b"  " + b"  ".join(t.lower().translate(LETTERS) for t in texts) + b"  ", np.uint8)
    letter = data != 32
    at = np.flatnonzero(letter)
    wide = data.astype(np.uint32)
    grams = (wide[at - 1] << 16 | wide[at] << 8 | wide[at + 1]) * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)
    starts = np.flatnonzero(~letter[at - 1])
    ends = np.cumsum([len(t) + 2 for t in texts])
    return grams, starts, np.searchsorted(ends, at[starts] - 2, side="right")


class LanguageModel:
    """Log-likelihoods of hashed n-grams, by language."""

    def __init__(self, names: list[str], counts: np.ndarray, penalty: float):
        self.names = names
        self.penalty = penalty
        counts = counts + 0.5
        self.scores = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32).T.copy()

    def proportions(self, texts: list[bytes]) -> np.ndarray:
        """Share of each language in each text; all zero for a text without letters."""
        shares = np.zeros((len(texts), len(self.names)), np.float32)
        grams, starts, doc = word_grams(texts)
        if not len(starts) or not self.names:
            return shares
        words = np.add.reduceat(self.scores[grams], starts, axis=0)
        best = words.max(axis=1)
        likely = np.exp(words - best[:, None])
        present, first = np.unique(doc, return_index=True)
        size = np.diff(np.append(first, len(doc)))
        base = np.add.reduceat(best.astype(np.float64), first)
        alone = np.add.reduceat(words.astype(np.float64), first, axis=0)
        top, single = alone.argmax(axis=1), alone.max(axis=1)
        chosen = np.zeros((len(present), len(self.names)), np.float32)
        chosen[np.arange(len(present)), top] = 1
        price = self.penalty * np.log(size + 1)

        everything, reached = self._fit(likely, first, size, np.ones_like(chosen))
        # No set explains a text better than all languages together, so only these can need a second one.
        mixed = np.flatnonzero(base + reached - price > single)
        order = np.argsort(-everything, axis=1, kind="stable")
        value = single.copy()
        for n in range(2, len(self.names) + 1):
            if not len(mixed):
                break
            rows = np.repeat(first[mixed] - np.cumsum(size[mixed]) + size[mixed], size[mixed]) + np.arange(size[mixed].sum())
            allowed = np.zeros((len(mixed), len(self.names)), np.float32)
            np.put_along_axis(allowed, order[mixed, :n], 1, axis=1)
            share, reached = self._fit(likely[rows], np.cumsum(size[mixed]) - size[mixed], size[mixed], allowed)
            gained = base[mixed] + reached - (n - 1) * price[mixed]
            better = gained > value[mixed]
            mixed, share = mixed[better], share[better]
            value[mixed], chosen[mixed] = gained[better], share
        shares[present] = chosen
        return shares

    @staticmethod
    def _fit(likely: np.ndarray, first: np.ndarray, size: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Proportions over the allowed languages, and the log-likelihood that they reach."""
        share = allowed / allowed.sum(axis=1, keepdims=True)
        for turn in range(TURNS + 1):
            part = likely * np.repeat(share, size, axis=0)
            total = np.maximum(part.sum(axis=1, keepdims=True), 1e-30)
            if turn == TURNS:
                return share, np.add.reduceat(np.log(total[:, 0]).astype(np.float64), first)
            share = np.add.reduceat(part / total, first, axis=0) / size[:, None]


def train_languages(labelled: DataFrame, rows_per_language: int = 5000, penalty: float = 3.0,
                    text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> LanguageModel:
    """Count n-grams of labelled texts.

    At most about ``rows_per_language`` texts are read for each language, picked
    by a hash of their id; a language with fewer is used whole.  Rows without
    text or language are left out.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"),
                           F.col(text_col).alias("text")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    names = sorted(sizes)
    if not names:
        return LanguageModel([], np.zeros((0, 1 << BITS)), penalty)
    share = F.create_map(*[F.lit(x) for n in names for x in (n, rows_per_language / sizes[n])])
    picked = rows.where(F.pmod(F.xxhash64("id", F.lit(11)), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        langs, texts, out = np.array(batch.column("lang").to_pylist()), text_bytes(batch.column("text")), []
        for lang in np.unique(langs):
            count = sum(np.bincount(word_grams(block)[0], minlength=1 << BITS)
                        for block in text_blocks([texts[k] for k in np.flatnonzero(langs == lang)]))
            out += [(str(lang), int(gram), int(count[gram])) for gram in np.flatnonzero(count)]
        columns = list(zip(*out)) or [(), (), ()]
        return pa.record_batch([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int32()),
                                pa.array(columns[2], pa.int64())], names=["lang", "gram", "n"])

    grams = (map_batches(picked.select("lang", "text"), work, "lang string, gram int, n long", rows=10_000)
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros((len(names), 1 << BITS))
    number = {name: k for k, name in enumerate(names)}
    counts[[number[x] for x in grams["lang"].to_pylist()], grams["gram"].to_numpy()] = grams["n"].to_numpy()
    return LanguageModel(names, counts, penalty)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Return ``(row, lang_pred, score, shares)`` for every row of ``docs``.

    ``row`` is the whole input row as a struct, ``shares`` the proportion of
    every language found, ``lang_pred`` the largest and ``score`` its share.  A
    text that is null or has no letter is ``und`` with score 0, and so is every
    text if nothing could be learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        model, found = shared.value, []
        lettered = [text if known else b"" for text, known in zip(row_texts(batch, text_col), batch.column("lettered").to_pylist())]
        for block in text_blocks(lettered):
            for share in model.proportions(block).tolist():
                found.append({name: s for name, s in zip(model.names, share) if s > 0.001})
        best = [max(f, key=f.get) if f else UNDETERMINED for f in found]
        return pa.record_batch(
            [batch.column("row"), pa.array(best, pa.string()), pa.array([min(1.0, f.get(b, 0.0)) for f, b in zip(found, best)], pa.float64()),
             pa.array([list(f.items()) for f in found], pa.map_(pa.string(), pa.float64()))],
            names=["row", "lang_pred", "score", "shares"])

    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                         F.col(text_col).rlike(r"\p{L}").alias("lettered"))
    kind = packed.schema["row"].dataType.simpleString()
    return map_batches(packed, work, f"row {kind}, lang_pred string, score double, shares map<string, double>")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, learned from the labels of two thirds of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    model = train_languages(docs.where(~F.col("held_out")))
    found = identify_languages(docs.select("doc_id", "held_out", "text"), model)
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score")
