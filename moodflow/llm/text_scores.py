"""Score texts with a language model learned from a part of them.

A text is its words in lower case and an end mark.  The model reads it in order
and adds up the number of bits that it takes (see ``context_mixing``).  Before
that all learned texts are read twice: for the choices that make up a letter,
and to count how these choices went after each context.

Word counts serve for a simple score to compare with.  Texts never move between
machines for it.  Every batch of documents becomes one row with its distinct
words; only these words are counted and sent back to their batch, so the traffic
follows the vocabulary of the batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.llm.common import map_batches, read_table, stored, text_bytes
from moodflow.llm.context_mixing import TABLES, LetterCode, MixingModel, count_choices, count_pairs, join, new_counts, pack_counts

BATCH_ROWS = 2000
READ_ROWS = 256
PART = 1 << 17  # counts that move together
END = b""


def _pack(batch: pa.RecordBatch, model: MixingModel) -> pa.RecordBatch:
    """One row for a batch of documents, with their scores and the distinct words of each as numbers."""
    number: dict[bytes, int] = {}
    new = count()
    tokens, codes, times, distinct, scores, waiting = [], [], [], [], [], []
    learn = np.array(batch.column("learn").to_pylist(), bool)
    texts = text_bytes(batch.column("text"))
    for text in texts:
        words = text.lower().split()
        waiting.append(join(words))
        if len(waiting) == READ_ROWS:
            scores.append(model.read(waiting))
            waiting = []
        words.append(END)
        for w in dict.fromkeys(words):
            if w not in number:
                number[w] = next(new)
        code = np.fromiter(map(number.__getitem__, words), np.int32, len(words))
        kinds, n = np.unique(code, return_counts=True)
        tokens.append(len(code))
        distinct.append(len(kinds))
        codes.append(kinds)
        times.append(n.astype(np.int32))
    scores.append(model.read(waiting))
    all_codes, all_times = np.concatenate(codes), np.concatenate(times)
    learned = np.bincount(all_codes, all_times * np.repeat(learn, distinct), len(number)).astype(np.int64)
    ids = batch.column("id")
    one = lambda values, kind: pa.array([values], pa.list_(kind))
    return pa.record_batch([
        one(ids.to_pylist(), ids.type), one(learn.tolist(), pa.bool_()),
        one([len(t) for t in texts], pa.int64()), one(tokens, pa.int64()), one(distinct, pa.int32()),
        pa.array([np.diff(all_codes, prepend=np.int32(0)).tobytes()], pa.binary()), pa.array([all_times.tobytes()], pa.binary()),
        one(list(number), pa.binary()), one(learned, pa.int64()), one(np.concatenate(scores), pa.float64())],
        names=["ids", "learn", "bytes", "tokens", "distinct", "codes", "times", "words", "learned", "score"])


def _normal_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    for batch in batches:
        for start in range(0, batch.num_rows, READ_ROWS):
            yield [join(t.lower().split()) for t in text_bytes(batch.column("text").slice(start, READ_ROWS))]


def _letter_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs = sum(map(count_pairs, _normal_texts(batches)), np.zeros(1 << 16, np.int64))
    found = np.flatnonzero(pairs)
    yield pa.record_batch([pa.array(found), pa.array(pairs[found])], names=["pair", "n"])


def _count_parts(batches: Iterator[pa.RecordBatch], code: LetterCode) -> Iterator[pa.RecordBatch]:
    """The counts over all texts of a partition, in compressed parts."""
    counts = None
    for texts in _normal_texts(batches):
        if counts is None:
            counts = new_counts(code)
        count_choices(code, texts, counts)
    if counts is not None:
        for k, part in enumerate(counts.reshape(-1, PART)):
            # The low bytes of all counts come first, then the higher ones, which are mostly zero.
            planes = np.ascontiguousarray(part.view(np.uint8).reshape(-1, 4).T)
            yield pa.record_batch([pa.array([k], pa.int32()), pa.array([pa.compress(planes.tobytes(), "zstd", asbytes=True)])],
                                  names=["part", "counts"])


def _add_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, packed in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
            planes = np.frombuffer(pa.decompress(packed, 4 * PART, "zstd", asbytes=True), np.uint8).reshape(4, -1)
            part = np.ascontiguousarray(planes.T).view(np.int32).ravel()
            sums[k] = sums[k] + part if k in sums else part.astype(np.int64)
    for k, part in sums.items():
        yield pa.record_batch([pa.array([k], pa.int32()), pa.array([pack_counts(part).tobytes()])], names=["part", "counts"])


def train_mixing(texts: DataFrame) -> MixingModel:
    """Learn from all texts."""
    pairs = np.zeros(1 << 16, np.int64)
    found = texts.mapInArrow(_letter_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    code = LetterCode(pairs)
    shared = texts.sparkSession.sparkContext.broadcast(code)
    parts = (texts.mapInArrow(lambda batches: _count_parts(batches, shared.value), "part int, counts binary").repartition("part")
             .mapInArrow(_add_parts, "part int, counts binary").toArrow())
    tables = np.tile(pack_counts(np.zeros(2, np.int64)), TABLES << code.slot_bits)
    for k, part in zip(parts["part"].to_pylist(), parts["counts"].to_pylist()):
        tables[k * PART // 2:(k + 1) * PART // 2] = np.frombuffer(part, np.uint8)
    return MixingModel(code, tables)


def score_texts(docs: DataFrame, learn: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return one row of scores for every row of ``docs``.

    The model learns from the rows where the boolean column ``learn`` is true.
    Columns: ``id``, ``learned``, ``n_tokens`` with the end mark, ``n_known``
    (tokens that were learned), ``train_tokens``, ``base_score`` (log10
    probability under add-one word counts), ``score`` (under this model) and
    ``bits_per_byte``, null for an empty text.  A null text is empty and has
    only the end mark.  If nothing is learned, only
    the text itself teaches the model.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(learn), F.lit(False)).alias("learn"),
                       F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(train_mixing(rows.where("learn").select("text")))

    batches = map_batches(rows, lambda batch: _pack(batch, model.value), f"ids array<{kind}>, learn array<boolean>, bytes array<long>, "
                                "tokens array<long>, distinct array<int>, codes binary, "
                                "times binary, words array<binary>, learned array<long>, score array<double>", rows=BATCH_ROWS)
    # Batches can be equal, so each gets a number of its own, which is stored with it.
    packed = stored(batches.withColumn("batch", F.monotonically_increasing_id()), "packed-texts")
    words = packed.select("batch", F.posexplode(F.arrays_zip("words", "learned")).alias("code", "w")).select(
        "batch", "code", F.col("w.words").alias("word"), F.col("w.learned").alias("n"))
    vocabulary = stored(words.groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    totals = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    n_tokens, n_words = totals
    slices = (words.select("batch", "code", "word").join(vocabulary, "word")
              .groupBy("batch").agg(F.collect_list(F.struct("code", "n")).alias("slice")))

    def total(batch: pa.RecordBatch) -> pa.RecordBatch:
        row = {name: batch.column(name)[0] for name in batch.schema.names}
        part = row["slice"].values
        order = np.argsort(part.field(0).to_numpy())
        n = part.field(1).to_numpy()[order]
        # The words of a text are in order, so the steps between them are stored; they are small.
        codes, times = np.cumsum(np.frombuffer(row["codes"].as_py(), np.int32)), np.frombuffer(row["times"].as_py(), np.int32)
        distinct = row["distinct"].values.to_numpy()
        first = np.cumsum(distinct) - distinct
        base = np.add.reduceat(times * np.log10((n[codes] + 1) / (n_tokens + n_words + 1)), first)
        known = np.add.reduceat(times * (n[codes] > 0), first)
        score = row["score"].values.to_numpy()
        size = row["bytes"].values.to_numpy()
        bits = pa.array(-score / np.log(2) / np.maximum(size, 1), mask=size == 0)
        return pa.record_batch([
            row["ids"].values, row["learn"].values, row["tokens"].values, pa.array(known.astype(np.int64)),
            pa.array(np.full(len(size), n_tokens, np.int64)), pa.array(base), pa.array(score / np.log(10)), bits],
            names=["id", "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"])

    return map_batches(packed.drop("words", "learned").join(slices, "batch"), total,
                       f"id {kind}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
                       "score double, bits_per_byte double", rows=1)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model that learned from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("learn", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2)
    return score_texts(docs, "learn").select(
        F.col("id").alias("doc_id"), (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score", "bits_per_byte")
