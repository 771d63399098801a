"""Find the documents that match queries best, with an index of impact-ordered intervals.

The index is a table of segments.  A segment holds some megabytes of documents,
in the order of their ids, and one posting list for each term: the documents that
hold it and how often.

A search looks up the posting lists of its terms in every segment and builds a
range-maximum sparse table over their scores.  The sum of the maxima over an
interval of documents bounds the score of every document in it.  Intervals are
taken from the highest bound down.  Each is split at its document of maximum
impact, which is scored; those with few postings are scored whole.  The search of a segment
ends when no interval left can reach its best ``k`` documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from moodflow.llm.common import read_table, stored, text_bytes

SEGMENT_BYTES = 16 << 20
PIECE_BYTES = 1 << 20
FEW_POSTINGS = 4096  # adding up so many scores takes about as long as a few splits
TERMS_PER_BLOCK = 20_000

# Letters A-Z in lower case; all other ASCII characters but letters and digits are spaces.
LOWER_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, a megabyte at a time."""
    text = text.translate(LOWER_TERMS)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


class Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def segment_rows(segment: int, ids: list, texts: list[bytes], schema: pa.Schema) -> pa.RecordBatch:
    """Index rows of one segment: its documents with their lengths, then one row for every term."""
    order = sorted(range(len(ids)), key=lambda k: (ids[k] is None, ids[k]))
    numbers = Numbers()
    lengths, pairs = [], [np.empty(0, np.int64)]
    for place, k in enumerate(order):
        found = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in terms(texts[k])]
        lengths.append(sum(map(len, found)))
        pairs += [words * len(ids) + place for words in found]
    pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
    words, places = np.divmod(pairs, len(ids))
    bounds = np.append(0, np.searchsorted(words, np.arange(len(numbers)), "right"))
    holders = sum(n > 0 for n in lengths)

    def lists(of_documents, of_terms: np.ndarray) -> pa.ListArray:
        values = np.concatenate([of_documents, of_terms]).astype(np.int32)
        return pa.ListArray.from_arrays(np.append(0, bounds + len(ids)).astype(np.int32), values)
    columns = {
        "segment": np.full(len(numbers) + 1, segment),
        "term": [None, *(word.decode() for word in numbers)],
        "documents": np.append(holders, np.diff(bounds)),
        "ids": [[ids[k] for k in order], *[None] * len(numbers)],
        "places": lists(np.arange(len(ids)), places),
        "counts": lists(lengths, counts),
        "occurrences": np.append(sum(lengths), np.diff(np.append(0, np.cumsum(counts))[bounds])),
    }
    return pa.record_batch([column.cast(field.type) if isinstance(column := columns[field.name], pa.Array) else pa.array(column, field.type)
                            for field in schema], schema=schema)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Index all terms of all documents.

    Every segment has one row without a term: its documents' ``ids`` in order, their numbers of terms (``counts``),
    and how many ``documents`` have a term at all.  Its other rows give a term's ``places`` among these documents
    and its ``counts`` there.  Null and empty texts are documents without terms.  Every row is a document of its
    own, repeated ids included; documents without an id come last.  An empty table gives an empty index.
    """
    whole, many = T.LongType(), T.ArrayType(T.IntegerType())
    schema = T.StructType([
        T.StructField("segment", whole), T.StructField("term", T.StringType()), T.StructField("documents", whole),
        T.StructField("ids", T.ArrayType(docs.schema[id_col].dataType)), T.StructField("places", many),
        T.StructField("counts", many), T.StructField("occurrences", whole)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = count(TaskContext.get().partitionId() << 32)
        ids, texts, size = [], [], 0

        def finished() -> Iterator[pa.RecordBatch]:
            rows = segment_rows(next(segments), ids, texts, arrow)
            for start in range(0, rows.num_rows, 10_000):
                yield rows.slice(start, 10_000)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
                if size >= segment_bytes:
                    yield from finished()
                    ids, texts, size = [], [], 0
        if ids:
            yield from finished()
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def query_terms(queries: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``(query, term)``, each once, by the rules for terms of documents."""
    kind = T.StructType([T.StructField("query", queries.schema[id_col].dataType), T.StructField("term", T.StringType())])
    arrow = to_arrow_schema(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                for words in terms(text):
                    words = [word.decode() for word in dict.fromkeys(words)]
                    yield pa.record_batch([pa.array([query] * len(words), arrow.field(0).type), pa.array(words)], schema=arrow)
    return queries.select(id_col, text_col).mapInArrow(run, kind).distinct()


class ImpactTable:
    """Posting lists of one segment side by side, with the range maxima of their scores."""

    def __init__(self, places: list[np.ndarray], scores: list[np.ndarray], n_docs: int):
        self.n_docs = n_docs
        self.bounds = np.concatenate([[0], np.cumsum([len(p) for p in places])]).astype(np.int64)
        self.places = np.concatenate(places).astype(np.int64)
        self.scores = np.concatenate(scores)
        self.keys = self.places + np.repeat(np.arange(len(places)), np.diff(self.bounds)) * n_docs
        self.levels = [self.scores]
        while 2 << (len(self.levels) - 1) <= np.diff(self.bounds).max():
            below, half = self.levels[-1], 1 << (len(self.levels) - 1)
            level = below.copy()
            np.maximum(below[:-half], below[half:], out=level[:-half])
            self.levels.append(level)
        self.levels = np.stack(self.levels)

    def maxima(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The highest score of each posting list between two positions; 0 where there is none."""
        size = high - low
        level = np.frexp(np.maximum(size, 1))[1] - 1
        left = self.levels[level, np.minimum(low, len(self.scores) - 1)]
        right = self.levels[level, np.maximum(high - (1 << level), 0)]
        return np.where(size > 0, np.maximum(left, right), 0)

    def best(self, lists: np.ndarray, k: int) -> list[tuple[int, int]]:
        """``(score, place)`` of the ``k`` best documents by the sum over ``lists``; equal scores by place."""
        top: list[tuple[int, int]] = []  # a heap of (score, -place), worst first
        whole = self.bounds[lists], self.bounds[lists + 1]
        order = count()
        heap = [(-int(self.maxima(*whole).sum()), 0, next(order), self.n_docs, *whole)]

        def offer(score: int, place: int) -> None:
            if score > 0 and (len(top) < k or (score, -place) > top[0]):
                heappush(top, (score, -place))
                if len(top) > k:
                    heappop(top)

        while heap:
            bound, start, _, end, low, high = heappop(heap)
            if bound == 0 or (len(top) == k and (-bound, -start) < top[0]):
                break
            if (high - low).sum() <= FEW_POSTINGS:
                at = np.concatenate([np.arange(a, b) for a, b in zip(low.tolist(), high.tolist()) if b > a])
                sums = np.zeros(end - start, np.int64)
                np.add.at(sums, self.places[at] - start, self.scores[at])
                least = np.partition(sums, -k)[-k] if len(sums) > k else 0
                for place in np.flatnonzero(sums >= max(least, 1)).tolist():
                    offer(int(sums[place]), start + place)
                continue
            maxima = self.maxima(low, high)
            strongest = int(maxima.argmax())
            a, b = int(low[strongest]), int(high[strongest])
            split = int(self.places[a + int(self.scores[a:b].argmax())])
            at = np.searchsorted(self.keys, lists * self.n_docs + split)
            held = (at < high) & (self.places[np.minimum(at, len(self.places) - 1)] == split)
            offer(int(self.scores[at[held]].sum()), split)
            for part in ((start, split, low, at), (split + 1, end, at + held, high)):
                if part[1] > part[0]:
                    heappush(heap, (-int(self.maxima(part[2], part[3]).sum()), part[0], next(order), *part[1:]))
        return sorted(((score, -place) for score, place in top), key=lambda found: (-found[0], found[1]))


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query, rank, id, score)``: the ``k`` best documents of ``index`` for every query of :func:`query_terms`.

    ``index`` has to be a stored table.  Scores are whole numbers: each term of a query adds its weight times its
    damped frequency in the document, compared with the document's length.  Equal scores go by id, nulls last.
    Documents without any of the terms are not returned, and queries without a match have no rows.  Queries are
    searched in blocks of about ``TERMS_PER_BLOCK`` terms.
    """
    spark = index.sparkSession
    lists = index.where(F.col("term").isNotNull())
    n_docs, n_terms = index.where(F.col("term").isNull()).agg(F.sum("documents"), F.sum("occurrences")).first()
    if not n_docs:
        n_docs, n_terms = 0, 1
    queries = stored(queries, "search-terms")
    blocks = queries.count() // TERMS_PER_BLOCK + 1
    wanted = queries.select("term").distinct()
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.sum("documents") + 1))).cast("bigint")
    weights = lists.select("term", "documents").join(wanted, "term").groupBy("term").agg(weight.alias("weight"))
    block = F.pmod(F.xxhash64("query"), F.lit(blocks))
    # Stored, so that its size is known before the join: a few queries go to the postings, which then need no shuffle.
    asked = stored(queries.join(weights, "term").groupBy(block.alias("block"), "term", "weight")
                   .agg(F.collect_list("query").alias("queries")), "search-weights")
    postings = lists.join(asked, "term").select("segment", "block", "weight", "queries", "places", "counts")
    segments = (index.where(F.col("term").isNull())
                .select("segment", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")).alias("block"),
                        "ids", "places", "counts"))
    kinds = {"query": queries.schema["query"].dataType, "id": index.schema["ids"].dataType.elementType, "score": T.LongType()}
    schema = T.StructType([T.StructField(name, kind) for name, kind in kinds.items()])

    def search_segment(rows: pd.DataFrame) -> pd.DataFrame:
        documents = rows[rows["ids"].notna()].iloc[0]
        found = rows[rows["ids"].isna()]
        norm = 10 + 90 * documents["counts"].astype(np.int64) * n_docs // n_terms
        places = found["places"].tolist()
        scores = [w * (1_000_000_000 * tf.astype(np.int64) // (1000 * tf.astype(np.int64) + 8 * norm[p]))
                  for w, tf, p in zip(found["weight"].astype(int), found["counts"], places)]
        by_query: dict = {}
        for number, asking in enumerate(found["queries"]):
            for query in asking:
                by_query.setdefault(query, []).append(number)
        out = []
        if places:
            table = ImpactTable(places, scores, len(norm))
            out = [(query, documents["ids"][place], score) for query, numbers in by_query.items()
                   for score, place in table.best(np.array(numbers), k)]
        return pd.DataFrame(out, columns=list(kinds))

    best = (postings.unionByName(segments, allowMissingColumns=True).groupBy("segment", "block")
            .applyInPandas(search_segment, schema))
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return (best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query", "rank", "id", "score"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    index = stored(build_index(read_table(spark, data_dir, "documents")), "search-index")
    found = search(index, query_terms(read_table(spark, data_dir, "benchmark")))
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
