"""Find passages of a benchmark in documents with one FM-index per shard.

A shard is a batch of documents.  Its words become numbers, a suffix array and
the Burrows-Wheeler transform are built over them, and a wavelet matrix counts
how often a word occurs before a position.  All test phrases are searched
backwards at once; occurrences are located from sampled suffix positions and
merged into spans.  Words that no test phrase has cannot be part of an
occurrence, so they only separate the stretches that are indexed.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.llm.common import map_batches, read_table, row_texts

# Bytes of words: digits, letters (in lower case) and everything beyond ASCII.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                   for c in range(256))
SHARD_WORDS = 1_000_000
BLOCK_WORDS = 2_000_000
SAMPLE_STEP = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by doubling the sorted prefix length until all ranks differ."""
    n = len(symbols)
    rank, width = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1
    while True:
        after = np.zeros(n, np.int64)
        after[:n - width] = rank[width:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        width *= 2
        if n == 0 or rank[order[-1]] == n - 1 or width >= n:
            return order


class WaveletMatrix:
    """Counts a symbol before a position with one bit vector for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]).astype(np.int32),
                                len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        start = np.zeros_like(end)
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - start


class FMIndex:
    """Full-text index over non-negative numbers; 0 must end the text and separate its stretches."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        order = suffix_array(symbols)
        self.last = symbols[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=n_symbols))])
        self.wavelet = WaveletMatrix(self.last, max(1, int(n_symbols - 1).bit_length()))
        self.sampled = (order % SAMPLE_STEP == 0) | (self.last == 0)
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]
        self.size = len(symbols)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the suffix array that start with each phrase; phrases are padded at the left."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        width = phrases.shape[1]
        for back in range(1, width + 1):
            live = np.flatnonzero((lengths >= back) & (high > low))
            if not len(live):
                break
            word = phrases[live, width - back]
            low[live] = self.before[word] + self.wavelet.rank(word, low[live])
            high[live] = self.before[word] + self.wavelet.rank(word, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows, walking back to the nearest sampled suffix."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(far := np.flatnonzero(~self.sampled[rows])):
            word = self.last[rows[far]]
            rows[far] = self.before[word] + self.wavelet.rank(word, rows[far])
            steps[far] += 1
        return self.samples[self.sample_rank[rows]] + steps


class Phrases:
    """Windows of the test items as padded rows of word numbers."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        seen: dict[tuple[int, ...], set[int]] = {}
        self.items: list[str] = []
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in text.translate(WORD_BYTES).split()]
            self.items.append(item)
            for k in range(max(len(words) - window, 0) + 1 if words else 0):
                seen.setdefault(tuple(words[k:k + window]), set()).add(len(self.items) - 1)
        self.lengths = np.array([len(p) for p in seen], np.int64)
        self.rows = np.zeros((len(seen), window), np.int64)
        for row, phrase in zip(self.rows, seen):
            row[window - len(phrase):] = phrase
        self.owners = [sorted(s) for s in seen.values()]
        self.shortest = int(self.lengths.min()) if seen else 0

    def find(self, texts: list[bytes]) -> list[tuple[int, np.ndarray, set[int]]]:
        """For each text: its number of words, which words are hit, and the items found."""
        out, shard, size = [], [], 0
        for text in texts:
            words = text.translate(WORD_BYTES).split()
            shard.append(np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words)))
            size += len(words)
            if size >= SHARD_WORDS:
                out += self._find_in_shard(shard)
                shard, size = [], 0
        return out + self._find_in_shard(shard)

    def _find_in_shard(self, shard: list[np.ndarray]) -> list[tuple[int, np.ndarray, set[int]]]:
        ends = np.cumsum([len(d) + 1 for d in shard], dtype=np.int64)
        text = np.concatenate([x for d in shard for x in (d, [0])]).astype(np.int64) if shard else np.zeros(0, np.int64)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], text > 0, [False]]).astype(np.int8)))
        first, last = edges[::2], edges[1::2]
        known = last - first >= max(self.shortest, 1)
        change = np.zeros(len(text) + 1, np.int64)
        change[first[known]], change[last[known]] = 1, -1
        inside = np.cumsum(change)[:-1] > 0
        inside[last[known]] = True  # the separator after each stretch
        places = np.flatnonzero(inside)
        found: dict[int, set[int]] = {}
        cover = np.zeros(len(text) + 1, np.int64)
        if len(places) and len(self.rows):
            index = FMIndex(text[places], len(self.numbers) + 1)
            low, high = index.search(self.rows, self.lengths)
            hit = np.flatnonzero(high > low)
            counts = high[hit] - low[hit]
            rows = np.repeat(low[hit] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            start, which = places[index.locate(rows)], np.repeat(hit, counts)
            np.add.at(cover, start, 1)
            np.add.at(cover, start + self.lengths[which], -1)
            docs = np.searchsorted(ends, start, side="right")
            for doc, phrase in np.unique(np.stack([docs, which], 1), axis=0).tolist():
                found.setdefault(doc, set()).update(self.owners[phrase])
        covered = np.cumsum(cover)[:-1] > 0
        return [(len(d), covered[end - 1 - len(d):end - 1], found.get(k, set()))
                for k, (d, end) in enumerate(zip(shard, ends.tolist()))]


def _item_blocks(items: DataFrame) -> list[list[tuple[str, bytes]]]:
    """The test items in blocks of bounded size, whatever the size of the benchmark."""
    blocks, size = [[]], 0
    for item, text in items.toLocalIterator():
        blocks[-1].append((item, text.encode()))
        size += text.count(" ") + 1
        if size >= BLOCK_WORDS:
            blocks.append([])
            size = 0
    return blocks


def find_test_passages(docs: DataFrame, items: DataFrame, window: int = 13, text_col: str = "text",
                       item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Return ``(row, n_words, spans, items)`` for every row of ``docs``.

    ``row`` is the whole input row as a struct.  A phrase is ``window``
    consecutive words of an item, or the whole item if it is shorter; an item
    without words has none.  ``spans`` are the merged stretches of document
    words (first, end exclusive) inside any occurrence, ``items`` the ids, as
    strings in order, of the items whose phrases occur.  A null text has no
    words, items without id are reported as ``null``, repeated items once.  The
    items are taken in blocks of bounded size, each searched in all documents.
    """
    fields = "n_words long, spans array<struct<first: int, end: int>>, items array<string>"
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    out = docs.select(row.alias("row"), F.lit(0).cast("long").alias("n_words"),
                      F.expr("cast(array() as array<struct<first: int, end: int>>)").alias("spans"),
                      F.expr("cast(array() as array<string>)").alias("items"))
    schema = f"row {docs.select(row.alias('row')).schema[0].dataType.simpleString()}, {fields}"
    block_items = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("null")),
                               F.coalesce(F.col(item_text), F.lit("")))
    for block in _item_blocks(block_items):
        out = map_batches(out, _Search(docs.sparkSession.sparkContext.broadcast((block, window)), text_col), schema,
                          rows=10_000)
    return out


class _Search:
    """Adds the hits of one block of items to a batch of documents."""

    def __init__(self, block, text_col: str):
        self.block, self.text_col = block, text_col
        self.phrases = None

    def __getstate__(self):
        return {"block": self.block, "text_col": self.text_col, "phrases": None}

    def __call__(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        if self.phrases is None:
            self.phrases = Phrases(*self.block.value)
        names, spans, items, counts = self.phrases.items, [], [], []
        earlier = zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist())
        for (n, hit, found), (old_spans, old_items) in zip(self.phrases.find(row_texts(batch, self.text_col)), earlier):
            for s in old_spans:
                hit[s["first"]:s["end"]] = True
            edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))).tolist()
            counts.append(n)
            spans.append([{"first": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
            items.append(sorted({names[k] for k in found} | set(old_items)))
        types = {name: batch.schema.field(name).type for name in ("spans", "items")}
        return pa.record_batch([batch.column("row"), pa.array(counts, pa.int64()),
                                pa.array(spans, types["spans"]), pa.array(items, types["items"])],
                               names=["row", "n_words", "spans", "items"])


def hit_words(spans="spans"):
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])


def is_contaminated(n_words="n_words", n_hit="n_hit"):
    """A twentieth of the words or more lies in test passages."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is taken from the benchmark, and from which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_test_passages(docs, read_table(spark, data_dir, "benchmark"))
    return (found.select("row.doc_id", "n_words", hit_words().alias("n_hit"),
                         F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"))
            .withColumn("contaminated", is_contaminated()))
