"""Ranked search compared with scoring every document."""

import math
import random
import re
import string
from collections import Counter

import numpy as np

from moodflow.llm.common import stored
from moodflow.llm.ranked_search import ImpactTable, build_index, query_terms, search

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def terms(text):
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(LOWER))


def score_all(docs, queries, k=10):
    docs = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    held = Counter(term for _, counts in docs for term in counts)
    n, total = sum(bool(c) for _, c in docs), sum(sum(c.values()) for _, c in docs)
    ranked = []
    for query, text in queries:
        scores = []
        for doc_id, counts in docs:
            norm = 10 + 90 * sum(counts.values()) * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * norm)) for t in set(terms(text)) if counts[t])
            if score:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        ranked += [(query, rank, found[-1], -found[0]) for rank, found in enumerate(sorted(scores)[:k], 1)]
    return ranked


def found(spark, docs, queries, segment_bytes):
    docs = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, term string")
    queries = spark.createDataFrame(queries, "item_id string, text string")
    index = stored(build_index(docs, segment_bytes=segment_bytes), "test-index")
    return sorted(tuple(r) for r in search(index, query_terms(queries)).collect())


def test_finds_what_scoring_every_document_finds(spark):
    rng = random.Random(5)
    words = ["Ärger", "été", "don", "t", "A1", "a1", "of", "the", *(f"w{k}" for k in range(60))]

    def text(n):
        return rng.choice([" ", "-", "'"]).join(words[min(int(rng.expovariate(0.08)), len(words) - 1)] for _ in range(n))
    docs = [(k, text(rng.randrange(1, 60))) for k in range(700)]
    docs += [(1000 + k, docs[3][1]) for k in range(300)]  # equal scores
    docs += [(5, docs[5][1]), (None, docs[3][1]), (2000, None), (2001, ""), (2002, "?!"), (2003, "w1 " * 400_000)]
    queries = [(str(k), text(12)) for k in range(15)] + [("copy", docs[3][1]), ("none", None), ("new", "unheard"), ("rare", "w59 w58")]
    want = sorted(score_all(docs, queries))
    assert found(spark, docs, queries, 1 << 24) == want
    assert found(spark, docs, queries, 2000) == want


def test_empty_tables(spark):
    assert found(spark, [], [("q", "a")], 1000) == []
    assert found(spark, [(1, None)], [("q", "a")], 1000) == []
    assert found(spark, [(1, "a b")], [], 1000) == []


def test_few_bounds_are_needed():
    rng = np.random.default_rng(3)
    for n_docs, most in ((2_000, 1), (60_000, 400)):
        places = [np.flatnonzero(rng.random(n_docs) < share) for share in (0.5, 0.3, 0.1, 0.01)]
        scores = [rng.integers(1, 100, len(p)) * weight for p, weight in zip(places, (1, 2, 5, 20))]
        table, bounds = ImpactTable(places, scores, n_docs), []
        table.maxima = lambda low, high, of=table.maxima: bounds.append(0) or of(low, high)
        sums = np.zeros(n_docs, int)
        for p, s in zip(places, scores):
            sums[p] += s
        assert table.best(np.arange(4), 10) == sorted(((s, p) for p, s in enumerate(sums.tolist())), key=lambda x: (-x[0], x[1]))[:10]
        assert len(bounds) <= most
