"""Plain Python versions of the operators, to compare small results with."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SPACE_WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def line_dedup(docs, min_chars=40, min_documents=5):
    holders = defaultdict(set)
    key = lambda line: line.strip("\x20\x09\x0a\x0b\x0c\x0d").translate(LOWER)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(doc)
    out = []
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < min_documents or max(holders[key(x)]) == doc]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def contamination(docs, items, window=13):
    phrases = defaultdict(set)
    for item, text in items:
        words = PLAIN_WORD.findall((text or "").translate(LOWER))
        for k in range(max(len(words) - window, 0) + 1 if words else 0):
            phrases[tuple(words[k:k + window])].add(str(item))
    lengths = {len(p) for p in phrases}
    out = []
    for doc, text in docs:
        words, hit, found = PLAIN_WORD.findall((text or "").translate(LOWER)), set(), set()
        for n in lengths:
            for k in range(len(words) - n + 1):
                if owners := phrases.get(tuple(words[k:k + n])):
                    hit.update(range(k, k + n))
                    found |= owners
        out.append((doc, len(words), len(hit), sorted(found)))
    return out


def near_components(docs, shingle=5, percent=80):
    sets = {}
    for doc, text in docs:
        words = SPACE_WORD.findall((text or "").translate(LOWER))
        n = min(shingle, len(words))
        sets[doc] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if words else set()
    root = {doc: doc for doc in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            x, y = sets[a], sets[b]
            if x and y and 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                shared = len(x & y)
                if 100 * shared >= percent * (len(x) + len(y) - shared):
                    low, high = sorted((find(a), find(b)))
                    root[high] = low
    return [(doc, len(sets[doc]), find(doc)) for doc in ids]


def repeated_passages(docs, length=35):
    words = {doc: SPACE_WORD.findall(text or "") for doc, text in docs}
    starts = Counter(tuple(w[k:k + length]) for w in words.values() for k in range(len(w) - length + 1))
    out = []
    for doc, w in words.items():
        gone = set()
        for k in range(len(w) - length + 1):
            if starts[tuple(w[k:k + length])] > 1:
                gone.update(range(k, k + length))
        out.append((doc, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def inner_products(vectors, queries, k=20):
    """Exact nearest vectors as ``{query: [(id, score)]}``, from lists of ``(id, vector)``."""
    import math
    out = {}
    for q, x in queries:
        scored = sorted((-math.fsum(a * b for a, b in zip(x, y)), v) for v, y in vectors if v != q)
        out[q] = [(v, -s) for s, v in scored[:k]]
    return out


def _luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def personal_data(docs):
    """Strict spans as ``(doc, [(first, kind, last)])``, kinds numbered email, ip, card, phone."""
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    out = []
    for doc, text in docs:
        spans = []
        for kind, pattern in enumerate(patterns):
            for m in re.finditer(pattern, text or ""):
                digits = re.sub("[^0-9]", "", m[0])
                if (kind == 0 or kind == 1 and max(map(int, m[0].split("."))) <= 255
                        or kind == 2 and 12 <= len(digits) <= 19 and _luhn(digits)
                        or kind == 3 and 9 <= len(digits) <= 15):
                    spans.append((m.start(), kind, m.end()))
        out.append((doc, sorted(spans)))
    return out


def unigram_scores(docs, learn):
    """``(doc, tokens, known, training tokens, add-one log10 score)``; ``learn`` tells which ids are learned."""
    import math
    tokens = {doc: [*SPACE_WORD.findall((text or "").translate(LOWER)), None] for doc, text in docs}
    counts = Counter(t for doc, ts in tokens.items() if learn(doc) for t in ts)
    total = sum(counts.values())
    return [(doc, len(ts), sum(counts[t] > 0 for t in ts), total,
             sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in ts)) for doc, ts in tokens.items()]
