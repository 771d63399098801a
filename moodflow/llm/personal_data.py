"""Personal data in texts, found by several weak labelers and a classifier.

Patterns propose spans: strict ones, which always count, and loose ones.  Four
labelers then vote on every span: its form, lists of known endings and
prefixes, cue words before it, and its edges.  Expectation-maximisation over
the counts of vote patterns estimates how reliable each labeler is without any
labels, and the resulting probabilities train a logistic regression that
decides on the loose spans.  All of it runs as built-in Spark functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.llm.common import read_table, stored

KINDS = ("email", "ip", "card", "phone")

# Each pattern may only start where a longer match could not have started before; this and the
# possessive repeats change no match, but keep the search linear in long runs of characters.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"\b[A-Za-z0-9._%+-]{1,64}+ ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}+(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63}+)++",
    "ip": r"\b(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}\b",
    "phone": r"(?<![0-9+(])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
}
# Frequent endings of host names beside the two letters of a country.
HOST_ENDINGS = ("academy agency app biz blog cat cloud club com community company coop design dev digital edu email expert "
                "global gov group health help info int jobs life live media mil mobi museum name net network news online "
                "org page post pro shop site solutions space store studio support systems team tech tel today top travel "
                "university website wiki work world xyz").split()
# Country calling codes, by region.
CALLING_CODES = ("1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 "
                 "81 82 84 86 90 91 92 93 94 95 98 21[1-38] 22[0-9] 23[0-9] 24[0-9] 25[0-8] 26[0-9] 29[01789] 35[0-9] "
                 "37[0-8] 38[0-35-79] 42[013] 50[0-9] 59[0-9] 67[02-9] 68[0-35-9] 69[0-2] 85[02356] 88[06] 96[0-8] "
                 "97[0-79] 99[2-68]").split()
KNOWN = {
    "email": rf"(?i)(?:\.|dot[)\]]) ?(?:{'|'.join(HOST_ENDINGS)}|[a-z]{{2}})$",
    "ip": r"^(?!0|127\.|22[4-9]\.|2[3-5][0-9]\.)",                  # not a reserved block
    "card": r"^(?:4|5[1-5]|2[2-7]|3[0-9]|6)",                       # issuers' prefixes
    "phone": rf"^(?:\+(?:{'|'.join(CALLING_CODES)})|\(?[2-9])",     # countries, and area codes without a country
}
CUES = {
    "email": r"(?i)mail|correo|courriel|contact|kontakt|write to|escrib|[eé]cri[rv]|schreib",
    "ip": r"(?i)\bip\b|host|server|servidor|serveur|address|adress",
    "card": r"(?i)card|karte|carte|tarjeta|visa|mastercard|amex",
    "phone": r"(?i)phone|t[eé]l[eé]|\btel|\bcall|\bfax|mobil|m[oó]vil|llam|appel|anruf|handy|whatsapp",
}
OTHER_CUES = r"(?i)order|invoice|version|token|isbn|\bid\b"
VOTES = ("form", "known", "cue", "edges")
CONTEXT_CHARS = 30
BLOCK = 100


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.char_length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.char_length(digits).between(9, 15)
    return F.lit(True)


def _running_totals(numbers: Column) -> Column:
    """Running totals of an array, first inside blocks and then over them, so that long arrays are not copied for each element."""
    def last(totals: Column) -> Column:
        return F.coalesce(F.get(totals, F.size(totals) - 1), F.lit(0))

    def add_up(values: Column) -> Column:
        return F.aggregate(values, F.expr("cast(array() as array<int>)"), lambda sums, x: F.concat(sums, F.array(last(sums) + x)))

    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(numbers) / BLOCK).cast("int")),
                         lambda k: add_up(F.slice(numbers, k * BLOCK + 1, F.lit(BLOCK))))
    return _once(blocks, lambda found: F.flatten(F.zip_with(
        found, add_up(F.transform(found, last)), lambda block, end: F.transform(block, lambda x: x + end - last(block)))))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _matches(text: Column, pattern: str) -> Column:
    """All matches from left to right as ``(first, last, value, before, after)``; ``last`` is exclusive.

    ``before`` are the characters before the match, back to the start of the match before it at most, and ``after`` is the
    one behind it.  They come from the pieces between the matches, as finding a place in a text takes longer the longer it is.
    """
    def place(parts: Column) -> Column:
        ends = _running_totals(F.transform(parts, lambda p: F.char_length(p["gap"]) + F.char_length(p["value"])))
        return F.zip_with(parts, ends, lambda p, end: F.struct(
            (end - F.char_length(p["value"])).alias("first"), end.alias("last"), p["value"].alias("value"),
            F.right(F.concat(p["earlier"], p["gap"]), F.lit(CONTEXT_CHARS)).alias("before"), p["after"].alias("after")))

    def join(found: Column, gaps: Column) -> Column:
        count = F.size(found)
        parts = F.zip_with(F.slice(gaps, F.lit(1), count), found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
        parts = F.zip_with(parts, F.slice(F.concat(F.array(F.lit("")), found), F.lit(1), count), lambda p, earlier: F.struct(
            p["gap"].alias("gap"), p["value"].alias("value"), earlier.alias("earlier")))
        parts = F.zip_with(parts, F.slice(gaps, F.lit(2), count), lambda p, gap: F.struct(
            p["gap"].alias("gap"), p["value"].alias("value"), p["earlier"].alias("earlier"), F.left(gap, F.lit(1)).alias("after")))
        return _once(parts, place)

    def split(found: Column) -> Column:
        # Most texts have no match and need not be searched again.
        gaps = F.split(F.when(F.size(found) > 0, text).otherwise(""), pattern, -1)
        return _once(gaps, lambda pieces: join(found, pieces))

    return _once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), split)


def _vote(yes: Column, no: Column) -> Column:
    """1 for, 0 against, -1 no opinion."""
    return F.when(yes, 1).when(no, 0).otherwise(-1)


def _candidates(text: Column, kind: str, strict: bool) -> Column:
    def judged(span: Column) -> Column:
        value, first, last = span["value"], span["first"], span["last"]
        before, after = span["before"], span["after"]
        valid = _valid(kind, value) if strict else F.lit(False)
        other = reduce(Column.__or__, [before.rlike(CUES[k]) for k in KINDS if k != kind], before.rlike(OTHER_CUES))
        glued = before.rlike("[A-Za-z0-9]$") | after.rlike("^[A-Za-z0-9]")
        return F.struct(F.lit(KINDS.index(kind)).alias("kind"), first.alias("first"), last.alias("last"),
                        valid.alias("sure"), _vote(valid, F.lit(strict)).alias("form"),
                        _vote(value.rlike(KNOWN[kind]), F.lit(True)).alias("known"),
                        _vote(before.rlike(CUES[kind]), other).alias("cue"),
                        _vote(~glued, F.lit(True)).alias("edges"),
                        F.least(F.char_length(F.regexp_replace(value, "[^0-9]", "")), F.lit(20)).alias("digits"))

    spans = F.transform(_matches(text, (STRICT if strict else LOOSE)[kind]), judged)
    # Runs of digits are everywhere; only those as long as a card number are worth a vote.
    return F.filter(spans, lambda s: s["digits"] >= 12) if kind == "card" else spans


def label_reliability(patterns: list[tuple[int, tuple[int, ...], int]], turns: int = 50) -> dict:
    """Fit, for each kind, a prior and how often each labeler is right on true and on false spans.

    ``patterns`` holds ``(kind, votes, count)``.  Returns ``{kind: (prior, [(yes if true, yes if
    false), ...])}``; counts are smoothed, so that few spans never make a labeler certain.
    """
    out = {}
    for kind in {k for k, _, _ in patterns}:
        rows = [(votes, n) for k, votes, n in patterns if k == kind]
        prior, rates = 0.5, [(0.8, 0.2)] * len(VOTES)
        for _ in range(turns):
            true = [[1.0, 2.0] for _ in VOTES]
            false = [[1.0, 2.0] for _ in VOTES]
            mass = total = 0.0
            for votes, n in rows:
                p = 1 / (1 + math.exp(-_log_odds(prior, rates, votes)))
                mass, total = mass + p * n, total + n
                for k, vote in enumerate(votes):
                    if vote >= 0:
                        true[k][0] += p * n * vote
                        true[k][1] += p * n
                        false[k][0] += (1 - p) * n * vote
                        false[k][1] += (1 - p) * n
            prior = (mass + 1) / (total + 2)
            rates = [(t[0] / t[1], f[0] / f[1]) for t, f in zip(true, false)]
        out[kind] = (prior, rates)
    return out


def _log_odds(prior: float, rates: list[tuple[float, float]], votes: tuple[int, ...]) -> float:
    total = math.log(prior / (1 - prior))
    for (t, f), vote in zip(rates, votes):
        if vote >= 0:
            total += math.log(t / f) if vote else math.log((1 - t) / (1 - f))
    return max(-30.0, min(30.0, total))


def _features(span) -> list[Column]:
    kinds = [(span("kind") == k).cast("double") for k in range(len(KINDS))]
    votes = [(span(v) == answer).cast("double") for v in VOTES for answer in (1, 0)]
    return kinds + votes + [span("digits") / 20.0]


def train_span_classifier(candidates: DataFrame) -> tuple[list[float], float] | None:
    """Weights and intercept of the span classifier, or ``None`` without any candidate."""
    spans = candidates.select(F.explode("candidates").alias("s")).select("s.*")
    patterns = stored(spans.groupBy("kind", *VOTES, "digits").agg(F.count(F.lit(1)).alias("n")), "vote-patterns")
    rows = patterns.collect()  # at most a few thousand, whatever the number of documents
    if not rows:
        return None
    fitted = label_reliability([(r["kind"], tuple(r[v] for v in VOTES), r["n"]) for r in rows])
    odds = F.lit(0.0)
    for kind, (prior, rates) in fitted.items():
        terms = F.lit(math.log(prior / (1 - prior)))
        for vote, (t, f) in zip(VOTES, rates):
            terms = terms + (F.when(F.col(vote) == 1, math.log(t / f))
                             .when(F.col(vote) == 0, math.log((1 - t) / (1 - f))).otherwise(0.0))
        odds = F.when(F.col("kind") == kind, terms).otherwise(odds)
    names = [f"x{k}" for k in range(len(_features(F.col)))]
    soft = (patterns.withColumn("p", 1 / (1 + F.exp(-odds)))
            .select(*[x.alias(n) for x, n in zip(_features(F.col), names)], F.explode(F.array(
                F.struct(F.lit(1.0).alias("label"), (F.col("p") * F.col("n")).alias("weight")),
                F.struct(F.lit(0.0).alias("label"), ((1 - F.col("p")) * F.col("n")).alias("weight")))).alias("y"))
            .select(*names, "y.*").where("weight > 0"))
    table = VectorAssembler(inputCols=names, outputCol="features").transform(soft)
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=25).fit(table.coalesce(1).cache())
    return [float(w) for w in model.coefficients], float(model.intercept)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       threshold: float = 0.9) -> DataFrame:
    """Return ``(id, base, added)`` for every row of ``docs``.

    ``base`` are the spans that a strict pattern and its check accept, ``added``
    the other candidates that the classifier finds at least ``threshold``
    probable and that overlap no base span.  Both are arrays of
    ``(first, kind, last)`` in order, counted in characters, ``last``
    exclusive, ``kind`` an index into ``KINDS``.  A null text is empty and has
    no spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    parts = [_candidates(F.col("text"), k, True) for k in KINDS] + [_candidates(F.col("text"), k, False) for k in LOOSE]
    none = F.slice(parts[0], 1, 0)
    found = stored(docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id", F.when(F.col("text").rlike(r"[0-9@\[(]"), F.concat(*parts)).otherwise(none).alias("candidates")),
        "personal-data")
    classifier = train_span_classifier(found)

    def place(s: Column) -> Column:
        return F.struct(s["first"].alias("first"), s["kind"].alias("kind"), s["last"].alias("last"))

    base = F.array_sort(F.transform(F.filter("candidates", lambda s: s["sure"]), place))
    if classifier is None:
        return found.select("id", base.alias("base"), F.slice(base, 1, 0).alias("added"))
    weights, intercept = classifier

    def wanted(s: Column) -> Column:
        score = reduce(Column.__add__, [w * x for w, x in zip(weights, _features(lambda name: s[name]))], F.lit(intercept))
        free = ~F.exists("base", lambda b: (b["first"] < s["last"]) & (s["first"] < b["last"]))
        return ~s["sure"] & (score >= math.log(threshold / (1 - threshold))) & free

    return (found.withColumn("base", base)
            .select("id", "base", F.array_sort(F.transform(F.filter("candidates", wanted), place)).alias("added")))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["first"].cast("string"), s["last"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data of each kind every document has, and where."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(KINDS)]
    return found.select(F.col("id").alias("doc_id"), *counts,
                        F.sha2(_listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.array_sort(F.concat("base", "added"))).alias("spans"))
