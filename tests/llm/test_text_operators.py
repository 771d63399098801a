"""Operators on texts against plain Python versions, on small made-up rows with odd ones among them."""

import math
import random
import zlib

import pytest
from pyspark.sql import functions as F

from moodflow.llm import graph, near_dedup
from moodflow.llm.common import stored
from moodflow.llm.decontamination import find_test_passages, hit_words
from moodflow.llm.line_dedup import drop_repeated_lines
from moodflow.llm.near_dedup import near_duplicates
from moodflow.llm.personal_data import KINDS, find_personal_data, personal_data_spans
from moodflow.llm.substring_dedup import COVERS, drop_repeated_passages
from moodflow.llm.text_scores import score_texts
from tests.llm import brute

WORDS = [a + b for a in ("ka", "mi", "so", "Été", "ru", "X") for b in ("", "lo", "ne", "ti", "BA")]


def made_up_texts():
    """Invented prose with shared lines, near copies, exact copies, repeated words, odd spaces and empty texts."""
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))
    base, shared, passage = prose(120), "  Shared LINE É " + prose(12) + "\t", prose(50)
    texts = [None, "", "   \t", "one", "one", base, base, "\n", "a\nb\r\nc"]
    for k in range(30):
        words = base.split()
        for _ in range(k):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [prose(30) + "\n" + (shared if k % 2 else shared.lower().replace("É", "é")) + "\n" + prose(9) for k in range(14)]
    texts += [prose(20) + " " + passage + "  " + prose(20) for _ in range(4)]
    texts += ["na " * 90, prose(20_000), "x" * 50_000]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Further columns with names that the operators use themselves.
    return spark.createDataFrame([(i, t, "a", 1, "b") for i, t in texts],
                                 "doc_id long, text string, row string, n_words int, items string").repartition(3)


def test_line_dedup(docs, texts):
    got = drop_repeated_lines(docs).select("row.doc_id", "n_lines", "n_dropped", "kept").collect()
    assert sorted(map(tuple, got)) == sorted(brute.line_dedup(texts))
    assert any(r["n_dropped"] for r in got)


def test_decontamination(spark, docs, texts):
    words = texts[5][1].split()
    items = [(1, " ... ".join(words[:20]).upper().replace("ÉTÉ", "Été").replace("X", "x")), (2, "one"), (3, None), (3, ""), (4, "never seen here"),
             (5, " ".join(words[50:63]))]
    found = find_test_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = [tuple(r) for r in found.select("row.doc_id", "n_words", hit_words(), "items").collect()]
    assert sorted(got) == sorted(brute.contamination(texts, items))
    assert sum(r[2] > 0 for r in got) > 5


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates(docs, texts, words):
    got = sorted(map(tuple, near_duplicates(docs, shingle_words=words).collect()))
    assert got == brute.near_components(texts, words)


def test_near_duplicates_send_no_table_through_the_driver(docs, monkeypatch):
    plans = []

    def noted(df, job):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, job)

    monkeypatch.setattr(near_dedup, "stored", noted)
    monkeypatch.setattr(graph, "stored", noted)
    plans.append(near_duplicates(docs)._jdf.queryExecution().executedPlan().toString())
    assert sum("SortMergeJoin" in plan for plan in plans) > 5
    assert not [plan for plan in plans if "Broadcast" in plan]


@pytest.mark.parametrize("length", [35, 8, 2])
def test_repeated_passages(docs, texts, length):
    got = sorted(map(tuple, drop_repeated_passages(docs, length=length).collect()))
    assert got == sorted(brute.repeated_passages(texts, length))


def test_difference_covers_hold_every_distance():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_personal_data(spark):
    # Made-up addresses and numbers; the card numbers are well-known test numbers.
    texts = [None, "", "mail a.b@c.example.org, é c@d.e_f@g.hi!", "ip 1.2.3.4.5.6.7.8 and 1.2.3.400 or 010.0.0.1",
             "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 5500005555555559", "+1 (555) 010-9999 +12 +49 30 1234567",
             "a" * 30_000, "7" * 30_000, "7 " * 9_000, "x@" * 500 + "y.z", "call (415) 555-0134 now"]
    rows = list(enumerate(texts))
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["id"], [tuple(s) for s in r["base"]]) for r in got) == brute.personal_data(rows)


def test_personal_data_counts_by_kind(spark, scratch):
    # Made-up addresses and numbers, of several kinds in one text.
    rows = [(1, "ann@example.com, bob@example.org"), (2, "10.0.0.1 then +1 415 555 2671 then +1 415 555 2672"),
            (3, "4111 1111 1111 1111"), (4, "nothing"), (5, None), (6, "10.0.0.1 cy@example.com 10.0.0.2 10.0.0.3")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = personal_data_spans(spark, scratch).select("doc_id", *[f"n_{kind}" for kind in KINDS]).collect()
    assert sorted(map(tuple, got)) == [(1, 2, 0, 0, 0), (2, 0, 1, 0, 2), (3, 0, 0, 1, 0), (4, 0, 0, 0, 0), (5, 0, 0, 0, 0),
                                       (6, 1, 3, 0, 0)]


def test_personal_data_in_other_forms(spark):
    """The classifier adds addresses and numbers that the strict patterns miss, and leaves look-alikes."""
    # Made-up addresses and numbers.  The second value tells which part of the text is personal data, if any.
    forms = [("Please mail {0}{1} (at) host{1} (dot) org today", "{0}{1} (at) host{1} (dot) org"),
             ("Contact: {0}.{1}@mail{1}.com or later", None),
             ("Call me, phone (415) 555-{1}, before noon", "(415) 555-{1}"),
             ("Our phone +1 415 555 {1} is open", None),
             ("See invoice 115-555-{1}x and order 015.555.{1}", None),
             ("We met [at] noon in {0} and left", None)]
    names = ["ana", "jo", "kim", "lee"]
    texts = [(a.format(n, k), b and b.format(n, k)) for k in range(1000, 1050) for n in names for a, b in forms]
    found = find_personal_data(spark.createDataFrame([(k, t) for k, (t, _) in enumerate(texts)], "doc_id long, text string"))
    added = {r["id"]: [texts[r["id"]][0][s["first"]:s["last"]] for s in r["added"]] for r in found.collect()}
    wanted = {k: [part] if part else [] for k, (_, part) in enumerate(texts)}
    assert sum(added[k] == wanted[k] for k in wanted if wanted[k]) >= 0.9 * sum(map(bool, wanted.values()))
    assert not any(added[k] for k in wanted if not wanted[k])


def test_personal_data_takes_time_in_proportion_to_the_matches(spark):
    # Made-up addresses: far more in one text than copying all earlier ones for each would allow.
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(30_000)), lambda k: F.concat(F.lit("a"), k, F.lit("@b.org"))), " é ")
    docs = spark.range(1).select(F.col("id").alias("doc_id"), text.alias("text"))
    row = find_personal_data(docs).join(docs, F.col("id") == F.col("doc_id")).first()
    assert [row["text"][s["first"]:s["last"]] for s in row["base"]] == [f"a{k}@b.org" for k in range(1, 30_001)]


def test_scores(docs, texts):
    learn = lambda doc: zlib.crc32(str(doc).encode()) % 7 != 2
    scored = score_texts(docs.withColumn("learn", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2), "learn")
    got = {r["id"]: r for r in scored.collect()}
    for doc, tokens, known, total, base in brute.unigram_scores(texts, learn):
        r = got[doc]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (tokens, known, total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
    assert got[0]["bits_per_byte"] is None


def test_scores_depend_on_the_order_of_words_and_learn_from_long_ones(spark):
    rng = random.Random(2)
    line = " ".join(rng.sample([a + b for a in WORDS for b in WORDS], 60))
    shuffled = " ".join(rng.sample(line.split(), 60))
    long = "".join(chr(rng.randrange(0x4E00, 0x4F00)) for _ in range(600))  # a paragraph without white space
    other = "".join(rng.sample(long, 600))
    rows = [(k, t, True) for k, t in enumerate([line, long] * 4)] + [(k, t, False) for k, t in enumerate([line, shuffled, long, other], 10)]
    got = {r["id"]: r["score"] for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), "learn").collect()}
    assert got[10] > 0.8 * got[11] and got[12] > 0.5 * got[13]


def test_empty_tables(docs):
    none = docs.limit(0)
    items = none.select(F.col("doc_id").alias("item_id"), "text")
    for out in (drop_repeated_lines(none), find_test_passages(none, items), near_duplicates(none),
                drop_repeated_passages(none), find_personal_data(none), score_texts(none.withColumn("learn", F.lit(True)), "learn")):
        assert out.count() == 0


def test_texts_that_are_there_twice_count_twice(spark, scratch):
    """Equal part files give equal batches; their words are still counted apart."""
    docs = [(1, "a b a", True), (2, "c", True), (3, "a c d", False)]
    once = spark.createDataFrame(docs, "doc_id long, text string, learn boolean").coalesce(1)
    for name in ("one", "two"):
        once.write.parquet(f"{scratch}/{name}")
    twice = spark.read.parquet(f"{scratch}/one").union(spark.read.parquet(f"{scratch}/two"))
    found = [r for r in score_texts(twice, "learn").collect() if r["id"] == 3]
    assert [(r["n_tokens"], r["n_known"], r["train_tokens"]) for r in found] == [(4, 3, 12)] * 2
    # Learned: a 4 times, b 2, c 2, the end 4; 12 tokens of 4 kinds.
    want = sum(math.log10((c + 1) / (12 + 4 + 1)) for c in (4, 2, 0, 4))
    assert all(math.isclose(r["base_score"], want) for r in found)
