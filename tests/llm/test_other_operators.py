"""Token ids, languages, pages, vectors and the pipeline."""

import base64
import os
import random

import numpy as np
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from moodflow.llm.byte_pairs import PIECES, decode_ids, default_rank_file, encode_texts
from moodflow.llm.languages import identify_languages, train_languages
from moodflow.llm.nearest import Forest, nearest_neighbours
from moodflow.llm.page_text import extract_main_text, main_texts
from tests.llm import brute


def test_ids_are_those_of_merging_by_rank_and_decode_to_the_text(spark):
    path = default_rank_file()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    plain = tiktoken.Encoding("plain", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    texts = [None, "", " ", "<|endoftext|>", "don't  stop\n\n\n", "a" * 5000, "ab" * 3000, "été 漢字 🙂🙂", "\x00\x01", " " * 900 + "x"]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(32, 0x3000)])) for _ in range(300)) for _ in range(40)]
    texts += ["".join(rng.choice("etaoinshr") for _ in range(rng.randrange(5, 80))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in decode_ids(encode_texts(docs, path), path).collect():
        text = texts[r["row"]["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == plain.encode_ordinary(text)
        assert r["decoded"].decode() == text


def test_languages(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_languages(docs.where(~held_out))
    found = identify_languages(docs.where(held_out), model)
    assert found.where("row.lang = lang_pred").count() >= 0.97 * found.count()
    by_lang = {r["lang"]: r["text"] for r in docs.groupBy("lang").agg(F.max_by("text", F.length("text")).alias("text")).collect()}
    en, fr = (" ".join(by_lang[x].split()[:400]) for x in ("en", "fr"))
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !? …"), (4, f"{en} {fr}")], "doc_id long, text string")
    got = {r["row"]["doc_id"]: r for r in identify_languages(odd, model).collect()}
    assert [got[k]["lang_pred"] for k in (1, 2, 3)] == ["und"] * 3 and got[1]["score"] == 0
    assert set(got[4]["shares"]) == {"en", "fr"} and 0.3 < got[4]["score"] < 0.7
    assert identify_languages(odd, train_languages(docs.limit(0))).select("lang_pred").distinct().collect() == [("und",)]


def test_page_text(spark):
    page = ('<html><body class="has-sidebar"><header><h1>Site</h1></header><div id="page"><div class="sidebar"><p>other</p></div>'
            '<div class="post"><h2>Head {0}</h2><p>Some &amp; text <b>bo</b>ld {0}<p>two\n {0}</p><div class="comments"><p>nice</p></div></div>'
            '</div><script>var a = "</p>";</script><footer>end</footer></body></html>')
    rows = [(k, "https://a.example/x", page.format(f"word{k} " * 9)) for k in range(4)]
    rows += [(4, None, None), (5, "", ""), (6, "no url", "plain text"), (7, "https://a.example/", "<div>" * 3000 + "deep")]
    got = {r["row"]["page_id"]: r["text"] for r in extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for k in range(4):
        own = " ".join([f"word{k}"] * 9)
        assert got[k] == f"Head {own} Some & text bold {own} two {own}"
    assert (got[4], got[5], got[6], got[7]) == ("", "", "plain text", "deep")
    assert main_texts(["<article><h1>A</h1><p>b</p></article><nav>c</nav>"]) == ["A b"]


def test_page_text_keeps_all_of_an_article():
    lead = "<div class=post><h1>Title {0}</h1><p>lead {0}</p><div class=entry-content>" + "<p>body {0} text</p>" * 20 + "</div></div>"
    frame = "<body><div>Site name</div>" + lead + "</body>"
    assert main_texts([frame.format(k) for k in "abc"]) == [f"Title {k} lead {k}" + f" body {k} text" * 20 for k in "abc"]
    assert main_texts([lead.format("a")] * 2) == ["Title a lead a" + " body a text" * 20] * 2
    assert main_texts(["<article><p>own text</p><article>a card</article></article>"]) == ["own text a card"]
    assert main_texts(["<div><p>own text</p><article>a card</article></div>"]) == ["own text a card"]


def test_page_text_keeps_titled_sections_and_forms_around_the_page():
    page = ('<article><h1>A</h1><section id="related-work"><h2 id="header-files">B</h2><p>c</p></section></article>'
            '<section id="comments">d</section>')
    assert main_texts([page]) == ["A B c"]
    form = '<body><form id="form1"><div><p>all of the text</p></div></form></body>'
    assert main_texts([form, "<p>all of the text</p><form>Your name</form>"]) == ["all of the text"] * 2


def test_nearest_neighbours(spark, data_root):
    rng = np.random.default_rng(1)
    vectors = [(k, rng.normal(size=8).tolist()) for k in range(300)]
    vectors += [(300 + k, vectors[7][1]) for k in range(60)]  # ties go to the smaller id
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0, None] * 4)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0"), reach=100.0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert got == brute.inner_products(vectors, [v for v in vectors if v[0] % 20 == 0])
    few = table.where("vec_id < 3")
    assert nearest_neighbours(few, few).count() == 6 and nearest_neighbours(few.limit(0), few).count() == 0

    real = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    rows = [(r[0], r[1]) for r in real.select("vec_id", "embedding").collect()]
    exact = brute.inner_products(rows, [v for v in rows if v[0] % 100 == 0])
    found = nearest_neighbours(real, real.where("vec_id % 100 = 0")).collect()
    hits = sum(r["vec_id"] in dict(exact[r["query_id"]]) for r in found)
    assert hits >= 0.9 * sum(map(len, exact.values()))


def test_queries_go_through_the_trees_together():
    rng = np.random.default_rng(2)
    forest, queries = Forest(rng.normal(size=(700, 6)), trees=3), rng.normal(size=(40, 6))
    visits = forest.visits(queries, 200)

    def crossed(node, query, most=0.0):
        """The largest distance to a boundary crossed on the way to each leaf, one path at a time."""
        if node < 0:
            return {-node - 1: most}
        middle, low, high = forest.nodes[node]
        gap = forest.directions[node] @ query - middle
        return crossed(low, query, max(most, gap)) | crossed(high, query, max(most, -gap))

    roots = set(range(len(forest.nodes))) - {child for _, *children in forest.nodes for child in children}
    for query, visited in zip(queries, visits.T):
        far = {leaf: x for root in roots for leaf, x in crossed(root, query).items()}
        near = np.flatnonzero(visited)
        assert sum(len(forest.leaves[leaf]) for leaf in near) >= 200 and len(near) < len(forest.leaves) / 3
        assert max(far[leaf] for leaf in near) <= min(x for leaf, x in far.items() if not visited[leaf]) + 1e-9


def test_pipeline(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert 0.7 * docs.count() < out.count() <= docs.count()
    assert out.where("not round_trip").count() == 0
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns


def test_pipeline_keeps_documents_without_labels(spark):
    rows = [(1, "some words", None), (2, "été", None), (3, "12 !?", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == rows[:2]


def test_pipeline_keeps_one_row_of_each_group_when_ids_repeat(spark):
    text, other = (" ".join(f"{w}{k}" for k in range(60)) for w in ("a", "b"))
    rows = [(1, text), (1, text), (2, text + " end"), (2, other), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == [(1, text), (2, other), (3, None), (3, None)]
