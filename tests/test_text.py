"""Hand-traced cases for titles, cleaning, sentiment and tags."""

import pytest
from pyspark.sql import functions as F

from moodflow.functions.text import clean_lyrics, lookup_key, split_tags, title_parts, title_parts_compat
from moodflow.operators.sentiment import score_sentiment

# Made-up release titles for the test, one for each parsing rule: (title, compat artist/song, parsed parts).
TITLES = [
    # All parts.
    ("Nine Lamps - Paper Harbour [EP] (2024)", ("Nine Lamps ", " paper harbour "), ("Nine Lamps", "Paper Harbour", "EP", 2024)),
    # No kind.
    ("Nine Lamps - Tin Roof (2024)", ("Nine Lamps ", " tin roof "), ("Nine Lamps", "Tin Roof", None, 2024)),
    # A hyphen inside the artist, and inside the song.
    ("Lo-Tide Club - Sand [single] (2024)", ("Lo", "tide club "), ("Lo-Tide Club", "Sand", "single", 2024)),
    ("Nine Lamps - Re-Entry [single] (2024)", ("Nine Lamps ", " re"), ("Nine Lamps", "Re-Entry", "single", 2024)),
    # Brackets that are no year.
    ("Nine Lamps - Kite (Night Take) (2024)", ("Nine Lamps ", " kite (night take) "),
     ("Nine Lamps", "Kite (Night Take)", None, 2024)),
    ("Band - 1984 [single] (2023)", ("Band ", ""), ("Band", "1984", "single", 2023)),
    ("No separator", (None, None), (None, None, None, None)),
    (" Padded - Song (2023) ", (" Padded ", " song ("), (" Padded", "Song (2023) ", None, None)),
]


def test_title_parts(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TITLES] + [(None,)], "title string")
    got = {r["title"]: r for r in df.select("title", title_parts("title").alias("p"),
                                             title_parts_compat("title").alias("c")).collect()}
    for title, compat, default in TITLES:
        p, c = got[title]["p"], got[title]["c"]
        assert (p["artist"], p["song"], p["kind"], p["year"]) == default, title
        assert p["valid"] == (default[0] is not None), title
        assert (c["artist"], c["song"]) == compat, title
    assert got[None]["p"]["valid"] is False


CLEANING = [
    ("Ember Lyrics[Verse 1]\n cold rain (oh) \n\nwarm light12Embed", "cold rain\nwarm light12", "cold rain\nwarm light12"),
    ("Ember LyricsCold rain", "Cold rain", "old rain"),
    ("no header\nmy Lyrics fade", "no header\nmy Lyrics fade", "fade"),
    ("a (b (c) d) e", "a  d e", "a  d e"),
    ("a (b\nc) d", "a b\nc d", "a b\nc d"),
    ("[Instrumental]", "", ""),
    ("plain lyrics here", "plain lyrics here", "plain lyrics here"),
    # Windows line ends and a no-break space at a line end.
    ("Song Lyrics[Intro]\r\nline one \r\n\r\nline two 7Embed", "line one\nline two 7", "line one\nline two 7"),
]


def test_clean_lyrics(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CLEANING)], "i int, t string")
    rows = df.select("i", clean_lyrics("t").alias("d"), clean_lyrics("t", compat=True).alias("c")).collect()
    for r in rows:
        _, default, compat = CLEANING[r["i"]]
        assert r["d"] == default, CLEANING[r["i"]][0]
        assert r["c"] == compat, CLEANING[r["i"]][0]


LEXICON = [("happy", 0.9, 0.9, 1.0), ("bright", 0.5, 0.4, 1.0), ("warm", 0.4, 0.3, 1.0),
           ("cold", -0.3, 0.2, 1.0), ("sad", -0.7, 0.9, 1.0), ("terrible", -0.9, 0.8, 1.0),
           ("very", 0.0, 0.0, 1.5)]

SENTIMENT = [
    ("happy cold", 0.3, 0.55),
    ("very happy", 1.0, 1.0),
    ("not sad", 0.35, 0.9),
    ("not very bright", -0.375, 0.6),
    ("road", 0.0, 0.0),
    (None, None, None),
    ("", 0.0, 0.0),
    ("Don't SAD", 0.35, 0.9),
    ("don’t sad", -0.7, 0.9),
    ("never very very bright", 0.75, 0.6),
]


def test_sentiment_hand_traced(spark):
    lex = spark.createDataFrame(LEXICON, "word string, polarity double, subjectivity double, intensity double")
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(SENTIMENT)], "msg_id long, lyrics string")
    got = {r["msg_id"]: r for r in score_sentiment(df, lex).collect()}
    assert len(got) == len(SENTIMENT)
    for i, (text, pol, subj) in enumerate(SENTIMENT):
        if pol is None:
            assert got[i]["polarity"] is None and got[i]["subjectivity"] is None
        else:
            assert got[i]["polarity"] == pytest.approx(pol), text
            assert got[i]["subjectivity"] == pytest.approx(subj), text


def test_tags_and_keys(spark):
    df = spark.createDataFrame([("Metal / Core /  / Metal",), (" Solo\t",), (None,)], "g string")
    rows = df.select(split_tags("g").alias("t"), lookup_key("g").alias("k")).collect()
    assert rows[0]["t"] == ["Metal", "Core"]
    assert rows[1]["t"] == ["Solo"] and rows[1]["k"] == "solo"
    assert rows[2]["t"] is None


def test_lexicon_words_with_quotes(spark):
    lex = spark.createDataFrame([("can't", -0.5, 0.5, 1.0), ("o'er", 0.25, 0.75, 1.0)],
                                "word string, polarity double, subjectivity double, intensity double")
    df = spark.createDataFrame([(1, "I CAN'T go o'er")], "msg_id long, lyrics string")
    row = score_sentiment(df, lex).first()
    assert row["polarity"] == pytest.approx(-0.125) and row["subjectivity"] == pytest.approx(0.625)
