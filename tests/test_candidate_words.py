"""Words proposed for the lexicon, with scores worked out by hand.  The songs are made up."""

import os
import re

import pytest

from moodflow.operators.sentiment import candidate_words
from moodflow.plans import songs

LEXICON = [("happy", 0.8, 1.0, 1.0), ("sad", -0.6, 0.4, 1.0), ("very", 0.0, 0.0, 1.5)]


def test_scores_come_from_the_lines_around_a_word(spark):
    lexicon = spark.createDataFrame(LEXICON, "word string, polarity double, subjectivity double, intensity double")
    rows = [("A - One", "Sun sun happy\nsun sad\nsun rises\nhappy 42"), ("A - Two", "not SUN happy\n\nnot SUN happy"), ("A - Three", "")]
    found = {r["word"]: tuple(r)[1:] for r in candidate_words(spark.createDataFrame(rows, "title string, lyrics string"), lexicon).collect()}
    assert set(found) == {"sun"}  # "rises" has no scored word beside it; "not" negates; numbers are no words
    assert found["sun"] == (4, 2, pytest.approx((0.8 - 0.6 + 0.8 + 0.8) / 4), pytest.approx((1 + 0.4 + 1 + 1) / 4))


def test_candidates_are_not_in_the_lexicon(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = songs.lexicon_candidate_words(spark, folder)
    assert found.count() > 10
    assert found.join(songs.inputs.lexicon(spark, folder).select("word"), "word").count() == 0
    assert found.where("lines < songs or abs(polarity) > 1").count() == 0


def test_odd_songs_and_lexicon_rows(spark):
    lexicon = spark.createDataFrame([*LEXICON, ("moon", None, None, 1.0), ("star", 0.5, 0.5, None), (None, 0.1, 0.1, 1.0)],
                                    "word string, polarity double, subjectivity double, intensity double")
    rows = [(None, "moon happy\nMoon happy\nmoon happy"), ("A - One", None), ("A - Two", ""), ("A - Three", "star very sad\r\nmoon moon"),
            ("A - Four", "sad don't no never very 1 '\n\nmoon sad\n")]
    found = {r["word"]: tuple(r)[1:] for r in candidate_words(spark.createDataFrame(rows, "title string, lyrics string"), lexicon).collect()}
    assert found == {"moon": (4, 2, pytest.approx((3 * 0.8 - 0.6) / 4), pytest.approx(3.4 / 4)), "star": (1, 1, pytest.approx(-0.9), pytest.approx(0.6))}


def test_words_are_not_gathered_by_line_or_song(spark):
    """Tasks keep one entry for a word, however many lines and songs hold it."""
    lexicon = spark.createDataFrame(LEXICON, "word string, polarity double, subjectivity double, intensity double")
    plan = candidate_words(spark.createDataFrame([("A - One", "sun happy")], "title string, lyrics string"), lexicon)._jdf.queryExecution().executedPlan().toString()
    assert "collect_set" not in plan
    assert not re.search(r"HashAggregate\(keys=\[word#\d+, title#", plan)
