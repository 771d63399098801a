"""Lexicon-based polarity and subjectivity of texts.

Every token is looked up in a word lexicon.  Words with intensity 1 are
scored; other words are modifiers that scale the next scored word.  A
negation ("no", "not", "never", "...n't") before a scored word or before
its modifier multiplies polarity by -0.5.  Each word's scores are clamped
and the text's scores are their means; a text with no scored word gets 0,
a null text gets null.

Tokens are exploded next to their two predecessors, joined to the lexicon and
folded back per text with a partial aggregation: all tokens of a text sit in one
task, so only one row per text is shuffled.  The cost does not depend on the
size of the lexicon, and filters on scores run after the aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.functions.text import is_negation, tokens


def token_frame(df: DataFrame, keys: list[str], text: str) -> DataFrame:
    """One row per token: keys, has_text, pos, word and the two previous words.

    Texts without tokens still give one row (word null) so no key is lost.
    Only the key columns travel with the tokens, never the text itself.
    """
    toks = F.col("_toks")
    n = F.size(toks)
    # Shifted copies of the token array give each token its two predecessors.
    prev1 = F.concat(F.array(F.lit(None).cast("string")), F.slice(toks, 1, F.greatest(n - 1, F.lit(0))))
    prev2 = F.concat(F.array(F.lit(None).cast("string"), F.lit(None).cast("string")),
                     F.slice(toks, 1, F.greatest(n - 2, F.lit(0))))
    zipped = F.arrays_zip(toks.alias("word"), prev1.alias("prev1"), prev2.alias("prev2"))
    return (df.select(*keys, F.col(text).isNotNull().alias("has_text"), tokens(text).alias("_toks"))
            .select(*keys, "has_text", F.posexplode_outer(zipped).alias("pos", "t"))
            .select(*keys, "has_text", "pos", "t.word", "t.prev1", "t.prev2"))


def token_scores(df: DataFrame, keys: list[str], text: str, lexicon: DataFrame) -> DataFrame:
    """Per-token rows with lexicon matches: is_scored, is_modifier, pol, subj.

    ``pol`` and ``subj`` are the clamped scores of a scored token after its
    modifier and negation, null for other tokens.
    """
    scored = (lexicon.where(F.col("intensity") == 1.0)
              .select("word", F.col("polarity").alias("w_pol"), F.col("subjectivity").alias("w_subj")))
    modifiers = (lexicon.where(F.col("intensity") != 1.0)
                 .select(F.col("word").alias("prev1"), F.col("intensity").alias("m_int")))
    own_modifier = lexicon.where(F.col("intensity") != 1.0).select(
        "word", F.lit(True).alias("is_modifier"))
    t = (token_frame(df, keys, text)
         .join(scored, "word", "left")
         .join(modifiers, "prev1", "left")
         .join(own_modifier, "word", "left"))
    mult = F.coalesce(F.col("m_int"), F.lit(1.0))
    negated = (F.coalesce(is_negation(F.col("prev1")), F.lit(False))
               | (F.col("m_int").isNotNull() & F.coalesce(is_negation(F.col("prev2")), F.lit(False))))
    pol = F.col("w_pol") * mult * F.when(negated, F.lit(-0.5)).otherwise(F.lit(1.0))
    subj = F.col("w_subj") * mult
    hit = F.col("w_pol").isNotNull()
    # greatest/least skip nulls, so clamp only the scored tokens.
    return t.select(
        *keys, "has_text", "pos", "word", hit.alias("is_scored"),
        F.coalesce(F.col("is_modifier"), F.lit(False)).alias("is_modifier"),
        F.when(hit, F.least(F.greatest(pol, F.lit(-1.0)), F.lit(1.0))).alias("pol"),
        F.when(hit, F.least(F.greatest(subj, F.lit(0.0)), F.lit(1.0))).alias("subj"))


def score_sentiment(df: DataFrame, lexicon: DataFrame, key: str = "msg_id",
                    text: str = "lyrics", carry: tuple[str, ...] = ()) -> DataFrame:
    """Return ``key, *carry, polarity, subjectivity`` for every row of ``df``.

    ``key`` must identify rows; ``carry`` names small columns to pass along.
    """
    keys = [key, *carry]
    t = token_scores(df, keys, text, lexicon)
    agg = t.groupBy(*keys, "has_text").agg(F.avg("pol").alias("p"), F.avg("subj").alias("s"))
    return agg.select(
        *keys,
        F.when(F.col("has_text"), F.coalesce(F.col("p"), F.lit(0.0))).alias("polarity"),
        F.when(F.col("has_text"), F.coalesce(F.col("s"), F.lit(0.0))).alias("subjectivity"))


def candidate_words(songs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Words that the lexicon lacks, with the mean scores of the lyrics lines that they stand in.

    ``songs`` has ``lyrics`` and ``title``, one row for each title.  Every line is scored by itself; lines without a scored word say nothing.
    Returns ``word``, the ``lines`` and ``songs`` that hold it, ``polarity`` and ``subjectivity``.
    """
    lines = songs.select("title", F.posexplode(F.split("lyrics", "\n", -1)).alias("line", "text"))
    # Only scored words are kept for a line's scores; the words around them are read from its text afterwards.
    by_line = (token_scores(lines, ["title", "line", "text"], "text", lexicon).where("is_scored")
               .groupBy("title", "line", "text").agg(F.avg("pol").alias("p"), F.avg("subj").alias("s")))
    by_song = by_line.groupBy("title").agg(F.collect_list(F.struct("text", "p", "s")).alias("lines"))
    # Each line with its scores, then all of them as one text without: so words are counted by line and by song, and
    # tasks remember words, not the words of each song.
    whole = F.struct(F.array_join("lines.text", "\n").alias("text"), F.lit(None).cast("double").alias("p"), F.lit(None).cast("double").alias("s"))
    words = (by_song.select(F.inline(F.concat("lines", F.array(whole))))
             .select(F.explode(F.array_distinct(tokens("text"))).alias("word"), "p", "s")
             .groupBy("word").agg(F.count("p").alias("lines"), F.count_if(F.col("p").isNull()).alias("songs"),
                                  F.avg("p").alias("polarity"), F.avg("s").alias("subjectivity")))
    known = lexicon.where("intensity != 1 or intensity = 1 and polarity is not null").select("word")
    return words.where(~is_negation("word") & F.col("word").rlike(r"\p{L}")).join(known, "word", "left_anti")


def with_sentiment(df: DataFrame, lexicon: DataFrame, key: str = "msg_id",
                   text: str = "lyrics") -> DataFrame:
    """``df`` plus ``polarity`` and ``subjectivity`` of its ``text`` column."""
    return df.join(score_sentiment(df.select(key, text), lexicon, key, text), key, "left")
