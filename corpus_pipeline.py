"""Turn raw documents into token ids for training, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns what it keeps.  All but
the last return the columns of ``docs``; ``run`` writes every stage's result as
Parquet and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.llm.byte_pairs import default_rank_file, encode_texts
from moodflow.llm.common import by_key, read_table, stored
from moodflow.llm.decontamination import find_test_passages, hit_words, is_contaminated
from moodflow.llm.languages import UNDETERMINED, identify_languages, train_languages
from moodflow.llm.line_dedup import drop_repeated_lines
from moodflow.llm.near_dedup import near_duplicates


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and fill in languages that are missing, as far as labels teach any."""
    found = identify_languages(docs.where(F.col("text").rlike(r"\p{L}")), train_languages(docs))
    lang = F.coalesce(F.col("row.lang").cast("string"), F.nullif("lang_pred", F.lit(UNDETERMINED)))
    return found.select(F.col("row").withField("lang", lang).alias("row")).select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many documents share out of all but one; every document stays."""
    found = drop_repeated_lines(docs)
    row = F.col("row").withField("text", F.col("kept")).withField("n_chars", F.char_length("kept").cast("long"))
    return found.select(row.alias("row")).select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the smallest id, and the first row among equal ids.

    Rows are told apart by a key of their own, since ids can repeat.  It is stored, so that it stays the same
    however often the rows are read.
    """
    keyed = stored(docs.select(F.monotonically_increasing_id().alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns])
                               .alias("row")), "keyed-documents")
    groups = near_duplicates(keyed, id_col="key", text_col="row.text").select(F.col("id").alias("key"), "component")
    kept = (groups.join(by_key(keyed.select("key", "row.doc_id")), "key").groupBy("component")
            .agg(F.min(F.struct("doc_id", "key"))["key"].alias("key")).select("key"))
    return keyed.join(by_key(kept), "key", "left_semi").select("row.*")


def drop_test_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold too much of the benchmark."""
    found = find_test_passages(docs, read_table(spark, sf_dir, "benchmark")).withColumn("n_hit", hit_words())
    return found.where(~is_contaminated()).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document (little-endian 32-bit), and whether they decode to its text."""
    decoded = encode_texts(docs, default_rank_file(), decode=True)
    text = F.coalesce("row.text", F.lit("")).cast("binary")
    return decoded.select("row.doc_id", "row.lang", "row.source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          "ids", (F.col("decoded") == text).alias("round_trip"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_test_passages),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
