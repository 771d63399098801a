"""Near-duplicate texts by MinHash with banded locality-sensitive hashing.

A text's shingles are its runs of three consecutive tokens.  Each text gets
``bands * rows`` min-hashes (one seeded xxhash64 per position); texts that
agree on all hashes of some band become candidate pairs, and each candidate
pair's Jaccard similarity is then computed exactly from the shingle sets.
Only candidates are ever paired, so the work follows the number of similar
pairs rather than the square of the number of texts.

With ``rows=4, bands=8`` a pair of similarity 0.9 becomes a candidate with
probability 1 - (1 - 0.9**4)**8 > 0.999, a pair of similarity 0.3 with
about 6%, and a pair of similarity 0.1 with under 0.1%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.functions.text import tokens
from moodflow.session import run_folder


def shingle_sets(df: DataFrame, key: str, text: str, size: int = 3) -> DataFrame:
    """``key, shingles`` (distinct runs of ``size`` tokens) for texts with at least ``size`` tokens."""
    toks = F.col("_toks")
    runs = F.transform(F.sequence(F.lit(0), F.size(toks) - size),
                       lambda i: F.array_join(F.slice(toks, i + 1, size), " "))
    return (df.select(key, tokens(text).alias("_toks"))
            .where(F.size("_toks") >= size)
            .select(key, F.array_distinct(runs).alias("shingles")))


def signatures(sets: DataFrame, key: str, hashes: int) -> DataFrame:
    sig = F.transform(F.sequence(F.lit(0), F.lit(hashes - 1)),
                      lambda h: F.array_min(F.transform("shingles", lambda s: F.xxhash64(s, h))))
    return sets.select(key, sig.alias("sig"))


def near_duplicates(df: DataFrame, key: str, text: str, threshold: float = 0.6,
                    bands: int = 8, rows: int = 4) -> DataFrame:
    """Pairs ``<key>_a < <key>_b`` whose shingle Jaccard similarity is at least ``threshold``.

    Texts with equal shingle sets are hashed, banded and compared once; their
    pairs are only written out at the end.
    """
    set_id = F.sha2(F.array_join(F.array_sort("shingles"), "\n").cast("binary"), 256)
    sets = shingle_sets(df, key, text).withColumn("set_id", set_id)
    path = run_folder(df.sparkSession, "shingle-sets")
    sets.write.parquet(path)
    sets = df.sparkSession.read.schema(sets.schema).parquet(path)
    members = sets.select(key, "set_id").distinct()
    distinct = sets.groupBy("set_id").agg(F.first("shingles").alias("shingles"), F.count(F.lit(1)).alias("texts"))

    sig = signatures(distinct, "set_id", bands * rows)
    band_keys = F.array(*[F.struct(F.lit(b).alias("band"),
                                   F.xxhash64(F.slice("sig", b * rows + 1, rows)).alias("bucket"))
                          for b in range(bands)])
    buckets = sig.select("set_id", F.explode(band_keys).alias("b")).select("set_id", "b.band", "b.bucket")
    cands = (buckets.withColumnRenamed("set_id", "set_a")
             .join(buckets.withColumnRenamed("set_id", "set_b"), ["band", "bucket"])
             .where("set_a < set_b").select("set_a", "set_b").distinct())
    left = distinct.select(F.col("set_id").alias("set_a"), F.col("shingles").alias("sa"))
    right = distinct.select(F.col("set_id").alias("set_b"), F.col("shingles").alias("sb"))
    scored = (cands.join(left, "set_a").join(right, "set_b")
              .select("set_a", "set_b", (F.size(F.array_intersect("sa", "sb"))
                                         / F.size(F.array_union("sa", "sb"))).alias("jaccard_est"))
              .where(F.col("jaccard_est") >= threshold))
    equal = distinct.where("texts > 1").select(F.col("set_id").alias("set_a"), F.col("set_id").alias("set_b"),
                                               F.lit(1.0).alias("jaccard_est"))

    a, b = F.col(f"{key}_a"), F.col(f"{key}_b")
    return (scored.unionByName(equal)
            .join(members.select(F.col(key).alias(f"{key}_a"), F.col("set_id").alias("set_a")), "set_a")
            .join(members.select(F.col(key).alias(f"{key}_b"), F.col("set_id").alias("set_b")), "set_b")
            .where((a < b) | ((a != b) & (F.col("set_a") != F.col("set_b"))))
            .select(F.least(a, b).alias(f"{key}_a"), F.greatest(a, b).alias(f"{key}_b"), "jaccard_est"))
