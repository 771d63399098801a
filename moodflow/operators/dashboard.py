"""Dashboard panels over the stored songs.

Each panel is a small aggregate: record count, top terms with their share
of the slices shown, a date histogram with an automatic interval and empty
buckets, and the mood scatter with its axis domains.  Partial aggregation
does the heavy lifting; only a handful of rows ever reach a final step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Candidate histogram intervals in seconds, smallest first:
# 1s, 10s, 1m, 5m, 30m, 1h, 3h, 12h, 1d, 7d, 30d, 365d.
AUTO_INTERVALS = [1, 10, 60, 300, 1800, 3600, 10800, 43200, 86400, 604800, 2592000, 31536000]
MAX_BUCKETS = 100


def record_count(df: DataFrame, name: str = "songs") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def top_terms(df: DataFrame, field: str, n: int = 10, count_name: str = "songs") -> DataFrame:
    """The ``n`` most frequent whole values of ``field`` with rank and share of those shown.

    Nulls are left out; ties break on the value in binary order.  The ranking
    runs on the per-value counts (a partial aggregate), and ``n`` bounds the
    rows that the share computation sees.
    """
    counts = df.where(F.col(field).isNotNull()).groupBy(field).agg(F.count(F.lit(1)).alias(count_name))
    top = counts.orderBy(F.col(count_name).desc(), F.col(field).asc()).limit(n)
    w = Window.orderBy(F.col(count_name).desc(), F.col(field).asc())
    whole = Window.partitionBy(F.lit(0))
    return top.select(
        field, count_name,
        F.row_number().over(w).cast("int").alias("rank"),
        (F.lit(100.0) * F.col(count_name) / F.sum(count_name).over(whole)).alias("share_pct"))


def epoch_seconds(c: Column) -> Column:
    return F.unix_micros(c) / F.lit(1_000_000)


def auto_interval(start: Column, end: Column) -> Column:
    """Smallest candidate interval (seconds) giving at most MAX_BUCKETS buckets."""
    s, e = F.floor(epoch_seconds(start)), F.floor(epoch_seconds(end))
    expr = None
    for iv in reversed(AUTO_INTERVALS):
        buckets = F.floor(e / iv) - F.floor(s / iv) + 1
        expr = F.lit(iv) if expr is None else F.when(buckets <= MAX_BUCKETS, F.lit(iv)).otherwise(expr)
    return expr.cast("long")


def date_histogram(df: DataFrame, ts: str = "processed_at", start=None, end=None,
                   interval_seconds: int | None = None, count_name: str = "songs") -> DataFrame:
    """Counts per time bucket from the bucket of ``start`` to that of ``end``, zeros included.

    ``start``/``end`` default to the least and greatest ``ts``; the interval
    defaults to the automatic choice.  Buckets are half-open and aligned to
    the UTC epoch.  The bounds are one scalar subquery, computed once.
    """
    bounds = df.agg(F.min(ts).alias("lo"), F.max(ts).alias("hi"))
    lo = F.lit(start).cast("timestamp") if start is not None else F.col("lo")
    hi = F.lit(end).cast("timestamp") if end is not None else F.col("hi")
    bounds = bounds.select(lo.alias("lo"), hi.alias("hi"))
    iv = F.lit(interval_seconds).cast("long") if interval_seconds else auto_interval(F.col("lo"), F.col("hi"))
    spec = bounds.select(F.struct(
        F.col("lo"), F.col("hi"), iv.alias("iv"),
        (F.floor(F.floor(epoch_seconds(F.col("lo"))) / iv) * iv).alias("first_b"),
        (F.floor(F.floor(epoch_seconds(F.col("hi"))) / iv) * iv).alias("last_b"),
    ).alias("s")).scalar()
    spark = df.sparkSession
    buckets = (spark.range(1)
               .select(F.explode(F.sequence(spec["first_b"], spec["last_b"], spec["iv"])).alias("b"))
               .where(spec["lo"].isNotNull()))
    counts = (df.where((F.col(ts) >= spec["lo"]) & (F.col(ts) <= spec["hi"]))
              .select((F.floor(F.floor(epoch_seconds(F.col(ts))) / spec["iv"]) * spec["iv"]).alias("b"))
              .groupBy("b").agg(F.count(F.lit(1)).alias(count_name)))
    return (buckets.join(counts, "b", "left")
            .select(F.timestamp_seconds("b").alias("bucket_start"),
                    F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name),
                    spec["iv"].alias("interval_seconds")))


def scatter_points(df: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` songs by title (binary order) as scatter points."""
    return (df.select("title", "polarity", "subjectivity", "cluster")
            .orderBy(F.col("title").asc()).limit(n))


def scatter_domains(points: DataFrame) -> DataFrame:
    """Axis ranges and the distinct clusters of scatter points."""
    return points.agg(
        F.min("polarity").alias("min_polarity"), F.max("polarity").alias("max_polarity"),
        F.min("subjectivity").alias("min_subjectivity"), F.max("subjectivity").alias("max_subjectivity"),
        F.array_sort(F.collect_set("cluster")).alias("clusters"))


def scope(df: DataFrame, start=None, end=None, condition: str | Column | None = None,
          ts: str = "processed_at") -> DataFrame:
    """Rows with start <= ts < end that meet ``condition`` (a Column or SQL text)."""
    out = df
    if start is not None:
        out = out.where(F.col(ts) >= F.lit(start).cast("timestamp"))
    if end is not None:
        out = out.where(F.col(ts) < F.lit(end).cast("timestamp"))
    if condition is not None:
        out = out.where(F.expr(condition) if isinstance(condition, str) else condition)
    return out
