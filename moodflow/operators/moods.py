"""Mood clusters over (polarity, subjectivity): k-means fitting and labelling.

Centres are a handful of numbers (k of them), so labelling inlines them as
literals and stays a map-only projection, exactly as a fitted MLlib model
does with its own centres.
"""

from __future__ import annotations

import json

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEW_CENTRES = 20


def centres_from_table(centres: DataFrame) -> list[tuple[int, float, float]]:
    """The rows of a (cluster, polarity, subjectivity) table; like the centres of any k-means model, they fit in memory."""
    rows = centres.select("cluster", "polarity", "subjectivity").collect()
    return sorted((int(r[0]), float(r[1]), float(r[2])) for r in rows)


def nearest_centre(centres: list[tuple[int, float, float]], pol="polarity", subj="subjectivity"):
    """(cluster, distance) columns of the nearest centre; ties go to the lower cluster.

    Null scores give null cluster and distance.
    """
    p, s = F.col(pol) if isinstance(pol, str) else pol, F.col(subj) if isinstance(subj, str) else subj

    def candidate(c, cp, cs):
        return F.struct(((p - cp) ** 2 + (s - cs) ** 2).alias("d2"), c.alias("c"))
    if len(centres) > FEW_CENTRES:  # one constant array instead of an expression for each centre
        table = F.from_json(F.lit(json.dumps([dict(zip("cps", centre)) for centre in centres])), "array<struct<c: int, p: double, s: double>>")
        best = F.array_min(F.transform(table, lambda centre: candidate(centre["c"], centre["p"], centre["s"])))
    else:
        cands = [candidate(*map(F.lit, centre)) for centre in centres]
        best = F.least(*cands) if len(cands) > 1 else cands[0]
    known = p.isNotNull() & s.isNotNull()
    cluster: Column = F.when(known, best["c"]).cast("int")
    distance: Column = F.when(known, F.sqrt(best["d2"]))
    return cluster, distance


def assign_moods(df: DataFrame, centres: list[tuple[int, float, float]]) -> DataFrame:
    """Add ``cluster`` and ``distance`` (nearest given centre) to scored rows."""
    cluster, distance = nearest_centre(centres)
    return df.withColumn("cluster", cluster).withColumn("distance", distance)


def fit_moods(points: DataFrame, k: int = 3, seed: int = 42, max_iter: int = 200, tol: float = 1e-7,
              restarts: int = 5):
    """Fit k-means on (polarity, subjectivity) rows with both values present.

    Lloyd iterations run until the centres stop moving (``tol``), so each
    centre is the mean of the points nearest to it.  k-means can settle in
    a poor local optimum, so ``restarts`` fits with seeds ``seed``,
    ``seed + 1``, ... run over the cached vectors and the one with the least
    total squared distance is kept.

    Returns the MLlib model and its centres renumbered by ascending polarity,
    then subjectivity, as ``[(cluster, polarity, subjectivity), ...]``, or
    ``(None, [])`` when there are fewer than ``k`` distinct points.
    """
    pts = points.select("polarity", "subjectivity").where(
        F.col("polarity").isNotNull() & F.col("subjectivity").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    # The points are kept from here on, so that they are scored once for all passes over them.
    vec = VectorAssembler(inputCols=["polarity", "subjectivity"], outputCol="features").transform(pts).select("features")
    try:
        if pts.distinct().limit(k).count() < k:
            return None, []
        fits = [KMeans(k=k, seed=seed + r, maxIter=max_iter, tol=tol, distanceMeasure="euclidean",
                       featuresCol="features").fit(vec) for r in range(max(1, restarts))]
        model = min(fits, key=lambda m: m.summary.trainingCost)
    finally:
        pts.unpersist()
    centres = sorted((float(c[0]), float(c[1])) for c in model.clusterCenters())
    return model, [(i, cp, cs) for i, (cp, cs) in enumerate(centres)]


def save_moods(model: KMeansModel, centres, path: str, batch_id: int | None = None) -> None:
    """Save the model and its renumbered centres, tagged with the fitting batch."""
    model.write().overwrite().save(f"{path}/model")
    meta = {"centres": centres, "batch_id": batch_id}
    _write_text(path + "/centres.json", json.dumps(meta))


def load_moods(path: str):
    """Centres and fitting batch saved by :func:`save_moods`, or ``(None, None)``."""
    text = _read_text(path + "/centres.json")
    if text is None:
        return None, None
    meta = json.loads(text)
    return [tuple(c) for c in meta["centres"]], meta["batch_id"]


def _write_text(path: str, text: str) -> None:
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def _read_text(path: str):
    spark = SparkSession.getActiveSession()
    try:
        rows = spark.read.text(path).collect()
    except AnalysisException:
        return None
    return rows[0][0] if rows else None
