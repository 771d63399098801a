"""Connected components of links between rows, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.llm.common import by_key, stored


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in the ``(a, b)`` rows of ``links``.

    ``component`` is the smallest id that can be reached.  Every turn each id
    takes the smallest label among its neighbours, then the label of that
    label, so long chains shorten quickly; a turn without a change ends it.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("id"))
                    .agg(F.least(F.min("b"), F.min("a")).alias("component")), "labels")
    while True:
        near = (both.join(by_key(labels), F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near")))
        lower = (labels.join(by_key(near), F.col("id") == F.col("a"))
                 .select("id", F.col("component").alias("old"), F.least("component", "near").alias("label")))
        jump = labels.select(F.col("id").alias("at"), F.col("component").alias("beyond"))
        turned = stored(lower.join(by_key(jump), F.col("label") == F.col("at"))
                        .select("id", "old", F.least("label", "beyond").alias("component")), "labels")
        labels = turned.select("id", "component")
        if turned.where(F.col("old") != F.col("component")).isEmpty():
            return labels
