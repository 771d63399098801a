"""Songs that are closest in mood, found on a grid that is made coarser step by step.

Each genre tag has a grid of cells over polarity and subjectivity.  The first grid
is so fine that a few songs share a cell, however many songs there are.  A song
first looks at its own cell and the eight around it.  Once enough songs are nearer
than the edge of these cells, no other song can be among the nearest; songs in
thinly filled places look again on a grid with cells four times as wide, and the
last grid has a single cell.  So songs are compared with near ones only.

Songs with equal scores share one place.  Only the first titles of a place can be
recommended, so each place lists a few of them, and a mood that a third of all
songs have costs no more than any other.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodflow.session import run_folder

FIRST_GUESS, LEAST_WIDTH, LAST_WIDTH = 1 / 256, 2.0 ** -24, 4.0
PLACES_PER_CELL = 3


def cell_widths(places: DataFrame) -> list[float]:
    """Widths of the cells, from the first grid to the last; on the first, ``PLACES_PER_CELL`` places share a cell on average."""
    width = FIRST_GUESS
    for _ in range(3):  # places are spread unevenly, so the guess is corrected a few times
        cells = places.groupBy("tag", F.floor(F.col("x") / width), F.floor(F.col("y") / width)).agg(F.count(F.lit(1)).cast("double").alias("n"))
        crowd = cells.agg(F.sum(F.col("n") ** 2) / F.sum("n")).first()[0] or 1.0
        width = min(max(width * math.sqrt(PLACES_PER_CELL / crowd), LEAST_WIDTH), LAST_WIDTH)
    widths = [width]
    while widths[-1] < LAST_WIDTH:
        widths.append(min(4 * widths[-1], LAST_WIDTH))
    return widths


def place_titles(songs: DataFrame, n: int) -> DataFrame:
    """``tag, x, y`` and the titles there that can be among the ``n`` first for some song.

    A song skips its own artist, so at most ``n`` titles of one artist count, and of all titles the first ``2 * n``.
    """
    place = ["tag", "x", "y"]
    by_artist = Window.partitionBy(*place, "artist").orderBy("title")
    by_title = Window.partitionBy(*place).orderBy("title")
    few = songs.withColumn("i", F.row_number().over(by_artist)).where(F.col("i") <= n)
    return (few.withColumn("i", F.row_number().over(by_title)).where(F.col("i") <= 2 * n)
            .groupBy(*place).agg(F.collect_list(F.struct(F.col("artist").alias("other_artist"), F.col("title").alias("similar_title")))
                                 .alias("titles")))


def nearest_by_mood(songs: DataFrame, n: int = 5) -> DataFrame:
    """``title, rank, similar_title, distance`` of the ``n`` songs nearest to each song.

    ``songs`` has ``title`` (unique), ``artist``, ``tags`` and the scores ``polarity`` and ``subjectivity``.  Only songs
    of other artists that share a tag are compared.  ``distance`` is rounded to 9 decimals; equal ones go by title.
    """
    spark, run = songs.sparkSession, run_folder(songs.sparkSession, "similar-songs")
    known = songs.where("polarity is not null and subjectivity is not null").select(
        "title", "artist", "tags", F.col("polarity").alias("x"), F.col("subjectivity").alias("y"))
    known.write.parquet(f"{run}/songs")
    known = spark.read.parquet(f"{run}/songs")
    place_titles(known.withColumn("tag", F.explode("tags")).drop("tags"), n).write.parquet(f"{run}/places")
    places, left = spark.read.parquet(f"{run}/places"), known
    around = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)]))
    nearest_first = Window.partitionBy("title").orderBy("distance", "similar_title")
    for step, width in enumerate(cell_widths(places)):
        def cell(name: str):
            return F.floor(F.col(name) / width)
        asked = (left.select("title", "artist", "x", "y", F.explode("tags").alias("tag")).select("*", around.alias("to"))
                 .select("title", "artist", F.col("x").alias("at_x"), F.col("y").alias("at_y"), "tag",
                         (cell("x") + F.col("to.i")).alias("column"), (cell("y") + F.col("to.j")).alias("row")))
        met = asked.join(places.withColumn("column", cell("x")).withColumn("row", cell("y")), ["tag", "column", "row"])
        distance = F.round(F.sqrt((F.col("x") - F.col("at_x")) ** 2 + (F.col("y") - F.col("at_y")) ** 2), 9)
        met = met.withColumn("distance", distance)
        if width != LAST_WIDTH:
            # Nothing outside the nine cells is nearer than one width; the margin covers the rounding.
            met = met.where(F.col("distance") < width * 0.999)
        found = (met.select("title", "artist", "distance", F.inline("titles"))
                 .where("artist != other_artist").select("title", "similar_title", "distance").distinct()
                 .withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= n))
        if width != LAST_WIDTH:
            enough = F.count(F.lit(1)).over(Window.partitionBy("title")) == n
            found = found.withColumn("enough", enough).where("enough").drop("enough")
        found.write.parquet(f"{run}/nearest/step={step}")
        done = spark.read.schema(found.schema).parquet(f"{run}/nearest/step={step}").select("title").distinct()
        left = left.join(done, "title", "left_anti")
    return spark.read.parquet(f"{run}/nearest").select("title", "rank", "similar_title", "distance")
