"""Catalog tracks whose artist and song are spelled almost like a release title.

Every name is cut into ``PARTS_PER_EDIT * k + 1`` parts of equal length.  Up to k
edits touch at most k parts, so a name within k edits still holds all the others,
each moved by what was inserted or deleted before it.  Names are joined on hashes
of the parts that are left, and the few pairs that meet are measured.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS = ["artist_key", "song_key"]
PARTS_PER_EDIT = 2


def _by_parts(rows: DataFrame, edits: int, moved: bool) -> DataFrame:
    """Every row once for each way to leave out ``edits`` parts, and if ``moved`` also for each way to move the others.

    A way lists the stretches that are left, by their first and last part and by how much they have moved.  The last move
    is also the difference in length from the name that was cut into parts.
    """
    parts = PARTS_PER_EDIT * edits + 1
    moves = [m for m in product(range(-edits, edits + 1), repeat=edits)
             if sum(abs(b - a) for a, b in zip((0, *m), m)) <= edits] if moved else [(0,) * edits]
    ways = []
    for edited in combinations(range(parts), edits):
        for move in moves:
            stretches = zip((0, *(part + 1 for part in edited)), (*edited, parts), (0, *move))
            ways.append(F.struct(F.lit(str(edited)).alias("edited"), F.lit(move[-1] if move else 0).alias("longer"), F.array(
                *[F.struct(F.lit(a).alias("first"), F.lit(b).alias("end"), F.lit(m).alias("moved")) for a, b, m in stretches]
            ).alias("stretches")))

    def left(way: Column) -> Column:
        length = F.char_length("name") - way["longer"]

        def text(stretch: Column) -> Column:
            start, end = (F.floor(length * stretch[side] / parts).cast("int") for side in ("first", "end"))
            return F.substring("name", start + stretch["moved"] + 1, end - start)
        return F.xxhash64(length, way["edited"], F.transform(way["stretches"], text))

    return (rows.withColumn("name", F.concat_ws("\n", *KEYS))
            .withColumn("left", F.explode(F.array_distinct(F.transform(F.array(*ways), left)))).drop("name"))


def closest_tracks(titles: DataFrame, catalog: DataFrame, max_distance: int = 2) -> DataFrame:
    """For titles without a track under exactly their keys, the closest track within ``max_distance`` edits.

    ``titles`` has ``title`` and the lookup keys; ``catalog`` the lookup keys,
    ``added_at`` and ``track_id``.  The edits of artist and song are added up;
    ties go to the track added first, then to the smallest id.
    """
    tracks = catalog.groupBy(*KEYS).agg(F.min(F.struct("added_at", "track_id")).alias("track"))
    missed = titles.join(tracks, KEYS, "left_anti")
    wanted = _by_parts(missed.select(*KEYS).distinct(), max_distance, moved=True)
    known = _by_parts(tracks, max_distance, moved=False).select("left", "track", *[F.col(k).alias(f"near_{k}") for k in KEYS])
    edits = [F.levenshtein(k, f"near_{k}") for k in KEYS]
    # Exploded rows are far more than the planner expects, so neither side may be sent whole to every task.
    closest = (wanted.join(known.hint("merge"), "left").withColumn("distance", edits[0] + edits[1])
               .where(F.col("distance") <= max_distance)
               .groupBy(*KEYS).agg(F.min(F.struct("distance", "track")).alias("best")))
    return missed.join(closest, KEYS).select("title", F.col("best.track.track_id").alias("track_id"),
                                             F.col("best.distance").alias("distance"))
