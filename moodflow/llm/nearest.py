"""Approximate nearest neighbours with forests of random-projection trees.

Vectors are dealt over shards of bounded size.  Each shard gets a forest whose
trees halve the vectors by random directions.  A query visits the leaves of all
trees of a shard in order of the largest distance to a boundary crossed on the
way, until they hold enough candidates; these are ranked exactly.  Queries go
through the trees together, and each leaf meets all its visitors at once.  The
best of all shards are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodflow.llm.common import read_table

SHARD_ROWS = 16_384
QUERY_ROWS = 4_096
LEAF_ROWS = 64
TURN_QUERIES = 512


class Forest:
    """Random-projection trees over the rows of a matrix."""

    def __init__(self, data: np.ndarray, trees: int, seed: int = 7):
        self.data = data
        random = np.random.default_rng(seed)
        self.nodes, self.directions, self.leaves = [], [], []
        level = np.array([self._grow(np.arange(len(data)), random) for _ in range(trees)])
        self.directions = np.array(self.directions).reshape(-1, data.shape[1])
        self.levels = []
        while (level := level[level >= 0]).size:
            middle, low, high = map(np.array, zip(*[self.nodes[k] for k in level]))
            self.levels.append((level, middle[:, None], low, high))
            level = np.concatenate([low, high])

    def _grow(self, rows: np.ndarray, random: np.random.Generator) -> int:
        """Number of the new node: inner ones count up from 0, leaves down from -1."""
        if len(rows) <= LEAF_ROWS:
            self.leaves.append(rows)
            return -len(self.leaves)
        pair = self.data[random.choice(rows, 2, replace=False)]
        direction = pair[0] - pair[1]
        direction /= np.linalg.norm(direction) or 1.0
        along = self.data[rows] @ direction
        order = np.argpartition(along, len(rows) // 2)
        middle = along[order[len(rows) // 2]]
        number = len(self.nodes)
        self.nodes.append(None)
        self.directions.append(direction)
        low, high = rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]
        self.nodes[number] = (float(middle), self._grow(low, random), self._grow(high, random))
        return number

    def visits(self, queries: np.ndarray, wanted: float) -> np.ndarray:
        """For every leaf, which queries visit it: each visits its nearest leaves over all trees.

        They hold at least ``wanted`` rows before repeats, or all there are; leaves as near as the last one are included.
        """
        along = self.directions @ queries.T
        # The largest distance to a boundary crossed on the way to each node; leaves count from the end.
        crossed = np.zeros((len(self.nodes) + len(self.leaves), len(queries)))
        for level, middle, low, high in self.levels:
            gap, above = along[level] - middle, crossed[level]
            crossed[low], crossed[high] = np.maximum(above, gap), np.maximum(above, -gap)
        crossed = crossed[:-len(self.leaves) - 1:-1]
        count = min(math.ceil(wanted / min(map(len, self.leaves))), len(self.leaves))
        return crossed <= np.partition(crossed, count - 1, axis=0)[count - 1]


def usable(vector: str = "vector"):
    """Neither null nor zero, and every component is a finite number."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _search(k: int, trees: int, reach: float):
    """Nearest vectors of one shard for one block of queries."""
    def work(key, shard: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if shard.empty or queries.empty:
            return pd.DataFrame(columns=columns)
        shard = shard.sort_values("id", kind="stable")
        data, ids = _matrix(shard["vector"]), shard["id"].to_numpy()
        # Equal vectors are indexed once; of each, the k + 1 smallest ids are all that a result can hold.
        same = np.unique(data.view(np.dtype((np.void, data.shape[1] * 8))).ravel(), return_index=True, return_inverse=True)
        first, group = same[1], same[2].ravel()
        order = np.argsort(group, kind="stable")
        starts = np.searchsorted(group[order], np.arange(len(first) + 1))
        # One more coordinate gives all vectors the same length: then near means a large inner product.
        distinct = data[first]
        squares = (distinct ** 2).sum(axis=1)
        forest = Forest(np.column_stack([distinct, np.sqrt(np.maximum(squares.max() - squares, 0))]), trees)
        query_ids, asked, out = queries["id"].to_numpy(), _matrix(queries["vector"]), []
        for start in range(0, len(asked), TURN_QUERIES):
            turn = asked[start:start + TURN_QUERIES]
            scores = np.full((len(turn), len(distinct)), -np.inf)
            for leaf, visited in zip(forest.leaves, forest.visits(np.pad(turn, ((0, 0), (0, 1))), reach * len(distinct))):
                visitors = np.flatnonzero(visited)
                if len(visitors):
                    scores[visitors[:, None], leaf] = turn[visitors] @ distinct[leaf].T
            for query_id, vector, found in zip(query_ids[start:], turn, scores):
                least = np.partition(found, -(k + 1))[-(k + 1)] if len(found) > k + 1 else -np.inf
                rows = np.flatnonzero((found >= least - 1e-9 * max(1.0, abs(least))) & (found > -np.inf))
                members = np.concatenate([order[starts[r]:starts[r + 1]][:k + 1] for r in rows.tolist()])
                members = members[ids[members] != query_id]
                score = np.array([math.fsum(x) for x in (data[members] * vector).tolist()])
                best = np.lexsort([ids[members], -score])[:k]
                out.append((np.full(len(best), query_id), ids[members][best], score[best]))
        return pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*out)))))
    return work


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 24, reach: float = 1.2,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)``: for each query the ``k`` largest inner products.

    A query is never its own neighbour.  Ties go to the smaller id, and fewer
    vectors than ``k`` are all returned.  Vectors that are null, zero or have a
    null or non-finite component take no part, nor do vectors of another length
    than the query's.  Shards hold about ``SHARD_ROWS`` vectors at most, so they
    and the blocks of queries grow in number with the tables, not in size.  In
    each shard leaves are gathered until they hold ``reach`` times its distinct
    vectors, repeats over the trees included; this sets the recall.
    """
    def rows(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(usable())

    vectors, queries = rows(vectors), rows(queries)
    shards = max(1, math.ceil(vectors.count() / SHARD_ROWS))
    blocks = max(1, math.ceil(queries.count() / QUERY_ROWS))
    one_of = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["length", "shard", "block"]
    left = vectors.select(F.size("vector").alias("length"), one_of(shards).alias("shard"),
                          each_of(blocks).alias("block"), "id", "vector")
    right = queries.select(F.size("vector").alias("length"), each_of(shards).alias("shard"),
                           one_of(blocks).alias("block"), "id", "vector")
    kind = vectors.schema["id"].dataType.simpleString()
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        _search(k, trees, reach), f"query_id {kind}, vec_id {kind}, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, searched in all embeddings."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
