"""Exact top-k search by inner product, with ball trees.

Candidates are dealt over shards; a task builds a ball tree over its shard and a
block of queries descends it together. Each query turns first to the child with
the higher upper bound (inner product with the ball's centre, plus the query's
length times the radius) and skips balls whose bound is below its current k-th
score. That score is shared: one shard answers every query first, and its k-th
scores are where the search of all other shards starts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lofspark.llm.tables import read, saved

# Rows of a shard and queries of a block; a task holds one of each.
SHARD_ROWS, QUERY_BLOCK = 5_000, 1_000
LEAF_ROWS = 128
FOUND = "query_id long, query_copy int, vec_id long, score long"


@dataclass
class Ball:
    """Rows ``start`` to ``end`` of a shard, within ``radius`` of ``centre``; leaves have no halves."""

    start: int
    end: int
    centre: np.ndarray
    radius: float
    halves: tuple[Ball, Ball] | None = None


def grow(vectors: np.ndarray, order: np.ndarray, start: int, end: int) -> Ball:
    """Tree over ``vectors[order[start:end]]``; sorts ``order`` so that each ball is a run of it."""
    rows = vectors[order[start:end]].astype(np.float64)
    centre = rows.mean(axis=0)
    from_centre = ((rows - centre) ** 2).sum(axis=1)
    ball = Ball(start, end, centre, float(np.sqrt(from_centre.max())))
    if end - start > LEAF_ROWS:
        # Halve along the line between two far points.
        far = rows[from_centre.argmax()]
        line = far - rows[((rows - far) ** 2).sum(axis=1).argmax()]
        middle = (end - start) // 2
        order[start:end] = order[start:end][np.argpartition(rows @ line, middle)]
        ball.halves = grow(vectors, order, start, start + middle), grow(vectors, order, start + middle, end)
    return ball


class Search:
    """The k best rows of one shard for each query of a block."""

    def __init__(self, queries: pd.DataFrame, rows: pd.DataFrame, k: int):
        self.queries, self.targets = np.stack(queries["vector"]), np.stack(rows["vector"])
        highest = float(np.abs(self.queries).max(initial=0)) * float(np.abs(self.targets).max(initial=0)) * self.queries.shape[1]
        if highest < 2**53:  # sums of doubles are exact up to here, and much faster than those of integers
            self.queries, self.targets = self.queries.astype(np.float64), self.targets.astype(np.float64)
        self.own = list(zip(queries["vec_id"], queries["copy"], strict=True))
        self.names, self.k = rows[["vec_id", "copy"]].to_numpy(), k
        self.lengths = np.sqrt((self.queries.astype(np.float64) ** 2).sum(axis=1))
        self.least = queries["least"].to_numpy(np.float64, na_value=-np.inf)
        self.found: list[list[tuple[int, int]]] = [[] for _ in self.own]
        self.order = np.arange(len(rows))
        self.visit(grow(self.targets, self.order, 0, len(rows)), np.arange(len(self.own)))

    def bound(self, ball: Ball, some: np.ndarray) -> np.ndarray:
        bound = self.queries[some] @ ball.centre + ball.radius * self.lengths[some]
        return bound + 1e-9 * np.abs(bound) + 1e-6  # rounding must not hide a row

    def visit(self, ball: Ball, some: np.ndarray) -> None:
        some = some[self.bound(ball, some) >= self.least[some]]
        if not len(some):
            return
        if ball.halves:
            left, right = ball.halves
            turn = self.bound(left, some) >= self.bound(right, some)
            for first, second, group in ((left, right, some[turn]), (right, left, some[~turn])):
                self.visit(first, group)
                self.visit(second, group)
            return
        rows = self.order[ball.start : ball.end]
        scores = self.queries[some] @ self.targets[rows].T
        for query, line in zip(some, scores, strict=True):
            good = np.flatnonzero(line >= self.least[query])
            names = self.names[rows[good]].tolist()
            new = [(-int(s), n) for s, (n, copy) in zip(line[good], names, strict=True) if (n, copy) != self.own[query]]
            if new:
                self.found[query] = best = sorted(self.found[query] + new)[: self.k]
                if len(best) == self.k:
                    self.least[query] = max(self.least[query], -best[-1][0])

    def table(self) -> pd.DataFrame:
        rows = [(*own, name, -score) for own, found in zip(self.own, self.found, strict=True) for score, name in found]
        return pd.DataFrame(rows, columns=["query_id", "query_copy", "vec_id", "score"])


def _searched(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """The k best rows for each query in every shard of ``rows`` that it is dealt to."""

    def search(some: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        return Search(some, shard, k).table() if len(some) and len(shard) else pd.DataFrame(columns=["query_id", "query_copy", "vec_id", "score"])

    key = ("width", "shard", "block")
    queries = queries.toDF(*queries.columns)  # columns of their own, since both sides come from one table
    return queries.groupBy(*key).cogroup(rows.groupBy(*key)).applyInPandas(search, FOUND)


def whole_vector(vector: Column) -> Column:
    """``floor(64 * x)`` of each component; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * 64)))


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` (``vec_id``, ``vector``: array<long>) with the highest inner product with each query.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id, and
    a query doesn't find its own row. Rows that share a vec_id count as rows of their
    own. Null ids and vectors take no part; vectors meet those of their own width only.
    """
    copies = Window.partitionBy("vec_id").orderBy("vector")
    rows = vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL").select("vec_id", "vector", F.row_number().over(copies).alias("copy"))
    rows = saved(rows.withColumns({"width": F.size("vector"), "asks": is_query}), "vectors")
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = total // SHARD_ROWS + 1, asking // QUERY_BLOCK + 1
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id", "copy"), F.lit(shards)))
    queries = rows.where("asks").select("vec_id", "copy", "vector", "width", F.pmod(F.xxhash64("copy", "vec_id"), F.lit(blocks)).alias("block"))
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")
    targets = dealt.select("vec_id", "copy", "vector", "width", "shard", every_block)

    first = queries.withColumns({"shard": F.lit(0).cast("long"), "least": F.lit(None).cast("double")})
    found = saved(_searched(first, targets.where("shard = 0"), k), "first-shard")
    reached = found.groupBy(F.col("query_id").alias("vec_id"), F.col("query_copy").alias("copy"))
    least = reached.agg(F.when(F.count("*") == k, F.min("score")).cast("double").alias("least"))
    if shards > 1:
        others = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard")
        rest = queries.join(least, ["vec_id", "copy"], "left").select("*", others)
        found = found.union(_searched(rest, targets.where("shard > 0"), k))
    best = Window.partitionBy("query_id", "query_copy").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector of ``embeddings``: query_id, rank, vec_id, score."""
    vectors = read(spark, folder, "embeddings").select("vec_id", whole_vector(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 20 == 0)
