"""Exact search for the highest inner products, by best-first search in M-trees.

The largest inner product with a query is the smallest distance once every vector gets one more
coordinate that brings all to the same length. Distances obey the triangle inequality, so an M-tree can
leave out whole pages: each entry knows its distance to the pivot above it, and the radius that
covers everything below it.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PAGE = 128
#: Vectors in one tree, and queries searched in it by one task.
TREE_SIZE, QUERY_BLOCK = 16_384, 8_192


class MTree:
    """M-tree over integer vectors; ``vectors`` has a row for each of ``ids``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, page: int = PAGE):
        self.ids, self.vectors, self.page = ids, vectors, page
        plain = vectors.astype(np.float64)
        squares = (plain * plain).sum(axis=1)
        self.longest = squares.max()
        self.points = np.column_stack([plain, np.sqrt(np.maximum(0, self.longest - squares))])
        #: Pages: (members, their points, distances to the pivot above, covering radii, pages below), the last two None in leaves.
        self.pages: list[tuple] = []
        self.root = self._load(np.arange(len(ids)), self.points[0])

    def _distances(self, members: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.points[members] - point) ** 2).sum(axis=1))

    def _load(self, members: np.ndarray, above: np.ndarray) -> int:
        if len(members) <= self.page:
            self.pages.append((members, self.points[members], self._distances(members, above), None, None))
            return len(self.pages) - 1
        fan = min(self.page, -(-len(members) // self.page) + 1)
        pivots = members[np.linspace(0, len(members) - 1, fan).astype(int)]
        p = self.points[pivots]
        near = np.argmin((p * p).sum(axis=1) - 2 * self.points[members] @ p.T, axis=1)
        if np.bincount(near, minlength=fan).max() > 0.9 * len(members):  # mostly equal vectors: any split will do
            near = np.arange(len(members)) * fan // len(members)
        used = np.unique(near)
        groups = [members[near == i] for i in used]
        radius = np.array([self._distances(g, self.points[pivots[i]]).max() for i, g in zip(used, groups)])
        below = [self._load(g, self.points[pivots[i]]) for i, g in zip(used, groups)]
        self.pages.append((pivots[used], p[used], self._distances(pivots[used], above), radius, below))
        return len(self.pages) - 1

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` highest inner products, ties to the smaller id, without the query's own id."""
        q = np.append(query.astype(np.float64), 0.0)
        size = q @ q
        ids, scores, limit = np.zeros(0, np.int64), np.zeros(0, np.int64), math.inf
        above = math.sqrt(((self.points[0] - q) ** 2).sum())
        heap = [(0.0, self.root, above)]
        exact = size < 2**52 and self.longest < 2**52  # then products of whole numbers are exact in floating point
        while heap:
            bound, page, above = heapq.heappop(heap)
            if bound > limit:
                break
            members, points, to_pivot, radius, below = self.pages[page]
            if radius is None:
                near = np.abs(to_pivot - above) <= limit
                found = points @ q if exact else self.vectors[members] @ query
                # Equal scores matter too: the smaller id wins.
                near &= (found >= scores[-1]) if len(ids) == k else True
                near &= self.ids[members] != query_id
                if near.any():
                    ids, scores = np.append(ids, self.ids[members[near]]), np.append(scores, found[near].astype(np.int64))
                    best = np.lexsort((ids, -scores))[:k]
                    ids, scores = ids[best], scores[best]
                if len(ids) == k:  # the margin covers rounding, so that ties are always looked at
                    limit = math.sqrt(max(0.0, size + self.longest - 2.0 * float(scores[-1]))) * (1 + 1e-9) + 1e-4
            else:
                at = np.flatnonzero(np.abs(to_pivot - above) - radius <= limit)
                distances = np.sqrt(((points[at] - q) ** 2).sum(axis=1))
                for i, d, least in zip(at.tolist(), distances.tolist(), (distances - radius[at]).tolist()):
                    if least <= limit:
                        heapq.heappush(heap, (max(bound, least), below[i], d))
        return ids, scores


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of every query with all other rows.

    ``vectors`` has ``vec_id`` and ``vector`` (array of long). Null vectors, and those with a null
    component, take no part; vectors meet only those of the same length. Rows are dealt into blocks,
    each with a tree of its own, and queries into blocks too; a task searches one block of queries in
    one tree, so its memory is bounded. Each query keeps ``k`` rows of every tree, then the best of these.
    """
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector", is_query.alias("_query")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", F.isnull))
    n, queries = usable.agg(F.count(F.lit(1)), F.count_if("_query")).first()
    trees, blocks = max(1, -(-n // TREE_SIZE)), max(1, -(-queries // QUERY_BLOCK))
    deal = lambda salt, count: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    rows = usable.withColumn("_dim", F.size("vector"))
    candidates = rows.select("vec_id", "vector", "_dim", deal(1, trees).alias("_tree"), every(blocks).alias("_block"))
    asked = rows.where("_query").select("vec_id", "vector", "_dim", deal(2, blocks).alias("_block"), every(trees).alias("_tree"))

    def search(own: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(queries):
            own = own.sort_values("vec_id")
            tree = MTree(own["vec_id"].to_numpy(), np.stack(own["vector"].to_list()).astype(np.int64))
            for query_id, vector in zip(queries["vec_id"], queries["vector"]):
                ids, scores = tree.search(query_id, np.asarray(vector, dtype=np.int64), k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    keys = ["_dim", "_tree", "_block"]
    near = candidates.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest integer inner products of every hundredth vector with all others."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    x = F.col("embedding")
    finite = ~F.coalesce(F.exists(x, lambda v: F.isnull(v) | F.isnan(v) | (F.abs(v) == float("inf"))), F.lit(True))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * 1024))
    return top_k(rows.select("vec_id", F.when(finite, whole).alias("vector")), F.col("vec_id") % 100 == 0)
