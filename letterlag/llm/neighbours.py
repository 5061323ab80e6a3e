"""Nearest neighbours by cosine, found by counting collisions of single projections.

Vectors are projected onto a set of orthogonal random directions; each
projection is kept as one sorted array.  A query opens a window around its own
value in every array.  Virtual rehashing widens all windows step by step from
where they ended, and a vector that lies in enough of them is compared exactly.
A vector at some distance from the query lies in a share of the windows that
grows with their width, so the search ends when the windows are wide enough to
have caught what is nearer than the results so far.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DIRECTIONS = 64
COLLISIONS = 0.7
#: Half a window's width at the end, and at first, in standard deviations of the projected distance
#: of the last result (at first: of a distance of one).
REACH, FIRST_WIDTH, GROWTH = 1.12, 0.85, 1.12
BLOCK_ROWS = 8192
QUERIES_AT_ONCE = 20_000


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)  # very large and very small components stay finite
    vectors = vectors / largest
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def directions(size: int, seed: int = 0) -> np.ndarray:
    """Orthogonal unit directions (columns), as many as there are dimensions at most."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, min(size, DIRECTIONS))))[0]


class Block:
    """The sorted projections of a bounded number of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.unit = ids, _unit(vectors)
        self.axes = directions(vectors.shape[1])
        values = self.unit @ self.axes
        self.order = np.argsort(values, axis=0).T.copy()
        self.values = np.sort(values, axis=0).T.copy()

    def _edges(self, values: np.ndarray, side: str) -> np.ndarray:
        """Where each query's values (columns) fall in the sorted arrays (rows)."""
        return np.stack([np.searchsorted(own, x, side) for own, x in zip(self.values, values)])

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query, ids and cosines of the best ``k`` vectors found, without its own row."""
        own, scale = (queries @ self.axes).T, 1 / np.sqrt(queries.shape[1])
        middle, windows = self._edges(own, "left"), []

        def window(step: int) -> tuple[float, np.ndarray, np.ndarray]:
            if step == len(windows):
                width = FIRST_WIDTH * GROWTH ** step
                windows.append((width, self._edges(own - width * scale, "left"), self._edges(own + width * scale, "right")))
            return windows[step]

        return [self._search(q, query, k, middle[:, j], lambda step, j=j: [x if np.isscalar(x) else x[:, j] for x in window(step)])
                for j, (q, query) in enumerate(zip(query_ids, queries))]

    def _search(self, query_id: int, query: np.ndarray, k: int, middle: np.ndarray,
                window: Callable[[int], list]) -> tuple[np.ndarray, np.ndarray]:
        n, m = len(self.ids), len(self.values)
        low = high = middle
        collisions, compared = np.zeros(n, np.int64), np.zeros(n, bool)
        ids, cosines = self.ids[:0], np.zeros(0)
        step, near = 0, False
        while not near and (low.any() or (high < n).any() or not step):
            width, left, right = window(step)
            step += 1
            new = [part for order, a, b, c, d in zip(self.order, left.tolist(), low.tolist(), high.tolist(), right.tolist())
                   for part in (order[a:b], order[c:d])]
            collisions += np.bincount(np.concatenate(new), minlength=n)
            low, high = left, right
            found = np.flatnonzero((collisions >= COLLISIONS * m) & ~compared)
            compared[found] = True
            found = found[self.ids[found] != query_id]
            ids = np.append(ids, self.ids[found])
            # Summed row by row, so that equal vectors have equal cosines.
            cosines = np.append(cosines, (self.unit[found] * query).sum(axis=1))
            best = np.lexsort((ids, -cosines))[:k]
            ids, cosines = ids[best], cosines[best]
            near = len(ids) == k and REACH * np.sqrt(max(0.0, 2 - 2 * cosines[-1])) <= width
        return ids, cosines


def _searcher(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(queries):
            block = Block(rows["vec_id"].to_numpy(), np.stack(rows["embedding"].to_numpy()))
            found = block.nearest(queries["vec_id"].to_numpy(), _unit(np.stack(queries["embedding"].to_numpy())), k)
        return pd.DataFrame({"query_id": np.repeat(queries["vec_id"].to_numpy(), [len(a) for a, _ in found] or 0),
                             "vec_id": np.concatenate([np.zeros(0, np.int64), *(a for a, _ in found)]),
                             "score": np.concatenate([np.zeros(0), *(b for _, b in found)])})

    return search


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows found for each query row of ``vectors`` (vec_id long, embedding array).

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    cosine; ties go to the smaller id.  A query's own row is no candidate;
    fewer than ``k`` others are returned all.  Vectors that are null, zero,
    hold null or non-finite components, or differ in length from most take no
    part.  Of rows with the same id, the one with the smallest vector counts.

    Every row is indexed.  Vectors and queries meet in groups of bounded size.
    """
    valid = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: F.coalesce(
            F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)) & F.exists("embedding", lambda x: x != 0))
    size = valid.groupBy(F.size("embedding").alias("n")).agg(
        F.count("*").alias("rows"), F.count_if(is_query).alias("queries")).orderBy(F.desc("rows"), "n").first()
    n, rows, queries = size or (0, 0, 0)
    blocks, parts = max(1, -(-rows // BLOCK_ROWS)), max(1, -(-queries // QUERIES_AT_ONCE))
    valid = valid.where(F.size("embedding") == n).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    def dealt(number: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(number)).cast("int")

    def every(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    # Each block of vectors meets each part of the queries in one group.
    indexed = valid.select("*", dealt(blocks).alias("block"), every(parts).alias("part"))
    asked = valid.where(is_query).select("*", dealt(parts).alias("part"), every(blocks).alias("block"))
    found = indexed.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInPandas(
        _searcher(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
