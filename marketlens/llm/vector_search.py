"""Exact search for the largest inner products by two cover trees.

Candidates and queries are dealt into blocks, and each pair of blocks is one task. The task
arranges both sides as cover trees: a node has a centre and a radius that covers its
points, and the centres of its children lie more than that radius divided by ``SPREAD`` apart.
A pair of nodes is searched only if its highest possible product reaches the worst score that
any of the node's queries would still accept.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import read_table, stored

CANDIDATES_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 4096
LEAF_POINTS = 64
SPREAD = 1.3
PRODUCTS_AT_ONCE = 2**20


@dataclass(eq=False)
class Node:
    """Points of a cover tree within ``radius`` of ``centre``."""

    points: np.ndarray
    centre: np.ndarray
    radius: float
    longest: float  # length of the longest vector
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray) -> Node:
    """Arrange all rows of ``vectors`` as a cover tree.

    A node with few points stays a leaf, and so does one whose points lie so far from each
    other that its children would hold hardly more than one point each.
    """
    lengths = np.linalg.norm(vectors, axis=1)

    def node(points: np.ndarray) -> Node:
        distance = np.linalg.norm(vectors[points] - vectors[points[0]], axis=1)
        return Node(points, vectors[points[0]], float(distance.max()), float(lengths[points].max()))

    top = node(np.arange(len(vectors)))
    waiting = [top]
    while waiting:
        parent = waiting.pop()
        left = parent.points
        if len(left) <= LEAF_POINTS or parent.radius == 0:
            continue
        groups = []
        while len(left) and not (len(groups) >= 16 and len(parent.points) - len(left) < 4 * len(groups)):
            near = np.linalg.norm(vectors[left] - vectors[left[0]], axis=1) <= parent.radius / SPREAD
            groups.append(left[near])
            left = left[~near]
        if not len(left):
            parent.children = [node(points) for points in groups]
            waiting += parent.children
    return top


class Best:
    """The ``k`` best candidates of each query so far; equal scores go to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), -np.inf)  # best first; a score below the last can't get in
        self.ids = np.zeros((queries, k), np.int64)
        self.compared = 0  # products computed

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, own: np.ndarray) -> None:
        """Offer ``scores`` (queries by candidates), except where ``own`` is true. ``ids`` ascend."""
        self.compared += scores.size
        accepted = (scores >= self.scores[queries, -1:]) & ~own
        crowded = np.flatnonzero(accepted.sum(1) > self.k)
        if len(crowded):
            some = np.where(accepted[crowded], scores[crowded], -np.inf)
            last = np.partition(some, -self.k, axis=1)[:, -self.k, None]
            tied = some == last
            places = self.k - (some > last).sum(1, keepdims=True)
            accepted[crowded] = (some > last) | (tied & (np.cumsum(tied, axis=1) <= places))
        q, c = np.nonzero(accepted)
        if not len(q):
            return
        changed = queries[np.unique(q)]
        query = np.r_[np.repeat(changed, self.k), queries[q]]
        score = np.r_[self.scores[changed].ravel(), scores[q, c]]
        vector = np.r_[self.ids[changed].ravel(), ids[c]]
        order = np.lexsort((vector, -score, query))
        query, score, vector = query[order], score[order], vector[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.k
        self.scores[query[kept], rank[kept]] = score[kept]
        self.ids[query[kept], rank[kept]] = vector[kept]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query numbers, scores and candidate ids."""
        query, rank = np.nonzero(self.scores > -np.inf)
        return query, self.scores[query, rank].astype(np.int64), self.ids[query, rank]


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
           k: int) -> Best:
    """The ``k`` best candidates for each query but itself.

    All vectors hold whole numbers whose products stay below 2^53, where doubles are exact.
    """
    best = Best(len(queries), k)
    by_id = np.argsort(ids, kind="stable")
    vectors, ids = vectors[by_id], ids[by_id]

    def highest(a: Node, b: Node) -> float:
        """No product between two points of these nodes is larger.

        It is bounded by the centres' product and the radii, and by the law of cosines:
        the farther two points of given lengths lie apart, the smaller is their product.
        """
        centre, other = np.linalg.norm(a.centre), np.linalg.norm(b.centre)
        around = a.centre @ b.centre + a.radius * other + b.radius * centre + a.radius * b.radius
        gap = max(0.0, np.linalg.norm(a.centre - b.centre) - a.radius - b.radius)
        apart = (a.longest**2 + b.longest**2 - gap**2) / 2
        rounding = 1e-12 * (a.longest + a.radius + b.longest + b.radius)**2
        return float(min(around, apart, a.longest * b.longest) + rounding) + 1e-3

    tops = cover_tree(queries), cover_tree(vectors)
    count = 0
    waiting = [(-highest(*tops), count, *tops)]
    while waiting:  # the most promising pair first, so that later ones fail early
        bound, _, a, b = heapq.heappop(waiting)
        if -bound < best.scores[a.points, -1].min():
            continue
        if not a.children and not b.children:
            rows = max(1, PRODUCTS_AT_ONCE // len(b.points))
            for start in range(0, len(a.points), rows):
                some = a.points[start:start + rows]
                best.add(some, ids[b.points], queries[some] @ vectors[b.points].T,
                         query_ids[some][:, None] == ids[b.points])
            continue
        for x in a.children or [a]:
            for y in b.children or [b]:
                count += 1
                heapq.heappush(waiting, (-highest(x, y), count, x, y))
    return best


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query, ties to the smaller id.

    Both tables have ``vec_id`` and ``values``, an array of whole numbers. A query isn't
    its own candidate. Only vectors of equal length are compared.
    """
    blocks = max(1, ceil(vectors.count() / CANDIDATES_PER_BLOCK))
    query_blocks = max(1, ceil(queries.count() / QUERIES_PER_BLOCK))

    def dealt(rows: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return (rows.withColumn("size", F.size("values"))
                .withColumn(own, F.pmod(F.xxhash64("vec_id", F.lit(own)), F.lit(count)))
                .withColumn(other, F.explode(F.expr(f"sequence(0L, {others - 1}L)"))))

    def pair(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "score", "vec_id"]
        if queries.empty or candidates.empty or not len(queries["values"].iloc[0]):
            return pd.DataFrame(columns=columns)
        ids = queries.vec_id.to_numpy()
        best = search(np.stack(queries["values"]).astype(float), ids,
                      np.stack(candidates["values"]).astype(float), candidates.vec_id.to_numpy(), k)
        query, score, found = best.rows()
        return pd.DataFrame({"query_id": ids[query], "score": score, "vec_id": found})

    keys = ["query_block", "block", "size"]
    found = (dealt(queries, "query_block", query_blocks, "block", blocks).groupBy(*keys)
             .cogroup(dealt(vectors, "block", blocks, "query_block", query_blocks).groupBy(*keys))
             .applyInPandas(pair, "query_id long, score long, vec_id long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_numbers(table: DataFrame, scale: int) -> DataFrame:
    """Vectors as whole numbers, floor(scale * x); those with missing or non-finite parts go."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) != F.lit(float("inf"))))
    return table.filter(F.col("vec_id").isNotNull() & finite).select("vec_id", F.transform(
        "embedding", lambda x: F.floor(scale * x.cast("double"))).alias("values"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 nearest of all embeddings for every hundredth one."""
    vectors = stored(whole_numbers(read_table(spark, source_dir, "embeddings"), 1024))
    return nearest(vectors, vectors.filter("vec_id % 100 = 0"), 10)
