"""Exact k-means in which most vectors needn't be looked at again each time.

When a vector is compared with all centroids, the gap between its nearest and its
second nearest one tells how far these may move before another one can be nearest. Each block of
vectors keeps, for each cluster, a heap of these gaps. Instead of lowering all gaps when centroids
move, the cluster adds up its drift, and a gap is pushed with the drift so far on top. The
vectors whose gap has expired are then the first of the heap; only they are compared again.

Vectors stay in place: they are packed into blocks once, and each round moves only the heaps.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read_table, stored
from marketlens.llm.vector_search import whole_numbers

VECTORS_PER_BLOCK = 16_384
# Whole numbers below this have exact squared distances as doubles, for up to 2^11 components.
LARGEST = 2**20
STATE = "block long, cluster binary, heap binary, gaps binary, moved array<long>, compared long"


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number vectors to each centroid."""
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) >= LARGEST:
        vectors, centroids = vectors.astype(object), centroids.astype(object)
        return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)
    v, c = vectors.astype(float), centroids.astype(float)
    return (v * v).sum(axis=1)[:, None] - 2 * (v @ c.T) + (c * c).sum(axis=1)


def nearest_and_gap(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (ties: the first), and how much farther the next one is."""
    squares = squared_distances(vectors, centroids)
    nearest = squares.argmin(axis=1)
    if len(centroids) == 1:
        return nearest, np.full(len(vectors), np.inf)
    two = np.sqrt(np.partition(squares, 1, axis=1)[:, :2].astype(float))
    return nearest, two[:, 1] - two[:, 0]


def _blocks(vectors: DataFrame) -> DataFrame:
    """Vectors packed into blocks: ``block``, ``ids`` and ``vectors`` (both 64-bit whole numbers)."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, ids, values = TaskContext.get().partitionId() << 32, [], []

        def block() -> pd.DataFrame:
            return pd.DataFrame({"block": [first], "ids": [np.concatenate(ids).tobytes()],
                                 "vectors": [np.concatenate(values).tobytes()]})

        for batch in batches:
            for a in range(0, len(batch), VECTORS_PER_BLOCK):
                rows = batch.iloc[a:a + VECTORS_PER_BLOCK]
                if ids and sum(map(len, ids)) + len(rows) > VECTORS_PER_BLOCK:
                    yield block()
                    first, ids, values = first + 1, [], []
                ids.append(rows.vec_id.to_numpy(np.int64))
                values.append(np.stack(rows["values"]).astype(np.int64))
        if ids:
            yield block()

    return stored(vectors.select("vec_id", "values").mapInPandas(pack, "block long, ids binary, vectors binary"))


def _compare(row, centroids: np.ndarray, drift: np.ndarray) -> dict:
    """One block's next state: compare the vectors whose gap is used up, and keep all others."""
    k, d = centroids.shape
    vectors = np.frombuffer(row.vectors, np.int64).reshape(-1, d)
    if row.cluster is None:  # the first time, every vector
        cluster, heap, gaps = np.full(len(vectors), -1), np.arange(0), np.zeros(0)
        expired = np.arange(len(vectors))
    else:
        cluster = np.frombuffer(row.cluster, np.int32).astype(np.int64)
        heap, gaps = np.frombuffer(row.heap, np.int32), np.frombuffer(row.gaps)
        # Heaps lie one after the other, each in ascending order, so that its expired part comes first.
        ends = np.cumsum(np.bincount(cluster, minlength=k))
        used = np.concatenate([np.arange(a, a + np.searchsorted(gaps[a:b], limit, side="right"))
                               for a, b, limit in zip(np.r_[0, ends[:-1]], ends, drift * (1 + 1e-9) + 1e-6)])
        expired, kept = heap[used], np.ones(len(heap), bool)
        kept[used] = False
        heap, gaps = heap[kept], gaps[kept]
    moved = np.zeros((k, d + 1), np.int64)
    if len(expired):
        nearest, gap = nearest_and_gap(vectors[expired], centroids)
        changed = nearest != cluster[expired]
        counted = np.c_[vectors[expired][changed], np.ones(changed.sum(), np.int64)]
        np.add.at(moved, nearest[changed], counted)
        before = cluster[expired][changed]
        np.subtract.at(moved, before[before >= 0], counted[before >= 0])
        cluster = cluster.copy()
        cluster[expired] = nearest
        heap, gaps = np.r_[heap, expired], np.r_[gaps, gap + drift[nearest]]
        order = np.lexsort((gaps, cluster[heap]))
        heap, gaps = heap[order], gaps[order]
    return {"block": row.block, "cluster": cluster.astype(np.int32).tobytes(),
            "heap": heap.astype(np.int32).tobytes(), "gaps": gaps.tobytes(),
            "moved": moved.ravel(), "compared": len(expired)}


def cluster_vectors(vectors: DataFrame, start: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray, list[int]]:
    """Run ``rounds`` rounds of k-means from the centroids ``start``, then assign once more.

    ``vectors`` has ``vec_id`` and ``values``, as many whole numbers each as a centroid. A round
    assigns each vector to its nearest centroid (ties: the smaller number) and then moves each centroid
    to the rounded-down mean of its vectors; one without vectors stays. Returns ``vec_id, cluster,
    distance`` (squared), the last centroids, and how many vectors each assignment compared.
    """
    spark = vectors.sparkSession
    centroids, drift = start.astype(np.int64), np.zeros(len(start))
    k, d = centroids.shape
    # Dealt out once; each round's join then moves only the state.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = _blocks(vectors).repartition(parts, "block").persist()
    state = spark.createDataFrame([], STATE)
    totals, compared = np.zeros((k, d + 1), dtype=object), []
    try:
        for turn in range(rounds + 1):
            def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                for batch in batches:
                    for row in batch.itertuples():
                        yield pd.DataFrame([_compare(row, centroids, drift)])

            state = stored(blocks.select("block", "vectors").join(
                state.select("block", "cluster", "heap", "gaps"), "block", "left").mapInPandas(step, STATE))
            compared.append(state.agg(F.sum("compared")).first()[0] or 0)
            if turn == rounds:
                break
            # As many sums as the centroids have components, whatever the number of vectors.
            for i, change in (state.select(F.posexplode("moved")).groupBy("pos")
                              .agg(F.sum(F.col("col").cast("decimal(38,0)"))).collect()):
                totals[i // (d + 1), i % (d + 1)] += int(change)
            moved = np.array([[x // row[d] for x in row[:d]] if row[d] else old
                              for row, old in zip(totals, centroids)], np.int64).reshape(k, d)
            way = np.sqrt(((moved - centroids).astype(float) ** 2).sum(axis=1))
            # A gap shrinks by the way of its own centroid and by the longest way of another one.
            others = np.array([np.delete(way, i).max(initial=0) for i in range(k)])
            centroids, drift = moved, drift + way + others

        def assigned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.itertuples():
                    values = np.frombuffer(row.vectors, np.int64).reshape(-1, d)
                    cluster = np.frombuffer(row.cluster, np.int32)
                    distance = np.zeros(len(values), np.int64)
                    for i in np.unique(cluster):
                        mine = cluster == i
                        distance[mine] = squared_distances(values[mine], centroids[i:i + 1])[:, 0]
                    yield pd.DataFrame({"vec_id": np.frombuffer(row.ids, np.int64), "cluster": cluster,
                                        "distance": distance})

        result = stored(blocks.join(state.select("block", "cluster"), "block")
                        .mapInPandas(assigned, "vec_id long, cluster int, distance long"))
    finally:
        blocks.unpersist()
    return result, centroids, compared


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose id has the smallest hash, in that order; fewer if there are fewer."""
    chosen = vectors.select("values", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
                            .alias("hash")).orderBy("hash", "values").limit(k).collect()
    return np.array([row["values"] for row in chosen], np.int64)


def clustered_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings of 64 components in 8 clusters, after 10 rounds of k-means.

    Embeddings of another length, NULL ones and those with missing or non-finite components are left out.
    """
    table = read_table(spark, source_dir, "embeddings").filter(F.size("embedding") == 64)
    vectors = stored(whole_numbers(table, 1024))
    start = first_centroids(vectors, k=8, seed=3)
    if not len(start):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    result, centroids, _ = cluster_vectors(vectors, start, rounds=10)
    sums = dict(result.groupBy("cluster").agg(F.sum("distance")).collect())
    clusters = spark.createDataFrame(
        [(i, inertia, sum(sums.values()), sha256(",".join(map(str, centroids[i])).encode()).hexdigest())
         for i, inertia in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return result.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance",
                                                                "cluster_inertia", "inertia", "centroid_sha256")
