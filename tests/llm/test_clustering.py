"""Clustering with heaps of gaps against plain k-means, on small rows that include odd ones."""

from __future__ import annotations

from hashlib import sha256

import numpy as np

from marketlens.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster int"


def plain_clusters(vectors: dict[int, list[int]], k: int, rounds: int) -> tuple[dict, list]:
    ids = sorted(vectors, key=lambda i: sha256(f"3:{i}".encode()).hexdigest())[:k]
    centroids = [vectors[i] for i in ids]

    def assign() -> dict:
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
                for i, v in vectors.items()}

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            mine = [vectors[i] for i, (_, m) in found.items() if m == n]
            if mine:
                centroids[n] = [sum(x) // len(mine) for x in zip(*mine)]
    return assign(), centroids


def made_up_vectors() -> dict[int, list[int]]:
    rng = np.random.default_rng(2)
    middle = rng.integers(-4000, 4000, (11, 64))
    rows = {i: (middle[i % 11] + rng.integers(-900, 900, 64)).tolist() for i in range(600)}
    rows |= {1000 + i: rows[0] for i in range(200)}  # one very common vector
    return rows


def test_embeddings_are_clustered_as_by_plain_rounds(spark, scratch, monkeypatch):
    monkeypatch.setattr(clustering, "VECTORS_PER_BLOCK", 100)
    vectors = made_up_vectors()
    rows = [(i, [x / 1024 for x in v], 5) for i, v in vectors.items()]
    odd = [(2000, None, 1), (2001, [1.0] * 63, 1), (2002, [None] * 64, 1), (2003, [float("nan")] * 64, 1),
           (2004, [float("-inf")] * 64, 1), (2005, [], 1)]
    spark.createDataFrame(rows + odd, SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    found = clustering.clustered_embeddings(spark, scratch).collect()
    expected, centroids = plain_clusters(vectors, 8, 10)
    assert {r.vec_id: (r.distance, r.cluster) for r in found} == expected
    for r in found:
        assert r.cluster_inertia == sum(d for d, n in expected.values() if n == r.cluster)
        assert r.inertia == sum(d for d, _ in expected.values())
        assert r.centroid_sha256 == sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_later_rounds_compare_few_vectors(spark):
    vectors = made_up_vectors()
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, values array<long>")
    _, _, compared = clustering.cluster_vectors(table, clustering.first_centroids(table, 8, 3), 10)
    assert compared[0] == len(vectors) and compared[-1] < len(vectors) / 10


def test_fewer_vectors_than_clusters_ties_and_large_numbers(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/none/embeddings.parquet")
    assert clustering.clustered_embeddings(spark, f"{scratch}/none").count() == 0
    big = 2**28
    table = spark.createDataFrame([(1, [0, 0]), (2, [2, 0]), (3, [1, 0]), (4, [big, 1])],
                                  "vec_id long, values array<long>")
    found, centroids, _ = clustering.cluster_vectors(table, np.array([[0, 0], [2, 0], [big, 0], [5, 5]]), 0)
    assert {tuple(r) for r in found.collect()} == {(1, 0, 0), (2, 1, 0), (3, 0, 1), (4, 2, 1)}
    assert centroids.tolist() == [[0, 0], [2, 0], [big, 0], [5, 5]]
