"""The cover-tree search on one pair of blocks, without Spark."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from marketlens.llm.vector_search import cover_tree, search


def plain_search(queries, query_ids, vectors, ids, k):
    """The expected rows of query number, score and candidate id, from all products."""
    rows = []
    for number, (query, own) in enumerate(zip(queries, query_ids)):
        ranked = sorted((-int(score), int(i)) for score, i in zip(vectors @ query, ids) if i != own)
        rows += [(number, -score, i) for score, i in ranked[:k]]
    return rows


def clustered(count, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 1000, (20, 16))
    return np.floor(centres[rng.integers(0, 20, count)] + rng.normal(0, 10, (count, 16)))


def spread_out(count, seed=2):
    vectors = np.random.default_rng(seed).normal(0, 1, (count, 64))
    return np.floor(1024 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True))


@pytest.mark.parametrize("vectors", [clustered(1500), spread_out(600), np.ones((300, 4)), np.zeros((5, 3)),
                                     np.random.default_rng(3).integers(-2, 3, (900, 3)).astype(float)])
def test_search_equals_all_products(vectors):
    ids = np.random.default_rng(4).permutation(len(vectors)) * 7
    queries = np.arange(0, len(vectors), 9)
    best = search(vectors[queries], ids[queries], vectors, ids, 10)
    assert list(zip(*(part.tolist() for part in best.rows()))) == plain_search(
        vectors[queries], ids[queries], vectors, ids, 10)


def test_far_nodes_are_not_compared():
    vectors = clustered(4000)
    ids = np.arange(len(vectors))
    best = search(vectors[:1000], ids[:1000], vectors, ids, 10)
    assert best.compared < 0.2 * 1000 * len(vectors)


@pytest.mark.parametrize("vectors", [clustered(2000), spread_out(2000)])
def test_nodes_cover_their_points_and_children_have_smaller_radii(vectors):
    top = cover_tree(vectors)
    assert top.children
    waiting, leaves = [top], []
    while waiting:
        node = waiting.pop()
        assert np.linalg.norm(vectors[node.points] - node.centre, axis=1).max() <= node.radius
        assert all(child.radius < node.radius for child in node.children)
        waiting += node.children
        leaves += [] if node.children else node.points.tolist()
    assert sorted(leaves) == list(range(len(vectors)))


def test_a_block_of_equal_vectors_stays_small_in_memory():
    vectors = np.full((8192, 64), 100.0)
    ids = np.arange(len(vectors))
    tracemalloc.start()
    best = search(vectors[:4096], ids[:4096], vectors, ids, 10)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200 * 2**20
    query, _, found = best.rows()
    assert found[query == 4000].tolist() == list(range(10))
    assert found[query == 3].tolist() == [0, 1, 2, 4, 5, 6, 7, 8, 9, 10]
