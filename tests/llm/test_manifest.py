"""Manifests and proofs against a plain recursive tree, on small rows that include odd ones."""

from __future__ import annotations

import zlib
from hashlib import sha256

import numpy as np
import pytest

from marketlens.llm import manifest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, digest long"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_leaf(row: tuple, lower: bool = False) -> str:
    values = [None if v is None else str(v) for v in row]
    if lower and values[4] is not None:
        values[4] = "".join(c.lower() if "A" <= c <= "Z" else c for c in values[4])
    return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The top, and for each leaf its siblings before and after it on every level."""
    nodes, members, ways = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(a, min(a + 8, len(nodes))) for a in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    ways[leaf].append(([nodes[j] for j in run if j < i], [nodes[j] for j in run if j > i]))
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], ways


def plain_proofs(rows: list[tuple]) -> set[tuple]:
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0], plain_leaf(r))):
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([plain_leaf(r) for r in groups[g]]) for g in order}
    root, tops = plain_tree([trees[g][0] for g in order])
    out = set()
    for g, top in zip(order, tops):
        for row, way in zip(groups[g], trees[g][1]):
            altered = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0
            folded = plain_leaf(row, altered)
            for before, after in way + top:
                folded = digest("".join([*before, folded, *after]))
            siblings = digest("".join(x for before, after in way + top for x in before + after))
            out.add((row[0], plain_leaf(row), trees[g][0], root, siblings, folded, folded == root))
    return out


def made_up_rows() -> list[tuple]:
    rng = np.random.default_rng(5)
    rows = [(i, f"site{i % 3}", "en" if i % 3 else "de", i, f"Text {i} É") for i in range(700)]
    rows += [(1000 + i, None, ["ü", "", "z", None][i % 4], None, [None, "", "Same", "low"][i // 4 % 4])
             for i in range(40)]
    rows += [(2000, "a", "alone", 1, "ONE"), (2001, "a", "fr", 1, "x" * 50_000), (None, None, None, None, None)]
    return [rows[i] for i in rng.permutation(len(rows))]


@pytest.mark.parametrize("levels", [1, 4])
def test_documents_are_proved_as_by_a_plain_tree(spark, scratch, monkeypatch, levels):
    """With one level for each task, proofs need nodes from many other partitions."""
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rows = made_up_rows()
    # The two extra columns have names that the manifest uses itself.
    spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    found = manifest.proved_documents(spark, scratch).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == plain_proofs(rows)
    assert {r.verified for r in found} == {True, False}


def test_single_row_is_its_own_root_and_an_empty_table_has_none(spark, scratch):
    row = (7, "a", "en", 3, "abc")
    spark.createDataFrame([(*row, "x", 1)], SCHEMA).write.parquet(f"{scratch}/one/documents.parquet")
    (found,) = manifest.proved_documents(spark, f"{scratch}/one").collect()
    assert found.root == found.subroot == found.leaf == plain_leaf(row)
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/none/documents.parquet")
    assert manifest.proved_documents(spark, f"{scratch}/none").count() == 0


def test_multiproof_asks_only_for_nodes_it_cannot_derive():
    needed = {level: nodes.tolist() for level, nodes in manifest.missing_nodes(np.array([0, 1, 9]), 70)}
    assert needed == {0: [2, 3, 4, 5, 6, 7, 8, 10, 11, 12, 13, 14, 15], 1: [2, 3, 4, 5, 6, 7], 2: [1]}
    assert all(not len(nodes) for _, nodes in manifest.missing_nodes(np.arange(70), 70))
