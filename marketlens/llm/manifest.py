"""A Merkle manifest of a table, and proofs that single rows belong to it.

Every row is a leaf. The leaves of one group form a tree of up to ``ARITY`` children a node,
and the tops of the groups' trees are the leaves of one more tree, whose top is the root.
Whoever knows the root can check any row with the siblings on its way up.

Proofs are made for whole partitions of leaves at once, as octopus multiproofs: a
partition first works out which nodes it needs but can't derive from its own leaves, fetches each
of them once, derives the shared nodes, and then expands the proofs of its leaves by itself.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read_table, stored
from marketlens.operators.ranking import global_rank

ARITY = 8
# Levels that one task builds or proves at a time, so that it holds up to ARITY**LEVELS leaves.
LEVELS = 4
# Name of the tree over the groups' trees; those of groups begin with "-" or "=".
TOP = "*"


def field(value: Column) -> Column:
    """A value so written that no two lists of values look the same: ``-`` for NULL, else its
    number of UTF-8 bytes, a colon and the value."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def leaf_digest(*values: Column) -> Column:
    """The digest of a row with these values, as lowercase hex."""
    return F.sha2(F.concat(*map(field, values)), 256)


def joined_digest(digests: list[str]) -> str:
    """The digest of a node with these children."""
    return sha256("".join(digests).encode()).hexdigest()


def depth(size: int) -> int:
    """Levels above the leaves of a tree with ``size`` leaves; none above a single one."""
    levels = 0
    while size > 1:
        size, levels = -(-size // ARITY), levels + 1
    return levels


def _build(leaves: DataFrame) -> DataFrame:
    """All nodes, leaves included, of the trees whose leaves have ``tree, size, position, digest``."""
    sizes = leaves.agg(F.max("size")).first()[0] or 0
    made = [leaves.select("tree", F.lit(0).alias("level"), "position", "digest")]
    below = leaves

    for base in range(0, depth(sizes), LEVELS):
        def above(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("position")
            tree, size = rows.tree.iloc[0], int(rows["size"].iloc[0])
            digests, first = rows.digest.tolist(), int(rows.position.iloc[0])
            out = []
            for level in range(base + 1, min(base + LEVELS, depth(size)) + 1):
                digests = [joined_digest(digests[i:i + ARITY]) for i in range(0, len(digests), ARITY)]
                first //= ARITY
                out += [(tree, size, level, first + i, x) for i, x in enumerate(digests)]
            return pd.DataFrame(out, columns=["tree", "size", "level", "position", "digest"])

        part = F.floor(F.col("position") / F.lit(ARITY**LEVELS)).alias("part")
        nodes = stored(below.groupBy("tree", part).applyInPandas(
            above, "tree string, size long, level int, position long, digest string"))
        made.append(nodes.drop("size"))
        below = nodes.filter(F.col("level") == base + LEVELS)
    return reduce(DataFrame.unionByName, made)


@dataclass(frozen=True)
class Manifest:
    """Trees over the rows of a table.

    ``leaves`` has the given columns, ``tree``, ``size`` (its number of leaves), ``position``,
    ``digest`` and ``top_position``, the tree's place among the ``trees`` trees. ``nodes`` has every
    node of every tree. ``root`` is None for an empty table.
    """

    leaves: DataFrame
    nodes: DataFrame
    trees: int
    root: str | None


def build_manifest(rows: DataFrame, group: str, order: str) -> Manifest:
    """Arrange ``rows``, which have a ``digest``, as one tree for each value of ``group``.

    Leaves ascend by ``order``, NULL first; rows that are equal there ascend by digest, so that the
    root doesn't depend on how rows are stored. Rows with NULL as group form the first tree.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    # Ranked in one order over all groups, so a group with most of the rows is spread like any other.
    ranked = stored(global_rank(rows.withColumn("tree", tree), "tree", order, "digest", name="place"))
    groups = stored(global_rank(ranked.groupBy("tree").agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("size")), "tree", name="place"))
    trees = groups.count()
    leaves = ranked.join(groups.select("tree", "first", "size", (F.col("place") - 1).alias("top_position")),
                         "tree").withColumn("position", F.col("place") - F.col("first")).drop("place", "first")
    nodes = _build(leaves)
    tops = (nodes.join(groups.select("tree", "size", "place"), "tree")
            .filter(F.col("level") == _depth_column(F.col("size")))
            .select(F.lit(TOP).alias("tree"), F.lit(trees).cast("long").alias("size"),
                    (F.col("place") - 1).alias("position"), "digest"))
    top = stored(_build(stored(tops)))
    root = top.filter(F.col("level") == depth(trees)).first()
    return Manifest(leaves, nodes.unionByName(top), trees, root and root.digest)


def _depth_column(size: Column) -> Column:
    """``depth`` of a column: how many powers of ``ARITY`` lie below it."""
    powers = [F.when(size > F.lit(ARITY**k), 1).otherwise(0) for k in range(20)]
    return reduce(lambda a, b: a + b, powers)


def missing_nodes(positions: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each level of a tree, the nodes needed to prove all these leaves but not derived from them."""
    known, level = np.unique(positions), 0
    while size > 1:
        runs = np.unique(known // ARITY)
        needed = (runs[:, None] * ARITY + np.arange(ARITY)).ravel()
        yield level, np.setdiff1d(needed[needed < size], known, assume_unique=True)
        known, size, level = runs, -(-size // ARITY), level + 1


class _Proofs:
    """The proofs of some leaves while they grow from level to level."""

    def __init__(self, claims: list[str]):
        self.siblings = [sha256() for _ in claims]
        self.folded = list(claims)

    def climb(self, known: dict[int, str], at: list[int], size: int, fetched: dict) -> str:
        """Go up one tree from the nodes ``at``; return the last node derived on the way."""
        for level in range(depth(size)):
            known |= fetched.get(level, {})
            runs = {}
            for run in {i // ARITY for i in at}:
                runs[run] = [known[i] for i in range(run * ARITY, min(size, (run + 1) * ARITY))]
            for n, i in enumerate(at):
                run, own = runs[i // ARITY], i % ARITY
                before, after = "".join(run[:own]), "".join(run[own + 1:])
                self.siblings[n].update((before + after).encode())
                self.folded[n] = sha256((before + self.folded[n] + after).encode()).hexdigest()
            known = {run: joined_digest(digests) for run, digests in runs.items()}
            at, size = [i // ARITY for i in at], -(-size // ARITY)
        return next(iter(known.values()))


def prove(manifest: Manifest, claim: str, *, kept: str) -> DataFrame:
    """Prove for every leaf whether the digest in its column ``claim`` belongs to the manifest.

    Returns ``kept`` (a column of the leaves), ``leaf``, ``subroot`` (the top of its group's tree),
    ``root``, ``proof_sha256`` (the digest of all siblings from the leaf up, left to right),
    ``folded_root`` (what ``claim`` and these siblings lead to) and ``verified``.
    """
    trees, root = manifest.trees, manifest.root
    part = F.floor(F.col("position") / F.lit(ARITY**LEVELS)).alias("part")
    leaves = manifest.leaves.select("tree", part, "size", "top_position", "position",
                                    F.col("digest").alias("leaf"), F.col(claim).alias("claim"), kept)
    kept_type = leaves.schema[kept].dataType.simpleString()

    def missing(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        found = [(first.tree, level, i) for level, nodes in
                 missing_nodes(rows.position.to_numpy(), int(first["size"])) for i in nodes.tolist()]
        found += [(TOP, level, i) for level, nodes in
                  missing_nodes(np.array([first.top_position]), trees) for i in nodes.tolist()]
        out = pd.DataFrame(found, columns=["tree", "level", "position"])
        return out.assign(owner=first.tree, part=first.part)

    fetched = (leaves.select("tree", "part", "size", "top_position", "position").groupBy("tree", "part")
               .applyInPandas(missing, "tree string, level int, position long, owner string, part long")
               .join(manifest.nodes, ["tree", "level", "position"])
               .select("owner", "part", "tree", "level", "position", "digest"))

    def expand(rows: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        own, top = {}, {}
        for node in nodes.itertuples():
            (top if node.tree == TOP else own).setdefault(node.level, {})[node.position] = node.digest
        if rows.empty:
            return pd.DataFrame(columns=[kept, "leaf", "subroot", "proof_sha256", "folded_root"])
        proofs = _Proofs(rows.claim.tolist())
        at = rows.position.tolist()
        subroot = proofs.climb(dict(zip(at, rows.leaf)), at, int(rows["size"].iloc[0]), own)
        place = int(rows.top_position.iloc[0])
        proofs.climb({place: subroot}, [place] * len(rows), trees, top)
        return pd.DataFrame({kept: rows[kept], "leaf": rows.leaf, "subroot": subroot,
                             "proof_sha256": [x.hexdigest() for x in proofs.siblings],
                             "folded_root": proofs.folded})

    proved = leaves.groupBy("tree", "part").cogroup(fetched.groupBy("owner", "part")).applyInPandas(
        expand, f"`{kept}` {kept_type}, leaf string, subroot string, proof_sha256 string, folded_root string")
    return proved.select(kept, "leaf", "subroot", F.lit(root).cast("string").alias("root"), "proof_sha256",
                         "folded_root", (F.col("folded_root") == F.lit(root)).alias("verified"))


def proved_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Proofs of all documents, of which every third was altered after the manifest was made.

    The altered ones have their text in lower case (A to Z only) and fail unless that changes nothing.
    """
    docs = read_table(spark, source_dir, "documents")
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    before = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    rows = docs.select("doc_id", "lang", leaf_digest(*before, F.col("text")).alias("digest"),
                       F.when(altered, leaf_digest(*before, text)).alias("altered"))
    rows = rows.withColumn("claim", F.coalesce("altered", "digest")).drop("altered")
    return prove(build_manifest(rows, "lang", "doc_id"), "claim", kept="doc_id")
