"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint holds, bit by bit, the majority vote of a text's hashed word shingles.
Fingerprints at most ``radius`` bits apart agree on one of ``radius + 1`` bit ranges at
least, so they meet in the bucket of that range's value. Each bucket is searched with a
BK-tree, in which a child hangs from the edge numbered by its distance to the parent. Linked
fingerprints form groups, found by repeated pointing at the smallest neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import apart, read_table, stored
from marketlens.llm.worker_memory import lean

SHINGLE_WORDS = 3
RADIUS = 2
BITS = 64
# Fingerprints that share a bucket before it is split once more.
FULL_BUCKET = 100_000
NO_ID = 2**63 - 1


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 for a text without words.

    Letters A-Z are lower-cased. Shingles are hashed with XXH64, seed 42, and count as often as
    they occur; a text shorter than a shingle is one shingle.
    """
    from xxhash import xxh64_intdigest

    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(word) + 1 for word in found]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[min(shingle_words, len(found)) - 1:].tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, last)], ">u8")
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(">i8")[0])


def bit_range(value, part: int, parts: int):
    """The value of one of ``parts`` equal ranges of a fingerprint column's bits."""
    first, end = BITS * part // parts, BITS * (part + 1) // parts
    return F.shiftrightunsigned(F.shiftleft(value, BITS - end), BITS - end + first)


def bit_comb(value, part: int, parts: int):
    """Every ``parts``-th bit of a fingerprint column, from bit ``part`` on."""
    mask = sum(1 << bit for bit in range(part, BITS, parts))
    return value.bitwiseAND(F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask))


def tree_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of distinct ``values`` (uint64) at most ``radius`` bits apart.

    Builds a BK-tree and sends all values down it together: a value follows only the edges
    whose number is within ``radius`` of its distance to the node.
    """
    left, right = [], []
    waiting = [(np.arange(len(values)), np.arange(len(values)))]
    while waiting:
        members, searching = waiting.pop()
        node, rest = members[0], members[1:]
        distance = np.bitwise_count(values[searching] ^ values[node]).astype(np.int8)
        close = searching[distance <= radius]
        close = close[close > node]
        left.append(np.full(len(close), node))
        right.append(close)
        if len(rest):
            edges = np.bitwise_count(values[rest] ^ values[node]).astype(np.int8)
            for edge in np.unique(edges):
                follows = searching[np.abs(distance - edge) <= radius]
                if len(follows):
                    waiting.append((rest[edges == edge], follows))
    return np.concatenate(left), np.concatenate(right)


def _smallest_linked(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` positions the smallest one it is connected with."""
    label = np.arange(count)
    while True:
        before = label.copy()
        low = np.minimum(label[left], label[right])
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        label = label[label]
        if (label == before).all():
            return label


def close_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Edges (``a``, ``b``) that connect all rows of ``prints`` (``node``, ``fingerprint``) in reach.

    Both columns must be unique. A bucket yields at most one edge for each of its members.
    """
    parts = radius + 1
    keyed = prints.select("*", F.explode(F.array(*[
        F.struct(F.lit(k).alias("part"), bit_range(F.col("fingerprint"), k, parts).alias("bits"))
        for k in range(parts)])).alias("key")).select("node", "fingerprint", "key.*")
    sizes = keyed.groupBy("part", "bits").count().filter("count > 1")
    # In a full bucket, the same rule holds once more for bits picked in turn.
    finer = F.when(F.col("count") > FULL_BUCKET, F.array(*[
        F.struct(F.lit(k).alias("part"), bit_comb(F.col("fingerprint"), k, parts).alias("bits"))
        for k in range(parts)])).otherwise(F.array(F.struct(
            F.lit(-1).alias("part"), F.lit(0).cast("long").alias("bits"))))
    buckets = (keyed.join(sizes, ["part", "bits"])
               .withColumn("finer", F.explode(finer))
               .select("node", "fingerprint", F.xxhash64("part", "bits", "finer").alias("bucket")))

    def connect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            if frame.empty:
                continue
            held = frame if held is None else pd.concat([held, frame], ignore_index=True)
            last = held.bucket.to_numpy() == held.bucket.iloc[-1]  # may go on in the next frame
            yield edges(held[~last])
            held = held[last]
        if held is not None:
            yield edges(held)

    def edges(rows: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty((0, 2), np.int64)]
        bucket, node = rows.bucket.to_numpy(), rows.node.to_numpy()
        values = rows.fingerprint.to_numpy().astype(np.int64).view(np.uint64)
        bounds = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True]) if len(rows) else []
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a > 1:
                root = _smallest_linked(b - a, *tree_links(values[a:b], radius))
                linked = np.flatnonzero(root != np.arange(b - a))
                found.append(np.stack([node[a:b][linked], node[a:b][root[linked]]], 1))
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    return (buckets.repartition("bucket").sortWithinPartitions("bucket")
            .mapInPandas(connect, "a long, b long"))


def connected(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``) is connected with.

    Returns ``node`` and ``root`` for every node that isn't a root itself. Each turn points the
    larger neighbours of every node at the smallest, then the smaller ones, until
    nothing changes; the number of turns grows with the logarithm of a group's size.
    """
    def summary(pairs: DataFrame):
        return pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    pairs = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a <> b").distinct())
    seen = summary(pairs)
    while True:
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = (both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"),
                                                               F.col("low").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
        pairs = stored(smaller.select("x.*").filter("a <> b").distinct())
        now = summary(pairs)
        if now == seen:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now


def _fingerprints(docs: DataFrame, shingle_words: int, *columns: str) -> DataFrame:
    """``fingerprint`` of each text, beside ``columns``."""
    @F.arrow_udf("long")
    def hashed(text: pa.Array) -> pa.Array:
        with lean():
            return pa.array([fingerprint(x.as_py(), shingle_words) for x in text], pa.int64())

    return stored(docs.select(*columns, hashed(F.col("text")).alias("fingerprint")))


def _groups(prints: DataFrame, radius: int) -> DataFrame:
    """The group of each distinct ``fingerprint``: its ``root`` and its smallest ``doc_id``.

    A fingerprint is its own node, so rows that share an id, or have none, link nothing.
    """
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    roots = connected(close_fingerprints(
        nodes.select(F.col("fingerprint").alias("node"), "fingerprint"), radius))
    linked = nodes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "doc_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = linked.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return linked.drop("doc_id").join(smallest, "root")


def group_near_copies(docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS,
                      radius: int = RADIUS) -> DataFrame:
    """Each document's ``fingerprint`` (16 hex digits) and ``component_id``.

    The latter is the smallest ``doc_id`` reachable over fingerprints at most ``radius`` bits
    apart. Texts without words have fingerprint zero and are linked like others. Groups in
    which no row has a ``doc_id`` have a NULL ``component_id``.
    """
    prints = _fingerprints(docs, shingle_words, "doc_id")
    return prints.join(_groups(prints, radius), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


@apart("doc_id", "text")
def keep_one_of_each_group(docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS,
                           radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Rows without a ``doc_id`` come last. Rows are told apart by id and text together.
    """
    keyed = docs.withColumns({"row_id": F.coalesce("doc_id", F.lit(NO_ID)),
                              "row_text": F.sha2(F.coalesce("text", F.lit("")), 256)})
    prints = _fingerprints(keyed, shingle_words, "doc_id", "row_id", "row_text")
    chosen = (prints.join(_groups(prints, radius), "fingerprint").groupBy("root")
              .agg(F.min(F.struct("row_id", "row_text")).alias("first")).select("first.*"))
    row = ["row_id", "row_text"]
    return keyed.join(chosen, row, "left_semi").dropDuplicates(row).drop(*row)


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return group_near_copies(read_table(spark, source_dir, "documents"))
