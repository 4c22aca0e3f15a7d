"""Dealing documents into shards of near equal size, keeping copies together.

Longest processing time first: the largest groups go first, each to the shard
that is least loaded so far, kept on a heap. Only groups large enough to matter are
scheduled by themselves. The rest share bundles chosen by a hash, whose sizes fall by
halves, so that the last and smallest bundles even out what the larger ones left. The
schedule therefore has a bounded number of entries, however many documents there are.
"""

from __future__ import annotations

import heapq
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read_table, stored

# Bundles of one size, and how often their size halves.
BUNDLES_PER_LEVEL = 1024
LEVELS = 16
# A group is scheduled by itself from this part of a shard's fair share on.
LARGE_GROUP = 1 / 64
# Rows numbered by one task.
ROWS_PER_TASK = 500_000


def schedule(sizes: dict[tuple, int], shards: int) -> dict[tuple, int]:
    """Longest processing time first: each key's shard, by its size."""
    heap = [(0, shard) for shard in range(shards)]
    chosen = {}
    for key, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(heap)
        chosen[key] = shard
        heapq.heappush(heap, (load + size, shard))
    return chosen


def deal_into_shards(items: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) to rows with ``group_key`` (long) and ``size`` (long).

    Rows of one ``group_key`` share a shard. The exception is a group larger than
    a shard's fair share, which no balanced split can keep whole: it is cut into parts of
    up to half a share.
    """
    spark = items.sparkSession
    total = items.agg(F.sum("size")).first()[0] or 0
    fair = max(1, ceil(total / shards))
    # At most shards / LARGE_GROUP groups can be this large.
    large = (items.groupBy("group_key").agg(F.sum("size").alias("bytes"))
             .filter(F.col("bytes") >= max(1, int(fair * LARGE_GROUP))).collect())
    parts = spark.createDataFrame(
        [(row.group_key, ceil(2 * row.bytes / fair) if row.bytes > fair else 1) for row in large],
        "group_key long, parts int")

    mixed = F.xxhash64("group_key", F.lit("bundle"))
    # A hash has k leading zeros half as often as k - 1.
    level = F.least(F.lit(LEVELS), F.lit(64) - F.length(F.bin(mixed)))
    row_hash = F.xxhash64(*[F.col(c) for c in items.columns])
    entry = F.when(F.col("parts").isNotNull(), F.struct(
        F.col("group_key").alias("a"), F.pmod(row_hash, "parts").cast("int").alias("b"))).otherwise(
        F.struct(level.cast("long").alias("a"), (-1 - F.pmod(mixed, F.lit(BUNDLES_PER_LEVEL))).cast("int").alias("b")))
    keyed = (items.join(F.broadcast(parts), "group_key", "left")
             .withColumn("entry", entry).drop("parts"))
    sizes = {(row.a, row.b): row.bytes for row in
             keyed.groupBy("entry").agg(F.sum("size").alias("bytes"))
             .select("entry.a", "entry.b", "bytes").collect()}
    plan = spark.createDataFrame(
        [((a, b), shard) for (a, b), shard in schedule(sizes, shards).items()],
        "entry struct<a: long, b: int>, shard int")
    return keyed.join(F.broadcast(plan), "entry").drop("entry")


def numbered(rows: DataFrame, by: str, name: str, per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Number the rows of each ``by`` value from 0 without gaps, each value by many tasks.

    Rows are spread over cells by a hash; a cell's first number is the count of the rows in
    the cells before it.
    """
    cells = max(1, ceil(rows.count() / per_task))
    rows = rows.withColumn("cell", F.pmod(F.xxhash64(*rows.columns), F.lit(cells)))
    counts = rows.groupBy(by, "cell").agg(F.count("*").alias("n"))
    earlier = counts.selectExpr(
        by, "cell", f"sum(n) OVER (PARTITION BY {by} ORDER BY cell) - n AS before")
    inside = rows.selectExpr(
        "*", f"row_number() OVER (PARTITION BY {by}, cell ORDER BY doc_id) - 1 AS inside")
    return (inside.join(earlier, [by, "cell"])
            .withColumn(name, (F.col("before") + F.col("inside")).cast("long"))
            .drop("before", "inside", "cell"))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Each document's shard and place in it; equal texts share a shard.

    A document counts its UTF-8 bytes plus 16 for its row. NULL texts are empty ones;
    repeated rows are documents of their own. Columns other than ``doc_id`` and ``text``
    are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    items = stored(docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group_key")))
    dealt = stored(deal_into_shards(items, shards).drop("group_key"))
    return numbered(dealt, "shard", "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    return shard_documents(read_table(spark, source_dir, "documents"), 40)
