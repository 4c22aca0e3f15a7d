"""Ranking rows in one total order without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.tables import work_dir


def global_rank(df: DataFrame, *order: Column | str, name: str = "rank") -> DataFrame:
    """Add the 1-based position of each row in ``order`` (which must be a total order).

    Rows are range-partitioned on the order and sorted within partitions, so
    partition ``p`` holds only rows before those of ``p + 1``. The layout is
    fixed by ``checkpoint()`` (written to the shared checkpoint folder), so
    positions stay the same if tasks are re-run. Each row's rank is its
    position in its partition plus the row count of all earlier partitions;
    that offset table has one row per partition, a size bound that makes its
    broadcast safe. No task ever holds more than one partition's rows.
    """
    work_dir(df.sparkSession)  # the checkpoint folder must be named (or, locally, made)
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id())
              .checkpoint())
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                        F.min("_row").alias("_first"))
    offsets = sizes.select(
        "_part", "_first",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    position = F.col("_before") + F.col("_row") - F.col("_first") + F.lit(1)
    return (ranged.join(F.broadcast(offsets), "_part")
            .select(*df.columns, position.cast("long").alias(name)))


def rows_below(df: DataFrame, value: str, name: str = "below") -> DataFrame:
    """For each distinct ``value``, the number of rows of ``df`` with a smaller one, without NULLs.

    Rows are first counted per value inside every task, so a value that most rows share costs no more
    than another. The counts are then added up in order as in ``global_rank``: within range
    partitions, plus one offset for each partition.
    """
    work_dir(df.sparkSession)
    counts = (df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
              .repartitionByRange(value).withColumn("_part", F.spark_partition_id()).checkpoint())
    sizes = counts.groupBy("_part").agg(F.sum("_n").alias("_size"))
    offsets = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_before"))
    inside = F.sum("_n").over(Window.partitionBy("_part").orderBy(value)) - F.col("_n")
    return (counts.withColumn("_inside", inside).join(F.broadcast(offsets), "_part")
            .select(value, (F.col("_before") + F.col("_inside")).cast("long").alias(name)))
