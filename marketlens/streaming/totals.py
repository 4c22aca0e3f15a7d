"""Totals over the latest messages of every order, kept up to date batch by batch.

``TotalsSink`` keeps two things in a folder: the latest messages of each order, and a small table of
totals over them. A batch looks up the former state of its own orders, takes their old share out of
the totals and adds the new one.

Each batch reads what earlier batches wrote and writes under its own id, so a batch that runs again
after a crash writes the same files again and counts nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.sources.tables import read_if_present, remove_folder

# After this many batches, their changes are merged into a whole state.
BATCHES_PER_MERGE = 16


class TotalsSink:
    """``foreachBatch`` sink of one table of totals.

    ``messages`` is the schema of a batch: ``order_id`` and one struct for each kind of message, NULL
    where a row is of another kind. A struct begins with its arrival order, so the greatest is the latest.

    ``share`` turns orders into their shares of the totals. It gets the columns of ``messages`` and
    ``sign``, 1 or -1, by which it multiplies what it counts. Its result has the columns of ``totals``,
    a schema that begins with the key.
    """

    def __init__(self, folder: str, messages: str, totals: str, share: Callable[[DataFrame], DataFrame]):
        self.folder, self.share = folder, share
        self.messages, self.totals = StructType.fromDDL(messages), StructType.fromDDL(totals)
        self.kinds = [name for name in self.messages.names if name != "order_id"]
        self.written: list[tuple[str, int]] = []  # by this run

    def path(self, what: str, batch_id: int) -> str:
        return f"{self.folder}/{what}/batch_id={batch_id}"

    def write(self, rows: DataFrame, what: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(self.path(what, batch_id))
        self.written.append((what, batch_id))

    def latest(self, rows: DataFrame) -> DataFrame:
        """One row for each order, with its latest message of each kind."""
        return rows.groupBy("order_id").agg(*[F.max(kind).alias(kind) for kind in self.kinds])

    def state(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Messages of all orders before a batch; an order may have several rows."""
        merged = batch_id - batch_id % BATCHES_PER_MERGE
        paths = [self.path("changes", i) for i in range(merged, batch_id)]
        if merged:
            paths.append(self.path("state", merged - 1))
        return spark.read.schema(self.messages).parquet(*paths) if paths else (
            spark.createDataFrame([], self.messages))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id % BATCHES_PER_MERGE == 0:
            self.remove_merged(spark, batch_id)
        self.write(self.latest(batch), "changes", batch_id)
        changes = spark.read.schema(self.messages).parquet(self.path("changes", batch_id))
        before = self.state(spark, batch_id)
        self.write(self.updated(before, changes, batch_id), "totals", batch_id)
        if (batch_id + 1) % BATCHES_PER_MERGE == 0:
            self.write(self.latest(before.unionByName(changes)), "state", batch_id)

    def updated(self, before: DataFrame, changes: DataFrame, batch_id: int) -> DataFrame:
        """The totals after a batch."""
        # The state is read once, and goes no further than this join but for the batch's own orders.
        known = before.join(changes.select("order_id"), "order_id", "left_semi")
        both = known.withColumn("old", F.lit(True)).unionByName(changes.withColumn("old", F.lit(False)))
        orders = both.groupBy("order_id").agg(
            F.struct(F.lit(-1).alias("sign"), *[F.max(F.when(F.col("old"), F.col(k))).alias(k)
                                                for k in self.kinds]).alias("was"),
            F.struct(F.lit(1).alias("sign"), *[F.max(k).alias(k) for k in self.kinds]).alias("now"))
        shares = self.share(orders.select("order_id", F.inline(F.array("was", "now"))))
        spark, (key, *amounts) = changes.sparkSession, self.totals.names
        if batch_id:
            shares = shares.unionByName(
                spark.read.schema(self.totals).parquet(self.path("totals", batch_id - 1)))
        # A key whose total fell to zero stays, so that there is always a file to read.
        return shares.groupBy(key).agg(*[F.sum(a).cast("long").alias(a) for a in amounts]).coalesce(1)

    def remove_merged(self, spark: SparkSession, batch_id: int) -> None:
        """Remove what this run wrote and no later batch needs. Recent totals stay for their readers."""
        since = {"changes": batch_id, "state": batch_id - 1, "totals": batch_id - BATCHES_PER_MERGE}
        for what, written in self.written:
            if written < since[what]:
                remove_folder(spark, self.path(what, written))
        self.written = [(what, written) for what, written in self.written if written >= since[what]]


def read_totals(spark: SparkSession, folder: str, totals: str) -> DataFrame:
    """The newest totals in a sink's folder; no rows before the first batch."""
    files: Sequence[str] = read_if_present(spark, f"{folder}/totals", totals).inputFiles()
    newest = max((int(f.rsplit("batch_id=", 1)[1].split("/")[0]) for f in files), default=None)
    if newest is None:
        return spark.createDataFrame([], totals)
    return spark.read.schema(totals).parquet(f"{folder}/totals/batch_id={newest}")
