"""Landing the three order topics: one streaming query per topic.

Each query decodes its topic's messages with the declared schema and hands
every micro-batch to ``LandingSink``, which

* skips an empty micro-batch without writing anything,
* appends each message to the warehouse's raw stream table, unless one with
  its partition and offset is there already, so neither a message that
  arrives again nor a batch re-run after a crash lands twice,
* quarantines undecodable messages with their raw text, under the batch id,
* records the rows landed and rejected by the batch in a batch log.

The checkpoint stores consumed offsets (or files), so a restarted query
resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from marketlens.sources.schemas import MESSAGES, TOPICS, landing_schema
from marketlens.sources.tables import RAW_NAMES, Warehouse, new_version, read_if_present, work_dir
from marketlens.sources.topics import message_stream
from marketlens.streaming.decode import ARRIVAL, decoded, landed_rows, rejected_rows

DEFAULT_TRIGGER = {"processingTime": "30 seconds"}


def _folder_name(topic: str) -> str:
    return topic.replace(".", "_")


@dataclass(frozen=True)
class LandingStore:
    """What one ingestion deployment keeps: rejects, batch log and checkpoints in folders below
    ``root``, and landed rows in the raw stream tables of ``warehouse`` (by default one in ``root``)."""

    root: str
    warehouse: Warehouse | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> LandingStore:
        """A new store in the session's work folder."""
        return cls(f"{work_dir(spark)}/streams/{label}-{new_version()}")

    @classmethod
    def of(cls, wh: Warehouse) -> LandingStore:
        """The store of the streams that land in a warehouse."""
        return cls(f"{wh.root}/streams", wh)

    def tables(self, spark: SparkSession) -> Warehouse:
        own = self.warehouse or Warehouse(spark, self.root, namespace=None, durable=True)
        # Only one application lands in a store at a time, so its record is read once.
        return own if self.warehouse or own.contents.opened else Warehouse.stored(spark, self.root, namespace=None)

    def rejects(self, topic: str) -> str:
        return f"{self.root}/rejects/{_folder_name(topic)}"

    def batch_log(self, topic: str) -> str:
        return f"{self.root}/batch_log/{_folder_name(topic)}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


class LandingSink:
    """``foreachBatch`` function landing one topic's micro-batches."""

    def __init__(self, topic: str, store: LandingStore):
        self.topic = topic
        self.store = store
        self.table = RAW_NAMES[TOPICS[topic][1]]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        dec = decoded(batch.dropDuplicates(["topic", "msg_partition", "msg_offset"]),
                      self.topic).persist()
        try:
            counts = dec.agg(
                F.count_if(F.col("event.order_id").isNotNull()).alias("landed"),
                F.count_if(F.col("event.order_id").isNull()).alias("rejected"),
                F.min("msg_offset").alias("low"), F.max("msg_offset").alias("high")).first()
            part = f"batch_id={batch_id}"
            if counts["landed"]:
                self._land(landed_rows(dec, self.topic), counts["low"], counts["high"])
            if counts["rejected"]:
                (rejected_rows(dec).write.mode("overwrite")
                 .parquet(f"{self.store.rejects(self.topic)}/{part}"))
            report = spark.createDataFrame(
                [(self.topic, int(counts["landed"]), int(counts["rejected"]))],
                "topic string, landed long, rejected long")
            report.write.mode("overwrite").parquet(f"{self.store.batch_log(self.topic)}/{part}")
        finally:
            dec.unpersist()

    def _land(self, rows: DataFrame, low: int, high: int) -> None:
        wh = self.store.tables(rows.sparkSession)
        if wh.exists("raw", self.table):
            # Offsets rise with time, so this reads only the files that reach into the batch's range.
            seen = wh.table("raw", self.table).where(F.col("msg_offset").between(low, high))
            message = ["msg_partition", "msg_offset"]
            rows = rows.join(seen.select(message), message, "left_anti").select(rows.columns)
        wh.append("raw", self.table, rows)


def start_landing(messages: DataFrame, topic: str, store: LandingStore,
                  trigger: dict | None = None) -> StreamingQuery:
    """Start the landing query of one topic over a message stream."""
    return (messages.where(F.col("topic") == topic).writeStream
            .foreachBatch(LandingSink(topic, store))
            .option("checkpointLocation", store.checkpoint(_folder_name(topic)))
            .trigger(**(trigger or DEFAULT_TRIGGER))
            .start())


def run_landings(spark: SparkSession, streams: dict[str, DataFrame], store: LandingStore,
                 trigger: dict | None = None) -> None:
    """Run one independent landing query per topic; return when the job ends.

    With a repeating trigger the job ends as soon as any query stops, and the
    others are stopped with it. With ``availableNow`` each query ends once it
    has consumed what is available, and the call waits for all of them.
    """
    queries = [start_landing(stream, topic, store, trigger) for topic, stream in streams.items()]
    try:
        if trigger and trigger.get("availableNow"):
            for q in queries:
                q.awaitTermination()
        else:
            # Watch this job's own queries (the session may hold others, or
            # queries that ended earlier); return as soon as one stops.
            while all(q.isActive for q in queries):
                queries[0].awaitTermination(5)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def landed_table(spark: SparkSession, store: LandingStore, topic: str) -> DataFrame:
    """The landing rows of a topic."""
    event, table = TOPICS[topic]
    schema, wh = landing_schema(event), store.tables(spark)
    if not wh.exists("raw", RAW_NAMES[table]):
        return spark.createDataFrame([], schema)
    return wh.table("raw", RAW_NAMES[table]).select(*schema.fieldNames())


class StreamedTables:
    """Tables by source name, whose landing tables also hold what an ingestion store has landed."""

    def __init__(self, tables, store: LandingStore):
        self.tables = tables
        self.store = store

    def __getitem__(self, name: str) -> DataFrame:
        stored = self.tables[name]
        for topic, (_, table) in TOPICS.items():
            if table == name:
                message = ["msg_partition", "msg_offset"]
                landed = landed_table(stored.sparkSession, self.store, topic).select(stored.columns)
                return stored.unionByName(landed.join(stored.select(message), message, "left_anti"))
        return stored


def rejects_table(spark: SparkSession, store: LandingStore, topics: Sequence[str]) -> DataFrame:
    """Quarantined messages of the topics from every completed micro-batch."""
    schema = StructType([*MESSAGES.fields, StructField("batch_id", LongType())])
    parts = []
    for topic in topics:
        # The batch's log row is written last, so rejects of a batch that failed part-way aren't read.
        done = batch_log(spark, store, [topic]).select("batch_id")
        parts.append(read_if_present(spark, store.rejects(topic), schema).join(done, "batch_id", "left_semi"))
    return (reduce(DataFrame.unionByName, parts).select("topic", *ARRIVAL, "value")
            .dropDuplicates(["topic", "msg_partition", "msg_offset"]))


def batch_log(spark: SparkSession, store: LandingStore, topics: Sequence[str]) -> DataFrame:
    """Rows landed and rejected by every completed micro-batch of the topics."""
    schema = "topic string, landed long, rejected long, batch_id long"
    parts = [read_if_present(spark, store.batch_log(topic), schema) for topic in topics]
    return reduce(DataFrame.unionByName, parts).select("topic", "batch_id", "landed", "rejected")


def ingest(spark: SparkSession, source_dir: str, topics: Sequence[str], label: str,
           trigger: dict | None = None, store: LandingStore | None = None) -> LandingStore:
    """Land the given topics of a source folder's message log until it is consumed.

    With a ``store`` used before, only messages that it hasn't consumed are read.
    """
    store = store or LandingStore.fresh(spark, label)
    streams = {t: message_stream(spark, source_dir, [t]) for t in topics}
    run_landings(spark, streams, store, trigger or {"availableNow": True})
    return store


ALL_TOPICS = list(TOPICS)


def land_order_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the orders topic; return the landed order rows."""
    topic = "shop.orders"
    return landed_table(spark, ingest(spark, source_dir, [topic], "orders"), topic)


def land_item_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the order-items topic; return the landed item rows."""
    topic = "shop.order_items"
    return landed_table(spark, ingest(spark, source_dir, [topic], "items"), topic)


def land_payment_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the payments topic; return the landed payment rows."""
    topic = "shop.payments"
    return landed_table(spark, ingest(spark, source_dir, [topic], "payments"), topic)


def stream_ingest_all_topics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the three landings in one job; report messages landed and rejected per topic."""
    store = ingest(spark, source_dir, ALL_TOPICS, "all-topics")
    return landing_report(spark, store)


def landing_report(spark: SparkSession, store: LandingStore) -> DataFrame:
    """Distinct messages landed and rejected so far, for each topic."""
    rejected = rejects_table(spark, store, ALL_TOPICS)
    parts = [landed_table(spark, store, t).select(F.lit(t).alias("topic"), F.lit(1).alias("landed"),
                                                  F.lit(0).alias("rejected")) for t in ALL_TOPICS]
    parts.append(rejected.select("topic", F.lit(0).alias("landed"), F.lit(1).alias("rejected")))
    counts = reduce(DataFrame.unionByName, parts).groupBy("topic").agg(
        F.sum("landed").alias("landed"), F.sum("rejected").alias("rejected"))
    topics = spark.createDataFrame([(t,) for t in ALL_TOPICS], "topic string")
    return topics.join(counts, "topic", "left").select(
        "topic", F.coalesce("landed", F.lit(0)).cast("long").alias("landed"),
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"))


def reject_malformed_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the three landings; return every quarantined message with its raw text."""
    store = ingest(spark, source_dir, ALL_TOPICS, "rejects")
    return rejects_table(spark, store, ALL_TOPICS)


def microbatch_row_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the three landings; report rows landed and rejected by every micro-batch."""
    store = ingest(spark, source_dir, ALL_TOPICS, "batch-report")
    return batch_log(spark, store, ALL_TOPICS).orderBy("topic", "batch_id")
