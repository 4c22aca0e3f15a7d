"""Live views kept up to date by streaming queries over the order topics.

* ``order_state``: the latest message per order, merged batch by batch into a
  table keyed by order id. The result never depends on how messages were split
  into batches, and an earlier message arriving later never overwrites.
* ``status_counts`` and ``revenue_by_day``: small tables of totals over the latest
  messages of every order. Each micro-batch takes the old share of its own orders
  out of the totals and adds the new one (``streaming.totals``).

No watermark is set: late messages of any age still count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions import MONEY, decode_json, parse_event_time, to_money
from marketlens.operators.compaction import latest_by_key
from marketlens.operators.staging import EXCLUDED_STATUSES
from marketlens.sources.schemas import (
    ORDER_EVENT,
    ORDER_LANDING,
    ORDERS_TOPIC,
    PAYMENT_EVENT,
    PAYMENTS_TOPIC,
)
from marketlens.sources.topics import message_stream
from marketlens.streaming.decode import decoded, landed_rows
from marketlens.streaming.landing import LandingStore
from marketlens.streaming.totals import TotalsSink, read_totals

ORDER_FIELDS = ORDER_EVENT.fieldNames()


def landed_orders(messages: DataFrame) -> DataFrame:
    """Order messages that land, decoded into landing rows."""
    return landed_rows(decoded(messages, ORDERS_TOPIC), ORDERS_TOPIC)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- latest state per order ---------------------------------------------------

STATE = "order_state"
# Parts of the state table that a read puts together; more are merged into one.
STATE_PARTS = 8


class StateSink:
    """``foreachBatch`` sink merging each micro-batch's latest order messages into the state table.

    A batch is a new part of the table, and every ``STATE_PARTS`` batches all parts become one with one row
    for each order. Merging a batch again changes nothing, since the latest message of an order wins.
    """

    def __init__(self, store: LandingStore):
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        wh = self.store.tables(batch.sparkSession)
        wh.append("marts", STATE, latest_by_key(batch, ["order_id"]))
        parts = wh.parts("marts", STATE)
        if len(parts) > STATE_PARTS:
            wh.rewrite("marts", STATE, parts, latest_by_key(wh.read(parts), ["order_id"]))


def start_order_state(messages: DataFrame, store: LandingStore,
                      trigger: dict | None = None) -> StreamingQuery:
    """Maintain the latest message per order id from the orders topic."""
    return (landed_orders(messages).writeStream.foreachBatch(StateSink(store))
            .option("checkpointLocation", store.checkpoint("order_state"))
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())


def read_order_state(spark: SparkSession, store: LandingStore) -> DataFrame:
    """Current state per order: the eight fields of its latest message and that message's time."""
    wh = store.tables(spark)
    rows = wh.table("marts", STATE) if wh.exists("marts", STATE) else spark.createDataFrame([], ORDER_LANDING)
    return latest_by_key(rows, ["order_id"]).select(*ORDER_FIELDS, "msg_ts")


def order_state_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert every order message into a per-order state; return the current states."""
    store = LandingStore.fresh(spark, "order-state")
    _run(start_order_state(message_stream(spark, source_dir, [ORDERS_TOPIC]), store, {"availableNow": True}))
    return read_order_state(spark, store)


def _message(*fields: Column) -> Column:
    """A message as one value; of two, the later one is greater."""
    return F.struct("msg_ts", "msg_partition", "msg_offset", *fields)


def _start_totals(rows: DataFrame, sink: TotalsSink, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return (rows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())


# -- current status counts ----------------------------------------------------

ARRIVED = "msg_ts: timestamp, msg_partition: int, msg_offset: bigint"
STATUS_MESSAGES = f"order_id string, placed struct<{ARRIVED}, status: string>"
STATUS_TOTALS = "order_status string, orders long"


def _status_share(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("placed").isNotNull()).select(
        F.col("placed.status").alias("order_status"), F.col("sign").cast("long").alias("orders"))


def start_status_counts(messages: DataFrame, store: LandingStore,
                        trigger: dict | None = None) -> StreamingQuery:
    """Maintain orders per current status."""
    rows = landed_orders(messages).select(
        "order_id", _message(F.col("order_status").alias("status")).alias("placed"))
    sink = TotalsSink(f"{store.root}/status_counts", STATUS_MESSAGES, STATUS_TOTALS, _status_share)
    return _start_totals(rows, sink, store.checkpoint("status_counts"), trigger)


def read_status_counts(spark: SparkSession, store: LandingStore) -> DataFrame:
    """Orders per current status."""
    counts = read_totals(spark, f"{store.root}/status_counts", STATUS_TOTALS)
    return counts.where(F.col("orders") != 0)


def live_order_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per current status, maintained from the orders topic."""
    store = LandingStore.fresh(spark, "status-counts")
    _run(start_status_counts(message_stream(spark, source_dir, [ORDERS_TOPIC]), store, {"availableNow": True}))
    return read_status_counts(spark, store)


# -- paid revenue per purchase day --------------------------------------------

REVENUE_MESSAGES = (f"order_id string, placed struct<{ARRIVED}, ok: boolean, day: date>, "
                    f"paid struct<{ARRIVED}, ok: boolean, cents: bigint>")
REVENUE_TOTALS = "day date, orders long, cents long"

# Fields of order and payment messages in one schema, so both topics decode in one pass.
REVENUE_EVENT = StructType([ORDER_EVENT["order_id"], ORDER_EVENT["order_status"],
                            ORDER_EVENT["order_purchase_timestamp"],
                            PAYMENT_EVENT["payment_type"], PAYMENT_EVENT["payment_value"]])


def revenue_inputs(messages: DataFrame) -> DataFrame:
    """Order and payment messages in one shape, with the staging tests already applied.

    Both topics are read in one scan and decoded with one merged schema; a
    message lands when it decodes to an object with an order id, as in the
    landing streams.
    """
    topic = F.col("topic")
    e = decode_json("value", REVENUE_EVENT)
    rows = (messages.where(topic.isin(ORDERS_TOPIC, PAYMENTS_TOPIC))
            .select("topic", "msg_ts", "msg_partition", "msg_offset", e.alias("e"))
            .where(F.col("e.order_id").isNotNull()))
    is_order = topic == ORDERS_TOPIC
    purchase = F.col("e.order_purchase_timestamp")
    order_ok = (purchase.isNotNull() & (purchase != "")
                & ~F.col("e.order_status").isin(EXCLUDED_STATUSES))
    value = to_money("e.payment_value")
    pay_ok = (value > 0) & (F.col("e.payment_type") != "not_defined")
    placed = _message(F.coalesce(order_ok, F.lit(False)).alias("ok"),
                      F.to_date(parse_event_time(purchase)).alias("day"))
    paid = _message(F.coalesce(pay_ok, F.lit(False)).alias("ok"), (value * 100).cast("long").alias("cents"))
    return rows.select(F.col("e.order_id").alias("order_id"), F.when(is_order, placed).alias("placed"),
                       F.when(~is_order, paid).alias("paid"))


def _revenue_share(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("placed.ok") & F.col("paid.ok")).select(
        F.col("placed.day").alias("day"), F.col("sign").cast("long").alias("orders"),
        (F.col("sign") * F.col("paid.cents")).alias("cents"))


def start_revenue_by_day(messages: DataFrame, store: LandingStore,
                         trigger: dict | None = None) -> StreamingQuery:
    """Maintain paid revenue per purchase day."""
    sink = TotalsSink(f"{store.root}/revenue_by_day", REVENUE_MESSAGES, REVENUE_TOTALS, _revenue_share)
    return _start_totals(revenue_inputs(messages), sink, store.checkpoint("revenue_by_day"), trigger)


def read_revenue_by_day(spark: SparkSession, store: LandingStore) -> DataFrame:
    """Paid revenue and orders per purchase day."""
    totals = read_totals(spark, f"{store.root}/revenue_by_day", REVENUE_TOTALS)
    return totals.where(F.col("orders") != 0).select(
        "day", "orders", (F.col("cents").cast("decimal(20,0)") / 100).cast(MONEY).alias("revenue"))


def live_revenue_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid revenue and orders per purchase day, maintained from order and payment messages."""
    store = LandingStore.fresh(spark, "revenue-by-day")
    stream = message_stream(spark, source_dir, [ORDERS_TOPIC, PAYMENTS_TOPIC])
    _run(start_revenue_by_day(stream, store, {"availableNow": True}))
    return read_revenue_by_day(spark, store)
