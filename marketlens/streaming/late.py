"""Late data: refreshing revenue after new arrivals, and reporting arrival lag.

Nothing here uses a watermark. Marts are recomputed over every landed row,
so an order of any age counts in its own purchase month, and a payment that
arrived before its order counts once the order has landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import parse_event_time, utc_date
from marketlens.operators.staging import stage_orders, stage_payments
from marketlens.plans.marts import build_mart_revenue, store_mart
from marketlens.plans.staging import StagingModels
from marketlens.sources.schemas import ORDERS_TOPIC, PAYMENTS_TOPIC
from marketlens.sources.tables import SourceTables, Warehouse
from marketlens.streaming.decode import land_batch
from marketlens.streaming.landing import LandingStore, StreamedTables, ingest


def revenue_after_arrivals(order_history: DataFrame, order_landing: DataFrame,
                           payment_history: DataFrame, payment_landing: DataFrame,
                           new_orders: DataFrame, new_payments: DataFrame) -> DataFrame:
    """Monthly revenue over history plus all landed rows, old and newly arrived.

    The landing tables grow by the new rows; compaction to the latest row per
    key runs over old and new together, so replays and batch splits do not
    change the result.
    """
    orders = stage_orders(order_history, order_landing.unionByName(new_orders))
    payments = stage_payments(payment_history, payment_landing.unionByName(new_payments))
    return build_mart_revenue(orders, payments)


def late_event_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land newly arrived order and payment messages, then rebuild monthly revenue.

    With a durable warehouse the messages land in its raw stream tables, where later refreshes find them.
    """
    wh = Warehouse.for_session(spark)
    store = ingest(spark, source_dir, [ORDERS_TOPIC, PAYMENTS_TOPIC], "late-refresh",
                   store=LandingStore.of(wh) if wh.durable else None)
    models = StagingModels(StreamedTables(SourceTables(spark, source_dir), store))
    return store_mart(wh, "mart_revenue", build_mart_revenue(models.orders, models.payments))


def build_late_arrival_report(order_landing: DataFrame, messages: DataFrame) -> DataFrame:
    """Per UTC arrival day of orders' first messages: orders, late orders, largest lag.

    An order's first message is its earliest by (msg_ts, partition, offset)
    among landed rows and landable messages; it is late when its purchase
    date is before the arrival day. The lag is taken over the day's orders
    whose purchase time parses.
    """
    fresh, _ = land_batch(messages, ORDERS_TOPIC)
    cols = ["order_id", "order_purchase_timestamp", "msg_partition", "msg_offset", "msg_ts"]
    rows = (order_landing.select(*cols).unionByName(fresh.select(*cols))
            .where(F.col("order_id").isNotNull())
            .dropDuplicates(["msg_partition", "msg_offset"]))
    first = rows.groupBy("order_id").agg(
        F.min(F.struct("msg_ts", "msg_partition", "msg_offset", "order_purchase_timestamp"))
        .alias("f"))
    dated = first.select(
        utc_date("f.msg_ts").alias("arrival_day"),
        F.to_date(parse_event_time("f.order_purchase_timestamp")).alias("purchase_day"))
    lag = F.datediff("arrival_day", "purchase_day")
    return dated.groupBy("arrival_day").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.count_if(F.col("purchase_day") < F.col("arrival_day")).cast("long").alias("late_orders"),
        F.max(lag).cast("int").alias("max_lag_days"))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders first arriving per day, how many arrived after their purchase day, largest lag."""
    src = SourceTables(spark, source_dir)
    return build_late_arrival_report(src["order_landing"], src["order_messages"])
