"""Every status that a streamed order has had, with the time it was valid.

The history outlasts the compaction of the landing table: beside the periods, it keeps a slim row
for each order message. A message may arrive late and fall between older ones, so the periods of
an order can't be continued from its last one; they are built anew for the orders that new
messages are about, and all others stay as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.sources.schemas import ORDERS_TOPIC
from marketlens.sources.tables import SourceTables, Warehouse, new_version
from marketlens.streaming.landing import ingest, landed_table

MESSAGE = ["msg_partition", "msg_offset"]
HISTORY, MESSAGES = "order_status_history", "order_status_messages"


def status_periods(messages: DataFrame) -> DataFrame:
    """One row per stretch of an order's messages with the same status, in order of arrival.

    ``messages`` has ``order_id`` (not NULL), ``order_status`` and the message's time, partition and offset,
    each message once. NULL is a status like any other. The last period has no ``valid_to``.
    """
    arrival = Window.partitionBy("order_id").orderBy("msg_ts", "msg_partition", "msg_offset")
    first = F.row_number().over(arrival) == 1
    starts = (messages.withColumn("starts", first | ~F.col("order_status").eqNullSafe(
        F.lag("order_status").over(arrival))).where("starts"))
    return starts.select("order_id", F.row_number().over(arrival).alias("version"), "order_status",
                         F.col("msg_ts").alias("valid_from"), F.lead("msg_ts").over(arrival).alias("valid_to"))


def extend_status_history(wh: Warehouse, landed: DataFrame) -> DataFrame:
    """Add landed order rows to the stored history; return it. Rows known already change nothing."""
    new = (landed.where("order_id IS NOT NULL").select("order_id", "order_status", "msg_ts", *MESSAGE)
           .dropDuplicates(MESSAGE))
    if not wh.exists("marts", HISTORY):
        wh.append("raw", MESSAGES, new)
        return wh.replace("marts", HISTORY, status_periods(wh.table("raw", MESSAGES)), sort_within=("order_id",))
    known = wh.table("raw", MESSAGES)
    wh.append("raw", MESSAGES, new.join(known.select(MESSAGE), MESSAGE, "left_anti").select(known.columns))
    touched = wh.read(wh.parts("raw", MESSAGES)[-1:]).select("order_id").distinct()
    periods = status_periods(wh.table("raw", MESSAGES).join(touched, "order_id", "left_semi"))
    others = wh.table("marts", HISTORY).join(touched, "order_id", "left_anti")
    return wh.replace("marts", HISTORY, others.unionByName(periods), sort_within=("order_id",))


def order_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the history of all landed orders, then land the message log and extend it."""
    root = Warehouse.for_session(spark).root
    wh = Warehouse(spark, f"{root}/{HISTORY}/{new_version()}", namespace=None)
    extend_status_history(wh, SourceTables(spark, source_dir)["order_landing"])
    store = ingest(spark, source_dir, [ORDERS_TOPIC], "status-history")
    return extend_status_history(wh, landed_table(spark, store, ORDERS_TOPIC))
