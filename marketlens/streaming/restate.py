"""Monthly revenue kept up to date by recomputing only the months that new messages change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import month_start
from marketlens.plans.marts import build_mart_revenue, store_mart
from marketlens.plans.staging import StagingModels
from marketlens.sources.schemas import ORDERS_TOPIC, PAYMENTS_TOPIC
from marketlens.sources.tables import SourceTables, Warehouse
from marketlens.streaming.landing import LandingStore, StreamedTables, ingest, landed_table


def changed_months(before, after, order_ids: DataFrame) -> list:
    """The purchase months, before or after, of the orders in ``order_ids``; None for an unknown time.

    ``before`` and ``after`` give the source tables by name without and with the new messages.
    As many months come back as the calendar has, however many orders are new.
    """
    class Only:
        def __init__(self, tables):
            self.tables = tables

        def __getitem__(self, name: str) -> DataFrame:
            return self.tables[name].join(order_ids, "order_id", "left_semi")

    staged = [StagingModels(Only(tables)).orders.select(month_start("ordered_at").alias("month"))
              for tables in (before, after)]
    return [row.month for row in staged[0].unionByName(staged[1]).distinct().collect()]


def in_months(month, months: list):
    """Whether a month is one of ``months``, NULL included."""
    known = [m for m in months if m is not None]
    return F.coalesce(month.isin(known), F.lit(None in months)) if known else (
        month.isNull() & F.lit(None in months))


class _Since:
    """Source tables whose order history is read only from the first to the last of some months."""

    def __init__(self, tables, months: list):
        self.tables = tables
        self.known = [m for m in months if m is not None]

    def __getitem__(self, name: str) -> DataFrame:
        if name != "order_history":
            return self.tables[name]
        if not self.known:  # history orders without a purchase time aren't staged
            return self.tables[name].where("false")
        end = F.add_months(F.lit(max(self.known)), 1).cast("timestamp_ntz")
        return self.tables[name].where(
            (F.col("order_purchase_timestamp") >= F.lit(min(self.known)).cast("timestamp_ntz"))
            & (F.col("order_purchase_timestamp") < end))


def restate_revenue(wh: Warehouse, before, after, order_ids: DataFrame) -> DataFrame:
    """Replace the rows of the stored ``mart_revenue`` that new messages about ``order_ids`` change.

    Returns a row for each month whose row is new, gone or different: orders and revenue before and after.
    """
    stored = wh.table("marts", "mart_revenue")
    months = changed_months(before, after, order_ids.where("order_id IS NOT NULL").distinct())
    models = StagingModels(_Since(after, months))
    orders = models.orders.where(in_months(month_start("ordered_at"), months))
    fresh = build_mart_revenue(orders, models.payments)
    kept = stored.where(~in_months(F.col("month"), months))
    updated = store_mart(wh, "mart_revenue", kept.unionByName(fresh))
    same = F.lit(True)
    for name in stored.columns:
        same = same & F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
    old, new = (df.withColumn("stored", F.lit(True)) for df in (stored, updated))
    both = old.alias("old").join(new.alias("new"), F.col("old.month").eqNullSafe(F.col("new.month")), "full")
    changed = both.where(~(same & F.col("old.stored").eqNullSafe(F.col("new.stored"))))
    return changed.select(
        F.coalesce("old.month", "new.month").alias("month"),
        F.col("old.orders").alias("orders_before"), F.col("new.orders").alias("orders_after"),
        F.col("old.revenue").alias("revenue_before"), F.col("new.revenue").alias("revenue_after"))


def land_and_restate(wh: Warehouse, tables, source_dir: str, store: LandingStore) -> DataFrame:
    """Land new order and payment messages, and restate the months of the orders they are about."""
    spark, topics = wh.spark, [ORDERS_TOPIC, PAYMENTS_TOPIC]
    seen = {topic: landed_table(spark, store, topic) for topic in topics}
    streamed = StreamedTables(tables, store)
    before = {name: streamed[name] for name in ("order_history", "order_landing")}
    ingest(spark, source_dir, topics, "restate", store=store)
    message = ["msg_partition", "msg_offset"]
    new = [landed_table(spark, store, t).join(seen[t], message, "left_anti").select("order_id") for t in topics]
    return restate_revenue(wh, before, streamed, new[0].unionByName(new[1]))


def incremental_revenue_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store monthly revenue without the message log, then land it and report each restated month."""
    wh, src = Warehouse.for_session(spark), SourceTables(spark, source_dir)
    models = StagingModels(src)
    store_mart(wh, "mart_revenue", build_mart_revenue(models.orders, models.payments))
    return land_and_restate(wh, src, source_dir, LandingStore.fresh(spark, "restate"))
