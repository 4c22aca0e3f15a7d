"""Erasing the personal data of buyers who stopped ordering, from stored tables and their older versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.staging import stage_customers, stage_reviews
from marketlens.plans.analytics import build_customer_lifetime_value
from marketlens.plans.staging import StagingModels
from marketlens.sources.tables import RawLayer, Warehouse

INACTIVE_DAYS = 730
TEXTS = ("review_comment_title", "review_comment_message")


def last_orders(raw) -> DataFrame:
    """Every person with staged orders, and the time of the last one."""
    models = StagingModels(raw)
    return build_customer_lifetime_value(models.orders, models.payments, models.customers).select(
        "customer_unique_id", "last_ordered_at")


def inactive_persons(persons: DataFrame, days: int = INACTIVE_DAYS) -> DataFrame:
    """Those of ``last_orders`` whose last order is more than ``days`` days before the latest of all persons."""
    latest = persons.agg(F.max("last_ordered_at")).first()[0]
    since = F.lit(latest).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days))
    return persons.where(F.col("last_ordered_at") < since).select("customer_unique_id")


def erase_persons(wh: Warehouse, persons: DataFrame) -> DataFrame:
    """Erase persons (``customer_unique_id``) from a warehouse whose models are stored.

    Their rows leave the raw customers, and the reviews of their orders lose title and message. Orders
    and their customer ids stay, so no mart changes. Both staging tables are rebuilt from
    these, and older versions of all four tables, which still hold the data, are removed. Run it when no
    query reads them. Returns for each table its rows before and after, and how many were blanked.
    """
    raw = RawLayer(wh)
    customers, reviews = raw["buyers"], raw["order_reviews"]
    gone = customers.join(persons, "customer_unique_id", "left_semi").select("customer_id").persist()
    placed = raw["order_history"].select("order_id", "customer_id").unionByName(
        raw["order_landing"].select("order_id", "customer_id"))
    orders = placed.join(gone, "customer_id", "left_semi").select("order_id").distinct()
    marked = reviews.join(orders.withColumn("erased", F.lit(True)), "order_id", "left")
    kept = marked.select(*[F.when(F.col("erased").isNull(), F.col(c)).alias(c) if c in TEXTS else F.col(c)
                           for c in reviews.columns])
    stored = {
        ("raw", "customers"): customers.join(gone, "customer_id", "left_anti").select(customers.columns),
        ("raw", "order_reviews"): kept,
    }
    texts = {("raw", "order_reviews"): TEXTS, ("staging", "stg_order_reviews"): ("title", "message")}
    before = {}

    def replace(tables: dict) -> None:
        for (layer, name), rows in tables.items():
            before[layer, name] = _rows_and_texts(wh, layer, name, texts)
            wh.replace(layer, name, rows)

    try:
        replace(stored)
    finally:
        gone.unpersist()
    raw = RawLayer(wh)
    replace({("staging", "stg_customers"): stage_customers(raw["buyers"]),
             ("staging", "stg_order_reviews"): stage_reviews(raw["order_reviews"])})
    report = []
    for (layer, name), (rows, filled) in before.items():
        wh.remove_replaced(layer, name)
        rows_after, filled_after = _rows_and_texts(wh, layer, name, texts)
        report.append((name, rows, rows_after, filled - filled_after))
    return wh.spark.createDataFrame(report, "table_name string, rows_before long, rows_after long, blanked long")


def _rows_and_texts(wh: Warehouse, layer: str, name: str, texts: dict) -> tuple[int, int]:
    """Rows of a table, and those that have any of its texts."""
    columns = texts.get((layer, name), ())
    filled = F.coalesce(*columns).isNotNull() if columns else F.lit(False)
    return tuple(wh.table(layer, name).agg(F.count(F.lit(1)), F.count_if(filled)).first())


def erase_inactive_persons(wh: Warehouse) -> DataFrame:
    """Erase everyone who hasn't ordered for long; see ``erase_persons``."""
    # Both the latest order of all and the tables to rewrite need everyone's last order.
    persons = last_orders(RawLayer(wh)).persist()
    try:
        return erase_persons(wh, inactive_persons(persons))
    finally:
        persons.unpersist()
