"""Staging models: jobs that build, store and return each staging table.

Every job takes the Spark session and the folder of source tables, builds
its model from the raw and landing tables, stores it in the ``staging``
layer of the session's warehouse (replacing the previous version) and
returns the stored table as read back.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions import year_month_key
from marketlens.operators import staging as rules
from marketlens.sources.tables import RAW_NAMES, SourceTables, Warehouse


class StagingModels:
    """The six staging models of one source folder, as lazy DataFrames."""

    def __init__(self, src: SourceTables):
        self.src = src

    @cached_property
    def orders(self) -> DataFrame:
        return rules.stage_orders(self.src["order_history"], self.src["order_landing"])

    @cached_property
    def items(self) -> DataFrame:
        return rules.stage_items(self.src["order_lines"], self.src["line_landing"])

    @cached_property
    def payments(self) -> DataFrame:
        return rules.stage_payments(self.src["payment_history"], self.src["payment_landing"])

    @cached_property
    def customers(self) -> DataFrame:
        return rules.stage_customers(self.src["buyers"])

    @cached_property
    def products(self) -> DataFrame:
        return rules.stage_products(self.src["products"])

    @cached_property
    def reviews(self) -> DataFrame:
        return rules.stage_reviews(self.src["order_reviews"])


def orders_for_storage(orders: DataFrame) -> tuple[DataFrame, dict]:
    """stg_orders with its month key, and how it is stored: split by month, sorted."""
    return (orders.withColumn("ym", year_month_key("ordered_at")),
            {"partition_by": "ym", "sort_within": ("order_id", "ordered_at"),
             "bucket_by": "order_id"})


def store_orders(wh: Warehouse, orders: DataFrame) -> DataFrame:
    """Store stg_orders split by purchase month (yyyyMM), sorted by id and time."""
    df, kwargs = orders_for_storage(orders)
    return wh.replace("staging", "stg_orders", df, **kwargs).select(*rules.STG_ORDER_COLUMNS)


def store_staging(wh: Warehouse, models: StagingModels) -> dict[str, DataFrame]:
    """Store all six staging models (written concurrently); return them as read back."""
    stored = wh.replace_all("staging", {
        "stg_orders": orders_for_storage(models.orders),
        "stg_order_items": (models.items, {"sort_within": ("order_id", "product_id"),
                                           "bucket_by": "order_id"}),
        "stg_payments": (models.payments, {"sort_within": ("order_id",),
                                           "bucket_by": "order_id"}),
        "stg_customers": (models.customers, {"sort_within": ("customer_id",)}),
        "stg_products": (models.products, {"sort_within": ("product_id",)}),
        "stg_order_reviews": (models.reviews, {"sort_within": ("order_id", "created_at")}),
    })
    stored["stg_orders"] = stored["stg_orders"].select(*rules.STG_ORDER_COLUMNS)
    return stored


def _models(spark: SparkSession, source_dir: str) -> tuple[Warehouse, StagingModels]:
    return Warehouse.for_session(spark), StagingModels(SourceTables(spark, source_dir))


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders of history and stream, cleaned, stored by purchase month."""
    wh, m = _models(spark, source_dir)
    return store_orders(wh, m.orders)


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Priced order lines of history and stream with totals including freight."""
    wh, m = _models(spark, source_dir)
    return wh.replace("staging", "stg_order_items", m.items, sort_within=("order_id", "product_id"))


def stg_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positive, typed payments of history and the latest streamed payment per order."""
    wh, m = _models(spark, source_dir)
    return wh.replace("staging", "stg_payments", m.payments, sort_within=("order_id",))


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per customer id with person, city and state."""
    wh, m = _models(spark, source_dir)
    return wh.replace("staging", "stg_customers", m.customers, sort_within=("customer_id",))


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with a category (``unknown`` for none) and four measures."""
    wh, m = _models(spark, source_dir)
    return wh.replace("staging", "stg_products", m.products, sort_within=("product_id",))


def stg_order_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews with both ids, renamed, not deduplicated."""
    wh, m = _models(spark, source_dir)
    return wh.replace("staging", "stg_order_reviews", m.reviews,
                      sort_within=("order_id", "created_at"))


def compact_landing_table(wh: Warehouse, name: str, landed: DataFrame) -> DataFrame:
    """Replace a raw stream table, in one step, with the latest row per key of ``landed``."""
    compact = {"order_landing": rules.compact_orders,
               "line_landing": rules.compact_items,
               "payment_landing": rules.compact_payments}[name]
    return wh.replace("raw", RAW_NAMES[name], compact(landed), sort_within=("order_id",))


def _compact_job(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return compact_landing_table(Warehouse.for_session(spark), name, SourceTables(spark, source_dir)[name])


def compact_order_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite the order landing table as its latest row per order id."""
    return _compact_job(spark, source_dir, "order_landing")


def compact_item_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite the item landing table as its latest row per order id and line."""
    return _compact_job(spark, source_dir, "line_landing")


def compact_payment_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite the payment landing table as its latest payment per order id."""
    return _compact_job(spark, source_dir, "payment_landing")

