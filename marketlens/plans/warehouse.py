"""Warehouse refresh: build and store the staging layer and the marts, then check rules.

``refresh`` is the scheduled job: it rebuilds all eleven models from the raw
and landing tables and evaluates the 31 declared rules on the stored models.
Failures are reported as rows; nothing is rolled back.
"""

from __future__ import annotations

from functools import reduce
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import MONEY
from marketlens.functions.ids import compact_id
from marketlens.operators.quality import DECLARED_RULES, rule_failures
from marketlens.plans.marts import build_marts, store_marts
from marketlens.plans.staging import StagingModels, store_orders, store_staging
from marketlens.sources.tables import RawLayer, SourceTables, Warehouse
from marketlens.streaming.landing import LandingStore, StreamedTables

JOIN_IDS = ("order_id", "customer_id", "product_id")


class StoredStaging:
    """Staging models read back from the warehouse's staging layer.

    With ``compact_ids`` the ids that models are joined on are short keys instead of text. What only
    counts and joins ids then shuffles about half as much.
    """

    def __init__(self, wh: Warehouse, compact_ids: bool = False):
        self.wh = wh
        self.compact_ids = compact_ids

    @classmethod
    def for_counting(cls, wh: Warehouse) -> StoredStaging:
        """Models for results that show no ids. Bucketed tables keep their text, on which they are laid out."""
        return cls(wh, compact_ids=not wh.buckets)

    def _get(self, name: str) -> DataFrame:
        df = self.wh.table("staging", name)
        if self.compact_ids:
            df = df.withColumns({c: compact_id(c) for c in JOIN_IDS if c in df.columns})
        return df.drop("ym") if "ym" in df.columns else df

    @property
    def orders(self) -> DataFrame:
        return self._get("stg_orders")

    @property
    def items(self) -> DataFrame:
        return self._get("stg_order_items")

    @property
    def payments(self) -> DataFrame:
        return self._get("stg_payments")

    @property
    def customers(self) -> DataFrame:
        return self._get("stg_customers")

    @property
    def products(self) -> DataFrame:
        return self._get("stg_products")

    @property
    def reviews(self) -> DataFrame:
        return self._get("stg_order_reviews")

    def as_dict(self) -> dict[str, DataFrame]:
        return {"stg_orders": self.orders, "stg_order_items": self.items,
                "stg_payments": self.payments, "stg_customers": self.customers,
                "stg_products": self.products, "stg_order_reviews": self.reviews}


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: model, rows."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("rows"))
             .select(F.lit(name).alias("model"), "rows") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def build_staging_layer_into(wh: Warehouse, src) -> dict[str, DataFrame]:
    """Build and store the six staging models from source tables; return them read back."""
    return store_staging(wh, StagingModels(src))


def build_mart_layer_into(wh: Warehouse) -> dict[str, DataFrame]:
    """Build the five marts from the stored staging tables and store each.

    Four marts count orders, so these are laid out by order id once for all of them.
    """
    models = StoredStaging.for_counting(wh)
    if wh.buckets:
        return store_marts(wh, build_marts(models))
    # Marts read no time of day, and of the later milestones only whether they were reached.
    by_id = models.orders.select(
        "order_id", "customer_id", F.to_date("ordered_at").cast("timestamp_ntz").alias("ordered_at"),
        *[F.when(F.col(c).isNotNull(), True).alias(c) for c in ("approved_at", "shipped_at", "delivered_at")],
    ).repartition("order_id").persist()
    try:
        by_id.count()  # Spark knows the layout of what it has stored.
        return store_marts(wh, build_marts(SimpleNamespace(
            orders=by_id, items=models.items, payments=models.payments, products=models.products)))
    finally:
        by_id.unpersist()


def refresh(wh: Warehouse, src) -> DataFrame:
    """Rebuild staging and marts, then evaluate every declared rule on the stored models."""
    build_staging_layer_into(wh, src)
    marts = build_mart_layer_into(wh)
    models = {**StoredStaging.for_counting(wh).as_dict(), **marts}
    return rule_failures(models, DECLARED_RULES)


def stored_models(wh: Warehouse, src) -> dict[str, DataFrame]:
    """Rebuild and store all eleven models; return them as read back."""
    build_staging_layer_into(wh, src)
    marts = build_mart_layer_into(wh)
    return {**StoredStaging(wh).as_dict(), **marts}


def build_staging_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the six staging tables; report rows stored per model."""
    wh = Warehouse.for_session(spark)
    stored = build_staging_layer_into(wh, SourceTables(spark, source_dir))
    return row_counts(stored)


def build_mart_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the staging layer, then the five marts from it; report rows per mart."""
    wh = Warehouse.for_session(spark)
    build_staging_layer_into(wh, SourceTables(spark, source_dir))
    return row_counts(build_mart_layer_into(wh))


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scheduled refresh: rebuild eleven models, report failures of the 31 rules.

    With a durable warehouse the landing tables include what its own store has landed.
    """
    wh, src = Warehouse.for_session(spark), SourceTables(spark, source_dir)
    return refresh(wh, StreamedTables(src, LandingStore.of(wh)) if wh.durable else src)


def refresh_stored(wh: Warehouse) -> dict:
    """Refresh all models from one state of the raw layer, also while streams land more rows.

    Returns the stream-table rows it used, the staged orders, their revenue, and the number of failed rules.
    """
    raw = RawLayer(wh)
    failed = refresh(wh, raw).where("failures > 0").count()
    counts = {r.table_name: r.rows for r in landing_counts_of(
        {name: raw[table] for name, table in LANDING_NAMES.items()}).collect()}
    # The funnel begins with the distinct staged orders.
    orders = wh.table("marts", "mart_funnel").where("stage = 'created'").first()["users"]
    revenue = wh.table("marts", "mart_revenue").agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY)).first()[0]
    return {"order_rows": counts["orders_stream"], "line_rows": counts["order_items_stream"],
            "payment_rows": counts["payments_stream"], "orders": orders, "revenue": revenue,
            "failed_rules": failed}


def partitioned_order_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store staged orders by purchase month; report rows and orders per stored month."""
    wh = Warehouse.for_session(spark)
    store_orders(wh, StagingModels(SourceTables(spark, source_dir)).orders)
    stored = wh.table("staging", "stg_orders")
    return stored.groupBy("ym").agg(F.count(F.lit(1)).cast("long").alias("rows"),
                                    F.countDistinct("order_id").cast("long").alias("orders"))


# Landing tables under their warehouse names.
LANDING_NAMES = {"orders_stream": "order_landing", "order_items_stream": "line_landing",
                 "payments_stream": "payment_landing"}


def landing_counts_of(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per landing table: table_name, rows."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def landing_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows held by each landing table, repeats and NULL rows included."""
    src = SourceTables(spark, source_dir)
    return landing_counts_of({name: src[t] for name, t in LANDING_NAMES.items()})


def reload_raw(wh: Warehouse, name: str, fresh: DataFrame) -> DataFrame:
    """Replace a raw table with a fresh load; readers switch only after a complete write."""
    return wh.replace("raw", name, fresh)


def reload_raw_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the order lines into the raw order-items table twice; return what it holds."""
    wh = Warehouse.for_session(spark)
    fresh = SourceTables(spark, source_dir)["order_lines"]
    reload_raw(wh, "order_items", fresh)
    return reload_raw(wh, "order_items", fresh)
