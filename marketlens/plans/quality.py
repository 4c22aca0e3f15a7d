"""Data-quality jobs: declared rules and checks of raw, landing and staged data.

Each job returns its findings as rows; none raises on bad data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import is_unparsable_time
from marketlens.operators.quality import (
    ACCEPTED_STATUSES,
    DECLARED_RULES,
    null_counts,
    unique_violations,
)
from marketlens.operators.staging import compact_items, compact_orders
from marketlens.plans.analytics import build_order_totals
from marketlens.plans.staging import StagingModels
from marketlens.plans.warehouse import stored_models
from marketlens.sources.schemas import HISTORY_TABLES, LANDING_TABLES
from marketlens.sources.tables import SourceTables, Warehouse


def _count(df: DataFrame, name: str, alias: str = "failures"):
    return df.agg(F.count(F.lit(1)).cast("long").alias(alias)).select(
        F.lit(name).alias("check_name"), alias)


def _stacked(rows: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, rows)


def dq_unique_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values breaking a declared uniqueness rule on the stored models, with their counts."""
    models = stored_models(Warehouse.for_session(spark), SourceTables(spark, source_dir))
    return unique_violations(models, DECLARED_RULES)


def dq_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count of every declared not-null rule on the stored models."""
    models = stored_models(Warehouse.for_session(spark), SourceTables(spark, source_dir))
    return null_counts(models, DECLARED_RULES)


def build_status_values(orders: DataFrame) -> DataFrame:
    """Staged statuses outside the accepted list (exact text) with row counts."""
    status = F.col("order_status")
    return (orders.where(status.isNotNull() & ~status.isin(ACCEPTED_STATUSES))
            .groupBy(status.alias("value")).agg(F.count(F.lit(1)).cast("long").alias("n")))


def dq_status_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged order statuses outside the accepted list."""
    return build_status_values(StagingModels(SourceTables(spark, source_dir)).orders)


def dq_delivery_days_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders with a delivery time but no delivery days."""
    orders = StagingModels(SourceTables(spark, source_dir)).orders
    return orders.agg(F.count_if(F.col("delivered_at").isNotNull()
                                 & F.col("delivery_days").isNull()).cast("long").alias("failures"))


def orphans(rows: DataFrame, key: str, known: DataFrame, known_key: str) -> DataFrame:
    """Rows whose non-null ``key`` matches no ``known_key``, counted as one number.

    Rows are reduced to one count per key before the anti-join, so a key
    held by many rows costs one row in the shuffle.
    """
    per_key = (rows.where(F.col(key).isNotNull()).groupBy(key)
               .agg(F.count(F.lit(1)).alias("n")))
    known_keys = known.select(F.col(known_key).alias(key)).where(F.col(key).isNotNull())
    missing = per_key.join(known_keys, key, "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("failures"))


def dq_orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rows whose order, product or customer reference is unknown, per reference."""
    src = SourceTables(spark, source_dir)
    m = StagingModels(src)
    known_orders = (src["order_history"].select("order_id")
                    .unionByName(src["order_landing"].select("order_id")).distinct())
    checks = [
        ("items_order", orphans(m.items, "order_id", known_orders, "order_id")),
        ("items_product", orphans(m.items, "product_id", src["products"], "product_id")),
        ("payments_order", orphans(m.payments, "order_id", known_orders, "order_id")),
        ("reviews_order", orphans(m.reviews, "order_id", known_orders, "order_id")),
        ("orders_customer", orphans(m.orders, "customer_id", src["buyers"], "customer_id")),
    ]
    return _stacked([df.select(F.lit(name).alias("check_name"), "failures")
                    for name, df in checks])


def build_payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders on both sides whose staged payments differ from the amount due, or whose due is NULL."""
    due = build_order_totals(items).select("order_id", F.col("payment_value").alias("due"))
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").cast("decimal(18,2)")
                                            .alias("paid"))
    both = due.join(paid, "order_id")
    return both.select("order_id", "due", "paid",
                       (F.col("paid") - F.col("due")).cast("decimal(18,2)").alias("diff")) \
        .where(F.col("due").isNull() | (F.col("diff") != 0))


def order_payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose staged payments differ from the amount due by their staged lines."""
    m = StagingModels(SourceTables(spark, source_dir))
    return build_payment_reconciliation(m.items, m.payments)


def repeated_rows(df: DataFrame, name: str) -> DataFrame:
    """rows and repeated (rows minus distinct rows, NULL equal to NULL) of one table."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
                      F.count(F.lit(1)).cast("long").alias("distinct_rows")).select(
        F.lit(name).alias("table_name"), "rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated"))


def dq_repeated_raw_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated rows in each raw and landing table."""
    src = SourceTables(spark, source_dir)
    return _stacked([repeated_rows(src[name], name) for name in HISTORY_TABLES + LANDING_TABLES])


MILESTONE_CHECKS = [
    ("approved_before_purchase", "approved_at", "ordered_at"),
    ("shipped_before_approved", "shipped_at", "approved_at"),
    ("delivered_before_shipped", "delivered_at", "shipped_at"),
    ("delivered_before_purchase", "delivered_at", "ordered_at"),
]


def build_milestone_order(orders: DataFrame) -> DataFrame:
    """Rows where a later milestone is set strictly before an earlier one, per check."""
    agg = orders.agg(*[F.count_if(F.col(a) < F.col(b)).cast("long").alias(name)
                       for name, a, b in MILESTONE_CHECKS])
    stack = ", ".join(f"'{name}', `{name}`" for name, _, _ in MILESTONE_CHECKS)
    return agg.selectExpr(f"stack({len(MILESTONE_CHECKS)}, {stack}) AS (check_name, failures)")


def dq_milestone_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders whose milestones run backwards in time."""
    return build_milestone_order(StagingModels(SourceTables(spark, source_dir)).orders)


ORDER_TIME_TEXTS = ["order_purchase_timestamp", "order_approved_at",
                    "order_delivered_carrier_date", "order_delivered_customer_date",
                    "order_estimated_delivery_date"]


def build_unparsable_times(order_landing: DataFrame, line_landing: DataFrame) -> DataFrame:
    """Present, non-empty time texts that do not parse, per landing table and column."""
    def per_column(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
        agg = df.agg(*[F.count_if(is_unparsable_time(c)).cast("long").alias(c) for c in columns])
        stack = ", ".join(f"'{c}', `{c}`" for c in columns)
        return agg.selectExpr(f"'{table}' AS table_name",
                              f"stack({len(columns)}, {stack}) AS (column_name, failures)")

    return per_column(compact_orders(order_landing), "order_landing", ORDER_TIME_TEXTS) \
        .unionByName(per_column(compact_items(line_landing), "line_landing",
                                ["shipping_limit_date"]))


def dq_unparsable_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed time texts that cannot be read as times, per landing table and column."""
    src = SourceTables(spark, source_dir)
    return build_unparsable_times(src["order_landing"], src["line_landing"])


def build_review_times(reviews: DataFrame) -> DataFrame:
    """Reviews answered before creation, and review ids filed for several orders."""
    early = _count(reviews.where(F.col("answered_at") < F.col("created_at")),
                   "answered_before_created")
    shared = (reviews.groupBy("review_id").agg(F.countDistinct("order_id").alias("orders"))
              .where(F.col("orders") >= 2))
    return early.unionByName(_count(shared, "shared_review_id"))


def dq_review_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged reviews answered before creation, and reviews filed for several orders."""
    return build_review_times(StagingModels(SourceTables(spark, source_dir)).reviews)
