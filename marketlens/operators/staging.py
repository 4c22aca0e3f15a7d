"""Cleaning rules that turn raw and landed rows into the six staging models.

History rows and streamed rows are cleaned separately and then stacked; a
streamed landing table is always compacted to its latest row per key first,
so a cancelled order's earlier versions cannot survive the status filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import MONEY, parse_event_time, to_money, whole_seconds
from marketlens.operators.compaction import latest_by_key

EXCLUDED_STATUSES = ["canceled", "unavailable"]

STG_ORDER_COLUMNS = ["order_id", "customer_id", "order_status", "ordered_at", "approved_at",
                     "shipped_at", "delivered_at", "estimated_at", "delivery_days"]
STG_PAYMENT_COLUMNS = ["order_id", "payment_type", "payment_value"]

# Source time column -> staged name, in staged column order.
ORDER_TIMES = {
    "order_purchase_timestamp": "ordered_at",
    "order_approved_at": "approved_at",
    "order_delivered_carrier_date": "shipped_at",
    "order_delivered_customer_date": "delivered_at",
    "order_estimated_delivery_date": "estimated_at",
}


def _kept_status(status: Column) -> Column:
    # NULL status gives NULL here and so drops, as the exclusion list intends.
    return ~status.isin(EXCLUDED_STATUSES)


def _delivery_days(ordered_at: Column, delivered_at: Column) -> Column:
    """Midnights crossed from purchase to delivery; negative when delivered earlier."""
    return F.datediff(F.to_date(delivered_at), F.to_date(ordered_at)).cast("long")


def _finish_orders(df: DataFrame) -> DataFrame:
    return df.select(
        "order_id", "customer_id", "order_status", "ordered_at", "approved_at", "shipped_at",
        "delivered_at", "estimated_at",
        _delivery_days(F.col("ordered_at"), F.col("delivered_at")).alias("delivery_days"),
    )


def clean_history_orders(order_history: DataFrame) -> DataFrame:
    """History orders with a purchase time and a kept status."""
    kept = order_history.where(F.col("order_purchase_timestamp").isNotNull()
                               & _kept_status(F.col("order_status")))
    return _finish_orders(kept.select(
        "order_id", "customer_id", "order_status",
        *[whole_seconds(src).alias(dst) for src, dst in ORDER_TIMES.items()],
    ))


def compact_orders(order_landing: DataFrame) -> DataFrame:
    """Latest landed row per order id."""
    return latest_by_key(order_landing, ["order_id"])


def compact_items(line_landing: DataFrame) -> DataFrame:
    """Latest landed row per order id and line number."""
    return latest_by_key(line_landing, ["order_id", "order_item_id"])


def compact_payments(payment_landing: DataFrame) -> DataFrame:
    """Latest landed payment per order id: a correction replaces the first payment."""
    return latest_by_key(payment_landing, ["order_id"])


def clean_streamed_orders(compacted_orders: DataFrame) -> DataFrame:
    """Compacted streamed orders with purchase text and a kept status, times parsed."""
    purchase = F.col("order_purchase_timestamp")
    kept = compacted_orders.where(purchase.isNotNull() & (purchase != "")
                                  & _kept_status(F.col("order_status")))
    return _finish_orders(kept.select(
        "order_id", "customer_id", "order_status",
        *[parse_event_time(src).alias(dst) for src, dst in ORDER_TIMES.items()],
    ))


def stage_orders(order_history: DataFrame, order_landing: DataFrame) -> DataFrame:
    """stg_orders: history plus compacted stream; an id on both sides appears twice."""
    return clean_history_orders(order_history).unionByName(
        clean_streamed_orders(compact_orders(order_landing)))


def _finish_items(df: DataFrame) -> DataFrame:
    return df.where(F.col("price") > 0).select(
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
        "price", "freight_value",
        (F.col("price") + F.col("freight_value")).cast(MONEY).alias("total_price"),
    )


def clean_history_items(order_lines: DataFrame) -> DataFrame:
    """History lines with a positive price, times cut to seconds, money widened."""
    return _finish_items(order_lines.select(
        "order_id", "order_item_id", "product_id", "seller_id",
        whole_seconds("shipping_limit_date").alias("shipping_limit_date"),
        F.col("price").cast(MONEY).alias("price"),
        F.col("freight_value").cast(MONEY).alias("freight_value"),
    ))


def clean_streamed_items(compacted_items: DataFrame) -> DataFrame:
    """Money is converted before the price test, so 0.004 counts as 0.00 and drops."""
    return _finish_items(compacted_items.select(
        "order_id", "order_item_id", "product_id", "seller_id",
        parse_event_time("shipping_limit_date").alias("shipping_limit_date"),
        to_money("price").alias("price"),
        to_money("freight_value").alias("freight_value"),
    ))


def stage_items(order_lines: DataFrame, line_landing: DataFrame) -> DataFrame:
    """stg_order_items: priced lines of history and compacted stream, with totals."""
    return clean_history_items(order_lines).unionByName(
        clean_streamed_items(compact_items(line_landing)))


def _finish_payments(df: DataFrame) -> DataFrame:
    return df.where((F.col("payment_value") > 0)
                    & (F.col("payment_type") != "not_defined")).select(*STG_PAYMENT_COLUMNS)


def clean_history_payments(payment_history: DataFrame) -> DataFrame:
    """History payments that are positive and of a defined type."""
    return _finish_payments(payment_history.select(
        "order_id", "payment_type", F.col("payment_value").cast(MONEY).alias("payment_value")))


def clean_streamed_payments(compacted_payments: DataFrame) -> DataFrame:
    """Latest streamed payments, converted to cents first, then the same tests."""
    return _finish_payments(compacted_payments.select(
        "order_id", "payment_type", to_money("payment_value").alias("payment_value")))


def stage_payments(payment_history: DataFrame, payment_landing: DataFrame) -> DataFrame:
    """stg_payments: positive, typed payments of history and the latest streamed payment."""
    return clean_history_payments(payment_history).unionByName(
        clean_streamed_payments(compact_payments(payment_landing)))


def stage_customers(buyers: DataFrame) -> DataFrame:
    """stg_customers: non-null ids, zip prefix dropped, text as stored."""
    return buyers.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "customer_unique_id", "customer_city", "customer_state")


def stage_products(products: DataFrame) -> DataFrame:
    """stg_products: NULL category becomes ``unknown``; four measures renamed."""
    return products.where(F.col("product_id").isNotNull()).select(
        "product_id",
        F.coalesce(F.col("product_category_name"), F.lit("unknown")).alias("category"),
        F.col("product_name_lenght").alias("name_length"),
        F.col("product_description_lenght").alias("description_length"),
        F.col("product_photos_qty").alias("photos_qty"),
        F.col("product_weight_g").alias("weight_g"),
    )


def stage_reviews(order_reviews: DataFrame) -> DataFrame:
    """stg_order_reviews: rows with both ids, renamed, not deduplicated."""
    return order_reviews.where(F.col("review_id").isNotNull()
                               & F.col("order_id").isNotNull()).select(
        "review_id", "order_id", "review_score",
        F.col("review_comment_title").alias("title"),
        F.col("review_comment_message").alias("message"),
        whole_seconds("review_creation_date").alias("created_at"),
        whole_seconds("review_answer_timestamp").alias("answered_at"),
    )
