"""Declared schemas of every raw table, landing table and event stream.

Nothing is inferred: each source is read with the schema written here.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D = StringType(), IntegerType(), LongType(), DoubleType()
TS = TimestampNTZType()
RAW_MONEY = DecimalType(10, 2)

# History (raw layer), as loaded from the CSV exports.
ORDER_HISTORY = _schema(
    ("order_id", S), ("customer_id", S), ("order_status", S),
    ("order_purchase_timestamp", TS), ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
)
ORDER_LINES = _schema(
    ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
    ("shipping_limit_date", TS), ("price", RAW_MONEY), ("freight_value", RAW_MONEY),
)
PAYMENT_HISTORY = _schema(
    ("order_id", S), ("payment_sequential", I), ("payment_type", S),
    ("payment_installments", I), ("payment_value", RAW_MONEY),
)
ORDER_REVIEWS = _schema(
    ("review_id", S), ("order_id", S), ("review_score", I),
    ("review_comment_title", S), ("review_comment_message", S),
    ("review_creation_date", TS), ("review_answer_timestamp", TS),
)
BUYERS = _schema(
    ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
    ("customer_city", S), ("customer_state", S),
)
PRODUCTS = _schema(
    ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
    ("product_description_lenght", I), ("product_photos_qty", I),
    ("product_weight_g", I), ("product_length_cm", I), ("product_height_cm", I),
    ("product_width_cm", I),
)
SELLERS = _schema(
    ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S),
)
ZIP_POINTS = _schema(
    ("geolocation_zip_code_prefix", S), ("geolocation_lat", D), ("geolocation_lng", D),
    ("geolocation_city", S), ("geolocation_state", S),
)

# Message fields of the three topics, as decoded from JSON.
ORDER_EVENT = _schema(
    ("order_id", S), ("customer_id", S), ("order_status", S),
    ("order_purchase_timestamp", S), ("order_approved_at", S),
    ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
    ("order_estimated_delivery_date", S),
)
ITEM_EVENT = _schema(
    ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
    ("shipping_limit_date", S), ("price", D), ("freight_value", D),
)
PAYMENT_EVENT = _schema(("order_id", S), ("payment_type", S), ("payment_value", D))

# Arrival columns every landed row carries.
ARRIVAL_FIELDS = [StructField("msg_partition", I, True), StructField("msg_offset", L, True),
                  StructField("msg_ts", TimestampType(), True)]


def landing_schema(event: StructType) -> StructType:
    """A landing table: the decoded message fields plus arrival columns."""
    return StructType(list(event.fields) + ARRIVAL_FIELDS)


ORDER_LANDING = landing_schema(ORDER_EVENT)
LINE_LANDING = landing_schema(ITEM_EVENT)
PAYMENT_LANDING = landing_schema(PAYMENT_EVENT)

# Raw messages of all topics, in the shape a broker source delivers them.
MESSAGES = StructType([StructField("topic", S, True)] + ARRIVAL_FIELDS
                      + [StructField("value", S, True)])

ORDERS_TOPIC = "shop.orders"
ITEMS_TOPIC = "shop.order_items"
PAYMENTS_TOPIC = "shop.payments"

# Raw and landing tables by name: the eight history exports, the three
# landing tables and the raw message log.
RAW_TABLES: dict[str, StructType] = {
    "order_history": ORDER_HISTORY,
    "order_lines": ORDER_LINES,
    "payment_history": PAYMENT_HISTORY,
    "order_reviews": ORDER_REVIEWS,
    "buyers": BUYERS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "zip_points": ZIP_POINTS,
    "order_landing": ORDER_LANDING,
    "line_landing": LINE_LANDING,
    "payment_landing": PAYMENT_LANDING,
    "order_messages": MESSAGES,
}

HISTORY_TABLES = ["order_history", "payment_history", "order_reviews", "buyers",
                  "zip_points", "order_lines", "products", "sellers"]
LANDING_TABLES = ["order_landing", "line_landing", "payment_landing"]

# Per topic: event schema, landing table, the key that must be present.
TOPICS: dict[str, tuple[StructType, str]] = {
    ORDERS_TOPIC: (ORDER_EVENT, "order_landing"),
    ITEMS_TOPIC: (ITEM_EVENT, "line_landing"),
    PAYMENTS_TOPIC: (PAYMENT_EVENT, "payment_landing"),
}
