"""Upkeep of a stored warehouse: its first tables, and storage that doesn't grow with every refresh."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.tables import RAW_NAMES, Warehouse, bootstrap_layers

# Files are merged into as few of this size as hold the table.
FILE_BYTES = 256 * 1024**2
MODELS = {
    "staging": ["stg_orders", "stg_order_items", "stg_payments", "stg_customers", "stg_products",
                "stg_order_reviews"],
    "marts": ["mart_revenue", "mart_dau", "mart_cohorts", "mart_funnel", "mart_top_products"],
}
STREAM_TABLES = ["orders_stream", "order_items_stream", "payments_stream"]


def merge_files(wh: Warehouse, layer: str, name: str) -> None:
    """Merge what streams appended to a table, in files of a good size. Readers go on meanwhile."""
    parts = wh.parts(layer, name)
    if len(parts) > 1:
        folders = {p.path.rsplit("/", 1)[1] for p in parts}
        held = sum(sum(sizes) for folder, sizes in wh.stored_files(layer, name).items() if folder in folders)
        wh.rewrite(layer, name, parts, wh.read(parts).coalesce(max(1, ceil(held / FILE_BYTES))))


def maintain(wh: Warehouse) -> DataFrame:
    """Merge the stream tables' files and remove replaced versions of them and of all models.

    Run it when no query still reads a replaced version. Only versions that this
    application wrote are removed. Returns ``table_name``, ``rows``, ``versions`` left in storage,
    and the data files in storage before and after.
    """
    found = []
    for layer, names in {"raw": STREAM_TABLES, **MODELS}.items():
        for name in filter(lambda n: wh.exists(layer, n), names):
            before = sum(map(len, wh.stored_files(layer, name).values()))
            if layer == "raw":
                merge_files(wh, layer, name)
            wh.remove_replaced(layer, name)
            after = wh.stored_files(layer, name)
            found.append((name, wh.table(layer, name).count(), len(after), before, sum(map(len, after.values()))))
    return wh.spark.createDataFrame(
        found, "table_name string, rows long, versions int, files_before long, files_after long")


def bootstrap_report(wh: Warehouse) -> DataFrame:
    """Create what a new warehouse lacks; report for each raw table whether that made it, and its rows."""
    created = bootstrap_layers(wh)
    return wh.spark.createDataFrame([(name, name in created, wh.table("raw", name).count())
                                     for name in RAW_NAMES.values()],
                                    "table_name string, created boolean, rows long")


# The money that each model with money adds up to.
TOTALS = {"stg_order_items": "total_price", "stg_payments": "payment_value", "mart_revenue": "revenue",
          "mart_top_products": "revenue"}


def stored_models_report(wh: Warehouse) -> DataFrame:
    """Rows of each stored model, and the sum of its money where it has any."""
    found = []
    for layer, names in MODELS.items():
        for name in names:
            total = F.sum(TOTALS[name]) if name in TOTALS else F.lit(None)
            found.append((name, *wh.table(layer, name).agg(F.count(F.lit(1)), total.cast("decimal(18,2)")).first()))
    return wh.spark.createDataFrame(found, "model string, rows long, total decimal(18,2)")
