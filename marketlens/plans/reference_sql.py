"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file beside the plans is one SELECT over the raw and
landing tables, registered under their own names, and over the staging
models and marts, which are defined by their own files. ``reference_sql``
puts a query's file behind the definitions it builds on, as CTEs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent
PACKAGE_DIR = SQL_DIR.parent
# Folders holding query SQL: the batch plans and the streaming jobs.
SQL_DIRS = [SQL_DIR, PACKAGE_DIR / "streaming"]

# Building blocks other queries refer to by name, in dependency order.
BUILDING_BLOCKS = [
    "compact_order_landing", "compact_item_landing", "compact_payment_landing",
    "stg_orders", "stg_order_items", "stg_payments", "stg_customers", "stg_products",
    "stg_order_reviews",
    "mart_revenue", "mart_dau", "mart_cohorts", "mart_funnel", "mart_top_products",
    "order_totals", "land_order_events", "land_item_events", "land_payment_events",
    "zip_centroids", "customer_lifetime_value", "products_bought_together", "late_event_refresh",
]


def sql_text(name: str) -> str:
    """The text of a query's own .sql file."""
    for folder in SQL_DIRS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(name)


def available() -> list[str]:
    """Names of all queries with a .sql file."""
    return sorted(p.stem for folder in SQL_DIRS for p in folder.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The complete statement for ``name``, with its building blocks as CTEs."""
    blocks = BUILDING_BLOCKS[:BUILDING_BLOCKS.index(name)] if name in BUILDING_BLOCKS \
        else BUILDING_BLOCKS
    return with_building_blocks(sql_text(name), blocks)


def with_building_blocks(statement: str, blocks: list[str] | None = None) -> str:
    """Put a statement behind the building blocks (all by default) as CTEs."""
    blocks = BUILDING_BLOCKS if blocks is None else blocks
    ctes = ",\n".join(f"{b} AS (\n{_strip(sql_text(b))}\n)" for b in blocks)
    body = _strip(statement)
    if not ctes:
        return body
    if body[:4].upper() == "WITH":
        # The query's own CTEs follow the building blocks in one WITH list.
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def _strip(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")
