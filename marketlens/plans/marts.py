"""The five marts: monthly revenue, daily activity, cohorts, funnel, top categories.

Each ``build_*`` function is a pure DataFrame plan over staging models; each
job stores its mart in the ``marts`` layer and returns it read back.

Plans pre-aggregate to the grain the mart needs before any join, so a key
holding a large share of rows (one busy order, customer or product) is
collapsed inside the map tasks and never lands whole in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import MONEY, money_ratio, month_start, months_between_starts, percent
from marketlens.operators.ranking import global_rank
from marketlens.plans.staging import StagingModels
from marketlens.sources.tables import SourceTables, Warehouse

FUNNEL_STAGES = [(1, "created"), (2, "approved"), (3, "shipped"), (4, "delivered")]
TOP_CATEGORIES = 20
# log2 of the sketch's register count: relative error about 0.4%, exact for small sets.
SKETCH_LG_K = 16


def sketch_distinct(col: str, lg_k: int = SKETCH_LG_K):
    """Approximate distinct count from a mergeable HLL sketch (exact while the set is small)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def counted_apart(rows: DataFrame, key: str, approximate: bool, *sums: str) -> DataFrame:
    """Distinct ``orders`` and ``customers`` and the ``sums`` of columns per ``key``, a column that may be NULL.

    Customers are counted in an aggregate of their own. Beside the distinct orders, Spark would shuffle
    every row twice, also where rows are laid out by order id, or keep a sketch for each order.
    """
    count = sketch_distinct if approximate else F.countDistinct
    customers = rows.groupBy(F.col(key).alias("_key")).agg(count("customer_id").alias("customers"))
    orders = rows.groupBy(key).agg(F.countDistinct("order_id").alias("orders"), *[F.sum(c).alias(c) for c in sums])
    return orders.join(customers, F.col(key).eqNullSafe(F.col("_key"))).drop("_key")


def counted_in_turn(rows: DataFrame, key: str, *sums: str) -> DataFrame:
    """What ``counted_apart`` gives with exact counts, for rows that cost much to compute twice.

    Rows are first reduced to orders, which needs no shuffle where they are laid out by order id, as after
    a join on it, and then to customers.
    """
    per_order = rows.groupBy("order_id", key).agg(F.collect_set("customer_id").alias("buyers"),
                                                  *[F.sum(c).alias(c) for c in sums])
    # An order with several customers gives a row for each, and only the first counts for the order.
    buyers = per_order.select("order_id", key, *sums, F.posexplode_outer("buyers").alias("place", "customer_id"))
    first = F.coalesce("place", F.lit(0)) == 0
    per_customer = buyers.groupBy(key, "customer_id").agg(
        F.count_if(first & F.col("order_id").isNotNull()).alias("orders"),
        *[F.sum(F.when(first, F.col(c))).alias(c) for c in sums])
    return per_customer.groupBy(key).agg(F.sum("orders").alias("orders"), F.count("customer_id").alias("customers"),
                                         *[F.sum(c).alias(c) for c in sums])


def paid_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Staged order rows paired with their staged payments, payments pre-aggregated.

    One row per staged order row that has payments, with ``pairs`` (its
    payment rows) and ``paid`` (their sum). Aggregating these equals
    aggregating the row-level inner join of orders and payments, but payments
    are first reduced to one row per order (combined map-side), so the join
    never multiplies rows; a skewed order id is split by adaptive execution.
    """
    per_order = payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("paid"), F.count(F.lit(1)).alias("pairs"))
    return orders.select("order_id", "customer_id", "ordered_at").join(per_order, "order_id")


def build_mart_revenue(orders: DataFrame, payments: DataFrame, *,
                       approx_customers: bool = False) -> DataFrame:
    """Per purchase month: distinct orders, payment total, mean per payment row, per customer."""
    pairs = paid_orders(orders, payments).withColumn("month", month_start("ordered_at"))
    monthly = (counted_apart(pairs, "month", True, "paid", "pairs") if approx_customers
               else counted_in_turn(pairs, "month", "paid", "pairs"))
    return monthly.select(
        "month",
        F.col("orders").cast("long").alias("orders"),
        F.col("paid").cast(MONEY).alias("revenue"),
        money_ratio(F.col("paid"), F.col("pairs")).alias("avg_check"),
        money_ratio(F.col("paid"), F.col("customers")).alias("arpu"),
    )


def build_mart_dau(orders: DataFrame, *, approx_customers: bool = False) -> DataFrame:
    """Per purchase day: distinct customers and distinct orders."""
    daily = counted_apart(orders.withColumn("day", F.to_date("ordered_at")), "day", approx_customers)
    return daily.select("day", F.col("customers").cast("long").alias("dau"), F.col("orders").cast("long").alias("orders"))


def customer_months(orders: DataFrame, identity: str = "customer_id") -> DataFrame:
    """Distinct (identity, order_month) pairs with the identity's cohort month.

    Each identity's months are gathered as a set (map-side first), so one shuffle
    gives both the pairs and the first month.
    """
    months = (orders.where(F.col("ordered_at").isNotNull() & F.col(identity).isNotNull())
              .groupBy(identity).agg(F.collect_set(month_start("ordered_at")).alias("months")))
    return months.select(identity, F.explode("months").alias("order_month"), F.array_min("months").alias("cohort_month"))


def build_mart_cohorts(orders: DataFrame, identity: str = "customer_id", *,
                       approx_users: bool = False) -> DataFrame:
    """Distinct identities per (cohort month, order month) with the month offset."""
    months = customer_months(orders, identity)
    users = sketch_distinct(identity) if approx_users else F.count(F.lit(1))
    cells = months.groupBy("cohort_month", "order_month").agg(users.cast("long").alias("users"))
    return cells.select(
        "cohort_month", "order_month", "users",
        months_between_starts("order_month", "cohort_month").alias("months_since_first"),
    )


def funnel_stages(orders: DataFrame, *group: str) -> DataFrame:
    """Four funnel stages with counts and percent of the largest stage.

    One aggregate computes all four counts in a single scan; ``stack`` turns
    them into rows, so empty input still yields four rows of zero.
    """
    counts = orders.groupBy(*group).agg(
        F.countDistinct("order_id").cast("long").alias("created"),
        F.count("approved_at").cast("long").alias("approved"),
        F.count("shipped_at").cast("long").alias("shipped"),
        F.count("delivered_at").cast("long").alias("delivered"),
    )
    stack = ", ".join(f"{n}, '{s}', `{s}`" for n, s in FUNNEL_STAGES)
    rows = counts.selectExpr(*group, f"stack(4, {stack}) AS (stage_order, stage, users)")
    top = F.max("users").over(Window.partitionBy(*group))
    return rows.select(
        *group,
        F.col("stage_order").cast("int").alias("stage_order"),
        "stage",
        F.col("users").cast("long").alias("users"),
        percent(F.col("users"), top).alias("conversion_pct"),
    )


def build_mart_funnel(orders: DataFrame) -> DataFrame:
    """The order funnel over all staged orders: always four rows."""
    return funnel_stages(orders)


def category_revenue(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: distinct orders, item revenue (price only) and item rows.

    Spark broadcasts the product dimension only when its measured size is under
    the broadcast threshold and shuffles otherwise. Lines are then reduced to one
    row per (category, order), so they are shuffled once for all three results.
    """
    with_category = items.select("product_id", "order_id", "price").join(
        products.select("product_id", "category"), "product_id")
    per_order = with_category.groupBy("category", "order_id").agg(
        F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("items"))
    return per_order.groupBy("category").agg(
        F.count("order_id").cast("long").alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("items").alias("items"),
    )


def build_mart_top_products(items: DataFrame, products: DataFrame,
                            n: int = TOP_CATEGORIES) -> DataFrame:
    """The ``n`` categories with the highest item revenue, with share of all revenue.

    The ranking is distributed (``global_rank``) and its result is
    checkpointed, so the share's denominator, a scalar subquery over all
    ranked categories (taken before the cut), reads that small result
    instead of recomputing the aggregation.
    """
    ranked = global_rank(category_revenue(items, products), F.desc("revenue"), F.asc("category"))
    total = ranked.select(F.sum("revenue")).scalar()
    ranked = ranked.select(
        "rank", "category", "orders",
        F.col("revenue").cast(MONEY).alias("revenue"),
        money_ratio(F.col("revenue"), F.col("items")).alias("avg_price"),
        percent(F.col("revenue"), total, money=True).alias("revenue_share_pct"),
    )
    return ranked.where(F.col("rank") <= n)


def build_marts(models) -> dict[str, DataFrame]:
    """All five marts from staging models (objects with orders/payments/items/products)."""
    return {
        "mart_revenue": build_mart_revenue(models.orders, models.payments),
        "mart_dau": build_mart_dau(models.orders),
        "mart_cohorts": build_mart_cohorts(models.orders),
        "mart_funnel": build_mart_funnel(models.orders),
        "mart_top_products": build_mart_top_products(models.items, models.products),
    }


MART_SORT = {
    "mart_revenue": ("month",),
    "mart_dau": ("day",),
    "mart_cohorts": ("cohort_month", "order_month"),
    "mart_funnel": ("stage_order",),
    "mart_top_products": ("rank",),
}


def _storage(name: str, mart: DataFrame) -> tuple[DataFrame, dict]:
    small = name in ("mart_funnel", "mart_top_products")  # at most 4 and 20 rows
    return (mart.coalesce(1) if small else mart), {"sort_within": MART_SORT[name]}


def store_mart(wh: Warehouse, name: str, mart: DataFrame) -> DataFrame:
    """Replace a mart whole in the marts layer; return it read back."""
    df, kwargs = _storage(name, mart)
    return wh.replace("marts", name, df, **kwargs)


def store_marts(wh: Warehouse, marts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Replace several marts, written concurrently; return them read back."""
    return wh.replace_all("marts", {name: _storage(name, df) for name, df in marts.items()})


def _job(spark: SparkSession, source_dir: str) -> tuple[Warehouse, StagingModels]:
    return Warehouse.for_session(spark), StagingModels(SourceTables(spark, source_dir))


def mart_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly orders, revenue, mean payment and revenue per customer."""
    wh, m = _job(spark, source_dir)
    return store_mart(wh, "mart_revenue", build_mart_revenue(m.orders, m.payments))


def mart_dau(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily distinct customers and orders."""
    wh, m = _job(spark, source_dir)
    return store_mart(wh, "mart_dau", build_mart_dau(m.orders))


def mart_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers per first-order month and activity month."""
    wh, m = _job(spark, source_dir)
    return store_mart(wh, "mart_cohorts", build_mart_cohorts(m.orders))


def mart_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four-stage order funnel with conversion percentages."""
    wh, m = _job(spark, source_dir)
    return store_mart(wh, "mart_funnel", build_mart_funnel(m.orders))


def mart_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 20 categories by item revenue."""
    wh, m = _job(spark, source_dir)
    return store_mart(wh, "mart_top_products", build_mart_top_products(m.items, m.products))


def mart_revenue_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue mart with a sketch-based distinct customer count for arpu."""
    m = StagingModels(SourceTables(spark, source_dir))
    return build_mart_revenue(m.orders, m.payments, approx_customers=True)


def mart_dau_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily activity mart with a sketch-based distinct customer count."""
    m = StagingModels(SourceTables(spark, source_dir))
    return build_mart_dau(m.orders, approx_customers=True)


def mart_cohorts_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort mart with sketch-based distinct counts per cell."""
    m = StagingModels(SourceTables(spark, source_dir))
    return build_mart_cohorts(m.orders, approx_users=True)
