"""Analyses over the staging models beyond the five marts.

Every plan reduces rows to the grain it needs (order, customer-month,
product-order) before joining, so busy keys are combined map-side and joins
never multiply raw rows. Jobs take (spark, source_dir) and return a
DataFrame; none stores anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import MONEY, month_start, months_between_starts, percent, ratio_half_up
from marketlens.functions import money_ratio, week_start
from marketlens.operators.ranking import global_rank
from marketlens.plans.marts import funnel_stages, paid_orders
from marketlens.plans.staging import StagingModels
from marketlens.sources.tables import SourceTables


def _models(spark: SparkSession, source_dir: str) -> StagingModels:
    return StagingModels(SourceTables(spark, source_dir))


def _dated(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("ordered_at").isNotNull())


# -- activity -----------------------------------------------------------------

def build_weekly_active_customers(orders: DataFrame) -> DataFrame:
    """Distinct customers and orders per purchase week (weeks start on Monday)."""
    return _dated(orders).groupBy(week_start("ordered_at").alias("week")).agg(
        F.countDistinct("customer_id").cast("long").alias("wau"),
        F.countDistinct("order_id").cast("long").alias("orders"))


def build_monthly_active_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct customers, persons and orders per purchase month.

    One left join attaches each order row's person; the dimension side has one
    row per customer id, and a skewed customer is split by adaptive execution.
    """
    dated = _dated(orders).select("order_id", "customer_id",
                                  month_start("ordered_at").alias("month"))
    with_person = dated.join(customers.select("customer_id", "customer_unique_id"),
                             "customer_id", "left")
    return with_person.groupBy("month").agg(
        F.countDistinct("customer_id").cast("long").alias("mau"),
        F.countDistinct("customer_unique_id").cast("long").alias("persons"),
        F.countDistinct("order_id").cast("long").alias("orders"))


def weekly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers and orders per purchase week."""
    return build_weekly_active_customers(_models(spark, source_dir).orders)


def monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers, persons and orders per purchase month."""
    m = _models(spark, source_dir)
    return build_monthly_active_customers(m.orders, m.customers)


# -- revenue ------------------------------------------------------------------

def build_avg_order_value_by_month(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Revenue per paid order per purchase month (each order counted once)."""
    monthly = (paid_orders(orders, payments).withColumn("month", month_start("ordered_at"))
               .groupBy("month").agg(F.countDistinct("order_id").alias("orders"),
                                     F.sum("paid").alias("revenue")))
    return monthly.select("month", F.col("orders").cast("long").alias("orders"),
                          F.col("revenue").cast(MONEY).alias("revenue"),
                          money_ratio(F.col("revenue"), F.col("orders")).alias("avg_order_value"))


def build_payment_type_mix(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per month and payment type: payment pairs, distinct orders, value and value share."""
    per_type = payments.groupBy("order_id", "payment_type").agg(
        F.sum("payment_value").alias("pay_sum"), F.count(F.lit(1)).alias("pay_rows"))
    staged = orders.select("order_id", month_start("ordered_at").alias("month"))
    mix = (staged.join(per_type, "order_id")
           .groupBy("month", "payment_type")
           .agg(F.sum("pay_rows").cast("long").alias("payments"),
                F.countDistinct("order_id").cast("long").alias("orders"),
                F.sum("pay_sum").cast(MONEY).alias("value")))
    month_total = F.sum("value").over(Window.partitionBy("month"))
    return mix.select("month", "payment_type", "payments", "orders", "value",
                      percent(F.col("value"), month_total, money=True).alias("value_share_pct"))


def build_revenue_by_buyer_state(orders: DataFrame, payments: DataFrame,
                                 customers: DataFrame) -> DataFrame:
    """Paid revenue, orders and customers per buyer state (NULL for unknown customers)."""
    pairs = paid_orders(orders, payments)
    states = customers.select("customer_id", "customer_state")
    return (pairs.join(states, "customer_id", "left")
            .groupBy("customer_state")
            .agg(F.countDistinct("order_id").cast("long").alias("orders"),
                 F.countDistinct("customer_id").cast("long").alias("customers"),
                 F.sum("paid").cast(MONEY).alias("revenue")))


def avg_order_value_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per paid order by purchase month."""
    m = _models(spark, source_dir)
    return build_avg_order_value_by_month(m.orders, m.payments)


def payment_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly mix of payment types with value shares."""
    m = _models(spark, source_dir)
    return build_payment_type_mix(m.orders, m.payments)


def revenue_by_buyer_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid revenue, orders and customers per buyer state."""
    m = _models(spark, source_dir)
    return build_revenue_by_buyer_state(m.orders, m.payments, m.customers)


# -- persons and cohorts ------------------------------------------------------

def person_months(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (person, order_month) pairs with the person's cohort month.

    Orders are first reduced to distinct (customer id, month) pairs, so the
    join to customers and the per-person window see one row per active month.
    """
    active = (_dated(orders).where(F.col("customer_id").isNotNull())
              .select("customer_id", month_start("ordered_at").alias("order_month")).distinct())
    persons = (active.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
               .where(F.col("customer_unique_id").isNotNull())
               .select("customer_unique_id", "order_month").distinct())
    return persons.withColumn("cohort_month", F.min("order_month").over(
        Window.partitionBy("customer_unique_id")))


def build_person_cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct persons per (first-order month, order month) with the month offset."""
    cells = person_months(orders, customers).groupBy("cohort_month", "order_month").agg(
        F.count(F.lit(1)).cast("long").alias("users"))
    return cells.select("cohort_month", "order_month", "users",
                        months_between_starts("order_month", "cohort_month")
                        .alias("months_since_first"))


def build_repeat_purchase_rate(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person cohort: persons, persons ordering again in a later month, and their share."""
    per_person = person_months(orders, customers).groupBy("customer_unique_id", "cohort_month").agg(
        F.max(F.col("order_month") > F.col("cohort_month")).alias("repeated"))
    cohorts = per_person.groupBy("cohort_month").agg(
        F.count(F.lit(1)).cast("long").alias("persons"),
        F.count_if("repeated").cast("long").alias("repeaters"))
    return cohorts.select("cohort_month", "persons", "repeaters",
                          percent(F.col("repeaters"), F.col("persons")).alias("repeat_pct"))


def build_customer_first_order(orders: DataFrame) -> DataFrame:
    """Per customer id: first purchase time, its month (the cohort) and distinct orders."""
    firsts = (_dated(orders).where(F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.min("ordered_at").alias("first_ordered_at"),
                   F.countDistinct("order_id").cast("long").alias("orders")))
    return firsts.select("customer_id", "first_ordered_at",
                         month_start("first_ordered_at").alias("cohort_month"), "orders")


def build_customer_lifetime_value(orders: DataFrame, payments: DataFrame,
                                  customers: DataFrame) -> DataFrame:
    """Per person: distinct orders, first and last purchase, paid revenue (0.00 if none)."""
    per_order = payments.groupBy("order_id").agg(F.sum("payment_value").alias("pay_sum"))
    with_person = (_dated(orders).select("order_id", "customer_id", "ordered_at")
                   .join(customers.select("customer_id", "customer_unique_id"), "customer_id"))
    paid = with_person.join(per_order, "order_id", "left")
    return paid.groupBy("customer_unique_id").agg(
        F.countDistinct("order_id").cast("long").alias("orders"),
        F.min("ordered_at").alias("first_ordered_at"),
        F.max("ordered_at").alias("last_ordered_at"),
        F.coalesce(F.sum("pay_sum"), F.lit(0)).cast(MONEY).alias("revenue"))


def person_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort retention counted by person."""
    m = _models(spark, source_dir)
    return build_person_cohorts(m.orders, m.customers)


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per person cohort, how many persons ordered again in a later month."""
    m = _models(spark, source_dir)
    return build_repeat_purchase_rate(m.orders, m.customers)


def customer_first_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """First staged purchase and cohort month per customer id."""
    return build_customer_first_order(_models(spark, source_dir).orders)


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, paid revenue and first and last purchase per person."""
    m = _models(spark, source_dir)
    return build_customer_lifetime_value(m.orders, m.payments, m.customers)


# -- delivery and sellers -----------------------------------------------------

def build_delivery_performance_by_month(orders: DataFrame) -> DataFrame:
    """Per purchase month: delivered rows, mean delivery days, late deliveries and their share."""
    delivered = orders.where(F.col("delivery_days").isNotNull())
    late = (F.col("estimated_at").isNotNull()
            & (F.to_date("delivered_at") > F.to_date("estimated_at")))
    monthly = delivered.groupBy(month_start("ordered_at").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("delivered"),
        F.sum("delivery_days").alias("days"),
        F.count_if(late).cast("long").alias("late"))
    return monthly.select("month", "delivered",
                          ratio_half_up(F.col("days"), F.col("delivered")).alias("avg_delivery_days"),
                          "late", percent(F.col("late"), F.col("delivered")).alias("late_pct"))


def build_seller_revenue_ranking(items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Every seller with staged items, ranked by item revenue (ties by seller id).

    The aggregate is combined map-side, so a seller with a large share of
    all lines costs no more than its partial sums; the ranking over one row
    per seller is distributed (``global_rank``), never gathered in one task.
    """
    per_seller = items.groupBy("seller_id").agg(
        F.countDistinct("order_id").cast("long").alias("orders"),
        F.count(F.lit(1)).cast("long").alias("items"),
        F.sum("price").cast(MONEY).alias("revenue"),
        F.sum("freight_value").cast(MONEY).alias("freight"))
    states = sellers.select("seller_id", "seller_state")
    ranked = global_rank(per_seller.join(states, "seller_id", "left"),
                         F.desc("revenue"), F.asc("seller_id"))
    return ranked.select("seller_id", "seller_state", "orders", "items", "revenue", "freight",
                         "rank")


def build_seller_shipping_sla(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: item-order pairs with both times set, those shipped after the limit, share."""
    lines = (items.where(F.col("shipping_limit_date").isNotNull())
             .groupBy("order_id", "seller_id", "shipping_limit_date")
             .agg(F.count(F.lit(1)).alias("line_rows")))
    shipped = (orders.where(F.col("shipped_at").isNotNull())
               .groupBy("order_id", "shipped_at").agg(F.count(F.lit(1)).alias("order_rows")))
    pairs = lines.join(shipped, "order_id").withColumn(
        "n", F.col("line_rows") * F.col("order_rows"))
    per_seller = pairs.groupBy("seller_id").agg(
        F.sum("n").cast("long").alias("lines"),
        F.sum(F.when(F.col("shipped_at") > F.col("shipping_limit_date"), F.col("n"))
              .otherwise(0)).cast("long").alias("late_lines"))
    return per_seller.select("seller_id", "lines", "late_lines",
                             percent(F.col("late_lines"), F.col("lines")).alias("late_pct"))


def delivery_performance_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders, mean delivery days and late share per purchase month."""
    return build_delivery_performance_by_month(_models(spark, source_dir).orders)


def seller_revenue_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """All sellers ranked by item revenue with orders, items, freight and state."""
    m = _models(spark, source_dir)
    return build_seller_revenue_ranking(m.items, m.src["sellers"])


def seller_shipping_sla(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller, staged lines handed to the carrier after the shipping limit."""
    m = _models(spark, source_dir)
    return build_seller_shipping_sla(m.items, m.orders)


# -- categories, reviews, geography -------------------------------------------

def order_categories(items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (order_id, category) of staged items with a known product."""
    per_product = items.select("order_id", "product_id").distinct()
    return (per_product.join(products.select("product_id", "category"), "product_id")
            .select("order_id", "category").distinct())


def build_review_score_by_category(reviews: DataFrame, items: DataFrame,
                                   products: DataFrame) -> DataFrame:
    """Per category: distinct reviews of orders holding it, mean score, low scores."""
    triples = (reviews.select("review_id", "order_id", "review_score")
               .join(order_categories(items, products), "order_id")
               .groupBy("review_id", "order_id", "category")
               .agg(F.max("review_score").alias("review_score")))
    per_category = triples.groupBy("category").agg(
        F.count(F.lit(1)).cast("long").alias("reviews"),
        F.sum("review_score").alias("score_sum"),
        F.count_if(F.col("review_score") <= 2).cast("long").alias("low_scores"))
    return per_category.select("category", "reviews",
                               ratio_half_up(F.col("score_sum"), F.col("reviews"))
                               .alias("avg_score"), "low_scores")


def build_category_monthly_revenue(items: DataFrame, products: DataFrame,
                                   orders: DataFrame) -> DataFrame:
    """Item revenue and distinct orders per (purchase month, category)."""
    per_order_product = items.groupBy("order_id", "product_id").agg(
        F.sum("price").alias("revenue"))
    per_order_category = (per_order_product
                          .join(products.select("product_id", "category"), "product_id")
                          .groupBy("order_id", "category").agg(F.sum("revenue").alias("revenue")))
    staged = _dated(orders).select("order_id", month_start("ordered_at").alias("month"))
    return (per_order_category.join(staged, "order_id")
            .groupBy("month", "category")
            .agg(F.countDistinct("order_id").cast("long").alias("orders"),
                 F.sum("revenue").cast(MONEY).alias("revenue")))


def build_zip_centroids(zip_points: DataFrame, lat_range=(-35.0, 6.0),
                        lng_range=(-75.0, -33.0)) -> DataFrame:
    """One point per zip prefix: mean of distinct in-country points, most frequent city/state."""
    kept = zip_points.distinct().where(
        F.col("geolocation_lat").between(*lat_range)
        & F.col("geolocation_lng").between(*lng_range))
    prefix = "geolocation_zip_code_prefix"

    def most_frequent(col: str, alias: str) -> DataFrame:
        counts = kept.groupBy(prefix, col).agg(F.count(F.lit(1)).alias("n"))
        best = counts.groupBy(prefix).agg(F.min(F.struct(-F.col("n"), F.col(col))).alias("b"))
        return best.select(prefix, F.col(f"b.{col}").alias(alias))

    centre = kept.groupBy(prefix).agg(
        F.count(F.lit(1)).cast("long").alias("points"),
        F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"))
    return (centre.join(most_frequent("geolocation_city", "city"), prefix)
            .join(most_frequent("geolocation_state", "state"), prefix)
            .select(prefix, "points", "lat", "lng", "city", "state"))


def review_score_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean review score and review counts per product category."""
    m = _models(spark, source_dir)
    return build_review_score_by_category(m.reviews, m.items, m.products)


def category_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item revenue and orders per category and purchase month."""
    m = _models(spark, source_dir)
    return build_category_monthly_revenue(m.items, m.products, m.orders)


def zip_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """One representative point per zip prefix."""
    return build_zip_centroids(SourceTables(spark, source_dir)["zip_points"])


# -- funnel and order totals --------------------------------------------------

def build_funnel_by_month(orders: DataFrame) -> DataFrame:
    """The four-stage funnel per purchase month."""
    return funnel_stages(_dated(orders).withColumn("month", month_start("ordered_at")), "month")


def build_order_totals(items: DataFrame) -> DataFrame:
    """Amount due per order: sum of line totals (price plus freight) and line count."""
    return items.groupBy("order_id").agg(
        F.sum("total_price").cast(MONEY).alias("payment_value"),
        F.count(F.lit(1)).cast("long").alias("items"))


def funnel_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order funnel per purchase month."""
    return build_funnel_by_month(_models(spark, source_dir).orders)


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amount due per order over staged lines."""
    return build_order_totals(_models(spark, source_dir).items)


# -- further analyses -----------------------------------------------------------

def build_seller_monthly_scorecard(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller and purchase month: lines, orders, item revenue and late hand-overs.

    Lines pair with every staged order row of their order (as in the revenue
    mart); a line is late when both times are set and the carrier got it
    after the shipping limit. Order rows are reduced to (order, month,
    carrier time) with their multiplicity before the join.
    """
    staged = (_dated(orders).groupBy("order_id", month_start("ordered_at").alias("month"),
                                     "shipped_at").agg(F.count(F.lit(1)).alias("order_rows")))
    pairs = items.select("order_id", "seller_id", "shipping_limit_date", "price").join(
        staged, "order_id")
    late = (F.col("shipping_limit_date").isNotNull() & F.col("shipped_at").isNotNull()
            & (F.col("shipped_at") > F.col("shipping_limit_date")))
    per_seller = pairs.groupBy("seller_id", "month").agg(
        F.sum("order_rows").cast("long").alias("lines"),
        F.countDistinct("order_id").cast("long").alias("orders"),
        F.sum(F.col("price") * F.col("order_rows")).cast(MONEY).alias("revenue"),
        F.sum(F.when(late, F.col("order_rows")).otherwise(0)).cast("long").alias("late_lines"))
    return per_seller.select("seller_id", "month", "lines", "orders", "revenue", "late_lines",
                             percent(F.col("late_lines"), F.col("lines")).alias("late_pct"))


def build_freight_share_by_state(items: DataFrame, orders: DataFrame,
                                 customers: DataFrame) -> DataFrame:
    """Per buyer state: orders, item value, freight, and freight's share of the total paid.

    Lines pair with staged order rows of their order; the state is the buyer
    state of the order's customer id (NULL when unknown).
    """
    per_order = items.groupBy("order_id").agg(F.sum("price").alias("price"),
                                              F.sum("freight_value").alias("freight"))
    staged = (orders.groupBy("order_id", "customer_id")
              .agg(F.count(F.lit(1)).alias("order_rows")))
    states = customers.select("customer_id", "customer_state")
    rows = (staged.join(per_order, "order_id")
            .join(states, "customer_id", "left"))
    per_state = rows.groupBy("customer_state").agg(
        F.countDistinct("order_id").cast("long").alias("orders"),
        F.sum(F.col("price") * F.col("order_rows")).cast(MONEY).alias("items_value"),
        F.sum(F.col("freight") * F.col("order_rows")).cast(MONEY).alias("freight"))
    total = F.col("items_value") + F.col("freight")
    return per_state.select("customer_state", "orders", "items_value", "freight",
                            percent(F.col("freight"), total, money=True)
                            .alias("freight_share_pct"))


def build_review_response_by_month(reviews: DataFrame) -> DataFrame:
    """Per month of review creation: reviews, mean hours to answer, answered within a day."""
    seconds = F.timestamp_diff("SECOND", F.col("created_at"), F.col("answered_at"))
    per_month = reviews.groupBy(month_start("created_at").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("reviews"),
        F.sum(seconds).alias("seconds"),
        F.count_if(seconds <= 86400).cast("long").alias("within_day"))
    return per_month.select(
        "month", "reviews",
        ratio_half_up(F.col("seconds"), F.col("reviews") * 3600).alias("avg_hours_to_answer"),
        "within_day", percent(F.col("within_day"), F.col("reviews")).alias("within_day_pct"))


def seller_monthly_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller and purchase month: lines, orders, revenue and late hand-overs."""
    m = _models(spark, source_dir)
    return build_seller_monthly_scorecard(m.items, m.orders)


def freight_share_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per buyer state: item value, freight and freight's share of what buyers pay."""
    m = _models(spark, source_dir)
    return build_freight_share_by_state(m.items, m.orders, m.customers)


def review_response_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per review month: reviews, mean hours until answered, share answered within a day."""
    return build_review_response_by_month(_models(spark, source_dir).reviews)


# Forward steps of an order's life and the staged times that mark them.
LIFECYCLE_STEPS = [(1, "created", "approved", "ordered_at", "approved_at"),
                   (2, "approved", "shipped", "approved_at", "shipped_at"),
                   (3, "shipped", "delivered", "shipped_at", "delivered_at")]


def build_order_status_transitions(orders: DataFrame) -> DataFrame:
    """Per lifecycle step: staged order rows with both times, mean and longest hours between.

    One aggregate over the staged orders computes all steps; a step taken
    backwards in time counts with negative hours (the milestone check
    reports such rows).
    """
    aggs = []
    for step, _, _, start, end in LIFECYCLE_STEPS:
        seconds = F.timestamp_diff("SECOND", F.col(start), F.col(end))
        aggs += [F.count(seconds).alias(f"n{step}"), F.sum(seconds).alias(f"s{step}"),
                 F.max(seconds).alias(f"m{step}")]
    totals = orders.agg(*aggs)
    stack = ", ".join(f"{step}, '{a}', '{b}', n{step}, s{step}, m{step}"
                      for step, a, b, _, _ in LIFECYCLE_STEPS)
    rows = totals.selectExpr(f"stack({len(LIFECYCLE_STEPS)}, {stack}) "
                             "AS (step_order, from_status, to_status, orders, total, longest)")
    hour = F.lit(3600)
    return rows.select(
        F.col("step_order").cast("int"), "from_status", "to_status",
        F.col("orders").cast("long"),
        ratio_half_up(F.col("total"), F.col("orders") * hour).alias("avg_hours"),
        ratio_half_up(F.col("longest"), hour).alias("max_hours"))


def order_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours staged orders take from purchase to approval, to carrier, to delivery."""
    return build_order_status_transitions(_models(spark, source_dir).orders)
