"""Scores of persons, facts of orders, and the words of reviews, for analysts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import MONEY
from marketlens.operators.ranking import rows_below
from marketlens.operators.staging import stage_payments
from marketlens.plans.analytics import build_customer_lifetime_value
from marketlens.plans.staging import StagingModels
from marketlens.sources.tables import SourceTables, Warehouse

SCORES = 5
WORD = r"([\p{L}\p{M}]+)"


def build_rfm_scores(persons: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each person bought.

    A score counts the persons who are strictly worse, so equal persons get equal scores.
    ``persons`` is the customer lifetime value.
    """
    latest, total = persons.agg(F.to_date(F.max("last_ordered_at")), F.count(F.lit(1))).first()
    scored = persons.withColumn("recency_days", F.datediff(F.lit(latest), F.to_date("last_ordered_at")))
    # More days are worse, so that a person's rank rises with fewer of them.
    scored = scored.withColumn("recency", -F.col("recency_days"))
    for value, name in [("recency", "recency"), ("orders", "frequency"), ("revenue", "monetary")]:
        below = rows_below(scored, value, f"{name}_below")
        score = F.lit(1) + F.floor(F.lit(SCORES) * F.col(f"{name}_below") / F.lit(total))
        scored = scored.join(below, value).withColumn(f"{name}_score", score.cast("int"))
    return scored.select("customer_unique_id", "recency_days", "orders", "revenue", "recency_score",
                         "frequency_score", "monetary_score")


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores of every person."""
    m = StagingModels(SourceTables(spark, source_dir))
    return build_rfm_scores(build_customer_lifetime_value(m.orders, m.payments, m.customers))


def _latest_first(time: str) -> list[Column]:
    """Keys whose smallest value is the latest time, with NULL last."""
    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(time))
    return [F.col(time).isNull().alias(f"no_{time}"), (-seconds).alias(f"since_{time}")]


def build_order_facts(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame,
                      customers: DataFrame) -> DataFrame:
    """One row for each staged order, whose repeated lines, payments and reviews count once.

    Of an order staged several times, the row that got furthest speaks for it. ``payments`` comes from
    history without repeated rows.
    """
    times = ["delivered_at", "shipped_at", "approved_at", "ordered_at", "estimated_at"]
    texts = [x for c in ("order_status", "customer_id") for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    speaker = F.min(F.struct(*[k for t in times for k in _latest_first(t)], *texts, *times, "delivery_days"))
    own = orders.groupBy("order_id").agg(speaker.alias("o")).select("order_id", "o.*")
    lines = items.distinct().groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("seller_id").alias("sellers"),
        F.sum("price").alias("item_value"), F.sum("freight_value").alias("freight"))
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    scores = reviews.distinct().groupBy("order_id").agg(F.avg("review_score").alias("review_score"))
    facts = own.join(customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id", "left")
    for part in (lines, paid, scores):
        facts = facts.join(part, "order_id", "left")

    def or_zero(name: str, kind: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)

    return facts.select(
        "order_id", "customer_unique_id", "customer_state", "order_status", "ordered_at", "delivery_days",
        (F.to_date("delivered_at") > F.to_date("estimated_at")).alias("late"),
        or_zero("lines", "long"), or_zero("sellers", "long"), or_zero("item_value", MONEY),
        or_zero("freight", MONEY), or_zero("paid", MONEY), "review_score")


def order_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store one row per order with its status, buyer, lines, payments and review; return the table."""
    src = SourceTables(spark, source_dir)
    m = StagingModels(src)
    payments = stage_payments(src["payment_history"].distinct(), src["payment_landing"])
    facts = build_order_facts(m.orders, m.items, payments, m.reviews, m.customers)
    return Warehouse.for_session(spark).replace("marts", "order_facts", facts, sort_within=("order_id",))


def build_review_terms(reviews: DataFrame) -> DataFrame:
    """For each word in reviews' titles and messages, the reviews that have it and how they score.

    A word is a run of letters in any script, in lower case. Repeated reviews count once.
    """
    def words(text: str) -> Column:
        return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(1))

    found = reviews.distinct().select("review_score", F.explode(F.array_distinct(
        F.concat(words("title"), words("message")))).alias("word"))
    return found.groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_score"),
        F.count_if(F.col("review_score") <= 2).alias("low_scores"))


def review_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words in reviews with the scores they go with."""
    return build_review_terms(StagingModels(SourceTables(spark, source_dir)).reviews)
