"""Every kind of data rule reports planted faults, and reports zero on clean rows."""

from __future__ import annotations

from decimal import Decimal

from helpers import landed_order, order, table

from marketlens.operators.quality import DECLARED_RULES, rule_failures, unique_violations
from marketlens.plans.marts import build_marts
from marketlens.plans.quality import (
    build_milestone_order,
    build_payment_reconciliation,
    build_review_times,
    build_status_values,
    build_unparsable_times,
)
from marketlens.plans.staging import StagingModels
from marketlens.sources.schemas import RAW_TABLES


def staged(spark, **tables):
    src = {name: table(spark, name, tables.get(name, [])) for name in RAW_TABLES}
    m = StagingModels(src)
    models = {"stg_orders": m.orders, "stg_payments": m.payments, "stg_order_items": m.items,
              "stg_customers": m.customers, "stg_products": m.products}
    models.update(build_marts(m))
    return m, models


def failures(df):
    return {(r.model, r.column_name, r.rule): r.failures for r in df.collect()}


def test_31_rules_and_planted_faults(spark):
    m, models = staged(
        spark,
        order_history=[order("dup"), order("dup"), order("odd", status="returned"),
                       order("lost", purchase="2021-01-05 10:00:00",
                             delivered="2021-01-07 10:00:00")],
        order_landing=[landed_order("nocust", customer_id=None, offset=1),
                       landed_order("junk", purchase="soon", delivered="2024-03-05T00:00:00",
                                    status="delivered", offset=2)],
    )
    got = failures(rule_failures(models, DECLARED_RULES))
    assert len(got) == 31
    assert got[("stg_orders", "order_id", "unique")] == 1
    assert got[("stg_orders", "customer_id", "not_null")] == 1
    assert got[("stg_orders", "order_status", "accepted_values")] == 1
    assert got[("stg_orders", "ordered_at", "not_null")] == 1
    assert got[("stg_orders", "delivery_days", "not_null_where")] == 1
    assert got[("mart_funnel", "stage", "unique")] == 0
    assert got[("mart_revenue", "month", "not_null")] == 0
    values = {(r.model, r.value): r.n for r in unique_violations(models, DECLARED_RULES).collect()}
    assert values == {("stg_orders", "dup"): 2}


def test_status_milestones_reviews_and_reconciliation(spark):
    m, _ = staged(
        spark,
        order_history=[order("a", status="delivered "), order("b", status="Delivered"),
                       order("c", purchase="2021-01-05 10:00:00", approved="2021-01-04 10:00:00",
                             delivered="2021-01-03 10:00:00")],
        order_reviews=[("r1", "o1", 5, None, None, order("x")[3], order("x")[3]),
                       ("r1", "o2", 5, None, None, order("x")[3], order("x")[3])],
        order_lines=[("o1", 1, "p", "s", None, Decimal("10.00"), Decimal("2.00"))],
        payment_history=[("o1", 1, "boleto", 1, Decimal("11.00"))],
    )
    assert sorted((r.value, r.n) for r in build_status_values(m.orders).collect()) == [
        ("Delivered", 1), ("delivered ", 1)]
    checks = {r.check_name: r.failures for r in build_milestone_order(m.orders).collect()}
    assert checks == {"approved_before_purchase": 1, "shipped_before_approved": 0,
                      "delivered_before_shipped": 0, "delivered_before_purchase": 1}
    reviews = {r.check_name: r.failures for r in build_review_times(m.reviews).collect()}
    assert reviews == {"answered_before_created": 0, "shared_review_id": 1}
    rec = build_payment_reconciliation(m.items, m.payments).collect()
    assert [(r.order_id, r.due, r.paid, r.diff) for r in rec] == [
        ("o1", Decimal("12.00"), Decimal("11.00"), Decimal("-1.00"))]


def test_unparsable_times_count_present_text_only(spark):
    landing = table(spark, "order_landing", [
        landed_order("a", approved="", carrier="31/02/2024 10:00", offset=1),
        landed_order("b", approved="2024-03-01 10:00:00", offset=2)])
    lines = table(spark, "line_landing", [])
    got = {(r.table_name, r.column_name): r.failures
           for r in build_unparsable_times(landing, lines).collect()}
    assert got[("order_landing", "order_delivered_carrier_date")] == 1
    assert got[("order_landing", "order_approved_at")] == 0
    assert got[("line_landing", "shipping_limit_date")] == 0
