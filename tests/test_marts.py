"""Marts on hand-built staging rows: the cases where readings differ."""

from __future__ import annotations

from decimal import Decimal

from helpers import ts

from marketlens.plans.marts import (
    build_mart_cohorts,
    build_mart_funnel,
    build_mart_revenue,
    build_mart_top_products,
)

ORDERS = ("order_id string, customer_id string, order_status string, ordered_at timestamp_ntz, "
          "approved_at timestamp_ntz, shipped_at timestamp_ntz, delivered_at timestamp_ntz, "
          "estimated_at timestamp_ntz, delivery_days bigint")
PAYMENTS = "order_id string, payment_type string, payment_value decimal(18,2)"
ITEMS = ("order_id string, order_item_id int, product_id string, seller_id string, "
         "shipping_limit_date timestamp_ntz, price decimal(18,2), freight_value decimal(18,2), "
         "total_price decimal(18,2)")
PRODUCTS = ("product_id string, category string, name_length int, description_length int, "
            "photos_qty int, weight_g int")


def staged(order_id, customer="c1", at="2021-01-05 10:00:00", approved=None, delivered=None):
    return (order_id, customer, "delivered", ts(at), approved and ts(approved), None,
            delivered and ts(delivered), None, None)


def test_split_payment_counts_per_payment_row(spark):
    orders = spark.createDataFrame([staged("o1")], ORDERS)
    payments = spark.createDataFrame([("o1", "credit_card", Decimal("60.00")),
                                      ("o1", "voucher", Decimal("40.00"))], PAYMENTS)
    row = build_mart_revenue(orders, payments).first()
    assert (row.orders, row.revenue, row.avg_check, row.arpu) == (
        1, Decimal("100.00"), Decimal("50.00"), Decimal("100.00"))


def test_arpu_rounds_half_up_and_unpaid_orders_drop(spark):
    orders = spark.createDataFrame([staged("a", "c1"), staged("b", "c2"), staged("c", "c3"),
                                    staged("unpaid", "c4")], ORDERS)
    payments = spark.createDataFrame([("a", "boleto", Decimal("100.00")),
                                      ("b", "boleto", Decimal("50.00")),
                                      ("c", "boleto", Decimal("50.00")),
                                      ("orphan", "boleto", Decimal("9.00"))], PAYMENTS)
    row = build_mart_revenue(orders, payments).first()
    assert (row.orders, row.revenue, row.arpu) == (3, Decimal("200.00"), Decimal("66.67"))


def test_cohort_offsets_skip_empty_months(spark):
    orders = spark.createDataFrame([staged("a", "c1", "2020-12-10 10:00:00"),
                                    staged("b", "c1", "2021-02-01 00:00:00"),
                                    staged("c", None, "2021-02-01 00:00:00")], ORDERS)
    got = sorted((r.months_since_first, r.users) for r in build_mart_cohorts(orders).collect())
    assert got == [(0, 1), (2, 1)]


def test_funnel_stages_are_independent_and_empty_input_gives_four_rows(spark):
    orders = spark.createDataFrame([staged("a", delivered="2021-01-08 00:00:00")], ORDERS)
    got = [(r.stage, r.users, r.conversion_pct)
           for r in build_mart_funnel(orders).orderBy("stage_order").collect()]
    assert got == [("created", 1, Decimal("100.00")), ("approved", 0, Decimal("0.00")),
                   ("shipped", 0, Decimal("0.00")), ("delivered", 1, Decimal("100.00"))]
    empty = build_mart_funnel(spark.createDataFrame([], ORDERS)).collect()
    assert [(r.users, r.conversion_pct) for r in empty] == [(0, None)] * 4


def test_top_categories_cut_ties_by_name_and_share_uses_all(spark):
    names = [f"cat{i:02d}" for i in range(21)]
    items = spark.createDataFrame(
        [(f"o{i}", 1, f"p{i}", "s", None, Decimal("10.00"), Decimal("1.00"), Decimal("11.00"))
         for i in range(21)] + [("o0", 2, "missing", "s", None, Decimal("99.00"),
                                 Decimal("0.00"), Decimal("99.00"))], ITEMS)
    products = spark.createDataFrame([(f"p{i}", n, 1, 1, 1, 1) for i, n in enumerate(names)],
                                     PRODUCTS)
    top = build_mart_top_products(items, products).orderBy("rank").collect()
    assert [r.category for r in top] == names[:20]
    assert {r.revenue_share_pct for r in top} == {Decimal("4.76")}
    assert [r.rank for r in top] == list(range(1, 21))


def test_sketch_marts_stay_within_two_percent(spark, sf_dir):
    import math

    from marketlens.plans.marts import build_mart_dau
    from marketlens.plans.staging import StagingModels
    from marketlens.sources.tables import SourceTables

    m = StagingModels(SourceTables(spark, sf_dir))
    exact = {r.day: (r.dau, r.orders) for r in build_mart_dau(m.orders).collect()}
    sketch = {r.day: (r.dau, r.orders) for r in
              build_mart_dau(m.orders, approx_customers=True).collect()}
    assert exact.keys() == sketch.keys()
    for day, (dau, orders) in exact.items():
        assert sketch[day][1] == orders
        assert abs(sketch[day][0] - dau) <= math.ceil(0.02 * dau)
    cells = {(r.cohort_month, r.order_month): r.users
             for r in build_mart_cohorts(m.orders).collect()}
    approx = {(r.cohort_month, r.order_month): r.users
              for r in build_mart_cohorts(m.orders, approx_users=True).collect()}
    assert cells.keys() == approx.keys()
    assert all(abs(approx[k] - v) <= math.ceil(0.02 * v) and approx[k] >= 1
               for k, v in cells.items())
    months = {r.month: r for r in build_mart_revenue(m.orders, m.payments).collect()}
    rough = {r.month: r for r in
             build_mart_revenue(m.orders, m.payments, approx_customers=True).collect()}
    for month, row in months.items():
        assert (rough[month].orders, rough[month].revenue, rough[month].avg_check) == (
            row.orders, row.revenue, row.avg_check)
        assert abs(float(rough[month].arpu) / float(row.arpu) - 1) <= 0.021


def test_reports_keep_their_order(spark, sf_dir):
    from marketlens.plans import reports

    funnel = [r.stage for r in reports.funnel_report(spark, sf_dir).collect()]
    assert funnel == ["created", "approved", "shipped", "delivered"]
    cells = [(r.cohort_month, r.months_since_first)
             for r in reports.retention_report(spark, sf_dir).collect()]
    assert len(cells) == 20 and cells == sorted(cells)
    top = reports.category_report(spark, sf_dir).collect()
    assert len(top) == 10
    assert [r.revenue for r in top] == sorted((r.revenue for r in top), reverse=True)


def test_approximate_marts_keep_orders_without_a_time_or_customer(spark):
    from marketlens.plans.marts import build_mart_dau

    orders = spark.sql("""
        SELECT * FROM VALUES ('o1', 'c1', timestamp_ntz'2021-05-03 10:00:00'), ('o1', 'c1', timestamp_ntz'2021-05-03 11:00:00'),
            ('o2', NULL, timestamp_ntz'2021-05-04 09:00:00'), ('o3', 'c2', NULL), ('o4', 'c2', NULL)
        AS (order_id, customer_id, ordered_at)""")
    payments = spark.sql("SELECT order_id, 10.00BD AS payment_value FROM VALUES ('o1'), ('o3'), ('o4') AS (order_id)")
    days = {(str(r.day), r.dau, r.orders) for r in build_mart_dau(orders, approx_customers=True).collect()}
    assert days == {("2021-05-03", 1, 1), ("2021-05-04", 0, 1), ("None", 1, 2)}
    assert sorted(map(str, build_mart_revenue(orders, payments, approx_customers=True).collect())) == sorted(
        map(str, build_mart_revenue(orders, payments).collect()))
