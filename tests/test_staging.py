"""Staging rules on hand-built rows, including the awkward cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from helpers import landed_order, landed_payment, order, table, ts

from marketlens.plans.staging import StagingModels
from marketlens.sources.schemas import RAW_TABLES


def models(spark, **tables):
    src = {name: table(spark, name, tables.get(name, [])) for name in RAW_TABLES}
    return StagingModels(src)


def test_delivery_days_count_midnights_and_may_be_negative(spark):
    m = models(spark, order_history=[
        order("late-night", purchase="2021-01-05 23:59:00", delivered="2021-01-06 00:01:00"),
        order("backwards", purchase="2021-01-05 10:00:00", delivered="2021-01-04 09:00:00"),
        order("open", purchase="2021-01-05 10:00:00"),
    ])
    days = {r.order_id: r.delivery_days for r in m.orders.collect()}
    assert days == {"late-night": 1, "backwards": -1, "open": None}


def test_history_status_filter_is_exact_text(spark):
    m = models(spark, order_history=[
        order("a", status="canceled"), order("b", status="unavailable"),
        order("c", status="returned"), order("d", status="Delivered"),
        order("e", status=None), order("f", purchase=None),
    ])
    assert sorted(r.order_id for r in m.orders.collect()) == ["c", "d"]


def test_streamed_orders_compact_before_filtering_and_parse_times(spark):
    m = models(spark, order_landing=[
        landed_order("gone", "created", offset=1, at="2024-03-01 10:00:00"),
        landed_order("gone", "canceled", offset=2, at="2024-03-02 10:00:00"),
        landed_order("empty-approval", "approved", approved="", offset=3),
        landed_order("no-purchase", "created", purchase="", offset=4),
        landed_order("junk-purchase", "created", purchase="soon", offset=5),
        landed_order("offset", "approved", purchase="2024-03-01T10:11:12+03:00", offset=6),
    ])
    staged = {r.order_id: r for r in m.orders.collect()}
    assert set(staged) == {"empty-approval", "junk-purchase", "offset"}
    assert staged["empty-approval"].approved_at is None
    assert staged["junk-purchase"].ordered_at is None
    assert staged["offset"].ordered_at == dt.datetime(2024, 3, 1, 7, 11, 12)


def test_same_order_in_history_and_stream_is_staged_twice(spark):
    m = models(spark, order_history=[order("x")], order_landing=[landed_order("x")])
    assert m.orders.where("order_id = 'x'").count() == 2


def test_streamed_money_converts_before_the_price_test(spark):
    def line(item, price, off):
        return ("o", item, "p", "s", "2024-03-01 10:00:00", price, 1.15, 0, off,
                dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc))

    m = models(spark, line_landing=[line(1, 0.0, 1), line(2, -1.0, 2), line(3, 0.004, 3),
                                    line(4, 10.005, 4)])
    rows = m.items.collect()
    assert [(r.order_item_id, r.price, r.freight_value, r.total_price) for r in rows] == [
        (4, Decimal("10.01"), Decimal("1.15"), Decimal("11.16"))]
    assert rows[0].shipping_limit_date == ts("2024-03-01 10:00:00")


def test_history_lines_keep_repeats_and_drop_free_items(spark):
    line = ("o", 1, "p", "s", ts("2021-01-01 00:00:00"), Decimal("5.00"), Decimal("0.00"))
    free = ("o", 2, "p", "s", None, Decimal("0.00"), Decimal("1.00"))
    m = models(spark, order_lines=[line, line, free])
    assert m.items.count() == 2


def test_streamed_payment_correction_replaces_the_first(spark):
    m = models(spark, payment_landing=[
        landed_payment("p1", 10.0, offset=1, at="2024-03-01 10:00:00"),
        landed_payment("p1", 20.0, offset=2, at="2024-03-01 11:00:00"),
        landed_payment("p2", 5.0, offset=3, at="2024-03-01 10:00:00"),
        landed_payment("p2", 0.0, offset=4, at="2024-03-01 11:00:00"),
    ], payment_history=[("h", 1, "credit_card", 1, Decimal("7.00")),
                        ("h", 1, "credit_card", 1, Decimal("7.00")),
                        ("h", 2, "not_defined", 1, Decimal("3.00"))])
    got = sorted((r.order_id, r.payment_value) for r in m.payments.collect())
    assert got == [("h", Decimal("7.00")), ("h", Decimal("7.00")), ("p1", Decimal("20.00"))]


def test_products_customers_and_reviews(spark):
    # Made-up product, buyer and review rows for the test.
    m = models(
        spark,
        products=[("p1", None, 1, 2, 3, 400, 5, 6, 7), ("p2", "toys ", None, None, None, None,
                                                        None, None, None)],
        buyers=[("c1", "u1", "01037", " São Paulo", "SP")],
        order_reviews=[("r1", "o1", 5, None, 'a, "quoted"\nline', ts("2021-01-01 00:00:00"),
                        ts("2021-01-02 00:00:00")),
                       (None, "o1", 4, None, None, ts("2021-01-01 00:00:00"),
                        ts("2021-01-02 00:00:00"))])
    assert {r.product_id: r.category for r in m.products.collect()} == {"p1": "unknown",
                                                                          "p2": "toys "}
    assert m.products.columns == ["product_id", "category", "name_length", "description_length",
                                  "photos_qty", "weight_g"]
    assert m.customers.first().customer_city == " São Paulo"
    review = m.reviews.collect()
    assert len(review) == 1 and review[0].message == 'a, "quoted"\nline'
