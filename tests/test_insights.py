"""Analyses of baskets, customers, places and messages on small hand-written tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from helpers import landed_order, landed_payment, message, table

from marketlens.operators.ranking import rows_below
from marketlens.plans import customers, geography
from marketlens.sources.schemas import MESSAGES
from marketlens.streaming import health

ITEMS = "order_id string, product_id string"


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_equal_persons_score_alike(spark):
    days = [dt.datetime(2024, 1, d, 23 - d) for d in (1, 10, 10, 10, 20)]
    people = [(f"p{i}", n, days[i], Decimal(money)) for i, (n, money) in enumerate(
        [(1, "0.00"), (1, "5.00"), (1, "5.00"), (2, "5.01"), (9, "0.00")])]
    table_ = spark.createDataFrame(people, "customer_unique_id string, orders long, last_ordered_at timestamp_ntz, revenue decimal(18,2)")
    assert rows(customers.build_rfm_scores(table_)) == {
        ("p0", 19, 1, Decimal("0.00"), 1, 1, 1), ("p1", 10, 1, Decimal("5.00"), 2, 1, 3),
        ("p2", 10, 1, Decimal("5.00"), 2, 1, 3), ("p3", 10, 2, Decimal("5.01"), 2, 4, 5),
        ("p4", 0, 9, Decimal("0.00"), 5, 5, 1)}


def test_rows_below_counts_every_smaller_row(spark):
    values = [i * i % 97 for i in range(500)] + [5] * 300 + [None]
    found = dict(rows_below(spark.createDataFrame([(v,) for v in values], "v int"), "v").collect())
    known = [v for v in values if v is not None]
    assert found == {v: sum(x < v for x in known) for v in set(known)}


def test_reviews_are_split_into_words_of_any_script(spark):
    reviews = spark.createDataFrame([(1, "Não, NÃO!", "chegou2vezes\nruim😀"), (5, None, "não"), (5, None, "não"), (3, None, None)],
                                    "review_score int, title string, message string")
    assert rows(customers.build_review_terms(reviews)) == {
        ("não", 2, 3.0, 1), ("chegou", 1, 1.0, 1), ("vezes", 1, 1.0, 1), ("ruim", 1, 1.0, 1)}


def test_cities_take_the_spelling_of_most_points(spark):
    buyers = table(spark, "buyers", [(f"c{i}", "p", "1", city, "SP") for i, city in enumerate(
        ["são paulo", "SAO  PAULO ", "SAO  PAULO ", "Itu", "itu", "itu"])] + [("x", "p", "1", "são paulo", "RJ")])
    sellers = table(spark, "sellers", [("s", "1", "Itu", "SP"), ("t", "1", "Sao Paulo", "SP")])
    points = table(spark, "zip_points", [("1", 1.0, 1.0, "São Paulo", "SP"), ("1", 2.0, 1.0, "São Paulo", "SP"),
                                         *[("1", 3.0, 1.0, "sao paulo", "SP")] * 5])
    assert rows(geography.build_standard_cities(buyers, sellers, points)) == {
        ("SP", "são paulo", 1, 0, "São Paulo"), ("SP", "SAO  PAULO ", 2, 0, "São Paulo"),
        ("SP", "Sao Paulo", 0, 1, "São Paulo"), ("SP", "Itu", 1, 1, "Itu"), ("SP", "itu", 2, 0, "Itu"),
        ("RJ", "são paulo", 1, 0, "são paulo")}


def test_lanes_average_over_lines(spark):
    items = spark.createDataFrame([("o", "s", 2.0), ("o", "s", None), ("o", "unknown", 9.0), ("p", "s", 5.0)],
                                  "order_id string, seller_id string, freight_value double")
    day = dt.datetime(2024, 1, 2)
    orders = spark.createDataFrame([("o", "c", -1, day, day), ("o", "c", None, None, day), ("p", "far", 4, day, dt.datetime(2024, 1, 1, 23))],
                                   "order_id string, customer_id string, delivery_days long, delivered_at timestamp_ntz, estimated_at timestamp_ntz")
    sellers = table(spark, "sellers", [("s", "00001", "x", "SP")])
    buyers = table(spark, "buyers", [("c", "p", "00002", "x", "RJ"), ("far", "p", "1", "x", "RS")])
    places = spark.createDataFrame([("00001", 0.0, 0.0), ("00002", 0.0, 90.0)],
                                   "geolocation_zip_code_prefix string, lat double, lng double")
    found = {r.customer_state: r for r in geography.build_shipping_lanes(items, orders, sellers, buyers, places).collect()}
    assert abs(found["RJ"].avg_distance_km - 6371 * 3.141592653589793 / 2) < 1e-6
    assert tuple(found["RJ"])[2::2] == (4, 2.0, 0) and found["RJ"].avg_delivery_days == -1.0
    assert tuple(found["RS"]) == ("SP", "RS", 1, None, 5.0, 4.0, 1)


def test_fields_are_found_by_kind(spark):
    # Made-up messages, the last three of which are no JSON objects.
    texts = ['{"order_id": "a", "n": 1, "x": null}', '{"n": 2.5, "order_id": ""}', '{"n": "1", "o": {}, "l": [1], "b": true}',
             '[{"order_id": "a"}]', '{"order_id": "a"} x', '{"order_id"']
    messages = [message("shop.orders", t, 0, i, f"2024-03-01 10:0{i}:00") for i, t in enumerate(texts)]
    found = health.build_message_field_report(spark.createDataFrame(messages + messages[:1], MESSAGES)).collect()
    assert {(r.field, r.kind, r.messages, r.declared) for r in found} == {
        ("order_id", "string", 2, True), ("n", "number", 2, False), ("n", "string", 1, False), ("x", "null", 1, False),
        ("o", "object", 1, False), ("l", "array", 1, False), ("b", "boolean", 1, False)}
    number = next(r for r in found if (r.field, r.kind) == ("n", "number"))
    assert (number.first_seen.minute, number.last_seen.minute) == (0, 1)


def test_an_order_is_complete_once_all_three_topics_have_it(spark):
    landed = {"shop.orders": table(spark, "order_landing", [landed_order("a"), landed_order("b"), landed_order("b"), landed_order(None)]),
              "shop.order_items": table(spark, "line_landing", [("a", 1, "p", "s", None, 0.0, 0.0, 0, 1, None)]),
              "shop.payments": table(spark, "payment_landing", [landed_payment("a", 0.0, "not_defined"), landed_payment("c", 1.0)])}
    found = {(r.order_id, r.has_order, r.has_lines, r.has_payment)
             for r in health.build_incomplete_order_events(landed).collect()}
    assert found == {("b", True, False, False), ("c", False, False, True)}


def test_the_row_that_got_furthest_speaks_for_an_order(spark):
    def order(status, customer, delivered=None, shipped=None):
        def day(d):
            return d and dt.datetime(2024, 1, d)

        return ("o", customer, status, day(1), None, day(shipped), day(delivered), day(5), delivered and delivered - 1)

    orders = spark.createDataFrame([order("shipped", "c1", None, 3), order("delivered", "c2", 6), order("delivered", "c1", 6),
                                    order("approved", "c0", 6, 2)],
                                   "order_id string, customer_id string, order_status string, ordered_at timestamp_ntz, "
                                   "approved_at timestamp_ntz, shipped_at timestamp_ntz, delivered_at timestamp_ntz, "
                                   "estimated_at timestamp_ntz, delivery_days long")
    items = spark.createDataFrame([("o", 1, "s", Decimal("2.00"), Decimal("0.50"))] * 2 + [("o", 2, "s", Decimal("3.00"), None)],
                                  "order_id string, order_item_id int, seller_id string, price decimal(18,2), freight_value decimal(18,2)")
    reviews = spark.createDataFrame([("r", "o", 1), ("r", "o", 1), ("q", "o", 4)], "review_id string, order_id string, review_score int")
    people = spark.createDataFrame([("c0", "Ann", "SP")], "customer_id string, customer_unique_id string, customer_state string")
    payments = spark.createDataFrame([], "order_id string, payment_value decimal(18,2)")
    (found,) = customers.build_order_facts(orders, items, payments, reviews, people).collect()
    assert tuple(found) == ("o", "Ann", "SP", "approved", dt.datetime(2024, 1, 1), 5, True, 2, 1, Decimal("5.00"),
                            Decimal("0.50"), Decimal("0.00"), 2.5)
