"""Analyses over a few hand-written rows, with results worked out by hand.

Among the rows, made up for the test, are a repeated order row, a NULL customer, an unreadable purchase
time, a cancelled order, an unknown product and sellers with equal revenue.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from helpers import landed_order, landed_payment, order, table, ts

from marketlens.plans import analytics as a
from marketlens.plans.staging import StagingModels
from marketlens.sources.schemas import RAW_TABLES


def line(order_id, number, product, seller, limit, price, freight):
    return (order_id, number, product, seller, limit and ts(f"{limit} 00:00:00"), Decimal(price), Decimal(freight))


def review(review_id, order_id, score, created, answered):
    return (review_id, order_id, score, None, None, ts(created), ts(answered))


FIRST = order("o1", "c1", purchase="2021-01-04 10:00:00", approved="2021-01-04 12:00:00",
              carrier="2021-01-06 00:00:00", delivered="2021-01-10 09:00:00", estimated="2021-01-09 00:00:00")
ROWS = {
    "order_history": [
        FIRST, FIRST,
        order("o2", "c2", purchase="2021-01-10 23:00:00", carrier="2021-01-11 00:00:00",
              delivered="2021-01-12 01:00:00", estimated="2021-01-20 00:00:00"),
        order("o3", "c3", "shipped", purchase="2021-02-01 08:00:00", carrier="2021-02-03 00:00:00"),
        order("o4", None, "created", purchase="2021-02-02 08:00:00"),
        order("o5", "c1", "canceled", purchase="2021-03-01 08:00:00")],
    "order_landing": [landed_order("n1", purchase="soon", customer_id="c2")],
    "payment_history": [("o1", 1, "credit_card", 1, Decimal("10.00")), ("o1", 2, "voucher", 1, Decimal("5.00")),
                        ("o2", 1, "boleto", 1, Decimal("20.00")), ("o4", 1, "boleto", 1, Decimal("1.00")),
                        ("o5", 1, "boleto", 1, Decimal("99.00"))],
    "payment_landing": [landed_payment("n1", 7.0, "boleto")],
    "order_lines": [line("o1", 1, "a", "s1", "2021-01-05", "8.00", "2.00"),
                    line("o1", 2, "b", "s2", "2021-01-06", "3.00", "2.00"),
                    line("o2", 1, "a", "s1", None, "8.00", "0.00"),
                    line("o2", 2, "a", "s1", None, "0.00", "5.00"),
                    line("o3", 1, "x", "s2", "2021-02-02", "4.00", "1.00"),
                    line("o3", 2, "a", "s3", None, "7.00", "0.00")],
    "buyers": [("c1", "p1", "01000", "x", "SP"), ("c2", "p2", "02000", "y", "RJ"), ("c3", "p1", "01000", "x", "SP")],
    "products": [("a", "toys", *[1] * 7), ("b", None, *[None] * 7)],
    "sellers": [("s1", "01000", "x", "SP")],
    "order_reviews": [review("r1", "o1", 5, "2021-01-11 00:00:00", "2021-01-11 12:00:00"),
                      review("r1", "o3", 1, "2021-02-05 00:00:00", "2021-02-07 00:00:00"),
                      review("r2", "o2", 2, "2021-01-13 00:00:00", "2021-01-14 00:00:00")],
    "zip_points": [("01000", -23.0, -46.0, "sao paulo", "SP"), ("01000", -23.0, -46.0, "sao paulo", "SP"),
                   ("01000", -24.0, -47.0, "Sao Paulo", "SP"), ("01000", 40.0, 10.0, "far", "XX"),
                   ("02000", 40.0, 10.0, "far", "XX")],
}
JAN, FEB = "2021-01-01", "2021-02-01"

# Each analysis with the rows that it must return, as text.
EXPECTED = {
    "weekly_active_customers": (lambda m: a.build_weekly_active_customers(m.orders), """
        2021-01-04 2 2
        2021-02-01 1 2"""),
    "monthly_active_customers": (lambda m: a.build_monthly_active_customers(m.orders, m.customers), f"""
        {JAN} 2 2 2
        {FEB} 1 1 2"""),
    "avg_order_value_by_month": (lambda m: a.build_avg_order_value_by_month(m.orders, m.payments), f"""
        {JAN} 2 50.00 25.00
        {FEB} 1 1.00 1.00
        None 1 7.00 7.00"""),
    "payment_type_mix": (lambda m: a.build_payment_type_mix(m.orders, m.payments), f"""
        {JAN} credit_card 2 1 20.00 40.00
        {JAN} voucher 2 1 10.00 20.00
        {JAN} boleto 1 1 20.00 40.00
        {FEB} boleto 1 1 1.00 100.00
        None boleto 1 1 7.00 100.00"""),
    "revenue_by_buyer_state": (lambda m: a.build_revenue_by_buyer_state(m.orders, m.payments, m.customers), """
        SP 1 1 30.00
        RJ 2 1 27.00
        None 1 0 1.00"""),
    "person_cohorts": (lambda m: a.build_person_cohorts(m.orders, m.customers), f"""
        {JAN} {JAN} 2 0
        {JAN} {FEB} 1 1"""),
    "repeat_purchase_rate": (lambda m: a.build_repeat_purchase_rate(m.orders, m.customers), f"""
        {JAN} 2 1 50.00"""),
    "customer_first_order": (lambda m: a.build_customer_first_order(m.orders), f"""
        c1 2021-01-04 10:00:00 {JAN} 1
        c2 2021-01-10 23:00:00 {JAN} 1
        c3 2021-02-01 08:00:00 {FEB} 1"""),
    "customer_lifetime_value": (lambda m: a.build_customer_lifetime_value(m.orders, m.payments, m.customers), """
        p1 2 2021-01-04 10:00:00 2021-02-01 08:00:00 30.00
        p2 1 2021-01-10 23:00:00 2021-01-10 23:00:00 20.00"""),
    "delivery_performance_by_month": (lambda m: a.build_delivery_performance_by_month(m.orders), f"""
        {JAN} 3 4.67 2 66.67"""),
    "seller_revenue_ranking": (lambda m: a.build_seller_revenue_ranking(m.items, m.src["sellers"]), """
        s1 SP 2 2 16.00 2.00 1
        s2 None 2 2 7.00 3.00 2
        s3 None 1 1 7.00 0.00 3"""),
    "seller_shipping_sla": (lambda m: a.build_seller_shipping_sla(m.items, m.orders), """
        s1 2 2 100.00
        s2 3 1 33.33"""),
    "review_score_by_category": (lambda m: a.build_review_score_by_category(m.reviews, m.items, m.products), """
        toys 3 2.67 2
        unknown 1 5.00 0"""),
    "category_monthly_revenue": (lambda m: a.build_category_monthly_revenue(m.items, m.products, m.orders), f"""
        {JAN} toys 2 24.00
        {JAN} unknown 1 6.00
        {FEB} toys 1 7.00"""),
    "order_totals": (lambda m: a.build_order_totals(m.items), """
        o1 15.00 2
        o2 8.00 1
        o3 12.00 2"""),
    "seller_monthly_scorecard": (lambda m: a.build_seller_monthly_scorecard(m.items, m.orders), f"""
        s1 {JAN} 3 2 24.00 2 66.67
        s2 {JAN} 2 1 6.00 0 0.00
        s2 {FEB} 1 1 4.00 1 100.00
        s3 {FEB} 1 1 7.00 0 0.00"""),
    "freight_share_by_state": (lambda m: a.build_freight_share_by_state(m.items, m.orders, m.customers), """
        SP 2 33.00 9.00 21.43
        RJ 1 8.00 0.00 0.00"""),
    "review_response_by_month": (lambda m: a.build_review_response_by_month(m.reviews), f"""
        {JAN} 2 18.00 2 100.00
        {FEB} 1 48.00 0 0.00"""),
    "funnel_by_month": (lambda m: a.build_funnel_by_month(m.orders), f"""
        {JAN} 1 created 2 66.67
        {JAN} 2 approved 2 66.67
        {JAN} 3 shipped 3 100.00
        {JAN} 4 delivered 3 100.00
        {FEB} 1 created 2 100.00
        {FEB} 2 approved 0 0.00
        {FEB} 3 shipped 1 50.00
        {FEB} 4 delivered 0 0.00"""),
    "zip_centroids": (lambda m: a.build_zip_centroids(m.src["zip_points"]), """
        01000 2 -23.5 -46.5 Sao Paulo SP"""),
}


@pytest.fixture(scope="module")
def models(spark):
    return StagingModels({name: table(spark, name, ROWS.get(name, [])) for name in RAW_TABLES})


@pytest.mark.parametrize("name", EXPECTED)
def test_analysis_of_hand_written_rows(models, name):
    build, expected = EXPECTED[name]
    found = [" ".join(map(str, row)) for row in build(models).collect()]
    assert sorted(found) == sorted(text.strip() for text in expected.strip().splitlines())
