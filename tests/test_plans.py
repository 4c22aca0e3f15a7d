"""Physical plans: filters and column pruning reach the scans; batch plans stay in the JVM."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from marketlens.plans import analytics, marts
from marketlens.plans.staging import StagingModels
from marketlens.sources.tables import SourceTables


def plan_text(df) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_mart_plans_push_filters_and_prune_columns(spark, sf_dir):
    m = StagingModels(SourceTables(spark, sf_dir))
    text = plan_text(marts.build_mart_revenue(m.orders, m.payments))
    assert "PushedFilters: [IsNotNull(order_purchase_timestamp), " \
           "Not(In(order_status, [canceled,unavailable]))" in text
    assert "GreaterThan(payment_value,0.00)" in text
    # The history scan reads only the four columns the mart needs.
    assert ("ReadSchema: struct<order_id:string,customer_id:string,order_status:string,"
            "order_purchase_timestamp:timestamp_ntz>") in text


def test_batch_plans_have_no_python_evaluation(spark, sf_dir):
    m = StagingModels(SourceTables(spark, sf_dir))
    plans = [marts.build_mart_revenue(m.orders, m.payments), marts.build_mart_cohorts(m.orders),
             marts.build_mart_top_products(m.items, m.products),
             analytics.build_customer_lifetime_value(m.orders, m.payments, m.customers),
             analytics.build_zip_centroids(m.src["zip_points"])]
    for df in plans:
        text = plan_text(df)
        assert "PythonEval" not in text and "PythonUDF" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def _builders(m):
    from marketlens.plans import analytics as a
    from marketlens.plans import quality as q

    return {
        "mart_revenue": lambda: marts.build_mart_revenue(m.orders, m.payments),
        "mart_dau": lambda: marts.build_mart_dau(m.orders),
        "mart_cohorts": lambda: marts.build_mart_cohorts(m.orders),
        "mart_funnel": lambda: marts.build_mart_funnel(m.orders),
        "weekly": lambda: a.build_weekly_active_customers(m.orders),
        "monthly": lambda: a.build_monthly_active_customers(m.orders, m.customers),
        "aov": lambda: a.build_avg_order_value_by_month(m.orders, m.payments),
        "mix": lambda: a.build_payment_type_mix(m.orders, m.payments),
        "states": lambda: a.build_revenue_by_buyer_state(m.orders, m.payments, m.customers),
        "person_cohorts": lambda: a.build_person_cohorts(m.orders, m.customers),
        "repeat": lambda: a.build_repeat_purchase_rate(m.orders, m.customers),
        "first": lambda: a.build_customer_first_order(m.orders),
        "clv": lambda: a.build_customer_lifetime_value(m.orders, m.payments, m.customers),
        "delivery": lambda: a.build_delivery_performance_by_month(m.orders),
        "sla": lambda: a.build_seller_shipping_sla(m.items, m.orders),
        "scorecard": lambda: a.build_seller_monthly_scorecard(m.items, m.orders),
        "freight": lambda: a.build_freight_share_by_state(m.items, m.orders, m.customers),
        "reviews": lambda: a.build_review_score_by_category(m.reviews, m.items, m.products),
        "category_months": lambda: a.build_category_monthly_revenue(m.items, m.products,
                                                                    m.orders),
        "zip": lambda: a.build_zip_centroids(m.src["zip_points"]),
        "funnel_months": lambda: a.build_funnel_by_month(m.orders),
        "totals": lambda: a.build_order_totals(m.items),
        "transitions": lambda: a.build_order_status_transitions(m.orders),
        "response": lambda: a.build_review_response_by_month(m.reviews),
        "reconciliation": lambda: q.build_payment_reconciliation(m.items, m.payments),
        "milestones": lambda: q.build_milestone_order(m.orders),
        "statuses": lambda: q.build_status_values(m.orders),
    }


def test_no_batch_plan_pairs_all_rows_or_runs_python(spark, sf_dir):
    m = StagingModels(SourceTables(spark, sf_dir))
    for name, build in _builders(m).items():
        text = plan_text(build())
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonEval", "PythonUDF"):
            assert bad not in text, (name, bad)


def test_marts_shuffle_no_row_twice_for_two_counts(spark, sf_dir):
    m = StagingModels(SourceTables(spark, sf_dir))
    for mart in (marts.build_mart_revenue(m.orders, m.payments), marts.build_mart_dau(m.orders)):
        assert "Expand" not in plan_text(mart)


def test_an_order_with_two_customers_counts_once(spark):
    orders = spark.createDataFrame(
        [("o1", "c1", None), ("o1", "c2", None), ("o2", "c1", None)],
        "order_id string, customer_id string, ordered_at timestamp_ntz").repartition("order_id").persist()
    try:
        assert orders.count() == 3
        payments = spark.sql("SELECT * FROM VALUES ('o1', 2.00BD), ('o2', 3.00BD) AS t(order_id, payment_value)")
        mart = marts.build_mart_revenue(orders, payments).collect()
    finally:
        orders.unpersist()
    # The order with two customers counts once as an order, and each of its rows is paid.
    assert [(r.month, r.orders, str(r.revenue), str(r.arpu)) for r in mart] == [(None, 2, "7.00", "3.50")]


def test_first_month_and_months_come_from_one_shuffle(spark, sf_dir):
    m = StagingModels(SourceTables(spark, sf_dir))
    text = plan_text(marts.customer_months(m.orders))
    assert "Window" not in text and text.count("hashpartitioning(customer_id") == 1
