"""Each job equals its reference SQL (run in DuckDB) on the sf0.01 tables and odd rows."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows

from marketlens.plans import (
    analytics,
    customers,
    marts,
    quality,
    reports,
    staging,
    warehouse,
)
from marketlens.sources import topics
from marketlens.streaming import health, landing, late, live

JOBS = {
    "compact_order_landing": staging.compact_order_landing,
    "compact_item_landing": staging.compact_item_landing,
    "compact_payment_landing": staging.compact_payment_landing,
    "stg_orders": staging.stg_orders,
    "stg_order_items": staging.stg_order_items,
    "stg_payments": staging.stg_payments,
    "stg_customers": staging.stg_customers,
    "stg_products": staging.stg_products,
    "stg_order_reviews": staging.stg_order_reviews,
    "mart_revenue": marts.mart_revenue,
    "mart_dau": marts.mart_dau,
    "mart_cohorts": marts.mart_cohorts,
    "mart_funnel": marts.mart_funnel,
    "mart_top_products": marts.mart_top_products,
    "weekly_active_customers": analytics.weekly_active_customers,
    "monthly_active_customers": analytics.monthly_active_customers,
    "avg_order_value_by_month": analytics.avg_order_value_by_month,
    "person_cohorts": analytics.person_cohorts,
    "delivery_performance_by_month": analytics.delivery_performance_by_month,
    "seller_revenue_ranking": analytics.seller_revenue_ranking,
    "review_score_by_category": analytics.review_score_by_category,
    "payment_type_mix": analytics.payment_type_mix,
    "revenue_by_buyer_state": analytics.revenue_by_buyer_state,
    "zip_centroids": analytics.zip_centroids,
    "funnel_by_month": analytics.funnel_by_month,
    "customer_first_order": analytics.customer_first_order,
    "order_totals": analytics.order_totals,
    "seller_shipping_sla": analytics.seller_shipping_sla,
    "customer_lifetime_value": analytics.customer_lifetime_value,
    "repeat_purchase_rate": analytics.repeat_purchase_rate,
    "category_monthly_revenue": analytics.category_monthly_revenue,
    "seller_monthly_scorecard": analytics.seller_monthly_scorecard,
    "freight_share_by_state": analytics.freight_share_by_state,
    "review_response_by_month": analytics.review_response_by_month,
    "funnel_report": reports.funnel_report,
    "retention_report": reports.retention_report,
    "category_report": reports.category_report,
    "build_staging_layer": warehouse.build_staging_layer,
    "build_mart_layer": warehouse.build_mart_layer,
    "refresh_warehouse": warehouse.refresh_warehouse,
    "partitioned_order_store": warehouse.partitioned_order_store,
    "landing_counts": warehouse.landing_counts,
    "reload_raw_table": warehouse.reload_raw_table,
    "dq_unique_violations": quality.dq_unique_violations,
    "dq_null_violations": quality.dq_null_violations,
    "dq_status_values": quality.dq_status_values,
    "dq_delivery_days_missing": quality.dq_delivery_days_missing,
    "dq_orphan_references": quality.dq_orphan_references,
    "order_payment_reconciliation": quality.order_payment_reconciliation,
    "dq_repeated_raw_rows": quality.dq_repeated_raw_rows,
    "dq_milestone_order": quality.dq_milestone_order,
    "dq_unparsable_times": quality.dq_unparsable_times,
    "dq_review_times": quality.dq_review_times,
    "land_order_events": landing.land_order_events,
    "land_item_events": landing.land_item_events,
    "land_payment_events": landing.land_payment_events,
    "stream_ingest_all_topics": landing.stream_ingest_all_topics,
    "reject_malformed_messages": landing.reject_malformed_messages,
    "order_state_upsert": live.order_state_upsert,
    "live_order_status_counts": live.live_order_status_counts,
    "live_revenue_by_day": live.live_revenue_by_day,
    "late_arrival_report": late.late_arrival_report,
    "late_event_refresh": late.late_event_refresh,
    "order_status_transitions": analytics.order_status_transitions,
    "topic_health_by_day": health.topic_health_by_day,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, sf_dir, name):
    assert_same_rows(JOBS[name](spark, sf_dir), sf_dir, name)


@pytest.mark.parametrize("name", ["stg_orders", "stg_order_items", "stg_payments",
                                  "mart_revenue", "mart_cohorts", "mart_top_products",
                                  "refresh_warehouse", "live_revenue_by_day"])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(JOBS[name](spark, odd_dir), odd_dir, name)


def test_late_refresh_equals_revenue_over_all_landed_rows(spark, sf_dir):
    """Landing the messages and rebuilding equals the mart over landing plus decoded messages."""
    from marketlens.sources.tables import SourceTables
    from marketlens.streaming.decode import land_batch

    src = SourceTables(spark, sf_dir)
    refreshed = late.late_event_refresh(spark, sf_dir)
    orders, _ = land_batch(src["order_messages"], "shop.orders")
    payments, _ = land_batch(src["order_messages"], "shop.payments")
    expected = late.revenue_after_arrivals(src["order_history"], src["order_landing"],
                                           src["payment_history"], src["payment_landing"],
                                           orders, payments)
    assert refreshed.exceptAll(expected).isEmpty() and expected.exceptAll(refreshed).isEmpty()
    before = marts.mart_revenue(spark, sf_dir)
    assert before.count() <= refreshed.count()


def test_published_events_decode_back_to_the_source(spark, sf_dir):
    from pyspark.sql import functions as F

    from marketlens.sources.schemas import ITEM_EVENT, PAYMENT_EVENT
    from marketlens.sources.tables import SourceTables

    src = SourceTables(spark, sf_dir)
    published = topics.publish_history_events(spark, sf_dir)
    counts = {r.topic: r["count"] for r in published.groupBy("topic").count().collect()}
    assert counts == {"shop.orders": src["order_history"].count(),
                      "shop.order_items": src["order_lines"].count(),
                      "shop.payments": src["payment_history"].count()}
    items = (published.where("topic = 'shop.order_items'")
             .select(F.from_json("value", ITEM_EVENT).alias("e")).select("e.*"))
    expected = src["order_lines"].select(
        "order_id", "order_item_id", "product_id", "seller_id",
        F.date_format("shipping_limit_date", "yyyy-MM-dd HH:mm:ss").alias("shipping_limit_date"),
        F.col("price").cast("double"), F.col("freight_value").cast("double"))
    assert items.exceptAll(expected).isEmpty() and expected.exceptAll(items).isEmpty()
    pays = (published.where("topic = 'shop.payments'")
            .select(F.from_json("value", PAYMENT_EVENT).alias("e")).select("e.*"))
    expected = src["payment_history"].select("order_id", "payment_type",
                                             F.col("payment_value").cast("double"))
    assert pays.exceptAll(expected).isEmpty() and expected.exceptAll(pays).isEmpty()
