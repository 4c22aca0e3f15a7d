"""Upkeep of a stored warehouse on small hand-written tables: creation, merging, erasure, restated revenue."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from helpers import instant, landed_order, landed_payment, message, order, table

from marketlens.plans.erasure import erase_inactive_persons
from marketlens.plans.maintenance import MODELS, bootstrap_report, maintain
from marketlens.plans.marts import build_mart_revenue, store_mart
from marketlens.plans.staging import StagingModels
from marketlens.plans.warehouse import refresh, refresh_stored
from marketlens.sources.schemas import MESSAGES
from marketlens.sources.tables import RAW_NAMES, RawLayer, Warehouse
from marketlens.streaming.history import extend_status_history
from marketlens.streaming.landing import LandingStore
from marketlens.streaming.restate import land_and_restate

# Made-up buyers and reviews; nobody real.
BUYERS = [("c1", "Ann", "01001", "são paulo", "SP"), ("c2", "Bob", "01002", "Rio", "RJ"), ("c3", "Cid", "01003", "Rio", "RJ")]
ORDERS = [order("o1", "c1", purchase="2021-01-05 10:00:00"), order("o2", "c2", purchase="2023-06-05 10:00:00"),
          order("o2", "c2", purchase="2023-06-05 10:00:00"), order("o4", "c1", status="canceled", purchase="2023-01-01 00:00:00")]
REVIEWS = [("r1", "o1", 5, "Secret title", None, None, None), ("r2", "o2", 1, "bad", "kept words", None, None),
           ("r3", "o4", 2, None, "Secret message", None, None), ("r4", "o1", 3, None, None, None, None)]
PAYMENTS = [("o1", 1, "voucher", 1, Decimal("10.00")), ("o2", 1, "boleto", 1, Decimal("5.50"))]


@pytest.fixture()
def wh(spark, scratch):
    wh = Warehouse(spark, scratch, namespace=None, durable=True)
    for name, rows in {"buyers": BUYERS, "order_history": ORDERS, "order_reviews": REVIEWS,
                       "payment_history": PAYMENTS}.items():
        wh.append("raw", RAW_NAMES[name], table(spark, name, rows))
    return wh


def contents(wh):
    return {(layer, name): sorted(map(repr, wh.table(layer, name).collect()))
            for layer in ("raw", "staging", "marts") for name in wh.names(layer)}


def test_missing_tables_are_made_and_loaded_ones_stay(wh):
    report = {r.table_name: (r.created, r.rows) for r in bootstrap_report(wh).collect()}
    assert len(report) == 11 and report["orders"] == (False, 4) and report["customers"] == (False, 3)
    assert report["orders_stream"] == report["sellers"] == (True, 0)
    again = bootstrap_report(Warehouse.stored(wh.spark, wh.root, namespace=None)).collect()
    assert not any(r.created for r in again)
    assert refresh(wh, RawLayer(wh)).count() == 31
    assert {r.orders for r in wh.table("marts", "mart_revenue").collect()} == {1}


def test_maintenance_keeps_rows_and_frees_storage(wh):
    bootstrap_report(wh)
    for i in range(4):
        wh.append("raw", "orders_stream", table(wh.spark, "order_landing", [landed_order(f"s{i}", offset=i)]))
    for _ in range(2):
        refresh(wh, RawLayer(wh)).count()
    before = contents(wh)
    report = {r.table_name: r for r in maintain(wh).collect()}
    assert contents(wh) == before == contents(Warehouse.stored(wh.spark, wh.root, namespace=None))
    assert all(r.versions == 1 and r.files_after <= r.files_before for r in report.values())
    assert all(report[name].files_after < report[name].files_before for names in MODELS.values() for name in names)
    assert (report["orders_stream"].rows, report["orders_stream"].files_after) == (4, 1)
    assert all(r.files_before == r.files_after for r in maintain(wh).collect())


def test_erased_persons_are_in_no_file_and_marts_stay(wh):
    bootstrap_report(wh)
    for _ in range(2):
        refresh(wh, RawLayer(wh)).count()
    marts = {k: v for k, v in contents(wh).items() if k[0] == "marts"}
    report = {tuple(r) for r in erase_inactive_persons(wh).collect()}
    assert report == {("customers", 3, 2, 0), ("order_reviews", 4, 4, 2), ("stg_customers", 3, 2, 0),
                      ("stg_order_reviews", 4, 4, 2)}
    refresh(wh, RawLayer(wh)).count()
    assert {k: v for k, v in contents(wh).items() if k[0] == "marts"} == marts
    for layer, name in [("raw", "customers"), ("raw", "order_reviews"), ("staging", "stg_customers"),
                        ("staging", "stg_order_reviews")]:
        files = wh.spark.read.option("recursiveFileLookup", True).parquet(f"{wh.root}/{layer}/{name}")
        assert not any("Ann" in str(r) or "Secret" in str(r) for r in files.collect())
    assert all(r.rows_before == r.rows_after and not r.blanked for r in erase_inactive_persons(wh).collect())


def order_message(order_id, status, offset, purchase, at="2024-03-02 10:00:00"):
    value = json.dumps({"order_id": order_id, "customer_id": "c3", "order_status": status,
                        "order_purchase_timestamp": purchase})
    return message("shop.orders", value, 0, offset, at)


def test_only_months_that_messages_change_are_restated(wh, scratch):
    spark, source = wh.spark, f"{scratch}/source"
    bootstrap_report(wh)
    wh.append("raw", "orders_stream", table(spark, "order_landing", [
        landed_order("s1", purchase="2024-01-10T00:00:00", offset=1), landed_order("s2", purchase="soon", offset=2)]))
    wh.append("raw", "payments_stream", table(spark, "payment_landing", [
        landed_payment("s1", 3.0, offset=1), landed_payment("s2", 4.0, offset=2), landed_payment("new", 8.0, offset=3)]))
    tables = {name: RawLayer(wh)[name] for name in ("order_history", "order_landing", "payment_history", "payment_landing")}
    models = StagingModels(tables)
    store_mart(wh, "mart_revenue", build_mart_revenue(models.orders, models.payments))
    spark.createDataFrame([
        order_message("s1", "canceled", 11, "2024-01-10T00:00:00"),      # January loses its only order
        order_message("s2", "created", 12, "2023-06-30T23:00:00-02:00"),  # moves from an unknown time to July
        order_message("new", "created", 13, "2023-06-01T00:00:00"),       # its payment was there before
    ], MESSAGES).write.parquet(f"{source}/order_messages.parquet")
    store = LandingStore(f"{scratch}/store")

    def restated():
        return {tuple(r) for r in land_and_restate(wh, tables, source, store).collect()}

    june, july = dt.date(2023, 6, 1), dt.date(2023, 7, 1)
    assert restated() == {
        (dt.date(2024, 1, 1), 1, None, Decimal("3.00"), None), (None, 1, None, Decimal("4.00"), None),
        (july, None, 1, None, Decimal("4.00")), (june, 1, 2, Decimal("11.00"), Decimal("19.00"))}
    assert {r.month for r in wh.table("marts", "mart_revenue").collect()} == {dt.date(2021, 1, 1), june, july}
    assert restated() == set()


def test_status_history_does_not_depend_on_runs(spark, scratch):
    rows = [landed_order("a", "created", offset=1, at="2024-03-01 10:00:00"),
            landed_order("a", "created", offset=2, at="2024-03-01 11:00:00"),
            landed_order("a", "approved", offset=3, at="2024-03-01 10:30:00"),  # arrived late, between two others
            landed_order("a", None, offset=4, at="2024-03-01 12:00:00"),
            landed_order("a", None, offset=5, at="2024-03-01 12:00:00"),
            landed_order("b", "created", offset=6, at="2024-03-01 10:00:00"),
            landed_order(None, "created", offset=7, at="2024-03-01 10:00:00")]
    t = [instant(f"2024-03-01 {x}:00") for x in ("10:00", "10:30", "11:00", "12:00")]
    expected = [("a", 1, "created", t[0], t[1]), ("a", 2, "approved", t[1], t[2]), ("a", 3, "created", t[2], t[3]),
                ("a", 4, None, t[3], None), ("b", 1, "created", t[0], None)]
    expected = [(*r[:3], *(x and x.replace(tzinfo=None) for x in r[3:])) for r in expected]
    for i, runs in enumerate([[rows], [rows[:2], rows[2:], rows], [rows[5:], rows[:2], rows[3:], rows[2:3]]]):
        wh = Warehouse(spark, f"{scratch}/{i}", namespace=None)
        for run in runs:
            found = extend_status_history(wh, table(spark, "order_landing", run))
        assert sorted((r.order_id, r.version, r.order_status, r.valid_from, r.valid_to) for r in found.collect()) == expected


def test_a_refresh_uses_one_state_of_the_stream_tables(wh):
    bootstrap_report(wh)
    wh.append("raw", "orders_stream", table(wh.spark, "order_landing", [landed_order("s1", offset=1)]))
    seen = RawLayer(wh)
    wh.append("raw", "orders_stream", table(wh.spark, "order_landing", [landed_order("s2", offset=2)]))
    assert seen["order_landing"].count() == 1 and RawLayer(wh)["order_landing"].count() == 2
    found = refresh_stored(wh)
    assert (found["order_rows"], found["orders"], found["revenue"]) == (2, 4, Decimal("21.00"))
