"""Streaming landings and live views on hand-built message arrivals."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import shutil
import tempfile
from decimal import Decimal

from helpers import message

from marketlens.sources.schemas import MESSAGES
from marketlens.sources.topics import file_message_stream
from marketlens.streaming.landing import (
    LandingSink,
    LandingStore,
    batch_log,
    landed_table,
    rejects_table,
    run_landings,
)
from marketlens.streaming.live import (
    read_order_state,
    read_revenue_by_day,
    read_status_counts,
    start_order_state,
    start_revenue_by_day,
    start_status_counts,
)

NOW = {"availableNow": True}


class Arrivals:
    """A folder that receives message files one arrival at a time."""

    def __init__(self, spark):
        self.spark = spark
        self.root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        self.folder = os.path.join(self.root, "arrivals")
        os.makedirs(self.folder)
        self.n = 0

    def add(self, rows):
        self.n += 1
        staging = os.path.join(self.root, f"staging-{self.n}")
        self.spark.createDataFrame(rows, MESSAGES).coalesce(1).write.parquet(staging)
        for i, part in enumerate(glob.glob(f"{staging}/*.parquet")):
            shutil.copy(part, os.path.join(self.folder, f"arrival-{self.n}-{i}.parquet"))

    def stream(self):
        return file_message_stream(self.spark, self.folder)


def order_msg(order_id, status, offset, at, purchase="2024-03-01T10:00:00", partition=0):
    value = json.dumps({"event_type": "order", "order_id": order_id, "customer_id": "c1",
                        "order_status": status, "order_purchase_timestamp": purchase,
                        "order_approved_at": None, "order_delivered_carrier_date": None,
                        "order_delivered_customer_date": None,
                        "order_estimated_delivery_date": None})
    return message("shop.orders", value, partition, offset, at)


def payment_msg(order_id, value, offset, at, payment_type="credit_card"):
    body = json.dumps({"event_type": "payment", "order_id": order_id,
                       "payment_type": payment_type, "payment_value": value})
    return message("shop.payments", body, 0, offset, at)


def test_bad_messages_are_quarantined_and_the_stream_continues(spark):
    arrivals = Arrivals(spark)
    # Made-up broken messages for the test.
    arrivals.add([message("shop.orders", "{bad", 0, 1),
                  message("shop.orders", '{"order_status": "created"}', 0, 2),
                  order_msg("o1", "created", 3, "2024-03-01 10:00:00"),
                  order_msg("o1", "created", 3, "2024-03-01 10:00:00")])
    store = LandingStore(os.path.join(arrivals.root, "store"))
    run_landings(spark, {"shop.orders": arrivals.stream()}, store, NOW)
    arrivals.add([order_msg("o2", "created", 4, "2024-03-01 11:00:00")])
    run_landings(spark, {"shop.orders": arrivals.stream()}, store, NOW)
    assert sorted(r.order_id for r in landed_table(spark, store, "shop.orders").collect()) == [
        "o1", "o2"]
    assert sorted(r.value for r in rejects_table(spark, store, ["shop.orders"]).collect()) == [
        '{"order_status": "created"}', "{bad"]
    log = sorted((r.batch_id, r.landed, r.rejected)
                 for r in batch_log(spark, store, ["shop.orders"]).collect())
    assert log == [(0, 1, 2), (1, 1, 0)]


def test_restart_re_runs_an_uncommitted_batch_without_duplicates(spark):
    arrivals = Arrivals(spark)
    arrivals.add([order_msg(f"a{i}", "created", i, "2024-03-01 10:00:00") for i in range(5)])
    store = LandingStore(os.path.join(arrivals.root, "store"))
    run_landings(spark, {"shop.orders": arrivals.stream()}, store, NOW)
    commits = glob.glob(os.path.join(store.checkpoint("shop_orders"), "commits", "0"))
    for path in commits + glob.glob(os.path.join(store.checkpoint("shop_orders"), "commits",
                                                 ".0.crc")):
        os.remove(path)
    arrivals.add([order_msg(f"b{i}", "created", 10 + i, "2024-03-02 10:00:00")
                  for i in range(3)])
    run_landings(spark, {"shop.orders": arrivals.stream()}, store, NOW)
    landed = [r.order_id for r in landed_table(spark, store, "shop.orders").collect()]
    assert sorted(landed) == sorted([f"a{i}" for i in range(5)] + [f"b{i}" for i in range(3)])


def test_empty_micro_batch_writes_nothing(spark):
    store = LandingStore(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    LandingSink("shop.orders", store)(spark.createDataFrame([], MESSAGES), 0)
    assert landed_table(spark, store, "shop.orders").count() == 0
    assert batch_log(spark, store, ["shop.orders"]).count() == 0


def run_live(spark, arrivals, store, start):
    query = start(arrivals.stream(), store, NOW)
    query.awaitTermination()
    assert query.exception() is None


def test_live_revenue_waits_for_the_order_and_follows_corrections(spark):
    arrivals = Arrivals(spark)
    store = LandingStore(os.path.join(arrivals.root, "store"))
    arrivals.add([payment_msg("o1", 10.0, 1, "2024-03-01 10:00:00")])
    run_live(spark, arrivals, store, start_revenue_by_day)
    assert read_revenue_by_day(spark, store).count() == 0
    arrivals.add([order_msg("o1", "created", 1, "2024-03-01 10:00:01",
                            purchase="2024-02-29T23:30:00-01:00")])
    run_live(spark, arrivals, store, start_revenue_by_day)
    assert [tuple(r) for r in read_revenue_by_day(spark, store).collect()] == [
        (dt.date(2024, 3, 1), 1, Decimal("10.00"))]
    arrivals.add([payment_msg("o1", 25.5, 2, "2024-03-01 12:00:00")])
    run_live(spark, arrivals, store, start_revenue_by_day)
    assert [r.revenue for r in read_revenue_by_day(spark, store).collect()] == [Decimal("25.50")]
    arrivals.add([order_msg("o1", "canceled", 2, "2024-03-02 09:00:00")])
    run_live(spark, arrivals, store, start_revenue_by_day)
    assert read_revenue_by_day(spark, store).count() == 0


def test_status_counts_and_state_ignore_an_earlier_message_arriving_late(spark):
    arrivals = Arrivals(spark)
    store = LandingStore(os.path.join(arrivals.root, "store"))
    arrivals.add([order_msg("o1", "created", 1, "2024-03-01 10:00:00"),
                  order_msg("o2", "created", 2, "2024-03-01 10:00:00")])
    arrivals.add([order_msg("o1", "delivered", 3, "2024-03-03 10:00:00")])
    for start in (start_status_counts, start_order_state):
        run_live(spark, arrivals, store, start)
    arrivals.add([order_msg("o1", "shipped", 4, "2024-03-02 10:00:00")])
    for start in (start_status_counts, start_order_state):
        run_live(spark, arrivals, store, start)
    counts = {r.order_status: r.orders for r in read_status_counts(spark, store).collect()}
    assert counts == {"created": 1, "delivered": 1}
    state = {r.order_id: r.order_status for r in read_order_state(spark, store).collect()}
    assert state == {"o1": "delivered", "o2": "created"}


def test_the_job_ends_when_any_topic_query_stops(spark):
    import threading
    import time

    arrivals = Arrivals(spark)
    arrivals.add([order_msg("o1", "created", 1, "2024-03-01 10:00:00"),
                  payment_msg("o1", 12.5, 2, "2024-03-01 10:00:01")])
    store = LandingStore(os.path.join(arrivals.root, "store"))
    streams = {"shop.orders": arrivals.stream(), "shop.payments": arrivals.stream()}

    def ours():
        return [q for q in spark.streams.active
                if q.lastProgress and arrivals.folder in str(q.lastProgress["sources"])]

    def stop_one_when_both_landed():
        deadline = time.time() + 120
        while time.time() < deadline:
            if len(ours()) == 2 and batch_log(
                    spark, store, ["shop.orders", "shop.payments"]).count() >= 2:
                break
            time.sleep(1)
        (ours() or spark.streams.active)[0].stop()

    stopper = threading.Thread(target=stop_one_when_both_landed)
    stopper.start()
    run_landings(spark, streams, store, {"processingTime": "1 second"})
    stopper.join()
    assert not spark.streams.active
    assert landed_table(spark, store, "shop.orders").count() == 1
    assert landed_table(spark, store, "shop.payments").count() == 1


def test_a_message_repeated_in_a_later_batch_lands_once(spark):
    arrivals = Arrivals(spark)
    # Made-up messages: two good ones and a broken one, stored twice.
    rows = [order_msg("o1", "created", 1, "2024-03-01 10:00:00"),
            order_msg("o2", "created", 2, "2024-03-01 10:00:00"), message("shop.orders", "{bad", 0, 3)]
    arrivals.add(rows)
    arrivals.add(rows)
    found = []
    for files in (1, None):
        store = LandingStore(os.path.join(arrivals.root, f"store-{files}"))
        stream = file_message_stream(spark, arrivals.folder, max_files_per_trigger=files)
        run_landings(spark, {"shop.orders": stream}, store, NOW)
        found.append((sorted(r.order_id for r in landed_table(spark, store, "shop.orders").collect()),
                      rejects_table(spark, store, ["shop.orders"]).count()))
    assert found == [(["o1", "o2"], 1)] * 2


def test_later_refreshes_keep_late_orders_in_monthly_revenue(spark, small_dir, scratch):
    from marketlens.plans.warehouse import refresh_warehouse
    from marketlens.sources.tables import ROOT_SETTING, RawLayer, Warehouse
    from marketlens.streaming.late import late_event_refresh

    spark.conf.set(ROOT_SETTING, f"{scratch}/warehouse")
    try:
        late = {tuple(r) for r in late_event_refresh(spark, small_dir).collect()}
        refresh_warehouse(spark, small_dir)
        wh = Warehouse.for_session(spark)
        assert {tuple(r) for r in wh.table("marts", "mart_revenue").collect()} == late
        assert RawLayer(wh)["order_landing"].count() > 0  # landed in the tables that models read
    finally:
        spark.conf.unset(ROOT_SETTING)
