"""Totals of live views over many batches. All messages are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest

from marketlens.streaming import live, totals
from marketlens.streaming.totals import TotalsSink, read_totals


def batches(seed: int, count: int) -> list[list[tuple]]:
    """Messages of few orders in random arrival order: retries, late ones and NULL statuses among them."""
    rng = random.Random(seed)
    made = []
    for offset in range(count * 8):
        status = rng.choice(["created", "shipped", "delivered", None])
        at = dt.datetime(2024, 3, 1) + dt.timedelta(hours=rng.randrange(50))
        made.append((f"o{rng.randrange(12)}", (at, rng.randrange(2), offset, status)))
    made += rng.sample(made, count)
    rng.shuffle(made)
    return [made[i::count] for i in range(count)]


def expected(seen: list[tuple]) -> Counter:
    latest: dict[str, tuple] = {}
    for order, message in seen:
        if order not in latest or message[:3] > latest[order][:3]:
            latest[order] = message
    return Counter(message[3] for message in latest.values())


def status_sink(folder: str) -> TotalsSink:
    return TotalsSink(folder, live.STATUS_MESSAGES, live.STATUS_TOTALS, live._status_share)


def counts(spark, folder: str) -> dict:
    return {r.order_status: r.orders for r in read_totals(spark, folder, live.STATUS_TOTALS).collect() if r.orders}


def test_totals_follow_the_latest_messages_over_merges_restarts_and_repeated_batches(
        spark, scratch, monkeypatch):
    monkeypatch.setattr(totals, "BATCHES_PER_MERGE", 3)
    assert counts(spark, scratch) == {}
    sink, seen = status_sink(scratch), []
    for batch_id, rows in enumerate(batches(7, 8)):
        if batch_id == 4:
            rows = []
        batch = spark.createDataFrame(rows, live.STATUS_MESSAGES)
        sink(batch, batch_id)
        if batch_id in (2, 3, 5):  # the application ended before it noted the batch as done
            sink = status_sink(scratch)
            sink(batch, batch_id)
        seen += rows
        assert counts(spark, scratch) == expected(seen)
    assert sorted(os.listdir(f"{scratch}/changes"))[-2:] == ["batch_id=6", "batch_id=7"]


def test_what_a_run_wrote_is_removed_once_merged(spark, scratch, monkeypatch):
    monkeypatch.setattr(totals, "BATCHES_PER_MERGE", 2)
    sink = status_sink(scratch)
    for batch_id, rows in enumerate(batches(8, 5)):
        sink(spark.createDataFrame(rows, live.STATUS_MESSAGES), batch_id)
    left = {what: sorted(os.listdir(f"{scratch}/{what}")) for what in ("changes", "state", "totals")}
    assert left == {"changes": ["batch_id=4"], "state": ["batch_id=3"],
                    "totals": ["batch_id=2", "batch_id=3", "batch_id=4"]}


@pytest.mark.parametrize("splits", [1, 4])
def test_revenue_by_day_does_not_depend_on_how_messages_are_split(spark, scratch, splits):
    def at(hour):
        return dt.datetime(2024, 3, 1, hour)

    first, second = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    rows = [
        ("a", None, (at(1), 0, 1, True, 1000)),           # paid before the order is known
        ("a", (at(2), 0, 2, True, first), None),
        ("b", (at(3), 0, 3, True, first), None),
        ("b", None, (at(4), 0, 4, True, 500)),
        ("b", None, (at(5), 0, 5, True, 700)),            # corrected
        ("c", (at(6), 0, 6, True, second), None),
        ("c", None, (at(7), 0, 7, True, 900)),
        ("c", (at(8), 0, 8, False, second), None),        # cancelled
        ("d", (at(9), 0, 9, True, None), None),           # its purchase time can't be read
        ("d", None, (at(10), 0, 10, True, 50)),
        ("e", (at(11), 0, 11, True, second), None),       # never paid
    ]
    sink = TotalsSink(scratch, live.REVENUE_MESSAGES, live.REVENUE_TOTALS, live._revenue_share)
    for batch_id in range(splits):
        sink(spark.createDataFrame(rows[batch_id::splits], live.REVENUE_MESSAGES), batch_id)
    found = {r.day: (r.orders, r.cents) for r in read_totals(spark, scratch, live.REVENUE_TOTALS).collect() if r.orders}
    assert found == {first: (2, 1700), None: (1, 50)}
