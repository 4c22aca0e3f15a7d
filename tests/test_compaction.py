"""Latest row per key: winner choice, NULL keys, idempotence, independence of row order."""

from __future__ import annotations

from helpers import landed_order, table

from marketlens.operators.compaction import latest_by_key


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_message_wins_by_time_then_partition_then_offset(spark):
    landing = table(spark, "order_landing", [
        landed_order("a", "created", offset=1, at="2024-03-01 10:00:00"),
        landed_order("a", "delivered", offset=2, at="2024-03-02 10:00:00"),
        landed_order("a", "canceled", offset=3, at="2024-03-03 10:00:00"),
        landed_order("b", "created", partition=0, offset=9, at="2024-03-01 10:00:00"),
        landed_order("b", "approved", partition=1, offset=1, at="2024-03-01 10:00:00"),
        landed_order("c", "created", offset=5),
        landed_order("c", "created", offset=5),  # the same message stored twice
        landed_order(None, "created", offset=7),
    ])
    out = {r.order_id: r.order_status for r in latest_by_key(landing, ["order_id"]).collect()}
    assert out == {"a": "canceled", "b": "approved", "c": "created"}


def test_compaction_is_idempotent_and_order_free(spark):
    data = [landed_order(f"o{i % 7}", s, partition=i % 3, offset=i,
                         at=f"2024-03-0{1 + i % 5} 10:00:00")
            for i, s in enumerate(["created", "approved", "shipped", "delivered"] * 9)]
    landing = table(spark, "order_landing", data)
    once = latest_by_key(landing, ["order_id"])
    twice = latest_by_key(once, ["order_id"])
    shuffled = latest_by_key(table(spark, "order_landing", list(reversed(data)))
                             .repartition(5), ["order_id"])
    assert rows(once) == rows(twice) == rows(shuffled)
    assert once.columns == landing.columns


def test_a_key_with_a_third_of_the_rows_still_compacts_to_its_latest(spark):
    hot = [landed_order("hot", "created", partition=i % 4, offset=i,
                        at=f"2024-03-01 10:{i // 60:02d}:{i % 60:02d}") for i in range(300)]
    hot.append(landed_order("hot", "delivered", partition=0, offset=999,
                            at="2024-03-02 00:00:00"))
    rest = [landed_order(f"o{i}", "approved", offset=1000 + i) for i in range(600)]
    landing = table(spark, "order_landing", hot + rest).repartition(6)
    out = {r.order_id: r.order_status for r in latest_by_key(landing, ["order_id"]).collect()}
    assert len(out) == 601 and out["hot"] == "delivered"
