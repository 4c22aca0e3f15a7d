"""Building small source folders from hand-written rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.schemas import RAW_TABLES

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A naive timestamp (timestamp_ntz) from 'YYYY-MM-DD HH:MM:SS'."""
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def instant(text: str) -> dt.datetime:
    """A UTC instant (timestamp) from 'YYYY-MM-DD HH:MM:SS'."""
    return ts(text).replace(tzinfo=UTC)


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_TABLES[name])


def order(order_id, customer_id="c1", status="delivered", purchase="2021-01-05 10:00:00",
          approved=None, carrier=None, delivered=None, estimated=None) -> tuple:
    """One order_history row; times as text, None for unset."""
    conv = [None if t is None else ts(t) for t in (purchase, approved, carrier, delivered,
                                                    estimated)]
    return (order_id, customer_id, status, *conv)


def landed_order(order_id, status="created", purchase="2024-03-01T10:00:00", approved=None,
                 carrier=None, delivered=None, estimated=None, customer_id="c1",
                 partition=0, offset=0, at="2024-03-01 10:00:01") -> tuple:
    return (order_id, customer_id, status, purchase, approved, carrier, delivered, estimated,
            partition, offset, instant(at))


def landed_payment(order_id, value, payment_type="credit_card", partition=0, offset=0,
                   at="2024-03-01 10:00:02") -> tuple:
    return (order_id, payment_type, value, partition, offset, instant(at))


def message(topic, value, partition=0, offset=0, at="2024-03-01 10:00:00") -> tuple:
    return (topic, partition, offset, instant(at), value)
