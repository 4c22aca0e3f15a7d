"""Decoding topic messages into landing rows and rejects.

The same functions serve a streaming micro-batch and a batch backfill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import decode_json
from marketlens.sources.schemas import TOPICS

MESSAGE_ID = ["topic", "msg_partition", "msg_offset"]
ARRIVAL = ["msg_partition", "msg_offset", "msg_ts"]


def decoded(messages: DataFrame, topic: str) -> DataFrame:
    """Messages of one topic with their decoded event as the struct column ``event``."""
    schema, _ = TOPICS[topic]
    return (messages.where(F.col("topic") == topic)
            .select("topic", *ARRIVAL, "value", decode_json("value", schema).alias("event")))


def landed_rows(decoded_messages: DataFrame, topic: str) -> DataFrame:
    """Messages that decode to an event with an order id, as landing rows."""
    schema, _ = TOPICS[topic]
    return (decoded_messages.where(F.col("event.order_id").isNotNull())
            .select(*[F.col(f"event.{f.name}").alias(f.name) for f in schema.fields], *ARRIVAL))


def rejected_rows(decoded_messages: DataFrame) -> DataFrame:
    """Messages that are not a JSON object or carry no order id, with their raw text."""
    return (decoded_messages.where(F.col("event.order_id").isNull())
            .select("topic", *ARRIVAL, "value"))


def land_batch(messages: DataFrame, topic: str) -> tuple[DataFrame, DataFrame]:
    """(landed, rejected) of one topic; a message stored twice counts once."""
    once = messages.where(F.col("topic") == topic).dropDuplicates(MESSAGE_ID)
    dec = decoded(once, topic)
    return landed_rows(dec, topic), rejected_rows(dec)
