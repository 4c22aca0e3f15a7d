"""Event topics: reading messages as a stream and publishing rows as messages.

Every message source is normalised to one shape: ``topic, msg_partition,
msg_offset, msg_ts, value`` (value as text). A Kafka subscription and a
folder of message files (Parquet with that shape, one file per arrival)
both give it, so the same landing code runs against a broker in production
and against files in tests and backfills.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import encode_json
from marketlens.sources.schemas import (
    ITEMS_TOPIC,
    MESSAGES,
    ORDERS_TOPIC,
    PAYMENTS_TOPIC,
)
from marketlens.sources.tables import SourceTables, new_version, work_dir


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str,
                         topics: Sequence[str], **options: str) -> DataFrame:
    """Subscribe to topics from the earliest offset (needs the Kafka connector).

    A micro-batch takes ``BATCH_MESSAGES`` at most, unless an option says otherwise.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", "earliest")
              .option("maxOffsetsPerTrigger", BATCH_MESSAGES))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(
        "topic", F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"), F.col("value").cast("string").alias("value"))


# Messages that one micro-batch takes from a broker.
BATCH_MESSAGES = 20_000_000
# Bytes of message files that one micro-batch takes; a larger backlog is worked off in several.
BATCH_BYTES = 8 * 1024**3


def file_message_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages from Parquet files arriving in a folder, read as a stream.

    New files are picked up by later micro-batches; the checkpoint records
    which files were consumed, so a restart neither skips nor repeats one.
    """
    reader = spark.readStream.schema(MESSAGES).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(folder)


def message_stream(spark: SparkSession, source_dir: str, topics: Sequence[str]) -> DataFrame:
    """The raw message log of a source folder (``order_messages.parquet``) as a stream.

    The log may be one Parquet file or a folder of them; the path is given as
    a glob naming exactly that entry, which the file source accepts in both
    cases.
    """
    log = f"{source_dir.rstrip('/')}/{{order_messages.parquet}}"
    return (spark.readStream.schema(MESSAGES).option("maxBytesPerTrigger", BATCH_BYTES).parquet(log)
            .where(F.col("topic").isin(list(topics))))


# -- publishing -----------------------------------------------------------------

ORDER_TIME_COLUMNS = ["order_purchase_timestamp", "order_approved_at",
                      "order_delivered_carrier_date", "order_delivered_customer_date",
                      "order_estimated_delivery_date"]


def time_text(ts: str, separator: str) -> Column:
    """A ``timestamp_ntz`` as yyyy-MM-dd HH:mm:ss with the given separator, in any session time zone."""
    text = F.col(ts).cast("string")
    return F.concat(F.substring(text, 1, 10), F.lit(separator), F.substring(text, 12, 8))


def order_events(order_history: DataFrame) -> DataFrame:
    """History orders as ``shop.orders`` messages; times as yyyy-MM-ddTHH:mm:ss text."""
    cols = [time_text(c, "T").alias(c) if c in ORDER_TIME_COLUMNS
            else F.col(c) for c in order_history.columns]
    return publish(order_history.select(*cols), ORDERS_TOPIC, "order")


def item_events(order_lines: DataFrame) -> DataFrame:
    """History lines as ``shop.order_items`` messages; limit time as yyyy-MM-dd HH:mm:ss."""
    cols = [time_text(c, " ").alias(c) if c == "shipping_limit_date"
            else F.col(c) for c in order_lines.columns]
    return publish(order_lines.select(*cols), ITEMS_TOPIC, "order_item")


def payment_events(payment_history: DataFrame) -> DataFrame:
    """History payments as ``shop.payments`` messages: order, type and value only."""
    return publish(payment_history.select("order_id", "payment_type", "payment_value"),
                   PAYMENTS_TOPIC, "payment")


def publish(rows: DataFrame, topic: str, event_type: str) -> DataFrame:
    """Encode every row as a JSON message tagged with its event type: (topic, value)."""
    value = encode_json(F.lit(event_type).alias("event_type"), *rows.columns)
    return rows.select(F.lit(topic).alias("topic"), value.alias("value"))


def history_events(order_history: DataFrame, order_lines: DataFrame,
                   payment_history: DataFrame) -> DataFrame:
    """All history rows as messages on their three topics, repeated rows included."""
    return (order_events(order_history)
            .unionByName(item_events(order_lines))
            .unionByName(payment_events(payment_history)))


def write_messages_to_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Send (topic, value) rows to a broker (needs the Kafka connector)."""
    (messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .save())


def write_messages_to_files(messages: DataFrame, folder: str) -> None:
    """Write (topic, value) rows as text files, one folder per topic."""
    messages.write.mode("errorifexists").partitionBy("topic").text(folder)


def publish_history_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish history orders, lines and payments as event messages; return them as written.

    Messages are written as text files, one folder per topic, in the
    session's work folder; ``write_messages_to_kafka`` sends the same rows to
    a broker instead.
    """
    src = SourceTables(spark, source_dir)
    folder = f"{work_dir(spark)}/published/{new_version()}"
    write_messages_to_files(
        history_events(src["order_history"], src["order_lines"], src["payment_history"]), folder)
    return spark.read.text(folder).select("topic", "value")
