"""Stream health: what arrives on each topic per day, and how much of it is noise."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import is_one_json_value, utc_date
from marketlens.sources.schemas import ITEMS_TOPIC, ORDERS_TOPIC, PAYMENTS_TOPIC, TOPICS
from marketlens.sources.tables import SourceTables
from marketlens.streaming.decode import MESSAGE_ID, decoded, land_batch

IDENTITY = ["msg_ts", "msg_partition", "msg_offset"]


def build_topic_health_by_day(messages: DataFrame) -> DataFrame:
    """Per topic and UTC arrival day: messages, undecodable rejects, and retries.

    Each (topic, partition, offset) counts once. A retry repeats the exact
    payload of an earlier message of its topic (earlier by time, partition,
    offset). The first copy of each payload is found with a grouped ``min``
    that combines map-side, then joined back, so a payload copied very many
    times never sits whole in one task.
    """
    once = messages.where(F.col("topic").isin(list(TOPICS))).dropDuplicates(MESSAGE_ID)
    flagged = reduce(DataFrame.unionByName, [
        decoded(once, topic).select("topic", *IDENTITY, "value",
                                    F.col("event.order_id").isNull().alias("rejected"))
        for topic in TOPICS])
    firsts = flagged.groupBy("topic", "value").agg(
        F.min(F.struct(*IDENTITY)).alias("first"))
    marked = flagged.join(firsts, ["topic", "value"]).withColumn(
        "retry", F.struct(*IDENTITY) != F.col("first"))
    return marked.groupBy("topic", utc_date("msg_ts").alias("arrival_day")).agg(
        F.count(F.lit(1)).cast("long").alias("messages"),
        F.count_if("rejected").cast("long").alias("rejected"),
        F.count_if("retry").cast("long").alias("retries"))


def topic_health_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages, rejects and retries per topic and arrival day of the raw message log."""
    return build_topic_health_by_day(SourceTables(spark, source_dir)["order_messages"])


def build_incomplete_order_events(landed: dict[str, DataFrame]) -> DataFrame:
    """Orders that landed on some of the topics but not on all, with their first and last message time.

    ``landed`` maps each topic to landed rows. Rows without an order id are left out.
    """
    flags = {ORDERS_TOPIC: "has_order", ITEMS_TOPIC: "has_lines", PAYMENTS_TOPIC: "has_payment"}
    rows = reduce(DataFrame.unionByName, [
        landed[topic].where("order_id IS NOT NULL").select(
            "order_id", "msg_ts", *[F.lit(t == topic).alias(flag) for t, flag in flags.items()]) for topic in flags])
    orders = rows.groupBy("order_id").agg(
        *[F.bool_or(flag).alias(flag) for flag in flags.values()],
        F.min("msg_ts").alias("first_seen"), F.max("msg_ts").alias("last_seen"))
    return orders.where("NOT (has_order AND has_lines AND has_payment)")


def incomplete_order_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streamed orders that lack their order, line or payment messages."""
    src = SourceTables(spark, source_dir)
    columns = ["order_id", "msg_ts"]
    return build_incomplete_order_events({
        topic: src[table].select(columns).unionByName(land_batch(src["order_messages"], topic)[0].select(columns))
        for topic, (_, table) in TOPICS.items()})


def build_message_field_report(messages: DataFrame) -> DataFrame:
    """The fields that each topic's messages carry, by kind of value, and when they were first and last seen.

    Messages are read as variants, so nothing about their fields is declared beforehand. ``declared`` tells
    whether landing keeps a field of that name. Messages that aren't JSON objects are left out.
    """
    spark = messages.sparkSession
    parsed = (messages.dropDuplicates(MESSAGE_ID).where(is_one_json_value("value"))
              .select("topic", "msg_ts", F.try_parse_json("value").alias("message"))
              .where(F.schema_of_variant("message").startswith("OBJECT")))
    fields = parsed.lateralJoin(spark.tvf.variant_explode(F.col("message").outer()))
    shape = F.schema_of_variant("value")
    kind = (F.when(shape == "STRING", "string").when(shape == "BOOLEAN", "boolean").when(shape == "VOID", "null")
            .when(shape.startswith("OBJECT"), "object").when(shape.startswith("ARRAY"), "array").otherwise("number"))
    declared = reduce(lambda a, b: a | b, [(F.col("topic") == topic) & F.col("key").isin(schema.fieldNames())
                                           for topic, (schema, _) in TOPICS.items()])
    return fields.groupBy("topic", F.col("key").alias("field"), kind.alias("kind"), declared.alias("declared")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("msg_ts").alias("first_seen"), F.max("msg_ts").alias("last_seen")
    ).select("topic", "field", "kind", "messages", "declared", "first_seen", "last_seen")


def message_field_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fields and kinds of values in the raw message log."""
    return build_message_field_report(SourceTables(spark, source_dir)["order_messages"])
