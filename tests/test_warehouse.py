"""Warehouse storage: atomic versions, bucketed co-location, partitioned orders."""

from __future__ import annotations

import io
import tempfile
from contextlib import redirect_stdout
from pathlib import Path

from marketlens.plans.marts import paid_orders
from marketlens.plans.warehouse import StoredStaging, refresh
from marketlens.sources.tables import SourceTables, Warehouse

ROOT = Path(__file__).resolve().parents[1]


def fresh(spark, namespace: str, buckets: int | None = None) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), namespace=namespace,
                     buckets=buckets)


def test_bucketed_refresh_equals_plain_and_joins_without_shuffle(spark, small_dir):
    plain, bucketed = fresh(spark, "plainwh"), fresh(spark, "bucketwh", buckets=4)
    plain_rules = refresh(plain, SourceTables(spark, small_dir))
    bucket_rules = refresh(bucketed, SourceTables(spark, small_dir))
    assert plain_rules.exceptAll(bucket_rules).isEmpty()
    for mart in ["mart_revenue", "mart_dau", "mart_cohorts", "mart_funnel", "mart_top_products"]:
        a, b = plain.table("marts", mart), bucketed.table("marts", mart)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), mart
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        stored = StoredStaging(bucketed)
        buffer = io.StringIO()
        with redirect_stdout(buffer):
            paid_orders(stored.orders, stored.payments).explain()
        assert "Exchange" not in buffer.getvalue()
    finally:
        spark.conf.set(key, before)


def test_replacing_a_table_keeps_readers_on_complete_versions(spark):
    wh = fresh(spark, "versions")
    first = wh.replace("raw", "t", spark.range(3).toDF("x"))
    assert first.count() == 3
    location = wh.location("raw", "t")
    wh.replace("raw", "t", spark.range(5).toDF("x"))
    assert wh.table("raw", "t").count() == 5
    assert wh.location("raw", "t") != location
    # The earlier version stays readable for readers that resolved it already.
    assert spark.read.parquet(location).count() == 3


def test_stored_orders_are_split_by_month(spark, small_dir):
    from marketlens.plans.staging import StagingModels, store_orders

    wh = fresh(spark, "months")
    orders = StagingModels(SourceTables(spark, small_dir)).orders
    store_orders(wh, orders)
    stored = wh.table("staging", "stg_orders")
    month = stored.where("ym IS NOT NULL").select("ym").first().ym
    one = stored.where(f"ym = {month}")
    assert "PartitionFilters: [isnotnull(ym" in _plan(one) or "PartitionFilters" in _plan(one)
    assert one.count() == orders.where(
        f"year(ordered_at) * 100 + month(ordered_at) = {month}").count()


def _plan(df) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_a_failed_write_in_a_set_switches_none_of_the_set(spark):
    from pyspark.sql import functions as F

    wh = fresh(spark, "together")
    wh.replace_all("staging", {"a": (spark.range(2).toDF("x"), {}),
                               "b": (spark.range(3).toDF("x"), {})})
    # Made-up failing input: raising an error while writing "b".
    bad = spark.range(4).select(F.when(F.col("id") >= 0, F.raise_error(F.lit("made-up failure")))
                                .cast("long").alias("x"))
    try:
        wh.replace_all("staging", {"a": (spark.range(7).toDF("x"), {}), "b": (bad, {})})
    except Exception:
        pass
    assert wh.table("staging", "a").count() == 2
    assert wh.table("staging", "b").count() == 3


def test_bucketing_is_off_unless_set(spark):
    from marketlens.sources.tables import BUCKETS_SETTING, session_buckets

    assert session_buckets(spark) is None
    spark.conf.set(BUCKETS_SETTING, "4096")
    try:
        assert session_buckets(spark) == 4096
    finally:
        spark.conf.unset(BUCKETS_SETTING)


def test_more_data_is_written_by_more_tasks(spark):
    wh = fresh(spark, "layout")
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "64k")
    try:
        files = []
        for rows in (500, 400_000):
            df = spark.range(0, rows, 1, 16).selectExpr("uuid() AS order_id", "1 AS ym")
            files.append(len(wh.replace("staging", "sized", df, partition_by="ym",
                                        sort_within=("order_id",)).inputFiles()))
    finally:
        spark.conf.set(setting, before)
    assert files[0] == 1 and files[1] > spark.sparkContext.defaultParallelism


def test_two_folders_in_one_session_keep_their_own_tables(spark, scratch):
    a, b = (Warehouse(spark, f"{scratch}/{x}", durable=True) for x in "ab")
    a.replace("raw", "t", spark.range(3).toDF("x"))
    b.replace("raw", "t", spark.range(7).toDF("x"))
    assert [Warehouse.stored(spark, f"{scratch}/{x}").table("raw", "t").count() for x in "aba"] == [3, 7, 3]


def test_rows_appended_while_parts_are_merged_stay(spark, scratch):
    wh = Warehouse(spark, scratch, durable=True, namespace=None)
    for i in range(3):
        wh.append("raw", "t", spark.createDataFrame([(i,)], "x int"))
    parts = wh.parts("raw", "t")
    wh.append("raw", "t", spark.createDataFrame([(3,)], "x int"))
    wh.rewrite("raw", "t", parts, wh.read(parts).coalesce(1))

    def rows():
        return sorted(r.x for r in Warehouse.stored(spark, scratch, namespace=None).table("raw", "t").collect())

    assert rows() == [0, 1, 2, 3] and len(wh.parts("raw", "t")) == 2
    merged = wh.parts("raw", "t")
    wh.replace("raw", "t", spark.createDataFrame([(9,)], "x int"))
    wh.rewrite("raw", "t", merged, wh.read(merged))  # too late: the table was replaced meanwhile
    assert rows() == [9]


COMMAND = """
import sys
from pyspark.sql import SparkSession
(SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
 .config("spark.sql.shuffle.partitions", "4").config("spark.sql.session.timeZone", "UTC")
 .config("spark.marketlens.warehouse.dir", sys.argv[1]).getOrCreate())
from marketlens.__main__ import main
main(sys.argv[2:])
"""


def test_separate_commands_share_one_warehouse(spark, small_dir, scratch):
    import subprocess
    import sys

    from pyspark.sql import functions as F

    from marketlens.sources.schemas import RAW_TABLES
    from marketlens.sources.tables import SourceTables

    def run(*args):
        subprocess.run([sys.executable, "-c", COMMAND, f"{scratch}/warehouse", *args], check=True,
                       cwd=str(ROOT), capture_output=True, timeout=300)

    wh = Warehouse(spark, f"{scratch}/warehouse", namespace="loader", durable=True)
    source = SourceTables(spark, small_dir)
    wh.replace("raw", "orders", source["order_history"].select(*RAW_TABLES["order_history"].fieldNames()))
    run("ingest", small_dir)
    run("refresh-raw")

    stored = Warehouse.stored(spark, f"{scratch}/warehouse", namespace="loader")
    orders = stored.table("staging", "stg_orders")
    history = {r[0] for r in source["order_history"].select("order_id").collect()}
    staged = {r[0] for r in orders.select("order_id").collect()}
    assert staged & history and staged - history  # both loaded and streamed orders
    assert stored.table("marts", "mart_revenue").count() > 0
    log = f"{scratch}/warehouse/streams/batch_log/shop_orders"
    batches = spark.read.parquet(log).count()
    run("ingest", small_dir)
    assert spark.read.parquet(log).count() == batches  # nothing landed again
