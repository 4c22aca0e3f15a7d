"""Laws the models obey, checked on the sf0.01 tables and on generated rows."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.functions import money_ratio
from marketlens.plans.marts import build_marts
from marketlens.plans.replay import same_rows
from marketlens.plans.staging import StagingModels
from marketlens.sources.schemas import HISTORY_TABLES, LANDING_TABLES
from marketlens.sources.tables import SourceTables


def tables(spark, folder):
    src = SourceTables(spark, folder)
    return {name: src[name] for name in HISTORY_TABLES + LANDING_TABLES}


def test_moving_single_payment_orders_to_the_stream_changes_no_mart(spark, sf_dir):
    """History orders with one payment and unique ids, re-expressed as landed messages."""
    t = tables(spark, sf_dir)
    history = t["order_history"]
    once = history.groupBy("order_id").count().where("count = 1").select("order_id")
    pays = t["payment_history"].groupBy("order_id").count().where("count = 1").select("order_id")
    streamed_ids = (once.join(pays, "order_id")
                    .join(t["order_landing"].select("order_id"), "order_id", "left_anti")
                    .where(F.abs(F.hash("order_id")) % 5 == 0))
    moving = history.join(streamed_ids, "order_id", "left_semi").where(
        F.col("order_purchase_timestamp").isNotNull())
    iso = "yyyy-MM-dd'T'HH:mm:ss"
    arrived = F.lit(dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc))
    as_landed = moving.select(
        "order_id", "customer_id", "order_status",
        *[F.date_format(c, iso).alias(c) for c in
          ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
           "order_delivered_customer_date", "order_estimated_delivery_date"]],
        F.lit(0).alias("msg_partition"), F.monotonically_increasing_id().alias("msg_offset"),
        arrived.alias("msg_ts"))
    pay_moving = t["payment_history"].join(moving.select("order_id"), "order_id", "left_semi")
    pay_landed = pay_moving.select(
        "order_id", "payment_type", F.col("payment_value").cast("double"),
        F.lit(0).alias("msg_partition"), F.monotonically_increasing_id().alias("msg_offset"),
        arrived.alias("msg_ts"))
    moved = dict(t)
    moved["order_history"] = history.join(moving.select("order_id"), "order_id", "left_anti")
    moved["payment_history"] = t["payment_history"].join(moving.select("order_id"), "order_id",
                                                         "left_anti")
    moved["order_landing"] = t["order_landing"].unionByName(as_landed)
    moved["payment_landing"] = t["payment_landing"].unionByName(pay_landed)
    assert moving.count() > 10
    before, after = build_marts(StagingModels(t)), build_marts(StagingModels(moved))
    for name in ["mart_revenue", "mart_dau", "mart_cohorts", "mart_funnel"]:
        assert same_rows(before[name], after[name]), name


def test_cohort_and_activity_totals_agree(spark, sf_dir):
    m = StagingModels(SourceTables(spark, sf_dir))
    marts = build_marts(m)
    first_cells = marts["mart_cohorts"].where("months_since_first = 0").agg(F.sum("users"))
    customers = m.orders.where("ordered_at IS NOT NULL").agg(F.countDistinct("customer_id"))
    assert first_cells.first()[0] == customers.first()[0]
    unique_ids = m.orders.groupBy("order_id").count().where("count > 1").count() == 0
    created = marts["mart_funnel"].where("stage = 'created'").first().users
    daily = marts["mart_dau"].agg(F.sum("orders")).first()[0]
    assert daily >= created
    if unique_ids:
        assert daily == created


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=-10**9, max_value=10**9),
                          st.integers(min_value=1, max_value=10**6)), min_size=1, max_size=8))
def test_money_ratio_matches_decimal_half_up(spark, pairs):
    rows = [(Decimal(c).scaleb(-2), n) for c, n in pairs]
    df = spark.createDataFrame(rows, "m decimal(18,2), n long")
    got = [r[0] for r in df.select(money_ratio(F.col("m"), F.col("n"))).collect()]
    want = [(m / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for m, n in rows]
    assert got == want


def test_global_rank_equals_a_single_task_ranking(spark):
    from pyspark.sql import Window

    from marketlens.operators.ranking import global_rank

    # Many equal values, so the tie-break column decides most positions.
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 13).alias("score"), F.format_string("k%05d", "id").alias("key"))
    ranked = global_rank(df, F.desc("score"), F.asc("key"))
    expected = df.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("score"), F.asc("key"))).cast("long"))
    assert ranked.exceptAll(expected).isEmpty() and expected.exceptAll(ranked).isEmpty()
    assert ranked.agg(F.min("rank"), F.max("rank")).first() == (1, 5000)


def test_replaying_landed_messages_changes_no_mart(spark, sf_dir):
    from marketlens.plans.replay import compare_marts

    original = tables(spark, sf_dir)
    replayed = dict(original)
    for name in LANDING_TABLES:
        df = original[name]
        # A replay: every landed row again, later in the same partition, same broker time.
        replayed[name] = df.unionByName(df.withColumn("msg_offset", F.col("msg_offset") + 10**12))
    result = {r.model: (r.rows_original, r.rows_replayed, r.equal)
              for r in compare_marts(spark, original, replayed).collect()}
    assert set(result) == {"mart_revenue", "mart_dau", "mart_cohorts", "mart_funnel",
                           "mart_top_products"}
    assert all(equal and a == b for a, b, equal in result.values())


def _python_parse(text):
    """Plain-Python statement of the event-time rule, for comparison."""
    import re

    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):([0-5]\d)(\.\d+)?"
                     r"(Z|([+-])(\d{2}):(\d{2}))?", text or "")
    if not m:
        return None
    try:
        local = dt.datetime(*(int(m.group(i)) for i in range(1, 7)))
    except ValueError:
        return None
    if m.group(9):
        sign = 1 if m.group(9) == "+" else -1
        local -= sign * dt.timedelta(hours=int(m.group(10)), minutes=int(m.group(11)))
    return local


TIME_TEXT = st.one_of(
    st.builds(lambda d, sep, frac, off: d.strftime(f"%Y-%m-%d{sep}%H:%M:%S") + frac + off,
              st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2030, 12, 31)),
              st.sampled_from(["T", " "]),
              st.sampled_from(["", ".5", ".987654", ".123456789"]),
              st.sampled_from(["", "Z", "+03:00", "-02:30", "+14:00", "-00:45"])),
    st.sampled_from(["", "soon", "31/02/2024 10:00", "2024-02-30 10:00:00", "2024-13-01T00:00:00",
                     "2024-03-01T24:00:00", "2024-03-01T10:60:00", "2024-03-01", "2024-03-01T10:11",
                     " 2024-03-01T10:11:12", "2024-03-01T10:11:12+0300", "2024-03-01t10:11:12"]),
    st.text(alphabet="0123456789-:T .+Z", max_size=30),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(TIME_TEXT, min_size=1, max_size=20))
def test_event_time_parse_matches_a_plain_statement_of_the_rule(spark, texts):
    from marketlens.functions import parse_event_time

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_event_time("t")).collect()]
    assert got == [_python_parse(t) for t in texts]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), min_size=1,
                max_size=20))
def test_money_conversion_matches_shortest_repr_half_up(spark, values):
    from decimal import Decimal

    from marketlens.functions import to_money

    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(to_money("x")).collect()]
    want = [Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for v in values]
    assert got == want
