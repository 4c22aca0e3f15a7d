"""Column functions: time parsing, money conversion, exact rounding, calendar helpers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.functions import (
    is_unparsable_time,
    money_ratio,
    month_start,
    months_between_starts,
    parse_event_time,
    percent,
    ratio_half_up,
    to_money,
    utc_date,
    week_start,
    whole_seconds,
)


def one_column(spark, values, dtype, fn):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_event_times_parse_to_utc_seconds(spark):
    values = ["2024-03-01T10:11:12.987654", "2024-03-01T10:11:12+03:00",
              "2024-03-01 10:11:12", "2024-02-28T16:56:36Z", "2024-03-01T01:00:00-02:30",
              "soon", "", None, "31/02/2024 10:00", "2024-02-31 10:00:00", "2024-03-01",
              "2024-03-01T10:11:60", "2024-03-01T24:00:00"]
    got = one_column(spark, values, "string", parse_event_time)
    assert got == [dt.datetime(2024, 3, 1, 10, 11, 12), dt.datetime(2024, 3, 1, 7, 11, 12),
                   dt.datetime(2024, 3, 1, 10, 11, 12), dt.datetime(2024, 2, 28, 16, 56, 36),
                   dt.datetime(2024, 3, 1, 3, 30, 0), None, None, None, None, None, None,
                   None, None]


def test_unparsable_ignores_empty_and_null(spark):
    got = one_column(spark, ["", None, "soon", "2024-03-01 10:11:12"], "string",
                     is_unparsable_time)
    assert got == [False, False, True, False]


def test_money_takes_shortest_decimal_half_up(spark):
    got = one_column(spark, [1.15, 0.004, 2.675, 1.005, -1.0, float("nan")], "double",
                     to_money)
    assert got == [Decimal("1.15"), Decimal("0.00"), Decimal("2.68"), Decimal("1.01"),
                   Decimal("-1.00"), None]


def test_ratios_round_half_away_from_zero_once(spark):
    df = spark.createDataFrame(
        [(Decimal("200.00"), 3), (Decimal("0.05"), 2), (Decimal("1.00"), 0),
         (Decimal("100.00"), 2)], "m decimal(18,2), n long")
    got = [r[0] for r in df.select(money_ratio(F.col("m"), F.col("n"))).collect()]
    assert got == [Decimal("66.67"), Decimal("0.03"), None, Decimal("50.00")]
    days = spark.createDataFrame([(-3, 2), (-1, 3), (7, 3)], "s long, n long")
    got = [r[0] for r in days.select(ratio_half_up(F.col("s"), F.col("n"))).collect()]
    assert got == [Decimal("-1.50"), Decimal("-0.33"), Decimal("2.33")]
    shares = spark.createDataFrame([(1, 21), (2, 3), (0, 0)], "p long, w long")
    got = [r[0] for r in shares.select(percent(F.col("p"), F.col("w"))).collect()]
    assert got == [Decimal("4.76"), Decimal("66.67"), None]


def test_calendar_helpers(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 3, 23, 59, 59, 900000),)],
                               "t timestamp_ntz")
    row = df.select(month_start("t"), week_start("t"), whole_seconds("t"),
                    months_between_starts(F.lit(dt.date(2024, 2, 1)),
                                          F.lit(dt.date(2023, 12, 1)))).first()
    assert row[0] == dt.date(2024, 3, 1)
    assert row[1] == dt.date(2024, 2, 26)
    assert row[2] == dt.datetime(2024, 3, 3, 23, 59, 59)
    assert row[3] == 2
    inst = spark.createDataFrame([(dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc),)],
                                 "t timestamp")
    assert inst.select(utc_date("t")).first()[0] == dt.date(2024, 3, 1)


def test_results_do_not_depend_on_the_session_time_zone(spark):
    df = spark.createDataFrame(
        [("2024-03-10T02:30:00", dt.datetime(2024, 3, 10, 2, 30, 0, 500000),
          dt.datetime(2024, 3, 10, 2, 30, tzinfo=dt.timezone.utc))],
        "s string, t timestamp_ntz, i timestamp")
    cols = [parse_event_time("s"), whole_seconds("t"), utc_date("i"), month_start("t")]
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    try:
        results = []
        for zone in ["UTC", "America/New_York", "Asia/Kolkata"]:
            spark.conf.set(key, zone)
            results.append(tuple(df.select(*cols).first()))
    finally:
        spark.conf.set(key, before)
    assert results[0] == results[1] == results[2]
    assert results[0][:2] == (dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 2, 30))


def test_only_one_whole_json_object_decodes(spark):
    from pyspark.sql.types import StringType, StructType

    from marketlens.functions import decode_json
    schema = StructType().add("order_id", StringType())
    # Made-up messages; only the first two are valid.
    texts = ['{"order_id":"a"}', ' {"order_id":"b", "x":[1,{}]} ', '{"order_id":"c"} xyz',
             '{"order_id":"d"}{"order_id":"e"}', '{"order_id":"f"},{"order_id":"g"}',
             "{'order_id':'h'}", '{"order_id":"i"', '{"order_id":"j"}] xyz', '{"order_id":"k"}]', "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "v string")
    found = [r.id for r in rows.select(decode_json("v", schema).order_id.alias("id")).collect()]
    assert found == ["a", "b", *[None] * 9]


def test_time_text_with_a_line_break_does_not_parse(spark):
    from marketlens.functions import parse_event_time
    rows = spark.createDataFrame([("2024-03-01T10:11:12\n",), ("2024-03-01T10:11:12",)], "v string")
    found = [r[0] for r in rows.select(parse_event_time("v")).collect()]
    assert found[0] is None and found[1] is not None


def test_published_times_do_not_depend_on_the_session_time_zone(spark):
    from marketlens.sources.topics import time_text
    rows = spark.sql("SELECT timestamp_ntz'2017-10-15 00:30:00.5' AS t, CAST(NULL AS timestamp_ntz) AS n")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert tuple(rows.select(time_text("t", "T"), time_text("n", " ")).first()) == (
            "2017-10-15T00:30:00", None)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
