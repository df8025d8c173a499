"""Column expressions on small hand-written values, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playerpulse.functions.columns import (
    format_event_details,
    hour_start,
    minutes_between,
    normalize_id,
    null_if_token,
    parse_event_time,
    purchase_amount,
    revenue_sums,
    seconds_text,
    strip_whitespace,
    timestamp_from_offset,
    total_revenue,
)

TIME_CASES = [
    ("2023-01-01 10:00:00", dt.datetime(2023, 1, 1, 10, 0, 0)),
    ("2023-01-01T10:00:00", dt.datetime(2023, 1, 1, 10, 0, 0)),
    ("2023-01-01 10:00:00.123456", dt.datetime(2023, 1, 1, 10, 0, 0, 123456)),
    ("2023-01-01 10:00:00.5", dt.datetime(2023, 1, 1, 10, 0, 0, 500000)),
    ("2023-01-01T10:00:00Z", dt.datetime(2023, 1, 1, 10, 0, 0)),
    ("2023-01-01 10:00:00 UTC", dt.datetime(2023, 1, 1, 10, 0, 0)),
    ("2023-01-01 23:30:00+05:30", dt.datetime(2023, 1, 1, 23, 30, 0)),
    ("2023-01-01 23:30:00 -08:00", dt.datetime(2023, 1, 1, 23, 30, 0)),
    ("　 2023-01-01 10:00:00\t", dt.datetime(2023, 1, 1, 10, 0, 0)),
    ("2024-02-29 00:00:00", dt.datetime(2024, 2, 29, 0, 0, 0)),
    ("2023-02-29 00:00:00", None),
    ("2023-02-30 10:00:00", None),
    ("2023-01-01 24:00:00", None),
    ("2023-01-01 23:59:60", None),
    ("2023-01-01 10:60:00", None),
    ("2023/01/02 06:17:11", None),
    ("02/01/2023 06:17", None),
    ("2023-01-01", None),
    ("2023", None),
    ("2023-01-01 10:00:00.1234567", None),
    ("not a time", None),
    ("", None),
    (None, None),
]


def test_parse_event_time_rule(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TIME_CASES)], "i int, t string")
    got = {r["i"]: r["p"] for r in df.select("i", parse_event_time(F.col("t")).alias("p")).collect()}
    for i, (text, expected) in enumerate(TIME_CASES):
        assert got[i] == expected, text


def test_parse_event_time_extra_layouts(spark):
    df = spark.createDataFrame([("2023/01/02 06:17:11",), ("02/01/2023 06:17",)], "t string")
    layouts = ("yyyy/MM/dd HH:mm:ss", "dd/MM/yyyy HH:mm")
    got = [r["p"] for r in df.select(parse_event_time(F.col("t"), layouts).alias("p")).collect()]
    assert got == [dt.datetime(2023, 1, 2, 6, 17, 11), dt.datetime(2023, 1, 2, 6, 17)]


def test_times_do_not_depend_on_session_time_zone(spark):
    """02:30 is skipped in Berlin on that day, which must not matter."""
    early, skipped = (F.lit(t).cast("timestamp_ntz") for t in ("2023-03-26 01:30:00", "2023-03-26 02:30:00"))
    layout = ("yyyy/MM/dd HH:mm",)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "Europe/Berlin", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(tuple(spark.range(1).select(
                parse_event_time(F.lit("2023-03-26 02:30:00")),
                parse_event_time(F.lit("2023/03/26 02:30"), layout),
                minutes_between(early, skipped),
                timestamp_from_offset(early, F.lit(3600)),
                hour_start(skipped),
                seconds_text(skipped),
            ).first()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    moment = dt.datetime(2023, 3, 26, 2, 30)
    assert results == [(moment, moment, 60.0, "2023-03-26 02:30:00", moment.replace(minute=0), "2023-03-26 02:30:00")] * 3


def test_revenue_is_exact_and_keeps_long_amounts(spark):
    df = spark.createDataFrame([("Amount:$0.1",)] * 10 + [("Amount:$0.0000001",), ("none",), (None,)], "d string")
    total = lambda rows: rows.agg(*revenue_sums(F.col("d"), F.lit(True))).select(
        total_revenue(F.col("revenue"), F.col("long_revenue"))).first()[0]
    assert total(df) == 1.0000001
    assert total(df.unionByName(spark.createDataFrame([("Amount:$1" + "0" * 30,)], "d string"))) == 1e30


AMOUNT_CASES = [
    ("Amount:$4.99", 4.99),
    ("Amount: $99.99, Item: X", 99.99),
    ("Amount:$5.", 5.0),
    ("Amount:$1,049.99", 1.0),
    ("Amount:$1 Amount:$2", 1.0),
    ("RefundAmount:$7", 7.0),
    ("Amount:　$2.49", 2.49),
    ("Amount:$0.1234567", 0.1234567),
    ("Amount:$1234567890123456789", 1234567890123456789.0),
    ("Amount:$1234567890123456789012345", 1234567890123456789012345.0),
    ("Amount:$.99", 0.0),
    ("Amount:$-5", 0.0),
    ("amount:$5", 0.0),
    ("Amount:5", 0.0),
    ("Amount: $ 3.00", 0.0),
    ("Amount:$٣.٥٠", 0.0),
    ("Amount:￥120", 0.0),
    ("", 0.0),
    (None, 0.0),
]


def test_purchase_amount_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(AMOUNT_CASES)], "i int, d string")
    got = {r["i"]: r["a"] for r in df.select("i", purchase_amount(F.col("d")).alias("a")).collect()}
    for i, (text, expected) in enumerate(AMOUNT_CASES):
        assert got[i] == pytest.approx(expected), text


def test_strip_and_normalize(spark):
    values = [" p1 ", "\tP2 ", "　p3　", "   ", "a b", None, " x "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(strip_whitespace(F.col("v")).alias("s"), normalize_id(F.col("v")).alias("n")).collect()
    assert [r["s"] for r in rows] == ["p1", "P2", "p3", "", "a b", None, "x"]
    assert [r["n"] for r in rows] == ["P1", "P2", "P3", "", "A B", None, "X"]
    twice = df.select(normalize_id(normalize_id(F.col("v"))).alias("n")).collect()
    assert [r["n"] for r in twice] == [r["n"] for r in rows]


def test_null_tokens_are_whole_field_and_case_sensitive(spark):
    values = ["NULL", " NULL", "null", "Null", "NA", "N/A", "", "nan", "NaN value", "#N/A"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r["v"] for r in df.select(null_if_token(F.col("v")).alias("v")).collect()]
    assert got == [None, " NULL", None, "Null", None, None, None, None, "NaN value", None]


def test_minutes_between_fractional(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2023, 1, 1, 10, 0, 0), dt.datetime(2023, 1, 1, 10, 1, 30, 500000))],
        "a timestamp_ntz, b timestamp_ntz")
    assert df.select(minutes_between(F.col("a"), F.col("b")).alias("m")).first()["m"] == pytest.approx(
        90.5 / 60)


def test_format_event_details(spark):
    rows = [("LevelComplete", 7, 1200, None, None), ("InAppPurchase", None, None, "1234.005", None),
            ("SocialInteraction", None, None, None, "Chat"), ("Login", 1, 2, "3", "x"),
            ("LevelComplete", None, 5, None, None), (None, 1, 1, None, None),
            ("InAppPurchase", None, None, "1.0049996", None)]
    df = spark.createDataFrame(rows, "t string, l long, s long, a string, x string")
    got = [r["d"] for r in df.select(format_event_details(
        F.col("t"), F.col("l"), F.col("s"), F.col("a").cast("decimal(24,8)"), F.col("x")).alias("d")).collect()]
    assert got == ["Level:7,Score:1200", "Amount:$1234.01", "Action:Chat", "", None, "", "Amount:$1.00"]


def test_timestamp_from_offset(spark):
    df = spark.createDataFrame([(0,), (86399,), (-1,), (15552000,)], "s long")
    base = F.lit("2023-01-01 00:00:00").cast("timestamp_ntz")
    got = [r["t"] for r in df.select(timestamp_from_offset(base, F.col("s")).alias("t")).collect()]
    assert got == ["2023-01-01 00:00:00", "2023-01-01 23:59:59", "2022-12-31 23:59:59", "2023-06-30 00:00:00"]
