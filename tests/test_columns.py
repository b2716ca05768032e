"""Column rules: quote removal, date repair, day counting, decimal means, month ranges."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from orderlake.functions.columns import (
    default_missing_category,
    delivery_time_days,
    month_range_number,
    null_placeholder,
    strip_quotes,
    truncated_mean,
)


def test_strip_quotes_removes_every_quote_and_keeps_null(spark):
    df = spark.createDataFrame([('"ab"',), ('a"b"c',), (None,), ("plain",)], "v string")
    out = [r[0] for r in df.select(strip_quotes("v")).collect()]
    assert out == ["ab", "abc", None, "plain"]
    twice = [r[0] for r in df.select(strip_quotes(strip_quotes("v"))).collect()]
    assert twice == out


def test_placeholder_only_exact_value_becomes_null(spark):
    rows = [
        (dt.datetime(1899, 12, 30, 0, 0, 0),),
        (dt.datetime(1899, 12, 30, 0, 0, 1),),
        (dt.datetime(2017, 5, 1, 10, 0, 0),),
        (None,),
    ]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    out = [r[0] for r in df.select(null_placeholder("ts")).collect()]
    assert out == [None, dt.datetime(1899, 12, 30, 0, 0, 1), dt.datetime(2017, 5, 1, 10, 0, 0), None]


def test_delivery_days_count_calendar_boundaries(spark):
    rows = [
        (dt.datetime(2017, 1, 1, 23, 59), dt.datetime(2017, 1, 2, 0, 1)),
        (dt.datetime(2017, 1, 5, 8, 0), dt.datetime(2017, 1, 3, 9, 0)),
        (dt.datetime(2017, 1, 5, 8, 0), dt.datetime(2017, 1, 5, 23, 0)),
    ]
    df = spark.createDataFrame(rows, "p timestamp_ntz, d timestamp_ntz")
    out = [r[0] for r in df.select(delivery_time_days("d", "p")).collect()]
    assert out == [1, -2, 0]


def test_blank_categories_default_to_unknown(spark):
    df = spark.createDataFrame([(None,), ("",), ("  ",), ('"x"',), ("x ",), ("x",)], "c string")
    out = [r[0] for r in df.select(default_missing_category("c")).collect()]
    assert out == ["unknown", "unknown", "unknown", '"x"', "x ", "x"]


def test_truncated_mean_truncates_then_kpi_cast_rounds(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("a", 5), ("b", None), ("c", -1), ("c", -1), ("c", -5)], "g string, x int"
    )
    out = {
        r.g: (r.m, r.k)
        for r in df.groupBy("g")
        .agg(truncated_mean("x").alias("m"))
        .select("g", "m", F.col("m").cast("decimal(18,2)").alias("k"))
        .collect()
    }
    assert out["a"] == (Decimal("2.333333"), Decimal("2.33"))
    assert out["b"] == (None, None)
    assert out["c"] == (Decimal("-2.333333"), Decimal("-2.33"))


def test_truncated_mean_of_large_group_does_not_round_up(spark):
    # 50 days over 10,001 rows: 0.0049995 truncates to 0.004999, which rounds to 0.00.
    df = spark.range(10001).select(F.when(F.col("id") < 50, 1).otherwise(0).alias("x"))
    m = df.agg(truncated_mean("x").alias("m")).select(F.col("m").cast("decimal(18,2)")).first()[0]
    assert m == Decimal("0.00")


def test_month_ranges_are_right_closed(spark):
    rows = [
        (dt.datetime(2016, 9, 1, 0, 0, 0),),
        (dt.datetime(2016, 9, 1, 0, 0, 1),),
        (dt.datetime(2016, 8, 15),),
        (dt.datetime(2016, 10, 1, 0, 0, 0),),
        (dt.datetime(2018, 11, 1, 0, 0, 0),),
        (dt.datetime(2018, 11, 1, 0, 0, 1),),
        (dt.datetime(2019, 5, 5),),
        (None,),
    ]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    out = [r[0] for r in df.select(month_range_number("ts")).collect()]
    assert out == [1, 2, 1, 2, 27, 28, 28, 1]
