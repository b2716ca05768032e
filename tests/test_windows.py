"""Bucketed running totals and moving means equal the plain window over the whole key."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlake.operators.gold import day_bucket, month_bucket
from orderlake.operators.windows import moving_mean, running_total


def _rows(seed, n=400):
    rnd = random.Random(seed)
    base = dt.datetime(2017, 1, 1)
    keys = ["a", "b", None, "c"]
    out = []
    for i in range(n):
        # Few distinct times so that ties are common; some times NULL; long gaps between days.
        ts = None if rnd.random() < 0.05 else base + dt.timedelta(days=rnd.choice([0, 1, 3, 40, 41, 200]), hours=rnd.choice([0, 5]))
        value = None if rnd.random() < 0.1 else Decimal(rnd.randint(0, 5000)) / 100
        days = None if rnd.random() < 0.1 else rnd.randint(-3, 30)
        out.append((rnd.choice(keys), f"o{rnd.randint(0, 30)}", ts, value, days))
    return out


SCHEMA = "k string, order_id string, order_purchase_timestamp timestamp_ntz, v decimal(10,2), days int"


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("bucket", ["day", "month"])
def test_running_total_matches_plain_window(spark, seed, bucket):
    df = spark.createDataFrame(_rows(seed), SCHEMA).repartition(5)
    b = day_bucket() if bucket == "day" else month_bucket()
    got = running_total(df, "k", "order_purchase_timestamp", "v", "total", b)
    w = Window.partitionBy("k").orderBy("order_purchase_timestamp").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    expected = df.withColumn("total", F.sum("v").over(w).cast("decimal(10,2)"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("bucket", ["day", "month"])
@pytest.mark.parametrize("preceding", [1, 2, 4])
def test_moving_mean_matches_plain_window(spark, seed, bucket, preceding):
    df = spark.createDataFrame(_rows(seed), SCHEMA).repartition(7)
    b = day_bucket() if bucket == "day" else month_bucket()
    order = [
        F.col("order_purchase_timestamp").asc_nulls_first(),
        F.col("order_id").asc_nulls_first(),
        F.col("days").asc_nulls_first(),
    ]
    got = moving_mean(df, "k", order, "days", "m", b, preceding=preceding)
    w = Window.partitionBy("k").orderBy(*order).rowsBetween(-preceding, 0)
    expected = df.withColumn("m", F.avg(F.col("days").cast("double")).over(w))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_running_total_overflow_raises(spark):
    rows = [("a", "o1", dt.datetime(2017, 1, 1), Decimal("60000000.00"), 1),
            ("a", "o2", dt.datetime(2017, 3, 1), Decimal("60000000.00"), 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = running_total(df, "k", "order_purchase_timestamp", "v", "total", month_bucket())
    with pytest.raises(Exception):
        out.collect()
