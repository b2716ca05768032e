"""Both models find a signal planted in made-up rows; the daily counts drop exactly the too-late rows."""

import datetime as dt

from pyspark.sql import functions as F

from orderlake.operators.models import delivery_days_model, low_review_risk_model
from orderlake.schemas import RAW_SCHEMAS
from orderlake.streaming.jobs import daily_orders_with_cutoff, run_until_caught_up


def test_slow_seller_is_predicted_slow(spark):
    slow = F.col("id") % 2 == 0
    features = spark.range(2000).select(
        F.col("id").cast("string").alias("order_id"),
        F.lit(2017).alias("year"),
        F.when(F.col("id") < 1800, 1).otherwise(2).alias("month"),
        F.when(slow, "slow").otherwise("fast").alias("seller_id"),
        *[F.lit("SP").alias(c) for c in ("seller_state", "customer_state", "product_category_name")],
        (F.col("id") % 7).cast("double").alias("price"),
        F.lit(1.0).alias("freight"),
        (F.when(slow, 20.0).otherwise(5.0) + F.col("id") % 3).alias("label"),
        F.when(F.col("id") < 1800, 1).otherwise(2).alias("__m"),
    )
    got = delivery_days_model(features).collect()
    assert len(got) == 200
    assert all(abs(r.actual_days - r.predicted_days) < 4 for r in got)


def test_late_orders_are_risky(spark):
    late = F.col("id") % 4 == 0
    features = spark.range(2000).select(
        F.col("id").cast("string").alias("order_id"),
        late.cast("double").alias("late"),
        F.when(late, 3.0).otherwise(0.0).alias("days_late"),
        F.array(F.lit("seller s"), F.lit("category c")).alias("parts"),
        (late & (F.col("id") % 5 != 0)).cast("double").alias("label"),
    )
    got = low_review_risk_model(features).collect()
    assert 300 < len(got) < 500
    assert all(r.p_low_score > 0.6 if r.late else r.p_low_score < 0.2 for r in got)


def test_daily_counts_drop_rows_past_the_allowed_lateness(spark, tmp_path):
    folders = [str(tmp_path / name) for name in ("in", "out", "checkpoint")]

    def arrive(*days):
        rows = [("o", "c", "created", dt.datetime(2017, 1, d, 12), None, None, None, None) for d in days]
        spark.createDataFrame(rows, RAW_SCHEMAS["shop_orders"]).coalesce(1).write.mode("append").parquet(folders[0])
        run_until_caught_up(daily_orders_with_cutoff(spark, *folders))

    arrive(1, 1, 10)
    arrive(1, 9, 20)  # the first day is closed by now, the ninth is not
    got = {r.day.day: r.orders for r in spark.read.parquet(folders[1]).collect()}
    assert got == {1: 2, 9: 1, 10: 1}
