"""Layer storage, month layout pruning, estimate error bounds and sample reproducibility."""

import contextlib
import io
import math
import os

from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.operators import approx
from orderlake.schemas import SILVER_SCHEMAS
from orderlake.sources.layers import LayerStore, scratch_root


def _dir(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_layer_store_overwrites_rather_than_appends(spark, small_dir):
    store = LayerStore(spark, scratch_root(spark, "test-store"))
    fact = jobs.silver_orders_build(spark, small_dir)
    store.write(fact, "silver", "orders")
    store.write(fact, "silver", "orders")
    back = store.read("silver", "orders", SILVER_SCHEMAS["silver_orders"])
    assert back.schema == SILVER_SCHEMAS["silver_orders"]
    assert back.count() == fact.count()
    assert back.exceptAll(fact).count() == 0


def test_timestamps_do_not_move_with_session_time_zone(spark, small_dir):
    store = LayerStore(spark, scratch_root(spark, "test-tz"))
    fact = jobs.silver_orders_build(spark, small_dir)
    before = sorted(r[0] for r in fact.select("order_purchase_timestamp").collect() if r[0])
    store.write(fact, "silver", "orders")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        back = store.read("silver", "orders", SILVER_SCHEMAS["silver_orders"])
        after = sorted(r[0] for r in back.select("order_purchase_timestamp").collect() if r[0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_month_read_scans_only_its_folder(spark, small_dir):
    df = jobs.month_partition_read(spark, small_dir)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    plan = out.getvalue()
    assert "PartitionFilters" in plan and "year" in plan
    rows = df.collect()
    assert rows and all(r.year == 2017 and r.month == 11 for r in rows)
    bronze = jobs.bronze_orders_build(spark, small_dir)
    assert df.count() == bronze.where("year = 2017 and month = 11").count()


def test_month_layout_counts_every_row(spark, small_dir):
    counts = jobs.write_month_partitioned(spark, small_dir)
    total = counts.agg(F.sum("rows")).first()[0]
    assert total == jobs.bronze_orders_build(spark, small_dir).count()


def test_distinct_estimates_within_bound(spark):
    sf = _dir("sf0.01")
    est = jobs.approx_orders_per_state(spark, sf)
    exact = jobs.kpi_orders_per_state(spark, sf).select(
        F.col("dimension_value").alias("customer_state"), "year", "month", F.col("metric_value").alias("exact")
    )
    joined = est.join(exact, ["customer_state", "year", "month"], "full_outer").collect()
    assert all(r.est_orders is not None and r.exact is not None for r in joined)
    assert all(abs(r.est_orders - float(r.exact)) <= 0.05 * float(r.exact) + 1 for r in joined)


def test_quantiles_are_observed_values_near_their_rank(spark):
    sf = _dir("sf0.01")
    got = {r.product_category_name: r for r in jobs.approx_delivery_quantiles_by_category(spark, sf).collect()}
    rows = (
        jobs.gold_rolling_avg_delivery(spark, sf)
        .where(F.col("delivery_time_days").isNotNull())
        .groupBy("product_category_name")
        .agg(F.sort_array(F.collect_list("delivery_time_days")).alias("v"))
        .collect()
    )
    for r in rows:
        values = r.v
        g = got[r.product_category_name]
        assert g.items == len(values)
        for q, p in ((0.5, g.p50), (0.9, g.p90)):
            allowed = 0.01 * len(values) + 1
            off = {v: abs(values.index(v) + 1 - q * len(values)) for v in set(values)}
            if min(off.values()) <= allowed:
                assert off[p] <= allowed
            else:  # long ties leave no such value
                assert p == values[max(0, math.ceil(q * len(values)) - 1)]


def test_sample_is_reproducible_whole_orders_and_near_one_percent(spark):
    sf = _dir("sf0.1")
    fact = jobs.silver_orders_build(spark, sf)
    a = approx.sample_orders(fact, 0.01, seed=42)
    b = approx.sample_orders(fact.repartition(13), 0.01, seed=42)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    sampled_ids = a.select("order_id").distinct()
    whole = fact.join(sampled_ids, "order_id", "left_semi")
    assert whole.count() == a.count()
    per_month = fact.groupBy("year", "month").agg(F.count_distinct("order_id").alias("m"))
    got = a.groupBy("year", "month").agg(F.count_distinct("order_id").alias("s"))
    for r in per_month.join(got, ["year", "month"], "left").collect():
        s = r.s or 0
        assert abs(s - 0.01 * r.m) <= 4 * math.sqrt(0.01 * r.m) + 1


def test_top_products_are_the_largest_counts(spark, small_dir):
    top = jobs.approx_top_products(spark, small_dir).collect()
    fact = jobs.silver_orders_build(spark, small_dir)
    counts = sorted((r[1] for r in fact.groupBy("product_id").count().collect()), reverse=True)
    assert sorted((r.est_items for r in top), reverse=True) == counts[:20]


def test_models_score_the_latest_month_and_held_out_orders(spark):
    sf = _dir("sf0.01")
    days = jobs.delivery_days_model(spark, sf)
    latest = days.select("year", "month").distinct().collect()
    assert len(latest) == 1 and days.count() > 0
    mae = days.agg(F.avg(F.abs(F.col("actual_days") - F.col("predicted_days")))).first()[0]
    constant = jobs.silver_orders_build(spark, sf).agg(F.avg("delivery_time_days")).first()[0]
    assert mae <= days.agg(F.avg(F.abs(F.col("actual_days") - constant))).first()[0]
    risk = jobs.low_review_risk_model(spark, sf)
    probs = [r.p_low_score for r in risk.collect()]
    assert probs and all(0.0 <= p <= 1.0 for p in probs)


def test_results_do_not_depend_on_session_time_zone(spark, small_dir):
    names = ["gold_kpi_summary", "gold_rolling_avg_delivery", "gold_cumulative_sales", "month_range_bucket"]
    old = spark.conf.get("spark.sql.session.timeZone")
    results = {}
    for tz in ("UTC", "Asia/Tokyo", "America/Sao_Paulo"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        try:
            results[tz] = {n: sorted(map(str, getattr(jobs, n)(spark, small_dir).collect())) for n in names}
        finally:
            spark.conf.set("spark.sql.session.timeZone", old)
    assert results["UTC"] == results["Asia/Tokyo"] == results["America/Sao_Paulo"]
