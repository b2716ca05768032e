from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F

from orderlake.functions.columns import date_parts
from orderlake.operators import gold
from orderlake.schemas import SILVER_SCHEMAS
from orderlake.streaming.jobs import cumulative_sales_stream, run_until_caught_up

SCHEMA = SILVER_SCHEMAS["silver_orders"]

# Made-up purchases (customer, order, time, price), in the order in which they arrive.
ARRIVALS = [
    [("ann", "1", datetime(2017, 1, 5), 10), ("ann", "2", datetime(2017, 2, 5), 20), (None, "3", datetime(2017, 1, 9), 1)],
    [("ann", "4", datetime(2017, 3, 1), 5), ("ann", "4", datetime(2017, 3, 1), 7), (None, "5", datetime(2017, 3, 2), 2)],
    # One late purchase, and a price that is missing.
    [("ann", "6", datetime(2017, 1, 20), 100), ("bob", "7", datetime(2017, 4, 1), None)],
    [("ann", "8", None, 1000)],
]


def facts(spark, purchases):
    rows = spark.createDataFrame(
        purchases, "customer_id string, order_id string, order_purchase_timestamp timestamp_ntz, total_price int"
    ).withColumns(date_parts("order_purchase_timestamp"))
    missing = [f.name for f in SCHEMA if f.name not in rows.columns]
    rows = rows.withColumns({name: F.lit(None) for name in missing})
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMA])


def test_totals_stay_right_and_settled_months_untouched(spark, tmp_path):
    source, output = str(tmp_path / "fact"), str(tmp_path / "gold")
    seen, files = [], []
    for purchases in ARRIVALS:
        facts(spark, purchases).coalesce(1).write.mode("append").parquet(source)
        run_until_caught_up(cumulative_sales_stream(spark, source, output, str(tmp_path / "chk"), buckets=1))
        seen += purchases
        expected = gold.cumulative_sales(facts(spark, seen))
        got = spark.read.parquet(f"{output}/totals").select(expected.columns)
        assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
        files.append({f for f in Path(output, "totals").rglob("*.parquet")})
    kept = {f.parent.name for f in files[0] & files[1]}
    assert kept == {"period=201701", "period=201702"}
    assert not files[1] & files[2]
