"""How rows are picked, moved and stored; all rows are made up for the tests."""

from pyspark.sql import functions as F
from orderlake.operators.windows import moving_mean
from orderlake.plans.quality_gate import with_outcome
from orderlake.sources.layers import LayerStore


def test_gate_takes_all_rows_along_one_path(spark):
    rows = spark.createDataFrame([("a", "x"), ('"a"', "x"), ("a", "x"), (None, "x")], "seller_id string, city string")
    marked = with_outcome(rows, ("seller_id",), {})
    assert "Union" not in marked._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r.outcome for r in marked.collect()) == ["accepted", "null_key", "repeated", "repeated"]


def test_stored_tables_are_compressed_well(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    store.write(spark.range(5).selectExpr("sha2(cast(id as string), 256) id"), "silver", "ids")
    store.replace_partition(spark.range(5).selectExpr("id", "1 month"), "gold", "months", {"month": 1})
    assert len(list(tmp_path.rglob("*.zstd.parquet"))) == len(list(tmp_path.rglob("*.parquet"))) > 1


def test_moving_mean_moves_rows_once_for_tails_and_once_for_means(spark):
    rows = spark.range(100).selectExpr("id % 3 k", "id at", "cast(id as int) days")
    means = moving_mean(rows, "k", [F.col("at")], "days", "mean", F.floor(F.col("at") / 10))
    plan = means._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.split("\n") if "Exchange hashpartitioning(k" in line and "__bucket" in line]
    assert len(moved) == 2
