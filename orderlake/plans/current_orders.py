"""The stored current-state orders table, into which new order rows are merged by order id.

Orders lie in hash buckets, and a merge rewrites only the buckets that it has rows for. Each bucket has two
slots: a merge reads the newer one and writes the other, so what it reads stays whole until the new rows are in
place, and a merge that failed part way can be run again under its number. The number of buckets doubles with
the table, which then is rewritten once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from orderlake.functions.columns import REPAIRED_DATE_COLUMNS
from orderlake.operators.current_state import ORDER_COLUMNS, clean_order_rows, latest_order_state
from orderlake.schemas import RAW_SCHEMAS
from orderlake.sources.layers import read_or_empty

ROWS_PER_BUCKET = 1_000_000
_STORED = StructType(
    RAW_SCHEMAS["shop_orders"].fields
    + [StructField("merge", LongType())]
    + [StructField(c, IntegerType()) for c in ("buckets", "bucket", "slot")]
)


def _newest(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The stored rows of each bucket's newest slot, of merges numbered below ``before`` if given."""
    rows = read_or_empty(spark, table, _STORED)
    if before is not None:
        rows = rows.where(F.col("merge") < before)
    slots = rows.groupBy("buckets", "bucket").agg(F.max_by("slot", "merge").alias("slot")).collect()
    buckets = max((s.buckets for s in slots), default=0)
    newest = F.lit(False)
    for slot in (0, 1):
        held = [s.bucket for s in slots if s.buckets == buckets and s.slot == slot]
        newest |= (F.col("slot") == slot) & F.col("bucket").isin(held)
    return rows.where((F.col("buckets") == buckets) & newest)


def read_current_orders(spark: SparkSession, table: str) -> DataFrame:
    """One row per clean order id: its most advanced snapshot among all rows merged so far."""
    return _newest(spark, table).select(*ORDER_COLUMNS)


def last_merge_changes(spark: SparkSession, table: str) -> DataFrame:
    """What the last merge did to each stored order: 'inserted', 'updated' or 'unchanged'.

    An order is updated if its status or one of its stage dates differs. The rows from before the merge still lie in
    the buckets' other slots until the next one, so store the result before merging again.
    """
    last = read_or_empty(spark, table, _STORED).agg(F.max("merge")).first()[0]
    watched = ["order_status", *REPAIRED_DATE_COLUMNS]
    before = _newest(spark, table, before=last).select("order_id", F.struct(*watched).alias("old"))
    after = read_current_orders(spark, table).select("order_id", F.struct(*watched).alias("new"))
    change = (
        F.when(F.col("old").isNull(), "inserted").when(F.col("old") == F.col("new"), "unchanged").otherwise("updated")
    )
    return after.join(before, "order_id", "left").select(
        "order_id",
        change.alias("change"),
        F.col("old.order_status").alias("status_before"),
        F.col("new.order_status").alias("status_after"),
        F.col("old.order_delivered_customer_date").alias("delivered_before"),
        F.col("new.order_delivered_customer_date").alias("delivered_after"),
    )


def merge_orders(
    spark: SparkSession,
    table: str,
    raw_orders: DataFrame,
    merge: int | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> None:
    """Merge raw order rows into the table under the folder ``table``; an older snapshot changes nothing.

    ``merge`` numbers the merges in rising order. Only the last one can be repeated; by default a merge gets the
    next number.
    """
    last = read_or_empty(spark, table, _STORED).agg(F.max("merge")).first()[0]
    if merge is None:
        merge = 0 if last is None else last + 1
    elif last is not None and last > merge:
        raise ValueError(f"merge {merge} is older than the stored merge {last}")
    new = clean_order_rows(raw_orders)
    stored = _newest(spark, table, before=merge)
    layout = stored.agg(F.max("buckets"), F.count(F.lit(1))).first()
    buckets = layout[0] or 1
    rows = layout[1] + new.count()
    grown = buckets
    while grown * rows_per_bucket < rows:
        grown *= 2
    bucket = F.pmod(F.xxhash64("order_id"), F.lit(grown)).cast("int")
    if grown == buckets:
        touched = [r[0] for r in new.select(bucket).distinct().collect()]
        stored = stored.where(F.col("bucket").isin(touched))
        slots = stored.select("bucket", (1 - F.col("slot")).alias("slot")).distinct().collect()
        upper = [s.bucket for s in slots if s.slot == 1]
    else:
        upper = []
    merged = latest_order_state(stored.select(*ORDER_COLUMNS).unionByName(new.select(*ORDER_COLUMNS)))
    (
        merged.withColumns({"merge": F.lit(merge).cast("long"), "bucket": bucket})
        .withColumn("slot", F.col("bucket").isin(upper).cast("int"))
        .hint("rebalance", "bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket", "slot")
        .parquet(f"{table}/buckets={grown}")
    )
