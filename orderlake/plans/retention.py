"""Deletion of people who stopped buying from every stored table, as data-retention rules ask.

The rows are first written beside the bronze tables, each marked as removed or not. Only when all of them are complete
are the bronze tables replaced, and a small stored record says which of the two steps was reached. A purge that stopped part way is
finished by the next one, so no run leaves a person in some tables and not in others.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import strip_quotes
from orderlake.plans.pipeline import read_bronze, run_reports, write_gold, write_silver
from orderlake.schemas import MONTH_PARTITIONED
from orderlake.sources.layers import COMPRESSION, LayerStore, read_or_empty

PURGED_TABLES = ("shop_customers", "shop_orders", "order_items", "order_payments", "order_reviews")
COUNTS = "table_name string, rows_removed bigint, rows_left bigint, replaced boolean"


def inactive_people(customers: DataFrame, orders: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """People who have orders, all of them purchased before ``cutoff``; an unknown purchase time counts as recent.

    Orders of any status count. Both tables need clean ids.
    """
    recent = F.max(F.coalesce(F.col("order_purchase_timestamp") >= F.lit(cutoff).cast("timestamp_ntz"), F.lit(True)))
    return (
        customers.select("customer_id", "customer_unique_id").where("customer_unique_id is not null")
        .join(orders.groupBy("customer_id").agg(recent.alias("recent")), "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.max("recent").alias("recent"))
        .where(~F.col("recent"))
        .select("customer_unique_id")
    )


def _marked(rows: DataFrame, c: str, removed: DataFrame) -> DataFrame:
    """``rows`` with a flag ``removed``, set where the clean value of column ``c`` is in ``removed``."""
    keys = removed.select(F.col(removed.columns[0]).alias("_key"), F.lit(True).alias("removed"))
    marked = rows.withColumn("_key", strip_quotes(c)).join(keys, "_key", "left").drop("_key")
    return marked.withColumn("removed", F.coalesce("removed", F.lit(False)))


def _gone(marked: DataFrame, c: str) -> DataFrame:
    """Clean values of column ``c`` that stand in removed rows and in no remaining one."""
    return marked.groupBy(strip_quotes(c).alias(c)).agg(F.min("removed").alias("all")).where("all").select(c)


def _marked_rows(store: LayerStore, name: str) -> DataFrame:
    return store.spark.read.parquet(f"{store.root}/purge/{name}")


def _replace_bronze(store: LayerStore) -> None:
    """Put the remaining rows, written beside the bronze tables, in their place."""
    for name in PURGED_TABLES:
        layout = MONTH_PARTITIONED if name == "shop_orders" else ()
        store.write(_marked_rows(store, name).where(~F.col("removed")).drop("removed"), "bronze", name, layout)


def purge_inactive(store: LayerStore, cutoff: dt.datetime) -> DataFrame:
    """Remove people without purchases since ``cutoff`` from the stored tables; rows removed and left per table.

    An order goes if its buyer record is gone from the customers table altogether, and items, payments and reviews
    go if their order is. Other rows stay as they are, repeated and orphaned ones included. The silver and gold
    tables and the reports are then built anew from what remains.
    """
    spark, record = store.spark, f"{store.root}/purge/record"
    if not read_or_empty(spark, record, COUNTS).where("not replaced").isEmpty():
        _replace_bronze(store)

    def keep(name: str, marked: DataFrame) -> DataFrame:
        marked.write.mode("overwrite").option("compression", COMPRESSION).parquet(f"{store.root}/purge/{name}")
        return _marked_rows(store, name)

    customers, orders = read_bronze(store, "shop_customers"), read_bronze(store, "shop_orders")
    people = inactive_people(
        customers.withColumns({c: strip_quotes(c) for c in ("customer_id", "customer_unique_id")}),
        orders.withColumn("customer_id", strip_quotes("customer_id")),
        cutoff,
    )
    marked = {"shop_customers": keep("shop_customers", _marked(customers, "customer_unique_id", people))}
    buyers = _gone(marked["shop_customers"], "customer_id")
    marked["shop_orders"] = keep("shop_orders", _marked(orders, "customer_id", buyers))
    gone = _gone(marked["shop_orders"], "order_id")
    for name in PURGED_TABLES[2:]:
        marked[name] = keep(name, _marked(read_bronze(store, name), "order_id", gone))

    counts = reduce(
        DataFrame.unionByName,
        [
            rows.agg(
                F.lit(name).alias("table_name"),
                F.count_if("removed").alias("rows_removed"),
                F.count_if(~F.col("removed")).alias("rows_left"),
            )
            for name, rows in marked.items()
        ],
    ).collect()
    for replaced in (False, True):
        if replaced:
            _replace_bronze(store)
        spark.createDataFrame([(*row, replaced) for row in counts], COUNTS).write.mode("overwrite").parquet(record)
    write_silver(store)
    write_gold(store)
    run_reports(store)
    return spark.createDataFrame(counts, COUNTS.removesuffix(", replaced boolean"))


INACTIVE_BUYER_PURGE_SQL = """
WITH c AS (SELECT replace(customer_id, '"', '') AS cid, replace(customer_unique_id, '"', '') AS person
           FROM shop_customers),
o AS (SELECT replace(order_id, '"', '') AS oid, replace(customer_id, '"', '') AS cid,
             coalesce(order_purchase_timestamp >= TIMESTAMP '2017-07-01', true) AS recent FROM shop_orders),
people AS (SELECT person FROM c JOIN o USING (cid) WHERE person IS NOT NULL GROUP BY 1 HAVING NOT bool_or(recent)),
c2 AS (SELECT cid, coalesce(person IN (FROM people), false) AS gone FROM c),
buyers AS (SELECT cid FROM c2 WHERE cid IS NOT NULL GROUP BY 1 HAVING bool_and(gone)),
o2 AS (SELECT oid, coalesce(cid IN (FROM buyers), false) AS gone FROM o),
orders AS (SELECT oid FROM o2 WHERE oid IS NOT NULL GROUP BY 1 HAVING bool_and(gone)),
t AS (SELECT 'shop_customers' AS table_name, gone FROM c2
      UNION ALL SELECT 'shop_orders', gone FROM o2
      UNION ALL SELECT 'order_items', coalesce(replace(order_id, '"', '') IN (FROM orders), false) FROM order_items
      UNION ALL SELECT 'order_payments', coalesce(replace(order_id, '"', '') IN (FROM orders), false)
      FROM order_payments
      UNION ALL SELECT 'order_reviews', coalesce(replace(order_id, '"', '') IN (FROM orders), false)
      FROM order_reviews)
SELECT table_name, count(*) FILTER (gone) AS rows_removed, count(*) FILTER (NOT gone) AS rows_left FROM t GROUP BY 1
"""
