"""Buyers followed from the month of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import month_index
from orderlake.operators.silver import SILVER_CUSTOMERS_SQL, SILVER_ORDERS_SQL


def monthly_purchases(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person, purchase month and order: what was spent, NULL if no price is known.

    Items without a purchase time and buyers without a person are left out. Store the result: a person's first
    month and the later ones are both taken from it.
    """
    pairs = customers.select("customer_id", "customer_unique_id").where("customer_unique_id is not null").distinct()
    return (
        fact.where(F.col("order_purchase_timestamp").isNotNull())
        .join(pairs, "customer_id")
        .groupBy(
            F.col("customer_unique_id").alias("person"),
            F.trunc("order_purchase_timestamp", "month").alias("month"),
            "order_id",
        )
        .agg(F.sum("total_price").cast("decimal(38,2)").alias("spend"))
    )


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Per month of first purchase and number of months since: who bought again and what they spent."""
    firsts = purchases.groupBy("person").agg(F.min("month").alias("cohort_month"))
    sizes = firsts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))

    def months(c: str):
        return month_index(F.year(c), F.month(c))

    return (
        purchases.join(firsts, "person")
        .groupBy("cohort_month", (months("month") - months("cohort_month")).cast("int").alias("months_since"))
        .agg(
            F.count_distinct("person").alias("buyers"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("spend").cast("decimal(38,2)").alias("spend"),
        )
        .join(sizes, "cohort_month")
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "buyers",
            "orders",
            "spend",
            (F.col("buyers") / F.col("cohort_size")).alias("retention"),
        )
    )


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH c AS (SELECT DISTINCT customer_id, customer_unique_id AS person FROM ({SILVER_CUSTOMERS_SQL})
           WHERE customer_unique_id IS NOT NULL),
f AS (SELECT person, order_id, total_price, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS m
      FROM ({SILVER_ORDERS_SQL}) JOIN c USING (customer_id) WHERE order_purchase_timestamp IS NOT NULL),
k AS (SELECT person, min(m) AS cohort_month FROM f GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM k GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT person) AS buyers, count(DISTINCT order_id) AS orders,
       CAST(sum(total_price) AS DECIMAL(38,2)) AS spend, count(DISTINCT person) / cohort_size AS retention
FROM f JOIN k USING (person) JOIN s USING (cohort_month) GROUP BY 1, 2, 3
"""
