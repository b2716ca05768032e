"""When sales become known and when their money comes in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import month_index, strip_quotes
from orderlake.operators.current_state import latest_state_sql
from orderlake.operators.silver import SILVER_ORDERS_SQL


def month_sales_completion(fact: DataFrame) -> DataFrame:
    """Per purchase month and number of months since: the sales delivered by then, and their share of all.

    A delivery dated before the purchase month counts for that month.
    """

    def months(c: str) -> Column:
        return month_index(F.year(c), F.month(c))

    since = F.greatest(months("order_delivered_customer_date") - months("order_purchase_timestamp"), F.lit(0))
    monthly = (
        fact.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(F.trunc("order_purchase_timestamp", "month").alias("purchase_month"), since.alias("months_since"))
        .agg(F.coalesce(F.sum("total_price"), F.lit(0)).alias("sales"))
    )
    # A purchase month has a row for each later month at most.
    month = Window.partitionBy("purchase_month")
    known, final = F.sum("sales").over(month.orderBy("months_since")), F.sum("sales").over(month)
    return monthly.select(
        "purchase_month",
        "months_since",
        known.cast("decimal(38,2)").alias("sales_known"),
        final.cast("decimal(38,2)").alias("final_sales"),
        (known.cast("double") / F.nullif(final.cast("double"), F.lit(0.0))).alias("completion"),
    )


def installment_cash_flow(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments spread over their instalments: what falls due per payment type and month, and what is owed after it.

    The first instalment is due in the month of purchase. ``orders`` has one row per clean order id. Amounts are
    whole cents that add up to the payment.
    """
    count = F.greatest(F.coalesce("payment_installments", F.lit(1)), F.lit(1)).cast("bigint")
    bought = orders.select("order_id", F.to_date(F.trunc("order_purchase_timestamp", "month")).alias("bought"))
    spread = (
        payments.where(F.col("payment_value").isNotNull())
        .select(
            strip_quotes("order_id").alias("order_id"),
            "payment_type",
            (F.col("payment_value") * 100).cast("bigint").alias("cents"),
            count.alias("n"),
        )
        .join(bought, "order_id", "left")
        .groupBy("payment_type", "bought", "cents", "n")
        .agg(F.count(F.lit(1)).alias("payments"))
        .withColumn("k", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n"))))
        .withColumn("amount", F.expr("payments * (cents * k div n - cents * (k - 1) div n)"))
        .withColumn("due_month", F.add_months("bought", (F.col("k") - 1).cast("int")))
    )
    due = spread.groupBy("payment_type", "due_month").agg(
        F.sum("payments").alias("installments"), F.sum("amount").alias("due")
    )
    sold = spread.groupBy("payment_type", F.col("bought").alias("due_month")).agg(F.sum("amount").alias("sold"))
    same = due["payment_type"].eqNullSafe(sold["payment_type"]) & due["due_month"].eqNullSafe(sold["due_month"])
    # All that was bought so far, less all that fell due.
    so_far = Window.partitionBy("payment_type", F.col("due_month").isNull()).orderBy("due_month")
    owed = F.sum(F.coalesce("sold", F.lit(0)) - F.col("due")).over(so_far)

    def money(cents: Column) -> Column:
        return (cents.cast("decimal(36,0)") / 100).cast("decimal(38,2)")

    return due.join(sold.select("payment_type", "due_month", "sold"), same, "left").select(
        due["payment_type"], due["due_month"], "installments", "due", "sold"
    ).select(
        "payment_type",
        "due_month",
        "installments",
        money(F.col("due")).alias("amount_due"),
        F.when(F.col("due_month").isNotNull(), money(owed)).alias("outstanding"),
    )


MONTH_SALES_COMPLETION_SQL = f"""
WITH f AS (SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS m, total_price,
                  greatest(0, date_diff('month', order_purchase_timestamp, order_delivered_customer_date)) AS k
           FROM ({SILVER_ORDERS_SQL}) WHERE order_purchase_timestamp IS NOT NULL),
g AS (SELECT m, k, coalesce(sum(total_price), 0) AS s FROM f GROUP BY 1, 2),
c AS (SELECT m, k, sum(s) OVER (PARTITION BY m ORDER BY k) AS known, sum(s) OVER (PARTITION BY m) AS final FROM g)
SELECT m AS purchase_month, CAST(k AS INTEGER) AS months_since, CAST(known AS DECIMAL(38,2)) AS sales_known,
       CAST(final AS DECIMAL(38,2)) AS final_sales, known::DOUBLE / nullif(final::DOUBLE, 0) AS completion FROM c
"""

INSTALLMENT_CASH_FLOW_SQL = f"""
WITH o AS ({latest_state_sql("customer_id ASC NULLS LAST, order_purchase_timestamp ASC NULLS LAST")}),
p AS (SELECT payment_type, CAST(payment_value * 100 AS BIGINT) AS v, greatest(1, coalesce(payment_installments, 1)) AS n,
             CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS m
      FROM order_payments LEFT JOIN o ON replace(order_payments.order_id, '"', '') = o.order_id
      WHERE payment_value IS NOT NULL),
i AS (SELECT *, CAST(trunc(v * k / n) - trunc(v * (k - 1) / n) AS BIGINT) AS a, CAST(m + to_months(k - 1) AS DATE) AS due
      FROM (SELECT *, unnest(generate_series(1, n))::INTEGER AS k FROM p)),
g AS (SELECT payment_type, due, count(*) AS installments, sum(a) AS a FROM i GROUP BY 1, 2)
SELECT payment_type, due AS due_month, installments, CAST(a / 100 AS DECIMAL(38,2)) AS amount_due,
       CASE WHEN due IS NOT NULL THEN (SELECT CAST(coalesce(sum(i.a), 0) / 100 AS DECIMAL(38,2)) FROM i
         WHERE i.payment_type IS NOT DISTINCT FROM g.payment_type AND i.due > g.due AND i.m <= g.due) END AS outstanding
FROM g
"""
