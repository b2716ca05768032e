"""One row per delivered order with its buyer, items, payments, reviews and punctuality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import PLACEHOLDER_DATE, delivery_time_days, strip_quotes
from orderlake.operators.current_state import (
    CUSTOMERS_DEDUP_SQL,
    REVIEWS_DEDUP_SQL,
    clean_order_rows,
    customers_dedup,
    latest_order_state_by,
    latest_state_sql,
    reviews_dedup,
)
from orderlake.operators.silver import silver_customers
from orderlake.schemas import ORDER_MART, conform

def _distinct_rows(rows: DataFrame, ids: list[str]) -> DataFrame:
    """Rows that are equal once their ids are clean count once."""
    return rows.withColumns({c: strip_quotes(c) for c in ids}).where(F.col("order_id").isNotNull()).distinct()


def order_mart(
    orders: DataFrame, items: DataFrame, customers: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """The current state of each delivered order with items, and all that other raw tables say of it.

    Every input is reduced to one row per key before it is joined, so loading rows twice changes nothing. An order
    without known buyer, payment or score has NULL there; a total is NULL if nothing was added up.
    """
    current = latest_order_state_by(
        clean_order_rows(orders), ["customer_id", "order_purchase_timestamp", "order_estimated_delivery_date"]
    ).where(F.col("order_delivered_customer_date").isNotNull())
    sold = (
        _distinct_rows(items, ["order_id", "product_id", "seller_id"])
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count_distinct("seller_id").alias("sellers"),
            F.sum(F.col("price") + F.col("freight_value")).alias("items_total"),
        )
    )
    paid = _distinct_rows(payments, ["order_id"]).groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    scores = reviews_dedup(reviews).groupBy("order_id").agg(F.avg("review_score").alias("mean_score"))
    buyers = customers_dedup(silver_customers(customers)).select("customer_id", "customer_unique_id", "customer_state")
    promised = F.nullif(F.to_date("order_estimated_delivery_date"), F.to_date(F.lit(PLACEHOLDER_DATE)))
    joined = (
        current.join(sold, "order_id")
        .join(paid, "order_id", "left")
        .join(scores, "order_id", "left")
        .join(buyers, "customer_id", "left")
        .withColumns(
            {
                "delivery_time_days": delivery_time_days("order_delivered_customer_date", "order_purchase_timestamp"),
                "late": F.to_date("order_delivered_customer_date") > promised,
                "year": F.year("order_purchase_timestamp"),
                "month": F.month("order_purchase_timestamp"),
            }
        )
    )
    return conform(joined, ORDER_MART)


ORDER_MART_SQL = f"""
WITH o AS ({latest_state_sql("customer_id ASC NULLS LAST, order_purchase_timestamp ASC NULLS LAST, "
                             "order_estimated_delivery_date ASC NULLS LAST")}),
i AS (SELECT DISTINCT replace(order_id, '"', '') AS order_id, order_item_id, replace(product_id, '"', '') AS product_id,
             replace(seller_id, '"', '') AS seller_id, shipping_limit_date, price, freight_value FROM order_items),
p AS (SELECT DISTINCT replace(order_id, '"', '') AS order_id, payment_sequential, payment_type, payment_installments,
             payment_value FROM order_payments),
si AS (SELECT order_id, count(*) AS items, count(DISTINCT seller_id) AS sellers,
              CAST(sum(price + freight_value) AS DECIMAL(38,2)) AS items_total FROM i GROUP BY 1),
sp AS (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(38,2)) AS paid FROM p GROUP BY 1),
sr AS (SELECT order_id, avg(review_score) AS mean_score FROM ({REVIEWS_DEDUP_SQL}) GROUP BY 1)
SELECT o.order_id, o.customer_id, c.customer_unique_id, c.customer_state, o.order_purchase_timestamp,
       CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE),
                      CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_time_days,
       CAST(o.order_delivered_customer_date AS DATE)
         > NULLIF(CAST(o.order_estimated_delivery_date AS DATE), DATE '1899-12-30') AS late,
       items, sellers, items_total, paid, mean_score,
       CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year,
       CAST(month(o.order_purchase_timestamp) AS INTEGER) AS month
FROM o JOIN si ON si.order_id = o.order_id LEFT JOIN sp ON sp.order_id = o.order_id
LEFT JOIN sr ON sr.order_id = o.order_id LEFT JOIN ({CUSTOMERS_DEDUP_SQL}) c ON c.customer_id = o.customer_id
WHERE o.order_delivered_customer_date IS NOT NULL
"""
