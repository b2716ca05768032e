"""Silver layer: the delivered-item fact table and five cleaned tables.

``clean`` in the docstrings means every double quote removed (:func:`strip_quotes`). Nothing here
de-duplicates: repeated raw rows stay repeated, because two units of one product legitimately give
identical fact rows and dropping them would lose revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import (
    default_missing_category,
    delivery_time_days,
    profit_margin,
    strip_quotes,
    total_price,
)
from orderlake.operators.bronze import BRONZE_ORDERS_SQL
from orderlake.schemas import SILVER_SCHEMAS, conform


def silver_orders(bronze: DataFrame, items: DataFrame) -> DataFrame:
    """One row per pair of a delivered bronze order row and an item row with the same clean id.

    "Delivered" means having a (repaired) customer-delivery date, whatever the status says. The
    filter and both projections sit below the join, so only delivered orders and the needed item
    columns are shuffled; an inner equi-join never matches NULL ids.
    """
    orders = bronze.where(F.col("order_delivered_customer_date").isNotNull()).select(
        strip_quotes("order_id").alias("order_id"),
        strip_quotes("customer_id").alias("customer_id"),
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "year",
        "month",
        "day",
    )
    lines = items.select(
        strip_quotes("order_id").alias("order_id"),
        strip_quotes("product_id").alias("product_id"),
        strip_quotes("seller_id").alias("seller_id"),
        "price",
        "freight_value",
    )
    fact = orders.join(lines, "order_id", "inner").select(
        "order_id",
        "customer_id",
        "product_id",
        "seller_id",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "price",
        "freight_value",
        total_price("price", "freight_value").alias("total_price"),
        profit_margin("price", "freight_value").alias("profit_margin"),
        delivery_time_days("order_delivered_customer_date", "order_purchase_timestamp").alias(
            "delivery_time_days"
        ),
        "year",
        "month",
        "day",
    )
    return conform(fact, SILVER_SCHEMAS["silver_orders"])


def silver_customers(customers: DataFrame) -> DataFrame:
    """Both ids and the zip prefix cleaned; city and state copied exactly."""
    return customers.select(
        strip_quotes("customer_id").alias("customer_id"),
        strip_quotes("customer_unique_id").alias("customer_unique_id"),
        strip_quotes("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        "customer_city",
        "customer_state",
    )


def silver_sellers(sellers: DataFrame) -> DataFrame:
    """Id and zip prefix cleaned; city and state copied exactly, quotes included."""
    return sellers.select(
        strip_quotes("seller_id").alias("seller_id"),
        strip_quotes("seller_zip_code_prefix").alias("seller_zip_code_prefix"),
        "seller_city",
        "seller_state",
    )


def silver_products(products: DataFrame) -> DataFrame:
    """Clean id and a category that is never missing; the seven size columns are dropped.

    The category itself is not quote-stripped or trimmed, so a quoted or padded category stays a
    category of its own.
    """
    return products.select(
        strip_quotes("product_id").alias("product_id"),
        default_missing_category("product_category_name").alias("product_category_name"),
    )


def silver_order_payments(payments: DataFrame) -> DataFrame:
    """Payment rows and their summed value per clean order id, delivered or not.

    Counts rows, not instalments. Map-side partial aggregation keeps the shuffle to one row per
    order id and task. The sum must fit ``decimal(10,2)``; the ANSI cast raises if it does not.
    """
    rolled = payments.groupBy(strip_quotes("order_id").alias("order_id")).agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("payment_value").alias("total_payment_value"),
    )
    return conform(rolled, SILVER_SCHEMAS["silver_order_payments"])


def silver_order_reviews(reviews: DataFrame) -> DataFrame:
    """Clean review and order ids with the score; text and dates dropped, nothing de-duplicated."""
    return reviews.select(
        strip_quotes("review_id").alias("review_id"),
        strip_quotes("order_id").alias("order_id"),
        "review_score",
    )


# DuckDB forms over the raw views, composed as CTEs by the queries built on them.
SILVER_ORDERS_SQL = f"""
WITH bronze AS ({BRONZE_ORDERS_SQL}),
o AS (
    SELECT replace(order_id, '"', '') AS order_id, replace(customer_id, '"', '') AS customer_id,
           order_status, order_purchase_timestamp, order_delivered_customer_date, year, month, day
    FROM bronze WHERE order_delivered_customer_date IS NOT NULL
),
i AS (
    SELECT replace(order_id, '"', '') AS order_id, replace(product_id, '"', '') AS product_id,
           replace(seller_id, '"', '') AS seller_id, price, freight_value
    FROM order_items
)
SELECT o.order_id, o.customer_id, i.product_id, i.seller_id, o.order_status,
       o.order_purchase_timestamp, o.order_delivered_customer_date, i.price, i.freight_value,
       CAST(i.price + i.freight_value AS DECIMAL(10,2)) AS total_price,
       CAST(i.price - i.freight_value AS DECIMAL(10,2)) AS profit_margin,
       CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE),
                      CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_time_days,
       o.year, o.month, o.day
FROM o JOIN i ON o.order_id = i.order_id
"""

SILVER_CUSTOMERS_SQL = """
SELECT replace(customer_id, '"', '') AS customer_id,
       replace(customer_unique_id, '"', '') AS customer_unique_id,
       replace(customer_zip_code_prefix, '"', '') AS customer_zip_code_prefix,
       customer_city, customer_state
FROM shop_customers
"""

SILVER_SELLERS_SQL = """
SELECT replace(seller_id, '"', '') AS seller_id,
       replace(seller_zip_code_prefix, '"', '') AS seller_zip_code_prefix,
       seller_city, seller_state
FROM sellers
"""

SILVER_PRODUCTS_SQL = """
SELECT replace(product_id, '"', '') AS product_id,
       CASE WHEN product_category_name IS NULL OR rtrim(product_category_name, ' ') = ''
            THEN 'unknown' ELSE product_category_name END AS product_category_name
FROM products
"""

SILVER_ORDER_PAYMENTS_SQL = """
SELECT replace(order_id, '"', '') AS order_id, CAST(count(*) AS INTEGER) AS payment_count,
       CAST(sum(payment_value) AS DECIMAL(10,2)) AS total_payment_value
FROM order_payments GROUP BY 1
"""

SILVER_ORDER_REVIEWS_SQL = """
SELECT replace(review_id, '"', '') AS review_id, replace(order_id, '"', '') AS order_id, review_score
FROM order_reviews
"""
