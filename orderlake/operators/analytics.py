"""Business analytics over the silver fact table and its dimensions.

Every aggregate here groups on columns whose values are spread over many rows, relying on
map-side partial aggregation, so a hot seller, state or category costs one partial row per task
rather than a skewed shuffle. Distinct counts are planned by Spark as a partial aggregate on the
group key plus the counted column first, which spreads a hot group over many tasks as well.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlake.functions.columns import strip_quotes
from orderlake.operators.bronze import BRONZE_ORDERS_SQL
from orderlake.operators.gold import cumulative_sales, day_bucket, with_category
from orderlake.operators.silver import (
    SILVER_CUSTOMERS_SQL,
    SILVER_ORDERS_SQL,
    SILVER_PRODUCTS_SQL,
    SILVER_SELLERS_SQL,
)
from orderlake.operators.windows import running_total


def _money_sum(c: str) -> Column:
    return F.sum(c).cast("decimal(38,2)")


def with_person(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Attach the person (``customer_unique_id``) of each row's customer record (inner join)."""
    return fact.join(customers.select("customer_id", "customer_unique_id"), "customer_id", "inner")


def cumulative_sales_per_person(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Running spend per person over purchase time; equal times share one total."""
    return cumulative_sales(
        with_person(fact, customers), key="customer_unique_id", bucket=day_bucket()
    )


def customer_lifetime_summary(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person: delivered orders, items, spend and first and last purchase.

    Customer rows are reduced to distinct (customer_id, person) pairs first, so exact duplicate
    customer rows do not double items.
    """
    pairs = customers.select("customer_id", "customer_unique_id").distinct()
    return (
        fact.join(pairs, "customer_id", "inner")
        .groupBy("customer_unique_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("items"),
            _money_sum("total_price").alias("spend"),
            F.min("order_purchase_timestamp").alias("first_purchase"),
            F.max("order_purchase_timestamp").alias("last_purchase"),
        )
    )


def repeat_buyers(lifetime: DataFrame) -> DataFrame:
    """People with delivered items in two or more distinct orders."""
    return lifetime.where(F.col("orders") >= 2).select("customer_unique_id", "orders", "spend")


def sales_by_state_category_month(
    fact: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Revenue, items and orders per customer state, category and purchase month."""
    joined = with_category(fact, products).join(
        customers.select("customer_id", "customer_state"), "customer_id", "inner"
    )
    return joined.groupBy("customer_state", "product_category_name", "year", "month").agg(
        _money_sum("total_price").alias("sales"),
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
    )


def seller_monthly_scorecard(fact: DataFrame) -> DataFrame:
    """Per seller and purchase month: items, orders, revenue, freight and mean delivery days."""
    return fact.groupBy("seller_id", "year", "month").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
        _money_sum("price").alias("revenue"),
        _money_sum("freight_value").alias("freight"),
        F.avg(F.col("delivery_time_days").cast("double")).alias("mean_days"),
    )


def seller_rank_by_month(scorecard: DataFrame, top: int = 5) -> DataFrame:
    """Sellers ranked by revenue within each purchase month, keeping ranks up to ``top``.

    Ties share a rank, so more than ``top`` rows appear when ties straddle the cut. Each month
    holds one row per active seller, a bounded catalog, so the per-month window stays small.
    """
    w = Window.partitionBy("year", "month").orderBy(F.col("revenue").desc_nulls_last())
    return (
        scorecard.select("year", "month", "seller_id", "revenue", F.rank().over(w).alias("rank"))
        .where(F.col("rank") <= top)
        .select("year", "month", "rank", "seller_id", "revenue")
    )


def review_score_by_category(
    fact: DataFrame, products: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Mean review score and review count per category; an order counts once per category."""
    pairs = with_category(fact, products).select("order_id", "product_category_name").distinct()
    scored = pairs.join(reviews.select("order_id", "review_score"), "order_id", "inner")
    return scored.groupBy("product_category_name").agg(
        F.count("review_score").alias("reviews"),
        F.avg(F.col("review_score").cast("double")).alias("mean_score"),
    )


def delivered_orders_with_lateness(bronze: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct delivered order rows that have items, with whether they arrived late.

    Late means the delivery's calendar date is after the promised one. Orders whose promise is
    missing or the 1899-12-30 placeholder cannot be judged and are left out.
    """
    orders = (
        bronze.select(
            strip_quotes("order_id").alias("order_id"),
            strip_quotes("customer_id").alias("customer_id"),
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
        )
        .where(F.col("order_delivered_customer_date").isNotNull())
        .distinct()
    )
    with_items = orders.join(
        items.select(strip_quotes("order_id").alias("order_id")), "order_id", "left_semi"
    )
    promised = F.to_date("order_estimated_delivery_date")
    return with_items.where(
        promised.isNotNull() & (promised != F.lit("1899-12-30").cast("date"))
    ).withColumn("late", F.to_date("order_delivered_customer_date") > promised)


def late_delivery_by_state(lateness: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of delivered orders that arrived late, per customer state."""
    states = customers.select("customer_id", "customer_state").distinct()
    per_state = lateness.join(states, "customer_id", "inner")
    return per_state.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("late").cast("long").alias("late_orders"),
        (F.count_if("late") / F.count(F.lit(1))).cast("double").alias("late_share"),
    )


def review_score_by_lateness(lateness: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean review score of late versus on-time orders."""
    scored = lateness.join(reviews.select("order_id", "review_score"), "order_id", "inner")
    return scored.groupBy("late").agg(
        F.count("review_score").alias("reviews"),
        F.avg(F.col("review_score").cast("double")).alias("mean_score"),
    )


def payment_mix_by_month(raw_orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment rows, orders, value and mean instalments by payment type and purchase month."""
    purchases = (
        raw_orders.select(
            strip_quotes("order_id").alias("order_id"), "order_purchase_timestamp"
        )
        .where(F.col("order_id").isNotNull())
        .distinct()
    )
    paid = payments.select(
        strip_quotes("order_id").alias("order_id"),
        "payment_type",
        "payment_installments",
        "payment_value",
    ).join(purchases, "order_id", "inner")
    return paid.groupBy(
        "payment_type",
        F.year("order_purchase_timestamp").alias("year"),
        F.month("order_purchase_timestamp").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        _money_sum("payment_value").alias("value"),
        F.avg(F.col("payment_installments").cast("double")).alias("mean_installments"),
    )


def seller_handover_delay(bronze: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller, the share of items handed to the carrier after the shipping deadline."""
    orders = bronze.select(
        strip_quotes("order_id").alias("order_id"), "order_delivered_carrier_date"
    ).where(F.col("order_delivered_carrier_date").isNotNull())
    lines = items.select(
        strip_quotes("order_id").alias("order_id"),
        strip_quotes("seller_id").alias("seller_id"),
        "shipping_limit_date",
    ).where(F.col("shipping_limit_date").isNotNull())
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    return (
        orders.join(lines, "order_id", "inner")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count_if(late).cast("long").alias("late_items"),
            (F.count_if(late) / F.count(F.lit(1))).cast("double").alias("late_share"),
        )
    )


def delivery_time_distribution(fact: DataFrame) -> DataFrame:
    """Items and orders per delivery-day count, NULL and negative counts included."""
    return fact.groupBy(F.col("delivery_time_days").alias("days")).agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("order_id").alias("orders")
    )


def state_flow_matrix(fact: DataFrame, sellers: DataFrame, customers: DataFrame) -> DataFrame:
    """Items, freight and mean delivery days from each seller state to each customer state."""
    joined = fact.join(sellers.select("seller_id", "seller_state"), "seller_id", "inner").join(
        customers.select("customer_id", "customer_state"), "customer_id", "inner"
    )
    return joined.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("items"),
        _money_sum("freight_value").alias("freight"),
        F.avg(F.col("delivery_time_days").cast("double")).alias("mean_days"),
    )


def city_folding_udf():
    """A pandas UDF folding city spellings: trim, collapse inner white space, drop accents
    (Unicode canonical decomposition, combining marks removed) and lower-case.

    Built inside a function so that the worker receives its code by value and needs no import
    of this package.
    """

    def fold(names: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(name: str) -> str:
            decomposed = ud.normalize("NFD", " ".join(name.split()))
            return "".join(ch for ch in decomposed if not ud.combining(ch)).lower()

        return names.map(one, na_action="ignore")

    return F.pandas_udf(fold, StringType())


def city_name_normalised_orders(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct delivered orders per customer state and folded city name.

    Spark has no Unicode decomposition function, so folding runs in an Arrow-batched pandas UDF,
    applied only to the distinct raw city spellings (a small, bounded set) and joined back.
    """
    pairs = (
        fact.select("order_id", "customer_id")
        .join(customers.select("customer_id", "customer_state", "customer_city"), "customer_id")
        .select("customer_state", "customer_city", "order_id")
        .distinct()
    )
    spellings = (
        pairs.select("customer_city")
        .distinct()
        .where(F.col("customer_city").isNotNull())
        .withColumn("city_key", city_folding_udf()("customer_city"))
    )
    keyed = pairs.join(spellings, "customer_city", "left")
    return keyed.groupBy("customer_state", "city_key").agg(
        F.count_distinct("order_id").alias("orders")
    )


# DuckDB forms.
CUMULATIVE_SALES_PER_PERSON_SQL = f"""
WITH fact AS ({SILVER_ORDERS_SQL}), c AS ({SILVER_CUSTOMERS_SQL}),
j AS (SELECT c.customer_unique_id, f.order_id, f.order_purchase_timestamp, f.total_price
      FROM fact f JOIN c ON f.customer_id = c.customer_id)
SELECT customer_unique_id, order_id, order_purchase_timestamp, total_price,
       CAST(sum(total_price) OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp ASC NULLS FIRST
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(10,2)) AS cumulative_sales
FROM j
"""

CUSTOMER_LIFETIME_SUMMARY_SQL = f"""
WITH fact AS ({SILVER_ORDERS_SQL}),
p AS (SELECT DISTINCT customer_id, customer_unique_id FROM ({SILVER_CUSTOMERS_SQL}))
SELECT p.customer_unique_id, CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders,
       CAST(count(*) AS BIGINT) AS items, CAST(sum(f.total_price) AS DECIMAL(38,2)) AS spend,
       min(f.order_purchase_timestamp) AS first_purchase, max(f.order_purchase_timestamp) AS last_purchase
FROM fact f JOIN p ON f.customer_id = p.customer_id GROUP BY 1
"""

REPEAT_BUYERS_SQL = f"""
SELECT customer_unique_id, orders, spend FROM ({CUSTOMER_LIFETIME_SUMMARY_SQL}) WHERE orders >= 2
"""

SALES_BY_STATE_CATEGORY_MONTH_SQL = f"""
WITH fact AS ({SILVER_ORDERS_SQL}), p AS ({SILVER_PRODUCTS_SQL}), c AS ({SILVER_CUSTOMERS_SQL})
SELECT c.customer_state, p.product_category_name, f.year, f.month,
       CAST(sum(f.total_price) AS DECIMAL(38,2)) AS sales, CAST(count(*) AS BIGINT) AS items,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders
FROM fact f JOIN p ON f.product_id = p.product_id JOIN c ON f.customer_id = c.customer_id
GROUP BY 1, 2, 3, 4
"""

SELLER_MONTHLY_SCORECARD_SQL = f"""
WITH fact AS ({SILVER_ORDERS_SQL})
SELECT seller_id, year, month, CAST(count(*) AS BIGINT) AS items,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(price) AS DECIMAL(38,2)) AS revenue, CAST(sum(freight_value) AS DECIMAL(38,2)) AS freight,
       avg(CAST(delivery_time_days AS DOUBLE)) AS mean_days
FROM fact GROUP BY 1, 2, 3
"""

SELLER_RANK_BY_MONTH_SQL = f"""
WITH s AS ({SELLER_MONTHLY_SCORECARD_SQL}),
r AS (SELECT year, month, CAST(rank() OVER (PARTITION BY year, month ORDER BY revenue DESC NULLS LAST)
             AS INTEGER) AS rank, seller_id, revenue FROM s)
SELECT * FROM r WHERE rank <= 5
"""

REVIEW_SCORE_BY_CATEGORY_SQL = f"""
WITH fact AS ({SILVER_ORDERS_SQL}), p AS ({SILVER_PRODUCTS_SQL}),
pairs AS (SELECT DISTINCT f.order_id, p.product_category_name FROM fact f JOIN p ON f.product_id = p.product_id),
r AS (SELECT replace(order_id, '"', '') AS order_id, review_score FROM order_reviews)
SELECT pairs.product_category_name, CAST(count(r.review_score) AS BIGINT) AS reviews,
       avg(CAST(r.review_score AS DOUBLE)) AS mean_score
FROM pairs JOIN r ON pairs.order_id = r.order_id GROUP BY 1
"""

_LATENESS_SQL = f"""
bronze AS ({BRONZE_ORDERS_SQL}),
o AS (SELECT DISTINCT replace(order_id, '"', '') AS order_id, replace(customer_id, '"', '') AS customer_id,
             order_delivered_customer_date, order_estimated_delivery_date
      FROM bronze WHERE order_delivered_customer_date IS NOT NULL),
lt AS (SELECT o.*, CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) AS late
       FROM o WHERE order_id IN (SELECT replace(order_id, '"', '') FROM order_items)
         AND order_estimated_delivery_date IS NOT NULL
         AND CAST(order_estimated_delivery_date AS DATE) <> DATE '1899-12-30')
"""

LATE_DELIVERY_BY_STATE_SQL = f"""
WITH {_LATENESS_SQL},
c AS (SELECT DISTINCT customer_id, customer_state FROM ({SILVER_CUSTOMERS_SQL}))
SELECT c.customer_state, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_orders,
       CAST(count(*) FILTER (WHERE late) AS DOUBLE) / count(*) AS late_share
FROM lt JOIN c ON lt.customer_id = c.customer_id GROUP BY 1
"""

REVIEW_SCORE_BY_LATENESS_SQL = f"""
WITH {_LATENESS_SQL},
r AS (SELECT replace(order_id, '"', '') AS order_id, review_score FROM order_reviews)
SELECT lt.late, CAST(count(r.review_score) AS BIGINT) AS reviews, avg(CAST(r.review_score AS DOUBLE)) AS mean_score
FROM lt JOIN r ON lt.order_id = r.order_id GROUP BY 1
"""

PAYMENT_MIX_BY_MONTH_SQL = """
WITH o AS (SELECT DISTINCT replace(order_id, '"', '') AS order_id, order_purchase_timestamp
           FROM shop_orders WHERE order_id IS NOT NULL),
p AS (SELECT replace(order_id, '"', '') AS order_id, payment_type, payment_installments, payment_value
      FROM order_payments)
SELECT p.payment_type, CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year,
       CAST(month(o.order_purchase_timestamp) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS payments, CAST(count(DISTINCT p.order_id) AS BIGINT) AS orders,
       CAST(sum(p.payment_value) AS DECIMAL(38,2)) AS value,
       avg(CAST(p.payment_installments AS DOUBLE)) AS mean_installments
FROM p JOIN o ON p.order_id = o.order_id GROUP BY 1, 2, 3
"""

SELLER_HANDOVER_DELAY_SQL = f"""
WITH bronze AS ({BRONZE_ORDERS_SQL}),
o AS (SELECT replace(order_id, '"', '') AS order_id, order_delivered_carrier_date FROM bronze
      WHERE order_delivered_carrier_date IS NOT NULL),
i AS (SELECT replace(order_id, '"', '') AS order_id, replace(seller_id, '"', '') AS seller_id, shipping_limit_date
      FROM order_items WHERE shipping_limit_date IS NOT NULL)
SELECT i.seller_id, CAST(count(*) AS BIGINT) AS items,
       CAST(count(*) FILTER (WHERE o.order_delivered_carrier_date > i.shipping_limit_date) AS BIGINT) AS late_items,
       CAST(count(*) FILTER (WHERE o.order_delivered_carrier_date > i.shipping_limit_date) AS DOUBLE) / count(*)
           AS late_share
FROM o JOIN i ON o.order_id = i.order_id GROUP BY 1
"""

DELIVERY_TIME_DISTRIBUTION_SQL = f"""
WITH fact AS ({SILVER_ORDERS_SQL})
SELECT delivery_time_days AS days, CAST(count(*) AS BIGINT) AS items,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM fact GROUP BY 1
"""

STATE_FLOW_MATRIX_SQL = f"""
WITH fact AS ({SILVER_ORDERS_SQL}), s AS ({SILVER_SELLERS_SQL}), c AS ({SILVER_CUSTOMERS_SQL})
SELECT s.seller_state, c.customer_state, CAST(count(*) AS BIGINT) AS items,
       CAST(sum(f.freight_value) AS DECIMAL(38,2)) AS freight,
       avg(CAST(f.delivery_time_days AS DOUBLE)) AS mean_days
FROM fact f JOIN s ON f.seller_id = s.seller_id JOIN c ON f.customer_id = c.customer_id GROUP BY 1, 2
"""

CITY_NAME_NORMALISED_ORDERS_SQL = f"""
WITH fact AS ({SILVER_ORDERS_SQL}), c AS ({SILVER_CUSTOMERS_SQL})
SELECT c.customer_state,
       lower(strip_accents(regexp_replace(trim(c.customer_city, E' \\t\\n\\r'), '\\s+', ' ', 'g'))) AS city_key,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders
FROM fact f JOIN c ON f.customer_id = c.customer_id GROUP BY 1, 2
"""


def monthly_revenue_summary(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per purchase month: delivered orders, items, revenue, freight, people served, order value.

    Items and money come from the fact rows alone; people are counted through distinct
    (customer record, person) pairs in a second aggregate, so duplicate customer rows never
    multiply items.
    """
    money = fact.groupBy("year", "month").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        _money_sum("price").alias("revenue"),
        _money_sum("freight_value").alias("freight"),
        (F.sum("total_price").cast("double") / F.count_distinct("order_id")).alias("mean_order_value"),
    )
    pairs = customers.select("customer_id", "customer_unique_id").distinct()
    people = (
        fact.select("customer_id", "year", "month")
        .join(pairs, "customer_id")
        .groupBy("year", "month")
        .agg(F.count_distinct("customer_unique_id").alias("buyers"))
    )
    joined = money.join(
        people.withColumnRenamed("year", "__y").withColumnRenamed("month", "__m"),
        F.col("year").eqNullSafe(F.col("__y")) & F.col("month").eqNullSafe(F.col("__m")),
        "left",
    )
    return joined.select(
        "year", "month", "orders", "items", "revenue", "freight",
        F.coalesce("buyers", F.lit(0)).alias("buyers"), "mean_order_value",
    )


def freight_share_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: items, revenue, freight and freight's share of what buyers paid."""
    grouped = with_category(fact, products).groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("items"),
        _money_sum("price").alias("revenue"),
        _money_sum("freight_value").alias("freight"),
        F.sum("total_price").cast("double").alias("__paid"),
        # Freight of an item without a price has no place in a share of what was paid.
        F.sum(F.when(F.col("total_price").isNotNull(), F.col("freight_value")))
        .cast("double")
        .alias("__paid_freight"),
    )
    return grouped.select(
        "product_category_name", "items", "revenue", "freight",
        F.when(F.col("__paid") != 0, F.col("__paid_freight") / F.col("__paid")).alias("freight_share"),
    )


def review_response_time(reviews_current: DataFrame) -> DataFrame:
    """Per score and month the survey was sent: reviews, answered ones, mean days to answer."""
    days = F.datediff(F.to_date("review_answer_timestamp"), F.to_date("review_creation_date"))
    return reviews_current.groupBy(
        "review_score",
        F.year("review_creation_date").alias("year"),
        F.month("review_creation_date").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("review_answer_timestamp").alias("answered"),
        F.avg(days.cast("double")).alias("mean_days_to_answer"),
    )


def seller_state_delivery_gap(
    bronze: DataFrame, items: DataFrame, sellers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Per (seller state, customer state): delivered orders, actual and promised days, lateness.

    Each delivered order with a usable promise (as in ``delivered_orders_with_lateness``) counts
    once for every (seller state, customer state) pair it reaches through its items, so an order
    shipped by two sellers of one state counts once there. Setting the mean actual days beside
    the mean promised days separates long routes, which are promised long, from late sellers.
    ``mean_gap_days`` is actual minus promised days; positive means late.
    """
    orders = (
        bronze.select(
            strip_quotes("order_id").alias("order_id"),
            strip_quotes("customer_id").alias("customer_id"),
            "order_purchase_timestamp",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
        )
        .where(F.col("order_delivered_customer_date").isNotNull())
        .distinct()
    )
    promised = F.to_date("order_estimated_delivery_date")
    orders = orders.where(promised.isNotNull() & (promised != F.lit("1899-12-30").cast("date")))
    # Distinct (order, seller) first: an order's item lines collapse before the dimension join.
    order_sellers = (
        items.select(
            strip_quotes("order_id").alias("order_id"), strip_quotes("seller_id").alias("seller_id")
        )
        .distinct()
        .join(sellers.select("seller_id", "seller_state"), "seller_id", "inner")
        .select("order_id", "seller_state")
        .distinct()
    )
    states = customers.select("customer_id", "customer_state").distinct()
    purchased = F.to_date("order_purchase_timestamp")
    delivered = F.to_date("order_delivered_customer_date")
    late = delivered > promised
    routed = orders.join(order_sellers, "order_id", "inner").join(states, "customer_id", "inner")
    return routed.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(late).cast("long").alias("late_orders"),
        (F.count_if(late) / F.count(F.lit(1))).cast("double").alias("late_share"),
        F.avg(F.datediff(delivered, purchased).cast("double")).alias("mean_days"),
        F.avg(F.datediff(promised, purchased).cast("double")).alias("mean_promised_days"),
        F.avg(F.datediff(delivered, promised).cast("double")).alias("mean_gap_days"),
    )


def category_price_bands(fact: DataFrame, products: DataFrame, bands: int = 10) -> DataFrame:
    """Items, price range, revenue, freight and mean freight share per category and price band.

    An item's band within its category is ``floor(bands * below / n) + 1``, where ``below`` is the
    number of the category's priced items that cost less and ``n`` the number of its priced
    items; items of equal price always share a band. Items without a price form band NULL.

    Items are first summed per (category, price), a partial aggregate, so the bands are found on
    that small table and never by a window over all of a category's items. The running count of
    cheaper items uses the bucketed running total, so even one category holding most items is
    spread over its price ranges of width 10.
    """
    share = F.when(
        F.col("total_price") != 0,
        F.col("freight_value").cast("double") / F.col("total_price").cast("double"),
    )
    per_price = with_category(fact, products).groupBy("product_category_name", "price").agg(
        F.count(F.lit(1)).alias("__items"),
        F.count("price").alias("__priced"),
        F.sum("price").alias("__revenue"),
        F.sum("freight_value").alias("__freight"),
        F.sum(share).alias("__share_sum"),
        F.count(share).alias("__share_n"),
    )
    counted = running_total(
        per_price,
        key="product_category_name",
        order_col="price",
        value="__priced",
        output="__upto",
        bucket=F.floor(F.col("price") / 10),
        output_type="bigint",
    )
    totals = per_price.groupBy("product_category_name").agg(F.sum("__priced").alias("__n"))
    banded = counted.join(
        totals.withColumnRenamed("product_category_name", "__cat"),
        F.col("product_category_name").eqNullSafe(F.col("__cat")),
        "inner",
    ).withColumn(
        "price_band",
        F.when(
            F.col("price").isNotNull(),
            F.expr(f"((__upto - __priced) * {int(bands)}) div __n").cast("int") + 1,
        ),
    )
    grouped = banded.groupBy("product_category_name", "price_band").agg(
        F.sum("__items").alias("items"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum("__revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("__freight").cast("decimal(38,2)").alias("freight"),
        F.sum("__share_sum").alias("__share_sum"),
        F.sum("__share_n").alias("__share_n"),
    )
    return grouped.select(
        "product_category_name", "price_band", "items", "min_price", "max_price", "revenue", "freight",
        F.when(F.col("__share_n") > 0, F.col("__share_sum") / F.col("__share_n")).alias("mean_freight_share"),
    )


MONTHLY_REVENUE_SUMMARY_SQL = f"""
WITH fact AS ({SILVER_ORDERS_SQL}),
p AS (SELECT DISTINCT customer_id, customer_unique_id FROM ({SILVER_CUSTOMERS_SQL})),
money AS (SELECT year, month, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS items,
                 CAST(sum(price) AS DECIMAL(38,2)) AS revenue, CAST(sum(freight_value) AS DECIMAL(38,2)) AS freight,
                 CAST(sum(total_price) AS DOUBLE) / count(DISTINCT order_id) AS mean_order_value
          FROM fact GROUP BY 1, 2),
people AS (SELECT f.year, f.month, count(DISTINCT p.customer_unique_id) AS buyers
           FROM fact f JOIN p ON f.customer_id = p.customer_id GROUP BY 1, 2)
SELECT m.year, m.month, m.orders, m.items, m.revenue, m.freight,
       CAST(coalesce(pe.buyers, 0) AS BIGINT) AS buyers, m.mean_order_value
FROM money m LEFT JOIN people pe ON m.year IS NOT DISTINCT FROM pe.year AND m.month IS NOT DISTINCT FROM pe.month
"""

FREIGHT_SHARE_BY_CATEGORY_SQL = f"""
WITH fact AS ({SILVER_ORDERS_SQL}), p AS ({SILVER_PRODUCTS_SQL}),
g AS (SELECT p.product_category_name, CAST(count(*) AS BIGINT) AS items,
             CAST(sum(f.price) AS DECIMAL(38,2)) AS revenue, CAST(sum(f.freight_value) AS DECIMAL(38,2)) AS freight,
             CAST(sum(f.total_price) AS DOUBLE) AS paid,
             CAST(sum(f.freight_value) FILTER (WHERE f.total_price IS NOT NULL) AS DOUBLE) AS paid_freight
      FROM fact f JOIN p ON f.product_id = p.product_id GROUP BY 1)
SELECT product_category_name, items, revenue, freight,
       CASE WHEN paid <> 0 THEN paid_freight / paid END AS freight_share
FROM g
"""

SELLER_STATE_DELIVERY_GAP_SQL = f"""
WITH bronze AS ({BRONZE_ORDERS_SQL}),
o AS (SELECT DISTINCT replace(order_id, '"', '') AS order_id, replace(customer_id, '"', '') AS customer_id,
             order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date
      FROM bronze WHERE order_delivered_customer_date IS NOT NULL),
ok AS (SELECT * FROM o WHERE CAST(order_estimated_delivery_date AS DATE) IS NOT NULL
                         AND CAST(order_estimated_delivery_date AS DATE) <> DATE '1899-12-30'),
s AS ({SILVER_SELLERS_SQL}),
os AS (SELECT DISTINCT replace(i.order_id, '"', '') AS order_id, s.seller_state
       FROM order_items i JOIN s ON replace(i.seller_id, '"', '') = s.seller_id),
c AS (SELECT DISTINCT customer_id, customer_state FROM ({SILVER_CUSTOMERS_SQL})),
r AS (SELECT os.seller_state, c.customer_state,
             CAST(ok.order_purchase_timestamp AS DATE) AS bought,
             CAST(ok.order_delivered_customer_date AS DATE) AS arrived,
             CAST(ok.order_estimated_delivery_date AS DATE) AS promised
      FROM ok JOIN os ON ok.order_id = os.order_id JOIN c ON ok.customer_id = c.customer_id)
SELECT seller_state, customer_state, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE arrived > promised) AS BIGINT) AS late_orders,
       CAST(count(*) FILTER (WHERE arrived > promised) AS DOUBLE) / count(*) AS late_share,
       avg(CAST(date_diff('day', bought, arrived) AS DOUBLE)) AS mean_days,
       avg(CAST(date_diff('day', bought, promised) AS DOUBLE)) AS mean_promised_days,
       avg(CAST(date_diff('day', promised, arrived) AS DOUBLE)) AS mean_gap_days
FROM r GROUP BY 1, 2
"""

CATEGORY_PRICE_BANDS_SQL = f"""
WITH fact AS ({SILVER_ORDERS_SQL}), p AS ({SILVER_PRODUCTS_SQL}),
f AS (SELECT p.product_category_name, f.price, f.freight_value,
             CASE WHEN f.total_price <> 0 THEN CAST(f.freight_value AS DOUBLE) / CAST(f.total_price AS DOUBLE) END AS share
      FROM fact f JOIN p ON f.product_id = p.product_id),
b AS (SELECT *,
             CASE WHEN price IS NOT NULL THEN CAST(
                 (10 * (count(price) OVER (PARTITION BY product_category_name ORDER BY price
                                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                        - count(price) OVER (PARTITION BY product_category_name, price)))
                 // count(price) OVER (PARTITION BY product_category_name) + 1 AS INTEGER) END AS price_band
      FROM f)
SELECT product_category_name, price_band, CAST(count(*) AS BIGINT) AS items,
       min(price) AS min_price, max(price) AS max_price,
       CAST(sum(price) AS DECIMAL(38,2)) AS revenue, CAST(sum(freight_value) AS DECIMAL(38,2)) AS freight,
       avg(share) AS mean_freight_share
FROM b GROUP BY 1, 2
"""
