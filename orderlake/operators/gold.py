"""Gold layer: the customer running total, the category moving mean and the monthly KPI table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import date_parts, month_index, month_start, truncated_mean
from orderlake.operators.silver import (
    SILVER_CUSTOMERS_SQL,
    SILVER_ORDERS_SQL,
    SILVER_PRODUCTS_SQL,
)
from orderlake.operators.windows import moving_mean, running_total
from orderlake.schemas import GOLD_SCHEMAS, conform

SALES_PER_CATEGORY = "sales_per_category"
AVG_DELIVERY_PER_SELLER = "avg_delivery_per_seller"
ORDERS_PER_STATE = "orders_per_state"

# Smallest bucket value, given to rows without a purchase time so that they come first.
_FIRST_BUCKET = -(2**62)


def day_bucket(ts: str = "order_purchase_timestamp") -> Column:
    """Days since 1970-01-01 of the (zone-less) timestamp; NULL times first."""
    return F.coalesce(
        F.datediff(F.to_date(F.col(ts)), F.lit("1970-01-01").cast("date")).cast("long"),
        F.lit(_FIRST_BUCKET),
    )


def month_bucket(ts: str = "order_purchase_timestamp") -> Column:
    """Calendar months since year 0 of the timestamp; NULL times first."""
    return F.coalesce(
        month_index(F.year(F.col(ts)), F.month(F.col(ts))).cast("long"), F.lit(_FIRST_BUCKET)
    )


def cumulative_sales(
    fact: DataFrame, key: str = "customer_id", bucket: Column | None = None
) -> DataFrame:
    """Running total of ``total_price`` per ``key`` over purchase time, one row per fact row.

    Rows with equal purchase times share one total, so all items of an order show the total after
    that order. The total must fit ``decimal(10,2)``; a larger one raises. Computed per key and
    purchase day (or ``bucket``) with earlier days carried in, so no key needs a task of its own.
    """
    rows = fact.select(key, "order_id", "order_purchase_timestamp", "total_price")
    out = running_total(
        rows,
        key=key,
        order_col="order_purchase_timestamp",
        value="total_price",
        output="cumulative_sales",
        bucket=day_bucket() if bucket is None else bucket,
    )
    if key == "customer_id":
        dated = out.withColumns(date_parts("order_purchase_timestamp"))
        return conform(dated, GOLD_SCHEMAS["gold_cumulative_sales"])
    return out.select(key, "order_id", "order_purchase_timestamp", "total_price", "cumulative_sales")


def with_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Attach the category of each item's product; items of unknown products vanish.

    The product catalog is bounded, so adaptive execution broadcasts it when its measured size is
    under the broadcast threshold and falls back to a sort-merge join otherwise; skewed product
    keys are then split by the skew-join rule.
    """
    return fact.join(products.select("product_id", "product_category_name"), "product_id", "inner")


def rolling_avg_delivery(
    fact: DataFrame, products: DataFrame, preceding: int = 2, bucket: Column | None = None
) -> DataFrame:
    """Mean delivery days over each category's current and ``preceding`` earlier item rows.

    Rows are ordered by purchase time, then order id, then delivery days (NULLs first); rows that
    still tie agree on every output column. Computed per category and purchase day (or
    ``bucket``), carrying in each category's last rows from earlier days.
    """
    rows = with_category(fact, products).select(
        "product_category_name",
        "order_id",
        "order_purchase_timestamp",
        "delivery_time_days",
    )
    order = [
        F.col("order_purchase_timestamp").asc_nulls_first(),
        F.col("order_id").asc_nulls_first(),
        F.col("delivery_time_days").asc_nulls_first(),
    ]
    out = moving_mean(
        rows,
        key="product_category_name",
        order_cols=order,
        value="delivery_time_days",
        output="rolling_avg_delivery_time",
        bucket=day_bucket() if bucket is None else bucket,
        preceding=preceding,
    )
    dated = out.withColumns(date_parts("order_purchase_timestamp"))
    return conform(dated, GOLD_SCHEMAS["gold_rolling_avg_delivery"])


def _kpi_rows(grouped: DataFrame, kpi_type: str, dimension: str, metric: Column) -> DataFrame:
    out = grouped.select(
        F.lit(kpi_type).alias("kpi_type"),
        F.col(dimension).alias("dimension_value"),
        metric.alias("metric_value"),
        "year",
        "month",
        F.lit(1).alias("day"),
        month_start("year", "month").alias("report_date"),
    )
    return conform(out, GOLD_SCHEMAS["gold_kpi_summary"])


def kpi_sales_per_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue, freight included, per product category."""
    grouped = (
        with_category(fact, products)
        .groupBy("product_category_name", "year", "month")
        .agg(F.sum("total_price").alias("m"))
    )
    return _kpi_rows(grouped, SALES_PER_CATEGORY, "product_category_name", F.col("m"))


def kpi_avg_delivery_per_seller(fact: DataFrame) -> DataFrame:
    """Monthly item-weighted mean delivery days per seller.

    The mean is truncated to six places, then rounded half away from zero to two by the cast to
    the KPI type.
    """
    grouped = fact.groupBy("seller_id", "year", "month").agg(
        truncated_mean("delivery_time_days").alias("m")
    )
    return _kpi_rows(grouped, AVG_DELIVERY_PER_SELLER, "seller_id", F.col("m"))


def kpi_orders_per_state(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly count of distinct delivered orders per customer state.

    Only the order id and purchase month leave the fact side before the join, and the distinct
    count is planned as a partial aggregate on (state, month, order) first, so a state holding a
    large share of orders is spread over many tasks.
    """
    orders = fact.select("order_id", "customer_id", "year", "month")
    grouped = (
        orders.join(customers.select("customer_id", "customer_state"), "customer_id", "inner")
        .groupBy("customer_state", "year", "month")
        .agg(F.count_distinct("order_id").alias("m"))
    )
    return _kpi_rows(grouped, ORDERS_PER_STATE, "customer_state", F.col("m"))


def kpi_summary(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The long KPI table: the union of the three monthly KPIs, nothing de-duplicated."""
    return (
        kpi_sales_per_category(fact, products)
        .unionByName(kpi_avg_delivery_per_seller(fact))
        .unionByName(kpi_orders_per_state(fact, customers))
    )


def category_monthly_growth(kpi: DataFrame) -> DataFrame:
    """Each category's monthly sales beside the same category's sales in the calendar month before.

    A month without a row gives NULL rather than reaching back to an older month. A self-join on
    (category, month index - 1) rather than ``lag`` keeps gaps as gaps.
    """
    sales = kpi.where(F.col("kpi_type") == SALES_PER_CATEGORY).select(
        F.col("dimension_value").alias("category"),
        "year",
        "month",
        F.col("metric_value").alias("sales"),
        month_index("year", "month").alias("__m"),
    )
    previous = sales.select(
        F.col("category").alias("__pcat"),
        (F.col("__m") + 1).alias("__pm"),
        F.col("sales").alias("previous_sales"),
    )
    joined = sales.join(
        previous,
        F.col("category").eqNullSafe(F.col("__pcat")) & (F.col("__m") == F.col("__pm")),
        "left",
    )
    return joined.select(
        "category",
        "year",
        "month",
        "sales",
        "previous_sales",
        (F.col("sales") - F.col("previous_sales")).cast("decimal(19,2)").alias("change"),
    )


# DuckDB forms of the gold tables.
GOLD_CUMULATIVE_SALES_SQL = f"""
WITH fact AS ({SILVER_ORDERS_SQL})
SELECT customer_id, order_id, order_purchase_timestamp, total_price,
       CAST(sum(total_price) OVER (PARTITION BY customer_id ORDER BY order_purchase_timestamp ASC NULLS FIRST
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(10,2)) AS cumulative_sales,
       year, month, day
FROM fact
"""

GOLD_ROLLING_AVG_DELIVERY_SQL = f"""
WITH fact AS ({SILVER_ORDERS_SQL}), products_s AS ({SILVER_PRODUCTS_SQL})
SELECT p.product_category_name, f.order_id, f.order_purchase_timestamp, f.delivery_time_days,
       avg(CAST(f.delivery_time_days AS DOUBLE)) OVER (
           PARTITION BY p.product_category_name
           ORDER BY f.order_purchase_timestamp ASC NULLS FIRST, f.order_id ASC NULLS FIRST,
                    f.delivery_time_days ASC NULLS FIRST
           ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_avg_delivery_time,
       f.year, f.month, f.day
FROM fact f JOIN products_s p ON f.product_id = p.product_id
"""

KPI_SALES_PER_CATEGORY_SQL = f"""
WITH fact AS ({SILVER_ORDERS_SQL}), products_s AS ({SILVER_PRODUCTS_SQL})
SELECT 'sales_per_category' AS kpi_type, p.product_category_name AS dimension_value,
       CAST(sum(f.total_price) AS DECIMAL(18,2)) AS metric_value, f.year, f.month,
       CAST(1 AS INTEGER) AS day, CAST(make_date(f.year, f.month, 1) AS TIMESTAMP) AS report_date
FROM fact f JOIN products_s p ON f.product_id = p.product_id
GROUP BY p.product_category_name, f.year, f.month
"""

KPI_AVG_DELIVERY_PER_SELLER_SQL = f"""
WITH fact AS ({SILVER_ORDERS_SQL})
SELECT 'avg_delivery_per_seller' AS kpi_type, seller_id AS dimension_value,
       CAST(CAST(CAST(sum(delivery_time_days) AS HUGEINT) * 1000000 // count(delivery_time_days)
                 AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,2)) AS metric_value,
       year, month, CAST(1 AS INTEGER) AS day,
       CAST(make_date(year, month, 1) AS TIMESTAMP) AS report_date
FROM fact GROUP BY seller_id, year, month
"""

KPI_ORDERS_PER_STATE_SQL = f"""
WITH fact AS ({SILVER_ORDERS_SQL}), customers_s AS ({SILVER_CUSTOMERS_SQL})
SELECT 'orders_per_state' AS kpi_type, c.customer_state AS dimension_value,
       CAST(count(DISTINCT f.order_id) AS DECIMAL(18,2)) AS metric_value, f.year, f.month,
       CAST(1 AS INTEGER) AS day, CAST(make_date(f.year, f.month, 1) AS TIMESTAMP) AS report_date
FROM fact f JOIN customers_s c ON f.customer_id = c.customer_id
GROUP BY c.customer_state, f.year, f.month
"""

GOLD_KPI_SUMMARY_SQL = f"""
SELECT * FROM ({KPI_SALES_PER_CATEGORY_SQL})
UNION ALL
SELECT * FROM ({KPI_AVG_DELIVERY_PER_SELLER_SQL})
UNION ALL
SELECT * FROM ({KPI_ORDERS_PER_STATE_SQL})
"""

CATEGORY_MONTHLY_GROWTH_SQL = f"""
WITH kpi AS ({KPI_SALES_PER_CATEGORY_SQL}),
s AS (SELECT dimension_value AS category, year, month, metric_value AS sales,
             year * 12 + month - 1 AS m FROM kpi)
SELECT a.category, a.year, a.month, a.sales, b.sales AS previous_sales,
       CAST(a.sales - b.sales AS DECIMAL(19,2)) AS change
FROM s a LEFT JOIN s b ON a.category IS NOT DISTINCT FROM b.category AND a.m = b.m + 1
"""
