"""The three reports over the KPI table, the KPI row check and their top-ten cuts.

Reports read only the stored monthly KPI rows, so they are small aggregates over a small table.
Report 2 is deliberately a plain mean of the stored monthly means, not a mean over items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import truncated_mean
from orderlake.operators.gold import (
    AVG_DELIVERY_PER_SELLER,
    GOLD_KPI_SUMMARY_SQL,
    KPI_AVG_DELIVERY_PER_SELLER_SQL,
    KPI_ORDERS_PER_STATE_SQL,
    KPI_SALES_PER_CATEGORY_SQL,
    ORDERS_PER_STATE,
    SALES_PER_CATEGORY,
)
from orderlake.operators.silver import SILVER_ORDERS_SQL


def kpi_of_type(kpi: DataFrame, kpi_type: str) -> DataFrame:
    """The rows of one KPI; a literal filter also prunes the other branches of a KPI union."""
    return kpi.where(F.col("kpi_type") == F.lit(kpi_type))


def sort_by_metric(report: DataFrame, metric: str, dimension: str) -> DataFrame:
    """Largest metric first, NULLs last; the dimension breaks ties so the order is repeatable."""
    return report.orderBy(F.col(metric).desc_nulls_last(), F.col(dimension).asc_nulls_last())


def report_sales_by_category(kpi: DataFrame) -> DataFrame:
    """Report 1: total sales per product category over all months, largest first."""
    out = (
        kpi_of_type(kpi, SALES_PER_CATEGORY)
        .groupBy(F.col("dimension_value").alias("product_category"))
        .agg(F.sum("metric_value").cast("decimal(38,2)").alias("total_sales"))
    )
    return sort_by_metric(out, "total_sales", "product_category")


def report_delivery_by_seller(kpi: DataFrame) -> DataFrame:
    """Report 2: each seller's plain mean of its monthly means, truncated to six places."""
    out = (
        kpi_of_type(kpi, AVG_DELIVERY_PER_SELLER)
        .groupBy(F.col("dimension_value").alias("seller_id"))
        .agg(truncated_mean("metric_value").alias("avg_delivery_days"))
    )
    return sort_by_metric(out, "avg_delivery_days", "seller_id")


def report_orders_by_state(kpi: DataFrame) -> DataFrame:
    """Report 3: total delivered orders per customer state, largest first, as a decimal."""
    out = (
        kpi_of_type(kpi, ORDERS_PER_STATE)
        .groupBy(F.col("dimension_value").alias("customer_state"))
        .agg(F.sum("metric_value").cast("decimal(38,2)").alias("total_orders"))
    )
    return sort_by_metric(out, "total_orders", "customer_state")


def kpi_row_counts(kpi: DataFrame) -> DataFrame:
    """Rows per KPI type in the KPI table."""
    return kpi.groupBy("kpi_type").agg(F.count(F.lit(1)).cast("int").alias("row_count"))


def top_n(report: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of an ordered report; sort plus limit plans as a single top-k."""
    return report.limit(n)


def seller_volume(report_delivery: DataFrame, fact: DataFrame) -> DataFrame:
    """Report 2 beside each seller's number of delivered orders.

    Sellers form a bounded catalog, so both sides are small aggregates by the time they meet.
    """
    counts = fact.groupBy("seller_id").agg(F.count_distinct("order_id").alias("order_count"))
    out = report_delivery.join(
        counts.withColumnRenamed("seller_id", "__sid"),
        report_delivery["seller_id"].eqNullSafe(F.col("__sid")),
        "left",
    ).select("seller_id", "avg_delivery_days", F.coalesce("order_count", F.lit(0)).alias("order_count"))
    return sort_by_metric(out, "avg_delivery_days", "seller_id")


def uncategorised_revenue(kpi: DataFrame) -> DataFrame:
    """Total revenue beside the revenue filed under the 'unknown' category."""
    sales = kpi_of_type(kpi, SALES_PER_CATEGORY)
    return sales.agg(
        F.coalesce(F.sum("metric_value"), F.lit(0)).cast("decimal(38,2)").alias("total_sales"),
        F.coalesce(
            F.sum(F.when(F.col("dimension_value") == "unknown", F.col("metric_value"))), F.lit(0)
        )
        .cast("decimal(38,2)")
        .alias("unknown_sales"),
    )


# DuckDB forms.
REPORT_SALES_BY_CATEGORY_SQL = f"""
WITH kpi AS ({KPI_SALES_PER_CATEGORY_SQL})
SELECT dimension_value AS product_category, CAST(sum(metric_value) AS DECIMAL(38,2)) AS total_sales
FROM kpi GROUP BY 1 ORDER BY total_sales DESC NULLS LAST
"""

REPORT_DELIVERY_BY_SELLER_SQL = f"""
WITH kpi AS ({KPI_AVG_DELIVERY_PER_SELLER_SQL})
SELECT dimension_value AS seller_id,
       CAST(CAST(CAST(sum(metric_value) * 100 AS HUGEINT) * 10000 // count(metric_value)
                 AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(38,6)) AS avg_delivery_days
FROM kpi GROUP BY 1 ORDER BY avg_delivery_days DESC NULLS LAST
"""

REPORT_ORDERS_BY_STATE_SQL = f"""
WITH kpi AS ({KPI_ORDERS_PER_STATE_SQL})
SELECT dimension_value AS customer_state, CAST(sum(metric_value) AS DECIMAL(38,2)) AS total_orders
FROM kpi GROUP BY 1 ORDER BY total_orders DESC NULLS LAST
"""

KPI_ROW_COUNTS_SQL = f"""
WITH kpi AS ({GOLD_KPI_SUMMARY_SQL})
SELECT kpi_type, CAST(count(*) AS INTEGER) AS row_count FROM kpi GROUP BY 1
"""

DQ_UNCATEGORISED_REVENUE_SQL = f"""
WITH kpi AS ({KPI_SALES_PER_CATEGORY_SQL})
SELECT CAST(coalesce(sum(metric_value), 0) AS DECIMAL(38,2)) AS total_sales,
       CAST(coalesce(sum(CASE WHEN dimension_value = 'unknown' THEN metric_value END), 0)
            AS DECIMAL(38,2)) AS unknown_sales
FROM kpi
"""

DQ_SELLER_VOLUME_SQL = f"""
WITH r AS ({REPORT_DELIVERY_BY_SELLER_SQL}), fact AS ({SILVER_ORDERS_SQL}),
c AS (SELECT seller_id, count(DISTINCT order_id) AS order_count FROM fact GROUP BY 1)
SELECT r.seller_id, r.avg_delivery_days, CAST(coalesce(c.order_count, 0) AS BIGINT) AS order_count
FROM r LEFT JOIN c ON r.seller_id IS NOT DISTINCT FROM c.seller_id
"""
