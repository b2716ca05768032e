"""Bronze orders: the raw orders table with purchase date parts and repaired placeholder dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import REPAIRED_DATE_COLUMNS, date_parts, null_placeholder

PURCHASE_TS = "order_purchase_timestamp"


def bronze_orders(raw_orders: DataFrame) -> DataFrame:
    """Raw orders plus ``year``, ``month``, ``day`` of the purchase, with placeholder dates NULL.

    Ids and status stay exactly as loaded. Only the approval, carrier and customer-delivery dates
    are repaired; the purchase and estimated dates are never touched. One narrow projection, so the
    repair runs inside the scan stage.
    """
    repaired = {c: null_placeholder(c) for c in REPAIRED_DATE_COLUMNS}
    return raw_orders.withColumns(repaired).withColumns(date_parts(PURCHASE_TS))


# DuckDB form of the same table over the raw ``shop_orders`` view.
BRONZE_ORDERS_SQL = """
SELECT order_id, customer_id, order_status, order_purchase_timestamp,
       NULLIF(order_approved_at, TIMESTAMP '1899-12-30 00:00:00') AS order_approved_at,
       NULLIF(order_delivered_carrier_date, TIMESTAMP '1899-12-30 00:00:00')
           AS order_delivered_carrier_date,
       NULLIF(order_delivered_customer_date, TIMESTAMP '1899-12-30 00:00:00')
           AS order_delivered_customer_date,
       order_estimated_delivery_date,
       CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS month,
       CAST(day(order_purchase_timestamp) AS INTEGER) AS day
FROM shop_orders
"""


def month_folder_counts(bronze: DataFrame) -> DataFrame:
    """Rows per purchase (year, month), the shape of the month layout."""
    return bronze.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))
