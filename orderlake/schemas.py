"""Declared schemas of the raw exports and of every derived table, plus logical keys.

Every column is nullable: the raw exports carry no constraints, and quality checks are queries
(``orderlake.operators.quality``), not schema rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "timestamp_ntz": TimestampNTZType(),
    "money": DecimalType(10, 2),
    "metric": DecimalType(18, 2),
    "total": DecimalType(38, 2),
    "long": LongType(),
    "boolean": BooleanType(),
}


def _schema(spec: str) -> StructType:
    """Build a schema from ``"name type, ..."`` with the type names of ``_TYPES``."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

# Raw export schemas, in column order. The spelling "lenght" is the export's own.
RAW_SCHEMAS: dict[str, StructType] = {
    "shop_orders": _schema(
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
        "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz"
    ),
    "order_items": _schema(
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price money, freight_value money"
    ),
    "shop_customers": _schema(
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string"
    ),
    "products": _schema(
        "product_id string, product_category_name string, product_name_lenght int, "
        "product_description_lenght int, product_photos_qty int, product_weight_g int, "
        "product_length_cm int, product_height_cm int, product_width_cm int"
    ),
    "sellers": _schema(
        "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string"
    ),
    "order_payments": _schema(
        "order_id string, payment_sequential int, payment_type string, "
        "payment_installments int, payment_value money"
    ),
    "order_reviews": _schema(
        "review_id string, order_id string, review_score int, review_comment_title string, "
        "review_comment_message string, review_creation_date timestamp_ntz, "
        "review_answer_timestamp timestamp_ntz"
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Logical keys of the raw tables; nothing enforces them, the quality checks report breaches.
RAW_KEYS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "shop_customers": ("customer_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id", "order_id"),
}

_YMD = "year int, month int, day int"

BRONZE_ORDERS = StructType(RAW_SCHEMAS["shop_orders"].fields + _schema(_YMD).fields)

SILVER_SCHEMAS: dict[str, StructType] = {
    "silver_orders": _schema(
        "order_id string, customer_id string, product_id string, seller_id string, "
        "order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, price money, "
        "freight_value money, total_price money, profit_margin money, "
        "delivery_time_days int, " + _YMD
    ),
    "silver_customers": _schema(
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string"
    ),
    "silver_sellers": _schema(
        "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string"
    ),
    "silver_products": _schema("product_id string, product_category_name string"),
    "silver_order_payments": _schema(
        "order_id string, payment_count int, total_payment_value money"
    ),
    "silver_order_reviews": _schema("review_id string, order_id string, review_score int"),
}

GOLD_SCHEMAS: dict[str, StructType] = {
    "gold_cumulative_sales": _schema(
        "customer_id string, order_id string, order_purchase_timestamp timestamp_ntz, "
        "total_price money, cumulative_sales money, " + _YMD
    ),
    "gold_rolling_avg_delivery": _schema(
        "product_category_name string, order_id string, order_purchase_timestamp timestamp_ntz, "
        "delivery_time_days int, rolling_avg_delivery_time double, " + _YMD
    ),
    "gold_kpi_summary": _schema(
        "kpi_type string, dimension_value string, metric_value metric, " + _YMD
        + ", report_date timestamp_ntz"
    ),
}

# One row per delivered order, for analysts.
ORDER_MART = _schema(
    "order_id string, customer_id string, customer_unique_id string, customer_state string, "
    "order_purchase_timestamp timestamp_ntz, delivery_time_days int, late boolean, items long, sellers long, "
    "items_total total, paid total, mean_score double, year int, month int"
)

# Gold tables laid out by purchase month.
MONTH_PARTITIONED = ("year", "month")


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns in its order, casting each to its declared type.

    Casts run in ANSI mode, so a value that does not fit its target type raises instead of
    silently turning NULL. Partitioned reads put partition columns last; this restores order.
    """
    cols: list[Column] = []
    for field in schema.fields:
        col = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)
