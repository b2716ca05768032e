"""Data-quality checks over the raw tables and the layers built from them.

Each check is one aggregate per table, unioned into one small result, so the whole check is a
single Spark job whose scans read only the columns the check needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlake.functions.columns import (
    PLACEHOLDER_DATE,
    REPAIRED_DATE_COLUMNS,
    null_placeholder,
    strip_quotes,
)
from orderlake.operators.bronze import BRONZE_ORDERS_SQL
from orderlake.operators.silver import SILVER_ORDERS_SQL
from orderlake.schemas import RAW_KEYS, RAW_SCHEMAS, RAW_TABLES

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# References between raw tables: (child table, child column, parent table, parent column).
REFERENCES = (
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each table, duplicates included."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name, df in tables.items()
        ]
    )


def duplicate_keys(
    tables: dict[str, DataFrame], keys: dict[str, tuple[str, ...]] = RAW_KEYS
) -> DataFrame:
    """Per table: distinct keys held by more than one row, and rows beyond one per key.

    String key parts are compared with quotes removed; rows with a NULL key part are left out.
    """
    frames = []
    for name, df in tables.items():
        parts = [
            strip_quotes(k).alias(k) if isinstance(df.schema[k].dataType, StringType) else F.col(k)
            for k in keys[name]
        ]
        keyed = df.select(*parts).dropna()
        per_key = keyed.groupBy(*keys[name]).agg(F.count(F.lit(1)).alias("n"))
        frames.append(
            per_key.agg(
                F.count_if(F.col("n") > 1).cast("long").alias("duplicate_keys"),
                F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("excess_rows"),
            ).select(F.lit(name).alias("table_name"), "duplicate_keys", "excess_rows")
        )
    return _union(frames)


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """NULLs per column of every table, one aggregate pass per table, then unpivoted."""
    frames = []
    for name, df in tables.items():
        counts = df.agg(
            *[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in df.columns]
        )
        frames.append(
            counts.unpivot([], df.columns, "column_name", "null_count").select(
                F.lit(name).alias("table_name"), "column_name", "null_count"
            )
        )
    return _union(frames)


def _rows_of_structs(counts: DataFrame) -> DataFrame:
    """One row per column of a one-row table of alike structs, so that one scan serves all of them."""
    return counts.select(F.inline(F.array(*counts.columns)))


def _id_columns(df: DataFrame) -> list[str]:
    return [
        c
        for c in df.columns
        if isinstance(df.schema[c].dataType, StringType)
        and (c.endswith("_id") or c.endswith("zip_code_prefix"))
    ]


def quoted_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Per id or zip column: values holding a double quote, before and after quote removal."""
    frames = []
    for name, df in tables.items():
        cols = _id_columns(df)
        if not cols:
            continue
        counts = df.agg(
            *[
                F.struct(
                    F.lit(name).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.count_if(F.col(c).contains('"')).alias("quoted_rows"),
                    F.count_if(strip_quotes(c).contains('"')).alias("after_clean"),
                ).alias(c)
                for c in cols
            ]
        )
        frames.append(_rows_of_structs(counts))
    return _union(frames)


def placeholder_dates(raw_orders: DataFrame) -> DataFrame:
    """Per order timestamp: placeholder values, NULLs before and NULLs after the repair.

    "After" applies the bronze repair.
    """
    placeholder = F.lit(PLACEHOLDER_DATE).cast("timestamp_ntz")

    def repaired(c: str):
        return null_placeholder(c) if c in REPAIRED_DATE_COLUMNS else F.col(c)

    counts = raw_orders.agg(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.count_if(F.col(c) == placeholder).alias("placeholder_rows"),
                F.count_if(F.col(c).isNull()).alias("null_before"),
                F.count_if(repaired(c).isNull()).alias("null_after"),
            ).alias(c)
            for c in ORDER_TIMESTAMPS
        ]
    )
    return _rows_of_structs(counts)


def orphan_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Per foreign-key reference: child rows (and distinct values) whose clean value has no clean parent.

    Child values are first reduced to (value, rows) pairs, so the anti-join shuffles one row per
    distinct value and task rather than every child row.
    """
    frames = []
    for child, ccol, parent, pcol in REFERENCES:
        values = (
            tables[child]
            .select(strip_quotes(ccol).alias("v"))
            .where(F.col("v").isNotNull())
            .groupBy("v")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        parents = tables[parent].select(strip_quotes(pcol).alias("v")).distinct()
        orphans = values.join(parents, "v", "left_anti")
        frames.append(
            orphans.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphan_rows"),
                F.count(F.lit(1)).cast("long").alias("orphan_keys"),
            ).select(
                F.lit(f"{child}.{ccol}").alias("child"),
                F.lit(f"{parent}.{pcol}").alias("parent"),
                "orphan_rows",
                "orphan_keys",
            )
        )
    return _union(frames)


def drop_audit(bronze: DataFrame, items: DataFrame) -> DataFrame:
    """Account for every order id: kept in the fact, or why not; plus the orphan item rows.

    The fact multiplies order rows by item rows, so a kept id contributes (delivered order rows)
    x (item rows); both sides are first reduced to one row per clean id.
    """
    orders = (
        bronze.select(
            strip_quotes("order_id").alias("order_id"),
            F.col("order_delivered_customer_date").isNotNull().alias("delivered"),
        )
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count_if("delivered").alias("delivered_rows"))
    )
    lines = (
        items.select(strip_quotes("order_id").alias("order_id"))
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("item_rows"))
    )
    joined = orders.join(lines, "order_id", "full_outer")
    per_order = joined.where(F.col("delivered_rows").isNotNull()).select(
        "order_id",
        F.when(
            (F.col("delivered_rows") > 0) & F.col("item_rows").isNotNull(), F.lit("kept")
        )
        .when(F.col("item_rows").isNull(), F.lit("no_items"))
        .otherwise(F.lit("not_delivered"))
        .alias("reason"),
        F.coalesce(F.col("delivered_rows") * F.col("item_rows"), F.lit(0)).cast("long").alias("item_rows"),
    )
    orphan = joined.where(F.col("delivered_rows").isNull()).agg(
        F.coalesce(F.sum("item_rows"), F.lit(0)).cast("long").alias("item_rows")
    ).select(F.lit(None).cast("string").alias("order_id"), F.lit("orphan_items").alias("reason"), "item_rows")
    return per_order.unionByName(orphan)


def order_status_summary(bronze: DataFrame) -> DataFrame:
    """Order rows per normalised status, split by whether a delivery date exists.

    Rows are first counted per (status, clean id), then per status, so the distinct order count
    needs no separate distinct-aggregation pass and a frequent status is pre-aggregated per task.
    """
    status = F.lower(F.regexp_replace("order_status", r"^\s+|\s+$", ""))
    has_date = F.col("order_delivered_customer_date").isNotNull()
    per_order = bronze.groupBy(status.alias("status"), strip_quotes("order_id").alias("order_id")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(has_date).alias("with_date"),
    )
    return per_order.groupBy("status").agg(
        F.sum("rows").cast("long").alias("order_rows"),
        F.count("order_id").alias("orders"),
        F.sum("with_date").cast("long").alias("with_delivery"),
        (F.sum("rows") - F.sum("with_date")).cast("long").alias("without_delivery"),
    )


def product_category_conflicts(products: DataFrame) -> DataFrame:
    """Product ids listed with two or more distinct categories."""
    return (
        products.groupBy("product_id")
        .agg(
            F.count_distinct("product_category_name").alias("categories"),
            F.count(F.lit(1)).alias("listings"),
        )
        .where(F.col("categories") >= 2)
    )


def payment_reconciliation(
    raw_orders: DataFrame, items: DataFrame, payments_rolled: DataFrame
) -> DataFrame:
    """Orders whose items' price plus freight differs from what was paid.

    Both sides are reduced to one row per clean order id before joining. A missing side differs
    from a value; two missing sides agree.
    """
    ids = raw_orders.select(strip_quotes("order_id").alias("order_id")).where(
        F.col("order_id").isNotNull()
    ).distinct()
    items_total = items.groupBy(strip_quotes("order_id").alias("order_id")).agg(
        F.sum(F.col("price") + F.col("freight_value")).cast("decimal(38,2)").alias("items_total")
    )
    paid = payments_rolled.select("order_id", F.col("total_payment_value").alias("paid"))
    joined = ids.join(items_total, "order_id", "left").join(paid, "order_id", "left")
    return joined.where(~F.col("items_total").eqNullSafe(F.col("paid"))).select(
        "order_id",
        "items_total",
        "paid",
        (F.col("paid") - F.col("items_total")).cast("decimal(38,2)").alias("difference"),
    )


# DuckDB forms.
DQ_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in RAW_TABLES
)


def _dup_sql(table: str) -> str:
    keys = RAW_KEYS[table]
    exprs = ", ".join(
        f"replace({k}, '\"', '') AS {k}" if str(RAW_SCHEMAS[table][k].dataType) == "StringType()" else k
        for k in keys
    )
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return (
        f"SELECT '{table}' AS table_name, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_keys, "
        f"CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS excess_rows FROM ("
        f"SELECT {', '.join(keys)}, count(*) AS n FROM (SELECT {exprs} FROM {table}) k "
        f"WHERE {not_null} GROUP BY ALL) g"
    )


DQ_DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(_dup_sql(t) for t in RAW_TABLES)

DQ_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM {t}"
    for t in RAW_TABLES
    for c in RAW_SCHEMAS[t].fieldNames()
)

DQ_QUOTED_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE contains({c}, '\"')) AS BIGINT) AS quoted_rows, "
    f"CAST(count(*) FILTER (WHERE contains(replace({c}, '\"', ''), '\"')) AS BIGINT) AS after_clean "
    f"FROM {t}"
    for t in RAW_TABLES
    for c in RAW_SCHEMAS[t].fieldNames()
    if str(RAW_SCHEMAS[t][c].dataType) == "StringType()"
    and (c.endswith("_id") or c.endswith("zip_code_prefix"))
)

DQ_PLACEHOLDER_DATES_SQL = f"WITH bronze AS ({BRONZE_ORDERS_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, "
    f"(SELECT CAST(count(*) FILTER (WHERE {c} = TIMESTAMP '1899-12-30 00:00:00') AS BIGINT) FROM shop_orders) AS placeholder_rows, "
    f"(SELECT CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) FROM shop_orders) AS null_before, "
    f"(SELECT CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) FROM bronze) AS null_after"
    for c in ORDER_TIMESTAMPS
)

DQ_ORPHAN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{cc}' AS child, '{p}.{pc}' AS parent, CAST(count(*) AS BIGINT) AS orphan_rows, "
    f"CAST(count(DISTINCT v) AS BIGINT) AS orphan_keys FROM (SELECT replace({cc}, '\"', '') AS v FROM {c}) x "
    f"WHERE v IS NOT NULL AND v NOT IN (SELECT replace({pc}, '\"', '') FROM {p} WHERE {pc} IS NOT NULL)"
    for c, cc, p, pc in REFERENCES
)

SILVER_DROP_AUDIT_SQL = f"""
WITH bronze AS ({BRONZE_ORDERS_SQL}), fact AS ({SILVER_ORDERS_SQL}),
ids AS (SELECT DISTINCT replace(order_id, '"', '') AS order_id FROM shop_orders WHERE order_id IS NOT NULL),
f AS (SELECT order_id, count(*) AS n FROM fact GROUP BY 1),
i AS (SELECT DISTINCT replace(order_id, '"', '') AS order_id FROM order_items)
SELECT ids.order_id,
       CASE WHEN f.n IS NOT NULL THEN 'kept' WHEN i.order_id IS NULL THEN 'no_items'
            ELSE 'not_delivered' END AS reason,
       CAST(coalesce(f.n, 0) AS BIGINT) AS item_rows
FROM ids LEFT JOIN f ON ids.order_id = f.order_id LEFT JOIN i ON ids.order_id = i.order_id
UNION ALL
SELECT NULL, 'orphan_items', CAST(count(*) AS BIGINT) FROM order_items
WHERE replace(order_id, '"', '') NOT IN (SELECT order_id FROM ids)
"""

ORDER_STATUS_SUMMARY_SQL = f"""
WITH bronze AS ({BRONZE_ORDERS_SQL})
SELECT lower(regexp_replace(order_status, '^\\s+|\\s+$', '', 'g')) AS status,
       CAST(count(*) AS BIGINT) AS order_rows,
       CAST(count(DISTINCT replace(order_id, '"', '')) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL) AS BIGINT) AS with_delivery,
       CAST(count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS BIGINT) AS without_delivery
FROM bronze GROUP BY 1
"""

PAYMENT_RECONCILIATION_SQL = """
WITH ids AS (SELECT DISTINCT replace(order_id, '"', '') AS order_id FROM shop_orders WHERE order_id IS NOT NULL),
it AS (SELECT replace(order_id, '"', '') AS order_id, CAST(sum(price + freight_value) AS DECIMAL(38,2)) AS items_total
       FROM order_items GROUP BY 1),
pa AS (SELECT replace(order_id, '"', '') AS order_id, CAST(sum(payment_value) AS DECIMAL(10,2)) AS paid
       FROM order_payments GROUP BY 1)
SELECT ids.order_id, it.items_total, pa.paid, CAST(pa.paid - it.items_total AS DECIMAL(38,2)) AS difference
FROM ids LEFT JOIN it ON ids.order_id = it.order_id LEFT JOIN pa ON ids.order_id = pa.order_id
WHERE it.items_total IS DISTINCT FROM pa.paid
"""
