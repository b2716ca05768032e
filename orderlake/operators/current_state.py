"""One current row per key: latest order snapshot, de-duplicated reviews and customers.

Each choice is a ``max`` (or ``min``) over a struct whose leading fields encode the choice rule, so
it is an aggregate with map-side partial aggregation: a key repeated many times costs one
partial row per task, and no window has to hold a whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import REPAIRED_DATE_COLUMNS, null_placeholder, strip_quotes
from orderlake.schemas import RAW_SCHEMAS

ORDER_COLUMNS = RAW_SCHEMAS["shop_orders"].fieldNames()


def _nulls_last(c: str) -> Column:
    """Struct field that sorts NULL after every value in ascending order."""
    return F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v"))


def clean_order_rows(raw_orders: DataFrame) -> DataFrame:
    """Orders with repaired dates and clean order and customer ids; NULL ids left out."""
    return (
        raw_orders.withColumns({c: null_placeholder(c) for c in REPAIRED_DATE_COLUMNS})
        .withColumns(
            {
                "order_id": strip_quotes("order_id"),
                "customer_id": strip_quotes("customer_id"),
            }
        )
        .where(F.col("order_id").isNotNull())
    )


def lifecycle_rank(rows: DataFrame) -> Column:
    """Struct ordered so that the most advanced snapshot of an order is the greatest.

    Most known stage dates first, then the latest delivery, carrier and approval dates (NULL
    lowest), then the greatest status; the remaining columns only break exact ties repeatably.
    """
    stages = sum(F.col(c).isNotNull().cast("int") for c in REPAIRED_DATE_COLUMNS)
    return F.struct(
        stages.alias("stages"),
        F.col("order_delivered_customer_date").alias("delivered"),
        F.col("order_delivered_carrier_date").alias("carrier"),
        F.col("order_approved_at").alias("approved"),
        F.col("order_status").alias("status"),
        F.struct(*[F.col(c) for c in ORDER_COLUMNS]).alias("row"),
    )


def latest_order_state(clean_rows: DataFrame) -> DataFrame:
    """One row per clean order id: its most advanced lifecycle snapshot.

    The rule is associative, so it also merges new snapshots into a stored current-state table:
    apply it to the union of the stored rows and the new ones.
    """
    best = clean_rows.groupBy("order_id").agg(F.max(lifecycle_rank(clean_rows)).alias("best"))
    return best.select(*[F.col(f"best.row.{c}").alias(c) for c in ORDER_COLUMNS])


def latest_order_state_by(clean_rows: DataFrame, ties: list[str]) -> DataFrame:
    """Like :func:`latest_order_state`, but equally advanced snapshots are told apart by ``ties``.

    The smallest values win, compared in that order, NULL last; any columns left are compared likewise, so the
    choice never depends on the order of rows.
    """
    ties = ties + [c for c in ORDER_COLUMNS if c not in ties and c != "order_id"]
    tied = clean_rows.select("*", lifecycle_rank(clean_rows).dropFields("row").alias("rank"))
    firsts = tied.groupBy("order_id", "rank").agg(F.min(F.struct(*[_nulls_last(c).alias(c) for c in ties])).alias("row"))
    best = firsts.groupBy("order_id").agg(F.max(F.struct("rank", "row")).alias("best"))
    return best.select(
        *[F.col(c if c == "order_id" else f"best.row.{c}.v").alias(c) for c in ORDER_COLUMNS]
    )


def reviews_dedup(reviews: DataFrame) -> DataFrame:
    """One row per clean (review id, order id): the latest answer, then the highest score."""
    clean = reviews.select(
        strip_quotes("review_id").alias("review_id"),
        strip_quotes("order_id").alias("order_id"),
        "review_score",
        "review_creation_date",
        "review_answer_timestamp",
    ).where(F.col("review_id").isNotNull() & F.col("order_id").isNotNull())
    best = clean.groupBy("review_id", "order_id").agg(
        F.max(
            F.struct(
                F.col("review_answer_timestamp").alias("answered"),
                F.col("review_score").alias("score"),
                F.col("review_creation_date").alias("created"),
            )
        ).alias("best")
    )
    return best.select(
        "review_id",
        "order_id",
        F.col("best.score").alias("review_score"),
        F.col("best.created").alias("review_creation_date"),
        F.col("best.answered").alias("review_answer_timestamp"),
    )


def customers_dedup(silver_customers: DataFrame) -> DataFrame:
    """One row per customer id; conflicting rows resolved by the smallest values, NULL last.

    ``conflicts`` counts the distinct full rows the id had, 1 when it was clean.
    """
    attrs = ["customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]
    distinct_rows = silver_customers.where(F.col("customer_id").isNotNull()).distinct()
    best = distinct_rows.groupBy("customer_id").agg(
        F.min(F.struct(*[_nulls_last(c).alias(c) for c in attrs])).alias("best"),
        F.count(F.lit(1)).alias("conflicts"),
    )
    return best.select(
        "customer_id", *[F.col(f"best.{c}.v").alias(c) for c in attrs], "conflicts"
    )


# DuckDB forms.
def latest_state_sql(ties: str) -> str:
    """The latest state of each order; ``ties`` orders equally advanced snapshots."""
    return f"""
WITH r AS (
  SELECT replace(order_id, '"', '') AS order_id, replace(customer_id, '"', '') AS customer_id, order_status,
         order_purchase_timestamp,
         NULLIF(order_approved_at, TIMESTAMP '1899-12-30 00:00:00') AS order_approved_at,
         NULLIF(order_delivered_carrier_date, TIMESTAMP '1899-12-30 00:00:00') AS order_delivered_carrier_date,
         NULLIF(order_delivered_customer_date, TIMESTAMP '1899-12-30 00:00:00') AS order_delivered_customer_date,
         order_estimated_delivery_date
  FROM shop_orders WHERE order_id IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
        (order_approved_at IS NOT NULL)::INT + (order_delivered_carrier_date IS NOT NULL)::INT
          + (order_delivered_customer_date IS NOT NULL)::INT DESC,
        order_delivered_customer_date DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST,
        order_approved_at DESC NULLS LAST, order_status DESC NULLS LAST, {ties}) AS rn FROM r)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM k WHERE rn = 1
"""


ORDERS_LATEST_STATE_SQL = latest_state_sql(
    "customer_id DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, "
    "order_estimated_delivery_date DESC NULLS LAST"
)

REVIEWS_DEDUP_SQL = """
WITH r AS (SELECT replace(review_id, '"', '') AS review_id, replace(order_id, '"', '') AS order_id,
                  review_score, review_creation_date, review_answer_timestamp FROM order_reviews),
k AS (SELECT *, row_number() OVER (PARTITION BY review_id, order_id ORDER BY
        review_answer_timestamp DESC NULLS LAST, review_score DESC NULLS LAST,
        review_creation_date DESC NULLS LAST) AS rn
      FROM r WHERE review_id IS NOT NULL AND order_id IS NOT NULL)
SELECT review_id, order_id, review_score, review_creation_date, review_answer_timestamp FROM k WHERE rn = 1
"""

CUSTOMERS_DEDUP_SQL = """
WITH c AS (SELECT DISTINCT replace(customer_id, '"', '') AS customer_id,
                  replace(customer_unique_id, '"', '') AS customer_unique_id,
                  replace(customer_zip_code_prefix, '"', '') AS customer_zip_code_prefix,
                  customer_city, customer_state FROM shop_customers),
k AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
        customer_unique_id ASC NULLS LAST, customer_zip_code_prefix ASC NULLS LAST,
        customer_city ASC NULLS LAST, customer_state ASC NULLS LAST) AS rn,
        count(*) OVER (PARTITION BY customer_id) AS conflicts
      FROM c WHERE customer_id IS NOT NULL)
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       CAST(conflicts AS BIGINT) AS conflicts
FROM k WHERE rn = 1
"""

PRODUCT_CATEGORY_CONFLICTS_SQL = """
WITH p AS (SELECT replace(product_id, '"', '') AS product_id,
                  CASE WHEN product_category_name IS NULL OR rtrim(product_category_name, ' ') = ''
                       THEN 'unknown' ELSE product_category_name END AS product_category_name FROM products)
SELECT product_id, CAST(count(DISTINCT product_category_name) AS BIGINT) AS categories,
       CAST(count(*) AS BIGINT) AS listings
FROM p GROUP BY 1 HAVING count(DISTINCT product_category_name) >= 2
"""

REVIEW_RESPONSE_TIME_SQL = f"""
WITH d AS ({REVIEWS_DEDUP_SQL})
SELECT review_score, CAST(year(review_creation_date) AS INTEGER) AS year,
       CAST(month(review_creation_date) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(review_answer_timestamp) AS BIGINT) AS answered,
       avg(CAST(date_diff('day', CAST(review_creation_date AS DATE), CAST(review_answer_timestamp AS DATE)) AS DOUBLE))
           AS mean_days_to_answer
FROM d GROUP BY 1, 2, 3
"""
