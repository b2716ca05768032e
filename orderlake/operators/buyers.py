"""People compared with each other, and where they lived when."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.analytics import CUSTOMER_LIFETIME_SUMMARY_SQL
from orderlake.operators.current_state import CUSTOMERS_DEDUP_SQL
from orderlake.operators.stage_times import MICROS_PER_HOUR, exact_percentiles, micros_between

# Stands for a missing value, which is below all others.
LOWEST = -(2**62)


def buyer_scores(lifetime: DataFrame) -> DataFrame:
    """Score each person from 1 (lowest fifth) to 5 by last purchase, orders and spend.

    Equal values share a score. ``lifetime`` is a stored lifetime summary. Only the values that part the fifths are
    looked for, so people are never ranked in one task.
    """
    people = lifetime.where("customer_unique_id is not null").withColumn(
        "epoch", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )
    # Value, and the width of the intervals in which it is counted first.
    measures = {
        "recency_score": (micros_between("epoch", "last_purchase"), 24 * MICROS_PER_HOUR),
        "frequency_score": (F.col("orders"), 1),
        "spend_score": ((F.col("spend") * 100).cast("bigint"), 10_000),
    }
    valued = people.select(
        "customer_unique_id",
        "last_purchase",
        "orders",
        "spend",
        *[F.coalesce(value, F.lit(LOWEST)).alias(name) for name, (value, _) in measures.items()],
    )
    scores = {}
    for name, (_, width) in measures.items():
        parts = exact_percentiles(valued.select(F.lit(1).alias("all"), name), ["all"], name, [20, 40, 60, 80], width)
        above = [(F.col(name) > r.value).cast("int") for r in parts.collect()]
        scores[name] = reduce(add, above, F.lit(1))
    return valued.withColumns(scores)


def address_periods(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person, each unbroken run of purchases from one address: when it began and when the next one did.

    ``orders`` has clean customer ids; ``customers`` has one row per id. Of addresses used at the same moment, the
    smallest counts, NULL last.
    """
    state = F.upper(F.regexp_replace("customer_state", r"^\s+|\s+$", ""))

    def nulls_last(c: Column, name: str) -> list[Column]:
        return [c.isNull().alias(f"no_{name}"), c.alias(name)]

    address = F.struct(
        *nulls_last(F.col("customer_zip_code_prefix"), "zip"),
        *nulls_last(state, "state"),
        *nulls_last(F.col("customer_city"), "city"),
    )
    moments = (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .join(customers.where("customer_unique_id is not null"), "customer_id")
        .groupBy("customer_unique_id", F.col("order_purchase_timestamp").alias("valid_from"))
        .agg(F.min(address).alias("at"))
    )
    in_order = Window.partitionBy("customer_unique_id").orderBy("valid_from")
    place = F.struct("at.zip", "at.state")
    moved = F.coalesce(F.lag(place).over(in_order) != place, F.lit(True))
    return (
        moments.withColumn("moved", moved)
        .where("moved")
        .select(
            "customer_unique_id",
            "valid_from",
            F.lead("valid_from").over(in_order).alias("valid_to"),
            F.col("at.zip").alias("customer_zip_code_prefix"),
            F.col("at.city").alias("customer_city"),
            F.col("at.state").alias("customer_state"),
        )
    )


BUYER_SCORES_SQL = f"""
WITH p AS (SELECT customer_unique_id, last_purchase, orders, spend FROM ({CUSTOMER_LIFETIME_SUMMARY_SQL})
           WHERE customer_unique_id IS NOT NULL),
r AS (SELECT *, count(*) OVER () AS n,
             rank() OVER (ORDER BY last_purchase ASC NULLS FIRST) - 1 AS b1, rank() OVER (ORDER BY orders) - 1 AS b2,
             rank() OVER (ORDER BY spend ASC NULLS FIRST) - 1 AS b3 FROM p)
SELECT customer_unique_id, last_purchase, orders, spend, CAST(1 + 5 * b1 // n AS INTEGER) AS recency_score,
       CAST(1 + 5 * b2 // n AS INTEGER) AS frequency_score, CAST(1 + 5 * b3 // n AS INTEGER) AS spend_score
FROM r
"""

ADDRESS_PERIODS_SQL = f"""
WITH o AS (SELECT replace(customer_id, '"', '') AS customer_id, order_purchase_timestamp AS t FROM shop_orders
           WHERE order_purchase_timestamp IS NOT NULL),
a AS (SELECT customer_unique_id AS person, t, customer_zip_code_prefix AS zip, customer_city AS city,
             upper(regexp_replace(customer_state, '^\\s+|\\s+$', '', 'g')) AS state
      FROM o JOIN ({CUSTOMERS_DEDUP_SQL}) USING (customer_id) WHERE customer_unique_id IS NOT NULL),
f AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY person, t
        ORDER BY zip ASC NULLS LAST, state ASC NULLS LAST, city ASC NULLS LAST) = 1),
m AS (SELECT *, row_number() OVER w = 1 OR zip IS DISTINCT FROM lag(zip) OVER w
             OR state IS DISTINCT FROM lag(state) OVER w AS moved
      FROM f WINDOW w AS (PARTITION BY person ORDER BY t))
SELECT person AS customer_unique_id, t AS valid_from, lead(t) OVER (PARTITION BY person ORDER BY t) AS valid_to,
       zip AS customer_zip_code_prefix, city AS customer_city, state AS customer_state
FROM m WHERE moved
"""
