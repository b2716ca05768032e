"""Orders waiting for approval, handover or delivery at the end of each day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import PLACEHOLDER_DATE
from orderlake.operators.current_state import latest_state_sql

STAGES = ("approval", "handover", "delivery")


def daily_order_backlog(orders: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per day and stage: open orders, and those of them past their promised date.

    ``orders`` has one row per order. Each order only says on which day it enters and leaves a stage, so its cost
    doesn't grow with the days it waits. Canceled or unavailable orders without a delivery are left out, as their
    end is unknown.
    """
    never = F.lit("9999-12-31").cast("date")

    def day(c: str) -> Column:
        return F.coalesce(F.to_date(c), never)

    bought, approved, carried, delivered = map(
        day,
        ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"),
    )
    spans = {
        "approval": (bought, F.least(approved, carried, delivered)),
        "handover": (F.greatest(bought, approved), F.least(carried, delivered)),
        "delivery": (F.greatest(bought, carried), delivered),
    }
    promised = F.nullif(F.to_date("order_estimated_delivery_date"), F.to_date(F.lit(PLACEHOLDER_DATE)))
    overdue = F.coalesce(F.date_add(promised, 1), never)
    ended = F.lower(F.regexp_replace("order_status", r"^\s+|\s+$", "")).isin("canceled", "unavailable")
    known = F.col("order_purchase_timestamp").isNotNull() & (
        F.col("order_delivered_customer_date").isNotNull() | ~F.coalesce(ended, F.lit(False))
    )

    def steps(stage: str, start: Column, end: Column, late: bool) -> list[Column]:
        """One more from the first day on, one less from the day of leaving on."""
        found = []
        for at, change in ((start, 1), (end, -1)):
            size, none = F.when(start < end, change).otherwise(0), F.lit(0)
            found.append(
                F.struct(
                    F.lit(stage).alias("stage"),
                    F.greatest(at, F.lit(first)).alias("day"),
                    (none if late else size).alias("open"),
                    (size if late else none).alias("overdue"),
                )
            )
        return found

    changes = []
    for stage, (start, end) in spans.items():
        changes += steps(stage, start, end, late=False) + steps(stage, F.greatest(start, overdue), end, late=True)
    moved = (
        orders.where(known)
        .select(F.inline(F.array(*changes)))
        .where((F.col("day") <= F.lit(last)) & ((F.col("open") != 0) | (F.col("overdue") != 0)))
        .groupBy("day", "stage")
        .agg(F.sum("open").alias("open"), F.sum("overdue").alias("overdue"))
    )
    days = orders.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    grid = days.select("day", F.explode(F.lit(list(STAGES))).alias("stage"))
    so_far = Window.partitionBy("stage").orderBy("day")
    return grid.join(moved, ["day", "stage"], "left").select(
        "day",
        "stage",
        F.sum(F.coalesce("open", F.lit(0))).over(so_far).alias("open_orders"),
        F.sum(F.coalesce("overdue", F.lit(0))).over(so_far).alias("overdue_orders"),
    )


DAILY_ORDER_BACKLOG_SQL = f"""
WITH o AS ({latest_state_sql("customer_id ASC NULLS LAST, order_purchase_timestamp ASC NULLS LAST, "
                             "order_estimated_delivery_date ASC NULLS LAST")}),
k AS (SELECT order_purchase_timestamp::DATE AS p, order_approved_at::DATE AS a, order_delivered_carrier_date::DATE AS c,
             order_delivered_customer_date::DATE AS d,
             nullif(order_estimated_delivery_date::DATE, DATE '1899-12-30') AS e
      FROM o WHERE order_purchase_timestamp IS NOT NULL AND (order_delivered_customer_date IS NOT NULL
        OR coalesce(lower(trim(order_status, E' \\t\\r\\n')) NOT IN ('canceled', 'unavailable'), true))),
g AS (SELECT unnest(generate_series(DATE '2016-09-01', DATE '2018-10-31', INTERVAL 1 DAY))::DATE AS day),
w AS (SELECT day, e, CASE WHEN c <= day THEN 'delivery' WHEN a <= day THEN 'handover' ELSE 'approval' END AS stage
      FROM g JOIN k ON p <= day AND (d IS NULL OR d > day)),
s AS (SELECT unnest(['approval', 'handover', 'delivery']) AS stage)
SELECT g.day, s.stage, count(w.day) AS open_orders, count(*) FILTER (w.e < g.day) AS overdue_orders
FROM g CROSS JOIN s LEFT JOIN w ON w.day = g.day AND w.stage = s.stage GROUP BY 1, 2
"""
