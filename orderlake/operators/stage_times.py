"""Hours that orders spend on approval, handover to the carrier and transport."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.current_state import latest_state_sql

MICROS_PER_HOUR = 3_600_000_000
STAGES = {
    "approval": ("order_purchase_timestamp", "order_approved_at"),
    "handover": ("order_approved_at", "order_delivered_carrier_date"),
    "transport": ("order_delivered_carrier_date", "order_delivered_customer_date"),
    "total": ("order_purchase_timestamp", "order_delivered_customer_date"),
}


def micros_between(start: str, end: str) -> Column:
    """Microseconds from one zone-less time to another, whatever the session's time zone; may be negative."""

    def of_day(c: Column) -> Column:
        minutes = (F.hour(c) * 60 + F.minute(c)).cast("long")
        return minutes * 60_000_000 + F.date_part(F.lit("SECOND"), c) * 1_000_000

    days = F.datediff(F.to_date(F.col(end)), F.to_date(F.col(start))).cast("long")
    return (days * (24 * MICROS_PER_HOUR) + of_day(F.col(end)) - of_day(F.col(start))).cast("long")


def stage_durations(orders: DataFrame) -> DataFrame:
    """One row per order and stage with both dates known: purchase year and month, and the microseconds taken."""
    stages = F.array(
        *[F.struct(F.lit(name).alias("stage"), micros_between(*dates).alias("micros")) for name, dates in STAGES.items()]
    )
    return (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .select(
            F.year("order_purchase_timestamp").alias("year"),
            F.month("order_purchase_timestamp").alias("month"),
            F.inline(stages),
        )
        .where(F.col("micros").isNotNull())
    )


def exact_percentiles(rows: DataFrame, keys: list[str], value: str, percents: list[int], width: int) -> DataFrame:
    """Per group, the least ``value`` that at least each of ``percents`` of the group's rows don't exceed.

    No group has to be sorted in one task. Rows are first counted in intervals of ``width``; the counts name the
    interval that holds each percentile, and only there are single values counted. The result has the columns of
    ``keys``, ``percent`` and ``value``. ``value`` is a whole number.
    """
    interval = F.floor(F.col(value) / F.lit(width)).alias("interval")
    values = rows.groupBy(*keys, interval, F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("rows"))

    def reached(counted: DataFrame, within: list[str], order: str, before: Column) -> DataFrame:
        """Of the ordered counts, the first one that brings the running total to the wanted number of rows."""
        running = Window.partitionBy(*within).orderBy(order)
        total = before + F.sum("rows").over(running)
        return counted.withColumn("upto", total).where(
            (F.col("upto") * 100 >= F.col("percent") * F.col("all_rows"))
            & ((F.col("upto") - F.col("rows")) * 100 < F.col("percent") * F.col("all_rows"))
        )

    counts = values.groupBy(*keys, "interval").agg(F.sum("rows").alias("rows"))
    asked = counts.withColumn("all_rows", F.sum("rows").over(Window.partitionBy(*keys))).withColumn(
        "percent", F.explode(F.array(*[F.lit(p) for p in percents]))
    )
    intervals = reached(asked, [*keys, "percent"], "interval", F.lit(0)).select(
        *keys, "interval", "percent", "all_rows", (F.col("upto") - F.col("rows")).alias("before")
    )
    found = reached(
        values.join(intervals, [*keys, "interval"]), [*keys, "percent"], "value", F.col("before")
    )
    return found.select(*keys, "percent", "value")


def order_stage_times(durations: DataFrame) -> DataFrame:
    """Per purchase month and stage: orders, those with a negative time, and mean, median and 90 % hours.

    ``durations`` are stored :func:`stage_durations`.
    """
    keys = ["year", "month", "stage"]
    totals = durations.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("micros") < 0).alias("negative_orders"),
        (F.sum(F.col("micros").cast("decimal(38,0)")).cast("double") / F.count(F.lit(1)) / MICROS_PER_HOUR).alias(
            "mean_hours"
        ),
    )

    def hours(percent: int, name: str) -> Column:
        return (F.max(F.when(F.col("percent") == percent, F.col("value"))) / MICROS_PER_HOUR).alias(name)

    reached = exact_percentiles(durations, keys, "micros", [50, 90], MICROS_PER_HOUR)
    return totals.join(
        reached.groupBy(*keys).agg(hours(50, "median_hours"), hours(90, "p90_hours")), keys
    )


ORDER_STAGE_TIMES_SQL = f"""
WITH o AS ({latest_state_sql("order_purchase_timestamp ASC NULLS LAST")}),
s AS (
  SELECT order_purchase_timestamp AS p, 'approval' AS stage, order_purchase_timestamp AS a, order_approved_at AS b FROM o
  UNION ALL SELECT order_purchase_timestamp, 'handover', order_approved_at, order_delivered_carrier_date FROM o
  UNION ALL SELECT order_purchase_timestamp, 'transport', order_delivered_carrier_date, order_delivered_customer_date
  FROM o
  UNION ALL SELECT order_purchase_timestamp, 'total', order_purchase_timestamp, order_delivered_customer_date FROM o),
d AS (SELECT CAST(year(p) AS INTEGER) AS year, CAST(month(p) AS INTEGER) AS month, stage,
             date_diff('microsecond', a, b) / 3600000000 AS hours
      FROM s WHERE p IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY year, month, stage ORDER BY hours) AS i,
             count(*) OVER (PARTITION BY year, month, stage) AS n FROM d)
SELECT year, month, stage, count(*) AS orders, count(*) FILTER (hours < 0) AS negative_orders, avg(hours) AS mean_hours,
       min(hours) FILTER (i * 100 >= n * 50) AS median_hours, min(hours) FILTER (i * 100 >= n * 90) AS p90_hours
FROM r GROUP BY 1, 2, 3
"""
