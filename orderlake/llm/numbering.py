"""Consecutive numbers for sorted rows, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.stored import stored

#: Lowest bit of the partition in a monotonically increasing id.
PARTITION_BIT = 33


def numbered(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """Add ``position`` (from 0, within ``group``) and ``total`` (rows of the group), both long.

    The table is sorted as a whole, so a large group is spread over many tasks, and each task numbers its own
    rows. Only the counts of each task and group meet. ``group`` must not be null; where ``order`` ties, equal
    rows get their numbers in any order. An empty table stays empty.
    """
    part = F.shiftright("_at", PARTITION_BIT).alias("_part")
    at = F.monotonically_increasing_id()
    placed = stored(rows.orderBy(group, *order).withColumn("_at", at), "sorted-rows").select("*", part)
    counts = placed.groupBy(group, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        group,
        "_part",
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(whole).alias("total"),
    )
    return (
        placed.join(starts, [group, "_part"])
        .withColumn("position", F.col("_at") + F.col("_shift"))
        .select(*rows.columns, "position", "total")
    )
