"""Values over whole groups for each of their rows, without bringing a group's rows into one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts that the rows of one key are dealt to.
PARTS = 1024


def with_group_value(
    rows: DataFrame, key: str, by: str, name: str, value: Column, combine: Callable[[str], Column]
) -> DataFrame:
    """``rows`` with the column ``name``, an aggregate over all rows of the same ``key``.

    ``value`` aggregates the rows of one part, ``combine`` the values of a key's parts. The column ``by``
    deals a key's rows to parts, so at most PARTS values of a key meet, however many rows it has. Rows with
    a null key are left out.
    """
    parted = rows.withColumn("part", F.pmod(F.xxhash64(by), F.lit(PARTS)))
    values = parted.groupBy(key, "part").agg(value.alias("value"))
    whole = combine("value").over(Window.partitionBy(key))
    return parted.join(values.select(key, "part", whole.alias(name)), [key, "part"]).drop("part")
