"""Running totals and moving means that do not need one task per window partition.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, and adaptive execution
cannot split a window partition. With a few product categories, or one customer id (NULL) that
may hold a large share of all rows, that task becomes the whole job. Both helpers here therefore
window within ``(key, bucket)``, where ``bucket`` is a coarse, order-preserving function of the
sort key (a purchase day or month), and carry the needed state across buckets from a small table:

* running totals add the sum of all earlier buckets of the key, computed from per-bucket
  subtotals (a partial aggregate, then a window over at most one row per bucket);
* moving means take the last rows of earlier buckets, found from a per-bucket tail table that
  holds at most ``preceding`` rows per bucket.

The results are exactly those of the plain window over the whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__bucket"
_CARRY = "__carry"
_IS_CARRY = "__is_carry"
_POS = "__pos"
_BACK = "__back"
_N = "__n"


def checked_total(total: Column, name: str, output_type: str = "decimal(10,2)") -> Column:
    """``total`` in its output type; one too large is an error in every session, also where casts give NULL."""
    fits = total.isNull() | total.try_cast(output_type).isNotNull()
    too_large = F.raise_error(F.concat(F.lit(f"{name} is too large: "), total.cast("string")))
    return F.when(fits, total.try_cast(output_type)).otherwise(too_large)


def running_total(
    df: DataFrame,
    key: str,
    order_col: str,
    value: str,
    output: str,
    bucket: Column,
    output_type: str = "decimal(10,2)",
) -> DataFrame:
    """Add ``output`` = running sum of ``value`` per ``key`` in ``order_col`` order, peers shared.

    Same as ``sum(value) over (partition by key order by order_col range between unbounded
    preceding and current row)``: rows with equal ``order_col`` share one total, NULL values add
    nothing and the total is NULL until something was added. ``bucket`` must be non-decreasing in
    ``order_col`` and put NULL ``order_col`` first. The result is cast to ``output_type`` after
    the carry rows are gone, so an overflow raises exactly where the plain window would.
    """
    rows = df.withColumn(_BUCKET, bucket)
    subtotals = rows.groupBy(key, _BUCKET).agg(F.sum(value).alias("__subtotal"))
    earlier = Window.partitionBy(key).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        subtotals.select(key, _BUCKET, F.sum("__subtotal").over(earlier).alias(_CARRY))
        .where(F.col(_CARRY).isNotNull())
    )
    wide = "decimal(38,2)"
    marked_rows = rows.withColumn(_IS_CARRY, F.lit(False)).withColumn(
        _CARRY, F.col(value).cast(wide)
    )
    carry_rows = carry.select(
        *[
            (F.col(c) if c in (key, _BUCKET) else F.lit(None).cast(rows.schema[c].dataType)).alias(c)
            for c in rows.columns
        ],
        F.lit(True).alias(_IS_CARRY),
        F.col(_CARRY).cast(wide).alias(_CARRY),
    )
    # The carry row has a NULL order value, so it sorts first and is no real row's peer: real rows
    # with a NULL order value all sit in the first bucket, which never has a carry row.
    frame = (
        Window.partitionBy(key, _BUCKET)
        .orderBy(F.col(order_col).asc_nulls_first())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    summed = marked_rows.unionByName(carry_rows).withColumn(
        "__running", F.sum(_CARRY).over(frame)
    )
    return (
        summed.where(~F.col(_IS_CARRY))
        .withColumn(output, checked_total(F.col("__running"), output, output_type))
        .drop(_BUCKET, _CARRY, _IS_CARRY, "__running")
    )


def moving_mean(
    df: DataFrame,
    key: str,
    order_cols: list[Column],
    value: str,
    output: str,
    bucket: Column,
    preceding: int = 2,
) -> DataFrame:
    """Add ``output`` = mean of the non-NULL ``value`` over this row and ``preceding`` rows before.

    Same as ``avg(double(value)) over (partition by key order by order_cols rows between
    preceding and current row)``; the first rows of a key use the rows that exist. ``bucket`` must
    be non-decreasing in the sort order. Values are whole numbers, so sums are exact and the order
    of addition cannot change the double result.
    """
    rows = df.withColumn(_BUCKET, bucket)
    in_bucket = Window.partitionBy(key, _BUCKET)
    # Last rows of every bucket, in sort order; lag over this short sequence gives, for the first
    # tail row of a bucket, the rows just before the bucket, however sparse earlier buckets are.
    tails = rows.select(
        key,
        _BUCKET,
        F.struct(value).alias("__row"),
        F.row_number().over(in_bucket.orderBy(*order_cols)).alias(_POS),
        F.count(F.lit(1)).over(in_bucket).alias(_N),
    ).where(F.col(_POS) > F.col(_N) - preceding)
    across = Window.partitionBy(key).orderBy(_BUCKET, _POS)
    before = F.array(
        *[F.struct(F.lit(k).alias(_BACK), F.lag("__row", k).over(across).alias("row")) for k in range(1, preceding + 1)]
    )
    carry_rows = (
        tails.select(key, _BUCKET, _POS, _N, before.alias(_CARRY))
        .where(F.col(_POS) == F.greatest(F.col(_N) - preceding + 1, F.lit(1)))
        .select(key, _BUCKET, F.explode(_CARRY).alias(_CARRY))
        .where(F.col(f"{_CARRY}.row").isNotNull())
        .select(key, _BUCKET, f"{_CARRY}.{_BACK}", f"{_CARRY}.row.{value}")
    )
    # Carried rows come before the bucket's own, the furthest back first.
    frame = in_bucket.orderBy(F.col(_BACK).desc(), *order_cols).rowsBetween(-preceding, Window.currentRow)
    return (
        rows.withColumn(_BACK, F.lit(0))
        .unionByName(carry_rows, allowMissingColumns=True)
        .withColumn(output, F.avg(value).over(frame).cast("double"))
        .where(F.col(_BACK) == 0)
        .drop(_BUCKET, _BACK)
    )
