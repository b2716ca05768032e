"""Scalar and aggregate column expressions shared by every layer.

Each rule that depends on a dialect choice (day counting, decimal means, blank categories) lives in
exactly one helper here, so it is cheap to change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The export writes this value for an empty date cell.
PLACEHOLDER_DATE = "1899-12-30 00:00:00"
# Only these three order dates are repaired; the purchase and estimated dates never are.
REPAIRED_DATE_COLUMNS = (
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)
UNKNOWN_CATEGORY = "unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_quotes(c: Column | str) -> Column:
    """Remove every double quote, interior ones too; NULL stays NULL."""
    return F.replace(_col(c), F.lit('"'), F.lit(""))


def null_placeholder(c: Column | str, placeholder: str = PLACEHOLDER_DATE) -> Column:
    """NULL where the timestamp equals the placeholder exactly; other values pass unchanged."""
    return F.nullif(_col(c), F.lit(placeholder).cast("timestamp_ntz"))


def date_parts(ts: Column | str) -> dict[str, Column]:
    """Calendar year, month and day of a timestamp, as ``int`` columns."""
    ts = _col(ts)
    return {"year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts)}


def delivery_time_days(delivered: Column | str, purchased: Column | str) -> Column:
    """Calendar days from purchase to delivery: 23:59 to 00:01 counts one day; may be negative."""
    return F.datediff(F.to_date(_col(delivered)), F.to_date(_col(purchased)))


def total_price(price: Column | str, freight: Column | str) -> Column:
    """Price plus freight as ``decimal(10,2)``; NULL if either is NULL, an error if it overflows."""
    return (_col(price) + _col(freight)).cast("decimal(10,2)")


def profit_margin(price: Column | str, freight: Column | str) -> Column:
    """Price minus freight as ``decimal(10,2)``: an amount, possibly negative."""
    return (_col(price) - _col(freight)).cast("decimal(10,2)")


def month_start(year: Column | str, month: Column | str) -> Column:
    """Midnight on the first day of the month, zone-less."""
    return F.make_date(_col(year), _col(month), F.lit(1)).cast("timestamp_ntz")


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0, so that consecutive calendar months differ by one."""
    return _col(year) * 12 + _col(month) - 1


def default_missing_category(c: Column | str, default: str = UNKNOWN_CATEGORY) -> Column:
    """``default`` when the category is NULL, empty or only U+0020 spaces; else the raw value."""
    c = _col(c)
    return F.when(c.isNull() | (F.rtrim(c) == F.lit("")), F.lit(default)).otherwise(c)


def truncated_mean(name: str, scale: int = 6) -> Column:
    """Aggregate mean of the non-NULL values of column ``name``, truncated toward zero.

    Works on integer and two-place decimal columns and returns ``decimal(38, scale)``; NULL for a
    group without values. Spark's ``avg`` rounds at the last place instead, which changes results,
    so this form integer-divides the exact, scaled sum by the count and rescales.
    """
    factor = 10**scale
    quotient = (
        f"(cast(sum(`{name}`) as decimal(38,2)) * {factor}) div nullif(count(`{name}`), 0)"
    )
    return F.expr(f"cast(cast({quotient} as decimal(38,0)) * {1 / factor:.{scale}f} as decimal(38,{scale}))")


def month_range_number(
    ts: Column | str, first: dt.date = dt.date(2016, 9, 1), last: dt.date = dt.date(2018, 11, 1)
) -> Column:
    """Number of the right-closed monthly range holding ``ts``.

    Boundaries are midnight on each month's first day from ``first`` to ``last``; with n
    boundaries there are n + 1 ranges. Range 1 holds times at or before the first boundary,
    range k holds (boundary k-1, boundary k], range n + 1 everything after the last. A time exactly
    at a month start therefore belongs to the preceding range. NULL goes to range 1.
    """
    ts = _col(ts)
    n = (last.year - first.year) * 12 + (last.month - first.month) + 1
    months_since_first = month_index(F.year(ts), F.month(ts)) - (first.year * 12 + first.month - 1)
    midnight = F.to_date(ts).cast("timestamp_ntz")
    at_boundary = ((F.dayofmonth(ts) == 1) & (ts == midnight)).cast("int")
    number = F.least(F.lit(n + 1), F.greatest(F.lit(1), months_since_first + 2 - at_boundary))
    return F.coalesce(number, F.lit(1)).cast("int")


def null_safe_key(c: Column | str) -> Column:
    """A never-NULL string key that is equal exactly when the inputs are equal or both NULL.

    Used to partition and join on nullable keys without null-safe join conditions, which
    would not reuse an existing hash partitioning.
    """
    c = _col(c).cast("string")
    return F.when(c.isNull(), F.lit("0")).otherwise(F.concat(F.lit("1"), c))
