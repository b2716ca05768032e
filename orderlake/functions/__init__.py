"""Column-level helpers: cleaning, date arithmetic, money and decimal means, all built-in Spark."""

from orderlake.functions.columns import (
    PLACEHOLDER_DATE,
    REPAIRED_DATE_COLUMNS,
    UNKNOWN_CATEGORY,
    date_parts,
    default_missing_category,
    delivery_time_days,
    month_index,
    month_range_number,
    month_start,
    null_placeholder,
    null_safe_key,
    profit_margin,
    strip_quotes,
    total_price,
    truncated_mean,
)

__all__ = [
    "PLACEHOLDER_DATE",
    "REPAIRED_DATE_COLUMNS",
    "UNKNOWN_CATEGORY",
    "date_parts",
    "default_missing_category",
    "delivery_time_days",
    "month_index",
    "month_range_number",
    "month_start",
    "null_placeholder",
    "null_safe_key",
    "profit_margin",
    "strip_quotes",
    "total_price",
    "truncated_mean",
]
