"""Forecast of each product category's monthly sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import month_index

# Weight of a month relative to the month after it; 0 repeats the last month, 1 is the plain mean.
DECAYS = (0.0, 0.3, 0.5, 0.7, 0.8, 0.9, 0.95, 1.0)
# Past months that are forecast from the months before them to choose the weight.
TRIAL_MONTHS = 6


def _smoothed(history: Column, month: Column, decay: Column, first: Column) -> Column:
    """Weighted mean of the monthly sales before ``month``, months without sales counting as 0."""
    past = F.filter(history, lambda h: h["month"] < month)
    total = F.aggregate(
        past, F.lit(0.0), lambda sum_, h: sum_ + h["sales"] * F.pow(decay, (month - 1 - h["month"]).cast("double"))
    )
    months = (month - first).cast("double")
    weights = F.when(decay == 1.0, months).otherwise((1.0 - F.pow(decay, months)) / (1.0 - decay))
    return F.greatest(total / weights, F.lit(0.0))


def category_sales_forecast(sales: DataFrame, year: int, month: int) -> DataFrame:
    """Each category's forecast for a month, from earlier months only, beside what was sold.

    ``sales`` are the monthly category rows of the KPI table. A forecast is an exponentially weighted mean of the
    category's months since its first sale. The weight is the one that would have forecast the last
    ``TRIAL_MONTHS`` months with the least total error; one weight serves all categories, so that small
    categories don't follow chance. A category has one value a month, so its history is a short array.
    """
    target = year * 12 + month - 1
    monthly = sales.where("year is not null").select(
        F.col("dimension_value").alias("product_category_name"),
        month_index("year", "month").alias("month"),
        F.coalesce("metric_value", F.lit(0)).cast("decimal(18,2)").alias("sales"),
    )
    point = F.struct("month", F.col("sales").cast("double").alias("sales"))
    history = (
        monthly.where(F.col("month") < target)
        .groupBy("product_category_name")
        .agg(F.array_sort(F.collect_list(point)).alias("history"), F.min("month").alias("first"))
    )
    actual = F.get(F.filter("history", lambda h: h["month"] == F.col("trial")), F.lit(0))["sales"]
    guess = _smoothed(F.col("history"), F.col("trial"), F.col("decay"), F.col("first"))
    error = F.abs(guess - F.coalesce(actual, F.lit(0.0)))
    decays = F.explode(F.array(*[F.lit(d) for d in DECAYS]))
    errors = (
        history.withColumn("trial", F.explode(F.sequence(F.lit(target - TRIAL_MONTHS), F.lit(target - 1))))
        .where(F.col("first") < F.col("trial"))
        .withColumn("decay", decays)
        # Whole cents add up to the same total in any order.
        .groupBy("decay")
        .agg(F.sum(error.cast("decimal(20,2)")).alias("error"))
    )
    best = errors.agg(F.min_by("decay", F.struct("error", -F.col("decay"))).alias("decay"))
    sold = monthly.where(F.col("month") == target).select("product_category_name", F.col("sales").alias("sold"))
    return (
        history.crossJoin(best)  # one row
        .join(sold, "product_category_name", "left")
        .select(
            "product_category_name",
            _smoothed(F.col("history"), F.lit(target), F.coalesce("decay", F.lit(1.0)), F.col("first")).alias(
                "predicted_sales"
            ),
            F.coalesce("sold", F.lit(0)).cast("decimal(18,2)").alias("actual_sales"),
        )
    )
