"""Sketch-based estimates and reproducible samples for dashboards over very large inputs.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``), a mergeable aggregate with a
fixed-size buffer per group. Quantiles of day counts come from the number of items per value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.analytics import with_person
from orderlake.operators.gold import with_category

# Relative standard deviation of the HyperLogLog++ sketches: at 1% the stated 5% error bound is
# five standard deviations away.
DISTINCT_RSD = 0.01
#: Allowed distance from a quantile's rank, as a share of the items.
RANK_ERROR = 0.01


def approx_orders_per_state(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimated distinct delivered orders per customer state and purchase month."""
    joined = fact.select("order_id", "customer_id", "year", "month").join(
        customers.select("customer_id", "customer_state"), "customer_id", "inner"
    )
    return joined.groupBy("customer_state", "year", "month").agg(
        F.approx_count_distinct("order_id", DISTINCT_RSD).cast("double").alias("est_orders")
    )


def approx_distinct_buyers_per_seller(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimated number of distinct people served by each seller."""
    joined = with_person(fact.select("seller_id", "customer_id"), customers).where(
        F.col("customer_unique_id").isNotNull()
    )
    return joined.groupBy("seller_id").agg(
        F.approx_count_distinct("customer_unique_id", DISTINCT_RSD)
        .cast("double")
        .alias("est_buyers")
    )


def approx_delivery_quantiles_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Item count, median and 90th percentile of delivery days per category.

    Items are first counted per category and number of days, a small table however many items there
    are. A quantile is the value whose lowest rank comes nearest to the wanted rank if it is within the
    allowed error, and otherwise, where long ties leave no such value, the one that holds the rank.
    """
    days = (
        with_category(fact, products)
        .where(F.col("delivery_time_days").isNotNull())
        .groupBy("product_category_name", F.col("delivery_time_days").cast("int").alias("days"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    category = Window.partitionBy("product_category_name")
    ranked = days.withColumn("items", F.sum("n").over(category)).withColumn(
        "last", F.sum("n").over(category.orderBy("days"))
    )

    def quantile(q: float) -> Column:
        wanted = q * F.col("items")
        off = F.abs(F.col("last") - F.col("n") + 1 - wanted)
        near = F.min_by("days", F.when(off <= RANK_ERROR * F.col("items") + 1, F.struct(off, "days")))
        return F.coalesce(near, F.min(F.when(F.col("last") >= wanted, F.col("days"))))

    return ranked.groupBy("product_category_name").agg(
        F.max("items").alias("items"), quantile(0.5).alias("p50"), quantile(0.9).alias("p90")
    )


def top_products(fact: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with the most delivered item rows.

    Counting per product is a partial aggregate that shuffles one row per product and task, so
    exact counts cost no more than a sketch here; the top ``n`` is a single top-k.
    """
    counts = fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_items"))
    return counts.orderBy(F.col("est_items").desc(), F.col("product_id")).limit(n)


def sample_orders(fact: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of whole orders, with all their rows.

    Each order is kept when a seeded 64-bit hash of its id, mapped to [0, 1), falls below
    ``fraction``: independent of content and of partitioning, the same on every run with the same
    seed, and the same for every row of an order. Drawing per order within each purchase month
    makes every month a stratum of its own size.
    """
    u = (F.xxhash64(F.lit(seed), F.col("order_id")).bitwiseAND(F.lit((1 << 53) - 1))).cast(
        "double"
    ) / float(1 << 53)
    return fact.where(u < fraction)
