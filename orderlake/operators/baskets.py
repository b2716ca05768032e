"""Products bought in the same order, counted as pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.silver import SILVER_ORDERS_SQL

# Products of one order that are paired up within one task.
BLOCK_PRODUCTS = 1000


def order_products(fact: DataFrame) -> DataFrame:
    """The distinct (order, product) pairs of the delivered items; store them before pairing."""
    return fact.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()


def product_pairs(baskets: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Every unordered pair of different products of each order, the smaller id first.

    An order of very many products is cut into blocks, and each pair of blocks is a join key of its own, so no task
    pairs up more than two blocks of one order.
    """
    blocks = F.ceil(F.count(F.lit(1)) / F.lit(block_products)).cast("int")
    large = baskets.groupBy("order_id").agg(blocks.alias("blocks")).where("blocks > 1")
    split = (
        baskets.join(large, "order_id", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "order_id",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            "block",
            "product_id",
        )
    )
    left, right = split.alias("a"), split.alias("b")
    same_cell = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("order_id", "low", "high")]
    # Two products of one block meet in that block's own cell, and in no other.
    once = (F.col("a.low") == F.col("a.high")) | (F.col("a.block") != F.col("b.block"))
    return left.join(right, [*same_cell, once, F.col("a.product_id") < F.col("b.product_id")]).select(
        F.col("a.order_id").alias("order_id"),
        F.col("a.product_id").alias("product_a"),
        F.col("b.product_id").alias("product_b"),
    )


def products_bought_together(baskets: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Per pair of products that share an order: orders with both, orders with each, and the lift.

    Lift is how many times more often the two meet than if buyers chose products independently. ``baskets`` are
    stored :func:`order_products`.
    """
    orders = baskets.select("order_id").distinct().count()
    held = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    return (
        product_pairs(baskets, block_products)
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .join(held.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(held.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
        .select(
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (
                F.col("orders_together").cast("double")
                * float(orders)
                / (F.col("orders_a").cast("double") * F.col("orders_b").cast("double"))
            ).alias("lift"),
        )
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, product_id FROM ({SILVER_ORDERS_SQL}) WHERE product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, na.orders AS orders_a, nb.orders AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (na.orders::DOUBLE * nb.orders) AS lift
FROM p JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
"""
