"""Products to recommend to each person, from what everyone bought before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.baskets import product_pairs


def person_products(fact: DataFrame, customers: DataFrame, before: dt.datetime) -> DataFrame:
    """Distinct ``person`` and ``product_id`` of purchases before a time; store them before recommending."""
    return (
        fact.where((F.col("order_purchase_timestamp") < F.lit(before).cast("timestamp_ntz")) & F.col("product_id").isNotNull())
        .select("customer_id", "product_id")
        .join(customers.select("customer_id", "customer_unique_id").distinct(), "customer_id")
        .where("customer_unique_id is not null")
        .select(F.col("customer_unique_id").alias("person"), "product_id")
        .distinct()
    )


def recommended_products(bought: DataFrame, count: int = 10) -> DataFrame:
    """Per person, the ``count`` products they lack that they are likeliest to buy; fewer if there aren't so many.

    A product's chance is its share of all people, or, where that is higher, its share of the buyers of something the
    person has. The latter is taken low, two standard deviations below what was counted, so that a few chance
    meetings don't outdo what everyone buys. Ties go to products with more buyers, then to smaller ids.
    """
    people = bought.select("person").distinct().count()
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    own = bought.groupBy("person").agg(F.count(F.lit(1)).alias("own"))
    most = own.agg(F.coalesce(F.max("own"), F.lit(0))).first()[0]

    # Whoever has n products lacks ``count`` of the ``count + n`` most bought ones.
    top = buyers.orderBy(F.desc("buyers"), "product_id").limit(count + most)
    place = F.row_number().over(Window.orderBy(F.desc("buyers"), "product_id"))
    popular = top.select(place.alias("place"), "product_id", "buyers").agg(
        F.array_sort(F.collect_list(F.struct("place", "product_id", "buyers"))).alias("popular")
    )
    share = F.col("buyers") / F.lit(float(max(people, 1)))
    common = (
        own.crossJoin(popular)  # one row
        .select("person", F.inline(F.slice("popular", F.lit(1), (F.col("own") + count).cast("int"))))
        .select("person", "product_id", "buyers", share.alias("chance"))
    )
    pairs = product_pairs(bought.withColumnRenamed("person", "order_id")).groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("both")
    )
    both_ways = pairs.select(
        F.inline(
            F.array(
                F.struct(F.col("product_a").alias("has"), F.col("product_b").alias("product_id"), "both"),
                F.struct(F.col("product_b").alias("has"), F.col("product_a").alias("product_id"), "both"),
            )
        )
    )
    related = (
        both_ways.join(buyers.select(F.col("product_id").alias("has"), F.col("buyers").alias("having")), "has")
        .join(buyers, "product_id")
        .withColumn("chance", (F.col("both") - 2 * F.sqrt("both")) / F.col("having"))
        .where(F.col("chance") > share)
    )
    beside_own = bought.withColumnRenamed("product_id", "has").join(related, "has")
    best = Window.partitionBy("person").orderBy(F.desc("chance"), F.desc("buyers"), "product_id")
    return (
        common.unionByName(beside_own.select("person", "product_id", "buyers", "chance"))
        .join(bought, ["person", "product_id"], "left_anti")
        .groupBy("person", "product_id", "buyers")
        .agg(F.max("chance").alias("chance"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= count)
        .select(F.col("person").alias("customer_unique_id"), "rank", "product_id")
    )
