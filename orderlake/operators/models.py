"""Learned estimates: delivery days of an order and the risk of a low review score.

Both models are Spark ML pipelines (index and one-hot encode the categorical columns, assemble,
fit a generalised linear model), so training and scoring are distributed jobs over the same
DataFrames as the reports. Rows are split by a seeded hash of the order id or by purchase month,
never by sampling a local copy. Fitting passes over the features many times, so callers store them first.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import month_index
from orderlake.operators.gold import with_category

# Sellers and categories that the review model tells apart; beyond it, the rarest have no effect of their own.
MOST_PARTS = 1 << 18


def _encoded(categorical: list[str], numeric: list[str]) -> list:
    indexed = [f"{c}__idx" for c in categorical]
    onehot = [f"{c}__vec" for c in categorical]
    return [
        StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep"),
        VectorAssembler(inputCols=onehot + numeric, outputCol="features", handleInvalid="keep"),
    ]


def _label(c: str) -> F.Column:
    """A non-empty category label; missing and blank values share one label."""
    return F.when(F.col(c).isNull() | (F.trim(F.col(c)) == ""), F.lit("(none)")).otherwise(F.col(c))


def _filled(c: str) -> F.Column:
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0))


def delivery_features(
    fact: DataFrame, products: DataFrame, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Per delivered item: seller, seller state, customer state, category, price, freight and delivery days."""
    return (
        with_category(fact, products)
        .join(customers.select("customer_id", "customer_state").distinct(), "customer_id", "left")
        .join(sellers.select("seller_id", "seller_state").distinct(), "seller_id", "left")
        .where(F.col("delivery_time_days").isNotNull() & F.col("year").isNotNull())
        .select(
            "order_id", "year", "month",
            *[_label(c).alias(c) for c in
              ("seller_id", "seller_state", "customer_state", "product_category_name")],
            _filled("price").alias("price"),
            _filled("freight_value").alias("freight"),
            F.col("delivery_time_days").cast("double").alias("label"),
            month_index("year", "month").alias("__m"),
        )
    )


def delivery_days_model(features: DataFrame, prior_rows: float = 100.0) -> DataFrame:
    """Fit delivery days on all months but the latest; predict each order of the latest month.

    The Huber loss keeps the few deliveries that take months from pulling all predictions up. Each seller's,
    state's and category's effect is drawn to zero with the weight of ``prior_rows`` rows, so one with few rows
    hardly counts. An order's prediction is the mean over its items, beside its actual delivery days.
    """
    latest = features.agg(F.max("__m")).first()[0]
    train = features.where(F.col("__m") < latest)
    score = features.where(F.col("__m") == latest)
    stages = _encoded(["seller_id", "seller_state", "customer_state", "product_category_name"], ["price", "freight"])
    regression = LinearRegression(
        loss="huber", solver="l-bfgs", standardization=False, regParam=prior_rows / max(train.count(), 1)
    )
    model = Pipeline(stages=stages + [regression]).fit(train)
    return (
        model.transform(score)
        .groupBy("order_id", "year", "month")
        .agg(
            F.max("label").cast("int").alias("actual_days"),
            F.avg("prediction").alias("predicted_days"),
        )
    )


def review_risk_features(
    lateness: DataFrame, fact: DataFrame, products: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Per reviewed order: whether and by how many days it was late, all its sellers and categories.

    The label is whether any of its reviews scored 1 or 2.
    """
    per_order = (
        with_category(fact, products)
        .groupBy("order_id")
        .agg(
            F.concat(
                F.collect_set(F.concat(F.lit("seller "), _label("seller_id"))),
                F.collect_set(F.concat(F.lit("category "), _label("product_category_name"))),
            ).alias("parts")
        )
    )
    labels = (
        reviews.where(F.col("review_score").isNotNull())
        .groupBy("order_id")
        .agg(F.max((F.col("review_score") <= 2).cast("double")).alias("label"))
    )
    return (
        lateness.select(
            "order_id",
            F.col("late").cast("double").alias("late"),
            F.greatest(
                F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date")),
                F.lit(0),
            ).cast("double").alias("days_late"),
        )
        .groupBy("order_id")
        .agg(F.max("late").alias("late"), F.max("days_late").alias("days_late"))
        .join(per_order, "order_id")
        .join(labels, "order_id")
        .select("order_id", "late", "days_late", "parts", "label")
    )


def low_review_risk_model(
    features: DataFrame, holdout: float = 0.2, seed: int = 7, prior_rows: float = 100.0
) -> DataFrame:
    """Fit the chance that a delivered order gets a score of 1 or 2; score held-out orders.

    Each seller and category that occurs gets a feature of its own, so the model is as wide as the data needs.
    Orders are split by a seeded hash of the order id; the result lists the held-out orders with label and
    probability. ``prior_rows`` is as in :func:`delivery_days_model`.
    """
    u = (F.xxhash64(F.lit(seed), F.col("order_id")).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)
    train = features.where(u >= holdout)
    test = features.where(u < holdout)
    stages = [
        CountVectorizer(inputCol="parts", outputCol="known_parts", binary=True, vocabSize=MOST_PARTS),
        VectorAssembler(inputCols=["known_parts", "late", "days_late"], outputCol="features"),
    ]
    regression = LogisticRegression(
        standardization=False, maxIter=50, regParam=prior_rows / 4 / max(train.count(), 1)
    )
    model = Pipeline(stages=stages + [regression]).fit(train)
    return model.transform(test).select(
        "order_id",
        F.col("late").cast("boolean").alias("late"),
        F.col("label").cast("int").alias("low_score"),
        vector_to_array("probability")[1].alias("p_low_score"),
    )
