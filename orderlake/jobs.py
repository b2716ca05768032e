"""One entry point per job, each taking ``(spark, source_dir)`` and returning a DataFrame.

``source_dir`` holds the seven raw tables as ``<name>.parquet``. Jobs that store tables write them
under a fresh folder below the session's shared ``spark.checkpoint.dir`` and return what they
stored, read back. Jobs that go over the delivered items more than once store them first
(:func:`silver_orders_build`), so orders and items are read and joined once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import (
    analytics,
    approx,
    backlog,
    baskets,
    buyers,
    cash_flow,
    cohorts,
    current_state,
    forecast,
    gold,
    models,
    order_mart,
    quality,
    recommend,
    reports,
    review_words,
    silver,
    stage_times,
)
from orderlake.operators.bronze import bronze_orders, month_folder_counts
from orderlake.functions.columns import month_range_number, strip_quotes
from orderlake.plans import current_orders, pipeline, quality_gate, retention
from orderlake.schemas import BRONZE_ORDERS, GOLD_SCHEMAS, MONTH_PARTITIONED, ORDER_MART, SILVER_SCHEMAS
from orderlake.sources.layers import LayerStore, scratch_root
from orderlake.sources.tables import read_raw_table, read_raw_tables


def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_raw_table(spark, source_dir, name)


def _bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze_orders(_raw(spark, source_dir, "shop_orders"))


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_orders(_bronze(spark, source_dir), _raw(spark, source_dir, "order_items"))


def _products(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_products(_raw(spark, source_dir, "products"))


def _customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_customers(_raw(spark, source_dir, "shop_customers"))


def _kpi(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = silver_orders_build(spark, source_dir)
    return gold.kpi_summary(fact, _products(spark, source_dir), _customers(spark, source_dir))


def _store(spark: SparkSession, purpose: str) -> LayerStore:
    return LayerStore(spark, scratch_root(spark, purpose))


def _stored(spark: SparkSession, df: DataFrame, layer: str, name: str, schema=None, partition_by=()):
    store = _store(spark, name)
    store.write(df, layer, name, partition_by)
    return store.read(layer, name, schema)


# Bronze and silver builds -------------------------------------------------------------------


def bronze_orders_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze orders, stored by purchase month and read back."""
    return _stored(spark, _bronze(spark, source_dir), "bronze", "shop_orders", BRONZE_ORDERS, MONTH_PARTITIONED)


def silver_orders_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivered-item fact table, stored and read back."""
    return _stored(spark, _fact(spark, source_dir), "silver", "silver_orders", SILVER_SCHEMAS["silver_orders"])


def silver_customers_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(
        spark, _customers(spark, source_dir), "silver", "silver_customers", SILVER_SCHEMAS["silver_customers"]
    )


def silver_sellers_build(spark: SparkSession, source_dir: str) -> DataFrame:
    df = silver.silver_sellers(_raw(spark, source_dir, "sellers"))
    return _stored(spark, df, "silver", "silver_sellers", SILVER_SCHEMAS["silver_sellers"])


def silver_products_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(
        spark, _products(spark, source_dir), "silver", "silver_products", SILVER_SCHEMAS["silver_products"]
    )


def silver_order_payments_build(spark: SparkSession, source_dir: str) -> DataFrame:
    df = silver.silver_order_payments(_raw(spark, source_dir, "order_payments"))
    return _stored(spark, df, "silver", "silver_order_payments", SILVER_SCHEMAS["silver_order_payments"])


def silver_order_reviews_build(spark: SparkSession, source_dir: str) -> DataFrame:
    df = silver.silver_order_reviews(_raw(spark, source_dir, "order_reviews"))
    return _stored(spark, df, "silver", "silver_order_reviews", SILVER_SCHEMAS["silver_order_reviews"])


# Gold tables and KPIs -----------------------------------------------------------------------


def gold_cumulative_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    df = gold.cumulative_sales(silver_orders_build(spark, source_dir))
    return _stored(
        spark, df, "gold", "gold_cumulative_sales", GOLD_SCHEMAS["gold_cumulative_sales"], MONTH_PARTITIONED
    )


def gold_rolling_avg_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    df = gold.rolling_avg_delivery(silver_orders_build(spark, source_dir), _products(spark, source_dir))
    return _stored(
        spark,
        df,
        "gold",
        "gold_rolling_avg_delivery",
        GOLD_SCHEMAS["gold_rolling_avg_delivery"],
        MONTH_PARTITIONED,
    )


def gold_kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(
        spark, _kpi(spark, source_dir), "gold", "gold_kpi_summary", GOLD_SCHEMAS["gold_kpi_summary"], MONTH_PARTITIONED
    )


def cumulative_sales_month_carry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running customer spend computed per customer and purchase month, earlier months carried in."""
    return gold.cumulative_sales(silver_orders_build(spark, source_dir), bucket=gold.month_bucket())


def rolling_delivery_month_carry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category moving mean computed per category and purchase month, last rows carried in."""
    return gold.rolling_avg_delivery(
        silver_orders_build(spark, source_dir), _products(spark, source_dir), bucket=gold.month_bucket()
    )


def kpi_sales_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.kpi_sales_per_category(_fact(spark, source_dir), _products(spark, source_dir))


def kpi_avg_delivery_per_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.kpi_avg_delivery_per_seller(_fact(spark, source_dir))


def kpi_orders_per_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.kpi_orders_per_state(_fact(spark, source_dir), _customers(spark, source_dir))


def kpi_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.kpi_row_counts(_kpi(spark, source_dir))


def category_monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    kpi = kpi_sales_per_category(spark, source_dir)
    return gold.category_monthly_growth(
        _stored(spark, kpi, "gold", "category_sales", GOLD_SCHEMAS["gold_kpi_summary"])
    )


# Reports ------------------------------------------------------------------------------------


def report_sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_sales_by_category(kpi_sales_per_category(spark, source_dir))


def report_delivery_by_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_delivery_by_seller(kpi_avg_delivery_per_seller(spark, source_dir))


def report_orders_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_orders_by_state(kpi_orders_per_state(spark, source_dir))


def report_top10_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_n(report_sales_by_category(spark, source_dir), 10)


def report_top10_states(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_n(report_orders_by_state(spark, source_dir), 10)


def dq_seller_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = silver_orders_build(spark, source_dir)
    return reports.seller_volume(reports.report_delivery_by_seller(gold.kpi_avg_delivery_per_seller(fact)), fact)


def report_top10_slowest_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_n(dq_seller_volume(spark, source_dir), 10)


def dq_uncategorised_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.uncategorised_revenue(kpi_sales_per_category(spark, source_dir))


# Data quality -------------------------------------------------------------------------------


def dq_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.row_counts(read_raw_tables(spark, source_dir))


def dq_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_keys(read_raw_tables(spark, source_dir))


def dq_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.null_counts(read_raw_tables(spark, source_dir))


def dq_quoted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.quoted_values(read_raw_tables(spark, source_dir))


def dq_placeholder_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.placeholder_dates(_raw(spark, source_dir, "shop_orders"))


def dq_orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_keys(read_raw_tables(spark, source_dir))


def silver_drop_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.drop_audit(_bronze(spark, source_dir), _raw(spark, source_dir, "order_items"))


def order_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.order_status_summary(_bronze(spark, source_dir))


def product_category_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.product_category_conflicts(_products(spark, source_dir))


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.payment_reconciliation(
        _raw(spark, source_dir, "shop_orders"),
        _raw(spark, source_dir, "order_items"),
        silver.silver_order_payments(_raw(spark, source_dir, "order_payments")),
    )


def month_range_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order with the number of its right-closed monthly range (2016-09-01 to 2018-11-01)."""
    return _raw(spark, source_dir, "shop_orders").select(
        "order_id",
        "order_purchase_timestamp",
        month_range_number("order_purchase_timestamp").alias("range_number"),
    )


# Current state and de-duplication -----------------------------------------------------------


def orders_latest_state(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """One current row per clean order id, merged into the current-state orders table.

    ``table`` is the table's folder; orders that it already holds are kept. By default a new one is made.
    """
    table = table or _store(spark, "orders_latest_state").path("silver", "orders_current")
    current_orders.merge_orders(spark, table, _raw(spark, source_dir, "shop_orders"))
    return current_orders.read_current_orders(spark, table)


def reviews_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_state.reviews_dedup(_raw(spark, source_dir, "order_reviews"))


def customers_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_state.customers_dedup(_customers(spark, source_dir))


# Analytics ----------------------------------------------------------------------------------


def cumulative_sales_per_person(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.cumulative_sales_per_person(_fact(spark, source_dir), _customers(spark, source_dir))


def customer_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_lifetime_summary(_fact(spark, source_dir), _customers(spark, source_dir))


def repeat_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.repeat_buyers(customer_lifetime_summary(spark, source_dir))


def sales_by_state_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_by_state_category_month(
        _fact(spark, source_dir), _products(spark, source_dir), _customers(spark, source_dir)
    )


def seller_monthly_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.seller_monthly_scorecard(_fact(spark, source_dir))


def seller_rank_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.seller_rank_by_month(seller_monthly_scorecard(spark, source_dir))


def review_score_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.review_score_by_category(
        _fact(spark, source_dir),
        _products(spark, source_dir),
        silver.silver_order_reviews(_raw(spark, source_dir, "order_reviews")),
    )


def _lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.delivered_orders_with_lateness(
        _bronze(spark, source_dir), _raw(spark, source_dir, "order_items")
    )


def late_delivery_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.late_delivery_by_state(_lateness(spark, source_dir), _customers(spark, source_dir))


def review_score_by_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.review_score_by_lateness(
        _lateness(spark, source_dir), silver.silver_order_reviews(_raw(spark, source_dir, "order_reviews"))
    )


def payment_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.payment_mix_by_month(
        _raw(spark, source_dir, "shop_orders"), _raw(spark, source_dir, "order_payments")
    )


def seller_handover_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.seller_handover_delay(_bronze(spark, source_dir), _raw(spark, source_dir, "order_items"))


def delivery_time_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.delivery_time_distribution(_fact(spark, source_dir))


def state_flow_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.state_flow_matrix(
        _fact(spark, source_dir),
        silver.silver_sellers(_raw(spark, source_dir, "sellers")),
        _customers(spark, source_dir),
    )


def city_name_normalised_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.city_name_normalised_orders(_fact(spark, source_dir), _customers(spark, source_dir))


# Estimates and samples ----------------------------------------------------------------------


def approx_orders_per_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_orders_per_state(_fact(spark, source_dir), _customers(spark, source_dir))


def approx_distinct_buyers_per_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_buyers_per_seller(_fact(spark, source_dir), _customers(spark, source_dir))


def approx_delivery_quantiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_delivery_quantiles_by_category(_fact(spark, source_dir), _products(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.top_products(_fact(spark, source_dir), 20)


def sample_orders_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.sample_orders(_fact(spark, source_dir), 0.01, seed=42)


# Storage layouts and whole runs -------------------------------------------------------------


def write_month_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store bronze orders by purchase month; rows per stored month folder, read from the layout."""
    stored = bronze_orders_build(spark, source_dir)
    return month_folder_counts(stored)


def month_partition_read(spark: SparkSession, source_dir: str, year: int = 2017, month: int = 11) -> DataFrame:
    """One purchase month of bronze orders, read from the month layout by partition pruning."""
    stored = bronze_orders_build(spark, source_dir)
    return stored.where((F.col("year") == year) & (F.col("month") == month))


def layer_table_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact table as ``silver.orders`` and read it back by layer and name."""
    store = _store(spark, "roundtrip")
    store.write(_fact(spark, source_dir), "silver", "orders")
    return store.read("silver", "orders", SILVER_SCHEMAS["silver_orders"])


def end_to_end_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole layered build under a fresh folder; one row count per stored table."""
    store = _store(spark, "build")
    result = pipeline.build_all(store, read_raw_tables(spark, source_dir))
    return result.table_counts


# Models -------------------------------------------------------------------------------------


def delivery_days_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted against actual delivery days for each order of the latest purchase month."""
    features = models.delivery_features(
        _fact(spark, source_dir),
        _products(spark, source_dir),
        _customers(spark, source_dir),
        silver.silver_sellers(_raw(spark, source_dir, "sellers")),
    )
    return models.delivery_days_model(_stored(spark, features, "gold", "delivery_features"))


def low_review_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out delivered orders with their low-score label and predicted probability."""
    features = models.review_risk_features(
        _lateness(spark, source_dir),
        _fact(spark, source_dir),
        _products(spark, source_dir),
        silver.silver_order_reviews(_raw(spark, source_dir, "order_reviews")),
    )
    return models.low_review_risk_model(_stored(spark, features, "gold", "review_risk_features"))


# Further analytics --------------------------------------------------------------------------


def monthly_revenue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_revenue_summary(silver_orders_build(spark, source_dir), _customers(spark, source_dir))


def freight_share_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.freight_share_by_category(_fact(spark, source_dir), _products(spark, source_dir))


def review_response_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answer times of the de-duplicated reviews, per score and survey month."""
    return analytics.review_response_time(current_state.reviews_dedup(_raw(spark, source_dir, "order_reviews")))


def seller_state_delivery_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual against promised delivery days per seller state and customer state."""
    return analytics.seller_state_delivery_gap(
        _bronze(spark, source_dir),
        _raw(spark, source_dir, "order_items"),
        silver.silver_sellers(_raw(spark, source_dir, "sellers")),
        _customers(spark, source_dir),
    )


def category_price_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items, revenue and freight share per category and price decile of the category."""
    return analytics.category_price_bands(silver_orders_build(spark, source_dir), _products(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that share orders, with how much more often than chance they do."""
    pairs = baskets.order_products(_fact(spark, source_dir))
    return baskets.products_bought_together(_stored(spark, pairs, "silver", "order_products"))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Who buys again in the months after their first purchase, and what they spend."""
    purchases = cohorts.monthly_purchases(_fact(spark, source_dir), _customers(spark, source_dir))
    return cohorts.cohort_retention(_stored(spark, purchases, "silver", "monthly_purchases"))


def _current_orders(spark: SparkSession, source_dir: str, ties: list[str] | None = None) -> DataFrame:
    rows = current_state.clean_order_rows(_raw(spark, source_dir, "shop_orders"))
    ties = ties or ["customer_id", "order_purchase_timestamp", "order_estimated_delivery_date"]
    return current_state.latest_order_state_by(rows, ties)


def order_stage_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours spent on approval, handover and transport, per purchase month."""
    orders = _current_orders(spark, source_dir, ["order_purchase_timestamp"])
    durations = stage_times.stage_durations(orders)
    return stage_times.order_stage_times(_stored(spark, durations, "silver", "stage_durations"))


def category_sales_forecast(spark: SparkSession, source_dir: str, year: int = 2018, month: int = 9) -> DataFrame:
    """Each category's forecast sales of a month, from the months before it, beside the actual ones."""
    sales = _stored(spark, kpi_sales_per_category(spark, source_dir), "gold", "category_sales")
    return forecast.category_sales_forecast(sales, year, month)


def review_words_by_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of low and high reviews, with how typical of low ones each is."""
    judged = review_words.judged_reviews(_raw(spark, source_dir, "order_reviews"))
    return review_words.review_words_by_score(_stored(spark, judged, "silver", "judged_reviews"))


def gold_order_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order mart, stored by purchase month and read back."""
    names = ("shop_orders", "order_items", "shop_customers", "order_payments", "order_reviews")
    mart = order_mart.order_mart(*[_raw(spark, source_dir, name) for name in names])
    return _stored(spark, mart, "gold", "gold_order_mart", ORDER_MART, MONTH_PARTITIONED)


def inactive_buyer_purge(
    spark: SparkSession, source_dir: str, cutoff: dt.datetime = dt.datetime(2017, 7, 1)
) -> DataFrame:
    """Load the raw tables into a fresh store and remove everyone who has not bought since ``cutoff``."""
    store = _store(spark, "purge")
    pipeline.write_bronze(store, read_raw_tables(spark, source_dir))
    return retention.purge_inactive(store, cutoff)


def buyer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each person's score by how recently, how often and for how much they bought."""
    lifetime = customer_lifetime_summary(spark, source_dir)
    return buyers.buyer_scores(_stored(spark, lifetime, "gold", "customer_lifetime"))


def person_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """A dimension of people with the periods in which they lived at each address, stored and read back."""
    orders = _raw(spark, source_dir, "shop_orders").withColumn("customer_id", strip_quotes("customer_id"))
    periods = buyers.address_periods(orders, customers_dedup(spark, source_dir))
    return _stored(spark, periods, "gold", "person_addresses")


def month_sales_completion(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each purchase month's sales was delivered, and so known, in the months after it."""
    return cash_flow.month_sales_completion(_fact(spark, source_dir))


def installment_cash_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments due per month and type, and what buyers still owe then."""
    payments = _raw(spark, source_dir, "order_payments")
    return cash_flow.installment_cash_flow(payments, _current_orders(spark, source_dir))


def daily_order_backlog(
    spark: SparkSession, source_dir: str, first: dt.date = dt.date(2016, 9, 1), last: dt.date = dt.date(2018, 10, 31)
) -> DataFrame:
    """Orders that waited for approval, handover or delivery at the end of each day."""
    return backlog.daily_order_backlog(_current_orders(spark, source_dir), first, last)


def raw_quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set aside raw rows that are repeated, lack a key or refer to nothing; rows per table and outcome."""
    store = _store(spark, "quality-gate")
    return quality_gate.pass_raw_tables(store, read_raw_tables(spark, source_dir))


def product_recommendations(
    spark: SparkSession, source_dir: str, before: dt.datetime = dt.datetime(2018, 3, 1)
) -> DataFrame:
    """Ten products for each person who bought something before a time, from purchases before it alone."""
    bought = recommend.person_products(_fact(spark, source_dir), _customers(spark, source_dir), before)
    return recommend.recommended_products(_stored(spark, bought, "silver", "person_products"))
