"""Every job with an exactly stated result equals its DuckDB form, on clean and odd tables."""

import decimal
import os

import duckdb
import pytest

from orderlake import jobs
from orderlake.operators import (
    analytics,
    backlog,
    baskets,
    bronze,
    buyers,
    cash_flow,
    cohorts,
    current_state,
    gold,
    order_mart,
    quality,
    reports,
    silver,
    stage_times,
)
from orderlake.plans import quality_gate, retention
from orderlake.schemas import RAW_TABLES


def data_dir(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)

CASES = {
    "bronze_orders_build": bronze.BRONZE_ORDERS_SQL,
    "silver_orders_build": silver.SILVER_ORDERS_SQL,
    "silver_customers_build": silver.SILVER_CUSTOMERS_SQL,
    "silver_sellers_build": silver.SILVER_SELLERS_SQL,
    "silver_products_build": silver.SILVER_PRODUCTS_SQL,
    "silver_order_payments_build": silver.SILVER_ORDER_PAYMENTS_SQL,
    "silver_order_reviews_build": silver.SILVER_ORDER_REVIEWS_SQL,
    "layer_table_roundtrip": silver.SILVER_ORDERS_SQL,
    "gold_cumulative_sales": gold.GOLD_CUMULATIVE_SALES_SQL,
    "cumulative_sales_month_carry": gold.GOLD_CUMULATIVE_SALES_SQL,
    "gold_rolling_avg_delivery": gold.GOLD_ROLLING_AVG_DELIVERY_SQL,
    "rolling_delivery_month_carry": gold.GOLD_ROLLING_AVG_DELIVERY_SQL,
    "gold_kpi_summary": gold.GOLD_KPI_SUMMARY_SQL,
    "category_monthly_growth": gold.CATEGORY_MONTHLY_GROWTH_SQL,
    "report_sales_by_category": reports.REPORT_SALES_BY_CATEGORY_SQL,
    "report_delivery_by_seller": reports.REPORT_DELIVERY_BY_SELLER_SQL,
    "report_orders_by_state": reports.REPORT_ORDERS_BY_STATE_SQL,
    "kpi_row_counts": reports.KPI_ROW_COUNTS_SQL,
    "dq_uncategorised_revenue": reports.DQ_UNCATEGORISED_REVENUE_SQL,
    "dq_seller_volume": reports.DQ_SELLER_VOLUME_SQL,
    "dq_row_counts": quality.DQ_ROW_COUNTS_SQL,
    "dq_duplicate_keys": quality.DQ_DUPLICATE_KEYS_SQL,
    "dq_null_counts": quality.DQ_NULL_COUNTS_SQL,
    "dq_quoted_values": quality.DQ_QUOTED_VALUES_SQL,
    "dq_placeholder_dates": quality.DQ_PLACEHOLDER_DATES_SQL,
    "dq_orphan_keys": quality.DQ_ORPHAN_KEYS_SQL,
    "silver_drop_audit": quality.SILVER_DROP_AUDIT_SQL,
    "order_status_summary": quality.ORDER_STATUS_SUMMARY_SQL,
    "payment_reconciliation": quality.PAYMENT_RECONCILIATION_SQL,
    "product_category_conflicts": current_state.PRODUCT_CATEGORY_CONFLICTS_SQL,
    "orders_latest_state": current_state.ORDERS_LATEST_STATE_SQL,
    "reviews_dedup": current_state.REVIEWS_DEDUP_SQL,
    "customers_dedup": current_state.CUSTOMERS_DEDUP_SQL,
    "cumulative_sales_per_person": analytics.CUMULATIVE_SALES_PER_PERSON_SQL,
    "customer_lifetime_summary": analytics.CUSTOMER_LIFETIME_SUMMARY_SQL,
    "repeat_buyers": analytics.REPEAT_BUYERS_SQL,
    "sales_by_state_category_month": analytics.SALES_BY_STATE_CATEGORY_MONTH_SQL,
    "seller_monthly_scorecard": analytics.SELLER_MONTHLY_SCORECARD_SQL,
    "seller_rank_by_month": analytics.SELLER_RANK_BY_MONTH_SQL,
    "review_score_by_category": analytics.REVIEW_SCORE_BY_CATEGORY_SQL,
    "late_delivery_by_state": analytics.LATE_DELIVERY_BY_STATE_SQL,
    "review_score_by_lateness": analytics.REVIEW_SCORE_BY_LATENESS_SQL,
    "payment_mix_by_month": analytics.PAYMENT_MIX_BY_MONTH_SQL,
    "seller_handover_delay": analytics.SELLER_HANDOVER_DELAY_SQL,
    "delivery_time_distribution": analytics.DELIVERY_TIME_DISTRIBUTION_SQL,
    "state_flow_matrix": analytics.STATE_FLOW_MATRIX_SQL,
    "city_name_normalised_orders": analytics.CITY_NAME_NORMALISED_ORDERS_SQL,
    "monthly_revenue_summary": analytics.MONTHLY_REVENUE_SUMMARY_SQL,
    "freight_share_by_category": analytics.FREIGHT_SHARE_BY_CATEGORY_SQL,
    "review_response_time": current_state.REVIEW_RESPONSE_TIME_SQL,
    "seller_state_delivery_gap": analytics.SELLER_STATE_DELIVERY_GAP_SQL,
    "category_price_bands": analytics.CATEGORY_PRICE_BANDS_SQL,
    "products_bought_together": baskets.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "customer_cohort_retention": cohorts.CUSTOMER_COHORT_RETENTION_SQL,
    "order_stage_times": stage_times.ORDER_STAGE_TIMES_SQL,
    "gold_order_mart": order_mart.ORDER_MART_SQL,
    "raw_quality_gate": quality_gate.RAW_QUALITY_GATE_SQL,
    "buyer_rfm_scores": buyers.BUYER_SCORES_SQL,
    "person_address_history": buyers.ADDRESS_PERIODS_SQL,
    "month_sales_completion": cash_flow.MONTH_SALES_COMPLETION_SQL,
    "installment_cash_flow": cash_flow.INSTALLMENT_CASH_FLOW_SQL,
    "daily_order_backlog": backlog.DAILY_ORDER_BACKLOG_SQL,
    "inactive_buyer_purge": retention.INACTIVE_BUYER_PURGE_SQL,
}

DIRS = ["sf0.001", "odd"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def _sorted(rows):
    return sorted(
        (tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r)
    )


@pytest.fixture(scope="module", params=DIRS)
def source(request):
    path = data_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, source, name):
    path, con = source
    got = getattr(jobs, name)(spark, path).collect()
    expected = con.execute(CASES[name]).fetchall()
    assert _sorted(got) == _sorted(expected)


def test_reports_are_ordered_largest_first(spark, small_dir):
    rows = jobs.report_sales_by_category(spark, small_dir).collect()
    totals = [r.total_sales for r in rows]
    assert totals == sorted(totals, reverse=True)
    states = [r.total_orders for r in jobs.report_orders_by_state(spark, small_dir).collect()]
    assert states == sorted(states, reverse=True)


def test_top_ten_cuts_keep_the_largest_values(spark, small_dir):
    full = [r.total_sales for r in jobs.report_sales_by_category(spark, small_dir).collect()]
    top = [r.total_sales for r in jobs.report_top10_categories(spark, small_dir).collect()]
    assert top == full[:10]
