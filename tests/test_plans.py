"""Physical plans stay JVM-side: no cartesian products and no row-at-a-time Python."""

import contextlib
import io

import pytest

from orderlake import jobs
from orderlake.sources.layers import LayerStore

JOBS = [
    "silver_orders_build",
    "gold_cumulative_sales",
    "gold_rolling_avg_delivery",
    "gold_kpi_summary",
    "report_delivery_by_seller",
    "dq_orphan_keys",
    "dq_placeholder_dates",
    "payment_reconciliation",
    "customers_dedup",
    "orders_latest_state",
    "state_flow_matrix",
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_no_cartesian_product_or_python(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.kpi_sales_per_category(spark, small_dir))
    assert "order_status" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "product_weight_g" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "kpi_row_counts",
        "category_price_bands",
        "monthly_revenue_summary",
        "cumulative_sales_month_carry",
        "rolling_delivery_month_carry",
        "dq_seller_volume",
        "report_top10_slowest_sellers",
        "category_monthly_growth",
        "gold_kpi_summary",
        "gold_cumulative_sales",
        "gold_rolling_avg_delivery",
    ],
)
def test_orders_and_items_are_read_once(spark, small_dir, monkeypatch, name):
    plans = []
    write = LayerStore.write

    def noted(store, df, *args, **kwargs):
        plans.append(_plan(df))
        write(store, df, *args, **kwargs)

    monkeypatch.setattr(LayerStore, "write", noted)
    plans.append(_plan(getattr(jobs, name)(spark, small_dir)))
    for table in ("shop_orders", "order_items"):
        scans = [line for plan in plans for line in plan.split("\n") if "Location" in line and f"{table}.parquet" in line]
        assert len(scans) == 1, table
