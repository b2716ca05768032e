"""A small hand-checked example through bronze, silver, gold and the reports.

The rows are made up for the test; quotes inside ids are part of the values, as in the exports.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from orderlake.operators import bronze, gold, reports, silver
from orderlake.schemas import RAW_SCHEMAS


def T(s):
    return None if s is None else dt.datetime.strptime(s, "%Y-%m-%d %H:%M")


ORDERS = [
    ('"o1"', '"c1"', "delivered", "2017-01-10 23:50", "2017-01-11 00:10"),
    ("o2", "c1", "delivered", "2017-01-20 08:00", "2017-01-25 07:00"),
    ("o3", "c1", "canceled", "2017-02-01 00:00", "2017-02-11 12:00"),
    ("o4", "c2", "delivered", "2017-02-05 09:00", "1899-12-30 00:00"),
    ("o5", "c2", "delivered", "2017-02-07 10:00", "2017-02-14 10:00"),
    ("o6", "c9", "delivered", "2017-02-07 10:00", "2017-02-05 10:00"),
    ("o7", "c2", "delivered", "2017-03-01 10:00", "2017-03-03 10:00"),
    ("o8", "c2", "shipped", "2017-03-02 10:00", None),
]
ITEMS = [
    ("o1", 1, '"p1"', '"s1"', "100.00", "10.00"),
    ('"o1"', 2, "p1", "s1", "50.00", "5.00"),
    ('"o2"', 1, "p1", "s1", "20.00", "25.00"),
    ("o3", 1, "p1", "s1", "30.00", "3.00"),
    ("o4", 1, "p1", "s1", "999.00", "1.00"),
    ("o5", 1, "p2", "s2", "40.00", "4.00"),
    ("o5", 2, "p9", "s2", "60.00", "6.00"),
    ("o6", 1, "p3", "s2", "10.00", None),
    ("o6", 2, "p4", "s2", "7.00", "1.00"),
    ("o8", 1, "p1", "s1", "5.00", "1.00"),
]


@pytest.fixture(scope="module")
def tables(spark):
    orders = spark.createDataFrame(
        [(o, c, s, T(p), None, None, T(d), None) for o, c, s, p, d in ORDERS], RAW_SCHEMAS["shop_orders"]
    )
    items = spark.createDataFrame(
        [(o, n, p, s, None, D(pr), None if f is None else D(f)) for o, n, p, s, pr, f in ITEMS],
        RAW_SCHEMAS["order_items"],
    )
    products = spark.createDataFrame(
        [('"p1"', "toys") + (None,) * 7, ("p2", None) + (None,) * 7, ("p3", "") + (None,) * 7,
         ("p4", "  ") + (None,) * 7],
        RAW_SCHEMAS["products"],
    )
    customers = spark.createDataFrame(
        [('"c1"', '"u1"', '"01310"', "sao paulo", "SP"), ("c2", "u1", "20040", "rio de janeiro", "RJ")],
        RAW_SCHEMAS["shop_customers"],
    )
    fact = silver.silver_orders(bronze.bronze_orders(orders), items)
    return fact, silver.silver_products(products), silver.silver_customers(customers)


def test_fact_rows(tables):
    fact, _, _ = tables
    rows = sorted(
        ((r.order_id, r.product_id, r.total_price, r.profit_margin, r.delivery_time_days) for r in fact.collect()),
        key=str,
    )
    assert rows == sorted([
        ("o1", "p1", D("110.00"), D("90.00"), 1),
        ("o1", "p1", D("55.00"), D("45.00"), 1),
        ("o2", "p1", D("45.00"), D("-5.00"), 5),
        ("o3", "p1", D("33.00"), D("27.00"), 10),
        ("o5", "p2", D("44.00"), D("36.00"), 7),
        ("o5", "p9", D("66.00"), D("54.00"), 7),
        ("o6", "p3", None, None, -2),
        ("o6", "p4", D("8.00"), D("6.00"), -2),
    ], key=str)


def test_running_total_shares_peers(tables):
    fact, _, _ = tables
    got = sorted((r.order_id, str(r.cumulative_sales)) for r in gold.cumulative_sales(fact).collect())
    assert got == sorted([("o1", "165.00"), ("o1", "165.00"), ("o2", "210.00"), ("o3", "243.00"),
                          ("o5", "110.00"), ("o5", "110.00"), ("o6", "8.00"), ("o6", "8.00")])


def test_moving_mean_over_item_rows(tables):
    fact, products, _ = tables
    got = sorted((r.product_category_name, r.order_id, round(r.rolling_avg_delivery_time, 9))
                 for r in gold.rolling_avg_delivery(fact, products).collect())
    assert got == sorted([("toys", "o1", 1.0), ("toys", "o1", 1.0), ("toys", "o2", round(7 / 3, 9)),
                          ("toys", "o3", round(16 / 3, 9)), ("unknown", "o5", 7.0),
                          ("unknown", "o6", 2.5), ("unknown", "o6", 1.0)])


def test_kpi_table_and_reports(tables):
    fact, products, customers = tables
    kpi = gold.kpi_summary(fact, products, customers)
    got = sorted((r.kpi_type, r.dimension_value, r.year, r.month, str(r.metric_value), r.day) for r in kpi.collect())
    assert got == sorted([
        ("sales_per_category", "toys", 2017, 1, "210.00", 1),
        ("sales_per_category", "toys", 2017, 2, "33.00", 1),
        ("sales_per_category", "unknown", 2017, 2, "52.00", 1),
        ("avg_delivery_per_seller", "s1", 2017, 1, "2.33", 1),
        ("avg_delivery_per_seller", "s1", 2017, 2, "10.00", 1),
        ("avg_delivery_per_seller", "s2", 2017, 2, "2.50", 1),
        ("orders_per_state", "SP", 2017, 1, "2.00", 1),
        ("orders_per_state", "SP", 2017, 2, "1.00", 1),
        ("orders_per_state", "RJ", 2017, 2, "1.00", 1),
    ])
    assert {r.report_date for r in kpi.collect()} == {dt.datetime(2017, 1, 1), dt.datetime(2017, 2, 1)}
    sales = [(r.product_category, str(r.total_sales)) for r in reports.report_sales_by_category(kpi).collect()]
    assert sales == [("toys", "243.00"), ("unknown", "52.00")]
    slow = [(r.seller_id, str(r.avg_delivery_days)) for r in reports.report_delivery_by_seller(kpi).collect()]
    assert slow == [("s1", "6.165000"), ("s2", "2.500000")]


def test_month_ranges_and_quality_beside_reports(tables):
    fact, products, customers = tables
    kpi = gold.kpi_summary(fact, products, customers)
    q4 = reports.uncategorised_revenue(kpi).first()
    assert (str(q4.total_sales), str(q4.unknown_sales)) == ("295.00", "52.00")
    q5 = [
        (r.seller_id, str(r.avg_delivery_days), r.order_count)
        for r in reports.seller_volume(reports.report_delivery_by_seller(kpi), fact).collect()
    ]
    assert q5 == [("s1", "6.165000", 3), ("s2", "2.500000", 2)]
