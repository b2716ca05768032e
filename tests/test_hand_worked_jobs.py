"""Jobs over a few made-up rows, with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from orderlake import jobs
from orderlake.schemas import RAW_SCHEMAS

NONE_YET = dt.datetime(1899, 12, 30)


def T(month, day, hour=0):
    return dt.datetime(2017, month, day, hour)


ROWS = {
    "shop_orders": [
        ('"a"', "c1", "delivered", T(1, 5), None, None, T(2, 5), T(2, 1)),
        ("b", '"c2"', "delivered", T(1, 6), None, None, T(2, 1, 18), T(2, 1)),
        ("d", "c1", "shipped", T(2, 5), None, None, NONE_YET, T(3, 1)),
        ("e", "c2", "created", T(2, 5), None, None, None, None),
        ("f", "c2", "delivered", T(2, 6), None, None, T(3, 5), NONE_YET),
    ],
    "order_items": [
        ("a", 1, "p", "s1", None, D("10.00"), D("1.00")),
        ('"a"', 2, "p", "s1", None, D("5.00"), None),
        ("b", 1, "p", "s2", None, D("20.00"), D("2.00")),
        ("d", 1, "p", "s1", None, D("7.00"), D("1.00")),
        ("f", 1, "p", "s1", None, D("3.00"), D("0.50")),
        ("unknown", 1, "p", "s1", None, D("9.00"), D("0.50")),
    ],
    "shop_customers": [
        ("c1", "u1", "01310", "sao paulo", "SP"),
        ("c2", "u2", "20040", "rio de janeiro", "RJ"),
    ],
    "order_payments": [
        ("a", 1, "credit_card", 2, D("11.00")),
        ('"b"', 1, "credit_card", 1, D("20.00")),
        ("b", 2, "voucher", None, D("1.00")),
        ("e", 1, "credit_card", 0, D("5.00")),
        ("unknown", 1, "credit_card", 1, D("9.00")),
    ],
    "order_reviews": [
        ('"r1"', "a", 3, None, None, T(2, 6), None),
        ("r1", "a", 5, None, None, T(2, 6), T(2, 8)),
        ("r1", '"a"', 4, None, None, T(2, 6), T(2, 8)),
        ("r1", "b", 1, None, None, T(2, 6), None),
        (None, "a", 1, None, None, T(2, 6), T(2, 9)),
    ],
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hand-worked"))
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


EXPECTED = {
    "silver_drop_audit": [
        ("a", "kept", 2),
        ("b", "kept", 1),
        ("d", "not_delivered", 0),
        ("e", "no_items", 0),
        ("f", "kept", 1),
        (None, "orphan_items", 1),
    ],
    "payment_reconciliation": [
        ("b", D("22.00"), D("21.00"), D("-1.00")),
        ("d", D("8.00"), None, None),
        ("e", None, D("5.00"), None),
        ("f", D("3.50"), None, None),
    ],
    "late_delivery_by_state": [("SP", 1, 1, 1.0), ("RJ", 1, 0, 0.0)],
    "payment_mix_by_month": [
        ("credit_card", 2017, 1, 2, 2, D("31.00"), 1.5),
        ("voucher", 2017, 1, 1, 1, D("1.00"), None),
        ("credit_card", 2017, 2, 1, 1, D("5.00"), 0.0),
    ],
    "reviews_dedup": [("r1", "a", 5, T(2, 6), T(2, 8)), ("r1", "b", 1, T(2, 6), None)],
    "report_top10_states": [("RJ", D("2.00")), ("SP", D("1.00"))],
    "report_top10_slowest_sellers": [("s1", D("29.000000"), 2), ("s2", D("26.000000"), 1)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_result_worked_by_hand(spark, source, name):
    got = [tuple(row) for row in getattr(jobs, name)(spark, source).collect()]
    if name.startswith("report_"):
        assert got == EXPECTED[name]
    else:
        assert sorted(got, key=str) == sorted(EXPECTED[name], key=str)


def test_estimated_buyers_of_few_are_exact(spark, source):
    got = {r[0]: r[1] for r in jobs.approx_distinct_buyers_per_seller(spark, source).collect()}
    assert got == {"s1": 2, "s2": 1}
