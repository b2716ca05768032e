"""Merging new rows into stored tables: current orders and the month-by-month refresh.

All rows are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from orderlake.plans.current_orders import merge_orders, read_current_orders
from orderlake.schemas import RAW_SCHEMAS


def _orders(spark, *rows):
    """Orders from (id, status, purchase, delivery)."""
    return spark.createDataFrame(
        [(o, "c1", status, bought, None, None, delivered, None) for o, status, bought, delivered in rows],
        RAW_SCHEMAS["shop_orders"],
    )


JAN, FEB, MAR = dt.datetime(2017, 1, 5), dt.datetime(2017, 2, 5), dt.datetime(2017, 3, 5)


def _states(spark, table):
    return {r.order_id: r.order_status for r in read_current_orders(spark, table).collect()}


def test_older_snapshot_never_replaces_a_newer_one(spark, tmp_path):
    table = str(tmp_path / "orders")
    merge_orders(spark, table, _orders(spark, ("a", "delivered", JAN, FEB), ("b", "shipped", JAN, None)))
    merge_orders(spark, table, _orders(spark, ('"a"', "shipped", JAN, None), ("c", "created", FEB, None)))
    assert _states(spark, table) == {"a": "delivered", "b": "shipped", "c": "created"}
    merge_orders(spark, table, _orders(spark, ("b", "delivered", JAN, MAR)))
    assert _states(spark, table) == {"a": "delivered", "b": "delivered", "c": "created"}


def test_merges_survive_repeats_growth_and_emptiness(spark, tmp_path):
    table = str(tmp_path / "orders")
    expected = {}
    for merge in range(5):
        ids = [f"o{merge}-{i}" for i in range(6)]
        expected |= dict.fromkeys(ids, "shipped")
        for _ in range(2):  # the second is a repeat, as after a failure
            rows = _orders(spark, *[(i, "shipped", JAN, None) for i in ids])
            merge_orders(spark, table, rows, merge=merge, rows_per_bucket=10)
        assert _states(spark, table) == expected
    merge_orders(spark, table, _orders(spark), merge=5, rows_per_bucket=10)
    assert _states(spark, table) == expected
    with pytest.raises(ValueError, match="older"):
        merge_orders(spark, table, _orders(spark), merge=2)


def _items(spark, *order_ids):
    return spark.createDataFrame(
        [(o, 1, "p", "s", None, Decimal("10.00"), Decimal("1.00")) for o in order_ids], RAW_SCHEMAS["order_items"]
    )
