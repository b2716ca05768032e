"""Baskets, cohorts, stage times, forecasts, review words and the order mart against plain recomputation."""

import collections
import datetime as dt
import itertools
import math
import os
import random
import unicodedata

import pytest
import regex

from orderlake import jobs
from orderlake.operators import baskets, forecast, order_mart, review_words, stage_times
from orderlake.plans.current_orders import last_merge_changes, merge_orders, read_current_orders
from orderlake.schemas import GOLD_SCHEMAS, RAW_SCHEMAS
from orderlake.sources.layers import LayerStore, scratch_root
from orderlake.sources.tables import read_raw_table


@pytest.mark.parametrize("block_products", [1, 3, 1000])
def test_pairs_of_an_order_in_blocks_equal_all_pairs(spark, block_products):
    rng = random.Random(1)
    held = {f"order {i}": {f"p{rng.randrange(60)}" for _ in range(n)} for i, n in enumerate([1, 2, 3, 7, 40])}
    rows = [(order, p) for order, products in held.items() for p in products]
    got = baskets.products_bought_together(spark.createDataFrame(rows, "order_id string, product_id string"), block_products)
    pairs = collections.Counter(p for products in held.values() for p in itertools.combinations(sorted(products), 2))
    orders = collections.Counter(p for _, p in rows)
    expected = {
        (a, b): (n, orders[a], orders[b], pytest.approx(n * len(held) / (orders[a] * orders[b])))
        for (a, b), n in pairs.items()
    }
    assert {(r.product_a, r.product_b): tuple(r)[2:] for r in got.collect()} == expected
    assert sum(pairs.values()) == sum(len(p) * (len(p) - 1) // 2 for p in held.values())


def test_percentiles_equal_sorted_values(spark):
    rng = random.Random(2)
    # Ties, negative values, a group of one and values far apart.
    groups = {
        "ties": [5] * 40 + [6] * 41,
        "mixed": [rng.randrange(-3000, 3000) for _ in range(999)],
        "one": [-7],
        "far": [0, 1, 10**12],
        "ten": list(range(10)),
    }
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v long")
    got = stage_times.exact_percentiles(rows, ["g"], "v", [50, 90], width=100).collect()
    expected = {
        (g, p): min(v for v in values if 100 * sum(w <= v for w in values) >= p * len(values))
        for g, values in groups.items()
        for p in (50, 90)
    }
    assert {(r.g, r.percent): r.value for r in got} == expected


def test_durations_ignore_clock_changes_of_the_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        # Clocks there went forward on 15 October 2017.
        rows = spark.createDataFrame(
            [(dt.datetime(2017, 10, 14, 23, 30), dt.datetime(2017, 10, 15, 1, 0, 0, 250000))],
            "a timestamp_ntz, b timestamp_ntz",
        )
        got = rows.select(stage_times.micros_between("a", "b"), stage_times.micros_between("b", "a")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(got) == (5_400_250_000, -5_400_250_000)


def _sales(spark, rows):
    """Monthly category rows from (category, year, month, value)."""
    full = [("sales_per_category", c, v, y, m, 1, None) for c, y, m, v in rows]
    return spark.createDataFrame(full, GOLD_SCHEMAS["gold_kpi_summary"])


def test_forecast_follows_each_category_and_no_later_month(spark):
    from decimal import Decimal as D

    steady = [("steady", 2017 + i // 12, i % 12 + 1, D(100)) for i in range(12)]
    rows = steady + [
        ("new", 2017, 12, D(40)),
        ("unpriced", 2017, 11, None),
        ("stopped", 2017, 1, D(60)),
        ("undated", None, None, D(5)),
    ]
    later = [("steady", 2018, 1, D(999)), ("steady", 2018, 2, D(1)), ("later", 2018, 1, D(5)), ("new", 2018, 1, None)]

    def run(data):
        got = forecast.category_sales_forecast(_sales(spark, data), 2018, 1).collect()
        return {r[0]: r[1] for r in got}, {r[0]: r[2] for r in got}

    alone, none_sold = run(rows)
    both, sold = run(rows + later)
    assert alone == both and set(alone) == {"steady", "new", "unpriced", "stopped"}
    assert alone["steady"] == pytest.approx(100) and alone["new"] == pytest.approx(40) and alone["unpriced"] == 0
    assert 0 <= alone["stopped"] <= 6
    assert set(none_sold.values()) == {0} and sold == {"steady": 999, "new": 0, "unpriced": 0, "stopped": 0}


def test_forecast_is_no_worse_than_repeating_the_last_month(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = jobs.category_sales_forecast(spark, folder).collect()
    kpi = jobs.kpi_sales_per_category(spark, folder).where("year = 2018 and month = 8")
    last = {r.dimension_value: float(r.metric_value or 0) for r in kpi.collect()}
    error = sum(abs(r.predicted_sales - float(r.actual_sales)) for r in rows)
    assert error <= sum(abs(last.get(r.product_category_name, 0) - float(r.actual_sales)) for r in rows)


def test_review_words_equal_plain_counts(spark):
    # Made-up comments with accents composed and decomposed, emoji, line breaks and digits.
    rows = [
        ('"r1"', 1, "Péssimo!", "produto  RUIM\r\nnão chegou 😡 não"),
        ("r1", 1, "Péssimo!", "produto  RUIM\r\nnão chegou 😡 não"),
        ("r2", 2, None, "péssimo, nota 0"),
        ("r3", 5, "ótimo", "produto bom"),
        ("r4", 4, "", None),
        ("r5", 3, None, "produto médio"),
        ("r6", None, None, "produto"),
        (None, 5, "Ótimo", "Straße Ελλάδα ٣ x²"),
        (None, 5, None, None),
    ]
    full = [(i, "o", s, t, m, None, None) for i, s, t, m in rows]
    judged = review_words.judged_reviews(spark.createDataFrame(full, RAW_SCHEMAS["order_reviews"]))
    got = {r.word: (r.low_reviews, r.high_reviews, r.skew) for r in review_words.review_words_by_score(judged).collect()}

    low, high, sizes = collections.Counter(), collections.Counter(), collections.Counter()
    for _, score, *texts in {((i or "").replace('"', "") or None, s, t, m) for i, s, t, m in rows}:
        if score in (None, 3):
            continue
        plain = [
            "".join(c for c in unicodedata.normalize("NFD", t or "") if unicodedata.category(c)[0] != "M").lower()
            for t in texts
        ]
        found = {w for t in plain for w in regex.findall(r"[\p{L}\p{Nd}]+", t)}
        (low if score < 3 else high).update(found)
        sizes[score < 3] += 1
    expected = {
        w: (
            low[w],
            high[w],
            pytest.approx(
                math.log((low[w] + 0.5) / (sizes[True] + 1)) - math.log((high[w] + 0.5) / (sizes[False] + 1))
            ),
        )
        for w in {*low, *high}
    }
    assert got == expected and got["pessimo"][:2] == (2, 0)


def test_order_mart_is_the_same_with_all_inputs_loaded_twice(spark, small_dir):
    names = ("shop_orders", "order_items", "shop_customers", "order_payments", "order_reviews")
    tables = [read_raw_table(spark, small_dir, n) for n in names]
    once = order_mart.order_mart(*tables)
    twice = order_mart.order_mart(*[t.unionByName(t) for t in tables])
    assert once.count() == once.select("order_id").distinct().count() == twice.count() > 0
    assert once.exceptAll(twice).isEmpty()


def test_merging_reports_what_changed(spark):
    def order(order_id, status, delivered=None):
        bought = dt.datetime(2018, 1, 1)
        return order_id, "c", status, bought, bought, None, delivered, None

    def merge(*rows):
        merge_orders(spark, table, spark.createDataFrame(rows, RAW_SCHEMAS["shop_orders"]))
        return {r.order_id: tuple(r)[1:] for r in last_merge_changes(spark, table).collect()}

    table = LayerStore(spark, scratch_root(spark, "changes")).path("silver", "orders_current")
    day = dt.datetime(2018, 1, 9)
    first = merge(order("a", "shipped"), order('"b"', "shipped"))
    assert first == {k: ("inserted", None, "shipped", None, None) for k in "ab"}
    newer = [order("a", "delivered", day), order("c", "created")]
    assert merge(*newer) == {
        "a": ("updated", "shipped", "delivered", None, day),
        "b": ("unchanged", "shipped", "shipped", None, None),
        "c": ("inserted", None, "created", None, None),
    }
    stored = sorted(read_current_orders(spark, table).collect())
    for again in (newer, [order("a", "shipped")]):
        assert {change[0] for change in merge(*again).values()} == {"unchanged"}
        assert sorted(read_current_orders(spark, table).collect()) == stored
