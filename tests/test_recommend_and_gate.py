"""Recommendations against repeating what everyone buys, and the gate on its own output."""

import collections
import datetime as dt
import math
import os

from orderlake import jobs
from orderlake.operators import recommend, silver
from orderlake.plans import quality_gate
from orderlake.schemas import RAW_SCHEMAS
from orderlake.sources.layers import LayerStore, scratch_root
from orderlake.sources.tables import read_raw_table, read_raw_tables


def test_recommendations_hit_as_often_as_the_most_bought_products(spark):
    folder, since = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), dt.datetime(2018, 3, 1)
    fact = jobs.silver_orders_build(spark, folder)
    customers = silver.silver_customers(read_raw_table(spark, folder, "shop_customers"))

    def by_person(before):
        found = collections.defaultdict(set)
        for person, product in recommend.person_products(fact, customers, before).collect():
            found[person].add(product)
        return found

    earlier = by_person(since)
    later = collections.defaultdict(set)
    rows = fact.join(customers, "customer_id").where(fact["order_purchase_timestamp"] >= since)
    for r in rows.select("customer_unique_id", "product_id").collect():
        later[r[0]].add(r[1])
    buyers = collections.Counter(p for own in earlier.values() for p in own)
    popular = sorted(buyers, key=lambda p: (-buyers[p], p))
    plain = sum(bool({*[p for p in popular if p not in own][:10]} & later[who]) for who, own in earlier.items())

    got = collections.defaultdict(dict)
    for who, rank, product in jobs.product_recommendations(spark, folder).collect():
        got[who][rank] = product
    assert set(got) == set(earlier)
    for who, products in got.items():
        assert sorted(products) == list(range(1, 11)) and len({*products.values()} - earlier[who]) == 10
    hits = sum(bool({*products.values()} & later[who]) for who, products in got.items())
    assert hits >= plain - 3 * math.sqrt(plain) - 1


def test_own_purchases_matter(spark):
    rows = [(f"pair {i}", p) for i in range(100) for p in ("x", "y")] + [("one", "x")]
    rows += [(f"other {i}", f"common {j}") for i in range(300) for j in range(12)]
    bought = spark.createDataFrame(rows, "person string, product_id string")
    first = {r[0]: r[2] for r in recommend.recommended_products(bought).collect() if r[1] == 1}
    assert first["one"] == "y" and first["pair 0"] == "common 0"
    few = spark.createDataFrame([("a", "x"), ("b", "y"), ("b", "x")], bought.schema)
    assert [tuple(r) for r in recommend.recommended_products(few).collect()] == [("a", 1, "y")]


def test_accepted_rows_are_all_accepted_again(spark, small_dir, monkeypatch):
    monkeypatch.setattr(quality_gate, "COPIES", 2)
    raw = read_raw_tables(spark, small_dir)
    repeated = raw["sellers"].limit(1)
    for _ in range(3):
        repeated = repeated.unionByName(repeated)
    raw["sellers"] = raw["sellers"].unionByName(repeated)
    store = LayerStore(spark, scratch_root(spark, "gate"))
    counts = {(r[0], r[1]): r[2] for r in quality_gate.pass_raw_tables(store, raw).collect()}
    for name, rows in raw.items():
        stored = store.read("bronze", name).select(*RAW_SCHEMAS[name].fieldNames())
        assert sum(n for (table, _), n in counts.items() if table == name) == rows.count()
        assert stored.exceptAll(rows).isEmpty()
    accepted = {
        name: store.read("bronze", name).where("outcome = 'accepted'").select(*RAW_SCHEMAS[name].fieldNames())
        for name in raw
    }
    again = quality_gate.pass_raw_tables(LayerStore(spark, scratch_root(spark, "gate")), accepted).collect()
    assert {r.outcome for r in again} == {"accepted"}
