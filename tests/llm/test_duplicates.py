import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlake.llm import repeated_text
from orderlake.llm.components import components
from orderlake.llm.groups import with_group_value
from orderlake.llm.near_duplicates import likely_among, near_duplicate_groups
from orderlake.llm.repeated_text import without_repeats


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def least_linked(sets, percent):
    """Brute force: every pair is compared, and labels spread until nothing changes."""
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(80, 70), (70, 70), (None, 1)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 61)}, 70: 70, 80: 70}


def test_a_node_with_most_links(spark):
    links = spark.range(2, 3_000).selectExpr("id as a", "if(id % 3 = 0, id - 1, 1) as b")
    found = components(links).collect()
    assert len(found) == 2_999
    assert {r["component"] for r in found} == {1}


def test_values_of_a_common_key_come_from_many_tasks(spark):
    rows = spark.range(4_000).selectExpr("if(id % 4 = 0, id, 1) as key", "id")
    sized = with_group_value(rows.hint("merge"), "key", "id", "size", F.count("*"), F.sum)
    # Small partitions would be joined into one otherwise.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = sized.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sorted(r["id"] for r in found) == list(range(4_000))
    assert all(r["size"] == (3_000 if r["key"] == 1 else 1) for r in found)
    tasks = [r["task"] for r in found if r["key"] == 1]
    assert max(map(tasks.count, set(tasks))) < 2_000


def test_groups_equal_those_of_all_pairs(documents):
    chance = random.Random(3)
    texts = ["", None, " \n", "one two", "one two", "one  two"]
    for _ in range(12):
        base = [chance.choice("abcdefghij") + str(chance.randint(0, 99)) for _ in range(120)]
        for _ in range(15):
            copy = list(base)
            for _ in range(chance.randint(0, 5)):
                copy[chance.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    found = {r["doc_id"]: r for r in near_duplicate_groups(documents(texts), 85).collect()}
    sets = [shingles(t) for t in texts]
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[i]["component_id"] for i in range(len(texts))] == least_linked(sets, 85)


def test_texts_are_picked_before_they_are_moved(spark):
    docs = spark.range(20_000).selectExpr("cast(id as int) as doc_id", "concat('text ', id) as text")
    wanted = spark.range(0, 20_000, 7)
    picked = {r["doc_id"]: r["text"] for r in likely_among(docs, wanted).collect()}
    assert set(range(0, 20_000, 7)) <= set(picked)
    assert len(picked) < 2_900
    assert picked[7] == "text 7"
    assert likely_among(docs, wanted.limit(0)).count() == 0


def test_rows_without_id_and_empty_tables(documents):
    rows = near_duplicate_groups(documents(["a b", "a b"], [None, 4])).collect()
    assert {(r["doc_id"], r["component_id"]) for r in rows} == {(None, None), (4, 4)}
    assert near_duplicate_groups(documents([])).count() == 0
    assert without_repeats(documents([])).count() == 0


def without_seen(texts, length=100):
    """Brute force: what is left of each text without strings of so many bytes that started before."""
    seen, left = set(), []
    for text in texts:
        data = (text or "").encode()
        stays = [True] * len(data)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                stays[start : start + length] = [False] * length
            seen.add(data[start : start + length])
        left.append(bytes(b for b, stay in zip(data, stays, strict=True) if stay))
    return left


def texts_of_shared_parts():
    chance = random.Random(5)
    parts = ["".join(chance.choices("ab é\0", k=chance.randint(1, 250))) for _ in range(9)]
    texts = ["".join(chance.choices(parts, k=chance.randint(0, 5))) for _ in range(80)]
    return texts + [None, "a" * 700, "ab" * 300, "a" * 99]


def test_one_row_of_each_group_stays(spark, documents):
    one, two, three, four = (" ".join(f"{w}{i}" for i in range(50)) for w in "abcd")
    rows = [(1, one), (1, one), (2, two), (3, two), (3, three), (None, four), (None, four), (None, one)]
    rows += [(4, three + " more"), (5, None), (5, None), (6, "")]
    docs = documents([t for _, t in rows], [i for i, _ in rows])
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.keep_distinct(spark, docs, "").collect()]
    wanted = [(1, one), (2, two), (3, three), (None, four), (5, None), (6, "")]
    assert sorted(kept, key=str) == sorted(wanted, key=str)


def test_repeated_strings_equal_brute_force(documents):
    texts = texts_of_shared_parts()
    kept = {r["doc_id"]: bytes(r["kept"]) for r in without_repeats(documents(texts)).collect()}
    assert [kept[i] for i in range(len(texts))] == without_seen(texts)


@pytest.mark.parametrize("length", [32, 50, 200, 380])
def test_repeated_strings_of_other_lengths(documents, length):
    texts = texts_of_shared_parts()
    kept = {r["doc_id"]: bytes(r["kept"]) for r in without_repeats(documents(texts), length).collect()}
    assert [kept[i] for i in range(len(texts))] == without_seen(texts, length)


def test_lengths_that_cannot_be_compared_are_refused(documents):
    for length in (0, 31, 5000):
        with pytest.raises(ValueError):
            without_repeats(documents(["text"]), length)


def test_repeated_strings_of_rows_that_share_ids(documents):
    texts = texts_of_shared_parts()
    # Every third row comes twice, and two texts at a time share an id.
    rows = [(i // 2, text) for i, text in enumerate(texts)]
    docs = documents([t for _, t in rows + rows[::3]], [i for i, _ in rows + rows[::3]])
    keyed = docs.distinct().withColumn("key", F.xxhash64(F.col("text").cast("binary")))
    ordered = [(r["doc_id"], r["text"]) for r in keyed.orderBy("doc_id", "key").collect()]
    left = dict(zip(ordered, without_seen([t for _, t in ordered]), strict=True))
    found = sorted((r["doc_id"], bytes(r["kept"])) for r in without_repeats(docs).collect())
    assert found == sorted((i, left[i, t]) for i, t in rows + rows[::3])


def test_repeated_strings_of_large_buckets(documents, monkeypatch):
    monkeypatch.setattr(repeated_text, "LARGEST_BUCKET", 2)
    divided = []
    by_string = repeated_text.repeats_by_string
    monkeypatch.setattr(
        repeated_text, "repeats_by_string", lambda *given: divided.append(by_string(*given)) or divided[0]
    )
    texts = texts_of_shared_parts()
    docs = documents(texts + texts[::3], [*range(len(texts)), *range(0, len(texts), 3)])
    kept = {r["doc_id"]: bytes(r["kept"]) for r in without_repeats(docs).collect()}
    assert [kept[i] for i in range(len(texts))] == without_seen(texts)
    assert divided[0].count() > 0


def test_hashes_of_strings_use_all_bits():
    text = np.random.default_rng(6).integers(0, 256, 100_000, np.uint8)
    _, strings, *_ = repeated_text.samples(text, repeated_text.Powers(), 100)
    assert int(np.bitwise_or.reduce(strings)) == (1 << 64) - 1
    assert int(np.bitwise_and.reduce(strings)) == 0


def test_samples_of_repeated_strings_move_once(documents):
    samples = repeated_text.shared_samples(documents(["a text of some words " * 9] * 2), 100)
    plan = samples._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("largest,joins", [(20_000, 2), (2, 4)])
def test_texts_move_once_to_find_and_remove_repeats(spark, documents, monkeypatch, largest, joins):
    monkeypatch.setattr(repeated_text, "LARGEST_BUCKET", largest)
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = without_repeats(documents(texts_of_shared_parts()))
        kept.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    plan = kept._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("ReusedExchange") >= joins - 1
