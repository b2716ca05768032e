"""The mix of sources: targets worked out plainly, samples near them, and the same result again."""

import collections
import random

import pytest
from pyspark.sql import functions as F

from orderlake.llm import mixing


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Share all words by weight; while a source is above its ceiling, fix it there and share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed = {}
    while True:
        free = [s for s in names if s not in fixed]
        left = sum(sizes.values()) - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[t] for t in free) for s in free}
        above = {s: most * sizes[s] for s in free if share[s] > most * sizes[s]}
        if not above:
            return share | fixed
        fixed |= above


def rows_of(spark, texts):
    # Columns named like the operator's own ones must not disturb it.
    docs = spark.createDataFrame(texts, "doc_id long, source string, text string")
    return docs.withColumns({c: F.lit(7) for c in ("number", "ticket", "size", "target", "rest", "left")})


def test_each_source_comes_near_its_target(spark):
    rng = random.Random(3)
    sources = {"a": 400, "b": 3000, "ä": 30, "": 200, None: 300, "tiny": 1, "empty": 5}
    texts, i = [], 0
    for source, n in sources.items():
        for _ in range(n):
            words = 0 if source == "empty" else int(10 ** rng.uniform(0.3, 2.5))
            texts.append((i, source, "w\t" * words))
            i += 1
    texts += [(i, "a", None), (None, "a", "no id"), (1, "a", "same id"), (i + 1, "b", "x " * 40), (i + 1, "b", "x " * 40)]
    got = mixing.mixed(rows_of(spark, texts)).collect()
    assert len(got) == len(texts)
    sizes, taken, target = collections.Counter(), collections.Counter(), {}
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken == r.size * r.copies and 0 <= r.copies <= 3
    assert {r.source: r.source_size for r in got} == dict(sizes)
    assert target == pytest.approx(plain_targets(sizes))
    for source, words in target.items():
        assert abs(taken[source] - words) <= max(0.002 * words, 30 if source == "tiny" else 3), source
    again = mixing.mixed(rows_of(spark, texts[::-1])).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_samples_found_in_cells_are_full(spark):
    rng = random.Random(4)
    rows = [(s, rng.getrandbits(63), rng.randrange(1, 50)) for s in (0, 1) for _ in range(4000)]
    units = spark.createDataFrame(rows, "number long, ticket long, words long")
    wanted = {0: 300, 1: 70_000}
    sources = spark.createDataFrame(list(wanted.items()), "number long, rest long")
    taken = mixing.part_samples(units, sources, pool=20).join(units, ["number", "ticket"])
    assert {r[0]: r[1] for r in taken.groupBy("number").agg(F.sum("words")).collect()} == wanted


def test_chances_follow_the_inclusion_probability(spark):
    tickets = spark.range(20_000).select(F.xxhash64("id").alias("ticket"))
    for chance in (0.02, 0.5, 0.9):
        rank = mixing.pareto_rank(F.col("ticket"), F.lit(chance))
        below = tickets.where(rank < 1 << (mixing.RANK_BITS - 1)).count()
        assert below / 20_000 == pytest.approx(chance, abs=0.015)


def test_no_documents_or_no_words_give_an_empty_mix(spark):
    assert mixing.mixed(rows_of(spark, [])).count() == 0
    assert [r.taken for r in mixing.mixed(rows_of(spark, [(1, "a", None), (2, None, " ")])).collect()] == [0, 0]
