"""Spelling variants against a comparison of all words with all others."""

import random
import zlib

from pyspark.sql import functions as F

from orderlake.llm import spellings


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def plain_variants(counts, times=10):
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    best = {w: min(found, key=lambda v: (-counts[v], v)) for w, found in near.items() if found}
    form = {w: v for w, v in best.items() if counts[v] >= times * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), counts[w], len(near[w]), counts.get(form.get(w))) for w in counts}


def variants(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = spellings.spelling_variants(words).collect()
    assert len(got) == len(counts)
    return {r.word: tuple(r)[1:] for r in got}


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(5)
    counts = {"".join(rng.choices("abé", k=rng.randrange(1, 8))): 10 ** rng.randrange(6) for _ in range(700)}
    assert variants(spark, counts) == plain_variants(counts)


def test_odd_words(spark):
    long = "x" * 20_000
    counts = {"": 3, "a": 100, "aa": 5, "aaa": 1, "😀b": 2, "b": 20, "ba": 2, "ab": 50, long: 1, long + "y": 10, "q" * 9: 1}
    assert variants(spark, counts) == plain_variants(counts)
    assert variants(spark, {}) == {}


def test_forms_are_followed_to_the_last(spark):
    counts = {"kettle" + "s" * i: 10**i for i in range(9)}
    assert {r[1] for r in variants(spark, counts).values()} == {"kettle" + "s" * 8}


def test_words_of_documents(spark, documents):
    texts = ["Letters LETTERS letters1letters", "letters-Écoles Écoles écoles short", None, "", "letters " * 3]
    docs = documents(texts).withColumns({"word": F.lit("x"), "n": F.lit(1)})
    got = {r.word: r.n for r in spellings.frequent_words(docs, letters=6).collect()}
    assert got == {"letters": 8, "Écoles": 2}


def test_a_lost_letter_depends_on_document_and_word_alone(spark):
    rows = [(i, w) for i in range(300) for w in ("letters", "Écoles")]
    got = spark.createDataFrame(rows, "doc_id long, word string").select(
        "doc_id", "word", spellings.misspelt(F.col("doc_id"), F.col("word")).alias("new")
    )
    for r in got.collect():
        h = zlib.crc32(f"{r.doc_id}:{r.word}".encode())
        i = h % len(r.word)
        assert r.new == (r.word[:i] + r.word[i + 1 :] if h % 31 == 0 else r.word)
