import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlake.llm import decontamination, licence_texts, licences, personal_data, quality

COMMON_LICENCES = Path("/usr/share/common-licenses")


def test_benchmark_windows_equal_brute_force(spark, documents):
    chance = random.Random(1)
    words = [f"w{i}" for i in range(60)]
    items = [" ".join(chance.choices(words, k=k)) for k in (1, 2, 5, 13, 20, 40)] + ["", None]
    texts = [None, "", *items[:6]]
    for _ in range(60):
        middle = chance.choice(items[:6]).upper().replace(" ", ", ")
        texts.append(" ".join([*chance.choices(words, k=9), middle, *chance.choices(words, k=9)]))
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {
        r["doc_id"]: r
        for r in decontamination.contamination_report(documents(texts), table).collect()
    }
    split = [re.findall("[a-z0-9]+", (t or "").lower()) for t in items]
    for i, text in enumerate(texts):
        own, hit, there = re.findall("[a-z0-9]+", (text or "").lower()), set(), set()
        for item, item_words in enumerate(split):
            for start in range(max(1, len(item_words) - 12) if item_words else 0):
                window = item_words[start : start + 13]
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        there.add(str(item))
        assert (found[i]["n_words"], found[i]["n_hit"]) == (len(own), len(hit))
        assert found[i]["items"] == sorted(there)


def test_contexts_reveal_identifiers(documents):
    # Made-up phone numbers; every tenth lacks what the strict pattern needs.
    numbers = [f"555-010-{i:04d}" if i % 10 == 0 else f"+1 (555) 010-{i:04d}" for i in range(100)]
    texts = [f"Phone: {n}. Or write." for n in numbers] + [None, "", "version 3.0 of 2024"]
    found = {r["doc_id"]: r["revealed"] for r in personal_data.with_identifiers(documents(texts)).collect()}
    safe = {r["doc_id"]: r["text"] for r in personal_data.redacted_texts(documents(texts)).collect()}
    assert all(safe[i] == "Phone: <phone>. Or write." for i in range(100))
    assert all(len(found[i]) == (i % 10 == 0) for i in range(100))
    assert [safe[i] for i in (100, 101, 102)] == texts[100:]


def test_contexts_reveal_numbers_in_groups(spark, documents):
    # All numbers are made up for the test; the card's check digit is wrong.
    known = [f"Phone: +1 (555) 010-{i:04d}." for i in range(100)]
    known += [f"Card: {n}." for n in ("4111 1111 1111 1111", "5555 5555 5555 4444", "4012 8888 8888 1881")]
    known += [f"Card: {n}." for n in ("4222 2222 2222 2", "3782 822463 10005", "6011 1111 1111 1117")]
    cases = {
        "Phone: (555) 010-1234, or write.": "Phone: <phone>, or write.",
        "Phone: 555 010 1234": "Phone: <phone>",
        "Phone: 555 (010) 1234. 12 people": "Phone: <phone>. 12 people",
        "Phone: (555)010.1234 5th floor": "Phone: <phone> 5th floor",
        "Phone: 555 010 1234 10.0.0.1": "Phone: <phone> <ip>",
        "Card: 4111 1111 1111 1112!": "Card: <card>!",
        "Rooms 12 14 16": "Rooms 12 14 16",
        # Words that a telling context precedes are no numbers for that.
        "Phone 3 is charging": "Phone 3 is charging",
        "phone 2024 model": "phone 2024 model",
        "Phone: 24/7 support": "Phone: 24/7 support",
        "phone 2024-10-12 11:30": "phone 2024-10-12 11:30",
        "phone ab3456789012": "phone ab3456789012",
    }
    docs = documents(known + list(cases))
    safe = corpus_pipeline.redact_identifiers(spark, docs, "").where(F.col("doc_id") >= len(known))
    assert [r["text"] for r in safe.orderBy("doc_id").collect()] == list(cases.values())


def test_spans_that_overlap_are_redacted_as_one(spark):
    spans = [("ip", 0, 7), ("phone", 2, 5), ("card", 6, 9), ("email", 9, 12), ("ip", 20, 21)]
    rows = [(1, 5, spans[::-1], []), (None, 5, [], spans[:1])]
    span = "array<struct<kind:string,start:int,end:int>>"
    found = spark.createDataFrame(rows, f"doc_id long, text_key long, strict {span}, revealed {span}")
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in personal_data.joined_spans(found).collect()}
    assert got == {1: [(0, 9, "ip"), (9, 12, "email"), (20, 21, "ip")], None: [(0, 7, "ip")]}


def test_strict_identifiers(documents):
    # Made up for the test; 4111111111111111 is a well-known test number.
    text = "é a.b@c.de, 1.2.3.4 and 1.2.3.400; 4111 1111 1111 1111 not 4111111111111112 x@y"
    row = personal_data.with_identifiers(documents([text])).first()
    found = [(s["kind"], text[s["start"] : s["end"]]) for s in row["strict"]]
    assert found == [("card", "4111 1111 1111 1111"), ("email", "a.b@c.de"), ("ip", "1.2.3.4")]


def test_licences(documents):
    text = f"mit licence\n\nCopyright (c) 2001 Somebody\n{licence_texts.MIT.upper()}"
    notice = "Some text.\nReleased under the MIT License.\nMore."
    rows = licences.scan_licences(documents([text, notice, None, "", "MIT is a place"])).collect()
    found = {r["doc_id"]: (r["licence"], r["notices"]) for r in rows}
    assert found == {0: ("MIT", []), 1: (None, ["MIT"]), 2: (None, []), 3: (None, []), 4: (None, [])}


def test_every_known_text_is_found_whole_and_in_comments(documents):
    marks = ["# ", " * ", "// ", ""]
    owner = "Copyright (c) 2001 Somebody"
    cases = [
        (licence, "\n".join(mark + line for line in [owner, "", *text.strip().split("\n")]))
        for licence, text in licence_texts.TEXTS
        for mark in marks
    ]
    found = {r["doc_id"]: r["licence"] for r in licences.scan_licences(documents([t for _, t in cases])).collect()}
    assert [found[i] for i in range(len(cases))] == [licence for licence, _ in cases]
    assert licences.scan_licences(documents([])).count() == 0


@pytest.mark.skipif(not COMMON_LICENCES.is_dir(), reason="needs the system's licence texts")
def test_long_licences(documents):
    files = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1"}
    files |= {"LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}
    texts = [(COMMON_LICENCES / name).read_text() for name in files]
    short = [text.split("How to Apply These Terms")[0] for text in texts[1:2]]
    rows = licences.scan_licences(documents([*texts, texts[0].upper(), texts[0][:5000], *short])).collect()
    found = {r["doc_id"]: r["licence"] for r in rows}
    assert [found[i] for i in range(len(files))] == list(files.values())
    assert [found[i] for i in range(len(files), len(found))] == ["Apache-2.0", None, "GPL-2.0"]


def test_quality_on_held_out_texts(documents):
    chance = random.Random(2)

    def text(good):
        words = ["".join(chance.choices("aeinrst", k=5)) for _ in range(60)]
        return " ".join(words) + "." if good else " ".join(w + "###" for w in words)

    labels = [i % 3 > 0 for i in range(600)]
    docs = documents([text(good) for good in labels])
    marked = docs.withColumn("label", F.when(F.col("doc_id") % 3 > 0, 1).otherwise(0))
    model = quality.fit(marked.where("doc_id < 400"))
    scores = {r["doc_id"]: r["score"] for r in quality.score(docs, model).collect()}
    assert all((scores[i] >= quality.GOOD_SCORE) == labels[i] for i in range(400, 600))
    empty = quality.score(documents([None, ""]), quality.fit(marked.limit(0))).collect()
    assert [r["score"] for r in empty] == [0.5, 0.5]
