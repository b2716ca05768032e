"""Each job over stored tables, small and odd ones, against a plain recomputation of all it returns."""

import hashlib
import itertools
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from orderlake.llm import decontamination, html_text, near_duplicates, nearest, packing, personal_data, quality
from orderlake.llm import repeated_text
from orderlake.llm.tokens import default_tokenizer

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("river", "stone", "light", "paper", "green") for b in ("", "s", "like", "less", "er")]


def documents():
    """Made-up prose with copies, benchmark passages, made-up identifiers, junk, and odd rows."""
    chance = random.Random(8)

    def prose(n):
        return " ".join(chance.choices(WORDS, k=n)).capitalize() + "."

    shared, item = prose(40), prose(30)
    texts = [None, "", " \n", "word", "é" * 99, "long " * 9000]
    texts += [prose(chance.randint(5, 200)) for _ in range(40)]
    texts += [f"{prose(30)} {shared} {prose(20)}" for _ in range(5)]
    texts += [texts[10], texts[10] + " More.", texts[11].upper(), f"{prose(60)} {item.upper()}"]
    texts += [
        "Write to a.b@c.example or 10.0.0.1, not 10.0.0.999.",
        "Call +1 (555) 010-1234 or pay 4111 1111 1111 1111, not 4111 1111 1111 1112.",
    ]
    texts += [" ".join("#%&" + str(chance.random()) for _ in range(40)) for _ in range(15)]
    return [(i, t, "en", f"s{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)], item


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows, item = documents()
    chance = np.random.default_rng(9)
    vectors = [(i, chance.normal(0, 1, 12).tolist()) for i in range(401)]
    vectors += [(500, None), (600, [None] * 12), (700, [float("nan")] * 12), (800, [float("inf")] * 12)]
    pages = [(1, "u1", "<nav><a href='/'>Home</a></nav><article><h1>A&amp;B</h1><p>Some  text.</p></article>"), (2, None, None)]
    tables = {
        "documents": (rows, DOCUMENTS),
        "labels": ([(i, int("#%&" not in (t or "")), 0) for i, t, *_ in rows], "doc_id long, quality int, toxic int"),
        "benchmark": ([("i1", item), ("i2", "w1 w2"), ("i3", None), ("i4", "word")], "item_id string, text string"),
        "embeddings": (vectors, "vec_id long, embedding array<float>"),
        "pages": (pages, "page_id long, url string, html string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{folder}/none/documents.parquet")
    for name in ("labels", "benchmark", "embeddings", "pages"):
        spark.createDataFrame([], tables[name][1]).write.parquet(f"{folder}/none/{name}.parquet")
    return folder, {i: t for i, t, *_ in rows}, item


def by_id(df):
    rows = df.collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: tuple(r)[1:] for r in rows}


def sha256(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def check_sequences(rows):
    """Pieces lie in their sequences without gaps or overlaps."""
    for _, pieces in itertools.groupby(sorted(rows, key=lambda r: (r[0], r[1])), key=lambda r: r[0]):
        end = 0
        for _, offset, length in pieces:
            assert offset == end
            end += length
        assert end <= 4096


def test_packed_documents(spark, corpus):
    folder, texts, _ = corpus
    rows = packing.pack_documents(spark, folder).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = []
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for start in range(0, len(ids), 4096):
            part = ids[start : start + 4096]
            expected.append((i, start // 4096, start, len(part), zlib.crc32(part.tobytes())))
    assert sorted(tuple(r)[:5] for r in rows) == expected
    check_sequences([(r.sequence_id, r.offset, r.length) for r in rows])
    assert len({r.sequence_id for r in rows}) == -(-sum(r.length for r in rows) // 4096)


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


PLAIN_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda m: 13 <= len(d := re.sub("[ -]", "", m)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_personal_data(spark, corpus):
    folder, texts, _ = corpus
    found = by_id(personal_data.personal_data(spark, folder))
    for i, text in texts.items():
        spans = {
            kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text or "") if valid(m[0])]
            for kind, (pattern, valid) in PLAIN_PATTERNS.items()
        }
        listed = ",".join(itertools.chain(*spans.values()))
        assert found[i][:5] == (*map(len, spans.values()), sha256(listed)), i
        assert set(listed.split(",")) <= set(found[i][5].split(","))


def test_quality(spark, corpus):
    folder, texts, _ = corpus
    found = by_id(quality.score_documents(spark, folder))
    assert set(found) == set(texts)
    for i, (held_out, score, predicted) in found.items():
        assert held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    junk = [found[i][1] for i, t in texts.items() if "#%&" in (t or "") and found[i][0]]
    prose = [found[i][1] for i, t in texts.items() if "#%&" not in (t or "") and found[i][0] and len(t or "") > 50]
    assert max(junk) < min(prose)


def test_near_duplicates(spark, corpus):
    folder, texts, _ = corpus
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for i, j in itertools.combinations(sets, 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = {k: low if g == high else g for k, g in group.items()}
    assert len(set(group.values())) < len(group)
    expected = {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert by_id(near_duplicates.duplicate_documents(spark, folder)) == expected


def test_text_without_repeats(spark, corpus):
    folder, texts, _ = corpus
    seen, expected = set(), {}
    for i, text in texts.items():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            if data[start : start + 100] in seen:
                gone[start : start + 100] = b"\1" * 100
            seen.add(data[start : start + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[i] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), sha256(kept))
    assert by_id(repeated_text.text_without_repeats(spark, folder)) == expected


def test_nearest_vectors(spark, corpus):
    folder, *_ = corpus
    stored = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").where("vec_id < 500").collect()}
    whole = {i: np.floor(1024 * np.array(v, np.float64)).astype(np.int64) for i, v in stored.items()}
    expected = []
    for q in range(0, 401, 100):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, nearest.nearest_vectors(spark, folder).collect())) == expected


def test_page_texts(spark, corpus):
    rows = html_text.page_texts(spark, corpus[0]).collect()
    assert sorted((r.page_id, r.url, r.text, r.n_chars) for r in rows) == [(1, "u1", "A&B Some text.", 14), (2, None, "", 0)]


def test_contaminated_documents(spark, corpus):
    folder, texts, item = corpus

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    items, expected = {"i1": words(item), "i2": ["w1", "w2"], "i4": ["word"]}, {}
    for i, text in texts.items():
        own, hit, there = words(text), set(), set()
        for name, parts in items.items():
            size = min(13, len(parts))
            windows = {tuple(parts[k : k + size]) for k in range(len(parts) - size + 1)}
            for at in range(len(own) - size + 1):
                if tuple(own[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    there.add(name)
        bad = bool(hit) and 20 * len(hit) >= len(own)
        expected[i] = (len(own), len(hit), len(there), sha256(",".join(sorted(there))), bad)
    assert sum(row[4] for row in expected.values()) == 2
    assert by_id(decontamination.contaminated_documents(spark, folder)) == expected


def test_whole_pipeline(spark, corpus):
    folder, texts, item = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    # Columns named like the stages' own ones must come through.
    extra = {c: F.lit(5) for c in ("strict", "revealed", "found_id", "found_key", "row_key", "score", "row", "spans")}
    docs = docs.withColumns(extra)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = stage(spark, docs, folder)
        assert docs.columns == before.columns, name
    kept = {r.doc_id: r for r in docs.collect()}
    assert all(r.strict == r.row == r.found_id == 5 and r.n_chars == len(r.text or "") for r in kept.values() if r.text)
    assert not any("#%&" in (r.text or "") or item.upper() in (r.text or "") for r in kept.values())
    assert not {i for i, t in texts.items() if t == texts[10]} <= set(kept)
    mail = next(r.text for r in kept.values() if (r.text or "").startswith("Write"))
    assert mail == "Write to <email> or <ip>, not 10.0.0.999."
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == set(kept)
    check_sequences([(r.sequence_id, r.offset, r.length) for r in packed])


def test_empty_tables(spark, corpus):
    folder = f"{corpus[0]}/none"
    jobs = [packing.pack_documents, personal_data.personal_data, quality.score_documents]
    jobs += [near_duplicates.duplicate_documents, repeated_text.text_without_repeats, nearest.nearest_vectors]
    jobs += [html_text.page_texts, decontamination.contaminated_documents, corpus_pipeline.run]
    for job in jobs:
        assert job(spark, folder).count() == 0, job.__name__
