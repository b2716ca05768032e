import random

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm import packing, token_lengths
from orderlake.llm.tokens import default_tokenizer, encoder

# Made up for the test: words with marks, combining accents, special tokens and no text at all.
TEXTS = ["It's a test, a Test.", "á ́b x<|endoftext|>y", "ΑΣ\tfoo  bar\n", "", None, " ", "word " * 9000]


def whole(text):
    return encoder(default_tokenizer()).tokenizer.encode(text or "", add_special_tokens=False).ids


def test_words_encode_as_whole_texts():
    found = encoder(default_tokenizer()).encode(pa.array(TEXTS))
    assert [f.tolist() for f in found] == [whole(t) for t in TEXTS]


def test_histogram_answers_every_limit(spark, documents):
    lengths = [len(whole(t)) for t in TEXTS]
    histogram = token_lengths.length_histogram(token_lengths.document_lengths(documents(TEXTS)))
    for row in histogram.collect():
        assert row["documents_from"] == sum(n >= row["length"] for n in lengths)
        assert row["tokens_cut"] == sum(min(n, row["length"]) for n in lengths)
    for row in token_lengths.totals_at(histogram, [0, 3, 100, 10**6]).collect():
        assert row["tokens_cut"] == sum(min(n, row["context"]) for n in lengths)
        assert row["documents_over"] == sum(n > row["context"] for n in lengths)
    median = token_lengths.length_quantiles(histogram, [0.5]).first()["length"]
    assert median == sorted(lengths)[(len(lengths) + 1) // 2 - 1]
    assert token_lengths.length_histogram(spark.createDataFrame([], "length long")).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_plan_places_every_piece_once(seed):
    chance = random.Random(seed)
    counts = {chance.randint(1, 64): chance.randint(1, 500) for _ in range(20)}
    plan = packing.packing_plan(counts, 64)
    used = {}
    for row, (length, rank, sequence, offset, together) in enumerate(plan.tolist()):
        same = row + 1 < len(plan) and plan[row + 1][0] == length
        for i in range(rank, plan[row + 1][1] if same else counts[length]):
            turn, side = divmod(i - rank, together)
            used.setdefault(sequence + turn, []).append((offset + side * length, length))
    assert sum(len(v) for v in used.values()) == sum(counts.values())
    for places in used.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_packed_ids_give_back_every_document(documents):
    rows = packing.pack(packing.encode_pieces(documents(TEXTS * 3), 256), 256).collect()
    for i, text in enumerate(TEXTS * 3):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == [*whole(text), packing.END_ID]
    total = sum(r["length"] for r in rows)
    assert len({r["sequence_id"] for r in rows}) <= total // 256 + 2
    assert packing.pack(packing.encode_pieces(documents([]))).count() == 0
