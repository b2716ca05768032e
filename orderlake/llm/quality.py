"""Quality scores of whole texts by logistic regression over hashed word n-grams.

A text is its words: each gives a hashed feature for the word without punctuation, one for its
marks (what stands beside its letters, and whether it is in capitals), and one for the pair it makes
with the next word; a word that repeats the one before gives the same feature whatever the word. The
features' shares in the text are weighted by a model trained with follow-the-regularised-leader
updates, and the score is that sparse dot product put through the logistic function.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from orderlake.llm.stored import read_table
from orderlake.llm.tokens import text_blocks

#: Hashed features; a model is this many 32-bit weights.
FEATURES = 1 << 17
#: Labelled texts a model is fitted on, as a hash of their ids picks them; more are sampled down.
FIT_ROWS = 20_000
#: Models fitted side by side on parts of the sample and then averaged.
FIT_PARTS = 8
FIT_PASSES = 3
#: Score from which a text counts as good.
GOOD_SCORE = 0.7

NOT_LETTERS = re.compile(r"[^\w]+|_+")


def word_features(word: str) -> tuple[int, int]:
    """Hashes of a word's letters in lower case and of its marks."""
    letters = NOT_LETTERS.sub("", word)
    marks = "".join(NOT_LETTERS.findall(word)).strip(".,")
    caps = "^" if len(letters) > 1 and letters.isupper() else ""
    return zlib.crc32(letters.lower().encode()), zlib.crc32(f" {caps}{marks[:8]}".encode())


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All features of a block of texts, the row each belongs to, and each row's number of words."""
    lists = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    words = lists.flatten().dictionary_encode()
    hashes = np.array(
        [word_features(w) for w in words.dictionary.to_pylist()] or [(0, 0)], np.uint64
    )
    index = words.indices.to_numpy(zero_copy_only=False)
    letters, marks = hashes[index, 0], hashes[index, 1]
    rows = np.repeat(np.arange(len(texts)), sizes)
    inside = rows[1:] == rows[:-1]
    first, second = letters[:-1][inside], letters[1:][inside]
    pairs = np.where(first == second, np.uint64(1), first * np.uint64(0x9E3779B1) ^ second)
    pairs = (pairs * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(32)
    features = np.concatenate([letters, marks, pairs]) % np.uint64(FEATURES)
    return features.astype(np.int64), np.concatenate([rows, rows, rows[1:][inside]]), sizes


def fit_part(
    texts: pa.Array,
    labels: np.ndarray,
    passes: int = FIT_PASSES,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 1e-4,
    l2: float = 1e-3,
) -> np.ndarray:
    """Weights after ``passes`` over the texts in order, one update for each text."""
    examples = []
    for first, block in text_blocks(texts):
        features, rows, sizes = text_features(block)
        order = np.argsort(rows, kind="stable")
        ends = np.searchsorted(rows[order], np.arange(1, len(block)))
        for row, own in enumerate(np.split(features[order], ends)):
            found, counts = np.unique(own, return_counts=True)
            examples.append((found, counts / max(sizes[row], 1), labels[first + row]))
    z, n = np.zeros(FEATURES), np.zeros(FEATURES)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n)) / alpha + l2)

    for _ in range(passes):
        for found, values, label in examples:
            own_z, own_n = z[found], n[found]
            w = weights(own_z, own_n)
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
            squares = own_n + gradient**2
            z[found] = own_z + gradient - (np.sqrt(squares) - np.sqrt(own_n)) / alpha * w
            n[found] = squares
    return weights(z, n).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the hashed features; all zero if there was nothing to learn from."""

    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score from 0 to 1 of each text; one without words gets 0.5."""
        features, rows, sizes = text_features(texts)
        sums = np.bincount(rows, self.weights[features], len(texts)) / np.maximum(sizes, 1)
        return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def fit(examples: DataFrame, label: str = "label") -> QualityModel:
    """Fit a model on rows of ``doc_id``, ``text`` and ``label`` (1 good, 0 bad).

    ``examples`` holds about ``FIT_ROWS`` rows at most, see :func:`sampled`. Rows with a null label
    are left out; a null text counts as empty; repeated rows count as often as they occur.
    """

    def train(part: pa.Table) -> pa.Table:
        part = part.sort_by([("order", "ascending"), ("text", "ascending")])
        texts = pc.cast(part["text"].combine_chunks(), pa.string())
        found = fit_part(texts, part["label"].to_numpy())
        return pa.table({"rows": [part.num_rows], "weights": [found.tobytes()]})

    order = F.xxhash64("doc_id")
    parts = (
        examples.where(F.col(label).isNotNull())
        .select("text", F.col(label).cast("double").alias("label"), order.alias("order"))
        .groupBy(F.pmod("order", F.lit(FIT_PARTS)).alias("part"))
        .applyInArrow(train, "rows bigint, weights binary")
        .collect()
    )
    total = sum(p["rows"] for p in parts)
    weights = np.zeros(FEATURES)
    for p in sorted(parts, key=lambda p: (p["rows"], bytes(p["weights"]))):
        weights += np.frombuffer(p["weights"], np.float32) * (p["rows"] / total)
    return QualityModel(weights.astype(np.float32))


def sampled(labels: DataFrame, rows: int = FIT_ROWS) -> DataFrame:
    """About ``rows`` of the labelled ids, picked by a hash; all of them if there are no more."""
    share = min(1.0, rows / max(labels.count(), 1))
    return labels.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30)) < share * (1 << 30))


def score(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """``docs`` with the score of each row's ``text`` in ``column``, replacing one of that name.

    A null text counts as empty.
    """
    kept = docs.drop(column)
    text = kept.columns.index("text")
    schema = StructType([*kept.schema.fields, StructField(column, DoubleType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.scores(texts) for _, texts in text_blocks(batch.column(text))]
            yield batch.append_column(column, pa.array(np.concatenate([*found, np.empty(0)])))

    return kept.mapInArrow(add, schema)


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the documents that ``labels`` (``doc_id``, ``quality``) covers."""
    wanted = labels.where("doc_id is not null and quality is not null")
    wanted = sampled(wanted.select("doc_id", F.col("quality").alias("label")))
    # The sample's size is bounded, so its ids can go to every executor and no text is shuffled.
    return fit(docs.select("doc_id", "text").join(F.broadcast(wanted), "doc_id"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, by a model that never saw the held-out quarter."""
    docs = read_table(spark, source_dir, "documents")
    labels = read_table(spark, source_dir, "labels")
    model = fit_on_labels(docs, labels.where(~held_out()))
    # Text alone is scored: no label, language, source or id is an input.
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )
