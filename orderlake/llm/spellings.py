"""Spelling variants of frequent words, found through the nodes of two tries.

Every start of a word is a node of a trie, and every end is a node of the trie of reversed words. A word without its
letter i is then a pair of numbers: the node of what stands before i and the node of what stands after it. Two words
that differ in letter i have that pair in common, and a word that has one letter less has it as the place between two
of its letters. So equal pairs are exactly the words one edit apart, and a pair has hardly more words than there are
letters.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.stored import read_table, stored

#: Runs of these letters are words.
LETTERS = r"A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Shorter or rarer words have no variants.
LEAST_LETTERS, LEAST_OCCURRENCES = 7, 2
#: A form is at least so many times as frequent as its variant.
TIMES_AS_FREQUENT = 10
#: Words that start (or end) with the same letters, so many, are numbered in one task.
SHARED_LETTERS = 3
#: Bits of a code point, and of a node's number within its task.
LETTER_BITS, NODE_BITS = 21, 40

NUMBERED = "word string, n bigint, starts array<bigint>"
PLACES = "before bigint, after bigint, word string, n bigint, skipped boolean, first boolean"


class Trie:
    """Numbers the shared starts of words that come in order and grouped by their first letters.

    Only the last word is kept. Starts shorter than ``SHARED_LETTERS`` occur in many tasks, so their letters
    themselves make up the number, which is negative; the others count up within the task.
    """

    def __init__(self, task: int):
        self.next = (task << NODE_BITS) + 1
        self.word, self.nodes = "", []

    def add(self, word: str) -> tuple[list[int], int]:
        """Nodes of all starts of a word, the empty one first, and the letters shared with the word before."""
        longest = min(len(word), len(self.word))
        shared = next((i for i in range(longest) if word[i] != self.word[i]), longest)
        nodes = self.nodes[: shared + 1]
        number = 0
        for i in range(min(SHARED_LETTERS, len(word) + 1)):
            if i:
                number = (number << LETTER_BITS) | ord(word[i - 1])
            if i >= len(nodes):
                nodes.append(-number)
        new = len(word) + 1 - len(nodes)
        nodes.extend(range(self.next, self.next + new))
        self.next += new
        self.word, self.nodes = word, nodes
        return nodes, shared


def shared_starts(words: Iterator[str], task: int) -> Iterator[list[int]]:
    """For each of the sorted words, the nodes of those starts that another word may have too."""
    trie, held, before = Trie(task), None, 0
    for word in words:
        nodes, shared = trie.add(word)
        if held is not None:
            yield held[: max(before, shared, SHARED_LETTERS - 1) + 1]
        held, before = nodes, shared
    if held is not None:
        yield held[: max(before, SHARED_LETTERS - 1) + 1]


def _with_nodes(rows: Iterator[pa.RecordBatch], turned: bool) -> Iterator[tuple[dict, list[int]]]:
    """Rows beside the nodes of their words' starts (or ends, if ``turned``), a batch in memory at a time."""
    held: deque[dict] = deque()

    def words() -> Iterator[str]:
        for batch in rows:
            for row in batch.to_pylist():
                held.append(row)
                yield row["word"][::-1] if turned else row["word"]

    for nodes in shared_starts(words(), TaskContext.get().partitionId()):
        yield held.popleft(), nodes


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 20_000) -> Iterator[pa.RecordBatch]:
    block: list[tuple] = []
    for row in rows:
        block.append(row)
        if len(block) == size:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*block), schema)], schema)
            block = []
    if block:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*block), schema)], schema)


def number_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("word", pa.string()), ("n", pa.int64()), ("starts", pa.list_(pa.int64()))])
    return _batches(((r["word"], r["n"], nodes) for r, nodes in _with_nodes(batches, False)), schema)


def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every letter of a word as the pair of nodes around it, and every place between letters likewise.

    Pairs with a node that no other word has are left out, as no word can share them. ``first`` marks the first of
    equal letters in a row: leaving out any of them gives the same word.
    """
    schema = pa.schema(
        [("before", pa.int64()), ("after", pa.int64()), ("word", pa.string()), ("n", pa.int64()),
         ("skipped", pa.bool_()), ("first", pa.bool_())]
    )

    def pairs() -> Iterator[tuple]:
        for row, ends in _with_nodes(batches, True):
            word, n, starts = row["word"], row["n"], row["starts"]
            for skipped in (True, False):
                letters = len(word) - skipped
                for i in range(max(0, letters - len(ends) + 1), min(len(starts), letters + 1)):
                    first = skipped and (i == 0 or word[i - 1] != word[i])
                    yield starts[i], ends[letters - i], word, n, skipped, first

    return _batches(pairs(), schema)


def _in_order(rows: DataFrame, letters: Column, key: Column) -> DataFrame:
    return rows.withColumn("_letters", letters).repartition("_letters").sortWithinPartitions("_letters", key).drop(
        "_letters"
    )


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter, in both directions.

    ``words`` has distinct ``word`` and its count ``n``. Returns ``word``, ``n``, ``near`` and ``near_n``.
    """

    def apply(rows: DataFrame, function: Callable, schema: str) -> DataFrame:
        return rows.mapInArrow(lambda batches: function(batches), schema)

    starts = apply(
        _in_order(words.select("word", "n"), F.substring("word", 1, SHARED_LETTERS), F.col("word")), number_starts, NUMBERED
    )
    turned = F.reverse("word")
    found = apply(_in_order(starts, F.substring(turned, 1, SHARED_LETTERS), turned), places, PLACES)
    found = stored(found, "places-in-words")
    others = found.select("before", "after", F.col("word").alias("near"), F.col("n").alias("near_n"),
                          F.col("skipped").alias("replaced"))
    pairs = (
        found.where("skipped")
        .join(others, ["before", "after"])
        .where((F.col("replaced") & (F.col("word") != F.col("near"))) | (~F.col("replaced") & F.col("first")))
    )
    one_way = F.struct("word", "n", "near", "near_n")
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"),
                    F.col("n").alias("near_n"))
    both = F.when(F.col("replaced"), F.array(one_way)).otherwise(F.array(one_way, back))
    return pairs.select(F.inline(both))


def followed(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last one of the forms that lead from it.

    ``forms`` has distinct ``word`` with its ``form``. Each round doubles the steps taken.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stored(
            roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots"
        )


def spelling_variants(words: DataFrame, times: int = TIMES_AS_FREQUENT) -> DataFrame:
    """The word that each word is a variant of, if one a letter away is ``times`` as frequent.

    ``words`` has distinct ``word`` and ``n``. Returns ``word``, ``form`` (the most frequent near word, the first in
    code-point order of equal ones), ``root`` (where forms lead in the end, the word itself without one), ``n``,
    ``n_near`` and ``form_n``. An empty table gives no rows.
    """
    words = stored(words, "frequent-words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    found = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.less") >= times * F.col("n"), F.struct("best.near", (-F.col("best.less")).alias("n"))).alias("form"),
    )
    found = stored(found.select("word", "n", "n_near", F.col("form.near").alias("form"), F.col("form.n").alias("form_n")),
                   "word-forms")
    roots = followed(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def frequent_words(
    docs: DataFrame, edited: Callable[[Column, Column], Column] | None = None,
    letters: int = LEAST_LETTERS, occurrences: int = LEAST_OCCURRENCES,
) -> DataFrame:
    """Words of at least ``letters`` letters that occur ``occurrences`` times or more, with their number ``n``.

    A to Z count as lower case. ``edited`` may change each word, given the document's id; what it shortens below
    ``letters`` is left out.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{letters},}}"), F.lit(0))
    found = docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))
    if edited is not None:
        found = found.select(edited(F.col("doc_id"), F.col("word")).alias("word")).where(F.length("word") >= letters)
    return found.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= occurrences)


def misspelt(doc_id: Column, word: Column, one_in: int = 31) -> Column:
    """A word that lost a letter in one of ``one_in`` cases, always the same for a document and word."""
    chance = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), word))
    place = (chance % F.length(word)).cast("int")
    shorter = F.concat(F.substr(word, F.lit(1), place), F.substr(word, place + 2))
    return F.when(chance % one_in == 0, shorter).otherwise(word)


def document_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Variants among the words of all documents, some of which lost a letter on the way."""
    return spelling_variants(frequent_words(read_table(spark, source_dir, "documents"), misspelt))
