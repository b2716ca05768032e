"""Benchmark passages inside documents, found by a prefix-filtered join and verified word by word.

An item is found by its windows of consecutive words. A window lies in a document only if all its
shingles (runs of a few words) do, so it is enough to join on one of them, the one that is rarest in
the documents. A shingle met in a document says where the whole window would have to begin; the
window counts if its words stand there. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.stored import read_table, stored

#: Consecutive item words that make a window; a shorter item is one window.
WINDOW_WORDS = 13
SHINGLE_WORDS = 3
#: Windows sent to every executor at most; with more of them, both sides are shuffled.
BROADCAST_WINDOWS = 200_000
#: A document is contaminated if at least one in so many of its words lies in a window.
CONTAMINATED_ONE_IN = 20

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything in ASCII but digits and letters stands between words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text, with A to Z in lower case; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def word_count(text: Column) -> Column:
    """Number of words of a text, without making them lower case; 0 for null."""
    parts = F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS)
    return F.size(F.array_remove(parts, "")).cast("bigint")


def shingle_at(words: Column, position: Column, size: int) -> Column:
    """Hash of ``size`` words from a position (from 0)."""
    return F.xxhash64(*(F.get(words, position + i) for i in range(size)))


def item_windows(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``item_id``, ``window`` (its words) for every window of every item; repeated ones once."""
    words = items.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (
        words.withColumn("start", F.explode(starts))
        .select("item_id", F.slice("words", F.col("start"), window).alias("window"))
        .distinct()
    )


def positions(docs: DataFrame, size: int) -> DataFrame:
    """Every word position of every document with the hash of the shingle that begins there."""
    words = docs.select("doc_id", "text_key", words_of(F.col("text")).alias("words"))
    return words.select("*", F.posexplode("words").alias("position", "word")).withColumn(
        "shingle", shingle_at(F.col("words"), F.col("position"), size)
    )


def sized(df: DataFrame, small: bool) -> DataFrame:
    """Mark a table whose size was checked for sending to every executor."""
    return F.broadcast(df) if small else df


def find_windows(docs: DataFrame, windows: DataFrame, longest: int = WINDOW_WORDS) -> DataFrame:
    """Each place where a window stands in a document: ``start``, ``end`` (words) and ``window_id``.

    ``docs`` has ``doc_id``, ``text_key`` and ``text``; ``windows`` has distinct ``window`` and
    ``window_id``.
    """
    small = windows.count() <= BROADCAST_WINDOWS
    found = None
    # Only items shorter than a shingle need shingles of their own size.
    sizes = windows.select(F.least(F.size("window"), F.lit(SHINGLE_WORDS)).alias("size")).distinct()
    for size in sorted(r["size"] for r in sizes.collect()):
        own = windows.where(F.least(F.size("window"), F.lit(SHINGLE_WORDS)) == size)
        places = F.sequence(F.lit(0), F.size("window") - size)
        shingles = own.select("*", F.explode(places).alias("offset")).withColumn(
            "shingle", shingle_at(F.col("window"), F.col("offset"), size)
        )
        here = positions(docs, size)
        counts = (
            here.select("shingle")
            .join(sized(shingles.select("shingle").distinct(), small), "shingle")
            .groupBy("shingle")
            .count()
        )
        # A window with a shingle that no document has is in none, so the inner join may drop it
        # only after the rarest is chosen: missing shingles count 0.
        rarest = (
            shingles.join(counts, "shingle", "left")
            .groupBy("window_id")
            .agg(
                F.min(
                    F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "shingle")
                ).alias("rarest"),
                F.first("window").alias("window"),
            )
            .where("rarest.count > 0")
            .select("window_id", "window", "rarest.offset", "rarest.shingle")
        )
        rarest = stored(rarest, "window-prefixes")
        # A shuffled row takes along only the words that a window could cover; in a broadcast join
        # the whole list stays where it is.
        near = F.greatest(F.col("position") - (longest - 1), F.lit(0))
        around = F.slice("words", near + 1, 2 * longest - 1)
        here = here.select(
            "doc_id",
            "text_key",
            "position",
            "shingle",
            (F.lit(0) if small else near).alias("base"),
            (F.col("words") if small else around).alias("around"),
        )
        begins = F.col("position") - F.col("offset")
        there = F.slice(
            "around", F.greatest(begins - F.col("base"), F.lit(0)) + 1, F.size("window")
        )
        matched = (
            here.alias("h")
            .join(
                sized(rarest, small).alias("r"),
                (F.col("h.shingle") == F.col("r.shingle")) & (begins >= 0) & (there == F.col("window")),
            )
            .select(
                "doc_id",
                "text_key",
                begins.alias("start"),
                (begins + F.size("window")).alias("end"),
                "window_id",
            )
        )
        found = matched if found is None else found.unionByName(matched)
    if found is None:
        schema = "doc_id bigint, text_key bigint, start int, end int, window_id bigint"
        return docs.sparkSession.createDataFrame([], schema)
    return found


def merged(ranges: Column) -> Column:
    """Join sorted ranges that overlap or touch."""

    def pair(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"))

    def extend(done: Column, r: Column) -> Column:
        last = F.element_at(done, -1)
        longer = pair(last["start"], F.greatest(last["end"], r["end"]))
        before = F.slice(done, 1, F.size(done) - 1)
        return F.when(r["start"] <= last["end"], F.array_append(before, longer)).otherwise(
            F.array_append(done, r)
        )

    return F.aggregate(ranges, F.slice(ranges, 1, 1), extend)


def contamination(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Documents with benchmark passages, and the table of all documents with their keys.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored. The first result has a row for each document in which a window occurs: ``doc_id``,
    ``text_key``, ``hits`` (sorted word ranges, end exclusive, not overlapping) and ``items`` (ids as
    sorted strings). Null texts have no words. ``text_key`` tells apart rows that share a
    ``doc_id``; such rows with equal text are one document.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    of_items = stored(
        item_windows(items, window).withColumn("window_id", F.xxhash64("window")), "item-windows"
    )
    windows = of_items.groupBy("window_id", "window").agg(F.lit(1)).select("window_id", "window")
    found = stored(find_windows(docs, windows, window), "windows-found")
    key = ["doc_id", "text_key"]
    ranges = F.sort_array(F.collect_set(F.struct("start", "end")))
    hits = found.groupBy(*key).agg(merged(ranges).alias("hits"))
    item_ids = (
        found.select(*key, "window_id")
        .distinct()
        .join(of_items.select("window_id", "item_id"), "window_id")
        .groupBy(*key)
        .agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    same = [hits[c].eqNullSafe(item_ids[c]) for c in key]
    both = hits.join(item_ids, same, "left").select(
        hits["doc_id"], hits["text_key"], "hits", F.coalesce("items", F.array()).alias("items")
    )
    return both, docs


def hit_words(hits: Column) -> Column:
    """Number of words in the ranges."""
    return F.aggregate(hits, F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"])


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: its words, those in benchmark windows, the items, and the verdict."""
    found, keyed = contamination(docs, items)
    found = found.withColumnsRenamed({"doc_id": "found_id", "text_key": "found_key"})
    slim = keyed.select("doc_id", "text_key", word_count(F.col("text")).alias("n_words"))
    n_hit = F.coalesce(hit_words(F.col("hits")), F.lit(0))
    return (
        slim.join(
            found,
            F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key")),
            "left",
        )
        .select(
            "doc_id",
            "text_key",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
        .withColumn(
            "contaminated",
            (F.col("n_hit") > 0) & (CONTAMINATED_ONE_IN * F.col("n_hit") >= F.col("n_words")),
        )
    )


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document held against every benchmark item."""
    report = contamination_report(
        read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
