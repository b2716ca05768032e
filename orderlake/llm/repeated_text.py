"""Removal of long byte strings that occur earlier in the corpus, by sorting suffixes in buckets.

Every string of the given length has a cover sample: the place in it where the hash of the next bytes
is least. Equal strings have their samples at the same offset, so suffixes fall into buckets by the text
at their sample, and only buckets with several members need sorting. Inside a bucket, the contexts to
the right and left of the samples are sorted once; their ranks then settle all ties between strings,
however long, without going back to the texts. One block of buckets is in memory at a time. Buckets too
large for a block, at the edges of very common passages, are divided further by the strings themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.stored import read_table, stored

#: Bytes of the shortest string that counts as repeated.
LENGTH = 100
#: Bytes whose hash places a sample.
SAMPLE_BYTES = 32
#: Bits in a sample's place for the number of its strings, and for its distance from the first one's start.
COUNT_BITS = 12
COUNT_MASK = (1 << COUNT_BITS) - 1
#: Samples whose contexts are sorted together, give or take a bucket.
BLOCK_ROWS = 20_000
#: Samples in the largest bucket that is sorted in one piece.
LARGEST_BUCKET = 20_000

#: Bytes that a task gathers before it hands rows on.
BATCH_BYTES = 4_000_000
SAMPLE_NAMES = ["bucket", "strings", "doc_id", "text_key", "place", "known"]
SLICE_NAMES = ["bucket", "doc_id", "text_key", "place", "text"]
KEPT_NAMES = ["doc_id", "n_bytes", "removed", "kept"]

FACTOR = 0x5851F42D4C957F2D
INVERSE = pow(FACTOR, -1, 1 << 64)
LETTERS = np.random.default_rng(5).integers(0, 1 << 63, 256, np.uint64)


def in_columns(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)


def start_of(place: str) -> Column:
    return F.shiftright(place, 2 * COUNT_BITS)


def strings_at(place: str) -> Column:
    return F.shiftright(place, COUNT_BITS).bitwiseAND(F.lit(COUNT_MASK))


def with_text_key(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` (a checksum that tells apart rows sharing an id) and ``text`` as bytes."""
    text = F.col("text").cast("binary")
    return docs.select("doc_id", F.xxhash64(text).alias("text_key"), text.alias("text"))


class Powers:
    """Powers of a factor and of its inverse modulo 2**64, as many as the longest text needs."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < size:
            ones = [np.full(2 * size, f, np.uint64) for f in (FACTOR, INVERSE)]
            for values in ones:
                values[0] = 1
            self.up, self.down = (np.cumprod(values) for values in ones)
        return self.up[:size], self.down[:size]


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def samples(text: np.ndarray, powers: Powers, length: int) -> tuple[np.ndarray, ...]:
    """Samples of all strings of ``length`` bytes in a text (as bytes).

    For each sample: the hash of its bytes, a hash of all the strings that it stands for, its place, the
    start of the first of these strings, and their number.
    """
    up, down = powers.upto(len(text) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(LETTERS[text] * up[:-1])])
    places = len(text) - SAMPLE_BYTES + 1
    grams = mixed((sums[SAMPLE_BYTES:] - sums[:places]) * down[:places])
    # The least hash of each window, then the leftmost place that has it.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(places, dtype=np.uint64)
    width, reach = length - SAMPLE_BYTES + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[: reach - width], least[width - reach :])
    chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(chosen)) + 1])
    count = np.diff(np.concatenate([first, [len(chosen)]]))
    at = chosen[first]
    whole = (sums[first + count + length - 1] - sums[first]) * down[first]
    shape = (count << COUNT_BITS | (at - first)).astype(np.uint64)
    # Equal hashes count as equal strings later on, so these keep all their bits.
    return grams[at] >> np.uint64(16), mixed(whole + shape * LETTERS[7]), at, first, count


def known_repeats(columns: list[list[np.ndarray]]) -> pa.RecordBatch:
    """Samples of some documents as rows; those with an equal earlier one among them are ``known``.

    Known ones need no comparison with others, so they get a bucket of their own. A string that a third
    of all documents hold thus reaches its bucket once from each batch, not once from each place.
    Rows with equal id and text are one document, so their samples aren't earlier than each other.
    """
    bucket, strings, ids, keys, place = map(np.concatenate, columns)
    order = np.lexsort([place, keys, ids, strings, bucket])
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(bucket[order]) != 0) | (np.diff(strings[order]) != 0)
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    known = np.zeros(len(order), bool)
    known[order] = (ids[order] != ids[first]) | (keys[order] != keys[first]) | (place[order] != place[first])
    own = mixed((ids * 1_000_003 + place).astype(np.uint64)).astype(np.int64) | np.int64(-(1 << 63))
    return pa.record_batch([np.where(known, own, bucket), strings, ids, keys, place, known], SAMPLE_NAMES)


def cover_samples(docs: DataFrame, length: int) -> DataFrame:
    """``bucket``, ``strings`` (hashes), ``doc_id``, ``text_key``, ``place`` and ``known`` of every sample.

    ``place`` packs the first string's start, the number of strings and the sample's distance from the
    start, ``COUNT_BITS`` each for the last two.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            columns: list[list[np.ndarray]] = [[], [], [], [], []]
            waiting = 0
            ids, keys = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for doc_id, key, text in zip(ids, keys, batch.column(2), strict=True):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8)
                bucket, strings, at, first, count = samples(data, powers, length)
                place = first << 2 * COUNT_BITS | count << COUNT_BITS | (at - first)
                own = (np.full(len(at), value, np.int64) for value in (doc_id, key))
                for column, values in zip(columns, (bucket, strings, *own, place), strict=True):
                    column.append(values.astype(np.int64))
                waiting += len(at)
                if waiting > 100_000:
                    yield known_repeats(columns)
                    columns, waiting = [[], [], [], [], []], 0
            if waiting:
                yield known_repeats(columns)

    long_enough = docs.where("doc_id is not null").where(F.octet_length("text") >= length)
    return with_text_key(long_enough).mapInArrow(
        sample, "bucket bigint, strings bigint, doc_id bigint, text_key bigint, place bigint, known boolean"
    )


def context_ranks(contexts: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of buckets and contexts, and how many bytes each shares with the one before it."""
    words = np.ascontiguousarray(contexts).view(">u8")
    order = np.lexsort([*(words[:, i] for i in reversed(range(words.shape[1]))), buckets])
    own = contexts[order]
    differ = own[1:] != own[:-1]
    shared = np.where(differ.any(1), differ.argmax(1), contexts.shape[1])
    shared[buckets[order][1:] != buckets[order][:-1]] = -1
    return order, np.concatenate([[-1], shared])


def repeated_strings(
    buckets: np.ndarray, texts: list[bytes], before: np.ndarray, counts: np.ndarray, length: int
) -> np.ndarray:
    """Which strings also occur in an earlier row: a row per sample, a column per distance from it.

    ``texts`` hold all strings of a sample, which lies ``before`` bytes into them. Rows come in the order
    in which occurrences count as earlier.
    """
    rows, width = len(texts), length - SAMPLE_BYTES + 1
    flat = np.frombuffer(b"\0" * length + b"".join(texts) + b"\0" * length, np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64)
    start = np.cumsum(sizes) - sizes + length
    at = start + before
    reach = -(-length // 8) * 8
    right = np.arange(reach)
    inside = at[:, None] + right < (start + sizes)[:, None]
    rights = np.where(inside, flat[np.minimum(at[:, None] + right, len(flat) - 1)], 0).astype(np.uint8)
    left = np.arange(1, -(-width // 8) * 8 + 1)
    inside = at[:, None] - left >= start[:, None]
    lefts = np.where(inside, flat[np.maximum(at[:, None] - left, 0)], 0).astype(np.uint8)
    right_order, right_shared = context_ranks(rights, buckets)
    left_order, left_shared = context_ranks(lefts, buckets)
    found = np.zeros((rows, width), bool)
    rank_right, rank_left = np.empty(rows, np.int64), np.empty(rows, np.int64)
    for offset in range(width):
        there = np.flatnonzero((offset <= before) & (offset > before - counts))
        if len(there) > 1:
            rank_right[right_order] = np.cumsum(right_shared < length - offset)
            rank_left[left_order] = np.cumsum(left_shared < offset)
            ranks = rank_right[there] * (rows + 1) + rank_left[there]
            again = np.ones(len(there), bool)
            again[np.unique(ranks, return_index=True)[1]] = False
            found[there[again], offset] = True
    return found


def strings_around(docs: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """``bucket``, ``doc_id``, ``text_key``, ``place`` and ``text``: the strings that samples stand for."""
    places = places.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("bucket", "place")).alias("places"))
    # A left join deals out the same rows as the one that removes repeats, so texts move once for all joins.
    slices = with_text_key(docs).join(places, ["doc_id", "text_key"], "left")
    text = F.when(F.col("places").isNotNull(), F.col("text")).alias("text")
    slices = slices.select("doc_id", "text_key", text, "places")
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, key, text, places in zip(*batch.columns, strict=True):
                doc_id, key, text = doc_id.as_py(), key.as_py(), text.as_py()
                for at in places.as_py() or ():
                    place = at["place"]
                    first, count = place >> 2 * COUNT_BITS, place >> COUNT_BITS & COUNT_MASK
                    rows.append((at["bucket"], doc_id, key, place, text[first : first + count + length - 1]))
                if len(rows) * length > BATCH_BYTES:
                    yield in_columns(rows, types, SLICE_NAMES)
                    rows = []
            if rows:
                yield in_columns(rows, types, SLICE_NAMES)

    return slices.mapInArrow(
        cut, "bucket bigint, doc_id bigint, text_key bigint, place bigint, text binary"
    )


def repeats_by_string(docs: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The ranges of :func:`repeated_ranges` among the given samples, whatever the size of their buckets.

    Each string is looked up by 128 bits of hash, so only equal strings meet, and of those only the
    earliest is kept for comparison.
    """
    slices = strings_around(docs, places, length)
    string = F.substring("text", F.col("offset") + 1, F.lit(length))
    strings = (
        slices.withColumn("offset", F.explode(F.sequence(F.lit(0), strings_at("place") - 1)))
        .withColumn("start", start_of("place") + F.col("offset"))
        .select(
            F.xxhash64(string).alias("low"),
            F.xxhash64(F.lit(1), string).alias("high"),
            F.struct("doc_id", "text_key", "start").alias("at"),
        )
    )
    # Rows with equal id and text have equal places, so they aren't later than each other.
    earliest = (
        strings.groupBy("low", "high")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .where("first < last")
        .drop("last")
    )
    return (
        strings.join(earliest, ["low", "high"])
        .where("at > first")
        .select("at.*", (F.col("at.start") + length).alias("end"))
    )


def shared_samples(docs: DataFrame, length: int) -> DataFrame:
    """The samples whose strings may occur elsewhere, with ``again`` where an equal sample is earlier.

    ``large`` marks buckets of more than LARGEST_BUCKET samples.
    """
    # Both windows stay within buckets, so dealing samples by bucket first moves them only once.
    seen = cover_samples(docs, length).repartition("bucket")
    # Equal strings around equal samples: all but the first are repeated. Only buckets where the
    # strings differ have anything left to compare.
    turn = F.expr("dense_rank() over (partition by bucket, strings order by doc_id, text_key, place)")
    low, high = (F.expr(f"{f}(strings) over (partition by bucket)") for f in ("min", "max"))
    size = F.expr("count_if(turn = 1) over (partition by bucket)")
    return (
        seen.select("*", turn.alias("turn"))
        .select("*", (low != high).alias("differ"), (size > LARGEST_BUCKET).alias("large"))
        .where("known or turn > 1 or differ")
        .select("bucket", "doc_id", "text_key", "place", "large", F.expr("known or turn > 1").alias("again"))
    )


def repeated_ranges(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``text_key``, ``start``, ``end``: byte ranges that strings with an earlier occurrence cover.

    Ranges of one document may overlap.
    """
    start, count = start_of("place"), strings_at("place")
    shared = stored(shared_samples(docs, length), "shared-samples")
    again = shared.where("again").select(
        "doc_id", "text_key", start.alias("start"), (start + count + length - 1).alias("end")
    )
    slices = strings_around(docs, shared.where("not again and not large"), length)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def ranges(block: pa.Table) -> pa.RecordBatch:
            columns = np.stack([block[c].to_numpy() for c in SLICE_NAMES[:4]])
            # Places are sorted by document; rows with equal id and text have theirs once.
            order = np.lexsort([columns[0], columns[3], columns[2], columns[1]])
            columns = columns[:, order]
            once = np.append(True, (columns[:, 1:] != columns[:, :-1]).any(0))
            buckets, ids, keys, place = columns[:, once]
            first, counts, before = place >> 2 * COUNT_BITS, place >> COUNT_BITS & COUNT_MASK, place & COUNT_MASK
            texts = block["text"].take(pa.array(order[once])).to_pylist()
            found = repeated_strings(buckets, texts, before, counts, length)
            rows, offsets = np.nonzero(found[:, ::-1])
            begin = (first + before)[rows] - (found.shape[1] - 1 - offsets)
            # Neighbouring starts make one range.
            new = np.ones(len(rows), bool)
            new[1:] = (np.diff(rows) != 0) | (np.diff(begin) != 1)
            last = np.append(new[1:], True)[: len(rows)]
            return pa.record_batch(
                [ids[rows][new], keys[rows][new], begin[new], begin[last] + length],
                ["doc_id", "text_key", "start", "end"],
            )

        for batch in batches:
            waiting.append(batch)
            if sum(len(b) for b in waiting) >= BLOCK_ROWS:
                block = pa.Table.from_batches(waiting)
                # The last bucket may go on in the next batch.
                whole = int(np.searchsorted(block["bucket"].to_numpy(), block["bucket"][-1].as_py()))
                if whole:
                    yield ranges(block.slice(0, whole))
                waiting = block.slice(whole).to_batches()
        if waiting:
            yield ranges(pa.Table.from_batches(waiting))

    compared = (
        slices.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(compare, "doc_id bigint, text_key bigint, start bigint, end bigint")
    )
    found = again.union(compared)
    large = shared.where("not again and large")
    return found if large.isEmpty() else found.union(repeats_by_string(docs, large, length))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each document without the bytes of strings that also start earlier in the corpus.

    Earlier is a smaller ``doc_id``, or the same document and an earlier start; texts that share an id are
    ordered by a checksum. Rows that share id and text are one document and get equal results. Returns ``doc_id``,
    ``n_bytes``, ``removed`` (sorted byte ranges, end exclusive, apart from each other) and ``kept``, the
    other bytes. A null text counts as empty; rows without an id stay whole and repeat nothing.
    Other columns are ignored. ``length`` is at least SAMPLE_BYTES and less than 4096.
    """
    if not SAMPLE_BYTES <= length < SAMPLE_BYTES + COUNT_MASK:
        raise ValueError(f"strings of {length} bytes can't be compared")
    ranges = repeated_ranges(docs, length)
    spans = ranges.groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    range_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    types = [pa.int64(), pa.int64(), range_type, pa.binary()]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, waiting = [], 0
            for doc_id, text, spans in zip(*batch.columns, strict=True):
                text = text.as_py() or b""
                removed: list[list[int]] = []
                for span in spans.as_py() or ():
                    if removed and span["start"] <= removed[-1][1]:
                        removed[-1][1] = max(removed[-1][1], span["end"])
                    else:
                        removed.append([span["start"], span["end"]])
                ends = [0, *(end for _, end in removed)]
                starts = [*(start for start, _ in removed), len(text)]
                kept = b"".join(text[i:j] for i, j in zip(ends, starts, strict=True))
                pairs = [{"start": i, "end": j} for i, j in removed]
                rows.append((doc_id.as_py(), len(text), pairs, kept))
                waiting += len(text)
                if waiting > BATCH_BYTES:
                    yield in_columns(rows, types, KEPT_NAMES)
                    rows, waiting = [], 0
            if rows:
                yield in_columns(rows, types, KEPT_NAMES)

    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary"
    joined = with_text_key(docs).join(spans, ["doc_id", "text_key"], "left")
    return joined.drop("text_key").mapInArrow(remove, schema)


def text_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes seen before."""
    kept = without_repeats(read_table(spark, source_dir, "documents"))
    bytes_removed = F.aggregate(
        "removed", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"]
    )
    return kept.select(
        "doc_id",
        "n_bytes",
        bytes_removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
