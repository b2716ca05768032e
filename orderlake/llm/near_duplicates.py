"""Near duplicates by MinHash, with sequential Bayesian verification and an exact last check.

Documents with equal shingle sets are one class from the start. Signatures are cut into bands, and
classes that share a band come into one cluster. Inside clusters, signatures are compared batch by
batch; a pair is dropped as soon as the posterior probability that it is similar enough falls below the
chosen miss probability. The rest is checked on the full sets, unless other pairs have linked the two
classes already. Large clusters are compared in pairs of blocks, so that no task gets a whole one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.components import components
from orderlake.llm.groups import with_group_value
from orderlake.llm.stored import read_table, stored
from orderlake.llm.tokens import text_blocks

SHINGLE_WORDS = 5
#: Links have at least this many shared shingles for each hundred in either set.
SIMILARITY_PERCENT = 80
#: Chance to miss a link, for the bands as well as for the posterior bound.
MISS = 1e-5
BAND_ROWS = 6
BATCH_HASHES = 24
#: Classes in one block of a large cluster; blocks grow with the cluster up to the second number.
BLOCK_ROWS, LARGEST_BLOCK = 128, 2048
#: Small clusters are compared together, about so many classes in a group.
PACK_ROWS = 200
#: Bits of the filter that picks texts before they are moved, and how many of them make one of its rows.
FILTER_BITS, ROW_BITS = 1 << 26, 1 << 15

UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}
MIX = np.uint64(0x9E3779B97F4A7C15)


def bands_for(percent: int, miss: float = MISS, rows: int = BAND_ROWS) -> int:
    """Bands needed so that a pair at the threshold shares none with probability ``miss`` at most."""
    return math.ceil(math.log(miss) / math.log(1 - (percent / 100) ** rows))


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's word shingles.

    A text with fewer words than ``size`` has one shingle, all its words; one without words has none.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(False))
    words = lists.flatten().dictionary_encode()
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(w.lower() if w.isascii() else w.translate(UPPER_TO_LOWER))
            if w
            else 0
            for w in words.dictionary.to_pylist()
        ]
        or [0],
        np.uint64,
    )
    own = hashes[words.indices.to_numpy(zero_copy_only=False)]
    # Splitting leaves an empty word where a text begins or ends with white space.
    rows, own = rows[own != 0], own[own != 0]
    ends = np.searchsorted(rows, np.arange(len(texts)), "right")
    start = 0
    for end in ends.tolist():
        count = end - start
        width = min(size, count)
        found = np.zeros(max(count - width + 1, 0) if count else 0, np.uint64)
        for i in range(width):
            found = (found ^ own[start + i : start + i + len(found)]) * MIX
            found ^= found >> np.uint64(29)
        yield np.unique(found)
        start = end


def permutations(hashes: int) -> tuple[np.ndarray, np.ndarray]:
    chance = np.random.default_rng(1)
    factors = chance.integers(0, 1 << 31, hashes, np.uint32) * np.uint32(2) + np.uint32(1)
    return factors, chance.integers(0, 1 << 32, hashes, np.uint32)


def signature(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Least value of each permutation over the shingles, worked out in parts that fit the cache."""
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 512):
        values = short[start : start + 512, None] * factors + shifts
        np.minimum(least, values.min(0), out=least)
    return least


def signatures(docs: DataFrame, hashes: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (a digest of the shingle set) and ``signature``.

    Texts without words have a null ``set_id`` and ``signature``.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors, shifts = permutations(hashes)
        for batch in batches:
            for first, texts in text_blocks(batch.column(1)):
                sizes, ids, found = [], [], []
                for shingles in shingle_sets(texts):
                    sizes.append(len(shingles))
                    some = len(shingles) > 0
                    ids.append(xxhash.xxh3_128_digest(shingles.tobytes()) if some else None)
                    found.append(signature(shingles, factors, shifts).tobytes() if some else None)
                yield pa.record_batch(
                    [
                        batch.column(0).slice(first, len(texts)),
                        pa.array(sizes, pa.int64()),
                        pa.array(ids, pa.binary()),
                        pa.array(found, pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set_id", "signature"],
                )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        sign, "doc_id bigint, n_shingles bigint, set_id binary, signature binary"
    )


def band_keys(classes: DataFrame, bands: int, rows: int = BAND_ROWS) -> DataFrame:
    """``class_id`` and ``band``, a hash of one band of its signature and the band's number."""
    band = F.expr(f"substring(signature, number * {4 * rows} + 1, {4 * rows})")
    return classes.select(
        "class_id", "signature", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("number")
    ).select("class_id", F.xxhash64("number", band).alias("band"))


def least_matches(percent: int, hashes: int, batch: int, miss: float) -> list[int]:
    """After each batch, the fewest equal hashes with which a pair may still be similar enough.

    With an even prior, the chance that the similarity is t or more after k of n equal hashes is that of
    at most k successes in n + 1 trials of chance t.
    """
    t, bounds = percent / 100, []
    for n in range(batch, hashes + 1, batch):
        chance, k = 0.0, -1
        while chance < miss:
            k += 1
            chance += math.comb(n + 1, k) * t**k * (1 - t) ** (n + 1 - k)
        bounds.append(k)
    return bounds


def link_classes(
    ids: np.ndarray,
    sides: np.ndarray,
    signs: np.ndarray,
    shingles: list[np.ndarray],
    percent: int,
    bounds: list[int],
    batch: int = BATCH_HASHES,
) -> list[tuple[int, int]]:
    """Links that connect what is similar enough; pairs already connected need no more links.

    With two sides, only pairs across them are compared: pairs on one side meet in another group.
    """
    root = list(range(len(ids)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    sizes = np.array([len(s) for s in shingles])
    crossing = len(np.unique(sides)) > 1
    found = []
    for i in range(len(ids) - 1):
        others = np.arange(i + 1, len(ids))
        if crossing:
            others = others[sides[others] != sides[i]]
        small, large = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
        others = others[100 * small >= percent * large]
        same = np.zeros(len(others), np.int64)
        for turn, bound in enumerate(bounds):
            part = slice(turn * batch, (turn + 1) * batch)
            same += (signs[others, part] == signs[i, part]).sum(1)
            others, same = others[same >= bound], same[same >= bound]
        for j in others.tolist():
            a, b = find(i), find(j)
            if a != b:
                shared = len(np.intersect1d(shingles[i], shingles[j], assume_unique=True))
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    root[b] = a
                    found.append((int(ids[i]), int(ids[j])))
    return found


def likely_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is in the only column of ``ids``, and a few others.

    Each id sets one bit, found by its hash, of a filter that all tasks get. The filter has 8 MB whatever the
    number of ids, so with very many of them more other rows pass; a join that follows leaves those out. Without the
    filter, that join would move every text.
    """

    def place(doc_id: str) -> Column:
        return F.pmod(F.xxhash64(F.col(doc_id).cast("bigint")), F.lit(FILTER_BITS))

    bits = (
        ids.select(place(ids.columns[0]).alias("place"))
        .groupBy(F.expr(f"place div {ROW_BITS}").alias("filter_row"))
        .agg(F.bitmap_construct_agg(F.col("place") % ROW_BITS).alias("bits"))
    )
    byte = F.conv(F.hex(F.expr(f"substring(bits, cast(place % {ROW_BITS} div 8 as int) + 1, 1)")), 16, 10)
    return (
        docs.withColumn("place", place("doc_id"))
        .withColumn("filter_row", F.expr(f"place div {ROW_BITS}"))
        .join(F.broadcast(bits), "filter_row")
        .where(F.getbit(byte.cast("int"), (F.col("place") % 8).cast("int")) == 1)
        .select(docs.columns)
    )


def similar_classes(
    docs: DataFrame, classes: DataFrame, percent: int, bands: int, miss: float
) -> DataFrame:
    """Links (``one``, ``other``) between classes; their connected parts are those of all links."""
    keys = band_keys(classes, bands)
    hubs = keys.groupBy("band").agg(F.min("class_id").alias("hub"), F.count("*").alias("size"))
    near = keys.join(hubs.where("size > 1"), "band").where("class_id != hub")
    clusters = stored(components(near.select("class_id", "hub")), "near-clusters")
    packs = clusters.count() // PACK_ROWS + 1

    block = F.least(F.greatest(F.col("size") / 32, F.lit(BLOCK_ROWS)), F.lit(LARGEST_BLOCK))
    count = F.when(F.col("size") <= BLOCK_ROWS, 1).otherwise(F.ceil(F.col("size") / block))
    members = (
        with_group_value(clusters, "component", "node", "size", F.count("*"), F.sum)
        .withColumn("blocks", count.cast("int"))
        .withColumn("side", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    )
    texts = (
        likely_among(docs.select("doc_id", "text"), clusters.select("node"))
        .join(members, F.col("doc_id") == F.col("node"))
        .join(classes.select(F.col("class_id").alias("doc_id"), "set_id", "signature"), "doc_id")
        .select("doc_id", "component", "blocks", "side", "set_id", "signature", "text")
    )

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text_blocks(batch.column("text")):
                sets = [s.tobytes() for s in shingle_sets(part)]
                rest = batch.slice(first, len(part)).drop_columns(["text"])
                # Rows that share an id but not the class's text are left out.
                right = [
                    xxhash.xxh3_128_digest(s) == i for s, i in zip(sets, rest["set_id"].to_pylist(), strict=True)
                ]
                rest = rest.drop_columns(["set_id"]).append_column("shingles", pa.array(sets, pa.binary()))
                yield rest.filter(pa.array(right))

    fields = "doc_id bigint, component bigint, blocks int, side int, signature binary, shingles binary"
    # In a large cluster, each pair of blocks is a group; a block goes to the groups of all others.
    partner = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    low, high = F.least("side", "partner"), F.greatest("side", "partner")
    group = F.when(F.col("blocks") > 1, F.xxhash64("component", low, high)).otherwise(
        F.pmod(F.xxhash64("component"), F.lit(packs))
    )
    grouped = texts.mapInArrow(shingle, fields).withColumn("partner", partner).withColumn("group", group)
    hashes = bands * BAND_ROWS
    bounds = least_matches(percent, hashes, BATCH_HASHES, miss)

    def compare(part: pa.Table) -> pa.Table:
        links = []
        part = part.sort_by([("component", "ascending"), ("doc_id", "ascending")])
        clusters = part["component"].to_numpy()
        edges = np.flatnonzero(np.diff(clusters)) + 1
        for start, end in zip([0, *edges], [*edges, len(clusters)], strict=True):
            own = part.slice(start, end - start)
            signs = np.frombuffer(b"".join(own["signature"].to_pylist()), np.uint32)
            sets = [np.frombuffer(s, np.uint64) for s in own["shingles"].to_pylist()]
            links += link_classes(
                own["doc_id"].to_numpy(),
                own["side"].to_numpy(),
                signs.reshape(-1, hashes),
                sets,
                percent,
                bounds,
            )
        one, other = zip(*links, strict=True) if links else ((), ())
        return pa.table({"one": pa.array(one, pa.int64()), "other": pa.array(other, pa.int64())})

    return grouped.groupBy("group").applyInArrow(compare, "one bigint, other bigint")


def near_duplicate_groups(
    docs: DataFrame, percent: int = SIMILARITY_PERCENT, miss: float = MISS
) -> DataFrame:
    """Each row's group of near duplicates: ``doc_id``, ``n_shingles``, ``component_id``.

    Two documents are linked if ``100 * shared >= percent * all`` for their sets of five-word shingles;
    groups are what links connect, and ``component_id`` is the least id in the group. Null and empty texts
    and rows without an id are alone; other columns of ``docs`` are ignored.
    """
    bands = bands_for(percent, miss)
    signed = stored(signatures(docs, bands * BAND_ROWS), "signatures")
    classes = stored(
        signed.where("set_id is not null and doc_id is not null")
        .groupBy("set_id")
        .agg(F.min(F.struct("doc_id", "signature")).alias("least"))
        .select("set_id", F.col("least.doc_id").alias("class_id"), "least.signature"),
        "shingle-classes",
    )
    links = similar_classes(docs, classes, percent, bands, miss)
    groups = components(links).withColumnRenamed("node", "class_id")
    known = classes.select("set_id", "class_id").join(groups, "class_id", "left").select(
        "set_id", F.coalesce("component", "class_id").alias("component")
    )
    return (
        signed.select("doc_id", "n_shingles", "set_id")
        .join(known, "set_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        )
    )


def duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that are at least 85 % alike; the first of each group is kept."""
    groups = near_duplicate_groups(read_table(spark, source_dir, "documents"), 85)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
