"""Exact highest inner products by pivot-table elimination.

Every vector's distances to some pivots are worked out once. By the triangle inequality, the largest
difference between a query's and a candidate's distance to the same pivot is a lower bound on the
distance between the two, which with their lengths bounds their inner product from above. Candidates
are evaluated in the order of that bound until no bound reaches the k-th best product, so the result is
exact. Candidates and queries meet in blocks. A query's k-th best product with a small sample of all vectors goes
with it, so a block without anything better is passed over after a look at its bounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.stored import read_table, stored

PIVOTS = 32
#: Vectors that every query is compared with first.
SAMPLE = 1024
#: Vectors in a block of candidates and of queries.
CANDIDATE_BLOCK, QUERY_BLOCK = 1024, 512
#: Bytes of queries sent to every executor at a time; more queries take more passes.
PASS_BYTES = 64_000_000
#: Candidates evaluated at a time, in the order of their bounds.
STEP = 256
#: Sums below this are exact in double precision.
EXACT = 2.0**53

BLOCK = "size int, ids binary, vectors binary, to_pivots binary"


def all_finite(vector: str) -> Column:
    """Whether a vector holds finite numbers only. NaN counts as larger than any number."""
    return F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) without nulls and values that are no finite numbers."""
    rows = vectors.select(
        F.col(vec_id).cast("bigint").alias("vec_id"),
        F.col(vector).cast("array<double>").alias("vector"),
    )
    return rows.where("vec_id is not null and size(vector) > 0").where(all_finite("vector"))


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors[:, None, :] - pivots[None]) ** 2).sum(2))


def in_blocks(vectors: DataFrame, rows: int, pivots: dict[int, np.ndarray]) -> DataFrame:
    """Pack vectors of equal length into blocks of at most ``rows``, with their distances to the pivots."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(size: int) -> pa.RecordBatch:
            ids, values = map(np.concatenate, zip(*waiting.pop(size), strict=True))
            to_pivots = distances(values, pivots.get(size, np.empty((0, size))))
            data = [[x.tobytes()] for x in (ids, values, to_pivots)]
            return pa.record_batch(
                [pa.array([size], pa.int32()), *(pa.array(x, pa.binary()) for x in data)],
                ["size", "ids", "vectors", "to_pivots"],
            )

        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            sizes = pc.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == size)
                values = batch.column(1).take(pa.array(own)).flatten().to_numpy(zero_copy_only=False)
                values = values.reshape(-1, size)
                for start in range(0, len(own), rows):
                    part = slice(start, start + rows)
                    waiting.setdefault(size, []).append((ids[own[part]], values[part]))
                    if sum(len(i) for i, _ in waiting[size]) >= rows:
                        yield block(size)
        for size in list(waiting):
            yield block(size)

    return vectors.mapInArrow(pack, BLOCK)


def unpacked(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's ids, vectors and distances to the pivots."""
    ids = np.frombuffer(row["ids"], np.int64)
    vectors, to_pivots = (np.frombuffer(row[c], np.float64).reshape(len(ids), -1) for c in ("vectors", "to_pivots"))
    return ids, vectors, to_pivots


def products(vectors: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inner products as doubles, and what each lacks to the exact whole number.

    Only products of whole numbers too large for doubles lack anything; these are added up without rounding.
    """
    scores, rest = vectors @ query, np.zeros(len(vectors), np.int64)
    largest = np.abs(vectors).max(1) * np.abs(query).max() * len(query)
    if (largest >= EXACT).any() and (query == np.floor(query)).all():
        numbers = [int(x) for x in query]
        for i in np.flatnonzero(largest >= EXACT):
            if (vectors[i] == np.floor(vectors[i])).all():
                exact = sum(int(x) * y for x, y in zip(vectors[i], numbers, strict=True))
                scores[i] = float(exact)
                rest[i] = exact - int(scores[i])
    return scores, rest


def least_scores(
    ids: np.ndarray, queries: np.ndarray, sample_ids: np.ndarray, sample: np.ndarray, k: int
) -> np.ndarray:
    """For each query, a score that at least ``k`` vectors of the sample reach; minus infinity if there are fewer."""
    if len(sample) <= k:
        return np.full(len(ids), -np.inf)
    lengths = np.sqrt((queries**2).sum(1))[:, None] * np.sqrt((sample**2).sum(1))
    scores = queries @ sample.T - 1e-12 * lengths
    scores[ids[:, None] == sample_ids] = -np.inf
    return np.partition(scores, -k, axis=1)[:, -k]


def best_in_block(
    query_id: int,
    query: np.ndarray,
    to_pivots: np.ndarray,
    least: float,
    block: tuple[np.ndarray, np.ndarray, np.ndarray],
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Ids and products of the ``k`` best candidates that reach ``least``, ties to smaller ids.

    The last number says how many candidates were evaluated.
    """
    ids, vectors, table = block
    square, squares = float(query @ query), np.einsum("ij,ij->i", vectors, vectors)
    apart = np.abs(table - to_pivots).max(1) if table.shape[1] else np.zeros(len(ids))
    # The slack covers the rounding of square roots and squares.
    bounds = (square + squares - apart**2) / 2 + 1e-9 * (square + squares) + 1e-9
    order = np.flatnonzero((ids != query_id) & ~(bounds < least))
    order = order[np.argsort(-bounds[order], kind="stable")]
    found, scores, rest = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)
    for start in range(0, len(order), STEP):
        if len(found) == k and bounds[order[start]] < scores[-1]:
            return found, scores, rest, start
        step = order[start : start + STEP]
        more, more_rest = products(vectors[step], query)
        found, scores, rest = map(np.concatenate, ((found, ids[step]), (scores, more), (rest, more_rest)))
        best = np.lexsort([found, -rest, -scores])[:k]
        found, scores, rest = found[best], scores[best], rest[best]
    return found, scores, rest, len(order)


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    vec_id: str = "vec_id",
    vector: str = "vector",
    pivots: int = PIVOTS,
) -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``vector``; other columns are ignored. A query isn't compared with
    rows of its own id, nor vectors with those of another length. Ties go to smaller ids. Vectors that
    are null or empty or hold a null or non-finite value take no part. ``score`` is a double; for vectors of
    whole numbers, ``score`` and ``rest`` (long) add up to the exact product, however large, and ranks follow it.
    """
    candidates = usable(vectors, vec_id, vector)
    asked = usable(queries, vec_id, vector)
    # A sample of bounded size; its first vectors are the pivots.
    chosen = candidates.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(SAMPLE, pivots)).collect()
    ids_of: dict[int, list[int]] = {}
    sample_of: dict[int, list[list[float]]] = {}
    for row in chosen:
        ids_of.setdefault(len(row["vector"]), []).append(row["vec_id"])
        sample_of.setdefault(len(row["vector"]), []).append(row["vector"])
    samples = {size: (np.array(ids_of[size]), np.array(rows)) for size, rows in sample_of.items()}
    tables = {size: sample[:pivots] for size, (_, sample) in samples.items()}

    totals = asked.agg(F.coalesce(F.sum(F.size("vector") * 8), F.lit(0)).alias("bytes")).first()
    passes = -(-totals["bytes"] // PASS_BYTES)
    blocks = in_blocks(candidates, CANDIDATE_BLOCK, tables)
    if passes > 1:
        blocks = stored(blocks, "vector-blocks")

    def compare_with_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = []
            for row in batch.to_pylist():
                ids, queries, _ = unpacked(row)
                sample_ids, sample = samples.get(row["size"], (np.empty(0, np.int64), np.empty((0, row["size"]))))
                least.append(least_scores(ids, queries, sample_ids, sample, k).tobytes())
            yield batch.append_column("least", pa.array(least, pa.binary()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["query_id", "vec_id", "score", "rest"]
        for batch in batches:
            for row in batch.to_pylist():
                block = unpacked(row)
                query_ids, queries, to_pivots = unpacked(row["asked"])
                columns: list[list[np.ndarray]] = [[], [], [], []]
                for q, query, to_pivot, least in zip(
                    query_ids, queries, to_pivots, np.frombuffer(row["asked"]["least"]), strict=True
                ):
                    found, scores, rest, _ = best_in_block(q, query, to_pivot, least, block, k)
                    own = (np.full(len(found), q), found, scores, rest)
                    for column, values in zip(columns, own, strict=True):
                        column.append(values)
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in columns], names)

    result = "query_id bigint, vec_id bigint, score double, rest bigint"
    found = vectors.sparkSession.createDataFrame([], result)
    for turn in range(passes):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == turn)
        query_blocks = in_blocks(own, QUERY_BLOCK, tables).mapInArrow(compare_with_sample, f"{BLOCK}, least binary")
        # Each block of these queries meets each block of candidates of the same vector length.
        asked_blocks = query_blocks.select("size", F.struct("ids", "vectors", "to_pivots", "least").alias("asked"))
        found = found.union(blocks.join(F.broadcast(asked_blocks), "size").mapInArrow(search, result))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), F.desc("rest"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score", "rest")
    )


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest integer inner products for every hundredth vector, over all others."""
    rows = read_table(spark, source_dir, "embeddings")
    whole = F.transform(
        F.col("embedding").cast("array<double>"), lambda x: F.floor(x * 1024).cast("double")
    )
    vectors = rows.where(all_finite("embedding")).select("vec_id", whole.alias("vector"))
    return top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0), 10).select(
        "query_id", "rank", "vec_id", (F.col("score").cast("bigint") + F.col("rest")).alias("score")
    )
