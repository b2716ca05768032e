"""Packing of tokenised documents into as few training sequences as can be.

Only how many pieces there are of each length decides the plan, so it is made from the length
histogram, whose size the sequence length bounds whatever the corpus holds. The plan takes the
longest remaining length, looks for one, two or three lengths that fill the gap exactly, and
otherwise adds the longest length that fits and looks again. Each combination found is used as often
as the counts allow. Spark then numbers the pieces of each length and puts each in its planned place.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.stored import read_table, stored
from orderlake.llm.tokens import default_tokenizer, encoder, text_blocks

SEQUENCE_TOKENS = 4096
#: Id that ends each document.
END_ID = 1


def encode_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    tokenizer: str | None = None,
) -> DataFrame:
    """Encode each row's ``text`` and cut it into pieces of at most ``capacity`` tokens.

    Every document ends with ``end_id``, also one with a null or empty text. Only documents longer
    than ``capacity`` are cut, and only their last piece may be shorter. Returns ``doc_id``,
    ``piece`` (from 0), ``start`` (the document's tokens before it), ``length`` and ``ids`` (four
    bytes each, little-endian). Other columns are ignored; repeated rows are packed each.
    """
    path = tokenizer or default_tokenizer()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "piece", "start", "length", "ids"]
        end = np.array([end_id], "<u4")
        for batch in batches:
            for first, texts in text_blocks(batch.column(1)):
                rows, starts, pieces = [], [], []
                for row, ids in enumerate(encoder(path).encode(texts), first):
                    ids = np.concatenate([ids, end])
                    for start in range(0, len(ids), capacity):
                        rows.append(row)
                        starts.append(start)
                        pieces.append(ids[start : start + capacity].tobytes())
                start = np.array(starts, np.int64)
                yield pa.record_batch(
                    [
                        batch.column(0).take(pa.array(rows)),
                        pa.array((start // capacity).astype(np.int32)),
                        pa.array(start),
                        pa.array(np.fromiter(map(len, pieces), np.int64) // 4),
                        pa.array(pieces, pa.binary()),
                    ],
                    names,
                )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, schema)


class Fillers:
    """Finds up to three available lengths with a given sum.

    Counts only ever go down, so a sum that no pair gives is never looked for again.
    """

    def __init__(self, available: np.ndarray):
        self.available = available
        there = (available > 0).astype(np.float64)
        size = 2 * len(there)
        sums = np.fft.irfft(np.fft.rfft(there, size) ** 2, size)[: len(there)]
        self.pair_sums = sums > 0.5

    def pair(self, total: int) -> tuple[int, ...]:
        """Two lengths with this sum, the longer one as long as can be."""
        if total < 2 or not self.pair_sums[total]:
            return ()
        low = np.arange(1, total // 2 + 1)
        both = (self.available[low] > 0) & (self.available[total - low] > (low * 2 == total))
        if not both.any():
            return ()
        shorter = int(low[np.argmax(both)])
        return total - shorter, shorter

    def exact(self, gap: int) -> tuple[int, ...]:
        """One, two or three lengths that fill ``gap``, fewer rather than more."""
        if self.available[gap] > 0:
            return (gap,)
        if found := self.pair(gap):
            return found
        longest = np.arange(gap - 2, 0, -1)
        for one in longest[(self.available[longest] > 0) & self.pair_sums[gap - longest]]:
            self.available[one] -= 1
            found = self.pair(gap - int(one))
            self.available[one] += 1
            if found:
                return int(one), *found
            if not self.possible(gap - int(one)):
                self.pair_sums[gap - int(one)] = False
        return ()

    def possible(self, total: int) -> bool:
        """Whether any pair gives this sum."""
        return bool(self.pair(total))


def packing_plan(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Where the pieces of each length go: rows of (length, rank, sequence, offset, together).

    ``counts`` has the number of pieces by length, from 1 to ``capacity``. The pieces of one length
    from ``rank`` up to the next row's rank go ``together`` at a time into the sequences from
    ``sequence`` on, side by side from ``offset``. Each round uses up a length but for a few pieces,
    so the number of rows depends on ``capacity`` and not on the number of pieces.
    """
    available = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        available[length] = count
    fillers, used = Fillers(available), np.zeros(capacity + 1, np.int64)
    rows, sequence, longest = [], 0, capacity
    while longest:
        if not available[longest]:
            longest -= 1
            continue
        chosen, gap = [longest], capacity - longest
        available[longest] -= 1
        while gap:
            found = fillers.exact(gap)
            if not found:
                fits = np.flatnonzero(available[1 : gap + 1])
                found = (int(fits[-1]) + 1,) if len(fits) else ()
            if not found:
                break
            for length in found:
                available[length] -= 1
                gap -= length
            chosen += found
        pattern = Counter(chosen)
        for length, together in pattern.items():
            available[length] += together
        times = min(int(available[length]) // together for length, together in pattern.items())
        offset = 0
        for length, together in pattern.items():
            rows.append((length, used[length], sequence, offset, together))
            available[length] -= times * together
            used[length] += times * together
            offset += length * together
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every row of ``pieces`` its ``sequence_id`` and ``offset``; other columns stay.

    ``length`` is from 1 to ``capacity``. Each sequence is filled without gaps from offset 0. The
    columns ``sequence_id`` and ``offset`` are replaced if ``pieces`` has them.
    """
    # Stored before they are numbered: otherwise each task would hold a second Python worker.
    kept = stored(pieces.drop("sequence_id", "offset"), "packing-encoded")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number the rows of each length within this task; the stored output fixes the numbers."""
        seen = np.zeros(capacity + 1, np.int64)
        task = TaskContext.get().partitionId()
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False)
            order = np.argsort(length, kind="stable")
            value, first, count = np.unique(length[order], return_index=True, return_counts=True)
            nth = np.empty(len(length), np.int64)
            nth[order] = np.arange(len(length)) - np.repeat(first - seen[value], count)
            seen[value] += count
            yield batch.append_column("_task", pa.array(np.full(len(nth), task))).append_column(
                "_nth", pa.array(nth)
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    numbered = stored(
        kept.mapInArrow(number, f"{fields}, _task bigint, _nth bigint"), "packing-pieces"
    )
    by_task = stored(
        numbered.groupBy("length", "_task").agg(F.count("*").alias("pieces")), "packing-counts"
    )
    counts = by_task.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()
    plan = packing_plan({r["length"]: r["pieces"] for r in counts}, capacity)
    keys = plan[:, 0] << 48 | plan[:, 1]

    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = by_task.select(
        "length", "_task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("_before")
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_rank"))
            row = plan[np.searchsorted(keys, length << 48 | rank, "right") - 1]
            turn, side = np.divmod(rank - row[:, 1], row[:, 4])
            batch = batch.drop_columns(["_rank"])
            yield batch.append_column("sequence_id", pa.array(row[:, 2] + turn)).append_column(
                "offset", pa.array(row[:, 3] + side * length)
            )

    ranked = numbered.join(before, ["length", "_task"]).select(
        *kept.columns, (F.col("_before") + F.col("_nth")).alias("_rank")
    )
    return ranked.mapInArrow(place, f"{fields}, sequence_id bigint, offset bigint")


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens; of each piece's ids, their CRC-32."""
    pieces = encode_pieces(read_table(spark, source_dir, "documents"))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
